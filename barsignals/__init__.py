"""Spark-native engine for daily price bars.

Loads bars incrementally, labels every ticker BUY / SELL / HOLD from where its
latest close sits in its recent trading range, sizes positions, backtests grids
of channel windows and band thresholds, retunes per-ticker parameters, compares
breakout trading with buying every two weeks, and publishes alerts and reports
as tables. Every operator is a DataFrame transformation over all tickers at once.
"""

__all__ = ["config"]
