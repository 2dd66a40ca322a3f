"""Whether a ticker's best backtest score could be luck.

The signals of every grid combination are scored again on returns from other days: the returns are shifted in a circle
by every possible number of bars, which keeps how both series hang together in time. Counting the hits of all shifts is a circular
correlation, so one Fourier transform per signal gives them all exactly. A group holds one ticker's clean bars, whose number the
trading calendar bounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from .. import config
from .backtest import add_channels, forward_return, ranked_bars


def shifted_scores(signals: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Best score of one side's signals for each shift of the returns; NaN if no threshold gives a signal.

    `signals` has a row per threshold and a column per bar, `good` tells which bars have a return of the right sign.
    """
    signals = signals[signals.any(axis=1)]
    if not len(signals):
        return np.full(len(good), np.nan)
    hits = np.fft.irfft(np.conj(np.fft.rfft(signals.astype(float))) * np.fft.rfft(good.astype(float)), n=len(good))
    count = signals.sum(axis=1, keepdims=True)
    return (np.rint(hits) / count * 100 * np.sqrt(count / len(good) * 100)).max(axis=0)


def retuning_confidence(bars: DataFrame, windows=config.GRID_WINDOWS, buys=config.GRID_BUY_THRESHOLDS,
                        sells=config.GRID_SELL_THRESHOLDS, horizon: int = config.SCORE_HORIZON) -> DataFrame:
    """Per ticker: its best grid score, the mean of the best scores on shifted returns, and the share of these that reach it.

    Scored are bars with at least as many earlier ones as the longest window and a forward return, the same for all windows.
    Tickers with fewer than two such bars give no row.
    """
    ranked = ranked_bars(bars)
    wide = add_channels(ranked.withColumn("gain", forward_return(horizon)), windows).filter(f"t > {max(windows)} AND gain IS NOT NULL").drop("n")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        close, gain = rows["close"].to_numpy(), rows["gain"].to_numpy()
        best = np.zeros(len(rows))
        for n in windows:
            low, high = rows[f"lo_{n}"].to_numpy(), rows[f"hi_{n}"].to_numpy()
            buy = shifted_scores(np.stack([close <= low * (1 + b / 100) for b in buys]), gain > 0)
            sell = shifted_scores(np.stack([close >= high * (1 - s / 100) for s in sells]), gain < 0)
            best = np.fmax(best, (buy + sell) / 2)
        found = [] if len(rows) < 2 else [(rows["ticker"].iloc[0], len(rows), best[0], best[1:].mean(), (best[1:] >= best[0]).mean())]
        return pd.DataFrame(found, columns=["ticker", "bars", "best_score", "chance_score", "p_value"])

    return wide.groupBy("ticker").applyInPandas(compare, "ticker string, bars long, best_score double, chance_score double, p_value double")
