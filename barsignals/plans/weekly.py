"""Weekly views: the grid backtest and its derivatives, the strategy ledgers and the retuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import cards
from ..operators import backtest, confidence, params, portfolio
from ..session import checkpoint_dir
from ..sources.bars import history_period
from . import inputs


def _shared(df: DataFrame) -> DataFrame:
    """Materialize a result that several outputs derive from, in the shared checkpoint folder,
    so it is computed once and later stages do not replay its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return _shared(backtest.grid_backtest(inputs.histories(spark, base_dir)))


def grid_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """150 scored channel-band combinations per ticker with enough history."""
    return backtest.grid_backtest(inputs.histories(spark, base_dir))


def horizon_grid_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grid scored at every forward horizon (1, 3, 5, 10 and 14 bars)."""
    return backtest.horizon_grid_backtest(inputs.histories(spark, base_dir))


def signal_return_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean forward return and hit rate after each side's signals, per combination and horizon."""
    return backtest.signal_return_profile(inputs.histories(spark, base_dir))


def signal_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the 14-bar return after each side's signals."""
    return backtest.signal_return_quantiles(inputs.histories(spark, base_dir))


def forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean bar: forward percent returns over 1, 3, 5, 10 and 14 bars."""
    return backtest.forward_returns(inputs.histories(spark, base_dir))


def price_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean bar and window: min and max of the previous closes."""
    return backtest.price_channels(inputs.histories(spark, base_dir))


def parameter_sensitivity(spark: SparkSession, base_dir: str, fill_zero: bool = False) -> DataFrame:
    """Per ticker: mean score by window, by buy threshold and by sell threshold."""
    return backtest.parameter_sensitivity(grid_backtest(spark, base_dir), fill_zero)


def best_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's best combination by overall score, when positive."""
    return backtest.best_parameters(grid_backtest(spark, base_dir))


def retuning_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each ticker's best backtest score could be luck: compared with the same signals on returns from other days."""
    return confidence.retuning_confidence(inputs.histories(spark, base_dir))


def current_window_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score the window retuning treats as current for each ticker."""
    return params.current_window_score(_grid(spark, base_dir), inputs.windows(spark, base_dir))


def nearest_threshold_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score the threshold retuning treats as current: exact or nearest pair."""
    return params.nearest_threshold_score(_grid(spark, base_dir), inputs.thresholds(spark, base_dir))


def tune_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window changes the retuning would make (computed, not stored)."""
    return params.tune_windows(_grid(spark, base_dir), inputs.windows(spark, base_dir))


def tune_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold changes the retuning would make (computed, not stored)."""
    return params.tune_thresholds(_grid(spark, base_dir), inputs.thresholds(spark, base_dir))


def merge_window_changes(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """window_params as it would be after the window changes (computed, not stored)."""
    w = inputs.windows(spark, base_dir)
    changes = params.tune_windows(_grid(spark, base_dir), w, with_score=True)
    return params.merge_window_changes(w, changes, now)


def merge_threshold_changes(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """threshold_params as it would be after the threshold changes (computed, not stored)."""
    t = inputs.thresholds(spark, base_dir)
    changes = params.tune_thresholds(_grid(spark, base_dir), t, with_score=True)
    return params.merge_threshold_changes(t, changes, now)


def best_vs_current(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Best parameters beside the stored ones after retuning, flagging changed tickers."""
    grid = _grid(spark, base_dir)
    w = inputs.windows(spark, base_dir)
    t = inputs.thresholds(spark, base_dir)
    wc = params.tune_windows(grid, w, with_score=True)
    tc = params.tune_thresholds(grid, t, with_score=True)
    return params.best_vs_current(backtest.best_parameters(grid), params.merge_window_changes(w, wc, now),
                                  params.merge_threshold_changes(t, tc, now), wc, tc)


def backtest_alerts(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """One weekly card per ticker with its best and current settings."""
    grid = _grid(spark, base_dir)
    w = inputs.windows(spark, base_dir)
    t = inputs.thresholds(spark, base_dir)
    wc = params.tune_windows(grid, w, with_score=True)
    tc = params.tune_thresholds(grid, t, with_score=True)
    best = backtest.best_parameters(grid)
    bvc = params.best_vs_current(best, params.merge_window_changes(w, wc, now),
                                 params.merge_threshold_changes(t, tc, now), wc, tc)
    return cards.backtest_alerts(bvc, best)


def strategy_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Breakout trading on five windows against buying every two weeks, per ticker."""
    return portfolio.strategy_comparison(inputs.histories(spark, base_dir))


def dca_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ledger of buying every two weeks, per ticker."""
    return portfolio.dca_ledger(inputs.histories(spark, base_dir))


def breakout_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ledger of breakout trading per ticker and window."""
    bars = inputs.histories(spark, base_dir)
    return portfolio.breakout_ledger(bars).select(*portfolio.LEDGER_COLUMNS)


def dividend_cash_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dividends that breakout trading and buying every two weeks would have received."""
    return portfolio.dividend_cash_flows(inputs.histories(spark, base_dir, ("close", "dividends")))


def deposit_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which bar each two-week deposit lands on (a forward as-of join)."""
    return portfolio.deposit_alignment(inputs.histories(spark, base_dir))


def strategy_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns per ticker: each breakout window plus the baseline."""
    return portfolio.strategy_returns(strategy_comparison(spark, base_dir))


def best_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker: the best breakout window and whether it beats the baseline."""
    return portfolio.best_strategy(strategy_comparison(spark, base_dir))


def comparison_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markdown table of breakout and baseline returns with a verdict per ticker."""
    comp = _shared(strategy_comparison(spark, base_dir))
    return cards.comparison_report(comp, portfolio.best_strategy(comp), history_period(inputs.clean(spark, base_dir, columns=())))


def weekly_report(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Weekly Markdown: best strategy, parameter changes and current settings."""
    grid = _grid(spark, base_dir)
    w = inputs.windows(spark, base_dir)
    t = inputs.thresholds(spark, base_dir)
    wc = params.tune_windows(grid, w, with_score=True)
    tc = params.tune_thresholds(grid, t, with_score=True)
    overview = params.param_overview(params.merge_window_changes(w, wc, now),
                                     params.merge_threshold_changes(t, tc, now))
    best = portfolio.best_strategy(_shared(strategy_comparison(spark, base_dir)))
    return cards.weekly_report(best, wc, tc, overview)
