"""Shared inputs of the jobs: the stored tables and the clean bars derived from them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..sources import bars as bar_ops
from ..sources.bars import bars_since, clean_bars, latest_valid_date
from ..sources.tables import read_table


def price_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_bars")


def clean(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Clean bars of the stored table; `columns` limits the bar columns read (all by default)."""
    return clean_bars(price_bars(spark, base_dir), columns=columns)


def histories(spark: SparkSession, base_dir: str, columns=("close",)) -> DataFrame:
    """Clean bars of the stored table, each ticker's in one partition of bounded size."""
    return bar_ops.histories(price_bars(spark, base_dir), columns)


# Bar columns the price-only analyses read (backtest, ledgers, channels, history views).
CLOSE_ONLY = ("close",)


def windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "window_params")


def thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "threshold_params")


def watchlist(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watchlist")


def landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_bars")


def lookback_start(raw: DataFrame, window_table: DataFrame | None,
                   default_window: int = config.DEFAULT_WINDOW, extra_days: int = 0,
                   latest_hint: _dt.date | None = None) -> _dt.date | None:
    """Earliest date any ticker's labelling window can reach back from the latest clean date.

    Two scalar aggregates (the latest valid date and the largest stored window) become a
    literal scan bound, so the labelling jobs read only the tail of the bar history.
    """
    latest = latest_valid_date(raw, latest_hint)
    if latest is None:
        return None
    widest = default_window
    if window_table is not None:
        row = window_table.agg(F.max("window_size").alias("m")).first()
        if row and row["m"] is not None:
            widest = max(widest, int(row["m"]))
    return latest - _dt.timedelta(days=widest + extra_days)


def recent_clean(raw: DataFrame, window_table: DataFrame | None, extra_days: int = 0,
                 columns=("close", "open"), latest_hint: _dt.date | None = None) -> DataFrame:
    """Clean bars within the largest labelling window (plus `extra_days`) of the latest clean date.

    `latest_hint`, the newest stored date of any row (e.g. from the high-water marks), lets the
    latest clean date be found by reading only recent data.
    """
    start = lookback_start(raw, window_table, extra_days=extra_days, latest_hint=latest_hint)
    return clean_bars(bars_since(raw, start), columns=columns)
