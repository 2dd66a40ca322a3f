"""Daily views: labels, the mart, sizing, alerts and the bar-level tables they start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import cards
from ..operators import signals, sizing
from ..sources import bars as bar_ops
from . import inputs


def clean_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated bars: one per (ticker, date) with a positive close, the latest load winning."""
    return inputs.clean(spark, base_dir)


def bar_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows that validation rejects (bad close) or that a later valid row supersedes."""
    return bar_ops.bar_quarantine(inputs.price_bars(spark, base_dir))


def stage_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine bar columns of every stored row, unfiltered."""
    return bar_ops.stage_bars(inputs.price_bars(spark, base_dir))


def mark_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row flagged processed for downstream steps."""
    return bar_ops.mark_processed(inputs.price_bars(spark, base_dir))


def high_water_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last stored date and row count per ticker, the mark the next load starts from."""
    return bar_ops.high_water_marks(inputs.price_bars(spark, base_dir))


def history_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date span, ticker count and bar count of the clean history, for captions."""
    return bar_ops.history_period(inputs.clean(spark, base_dir, columns=inputs.CLOSE_ONLY))


def ticker_bar_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker quality counts: bad closes, repeated keys, high below low, gaps."""
    return bar_ops.ticker_bar_quality(inputs.price_bars(spark, base_dir))


def lagging_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist tickers with no clean bar on the latest date, and how far behind they are."""
    return bar_ops.lagging_tickers(inputs.watchlist(spark, base_dir),
                                   inputs.clean(spark, base_dir, columns=inputs.CLOSE_ONLY))


def exploration_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min and max close per ticker over its stored calendar window back from the latest date."""
    w = inputs.windows(spark, base_dir)
    return signals.exploration_range(inputs.recent_clean(inputs.price_bars(spark, base_dir), w,
                                                         columns=inputs.CLOSE_ONLY), w)


def bar_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean bar: daily change, seven-bar average and days back from the latest date."""
    return signals.bar_metrics(inputs.clean(spark, base_dir, columns=("close", "open")))


def recommendations(spark: SparkSession, base_dir: str, now=None, include_latest: bool = True) -> DataFrame:
    """Today's live label per ticker from where its latest close sits in its recent range."""
    w = inputs.windows(spark, base_dir)
    recent = inputs.recent_clean(inputs.price_bars(spark, base_dir), w, extra_days=0 if include_latest else 1,
                                 columns=inputs.CLOSE_ONLY)
    return signals.recommendations(recent, w, inputs.thresholds(spark, base_dir), now, include_latest=include_latest)


def metrics_mart(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """The mart variant of the labels, with daily change, seven-bar average and side signals."""
    w = inputs.windows(spark, base_dir)
    raw = inputs.price_bars(spark, base_dir)
    return signals.metrics_mart(inputs.recent_clean(raw, w), w, inputs.thresholds(spark, base_dir), now,
                                history=bar_ops.clean_bars(raw, columns=inputs.CLOSE_ONLY))


def position_sizing(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Confidence, allocation and an example order for every labelled ticker."""
    return sizing.position_sizing(recommendations(spark, base_dir, now))


def total_allocation(spark: SparkSession, base_dir: str, total_cap: float | None = None) -> DataFrame:
    """Positions with an allocation, their total and the total under an optional cap."""
    return sizing.total_allocation(position_sizing(spark, base_dir), total_cap)


def recommendation_summary(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Run metadata of the labels: analysis date, tickers and counts per label class."""
    return signals.recommendation_summary(recommendations(spark, base_dir, now))


def daily_alerts(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """One alert card per labelled ticker with price details, targets and a footer."""
    return cards.daily_alerts(recommendations(spark, base_dir, now))


def alert_outbox(spark: SparkSession, base_dir: str, now=None, username: str = "Stock Alert Bot",
                 content: str | None = None) -> DataFrame:
    """The day's alert cards as webhook payloads (computed, not queued)."""
    recs = recommendations(spark, base_dir, now)
    if content is None:
        content = cards.daily_header()
    return cards.alert_outbox(cards.daily_alerts(recs), username=username, content=content)


def position_report(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Markdown allocation table of the day's positions, as ordered lines."""
    return cards.position_report(position_sizing(spark, base_dir, now))
