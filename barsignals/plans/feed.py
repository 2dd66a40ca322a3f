"""Feed views: the ingest plan, the watchlist scan of the landing feed and its daily coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import ingest
from . import inputs


def ingest_plan(spark: SparkSession, base_dir: str, today=None) -> DataFrame:
    """Per watchlist ticker: whether and from which date to load bars."""
    return ingest.ingest_plan(inputs.watchlist(spark, base_dir), inputs.price_bars(spark, base_dir), today)


def watchlist_feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows of watchlist tickers, unchanged."""
    return ingest.watchlist_feed_scan(inputs.landed(spark, base_dir), inputs.watchlist(spark, base_dir))


def feed_coverage_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed date: approximate distinct tickers and exact rows."""
    return ingest.feed_coverage_daily(inputs.landed(spark, base_dir))
