"""Monthly views: stale parameter rows, their refresh, and the summary and report of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import cards
from ..operators import params
from . import inputs


def stale_params(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Parameter rows last updated in another calendar month than the run."""
    return params.stale_params(inputs.windows(spark, base_dir), inputs.thresholds(spark, base_dir), now)


def refresh_windows(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Monthly window rotation for stale rows (computed, not stored)."""
    return params.refresh_windows(inputs.windows(spark, base_dir), now)


def refresh_thresholds(spark: SparkSession, base_dir: str, now=None, seed=0) -> DataFrame:
    """Monthly threshold nudge for stale rows (computed, not stored)."""
    return params.refresh_thresholds(inputs.thresholds(spark, base_dir), now, seed)


def monthly_summary(spark: SparkSession, base_dir: str, now=None, seed=0) -> DataFrame:
    """One-row count of the monthly refreshes by kind and distinct tickers."""
    return params.monthly_summary(refresh_windows(spark, base_dir, now), refresh_thresholds(spark, base_dir, now, seed),
                                  now)


def refreshed_params(spark: SparkSession, base_dir: str, now=None, seed=0) -> DataFrame:
    """Settings after the refresh of the tickers it touched."""
    w = inputs.windows(spark, base_dir)
    t = inputs.thresholds(spark, base_dir)
    wu = params.refresh_windows(w, now)
    tu = params.refresh_thresholds(t, now, seed)
    return params.refreshed_params(params.upsert(w, wu), params.upsert(t, tu), wu, tu)


def monthly_report(spark: SparkSession, base_dir: str, now=None, seed=0) -> DataFrame:
    """Monthly Markdown listing refreshed tickers and their new settings."""
    return cards.monthly_report(refreshed_params(spark, base_dir, now, seed), params.month_label(now))


def param_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored window and thresholds side by side, ordered by ticker."""
    return params.param_overview(inputs.windows(spark, base_dir), inputs.thresholds(spark, base_dir))


def seed_params(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """Default parameter rows for watchlist tickers without one (computed, not stored)."""
    return params.seed_params(inputs.watchlist(spark, base_dir), inputs.windows(spark, base_dir),
                              inputs.thresholds(spark, base_dir), now)
