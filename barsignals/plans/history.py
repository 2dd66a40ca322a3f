"""History views: labels as of every past date, breadth per date, the band signal log and
walk-forward retuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history, review
from ..sources.tables import read_table
from . import inputs


def recommendation_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live labels as of every past trading date."""
    return history.recommendation_backfill(inputs.histories(spark, base_dir),
                                           inputs.windows(spark, base_dir))


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trading date: how many tickers sit in each label class."""
    return history.market_breadth(recommendation_backfill(spark, base_dir))


def band_signal_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bar where the stored parameters give a band buy or sell signal."""
    return history.band_signal_log(inputs.histories(spark, base_dir),
                                   inputs.windows(spark, base_dir),
                                   inputs.thresholds(spark, base_dir))


def walk_forward_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each year: the best combination on prior bars and its score on that year."""
    return history.walk_forward_tuning(inputs.histories(spark, base_dir))


def label_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates where a ticker's label class changes, with the length of the run that ended."""
    return history.label_transitions(recommendation_backfill(spark, base_dir))


def allocation_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One portfolio that has followed the daily allocations: return, value and drawdown per date."""
    return review.allocation_backtest(recommendation_backfill(spark, base_dir))


def threshold_drift(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    """How far monthly nudges have moved each ticker's thresholds since its last retuning."""
    return review.threshold_drift(read_table(spark, base_dir, "threshold_log"), now)


def retuning_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether past automated threshold changes scored better than the pairs they replaced."""
    return review.retuning_review(read_table(spark, base_dir, "threshold_log"), inputs.histories(spark, base_dir),
                                  inputs.windows(spark, base_dir))
