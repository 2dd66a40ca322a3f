"""Which tickers the results of the jobs leave out, and results that hold none at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config

RESULTS = ("recommendations", "grid_backtest", "strategy_comparison")


def left_out_tickers(raw: DataFrame, clean: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row per (result, ticker) left out for lack of bars, and one with a null ticker for an empty result."""
    own = clean.groupBy("ticker").agg(F.count("*").alias("bars"), F.max("date").alias("last_date"))
    tickers = watchlist.select("ticker").union(raw.select("ticker")).distinct()
    known = tickers.join(own, "ticker", "left").withColumn("bars", F.coalesce("bars", F.lit(0)))
    latest = own.agg(F.max("last_date")).first()[0]
    current = F.col("last_date").eqNullSafe(F.lit(latest).cast("date")) & (F.col("bars") > 0)
    enough = F.array(current, F.col("bars") >= config.BACKTEST_MIN_BARS, F.col("bars") >= config.COMPARISON_MIN_BARS)
    held = known.select("*", F.explode(F.arrays_zip(F.array(*map(F.lit, RESULTS)).alias("result"), enough.alias("held"))).alias("r"))
    held = held.select("r.result", "r.held", "ticker", "bars", "last_date")
    short = F.when(F.col("result") == "recommendations", "no current bar").otherwise("too few bars")
    missing = held.filter("NOT held").select("result", "ticker", F.when(F.col("bars") == 0, "no bars").otherwise(short).alias("reason"),
                                             "bars", "last_date")
    names = clean.sparkSession.createDataFrame([(name,) for name in RESULTS], "result string")
    empty = names.join(held.filter("held").select("result").distinct(), "result", "left_anti")
    return missing.unionByName(empty.select("result", F.lit("no result").alias("reason")), allowMissingColumns=True)


def feed_days(landed: DataFrame, delivery: str) -> DataFrame:
    """A summary of one delivery per bar date: a sketch of its distinct tickers (HyperLogLog) and its row count."""
    return landed.groupBy("date").agg(F.hll_sketch_agg("ticker", 12).alias("tickers"), F.count("*").alias("rows")).select(
        "date", "tickers", "rows", F.array(F.lit(delivery)).alias("deliveries"), F.date_format("date", "yyyyMM").cast("int").alias("month"))


def merged_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Stored summaries of the months that a delivery touches, with the delivery added to its dates unless they hold it already."""
    new = days.select("date", *[F.col(c).alias(f"new_{c}") for c in ("tickers", "rows", "deliveries", "month")])
    held = stored.join(days.select("month").distinct(), "month", "left_semi").join(new, "date", "full")
    only_old = F.col("new_rows").isNull() | F.arrays_overlap("deliveries", "new_deliveries")
    merge = lambda name, both: F.when(F.col("rows").isNull(), F.col(f"new_{name}")).when(only_old, F.col(name)).otherwise(both).alias(name)
    return held.select("date", merge("tickers", F.hll_union("tickers", "new_tickers")), merge("rows", F.col("rows") + F.col("new_rows")),
                       merge("deliveries", F.concat("deliveries", "new_deliveries")), F.coalesce("month", "new_month").alias("month"))


def feed_coverage_rollup(days: DataFrame) -> DataFrame:
    """Approximate distinct tickers (about 2 % off), exact dates and rows per week and month, from daily summaries alone."""
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("date", name).alias("start")) for name in ("week", "month")])
    return days.select("tickers", "rows", F.inline(periods)).groupBy("period", "start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("tickers"), F.count("*").alias("days"), F.sum("rows").alias("rows"))
