"""Daily labels: where each ticker's latest close sits in its recent calendar-day range.

Plan shape: clean bars (already bounded to the tail the largest window can reach,
see `plans.inputs.recent_clean`), the table's latest date as a scalar subquery (run
once, used as a value), a left join to the small parameter tables and one
`groupBy('ticker')` with conditional min / max. Nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.labels import (PROFILES, TargetProfile, buy_signal, label_side, recommendation_label, sell_signal,
                                target_columns)
from ..functions.numbers import fixed, pct_change, shortest
from ..sources.bars import CLEAN_BARS_SQL, latest_date

# DuckDB oracle of the live labels over price_bars, window_params and threshold_params.
RECOMMENDATIONS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
p AS (
  SELECT b.*, (SELECT max(date) FROM clean_bars) AS latest, coalesce(w.window_size, 30) AS window_size,
         coalesce(t.buy_threshold, 5.0) AS buy_threshold, coalesce(t.sell_threshold, 5.0) AS sell_threshold
  FROM clean_bars b
  LEFT JOIN window_params w USING (ticker) LEFT JOIN threshold_params t USING (ticker)
),
g AS (
  SELECT ticker, window_size, buy_threshold, sell_threshold, latest AS date,
         min(close) FILTER (WHERE latest - date < window_size) AS lo,
         max(close) FILTER (WHERE latest - date < window_size) AS hi,
         max(close) FILTER (WHERE date = latest) AS close
  FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE date = latest) > 0
),
s AS (
  SELECT ticker, date, close, lo AS exploration_min, hi AS exploration_max,
         CAST(window_size AS INTEGER) AS window_size, buy_threshold, sell_threshold,
         (close / lo - 1) * 100 AS price_vs_min, (close / hi - 1) * 100 AS price_vs_max,
         lo * 0.995::DOUBLE AS buy_strong, lo AS buy_medium, lo * 1.005::DOUBLE AS buy_weak,
         hi * 1.005::DOUBLE AS sell_strong, hi AS sell_medium, hi * 0.95::DOUBLE AS sell_weak
  FROM g
)
SELECT *,
  CASE WHEN close < buy_strong THEN 'STRONG BUY ' || ticker || ' (0.5% below exploration min)'
       WHEN close <= buy_medium THEN 'MEDIUM BUY ' || ticker || ' (At exploration min)'
       WHEN close <= buy_weak THEN 'WEAK BUY ' || ticker || ' (0.5% above exploration min)'
       WHEN close > sell_strong THEN 'STRONG SELL ' || ticker || ' (0.5% above exploration max)'
       WHEN close >= sell_medium THEN 'MEDIUM SELL ' || ticker || ' (At exploration max)'
       WHEN close >= sell_weak THEN 'WEAK SELL ' || ticker || ' (0.5% below exploration max)'
       WHEN abs(price_vs_min) < 0.1 THEN 'WATCH ' || ticker || ' - APPROACHING BUY POINT'
       WHEN abs(price_vs_max) < 0.1 THEN 'WATCH ' || ticker || ' - APPROACHING SELL POINT'
       ELSE 'HOLD ' || ticker END AS recommendation,
  'Analysis based on ' || window_size || '-day exploration window. Buy threshold: ' || buy_threshold
    || '%, Sell threshold: ' || sell_threshold || '%. Current price relative to min: '
    || printf('%.2f', price_vs_min) || '%, to max: ' || printf('%.2f', price_vs_max) || '%.' AS notes,
  date AS analysis_date,
  TIMESTAMP '2024-06-29 09:00:00' AS last_updated
FROM s
"""

RECOMMENDATION_SUMMARY_SQL = f"""
WITH r AS ({RECOMMENDATIONS_SQL})
SELECT max(analysis_date) AS analysis_date, count(DISTINCT ticker) AS tickers,
  count(*) FILTER (WHERE split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
                   AND split_part(recommendation, ' ', 2) = 'BUY') AS buy_count,
  count(*) FILTER (WHERE split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
                   AND split_part(recommendation, ' ', 2) = 'SELL') AS sell_count,
  count(*) FILTER (WHERE split_part(recommendation, ' ', 1) = 'WATCH') AS watch_count,
  count(*) FILTER (WHERE NOT (split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
                   AND split_part(recommendation, ' ', 2) IN ('BUY', 'SELL'))
                   AND split_part(recommendation, ' ', 1) <> 'WATCH') AS hold_count
FROM r
"""

# DuckDB oracle of the mart variant.
METRICS_MART_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
a AS (
  SELECT ticker, date, close, open,
         avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7
  FROM clean_bars
),
p AS (
  SELECT b.*, (SELECT max(date) FROM clean_bars) AS latest, coalesce(w.window_size, 30) AS window_size,
         coalesce(t.buy_threshold, 5.0) AS buy_threshold, coalesce(t.sell_threshold, 5.0) AS sell_threshold
  FROM clean_bars b
  LEFT JOIN window_params w USING (ticker) LEFT JOIN threshold_params t USING (ticker)
),
g AS (
  SELECT ticker, window_size, buy_threshold, sell_threshold, latest AS date,
         min(close) FILTER (WHERE latest - date <= window_size) AS lo,
         max(close) FILTER (WHERE latest - date <= window_size) AS hi
  FROM p GROUP BY ALL HAVING count(*) FILTER (WHERE date = latest) > 0
),
s AS (
  SELECT g.ticker, g.date, a.close,
         CASE WHEN a.open IS NULL OR a.open = 0 THEN NULL ELSE (a.close - a.open) / a.open * 100 END
           AS daily_change_pct,
         a.avg7 AS rolling_7d_avg,
         CAST(window_size AS INTEGER) AS window_size, buy_threshold, sell_threshold,
         lo AS min_exploration, hi AS max_exploration,
         (a.close / lo - 1) * 100 AS price_vs_min, (a.close / hi - 1) * 100 AS price_vs_max,
         lo * 0.995::DOUBLE AS buy_strong, lo * 0.9975::DOUBLE AS buy_medium, lo * 1.0025::DOUBLE AS buy_weak,
         hi * 1.005::DOUBLE AS sell_strong, hi * 1.0025::DOUBLE AS sell_medium, hi * 0.9975::DOUBLE AS sell_weak
  FROM g JOIN a ON a.ticker = g.ticker AND a.date = g.date
)
SELECT *,
  CASE WHEN close < buy_strong THEN 'STRONG_BUY' WHEN close <= buy_medium THEN 'MEDIUM_BUY'
       WHEN close <= buy_weak THEN 'WEAK_BUY' END AS buy_signal,
  CASE WHEN close > sell_strong THEN 'STRONG_SELL' WHEN close >= sell_medium THEN 'MEDIUM_SELL'
       WHEN close >= sell_weak THEN 'WEAK_SELL' END AS sell_signal,
  CASE WHEN close < buy_strong THEN 'STRONG BUY ' || ticker || ' (>0.5% below exploration min)'
       WHEN close <= buy_medium THEN 'MEDIUM BUY ' || ticker || ' (At exploration min)'
       WHEN close <= buy_weak THEN 'WEAK BUY ' || ticker || ' (0.5% above exploration min)'
       WHEN close > sell_strong THEN 'STRONG SELL ' || ticker || ' (>0.5% above exploration max)'
       WHEN close >= sell_medium THEN 'MEDIUM SELL ' || ticker || ' (At exploration max)'
       WHEN close >= sell_weak THEN 'WEAK SELL ' || ticker || ' (0.5% below exploration max)'
       WHEN abs(price_vs_min) < 0.1 THEN 'WATCH ' || ticker || ' - APPROACHING BUY POINT'
       WHEN abs(price_vs_max) < 0.1 THEN 'WATCH ' || ticker || ' - APPROACHING SELL POINT'
       ELSE 'HOLD ' || ticker END AS recommendation,
  'Analysis based on ' || window_size || '-day window. Buy threshold: ' || buy_threshold
    || '%, Sell threshold: ' || sell_threshold || '%. Current price relative to min: '
    || printf('%.2f', price_vs_min) || '%, to max: ' || printf('%.2f', price_vs_max) || '%.' AS notes,
  DATE '2024-06-29' AS analysis_date,
  TIMESTAMP '2024-06-29 09:00:00' AS last_updated
FROM s
"""

EXPLORATION_RANGE_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL})
SELECT b.ticker, CAST(coalesce(w.window_size, 30) AS INTEGER) AS window_size,
       min(close) AS exploration_min, max(close) AS exploration_max, count(*) AS bar_count
FROM clean_bars b LEFT JOIN window_params w USING (ticker)
WHERE (SELECT max(date) FROM clean_bars) - b.date < coalesce(w.window_size, 30)
GROUP BY ALL
"""

BAR_METRICS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL})
SELECT ticker, date, close,
       CASE WHEN open IS NULL OR open = 0 THEN NULL ELSE (close - open) / open * 100 END AS daily_change_pct,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_7d_avg,
       CAST((SELECT max(date) FROM clean_bars) - date AS INTEGER) AS days_from_latest
FROM clean_bars
"""


def attach_window(df: DataFrame, windows: DataFrame | None, default: int = config.DEFAULT_WINDOW) -> DataFrame:
    """Left-join each ticker's stored window (default when absent) as `window_size`."""
    if windows is None:
        return df.withColumn("window_size", F.lit(default).cast("int"))
    w = windows.select("ticker", F.col("window_size").alias("_ws"))
    return df.join(w, "ticker", "left").withColumn(
        "window_size", F.coalesce(F.col("_ws"), F.lit(default)).cast("int")
    ).drop("_ws")


def attach_thresholds(df: DataFrame, thresholds: DataFrame | None,
                      buy: float = config.DEFAULT_BUY_THRESHOLD,
                      sell: float = config.DEFAULT_SELL_THRESHOLD) -> DataFrame:
    """Left-join each ticker's stored buy and sell thresholds (defaults when absent)."""
    if thresholds is None:
        return df.withColumn("buy_threshold", F.lit(float(buy))).withColumn("sell_threshold", F.lit(float(sell)))
    t = thresholds.select("ticker", F.col("buy_threshold").alias("_b"), F.col("sell_threshold").alias("_s"))
    return (
        df.join(t, "ticker", "left")
        .withColumn("buy_threshold", F.coalesce(F.col("_b"), F.lit(float(buy))))
        .withColumn("sell_threshold", F.coalesce(F.col("_s"), F.lit(float(sell))))
        .drop("_b", "_s")
    )


def exploration_window(bars: DataFrame, windows: DataFrame | None, inclusive: bool = False,
                       default_window: int = config.DEFAULT_WINDOW, include_latest: bool = True) -> DataFrame:
    """Bars inside each ticker's own calendar window back from the table's latest date.

    Adds latest_date, window_size, age (days back from the latest date) and in_window: ages
    0 .. window - 1 (0 .. window when `inclusive`). With `include_latest=False` the window is
    shifted back one day (ages 1 .. window), so the latest close is compared with a range that
    does not contain it. Bars older than the largest window of any ticker are dropped before
    the join.
    """
    shift = 0 if include_latest else 1
    latest = latest_date(bars).scalar()
    widest = F.lit(default_window)
    if windows is not None:
        widest = F.greatest(F.coalesce(windows.agg(F.max("window_size")).scalar(), widest), widest)
    near = (
        bars.withColumn("latest_date", latest)
        .withColumn("age", F.datediff(F.col("latest_date"), F.col("date")))
        .filter(F.col("age") <= widest + F.lit(shift))
    )
    near = attach_window(near, windows, default_window)
    age = F.col("age") - F.lit(shift)
    in_win = (age >= 0) & ((age <= F.col("window_size")) if inclusive else (age < F.col("window_size")))
    return near.withColumn("in_window", in_win)


def exploration_range(bars: DataFrame, windows: DataFrame | None, inclusive: bool = False,
                      default_window: int = config.DEFAULT_WINDOW) -> DataFrame:
    """Min and max close and bar count per ticker over its window; tickers with no bar inside give no row."""
    near = exploration_window(bars, windows, inclusive, default_window).filter("in_window")
    return near.groupBy("ticker", "window_size").agg(
        F.min("close").alias("exploration_min"),
        F.max("close").alias("exploration_max"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def _latest_with_range(bars, windows, inclusive, default_window, include_latest=True):
    near = exploration_window(bars, windows, inclusive, default_window, include_latest)
    is_latest = F.col("date") == F.col("latest_date")
    return (
        near.groupBy("ticker", "window_size", "latest_date")
        .agg(
            F.min(F.when(F.col("in_window"), F.col("close"))).alias("lo"),
            F.max(F.when(F.col("in_window"), F.col("close"))).alias("hi"),
            F.max(F.when(is_latest, F.col("close"))).alias("close"),
            F.max(F.when(is_latest, F.col("open") if "open" in bars.columns else F.lit(None).cast("double")))
            .alias("open"),
            F.max(is_latest).alias("has_latest"),
        )
        .filter(F.col("has_latest"))
        .withColumnRenamed("latest_date", "date")
    )


def now_value(now=None) -> _dt.datetime:
    """The run clock as a datetime: the given value (datetime or ISO text) or the default run time."""
    now = now or config.DEFAULT_NOW
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now)
    if isinstance(now, _dt.date) and not isinstance(now, _dt.datetime):
        now = _dt.datetime.combine(now, _dt.time())
    return now


def ntz_literal(value: _dt.datetime):
    """A TIMESTAMP_NTZ literal from wall-clock text, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def now_column(now=None):
    return ntz_literal(now_value(now))


def recommendations(bars: DataFrame, windows: DataFrame | None = None, thresholds: DataFrame | None = None,
                    now=None, default_window: int = config.DEFAULT_WINDOW, include_latest: bool = True,
                    profile: TargetProfile = PROFILES["live"]) -> DataFrame:
    """Live label per ticker with a bar on the table's latest date.

    `profile` holds the target multipliers and texts (the live rule set by default);
    `include_latest=False` compares the latest close with the range of the days before it.
    """
    base = attach_thresholds(
        _latest_with_range(bars, windows, profile.range_inclusive, default_window, include_latest), thresholds)
    lo, hi = F.col("lo"), F.col("hi")
    staged = base.select(
        "ticker", "date", "close",
        lo.alias("exploration_min"), hi.alias("exploration_max"),
        "window_size", "buy_threshold", "sell_threshold",
        pct_change("close", lo).alias("price_vs_min"),
        pct_change("close", hi).alias("price_vs_max"),
        *target_columns(lo, hi, profile),
    )
    notes = F.concat(
        F.lit("Analysis based on "), F.col("window_size").cast("string"),
        F.lit("-day exploration window. Buy threshold: "), shortest("buy_threshold"),
        F.lit("%, Sell threshold: "), shortest("sell_threshold"),
        F.lit("%. Current price relative to min: "), fixed("price_vs_min", 2),
        F.lit("%, to max: "), fixed("price_vs_max", 2), F.lit("%."),
    )
    return staged.select(
        *staged.columns,
        recommendation_label(profile).alias("recommendation"),
        notes.alias("notes"),
        F.col("date").alias("analysis_date"),
        now_column(now).alias("last_updated"),
    )


def daily_change_pct(close="close", open_="open"):
    """(close - open) / open * 100; NULL when open is NULL or zero."""
    return F.try_divide(F.col(close) - F.col(open_), F.col(open_)) * F.lit(100.0)


def bar_metrics(bars: DataFrame) -> DataFrame:
    """Per clean bar: daily change, seven-bar moving average and days back from the latest date."""
    w = Window.partitionBy("ticker").orderBy("date")
    return (
        bars.withColumn("latest_date", latest_date(bars).scalar())
        .select(
            "ticker", "date", "close",
            daily_change_pct().alias("daily_change_pct"),
            F.avg("close").over(w.rowsBetween(-6, 0)).alias("rolling_7d_avg"),
            F.datediff(F.col("latest_date"), F.col("date")).alias("days_from_latest"),
        )
    )


def _seven_bar_average(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-6, 0)
    return df.select(
        "ticker", "date",
        F.avg("close").over(w).alias("rolling_7d_avg"),
        F.count(F.lit(1)).over(w).alias("_n7"),
    )


def latest_seven_bar_average(bars: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Seven-bar average close of each ticker's bar on the table's latest date.

    `bars` may be only the recent tail of the clean history. Tickers whose tail holds fewer
    than seven bars up to the latest date (new listings, or a long halt) are recomputed from
    `history`, restricted to those tickers by a semi join, so the result equals a window over
    the whole history while normally reading only the tail.
    """
    latest = latest_date(bars).scalar()
    tail = _seven_bar_average(bars).filter(F.col("date") == latest)
    if history is None or history is bars:
        return tail.select("ticker", "date", "rolling_7d_avg")
    short = tail.filter(F.col("_n7") < 7).select("ticker")
    if short.isEmpty():
        return tail.select("ticker", "date", "rolling_7d_avg")
    redo = (
        _seven_bar_average(history.join(short, "ticker", "left_semi"))
        .filter(F.col("date") == latest)
    )
    return (
        tail.filter(F.col("_n7") >= 7).select("ticker", "date", "rolling_7d_avg")
        .unionByName(redo.select("ticker", "date", "rolling_7d_avg"))
    )


def metrics_mart(bars: DataFrame, windows: DataFrame | None = None, thresholds: DataFrame | None = None,
                 now=None, default_window: int = config.DEFAULT_WINDOW,
                 history: DataFrame | None = None, include_latest: bool = True,
                 profile: TargetProfile = PROFILES["mart"]) -> DataFrame:
    """Mart variant of the labels, with daily change, seven-bar average and separate side signals.

    `bars` must hold every clean bar within the largest window of the latest date; `history`
    (default `bars`) is the whole clean table, read only for tickers with a short recent tail.
    """
    now_py = now_value(now)
    base = attach_thresholds(
        _latest_with_range(bars, windows, profile.range_inclusive, default_window, include_latest), thresholds)
    avg7 = latest_seven_bar_average(bars, history).withColumnRenamed("date", "_d").withColumnRenamed("ticker", "_t")
    lo, hi = F.col("lo"), F.col("hi")
    staged = base.join(avg7, (F.col("ticker") == F.col("_t")) & (F.col("date") == F.col("_d")), "left").select(
        "ticker", "date", "close",
        daily_change_pct().alias("daily_change_pct"),
        "rolling_7d_avg", "window_size", "buy_threshold", "sell_threshold",
        lo.alias("min_exploration"), hi.alias("max_exploration"),
        pct_change("close", lo).alias("price_vs_min"),
        pct_change("close", hi).alias("price_vs_max"),
        *target_columns(lo, hi, profile),
    )
    notes = F.concat(
        F.lit("Analysis based on "), F.col("window_size").cast("string"),
        F.lit("-day window. Buy threshold: "), shortest("buy_threshold"),
        F.lit("%, Sell threshold: "), shortest("sell_threshold"),
        F.lit("%. Current price relative to min: "), fixed("price_vs_min", 2),
        F.lit("%, to max: "), fixed("price_vs_max", 2), F.lit("%."),
    )
    return staged.select(
        *staged.columns,
        buy_signal().alias("buy_signal"),
        sell_signal().alias("sell_signal"),
        recommendation_label(profile).alias("recommendation"),
        notes.alias("notes"),
        F.lit(now_py.date()).alias("analysis_date"),
        now_column(now_py).alias("last_updated"),
    )


def recommendation_summary(recs: DataFrame) -> DataFrame:
    """One row: analysis date, tickers analysed and label counts by class (leading words, case-sensitive)."""
    side = label_side()
    return recs.agg(
        F.max("analysis_date").alias("analysis_date"),
        F.countDistinct("ticker").alias("tickers"),
        F.count_if(side == "BUY").alias("buy_count"),
        F.count_if(side == "SELL").alias("sell_count"),
        F.count_if(side == "WATCH").alias("watch_count"),
        F.count_if(side == "HOLD").alias("hold_count"),
    )
