"""Per-ticker parameters: retuning from the backtest grid, upserts, seeding and the monthly refresh.

All inputs here are small (one row per ticker, or 150 grid rows per ticker), and every
operator is a per-ticker aggregation or an equi-join on ticker. "First row" always
means first in (window, buy, sell) order, spelled out as a sort key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.numbers import fixed, shortest
from ..sources.tables import ordered_listing
from .backtest import GRID_BACKTEST_SQL
from .signals import now_column, now_value

SCORE_COLUMNS = ["buy_frequency", "sell_frequency", "buy_accuracy", "sell_accuracy", "avg_buy_return_14d",
                 "avg_sell_return_14d", "buy_performance", "sell_performance", "overall_performance"]

WINDOW_PARAM_COLUMNS = ["ticker", "window_size", "last_updated", "change_reason", "performance_score"]
THRESHOLD_PARAM_COLUMNS = ["ticker", "buy_threshold", "sell_threshold", "last_updated", "change_reason",
                           "performance_score"]

STALE_PARAMS_SQL = """
SELECT 'window' AS kind, ticker, last_updated FROM window_params
WHERE date_trunc('month', last_updated) <> TIMESTAMP '2024-06-01 00:00:00'
UNION ALL
SELECT 'threshold', ticker, last_updated FROM threshold_params
WHERE date_trunc('month', last_updated) <> TIMESTAMP '2024-06-01 00:00:00'
"""

REFRESH_WINDOWS_SQL = """
SELECT ticker, CAST([14, 30, 60, 90, 120, 180][6 % 6 + 1] AS INTEGER) AS window_size,
       TIMESTAMP '2024-06-29 09:00:00' AS last_updated, 'Monthly update for June 2024' AS change_reason,
       CAST(NULL AS DOUBLE) AS performance_score
FROM window_params WHERE date_trunc('month', last_updated) <> TIMESTAMP '2024-06-01 00:00:00'
"""

PARAM_OVERVIEW_SQL = """
SELECT w.ticker, w.window_size, t.buy_threshold, t.sell_threshold,
       w.last_updated AS last_updated_window, w.change_reason AS change_reason_window,
       w.performance_score AS performance_score_window,
       t.last_updated AS last_updated_threshold, t.change_reason AS change_reason_threshold,
       t.performance_score AS performance_score_threshold
FROM window_params w JOIN threshold_params t ON w.ticker = t.ticker
ORDER BY w.ticker
"""

SEED_PARAMS_SQL = """
SELECT w.ticker, 'window' AS kind, 30 AS window_size, CAST(NULL AS DOUBLE) AS buy_threshold,
       CAST(NULL AS DOUBLE) AS sell_threshold, TIMESTAMP '2024-06-29 09:00:00' AS last_updated,
       'Initial setting' AS change_reason, CAST(NULL AS DOUBLE) AS performance_score
FROM watchlist w WHERE w.ticker NOT IN (SELECT ticker FROM window_params)
UNION ALL
SELECT w.ticker, 'threshold', CAST(NULL AS INTEGER), 5.0, 5.0, TIMESTAMP '2024-06-29 09:00:00',
       'Initial threshold setting', CAST(NULL AS DOUBLE)
FROM watchlist w WHERE w.ticker NOT IN (SELECT ticker FROM threshold_params)
"""

MONTHLY_SUMMARY_SQL = """
WITH w AS (SELECT ticker FROM window_params
           WHERE date_trunc('month', last_updated) <> TIMESTAMP '2024-06-01 00:00:00'),
t AS (SELECT ticker FROM threshold_params
      WHERE date_trunc('month', last_updated) <> TIMESTAMP '2024-06-01 00:00:00')
SELECT 'June 2024' AS month, (SELECT count(*) FROM w) AS updated_windows_count,
       (SELECT count(*) FROM t) AS updated_thresholds_count,
       (SELECT count(*) FROM (SELECT ticker FROM w UNION SELECT ticker FROM t)) AS total_updated_count
"""


_FILLED_GRID_SQL = f"""
g AS ({GRID_BACKTEST_SQL}),
f AS (SELECT ticker, window_size, buy_threshold, sell_threshold, coalesce(overall_performance, 0) AS score FROM g)"""

CURRENT_WINDOW_SCORE_SQL = f"""
WITH {_FILLED_GRID_SQL},
c AS (SELECT DISTINCT f.ticker, CAST(coalesce(w.window_size, 30) AS INTEGER) AS window_size
      FROM f LEFT JOIN window_params w USING (ticker)),
m AS (SELECT c.ticker, c.window_size, f.score,
             row_number() OVER (PARTITION BY c.ticker ORDER BY f.buy_threshold, f.sell_threshold) AS rn
      FROM c JOIN f ON f.ticker = c.ticker AND f.window_size = c.window_size)
SELECT ticker, window_size, score AS current_score FROM m WHERE rn = 1
"""

NEAREST_THRESHOLD_SCORE_SQL = f"""
WITH {_FILLED_GRID_SQL},
c AS (SELECT DISTINCT f.ticker, coalesce(t.buy_threshold, 5.0) AS b, coalesce(t.sell_threshold, 5.0) AS s
      FROM f LEFT JOIN threshold_params t USING (ticker)),
d AS (SELECT c.ticker, c.b, c.s, f.window_size, f.buy_threshold AS mb, f.sell_threshold AS ms, f.score,
             abs(f.buy_threshold - c.b) + abs(f.sell_threshold - c.s) AS distance
      FROM c JOIN f USING (ticker)),
m AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY distance, window_size, mb, ms) AS rn FROM d)
SELECT ticker, b AS buy_threshold, s AS sell_threshold, window_size AS matched_window, mb AS matched_buy,
       ms AS matched_sell, distance, score AS current_score
FROM m WHERE rn = 1
"""

TUNE_WINDOWS_SQL = f"""
WITH cur AS ({CURRENT_WINDOW_SCORE_SQL}),
{_FILLED_GRID_SQL},
best AS (SELECT ticker, window_size AS bw, score AS bs,
                row_number() OVER (PARTITION BY ticker ORDER BY score DESC, window_size, buy_threshold,
                                   sell_threshold) AS rn FROM f),
j AS (SELECT c.ticker, c.window_size AS old_window, b.bw AS new_window, b.bs,
             CASE WHEN c.current_score > 0 THEN (b.bs - c.current_score) / c.current_score * 100
                  ELSE 'inf'::DOUBLE END AS improvement_pct
      FROM cur c JOIN best b USING (ticker) WHERE b.rn = 1 AND b.bs > 0)
SELECT ticker, old_window, CAST(new_window AS INTEGER) AS new_window, improvement_pct,
       'Automated change: ' || new_window || '-day window outperformed ' || old_window || '-day window by '
         || printf('%.1f', improvement_pct) || '%' AS reason
FROM j WHERE new_window <> old_window AND improvement_pct >= 20
"""

TUNE_THRESHOLDS_SQL = f"""
WITH cur AS ({NEAREST_THRESHOLD_SCORE_SQL}),
{_FILLED_GRID_SQL},
best AS (SELECT ticker, buy_threshold AS nb, sell_threshold AS ns, score AS bs,
                row_number() OVER (PARTITION BY ticker ORDER BY score DESC, window_size, buy_threshold,
                                   sell_threshold) AS rn FROM f),
j AS (SELECT c.ticker, c.buy_threshold AS ob, c.sell_threshold AS os, b.nb, b.ns,
             CASE WHEN c.current_score > 0 THEN (b.bs - c.current_score) / c.current_score * 100
                  ELSE 'inf'::DOUBLE END AS improvement_pct
      FROM cur c JOIN best b USING (ticker) WHERE b.rn = 1 AND b.bs > 0)
SELECT ticker, ob AS old_buy_threshold, os AS old_sell_threshold, nb AS new_buy_threshold,
       ns AS new_sell_threshold, improvement_pct,
       'Automated change: ' || nb || '%/' || ns || '% thresholds outperformed ' || ob || '%/' || os || '% by '
         || printf('%.1f', improvement_pct) || '%' AS reason
FROM j WHERE (nb <> ob OR ns <> os) AND improvement_pct >= 15
"""


def month_label(now=None) -> str:
    """'June 2024' style label of the run month."""
    return now_value(now).strftime("%B %Y")


def fill_scores(grid: DataFrame) -> DataFrame:
    """Grid with missing metrics read as 0, as the retuning and weekly reports use it."""
    present = [c for c in SCORE_COLUMNS if c in grid.columns]
    return grid.na.fill(0.0, subset=present)


def best_rows(filled: DataFrame) -> DataFrame:
    """Per ticker: the first row with the highest overall score (filled grid), as best_*."""
    key = F.struct(-F.col("overall_performance"), F.col("window_size"), F.col("buy_threshold"),
                   F.col("sell_threshold"))
    best = filled.groupBy("ticker").agg(
        F.min_by(F.struct("window_size", "buy_threshold", "sell_threshold", "overall_performance"), key).alias("b"))
    return best.select(
        "ticker",
        F.col("b.window_size").alias("best_window"), F.col("b.buy_threshold").alias("best_buy"),
        F.col("b.sell_threshold").alias("best_sell"), F.col("b.overall_performance").alias("best_score"),
    )


def current_windows(tickers: DataFrame, windows: DataFrame | None, default: int = config.DEFAULT_WINDOW):
    """tickers with their stored window, else the default, as `window_size`."""
    if windows is None:
        return tickers.withColumn("window_size", F.lit(default))
    w = windows.select("ticker", F.col("window_size").alias("_w"))
    return tickers.join(w, "ticker", "left").select(
        "ticker", F.coalesce(F.col("_w"), F.lit(default)).cast("int").alias("window_size"))


def current_thresholds(tickers: DataFrame, thresholds: DataFrame | None,
                       buy: float = config.DEFAULT_BUY_THRESHOLD, sell: float = config.DEFAULT_SELL_THRESHOLD):
    if thresholds is None:
        return tickers.withColumn("buy_threshold", F.lit(float(buy))).withColumn("sell_threshold", F.lit(float(sell)))
    t = thresholds.select("ticker", F.col("buy_threshold").alias("_b"), F.col("sell_threshold").alias("_s"))
    return tickers.join(t, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("_b"), F.lit(float(buy))).alias("buy_threshold"),
        F.coalesce(F.col("_s"), F.lit(float(sell))).alias("sell_threshold"),
    )


def current_window_score(grid: DataFrame, windows: DataFrame | None,
                         default: int = config.DEFAULT_WINDOW) -> DataFrame:
    """Score the window retuning treats as current: the first grid row with the stored window.

    Off-grid windows give no row.
    """
    filled = fill_scores(grid)
    cur = current_windows(filled.select("ticker").distinct(), windows, default)
    g = filled.select("ticker", F.col("window_size").alias("gw"), "buy_threshold", "sell_threshold",
                      "overall_performance")
    matched = cur.join(g, (cur.ticker == g.ticker) & (cur.window_size == g.gw)).drop(g.ticker)
    return matched.groupBy("ticker", "window_size").agg(
        F.min_by("overall_performance", F.struct("buy_threshold", "sell_threshold")).alias("current_score"))


def nearest_threshold_score(grid: DataFrame, thresholds: DataFrame | None,
                            buy: float = config.DEFAULT_BUY_THRESHOLD,
                            sell: float = config.DEFAULT_SELL_THRESHOLD) -> DataFrame:
    """Score the threshold retuning treats as current: the exact stored pair, else the nearest grid pair
    by |buy - b| + |sell - s|, first in (window, buy, sell) order on ties."""
    filled = fill_scores(grid)
    cur = current_thresholds(filled.select("ticker").distinct(), thresholds, buy, sell)
    g = filled.select("ticker", F.col("window_size").alias("mw"), F.col("buy_threshold").alias("mb"),
                      F.col("sell_threshold").alias("ms"), F.col("overall_performance").alias("score"))
    j = cur.join(g, "ticker")
    dist = F.abs(F.col("mb") - F.col("buy_threshold")) + F.abs(F.col("ms") - F.col("sell_threshold"))
    j = j.withColumn("distance", dist)
    best = j.groupBy("ticker", "buy_threshold", "sell_threshold").agg(
        F.min_by(F.struct("mw", "mb", "ms", "distance", "score"),
                 F.struct("distance", "mw", "mb", "ms")).alias("m"))
    return best.select(
        "ticker", "buy_threshold", "sell_threshold",
        F.col("m.mw").cast("int").alias("matched_window"), F.col("m.mb").alias("matched_buy"),
        F.col("m.ms").alias("matched_sell"), F.col("m.distance").alias("distance"),
        F.col("m.score").alias("current_score"),
    )


def improvement_pct(best: Column, current: Column) -> Column:
    """(best - current) / current * 100, +Infinity unless current > 0."""
    return F.when(current > 0, (best - current) / current * F.lit(100.0)).otherwise(F.lit(float("inf")))


def tune_windows(grid: DataFrame, windows: DataFrame | None, min_improvement_pct: float = config.WINDOW_MIN_IMPROVEMENT,
                 default: int = config.DEFAULT_WINDOW, with_score: bool = False) -> DataFrame:
    """Window changes: the best window where it differs from the stored one and improves enough.

    `with_score` adds `performance_score` (the best score) for the upsert.
    """
    best = best_rows(fill_scores(grid)).filter(F.col("best_score") > 0)
    cur = current_window_score(grid, windows, default)
    j = best.join(cur, "ticker")
    imp = improvement_pct(F.col("best_score"), F.col("current_score"))
    j = j.withColumn("improvement_pct", imp).filter(
        (F.col("best_window") != F.col("window_size")) & (F.col("improvement_pct") >= F.lit(float(min_improvement_pct))))
    reason = F.concat(
        F.lit("Automated change: "), F.col("best_window").cast("string"), F.lit("-day window outperformed "),
        F.col("window_size").cast("string"), F.lit("-day window by "), fixed("improvement_pct", 1), F.lit("%"),
    )
    cols = [
        "ticker", F.col("window_size").cast("int").alias("old_window"),
        F.col("best_window").cast("int").alias("new_window"), "improvement_pct", reason.alias("reason"),
    ]
    if with_score:
        cols.append(F.col("best_score").alias("performance_score"))
    return j.select(*cols)


def tune_thresholds(grid: DataFrame, thresholds: DataFrame | None,
                    min_improvement_pct: float = config.THRESHOLD_MIN_IMPROVEMENT,
                    buy: float = config.DEFAULT_BUY_THRESHOLD, sell: float = config.DEFAULT_SELL_THRESHOLD,
                    with_score: bool = False) -> DataFrame:
    """Threshold changes: the best pair where it differs from the stored pair and improves enough."""
    best = best_rows(fill_scores(grid)).filter(F.col("best_score") > 0)
    cur = nearest_threshold_score(grid, thresholds, buy, sell)
    j = best.join(cur, "ticker")
    j = j.withColumn("improvement_pct", improvement_pct(F.col("best_score"), F.col("current_score"))).filter(
        ((F.col("best_buy") != F.col("buy_threshold")) | (F.col("best_sell") != F.col("sell_threshold")))
        & (F.col("improvement_pct") >= F.lit(float(min_improvement_pct))))
    reason = F.concat(
        F.lit("Automated change: "), shortest("best_buy"), F.lit("%/"), shortest("best_sell"),
        F.lit("% thresholds outperformed "), shortest("buy_threshold"), F.lit("%/"), shortest("sell_threshold"),
        F.lit("% by "), fixed("improvement_pct", 1), F.lit("%"),
    )
    cols = [
        "ticker", F.col("buy_threshold").alias("old_buy_threshold"),
        F.col("sell_threshold").alias("old_sell_threshold"), F.col("best_buy").alias("new_buy_threshold"),
        F.col("best_sell").alias("new_sell_threshold"), "improvement_pct", reason.alias("reason"),
    ]
    if with_score:
        cols.append(F.col("best_score").alias("performance_score"))
    return j.select(*cols)


def upsert(table: DataFrame, updates: DataFrame, key: str = "ticker") -> DataFrame:
    """Insert or replace rows by key: the table without the updated keys, plus the updates."""
    return table.join(updates.select(key), key, "left_anti").unionByName(updates.select(*table.columns))


def window_changes_as_rows(changes: DataFrame, now=None) -> DataFrame:
    """Window retuning changes (with `performance_score`) as window_params rows stamped `now`."""
    return changes.select(
        "ticker", F.col("new_window").cast("int").alias("window_size"), now_column(now).alias("last_updated"),
        F.col("reason").alias("change_reason"), F.col("performance_score").cast("double").alias("performance_score"))


def threshold_changes_as_rows(changes: DataFrame, now=None) -> DataFrame:
    return changes.select(
        "ticker", F.col("new_buy_threshold").alias("buy_threshold"),
        F.col("new_sell_threshold").alias("sell_threshold"), now_column(now).alias("last_updated"),
        F.col("reason").alias("change_reason"), F.col("performance_score").cast("double").alias("performance_score"))


def merge_window_changes(windows: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    """window_params after upserting retuning changes (which must carry `performance_score`)."""
    return upsert(windows.select(*WINDOW_PARAM_COLUMNS), window_changes_as_rows(changes, now))


def merge_threshold_changes(thresholds: DataFrame, changes: DataFrame, now=None) -> DataFrame:
    return upsert(thresholds.select(*THRESHOLD_PARAM_COLUMNS), threshold_changes_as_rows(changes, now))


def seed_params(watchlist: DataFrame, windows: DataFrame, thresholds: DataFrame, now=None,
                window: int = config.DEFAULT_WINDOW, buy: float = config.DEFAULT_BUY_THRESHOLD,
                sell: float = config.DEFAULT_SELL_THRESHOLD) -> DataFrame:
    """Default rows for watchlist tickers without a stored window ('window') or thresholds ('threshold')."""
    nowc = now_column(now)
    tick = watchlist.select("ticker").distinct()
    w = tick.join(windows.select("ticker"), "ticker", "left_anti").select(
        "ticker", F.lit("window").alias("kind"), F.lit(window).cast("int").alias("window_size"),
        F.lit(None).cast("double").alias("buy_threshold"), F.lit(None).cast("double").alias("sell_threshold"),
        nowc.alias("last_updated"), F.lit("Initial setting").alias("change_reason"),
        F.lit(None).cast("double").alias("performance_score"))
    t = tick.join(thresholds.select("ticker"), "ticker", "left_anti").select(
        "ticker", F.lit("threshold").alias("kind"), F.lit(None).cast("int").alias("window_size"),
        F.lit(float(buy)).alias("buy_threshold"), F.lit(float(sell)).alias("sell_threshold"),
        nowc.alias("last_updated"), F.lit("Initial threshold setting").alias("change_reason"),
        F.lit(None).cast("double").alias("performance_score"))
    return w.unionByName(t)


def seeded_windows(seeds: DataFrame) -> DataFrame:
    return seeds.filter(F.col("kind") == "window").select(*WINDOW_PARAM_COLUMNS)


def seeded_thresholds(seeds: DataFrame) -> DataFrame:
    return seeds.filter(F.col("kind") == "threshold").select(*THRESHOLD_PARAM_COLUMNS)


def param_overview(windows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Stored window and thresholds side by side for tickers in both tables, ordered by ticker."""
    w = windows.select(
        "ticker", "window_size", F.col("last_updated").alias("last_updated_window"),
        F.col("change_reason").alias("change_reason_window"),
        F.col("performance_score").alias("performance_score_window"))
    t = thresholds.select(
        "ticker", "buy_threshold", "sell_threshold", F.col("last_updated").alias("last_updated_threshold"),
        F.col("change_reason").alias("change_reason_threshold"),
        F.col("performance_score").alias("performance_score_threshold"))
    return w.join(t, "ticker", "inner").select(
        "ticker", "window_size", "buy_threshold", "sell_threshold", "last_updated_window", "change_reason_window",
        "performance_score_window", "last_updated_threshold", "change_reason_threshold",
        "performance_score_threshold",
    ).transform(lambda df: ordered_listing(df, "ticker"))


def is_stale(now=None, column: str = "last_updated") -> Column:
    """True when last_updated falls in another calendar month than now (future months included)."""
    return F.trunc(F.col(column).cast("date"), "month") != F.lit(now_value(now).date().replace(day=1))


def stale_params(windows: DataFrame, thresholds: DataFrame, now=None) -> DataFrame:
    return (
        windows.filter(is_stale(now)).select(F.lit("window").alias("kind"), "ticker", "last_updated")
        .unionByName(thresholds.filter(is_stale(now)).select(F.lit("threshold").alias("kind"), "ticker",
                                                             "last_updated"))
    )


def refresh_windows(windows: DataFrame, now=None, options=config.MONTHLY_WINDOWS) -> DataFrame:
    """Stale rows get options[month % 6], a fresh stamp, a monthly reason and no score."""
    n = now_value(now)
    new = int(options[n.month % len(options)])
    return windows.filter(is_stale(n)).select(
        "ticker", F.lit(new).cast("int").alias("window_size"), now_column(n).alias("last_updated"),
        F.lit(f"Monthly update for {month_label(n)}").alias("change_reason"),
        F.lit(None).cast("double").alias("performance_score"))


def nudge(seed, side: str, now=None, max_nudge: float = config.THRESHOLD_MAX_NUDGE) -> Column:
    """Repeatable offset in [-max_nudge, max_nudge): from the md5 of seed, ticker, month and side."""
    n = now_value(now)
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("ticker"), F.lit(n.strftime("%Y-%m")), F.lit(side)))
    unit = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))
    return (unit - F.lit(0.5)) * F.lit(2.0 * max_nudge)


def refresh_thresholds(thresholds: DataFrame, now=None, seed=0, floor: float = config.THRESHOLD_FLOOR,
                       ceiling: float = config.THRESHOLD_CEILING,
                       max_nudge: float = config.THRESHOLD_MAX_NUDGE) -> DataFrame:
    """Stale rows move each threshold by a repeatable offset of at most `max_nudge`, kept in [floor, ceiling]."""
    n = now_value(now)

    def moved(c, side):
        return F.greatest(F.lit(float(floor)), F.least(F.lit(float(ceiling)), F.col(c) + nudge(seed, side, n, max_nudge)))

    return thresholds.filter(is_stale(n)).select(
        "ticker", moved("buy_threshold", "buy").alias("buy_threshold"),
        moved("sell_threshold", "sell").alias("sell_threshold"), now_column(n).alias("last_updated"),
        F.lit(f"Monthly update for {month_label(n)}").alias("change_reason"),
        F.lit(None).cast("double").alias("performance_score"))


def monthly_summary(window_updates: DataFrame, threshold_updates: DataFrame, now=None) -> DataFrame:
    """One row: run month, both update counts and the distinct tickers touched."""
    tagged = window_updates.select("ticker", F.lit(1).alias("w"), F.lit(0).alias("t")).unionByName(
        threshold_updates.select("ticker", F.lit(0).alias("w"), F.lit(1).alias("t")))
    return tagged.agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("updated_windows_count"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("updated_thresholds_count"),
        F.countDistinct("ticker").cast("long").alias("total_updated_count"),
    ).select(F.lit(month_label(now)).alias("month"), "updated_windows_count", "updated_thresholds_count",
             "total_updated_count")


def refreshed_params(windows_after: DataFrame, thresholds_after: DataFrame, window_updates: DataFrame,
                     threshold_updates: DataFrame) -> DataFrame:
    """Settings after the refresh of the tickers it touched that hold both parameter rows."""
    touched = window_updates.select("ticker").union(threshold_updates.select("ticker")).distinct()
    both = windows_after.select("ticker", "window_size", "change_reason").join(
        thresholds_after.select("ticker", "buy_threshold", "sell_threshold"), "ticker")
    return both.join(touched, "ticker", "left_semi").select(
        "ticker", "window_size", "buy_threshold", "sell_threshold", "change_reason")


def best_vs_current(best: DataFrame, windows_after: DataFrame | None, thresholds_after: DataFrame | None,
                    window_changes: DataFrame, threshold_changes: DataFrame) -> DataFrame:
    """Best parameters beside the stored ones after retuning, with a flag for the tickers that changed."""
    changed = window_changes.select("ticker").union(threshold_changes.select("ticker")).distinct().withColumn(
        "changed", F.lit(True))
    b = best.select("ticker", F.col("window_size").alias("best_window"), F.col("buy_threshold").alias("best_buy"),
                    F.col("sell_threshold").alias("best_sell"), F.col("overall_performance").alias("best_score"))
    cw = current_windows(b.select("ticker"), windows_after).withColumnRenamed("window_size", "current_window")
    ct = current_thresholds(b.select("ticker"), thresholds_after).select(
        "ticker", F.col("buy_threshold").alias("current_buy"), F.col("sell_threshold").alias("current_sell"))
    return (
        b.join(cw, "ticker").join(ct, "ticker").join(changed, "ticker", "left")
        .select("ticker", "best_window", "best_buy", "best_sell", "best_score", "current_window",
                "current_buy", "current_sell", F.coalesce(F.col("changed"), F.lit(False)).alias("changed"))
    )

