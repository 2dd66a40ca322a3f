"""Grid backtest of channel-band signals, and the views derived from it.

A band buy fires when a close is at or below the trailing channel minimum raised by
the buy threshold; a band sell when it is at or above the channel maximum lowered by
the sell threshold. Each combination of window, buy and sell threshold is scored by
how often its signals fire and how often the close `h` bars later moved the right way.

Plan shape (one shuffle): clean bars are hash-partitioned and sorted by
(ticker, date) once; a single window pass computes every channel and every forward
return as columns; each bar is exploded only by window (6 rows, not 150); one
aggregation per (ticker, window), which needs no further exchange because the data
is already partitioned by ticker, computes conditional counts and sums for every
threshold of both sides and every horizon. The 25 buy/sell pairs are formed after
aggregation, from one wide row, with `inline` - no join and no per-combination pass.
Per-ticker work is bounded by the trading calendar (a few thousand bars), so the
plan scales with the number of tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..sources.bars import CLEAN_BARS_SQL

GRID_COLUMNS = [
    "ticker", "window_size", "buy_threshold", "sell_threshold", "buy_count", "sell_count",
    "buy_frequency", "sell_frequency", "buy_accuracy", "sell_accuracy", "avg_buy_return_14d",
    "avg_sell_return_14d", "buy_performance", "sell_performance", "overall_performance",
]


def _values_sql(values, sql_type: str = "INTEGER") -> str:
    return ", ".join(f"({v}::{sql_type})" for v in values)


# DuckDB oracle: the plain 150-way cross join of every bar with every combination.
GRID_BACKTEST_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
r AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS t,
         count(*) OVER (PARTITION BY ticker) AS n,
         (lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r
  FROM clean_bars
),
e AS (SELECT * FROM r WHERE n >= 180),
wins(w) AS (VALUES {_values_sql(config.GRID_WINDOWS)}),
ch AS (
  SELECT e.*, w,
    min(close) OVER (PARTITION BY ticker, w ORDER BY t ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS lo,
    max(close) OVER (PARTITION BY ticker, w ORDER BY t ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS hi
  FROM e CROSS JOIN wins
),
buys(b) AS (VALUES {_values_sql(config.GRID_BUY_THRESHOLDS, "DOUBLE")}),
sells(s) AS (VALUES {_values_sql(config.GRID_SELL_THRESHOLDS, "DOUBLE")}),
g AS (
  SELECT ticker, w, b, s,
    count(*) FILTER (WHERE t > w) AS days,
    count(*) FILTER (WHERE t > w AND close <= lo * (1 + b / 100)) AS bn,
    count(*) FILTER (WHERE t > w AND close >= hi * (1 - s / 100)) AS sn,
    count(*) FILTER (WHERE t > w AND close <= lo * (1 + b / 100) AND r > 0) AS bh,
    count(*) FILTER (WHERE t > w AND close >= hi * (1 - s / 100) AND r < 0) AS sh,
    avg(r) FILTER (WHERE t > w AND close <= lo * (1 + b / 100)) AS br,
    avg(r) FILTER (WHERE t > w AND close >= hi * (1 - s / 100)) AS sr
  FROM ch CROSS JOIN buys CROSS JOIN sells
  GROUP BY ALL
),
m AS (
  SELECT ticker, CAST(w AS INTEGER) AS window_size, b AS buy_threshold, s AS sell_threshold,
    bn AS buy_count, sn AS sell_count,
    CASE WHEN days > 0 THEN bn / days * 100 ELSE 0.0 END AS buy_frequency,
    CASE WHEN days > 0 THEN sn / days * 100 ELSE 0.0 END AS sell_frequency,
    CASE WHEN bn > 0 THEN bh / bn * 100 END AS buy_accuracy,
    CASE WHEN sn > 0 THEN sh / sn * 100 END AS sell_accuracy,
    br AS avg_buy_return_14d, sr AS avg_sell_return_14d
  FROM g
)
SELECT *, buy_accuracy * sqrt(buy_frequency) AS buy_performance,
       sell_accuracy * sqrt(sell_frequency) AS sell_performance,
       (buy_accuracy * sqrt(buy_frequency) + sell_accuracy * sqrt(sell_frequency)) / 2 AS overall_performance
FROM m
"""

# DuckDB oracle of the grid at every horizon: the same cross join, with a horizon dimension.
HORIZON_GRID_BACKTEST_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
r0 AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS t,
         count(*) OVER (PARTITION BY ticker) AS n,
         (lead(close, 1) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r1,
         (lead(close, 3) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r3,
         (lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r5,
         (lead(close, 10) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r10,
         (lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r14
  FROM clean_bars
),
e AS (SELECT * FROM r0 WHERE n >= 180),
wins(w) AS (VALUES {_values_sql(config.GRID_WINDOWS)}),
ch AS (
  SELECT e.*, w,
    min(close) OVER (PARTITION BY ticker, w ORDER BY t ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS lo,
    max(close) OVER (PARTITION BY ticker, w ORDER BY t ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS hi
  FROM e CROSS JOIN wins
),
hz(h) AS (VALUES {_values_sql(config.FORWARD_HORIZONS)}),
x AS (SELECT ch.*, h, CASE h WHEN 1 THEN r1 WHEN 3 THEN r3 WHEN 5 THEN r5 WHEN 10 THEN r10 WHEN 14 THEN r14 END AS r FROM ch CROSS JOIN hz),
buys(b) AS (VALUES {_values_sql(config.GRID_BUY_THRESHOLDS, "DOUBLE")}),
sells(s) AS (VALUES {_values_sql(config.GRID_SELL_THRESHOLDS, "DOUBLE")}),
g AS (
  SELECT ticker, w, b, s, h,
    count(*) FILTER (WHERE t > w) AS days,
    count(*) FILTER (WHERE t > w AND close <= lo * (1 + b / 100)) AS bn,
    count(*) FILTER (WHERE t > w AND close >= hi * (1 - s / 100)) AS sn,
    count(*) FILTER (WHERE t > w AND close <= lo * (1 + b / 100) AND r > 0) AS bh,
    count(*) FILTER (WHERE t > w AND close >= hi * (1 - s / 100) AND r < 0) AS sh,
    avg(r) FILTER (WHERE t > w AND close <= lo * (1 + b / 100)) AS br,
    avg(r) FILTER (WHERE t > w AND close >= hi * (1 - s / 100)) AS sr
  FROM x CROSS JOIN buys CROSS JOIN sells
  GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN days > 0 THEN bn / days * 100 ELSE 0.0 END AS bf,
         CASE WHEN days > 0 THEN sn / days * 100 ELSE 0.0 END AS sf,
         CASE WHEN bn > 0 THEN bh / bn * 100 END AS ba, CASE WHEN sn > 0 THEN sh / sn * 100 END AS sa
  FROM g
)
SELECT ticker, CAST(w AS INTEGER) AS window_size, b AS buy_threshold, s AS sell_threshold,
       CAST(h AS INTEGER) AS horizon, bn AS buy_count, sn AS sell_count, ba AS buy_accuracy, sa AS sell_accuracy,
       br AS avg_buy_return, sr AS avg_sell_return, (ba * sqrt(bf) + sa * sqrt(sf)) / 2 AS overall_performance
FROM m
"""

SIGNAL_RETURN_PROFILE_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
r0 AS (
  SELECT ticker, date, close,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS t,
         count(*) OVER (PARTITION BY ticker) AS n,
         (lead(close, 1) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r1,
         (lead(close, 3) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r3,
         (lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r5,
         (lead(close, 10) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r10,
         (lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS r14
  FROM clean_bars
),
e AS (SELECT * FROM r0 WHERE n >= 180),
wins(w) AS (VALUES {_values_sql(config.GRID_WINDOWS)}),
ch AS (
  SELECT e.*, w,
    min(close) OVER (PARTITION BY ticker, w ORDER BY t ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS lo,
    max(close) OVER (PARTITION BY ticker, w ORDER BY t ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS hi
  FROM e CROSS JOIN wins
),
hz(h) AS (VALUES {_values_sql(config.FORWARD_HORIZONS)}),
x AS (SELECT ch.*, h, CASE h WHEN 1 THEN r1 WHEN 3 THEN r3 WHEN 5 THEN r5 WHEN 10 THEN r10 WHEN 14 THEN r14 END AS r FROM ch CROSS JOIN hz),
buys(b) AS (VALUES {_values_sql(config.GRID_BUY_THRESHOLDS, "DOUBLE")}),
sells(s) AS (VALUES {_values_sql(config.GRID_SELL_THRESHOLDS, "DOUBLE")}),
sides(side) AS (VALUES ('buy'), ('sell')),
y AS (
  SELECT x.*, b, s, side,
         t > w AND CASE side WHEN 'buy' THEN close <= lo * (1 + b / 100) ELSE close >= hi * (1 - s / 100) END AS sig
  FROM x CROSS JOIN buys CROSS JOIN sells CROSS JOIN sides
)
SELECT ticker, CAST(w AS INTEGER) AS window_size, b AS buy_threshold, s AS sell_threshold, side,
       CAST(h AS INTEGER) AS horizon,
       count(*) FILTER (WHERE sig) AS signals, count(r) FILTER (WHERE sig) AS with_return,
       avg(r) FILTER (WHERE sig) AS avg_return,
       CASE WHEN count(*) FILTER (WHERE sig) > 0 THEN
         count(*) FILTER (WHERE sig AND CASE side WHEN 'buy' THEN r > 0 ELSE r < 0 END)
           / count(*) FILTER (WHERE sig) * 100 END AS hit_rate
FROM y GROUP BY ALL
"""

FORWARD_RETURNS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL})
SELECT ticker, date,
  {", ".join(f"(lead(close, {h}) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS fwd_{h}"
             for h in config.FORWARD_HORIZONS)}
FROM clean_bars
"""

PRICE_CHANNELS_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
wins(w) AS (VALUES {_values_sql((5, 8, 10, 14, 15, 20, 30, 60, 90, 120, 180))}),
c AS (
  SELECT ticker, date, close, w,
    row_number() OVER (PARTITION BY ticker, w ORDER BY date) AS t,
    min(close) OVER (PARTITION BY ticker, w ORDER BY date ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS lo,
    max(close) OVER (PARTITION BY ticker, w ORDER BY date ROWS BETWEEN w PRECEDING AND 1 PRECEDING) AS hi
  FROM clean_bars CROSS JOIN wins
)
SELECT ticker, date, CAST(w AS INTEGER) AS window_size, close, lo AS channel_min, hi AS channel_max
FROM c WHERE t > w
"""

BEST_PARAMETERS_SQL = f"""
WITH g AS ({GRID_BACKTEST_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY overall_performance DESC NULLS LAST,
                               window_size, buy_threshold, sell_threshold) AS rn
  FROM g
)
SELECT ticker, window_size, buy_threshold, sell_threshold, buy_accuracy, sell_accuracy,
       buy_frequency, sell_frequency, overall_performance
FROM r WHERE rn = 1 AND overall_performance > 0
"""

PARAMETER_SENSITIVITY_SQL = f"""
WITH g AS ({GRID_BACKTEST_SQL})
SELECT ticker, 'window' AS dimension, CAST(window_size AS DOUBLE) AS value,
       avg(overall_performance) AS mean_score, count(*) AS rows FROM g GROUP BY 1, 2, 3
UNION ALL
SELECT ticker, 'buy', buy_threshold, avg(buy_performance), count(*) FROM g GROUP BY 1, 2, 3
UNION ALL
SELECT ticker, 'sell', sell_threshold, avg(sell_performance), count(*) FROM g GROUP BY 1, 2, 3
"""


def ranked_bars(bars: DataFrame, min_bars: int = 0, extra=()) -> DataFrame:
    """Clean bars numbered t = 1..n per ticker by date, keeping tickers with at least `min_bars` bars."""
    w = Window.partitionBy("ticker").orderBy("date")
    out = bars.select(
        "ticker", "date", "close", *extra,
        F.row_number().over(w).alias("t"),
        F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("n"),
    )
    return out.filter(F.col("n") >= min_bars) if min_bars > 0 else out


def forward_return(h: int, close: str = "close") -> Column:
    """(close h bars later / close - 1) * 100 within the ticker; NULL when fewer than h bars follow."""
    w = Window.partitionBy("ticker").orderBy("date")
    return (F.lead(close, h).over(w) / F.col(close) - F.lit(1.0)) * F.lit(100.0)


def add_channels(df: DataFrame, sizes, value: str = "close", t: str = "t") -> DataFrame:
    """Add lo_n / hi_n = min / max of the previous n values (this row excluded) for every n in `sizes`,
    NULL on the first n rows of each ticker (`t` is the 1-based row number by date).

    A sliding min over n rows costs n per row in Spark's frame evaluation. Here a doubling
    table is built instead: level k holds the min (max) of 2**k consecutive values and is
    the min of two lags of level k - 1; the channel of any n is the min of two lagged
    level-floor(log2 n) entries that together cover exactly the n previous rows. Every step is
    a `lag` with a literal offset over the same (ticker, date) order, so the plan stays one
    sort with a few cheap window passes, and the values are exact.
    """
    sizes = sorted(set(int(n) for n in sizes))
    w = Window.partitionBy("ticker").orderBy("date")
    top = max(sizes).bit_length() - 1
    cur = df.withColumn("_mn0", F.col(value)).withColumn("_mx0", F.col(value))
    for k in range(1, top + 1):
        step = 2 ** (k - 1)
        cur = cur.select(
            "*",
            F.least(F.col(f"_mn{k - 1}"), F.lag(f"_mn{k - 1}", step).over(w)).alias(f"_mn{k}"),
            F.greatest(F.col(f"_mx{k - 1}"), F.lag(f"_mx{k - 1}", step).over(w)).alias(f"_mx{k}"),
        )
    outs = []
    for n in sizes:
        k = n.bit_length() - 1
        far = n - 2 ** k + 1
        ready = F.col(t) > F.lit(n)
        outs.append(F.when(ready, F.least(F.lag(f"_mn{k}", 1).over(w), F.lag(f"_mn{k}", far).over(w))).alias(f"lo_{n}"))
        outs.append(F.when(ready, F.greatest(F.lag(f"_mx{k}", 1).over(w), F.lag(f"_mx{k}", far).over(w))).alias(f"hi_{n}"))
    helpers = [f"_mn{k}" for k in range(top + 1)] + [f"_mx{k}" for k in range(top + 1)]
    return cur.select("*", *outs).drop(*helpers)


def forward_returns(bars: DataFrame, horizons=config.FORWARD_HORIZONS) -> DataFrame:
    """Per clean bar: forward percent returns over each horizon, counted in bars."""
    return bars.select("ticker", "date", *[forward_return(h).alias(f"fwd_{h}") for h in horizons])


def price_channels(bars: DataFrame, sizes=(5, 8, 10, 14, 15, 20, 30, 60, 90, 120, 180)) -> DataFrame:
    """One row per (clean bar, n) with at least n earlier bars: min and max of the previous n closes."""
    w = Window.partitionBy("ticker").orderBy("date")
    wide = add_channels(bars.select("ticker", "date", "close", F.row_number().over(w).alias("t")), sizes)
    arr = F.array(*[
        F.struct(F.lit(n).alias("window_size"), F.col(f"lo_{n}").alias("channel_min"),
                 F.col(f"hi_{n}").alias("channel_max"))
        for n in sizes
    ])
    return (
        wide.select("ticker", "date", "close", "t", F.inline(arr))
        .filter(F.col("t") > F.col("window_size"))
        .select("ticker", "date", "window_size", "close", "channel_min", "channel_max")
    )


def band_bars(bars: DataFrame, windows=config.GRID_WINDOWS, horizons=config.FORWARD_HORIZONS,
              min_bars: int = config.BACKTEST_MIN_BARS, extra=()) -> DataFrame:
    """One row per (clean bar, window): t, close, channel lo / hi and the forward returns.

    Channels and forward returns all run over one (ticker, date) sort: lags and leads with
    literal offsets (see `add_channels`). `extra` names bar columns to carry along.
    """
    ranked = ranked_bars(bars.select("ticker", "date", "close", *extra), min_bars, extra)
    w = Window.partitionBy("ticker").orderBy("date")
    fwd = ranked.select(
        "ticker", "date", "close", "t", *extra,
        *[((F.lead("close", h).over(w) / F.col("close") - F.lit(1.0)) * F.lit(100.0)).alias(f"fwd_{h}")
          for h in horizons],
    )
    wide = add_channels(fwd, windows)
    arr = F.array(*[
        F.struct(F.lit(n).alias("window_size"), F.col(f"lo_{n}").alias("lo"), F.col(f"hi_{n}").alias("hi"))
        for n in windows
    ])
    return wide.select("ticker", "date", "close", "t", *extra, *[f"fwd_{h}" for h in horizons], F.inline(arr))


def buy_fires(threshold: float) -> Column:
    """Evaluated bar whose close is at or below the channel min raised by `threshold` percent."""
    return (F.col("t") > F.col("window_size")) & (
        F.col("close") <= F.col("lo") * (F.lit(1.0) + F.lit(float(threshold)) / F.lit(100.0)))


def sell_fires(threshold: float) -> Column:
    """Evaluated bar whose close is at or above the channel max lowered by `threshold` percent."""
    return (F.col("t") > F.col("window_size")) & (
        F.col("close") >= F.col("hi") * (F.lit(1.0) - F.lit(float(threshold)) / F.lit(100.0)))


def _first_firing(values, fires) -> Column:
    """Index (in ascending threshold order) of the lowest threshold whose signal fires, else NULL."""
    e = None
    for i, v in enumerate(values):
        e = F.when(fires(v), F.lit(i)) if e is None else e.when(fires(v), F.lit(i))
    return e


def band_aggregates(banded: DataFrame, buys=config.GRID_BUY_THRESHOLDS, sells=config.GRID_SELL_THRESHOLDS,
                    horizons=config.FORWARD_HORIZONS, keys=()) -> DataFrame:
    """One wide row per (ticker, window_size, *keys): evaluated days and, for every threshold of each
    side and every horizon, the signal count, hits, and the sum and count of non-NULL returns.

    Columns are named `days`, `{side}{i}_n`, `{side}{i}_h{h}_hit|sum|cnt` with side `b` or `s`
    and i the threshold's position in `buys` / `sells`.

    Signals are nested in the threshold: a buy that fires at threshold b fires at every larger
    one (the band edge lo * (1 + b / 100) is monotone in b, also in floating point), and the
    same holds for sells. So each evaluated bar is reduced to the index of its lowest firing
    threshold per side; one narrow aggregation counts bars per (side, index), and each
    threshold's statistics are the cumulative sums over the indexes up to its own, taken on
    the few aggregated rows. This replaces one conditional aggregate per (threshold, horizon,
    statistic) over every bar.
    """
    sb, ss = sorted(set(float(b) for b in buys)), sorted(set(float(s) for s in sells))
    evaluated = F.col("t") > F.col("window_size")
    kb = F.when(evaluated, F.coalesce(_first_firing(sb, buy_fires), F.lit(len(sb)))).otherwise(F.lit(-1))
    ks = F.when(evaluated, F.coalesce(_first_firing(ss, sell_fires), F.lit(len(ss)))).otherwise(F.lit(-1))
    # Two rows per bar, one per side. Index len(values) means "no signal on this side" and -1 a
    # warm-up bar; warm-up rows are kept so that a (ticker, window) with no evaluated day still
    # gets its group (with zero counts).
    sides = F.array(
        F.struct(F.lit("b").alias("side"), kb.cast("int").alias("k")),
        F.struct(F.lit("s").alias("side"), ks.cast("int").alias("k")),
    )
    fwd = [f"fwd_{h}" for h in horizons]
    narrow = banded.select("ticker", "window_size", *keys, *fwd, F.inline(sides))
    aggs = [F.count(F.lit(1)).alias("n")]
    for h in horizons:
        r = F.col(f"fwd_{h}")
        good = F.when(F.col("side") == "b", r > 0).otherwise(r < 0)
        aggs += [F.count_if(good).alias(f"h{h}_hit"), F.sum(r).alias(f"h{h}_sum"), F.count(r).alias(f"h{h}_cnt")]
    counted = narrow.groupBy("ticker", "window_size", *keys, "side", "k").agg(*aggs)

    wide = [F.coalesce(F.sum(F.when((F.col("side") == "b") & (F.col("k") >= 0), F.col("n"))), F.lit(0))
            .cast("long").alias("days")]
    for side, values, ordered in (("b", buys, sb), ("s", sells, ss)):
        for i, v in enumerate(values):
            upto = (F.col("side") == side) & (F.col("k") >= 0) & (F.col("k") <= ordered.index(float(v)))
            wide.append(F.coalesce(F.sum(F.when(upto, F.col("n"))), F.lit(0)).cast("long").alias(f"{side}{i}_n"))
            for h in horizons:
                wide += [
                    F.coalesce(F.sum(F.when(upto, F.col(f"h{h}_hit"))), F.lit(0)).cast("long")
                    .alias(f"{side}{i}_h{h}_hit"),
                    F.sum(F.when(upto, F.col(f"h{h}_sum"))).alias(f"{side}{i}_h{h}_sum"),
                    F.coalesce(F.sum(F.when(upto, F.col(f"h{h}_cnt"))), F.lit(0)).cast("long")
                    .alias(f"{side}{i}_h{h}_cnt"),
                ]
    return counted.groupBy("ticker", "window_size", *keys).agg(*wide)


def _side(prefix: str, h: int, days: Column):
    n = F.col(f"{prefix}_n")
    freq = F.when(days > 0, n / days * F.lit(100.0)).otherwise(F.lit(0.0))
    acc = F.when(n > 0, F.col(f"{prefix}_h{h}_hit") / n * F.lit(100.0))
    avg = F.when(F.col(f"{prefix}_h{h}_cnt") > 0, F.col(f"{prefix}_h{h}_sum") / F.col(f"{prefix}_h{h}_cnt"))
    return n, freq, acc, avg, acc * F.sqrt(freq)


def _side_array(side: str, values, h: int) -> Column:
    days = F.col("days")
    items = []
    for i, v in enumerate(values):
        n, freq, acc, avg, perf = _side(f"{side}{i}", h, days)
        items.append(F.struct(F.lit(float(v)).alias("threshold"), n.alias("count"), freq.alias("frequency"),
                              acc.alias("accuracy"), avg.alias("avg_return"), perf.alias("performance")))
    return F.array(*items)


def grid_rows(wide: DataFrame, buys=config.GRID_BUY_THRESHOLDS, sells=config.GRID_SELL_THRESHOLDS,
              horizons=(config.SCORE_HORIZON,), keys=(), horizon_column: bool = False) -> DataFrame:
    """Expand wide aggregates into one row per (ticker, window, buy, sell[, horizon]).

    Each side's statistics are formed once per threshold as a small array; two explodes pair
    them, which keeps generated code small however many thresholds there are.
    """
    per_h = F.array(*[
        F.struct(F.lit(h).alias("horizon"), _side_array("b", buys, h).alias("B"), _side_array("s", sells, h).alias("S"))
        for h in horizons
    ])
    base = [F.col("ticker"), F.col("window_size").cast("int").alias("window_size"), *[F.col(k) for k in keys]]
    names = ["ticker", "window_size", *keys]
    x = wide.select(*base, F.inline(per_h))
    x = x.select(*names, "horizon", "S", F.explode("B").alias("bb"))
    x = x.select(*names, "horizon", "bb", F.explode("S").alias("ss"))
    out = [*names, F.col("bb.threshold").alias("buy_threshold"), F.col("ss.threshold").alias("sell_threshold")]
    if horizon_column:
        out.append("horizon")
    out += [
        F.col("bb.count").alias("buy_count"), F.col("ss.count").alias("sell_count"),
        F.col("bb.frequency").alias("buy_frequency"), F.col("ss.frequency").alias("sell_frequency"),
        F.col("bb.accuracy").alias("buy_accuracy"), F.col("ss.accuracy").alias("sell_accuracy"),
        F.col("bb.avg_return").alias("avg_buy_return"), F.col("ss.avg_return").alias("avg_sell_return"),
        F.col("bb.performance").alias("buy_performance"), F.col("ss.performance").alias("sell_performance"),
        ((F.col("bb.performance") + F.col("ss.performance")) / F.lit(2.0)).alias("overall_performance"),
    ]
    return x.select(*out)


def grid_backtest(bars: DataFrame, windows=config.GRID_WINDOWS, buys=config.GRID_BUY_THRESHOLDS,
                  sells=config.GRID_SELL_THRESHOLDS, horizon: int = config.SCORE_HORIZON,
                  min_bars: int = config.BACKTEST_MIN_BARS) -> DataFrame:
    """150 scored rows (6 windows x 5 buy x 5 sell thresholds) per ticker with at least `min_bars` bars."""
    banded = band_bars(bars, windows, (horizon,), min_bars)
    wide = band_aggregates(banded, buys, sells, (horizon,))
    return grid_rows(wide, buys, sells, (horizon,)).select(
        *GRID_COLUMNS[:10],
        F.col("avg_buy_return").alias(f"avg_buy_return_{horizon}d"),
        F.col("avg_sell_return").alias(f"avg_sell_return_{horizon}d"),
        "buy_performance", "sell_performance", "overall_performance",
    )


def horizon_grid_backtest(bars: DataFrame, windows=config.GRID_WINDOWS, buys=config.GRID_BUY_THRESHOLDS,
                          sells=config.GRID_SELL_THRESHOLDS, horizons=config.FORWARD_HORIZONS,
                          min_bars: int = config.BACKTEST_MIN_BARS) -> DataFrame:
    """The grid scored at every forward horizon: one row per (ticker, window, buy, sell, horizon)."""
    wide = band_aggregates(band_bars(bars, windows, horizons, min_bars), buys, sells, horizons)
    return grid_rows(wide, buys, sells, horizons, horizon_column=True).select(
        "ticker", "window_size", "buy_threshold", "sell_threshold", "horizon", "buy_count", "sell_count",
        "buy_accuracy", "sell_accuracy", "avg_buy_return", "avg_sell_return", "overall_performance",
    )


def signal_return_profile(bars: DataFrame, windows=config.GRID_WINDOWS, buys=config.GRID_BUY_THRESHOLDS,
                          sells=config.GRID_SELL_THRESHOLDS, horizons=config.FORWARD_HORIZONS,
                          min_bars: int = config.BACKTEST_MIN_BARS) -> DataFrame:
    """Mean forward return and hit rate after each side's signals, per combination, side and horizon.

    Each side's statistics are formed once per (horizon, threshold) as small arrays; explodes pair
    them with the other side's thresholds, so generated code stays small.
    """
    wide = band_aggregates(band_bars(bars, windows, horizons, min_bars), buys, sells, horizons)

    def side_array(side, values, h):
        items = []
        for i, v in enumerate(values):
            k = f"{side}{i}"
            n, cnt = F.col(f"{k}_n"), F.col(f"{k}_h{h}_cnt")
            items.append(F.struct(
                F.lit(float(v)).alias("threshold"), n.alias("signals"), cnt.alias("with_return"),
                F.when(cnt > 0, F.col(f"{k}_h{h}_sum") / cnt).alias("avg_return"),
                F.when(n > 0, F.col(f"{k}_h{h}_hit") / n * F.lit(100.0)).alias("hit_rate"),
            ))
        return F.array(*items)

    per_h = F.array(*[
        F.struct(F.lit(h).alias("horizon"), side_array("b", buys, h).alias("B"), side_array("s", sells, h).alias("S"))
        for h in horizons
    ])
    x = wide.select("ticker", F.col("window_size").cast("int").alias("window_size"), F.inline(per_h))
    x = x.select("ticker", "window_size", "horizon", "S", F.explode("B").alias("bb"))
    x = x.select("ticker", "window_size", "horizon", "bb", F.explode("S").alias("ss"))
    both = F.array(
        F.struct(F.lit("buy").alias("side"), F.col("bb").alias("st")),
        F.struct(F.lit("sell").alias("side"), F.col("ss").alias("st")),
    )
    x = x.select("ticker", "window_size", "horizon", F.col("bb.threshold").alias("buy_threshold"),
                 F.col("ss.threshold").alias("sell_threshold"), F.inline(both))
    return x.select(
        "ticker", "window_size", "buy_threshold", "sell_threshold", "side", "horizon",
        F.col("st.signals").alias("signals"), F.col("st.with_return").alias("with_return"),
        F.col("st.avg_return").alias("avg_return"), F.col("st.hit_rate").alias("hit_rate"),
    )


def signal_return_quantiles(bars: DataFrame, windows=config.GRID_WINDOWS, buys=config.GRID_BUY_THRESHOLDS,
                            sells=config.GRID_SELL_THRESHOLDS, horizon: int = config.SCORE_HORIZON,
                            min_bars: int = config.BACKTEST_MIN_BARS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the forward return after each side's signals, per combination and side.

    One aggregation per (ticker, window) summarises the signals of every threshold of both sides, over the bars
    that have a return and a signal at the widest thresholds (which fires wherever a narrower one does);
    `percentile_approx` keeps a bounded sketch for each (rank error about n / accuracy). Each side's result
    depends on its own threshold only and is repeated across the other side's thresholds.
    """
    r = F.col(f"fwd_{horizon}")
    banded = band_bars(bars, windows, (horizon,), min_bars).filter(
        r.isNotNull() & (buy_fires(max(buys)) | sell_fires(max(sells))))
    signals = [("buy", b, buy_fires(b)) for b in buys] + [("sell", s, sell_fires(s)) for s in sells]
    aggs = []
    for i, (_, _, fires) in enumerate(signals):
        hit = F.when(fires, r)
        aggs += [F.count(hit).alias(f"n{i}"), F.percentile_approx(hit, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    each = F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(float(v)).alias("threshold"), F.col(f"n{i}").alias("n"), F.col(f"q{i}").alias("q"))
        for i, (side, v, _) in enumerate(signals)
    ])
    q = banded.groupBy("ticker", "window_size").agg(*aggs).select("ticker", "window_size", F.inline(each)).filter("n > 0")
    other = F.when(F.col("side") == "buy", F.array(*[F.lit(float(s)) for s in sells])).otherwise(
        F.array(*[F.lit(float(b)) for b in buys]))
    paired = q.select("*", F.explode(other).alias("other"))
    return paired.select(
        "ticker", F.col("window_size").cast("int").alias("window_size"),
        F.when(F.col("side") == "buy", F.col("threshold")).otherwise(F.col("other")).alias("buy_threshold"),
        F.when(F.col("side") == "buy", F.col("other")).otherwise(F.col("threshold")).alias("sell_threshold"),
        "side", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def parameter_sensitivity(grid: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Per ticker: mean overall score by window, buy score by buy threshold, sell score by sell threshold.

    One grouping-sets style pass: each grid row is emitted once per dimension and grouped by
    (ticker, dimension, value).
    """
    def score(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if fill_zero else F.col(c)

    dims = F.array(
        F.struct(F.lit("window").alias("dimension"), F.col("window_size").cast("double").alias("value"),
                 score("overall_performance").alias("score")),
        F.struct(F.lit("buy").alias("dimension"), F.col("buy_threshold").alias("value"),
                 score("buy_performance").alias("score")),
        F.struct(F.lit("sell").alias("dimension"), F.col("sell_threshold").alias("value"),
                 score("sell_performance").alias("score")),
    )
    return (
        grid.select("ticker", F.inline(dims))
        .groupBy("ticker", "dimension", "value")
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("rows"))
    )


def best_parameters(grid: DataFrame) -> DataFrame:
    """Each ticker's top row by overall score (NULLs last; ties to the lowest window, buy, sell), if above 0.

    A `min_by` over a sort key struct: one hash aggregation per ticker, no window sort.
    """
    key = F.struct(
        F.when(F.col("overall_performance").isNull(), F.lit(1)).otherwise(F.lit(0)),
        -F.col("overall_performance"), F.col("window_size"), F.col("buy_threshold"), F.col("sell_threshold"),
    )
    cols = ["window_size", "buy_threshold", "sell_threshold", "buy_accuracy", "sell_accuracy",
            "buy_frequency", "sell_frequency", "overall_performance"]
    best = grid.groupBy("ticker").agg(F.min_by(F.struct(*cols), key).alias("b"))
    return best.select("ticker", *[F.col(f"b.{c}").alias(c) for c in cols]).filter(
        F.col("overall_performance") > 0)
