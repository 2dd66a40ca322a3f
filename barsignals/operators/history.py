"""Whole-history views: labels as of every past date, market breadth, the band signal log and
walk-forward retuning.

Window lengths differ between tickers, while a Spark window frame needs literal bounds. The range of
any window is therefore put together from blocks of 1, 2, 4, ... bars, whose minimum and maximum
come from lags with literal offsets. One plan serves any number and size of windows, and its cost per bar
grows with the logarithm of the largest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.labels import PROFILES, label_side, recommendation_label, target_columns
from ..functions.numbers import pct_change
from ..session import checkpoint_dir
from ..sources.bars import CLEAN_BARS_SQL
from . import backtest
from .signals import attach_thresholds, attach_window



_LIVE_LABEL_SQL = """
  CASE WHEN close < lo * 0.995::DOUBLE THEN 'STRONG BUY ' || ticker || ' (0.5% below exploration min)'
       WHEN close <= lo THEN 'MEDIUM BUY ' || ticker || ' (At exploration min)'
       WHEN close <= lo * 1.005::DOUBLE THEN 'WEAK BUY ' || ticker || ' (0.5% above exploration min)'
       WHEN close > hi * 1.005::DOUBLE THEN 'STRONG SELL ' || ticker || ' (0.5% above exploration max)'
       WHEN close >= hi THEN 'MEDIUM SELL ' || ticker || ' (At exploration max)'
       WHEN close >= hi * 0.95::DOUBLE THEN 'WEAK SELL ' || ticker || ' (0.5% below exploration max)'
       WHEN abs((close / lo - 1) * 100) < 0.1 THEN 'WATCH ' || ticker || ' - APPROACHING BUY POINT'
       WHEN abs((close / hi - 1) * 100) < 0.1 THEN 'WATCH ' || ticker || ' - APPROACHING SELL POINT'
       ELSE 'HOLD ' || ticker END"""

# DuckDB oracle: every bar joined with the bars of its own calendar window (a brute-force self-join).
RECOMMENDATION_BACKFILL_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
p AS (SELECT b.ticker, b.date, b.close, coalesce(w.window_size, 30) AS ws
      FROM clean_bars b LEFT JOIN window_params w USING (ticker)),
r AS (
  SELECT p.ticker, p.date, p.close, min(q.close) AS lo, max(q.close) AS hi
  FROM p JOIN clean_bars q ON q.ticker = p.ticker AND q.date <= p.date AND p.date - q.date < p.ws
  GROUP BY ALL
)
SELECT ticker, date, close, lo AS exploration_min, hi AS exploration_max, {_LIVE_LABEL_SQL} AS recommendation
FROM r
"""

MARKET_BREADTH_SQL = f"""
WITH b AS ({RECOMMENDATION_BACKFILL_SQL}),
c AS (
  SELECT date,
    CASE WHEN split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
              AND split_part(recommendation, ' ', 2) IN ('BUY', 'SELL') THEN split_part(recommendation, ' ', 2)
         WHEN split_part(recommendation, ' ', 1) = 'WATCH' THEN 'WATCH' ELSE 'HOLD' END AS side
  FROM b
)
SELECT date, count(*) AS tickers, count(*) FILTER (WHERE side = 'BUY') AS buy,
       count(*) FILTER (WHERE side = 'SELL') AS sell, count(*) FILTER (WHERE side = 'WATCH') AS watch,
       count(*) FILTER (WHERE side = 'HOLD') AS hold,
       count(*) FILTER (WHERE side = 'BUY') / count(*) * 100 AS buy_share,
       count(*) FILTER (WHERE side = 'SELL') / count(*) * 100 AS sell_share
FROM c GROUP BY date
"""

# DuckDB oracle: each bar joined with its own previous w bars (a brute-force self-join).
BAND_SIGNAL_LOG_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}),
n AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS t,
         (lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) / close - 1) * 100 AS fwd_14
  FROM clean_bars
),
p AS (
  SELECT n.*, coalesce(w.window_size, 30) AS ws, coalesce(th.buy_threshold, 5.0) AS b,
         coalesce(th.sell_threshold, 5.0) AS s
  FROM n LEFT JOIN window_params w USING (ticker) LEFT JOIN threshold_params th USING (ticker)
),
c AS (
  SELECT p.ticker, p.date, p.close, p.fwd_14, p.b, p.s, min(q.close) AS lo, max(q.close) AS hi
  FROM p JOIN n q ON q.ticker = p.ticker AND q.t >= p.t - p.ws AND q.t < p.t
  WHERE p.t > p.ws GROUP BY ALL
)
SELECT ticker, date, 'buy' AS side, close, lo AS channel_min, hi AS channel_max, fwd_14
FROM c WHERE close <= lo * (1 + b / 100)
UNION ALL
SELECT ticker, date, 'sell', close, lo, hi, fwd_14 FROM c WHERE close >= hi * (1 - s / 100)
"""


LABEL_TRANSITIONS_SQL = f"""
WITH b AS ({RECOMMENDATION_BACKFILL_SQL}),
c AS (
  SELECT ticker, date,
    CASE WHEN split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
              AND split_part(recommendation, ' ', 2) IN ('BUY', 'SELL') THEN split_part(recommendation, ' ', 2)
         WHEN split_part(recommendation, ' ', 1) = 'WATCH' THEN 'WATCH' ELSE 'HOLD' END AS label_class,
    row_number() OVER (PARTITION BY ticker ORDER BY date) AS t
  FROM b
),
s AS (
  SELECT *, lag(label_class) OVER (PARTITION BY ticker ORDER BY date) AS prev_class FROM c
),
starts AS (SELECT * FROM s WHERE prev_class IS NULL OR prev_class <> label_class),
r AS (SELECT *, t - lag(t) OVER (PARTITION BY ticker ORDER BY date) AS previous_run_bars FROM starts)
SELECT ticker, date, prev_class AS from_class, label_class AS to_class, previous_run_bars
FROM r WHERE prev_class IS NOT NULL
"""


def widest_window(windows: DataFrame | None, default: int = config.DEFAULT_WINDOW) -> int:
    """Largest stored window (or the default): a one-value aggregate used as a literal frame bound."""
    if windows is None:
        return default
    row = windows.agg(F.max("window_size").alias("m")).first()
    m = row["m"] if row else None
    return max(default, int(m)) if m is not None else default


def _blocks(b: DataFrame, levels: int, order) -> DataFrame:
    """Add lo_k and hi_k, the lowest and highest close of the last 2**k bars, for every k below `levels`."""
    b = b.withColumns({"lo_0": F.col("close"), "hi_0": F.col("close")})
    for k in range(1, levels):
        lo, hi, step = f"lo_{k - 1}", f"hi_{k - 1}", 2 ** (k - 1)
        b = b.select("*", F.least(lo, F.lag(lo, step).over(order)).alias(f"lo_{k}"),
                     F.greatest(hi, F.lag(hi, step).over(order)).alias(f"hi_{k}"))
    return b


def recommendation_backfill(bars: DataFrame, windows: DataFrame | None, widest: int | None = None,
                            default_window: int = config.DEFAULT_WINDOW) -> DataFrame:
    """Live labels as of every clean date D for each ticker with a bar on D.

    The range is the closes dated within the ticker's window of calendar days up to D
    (datediff(D, date) < window), using only bars on or before D.
    """
    b = attach_window(bars.select("ticker", "date", "close"), windows, default_window)
    by_date = Window.partitionBy("ticker").orderBy("date")
    b = b.withColumn("t", F.row_number().over(by_date))
    # Each bar comes in on its date and drops out of the window on the first date too far from it.
    events = F.array(F.struct(F.col("date").alias("day"), F.lit(0).alias("out")),
                     F.struct(F.expr("date_add(date, cast(window_size AS int))").alias("day"), F.lit(1).alias("out")))
    gone = F.sum("out").over(Window.partitionBy("ticker").orderBy("day"))
    b = b.select("ticker", "date", "close", "t", F.inline(events)).withColumn("n", F.col("t") - gone).filter("out = 0 AND n > 0")
    levels = (widest or widest_window(windows, default_window)).bit_length()
    b = _blocks(b, levels, by_date).withColumn("level", F.floor(F.log2(F.col("n") + 0.5)).cast("int"))
    lows, highs = F.array(*[f"lo_{k}" for k in range(levels)]), F.array(*[f"hi_{k}" for k in range(levels)])
    # A range is its last 2**level bars and its first ones. The blocks of the bar where these end come along in the order of the
    # bars' numbers: each bar tells its own under its number, and asks under the number of that bar.
    asked = (F.col("t") - F.col("n") + F.expr("shiftleft(1, level)")).cast("int")
    turns = F.array(F.struct(F.col("t").alias("at"), F.lit(0).alias("asks"), lows.alias("lows"), highs.alias("highs")),
                    F.struct(asked.alias("at"), F.lit(1).alias("asks"), F.lit(None).alias("lows"), F.lit(None).alias("highs")))
    at = F.col("level")
    b = b.select("ticker", "date", "close", "level", F.get(lows, at).alias("lo"), F.get(highs, at).alias("hi"), F.inline(turns))
    so_far = Window.partitionBy("ticker").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumns({"lows": F.last("lows", True).over(so_far), "highs": F.last("highs", True).over(so_far)})
    profile = PROFILES["live"]
    staged = b.filter("asks = 1 AND ticker IS NOT NULL").select(
        "ticker", "date", "close",
        F.least("lo", F.get("lows", at)).alias("exploration_min"),
        F.greatest("hi", F.get("highs", at)).alias("exploration_max"),
    )
    lo, hi = F.col("exploration_min"), F.col("exploration_max")
    staged = staged.select(
        "*", pct_change("close", lo).alias("price_vs_min"), pct_change("close", hi).alias("price_vs_max"),
        *target_columns(lo, hi, profile),
    )
    return staged.select("ticker", "date", "close", "exploration_min", "exploration_max",
                         recommendation_label(profile).alias("recommendation"))


def market_breadth(backfill: DataFrame) -> DataFrame:
    """Per date: tickers labelled and how many sit in each class, with buy and sell shares."""
    side = label_side()
    return backfill.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(side == "BUY").alias("buy"),
        F.count_if(side == "SELL").alias("sell"),
        F.count_if(side == "WATCH").alias("watch"),
        F.count_if(side == "HOLD").alias("hold"),
    ).select(
        "date", "tickers", "buy", "sell", "watch", "hold",
        (F.col("buy") / F.col("tickers") * F.lit(100.0)).alias("buy_share"),
        (F.col("sell") / F.col("tickers") * F.lit(100.0)).alias("sell_share"),
    )


def own_channels(bars: DataFrame, windows: DataFrame | None, widest: int | None = None,
                 default_window: int = config.DEFAULT_WINDOW, horizon: int = config.SCORE_HORIZON) -> DataFrame:
    """Every bar with at least as many earlier ones as its ticker's stored window has, with the channel of these bars and
    the forward return.

    A ticker's channel of n bars is put together from the blocks that the binary digits of n name, each
    behind the ones before it.
    """
    b = attach_window(bars.select("ticker", "date", "close"), windows, default_window)
    w = Window.partitionBy("ticker").orderBy("date")
    b = b.select("*", F.row_number().over(w).alias("t"), backtest.forward_return(horizon).alias(f"fwd_{horizon}"))
    levels = (widest or widest_window(windows, default_window)).bit_length()
    b = _blocks(b, levels, w).withColumns({"lo": F.lit(None).cast("double"), "hi": F.lit(None).cast("double")})
    for k in range(levels):
        used = F.col("window_size").bitwiseAND(2**k) != 0
        b = b.withColumns({
            "lo": F.when(used, F.least(f"lo_{k}", F.lag("lo", 2**k).over(w))).otherwise(F.col("lo")),
            "hi": F.when(used, F.greatest(f"hi_{k}", F.lag("hi", 2**k).over(w))).otherwise(F.col("hi"))})
    b = b.withColumns({"channel_min": F.lag("lo", 1).over(w), "channel_max": F.lag("hi", 1).over(w)})
    return b.filter(F.col("t") > F.col("window_size")).select("ticker", "date", "close", "channel_min", "channel_max", f"fwd_{horizon}")


def band_buy(threshold: str):
    """Whether a bar's close is at or below its channel's minimum raised by a threshold column in percent."""
    return F.col("close") <= F.col("channel_min") * (F.lit(1.0) + F.col(threshold) / F.lit(100.0))


def band_sell(threshold: str):
    return F.col("close") >= F.col("channel_max") * (F.lit(1.0) - F.col(threshold) / F.lit(100.0))


def band_signal_log(bars: DataFrame, windows: DataFrame | None, thresholds: DataFrame | None,
                    widest: int | None = None, default_window: int = config.DEFAULT_WINDOW,
                    horizon: int = config.SCORE_HORIZON) -> DataFrame:
    """Every bar where the ticker's stored window (in bars) and thresholds give a band buy or sell."""
    b = attach_thresholds(own_channels(bars, windows, widest, default_window, horizon), thresholds)
    sides = F.array(F.when(band_buy("buy_threshold"), F.lit("buy")), F.when(band_sell("sell_threshold"), F.lit("sell")))
    return b.select("*", F.explode(sides).alias("side")).filter(F.col("side").isNotNull()).select(
        "ticker", "date", "side", "close", "channel_min", "channel_max", F.col(f"fwd_{horizon}").alias("fwd_14"))


def walk_forward_tuning(bars: DataFrame, first_year: int = 2000, last_year: int = 2024,
                        windows=config.GRID_WINDOWS, buys=config.GRID_BUY_THRESHOLDS,
                        sells=config.GRID_SELL_THRESHOLDS, horizon: int = config.SCORE_HORIZON,
                        min_bars: int = config.BACKTEST_MIN_BARS) -> DataFrame:
    """Each year Y: the best grid combination on the bars before Y, and its score on Y's bars.

    Training statistics for every cutoff come from one set of per-(ticker, window, bar year,
    forward year) aggregates: a bar counts for cutoff Y when its year is before Y, and its
    forward return counts only when the bar it looks at is also before Y (otherwise the
    training history would not contain it). Test statistics are the same aggregates for the
    bars of Y itself, with forward returns from the whole history.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    base = bars.select("ticker", "date", "close", F.year("date").alias("bar_year"),
                       F.year(F.lead("date", horizon).over(w)).alias("fwd_year"))
    banded = backtest.band_bars(base, windows, (horizon,), 0, extra=("bar_year", "fwd_year"))
    # Read twice (training and test): materialized once in the shared checkpoint folder.
    checkpoint_dir(bars.sparkSession)
    wide = backtest.band_aggregates(banded, buys, sells, (horizon,), keys=("bar_year", "fwd_year")).checkpoint(
        eager=True)
    counts = [c for c in wide.columns if c not in ("ticker", "window_size", "bar_year", "fwd_year")]

    # Training: cutoffs Y after the bar year; hits only when the looked-at bar is before Y.
    years = F.sequence(F.greatest(F.col("bar_year") + 1, F.lit(first_year)), F.lit(last_year))
    tr = wide.filter(F.col("bar_year") < last_year).select("*", F.explode(years).alias("cut_year"))
    keep_hit = F.col("fwd_year").isNotNull() & (F.col("fwd_year") < F.col("cut_year"))
    train_aggs = []
    for c in counts:
        if c.endswith("_hit") or c.endswith("_sum") or c.endswith("_cnt"):
            train_aggs.append(F.sum(F.when(keep_hit, F.col(c)).otherwise(F.lit(0))).alias(c))
        else:
            train_aggs.append(F.sum(c).alias(c))
    train = tr.groupBy("ticker", "window_size", "cut_year").agg(*train_aggs)
    n_train = (
        bars.select("ticker", F.year("date").alias("bar_year")).groupBy("ticker", "bar_year").count()
        .filter(F.col("bar_year") < last_year)
        .select("ticker", "bar_year", "count", F.explode(F.sequence(F.greatest(F.col("bar_year") + 1, F.lit(first_year)),
                                                             F.lit(last_year))).alias("cut_year"))
        .groupBy("ticker", "cut_year").agg(F.sum("count").alias("n_train"))
        .filter(F.col("n_train") >= min_bars)
    )
    train_grid = backtest.grid_rows(train, buys, sells, (horizon,), keys=("cut_year",)).join(n_train, ["ticker", "cut_year"],
                                                                                      "left_semi")
    key = F.struct(
        F.when(F.col("overall_performance").isNull(), F.lit(1)).otherwise(F.lit(0)),
        -F.col("overall_performance"), F.col("window_size"), F.col("buy_threshold"), F.col("sell_threshold"))
    chosen = train_grid.groupBy("ticker", "cut_year").agg(F.min_by(
        F.struct("window_size", "buy_threshold", "sell_threshold", "overall_performance"), key).alias("b")).select(
        "ticker", "cut_year", F.col("b.window_size").alias("window_size"), F.col("b.buy_threshold").alias("buy_threshold"),
        F.col("b.sell_threshold").alias("sell_threshold"), F.col("b.overall_performance").alias("train_score"),
    ).filter(F.col("train_score") > 0)

    test_wide = wide.filter((F.col("bar_year") >= first_year) & (F.col("bar_year") <= last_year)).groupBy(
        "ticker", "window_size", F.col("bar_year").alias("cut_year")).agg(*[F.sum(c).alias(c) for c in counts])
    test_grid = backtest.grid_rows(test_wide, buys, sells, (horizon,), keys=("cut_year",)).select(
        "ticker", "cut_year", "window_size", "buy_threshold", "sell_threshold",
        F.col("overall_performance").alias("test_score"))
    return chosen.join(test_grid, ["ticker", "cut_year", "window_size", "buy_threshold", "sell_threshold"]).select(
        "ticker", F.col("cut_year").cast("int").alias("year"), F.col("window_size").cast("int").alias("window_size"),
        "buy_threshold", "sell_threshold", "train_score", "test_score")


def label_transitions(backfill: DataFrame) -> DataFrame:
    """Dates where a ticker's live label class (BUY, SELL, WATCH, HOLD) changes, with the class it
    leaves, the class it enters and how many bars the class it leaves had lasted.

    Gaps and islands: a run starts where the class differs from the previous bar's; the length of
    the run that ends is the difference of consecutive run-start row numbers.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    classes = backfill.select("ticker", "date", label_side().alias("label_class"), F.row_number().over(w).alias("t"))
    marked = classes.withColumn("prev_class", F.lag("label_class").over(w))
    starts = marked.filter(F.col("prev_class").isNull() | (F.col("prev_class") != F.col("label_class")))
    runs = starts.withColumn("previous_run_bars", F.col("t") - F.lag("t").over(w))
    return runs.filter(F.col("prev_class").isNotNull()).select(
        "ticker", "date", F.col("prev_class").alias("from_class"), F.col("label_class").alias("to_class"),
        F.col("previous_run_bars").cast("long").alias("previous_run_bars"))
