"""Looking back: what following the allocations would have earned, and what past changes of thresholds did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.labels import label_side
from ..sources.bars import CLEAN_BARS_SQL
from .history import RECOMMENDATION_BACKFILL_SQL, band_buy, band_sell, own_channels
from .signals import now_value
from .sizing import allocation_pct, confidence_score

#: How the reasons of logged changes begin.
RETUNED, NUDGED = "Automated change:", "Monthly update for "

ALLOCATION_BACKTEST_SQL = f"""
WITH b AS ({RECOMMENDATION_BACKFILL_SQL}),
c AS (
  SELECT ticker, date, lead(close) OVER (PARTITION BY ticker ORDER BY date) / close - 1 AS r,
         split_part(recommendation, ' ', 1) AS strength, split_part(recommendation, ' ', 2) AS side,
         CASE strength WHEN 'STRONG' THEN 1.5 WHEN 'MEDIUM' THEN 1.0 ELSE 0.7 END AS weight,
         CASE WHEN strength IN ('STRONG', 'MEDIUM', 'WEAK') AND side = 'BUY' THEN abs((exploration_min - close) / exploration_min * 100) * weight
              WHEN strength IN ('STRONG', 'MEDIUM', 'WEAK') AND side = 'SELL' THEN abs((close - exploration_max) / exploration_max * 100) * weight
              WHEN strength = 'WATCH' THEN 0.5 ELSE 0 END AS confidence
  FROM b
),
a AS (
  SELECT *, CASE WHEN strength IN ('STRONG', 'MEDIUM', 'WEAK') AND side = 'BUY' AND confidence > 0
                 THEN greatest(confidence / max(confidence) OVER (PARTITION BY date) * 50, 10) / 100 ELSE 0 END AS w
  FROM c
),
d AS (
  SELECT date, count(*) FILTER (WHERE w > 0) AS positions, 100 * least(sum(w), 1) AS invested_pct,
         100 * sum(w * coalesce(r, 0)) / greatest(sum(w), 1) AS day_return_pct
  FROM a GROUP BY date
),
v AS (SELECT *, 10000 * product(1 + day_return_pct / 100) OVER (ORDER BY date) AS value FROM d)
SELECT *, (value / greatest(10000, max(value) OVER (ORDER BY date)) - 1) * 100 AS drawdown_pct FROM v
"""

_LOG_SQL = """
log AS (
  SELECT min(id) AS id, ticker, buy_threshold, sell_threshold, changed_at, change_reason, performance_score
  FROM threshold_log GROUP BY ALL
)"""

THRESHOLD_DRIFT_SQL = f"""
WITH {_LOG_SQL},
o AS (
  SELECT *, row_number() OVER w AS t, buy_threshold - lag(buy_threshold) OVER w AS buy_step, sell_threshold - lag(sell_threshold) OVER w AS sell_step
  FROM log WHERE changed_at <= TIMESTAMP '2024-06-29 09:00:00' WINDOW w AS (PARTITION BY ticker ORDER BY changed_at, id)
),
newest AS (SELECT * FROM o QUALIFY t = max(t) OVER (PARTITION BY ticker)),
retuned AS (SELECT * FROM o WHERE change_reason LIKE 'Automated change:%' QUALIFY t = max(t) OVER (PARTITION BY ticker))
SELECT n.ticker, n.buy_threshold, n.sell_threshold, r.changed_at AS retuned_at, r.buy_threshold AS retuned_buy, r.sell_threshold AS retuned_sell,
       CASE WHEN r.t IS NOT NULL THEN (SELECT count(*) FROM o WHERE o.ticker = n.ticker AND o.t > r.t AND change_reason LIKE 'Monthly update for %') END AS nudges,
       CASE WHEN r.t IS NOT NULL THEN round(coalesce((SELECT sum(buy_step) FROM o WHERE o.ticker = n.ticker AND o.t > r.t
                                                      AND change_reason LIKE 'Monthly update for %'), 0), 6) END AS buy_drift,
       CASE WHEN r.t IS NOT NULL THEN round(coalesce((SELECT sum(sell_step) FROM o WHERE o.ticker = n.ticker AND o.t > r.t
                                                      AND change_reason LIKE 'Monthly update for %'), 0), 6) END AS sell_drift,
       CAST(date_diff('month', r.changed_at, TIMESTAMP '2024-06-29 09:00:00') AS INTEGER) AS months_since_retuning
FROM newest n LEFT JOIN retuned r USING (ticker)
"""

# Each retuning is joined with the bars of its own interval, and each bar with those of its channel.
RETUNING_REVIEW_SQL = f"""
WITH clean_bars AS ({CLEAN_BARS_SQL}), {_LOG_SQL},
o AS (
  SELECT *, lag(buy_threshold) OVER w AS old_buy, lag(sell_threshold) OVER w AS old_sell FROM log
  WINDOW w AS (PARTITION BY ticker ORDER BY changed_at, id)
),
r AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY ticker ORDER BY changed_at, id) AS until FROM o WHERE change_reason LIKE 'Automated change:%'
),
n AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS t,
         lead(close, 14) OVER (PARTITION BY ticker ORDER BY date) / close - 1 AS fwd
  FROM clean_bars
),
c AS (
  SELECT n.ticker, n.date, n.close, n.fwd, min(q.close) AS lo, max(q.close) AS hi
  FROM n LEFT JOIN window_params w USING (ticker)
  JOIN n q ON q.ticker = n.ticker AND q.t >= n.t - coalesce(w.window_size, 30) AND q.t < n.t
  WHERE n.t > coalesce(w.window_size, 30) GROUP BY ALL
),
p AS (
  SELECT r.id, pair, count(c.date) AS bars,
    count(*) FILTER (WHERE close <= lo * (1 + buy / 100)) AS bn, count(*) FILTER (WHERE close <= lo * (1 + buy / 100) AND fwd > 0) AS bh,
    count(*) FILTER (WHERE close >= hi * (1 - sell / 100)) AS sn, count(*) FILTER (WHERE close >= hi * (1 - sell / 100) AND fwd < 0) AS sh
  FROM (SELECT *, 'old' AS pair, old_buy AS buy, old_sell AS sell FROM r UNION ALL SELECT *, 'new', buy_threshold, sell_threshold FROM r) r
  LEFT JOIN c ON c.ticker = r.ticker AND c.date > CAST(r.changed_at AS DATE) AND (r.until IS NULL OR c.date <= CAST(r.until AS DATE))
  GROUP BY r.id, pair
),
s AS (
  SELECT id, pair, bars, CASE WHEN bn > 0 AND sn > 0 THEN (100.0 * bh / bn * sqrt(100.0 * bn / bars) + 100.0 * sh / sn * sqrt(100.0 * sn / bars)) / 2 END AS score
  FROM p
)
SELECT r.id, r.ticker, r.changed_at, r.old_buy, r.old_sell, r.buy_threshold AS new_buy, r.sell_threshold AS new_sell, a.bars,
       b.score AS old_score, a.score AS new_score, a.score > b.score AS paid_off
FROM r JOIN s a ON a.id = r.id AND a.pair = 'new' JOIN s b ON b.id = r.id AND b.pair = 'old'
"""


def allocation_backtest(backfill: DataFrame, capital: float = config.INITIAL_CAPITAL) -> DataFrame:
    """One portfolio that follows each date's allocations: its positions, return, value and drawdown per date.

    `backfill` holds the labels of every past date. Only BUY labels are held, from a date's close to the ticker's next one;
    weights above 1 in total are scaled down to it, the rest is cash. Labels are reduced to one row per date before values are
    multiplied up, so the last step handles no more rows than there are trading days, and the labels of a date need not meet in one task.
    """
    bars = Window.partitionBy("ticker").orderBy("date")
    gain = F.coalesce(F.lead("close").over(bars) / F.col("close") - F.lit(1.0), F.lit(0.0))
    scored = backfill.select("date", gain.alias("gain"), confidence_score().alias("confidence_score"), (label_side() == "BUY").alias("held"))
    top = scored.groupBy("date").agg(F.max("confidence_score").alias("top"))
    weight = F.when(F.col("held"), allocation_pct(F.col("top")) / F.lit(100.0)).otherwise(F.lit(0.0))
    weighted = scored.join(F.broadcast(top), "date").select("date", "gain", weight.alias("weight"))
    total = F.sum("weight")
    daily = weighted.groupBy("date").agg(
        F.count_if(F.col("weight") > 0).alias("positions"), (F.least(total, F.lit(1.0)) * 100).alias("invested_pct"),
        (F.sum(F.col("weight") * F.col("gain")) / F.greatest(total, F.lit(1.0)) * 100).alias("day_return_pct"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    valued = daily.withColumn("value", F.lit(float(capital)) * F.exp(F.sum(F.log1p(F.col("day_return_pct") / 100)).over(so_far)))
    peak = F.greatest(F.lit(float(capital)), F.max("value").over(so_far))
    return valued.withColumn("drawdown_pct", (F.col("value") / peak - 1) * 100)


def _changes(log: DataFrame) -> DataFrame:
    """Logged settings, each once under its lowest id, with the pair before it, its place and whether it was a retuning."""
    columns = [c for c in log.columns if c != "id"]
    order = Window.partitionBy("ticker").orderBy("changed_at", "id")
    return log.groupBy(*columns).agg(F.min("id").alias("id")).select(
        "*", F.row_number().over(order).alias("t"), F.lag("buy_threshold").over(order).alias("old_buy"),
        F.lag("sell_threshold").over(order).alias("old_sell"), _begins(RETUNED).alias("retuned"))


def _begins(text: str) -> Column:
    return F.coalesce(F.col("change_reason").startswith(text), F.lit(False))


def threshold_drift(log: DataFrame, now=None) -> DataFrame:
    """How far monthly nudges have moved each ticker's thresholds since its last retuning, and how long ago that was.

    Entries after `now` don't count; manual changes count neither as retuning nor as nudge. Tickers never retuned have NULLs.
    """
    now = now_value(now)
    changes = _changes(log.filter(F.col("changed_at") <= F.lit(now.isoformat(" ")).cast("timestamp_ntz")))
    last = F.max(F.when(F.col("retuned"), F.col("t"))).over(Window.partitionBy("ticker"))
    changes = changes.withColumn("since", _begins(NUDGED) & (F.col("t") > last))
    moved = lambda new, old: F.round(F.coalesce(F.sum(F.when(F.col("since"), F.col(new) - F.col(old))), F.lit(0.0)), 6)
    setting = F.struct("changed_at", "buy_threshold", "sell_threshold")
    found = changes.groupBy("ticker").agg(
        F.max_by(setting, "t").alias("newest"), F.max_by(setting, F.when(F.col("retuned"), F.col("t"))).alias("retuning"),
        F.count_if("since").alias("nudges"), moved("buy_threshold", "old_buy").alias("buy_drift"), moved("sell_threshold", "old_sell").alias("sell_drift"))
    at = F.col("retuning.changed_at")
    known = lambda column: F.when(at.isNotNull(), F.col(column)).alias(column)
    months = (F.lit(12 * now.year + now.month) - 12 * F.year(at) - F.month(at)).cast("int")
    return found.select("ticker", "newest.buy_threshold", "newest.sell_threshold", at.alias("retuned_at"), F.col("retuning.buy_threshold").alias("retuned_buy"),
                        F.col("retuning.sell_threshold").alias("retuned_sell"), known("nudges"), known("buy_drift"), known("sell_drift"),
                        months.alias("months_since_retuning"))


def _score(pair: str, horizon: int) -> Column:
    """Overall backtest score of a pair of thresholds over the bars of a group; NULL unless both sides gave signals."""
    sides, gain = [], F.col(f"fwd_{horizon}")
    for signal, good in ((band_buy(f"{pair}_buy"), gain > 0), (band_sell(f"{pair}_sell"), gain < 0)):
        fired = F.count_if(signal)
        accuracy = F.when(fired > 0, F.count_if(signal & good) / fired * 100)
        sides.append(accuracy * F.sqrt(fired / F.count("close") * 100))
    return (sides[0] + sides[1]) / 2


def retuning_review(log: DataFrame, bars: DataFrame, windows: DataFrame | None, horizon: int = config.SCORE_HORIZON) -> DataFrame:
    """Whether automated threshold changes paid off: new and replaced pair scored on the bars up to the next retuning.

    The intervals of a ticker's retunings follow each other, so each bar belongs to the last retuning before its date. One
    ordered pass over bars and log finds it, without a join on ranges.
    """
    retunings = _changes(log).filter("retuned").select("id", "ticker", "changed_at", "old_buy", "old_sell",
                                                       F.col("buy_threshold").alias("new_buy"), F.col("sell_threshold").alias("new_sell"))
    pairs = F.struct("id", "old_buy", "old_sell", "new_buy", "new_sell")
    entries = retunings.select("ticker", F.to_date("changed_at").alias("date"), "changed_at", pairs.alias("retuning"))
    # A bar comes before the retunings of its own date, which have a time.
    order = Window.partitionBy("ticker").orderBy("date", F.asc_nulls_first("changed_at"), F.col("retuning.id")).rowsBetween(Window.unboundedPreceding, 0)
    placed = own_channels(bars, windows, horizon=horizon).unionByName(entries, allowMissingColumns=True).withColumn(
        "retuning", F.last("retuning", ignorenulls=True).over(order)).filter("close IS NOT NULL AND retuning IS NOT NULL")
    scored = placed.select("close", "channel_min", "channel_max", f"fwd_{horizon}", "retuning.*").groupBy("id").agg(
        F.count("close").alias("bars"), _score("old", horizon).alias("old_score"), _score("new", horizon).alias("new_score"))
    return retunings.join(scored, "id", "left").select(
        *retunings.columns, F.coalesce("bars", F.lit(0)).cast("long").alias("bars"), "old_score", "new_score",
        (F.col("new_score") > F.col("old_score")).alias("paid_off"))
