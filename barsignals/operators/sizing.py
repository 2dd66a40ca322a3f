"""Position sizing: confidence per label, allocation scaled by the strongest signal, example orders.

The only cross-ticker quantity is the largest confidence, a scalar subquery that Spark
runs once and uses as a value; every other column is a projection of the label row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.labels import label_side, label_strength
from .signals import RECOMMENDATIONS_SQL

# Strength weights of the confidence score, and the flat score of a WATCH label.
STRENGTH_WEIGHTS = {"STRONG": 1.5, "MEDIUM": 1.0, "WEAK": 0.7}
WATCH_CONFIDENCE = 0.5

POSITION_COLUMNS = [
    "ticker", "date", "close", "exploration_min", "exploration_max", "price_vs_min", "price_vs_max",
    "buy_strong", "buy_medium", "buy_weak", "sell_strong", "sell_medium", "sell_weak", "recommendation",
]

POSITION_SIZING_SQL = f"""
WITH r AS ({RECOMMENDATIONS_SQL}),
c AS (
  SELECT *,
    CASE
      WHEN split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
           AND split_part(recommendation, ' ', 2) = 'BUY'
        THEN abs((exploration_min - close) / exploration_min * 100)
             * CASE split_part(recommendation, ' ', 1) WHEN 'STRONG' THEN 1.5 WHEN 'MEDIUM' THEN 1.0 ELSE 0.7 END
      WHEN split_part(recommendation, ' ', 1) IN ('STRONG', 'MEDIUM', 'WEAK')
           AND split_part(recommendation, ' ', 2) = 'SELL'
        THEN abs((close - exploration_max) / exploration_max * 100)
             * CASE split_part(recommendation, ' ', 1) WHEN 'STRONG' THEN 1.5 WHEN 'MEDIUM' THEN 1.0 ELSE 0.7 END
      WHEN split_part(recommendation, ' ', 1) = 'WATCH' THEN 0.5
      ELSE 0.0 END AS confidence_score
  FROM r
),
a AS (
  SELECT c.*, CASE WHEN (SELECT max(confidence_score) FROM c) > 0 AND confidence_score > 0
                   THEN greatest(confidence_score / (SELECT max(confidence_score) FROM c) * 50, 10.0)
                   ELSE 0.0 END AS allocation_pct
  FROM c
)
SELECT ticker, date, close, exploration_min, exploration_max, price_vs_min, price_vs_max,
       buy_strong, buy_medium, buy_weak, sell_strong, sell_medium, sell_weak, recommendation,
       confidence_score, allocation_pct, allocation_pct / 100 * 1000 AS example_amount,
       CAST(round_even(allocation_pct / 100 * 1000 / close, 0) AS DOUBLE) AS example_shares
FROM a
"""

TOTAL_ALLOCATION_SQL = f"""
WITH p AS ({POSITION_SIZING_SQL})
SELECT count(*) FILTER (WHERE allocation_pct > 0) AS positions,
       coalesce(sum(allocation_pct), 0.0) AS total_pct,
       coalesce(sum(allocation_pct), 0.0) AS capped_total_pct
FROM p
"""


def confidence_score(label="recommendation", close="close", lo="exploration_min", hi="exploration_max"):
    """Percent distance from the signalled extreme, weighted by strength; WATCH is flat, HOLD is 0."""
    strength = label_strength(label)
    side = label_side(label)
    weight = (
        F.when(strength == "STRONG", F.lit(STRENGTH_WEIGHTS["STRONG"]))
        .when(strength == "MEDIUM", F.lit(STRENGTH_WEIGHTS["MEDIUM"]))
        .otherwise(F.lit(STRENGTH_WEIGHTS["WEAK"]))
    )
    c, mn, mx = F.col(close), F.col(lo), F.col(hi)
    return (
        F.when(side == "BUY", F.abs((mn - c) / mn * F.lit(100.0)) * weight)
        .when(side == "SELL", F.abs((c - mx) / mx * F.lit(100.0)) * weight)
        .when(side == "WATCH", F.lit(WATCH_CONFIDENCE))
        .otherwise(F.lit(0.0))
    )


def allocation_pct(top, max_pct: float = config.MAX_ALLOCATION_PCT, min_pct: float = config.MIN_ALLOCATION_PCT):
    """Confidence as a share of the largest one (`top`) times `max_pct`, raised to `min_pct` where it is positive, else 0."""
    confidence = F.col("confidence_score")
    return F.when((top > 0) & (confidence > 0), F.greatest(confidence / top * F.lit(float(max_pct)), F.lit(float(min_pct)))).otherwise(F.lit(0.0))


def position_sizing(recs: DataFrame, max_pct: float = config.MAX_ALLOCATION_PCT,
                    min_pct: float = config.MIN_ALLOCATION_PCT,
                    budget: float = config.EXAMPLE_BUDGET) -> DataFrame:
    """Confidence, allocation percentage and an example order for each label row.

    Allocation is confidence / max confidence * max_pct, raised to min_pct where confidence is
    positive, and 0 everywhere when no confidence is positive. Totals are not capped here; see
    `total_allocation` for the proportional cap.
    """
    scored = recs.select(*POSITION_COLUMNS, confidence_score().alias("confidence_score"))
    top = scored.agg(F.max("confidence_score")).scalar()
    sized = scored.withColumn("allocation_pct", allocation_pct(top, max_pct, min_pct))
    amount = F.col("allocation_pct") / F.lit(100.0) * F.lit(float(budget))
    return sized.select(
        *POSITION_COLUMNS, "confidence_score", "allocation_pct",
        amount.alias("example_amount"),
        F.rint(amount / F.col("close")).alias("example_shares"),
    )


def total_allocation(positions: DataFrame, total_cap: float | None = None) -> DataFrame:
    """One row: positions with a positive allocation, their total, and the total after a proportional cap."""
    total = F.coalesce(F.sum("allocation_pct"), F.lit(0.0))
    if total_cap is None:
        capped = total
    else:
        capped = F.when(total <= F.lit(float(total_cap)), total).otherwise(F.lit(float(total_cap)))
    return positions.agg(
        F.count_if(F.col("allocation_pct") > 0).alias("positions"),
        total.alias("total_pct"),
        capped.alias("capped_total_pct"),
    )


def capped_positions(positions: DataFrame, total_cap: float = 100.0) -> DataFrame:
    """Positions with every allocation scaled by cap / total when the total exceeds the cap."""
    total = positions.agg(F.sum("allocation_pct")).scalar()
    scale = F.when(total > F.lit(float(total_cap)), F.lit(float(total_cap)) / total).otherwise(F.lit(1.0))
    return positions.withColumn("allocation_pct", F.col("allocation_pct") * scale)
