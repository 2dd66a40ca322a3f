"""Mixing of sources to target token counts by entropy balancing.

Each document gets a rate, the number of times the mix should hold it. Of all rates that meet the word targets of the
sources, the balanced ones are closest to 1 in relative entropy. They have the form exp(lambda * size), cut off at the
highest rate allowed, with one lambda for each source, which solves a convex dual problem. Newton steps on all sources at
once find it from sums over the documents. Rates are then rounded to whole copies, so that each source meets its target
to within less than its smallest documents' size where it has documents to choose from.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the documents, and the most copies of a document.
SHARE, MOST = 1.5, 2
#: Targets are met to this part before rounding, or after so many steps as bisection alone would need.
CLOSE, STEPS = 1e-4, 60
#: Single documents added to a source after rounding, each the largest that still fits.
FILLS = 3
CELLS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join the columns of a source table; a null source is a source of its own."""
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("right_source"))).drop("right_source")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """source, source_size and target for each source of `sizes` (source, size).

    Sources in code point order, null last, take the weights in turn. `share` times all words is dealt by weight; no
    source gets more than `most` times its own, and what it can't take is dealt to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), place % len(weights) + 1)
    weighed = totals.withColumn("weight", weight).withColumn("top", F.col("source_size") * float(most))
    filling = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("top").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) * float(share) - full) / open_weight
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("top"), F.col("level"))).over(Window.partitionBy()))
    target = F.least("top", F.coalesce(F.col("level") * F.col("weight"), "top"))
    return levels.select("source", "source_size", target.alias("target"))


def _rate(slope: Column, size: Column, most: float) -> Column:
    return F.exp(F.least(slope * size, F.lit(math.log(most))))


def balance(sizes: DataFrame, targets: DataFrame, most: float = MOST) -> DataFrame:
    """`targets` with the slope lambda of each source, by Newton steps kept inside a shrinking bracket."""
    counts = saved(sizes.filter("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents")))
    state = saved(targets.filter("source_size > 0").select(
        "*", F.lit(0.0).alias("slope"), F.lit(-64.0).alias("low"), F.lit(math.log(most)).alias("high")))
    for _ in range(STEPS):
        rate = _rate(F.col("slope"), F.col("size"), most)
        free = F.col("slope") * F.col("size") < math.log(most)
        sums = _by_source(counts, state.select("source", "slope")).groupBy("source").agg(
            F.sum(F.col("documents") * F.col("size") * rate).alias("words"),
            F.sum(F.when(free, F.col("documents") * F.col("size") * F.col("size") * rate).otherwise(0.0)).alias("curve"))
        gap = F.col("words") - F.col("target")
        low, high = F.when(gap < 0, F.col("slope")).otherwise(F.col("low")), F.when(gap > 0, F.col("slope")).otherwise(F.col("high"))
        step = F.col("slope") - gap / F.nullif("curve", F.lit(0.0))
        moved = _by_source(state, sums).withColumns({"low": low, "high": high, "miss": F.abs(gap) / F.col("target")})
        inside = (step > F.col("low")) & (step < F.col("high"))
        following = F.when(F.col("miss") <= CLOSE, F.col("slope")).when(inside, step).otherwise((F.col("low") + F.col("high")) / 2)
        moved = saved(moved.withColumn("slope", following).drop("words", "curve"))
        state = moved.drop("miss")
        if (moved.agg(F.max("miss")).first()[0] or 0) <= CLOSE:
            break
    return state.select("source", "source_size", "target", "slope")


def _draw() -> tuple[Column, Column]:
    """Copies that a document surely gets, and its place in the line for one more: a hashed number over its remaining rate."""
    rate = _rate(F.col("slope"), F.col("size"), MOST)
    sure = F.floor(rate + 1e-9)
    chance = F.greatest(rate - sure, F.lit(1e-9))
    number = (F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) + 0.5) / float(1 << 53)
    return sure, number / chance


def mixing_plan(docs: DataFrame) -> DataFrame:
    """One row per source that says how often each of its documents is taken; see `take`."""
    sizes = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = saved(source_targets(sizes))
    balanced = balance(sizes, targets)
    sure, line = _draw()
    drawn = saved(_by_source(sizes.filter("size > 0"), balanced).withColumns({"sure": sure, "line": line}))
    rest = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("sure") * F.col("size"))).alias("rest"))
    waiting = drawn.filter(F.col("sure") < MOST).withColumn("cell", F.floor(CELLS * F.col("line") / (1 + F.col("line"))))
    cells = waiting.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
    cells = _by_source(cells.withColumn("before", so_far - F.col("words")), rest)
    border = cells.filter("before <= rest").groupBy("source").agg(F.max_by(F.struct("cell", "before", "rest"), "cell").alias("at"))
    border = border.select("source", F.col("at.cell").alias("border"), "at.before", "at.rest")
    edge = _by_source(waiting, border).filter("cell = border")
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("line"))
    fits = edge.withColumn("taken", taken).groupBy("source").agg(
        F.max(F.when(F.col("taken") <= F.col("rest"), F.col("line"))).alias("line"),
        F.max(F.when(F.col("taken") <= F.col("rest"), F.col("taken"))).alias("taken"))
    cut = _by_source(border, fits).select(
        "source", F.coalesce("line", F.col("border") / (CELLS - F.col("border"))).alias("cut"),
        (F.col("rest") - F.coalesce("taken", "before")).alias("left"), F.array().cast("array<bigint>").alias("added"))
    cut = saved(cut)
    for _ in range(FILLS):
        free = _by_source(waiting, cut).filter("line > cut AND size <= left AND NOT array_contains(added, doc_id)")
        largest = free.groupBy("source").agg(F.max(F.struct("size", "doc_id")).alias("next")).withColumnRenamed("source", "next_source")
        joined = cut.join(largest, F.col("source").eqNullSafe(F.col("next_source")), "left")
        cut = saved(joined.select("source", "cut", (F.col("left") - F.coalesce("next.size", F.lit(0))).alias("left"), F.when(
            F.col("next").isNull(), F.col("added")).otherwise(F.array_append("added", F.col("next.doc_id"))).alias("added")))
    cut, balanced = cut.withColumnRenamed("source", "cut_source"), balanced.select(F.col("source").alias("own_source"), "slope")
    plan = targets.join(balanced, F.col("source").eqNullSafe(F.col("own_source")), "left")
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return saved(plan.select("source", "source_size", "target", "slope", "cut", "added"))


def mix(docs: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, source, text and any others) with size, source_size, target, copies and taken.

    size counts words, copies is 0, 1 or 2 and taken = copies * size. Texts without words take no copies, as they add
    nothing to any target. A null source is a source of its own. Rows that repeat a doc_id are drawn alike if they are
    equally long. The same rows always give the same mix. Columns that bear one of the new names are replaced.
    """
    new = ("size", "source_size", "target", "copies", "taken", "slope", "cut", "added", "right_source")
    own = docs.drop(*new)
    sized = _by_source(own.withColumn("size", word_count(F.col("text"))), mixing_plan(docs))
    sure, line = _draw()
    more = (sure < MOST) & ((line <= F.col("cut")) | F.coalesce(F.array_contains("added", F.col("doc_id")), F.lit(False)))
    copies = F.when(F.col("size") == 0, 0).otherwise(sure + F.coalesce(more, F.lit(False)).cast("int")).cast("int")
    return sized.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).drop("slope", "cut", "added")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many of its words the mix takes."""
    mixed = mix(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
