"""Corpus preparation in five stages: toxic documents, near duplicates, repeated passages, benchmark leaks, source mix.

Each stage is a function of (spark, docs, folder): it takes what the stage before kept, applies one operator to all of
it and returns a DataFrame. `folder` holds the tables `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm import benchmark_leaks, near_duplicates, repeated_passages, source_mix, toxicity
from barsignals.llm.storage import saved, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from the labelled ones among them."""
    model = toxicity.fit(docs, toxicity.learned_part(table(spark, folder, "labels")))
    return docs.filter(toxicity.toxicity(model, F.col("text")) < toxicity.THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that overlaps by 80 % or more. Documents without an id all stay."""
    groups = near_duplicates.near_duplicates(docs, percent=80).filter("NOT kept").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those that lose their whole text go."""
    cut = repeated_passages.remove_repeats(docs, carry=("lang", "source"))
    left = cut.filter("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no phrase of a benchmark item; null and empty texts stay.

    Items shorter than a phrase are left out: a word or two that many texts use is no leak.
    """
    items = table(spark, folder, "benchmark").filter(F.size(benchmark_leaks.index_words(F.col("text"))) >= benchmark_leaks.WINDOW)
    hits = benchmark_leaks.benchmark_hits(docs, items, carry=COLUMNS[1:])
    return hits.filter("n_hit = 0").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each and the targets of their sources."""
    return source_mix.mix(docs).filter("copies > 0").select(*COLUMNS, "size", "source_size", "target", "copies", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`, each to the written result of the one before."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
