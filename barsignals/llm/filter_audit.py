"""How five text filters interact: what each removes, alone and behind the others, in every order of application.

Four filters look at a text alone, the fifth at whether an earlier document has the same text. That one is decided while
documents stream in: for each text the state keeps the rows with the smallest doc_id seen. If a smaller id
arrives, the counts of these rows are taken back and added again as repeats. So each micro-batch writes only
changes of counters, whatever order the files come in, and the sum of all changes is the same as if all documents had been
there at once. Counters are few: one for each part and combination of failed filters. Everything else follows from them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from . import wordhash
from .storage import table

FILTERS = "ABCDE"
REPEATED = 16
GOOD, TOXIC = 32, 64
LEAST_WORDS = 200
SYMBOLS = b"#$%&*|"

#: Stands for a missing doc_id, which counts as larger than all others.
NO_ID = 2**63 - 1
#: Documents per bucket of state. A bucket is handled at once, which costs far less than a call for each text.
BUCKET_ROWS = 5000
HELD = ["text_key", "doc_id", "part", "code", "n"]

_IS_CAPITAL, _IS_SYMBOL = (np.isin(np.arange(256), list(some)) for some in (bytes(range(65, 91)), SYMBOLS))


def failed_filters(texts: pa.Array) -> np.ndarray:
    """For each text (binary, no nulls) the filters A to D that it fails, as bits 1, 2, 4 and 8."""
    words = wordhash.hash_words(texts, lower=False)
    n = words.per_row()
    order = np.lexsort((words.hash, words.row))
    row, hashes = words.row[order], words.hash[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    distinct = np.bincount(row[new], minlength=len(n))
    offsets = np.concatenate(([0], np.cumsum([len(text) for text in texts.to_pylist()])))

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(kind)))[offsets])

    data = words.data
    capitals, symbols = count(_IS_CAPITAL[data]), count(_IS_SYMBOL[data])
    characters = count((data & 0xC0) != 0x80)
    return (n < LEAST_WORDS) + 2 * (100 * distinct < 50 * n) + 4 * (100 * capitals > 3 * characters) + 8 * (symbols > 0)


def _judged(docs: DataFrame) -> DataFrame:
    """text_key, doc_id, part and code (failed filters as bits) of each document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(text) for text in batch["text"].to_pylist()])
            at = 0
            while at < len(sizes):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + wordhash.SLICE_BYTES, "right")))
                piece = batch.slice(at, end - at)
                code = pa.array(failed_filters(piece["text"]).astype(np.int32))
                yield pa.record_batch([piece["text_key"], piece["doc_id"], piece["part"], code], ["text_key", "doc_id", "part", "code"])
                at = end

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.unhex(F.sha2(text, 256)).alias("text_key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    return rows.mapInArrow(judge, "text_key binary, doc_id long, part string, code int")


def _combined(rows: DataFrame) -> DataFrame:
    """Rows of one batch of a task added up by text, so that a text with very many copies doesn't weigh on its state.

    All copies but those with the batch's smallest id are `later` ones for certain, whatever their doc_id.
    """

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            least = rows.groupby("text_key")["doc_id"].transform("min")
            rows["later"] = rows["doc_id"] > least
            rows["doc_id"] = least
            yield rows.groupby([*HELD[:-1], "later"], as_index=False).size().rename(columns={"size": "n"})

    return rows.mapInPandas(combine, "text_key binary, doc_id long, part string, code int, later boolean, n long")


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Counter changes from new rows of the texts in one bucket; the state holds the rows with the smallest id of each text."""
    new = pd.concat(frames, ignore_index=True)
    later, new = new.loc[new["later"], HELD], new.loc[~new["later"], HELD]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    rows = pd.concat([held, new], ignore_index=True)
    old = np.arange(len(rows)) < len(held)
    first = (rows["doc_id"] == rows.groupby("text_key")["doc_id"].transform("min")).to_numpy()
    again = pd.concat([later, rows[~first]])
    changes = pd.concat([rows[first & ~old], again.assign(code=again["code"] | REPEATED), rows[~first & old].assign(n=-rows["n"])])
    kept = pa.Table.from_pandas(rows[first].groupby(HELD[:-1], as_index=False)["n"].sum(), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, kept.schema) as writer:
        writer.write_table(kept)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes.groupby(["part", "code"], as_index=False)["n"].sum()


def failure_counts(spark: SparkSession, documents: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """part, code and n: how many documents of each part fail each combination of filters.

    `documents` is a Parquet file or folder with doc_id, text and lang; its files are read in about so many micro-batches. `code` adds
    up the bits of the failed filters, GOOD for labels.quality = 1 and TOXIC for labels.toxic = 1. Of several labels for
    a document any counts. Documents without an id count as later than all others and have no labels.

    The state takes about 60 bytes for each distinct text, kept by the session's state store. For billions of texts, let
    `spark.sql.streaming.stateStore.providerClass` name the RocksDB store, which keeps them on disk.
    """
    given = spark.read.parquet(documents)
    flags = labels.groupBy("doc_id").agg((F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) +
                                          F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("flags"))
    files = max(1, -(-len(given.inputFiles()) // batches))
    # A stream reads a single file only through a pattern; this one matches nothing but the path itself.
    pattern = f"{documents[:-1]}[{documents[-1]}]"
    stream = spark.readStream.schema(given.schema).option("maxFilesPerTrigger", files).parquet(pattern)
    marked = _judged(stream).join(flags, "doc_id", "left").select(
        "text_key", "doc_id", "part", (F.col("code") + F.coalesce("flags", F.lit(0))).cast("int").alias("code"))
    buckets = max(1, given.count() // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("text_key"), F.lit(buckets))
    changes = _combined(marked).withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
        _changes, "part string, code int, n long", "held binary", "update", "NoTimeout")
    folder = os.path.join(checkpoint_dir(spark), f"filter-audit-{uuid.uuid4().hex}")

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "code").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    writer = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", f"{folder}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
    if not given.inputFiles():
        return spark.createDataFrame([], "part string, code int, n long")
    written = spark.read.schema("part string, code int, n long").parquet(f"{folder}/changes/*")
    return written.groupBy("part", "code").agg(F.sum("n").alias("n")).filter("n != 0")


def _steps() -> Column:
    """Every order of the filters with its steps: the filter's bit and the bits of those before it."""
    orders = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            orders.append(("".join(order), step, bit, before))
            before += bit
    text = ", ".join(f"struct('{order}' AS filter_order, {step} AS step, {bit} AS bit, {before} AS before)" for order, step, bit, before in orders)
    return F.expr(f"inline(array({text}))")


def interactions(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters keeps and removes in each part, from `failure_counts`.

    Zeros are included. `shapley` is what a step's filter removes, summed over all orders; divided by their number
    it is the filter's fair share of all removals.
    """
    steps = counts.select("part", "code", "n", _steps())
    fails, earlier = F.col("code").bitwiseAND(F.col("bit")) != 0, F.col("code").bitwiseAND(F.col("before")) != 0
    removed = fails & ~earlier
    only = F.col("code").bitwiseAND(31) == F.col("bit")
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    table = steps.groupBy("part", "filter_order", "step", "bit").agg(
        count(~fails & ~earlier).alias("kept"), count(removed).alias("removed"), count(fails & earlier).alias("redundant"),
        count(only).alias("unique_fails"), count(removed & (F.col("code").bitwiseAND(GOOD) != 0)).alias("good_lost"),
        count(removed & (F.col("code").bitwiseAND(TOXIC) != 0)).alias("toxic_lost"))
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions of the five filters over all documents, for each language."""
    return interactions(failure_counts(spark, f"{folder}/documents.parquet", table(spark, folder, "labels")))
