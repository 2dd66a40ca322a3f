"""Removal of passages that an earlier document already holds, found by difference-cover anchors.

The cover {0, 1, 3, 8, 12, 18} meets every difference modulo 31. So wherever two documents share 50 words, some run of
20 of these begins at a cover position in both, and it is enough to compare the six runs in 31 that do. Anchors seen in
more than one document are kept in a bit filter of bounded size; the second pass extends them to the 50-word windows
around them and compares those in full. Anchors that collide in the filter cost a window more and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import wordhash
from .bit_filter import bit_filter, may_hold
from .storage import saved, table

WINDOW = 50
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)


def _texts(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *more)


def _anchors(words: wordhash.Words) -> tuple[np.ndarray, np.ndarray]:
    first, hashes = wordhash.runs(words, ANCHOR)
    begins = np.cumsum(words.per_row()) - words.per_row()
    chosen = _IN_COVER[(first - begins[words.row[first]]) % PERIOD]
    return first[chosen], hashes[chosen]


def shared_anchors(docs: DataFrame) -> DataFrame:
    """Hashes of the anchors that begin in documents with different ids."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in wordhash.slices(batch, "text", lower=False):
                first, hashes = _anchors(words)
                ids = part["doc_id"].take(pa.array(words.row[first]))
                yield pa.record_batch({"anchor": hashes.view(np.int64), "doc_id": ids})

    found = _texts(docs).filter("doc_id IS NOT NULL").mapInArrow(find, "anchor long, doc_id long")
    return found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("anchor")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id and hash of each window of 50 words that also begins in a document with a smaller id."""
    anchors = saved(shared_anchors(docs))
    shared = docs.sparkSession.sparkContext.broadcast(bit_filter(anchors, "anchor"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in wordhash.slices(batch, "text", lower=False):
                first, hashes = _anchors(words)
                hit = first[may_hold(shared.value, hashes)]
                near = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
                np.add.at(near, hit + 1, -1)
                begins, windows = wordhash.runs(words, WINDOW)
                chosen = np.cumsum(near)[begins] > 0
                ids = part["doc_id"].take(pa.array(words.row[begins[chosen]]))
                yield pa.record_batch({"window": windows[chosen].view(np.int64), "doc_id": ids})

    windows = _texts(docs).filter("doc_id IS NOT NULL").mapInArrow(extend, "window long, doc_id long")
    windows = saved(windows)
    origin = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return windows.join(origin, "window").filter("doc_id > first").select("doc_id", "window")


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut from every text the words that lie in a window of 50 words which begins in a document with a smaller id too.

    Returns doc_id, the columns named in `carry`, text, n_words (before the cut) and n_removed for every row. White space
    between kept words stays. Windows are compared in the given texts, not in cut ones. Shorter, empty and null texts
    and rows with a null doc_id stay as they are; rows that share a doc_id leave each other alone.
    """
    repeats = repeated_windows(docs).groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    source = _texts(docs, *carry).join(repeats, "doc_id", "left")
    kinds = {name: kind for name, kind in docs.select(*carry).dtypes}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in wordhash.slices(batch, "text", lower=False):
                texts, removed = part["text"].to_pylist(), np.zeros(len(part), np.int64)
                first, hashes = wordhash.runs(words, WINDOW)
                cuts, ends = np.searchsorted(words.row[first], np.arange(len(part) + 1)), np.cumsum(words.per_row())
                begins = ends - words.per_row()
                for i in np.flatnonzero(np.asarray(part["windows"].is_valid())):
                    known = np.asarray(part["windows"][i].values).view(np.uint64)
                    hit = first[cuts[i] : cuts[i + 1]][np.isin(hashes[cuts[i] : cuts[i + 1]], known)] - begins[i]
                    cover = np.zeros(ends[i] - begins[i] + 1, np.int64)
                    np.add.at(cover, hit, 1)
                    np.add.at(cover, hit + WINDOW, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    removed[i] = gone.sum()
                    texts[i] = _without(words, begins[i], gone)
                out = {"doc_id": part["doc_id"], **{c: part[c] for c in carry}, "text": pa.array(texts, pa.binary()),
                       "n_words": words.per_row(), "n_removed": removed}
                yield pa.record_batch(out)

    schema = ", ".join(["doc_id long", *(f"`{c}` {kinds[c]}" for c in carry), "text binary, n_words long, n_removed long"])
    return source.mapInArrow(cut, schema).withColumn("text", F.col("text").cast("string"))


def _without(words: wordhash.Words, at: int, gone: np.ndarray) -> bytes:
    """The text of one row from its first kept word on, without the words marked as gone and the space after them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([1], gone, [1]))))
    pieces = []
    for begin, end in zip(edges[::2], edges[1::2]):
        stop = words.begin[at + end] if end < len(gone) else words.end[at + end - 1]
        pieces.append(words.data[words.begin[at + begin] : stop].tobytes())
    return b"".join(pieces).rstrip(wordhash.WHITE) if gone.any() else b"".join(pieces)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its words, of those cut as repeats, and a digest of the kept words."""
    cut = remove_repeats(table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
