"""Near-duplicate documents by MinHash with one permutation.

A document is the set of its runs of five words. One hash per run both picks a bin and competes to be the bin's
minimum; empty bins borrow from bins that a hash of (bin, attempt) names, which keeps the estimate unbiased and of least
variance. Four neighbouring bins form a band, and documents that agree on a band share its bucket. In a bucket the
documents with the most company in all their buckets become centres, and the other members are compared with these on
the full sets. That joins most of a large family at once. Members still apart meet new centres in further rounds, until
every pair of a bucket has been compared or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import wordhash
from .bit_filter import bit_filter, may_hold
from .components import components
from .storage import saved, table

SHINGLE = 5
BANDS, ROWS = 20, 4
BINS = BANDS * ROWS
#: Centres per bucket in each round before the last, which compares all that is left.
CENTRES = (4, 32)
#: Bits that tell whether a document has an odd number of runs in each of so many classes.
PARITY = 256


def _borrowing(bins: int) -> np.ndarray:
    """For each bin a long random sequence of bins to borrow from."""
    pairs = np.arange(bins * 16 * bins, dtype=np.uint64).reshape(bins, -1)
    return (wordhash.mix(pairs + np.uint64(0x51ED270B)) % np.uint64(bins)).astype(np.int64)


_BORROW = _borrowing(BINS)


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of non-empty sets of 64-bit hashes: the least hash in each bin, empty bins filled by borrowing."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets)
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    empty = np.uint64(2**64 - 1)
    found = np.full(len(sets) * BINS, empty)
    np.minimum.at(found, rows * BINS + bins, wordhash.mix(hashes))
    found = found.reshape(-1, BINS)
    filled, row, bin = found.copy(), *np.nonzero(found == empty)
    for attempt in range(_BORROW.shape[1]):
        if not len(row):
            break
        lent = found[row, _BORROW[bin, attempt]]
        filled[row, bin] = lent
        row, bin = row[lent == empty], bin[lent == empty]
    return filled


def _bands(signatures: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
    for k in range(ROWS):
        keys = wordhash.mix(keys * np.uint64(0x9FB21C651E98DF25) + signatures.reshape(-1, BANDS, ROWS)[:, :, k])
    return keys


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set PARITY bits, as 64-bit numbers: whether it has an odd number of hashes in each class."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    classes = (wordhash.mix(np.concatenate(sets)) % np.uint64(PARITY)).astype(np.int64)
    odd = np.bincount(rows * PARITY + classes, minlength=len(sets) * PARITY) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), -1)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, text_key (equal for equal word sequences; null without words), parity and bands of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in wordhash.slices(batch, "text", lower=True):
                sets = wordhash.shingle_sets(words, SHINGLE)
                sizes = np.array([len(s) for s in sets], np.int64)
                some = np.flatnonzero(sizes)
                bands, parity = np.empty((0, BANDS), np.int64), np.empty((0, PARITY // 64), np.int64)
                if len(some):
                    filled = [sets[i] for i in some]
                    bands, parity = _bands(minhash(filled)).view(np.int64), parities(filled)
                lists = lambda values: pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(np.where(sizes > 0, values.shape[1], 0)))).astype(np.int32), values.ravel())
                keys = pa.array(wordhash.whole(words).view(np.int64), mask=sizes == 0)
                yield pa.record_batch({"doc_id": part["doc_id"], "n_shingles": sizes, "text_key": keys,
                                       "parity": lists(parity), "bands": lists(bands)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(sign, "doc_id long, n_shingles long, text_key long, parity array<long>, bands array<long>")


def bucket_entries(members: DataFrame) -> DataFrame:
    """One row for each document and bucket with company; `members` has doc, size, parity and bands.

    `turn` orders the documents of a bucket: those with the most company in all their buckets come first.
    """
    entries = members.select("doc", F.explode("bands").alias("bucket"))
    company = entries.groupBy("bucket").agg(F.count("*").alias("company")).filter("company > 1")
    shared = saved(entries.join(company, "bucket"))
    weight = shared.groupBy("doc").agg(F.sum("company").alias("weight")).join(members.select("doc", "size", "parity"), "doc")
    return shared.select("doc", "bucket").join(weight, "doc").select(
        "doc", "size", "parity", "bucket", F.struct(-F.col("weight"), "doc").alias("turn"), F.col("doc").alias("component"))


def _may_overlap(percent: int) -> Column:
    """False only if the sets of a member and a centre surely differ too much: each odd bit is a run that one of them lacks."""
    size, other = F.col("size"), F.col("centre.size")
    lacking = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("centre.parity")[i])) for i in range(PARITY // 64))
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & ((100 + percent) * lacking <= (100 - percent) * (size + other))


def linked_groups(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """node and component of all documents with a link; `docs` (key, text) has the texts of `members`.

    Each round compares the next centres of every bucket with the members behind them that are in other components.
    In the last one all remaining members are centres, so every pair that shares a bucket is compared or joined.
    """
    left = saved(bucket_entries(members))
    groups = None
    for each in (*CENTRES, None):
        centres = left
        if each:
            place = F.row_number().over(Window.partitionBy("bucket").orderBy("turn"))
            centres = saved(left.withColumn("place", place).filter(F.col("place") <= each).drop("place"))
        others = centres.select("bucket", F.struct("doc", "size", "parity", "turn", "component").alias("centre"))
        pairs = left.join(others, "bucket").filter("turn > centre.turn AND component != centre.component").filter(_may_overlap(percent))
        pairs = saved(pairs.select(F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b")).distinct())
        links = confirm(pairs, docs, percent)
        groups = components(links if groups is None else links.union(groups))
        if each:
            last = centres.groupBy("bucket").agg(F.max("turn").alias("last"), F.count("*").alias("n")).filter(F.col("n") == each)
            left = left.drop("component").join(last.select("bucket", "last"), "bucket").filter("turn > last").drop("last")
            left = saved(left.join(groups, left["doc"] == groups["node"], "left").drop("node").withColumn("component", F.coalesce("component", "doc")))
            apart = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
            left = saved(left.join(apart.select("bucket"), "bucket"))
            if left.isEmpty():
                break
    return groups


def _likely(docs: DataFrame, involved: DataFrame) -> DataFrame:
    """Rows of `docs` (key, text) whose key may be among the involved ones, so that a join need not move all texts."""
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(involved.select(F.xxhash64("key").alias("hash")), "hash"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.asarray(batch["hash"]).view(np.uint64)
            yield batch.select(["key", "text"]).filter(pa.array(may_hold(known.value, hashes)))

    return docs.select("key", "text", F.xxhash64("key").alias("hash")).mapInArrow(choose, "key long, text binary")


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of keys of `docs` (key, text) whose full sets have 100 * intersection >= percent * union."""
    involved = saved(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct())
    texts = saved(_likely(docs, involved).join(involved, "key"))
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, left_words in wordhash.slices(batch, "left", lower=True):
                both = (left_words, wordhash.hash_words(part["right"], True))
                sides = [wordhash.shingle_sets(words, SHINGLE) for words in both]
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)])
                union = np.array([len(x) + len(y) for x, y in zip(*sides)]) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text; other columns are ignored).

    Documents are linked if their sets of five-word runs overlap in `percent` of their union; component_id is the
    smallest doc_id that links lead to. Texts with fewer words are one run, texts without words and null texts have
    none and link with nothing. A null doc_id takes no part: its component is null and it is kept.
    """
    signed = saved(signatures(docs))
    grouped = signed.filter("text_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("text_key")
    texts = saved(grouped.agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"), F.first("parity").alias("parity"),
                              F.first("bands").alias("bands")))
    members = texts.select(F.col("first").alias("doc"), "size", "parity", "bands")
    firsts = docs.select(F.col("doc_id").cast("long").alias("key"), F.col("text").cast("binary").alias("text"))
    groups = linked_groups(members, firsts, percent)
    component = F.coalesce("component", "first")
    named = texts.join(groups, texts["first"] == groups["node"], "left").select("text_key", component.alias("component_id"))
    result = signed.select("doc_id", "n_shingles", "text_key").join(named, "text_key", "left")
    smallest = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", smallest.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, folder, "documents"))
