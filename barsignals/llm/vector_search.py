"""Exact top-k search by inner product, pruned with the means and deviations of vector segments.

Split two vectors into the same segments. Within a segment of m components with means a, b and deviations s, t
their inner product is at most m*a*b + m*s*t. Summed over segments this bounds the whole inner product from above, which is the
same as bounding their distance from below. Few long segments make a cheap bound, many short ones a sharp one. A
candidate is dropped as soon as a bound falls below the k-th best score found so far; survivors get exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

SEGMENTS = (1, 4, 16)
#: Queries that one task handles at a time, and groups into which the candidates are dealt for each of those blocks.
QUERY_BLOCK = 2048
CANDIDATE_ROWS = 100_000


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose products are the upper bound: sqrt(m) times mean and deviation of each segment."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    columns = []
    for part in parts:
        scale = np.sqrt(part.shape[1]) if part.shape[1] else 0.0
        columns += [part.mean(1) * scale, part.std(1) * scale] if part.shape[1] else [np.zeros(len(part))] * 2
    return np.stack(columns, 1)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is used only where every sum is exact in it."""
    size = max(1, a.shape[1]) * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    if size < 2**52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class _Best:
    """The k best candidates of each query in a block, by descending score and ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors.astype(np.float64), s) for s in SEGMENTS]
        self.score = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.id = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.filled = np.zeros(len(ids), np.int64)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        floor = np.where(self.filled >= self.k, self.score[:, -1].astype(np.float64), -np.inf)
        wide = vectors.astype(np.float64)
        rows = np.arange(len(self.ids))
        for own, segments in zip(self.levels, SEGMENTS):
            bound = own[rows] @ segment_statistics(wide, segments).T
            near = bound * (1 + 1e-9 * np.sign(bound)) + 1e-3 >= floor[rows, None]
            some, keep = near.any(1), near.any(0)
            rows, ids, vectors, wide = rows[some], ids[keep], vectors[keep], wide[keep]
            if not len(ids) or not len(rows):
                return
        score = exact_products(self.vectors[rows], vectors)
        for at, row in enumerate(rows):
            good = np.flatnonzero((score[at] >= floor[row]) & (ids != self.ids[row]))
            if not len(good):
                continue
            n = self.filled[row]
            all_scores = np.concatenate((self.score[row, :n], score[at, good]))
            all_ids = np.concatenate((self.id[row, :n], ids[good]))
            if len(all_scores) > 4 * self.k:
                cut = np.partition(all_scores, len(all_scores) - self.k)[len(all_scores) - self.k]
                all_scores, all_ids = all_scores[all_scores >= cut], all_ids[all_scores >= cut]
            order = np.lexsort((all_ids, -all_scores))[: self.k]
            self.filled[row] = len(order)
            self.score[row, : len(order)], self.id[row, : len(order)] = all_scores[order], all_ids[order]

    def rows(self) -> pa.RecordBatch:
        valid = np.arange(self.k) < self.filled[:, None]
        query = np.repeat(self.ids[:, None], self.k, 1)
        return pa.record_batch({"query_id": query[valid], "vec_id": self.id[valid], "score": self.score[valid]})


def _matrix(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), dtype=np.int64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the largest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and `vector`, an array of integers without nulls. Equal scores rank by vec_id. A query
    is never its own candidate; this goes by vec_id. Only vectors of the same length are compared. Each repeated
    candidate counts; repeated queries answer once.
    """
    queries = queries.select("vec_id", "vector").dropDuplicates()
    width = F.size("vector").alias("width")
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((queries, QUERY_BLOCK), (candidates, CANDIDATE_ROWS)))
    place = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    each = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    asked = queries.select(width, place(blocks).alias("block"), each(groups).alias("group"), F.lit(0).alias("role"), "vec_id", "vector")
    offered = candidates.select(width, each(blocks).alias("block"), place(groups).alias("group"), F.lit(1).alias("role"), "vec_id", "vector")
    keys = ["width", "block", "group"]
    dealt = asked.unionByName(offered).repartition(*keys).sortWithinPartitions(*keys, "role")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, best, waiting = None, None, []
        for batch in batches:
            marks = np.stack([np.asarray(batch[c]) for c in (*keys, "role")], 1)
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(marks)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if begin == end:
                    continue
                *own, role = marks[begin].tolist()
                part = batch.slice(begin, end - begin)
                ids, vectors = np.asarray(part["vec_id"], dtype=np.int64), _matrix(part["vector"])
                if own != key:
                    if best is not None:
                        yield best.rows()
                    key, best, waiting = own, None, []
                if role == 0:
                    waiting.append((ids, vectors))
                    continue
                if best is None and waiting:
                    best = _Best(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]), k)
                for at in range(0, len(ids), 1024) if best is not None else ():
                    best.add(ids[at : at + 1024], vectors[at : at + 1024])
        if best is not None:
            yield best.rows()

    found = dealt.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame, column: str = "embedding", scale: int = 64) -> DataFrame:
    """vec_id and floor(scale * x) of each component; rows with a null id, vector or component, NaN or infinity go."""
    x = F.col(column).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & x.isNotNull() & usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20, among all other rows."""
    vectors = saved(integer_vectors(table(spark, folder, "embeddings")))
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)
