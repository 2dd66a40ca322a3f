"""Approximate nearest neighbours by inner product, with one bit for each component of a randomly rotated vector.

A random rotation spreads a vector o evenly over its new components, and the code keeps only their signs s. For a rotated
query q the estimate of the inner product is |o|**2 / sum(|o_i|) * (s . q). Its error behaves like that of a random direction,
with a standard deviation known for each vector. Short vectors are rotated into a space of more components, which
gives more bits and smaller errors. The search estimates all candidates from their codes and takes exact products only of
those whose estimate plus `CONFIDENCE` deviations reaches the k-th best exact product found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table

#: Bits of a code; vectors with more components get one bit for each of them.
LEAST_BITS = 128
CONFIDENCE = 1.9
#: Queries that one task handles at a time, and vector components of the candidates that it compares them with.
QUERY_BLOCK = 4096
CANDIDATE_VALUES = 4_000_000
#: Candidates whose estimates are in memory at once.
STEP = 1024


@lru_cache(maxsize=4)
def rotation(width: int) -> np.ndarray:
    """A random rotation of `width` components into at least LEAST_BITS; the same for all vectors of a width."""
    bits = -(-max(width, LEAST_BITS) // 8) * 8
    square, triangle = np.linalg.qr(np.random.default_rng(width).standard_normal((bits, bits)))
    return (square * np.sign(np.diag(triangle)))[:width].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the factor that turns a product with the signs into an estimate, and the deviation for a query of length 1."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    total, bits = np.abs(turned).sum(1, dtype=np.float64), turned.shape[1]
    match = total / np.sqrt(bits)
    return np.packbits(turned > 0, axis=1), length / total, length * np.sqrt(np.maximum(0, 1 / match**2 - 1) / (bits - 1))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def coded(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id, vector, width, code, factor and deviation of every usable row.

    Rows with a null id, a null, empty or zero vector, or a component that is null, NaN or infinite take no part.
    """
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = embeddings.filter(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.asarray(batch["width"])
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                codes, factor, deviation = encode(_matrix(part["vector"]))
                yield pa.record_batch([*part.columns, pa.array([c.tobytes() for c in codes]), pa.array(factor), pa.array(deviation)],
                                      [*part.schema.names, "code", "factor", "deviation"])

    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("vector"), F.size(x).alias("width"))
    return rows.mapInArrow(add_codes, "vec_id long, vector array<double>, width int, code binary, factor double, deviation double")


def _best(k: int, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, by descending score and ascending id."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query, "left") < k
    return query[keep], score[keep], ids[keep]


def _products(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows. Each sum has the same order, so equal vectors get equal scores."""
    out = np.empty(len(a))
    for at in range(0, len(a), 1 << 16):
        piece = slice(at, at + (1 << 16))
        out[piece] = np.einsum("ij,ij->i", left[a[piece]], right[b[piece]])
    return out


def search_group(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one group for each query of one block."""
    queries, own_ids = _matrix(asked["vector"]), np.asarray(asked["vec_id"])
    length = np.linalg.norm(queries, axis=1)
    turned = (queries / length[:, None]).astype(np.float32) @ rotation(queries.shape[1])
    vectors, ids = _matrix(offered["vector"]), np.asarray(offered["vec_id"])
    factor, deviation = (np.asarray(offered[name]) for name in ("factor", "deviation"))
    codes = np.frombuffer(b"".join(offered["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    found = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
    floor = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), STEP):
        now = slice(at, at + STEP)
        signs = np.unpackbits(codes[now], axis=1).astype(np.float32) * 2 - 1
        estimate = (turned @ signs.T) * factor[now].astype(np.float32)
        first = None
        if at == 0 and estimate.shape[1] > k + 1:
            # The most promising candidates (one more than k, as a query may be among them) give a bar that most others miss.
            first = np.repeat(np.arange(len(queries)), k + 1), np.argpartition(-estimate, k, axis=1)[:, : k + 1].ravel()
            score = _products(queries, vectors, *first)
            score[own_ids[first[0]] == ids[first[1]]] = -np.inf
            floor = np.partition(score.reshape(len(queries), -1), 1, axis=1)[:, 1]
        chosen = estimate + CONFIDENCE * deviation[now].astype(np.float32) >= (floor / length).astype(np.float32)[:, None]
        if first is not None:
            chosen[first] = True
        row, near = np.nonzero(chosen)
        other = own_ids[row] != ids[now][near]
        row, near = row[other], near[other]
        score = _products(queries, vectors[now], row, near)
        better = score >= floor[row]
        new = (row[better], score[better], ids[now][near[better]])
        found = _best(k, *(np.concatenate(pair) for pair in zip(found, new)))
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        floor[full] = np.maximum(floor[full], found[1][np.searchsorted(found[0], full, "right") - 1])
    return pa.table({"query_id": own_ids[found[0]], "vec_id": found[2], "score": found[1]})


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k candidates found nearest to each query; both inputs come from `coded`.

    Scores are exact inner products in double precision, equal ones rank by vec_id. A query is never its own candidate,
    by vec_id. Only vectors of the same width are compared. Repeated candidates count each; repeated queries answer once.
    """
    queries = queries.select("vec_id", "vector", "width").dropDuplicates()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    groups = max(1, -(-(candidates.agg(F.sum("width")).first()[0] or 0) // CANDIDATE_VALUES))
    numbered = saved(candidates.withColumn("group", F.monotonically_increasing_id() % groups))
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    asked = queries.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), each(groups).alias("group"))
    offered = numbered.select("*", each(blocks).alias("block"))
    keys = ("width", "block", "group")
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        lambda left, right: search_group(left, right, k) if left.num_rows and right.num_rows else _nothing(),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nothing() -> pa.Table:
    return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows found for every embedding whose id is divisible by 20, among all other rows."""
    vectors = saved(coded(table(spark, folder, "embeddings")))
    return nearest(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)
