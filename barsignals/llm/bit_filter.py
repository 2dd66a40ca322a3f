"""A filter of bounded size that tells most rows of a large table apart from those that a join could match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 32 bits for each hash, within these bounds (64 MB at most).
SIZES = (1 << 20, 1 << 29)


def bit_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Two bits for each 64-bit hash in a column, in words of 64 bits that the cluster has merged.

    A hash in the column always passes `may_hold`; others rarely do, more often once the filter can't grow any more. So it
    may only spare work, and an exact comparison has to follow.
    """
    low, high = SIZES
    size = min(high, max(low, 1 << (32 * hashes.count()).bit_length()))
    hash = F.col(column)
    places = F.explode(F.array(hash.bitwiseAND(size - 1), F.shiftrightunsigned(hash, 32).bitwiseAND(size - 1)))
    words = hashes.select(places.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits"))
    merged = words.toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[np.asarray(merged["word"])] = np.asarray(merged["bits"])
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the column that the filter was made from."""
    last, hashes = np.uint64(64 * len(bits) - 1), hashes.astype(np.uint64, copy=False)
    places = ((hashes & last).astype(np.int64), ((hashes >> np.uint64(32)) & last).astype(np.int64))
    first, second = ((bits[p >> 6] >> (p & 63)) & 1 == 1 for p in places)
    return first & second
