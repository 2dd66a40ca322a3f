"""Fill-in-middle training texts: a document is cut in three and reordered, so that a model learns to write the middle.

To place two cuts at random among a text's units, these have to be counted. Crawled corpora repeat much of their text, so a
rolling hash of the last 16 bytes cuts texts into chunks at places that depend on the content alone, and each process
remembers what it has counted: a summary per chunk, found by the chunk's own bytes, so a hash that two chunks share can't
mix them up. A summary holds the number of units that start in the chunk and whether its ends may belong to a unit of the
neighbouring chunk. Sums of summaries tell how many units a text has and which chunk holds a cut; only that one is looked
at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: What starts a unit. A byte that continues a character starts none; white space belongs to the word before it.
UNITS = {"characters": re.compile(rb"[^\x80-\xBF]"), "words": re.compile(rb"[^\x20\x09-\x0D]+")}
WHITE = frozenset(b" \t\n\v\f\r")

#: A chunk ends where the hash is below 2**16 / MEAN_CHUNK, or at the latest after MAX_CHUNK bytes.
MEAN_CHUNK, MAX_CHUNK = 256, 4096
#: Chunks that a process remembers, about 20 MB.
REMEMBERED = 1 << 15
#: Texts are handled in slices of about this many bytes.
SLICE_BYTES = 1 << 20

_GEAR = np.random.default_rng(11).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions behind which a chunk ends. The hash of 16 bits adds up a code for each byte, shifted out after 16 bytes."""
    hashes = _GEAR[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << np.uint16(step)
    return np.flatnonzero(hashes < (1 << 16) // MEAN_CHUNK) + 1


@lru_cache(maxsize=REMEMBERED)
def summary(chunk: bytes, unit: str) -> tuple[int, bool, bool]:
    """Units that start in a chunk seen alone, and whether its first and its last byte may lie within a longer unit."""
    count = len(UNITS[unit].findall(chunk))
    return (count, chunk[0] not in WHITE, chunk[-1] not in WHITE) if unit == "words" else (count, False, False)


class CountedText:
    """A text with the number of units before each of its chunks."""

    def __init__(self, text: bytes, ends: np.ndarray, unit: str):
        self.text, self.unit, self.begins, self.before, self.joined = text, unit, [], [], []
        count, open_end, begin = 0, False, 0
        for end in (*ends.tolist(), len(text)):
            while begin < end:
                stop = min(end, begin + MAX_CHUNK)
                own, first, last = summary(text[begin:stop], unit)
                self.begins.append(begin)
                self.before.append(count)
                self.joined.append(open_end and first)
                count += own - self.joined[-1]
                open_end, begin = last, stop
        self.count = count

    def place(self, units: int) -> int:
        """The byte position behind so many units."""
        if units in (0, self.count):
            return len(self.text) if units else 0
        k = int(np.searchsorted(self.before, units, "right")) - 1
        begin = self.begins[k]
        end = self.begins[k + 1] if k + 1 < len(self.begins) else len(self.text)
        starts = [found.start() for found in UNITS[self.unit].finditer(self.text[begin:end])]
        return begin + starts[units - self.before[k] + self.joined[k]]


def _draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 for each key, from the sha256 of seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, unit: str = "characters", plain_percent: int = 10, spm_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """doc_id, n (units), form, prefix_units, middle_units and output for every row of `docs` (doc_id, text).

    The cuts and the form follow from seed and doc_id, so reruns agree. `form` is psm (prefix, suffix, middle) or, for
    `spm_percent` of the rest, spm (suffix, prefix, middle). It is plain, with the text as it is and no unit numbers, for
    `plain_percent` of the rows, for empty and null texts and for those that hold one of the marks. Rows with a null
    doc_id all draw the same numbers; repeated rows give equal results. Other columns are ignored.
    """
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(text: bytes, ends: np.ndarray, draws: list[int]) -> tuple:
        counted = CountedText(text, ends, unit)
        n = counted.count
        if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in marks):
            return n, "plain", None, None, text
        low, high = sorted(draw % (n + 1) for draw in draws[:2])
        a, b = counted.place(low), counted.place(high)
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if draws[3] % 100 < spm_percent:
            return n, "spm", low, high - low, b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))
        return n, "psm", low, high - low, b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch["text"]), dtype=np.int64)
            at = 0
            while at < len(sizes):
                offsets = np.concatenate(([0], np.cumsum(sizes[at : at + 4096])))
                rows = max(1, int(np.searchsorted(offsets, SLICE_BYTES, "right")) - 1)
                part, offsets = batch.slice(at, rows), offsets[: rows + 1]
                texts = part["text"].to_pylist()
                ends = chunk_ends(np.frombuffer(b"".join(texts), np.uint8))
                cuts = np.searchsorted(ends, offsets, "right")
                made = [rearrange(text, ends[cuts[i] : cuts[i + 1]] - offsets[i], draws)
                        for i, (text, draws) in enumerate(zip(texts, part["draws"].to_pylist()))]
                n, form, prefix, middle, output = zip(*made)
                yield pa.record_batch([part["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                                       pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                                      ["doc_id", "n", "form", "prefix_units", "middle_units", "output"])
                at += rows

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                        _draws(F.col("doc_id"), seed).alias("draws"))
    made = texts.mapInArrow(cut, "doc_id long, n long, form string, prefix_units long, middle_units long, output binary")
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))


def document_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for fill-in-middle training, as digests of the outputs and of the texts restored from them."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
