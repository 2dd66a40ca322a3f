"""Hashes of words and of runs of words, computed over whole Arrow batches with numpy.

Words are maximal runs of bytes other than tab, line feed, vertical tab, form feed, carriage return and space.
A null text has no words. All hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = b"\t\n\v\f\r "
#: Texts are hashed in slices of about this many bytes, so memory does not grow with the size of an Arrow batch.
SLICE_BYTES = 1 << 19

_BYTE_STEP = 0x9E3779B97F4A7C15 | 3
_WORD_STEP = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64 and their inverses, extended when a longer slice needs them."""

    def __init__(self, step: int):
        self.step, self.up, self.down = step, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.step), ("down", pow(self.step, -1, 1 << 64))):
                run = np.full(size, base & (2**64 - 1), np.uint64)
                run[0] = 1
                setattr(self, name, np.cumprod(run, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_IS_WHITE = np.isin(np.arange(256), list(WHITE))


@dataclass
class Words:
    """The words of some rows, in order: `row` counts from 0 within the slice, `begin` and `end` are byte positions."""

    data: np.ndarray
    row: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: int

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def text(self, k: int) -> bytes:
        return self.data[self.begin[k] : self.end[k]].tobytes()


def hash_word(word: bytes) -> int:
    """The hash that `slices` gives one word."""
    return int(hash_words(pa.array([word], pa.binary()), False).hash[0])


def hash_words(texts: pa.Array, lower: bool) -> Words:
    """Words of a binary column; `lower` hashes A-Z as a-z."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(data, none, none, none, np.empty(0, np.uint64), len(texts))
    white = _IS_WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    solid = ~white
    begins = solid & (cut[:-1] | np.concatenate(([True], white[:-1])))
    ends = solid & (cut[1:] | np.concatenate((white[1:], [True])))
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _byte_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin])
    return Words(data, np.searchsorted(offsets, begin, "right") - 1, begin, end, hashes, len(texts))


def slices(batch: pa.RecordBatch, column: str, lower: bool) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Cut a batch into slices of about SLICE_BYTES of text (one row at least) and hash the words of each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    at = 0
    while at < len(sizes):
        n = max(1, int(np.searchsorted(np.cumsum(sizes[at : at + 65536]), SLICE_BYTES, "right")))
        part = batch.slice(at, n)
        yield part, hash_words(part[column], lower)
        at += n


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of `length` consecutive words within one row: index of its first word, and its hash."""
    n = len(words.hash)
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = _word_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:-1], out=sums[1:])
    first = np.flatnonzero(words.row[: n - length + 1] == words.row[length - 1 :])
    return first, mix((sums[first + length] - sums[first]) * down[first])


def whole(words: Words) -> np.ndarray:
    """A hash of each row's whole word sequence; rows without words get 0."""
    n = len(words.hash)
    up, down = _word_powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:-1], out=sums[1:])
    ends = np.cumsum(words.per_row())
    begins = ends - words.per_row()
    return np.where(ends > begins, mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64)), np.uint64(0))


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of `length` words; a shorter row is one run of all its words."""
    first, hashes = runs(words, length)
    cuts = np.searchsorted(words.row[first], np.arange(words.rows + 1))
    counts, texts = words.per_row(), whole(words)
    sets = []
    for i in range(words.rows):
        if counts[i] < length:
            sets.append(texts[i : i + 1] if counts[i] else hashes[:0])
            continue
        found = np.sort(hashes[cuts[i] : cuts[i + 1]])
        sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
    return sets
