"""Token counts of a byte-level BPE vocabulary from a compiled finite-state transducer.

Within one pre-token the last token of every prefix is determined, and a token may follow another exactly if the two
encode to themselves side by side. So the tokenizer is a deterministic transducer over bytes: a state holds the
vocabulary prefixes that are still open, each with the token before it, and a transition carries the change in the
number of tokens. States and transitions are compiled when a text first needs them.

A text is cut into chunks anywhere. A chunk's map says what it adds to the count after any beginning: nothing between
two pre-tokens can depend on more than the piece up to the first white space after a solid character, so the map is
that head, the count up to the last such place, and the tail behind it. Maps compose associatively, by a prefix scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FIRST_BORDER = regex.compile(r"(?<=\S)(?=\s)")
LAST_BORDER = regex.compile(r"(?r)(?<=\S)(?=\s)")
#: Characters in one chunk of a text.
CHUNK = 1 << 16
#: Compiled transitions and remembered pre-tokens per process; beyond it they are compiled afresh.
MAX_COMPILED = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file: itself, or the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, merge ranks, and the tokens that text may name literally."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        if any(map(FIRST_BORDER.search, self.special)):
            raise ValueError("tokens named literally in texts may not hold white space")
        self.tokens = {raw(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}

        self.halves = {a + b: (a, b) for a, b in self.ranks}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts of a token along one end, largest first, each with the rank of the merge that ends it."""
        parts, ends = [], len(self.ranks)
        while True:
            parts.append((token, ends))
            if token not in self.halves:
                return parts
            ends = self.ranks[self.halves[token]]
            token = self.halves[token][side]

    def may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether the border between two tokens survives all merges.

        It falls if two parts that touch there exist at one time and their own merge is due before either grows.
        Of equal merges the leftmost comes first.
        """
        left, right = self._edge(before, 1), self._edge(token, 0)
        i, j = len(left) - 1, len(right) - 1
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.ranks.get((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if i == j == 0:
                return True
            if j == 0 or (i > 0 and a_ends <= b_ends):
                i -= 1
            else:
                j -= 1


class Transducer(dict):
    """Counts the tokens of a pre-token; as a dict it remembers the counts it has given."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.children: list[dict[int, int]] = [{}]
        self.token: list[bytes | None] = [None]
        for token in vocabulary.tokens:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = token
        self.may_follow = lru_cache(MAX_COMPILED)(vocabulary.may_follow)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.numbers: dict[tuple, int] = {((0, None, 0),): 0}
        self.states = [((0, None, 0),)]
        self.moves: dict[int, tuple[int, int]] = {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from a state: next state and emitted tokens.

        An open prefix is (trie node, token before it, tokens up to its start less tokens up to here).
        """
        opened, last, emitted = [], None, 0
        for node, before, behind in self.states[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            opened.append((child, before, behind))
            token = self.token[child]
            if last is None and token is not None and (before is None or self.may_follow(before, token)):
                last, emitted = token, behind + 1
        after = (*((n, b, k - emitted) for n, b, k in opened if self.children[n]), (0, last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        move = self.moves[state << 8 | byte] = self.numbers[after], emitted
        return move

    def __missing__(self, pre_token: str) -> int:
        if len(self.moves) > MAX_COMPILED or len(self) > MAX_COMPILED:
            self._forget()
        state = count = 0
        for byte in pre_token.encode("utf-8", "surrogatepass"):
            state, emitted = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            count += emitted
        if len(pre_token) < 64:
            self[pre_token] = count
        return count


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the count; without a tail the whole chunk is head."""

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts tokens of whole texts as the vocabulary's own library does, without begin or end tokens."""

    def __init__(self, path: str):
        vocabulary = Vocabulary(path)
        self.transducer = Transducer(vocabulary)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")

    def span(self, text: str) -> int:
        """Tokens of a piece that begins and ends where pre-tokens must."""
        pieces = self.special.split(text)
        count = self.transducer.__getitem__
        return len(pieces) - 1 + sum(sum(map(count, PRE_TOKEN.findall(piece))) for piece in pieces)

    def map_of(self, chunk: str) -> ChunkMap:
        first = FIRST_BORDER.search(chunk)
        if first is None:
            return ChunkMap(chunk)
        begin, end = first.start(), LAST_BORDER.search(chunk).start()
        return ChunkMap(chunk[:begin], self.span(chunk[begin:end]), chunk[end:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; the piece across their border is counted when both its ends are known."""
        if a.tail is None and b.tail is None:
            return ChunkMap(a.head + b.head)
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.span(a.tail + b.head) + b.count, b.tail)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """Maps of all beginnings of a text, by recursive doubling."""
        if len(maps) < 2:
            return maps
        pairs = self.scan([self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])])
        after = [maps[0]]
        for i in range(1, len(maps)):
            after.append(pairs[i // 2] if i % 2 else self.compose(pairs[i // 2 - 1], maps[i]))
        return after

    def count(self, text: str, chunk: int = CHUNK) -> int:
        if len(text) <= chunk:
            return self.span(text)
        whole = self.scan([self.map_of(text[i : i + chunk]) for i in range(0, len(text), chunk)])[-1]
        return self.span(whole.head) + whole.count + self.span(whole.tail or "")


@lru_cache(2)
def counter(path: str) -> TokenCounter:
    """One compiled counter per process and file."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) for every row; a null text counts as empty.

    `vocabulary` is the path of the vocabulary file, which every executor must have.
    """

    @F.pandas_udf("long")
    def tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(vocabulary).count
        for part in parts:
            yield pd.Series([count(text) for text in part], dtype="int64")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document; `tokenizers` is the folder of vocabulary files, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, folder, "documents"), path)
