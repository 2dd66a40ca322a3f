"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings that whole families of words share, which toxic
texts use and clean ones don't. It is a trie. Its product with the Levenshtein automaton for one edit finds every term
that a word is or nearly is in one pass over the word's letters. The words around a hit tell abuse from quotation. A
logistic model turns the evidence of a document into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import remainder, saved, table

#: Labelled documents that the lexicon and the model are fitted on, and terms in the lexicon.
FIT_ROWS, MAX_TERMS = 12_000, 5_000
#: A term needs this many toxic documents, at least this part of them, and this part of the two classes' rates.
LEAST_DOCUMENTS, LEAST_PART, PURITY = 3, 0.03, 0.998
#: Lengths of shared beginnings, and the different words that one must have.
STEM_LENGTHS, FAMILY = range(3, 8), 5
#: Words and beginnings from this length on are also found with one letter missing, added or replaced.
EDIT_LENGTH = 4
#: Words before and after a hit that tell its use.
CONTEXT = 8
#: What a hit counts if it is misspelled (nearly all, as spellings that clean texts use are no hits), and if the text quotes it.
NEAR, QUOTED = 0.95, 0.2
THRESHOLD = 0.7
#: Words and moves of the automaton that a task remembers before it starts afresh.
MEMORY = 50_000

QUOTES = "“”„«»"
REPORTING = frozenset("said wrote called quoted quote says dit écrit appelé sagte schrieb nannte zitat dijo escribió llamó cita".split())
_TOKEN = re.compile(r'["]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')


def _plain(text: str) -> str:
    for quote in QUOTES:
        if quote in text:
            text = text.replace(quote, '"')
    return text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _words(text: Column) -> Column:
    """Distinct words of a text, cut as in `Lexicon.evidence`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(text, upper + QUOTES, upper.lower() + '"' * len(QUOTES))
    return F.array_remove(F.array_distinct(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")), "")


class Lexicon(dict):
    """Trie of weighted terms with its Levenshtein automaton; as a dict it remembers words it has looked up.

    A word's value is None or (weight, exact). States of the automaton are sets of (trie node, edits), made when a word
    first needs them; edits is 0 before an edit, 1 right after it and 2 once a letter has matched again. `used` holds
    spellings near a term that clean texts use, and so are no misspellings: whole words, and beginnings with a star.
    """

    def __init__(self, words: dict[str, float], stems: dict[str, float], used: frozenset[str] = frozenset()):
        super().__init__()
        self.used = used
        self.next: list[dict[str, int]] = [{}]
        self.word: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.long: set[int] = set()
        self.long_ends: set[int] = set()
        for terms, ends in ((words, self.word), (stems, self.stem)):
            for term, weight in terms.items():
                path = [0]
                for letter in term:
                    if letter not in self.next[path[-1]]:
                        self.next[path[-1]][letter] = len(self.next)
                        self.next.append({})
                    path.append(self.next[path[-1]][letter])
                ends[path[-1]] = weight
                if len(term) >= EDIT_LENGTH:
                    self.long.update(path)
                    self.long_ends.add(path[-1])
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Add what is reached by leaving out a letter of the term."""
        more = {(child, 1) for node, edits in state if not edits for child in self.next[node].values() if child in self.long}
        return frozenset(state | more)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            child = self.next[node].get(letter)
            if child is not None and (not edits or child in self.long):
                after.add((child, 2 if edits else 0))
            if not edits and node in self.long:
                after.add((node, 1))
                after.update((other, 1) for other in self.next[node].values() if other in self.long)
        return self._closed(after)

    def search(self, word: str) -> tuple[float, dict[str, float]]:
        """Weight of the terms that a word is, and its spellings near a term with their weights.

        An edit at the end of a beginning would only make it another beginning, so a letter must match after it.
        """
        if len(self.moves) > MEMORY:
            self._forget()
        state, exact, near = self.start, 0.0, {}
        for at, letter in enumerate(word, 1):
            key = state, letter
            state = self.moves.get(key)
            if state is None:
                state = self.moves[key] = self._step(*key)
            if not state:
                break
            for node, edits in state:
                if node in self.stem:
                    if not edits:
                        exact = max(exact, self.stem[node])
                    elif edits == 2 and node in self.long_ends:
                        near[word[:at] + "*"] = max(near.get(word[:at] + "*", 0.0), self.stem[node])
        for node, edits in state:
            if node in self.word:
                if not edits:
                    exact = max(exact, self.word[node])
                elif node in self.long_ends:
                    near[word] = max(near.get(word, 0.0), self.word[node])
        return exact, near

    def __missing__(self, word: str) -> tuple[float, bool] | None:
        if len(self) > MEMORY:
            self._forget()
        exact, spellings = self.search(word)
        near = max([0.0, *(weight for spelling, weight in spellings.items() if spelling not in self.used)])
        self[word] = found = (exact, True) if exact else (near, False) if near else None
        return found

    def evidence(self, text: str) -> float:
        """Summed weights of the terms in a text; misspelled and quoted ones count for less."""
        tokens = _TOKEN.findall(_plain(text))
        if not any(map(self.__getitem__, set(tokens))):
            return 0.0
        total = 0.0
        for i, token in enumerate(tokens):
            hit = self[token]
            if hit:
                before, after = tokens[max(0, i - CONTEXT) : i], tokens[i + 1 : i + 1 + CONTEXT]
                quoted = before.count('"') % 2 == 1 and '"' in after or not REPORTING.isdisjoint(before[-3:])
                total += hit[0] * (1 if hit[1] else NEAR) * (QUOTED if quoted else 1)
        return total


@dataclass
class ToxicityModel:
    words: dict[str, float]
    stems: dict[str, float]
    used: frozenset[str]
    weights: np.ndarray

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + np.log1p(evidence) * self.weights[1], -30, 30)))


def _used_spellings(words: dict[str, float], stems: dict[str, float], clean: DataFrame) -> frozenset[str]:
    """Spellings near a term among the words (column term) of clean texts."""

    @F.pandas_udf("array<string>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(words, stems)
        for part in parts:
            yield pd.Series([list(lexicon.search(word)[1]) for word in part], dtype=object)

    return frozenset(row[0] for row in clean.select(F.explode(find("term"))).distinct().collect())


def _evidence(words: dict[str, float], stems: dict[str, float], used: frozenset[str]):
    """Column function for `Lexicon.evidence`."""

    @F.pandas_udf("double")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(words, stems, used)
        for part in parts:
            yield pd.Series([lexicon.evidence(text or "") for text in part], dtype="float64")

    return find


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Regularised intercept and slope; evidence never counts against toxicity."""
    x = np.column_stack((np.ones(len(x)), np.log1p(x)))
    weights = np.zeros(2)
    ridge = np.array([1e-3, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        weights = weights - np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
    return np.concatenate((weights[:1], np.maximum(weights[1:], 0)))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most FIT_ROWS labelled documents, chosen by a hash of doc_id; `labels` has doc_id and toxic (0, 1).

    Null labels are left out. Without any toxic document every score is near 0.
    """
    chosen = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    sample = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = saved(sample.groupBy(F.xxhash64("text").alias("same")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))
    half = F.pmod("same", F.lit(2))
    toxic, clean = (sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first() or (0, 0))
    toxic, clean = toxic or 0, clean or 0
    words = sample.select("toxic", half.alias("half"), F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"), F.sum((1 - F.col("toxic")) * F.col("half")).alias("c1"))
    words = saved(words)
    rate = F.col("t") / (toxic + 1) / (F.col("t") / (toxic + 1) + F.col("c") / (clean + 1))
    good = (F.col("t") >= max(LEAST_DOCUMENTS, LEAST_PART * toxic)) & (rate >= PURITY)
    stems = words.filter(F.length("term") > STEM_LENGTHS[0]).select("t", "c", F.explode(F.transform(
        F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length("term") - 1, F.lit(STEM_LENGTHS[-1]))), lambda n: F.substr("term", F.lit(1), n))).alias("term"))
    stems = stems.groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.sum((F.col("t") > 0).cast("int")).alias("family"))
    weight = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    top = lambda terms: dict(map(tuple, terms.select("term", weight).orderBy(F.desc("t"), "term").limit(MAX_TERMS).collect()))
    stems = top(stems.filter(good & (F.col("family") >= FAMILY)))
    covered = lambda term: any(term[:n] in stems for n in range(1, len(term)))
    stems_kept = {s: w for s, w in stems.items() if w > 0 and not covered(s)}
    kept = {t: w for t, w in top(words.filter(good)).items() if w > 0}
    # A text is weighed by the spellings of the other half, as its own would hide what new clean texts bring.
    used = [_used_spellings(kept, stems_kept, words.filter(part)) for part in ("c > c1", "c1 > 0")]
    found = [sample.filter(half == i).select("toxic", _evidence(kept, stems_kept, used[1 - i])("text").alias("evidence")) for i in (0, 1)]
    found = found[0].union(found[1]).toPandas()
    return ToxicityModel(kept, stems_kept, used[0] | used[1], _fit_logistic(found["evidence"].to_numpy(float), found["toxic"].to_numpy(float)))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text; null and empty texts get the score of a text without any term."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(model.words, model.stems, model.used)
        for part in parts:
            yield pd.Series(model.score(np.array([lexicon.evidence(t or "") for t in part], dtype=float)))

    return score(text)


def learned_part(labels: DataFrame) -> DataFrame:
    """The labels that models may learn from; one fold in three is held out."""
    return labels.filter(remainder(F.col("doc_id"), 3) != 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out third."""
    docs = table(spark, folder, "documents")
    model = fit(docs, learned_part(table(spark, folder, "labels")))
    scored = docs.select("doc_id", F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
                         toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
