"""Scores of texts under a log-bilinear language model trained with noise-contrastive estimation.

The last CONTEXT words before a word each have a vector; weighted by their distance and added up, they predict the word.
Every frequent word has vectors of its own, as context and as prediction. How many do grows with the corpus. Rarer words
share classes by their first two bytes and follow their smoothed counts within a class.

The products of a prediction with the vectors of all units are normalised at once. A unit is a frequent word, a shared
class or a group of less frequent words, whose members are normalised in a second product. So the probabilities of all
texts add up to one, and the cost of a word grows with the square root of the vocabulary only.

Training reads all training texts once, in rounds: each task starts from the same vectors and learns from its texts, and
what the tasks changed is averaged. Observed words are told from noise words drawn by frequency.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import wordhash
from .storage import remainder, saved, table

#: Classes for words without vectors of their own.
SHARED = 64
#: Words with vectors of their own: this many times the cube root of the number of training tokens, if seen often enough.
#: A corpus of 100 TB (some 16e12 words) gives 2.5 million words, whose vectors take 0.7 GB in a task.
GROWTH, LEAST_COUNT = 100, 5
#: Words whose counts every task holds at least; counts of rarer ones are joined.
COMMON = 1 << 17
END = 1
#: Words before a word that predict it, length of the vectors (the last number is a bias), and noise words for a batch of BATCH tokens.
CONTEXT, WIDTH, NOISE, BATCH = 3, 32, 64, 1024
#: Tokens normalised at once; their products with all units stay in a processor's cache.
SCORED = 256
#: Rounds of training, least steps on a slice of texts (small ones are read again), and the rate of learning.
ROUNDS, STEPS, RATE = 3, 20, 0.1
#: Rows of the model that are averaged together.
BLOCK = 1024
#: Words gathered before a task passes their counts on.
GATHER = 1 << 22


def _tokens(words: wordhash.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, shared classes and rows of all words, with an end after each row's last one."""
    places = np.arange(len(words.hash)) + words.row
    ends = np.cumsum(words.per_row() + 1) - 1
    hashes, shared, rows = (np.empty(len(places) + words.rows, t) for t in (np.uint64, np.int64, np.int64))
    first = words.data[words.begin].astype(np.int64) if len(places) else places
    second = words.data[np.minimum(words.begin + 1, words.end - 1)].astype(np.int64) if len(places) else places
    lower = lambda b: b + 32 * ((b >= 65) & (b <= 90))
    hashes[places], shared[places], rows[places] = words.hash, (lower(first) * 37 + lower(second)) % SHARED, words.row
    hashes[ends], shared[ends], rows[ends] = END, SHARED, np.arange(words.rows)
    return hashes, shared, rows


def word_counts(docs: DataFrame) -> DataFrame:
    """word (a hash), shared (its class if it is not frequent) and count over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            hashes, shared = (np.concatenate(x) for x in zip(*held))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            return pa.record_batch({"word": word.view(np.int64), "shared": shared[at].astype(np.int32), "count": n.astype(np.int64)})

        for batch in batches:
            for _, words in wordhash.slices(batch, "text", lower=True):
                held.append(_tokens(words)[:2])
                size += len(held[-1][0])
                if size > GATHER:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    partial = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word long, shared int, count long")
    return partial.groupBy("word", "shared").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The common words in hash order, with count and class; `total` of shared classes is their count with smoothing.

    Classes are the shared ones, the end, and then one for each word with vectors of its own, by falling count `own`.
    """

    word: np.ndarray
    count: np.ndarray
    kind: np.ndarray
    total: np.ndarray
    own: np.ndarray
    tokens: int
    distinct: int

    def look_up(self, hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 if the word is not common."""
        if not len(self.word):
            return shared, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.word, hashes), len(self.word) - 1)
        known = self.word[at] == hashes
        return np.where(known & (self.kind[at] >= 0), self.kind[at], shared), np.where(known, self.count[at], -1)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words and the sums over all words that smoothing needs."""
    sums = counts.agg(F.sum("count"), F.count("*")).first()
    wanted = int(GROWTH * np.cbrt(sums[0] or 0))
    top = counts.orderBy(F.desc("count"), "word").limit(max(COMMON, wanted + 1)).toArrow()
    word, count = np.asarray(top["word"]).view(np.uint64), np.asarray(top["count"])
    shared = np.asarray(top["shared"])
    rank = np.cumsum(word != END) - 1
    own = (word != END) & (rank < wanted) & (count >= LEAST_COUNT)
    kind = np.where(own, SHARED + 1 + rank, -1)
    total = np.ones(SHARED + 1)
    for row in counts.groupBy("shared").agg(F.sum(F.col("count") + 1).alias("total")).collect():
        total[row["shared"]] += row["total"]
    np.subtract.at(total, shared[own], count[own] + 1)
    order = np.argsort(word)
    return Vocabulary(word[order], count[order], kind[order], total, count[own], sums[0] or 0, sums[1])


def contexts(kind: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Classes of the CONTEXT tokens before each one, nearest first; before a text there are only ends."""
    place = np.arange(len(kind)) - np.searchsorted(rows, rows)
    return np.stack([np.where(place >= d, np.roll(kind, d), SHARED) for d in range(1, CONTEXT + 1)], axis=1)


class LogBilinear:
    """Vectors of all classes as context, of all units and of the members of groups as predictions, and of the distances.

    All are rows of one table. The last column is a bias, added to the logarithm of a class's frequency.
    """

    def __init__(self, known: Vocabulary):
        mass = np.concatenate((known.total, known.own)).astype(float)
        side = int(np.sqrt(len(known.own)))
        self.group = max(1, 2 * side)
        #: The first class that is a member of a group.
        self.first = SHARED + 1 + side
        starts = np.concatenate((np.arange(self.first), np.arange(self.first, len(mass), self.group)))
        unit = np.add.reduceat(mass, starts)
        self.units, self.members = len(mass), len(mass) + len(unit)
        self.distances = self.members + len(mass) - self.first
        self.frequency = [np.log(m / m.sum()).astype(np.float32) for m in (unit, mass[self.first :])]
        self.sums = [np.cumsum(np.exp(f)) for f in self.frequency]
        self.table = np.zeros((self.distances + CONTEXT, WIDTH), np.float32)
        self.table[: self.units, :-1] = np.random.default_rng(7).normal(0, 0.1, (self.units, WIDTH - 1))
        self.table[self.distances :] = 1

    def unit(self, kind: np.ndarray) -> np.ndarray:
        return np.where(kind < self.first, kind, self.first + (kind - self.first) // self.group)

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        """Sum of a context's vectors, weighted by distance, and a one for the bias."""
        found = np.einsum("bkd,kd->bd", vectors, self.table[self.distances :])
        found[:, -1] = 1
        return found

    def learn(self, context: np.ndarray, kind: np.ndarray, spread: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation; `spread` sums the squared slopes of each row."""
        vectors = self.table.take(context, 0)
        predicted, rows, slopes = self.predict(vectors), [], []
        back = np.zeros_like(predicted)
        inner = np.flatnonzero(kind >= self.first)
        for base, sums, chosen, target in (
            (self.units, self.sums[0], slice(None), self.unit(kind)),
            (self.members, self.sums[1], inner, kind[inner] - self.first),
        ):
            if not len(target):
                continue
            mine = predicted[chosen]
            noise = np.minimum(np.searchsorted(sums, rng.random(NOISE)), len(sums) - 1)
            real, false = self.table.take(base + target, 0), self.table.take(base + noise, 0)
            chance = lambda score: 1 / (1 + NOISE * np.exp(-np.clip(score, -30, 30)))
            pull = 1 - chance(np.einsum("bd,bd->b", mine, real))[:, None]
            push = chance(mine @ false.T)
            back[chosen] += pull * real - push @ false
            rows += [base + target, base + noise]
            slopes += [pull * mine, -push.T @ mine]
        back[:, -1] = 0
        rows += [context.ravel(), self.distances + np.arange(CONTEXT)]
        slopes += [(back[:, None] * self.table[self.distances :]).reshape(-1, WIDTH), np.einsum("bd,bkd->kd", back, vectors)]
        changed, slope = _summed(np.concatenate(rows), np.concatenate(slopes))
        spread[changed] += np.einsum("rd,rd->r", slope, slope) / WIDTH
        self.table[changed] += slope * (RATE / np.sqrt(spread[changed, None]))

    def log_chances(self, context: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each class after its context."""
        found, unit = np.empty(len(kind)), self.unit(kind)
        predicted = np.concatenate([self.predict(self.table.take(context[at : at + BATCH], 0)) for at in range(0, len(kind), BATCH)])
        outputs = self.table[self.units : self.distances].copy()
        outputs[:, -1] += np.concatenate(self.frequency)
        units = len(self.frequency[0])
        for at in range(0, len(kind), SCORED):
            part = slice(at, at + SCORED)
            found[part] = _normalised(predicted[part], outputs[:units], unit[part])
        inner = np.flatnonzero(kind >= self.first)
        inner = inner[np.argsort(unit[inner], kind="stable")]
        for chosen in np.split(inner, np.flatnonzero(np.diff(unit[inner])) + 1) if len(inner) else ():
            low = (unit[chosen[0]] - self.first) * self.group
            members = outputs[units + low : units + low + self.group]
            for at in range(0, len(chosen), SCORED):
                part = chosen[at : at + SCORED]
                found[part] += _normalised(predicted[part], members, kind[part] - self.first - low)
        return found / np.log(10)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows and the sum of each one's values. Most rows occur once, so only the others are added up."""
    order = np.argsort(rows)
    rows = rows[order]
    at = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    sums, times = values.take(order[at], 0), np.diff(at, append=len(rows))
    many = times > 1
    if many.any():
        again = values.take(order[np.repeat(many, times)], 0)
        sums[many] = np.add.reduceat(again, np.cumsum(times[many]) - times[many])
    return rows[at], sums


def _normalised(predicted: np.ndarray, outputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log probability of each target among all outputs."""
    scores = predicted @ outputs.T
    chosen, ones = scores[np.arange(len(target)), target], np.ones(len(outputs), np.float32)
    with np.errstate(over="ignore"):
        total = np.exp(scores, out=scores) @ ones
    if not (total.min() > 1e-30 and total.max() < np.inf):
        scores = predicted @ outputs.T
        most = scores.max(1)
        return chosen - most - np.log(np.exp(scores - most[:, None]) @ ones)
    return chosen - np.log(total)


def _average(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each row of a block over the tasks that changed it."""
    total, seen = np.zeros((BLOCK, WIDTH), np.float32), np.zeros((BLOCK, 1), np.float32)
    for part in parts:
        for rows, change in zip(part["rows"], part["change"]):
            rows = np.frombuffer(rows.as_buffer(), np.int16)
            total[rows] += np.frombuffer(change.as_buffer(), np.float16).reshape(len(rows), -1)
            seen[rows] += 1
    yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int32()), "change": [(total / np.maximum(seen, 1)).tobytes()]})


def train(docs: DataFrame, known: Vocabulary) -> LogBilinear:
    """Learn from all texts, each read in one of ROUNDS rounds."""
    model, spark = LogBilinear(known), docs.sparkSession
    shared_known = spark.sparkContext.broadcast(known)
    for turn in range(ROUNDS):
        shared_model = spark.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, rng = copy.deepcopy(shared_model.value), np.random.default_rng(turn)
            before, spread = model.table.copy(), np.full(len(model.table), 1.0, np.float32)
            for batch in batches:
                for _, words in wordhash.slices(batch, "text", lower=True):
                    hashes, shared, rows = _tokens(words)
                    kind = shared_known.value.look_up(hashes, shared)[0]
                    context = contexts(kind, rows)
                    cuts = np.array_split(rng.permutation(len(kind)), -(-len(kind) // BATCH))
                    for step in range(max(STEPS, len(cuts))):
                        chosen = cuts[step % len(cuts)]
                        model.learn(context[chosen], kind[chosen], spread, rng)
            changed = np.flatnonzero((model.table != before).any(1))
            for rows in np.split(changed, np.flatnonzero(np.diff(changed // BLOCK)) + 1) if len(changed) else ():
                change = (model.table[rows] - before[rows]).astype(np.float16)
                yield pa.record_batch({"block": pa.array([rows[0] // BLOCK], pa.int32()),
                                       "rows": [(rows % BLOCK).astype(np.int16).tobytes()], "change": [change.tobytes()]})

        texts = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select(F.col("text").cast("binary").alias("text"))
        changes = texts.mapInArrow(learn, "block int, rows binary, change binary").groupBy("block").applyInArrow(_average, "block int, change binary")
        for block, change in changes.collect():
            part = model.table[block * BLOCK : (block + 1) * BLOCK]
            part += np.frombuffer(change, np.float32).reshape(BLOCK, -1)[: len(part)]
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every row of `docs` (doc_id, text) after learning from the rows where `training` holds.

    Returns doc_id, n_tokens (words and the end), n_known (tokens that training texts hold), train_tokens, base_score
    and score: log10 probabilities of the whole text under smoothed word counts and under the model. Null texts are
    empty and consist of the end. Without training rows every word is unseen.
    """
    learned = docs.filter(training)
    counts = saved(word_counts(learned))
    known = vocabulary(counts)
    shared_model = docs.sparkSession.sparkContext.broadcast((known, train(learned, known)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared_model.value
        for batch in batches:
            for part, words in wordhash.slices(batch, "text", lower=True):
                hashes, shared, rows = _tokens(words)
                kind, count = known.look_up(hashes, shared)
                common, inner = count >= 0, kind < SHARED
                weight = np.log10(np.maximum(count, 0) + 1.0)
                chance = model.log_chances(contexts(kind, rows), kind)
                chance += np.where(inner, np.where(common, weight, 0) - np.log10(known.total[np.minimum(kind, SHARED)]), 0)
                add = lambda values: np.bincount(rows, values, len(part))
                ends = np.concatenate(([0], np.cumsum(add(~common)))).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_tokens": np.bincount(rows, minlength=len(part)),
                    "common": add(common).astype(np.int64), "base": add(np.where(common, weight, 0)), "model": add(chance),
                    "rare": pa.ListArray.from_arrays(ends, hashes[~common].view(np.int64))})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    scored = texts.mapInArrow(score, f"doc_id {kind}, n_tokens long, common long, base double, model double, rare array<long>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "count"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1.0)).alias("weight"))
    found, weight = F.coalesce("found", F.lit(0)), F.coalesce("weight", F.lit(0.0))
    smooth = float(np.log10(known.tokens + known.distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + found).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + weight - F.col("n_tokens") * smooth).alias("base_score"), (F.col("model") + weight).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model that has not seen one seventh of them."""
    held_out = lambda: F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = score_texts(table(spark, folder, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
