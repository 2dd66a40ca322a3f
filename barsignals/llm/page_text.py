"""Main text of web pages, found by a recurrent labeller of text blocks.

A page is a sequence of blocks: the texts between block-level tags. Each block is a vector of its tag path (tags, classes
and ids of all elements around it), its words, its length and its share of links. A bidirectional LSTM in numpy
reads the whole sequence, so a block is judged in the context of the page, and labels every block as article or not.

No page comes labelled. The labeller learns from a sample in which elements that name their role (such as `article`, `nav`
or a class `comments`) mark the blocks inside. During training these names are often replaced by others of the same role
or left out, so it also learns to tell blocks by their words, shape and neighbours.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table
from .wordhash import hash_words

ARTICLE = ("article", "main", "content", "post", "entry", "story", "text")
OTHER = ("nav", "menu", "header", "footer", "aside", "sidebar", "ad", "ads", "advert", "banner", "promo", "sponsored", "form",
         "button", "cookie", "consent", "notice", "alert", "popup", "comment", "comments", "reply", "share", "social", "related",
         "newsletter", "subscribe", "breadcrumb", "breadcrumbs", "pagination", "login", "search", "widget", "toolbar", "copyright")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title svg iframe object".split())
#: Elements that can stand in head; any other one, or text, begins the body even without </head>.
IN_HEAD = frozenset("head title meta link base script style template noscript".split())
#: For tags whose elements may lack an end tag: the open elements that they end, and those beyond which they end none.
_CELLS, _ROWS = {"td", "th"}, {"tr", "td", "th"}
_PARTS = {"tbody", "thead", "tfoot"}
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": (_CELLS, {"tr", "table"}), "th": (_CELLS, {"tr", "table"}), "tr": (_ROWS, {"table"}),
            **{part: (_PARTS | _ROWS, {"table"}) for part in _PARTS}, "option": ({"option"}, {"select"})}

#: Pages that the labeller is fitted on, and the longest run of blocks that it reads of each of these.
FIT_PAGES, FIT_BLOCKS = 500, 80
PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 96, 64, 16
WIDTH = PATH_SIZE + WORD_SIZE + 3
EPOCHS, BATCH = 10, 50
#: Pages that are labelled together.
GROUP = 256


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


class _Blocks(HTMLParser):
    """Cuts a page into blocks. White space within a block becomes one space; character references are decoded."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.held: list[str] = []
        self.links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        if text and not any(tag in HIDDEN for tag, _ in self.open):
            path = tuple(name for tag, names in self.open if tag not in INLINE for name in names)
            self.blocks.append(Block(path, text, min(1.0, self.links / len(text))))
        self.held, self.links = [], 0

    def _end_head(self) -> None:
        for at, (tag, _) in enumerate(self.open[:3]):
            if tag == "head":
                self._end_block()
                del self.open[at:]
                return

    def _end_implied(self, tag: str) -> None:
        ended, beyond = ENDED_BY[tag]
        first = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in beyond:
                break
            if self.open[at][0] in ended:
                first = at
        if first is not None:
            del self.open[first:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            self.held.append(" " if tag == "br" else "")
        else:
            self._end_block()
            while self.open and (self.open[-1][0] in INLINE or self.open[-1][0] == "p"):
                self.open.pop()
            if tag in ENDED_BY:
                self._end_implied(tag)
        if tag not in EMPTY:
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
            self.open.append((tag, (tag, *re.findall(r"[^\W\d_]+", named))))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        self.held.append(data)
        if any(tag == "a" for tag, _ in self.open[-4:]):
            self.links += len(data.strip())


def blocks(html: str) -> list[Block]:
    """Visible text blocks of a page in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def named_role(path: tuple[str, ...]) -> int | None:
    """1 within an element named as article, 0 within one named otherwise (also inside an article), None if none is."""
    role = None
    for name in path:
        if name in OTHER and not (name == "header" and role == 1):
            return 0
        if name in ARTICLE:
            role = 1
    return role


@lru_cache(1 << 12)
def _place(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % PATH_SIZE


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block: hashed path names, hashed words, length, links and ending."""
    rows = np.zeros((len(page), WIDTH), np.float32)
    for row, block in zip(rows, page):
        row[[_place(name) for name in block.path]] = 1
    words = hash_words(pa.array([block.text.encode("utf-8", "replace") for block in page]), lower=True)
    lengths = np.maximum(words.per_row(), 1)
    places = words.row * WORD_SIZE + (words.hash % np.uint64(WORD_SIZE)).astype(np.int64)
    counts = np.bincount(places, minlength=len(page) * WORD_SIZE).reshape(-1, WORD_SIZE)
    rows[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / lengths[:, None]
    rows[:, -3], rows[:, -2] = np.log1p(lengths) / 5, [block.linked for block in page]
    rows[:, -1] = [block.text[-1] in ".!?…" for block in page]
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Two LSTMs that read a page forwards and backwards, and a logistic output on both."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            rng, h = np.random.default_rng(3), HIDDEN_SIZE
            for way in "fb":
                self.weights[way + "x"] = rng.normal(0, 0.15, (WIDTH, 4 * h)).astype(np.float32)
                self.weights[way + "h"] = rng.normal(0, 0.15, (h, 4 * h)).astype(np.float32)
                self.weights[way + "0"] = np.repeat(np.float32([0, 1, 0, 0]), h)
            self.weights |= {"out": rng.normal(0, 0.3, 2 * h).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _read(self, way: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of x (steps, pages, WIDTH); padding leaves the state as it is."""
        h = HIDDEN_SIZE
        state = cell = np.zeros((x.shape[1], h), np.float32)
        drive, states, trace = x @ self.weights[way + "x"] + self.weights[way + "0"], np.empty((*x.shape[:2], h), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = drive[t] + state @ self.weights[way + "h"]
            keep = _sigmoid(gates[:, : 3 * h])
            new, on = np.tanh(gates[:, 3 * h :]), real[t][:, None]
            following = keep[:, h : 2 * h] * cell + keep[:, :h] * new
            shape = np.tanh(following)
            trace.append((t, state, cell, keep, new, shape))
            cell = np.where(on, following, cell)
            state = np.where(on, keep[:, 2 * h :] * shape, state)
            states[t] = state
        return states, trace

    def chances(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        forward, backward = self._read("f", x, real), self._read("b", x, real)
        both = np.concatenate((forward[0], backward[0]), 2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"]), (both, forward[1], backward[1])

    def slopes(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the known labels, by backpropagation through time."""
        h = HIDDEN_SIZE
        chance, (both, *traces) = self.chances(x, real)
        error = ((chance - labels) * known / max(1, known.sum())).astype(np.float32)
        found = {"out": np.einsum("tp,tph->h", error, both), "bias": error.sum(keepdims=True)[0]}
        for way, trace, part in zip("fb", traces, (slice(0, h), slice(h, 2 * h))):
            own = error[:, :, None] * self.weights["out"][part]
            pulls = np.zeros((*x.shape[:2], 4 * h), np.float32)
            back, back_cell, recurrent = np.zeros((x.shape[1], h), np.float32), 0, np.zeros_like(self.weights[way + "h"])
            for t, state, cell, keep, new, shape in reversed(trace):
                on, total = real[t][:, None], back + own[t]
                inner = total * keep[:, 2 * h :] * (1 - shape * shape) + back_cell
                gate = np.concatenate((inner * new, inner * cell, total * shape), 1) * keep * (1 - keep)
                pulls[t] = np.concatenate((gate, inner * keep[:, :h] * (1 - new * new)), 1) * on
                recurrent += state.T @ pulls[t]
                back = np.where(on, pulls[t] @ self.weights[way + "h"].T, total)
                back_cell = np.where(on, inner * keep[:, h : 2 * h], back_cell)
            found |= {way + "x": np.einsum("tpi,tpg->ig", x, pulls, optimize=True), way + "h": recurrent, way + "0": pulls.sum((0, 1))}
        return found

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Whether each block of each page belongs to the article."""
        order, labels = sorted(range(len(pages)), key=lambda i: len(pages[i])), [np.zeros(0, bool)] * len(pages)
        for at in range(0, len(order), 32):
            group = [i for i in order[at : at + 32] if pages[i]]
            if group:
                x, real = _padded([vectors(pages[i]) for i in group])
                chance = self.chances(x, real)[0]
                for column, i in enumerate(group):
                    labels[i] = chance[: len(pages[i]), column] >= 0.5
        return labels


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Arrays of (steps, pages, ...) and where they hold a block."""
    x = np.zeros((max(map(len, rows)), len(rows), *rows[0].shape[1:]), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for column, row in enumerate(rows):
        x[: len(row), column], real[: len(row), column] = row, True
    return x, real


def _renamed(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """A page whose role names are each kept, replaced by another of their role, or left out."""
    names = {name for block in page for name in block.path if name in ARTICLE or name in OTHER}
    drawn = {}
    for name in sorted(names):
        way = rng.random()
        drawn[name] = name if way < 0.45 else str(rng.choice(ARTICLE if name in ARTICLE else OTHER)) if way < 0.85 else "div"
    return [Block(tuple(drawn.get(name, name) for name in block.path), block.text, block.linked) for block in page]


def fit(pages: list[str]) -> Labeller:
    """Fit a labeller on the blocks of these pages whose role is named."""
    labeller, rng = Labeller(), np.random.default_rng(5)
    cut = [page for page in map(blocks, pages) if any(named_role(b.path) is not None for b in page)]
    first, second = ({k: np.zeros_like(v) for k, v in labeller.weights.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(cut))
        for at in range(0, len(order), BATCH):
            group = []
            for i in order[at : at + BATCH]:
                begin = int(rng.integers(0, max(1, len(cut[i]) - FIT_BLOCKS + 1)))
                group.append(cut[i][begin : begin + FIT_BLOCKS])
            roles = [np.array([-1 if (r := named_role(b.path)) is None else r for b in page], np.float32) for page in group]
            x, real = _padded([vectors(_renamed(page, rng)) for page in group])
            labels = _padded(roles)[0]
            step += 1
            for name, slope in labeller.slopes(x, real, labels, real & (labels >= 0)).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope * slope - second[name])
                scale = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7
                labeller.weights[name] = labeller.weights[name] - 0.02 * first[name] / (1 - 0.9**step) / scale
    return labeller


def fit_on(pages: DataFrame) -> Labeller:
    """Fit on FIT_PAGES pages chosen by a hash of their text."""
    hashed = pages.filter("html IS NOT NULL").select(F.xxhash64("html").alias("hash"))
    chosen = hashed.distinct().orderBy("hash").limit(FIT_PAGES)
    sample = pages.withColumn("hash", F.xxhash64("html")).join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.first("html").alias("html"))
    return fit([row["html"] for row in sample.orderBy("hash").collect()])


def main_text(labeller: Labeller, html: Column) -> Column:
    """The article blocks of each page, joined by an empty line; empty for null and where there are none."""

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            texts = []
            for at in range(0, len(part), GROUP):
                pages = [blocks(page or "") for page in part.iloc[at : at + GROUP]]
                texts += ["\n\n".join(b.text for b, kept in zip(page, label) if kept) for page, label in zip(pages, labeller.label(pages))]
            yield pd.Series(texts, dtype=object)

    return extract(html)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(fit_on(pages.select("html")), F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
