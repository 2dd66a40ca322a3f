"""Toxicity, page text, token counts and language model on small made-up inputs."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsignals.llm import language_model, page_text, toxicity
from barsignals.llm.token_count import TokenCounter, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer

    own, library, rng = TokenCounter(VOCABULARY), Tokenizer.from_file(VOCABULARY), random.Random(4)
    pieces = [*"aab  \n\t'ste!é1界\x85　", "<|endoftext|>", "<|endof", "'ll", " the", "antidisestablishment", "2024"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 30)))
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert own.count(text) == own.count(text, rng.randint(1, 9)) == want, text


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (None, "the the", 5), (3, "x " * 600, 5)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, VOCABULARY).collect()}
    assert found[1] == found[2] == (0, 0, False) and found[None] == (7, 2, False) and found[3][2]


def test_toxicity_finds_terms_misspellings_and_quotes(spark):
    # The terms are invented; no real insult is needed.
    rng = random.Random(2)
    plain = [f"word{i:03}" for i in range(200)]
    rows = []
    for i in range(300):
        words = rng.choices(plain, k=30)
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["grobblenok", "flimzard"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(d, t) for d, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(d, x) for d, _, x in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    lexicon = toxicity.Lexicon(model.words, model.stems)
    assert lexicon["grobblenok"][1] and not lexicon["groblenok"][1] and lexicon["grblnok"] is None and lexicon["word001"] is None
    assert lexicon.evidence("a grobblenok b") > lexicon.evidence("a groblenok b") > lexicon.evidence('he "grobblenok b" c') > 0
    cases = spark.createDataFrame([("you flimzard!",), ("you flimzzard!",), ("word001",), ("",), (None,)], "text string")
    scores = [r[0] for r in cases.select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert min(scores[:2]) >= toxicity.THRESHOLD > max(scores[2:]) and scores[3] == scores[4]
    assert toxicity.fit(docs.limit(0), labels.limit(0)).words == {}


def test_toxicity_finds_misspelled_short_terms_and_families(spark):
    # The terms are invented; clean texts use "rask", which is one letter from "vrask".
    rng = random.Random(8)
    plain, terms = [f"word{i:03}" for i in range(200)] + ["rask"] * 9, ["vrask", *("snorb" + end for end in ("ling", "ish", "ed", "ax", "out"))]
    rows = [(i, " ".join([*rng.choices(plain, k=30), *([terms[i // 5 % 6]] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs)
    cases = ["vrrask", "vrsk", "snorrbling", "znorbish", "rask", "word001"]
    scores = spark.createDataFrame([(f"you {x}",) for x in cases], "text string").select(toxicity.toxicity(model, F.col("text"))).collect()
    assert [r[0] >= toxicity.THRESHOLD for r in scores] == [True] * 4 + [False] * 2


@pytest.fixture(scope="module")
def labeller():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["sun", "rain", "wind", "tree", "hill"]) for _ in range(n)) + "."
    page = lambda: ("<nav><ul>" + "<li><a href=/>home</a></li>" * 4 + "</ul></nav><article><h1>" + text(4) + "</h1>"
                    + "".join(f"<p>{text(rng.randint(5, 40))}</p>" for _ in range(5)) + "</article><div class=comments><p>" + text(9)
                    + "</p></div><footer>&copy; us</footer>")
    return page_text.fit([page() for _ in range(150)])


def test_page_text_keeps_the_article(spark, labeller):
    html = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=/>home</a></nav><article><h1>sun &amp; rain.</h1>"
            "<p>wind\n  tree <b>hill</b><br>sun rain wind tree.</article><div class='comments'><p>rain rain.</p></div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(html,), (None,), ("",), ("<",)], "html string")
    found = [r[0] for r in pages.select(page_text.main_text(labeller, F.col("html"))).collect()]
    assert found == ["sun & rain.\n\nwind tree hill sun rain wind tree.", "", "", found[3]]


def test_gradient_of_the_labeller():
    rng = np.random.default_rng(0)
    model = page_text.Labeller()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x, real = rng.normal(size=(4, 2, page_text.WIDTH)), np.array([[1, 1], [1, 1], [1, 0], [1, 0]], bool)
    labels = rng.integers(0, 2, (4, 2))
    loss = lambda: -np.where(labels == 1, np.log(p := model.chances(x, real)[0]), np.log(1 - p))[real].mean()
    slopes = model.slopes(x, real, labels, real)
    for name in ("fh", "bx", "f0", "out"):
        at = (0,) * model.weights[name].ndim
        model.weights[name][at] += 1e-3
        high = loss()
        model.weights[name][at] -= 2e-3
        low = loss()
        model.weights[name][at] += 1e-3
        assert abs((high - low) / 2e-3 - slopes[name][at]) < 1e-3


def test_language_model_is_normalised_and_beats_word_counts(spark):
    rng = random.Random(5)
    kinds = [[f"{c}{i}" for i in range(40)] for c in "abc"]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=60))) for i in range(400)] + [(900, None), (901, ""), (902, "never seen"), (902, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 300).collect()}
    held_out = [found[i] for i in range(300, 400)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 1000
    assert found[900].n_tokens == found[901].n_tokens == 1 and found[902].n_known == 1 and found[0].train_tokens == 300 * 61
    counts = Counter(word for i, text in rows[:300] for word in [*text.split(), None])
    base = lambda text: sum(math.log10((counts[w] + 1) / (300 * 61 + len(counts) + 1)) for w in [*text.split(), None])
    assert all(abs(found[i].base_score - base(text or "")) < 1e-6 for i, text in rows)


def test_language_model_chances_of_all_words_add_up_to_one():
    own = np.sort(np.random.default_rng(1).integers(5, 900, 1000))[::-1]
    none = np.empty(0, np.int64)
    known = language_model.Vocabulary(none.view(np.uint64), none, none, np.full(language_model.SHARED + 1, 50.0), own, 10**6, 2000)
    model = language_model.LogBilinear(known)
    classes, rng = np.arange(model.units), np.random.default_rng(2)
    spread = np.ones(len(model.table), np.float32)
    for _ in range(20):
        model.learn(rng.integers(0, model.units, (200, language_model.CONTEXT)), rng.integers(0, model.units, 200), spread, rng)
    for context in ([3, 900, 70], [language_model.SHARED] * 3):
        chances = 10 ** model.log_chances(np.tile(context, (len(classes), 1)), classes)
        assert abs(chances.sum() - 1) < 1e-4 and chances.std() > 0


def test_language_model_adds_up_repeated_rows_only():
    values = np.arange(12, dtype=np.float32).reshape(6, 2)
    rows, sums = language_model._summed(np.array([7, 2, 7, 9, 2, 7]), values)
    assert rows.tolist() == [2, 7, 9] and sums.tolist() == [[10, 12], [14, 17], [6, 7]]
    rows, sums = language_model._summed(np.array([3, 1]), values[:2])
    assert rows.tolist() == [1, 3] and sums.tolist() == [[2, 3], [0, 1]]


def test_language_model_normalises_scores_beyond_the_range_of_exp():
    outputs = np.array([[100], [98], [-100]], np.float32)
    for sign in (1, -1):
        found = language_model._normalised(np.full((3, 1), sign, np.float32), outputs, np.arange(3))
        assert abs(np.exp(found.astype(float)).sum() - 1) < 1e-4
    low = language_model._normalised(np.full((2, 1), -1, np.float32), outputs[:2], np.arange(2))
    assert abs(np.exp(low.astype(float)).sum() - 1) < 1e-4


def test_language_model_without_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    row = language_model.score_texts(spark.createDataFrame([(1, "a b")], none.schema), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0) and row.score < 0


def test_language_model_vocabulary_grows_with_the_corpus(spark):
    def words(tokens):
        counts = spark.range(20_000).selectExpr("id + 2 AS word", "0 AS shared", f"{tokens} div 20000 AS count")
        return len(language_model.vocabulary(counts).own)

    assert words(20_000 * 8) == 5428 and words(20_000 * 64) == 10857


def test_pages_without_optional_end_tags():
    from barsignals.llm.page_text import blocks

    page = "<html><head><title>Name</title><meta charset=utf-8>{}<article><p>One<p>Two<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table></article>"
    wanted = ["One", "Two", "a", "b", "c", "d", "1", "2", "3"]
    for head in ("", "<body>", "</head><body>", "</head>"):
        found = blocks(page.format(head))
        assert [block.text for block in found] == wanted
        assert max(sum(name == "li" for name in block.path) for block in found) == 2 and not any("head" in block.path for block in found)
    assert [block.text for block in blocks("<head><title>T</title>Text <b>goes</b> on")] == ["Text goes on"]
    many = blocks("<ul>" + "<li>item" * 5000)
    assert len(many) == 5000 and len(many[-1].path) == 2
