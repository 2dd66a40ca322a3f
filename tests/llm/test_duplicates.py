"""Near duplicates, repeated passages and benchmark leaks against plain Python versions on small made-up texts."""

import random
import re
from itertools import combinations

import pytest

import corpus_pipeline
from barsignals.llm.benchmark_leaks import benchmark_hits, near_matches
from barsignals.llm.near_duplicates import near_duplicates
from barsignals.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, source string, bucket string, words int"


def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    base = [word() for _ in range(150)]
    rows = [(10, " ".join(base)), (12, "  " + "\n".join(base).upper()), (11, " ".join(base[:100] + [word()] + base[101:]))]
    rows += [(20 + i, " ".join([word() for _ in range(40)] + base[i : i + 55 + i] + [word() for _ in range(60)])) for i in range(8)]
    rows += [(40 + i, " ".join(word() for _ in range(rng.choice([1, 3, 9, 10, 49, 50, 51, 3000])))) for i in range(25)]
    return [*rows, (1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "one  two"), (None, " ".join(base)), (10, " ".join(base)), (45, "another text")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(d, t, "s", "b", 1) for d, t in texts()], SCHEMA)


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    nodes = [(d, shingles(t)) for d, t in texts() if d is not None]
    group = {d: d for d, _ in nodes}
    for _ in nodes:
        for a, x in nodes:
            for b, y in nodes:
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(docs).collect()
    assert len(found) == len(texts())
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert row.component_id == group[row.doc_id] and row.kept == (row.doc_id == row.component_id)
    assert sorted(r.n_shingles for r in found) == sorted(len(shingles(t)) for _, t in texts())


def test_pairs_within_a_large_family_are_linked(spark):
    # Made-up letters from one template. Two letters with changes at the same three places overlap by 181 of 211 runs, others by less than 85 %.
    places = random.Random(6).sample(list(combinations(range(4, 195, 5), 3)), 300)
    letter = lambda i: " ".join(f"own{i}x{at}" if at in places[i // 2] else f"w{at}" for at in range(200))
    docs = spark.createDataFrame([(i, letter(i)) for i in range(600)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_corpus_drops_documents_that_overlap_by_four_fifths(spark):
    # Made-up texts: with four changed words 176 of 216 runs are common (81 %), with nine 151 of 241.
    text = lambda changed: " ".join("other" + str(i) if i in range(4, 4 + 10 * changed, 10) else f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text(0), "en", "s", 1), (2, text(4), "en", "s", 1), (3, text(9), "en", "s", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_repeats_are_cut_where_an_earlier_document_has_the_window(docs):
    first, want = {}, []
    for doc, text in sorted(((d, t) for d, t in texts() if d is not None), key=lambda r: r[0]):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc) < doc:
                gone.update(range(i, i + 50))
        want.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in remove_repeats(docs).collect() if r.doc_id is not None]
    assert sorted(found) == sorted(want)


def test_leaks_match_a_direct_search(spark, docs):
    base = texts()[0][1].split()
    items = [(1, " ".join(base[20:45])), (2, "one, TWO"), (3, None), (4, ""), (15, " ".join(base[20:45]))]
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = []
    for doc, text in texts():
        words, hit, ids = split(text), set(), set()
        for phrase, own in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    ids |= own
        want.append((str(doc), len(words), len(hit), sorted(ids)))
    items = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_hits(docs, items).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found) == sorted(want)
    near = {r.doc_id for r in near_matches(docs, items, slack=2).collect()}
    assert {10, 11, 4, 5} <= near


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == remove_repeats(none).count() == benchmark_hits(none, items).count() == 0
    assert benchmark_hits(docs, items).filter("n_hit > 0").count() == 0


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    # Made-up benchmark: one word, nothing, and a phrase of ten words.
    phrase = "which of these ten words is the very last one"
    items = [("a", "the"), ("b", None), ("c", phrase)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "the cat"), (2, f"the question: {phrase}?"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3, 4}
