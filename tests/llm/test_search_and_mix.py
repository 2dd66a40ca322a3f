"""URL rules, vector search and source mixing against plain Python versions on small made-up inputs."""

import random

import pytest

from barsignals.llm.source_mix import mix, source_targets
from barsignals.llm.url_filter import EXAMPLE_RULES, build_trie, judge_urls
from barsignals.llm.vector_search import integer_vectors, top_k


def test_longest_rule_wins(spark):
    urls = {"https://a.net/": "net/", "https://WWW.Example.NET/en/1?x": "example.net/en/", "http://example.net/en": "net/", "https://net": None,
            "http://badexample.com/de/": None, "http://x.example.com/de/#a": "example.com/de/", "//a.net/": None, "": None, None: None,
            "http://a.org/fr/?/de/": "org/fr/", "http://a.org/de/": None, "http://a.net?/": None}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in judge_urls(pages, EXAMPLE_RULES).collect()}
    assert [found[i].rule for i in range(len(urls))] == list(urls.values())
    assert found[0].verdict == "block" and found[1].verdict == "allow" and found[3].verdict == "allow" and found[1].host == "www.example.net"
    with pytest.raises(ValueError):
        build_trie([("allow", "a.b", "/"), ("block", "a.b", "/")])


def test_top_k_equals_all_products(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([0.0, 0.25, -0.5, rng.uniform(-1, 1)]) for _ in range(9)]) for i in range(300)]
    rows += [(300, None), (301, [None] * 9), (302, [float("nan")] * 9), (303, [float("inf")] * 9), (None, [1.0] * 9), (304, [1.0]), (305, [])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert sorted(whole) == [*range(300), 304, 305]
    found = {}
    for r in top_k(vectors.filter("vec_id % 20 = 0"), vectors, 7).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    for query in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == 9)
        assert [found[query][k] for k in range(1, 8)] == [(-s, i) for s, i in scores[:7]]
    assert top_k(vectors.limit(0), vectors.limit(0), 3).count() == 0


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), "w " * rng.randint(0, 90), 1) for i in range(1500)] + [(9000, "c", None, 1), (None, "a", "w w", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, cut int")
    first, again = ({(r.doc_id, r.source): r for r in mix(docs.repartition(n)).collect()} for n in (3, 5))
    assert {k: r.taken for k, r in first.items()} == {k: r.taken for k, r in again.items()}
    taken = {}
    for r in first.values():
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken.setdefault(r.source, [0, r.target])[0] += r.taken
    assert all(abs(words - target) <= 0.01 * target for words, target in taken.values())
    assert mix(docs.limit(0)).count() == 0


def test_targets_deal_out_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found["a"] == 20 and found[None] == 0
    assert found["b"] == pytest.approx(295 * 2 / 3) and found["c"] == pytest.approx(295 / 3)
