"""Fill-in-middle texts, the audit of filters and the search by codes against plain Python versions on small made-up inputs."""

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsignals.llm import code_search, fill_in_middle as fim, filter_audit


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé漢😀") for _ in range(rng.randint(1, 9)))
    shared = " ".join(word() for _ in range(700))
    texts = [" ".join(word() for _ in range(rng.choice([1, 2, 40, 400]))) + shared[: rng.randint(0, 4000)] for _ in range(120)]
    return [*texts, None, "", " ", "  a  b ", "a" * 30_000, "é" * 9_000, "x <P> y", "<<S", "<M>", "a<", "> b", shared * 40]


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_cuts_and_round_trip(spark, unit):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, "x")], "doc_id long, text string, n int, form string")
    made = fim.fill_in_middle(docs, unit).withColumn("restored", fim.restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in made.collect()}
    assert len(rows) == len(texts) + 1 and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        starts = list(range(len(text))) if unit == "characters" else [m.start() for m in re.finditer(r"[^ \t-\r]+", text)]
        draws = [int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
        assert row.n == len(starts) and row.restored == text
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            assert (row.form, row.output, row.prefix_units, row.middle_units) == ("plain", text, None, None)
            continue
        low, high = sorted(d % (len(starts) + 1) for d in draws[:2])
        place = lambda units: 0 if not units else len(text) if units == len(starts) else starts[units]
        prefix, middle, suffix = text[: place(low)], text[place(low) : place(high)], text[place(high) :]
        spm = draws[3] % 100 < 20
        assert row.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_units, row.middle_units) == ("spm" if spm else "psm", low, high - low)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def expected_audit(docs: list[tuple], labels: dict) -> dict:
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", 2**63), 2**63 - 1 if i is None else i)
    rows = []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        failed = {name for name, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), (2**63 - 1 if i is None else i) > first[text])) if bad}
        rows.append((lang or "", failed, *labels.get(i, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = [r for r in rows if r[0] == part and name in r[1]]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(r[1] == {name} for r in failing),
                                                   sum(r[2] for r in gone), sum(r[3] for r in gone)]
                shapley[name] += len(gone)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(shapley[name])
    return out


def test_audit_equals_filters_applied_in_every_order(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Ab", "cd", "e%", "é", *map(str, range(k))]) for _ in range(rng.choice([5, 199, 200, 260]))) for k in (1, 400, 900) * 8]
    texts += [None, "", " ", "A" * 600_000]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in rng.sample(range(1000), 300)]
    docs += [(None, texts[0], "en"), (None, None, "de"), (docs[0][0], docs[0][1], "en"), (2000, docs[0][1], None)]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i, *_ in docs[:200]}
    path = str(tmp_path / "documents.parquet")
    for at in range(0, len(docs), 60):
        # Larger ids tend to come first, so later batches have to take counts back.
        part = sorted(docs, key=lambda d: -(d[0] or 0))[at : at + 60]
        spark.createDataFrame([(*d, 1) for d in part], "doc_id long, text string, lang string, part int").coalesce(1).write.mode("append").parquet(path)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failure_counts(spark, path, marks)).collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found} == expected_audit(docs, labels)


def test_audit_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failure_counts(spark, path, labels)).count() == 0


def test_search_by_codes_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.standard_normal(24) * rng.uniform(0.2, 3) for i in range(3000)}
    vectors |= {3000 + i: vectors[7] for i in range(30)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [None] * 24), (5003, [float("nan")] * 24), (None, [1.0] * 24), (5020, [1.0]), (5004, []), (5040, [2.0, 1.0])]
    coded = code_search.coded(spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, code int"))
    found = {}
    for r in code_search.nearest(coded.filter("vec_id % 20 = 0"), coded, 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 3030, 20))
    ids, matrix = np.array(list(vectors)), np.stack(list(vectors.values()))
    hits = 0
    for query, answer in found.items():
        scores = matrix @ vectors[query]
        best = [i for i in ids[np.lexsort((ids, -scores.round(9)))] if i != query][:10]
        got = [answer[k] for k in range(1, 11)]
        assert all(score == pytest.approx(vectors[query] @ vectors[i]) for i, score in got)
        assert got == sorted(got, key=lambda pair: (-pair[1], pair[0])) and query not in dict(got)
        hits += len(set(best) & set(dict(got)))
    assert hits >= 0.95 * 10 * len(found)
    assert code_search.nearest(coded.limit(0), coded.limit(0), 3).count() == 0
