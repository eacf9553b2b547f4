"""Fingerprints: equal for equal texts, and close to the true share of common shingles."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from marketflow.llm import fingerprints as P


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = []
    for k in range(300):
        n = (8, 60, 400, 3000)[k % 4]
        one, other = words(k, n), words(-k - 1, n)
        rows.append((k, " ".join(one), " ".join(one[:n * (k % 7) // 6] + other[n * (k % 7) // 6:])))
    frame = spark.createDataFrame(rows, "id int, a string, b string")
    prints = frame.select("id", P.fingerprint(F.col("a")).alias("x"), P.fingerprint(F.col("b")).alias("y"))
    found = {r.id: r.e for r in prints.select("id", P.likeness(F.col("x"), F.col("y")).alias("e")).collect()}
    return [(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)), found[k], len(shingles(a)))
            for k, a, b in rows]


def test_estimates_are_close_and_unbiased(pairs):
    errors = [estimate - true for true, estimate, _ in pairs]
    assert max(map(abs, errors)) < 0.3
    # A text of a few shingles fills 256 bins from those few.
    assert max(abs(estimate - true) for true, estimate, size in pairs if size > 50) < 0.15
    assert abs(sum(errors) / len(errors)) < 0.015
    assert sum(e * e for e in errors) / len(errors) < 0.04 ** 2


def test_equal_texts_and_odd_rows(spark):
    # Made-up texts: NULL, white space, folded case, a letter outside A-Z, one very long text.
    texts = [None, "", " \t\n", "one", "ONE ", "É", "é", "b " * 50_000, "B\n" * 50_000, "one"]
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, full int")
    out = P.document_fingerprints(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.fingerprint for r in out.collect()}
    assert got[0] == got[1] == got[2] == ""
    assert got[3] == got[4] == got[9] and got[7] == got[8]
    assert got[5] != got[6]
    assert all(len(got[i]) == P.BINS for i in range(3, 10))
    assert P.document_fingerprints(docs.limit(0)).count() == 0


def test_likeness_of_texts_without_words(spark):
    row = spark.range(1).select(*[P.likeness(P.fingerprint(F.lit(a)), P.fingerprint(F.lit(b))).alias(n) for n, a, b in (
        ("both", "", None), ("one", "", "word"), ("same", "a word", "A  word"))]).first()
    assert tuple(row) == (1.0, 0.0, 1.0)


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = P.document_fingerprints(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
