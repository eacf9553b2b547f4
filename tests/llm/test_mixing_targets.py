"""The mix's targets against plain resharing in exact fractions."""

from collections import Counter
from fractions import Fraction

import pytest

from marketflow.llm.mixing import mix_plan


def plain_targets(sizes, weights=(5, 2, 1), passes=3):
    """Share all words by weight, again and again, until no source exceeds its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(passes * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        targets = {s: Fraction(passes * sizes[s]) if s in full else Fraction(rest * weight[s], total) for s in names}
        over = {s for s in names if s not in full and targets[s] > passes * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("words", [
    {"a": 4, "b": 300, "Z": 90, None: 35, "é": 7, "": 12},
    {"a": 10, "b": 10, "c": 10},
    {"only": 25},
    {"big": 2000, "none": 0, "x": 1},
])
def test_targets_and_taken_words(spark, words):
    rows = []
    for source, n in words.items():
        cuts = [n // 7] * 6 + [n - 6 * (n // 7)]
        rows += [(len(rows) + k, "w " * size, source) for k, size in enumerate(cuts)]
    plan = mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in plan) == list(range(len(rows)))
    want, taken = plain_targets(words), Counter()
    for r in plan:
        assert r.source_size == words[r.source] and r.target == pytest.approx(float(want[r.source]))
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in words)
