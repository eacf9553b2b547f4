"""Shared passages against plain Python: alignments, and edited copies that must be found."""

import random

import numpy as np

from marketflow.llm.fuzzy_passages import BAND, align_all, shared_passages


def plain_alignment(x, y, shift):
    """Best score near the diagonal and the word where it is first reached."""
    scores, best = {}, (0, 0)
    for i in range(len(x)):
        for d in range(-BAND, BAND + 1):
            j = i + shift + d
            step = 1 if 0 <= j < len(y) and x[i] == y[j] else -2
            scores[i, d] = max(0, scores.get((i - 1, d), 0) + step, scores.get((i - 1, d + 1), 0) - 2,
                               scores.get((i, d - 1), 0) - 2)
            if scores[i, d] > best[0]:
                best = (scores[i, d], i + 1)
    return best


def test_alignments_equal_a_plain_one():
    rng = np.random.default_rng(1)
    xs = [np.zeros(0, int), np.full(40, 7), *(rng.integers(0, 30, rng.integers(1, 90)) for _ in range(50))]
    ys = [np.concatenate((rng.integers(0, 30, k % 9), np.delete(x, np.arange(len(x))[20::25]))) for k, x in enumerate(xs)]
    shifts = [int(s) for s in rng.integers(-20, 20, len(xs))]
    for found, *pair in zip(align_all(xs, ys, shifts).tolist(), xs, ys, shifts, strict=True):
        score, end = plain_alignment(*pair)
        assert (found[2], found[1]) == (score, end)
        assert found[0] <= end - score


def test_edited_passages_are_found(spark):
    """Passages of 70 words with three edits, in texts of few different words (made up for the test)."""
    rng = random.Random(5)

    def text(n):
        return [f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(n)]

    rows, planted = [], set()
    for k in range(0, 200, 2):
        passage = text(70)
        edited = list(passage)
        for at in rng.sample(range(5, 65), 3):
            edited[at] = rng.choice(["", "other", f"{edited[at]} more"])
        rows += [(k, " ".join(text(60) + passage + text(60))), (k + 1, " ".join(text(40) + edited + text(90)))]
        planted.add((k + 1, k))
    found = {(r.doc_id, r.source_id) for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found & planted) >= 0.9 * len(planted)
    assert len(found - planted) <= 5
