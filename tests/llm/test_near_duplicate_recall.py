"""Near duplicates against all pairs compared by brute force, among texts that look alike."""

import random
from itertools import combinations

import pytest

from marketflow.llm import near_dedup


def shingles(text, width=4):
    words = text.split()
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)}


@pytest.mark.parametrize("node_size", [256, 24])
def test_links_among_many_that_share_boilerplate(spark, monkeypatch, node_size):
    """Small nodes branch several times, as large tables make them do."""
    monkeypatch.setattr(near_dedup, "NODE_SIZE", node_size)
    rng = random.Random(4)

    def fresh(n):
        return [f"{rng.getrandbits(30):x}" for _ in range(n)]

    boilerplate, texts = fresh(70), []
    for _ in range(150):
        own = fresh(30)
        texts += [boilerplate + own, boilerplate + own[:20] + fresh(10)]
    texts = [" ".join(t) for t in texts]
    sets = [shingles(t) for t in texts]
    links = {(a, b) for a, b in combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(links) == 150
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4)
    component = {r.doc_id: r.component_id for r in rows.collect()}
    found = {(c, d) for d, c in component.items() if c != d}
    assert found <= links
    assert len(found) >= 0.9 * len(links)
