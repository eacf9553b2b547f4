"""Personal data and benchmark passages against plain searches in Python."""

import hashlib
import random
import re

from marketflow.llm.decontamination import benchmark_matches
from marketflow.llm.pii import personal_spans


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_base_spans_of_personal_data_equal_the_plain_patterns(spark):
    # Made-up pieces that begin, break and join such matches.
    pieces = ["ann", "@", "b-c", ".", "co", "10", "255", "256", "0", "+1", "+", " ", "-", "(555)", "4111111111111111",
              "4111 1111", "1111-1111", "010-9999", "é", "😀", "\n", "%", "٣", "12.34.56.78"]
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(1, 14))) for _ in range(3000))]
    want, seen = {}, set()
    for k, text in enumerate(texts):
        spans = sorted((m.start(), n, m.end()) for n, (pattern, holds) in enumerate(PATTERNS.values())
                       for m in re.finditer(pattern, text or "") if holds(m[0]))
        seen |= {n for _, n, _ in spans}
        listed = ",".join(f"{list(PATTERNS)[n]}:{start}:{end}" for start, n, end in spans)
        want[k] = (*(sum(n == kind for _, n, _ in spans) for kind in range(4)), hashlib.sha256(listed.encode()).hexdigest())
    rows = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows} == want
    assert seen == {0, 1, 2, 3}


def plain_tiles(item: list[str], doc: list[str], least: int) -> list[tuple[int, int, int]]:
    """Longest common unmarked run first, then the longest of what is left."""
    used_item, used_doc, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(doc)):
                n = 0
                while (a + n < len(item) and b + n < len(doc) and item[a + n] == doc[b + n]
                       and a + n not in used_item and b + n not in used_doc):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((a, b, n))
        used_item.update(range(a, a + n))
        used_doc.update(range(b, b + n))


def test_tiles_equal_a_plain_search(spark):
    rng = random.Random(7)
    items = [" ".join(rng.choices("abc", k=n)) for n in (1, 3, 5, 8, 12, 16, 20, 20)]
    texts = [None, "", " "]
    for _ in range(120):
        parts = [rng.choice(items).upper().split() for _ in range(2)]
        cut = rng.randint(0, len(parts[0]))
        texts.append(" \t".join(parts[0][cut:] + rng.choices("abcd", k=rng.randint(0, 6)) + parts[0][:cut] + parts[1][:4]))
    want = set()
    for i, item in enumerate(items):
        words = item.split()
        for k, text in enumerate(texts):
            tiles = plain_tiles(words, (text or "").lower().split(), min(5, len(words)))
            covered = sum(n for *_, n in tiles)
            if covered >= 0.8 * len(words):
                want.add((k, i, len(words), covered, min(b for _, b, _ in tiles), max(b + n for _, b, n in tiles)))
    found = benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                              spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string"))
    got = [(r.doc_id, r.item_id, r.item_words, r.covered_words, r.first_word, r.end_word) for r in found.collect()]
    assert sorted(got) == sorted(want)
    assert len(want) > 100
