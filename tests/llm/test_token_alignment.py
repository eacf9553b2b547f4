"""Token alignment against a plain count over offsets, with the vocabulary read by another library."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from marketflow.llm import token_alignment as T

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = (os.path.join(FOLDER, T.BYTE_VOCABULARY), os.path.join(FOLDER, T.PIECE_VOCABULARY))

# Made-up texts: empty, white space, other scripts, markers of special tokens, a symbol that stands for a space.
TEXTS = [None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces\n\nand\tlines \r\n",
         "Größe naïve ça 漢字かな 🙂🙃 \u0000 ​", "<|endoftext|> </s> <unk> <0x41>", "a▁b", "x" * 5000,
         "1234567890 + 3.14e-10 don't we'll", "ﬁne ½ Å", "the mat " * 700]


def ends(tokens: list[bytes]) -> list[int]:
    return np.cumsum([0] + [len(t) for t in tokens]).tolist()


def expected(texts):
    from tokenizers import Tokenizer

    both = T.Tokenizers(*PATHS)
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    links, groups = [], []
    for text in texts:
        a = plain.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = both.pieces.encode(text) if text else []
        parts = [both.a_bytes[i] for i in a], [both.b_bytes[i] for i in b]
        if any(b"".join(p) != (" " + (text or "")).encode() for p in parts):
            a, b, parts = [], [], ([], [])
        a_ends, b_ends = ends(parts[0]), ends(parts[1])
        links.append([(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                      if a_ends[i] < b_ends[j + 1] and b_ends[j] < a_ends[i + 1]] if len(a) < 3000 else None)
        cuts = sorted(set(a_ends) & set(b_ends))
        groups.append([(a[a_ends.index(s):a_ends.index(e)], b[b_ends.index(s):b_ends.index(e)])
                       for s, e in zip(cuts, cuts[1:])])
    count = Counter(pair for row in links for pair in row)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    rows = []
    for row, parts in zip(links, groups):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in parts)
        rows.append((sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), len(row),
                     sum(count[p] == best[p[1]] for p in row), sum(count[p] for p in row),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.mark.parametrize("in_memory", [T.PAIRS_IN_MEMORY, 1])
def test_counts_equal_brute_force(spark, monkeypatch, in_memory):
    monkeypatch.setattr(T, "PAIRS_PER_BUCKET", 64)
    monkeypatch.setattr(T, "BLOCK_BYTES", 100)
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, a long")
    got = {r[0]: tuple(r[1:]) for r in T.token_links(docs.repartition(3), *PATHS, pairs_in_memory=in_memory).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected(TEXTS)


def test_tables_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    rows = T.token_links(docs, *PATHS).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [(1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
    assert T.token_links(docs.limit(0), *PATHS).count() == 0


def test_repeated_rows_each_count(spark):
    one = spark.createDataFrame([(7, "the cat")], "doc_id long, text string")
    single, = T.token_links(one, *PATHS).collect()
    both = T.token_links(one.union(one), *PATHS).collect()
    assert [r.count_sum for r in both] == [2 * single.count_sum] * 2


def test_perfect_hash_numbers_every_pair_once():
    pairs = np.unique(np.random.default_rng(3).integers(0, 1 << 47, 20_000))
    sizes, taken = T.perfect_hash(pairs)
    import pandas as pd

    index = T.PairIndex(pd.DataFrame({"bucket": [0], "sizes": [sizes], "taken": [np.packbits(taken).tobytes()]}), 1)
    assert sorted(index.find(pairs)) == list(range(len(pairs)))


def test_sums_of_many_tasks(spark):
    rows = [(b, p, np.full(3, p + b, np.int64).tobytes()) for b in (0, 1) for p in range(70)]
    total = T.summed(spark.createDataFrame(rows, "bucket long, part long, counts binary"), 70).collect()
    assert {r.bucket: np.frombuffer(r.counts, np.int64).tolist() for r in total} == {
        0: [sum(range(70))] * 3, 1: [sum(range(70)) + 70] * 3}
