"""Finding benchmark items inside training documents by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.text_arrays import blocks, ngrams, words

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.8
# Text of the items that one pass over the documents looks for. Larger
# benchmarks take several passes, so a task's index stays this small.
PASS_BYTES = 16 << 20
SCHEMA = "doc_id long, item_id long, item_words int, covered_words int, coverage double, first_word int, end_word int"
OUTPUT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int32()),
                    ("covered_words", pa.int32()), ("coverage", pa.float64()), ("first_word", pa.int32()),
                    ("end_word", pa.int32())])


def greedy_tiles(rows: np.ndarray, cols: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches of two word sequences.

    ``rows`` and ``cols`` are the starts, in either sequence, of all equal
    ``width``-word windows. Windows in a row on one diagonal are one longer
    match. The longest match is marked first; the others lose the marked
    words and compete with what is left of them, if ``width`` words or more.
    Ties go to the earlier item word, then the earlier document word. Returns
    (start in rows, start in cols, length).
    """
    order = np.lexsort((rows, cols - rows))
    rows, cols = rows[order], cols[order]
    breaks = np.flatnonzero((np.diff(rows) != 1) | (np.diff(cols - rows) != 0)) + 1
    firsts = np.concatenate(([0], breaks))
    lengths = np.diff(np.concatenate((firsts, [len(rows)]))) + width - 1
    a, b, n = rows[firsts], cols[firsts], lengths
    tiles = []
    while len(n):
        top = np.lexsort((b, a, -n))[0]
        tile_a, tile_b, length = int(a[top]), int(b[top]), int(n[top])
        tiles.append((tile_a, tile_b, length))
        # No match is longer than the tile, so a side of the tile covers a
        # match from its start or to its end and one piece is left.
        first, end = np.zeros_like(n), n.copy()
        for skip in (tile_a - a, tile_b - b):
            first = np.where((skip <= 0) & (skip + length > 0), np.maximum(first, skip + length), first)
            end = np.where((skip > 0) & (skip < n), np.minimum(end, skip), end)
        left = end - first >= width
        a, b, n = (a + first)[left], (b + first)[left], (end - first)[left]
    return tiles


def _index(items: list[tuple[int, str]], min_tile: int) -> tuple:
    """Item ids, their word counts, and per window width the sorted hashes with item and place."""
    column = pa.array([text for _, text in items], type=pa.large_string())
    hashes = []
    for _, _, data, offsets in blocks(column):
        h, _, _, at = words(data, offsets)
        hashes += [h[at[k]:at[k + 1]] for k in range(len(offsets) - 1)]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    found = []
    for width in sorted({min(min_tile, int(n)) for n in sizes if n}):
        chosen = np.flatnonzero(np.minimum(sizes, min_tile) == width)
        grams = [ngrams(hashes[k], width) for k in chosen]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        item = np.repeat(chosen, [len(g) for g in grams])[order]
        place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        found.append((width, keys[order], item, place))
    return np.array([i for i, _ in items], dtype=np.int64), sizes, found


def _tile_batches(index, min_coverage: float):
    item_ids, item_sizes, widths = index

    def matches(row_hashes: np.ndarray) -> Iterator[tuple]:
        """Covered items of one document."""
        for width, keys, items, places in widths:
            grams = ngrams(row_hashes, width)
            low = np.searchsorted(keys, grams, side="left")
            high = np.searchsorted(keys, grams, side="right")
            hit = np.flatnonzero(high > low)
            if not len(hit):
                continue
            counts = (high - low)[hit]
            at = np.repeat(hit, counts)
            inner = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            entry = np.repeat(low[hit], counts) + inner
            for k in np.unique(items[entry]):
                mine = items[entry] == k
                tiles = greedy_tiles(places[entry][mine], at[mine], width)
                covered = sum(n for _, _, n in tiles)
                if covered >= min_coverage * item_sizes[k]:
                    yield (int(item_ids[k]), int(item_sizes[k]), covered, covered / int(item_sizes[k]),
                           min(b for _, b, _ in tiles), max(b + n for _, b, n in tiles))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A first look at 2**20 slots tells most windows apart from all items.
        seen = np.zeros(1 << 20, dtype=bool)
        for _, keys, _, _ in widths:
            seen[keys & np.uint64((1 << 20) - 1)] = True
        for batch in batches:
            doc_ids, out = batch.column(0), []
            for first, end, data, offsets in blocks(batch.column(1)):
                hashes, _, _, at = words(data, offsets)
                likely = np.zeros(end - first, dtype=bool)
                for width, *_ in widths:
                    slots = np.flatnonzero(seen[ngrams(hashes, width) & np.uint64((1 << 20) - 1)])
                    likely[np.searchsorted(at, slots, side="right") - 1] = True
                for k in np.flatnonzero(likely):
                    doc_id = doc_ids[first + int(k)].as_py()
                    out += [(doc_id, *m) for m in matches(hashes[at[k]:at[k + 1]])]
            columns = list(zip(*out, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, OUTPUT.types, strict=True)], schema=OUTPUT)

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE_WORDS,
                      min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Benchmark items that documents contain, whole or in reordered pieces.

    Rolling hashes of ``min_tile`` words find where an item and a document
    agree. The longest match is marked, then the longest in what is left, and
    so on; an item counts as contained when the marked tiles cover at least
    ``min_coverage`` of its words. An item of fewer words must occur in one
    piece. Words are compared after lower-casing A-Z.

    Returns one row per document and contained item: both ids, the item's
    words, how many are covered, their share, and the part of the document
    that the tiles span (word numbers, end exclusive). NULL and empty texts
    match nothing; equal benchmark rows count once; repeated documents are
    reported one by one. Other columns are ignored.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text")
    items = benchmark.selectExpr("CAST(item_id AS long) AS item_id", "CAST(text AS string) AS text").where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        index = _index(sorted((r.item_id, r.text) for r in part.toLocalIterator()), min_tile)
        one = texts.mapInArrow(_tile_batches(index, min_coverage), SCHEMA)
        found = one if found is None else found.unionByName(one)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"))
