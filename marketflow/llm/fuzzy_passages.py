"""Finding passages that documents share, exactly or with small changes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.text_arrays import BASE, blocks, list_array, minimizers, mix, ngrams, words
from marketflow.session import written

SEED_WORDS = 5
# One seed at least in any 16 neighbouring ones: 20 equal words share a seed.
SEED_WINDOW = 16
MIN_PASSAGE_WORDS = 50
# Five words may occur in some earlier, unrelated text, which then hides the
# true source. Any 50 equal words also share a seed of this many.
LONG_SEED_WORDS = 20
# A chain loses this much for each word that its seeds skip in either text.
GAP_COST = 0.05
# Parts of a passage shorter than this are chance matches.
MIN_PART_WORDS = 10
# Words looked at on each side of a chain, and how far an alignment may shift.
# One seed is enough to find 50 equal words around it.
MARGIN = 64
BAND = 16
# Alignment scores: equal word, changed word, word in only one of the texts.
SAME, CHANGED, SKIPPED = 1, -2, -2
# Chains aligned at once, and the words that they may have together. A longer
# chain is aligned alone.
ALIGNED_PAIRS = 256
ALIGNED_WORDS = 1 << 19
# Passages this close in a document count as one.
JOIN_GAP = 5
# Source ranges are widened to multiples of this, so that the many documents
# that repeat one passage ask for the same range.
GRID = 64


def long_seeds(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen long seeds of a text and their places, from its short ones."""
    count = max(0, len(grams) - LONG_SEED_WORDS + SEED_WORDS)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(0, LONG_SEED_WORDS, SEED_WORDS):
        out = out * np.uint64(BASE) + grams[k:k + count]
    out = mix(out)
    places, _ = minimizers(out, MIN_PASSAGE_WORDS - LONG_SEED_WORDS + 1)
    return out[places], places


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen seeds of each text, with the words where they occur.

    ``again`` marks all places of a seed but its first. A text that says few
    words over and over has one place in any ``SEED_WINDOW`` words.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in blocks(batch.column(1)):
            hashes, _, _, at = words(data, offsets)
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))]
            for a, b in zip(at[:-1], at[1:], strict=True):
                grams = ngrams(hashes[a:b], SEED_WORDS)
                places, _ = minimizers(grams, min(SEED_WINDOW, max(1, len(grams))))
                # One word or seed said over and over gets a second seed that
                # only other such long runs have.
                runs = np.concatenate(([0], np.flatnonzero(grams[1:] != grams[:-1]) + 1, [len(grams)]))
                runs = runs[:-1][np.diff(runs) > MIN_PASSAGE_WORDS - SEED_WORDS]
                longer, longer_at = long_seeds(grams)
                seeds = np.concatenate((grams[places], mix(grams[runs]), longer))
                where = np.concatenate((places, runs, longer_at))
                order = np.lexsort((where, seeds))
                seeds, where = seeds[order], where[order]
                again = np.zeros(len(seeds), dtype=bool)
                again[1:] = seeds[1:] == seeds[:-1]
                kept = ~again
                kept[1:] |= where[1:] // SEED_WINDOW != where[:-1] // SEED_WINDOW
                found.append((seeds[kept], where[kept], again[kept]))
            counts = [len(s) for s, *_ in found[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([s for s, *_ in found]).view(np.int64)),
                 pa.array(np.repeat(ids[first:end], counts)),
                 pa.array(np.concatenate([p for _, p, _ in found]).astype(np.int32)),
                 pa.array(np.concatenate([a for *_, a in found]))],
                names=["seed", "doc_id", "word", "again"])


def chain_seeds(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Collinear chains of the seed pairs at word ``a`` of one text and ``b`` of another.

    A chain's seeds rise in both texts; its score is the words it covers less
    a cost for skipped ones. As that cost is a sum of two parts, the best
    predecessor is the largest stored value among all smaller ``b``, which a
    Fenwick tree of maxima finds. Chains are taken from the highest score on,
    each seed in one chain. Returns (first a, end a, first b, end b).
    """
    order = np.lexsort((-b, a))
    a, b = a[order].tolist(), b[order].tolist()
    rank = {value: k + 1 for k, value in enumerate(sorted(set(b)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, previous = [0.0] * len(a), [-1] * len(a)
    for k, (x, y) in enumerate(zip(a, b, strict=True)):
        best, slot = (-1e18, -1), rank[y] - 1
        while slot:
            best = max(best, tree[slot])
            slot &= slot - 1
        score[k] = SEED_WORDS
        if best[1] >= 0:
            i = best[1]
            gain = min(SEED_WORDS, x - a[i], y - b[i])
            longer = best[0] - GAP_COST * (x + y) + gain
            if longer > SEED_WORDS:
                score[k], previous[k] = longer, i
        value, slot = (score[k] + GAP_COST * (x + y), k), rank[y]
        while slot < len(tree):
            if value > tree[slot]:
                tree[slot] = value
            slot += slot & -slot
    chains, used = [], [False] * len(a)
    for k in sorted(range(len(a)), key=lambda k: (-score[k], k)):
        if used[k]:
            continue
        last = first = k
        used[k] = True
        while previous[first] >= 0 and not used[previous[first]]:
            first = previous[first]
            used[first] = True
        chains.append((a[first], a[last] + SEED_WORDS, b[first], b[last] + SEED_WORDS))
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, source, pairs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a = np.array([p["word"] for p in pairs])
            b = np.array([p["source_word"] for p in pairs])
            out += [(doc, source, *c) for c in chain_seeds(a, b)]
        columns = list(zip(*out, strict=True)) or [[]] * 6
        kinds = [pa.int64()] * 2 + [pa.int32()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)],
                                         names=["doc_id", "source_id", "first", "end", "source_first", "source_end"])


def align(xs: list[np.ndarray], ys: list[np.ndarray], shifts: list[int]) -> np.ndarray:
    """Best local alignment of each text in ``xs`` to its partner near one diagonal.

    Word ``i`` of a text is compared with those of its partner up to ``BAND``
    words around ``i + shift``, which allows for changed, missing and added
    words. All pairs advance together, one word at a time. Returns a row for
    each pair: start and end of the aligned part and its score, all 0 if no
    word is equal.
    """
    count, width, longest = len(xs), 2 * BAND + 1, max(map(len, xs))
    x = np.full((count, longest), -1, dtype=np.int64)
    y = np.full((count, longest + width), -2, dtype=np.int64)
    for k, (a, b, shift) in enumerate(zip(xs, ys, shifts, strict=True)):
        x[k, :len(a)] = a
        first = shift - BAND
        part = b[max(0, first):max(0, first + longest + width)]
        y[k, max(0, -first):max(0, -first) + len(part)] = part
    x, y = np.ascontiguousarray(x.T), np.ascontiguousarray(y.T)
    # One number holds a score and, below it, how early the alignment starts:
    # a maximum finds the best score and the longest part that reaches it.
    point, latest = 1 << 32, (1 << 32) - 1
    carried = np.arange(width)[:, None] * (-SKIPPED * point)
    value = np.zeros((width, count), dtype=np.int64)
    best, ends = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    for i in range(longest):
        np.copyto(value, latest - i, where=value < point)
        reached = value + np.where(y[i:i + width] == x[i], SAME * point, CHANGED * point)
        # A word that only x has: one place up in the band.
        np.maximum(reached[:-1], value[1:] + SKIPPED * point, out=reached[:-1])
        # Words that only y has: carried along the band at a cost each.
        value = np.maximum.accumulate(reached + carried, axis=0) - carried
        peak = value.max(axis=0)
        better = peak >> 32 > best >> 32
        np.copyto(best, peak, where=better)
        ends[better] = i + 1
    return np.stack((np.where(ends > 0, latest - (best & latest), 0), ends, best >> 32), axis=1)


def align_all(xs: list[np.ndarray], ys: list[np.ndarray], shifts: list[int]) -> np.ndarray:
    """``align`` for any number of pairs, those of similar length together."""
    out = np.zeros((len(xs), 3), dtype=np.int64)
    lengths = np.array([len(x) for x in xs], dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    while len(order):
        together = order[:max(1, min(ALIGNED_PAIRS, ALIGNED_WORDS // (int(lengths[order[0]]) + 1)))]
        out[together] = align(*([values[k] for k in together] for values in (xs, ys, shifts)))
        order = order[len(together):]
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the asked ranges of each text, 32 bits each."""
    for batch in batches:
        ids, ranges = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for first, _, data, offsets in blocks(batch.column(1)):
            hashes, _, _, at = words(data, offsets)
            hashes = (hashes >> np.uint64(32)).astype(np.uint32)
            rows = [(ids[first + k], r["first"], r["end"], hashes[at[k]:at[k + 1]][r["first"]:r["end"]])
                    for k in range(len(offsets) - 1) for r in ranges[first + k]]
            cuts = np.concatenate(([0], np.cumsum([len(r[3]) for r in rows]))).astype(np.int64)
            flat = np.concatenate([r[3] for r in rows]) if rows else np.zeros(0, np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], type=pa.int64()), pa.array([r[1] for r in rows], type=pa.int32()),
                 pa.array([r[2] for r in rows], type=pa.int32()), list_array(flat.view(np.int32), cuts, pa.int32())],
                names=["doc_id", "first", "end", "words"])


def _rows(column: pa.Array) -> list[np.ndarray]:
    """The word hashes of each row of a list column."""
    at = column.offsets.to_numpy()
    flat = column.values.to_numpy().view(np.uint32)
    return [flat[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def _aligned(min_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = align_all(_rows(batch.column(4)), _rows(batch.column(5)), batch.column(3).to_pylist())
            kept = np.flatnonzero(parts[:, 1] - parts[:, 0] >= min_words)
            begin = batch.column(2).to_numpy()[kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), batch.column(1).take(pa.array(kept)),
                 *(pa.array(c.astype(np.int32)) for c in (begin + parts[kept, 0], begin + parts[kept, 1], parts[kept, 2]))],
                names=["doc_id", "source_id", "first", "end", "score"])
    return run


def shared_passages(docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Passages of ``min_words`` or more that occur in an earlier document too.

    Seeds are hashes of five words, chosen so that equal stretches choose the
    same ones. Each seed leads from a document to the first one (smallest
    ``doc_id``) that holds it, so a passage in n documents gives n - 1 links.
    Seeds of twenty words do the same, for passages whose every five words
    were used before in other texts.
    A document's seeds are chained per source, and each chain is aligned word
    by word, which allows for changed, missing and added words. Parts of one
    passage that were first seen in different documents count together.

    Returns one row per passage and source: ``doc_id``, ``source_id``,
    ``first_word`` and ``end_word`` of the part found in the source, its
    ``score`` (equal words, less two for each changed, missing or added one) and ``passage_words``, the length of the whole passage.
    Words are compared after lower-casing A-Z. NULL and empty texts, and rows
    with a NULL ``doc_id``, have no passages. Every copy of an earlier
    document's passage is reported; repeats that only one document has, or
    only rows that share a ``doc_id``, are not. Other columns are ignored.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").where("doc_id IS NOT NULL")
    seeds = texts.mapInArrow(_seeds, "seed long, doc_id long, word int, again boolean")
    # The largest word of a source that comes twice: any rule does, if fixed.
    firsts = seeds.where("NOT again").groupBy("seed").agg(
        F.min("doc_id").alias("source_id"), F.min_by("word", "doc_id").alias("source_word"),
        F.max("doc_id").alias("last_id")).where("source_id < last_id").drop("last_id")
    pairs = (seeds.drop("again").join(firsts, "seed").where("doc_id > source_id").groupBy("doc_id", "source_id")
             .agg(F.collect_list(F.struct("word", "source_word")).alias("pairs")))
    chains = written(pairs.mapInArrow(
        _chains, "doc_id long, source_id long, first int, end int, source_first int, source_end int")
        .withColumns({"x_first": F.greatest(F.lit(0), F.col("first") - MARGIN), "x_end": F.col("end") + MARGIN,
                      "y_first": F.expr(f"greatest(0, source_first - {MARGIN}) div {GRID} * {GRID}").cast("int"),
                      "y_end": F.expr(f"(source_end + {MARGIN}) div {GRID} * {GRID} + {GRID}").cast("int")}),
        "passage-chains")
    ranges = chains.select("doc_id", F.col("x_first").alias("first"), F.col("x_end").alias("end")).unionByName(
        chains.select(F.col("source_id").alias("doc_id"), F.col("y_first").alias("first"), F.col("y_end").alias("end")))
    asked = ranges.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))
    cuts = written(texts.join(asked, "doc_id").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, first int, end int, words array<int>"), "passage-words")
    x = cuts.toDF("doc_id", "x_first", "x_end", "x")
    y = cuts.toDF("source_id", "y_first", "y_end", "y")
    shift = F.col("source_first") - F.col("y_first") - (F.col("first") - F.col("x_first"))
    parts = (chains.join(x, ["doc_id", "x_first", "x_end"]).join(y, ["source_id", "y_first", "y_end"])
             .select("doc_id", "source_id", "x_first", shift.alias("shift"), "x", "y")
             .mapInArrow(_aligned(MIN_PART_WORDS), "doc_id long, source_id long, first int, end int, score int"))
    return _joined_passages(parts.distinct(), min_words)


def _joined_passages(parts: DataFrame, min_words: int) -> DataFrame:
    """Parts whose passage, joined with its neighbours in the document, is long enough."""
    listed = parts.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "end", "source_id", "score"))).alias("parts"))
    merged = F.expr(f"""aggregate(parts, CAST(array() AS array<struct<first: int, end: int>>), (done, p) ->
        CASE WHEN size(done) > 0 AND p.first <= element_at(done, -1).end + {JOIN_GAP}
             THEN concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).first AS first,
                         greatest(element_at(done, -1).end, p.end) AS end)))
             ELSE concat(done, array(struct(p.first AS first, p.end AS end))) END)""")
    return (listed.withColumn("passage", F.explode(merged)).where(f"passage.end - passage.first >= {min_words}")
            .select("doc_id", "passage", F.explode("parts").alias("part"))
            .where("part.first >= passage.first AND part.end <= passage.end")
            .select("doc_id", "part.source_id", F.col("part.first").alias("first_word"),
                    F.col("part.end").alias("end_word"), "part.score",
                    (F.col("passage.end") - F.col("passage.first")).alias("passage_words")))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return shared_passages(read_table(spark, tables_dir, "documents"))
