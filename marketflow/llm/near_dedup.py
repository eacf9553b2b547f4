"""Near-duplicate documents by chosen-path set similarity join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.components import connected_components
from marketflow.llm.tables import read_table
from marketflow.llm.text_arrays import blocks, list_array, mix, ngrams, words
from marketflow.session import written

# Independent trees. A pair at similarity s shares the token chosen at one
# branching with probability s, so ten trees miss a pair at 0.8 once in ten
# million times if its node is small at once, and once in 28,000 if it is
# branched once more.
TREES = 10
MAX_DEPTH = 8
# A node of some hundred is compared quickly, and each further branching loses
# pairs, so nodes are not branched until they are small.
NODE_SIZE = 256
# Tokens for the trees and one-bit tokens for the sketch. Two sets at
# similarity s differ in each bit with probability (1 - s) / 2. Pairs that
# differ in more bits than the limit plus 4.5 deviations are not compared.
SKETCH_BITS = 256
SKETCH = [f"sketch_{k}" for k in range(SKETCH_BITS // 64)]
# A longer sketch, made only for documents that have a candidate, tells apart
# the many documents of a leaf that are somewhat alike.
LONG_BITS = 2048
LONG_SKETCH = [f"long_{k}" for k in range(LONG_BITS // 64)]

# One row for each token, so a longer sketch leaves the trees as they are.
_FACTORS, _MASKS = np.random.default_rng(11).integers(0, 2**63, (LONG_BITS, 2), dtype=np.uint64).T
_FACTORS = _FACTORS * np.uint64(2) + np.uint64(1)
SIGNATURES = ("doc_id long, n_shingles long, set_low long, set_high long, tokens array<int>, "
              + ", ".join(f"{c} long" for c in SKETCH))


def row_shingles(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingle hashes of each row) per block.

    A text of fewer words is one shingle; a text without words has none.
    """
    for first, _, data, offsets in blocks(column):
        hashes, _, _, at = words(data, offsets)
        grams, out = ngrams(hashes, width), []
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= width:
                out.append(np.unique(grams[a:b - width + 1]))
            else:
                out.append(ngrams(hashes[a:b], int(b - a)) ^ np.uint64(b - a) if b > a else grams[:0])
        yield first, out


def _lowest(hashes: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` minwise tokens of each set; the sets lie one after the other."""
    out = np.zeros((len(starts), count), dtype=np.uint64)
    for k in range(count if len(starts) else 0):
        out[:, k] = np.minimum.reduceat((hashes ^ _MASKS[k]) * _FACTORS[k], starts)
    return mix(out)


def _bits(tokens: np.ndarray) -> list[pa.Array]:
    """The last bit of every token, 64 to a column."""
    packed = np.packbits((tokens & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
    return [pa.array(column) for column in packed.T]


def _sign(width: int) -> Callable:
    """Set size, digest, branching tokens and sketch of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in row_shingles(batch.column(1), width):
                sizes = np.array([len(s) for s in sets])
                full = sizes > 0
                flat = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[full]
                tokens = np.zeros((len(sets), SKETCH_BITS), dtype=np.uint64)
                tokens[full] = _lowest(flat, starts, SKETCH_BITS)
                digest = np.zeros((len(sets), 2), dtype=np.uint64)
                if len(flat):
                    digest[full, 0] = np.add.reduceat(flat, starts)
                    digest[full, 1] = np.add.reduceat(mix(flat), starts)
                chosen = (tokens[:, :TREES * MAX_DEPTH] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(sizes, type=pa.int64()),
                     pa.array(digest[:, 0].view(np.int64)), pa.array(digest[:, 1].view(np.int64)),
                     list_array(chosen.ravel(), np.arange(len(sets) + 1) * chosen.shape[1], pa.int32()),
                     *_bits(tokens)],
                    names=["doc_id", "n_shingles", "set_low", "set_high", "tokens", *SKETCH])
    return run


def _full_sets(width: int) -> Callable:
    """All shingles and the long sketch of documents that have some."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in row_shingles(batch.column(1), width):
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
                flat = np.concatenate(sets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), list_array(flat.view(np.int64), offsets, pa.int64()),
                     *_bits(_lowest(flat, offsets[:-1], LONG_BITS))],
                    names=["doc_id", "shingles", *LONG_SKETCH])
    return run


def path_nodes(sets: DataFrame) -> DataFrame:
    """Members of the trees' nodes, two or more to a node.

    ``sets`` holds ``doc_id``, ``tokens`` and the sketch. Each tree branches
    by one chosen token; nodes above ``NODE_SIZE`` members branch again by
    the next one. Returns ``path``, ``doc_id``, the sketch, the node's
    ``leader`` and whether the node is a ``leaf``. The leader is the member
    that shares most first tokens with others: of the variants of one text,
    the one closest to all of them.
    """
    sketch = ["n_shingles", *SKETCH]
    first = sets.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "doc_id", F.xxhash64("tree", F.expr("tokens[tree]")).alias("path"))
    shared = first.join(first.groupBy("path").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "path")
    sets = written(sets.join(shared.groupBy("doc_id").agg(F.sum("members").alias("shared")), "doc_id"), "path-sets")
    nodes = F.expr(f"transform(sequence(0, {TREES - 1}), t -> struct(t AS tree, xxhash64(t, tokens[t]) AS path))")
    current = sets.select("doc_id", "shared", *sketch, F.inline(nodes))
    levels = []
    for depth in range(1, MAX_DEPTH + 1):
        sizes = current.groupBy("path").agg(
            F.count(F.lit(1)).alias("members"), F.max(F.struct("shared", "doc_id"))["doc_id"].alias("leader"))
        level = written(current.join(sizes.where("members > 1"), "path").drop("shared"), "path-nodes")
        leaf = F.lit(True) if depth == MAX_DEPTH else F.col("members") <= NODE_SIZE
        levels.append(level.select("path", "doc_id", *sketch, "leader", leaf.alias("leaf")))
        large = level.where(F.col("members") > NODE_SIZE)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        # A document is in one node of each tree at most.
        asked = large.groupBy("doc_id").agg(F.collect_list(F.struct("tree", "path")).alias("nodes"))
        deeper = F.expr(f"transform(nodes, n -> struct(n.tree, "
                        f"xxhash64(n.path, tokens[{depth * TREES} + n.tree]) AS path))")
        current = asked.join(sets, "doc_id").select("doc_id", "shared", *sketch, F.inline(deeper))
    # One table, as every later reference to a union would plan all of its levels again.
    return written(reduce(DataFrame.unionByName, levels), "path-tree")


def _alike(condition: str, percent: int, sketch: list[str] = SKETCH) -> Column:
    """``condition`` for pairs that set sizes and sketches leave possible."""
    bits = 64 * len(sketch)
    chance = (1 - percent / 100) / 2
    limit = bits * chance + 4.5 * (bits * chance * (1 - chance)) ** 0.5
    different = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in sketch)
    return F.expr(f"{condition} AND 100 * least(x.n_shingles, y.n_shingles) >= "
                  f"{percent} * greatest(x.n_shingles, y.n_shingles) AND {different} <= {int(limit)}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are at least ``percent`` % alike."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .where(F.expr(f"100 * common >= {percent} * (total - common)")).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal sets of word shingles.

    Two documents are linked when the shared part of their distinct
    ``width``-word shingles is at least ``percent`` % of all of them. Words
    are runs of non-space characters, A-Z lower-cased. A text of fewer words
    is one shingle.

    Documents with equal sets form a class, of which one takes part in the
    search. Nodes of the trees first link members to the node's leader.
    Within the leaves, only documents that are not yet connected are compared
    pair by pair, so a large group of near copies never makes all its pairs.
    Every link is confirmed on the full sets.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``,
    true for that document. NULL, empty and blank texts have no shingles and
    are linked with nothing. Rows with a NULL ``doc_id`` are not linked
    either; rows that share a ``doc_id`` count as one document. Other columns
    are ignored.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text")
    signed = written(texts.mapInArrow(_sign(width), SIGNATURES), "signatures")
    classes = written(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_low", "set_high").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "tokens", *SKETCH)]),
        "set-classes")
    nodes = path_nodes(classes)
    leaves = nodes.where("leaf")
    stars = (nodes.alias("x").join(nodes.where("doc_id = leader").alias("y"),
                                   _alike("x.path = y.path AND x.doc_id <> y.doc_id", percent))
             .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
             .distinct())
    stars = written(stars, "star-pairs")
    paired = leaves.alias("x").join(leaves.alias("y"), _alike("x.path = y.path AND x.doc_id <> y.doc_id", percent),
                                    "left_semi").select("doc_id")
    wanted = paired.unionByName(stars.select(F.col("a").alias("doc_id"))).unionByName(
        stars.select(F.col("b").alias("doc_id"))).distinct()
    sets = written(texts.join(wanted, "doc_id").mapInArrow(
        _full_sets(width), ", ".join(["doc_id long", "shingles array<long>", *[f"{c} long" for c in LONG_SKETCH]])),
        "shingle-sets")
    links = written(_confirmed(stars, sets, percent), "star-links")
    groups = connected_components(links)
    # Leaves whose members are all connected have nothing left to compare.
    component = F.coalesce("component", "doc_id")
    mixed = leaves.join(groups, F.col("doc_id") == F.col("node"), "left").groupBy("path").agg(
        F.min(component).alias("low"), F.max(component).alias("high")).where("low < high")
    # Documents may share a leaf in several trees; the first one compares them.
    paths = leaves.join(mixed, "path", "left_semi").groupBy("doc_id").agg(F.collect_list("path").alias("paths"),
                                         F.first("n_shingles").alias("n_shingles"))
    labelled = paths.join(sets.select("doc_id", *LONG_SKETCH), "doc_id").join(
        groups, F.col("doc_id") == F.col("node"), "left").select(
        F.explode("paths").alias("path"), "paths", "doc_id", "n_shingles", *LONG_SKETCH,
        F.coalesce("component", "doc_id").alias("component"))
    rest = (labelled.alias("x").join(labelled.alias("y"), _alike(
        "x.path = y.path AND x.doc_id < y.doc_id AND x.component <> y.component", percent,
        LONG_SKETCH)
        & F.expr("x.path = array_min(array_intersect(x.paths, y.paths))"))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti"))
    joined = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
    groups = connected_components(joined.unionByName(_confirmed(rest, sets, percent)))
    heads = classes.select("set_low", "set_high", F.col("doc_id").alias("head")).join(
        groups, F.col("head") == F.col("node"), "left").select(
        "set_low", "set_high", F.coalesce("component", "head").alias("component_id"))
    empty = signed.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").join(heads, ["set_low", "set_high"])
            .select("doc_id", "n_shingles", "component_id").unionByName(empty)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
