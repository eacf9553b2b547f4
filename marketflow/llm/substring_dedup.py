"""Removing byte strings that already occurred, by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.text_arrays import blocks, byte_grams, minimizers, span_hashes
from marketflow.session import written

LENGTH = 100
# Every 100-byte string is filed under one anchor of this many bytes inside it,
# chosen by hash; equal strings choose equal anchors at equal places.
ANCHOR = 32
# Different pieces of text around one anchor that are sorted together. Those of
# a more common anchor are sorted in parts first, then what differs in each part.
SORTED_PIECES = 4096
# An anchor is hot above one in HOT_SHARE of the runs under repeated anchors.
HOT_SHARE, SALTS = 2000, 64
# Bytes that the quicksort looks at, and at a time, before a blind trie sorts
# what is still equal.
SHALLOW, STEP = 24, 8


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of each text with the first and last string start filed under them.

    The bytes from the first start to the last string's end are a piece.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in blocks(batch.column(1)):
            grams, keys, places, starts, lasts, counts = byte_grams(data, ANCHOR), [], [], [], [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                own = grams[a:max(a, b - ANCHOR + 1)]
                chosen, windows = minimizers(own, LENGTH - ANCHOR + 1)
                keys.append(own[chosen])
                places.append(chosen)
                starts.append(windows)
                lasts.append(np.append(windows[1:], b - a - LENGTH + 1)[:len(windows)] - 1)
                counts.append(len(chosen))
            start, last = np.concatenate(starts), np.concatenate(lasts)
            text_start = np.repeat(offsets[:-1], counts)
            pieces = span_hashes(data, text_start + start, text_start + last + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(pieces.view(np.int64)),
                 pa.array(np.repeat(ids[first:end], counts)), pa.array(start.astype(np.int32)),
                 pa.array(last.astype(np.int32)), pa.array(np.concatenate(places).astype(np.int32))],
                names=["anchor", "piece", "doc_id", "start", "last", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each asked piece."""
    for batch in batches:
        out = []
        for doc, text, asked in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            out += [(r["anchor"], r["parts"], doc, r["start"], r["place"], data[r["start"]:r["last"] + LENGTH])
                    for r in asked]
        columns = list(zip(*out, strict=True)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)],
                                         names=["anchor", "parts", "doc_id", "start", "place", "bytes"])


def blind_trie(strings: Sequence[bytes], rows: Sequence[int]) -> list[list[int]]:
    """Sorted groups of equal strings, for strings with long common starts.

    A node holds only the place where its strings first differ. A string goes
    down by its bytes at those places, unseen ones in between, and is then
    compared once, with any string it arrives at, to find where it branches.
    """
    root: list = [None, None, [rows[0]]]  # place, branches by byte, equal rows
    for row in rows[1:]:
        text, node = strings[row], root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[2][0]]
        if text == other:
            node[2].append(row)
            continue
        place = next(k for k, (x, y) in enumerate(zip(text, other, strict=True)) if x != y)
        node = root
        while node[0] is not None and node[0] < place:
            node = node[1][text[node[0]]]
        leaf = [None, None, [row]]
        if node[0] == place:
            node[1][text[place]] = leaf
        else:
            node[:] = [place, {other[place]: list(node), text[place]: leaf}, None]
    groups, waiting = [], [root]
    while waiting:
        place, branches, equal = waiting.pop()
        if place is None:
            groups.append(equal)
        else:
            waiting += [branches[byte] for byte in sorted(branches, reverse=True)]
    return groups


def equal_strings(strings: np.ndarray, groups: np.ndarray) -> list[list[int]]:
    """Rows of equal strings of one group, by a deep-shallow sort.

    Multikey quicksort orders the rows by a few bytes at a time and is done
    with those that no other row equals so far. Rows still equal at the
    shallow depth go to a blind trie.
    """
    rows, rank = np.arange(len(strings)), groups
    for depth in range(0, SHALLOW, STEP):
        key = np.ascontiguousarray(strings[rows, depth:depth + STEP]).view(">u8").ravel().astype(np.uint64)
        order = np.argsort(key)
        order = order[np.argsort(rank[order], kind="stable")]
        rows, rank, key = rows[order], rank[order], key[order]
        rank = np.cumsum(np.concatenate(([False], (key[1:] != key[:-1]) | (rank[1:] != rank[:-1])))[:len(rows)])
        tied = np.bincount(rank)[rank] > 1
        rows, rank = rows[tied], rank[tied]
    width, data = strings.shape[1], strings[rows].tobytes()
    texts = [data[k:k + width] for k in range(0, len(data), width)]
    edges = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1], [True]))) if len(rows) else []
    return [[int(rows[k]) for k in equal] for a, b in zip(edges[:-1], edges[1:], strict=True)
            for equal in blind_trie(texts, range(a, b)) if len(equal) > 1]


def _sorted_pieces(group, doc_ids, starts, places, pieces):
    """Every string of the pieces, and whether an equal one of its group starts earlier."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = (np.cumsum(sizes) - sizes)[piece] + at
    doc, start = doc_ids[piece], starts[piece] + at
    anchor_at = places[piece] - start
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    repeated = np.zeros(len(piece), dtype=bool)
    by_place = np.argsort(anchor_at, kind="stable")
    for rows in np.split(by_place, np.flatnonzero(np.diff(anchor_at[by_place])) + 1):
        # The anchor is the same in all of them: what follows it is looked at first.
        turned = np.roll(windows[begin[rows]], -(int(anchor_at[rows[0]]) + ANCHOR), axis=1)
        for equal in equal_strings(turned, group[piece[rows]]):
            same = rows[equal]
            earliest = min(zip(doc[same], start[same], strict=True))
            repeated[same] = (doc[same] != earliest[0]) | (start[same] != earliest[1])
    return piece, doc, start, begin, data, repeated


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that start earlier among their group's pieces.

    Groups that are one of several parts of an anchor also pass on each string
    that they have not found earlier, with its bytes.
    """
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy()
        ends, first = np.cumsum(lengths), 0
        while first < len(lengths):
            before = ends[first] - lengths[first]
            end = max(first + 1, int(np.searchsorted(ends, before + SORTED_PIECES, side="right")))
            part = batch.slice(first, end - first)
            group = np.repeat(np.arange(end - first), lengths[first:end])
            doc_ids, starts, places, pieces = part.column(2).flatten().flatten()
            piece, doc, start, begin, data, repeated = _sorted_pieces(
                group, doc_ids.to_numpy(), starts.to_numpy(), places.to_numpy(), pieces.to_pylist())
            # Neighbouring repeats of a piece are one run.
            hits = np.flatnonzero(repeated)
            new = np.concatenate(([True], (np.diff(hits) > 1) | (np.diff(piece[hits]) > 0)))[:len(hits)]
            heads = np.flatnonzero(new)
            lasts = hits[np.append(heads[1:], len(hits))[:len(heads)] - 1]
            heads = hits[heads]
            parts = part.column(1).to_numpy()[group][piece]
            rest = np.flatnonzero(~repeated & (parts > 1))
            rows = np.concatenate((heads, rest))
            anchors = part.column(0).to_numpy()[group][piece]
            place = places.to_numpy()[piece]
            texts = [None] * len(heads) + [data[k:k + LENGTH].tobytes() for k in begin[rest]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[rows]), pa.array(parts[rows]), pa.array(doc[rows]),
                 pa.array(start[rows].astype(np.int32)),
                 pa.array(start[np.concatenate((lasts, rest))].astype(np.int32)),
                 pa.array(place[rows]), pa.array(texts, type=pa.binary())],
                names=["anchor", "parts", "doc_id", "start", "last", "place", "bytes"])
            first = end


def _sort(pieces: DataFrame, part: Column, parts: Column) -> DataFrame:
    """Sort the pieces of each anchor and part; ``parts`` says whether others are to follow."""
    piece = F.struct("doc_id", "start", "place", "bytes")
    return (pieces.groupBy("anchor", part.alias("part"), parts.alias("parts")).agg(F.collect_list(piece).alias("pieces"))
            .select("anchor", "parts", "pieces").mapInArrow(
                _repeats, "anchor long, parts long, doc_id long, start int, last int, place int, bytes binary"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            depth = np.zeros(len(data) + 1, dtype=np.int32)
            for r in runs or []:
                depth[r["start"]] += 1
                depth[r["last"] + LENGTH] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(bool(len(gone)) and gone[0])
            kept = data[~gone].tobytes()
            out.append((doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out, strict=True)) or [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _under_common_anchors(runs: DataFrame, common: DataFrame) -> DataFrame:
    """The runs whose anchor is among the ``common`` ones.

    An anchor with more than one in ``HOT_SHARE`` of all runs is joined in
    ``SALTS`` parts. There are fewer than ``HOT_SHARE`` of them, however many
    runs there are, so every task can know them.
    """
    total = common.agg(F.sum("count")).first()[0] or 0
    hot = F.col("count") * HOT_SHARE > total
    known = F.broadcast(common.where(hot).select(F.col("anchor").alias("hot_anchor")))
    salt = F.pmod(F.hash("doc_id", "start"), F.lit(SALTS))
    salted = runs.join(known, F.col("anchor") == F.col("hot_anchor"), "left").withColumn(
        "salt", F.when(F.col("hot_anchor").isNull(), 0).otherwise(salt))
    parts = common.select("anchor", F.explode(
        F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))).alias("salt"))
    return salted.join(parts, ["anchor", "salt"]).drop("salt", "hot_anchor")


def without_repeated_substrings(docs: DataFrame, sorted_pieces: int = SORTED_PIECES) -> DataFrame:
    """Each text less the bytes of 100-byte strings that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same one. Strings are judged on the texts as given. Text around an
    anchor that occurs once cannot repeat and is left alone. Of equal pieces
    (by two 64-bit hashes) all but the earliest are repeats throughout. Only
    the different pieces of one anchor are sorted, to find the strings that
    they share, about ``sorted_pieces`` at a time: an anchor with n pieces is
    sorted in n / ``sorted_pieces`` parts, and the strings that remain of them
    once more, split by their hash. No task holds a whole anchor.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the UTF-8 text,
    ``n_removed``, ``n_spans`` removed runs, ``kept_sha256`` and the remaining
    bytes ``kept``. A NULL text is empty. Rows without a ``doc_id`` stay as
    they are; rows that share one must be equal and count once. Other columns
    are ignored.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text")
    runs = texts.where("doc_id IS NOT NULL").mapInArrow(
        _runs, "anchor long, piece long, doc_id long, start int, last int, place int")
    common = written(runs.groupBy("anchor").count().where("count > 1"), "common-anchors")
    runs = written(_under_common_anchors(runs, common), "repeated-anchors")
    firsts = written(runs.groupBy("anchor", "piece").agg(
        F.min(F.struct("doc_id", "start", "last", "place")).alias("first"), F.count(F.lit(1)).alias("times")),
        "first-pieces")
    copies = runs.join(firsts.where("times > 1").select("anchor", "piece", "first"), ["anchor", "piece"]).where(
        "doc_id != first.doc_id OR start != first.start").select("doc_id", "start", "last")

    several = firsts.groupBy("anchor").count().where("count > 1").select(
        "anchor", F.ceil(F.col("count") / sorted_pieces).alias("parts"))
    asked = firsts.join(several, "anchor").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("anchor", "parts", "first.start", "first.last", "first.place")).alias("asked"))
    pieces = texts.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        _cut, "anchor long, parts long, doc_id long, start int, place int, bytes binary")
    found = written(_sort(pieces, F.pmod(F.xxhash64("doc_id", "start"), "parts"), F.col("parts")), "sorted-parts")
    again = _sort(found.where("bytes IS NOT NULL"), F.pmod(F.xxhash64("bytes"), F.col("parts") * (LENGTH - ANCHOR + 1)),
                  F.lit(1).cast("long"))

    repeats = copies
    for part in (found.where("bytes IS NULL"), again):
        repeats = repeats.unionByName(part.select("doc_id", "start", "last"))
    judged = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("runs"))
    return texts.join(judged, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def deduplicated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings that occurred before."""
    return without_repeated_substrings(read_table(spark, tables_dir, "documents")).drop("kept")
