"""How often the tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, so a token of one and a token of the
other are linked wherever their byte ranges overlap. The corpus-wide number
of links of each pair of ids says which token of one vocabulary stands for
which of the other.

Documents are encoded once and kept as ids. Their distinct pairs get a minimal
perfect hash, so that every task counts into plain arrays without keys, and
arrays are added up over a tree of tasks. A last pass aligns the documents
again and looks their pairs up.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.text_arrays import mix
from marketflow.session import written

# How byte-level BPE cuts a text before it merges bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
# Pairs that share one small hash function, and how many count arrays one task adds up.
PAIRS_PER_BUCKET, FAN_IN = 1 << 16, 32
# Documents are aligned in blocks of about this many bytes of ids.
BLOCK_BYTES = 1 << 20
# Pairs whose counts are in memory at once; more are looked up in several passes.
PAIRS_IN_MEMORY = 6_000_000
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class Tokenizers:
    """A byte-level BPE (``a``) and a sentencepiece model (``b``), with the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.byte_bpe = tiktoken.Encoding("corpus", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = sorted(ranks, key=ranks.get)
        pieces = self.pieces.id_to_piece(list(range(self.pieces.vocab_size())))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        # Ids as written in a list of groups, first within a group, then at the end of its half.
        self.names = [f"{i}{end}".encode() for tokens, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))
                      for end in ends for i in range(len(tokens))]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of each text, none where a tokenizer does not give its bytes back."""
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            spaced = " " + text
            a, data = self.byte_bpe.encode_ordinary(spaced), spaced.encode()
            same = (b"".join(map(self.a_bytes.__getitem__, a)) == data
                    and b"".join(map(self.b_bytes.__getitem__, b)) == data)
            yield (a, b) if text and same else ([], [])


@functools.lru_cache(maxsize=1)
def tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """The tokenizers of a pair of files, loaded once in each Python worker."""
    return Tokenizers(byte_path, piece_path)


def encoded(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """``doc_id`` and the ids ``a`` and ``b`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*paths)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = list(both.encode([text or "" for text in part.column(1).to_pylist()]))
                a, b = (pa.array([np.array(row[k], ids_type(both, k)).tobytes() for row in ids], pa.binary())
                        for k in (0, 1))
                yield pa.RecordBatch.from_arrays([part.column(0), a, b], ["doc_id", "a", "b"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, a binary, b binary")


def ids_type(both: Tokenizers, side: int) -> str:
    """The smallest type that holds the ids of a vocabulary."""
    return "<u2" if len((both.a_bytes, both.b_bytes)[side]) <= 1 << 16 else "<u4"


def alignments(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Encoded documents in blocks that bound the memory taken, with their alignment. A document is never cut."""
    both = tokenizers(*paths)
    for batch in batches:
        ends = np.cumsum([len(ids) for ids in batch.column("a").to_pylist()])
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            block = batch.slice(row, end - row)
            yield block, Alignment(block, both)
            row = end


class Alignment:
    """The links of a block of encoded documents.

    All documents lie end to end: each has as many bytes in ``a`` as in ``b``,
    so one count of bytes serves all. Every place where a token ends closes
    exactly one link.
    """

    def __init__(self, batch: pa.RecordBatch, both: Tokenizers):
        self.both = both
        self.a, self.a_rows = self._ids(batch.column("a"), ids_type(both, 0))
        self.b, self.b_rows = self._ids(batch.column("b"), ids_type(both, 1))
        a_ends, b_ends = np.cumsum(both.a_lengths[self.a]), np.cumsum(both.b_lengths[self.b])
        size = int(a_ends[-1]) + 1 if len(a_ends) else 1
        ends = np.zeros(size, np.uint8)
        ends[a_ends] = 1
        ends[b_ends] |= 2
        places = np.flatnonzero(ends)
        kinds = ends[places]
        a_end, b_end = (kinds & 1).astype(bool), kinds > 1
        self.link_a, self.link_b = np.cumsum(a_end) - a_end, np.cumsum(b_end) - b_end
        self.closes = a_end & b_end
        self.rows = np.searchsorted(places, np.concatenate(([0], a_ends))[self.a_rows], side="right")
        self.pairs = (self.a[self.link_a].astype(np.int64) << 32) | self.b[self.link_b]

    @staticmethod
    def _ids(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
        values = column.to_pylist()
        flat = np.frombuffer(b"".join(values), kind)
        return flat, np.cumsum([0] + [len(v) for v in values]) // np.dtype(kind).itemsize

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value of each link over the links of each document."""
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[self.rows[1:]] - sums[self.rows[:-1]]

    def group_digests(self) -> list[str]:
        """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2``."""
        last_a, last_b = np.zeros(len(self.a), bool), np.zeros(len(self.b), bool)
        last_a[self.link_a[self.closes]] = True
        last_b[self.link_b[self.closes]] = True
        # A group's tokens of a come before its tokens of b.
        a_groups, b_groups = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        a_ahead, b_ahead = np.cumsum(np.bincount(a_groups)), np.concatenate(([0], np.cumsum(np.bincount(b_groups))))
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        n_a, n_b = len(self.both.a_bytes), len(self.both.b_bytes)
        order[np.arange(len(self.a)) + b_ahead[a_groups]] = self.a + last_a * np.int64(n_a)
        order[np.arange(len(self.b)) + a_ahead[b_groups]] = self.b + last_b * np.int64(n_b) + 2 * n_a
        rows = (self.a_rows + self.b_rows).tolist()
        texts = (b"".join(map(self.both.names.__getitem__, order[start:end].tolist())) for start, end in zip(rows, rows[1:]))
        return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in texts]


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(pairs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _slot(pairs: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mix(pairs.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64)))
            % np.asarray(size, np.uint64)).astype(np.int64)


def perfect_hash(pairs: np.ndarray) -> tuple[list[int], np.ndarray]:
    """A minimal perfect hash of distinct pairs: the size of each level, and the slots taken.

    Pairs alone in their slot of a level stay there, the others go on to the
    next level. A pair's index is the number of taken slots before its own.
    """
    sizes, taken = [], []
    while len(pairs):
        sizes.append(2 * len(pairs))
        slots = _slot(pairs, len(sizes) - 1, sizes[-1])
        taken.append(np.bincount(slots, minlength=sizes[-1]) == 1)
        pairs = pairs[~taken[-1][slots]]
    return sizes, np.concatenate(taken)


class PairIndex:
    """The perfect hashes of some buckets, side by side, as one function to 0, 1, 2, ...

    ``functions`` has ``bucket``, ``sizes`` and ``taken`` (packed bits), in the
    order of their buckets. Pairs of other buckets have no index.
    """

    def __init__(self, functions: pd.DataFrame, buckets: int):
        depth = max(map(len, functions["sizes"]))
        self.buckets = buckets
        self.sizes, self.starts = np.zeros((depth, buckets), np.int64), np.zeros((depth, buckets), np.int64)
        bits, start = [], 0
        for bucket, sizes, taken in zip(functions["bucket"], functions["sizes"], functions["taken"]):
            self.sizes[:len(sizes), bucket] = sizes
            self.starts[:len(sizes), bucket] = start + np.cumsum(sizes) - sizes
            start += int(sum(sizes))
            bits.append(np.unpackbits(np.frombuffer(taken, np.uint8), count=int(sum(sizes))))
        self.taken = np.concatenate(bits).astype(bool)
        self.ranks = np.cumsum(self.taken, dtype=np.int32) - self.taken

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The index of each pair; -1 or that of another pair where it is not in the index."""
        found = np.full(len(pairs), -1, np.int64)
        left, buckets = np.arange(len(pairs)), _bucket(pairs, self.buckets)
        for level in range(len(self.sizes)):
            known = self.sizes[level][buckets[left]] > 0
            left = left[known]
            slots = self.starts[level][buckets[left]] + _slot(pairs[left], level, self.sizes[level][buckets[left]])
            hit = self.taken[slots]
            found[left[hit]] = self.ranks[slots[hit]]
            left = left[~hit]
        return found


def pair_functions(tokens: DataFrame, paths: tuple[str, str]) -> tuple[DataFrame, int]:
    """The perfect hash of every bucket of distinct pairs: ``bucket, sizes, taken, pairs`` and the bucket count."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, aligned in alignments(batches, paths):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(aligned.pairs))], ["pair"])

    pairs = written(tokens.mapInArrow(distinct, "pair long").distinct(), "token-pairs")
    buckets = pairs.count() // PAIRS_PER_BUCKET + 1

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(_bucket(found, buckets)), batch.column(0)], ["bucket", "pair"])

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = rows["pair"].to_numpy()
        sizes, taken = perfect_hash(found)
        function = pd.DataFrame({"bucket": key, "sizes": [sizes], "taken": [np.packbits(taken).tobytes()]})
        shifted = function.assign(bucket=0)
        ordered = np.zeros(len(found), np.int64)
        ordered[PairIndex(shifted, 1).find(found)] = found
        return function.assign(pairs=[ordered.tobytes()])

    return written(pairs.mapInArrow(number, "bucket long, pair long").groupBy("bucket").applyInPandas(
        build, "bucket long, sizes array<long>, taken binary, pairs binary"), "pair-functions"), buckets


def _loaded(functions: DataFrame, low: int, high: int) -> pd.DataFrame:
    """The functions of some buckets; their number is bounded by ``PAIRS_IN_MEMORY``."""
    return functions.where(F.col("bucket").between(low, high - 1)).orderBy("bucket").toPandas()


def summed(vectors: DataFrame, parts: int) -> DataFrame:
    """``bucket, counts``: count arrays added up over a tree of tasks, ``FAN_IN`` at a time.

    ``vectors`` holds ``bucket``, ``part`` (the task, below ``parts``) and ``counts``.
    """
    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(rows["counts"].iloc[0], np.int64).copy()
        for counts in rows["counts"].iloc[1:]:
            total += np.frombuffer(counts, np.int64)
        return pd.DataFrame({"bucket": key[:1], "part": key[1:], "counts": [total.tobytes()]})

    while parts > 1:
        vectors = vectors.groupBy("bucket", F.floor(F.col("part") / FAN_IN).alias("part")).applyInPandas(
            add, "bucket long, part long, counts binary")
        parts = -(-parts // FAN_IN)
    return vectors.select("bucket", "counts")


def pair_counts(tokens: DataFrame, functions: DataFrame, ranges: list[tuple[int, int]], buckets: int,
                paths: tuple[str, str]) -> DataFrame:
    """``functions`` with ``counts``, the corpus-wide links of each pair in the order of the index."""
    counted = []
    for low, high in ranges:
        loaded = _loaded(functions, low, high)
        shared = tokens.sparkSession.sparkContext.broadcast((loaded[["bucket", "sizes", "taken"]],
                                                             [len(p) // 8 for p in loaded["pairs"]]))

        def count(batches: Iterator[pa.RecordBatch], shared=shared, low=low, high=high) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            loaded, lengths = shared.value
            index = PairIndex(loaded, buckets)
            total = np.zeros(sum(lengths), np.int64)
            for _, aligned in alignments(batches, paths):
                pairs, links = np.unique(aligned.pairs, return_counts=True)
                if high - low < buckets:
                    here = _bucket(pairs, buckets)
                    here = (here >= low) & (here < high)
                    pairs, links = pairs[here], links[here]
                total[index.find(pairs)] += links
            parts = np.split(total, np.cumsum(lengths)[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(loaded["bucket"].to_numpy()), pa.array([TaskContext.get().partitionId()] * len(parts), pa.int64()),
                 pa.array([part.tobytes() for part in parts], pa.binary())], ["bucket", "part", "counts"])

        vectors = tokens.mapInArrow(count, "bucket long, part long, counts binary")
        counted.append(written(summed(vectors, tokens.rdd.getNumPartitions()), "pair-counts"))
    return functions.join(functools.reduce(DataFrame.union, counted), "bucket")


def best_counts(counts: DataFrame) -> pd.DataFrame:
    """``b, best``: the highest count of any pair of each id of the second vocabulary."""
    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, links in zip(batch["pairs"], batch["counts"]):
                rows = pd.DataFrame({"b": np.frombuffer(pairs, np.int64) & 0xFFFFFFFF, "best": np.frombuffer(links, np.int64)})
                yield rows.groupby("b", as_index=False).max()

    return counts.select("pairs", "counts").mapInPandas(highest, "b long, best long").groupBy("b").agg(
        F.max("best").alias("best")).toPandas()


def token_links(docs: DataFrame, byte_path: str, piece_path: str,
                pairs_in_memory: int = PAIRS_IN_MEMORY) -> DataFrame:
    """How each text's tokens in one vocabulary line up with those in another.

    ``byte_path`` is a file of byte-level BPE ranks, ``piece_path`` a
    sentencepiece model; both must be there on every executor. Texts are
    encoded with a space before them and without special tokens. A text that
    is NULL or empty, or whose tokens do not give its bytes back, has no tokens.

    Returns one row per input row: ``doc_id``, the numbers of tokens ``n_a``
    and ``n_b``, of groups (stretches between places where both cut) and of
    links; ``n_best``, the links whose pair is the most frequent of its ``b``
    id; ``count_sum``, the corpus-wide counts of the pairs of all links; and
    ``groups_sha256``, the digest of the groups, empty without tokens. Other
    columns are ignored; repeated rows all count.

    Pairs are bounded by the vocabularies, not the corpus. Counts of up to
    ``pairs_in_memory`` pairs are sent to the tasks at once; beyond it the
    documents are read again for each further part.
    """
    paths = (byte_path, piece_path)
    tokens = written(encoded(docs, paths).withColumn("row", F.monotonically_increasing_id()), "tokens")
    functions, buckets = pair_functions(tokens, paths)
    step = max(1, pairs_in_memory // PAIRS_PER_BUCKET)
    ranges = [(low, min(low + step, buckets)) for low in range(0, buckets, step)]
    if functions.isEmpty():
        return tokens.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in
                                         ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
                             F.lit("").alias("groups_sha256"))
    counts = written(pair_counts(tokens, functions, ranges, buckets, paths), "counted-pairs")
    best = best_counts(counts)
    parts = [_looked_up(tokens, counts, low, high, buckets, best, paths) for low, high in ranges]
    if len(parts) == 1:
        return parts[0].drop("row")
    names = [name for name in parts[0].columns if name not in ("row", "n_best", "count_sum")]
    both = functools.reduce(DataFrame.union, parts).groupBy("row").agg(
        *[F.first(name).alias(name) for name in names], F.sum("n_best").alias("n_best"),
        F.sum("count_sum").alias("count_sum"))
    return both.select(*[c for c in parts[0].columns if c != "row"])


def _looked_up(tokens: DataFrame, counts: DataFrame, low: int, high: int, buckets: int, best: pd.DataFrame,
               paths: tuple[str, str]) -> DataFrame:
    """The result of each document, with the counts of the pairs in some buckets."""
    loaded = _loaded(counts, low, high)
    keys, links = (np.frombuffer(b"".join(loaded[c]), np.int64) for c in ("pairs", "counts"))
    highest = np.zeros(int(best["b"].max()) + 1, np.int64)
    highest[best["b"]] = best["best"]
    shared = tokens.sparkSession.sparkContext.broadcast(
        (loaded[["bucket", "sizes", "taken"]], keys, links, highest))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions, keys, links, highest = shared.value
        index = PairIndex(functions, buckets)
        for batch, aligned in alignments(batches, paths):
            found = index.find(aligned.pairs)
            # The index answers for unknown pairs too; the key tells.
            known = keys[found] == aligned.pairs
            count = np.where(known, links[found], 0)
            is_best = known & (count == highest[aligned.b[aligned.link_b]])
            columns = [np.diff(aligned.a_rows), np.diff(aligned.b_rows), aligned.per_row(aligned.closes),
                       np.diff(aligned.rows), aligned.per_row(is_best), aligned.per_row(count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns],
                 pa.array(aligned.group_digests(), pa.string()), batch.column("row")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "row"])

    return tokens.mapInArrow(look_up, f"{RESULT}, row long")


def document_token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level and the piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_VOCABULARY),
                       os.path.join(folder, PIECE_VOCABULARY))
