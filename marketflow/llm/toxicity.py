"""Scoring texts for toxicity with non-negative positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.llm.text_arrays import blocks, words
from marketflow.session import written

FOLDS = 5
# The classifier is fitted on at most this many toxic and this many
# unlabelled documents, picked by a hash of their id.
MAX_POSITIVE = 10_000
MAX_UNLABELLED = 20_000
FEATURES = 2048
# Standard errors by which a feature's share of toxic documents must differ
# from its share of all; chance differences of millions of features stay below.
MIN_LIFT = 5.0
GRAM = 5
SLOT_BITS = 22
SCORES = "doc_id long, score double"

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD[[9, 10, 11, 12, 13]] = 32


class Model(NamedTuple):
    """Slots of the chosen features, their weights, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def gram_slots(data: np.ndarray) -> np.ndarray:
    """The hash slot of the 5-byte sequence starting at each byte.

    A-Z count as a-z, and tabs and line breaks as spaces.
    """
    folded = _FOLD[data]
    count = max(0, len(folded) - GRAM + 1)
    packed = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM):
        packed = (packed << np.uint64(8)) | folded[k:k + count]
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def row_slots(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, slots) of every text of an Arrow column.

    A text's features are its words and its 5-byte sequences, the latter with
    a space added at each end.
    """
    for first, _, data, offsets in blocks(column):
        hashes, _, _, at = words(data, offsets)
        whole = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        for k in range(len(offsets) - 1):
            text = data[offsets[k]:offsets[k + 1]]
            grams = gram_slots(np.concatenate(([32], text, [32])).astype(np.uint8))
            yield first + k, np.concatenate((grams, whole[at[k]:at[k + 1]]))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per slot, toxic and unlabelled, summed over one task."""
    counts = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for row, slots in row_slots(batch.column(0)):
            counts[int(toxic[row]), np.unique(slots)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    for k in range(0, len(used), 1 << 16):
        part = used[k:k + (1 << 16)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(counts[1, part].astype(np.int64)), pa.array(counts[0, part].astype(np.int64))],
            names=["slot", "toxic_docs", "other_docs"])


def _numbering(slots: np.ndarray) -> np.ndarray:
    """Per slot the number of its feature plus one, 0 for none."""
    table = np.zeros(1 << SLOT_BITS, dtype=np.int16)
    table[slots] = np.arange(1, len(slots) + 1)
    return table


def _present(slots: np.ndarray, table: np.ndarray) -> np.ndarray:
    found = table[slots]
    return np.unique(found[found > 0]) - 1


def _encode(slots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _numbering(slots)
        for batch in batches:
            rows = [_present(x, table) for _, x in row_slots(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([r.tolist() for r in rows], type=pa.list_(pa.int32()))],
                names=["toxic", "found"])
    return run


def fit_nnpu(rows: list[np.ndarray], toxic: np.ndarray, prior: float, features: int,
             rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic weights and bias from positive and unlabelled rows.

    ``rows`` hold the numbers of the features present. The risk is
    ``prior`` times the loss of the positives as positive, plus the loss of
    the unlabelled as negative less ``prior`` times that of the positives as
    negative. The second part cannot be negative for the true classifier:
    when overfitting drives it below zero, the step pushes it back up.
    """
    sizes = np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    column = np.concatenate(rows).astype(np.int64) if len(rows) else np.zeros(0, np.int64)
    positive = toxic.astype(bool)
    share_p = np.where(positive, 1 / max(1, positive.sum()), 0)
    share_u = np.where(positive, 0, 1 / max(1, (~positive).sum()))
    w = np.zeros(features + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        z = np.clip(np.bincount(owner, w[column], len(rows)) + w[-1], -30, 30)
        p = 1 / (1 + np.exp(-z))
        as_negative = np.logaddexp(0, z)
        rest = (share_u * as_negative).sum() - prior * (share_p * as_negative).sum()
        slope_rest = (share_u - prior * share_p) * p
        slope = slope_rest - prior * share_p * (1 - p) if rest >= 0 else -slope_rest
        gradient = np.append(np.bincount(column, slope[owner], features), slope.sum())
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the toxicity classifier.

    ``labels`` holds ``doc_id`` and ``toxic``. Positives are documents marked
    1. The unlabelled group is drawn from all documents, whatever their mark,
    so that toxic texts are as frequent in it as in the corpus. The class prior is the share of 1 among all marks. Features are the words and
    5-byte sequences whose document counts differ most between the groups.
    Without any positive the model gives every text the prior.
    """
    marks = labels.selectExpr("CAST(doc_id AS long) AS doc_id", "toxic").where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    marks = marks.groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    total, positives = marks.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(0.9, max(0.001, positives / total)) if total else 0.001
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").where("doc_id IS NOT NULL")
    pick = F.xxhash64("doc_id", F.lit("toxicity"))
    toxic_ids = marks.where("toxic = 1").orderBy(pick).limit(MAX_POSITIVE).withColumn("toxic", F.lit(1))
    other_ids = (docs.selectExpr("CAST(doc_id AS long) AS doc_id").where("doc_id IS NOT NULL")
                 .orderBy(pick).limit(MAX_UNLABELLED).withColumn("toxic", F.lit(0)))
    sample = written(texts.join(F.broadcast(toxic_ids.unionByName(other_ids)), "doc_id").select("text", "toxic"),
                     "toxicity-sample")
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    share, rest = F.col("toxic_docs") / n[1], F.col("other_docs") / n[0]
    both = (F.col("toxic_docs") + F.col("other_docs")) / (n[0] + n[1])
    grams = (sample.mapInArrow(_count_grams, "slot long, toxic_docs long, other_docs long")
             .groupBy("slot").agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("other_docs").alias("other_docs"))
             .withColumn("lift", F.abs(share - rest) / F.sqrt((both * (1 - both) + 1 / n[1]) / n[1]))
             .where(F.col("lift") >= MIN_LIFT).orderBy(F.desc("lift"), "slot").limit(FEATURES))
    slots = np.array(sorted(r.slot for r in grams.select("slot").collect()), dtype=np.int64)
    rows = sample.mapInArrow(_encode(slots), "toxic int, found array<int>").toArrow()
    found = rows["found"].combine_chunks()
    flat, offsets = found.flatten().to_numpy(), found.offsets.to_numpy()
    weights, bias = fit_nnpu([flat[a:b] for a, b in zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0], strict=True)],
                             rows["toxic"].to_numpy(), prior, len(slots))
    return Model(slots, weights, bias)


def _score(column: pa.Array, model: Model, table: np.ndarray) -> np.ndarray:
    z = np.full(len(column), model.bias)
    for row, slots in row_slots(column):
        z[row] += model.weights[_present(slots, table)].sum()
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every row.

    Whole texts are scored; NULL and empty texts get the score of a text
    without any known sequence. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _numbering(model.slots)
        for batch in batches:
            scores = pa.array(_score(batch.column(1), model, table))
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS string) AS text").mapInArrow(run, SCORES)


def held_out(doc_id):
    """True for the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four label folds in five.

    Returns ``doc_id``, ``held_out`` (its label was not used), ``score`` and
    ``predicted``, 1 from a score of 0.5.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = train_toxicity(docs.where(~held_out(F.col("doc_id"))), labels)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns unchanged."""
    names, place = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _numbering(model.slots)
        for batch in batches:
            scores = _score(batch.column(place), model, table)
            yield batch.filter(pa.array(scores < threshold)).rename_columns(names)

    return docs.mapInArrow(run, docs.schema)
