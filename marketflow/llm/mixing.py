"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.session import written

WORD = r"[^\x20\x09-\x0D]+"
# A source's shuffled documents are summed in 2**12 equal slices first, so that
# no task orders a whole source.
SLICE_BITS = 12
MAX_PASSES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` holds ``source`` and ``source_size``. Sources take ``weights``
    in turn, by code point with NULL last, and share the sum of all sizes by
    weight. No target exceeds ``max_passes`` times its source; what is cut
    off is shared out again by weight. Sources fill up in the order of limit
    over weight, so the level at which the rest settles follows from running
    sums over that order. One row per source passes through one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("fill", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    levels = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.lit(max_passes) * F.col("source_size"))
              .withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("cap").over(before), F.lit(0)))
              .withColumn("rest_weight", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.when(F.col("rest") <= F.col("fill") * F.col("rest_weight"),
                                          F.col("rest") / F.col("rest_weight"))))
    level = F.first("level", ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size",
                         F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
             max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """How much of each document the mix takes, and when it is served.

    Documents of a source queue in a random order fixed by ``seed``. A
    document's virtual finish time is the words its source has sent by then
    over the source's target. All sources are served side by side, so the
    budget, the sum of all sizes, is used up at time 1, where the mix ends; a
    source smaller than its target queues again, up to ``max_passes`` times.
    The document in service at the end counts with the words sent so far.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in words
    (0 for NULL), ``source_size``, ``target``, ``taken`` and ``finish_time``
    (of the first pass; NULL where the target is 0). Repeated rows queue one
    by one. Other columns are ignored.
    """
    queue = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("place")), "mix-queue")
    queue = queue.withColumn("slice", F.shiftrightunsigned("place", 64 - SLICE_BITS))
    slices = queue.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    in_order = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("ahead", F.sum("slice_size").over(in_order) - F.col("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, max_passes)
    slices = (slices.select(F.col("source").alias("slice_source"), F.col("slice").alias("slice_no"), "ahead")
              .join(targets, F.col("slice_source").eqNullSafe(F.col("source"))).drop("source"))
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    served = (queue.withColumn("sent", F.sum("size").over(within))
              .join(slices, F.col("source").eqNullSafe(F.col("slice_source"))
                    & (F.col("slice") == F.col("slice_no")))
              .withColumn("sent", F.col("sent") + F.col("ahead")))
    start = F.col("sent") - F.col("size")
    taken = F.lit(0)
    for turn in range(max_passes):
        left = F.round("target").cast("long") - start - F.lit(turn) * F.col("source_size")
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return served.select("doc_id", "source", "size", "source_size", "target",
                         taken.cast("long").alias("taken"),
                         F.try_divide(F.col("sent"), F.col("target")).alias("finish_time"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                    max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: documents in the order of their virtual finish times.

    A document comes as many times as the mix takes it; the one at a source's
    end comes whole if at least half of it was served, and not at all
    otherwise. Documents without words give the mix nothing and stay once.
    Rows that repeat a ``doc_id`` all come as often as the most taken of them.
    """
    plan = mix_plan(docs, weights, max_passes)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    lap = F.coalesce(F.try_divide(F.col("source_size"), F.col("target")), F.lit(0.0))
    turns = (plan.select("doc_id", copies.alias("copies"), F.coalesce("finish_time", F.lit(0.0)).alias("first"),
                         lap.alias("lap"))
             .groupBy(F.col("doc_id").alias("mix_doc_id"))
             .agg(F.max(F.struct("copies", "first", "lap")).alias("plan")).where("plan.copies > 0")
             .select("mix_doc_id", "plan.*", F.explode(F.sequence(F.lit(0), F.col("plan.copies") - 1)).alias("turn"))
             .select("mix_doc_id", (F.col("first") + F.col("turn") * F.col("lap")).alias("mix_time")))
    joined = docs.join(turns, docs["doc_id"].cast("long").eqNullSafe(turns["mix_doc_id"]))
    return joined.orderBy("mix_time", "mix_doc_id").select(*[docs[c] for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes from every document, in the order of the mix."""
    return mix_plan(read_table(spark, tables_dir, "documents")).orderBy("finish_time", "doc_id")
