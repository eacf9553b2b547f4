"""Sharding documents into size-limited shards by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.session import written

MAX_SHARD_BYTES = 64 << 20
# Bits of the hash that one pass over the sizes looks at.
PASS_BITS, WORD_BITS = 12, 64


def _prefix(column: str, bits: int):
    return F.shiftrightunsigned(column, WORD_BITS - bits) if bits else F.lit(0).cast("long")


def shard_directory(hashed: DataFrame, word: str, within: list[str], done_bits: int, bits: int,
                    max_bytes: int) -> DataFrame:
    """The directory for the bits of ``word`` after ``done_bits``, apart for each value of ``within``.

    One row per hash prefix of ``bits`` bits that holds rows: ``cell``, the
    number of bits ``depth`` of the bucket that it lies in, the bucket's
    ``shard_bytes``, and NULL for both where even ``bits`` bits leave the
    bucket above the limit. A bucket is the shortest prefix whose rows fit.
    """
    cells = hashed.groupBy(*within, _prefix(word, bits).alias("cell")).agg(
        F.sum("row_bytes").alias("cell_bytes"), F.count(F.lit(1)).alias("cell_rows"))
    depths = F.sequence(F.lit(done_bits), F.lit(bits))
    by_depth = cells.select(*within, "cell", "cell_bytes", "cell_rows", F.explode(depths).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    buckets = by_depth.groupBy(*within, "depth", "bucket").agg(
        F.sum("cell_bytes").alias("shard_bytes"), F.sum("cell_rows").alias("rows"))
    # A single row above the limit has a bucket of its own.
    fitting = buckets.where((F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1)).drop("rows")
    return (by_depth.select(*within, "cell", "depth", "bucket").join(fitting, [*within, "depth", "bucket"], "left")
            .groupBy(*within, "cell").agg(F.min(F.when(F.col("shard_bytes").isNotNull(),
                                                       F.struct("depth", "shard_bytes"))).alias("found"))
            .select(*within, "cell", "found.depth", "found.shard_bytes"))


def shard_documents(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """``docs`` with the shard that each row belongs to.

    Rows are hashed, and a directory maps hash prefixes to shards: it starts
    with one bucket and splits only those above ``max_bytes`` of text, one bit
    at a time. The first 64 bits come from ``doc_id`` and ``text``. Equal rows
    that are still too large together go on with 64 bits of their place in
    the table, which no two rows share, so every bucket can be split down to
    single rows. Sizes are summed per prefix, 12 bits a pass; a pass sees only
    the rows whose buckets are still too large.

    Adds ``shard`` (the bucket's hash prefix as a string of bits, ``root`` for
    an unsplit table), ``shard_bytes`` and ``text_bytes`` (0 for NULL);
    columns of these names in the input are replaced, all others stay. A text
    above the limit gets a shard of its own. Every input row is returned.
    """
    docs = docs.drop("shard", "shard_bytes", "text_bytes")
    rest = written(docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("row_bytes"),
        F.xxhash64(F.col("doc_id"), F.col("text")).alias("content"),
        # Distinct for distinct places, as the hash of a single number can be undone.
        F.xxhash64(F.monotonically_increasing_id()).alias("place")), "shard-rows")
    columns, parts = rest.columns, []
    for word, within in (("content", []), ("place", ["content"])):
        for done in range(0, WORD_BITS, PASS_BITS):
            bits = min(done + PASS_BITS, WORD_BITS)
            directory = written(shard_directory(rest, word, within, done, bits, max_bytes), "shard-directory")
            placed = rest.withColumn("cell", _prefix(word, bits)).join(directory, [*within, "cell"])
            bits_before = F.lit(WORD_BITS if within else 0)
            parts.append(placed.where("depth IS NOT NULL").withColumn("depth", F.col("depth") + bits_before))
            if directory.where("depth IS NULL").isEmpty():
                break
            rest = placed.where("depth IS NULL").select(*columns)
        else:
            continue
        break
    both = F.concat(*[F.lpad(F.bin(word), WORD_BITS, "0") for word in ("content", "place")])
    shard = F.when(F.col("depth") == 0, "root").otherwise(F.left(both, F.col("depth")))
    return reduce(DataFrame.unionByName, [part.select("doc", shard.alias("shard"), "shard_bytes", "row_bytes")
                                          for part in parts]).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns], "shard", "shard_bytes", F.col("row_bytes").alias("text_bytes"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "shard", "shard_bytes", "text_bytes")
