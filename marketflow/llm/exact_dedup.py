"""Exact deduplication of documents on their full content."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tables import read_table
from marketflow.session import written

# What exact_documents returns, for DuckDB (lower() there would also fold
# letters outside A-Z).
EXACT_COPIES_SQL = f"""
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS norm
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY norm)
"""


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; NULL counts as an empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def exact_groups(docs: DataFrame, salts: int = 64) -> DataFrame:
    """One row per distinct normalised text: digest, row to keep, group size.

    Rows are combined three times: inside each task before the shuffle, then
    per digest and salt, then over the salts. The full text is part of the
    key every time. The salt is the task's number, so a text with billions of
    copies sends at most one row per task, spread over ``salts`` groups.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fold_ascii(F.col("text")).alias("norm"))
    salted = (texts.withColumn("text_sha256", F.sha2("norm", 256))
              .withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("text_sha256", "norm", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (salted.groupBy("text_sha256", "norm")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .drop("norm"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Mark the copies of equal texts; the largest ``doc_id`` of a group stays.

    Texts are equal when identical after lower-casing A-Z; a NULL text equals
    an empty one. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``. Rows that repeat a ``doc_id``
    with the same text are all marked alike. A NULL ``doc_id`` is kept only
    if no row of its group has one. Other columns are ignored.
    """
    digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          F.sha2(fold_ascii(F.col("text")), 256).alias("text_sha256"))
    groups = written(exact_groups(docs), "exact-groups")
    return (digests.join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
