"""Landing CSV files on a shared file system.

The landing tree is ``<root>/Y/M/D/<name>.<flush epoch>``; files roll at
about 10 kB, so each is read whole (``wholetext``) and split into numbered
lines on the executors. ``recursiveFileLookup`` finds files at any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landing_lines(spark: SparkSession, root: str, path_glob: str | None = None) -> DataFrame:
    """``path, line_no, line`` for every line of every file under ``root``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.text(root, wholetext=True).select(F.col("_metadata.file_path").alias("path"),
                                     F.col("value").alias("text"))
    lines = F.split(F.regexp_replace(F.col("text"), r"\r?\n$", ""), r"\r?\n", -1)
    return files.select("path", F.posexplode(lines).alias("line_no", "line")).select(
        "path", F.col("line_no").cast("int").alias("line_no"), "line")


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append quarantined rows to a Parquet folder for later inspection."""
    rejects.write.mode("append").parquet(path)
