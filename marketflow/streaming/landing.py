"""Bar topic archive: headed CSV landing files, one folder per arrival day.

Messages are written one line each, as they are, under
``ingest_day=<UTC date of the message timestamp>``. Spark's file sink
commits each micro-batch's files in its metadata log together with the
checkpoint, so a restart neither loses nor repeats a message, and readers
of the folder see only committed files. Every file starts with the
landing header.

The line is written as the single CSV column whose name is the header.
The column separator is set to a control character and quoting is off, so
the commas of the message stay as they are and a header-aware CSV reader
sees the seven fields. Values that cannot stand as a line of their own (NULL,
blank, with line breaks or control characters, equal to the header, or
starting with a backslash) are written as a backslash and their URL-encoded
text, so every value reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.bars import utc_day
from ..functions.text import decode_utf8
from ..schemas import LANDING_HEADER

# The usual CSV null marker. No encoded text equals it: a plain "N" is written as it is.
NULL_LINE = "\\N"
ESCAPE = "\\"
# Blank values, values with control characters, and those that start like an escaped one.
NOT_A_LINE = r"^\s*$|[\x00-\x08\x0A-\x1F\x7F\x{85}\x{2028}\x{2029}]|^\\"
CSV_LINE_OPTIONS = {
    "header": "true",
    "sep": "\u0001",
    "quote": "\u0000",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_line(value: Column) -> Column:
    """The line that a message value is archived as."""
    escaped = F.concat(F.lit(ESCAPE), F.url_encode(value))
    return (F.when(value.isNull(), F.lit(NULL_LINE))
            .when(value.rlike(NOT_A_LINE) | (value == F.lit(LANDING_HEADER)), escaped)
            .otherwise(value))


def from_line(line: Column) -> Column:
    """The message value of an archived line."""
    return (F.when(line == F.lit(NULL_LINE), F.lit(None).cast("string"))
            .when(line.startswith(ESCAPE), F.url_decode(F.substring(line, 2, 2**31 - 1)))
            .otherwise(line))


def landing_rows(messages: DataFrame) -> DataFrame:
    """``ingest_day`` and the message text under the header's column name."""
    return messages.select(utc_day("timestamp").alias("ingest_day"),
                           as_line(decode_utf8("value")).alias(LANDING_HEADER))


def stream_land_bars(source: DataFrame, root: str, checkpoint: str,
                     max_records_per_file: int | None = None,
                     available_now: bool = False,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start archiving a bar-topic stream into ``root``."""
    writer = (landing_rows(source).writeStream.format("csv").outputMode("append")
              .option("path", root).option("checkpointLocation", checkpoint)
              .partitionBy("ingest_day"))
    for k, v in CSV_LINE_OPTIONS.items():
        writer = writer.option(k, v)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Committed landing lines: ``ingest_day`` and ``line``, headers dropped.

    Reading the folder goes through the sink's commit log, so files of an
    unfinished micro-batch are never seen. A message equal to the header is
    escaped in the file, so only headers are dropped.
    """
    return (spark.read.text(root).where(F.col("value") != F.lit(LANDING_HEADER))
            .select(F.col("ingest_day").cast("date"), from_line(F.col("value")).alias("line")))
