"""Bar topic archived as landing files, and the bar table loaded from them.

The archive is a folder with three parts. ``lines/batch_id=<n>`` holds the
landing files of one micro-batch: headed CSV, one message a line, in the order
of their offsets. ``index/batch_id=<n>`` says for each file when its messages
were sent and where they stood in the topic, which a line cannot tell. It is
written last, so a file without an index entry is unfinished and not read.
``loads/load_id=<n>`` lists the micro-batches that a load has taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.bars import utc_day
from ..functions.text import decode_utf8
from ..operators.keyed import latest_per_key
from ..operators.landing import landing_bars
from ..operators.messages import MESSAGE_ORDER, latest_message_bars, parse_bar_lines
from ..schemas import BAR_KEY, BAR_VALUES, LANDING_HEADER
from ..session import written
from ..sources.landing import landing_lines
from ..sources.topics import path_exists
from .bars import merge_placed_bars
from .landing import CSV_LINE_OPTIONS, as_line, from_line
from .trigger import started

# Topic offsets that one landing file spans at most.
FILE_OFFSETS = 10_000
SENT = "sent ARRAY<STRUCT<offset: BIGINT, timestamp: TIMESTAMP>>"
# Ranks landing lines that came without a topic below every message.
BEFORE_ALL_MESSAGES = "0001-01-01 00:00:00"
FILE_PATTERN = r"batch_id=(\d+)/ingest_day=([^/]+)/file=([^/]+)/"


def archive_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch of messages as landing files, replacing any earlier try of it."""
    file = F.concat_ws("-", "partition", F.floor(F.col("offset") / FILE_OFFSETS))
    rows = batch.select(utc_day("timestamp").alias("ingest_day"), file.alias("file"), "offset", "timestamp",
                        as_line(decode_utf8("value")).alias(LANDING_HEADER))
    # All lines of a file come from one task, in order.
    writer = (rows.repartition("ingest_day", "file").sortWithinPartitions("ingest_day", "file", "offset", "timestamp")
              .drop("offset", "timestamp").write.mode("overwrite").option("partitionOverwriteMode", "static")
              .partitionBy("ingest_day", "file"))
    for key, value in CSV_LINE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(f"{root}/lines/batch_id={batch_id}")
    sent = F.sort_array(F.collect_list(F.struct("offset", "timestamp"))).alias("sent")
    rows.groupBy(F.col("ingest_day").cast("string"), "file").agg(sent).write.mode("overwrite").parquet(
        f"{root}/index/batch_id={batch_id}")


def stream_archive(source: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start archiving a bar-topic stream under ``root``, which belongs to this checkpoint."""
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: archive_batch(batch, batch_id, root))
    return started(writer, available_now, processing_time)


def archived_messages(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """Lines of the archived ``batches`` (``batch_id``) with path, line number and place in the topic."""
    index = spark.read.schema(f"ingest_day STRING, file STRING, {SENT}, batch_id BIGINT").parquet(f"{root}/index")
    index = index.join(batches, "batch_id", "left_semi")
    part = [F.regexp_extract("path", FILE_PATTERN, i) for i in (1, 2, 3)]
    lines = landing_lines(spark, f"{root}/lines").where("line_no > 0").select(
        "path", "line_no", from_line(F.col("line")).alias("line"), part[0].cast("long").alias("batch_id"),
        part[1].alias("ingest_day"), part[2].alias("file"))
    at = F.get("sent", F.col("line_no") - 1)
    return lines.join(index, ["batch_id", "ingest_day", "file"]).select(
        "path", "line_no", "line", at["timestamp"].alias("timestamp"),
        F.substring_index("file", "-", 1).cast("int").alias("partition"), at["offset"].alias("offset"))


def loaded_batches(spark: SparkSession, root: str) -> DataFrame:
    """``load_id, batch_id`` of what earlier loads have taken."""
    schema = "batch_id BIGINT, load_id BIGINT"
    if not path_exists(spark, f"{root}/loads"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/loads")


def load_archive(spark: SparkSession, root: str, stored: DataFrame, output: str,
                 landed: DataFrame | None = None) -> int:
    """Load archived files that no load has taken yet; returns how many micro-batches they are.

    Bars are merged onto the table ``stored`` into ``output``, as a stream
    does (``read_streamed_bars`` reads the result), so a message sent late
    never undoes a newer one loaded before. ``landed`` are landing lines from
    elsewhere (``path, line_no, line``), which the first load takes along;
    every archived message beats them. Lines that are no bars go to
    ``rejects`` with path and line number.
    """
    earlier = loaded_batches(spark, root)
    load_id = earlier.agg(F.coalesce(F.max("load_id") + 1, F.lit(0))).first()[0]
    archived = spark.read.schema("file STRING, batch_id BIGINT").parquet(f"{root}/index").select("batch_id").distinct()
    batches = written(archived.join(earlier, "batch_id", "left_anti"), "archive-batches")
    count = batches.count()
    if not count:
        return 0
    parsed = written(parse_bar_lines(archived_messages(spark, root, batches)), "archived-bars")
    rejects = parsed.where("NOT is_bar").select("path", "line_no")
    incoming = latest_message_bars(parsed, keep=MESSAGE_ORDER)
    if landed is not None and load_id == 0:
        lines = written(landing_bars(landed), "landed-bars")
        rejects = rejects.unionByName(lines.where("NOT is_bar").select("path", "line_no"))
        others = latest_per_key(lines.where("is_bar"), BAR_KEY, ["flush_epoch", "open", "high", "low", "close", "volume"],
                                [*BAR_VALUES, "flush_epoch"])
        placed = others.select(*BAR_KEY, *BAR_VALUES, F.lit(BEFORE_ALL_MESSAGES).cast("timestamp").alias("timestamp"),
                               F.lit(0).alias("partition"), F.col("flush_epoch").alias("offset"))
        incoming = latest_per_key(incoming.unionByName(placed), BAR_KEY, MESSAGE_ORDER, [*BAR_VALUES, *MESSAGE_ORDER])
    rejects.write.mode("overwrite").parquet(f"{output}/rejects/batch_id={load_id}")
    merge_placed_bars(written(incoming, "archive-winners"), load_id, stored, output)
    batches.write.mode("overwrite").parquet(f"{root}/loads/load_id={load_id}")
    return count
