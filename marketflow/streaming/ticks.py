"""Tick stream jobs: index valid ticks as JSON documents, tail the topic.

The index job is stateless and append-only. Each micro-batch is read once
and written once: valid ticks become JSON documents and invalid messages
JSON rejects holding their raw line, both under ``query_id=<id>/batch_id=<n>/kind=...``.
The batch folder is overwritten, so a micro-batch replayed after a failure
replaces its own output instead of adding to it, and with the checkpoint
every message lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import messages as MSG
from ..schemas import TICK_FIELDS

DOC_FIELDS = ["partition", "offset", *TICK_FIELDS]
DOCUMENT, REJECT = "document", "reject"
# The console sink prints 20 rows unless told a number; this is its largest.
MAX_ROWS = 2**31 - 1


def index_rows(messages: DataFrame) -> DataFrame:
    """``kind`` and JSON ``value`` per message: the tick document or the reject."""
    lines = MSG.decode_messages(messages)
    typed = MSG.type_ticks(MSG.split_tick_messages(lines, keep=["line"]), keep=["line"])
    json = {"ignoreNullFields": "false"}
    doc = F.to_json(F.struct(*DOC_FIELDS), json)
    reject = F.to_json(F.struct("partition", "offset", "line"), json)
    valid = F.col("is_valid")
    return typed.select(F.when(valid, F.lit(DOCUMENT)).otherwise(F.lit(REJECT)).alias("kind"),
                        F.when(valid, doc).otherwise(reject).alias("value"))


def index_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    """Write one micro-batch, replacing any earlier try of it.

    The folder is ``<output>/query_id=<id>/batch_id=<n>``. The id belongs to
    the checkpoint, so a run with a new checkpoint, whose batches start at 0
    again, leaves the documents of earlier ones alone. The rows are gathered by
    their size before they are written, so a small batch of a topic with many
    partitions leaves one file of each kind, not one per partition.
    """
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    (index_rows(batch).hint("rebalance", F.col("kind")).write.mode("overwrite").partitionBy("kind")
     .text(f"{output}/query_id={query}/batch_id={batch_id}"))


def stream_index_ticks(source: DataFrame, output: str, checkpoint: str,
                       available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the live tick job over a tick-topic stream.

    Documents carry the message's partition and offset next to the ten
    tick fields, so each maps back to exactly one topic message.
    """
    writer = (source.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: index_batch(df, bid, output)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _kind(spark: SparkSession, output: str, kind: str, schema: str) -> DataFrame:
    return (spark.read.schema(f"{schema}, query_id STRING, batch_id INT, kind STRING").json(output)
            .where(F.col("kind") == kind))


def read_indexed_ticks(spark: SparkSession, output: str) -> DataFrame:
    """The indexed tick documents read back as typed rows."""
    schema = ("partition INT, offset BIGINT, symbol STRING, price DOUBLE, volume BIGINT, "
              "cp DOUBLE, rcp DOUBLE, ba DOUBLE, sa DOUBLE, hl BOOLEAN, pcp DOUBLE, "
              "time STRING")
    return _kind(spark, output, DOCUMENT, schema).select(*DOC_FIELDS)


def read_rejected_ticks(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined messages: partition, offset and raw line."""
    return _kind(spark, output, REJECT, "partition INT, offset BIGINT, line STRING").select(
        "partition", "offset", "line")


def stream_tail(source: DataFrame, parsed: bool = False, sink: str = "console",
                path: str | None = None, checkpoint: str | None = None,
                available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Show every tick message as it arrives, raw or split into ten text fields.

    ``sink="console"`` prints every row for a person watching the feed. Rows
    pass through the driver, so bound the micro-batch at the source
    (``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``), which delays rows
    and drops none; a file format with ``path`` and ``checkpoint`` keeps the
    tail instead.
    """
    lines = MSG.decode_messages(source)
    rows = MSG.split_tick_messages(lines) if parsed else lines
    writer = rows.writeStream.outputMode("append").format(sink)
    if sink == "console":
        writer = writer.option("truncate", "false").option("numRows", str(MAX_ROWS))
    if query_name:
        writer = writer.queryName(query_name)
    if path:
        writer = writer.option("path", path)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
