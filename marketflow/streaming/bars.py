"""Bar topic merged into the bar table as messages arrive.

Every merged bar keeps the place of its message (timestamp, partition,
offset), so a late message never undoes a newer one, whichever micro-batch
brings it. Each micro-batch writes the days that it changes, whole, to a folder
of its own, ``bars/batch_id=<n>/trade_day=<day>``; the newest folder of a day
counts. A batch that is tried again replaces its own folder and reads only
those before it, so an interruption at any point does no harm.

``output`` belongs to one checkpoint. To start over with a new checkpoint, load
``read_streamed_bars`` into a bar table and begin with that table and a fresh
``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import bars as B
from ..operators.keyed import latest_per_key
from ..operators.messages import MESSAGE_ORDER, latest_message_bars, message_bars
from ..schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from ..sources.bar_store import stored_days, with_changed_days
from .trigger import started

PLACED_COLUMNS = [*BAR_COLUMNS, *MESSAGE_ORDER]
CHANGED_SCHEMA = ("symbol STRING, trading_date TIMESTAMP, high DOUBLE, low DOUBLE, open DOUBLE, close DOUBLE, "
                  "volume DOUBLE, timestamp TIMESTAMP, partition INT, offset BIGINT, batch_id BIGINT, trade_day DATE")


def changed_days(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The newest version of each changed day, of batches before ``before`` if given."""
    rows = spark.read.schema(CHANGED_SCHEMA).option("basePath", f"{output}/bars").parquet(f"{output}/bars/*")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("trade_day").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["trade_day", "batch_id"], "left_semi")


def merge_placed_bars(incoming: DataFrame, batch_id: int, stored: DataFrame, output: str) -> None:
    """Merge bars that know their message's place, one per key, as batch ``batch_id``.

    A bar counts unless the table already holds one of a later message. Bars of
    ``stored`` rank below all messages.
    """
    days = incoming.select(B.utc_day("trading_date").alias("trade_day")).distinct()
    before = stored_days(stored, incoming).withColumns(
        {"timestamp": F.lit(None).cast("timestamp"), "partition": F.lit(None).cast("int"),
         "offset": F.lit(None).cast("long")})
    if batch_id > 0:
        changed = changed_days(incoming.sparkSession, output, batch_id).join(days, "trade_day", "left_semi")
        known = changed.select(F.col("trade_day").alias("changed_day")).distinct()
        before = before.join(known, B.utc_day("trading_date") == F.col("changed_day"), "left_anti").unionByName(
            changed.select(*PLACED_COLUMNS))
    merged = latest_per_key(before.unionByName(incoming), BAR_KEY, MESSAGE_ORDER, [*BAR_VALUES, *MESSAGE_ORDER])
    (merged.withColumn("trade_day", B.utc_day("trading_date")).hint("rebalance", F.col("trade_day"))
     .sortWithinPartitions("trade_day", "symbol").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("trade_day")
     .parquet(f"{output}/bars/batch_id={batch_id}"))


def merge_bar_batch(batch: DataFrame, batch_id: int, stored: DataFrame, output: str) -> None:
    """Merge one micro-batch of bar messages; messages that are no bars go to ``rejects``."""
    parsed = message_bars(batch).persist()
    try:
        (parsed.where("NOT is_bar").select("partition", "offset", "line")
         .write.mode("overwrite").parquet(f"{output}/rejects/batch_id={batch_id}"))
        merge_placed_bars(latest_message_bars(parsed, keep=MESSAGE_ORDER), batch_id, stored, output)
    finally:
        parsed.unpersist()


def stream_bar_table(source: DataFrame, stored: DataFrame, output: str, checkpoint: str,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start merging a bar-topic stream onto the table ``stored``, one upsert per micro-batch."""
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: merge_bar_batch(batch, batch_id, stored, output))
    return started(writer, available_now, processing_time)


def read_streamed_bars(spark: SparkSession, stored: DataFrame, output: str) -> DataFrame:
    """The bar table as it is now: ``stored`` with the days that the stream has changed."""
    return with_changed_days(stored, changed_days(spark, output))
