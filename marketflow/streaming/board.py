"""Live quote board: every symbol's current quote and its totals since subscribing.

The state holds one row per symbol. Each micro-batch writes the whole board to
``batch_id=<n>``; the latest is the current board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import decode_utf8
from ..operators.messages import MESSAGE_ORDER, split_tick_messages, type_ticks
from .trigger import started

QUOTE = ["price", "cp", "ba", "sa", "time"]
BOARD_SCHEMA = ("symbol STRING, price DOUBLE, cp DOUBLE, ba DOUBLE, sa DOUBLE, time STRING, updated_at TIMESTAMP, "
                "ticks BIGINT, volume BIGINT, high DOUBLE, low DOUBLE")


def quote_board(messages: DataFrame) -> DataFrame:
    """One row per symbol with a valid tick among ``messages``, batch or stream.

    The quote is that of the latest message by timestamp, partition and offset,
    so the order of arrival does not matter. Tasks reduce their own ticks first.
    """
    lines = messages.select(*MESSAGE_ORDER, decode_utf8("value").alias("line"))
    typed = type_ticks(split_tick_messages(lines, keep=["timestamp"]), keep=["timestamp"])
    tick = F.struct("symbol", "volume", F.struct(*MESSAGE_ORDER, *QUOTE).alias("quote"))
    ticks = typed.select(F.inline(F.when(F.col("is_valid"), F.array(tick))))
    board = ticks.groupBy("symbol").agg(
        F.max("quote").alias("latest"), F.count(F.lit(1)).alias("ticks"), F.sum("volume").alias("volume"),
        F.max("quote.price").alias("high"), F.min("quote.price").alias("low"))
    return board.select("symbol", *[F.col(f"latest.{c}").alias(c) for c in QUOTE],
                        F.col("latest.timestamp").alias("updated_at"), "ticks", "volume", "high", "low")


def stream_quote_board(source: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the board of a tick-topic stream."""
    def write(board: DataFrame, batch_id: int) -> None:
        board.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (quote_board(source).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return started(writer, available_now, processing_time)


def read_quote_board(spark: SparkSession, output: str) -> DataFrame:
    """The current board."""
    boards = spark.read.schema(f"{BOARD_SCHEMA}, batch_id BIGINT").parquet(output)
    latest = boards.agg(F.max("batch_id").alias("batch_id"))
    return boards.join(latest, "batch_id", "left_semi").drop("batch_id")
