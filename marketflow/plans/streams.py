"""Streaming and sink jobs, taking ``(spark, tables_dir)``.

The topic tables in ``tables_dir`` are subscribed to as file streams from
the earliest offset. Each job runs until all available messages are
processed (``availableNow``), writing to a fresh run folder under the
shared checkpoint folder with its own checkpoint, and returns what its
sink holds afterwards, read back as a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import messages as MSG
from ..operators import responses as RESP
from ..schemas import TICK_FIELDS, TOPIC_SCHEMA
from ..session import new_run_dir
from ..sources.documents import read_documents, write_documents
from ..sources.landing import write_rejects
from ..sources.tables import bar_table_scan, read_table, table_path
from ..sources import topics as TOP
from ..streaming import archive as ARCHIVE
from ..streaming import bars as BARS
from ..streaming import board as BOARD
from ..streaming import landing as LAND
from ..streaming import ticks as TICKS
from . import feeds as FEEDS


def tick_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick topic as a stream, from the earliest message."""
    return TOP.topic_source(spark, "realtimeStockData", path=table_path(tables_dir, "tick_messages"))


def bar_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar topic as a stream, from the earliest message."""
    return TOP.topic_source(spark, "stockData", path=table_path(tables_dir, "bar_messages"))


def _run_to_end(query) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception():
        raise query.exception()


def _copy_stream(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    run = new_run_dir(spark, purpose)
    query = (stream.writeStream.format("parquet").option("path", f"{run}/out")
             .option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    _run_to_end(query)
    return spark.read.parquet(f"{run}/out")


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick-topic message delivered by the subscription, unchanged."""
    out = _copy_stream(spark, tick_stream(spark, tables_dir), "topic_source")
    return out.select(*TOPIC_SCHEMA.fieldNames())


def stream_tail_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tail of the tick topic as raw text lines."""
    return _copy_stream(spark, MSG.decode_messages(tick_stream(spark, tables_dir)), "tail_ticks")


def stream_tail_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tail of the tick topic split into ten text fields."""
    stream = MSG.split_tick_messages(tick_stream(spark, tables_dir))
    return _copy_stream(spark, stream, "tail_parsed")


def stream_index_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live tick job run over the whole topic; returns the indexed ticks."""
    run = new_run_dir(spark, "index_ticks")
    query = TICKS.stream_index_ticks(tick_stream(spark, tables_dir), f"{run}/index",
                                     f"{run}/checkpoint", available_now=True)
    _run_to_end(query)
    return TICKS.read_indexed_ticks(spark, f"{run}/index")


def stream_land_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar-topic archive job; returns the landed lines by arrival day."""
    run = new_run_dir(spark, "land_bars")
    query = LAND.stream_land_bars(bar_stream(spark, tables_dir), f"{run}/landing",
                                  f"{run}/checkpoint", available_now=True)
    _run_to_end(query)
    return LAND.read_landed(spark, f"{run}/landing")


def stream_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar topic merged into the bar table as a stream; returns the table after all messages."""
    run = new_run_dir(spark, "stream_bar_table")
    stored = bar_table_scan(spark, table_path(tables_dir, "bar_store"))
    _run_to_end(BARS.stream_bar_table(bar_stream(spark, tables_dir), stored, f"{run}/table", f"{run}/checkpoint",
                                      available_now=True))
    return BARS.read_streamed_bars(spark, stored, f"{run}/table")


def archive_and_load(spark: SparkSession, topic: DataFrame, stored: DataFrame, run: str,
                     landed: DataFrame | None = None) -> DataFrame:
    """Archive what is new in a bar-topic stream, load what is new in the archive, and return the table.

    ``run`` keeps the archive, the merged days and the checkpoint, so calling
    again with the same folder takes up where the last call ended.
    """
    _run_to_end(ARCHIVE.stream_archive(topic, f"{run}/archive", f"{run}/checkpoint", available_now=True))
    ARCHIVE.load_archive(spark, f"{run}/archive", stored, f"{run}/table", landed)
    return BARS.read_streamed_bars(spark, stored, f"{run}/table")


def archive_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar topic archived beside the landed lines, and all of them loaded; returns the bar table."""
    stored = bar_table_scan(spark, table_path(tables_dir, "bar_store"))
    return archive_and_load(spark, bar_stream(spark, tables_dir), stored, new_run_dir(spark, "archive_to_table"),
                            read_table(spark, tables_dir, "landed_lines"))


def daily_feed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feed end to end: fetch, publish, archive, load; returns the bar table."""
    run = new_run_dir(spark, "daily_feed_run")
    responses = FEEDS.fetched(spark, tables_dir, "daily")
    write_rejects(RESP.rejected_responses(responses), f"{run}/rejects")
    # Published in the order of the requests, so that the later answer is the later message.
    messages = RESP.daily_bar_messages(responses).orderBy("request_id")
    TOP.topic_publish(messages, "stockData", root=f"{run}/topics")
    topic = TOP.topic_source(spark, "stockData", path=f"{run}/topics/stockData")
    return archive_and_load(spark, topic, bar_table_scan(spark, table_path(tables_dir, "bar_store")), run)


def intraday_feed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intraday feed end to end: fetch with retries, publish, index as a stream; returns the indexed ticks."""
    run = new_run_dir(spark, "intraday_feed_run")
    responses = FEEDS.fetched(spark, tables_dir, "intraday")
    write_rejects(RESP.rejected_responses(responses), f"{run}/rejects")
    TOP.topic_publish(RESP.intraday_tick_messages(responses), "realtimeStockData", root=f"{run}/topics")
    topic = TOP.topic_source(spark, "realtimeStockData", path=f"{run}/topics/realtimeStockData")
    _run_to_end(TICKS.stream_index_ticks(topic, f"{run}/index", f"{run}/checkpoint", available_now=True))
    return TICKS.read_indexed_ticks(spark, f"{run}/index").select(*TICK_FIELDS)


def live_quote_board(spark: SparkSession, tables_dir: str, since: Column | None = None) -> DataFrame:
    """Each symbol's current quote and totals over the ticks sent since subscribing.

    The subscription begins at ``since``, by default 24 hours before the
    topic's latest message.
    """
    run = new_run_dir(spark, "quote_board")
    if since is None:
        latest = read_table(spark, tables_dir, "tick_messages").agg(F.max(F.unix_micros("timestamp"))).first()[0]
        since = F.timestamp_micros(F.lit(latest).cast("long")) - F.expr("INTERVAL 24 HOURS")
    ticks = TOP.topic_source(spark, "realtimeStockData", path=table_path(tables_dir, "tick_messages"),
                             starting_offsets="latest", subscription=f"{run}/subscription", since=since)
    _run_to_end(BOARD.stream_quote_board(ticks, f"{run}/board", f"{run}/checkpoint", available_now=True))
    return BOARD.read_quote_board(spark, f"{run}/board")


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the bar topic into a new topic; returns the new topic's messages."""
    run = new_run_dir(spark, "topic_publish")
    TOP.topic_publish(read_table(spark, tables_dir, "bar_messages"), "mirror",
                      root=f"{run}/topics")
    return TOP.read_topic(spark, "mirror", path=f"{run}/topics/mirror").select(
        "key", "value", "topic")


def tick_document_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tick documents appended to a JSON-lines sink; returns the sink's documents."""
    run = new_run_dir(spark, "tick_documents")
    ticks = read_table(spark, tables_dir, "tick_messages")
    docs = MSG.valid_tick_documents(ticks)
    write_documents(docs, f"{run}/docs")
    return read_documents(spark, f"{run}/docs")
