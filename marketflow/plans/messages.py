"""Message jobs over the topic tables, taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import messages as MSG
from ..operators import quality as Q
from ..operators import responses as RESP
from ..operators import tick_history as TH
from ..sources.tables import bar_table_scan, read_table, table_path


def _ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_messages")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick message payloads as UTF-8 text lines."""
    return MSG.decode_messages(_ticks(spark, tables_dir))


def split_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick messages split by position into ten text fields."""
    return MSG.split_tick_messages(_ticks(spark, tables_dir))


def type_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick fields typed, with the raw ``hl`` text and a validity flag."""
    return MSG.type_ticks(MSG.split_tick_messages(_ticks(spark, tables_dir)))


def type_ticks_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick fields typed with plain truthiness for ``hl``."""
    return MSG.type_ticks(MSG.split_tick_messages(_ticks(spark, tables_dir)), compat=True)


def tick_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat JSON document per valid tick."""
    return MSG.valid_tick_documents(_ticks(spark, tables_dir))


def tick_documents_untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per tick message with every field as raw text."""
    return MSG.tick_documents_untyped(MSG.split_tick_messages(_ticks(spark, tables_dir)))


def numeric_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's price read as a number, 0.0 when missing or not a number."""
    return MSG.numeric_or_zero(MSG.split_tick_messages(_ticks(spark, tables_dir)), "price")


def encode_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar written as a bar-topic message."""
    return MSG.encode_bar_messages(bar_table_scan(spark, table_path(tables_dir, "bar_store")))


def encode_tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flattened intraday tick written as a tick-topic message."""
    ticks = RESP.flatten_intraday_responses(read_table(spark, tables_dir, "intraday_responses"))
    return MSG.encode_tick_messages(ticks, keep=["request_id", "pos"])


def tick_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick symbol, the feed's message, reject, repeat, volume and price counts."""
    return Q.tick_feed_summary(_ticks(spark, tables_dir))


def intraday_tick_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, last, high and low tick price and volume per symbol and trading day."""
    ticks = TH.tick_days(_ticks(spark, tables_dir), read_table(spark, tables_dir, "tick_dates"))
    return TH.intraday_history(ticks)
