"""Intraday ticks summed up by symbol and trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_utf8
from .messages import split_tick_messages, type_ticks

PLACE = ["partition", "offset"]


def tick_days(messages: DataFrame, dates: DataFrame) -> DataFrame:
    """Valid ticks of a topic with their trade date as ``day``.

    A tick message carries only a time of day; ``dates`` holds the
    ``trade_date`` by partition and offset. Ticks without one have a NULL day.
    Messages are typed and filtered in one pass, as in the tick documents.
    """
    lines = messages.select(*PLACE, "timestamp", decode_utf8("value").alias("line"))
    typed = type_ticks(split_tick_messages(lines, keep=["timestamp"]), keep=["timestamp"])
    tick = F.struct(*PLACE, "timestamp", "time", "symbol", "price", "volume")
    ticks = typed.select(F.inline(F.when(F.col("is_valid"), F.array(tick))))
    days = dates.groupBy(*PLACE).agg(F.max("trade_date").alias("day"))
    return ticks.join(days, PLACE, "left")


def intraday_history(ticks: DataFrame) -> DataFrame:
    """Tick count, volume and first, last, high and low price per symbol and day.

    The first and last tick go by time, then message timestamp, partition and
    offset. Ticks without a price count but set none of the four prices. Tasks
    reduce their own ticks first, so a much-traded symbol moves as one row each.
    """
    order = F.when(F.col("price").isNotNull(), F.struct("time", "timestamp", *PLACE))
    return ticks.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum("volume").alias("volume"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"))
