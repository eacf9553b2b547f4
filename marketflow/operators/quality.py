"""Data-quality summaries of the bar table and the tick feed, per symbol.

Counts the defects the reports have to tolerate, so a data team can see
which symbols feed NULL changes or odd ranges: missing or NaN prices, zero
opens, high below low, untraded flat bars, and bars that share a UTC day
with another bar of the same symbol (a bar stamped at local midnight lands
on the previous UTC day). Two aggregates, both pre-aggregated on the map
side: per symbol and day, then per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bars as B
from ..functions.text import decode_utf8
from .messages import split_tick_messages, type_ticks


def _flag(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def bar_quality_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: bar count, first and last day, and defect counts."""
    # NaN compares above every number and equal to itself, so compare
    # NaN-cleaned values: a NaN counts as missing, never as an odd range.
    o, h, lo, c, v = (B.no_nan(x) for x in ["open", "high", "low", "close", "volume"])

    def missing(x: Column) -> Column:
        return x.isNull()

    per_day = bars.groupBy("symbol", B.utc_day("trading_date").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        _flag(missing(o) | missing(h) | missing(lo) | missing(c)).alias("missing_price"),
        _flag(missing(v)).alias("missing_volume"),
        _flag(o == 0).alias("zero_open"),
        _flag(h < lo).alias("high_below_low"),
        _flag((v == 0) & (h == lo)).alias("untraded"))
    counts = ["missing_price", "missing_volume", "zero_open", "high_below_low", "untraded"]
    return per_day.groupBy("symbol").agg(
        F.sum("bars").cast("bigint").alias("bars"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        *[F.sum(x).cast("bigint").alias(x) for x in counts],
        F.sum(F.when(F.col("bars") > 1, F.col("bars")).otherwise(0)).cast("bigint")
        .alias("shared_day_bars"))


def tick_feed_summary(messages: DataFrame) -> DataFrame:
    """Per tick symbol: messages, valid ticks, rejects, distinct payloads,
    traded volume and the price range of the valid ticks.

    ``messages - distinct_values`` counts repeated payloads (producer
    retries, or identical trades). The distinct count is planned as an
    aggregate on ``(symbol, value)`` first, so a symbol with a large share
    of the ticks is spread over tasks before it is reduced.
    """
    lines = messages.select("partition", "offset", "value", decode_utf8("value").alias("line"))
    typed = type_ticks(split_tick_messages(lines, keep=["value"]), keep=["value"])
    valid = F.col("is_valid")
    return typed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        _flag(valid).alias("valid"),
        _flag(~valid).alias("rejected"),
        F.countDistinct("value").alias("distinct_values"),
        F.sum(F.when(valid, F.col("volume"))).cast("bigint").alias("volume"),
        F.min(F.when(valid, F.col("price"))).alias("low_price"),
        F.max(F.when(valid, F.col("price"))).alias("high_price"))
