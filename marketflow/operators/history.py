"""The day and ticker reports computed for every day or symbol in one job.

Each is one scan of the bar table and at most one shuffle on its grouping
key, with map-side partial aggregation or a per-task group limit ahead of
the shuffle. Per day, each equals the matching day report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bars as B
from ..schemas import BAR_COLUMNS
from .reports import (
    _volume_ratio, average_volume, board_order, board_rows, extremes, ranked,
)


def _with_day(bars: DataFrame) -> DataFrame:
    return bars.withColumn("day", B.utc_day("trading_date"))


def breadth_history(bars: DataFrame) -> DataFrame:
    """Bars per day and status (increase, decrease, unchanged)."""
    rows = bars.select(B.utc_day("trading_date").alias("day"),
                       B.change_status(B.change()).alias("status"))
    return rows.groupBy("day", "status").count()


def average_change_history(bars: DataFrame) -> DataFrame:
    """Bar count and mean percent change per day."""
    return (bars.groupBy(B.utc_day("trading_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("bars"), F.avg(B.change()).alias("avg_change")))


def leaders_history(bars: DataFrame, n: int = 10) -> DataFrame:
    """The gainers, losers and volume boards of every day.

    Bars are tripled into board rows and ranked by one window on
    ``(day, board)``; the group limit trims each task to ``n`` rows per
    board and day before the shuffle.
    """
    rows = board_rows(_with_day(bars).select("day", *BAR_COLUMNS, B.change().alias("change")))
    return ranked(rows, board_order(), n, ["day", "board"]).select(
        "day", "board", "rank", "symbol", "trading_date", "value")


def extremes_history(bars: DataFrame) -> DataFrame:
    """Highest high and lowest low of every day, with their symbols."""
    return extremes(_with_day(bars), ["day"])


def unusual_volume_history(bars: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Every bar whose volume is over ``threshold`` times its symbol's mean."""
    rows = _with_day(bars).select("day", "symbol", "trading_date", "volume")
    return _volume_ratio(rows, average_volume(bars), threshold).select(
        "day", "symbol", "trading_date", "volume", "avg_volume", "volume_ratio")


def latest_bars_all_symbols(bars: DataFrame, n: int = 10) -> DataFrame:
    """Each symbol's ``n`` most recent bars, newest first."""
    rows = bars.select(*BAR_COLUMNS, B.change().alias("change"))
    return ranked(rows, [F.col("trading_date").desc()], n, ["symbol"]).select(
        "rank", *BAR_COLUMNS, "change")


def period_trends_all_symbols(bars: DataFrame) -> DataFrame:
    """Mean percent change per symbol per ISO week, month and year.

    Each bar expands into its three period keys and one aggregate covers
    all of them, so the hot symbol is spread over many groups and
    pre-aggregated on the map side.
    """
    day = F.col("day")
    periods = F.array(
        F.struct(F.lit("week").alias("period"),
                 F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("year"),
                 F.weekofyear(day).alias("number")),
        F.struct(F.lit("month").alias("period"), F.year(day).alias("year"),
                 F.month(day).alias("number")),
        F.struct(F.lit("year").alias("period"), F.year(day).alias("year"),
                 F.lit(None).cast("int").alias("number")),
    )
    rows = _with_day(bars).select("symbol", B.change().alias("change"), F.inline(periods))
    return (rows.groupBy("symbol", "period", "year", "number")
            .agg(F.count(F.lit(1)).alias("bars"), F.avg("change").alias("avg_change")))


__all__ = [
    "breadth_history", "average_change_history", "leaders_history",
    "extremes_history", "unusual_volume_history", "latest_bars_all_symbols",
    "period_trends_all_symbols",
]
