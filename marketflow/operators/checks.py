"""Checks of one feed against another: ticks and forecasts against bars, gaps in the daily feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bars as B

PRICES = ["open", "high", "low", "close"]
# The exchange's clock is this far ahead of UTC.
EXCHANGE_OFFSET = "INTERVAL 7 HOURS"
SECONDS_PER_DAY = 86_400


def tick_bar_check(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Ticks against the daily bar, per symbol and day on which any symbol has a tick.

    ``ticks`` are those of ``tick_days``; ticks without a day are left out. Of
    several bars of a symbol on a UTC day the latest counts. Ticks are summed
    by price before they meet the bar, so a much-traded symbol joins as a few
    rows.
    """
    order = F.when(F.col("price").isNotNull(), F.struct("time", "timestamp", "partition", "offset"))
    prices = ticks.where("day IS NOT NULL").groupBy("symbol", "day", "price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("traded"), F.max(order).alias("last"))
    daily = bars.groupBy("symbol", B.utc_day("trading_date").alias("day")).agg(
        F.max_by(F.struct("high", "low", "close", "volume"), "trading_date").alias("bar"))
    daily = daily.join(ticks.select("day").where("day IS NOT NULL").distinct(), "day", "left_semi")
    outside = (F.col("price") > B.no_nan("bar.high")) | (F.col("price") < B.no_nan("bar.low"))
    found = prices.join(daily, ["symbol", "day"], "full").groupBy("symbol", "day").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("ticks"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).alias("outside"),
        F.sum("traded").alias("tick_volume"),
        F.max_by("price", "last").alias("last_price"),
        F.first("bar").alias("bar"))
    status = (F.when(F.col("bar").isNull(), "no_bar").when(F.col("ticks") == 0, "no_ticks").otherwise("both"))
    return found.select("symbol", "day", status.alias("status"), "ticks", "outside", "tick_volume",
                        F.col("bar.volume").alias("bar_volume"), "last_price", F.col("bar.close").alias("close"))


def _error(price: str) -> Column:
    """Mean distance of a predicted price from the actual one, in percent of it."""
    predicted, actual = B.no_nan(price), B.no_nan(f"bar.{price}")
    return F.avg(F.when(actual > 0, F.abs(predicted - actual) / actual * 100)).alias(f"{price}_error")


def prediction_accuracy(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each symbol's predictions against its first bar after each was made.

    Equal predictions count once. Bars and predictions of a symbol are read
    from the latest to the earliest, each prediction taking the bar last
    passed; a bar of the same instant comes too early to count.
    """
    made = predictions.select("symbol", F.col("made_at").alias("at"), *PRICES).distinct()
    bar = F.struct(*PRICES)
    rows = made.withColumn("bar", F.lit(None).cast(made.select(bar).schema[0].dataType)).withColumn(
        "is_bar", F.lit(False)).unionByName(
        bars.select("symbol", F.col("trading_date").alias("at"), *PRICES, bar.alias("bar"),
                    F.lit(True).alias("is_bar")))
    passed = Window.partitionBy("symbol").orderBy(F.col("at").desc(), "is_bar").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # No bar is later than a moment that is not known.
    following = F.when(F.col("at").isNotNull(), F.last("bar", ignorenulls=True).over(passed))
    scored = rows.withColumn("bar", following).where("NOT is_bar")
    return scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("predictions"), F.count("bar").alias("scored"), *[_error(p) for p in PRICES])


def backfill_requests(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Fetch windows for the market days on which a listed symbol has no bar.

    A market day is a day at the exchange on which any symbol has a bar. Days
    are numbered, so a gap is a jump in the numbers between two bars of a
    symbol; the days themselves are never paired with the symbols. A symbol
    lacks nothing before its first bar; one without bars lacks every day.
    """
    traded = bars.select("symbol", B.utc_day(F.col("trading_date") + F.expr(EXCHANGE_OFFSET)).alias("day")).distinct()
    # A day before all others stands for the start of symbols without bars.
    start = F.lit("0001-01-01").cast("date")
    calendar = traded.select("day").unionByName(symbols.limit(1).select(start.alias("day"))).distinct()
    by_day, all_days = Window.orderBy("day"), Window.partitionBy()
    numbered = calendar.select(
        "day", F.row_number().over(by_day).alias("number"), F.lag("day").over(by_day).alias("day_before"),
        F.lead("day").over(by_day).alias("day_after"), F.max("day").over(all_days).alias("latest"),
        F.count(F.lit(1)).over(all_days).alias("days"))
    seen = symbols.join(traded, "symbol", "left").select(
        "symbol", F.coalesce("day", start).alias("day")).join(numbered, "day")
    by_symbol = Window.partitionBy("symbol").orderBy("day")
    gaps = seen.select(
        "symbol", "day_after",
        F.coalesce(F.lead("day_before").over(by_symbol), "latest").alias("last_missed"),
        (F.coalesce(F.lead("number").over(by_symbol), F.col("days") + 1) - F.col("number") - 1).alias("missing_days"))
    return gaps.where("missing_days > 0").select(
        "symbol", (F.unix_date("day_after").cast("long") * SECONDS_PER_DAY).alias("from_epoch"),
        ((F.unix_date("last_missed").cast("long") + 1) * SECONDS_PER_DAY).alias("to_epoch"),
        F.col("missing_days").cast("long").alias("missing_days"))
