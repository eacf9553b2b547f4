"""Next-day OHLC forecast per symbol, learned from its bar history.

The model is a recency-weighted candle: tomorrow opens at the last close
(a random walk), and its high, low and close sit at the symbol's typical
high/open, low/open and close/open ratios, each a weighted mean in which
a bar's weight halves every ``half_life_days`` of age. A symbol without
usable bars gets a flat candle. High and low are widened to contain open
and close.

Weights are taken relative to the latest day of the whole table. A
symbol's common factor cancels in each weighted mean, so the result equals
weighting by age from the symbol's own last bar, and everything is one
``groupBy(symbol)`` aggregate that Spark pre-aggregates on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bars as B


def _weighted_mean(x: Column, w: Column) -> Column:
    used = F.when(x.isNotNull(), w)
    return F.try_divide(F.sum(x * used), F.sum(used))


def next_day_forecast(bars: DataFrame, as_of: dt.date, half_life_days: float = 20.0) -> DataFrame:
    """One row per symbol: forecast ``open, high, low, close`` and ``made_at``.

    ``as_of`` is the latest day of the history the weights are anchored
    to; ``made_at`` is the symbol's last bar time, the forecast's version.
    """
    o, h, lo, c = (B.no_nan(x) for x in ["open", "high", "low", "close"])
    usable_open = F.when(o > 0, o)
    age = F.datediff(F.lit(B.as_date(as_of)), B.utc_day("trading_date"))
    weight = F.pow(F.lit(0.5), age / F.lit(float(half_life_days)))
    rows = bars.select(
        "symbol", "trading_date", c.alias("close"), weight.alias("w"),
        F.try_divide(h, usable_open).alias("up"), F.try_divide(lo, usable_open).alias("down"),
        F.try_divide(c, usable_open).alias("body"))
    model = rows.groupBy("symbol").agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("trading_date"))).alias("last"),
        F.max("trading_date").alias("made_at"),
        _weighted_mean(F.col("up"), F.col("w")).alias("up"),
        _weighted_mean(F.col("down"), F.col("w")).alias("down"),
        _weighted_mean(F.col("body"), F.col("w")).alias("body"))
    open_f = F.col("last")
    ratio = {k: F.coalesce(F.col(k), F.lit(1.0)) for k in ["up", "down", "body"]}
    close_f = open_f * ratio["body"]
    return model.select(
        "symbol",
        F.greatest(open_f * ratio["up"], open_f, close_f).alias("high"),
        F.least(open_f * ratio["down"], open_f, close_f).alias("low"),
        open_f.alias("open"), close_f.alias("close"), "made_at")
