"""Per-bar derived columns and the two bar filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bars as B
from ..schemas import BAR_COLUMNS


def percent_change(bars: DataFrame) -> DataFrame:
    """Add ``change``: open-to-close percent change within one bar."""
    return bars.withColumn("change", B.change())


def transaction_value(bars: DataFrame) -> DataFrame:
    """Add ``transaction_value``: volume times close."""
    return bars.withColumn("transaction_value", B.transaction_value())


def price_range(bars: DataFrame) -> DataFrame:
    """Add ``price_range``: high minus low."""
    return bars.withColumn("price_range", B.price_range())


def change_status(bars: DataFrame) -> DataFrame:
    """Add ``status``: increase, decrease or unchanged by percent change."""
    chg = bars["change"] if "change" in bars.columns else B.change()
    return bars.withColumn("status", B.change_status(chg))


def filter_trading_day(bars: DataFrame, day: str | dt.date) -> DataFrame:
    """Bars whose trading_date falls on ``day`` in UTC.

    The range predicate reaches the Parquet scan; a table partitioned by
    ``trade_day`` is also pruned by partition.
    """
    cond: Column = B.on_utc_day(day)
    if "trade_day" in bars.columns:
        cond = cond & (F.col("trade_day") == F.lit(B.as_date(day)))
    return bars.where(cond)


def filter_symbol(bars: DataFrame, ticker: str) -> DataFrame:
    """Bars of one ticker, matched exactly (case-sensitive, no trimming)."""
    return bars.where(F.col("symbol") == F.lit(ticker))


def bar_columns(bars: DataFrame) -> DataFrame:
    """The seven bar columns in table order."""
    return bars.select(*BAR_COLUMNS)
