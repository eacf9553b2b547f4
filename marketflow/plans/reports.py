"""Report jobs over the stored bar table, taking ``(spark, tables_dir)``.

``tables_dir`` holds the tables as ``<name>.parquet``. A day report runs
for ``day`` or, when it is not given, for the latest UTC day in the table
(the report a desk reads each evening). A ticker report runs for
``ticker`` or, when it is not given, for that day's most traded symbol.
Both defaults are resolved with one small aggregate each, so the day
filter reaches the Parquet scan as a literal range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bars as B
from ..operators import analysis as A
from ..operators import history as H
from ..operators import metrics as M
from ..operators import quality as Q
from ..operators import reports as R
from ..sources.tables import bar_table, table_path

EMPTY_DAY = dt.date(1970, 1, 1)


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bar table of ``tables_dir``."""
    return bar_table(spark, table_path(tables_dir, "bar_store"))


def latest_day(bars: DataFrame) -> dt.date:
    """The latest UTC day holding a bar (1970-01-01 for an empty table)."""
    row = bars.agg(F.max(B.utc_day("trading_date")).alias("d")).first()
    return row["d"] if row and row["d"] else EMPTY_DAY


def most_traded_symbol(bars: DataFrame) -> str:
    """The symbol with the largest volume on the latest day ('' for an empty table).

    One top-1 scan ordered by day (newest first), then the day's volume
    ranking with its tie-breaks.
    """
    order = [B.utc_day("trading_date").desc(), B.no_nan("volume").desc_nulls_last(),
             F.col("symbol").asc(), F.col("trading_date").asc()]
    row = bars.orderBy(*order).select("symbol").first()
    return row["symbol"] if row else ""


def _day(bars: DataFrame, day: str | dt.date | None) -> dt.date:
    return B.as_date(day) if day is not None else latest_day(bars)


def _ticker(bars: DataFrame, ticker: str | None) -> str:
    return ticker if ticker is not None else most_traded_symbol(bars)


# ---- day reports ---------------------------------------------------------

def top_gainers(spark: SparkSession, tables_dir: str, day=None, n: int = 10) -> DataFrame:
    """The day's bars with the largest open-to-close percent change, ranked."""
    bars = read_bars(spark, tables_dir)
    return R.top_gainers(bars, _day(bars, day), n)


def top_losers(spark: SparkSession, tables_dir: str, day=None, n: int = 10) -> DataFrame:
    """The day's bars with the smallest percent change, ranked, NULL changes last."""
    bars = read_bars(spark, tables_dir)
    return R.top_losers(bars, _day(bars, day), n)


def top_losers_compat(spark: SparkSession, tables_dir: str, day=None, n: int = 10) -> DataFrame:
    """The day's smallest percent changes, NULL changes first as a plain ascending sort puts them."""
    bars = read_bars(spark, tables_dir)
    return R.top_losers(bars, _day(bars, day), n, compat=True)


def top_volume(spark: SparkSession, tables_dir: str, day=None, n: int = 10) -> DataFrame:
    """The day's bars with the largest traded volume, ranked."""
    bars = read_bars(spark, tables_dir)
    return R.top_volume(bars, _day(bars, day), n)


def statistic(spark: SparkSession, tables_dir: str, day=None, n: int = 10) -> DataFrame:
    """The daily report: gainers, losers and volume leaders as three ranked boards."""
    bars = read_bars(spark, tables_dir)
    return R.statistic(bars, _day(bars, day), n)


def top_transaction_value(spark: SparkSession, tables_dir: str, day=None,
                          n: int = 10) -> DataFrame:
    """The day's bars with the largest traded value (volume times close)."""
    bars = read_bars(spark, tables_dir)
    return R.top_transaction_value(bars, _day(bars, day), n)


def daily_extremes(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The day's single highest high and lowest low, with their symbols."""
    bars = read_bars(spark, tables_dir)
    return R.daily_extremes(bars, _day(bars, day))


def most_stable_stocks(spark: SparkSession, tables_dir: str, day=None,
                       n: int = 10) -> DataFrame:
    """The day's bars with the smallest high-minus-low range; flat untraded bars lead."""
    bars = read_bars(spark, tables_dir)
    return R.most_stable_stocks(bars, _day(bars, day), n)


def price_change_summary(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Market breadth: the day's bars counted as increase, decrease or unchanged."""
    bars = read_bars(spark, tables_dir)
    return R.price_change_summary(bars, _day(bars, day))


def average_change(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """One row: the day's unweighted mean percent change."""
    bars = read_bars(spark, tables_dir)
    return R.average_change(bars, _day(bars, day))


def unusual_volume(spark: SparkSession, tables_dir: str, day=None,
                   threshold: float = 2.0) -> DataFrame:
    """The day's bars trading over ``threshold`` times their symbol's mean volume."""
    bars = read_bars(spark, tables_dir)
    return R.unusual_volume(bars, _day(bars, day), threshold)


def market_day_report(spark: SparkSession, tables_dir: str, day=None, n: int = 10,
                      threshold: float = 2.0) -> DataFrame:
    """The whole daily menu for one day in one long result (see ``operators.reports``)."""
    bars = read_bars(spark, tables_dir)
    return R.market_day_report(bars, _day(bars, day), n, threshold)


def filter_trading_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """The bars of one UTC calendar day, columns unchanged."""
    bars = read_bars(spark, tables_dir)
    return M.bar_columns(M.filter_trading_day(bars, _day(bars, day)))


# ---- ticker reports ------------------------------------------------------

def history(spark: SparkSession, tables_dir: str, ticker: str | None = None,
            n: int = 10) -> DataFrame:
    """A symbol's most recent bars, newest first, with their percent change."""
    bars = read_bars(spark, tables_dir)
    return R.history(bars, _ticker(bars, ticker), n)


def filter_symbol(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """The bars of one symbol, matched exactly."""
    bars = read_bars(spark, tables_dir)
    return M.bar_columns(M.filter_symbol(bars, _ticker(bars, ticker)))


def time_series_week(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """A symbol's mean percent change per ISO week (with its week-numbering year)."""
    bars = read_bars(spark, tables_dir)
    return R.time_series_week(bars, _ticker(bars, ticker))


def time_series_week_compat(spark: SparkSession, tables_dir: str,
                            ticker: str | None = None) -> DataFrame:
    """A symbol's mean percent change per week number, years merged."""
    bars = read_bars(spark, tables_dir)
    return R.time_series_week_compat(bars, _ticker(bars, ticker))


def time_series_month(spark: SparkSession, tables_dir: str,
                      ticker: str | None = None) -> DataFrame:
    """A symbol's mean percent change per calendar month."""
    bars = read_bars(spark, tables_dir)
    return R.time_series_month(bars, _ticker(bars, ticker))


def time_series_year(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """A symbol's mean percent change per calendar year."""
    bars = read_bars(spark, tables_dir)
    return R.time_series_year(bars, _ticker(bars, ticker))


# ---- whole-table reports -------------------------------------------------

def bar_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored bar with its seven columns unchanged."""
    return M.bar_columns(read_bars(spark, tables_dir))


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's open-to-close percent change."""
    return M.percent_change(read_bars(spark, tables_dir)).select(
        "symbol", "trading_date", "change")


def transaction_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's traded value, volume times close."""
    return M.transaction_value(read_bars(spark, tables_dir)).select(
        "symbol", "trading_date", "transaction_value")


def price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's high minus low."""
    return M.price_range(read_bars(spark, tables_dir)).select(
        "symbol", "trading_date", "price_range")


def change_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar labelled increase, decrease or unchanged."""
    return M.change_status(read_bars(spark, tables_dir)).select(
        "symbol", "trading_date", "status")


def average_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's mean volume over its whole history."""
    return R.average_volume(read_bars(spark, tables_dir))


def breadth_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market breadth for every day at once."""
    return H.breadth_history(read_bars(spark, tables_dir))


def average_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar count and mean percent change for every day at once."""
    return H.average_change_history(read_bars(spark, tables_dir))


def leaders_history(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The three leader boards for every day in one job."""
    return H.leaders_history(read_bars(spark, tables_dir), n)


def extremes_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest high and lowest low of every day, with their symbols."""
    return H.extremes_history(read_bars(spark, tables_dir))


def unusual_volume_history(spark: SparkSession, tables_dir: str,
                           threshold: float = 2.0) -> DataFrame:
    """Every bar trading over ``threshold`` times its symbol's mean volume."""
    return H.unusual_volume_history(read_bars(spark, tables_dir), threshold)


def latest_bars_all_symbols(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each symbol's most recent bars, newest first, in one job."""
    return H.latest_bars_all_symbols(read_bars(spark, tables_dir), n)


def period_trends_all_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean percent change per symbol per ISO week, month and year."""
    return H.period_trends_all_symbols(read_bars(spark, tables_dir))


def bar_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the bar-table defects the reports have to tolerate."""
    return Q.bar_quality_summary(read_bars(spark, tables_dir))


def symbol_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return, volatility, worst fall from a peak and market sensitivity of every symbol."""
    return A.symbol_risk_profile(read_bars(spark, tables_dir))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages and relative strength index of every symbol's whole history."""
    return A.technical_indicators(read_bars(spark, tables_dir))
