"""Market reports over the bar table.

Every report takes the bar DataFrame first. Day reports keep bars whose
``trading_date`` falls on the day in UTC; ticker reports match the symbol
exactly. Rankings break ties on ``symbol`` then ``trading_date`` and put
NULL (and NaN) values last, so results are deterministic.

Top-N rankings within groups are written as ``row_number() <= n`` over a
window, which Spark turns into a group limit before the shuffle. A ranking
of all rows sorts and limits first. Either way only ``n`` rows per task
move, never the whole day or history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bars as B
from ..schemas import BAR_COLUMNS
from .metrics import filter_symbol, filter_trading_day



def tie_break() -> list[Column]:
    """Ties break on symbol, then trading_date, both ascending."""
    return [F.col("symbol").asc(), F.col("trading_date").asc()]


def ranked(df: DataFrame, order: list[Column], n: int,
           partition: list[str | Column] | None = None) -> DataFrame:
    """Rows numbered 1..n by ``order`` within each partition group."""
    if not partition:
        df = df.orderBy(*order).limit(n)
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _with_change(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS, B.change().alias("change"))


def _day_bars(bars: DataFrame, day: str | dt.date) -> DataFrame:
    return _with_change(filter_trading_day(bars, day))


def _bar_rows(df: DataFrame) -> DataFrame:
    return df.select("rank", *BAR_COLUMNS, "change")


def top_gainers(bars: DataFrame, day: str | dt.date, n: int = 10) -> DataFrame:
    """The day's ``n`` bars with the largest percent change; no sign filter."""
    day_bars = _day_bars(bars, day)
    return _bar_rows(ranked(day_bars, [F.col("change").desc_nulls_last(), *tie_break()], n))


def top_losers(bars: DataFrame, day: str | dt.date, n: int = 10,
               compat: bool = False) -> DataFrame:
    """The day's ``n`` bars with the smallest percent change.

    ``compat=True`` puts NULL changes first, as a plain ascending sort on
    the change column used to.
    """
    day_bars = _day_bars(bars, day)
    first = F.col("change").asc_nulls_first() if compat else F.col("change").asc_nulls_last()
    return _bar_rows(ranked(day_bars, [first, *tie_break()], n))


def top_volume(bars: DataFrame, day: str | dt.date, n: int = 10) -> DataFrame:
    """The day's ``n`` bars with the largest volume."""
    day_bars = _day_bars(bars, day).withColumn("_vol", B.no_nan("volume"))
    return _bar_rows(ranked(day_bars, [F.col("_vol").desc_nulls_last(), *tie_break()], n))


def board_rows(bars_with_change: DataFrame) -> DataFrame:
    """Each bar three times, once per leader board, with a common sort key.

    gainers sort on -change, losers on change, volume on -volume, all
    ascending with NULLs last, so one window ranks all three boards.
    """
    chg = F.col("change")
    vol = B.no_nan("volume")
    boards = F.array(
        F.struct(F.lit("gainers").alias("board"), (-chg).alias("sort_key"), chg.alias("value")),
        F.struct(F.lit("losers").alias("board"), chg.alias("sort_key"), chg.alias("value")),
        F.struct(F.lit("volume").alias("board"), (-vol).alias("sort_key"), vol.alias("value")),
    )
    return bars_with_change.select("*", F.inline(boards))


def board_order() -> list[Column]:
    return [F.col("sort_key").asc_nulls_last(), *tie_break()]


def statistic(bars: DataFrame, day: str | dt.date, n: int = 10) -> DataFrame:
    """The daily report: gainers, losers and volume boards of ``n`` bars each.

    The day is read once and the three boards are ranked by one window.
    """
    rows = board_rows(_day_bars(bars, day))
    return ranked(rows, board_order(), n, ["board"]).select(
        "board", "rank", *BAR_COLUMNS, "change")


def top_transaction_value(bars: DataFrame, day: str | dt.date, n: int = 10) -> DataFrame:
    """The day's ``n`` bars with the largest traded value (volume x close)."""
    day_bars = filter_trading_day(bars, day).select(
        "symbol", "trading_date", B.transaction_value().alias("transaction_value"))
    order = [F.col("transaction_value").desc_nulls_last(), *tie_break()]
    return ranked(day_bars, order, n).select("rank", "symbol", "transaction_value")


def most_stable_stocks(bars: DataFrame, day: str | dt.date, n: int = 10) -> DataFrame:
    """The day's ``n`` bars with the smallest price range; flat bars lead."""
    day_bars = filter_trading_day(bars, day).select(
        "symbol", "trading_date", B.price_range().alias("price_range"))
    order = [F.col("price_range").asc_nulls_last(), *tie_break()]
    return ranked(day_bars, order, n).select("rank", "symbol", "price_range")


def extremes(bars: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Highest high and lowest low per group, as ``kind, symbol, price`` rows.

    One aggregate with two ``min_by``; ties go to the smaller symbol, then
    the earlier trading_date. NULL and NaN prices are ignored, and a kind
    with no value has no row.
    """
    group = group or []
    hi, lo = B.no_nan("high"), B.no_nan("low")
    best_high = F.min_by(
        F.struct(F.col("symbol"), hi.alias("price")),
        F.when(hi.isNotNull(), F.struct((-hi).alias("k"), F.col("symbol"), F.col("trading_date"))))
    best_low = F.min_by(
        F.struct(F.col("symbol"), lo.alias("price")),
        F.when(lo.isNotNull(), F.struct(lo.alias("k"), F.col("symbol"), F.col("trading_date"))))
    agg = bars.groupBy(*group).agg(best_high.alias("h"), best_low.alias("l"))
    kinds = F.array(
        F.struct(F.lit("high").alias("kind"), F.col("h.symbol").alias("symbol"),
                 F.col("h.price").alias("price")),
        F.struct(F.lit("low").alias("kind"), F.col("l.symbol").alias("symbol"),
                 F.col("l.price").alias("price")),
    )
    return agg.select(*group, F.inline(kinds)).where(F.col("symbol").isNotNull())


def daily_extremes(bars: DataFrame, day: str | dt.date) -> DataFrame:
    """The day's single highest high and lowest low, with their symbols."""
    return extremes(filter_trading_day(bars, day))


def price_change_summary(bars: DataFrame, day: str | dt.date) -> DataFrame:
    """Market breadth: bars per status (increase, decrease, unchanged)."""
    day_bars = filter_trading_day(bars, day).select(B.change_status(B.change()).alias("status"))
    return day_bars.groupBy("status").count()


def average_change(bars: DataFrame, day: str | dt.date) -> DataFrame:
    """One row: the day's unweighted mean percent change, NULLs skipped."""
    return filter_trading_day(bars, day).agg(F.avg(B.change()).alias("avg_change"))


def average_volume(bars: DataFrame) -> DataFrame:
    """Mean volume per symbol over its whole history (NaN and NULL skipped)."""
    return bars.groupBy("symbol").agg(F.avg(B.no_nan("volume")).alias("avg_volume"))


def _volume_ratio(bars: DataFrame, averages: DataFrame, threshold: float) -> DataFrame:
    ratio = F.try_divide(B.no_nan("volume"), F.col("avg_volume"))
    return (bars.join(averages, "symbol")
            .withColumn("volume_ratio", ratio)
            .where(F.col("volume_ratio") > F.lit(float(threshold))))


def unusual_volume(bars: DataFrame, day: str | dt.date, threshold: float = 2.0) -> DataFrame:
    """The day's bars whose volume is over ``threshold`` times the symbol's mean.

    The mean covers the symbol's whole history, the day and later days
    included, so it suits screening, not back-testing. The per-symbol means
    are one row per symbol; Spark broadcasts them when their measured size
    allows and shuffles otherwise.
    """
    day_bars = filter_trading_day(bars, day).select("symbol", "trading_date", "volume")
    return _volume_ratio(day_bars, average_volume(bars), threshold).select(
        "symbol", "trading_date", "volume", "avg_volume", "volume_ratio")


def volume_alerts(bars: DataFrame, averages: DataFrame, threshold: float = 2.0) -> DataFrame:
    """The bars whose volume is over ``threshold`` times their symbol's, given as ``symbol, avg_volume``."""
    return _volume_ratio(bars.select("symbol", "trading_date", "volume"), averages, threshold).select(
        "symbol", "trading_date", "volume", "avg_volume", "volume_ratio")


def history(bars: DataFrame, ticker: str, n: int = 10) -> DataFrame:
    """A symbol's ``n`` most recent bars, newest first, with their change."""
    b = _with_change(filter_symbol(bars, ticker))
    return _bar_rows(ranked(b, [F.col("trading_date").desc()], n))


PERIODS = ("week", "month", "year")


def time_series_analysis(bars: DataFrame, ticker: str, period: str = "week",
                         compat: bool = False) -> DataFrame:
    """A symbol's mean percent change per ISO week, calendar month or year.

    Weeks carry their ISO week-numbering year; ``compat=True`` groups on
    the bare week number, merging the same week of different years.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    day = B.utc_day("trading_date")
    if period == "week":
        week = F.weekofyear(day).alias("week")
        keys = [week] if compat else [
            F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("year"), week]
    elif period == "month":
        keys = [F.year(day).alias("year"), F.month(day).alias("month")]
    else:
        keys = [F.year(day).alias("year")]
    return filter_symbol(bars, ticker).groupBy(*keys).agg(
        F.avg(B.change()).alias("avg_change"))


def time_series_week(bars: DataFrame, ticker: str) -> DataFrame:
    return time_series_analysis(bars, ticker, "week")


def time_series_week_compat(bars: DataFrame, ticker: str) -> DataFrame:
    return time_series_analysis(bars, ticker, "week", compat=True)


def time_series_month(bars: DataFrame, ticker: str) -> DataFrame:
    return time_series_analysis(bars, ticker, "month")


def time_series_year(bars: DataFrame, ticker: str) -> DataFrame:
    return time_series_analysis(bars, ticker, "year")


REPORT_COLUMNS = ["section", "rank", "symbol", "trading_date", "metric", "value"]


def _section(df: DataFrame, section: str, metric: str | Column, value: str,
             ranked_rows: bool = True) -> DataFrame:
    m = F.lit(metric) if isinstance(metric, str) else metric
    return df.select(F.lit(section).alias("section"),
                     (F.col("rank") if ranked_rows else F.lit(None).cast("int")).alias("rank"),
                     (F.col("symbol") if "symbol" in df.columns
                      else F.lit(None).cast("string")).alias("symbol"),
                     (F.col("trading_date") if "trading_date" in df.columns
                      else F.lit(None).cast("timestamp")).alias("trading_date"),
                     m.alias("metric"), F.col(value).cast("double").alias("value"))


def market_day_report(bars: DataFrame, day: str | dt.date, n: int = 10,
                      threshold: float = 2.0) -> DataFrame:
    """The whole daily menu for one day as ``section, rank, symbol, trading_date, metric, value``.

    Sections: gainers, losers, volume, transaction_value, most_stable,
    extremes, breadth, average_change and unusual_volume; ranked sections
    carry their rank, the others a NULL rank. Each reads only the day's row
    groups, except the unusual-volume baseline, which needs each symbol's
    whole history.
    """
    boards = statistic(bars, day, n).withColumn(
        "value", F.when(F.col("board") == "volume", F.col("volume")).otherwise(F.col("change")))
    parts = [
        boards.select(F.col("board").alias("section"), "rank", "symbol", "trading_date",
                      F.when(F.col("board") == "volume", F.lit("volume"))
                      .otherwise(F.lit("change")).alias("metric"),
                      F.col("value").cast("double").alias("value")),
        _section(top_transaction_value(bars, day, n), "transaction_value", "transaction_value",
                 "transaction_value"),
        _section(most_stable_stocks(bars, day, n), "most_stable", "price_range", "price_range"),
        _section(daily_extremes(bars, day), "extremes", F.col("kind"), "price", False),
        _section(price_change_summary(bars, day), "breadth", F.col("status"), "count", False),
        _section(average_change(bars, day), "average_change", "avg_change", "avg_change", False),
    ]
    parts.append(_section(unusual_volume(bars, day, threshold), "unusual_volume", "volume_ratio",
                          "volume_ratio", False))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*REPORT_COLUMNS)
