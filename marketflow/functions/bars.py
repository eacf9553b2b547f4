"""Column expressions over bar columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push no Python into the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_nan(c: str | Column) -> Column:
    """The value with NaN turned into NULL."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def change(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """Open-to-close percent change of one bar.

    NULL when open is 0, when open or close is NULL, and for NaN inputs.
    """
    o, c = no_nan(open_), no_nan(close)
    return F.try_divide(c - o, o) * F.lit(100.0)


def price_range(high: str | Column = "high", low: str | Column = "low") -> Column:
    """Absolute price range, high minus low; negative when high is below low."""
    return no_nan(high) - no_nan(low)


def transaction_value(volume: str | Column = "volume",
                      close: str | Column = "close") -> Column:
    """Traded value, volume times close."""
    return no_nan(volume) * no_nan(close)


def change_status(chg: str | Column = "change") -> Column:
    """'increase', 'decrease' or 'unchanged' (which includes NULL)."""
    c = col_of(chg)
    return (F.when(c > 0, F.lit("increase"))
            .when(c < 0, F.lit("decrease"))
            .otherwise(F.lit("unchanged")))


def utc_day(ts: str | Column = "trading_date") -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def as_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def utc_midnight(day: str | dt.date) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def on_utc_day(day: str | dt.date, ts: str | Column = "trading_date") -> Column:
    """Predicate: the timestamp falls on ``day`` in UTC.

    Written as a half-open range on the raw column so Parquet row groups
    are skipped by their statistics.
    """
    start = utc_midnight(day)
    end = start + dt.timedelta(days=1)
    t = col_of(ts)
    return (t >= F.lit(start)) & (t < F.lit(end))


def utc_text(ts: str | Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with a ``Z`` suffix.

    Milliseconds are written when they are exact, microseconds otherwise,
    so parsing the text gives the instant back.
    """
    t = col_of(ts)
    micros = F.unix_micros(t)
    # A clock without a zone has no hours that a zone skips or repeats.
    seconds = (micros.cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")
    clock = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
             + F.make_dt_interval(secs=seconds)).cast("string")
    text = F.concat(F.substring_index(clock, " ", 1), F.lit("T"),
                    F.substring(F.substring_index(clock, " ", -1), 1, 8), F.lit("."))
    part = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(text, F.when(micros % 1000 == 0, F.left(part, F.lit(3))).otherwise(part),
                    F.lit("Z"))
