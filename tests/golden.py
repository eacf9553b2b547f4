"""Hand-made bars with known report answers.

The nine bars pin ties, a zero open, zero volume, a flat untraded bar, the
unusual-volume threshold and ISO weeks across a year end.
"""

from __future__ import annotations

import datetime as dt

from marketflow.schemas import BAR_SCHEMA

# symbol, trading_date, open, high, low, close, volume
GOLDEN = [
    ("AAA", "2024-01-02", 100, 109, 100, 108, 4000),
    ("AAA", "2024-12-30", 100, 104, 99, 102, 1000),
    ("AAA", "2025-01-03", 100, 101, 95, 96, 1000),
    ("AAA", "2025-01-06", 100, 112, 98, 110, 10000),
    ("BBB", "2025-01-03", 50, 51, 49, 50, 0),
    ("BBB", "2025-01-06", 50, 56, 49, 55, 2000),
    ("CCC", "2025-01-06", 200, 201, 148, 150, 10000),
    ("DDD", "2025-01-06", 20, 20, 20, 20, 0),
    ("EEE", "2025-01-06", 0, 6, 0, 5, 300),
]

REPORT_DAY = dt.date(2025, 1, 6)


def utc(day: str, hour: int = 0) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)


def bar_rows(rows=GOLDEN):
    return [(s, utc(d), float(h), float(lo), float(o), float(c), float(v))
            for s, d, o, h, lo, c, v in rows]


def golden_bars(spark, rows=GOLDEN):
    return spark.createDataFrame(bar_rows(rows), BAR_SCHEMA)
