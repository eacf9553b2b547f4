"""Properties over generated bars: formulas, laws, and partitioning invariance."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketflow.operators import history as H
from marketflow.operators import metrics as M
from marketflow.operators import reports as R
from marketflow.schemas import BAR_SCHEMA

DAYS = [dt.datetime(2025, 1, d, h, tzinfo=dt.timezone.utc) for d in (6, 7) for h in (0, 17)]
PRICE = st.one_of(st.none(), st.just(0.0), st.just(float("nan")),
                  st.floats(min_value=-5, max_value=1e6, allow_nan=False))


@st.composite
def bar_sets(draw):
    keys = draw(st.lists(st.tuples(st.sampled_from(["AAA", "BBB", "aaa", "C1"]),
                                   st.sampled_from(DAYS)), unique=True, min_size=1, max_size=8))
    return [(s, d, draw(PRICE), draw(PRICE), draw(PRICE), draw(PRICE), draw(PRICE))
            for s, d in keys]


def clean(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def expected_change(o, c):
    o, c = clean(o), clean(c)
    if o is None or c is None or o == 0:
        return None
    return (c - o) / o * 100


def normalized(df):
    """Rows with NaN as None (NaN never equals itself), in a stable order."""
    return sorted((tuple(clean(x) for x in r) for r in df.collect()), key=repr)


SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=bar_sets())
def test_change_and_status_match_plain_python(spark, rows):
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    got = {(r["symbol"], r["trading_date"]): (r["change"], r["status"])
           for r in M.change_status(M.percent_change(df)).collect()}
    for s, d, _h, _lo, o, c, _v in rows:
        change, status = got[(s, d.replace(tzinfo=None))]
        want = expected_change(o, c)
        assert (change is None and want is None) or math.isclose(change, want, rel_tol=1e-12)
        want_status = ("increase" if want is not None and want > 0 else
                       "decrease" if want is not None and want < 0 else "unchanged")
        assert status == want_status


@SETTINGS
@given(rows=bar_sets())
def test_breadth_adds_up_to_the_days_bars(spark, rows):
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    for day in (dt.date(2025, 1, 6), dt.date(2025, 1, 7)):
        counts = sum(r["count"] for r in R.price_change_summary(df, day).collect())
        assert counts == M.filter_trading_day(df, day).count()


@SETTINGS
@given(rows=bar_sets())
def test_repartitioning_changes_no_result(spark, rows):
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    spread = df.repartition(5)
    day = dt.date(2025, 1, 6)
    for report in (lambda b: R.statistic(b, day), lambda b: R.daily_extremes(b, day),
                   H.leaders_history, H.extremes_history, H.period_trends_all_symbols):
        assert normalized(report(df)) == normalized(report(spread))


FINITE = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
TEXT = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)),
               min_size=1, max_size=8)


@SETTINGS
@given(ticks=st.lists(st.tuples(TEXT, FINITE, st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
                                FINITE, FINITE, FINITE, FINITE, st.one_of(st.none(), st.booleans()),
                                FINITE, TEXT), min_size=1, max_size=6))
def test_tick_messages_round_trip(spark, ticks):
    from pyspark.sql import functions as F
    from marketflow.operators import messages as MSG
    rows = [(i, *t) for i, t in enumerate(ticks)]
    df = spark.createDataFrame(rows, "offset BIGINT, symbol STRING, price DOUBLE, volume BIGINT, "
                                     "cp DOUBLE, rcp DOUBLE, ba DOUBLE, sa DOUBLE, hl BOOLEAN, "
                                     "pcp DOUBLE, time STRING")
    sent = MSG.encode_tick_messages(df, keep=["offset"]).select(
        F.lit(0).alias("partition"), "offset", "value")
    back = {r["offset"]: r for r in MSG.type_ticks(MSG.split_tick_messages(sent)).collect()}
    for row in rows:
        got = back[row[0]]
        for name, value in zip(MSG.TICK_FIELDS, row[1:]):
            assert got[name] == value, (name, got[name], value)


@SETTINGS
@given(bars=st.lists(st.tuples(TEXT, st.sampled_from(DAYS), FINITE, FINITE, FINITE, FINITE,
                               FINITE), min_size=1, max_size=6, unique_by=lambda b: (b[0], b[1])))
def test_bar_messages_round_trip(spark, bars):
    from pyspark.sql import functions as F
    from marketflow.operators import messages as MSG
    seen, rows = set(), []
    for s, *rest in bars:
        key = (s.strip() or "X", rest[0])
        if key not in seen:
            seen.add(key)
            rows.append((key[0], *rest))
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    lines = MSG.encode_bar_messages(df).select(
        F.col("value").cast("string").alias("line"), F.col("symbol").alias("sent_symbol"),
        F.col("trading_date").alias("sent_date"))
    for r in MSG.parse_bar_lines(lines).collect():
        assert r["trading_date"] == r["sent_date"]
    back = MSG.parse_bar_lines(lines).select("symbol", "trading_date", "high", "low", "open",
                                             "close", "volume")
    expected = df.select(F.trim("symbol").alias("symbol"), "trading_date", "high", "low", "open",
                         "close", "volume")
    assert sorted(map(tuple, back.collect()), key=repr) == \
        sorted(map(tuple, expected.collect()), key=repr)
