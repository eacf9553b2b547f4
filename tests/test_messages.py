"""Tick and bar message handling on hand-made messages, and round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from golden import golden_bars, utc
from marketflow.operators import messages as MSG
from marketflow.schemas import BAR_SCHEMA, TICK_FIELDS

# Made-up tick messages, one per case: (line, valid, hl, hl with truthiness).
TICK_CASES = [
    ("AAA,25100.0,300,0.4,0.4,25050.0,25150.0,True,25000.0,09:15:02", True, True, True),
    ("AAA,25000.0,100,0.0,0.0,24950.0,25050.0,False,25000.0,09:15:07", True, False, True),
    ("AAA,25000.0,100,0.0,0.0,24950.0,25050.0,,25000.0,09:15:09,extra", True, None, False),
    ("BBB,9800.0,100.0,0.0,0.0,9790.0,9810.0,True,9800.0,09:16:00", False, True, True),
    ("CCC,None,100,0.0,0.0,0.0,0.0,True,0.0,09:17:00", False, True, True),
    ("DDD,nan,100,0.0,0.0,0.0,0.0,1.5,0.0,09:18:00", True, None, True),
    ("EEE,12.5", False, None, False),
    ("", False, None, False),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(0, i, line.encode("utf-8")) for i, (line, *_) in enumerate(TICK_CASES)]
    rows.append((0, len(TICK_CASES), None))
    return spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY")


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_type_ticks_cases(messages):
    typed = by_offset(MSG.type_ticks(MSG.split_tick_messages(messages)))
    compat = by_offset(MSG.type_ticks(MSG.split_tick_messages(messages), compat=True))
    for i, (_, valid, hl, hl_compat) in enumerate(TICK_CASES):
        assert typed[i]["is_valid"] is valid, i
        assert typed[i]["hl"] is hl, i
        assert compat[i]["hl"] is hl_compat, i
        assert compat[i]["is_valid"] is valid, i
    assert typed[5]["price"] is None and typed[5]["hl_raw"] == "1.5"
    assert typed[3]["volume"] is None
    assert typed[len(TICK_CASES)]["is_valid"] is False


def test_split_missing_and_extra_fields(messages):
    fields = by_offset(MSG.split_tick_messages(messages))
    assert fields[6]["symbol"] == "EEE" and fields[6]["price"] == "12.5"
    assert fields[6]["volume"] is None
    assert fields[2]["time"] == "09:15:09"
    assert fields[7]["symbol"] == "" and fields[7]["price"] is None
    assert all(fields[8][f] is None for f in TICK_FIELDS)


def test_numeric_or_zero(messages):
    got = by_offset(MSG.numeric_or_zero(MSG.split_tick_messages(messages)))
    assert got[0]["price_or_zero"] == 25100.0
    assert got[4]["price_or_zero"] == 0.0
    assert got[5]["price_or_zero"] == 0.0
    assert got[7]["price_or_zero"] == 0.0


def test_documents_parse_back_to_typed_values(messages):
    typed = MSG.type_ticks(MSG.split_tick_messages(messages))
    docs = by_offset(MSG.tick_documents(typed))
    values = by_offset(typed)
    assert set(docs) == {i for i, case in enumerate(TICK_CASES) if case[1]}
    for offset, row in docs.items():
        doc = json.loads(row["doc"])
        assert list(doc) == TICK_FIELDS
        for f in TICK_FIELDS:
            assert doc[f] == values[offset][f]


def test_untyped_documents_keep_raw_text(messages):
    fields = by_offset(MSG.split_tick_messages(messages))
    for offset, row in by_offset(MSG.tick_documents_untyped(MSG.split_tick_messages(messages))).items():
        doc = json.loads(row["doc"])
        assert list(doc) == TICK_FIELDS
        assert all(doc[f] == fields[offset][f] for f in TICK_FIELDS)


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(0, 0, b"ab\xffc"), (0, 1, "Giá ổn".encode())],
                               "partition INT, offset BIGINT, value BINARY")
    got = by_offset(MSG.decode_messages(df))
    assert got[0]["line"] == "ab�c"
    assert got[1]["line"] == "Giá ổn"


def test_bar_messages_round_trip(spark):
    odd = [("ODD", utc("2025-01-07", 17), None, -0.5, 1.5e-7, 12345678.9, None)]
    bars = golden_bars(spark).union(spark.createDataFrame(odd, BAR_SCHEMA))
    encoded = MSG.encode_bar_messages(bars)
    assert all(bytes(r["value"]).decode().count(",") == 6 for r in encoded.collect())
    lines = encoded.select(F.col("value").cast("string").alias("line"), "symbol",
                           F.col("trading_date").alias("orig_date"))
    parsed = MSG.parse_bar_lines(lines.withColumnRenamed("symbol", "orig_symbol"))
    for r in parsed.collect():
        assert r["is_bar"] is (r["orig_symbol"] != "ODD")
        assert r["symbol"] == r["orig_symbol"]
        assert r["trading_date"] == r["orig_date"]
    back = parsed.select("symbol", "trading_date", "high", "low", "open", "close", "volume")
    assert sorted(back.collect()) == sorted(bars.collect())


def test_bar_lines_rejected(spark):
    lines = spark.createDataFrame(
        [("AAA,1,2,0.5,1.5,100,2025-01-06",), ("AAA,1,2,0.5,1.5,100",), ("AAA,None,2,0.5,1.5,1,2025-01-06",),
         (",1,2,0.5,1.5,100,2025-01-06",), ("AAA,nan,2,0.5,1.5,100,2025-01-06T00:00:00Z",),
         ("AAA,1,2,0.5,1.5,100,yesterday",), ("AAA,1e3,2,0.5,1.5,100, 2025-01-06 ",)], "line STRING")
    got = [r["is_bar"] for r in MSG.parse_bar_lines(lines).collect()]
    assert got == [True, False, False, False, True, False, True]


def test_tick_messages_round_trip(spark):
    ticks = spark.createDataFrame(
        [("AAA", 25100.0, 300, 0.4, -0.4, 25050.0, 25150.0, True, 25000.0, "09:15:02"),
         ("BBB", None, 100, 1e-9, 0.0, 1.0, 2.0, None, 3.0, "10:00:00"),
         ("CCC", 1.5, None, 0.0, 0.0, 0.0, 0.0, False, None, None)],
        "symbol STRING, price DOUBLE, volume BIGINT, cp DOUBLE, rcp DOUBLE, ba DOUBLE, "
        "sa DOUBLE, hl BOOLEAN, pcp DOUBLE, time STRING")
    encoded = MSG.encode_tick_messages(ticks, keep=["symbol"])
    assert all(bytes(r["value"]).decode().count(",") == 9 for r in encoded.collect())
    typed = MSG.type_ticks(MSG.split_tick_messages(
        encoded.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                       "value")))
    back = {r["symbol"]: r for r in typed.collect()}
    for r in ticks.collect():
        for f in TICK_FIELDS:
            # Text cannot tell a NULL time from an empty one.
            expected = "" if f == "time" and r[f] is None else r[f]
            assert back[r["symbol"]][f] == expected
    assert back["AAA"]["is_valid"] and not back["BBB"]["is_valid"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_documents_equal_filtered_documents(spark, data_root, folder):
    import os
    from marketflow.sources.tables import read_table
    ticks = read_table(spark, os.path.join(data_root, folder), "tick_messages")
    fast = MSG.valid_tick_documents(ticks)
    slow = MSG.tick_documents(MSG.type_ticks(MSG.split_tick_messages(ticks)))
    assert fast.columns == slow.columns
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_bar_message_dates_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        rows = [("AAA", utc("2025-01-05", 17), 2.0, 1.0, 1.5, 1.8, 10.0),
                ("BBB", utc("2025-01-06"), 2.0, 1.0, 1.5, 1.8, 10.0)]
        bars = spark.createDataFrame(rows, BAR_SCHEMA)
        text = {r["symbol"]: bytes(r["value"]).decode()
                for r in MSG.encode_bar_messages(bars).collect()}
        assert text["AAA"].endswith(",2025-01-05T17:00:00.000Z")
        assert text["BBB"].endswith(",2025-01-06T00:00:00.000Z")
        lines = MSG.encode_bar_messages(bars).select(F.col("value").cast("string").alias("line"))
        back = MSG.parse_bar_lines(lines).select("symbol", "trading_date")
        assert sorted(back.collect()) == sorted(bars.select("symbol", "trading_date").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
