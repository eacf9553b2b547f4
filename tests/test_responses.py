"""Quote responses: triage outcomes and flattening on hand-made bodies."""

from __future__ import annotations

import datetime as dt

import pytest

from marketflow.operators import responses as RESP

# Made-up response bodies covering each triage outcome.
DAILY = [
    (1, "AAA", 200, '{"data":[{"open":100,"high":101,"low":95,"close":96,"volume":1000,'
                    '"tradingDate":"2025-01-03T00:00:00.000Z"},{"open":100,"high":112,"low":98,'
                    '"close":110,"volume":10000,"tradingDate":"2025-01-06T00:00:00.000Z"}]}', "ok"),
    (2, "BBB", 200, '{"data":[{"OPEN":50,"HIGH":56,"LOW":49,"CLOSE":55,"VOLUME":2000,'
                    '"TRADINGDATE":"2025-01-06T00:00:00.000Z"}]}', "ok"),
    (3, "CCC", 200, '{"data":[]}', "empty"),
    (4, "DDD", 200, '{"message":"unknown ticker"}', "no_data"),
    (5, "EEE", 200, "<html>", "bad_json"),
    (6, "FFF", 429, '{"data":[{"open":1}]}', "rate_limited"),
    (7, "GGG", 500, None, "http_error"),
    (8, "HHH", None, None, "http_error"),
    (9, "III", 200, '{"data":null}', "no_data"),
    (10, "JJJ", 200, '{"data":{"open":1}}', "empty"),
    (11, "KKK", 200, None, "bad_json"),
    (12, "LLL", 200, '{"Data":[1]}', "no_data"),
    (13, "MMM", 200, '[{"data":[1]}]', "bad_json"),
    (14, "NNN", 200, '{"data":[5, {"open":"x","close":2.5,"tradingDate":"2025-01-07"}]}', "ok"),
    (15, "OOO", 200, '{"data":[{"open":1', "bad_json"),
    (16, "PPP", 200, '{"data":[{"open":"100","Close":7,"volume":true,"TradingDate":"2025-01-08"}]}',
     "ok"),
]


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(rid, sym, st, 1, body) for rid, sym, st, body, _ in DAILY]
    return spark.createDataFrame(rows, "request_id BIGINT, symbol STRING, status INT, "
                                       "attempts INT, body STRING")


def test_triage_outcomes(daily):
    got = {r["request_id"]: r["outcome"] for r in RESP.triage_responses(daily).collect()}
    assert got == {rid: out for rid, _, _, _, out in DAILY}


def test_flatten_daily(daily):
    rows = {(r["request_id"], r["pos"]): r for r in RESP.flatten_daily_responses(daily).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0), (14, 0), (14, 1), (16, 0)}
    assert rows[(16, 0)]["open"] is None and rows[(16, 0)]["close"] == 7.0
    assert rows[(16, 0)]["volume"] is None
    assert rows[(16, 0)]["trading_date"] == dt.datetime(2025, 1, 8)
    assert rows[(1, 1)]["close"] == 110.0 and rows[(1, 1)]["volume"] == 10000.0
    assert rows[(2, 0)]["close"] == 55.0 and rows[(2, 0)]["symbol"] == "BBB"
    assert rows[(2, 0)]["trading_date"] == dt.datetime(2025, 1, 6)
    assert all(rows[(14, 0)][k] is None for k in ["open", "high", "low", "close", "trading_date"])
    assert rows[(14, 1)]["open"] is None and rows[(14, 1)]["close"] == 2.5
    assert rows[(14, 1)]["trading_date"] == dt.datetime(2025, 1, 7)
    first = RESP.first_record_per_response(RESP.flatten_daily_responses(daily)).collect()
    assert {(r["request_id"], r["trading_date"]) for r in first} == {
        (1, dt.datetime(2025, 1, 3)), (2, dt.datetime(2025, 1, 6)), (14, None),
        (16, dt.datetime(2025, 1, 8))}


def test_flatten_intraday(spark):
    body = ('{"page":0,"size":3,"ticker":"ZZZ","data":['
            '{"p":30900.0,"v":200,"cp":-0.96,"rcp":-0.96,"ba":30850.0,"sa":30950.0,"hl":true,'
            '"pcp":31200.0,"t":"13:32:04"},'
            '{"p":30900.0,"v":200.5,"cp":null,"hl":364.0,"t":"13:32:05"},'
            '{"p":"123","v":100,"hl":null,"t":"13:32:06"}]}')
    df = spark.createDataFrame([(1, "AAA", 200, 1, body)],
                               "request_id BIGINT, symbol STRING, status INT, attempts INT, body STRING")
    rows = {r["pos"]: r for r in RESP.flatten_intraday_responses(df).collect()}
    assert rows[0]["symbol"] == "AAA" and rows[0]["volume"] == 200 and rows[0]["hl"] is True
    assert rows[1]["volume"] is None and rows[1]["hl"] is None and rows[1]["hl_raw"] == "364.0"
    assert rows[1]["cp"] is None and rows[1]["ba"] is None
    assert rows[2]["price"] is None and rows[2]["hl_raw"] is None
    msgs = RESP.intraday_tick_messages(df).collect()
    assert [bytes(r["value"]).decode() for r in msgs] == [
        "AAA,30900.0,200,-0.96,-0.96,30850.0,30950.0,True,31200.0,13:32:04"]


def test_symbol_universe(spark):
    # Made-up ticker list lines with the usual dirt.
    lines = spark.createDataFrame([(" AAA ",), ("AAA",), ("aaa",), ("BBB\r",), ("\t",), ("",),
                                   ("CCC1234W",)], "line STRING")
    assert sorted(r["symbol"] for r in RESP.symbol_universe(lines).collect()) == [
        "AAA", "BBB", "CCC1234W", "aaa"]


def test_requests(spark):
    symbols = spark.createDataFrame([("AAA",), ("BBB",)], "symbol STRING")
    daily = RESP.daily_requests(symbols, "2025-01-06").collect()
    assert {r["to_epoch"] - r["from_epoch"] for r in daily} == {345600}
    assert daily[0]["to_epoch"] == int(dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc).timestamp())
    assert {r["head_index"] for r in RESP.intraday_requests(symbols, "2025-01-04").collect()} == {-1}
    weekday = RESP.intraday_requests(symbols, "2025-01-06").collect()
    assert {(r["page"], r["size"], r["head_index"]) for r in weekday} == {(0, 1, None)}


def test_outcome_summary_adds_up(spark, daily):
    intraday = daily.where("request_id < 5")
    summary = RESP.response_outcome_summary(daily, intraday).collect()
    assert sum(r["requests"] for r in summary if r["feed"] == "daily") == len(DAILY)
    assert sum(r["requests"] for r in summary if r["feed"] == "intraday") == 4


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (a != a and b != b)
    return a == b


def test_feed_messages_parse_back_to_element_values(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from marketflow.operators import messages as MSG
    from marketflow.sources.tables import read_table

    tables = os.path.join(data_root, "sf0.01")
    intraday = read_table(spark, tables, "intraday_responses")
    sent = RESP.intraday_tick_messages(intraday)
    typed = MSG.type_ticks(MSG.split_tick_messages(sent.select(
        F.lit(0).alias("partition"), F.col("request_id").alias("offset"), "value")))
    first = {r["request_id"]: r for r in RESP.flatten_intraday_responses(intraday)
             .where("pos = 0").collect()}
    back = typed.collect()
    assert len(back) == len(first) > 0
    for r in back:
        e = first[r["offset"]]
        for f in ["symbol", "price", "volume", "cp", "rcp", "ba", "sa", "hl", "pcp", "time"]:
            assert _close(r[f], e[f]), (f, r[f], e[f])
        assert r["hl_raw"] == ("True" if e["hl"] is True else "False" if e["hl"] is False
                               else e["hl_raw"] or "")

    daily = read_table(spark, tables, "daily_responses")
    bars = MSG.parse_bar_lines(RESP.daily_bar_messages(daily).select(
        "request_id", F.col("value").cast("string").alias("line")))
    first = {r["request_id"]: r for r in RESP.first_record_per_response(
        RESP.flatten_daily_responses(daily)).collect()}
    rows = bars.collect()
    assert len(rows) == len(first) > 0
    for r in rows:
        e = first[r["request_id"]]
        for f in ["symbol", "open", "high", "low", "close", "volume", "trading_date"]:
            assert _close(r[f], e[f]), (f, r[f], e[f])


def test_hl_raw_is_json_text(spark):
    # Made-up answers: values of hl that the feed seldom sends.
    body = r'{"data": [{"hl": "x,\"y"}, {"hl": "12"}, {"hl": [1, "a"]}, {"hl": true}, {"hl": 7}, {"hl": null}, {"p": 1}]}'
    rows = spark.createDataFrame([(1, "AAA", 200, body)], "request_id long, symbol string, status int, body string")
    got = [r.hl_raw for r in RESP.flatten_intraday_responses(rows).orderBy("pos").collect()]
    assert got == [r'"x,\"y"', '"12"', '[1,"a"]', "true", "7", None, None]
