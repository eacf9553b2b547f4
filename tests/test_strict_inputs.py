"""Hand-written feed inputs that lenient parsing would take the wrong way."""

import pytest

from marketflow.functions.bars import utc_text
from marketflow.functions.text import parse_iso_timestamp
from marketflow.operators.landing import landing_bars
from marketflow.operators.responses import flatten_intraday_responses, triage_responses


@pytest.mark.parametrize(("body", "outcome"), [
    ('{"data":[{"open":1}]}', "ok"),
    ('{"data":[{"open":1}]} trailing', "bad_json"),
    ('{"data":[1]},{"data":[1]}', "bad_json"),
    ("{'data':[1]}", "bad_json"),
    ("[1]", "bad_json"),
    ('{"data":"[1]"}', "empty"),
    ('{"data":[]}', "empty"),
    ('{"data":null}', "no_data"),
    ('{"other":1}', "no_data"),
])
def test_outcome_needs_one_json_object_with_an_array(spark, body, outcome):
    rows = spark.createDataFrame([(200, body)], "status int, body string")
    assert triage_responses(rows).first().outcome == outcome


def test_intraday_values_keep_their_json_type(spark):
    body = '{"data":[{"p":"NaN","v":1.5,"cp":"Infinity","ba":2,"hl":1,"t":93000}]}'
    rows = spark.createDataFrame([(1, "AAA", 200, body)], "request_id long, symbol string, status int, body string")
    tick = flatten_intraday_responses(rows).first()
    assert (tick.price, tick.volume, tick.cp, tick.ba, tick.hl, tick.time) == (None, None, None, 2.0, None, None)


def test_landing_lines_with_other_white_space_and_short_times(spark):
    lines = [(0, "Symbol, Open, High, Low, Close, Volume, Trading date\r"), (1, "\t"),
             (2, "AAA,\t1,2,1,2,100,2025-01-06T00:00\r")]
    rows = spark.createDataFrame([("landing/bars.1", n, x) for n, x in lines], "path string, line_no int, line string")
    (bar,) = landing_bars(rows).collect()
    assert (bar.is_bar, bar.symbol, bar.open) == (True, "AAA", 1.0)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Ho_Chi_Minh"])
def test_utc_text_reads_back_on_clock_change_days(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2021-03-14T02:30:00.000Z", "2021-11-07T01:30:00.000Z", "1969-12-31T23:59:59.000001Z"]
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        got = rows.select(utc_text(parse_iso_timestamp("t"))).collect()
        assert [r[0] for r in got] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
