"""Report answers on the hand-made bars, checked value by value."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import REPORT_DAY, golden_bars
from marketflow.operators import history as H
from marketflow.operators import reports as R


@pytest.fixture(scope="module")
def bars(spark):
    return golden_bars(spark)


def pairs(df, value_col):
    return [(r["symbol"], r[value_col]) for r in df.orderBy("rank").collect()]


def test_top_gainers_ties_zero_open_and_no_sign_filter(bars):
    got = pairs(R.top_gainers(bars, REPORT_DAY), "change")
    assert got == [("AAA", 10.0), ("BBB", 10.0), ("DDD", 0.0), ("CCC", -25.0), ("EEE", None)]


def test_top_losers_put_null_last(bars):
    got = pairs(R.top_losers(bars, REPORT_DAY), "change")
    assert got == [("CCC", -25.0), ("DDD", 0.0), ("AAA", 10.0), ("BBB", 10.0), ("EEE", None)]


def test_top_losers_compat_put_null_first(bars):
    got = pairs(R.top_losers(bars, REPORT_DAY, compat=True), "change")
    assert got[0] == ("EEE", None)
    assert got[1:] == [("CCC", -25.0), ("DDD", 0.0), ("AAA", 10.0), ("BBB", 10.0)]


def test_top_volume_tie_on_symbol(bars):
    got = pairs(R.top_volume(bars, REPORT_DAY), "volume")
    assert got == [("AAA", 10000.0), ("CCC", 10000.0), ("BBB", 2000.0), ("EEE", 300.0),
                   ("DDD", 0.0)]


def test_rank_limit(bars):
    assert [r["rank"] for r in R.top_gainers(bars, REPORT_DAY, n=2).collect()] in ([1, 2], [2, 1])


def test_transaction_value_uses_close(bars):
    got = pairs(R.top_transaction_value(bars, REPORT_DAY), "transaction_value")
    assert got == [("CCC", 1500000.0), ("AAA", 1100000.0), ("BBB", 110000.0), ("EEE", 1500.0),
                   ("DDD", 0.0)]


def test_daily_extremes(bars):
    got = {r["kind"]: (r["symbol"], r["price"]) for r in R.daily_extremes(bars, REPORT_DAY).collect()}
    assert got == {"high": ("CCC", 201.0), "low": ("EEE", 0.0)}


def test_daily_extremes_empty_day(bars):
    assert R.daily_extremes(bars, dt.date(2020, 1, 1)).count() == 0


def test_most_stable_untraded_bar_leads(bars):
    got = pairs(R.most_stable_stocks(bars, REPORT_DAY), "price_range")
    assert got == [("DDD", 0.0), ("EEE", 6.0), ("BBB", 7.0), ("AAA", 14.0), ("CCC", 53.0)]


def test_history_newest_first(bars):
    rows = R.history(bars, "AAA").orderBy("rank").collect()
    assert len(rows) == 4
    assert rows[0]["trading_date"].date() == dt.date(2025, 1, 6)
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]


def test_price_change_summary_counts_null_as_unchanged(bars):
    got = {r["status"]: r["count"] for r in R.price_change_summary(bars, REPORT_DAY).collect()}
    assert got == {"increase": 2, "decrease": 1, "unchanged": 2}


def test_average_change_skips_null(bars):
    assert R.average_change(bars, REPORT_DAY).first()["avg_change"] == pytest.approx(-1.25)


def test_average_change_empty_day_is_one_null_row(bars):
    rows = R.average_change(bars, dt.date(2020, 1, 1)).collect()
    assert len(rows) == 1 and rows[0]["avg_change"] is None


def test_week_uses_iso_year(bars):
    got = {(r["year"], r["week"]): r["avg_change"] for r in R.time_series_week(bars, "AAA").collect()}
    assert got == {(2024, 1): pytest.approx(8.0), (2025, 1): pytest.approx(-1.0),
                   (2025, 2): pytest.approx(10.0)}


def test_week_compat_merges_years(bars):
    got = {r["week"]: r["avg_change"] for r in R.time_series_week_compat(bars, "AAA").collect()}
    assert got == {1: pytest.approx(2.0), 2: pytest.approx(10.0)}


def test_month_keeps_januaries_apart(bars):
    got = {(r["year"], r["month"]): r["avg_change"]
           for r in R.time_series_month(bars, "AAA").collect()}
    assert got == {(2024, 1): pytest.approx(8.0), (2024, 12): pytest.approx(2.0),
                   (2025, 1): pytest.approx(3.0)}


def test_year(bars):
    got = {r["year"]: r["avg_change"] for r in R.time_series_year(bars, "AAA").collect()}
    assert got == {2024: pytest.approx(5.0), 2025: pytest.approx(3.0)}


def test_bad_period_raises(bars):
    with pytest.raises(ValueError):
        R.time_series_analysis(bars, "AAA", "quarter")


def test_unusual_volume_strictly_above_threshold(bars):
    rows = R.unusual_volume(bars, REPORT_DAY).collect()
    assert [(r["symbol"], r["volume_ratio"]) for r in rows] == [("AAA", 2.5)]


def test_statistic_three_boards(bars):
    rows = R.statistic(bars, REPORT_DAY).collect()
    boards = {}
    for r in rows:
        boards.setdefault(r["board"], []).append((r["rank"], r["symbol"]))
    assert {b: [s for _, s in sorted(v)] for b, v in boards.items()} == {
        "gainers": ["AAA", "BBB", "DDD", "CCC", "EEE"],
        "losers": ["CCC", "DDD", "AAA", "BBB", "EEE"],
        "volume": ["AAA", "CCC", "BBB", "EEE", "DDD"],
    }


def test_histories_equal_day_reports(bars):
    day = REPORT_DAY
    breadth = {(r["status"], r["count"]) for r in H.breadth_history(bars).collect()
               if r["day"] == day}
    assert breadth == {(r["status"], r["count"])
                       for r in R.price_change_summary(bars, day).collect()}
    leaders = sorted((r["board"], r["rank"], r["symbol"]) for r in H.leaders_history(bars).collect()
                     if r["day"] == day)
    assert leaders == sorted((r["board"], r["rank"], r["symbol"])
                             for r in R.statistic(bars, day).collect())
    extremes = {(r["kind"], r["symbol"]) for r in H.extremes_history(bars).collect()
                if r["day"] == day}
    assert extremes == {(r["kind"], r["symbol"]) for r in R.daily_extremes(bars, day).collect()}
    unusual = {r["symbol"] for r in H.unusual_volume_history(bars).collect() if r["day"] == day}
    assert unusual == {r["symbol"] for r in R.unusual_volume(bars, day).collect()}


def test_latest_bars_equal_history_per_symbol(bars):
    everything = H.latest_bars_all_symbols(bars, n=2).collect()
    for symbol in ["AAA", "BBB", "CCC"]:
        mine = sorted((r["rank"], r["trading_date"]) for r in everything if r["symbol"] == symbol)
        ref = sorted((r["rank"], r["trading_date"]) for r in R.history(bars, symbol, n=2).collect())
        assert mine == ref


def test_period_trends_match_time_series(bars):
    trends = H.period_trends_all_symbols(bars).where("symbol = 'AAA'").collect()
    weeks = {(r["year"], r["number"]): r["avg_change"] for r in trends if r["period"] == "week"}
    assert weeks == {(r["year"], r["week"]): r["avg_change"]
                     for r in R.time_series_week(bars, "AAA").collect()}
    years = {r["year"]: r["bars"] for r in trends if r["period"] == "year"}
    assert years == {2024: 2, 2025: 2}


def test_day_is_utc_calendar_day(spark):
    # A bar stamped 17:00 UTC belongs to that UTC day, not the next.
    from golden import utc
    from marketflow.schemas import BAR_SCHEMA
    from marketflow.operators.metrics import filter_trading_day
    df = spark.createDataFrame([("ZZZ", utc("2025-01-05", 17), 1.0, 1.0, 1.0, 1.0, 1.0)], BAR_SCHEMA)
    assert filter_trading_day(df, "2025-01-05").count() == 1
    assert filter_trading_day(df, "2025-01-06").count() == 0


def test_bar_quality_summary(spark):
    from golden import utc
    from marketflow.operators.quality import bar_quality_summary
    from marketflow.schemas import BAR_SCHEMA
    nan = float("nan")
    rows = [("QQQ", utc("2025-01-06"), 5.0, 6.0, 5.5, 5.5, 0.0),
            ("QQQ", utc("2025-01-06", 17), nan, 1.0, 0.0, None, 10.0),
            ("QQQ", utc("2025-01-07"), 2.0, 2.0, 2.0, 2.0, 0.0),
            ("QQQ", utc("2025-01-08"), 1.0, 1.0, 1.0, 1.0, nan)]
    got = bar_quality_summary(spark.createDataFrame(rows, BAR_SCHEMA)).first().asDict()
    assert got["bars"] == 4 and got["shared_day_bars"] == 2
    assert got["missing_price"] == 1 and got["missing_volume"] == 1
    assert got["zero_open"] == 1 and got["high_below_low"] == 1 and got["untraded"] == 1
    assert (got["first_day"].isoformat(), got["last_day"].isoformat()) == ("2025-01-06", "2025-01-08")
