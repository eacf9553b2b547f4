"""Next-day forecast against a brute-force computation; the day menu against its parts."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from golden import REPORT_DAY, golden_bars
from marketflow.operators import forecast as FC
from marketflow.operators import reports as R
from marketflow.operators.metrics import filter_trading_day
from marketflow.plans.reports import latest_day
from marketflow.sources.tables import bar_table_scan


def brute_force(pdf: pd.DataFrame, half_life: float) -> dict:
    """The forecast written out row by row in pandas."""
    pdf = pdf.copy()
    pdf["day"] = pd.to_datetime(pdf["trading_date"], utc=True).dt.tz_localize(None).dt.normalize()
    latest = pdf["day"].max()
    out = {}
    for symbol, g in pdf.groupby("symbol"):
        g = g.sort_values("trading_date")
        closes = g.dropna(subset=["close"])
        last = closes["close"].iloc[-1] if len(closes) else None
        sums = {"up": [0.0, 0.0], "down": [0.0, 0.0], "body": [0.0, 0.0]}
        for _, r in g.iterrows():
            o = r["open"]
            if o is None or math.isnan(o) or o <= 0:
                continue
            w = 0.5 ** ((latest - r["day"]).days / half_life)
            for key, col in [("up", "high"), ("down", "low"), ("body", "close")]:
                v = r[col]
                if v is not None and not math.isnan(v):
                    sums[key][0] += w * v / o
                    sums[key][1] += w
        ratio = {k: (a / b if b else 1.0) for k, (a, b) in sums.items()}
        if last is None:
            out[symbol] = (None, None, None, None)
            continue
        close = last * ratio["body"]
        out[symbol] = (max(last * ratio["up"], last, close), min(last * ratio["down"], last, close),
                       last, close)
    return out


def test_forecast_matches_brute_force(spark, data_root):
    bars = bar_table_scan(spark, os.path.join(data_root, "sf0.001", "bar_store.parquet"))
    got = {r["symbol"]: (r["high"], r["low"], r["open"], r["close"])
           for r in FC.next_day_forecast(bars, latest_day(bars), 20.0).collect()}
    expected = brute_force(bars.toPandas(), 20.0)
    assert set(got) == set(expected)
    for symbol, values in expected.items():
        for a, b in zip(got[symbol], values):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9), symbol


def test_forecast_candle_is_consistent(spark, data_root):
    bars = bar_table_scan(spark, os.path.join(data_root, "odd", "bar_store.parquet"))
    for r in FC.next_day_forecast(bars, latest_day(bars)).collect():
        if r["open"] is not None:
            assert r["low"] <= min(r["open"], r["close"]) <= max(r["open"], r["close"]) <= r["high"]


def test_forecast_range_beats_a_flat_candle_on_held_out_day(spark, data_root):
    """Held out: the table's last day, forecast from the days before it."""
    bars = bar_table_scan(spark, os.path.join(data_root, "sf0.01", "bar_store.parquet"))
    last = latest_day(bars)
    history = bars.where(f"trading_date < timestamp'{last.isoformat()} 00:00:00'")
    fc = {r["symbol"]: r for r in FC.next_day_forecast(history, latest_day(history)).collect()}
    actual = {r["symbol"]: r for r in filter_trading_day(bars, last).collect()}
    errors, flat_errors = [], []
    for symbol, a in actual.items():
        f = fc.get(symbol)
        if f is None or a["high"] is None or a["low"] is None or f["open"] is None:
            continue
        if math.isnan(a["high"]) or math.isnan(a["low"]):
            continue
        errors.append(abs(f["high"] - a["high"]) + abs(f["low"] - a["low"]))
        flat_errors.append(abs(f["open"] - a["high"]) + abs(f["open"] - a["low"]))
    assert errors
    assert sum(errors) <= sum(flat_errors)


def test_market_day_report_holds_each_report(spark):
    bars = golden_bars(spark)
    menu = R.market_day_report(bars, REPORT_DAY).collect()
    sections = {r["section"] for r in menu}
    assert sections == {"gainers", "losers", "volume", "transaction_value", "most_stable",
                        "extremes", "breadth", "average_change", "unusual_volume"}
    gainers = [r["symbol"] for r in sorted((r for r in menu if r["section"] == "gainers"),
                                           key=lambda r: r["rank"])]
    assert gainers == [r["symbol"] for r in R.top_gainers(bars, REPORT_DAY).orderBy("rank").collect()]
    breadth = {r["metric"]: r["value"] for r in menu if r["section"] == "breadth"}
    assert breadth == {"increase": 2.0, "decrease": 1.0, "unchanged": 2.0}
    unusual = [(r["symbol"], r["value"]) for r in menu if r["section"] == "unusual_volume"]
    assert unusual == [("AAA", 2.5)]
