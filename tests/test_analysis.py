"""Chart indicators and checks against plain loops over small histories."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from golden import golden_bars, utc
from marketflow.operators import analysis as A
from marketflow.operators.checks import prediction_accuracy
from marketflow.operators.responses import intraday_tick_messages
from marketflow.schemas import INTRADAY_RESPONSE_SCHEMA


def plain_lines(close):
    rows, ema, gain, loss = [], {}, None, None
    for i, c in enumerate(close):
        row = [sum(close[i - n + 1:i + 1]) / n if i >= n - 1 else None for n in (20, 50)]
        for n in (12, 26):
            if i == n - 1:
                ema[n] = sum(close[:n]) / n
            elif i >= n:
                ema[n] += (c - ema[n]) * 2 / (n + 1)
            row.append(ema.get(n))
        steps = [b - a for a, b in zip(close[:i + 1], close[1:i + 1])]
        if i == 14:
            gain, loss = sum(s for s in steps if s > 0) / 14, -sum(s for s in steps if s < 0) / 14
        elif i > 14:
            gain, loss = (13 * gain + max(steps[-1], 0)) / 14, (13 * loss + max(-steps[-1], 0)) / 14
        row.append(100 * gain / (gain + loss) if gain is not None and gain + loss else None)
        rows.append(row)
    return rows


@pytest.mark.parametrize("n", [0, 1, 14, 15, 60])
def test_chart_lines(n):
    close = [100 + random.Random(n).random() * 10 + k % 7 for k in range(n)]
    lines = A.chart_lines(np.array(close, float))
    for i, row in enumerate(plain_lines(close)):
        for name, value in zip(A.INDICATORS, row):
            found = lines[name][i]
            assert math.isnan(found) if value is None else math.isclose(found, value, rel_tol=1e-9), (i, name)


def test_indicators_of_flat_and_missing_closes(spark):
    days = [f"2025-01-{d:02}" for d in range(1, 21)]
    bars = golden_bars(spark, [("FLAT", d, 5, 5, 5, 5, 1) for d in days] + [("NONE", d, 5, 5, 5, float("nan"), 1) for d in days])
    rows = A.technical_indicators(bars).orderBy("trading_date").collect()
    assert [r.symbol for r in rows] == ["FLAT"] * 20
    assert rows[-1].rsi_14 is None and rows[-1].sma_20 == rows[-1].ema_12 == 5 and rows[-2].sma_20 is None


def test_a_prediction_without_a_time_is_not_scored(spark):
    made = spark.createDataFrame([("AAA", 1.0, 1.0, 1.0, 1.0, None), ("AAA", 1.0, 1.0, 1.0, 1.0, utc("2025-01-04"))],
                                 "symbol STRING, high DOUBLE, low DOUBLE, open DOUBLE, close DOUBLE, made_at TIMESTAMP")
    row = prediction_accuracy(made, golden_bars(spark)).first()
    assert (row.predictions, row.scored) == (2, 1)


def test_a_tick_message_has_ten_fields_whatever_hl_is(spark):
    # Made-up answers with a list, text and a number where a boolean belongs.
    rows = [(i, "AAA", 0, 1, None, 200, 1, f'{{"data":[{{"p":1.5,"v":2,"hl":{hl},"pcp":7,"t":"09:00:00"}}]}}', utc("2025-01-06"))
            for i, hl in enumerate(["[1,2]", '"x,y"', "3", "true"])]
    sent = intraday_tick_messages(spark.createDataFrame(rows, INTRADAY_RESPONSE_SCHEMA)).orderBy("request_id").collect()
    assert [bytes(r.value).decode().split(",")[7:] for r in sent] == [[hl, "7.0", "09:00:00"] for hl in ("", "", "3", "True")]
