"""Risk figures and chart indicators over every symbol's whole history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bars as B

SMA_DAYS, EMA_DAYS, RSI_DAYS = (20, 50), (12, 26), 14
INDICATORS = [*[f"sma_{n}" for n in SMA_DAYS], *[f"ema_{n}" for n in EMA_DAYS], f"rsi_{RSI_DAYS}"]


def symbol_risk_profile(bars: DataFrame) -> DataFrame:
    """Return, volatility, worst fall from a peak and sensitivity to the market, per symbol.

    Bars without a close above 0 are left out, and of several on a UTC day the
    latest counts. A return compares a close with the symbol's one before,
    whatever the gap; the market's return of a day is the plain mean over all
    symbols. ``volatility`` and ``beta`` need two returns.
    """
    day = B.utc_day("trading_date").alias("day")
    closes = bars.where(B.no_nan("close") > 0).groupBy("symbol", day).agg(F.max_by("close", "trading_date").alias("close"))
    so_far = Window.partitionBy("symbol").orderBy("day")
    returns = closes.select(
        "symbol", "day", "close", (F.col("close") / F.lag("close").over(so_far) - 1).alias("change"),
        (1 - F.col("close") / F.max("close").over(so_far)).alias("fall"))
    market = returns.groupBy("day").agg(F.avg("change").alias("market"))
    moved = F.when(F.col("change").isNotNull(), F.col("market"))
    return returns.join(market, "day").groupBy("symbol").agg(
        F.count("change").alias("returns"),
        (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.stddev_samp("change").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
        F.try_divide(F.covar_samp("change", moved), F.var_samp(moved)).alias("beta"))


def _smoothed(values: np.ndarray, days: int, alpha: float) -> np.ndarray:
    """The mean of the first ``days`` values, from then on moved by ``alpha`` towards each new one; NaN before."""
    out = np.full(len(values), np.nan)
    if len(values) >= days:
        start = np.concatenate(([values[:days].mean()], values[days:]))
        out[days - 1:] = pd.Series(start).ewm(alpha=alpha, adjust=False).mean()
    return out


def chart_lines(close: np.ndarray) -> dict[str, np.ndarray]:
    """The indicators of one symbol's closes in order, NaN where there are too few."""
    lines = {}
    for n in SMA_DAYS:
        lines[f"sma_{n}"] = np.full(len(close), np.nan)
        if len(close) >= n:
            lines[f"sma_{n}"][n - 1:] = np.lib.stride_tricks.sliding_window_view(close, n).mean(axis=1)
    for n in EMA_DAYS:
        lines[f"ema_{n}"] = _smoothed(close, n, 2 / (n + 1))
    steps = np.diff(close)
    gain, loss = (_smoothed(np.maximum(sign * steps, 0), RSI_DAYS, 1 / RSI_DAYS) for sign in (1, -1))
    with np.errstate(invalid="ignore"):
        lines[f"rsi_{RSI_DAYS}"] = np.concatenate(([np.nan], 100 * gain / (gain + loss)))[:len(close)]
    return lines


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages and relative strength index of every bar with a close.

    Each value depends on the one before, so a symbol's closes, a few
    hundred a year, are worked through in order in one task. Later bars change
    no earlier row.
    """
    closes = bars.where(B.no_nan("close").isNotNull()).select("symbol", F.unix_micros("trading_date").alias("at"), "close")

    def lines(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["at", "close"])
        return rows.assign(**chart_lines(rows["close"].to_numpy()))

    numbers = ", ".join(f"{name} DOUBLE" for name in INDICATORS)
    found = closes.groupBy("symbol").applyInPandas(lines, f"symbol STRING, at BIGINT, close DOUBLE, {numbers}")
    return found.select("symbol", F.timestamp_micros("at").alias("trading_date"), "close",
                        *[B.no_nan(name).alias(name) for name in INDICATORS])
