"""Feed checks over the stored tables, taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks as C
from ..operators.responses import symbol_universe
from ..operators.tick_history import tick_days
from ..sources.tables import read_table
from .store import current_bars


def tick_bar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day, which of ticks and bar is missing and how far they disagree."""
    ticks = tick_days(read_table(spark, tables_dir, "tick_messages"), read_table(spark, tables_dir, "tick_dates"))
    return C.tick_bar_check(ticks, current_bars(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each symbol's predicted prices were from the bars that followed."""
    return C.prediction_accuracy(read_table(spark, tables_dir, "price_predictions"), current_bars(spark, tables_dir))


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch windows for the trading days that the daily feed never delivered."""
    return C.backfill_requests(symbol_universe(read_table(spark, tables_dir, "ticker_lines")),
                               current_bars(spark, tables_dir))
