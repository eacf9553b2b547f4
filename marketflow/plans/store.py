"""Bar-table and predicted-price jobs, taking ``(spark, tables_dir)``.

The load jobs leave the stored ``bar_store`` as it is. They write the days
that a load changes to a fresh folder under the shared checkpoint folder and
return the stored table with those days replaced. Rejected input is
quarantined next to them under ``rejects/``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as FC
from ..operators import keyed as K
from ..operators import landing as L
from ..operators import messages as MSG
from ..operators import responses as RESP
from ..operators.reports import volume_alerts
from ..schemas import BAR_KEY, BAR_VALUES, PREDICTION_COLUMNS
from ..session import new_run_dir, written
from ..sources import bar_store as S
from ..sources import volume_totals as V
from ..sources.landing import write_rejects
from ..sources.tables import bar_table_scan, read_table, table_path
from .reports import latest_day

VALUE_ORDER = ["open", "high", "low", "close", "volume"]


# ---- reusable load steps (take DataFrames and a table path) ---------------

def load_landing_lines(spark: SparkSession, lines: DataFrame, table: str,
                       rejects: str | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Upsert the bars of landing lines into the bar table at ``table``.

    Lines that are not bars are quarantined with path and line number.
    Among incoming bars of a key the greatest flush epoch wins, then the
    greatest (open, high, low, close, volume). ``stored`` is as in
    ``upsert_bars``. Returns the quarantined rows.
    """
    parsed = written(L.landing_bars(lines), "parsed-lines")
    bad = parsed.where(~F.col("is_bar")).select("path", "line_no", "flush_epoch")
    if rejects:
        write_rejects(bad, rejects)
    winners = K.latest_per_key(parsed.where(F.col("is_bar")), BAR_KEY, ["flush_epoch", *VALUE_ORDER],
                               BAR_VALUES)
    S.upsert_bars(spark, winners, table, stored)
    return bad


def load_bar_messages(spark: SparkSession, messages: DataFrame, table: str,
                      rejects: str | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Upsert bars decoded from bar-topic messages into the table at ``table``.

    Unparsable messages are quarantined with partition, offset and line.
    Among incoming bars of a key the latest message timestamp wins, then
    the greater partition, then the greater offset. ``stored`` is as in
    ``upsert_bars``.
    """
    parsed = written(MSG.message_bars(messages), "parsed-messages")
    bad = parsed.where(~F.col("is_bar")).select("partition", "offset", "line")
    if rejects:
        write_rejects(bad, rejects)
    S.upsert_bars(spark, MSG.latest_message_bars(parsed), table, stored)
    return bad


def load_daily_responses(spark: SparkSession, responses: DataFrame, table: str,
                         rejects: str | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Upsert every day of every usable daily response into the bar table.

    Non-ok responses are quarantined with their outcome. Among incoming
    bars of a key, the latest fetch wins, then the greater request_id,
    then the smaller position. ``stored`` is as in ``upsert_bars``.
    """
    triaged = RESP.triage_responses(responses)
    bad = triaged.where(F.col("outcome") != "ok").select("request_id", "symbol", "status",
                                                         "outcome")
    if rejects:
        write_rejects(bad, rejects)
    flat = RESP.flatten_daily_responses(responses, keep=["fetched_at"])
    incoming = flat.where(F.col("trading_date").isNotNull())
    winners = K.latest_per_key(incoming, BAR_KEY,
                               ["fetched_at", "request_id", -F.col("pos")], BAR_VALUES)
    S.upsert_bars(spark, written(winners, "fetched-bars"), table, stored)
    return bad


# ---- jobs over the stored tables -----------------------------------------

def _loaded(spark: SparkSession, tables_dir: str, source: str, load: Callable) -> DataFrame:
    """The stored bar table after ``load`` has merged the table ``source`` into it."""
    run = new_run_dir(spark, f"load-{source}")
    stored = bar_table_scan(spark, table_path(tables_dir, "bar_store"))
    load(spark, read_table(spark, tables_dir, source), f"{run}/changed_days", f"{run}/rejects", stored)
    return S.with_changed_days(stored, S.read_bar_table(spark, f"{run}/changed_days"))


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bars with those of the bar topic merged in, nothing written."""
    bars = MSG.latest_message_bars(MSG.message_bars(read_table(spark, tables_dir, "bar_messages")))
    return K.merge_keyed(bar_table_scan(spark, table_path(tables_dir, "bar_store")), bars, BAR_KEY)


def landing_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-file lines as raw text bar rows with path, line number and flush epoch."""
    return L.landing_csv_scan(read_table(spark, tables_dir, "landed_lines"))


def normalize_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-file lines typed and named as bar-table columns."""
    return L.normalize_bars(L.scan_lines(read_table(spark, tables_dir, "landed_lines")))


def load_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch load: landing lines into the bar table; returns the table after the load."""
    return _loaded(spark, tables_dir, "landed_lines", load_landing_lines)


def bar_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar-topic messages merged into the bar table; returns the table after the merge."""
    return _loaded(spark, tables_dir, "bar_messages", load_bar_messages)


def refresh_bars_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of the fetched daily responses merged into the bar table."""
    return _loaded(spark, tables_dir, "daily_responses", load_daily_responses)


def create_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The bar and predicted-price tables created in the catalog, filled, and listed by column.

    Each folder of tables has a database of its own unless ``database`` names
    one. Tables that exist are kept; the stored bars only fill an empty one.
    """
    database = database or f"market_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"
    S.create_tables(spark, new_run_dir(spark, "catalog"), database)
    bars, predictions = f"{database}.{S.BAR_TABLE}", f"{database}.{S.PREDICTION_TABLE}"
    if spark.table(bars).isEmpty():
        S.upsert_bars_by_name(spark, bar_table_scan(spark, table_path(tables_dir, "bar_store")), bars)
    messages = MSG.message_bars(read_table(spark, tables_dir, "bar_messages"))
    S.upsert_bars_by_name(spark, written(MSG.latest_message_bars(messages), "message-bars"), bars)
    S.upsert_predictions_by_name(spark, read_table(spark, tables_dir, "price_predictions"), predictions)
    columns = ["symbol", *BAR_VALUES, "trading_date"]
    return S.table_columns(spark.table(bars), "bars", columns, BAR_KEY).unionByName(
        S.table_columns(spark.table(predictions), "predictions", PREDICTION_COLUMNS, ["symbol"]))


def new_bar_volume_alerts(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Bars that the bar topic brings in and whose volume is unusual for their symbol."""
    run = new_run_dir(spark, "volume-alerts")
    stored = bar_table_scan(spark, table_path(tables_dir, "bar_store"))
    V.update_volume_totals(stored, stored, f"{run}/totals")
    parsed = written(MSG.message_bars(read_table(spark, tables_dir, "bar_messages")), "parsed-messages")
    write_rejects(parsed.where("NOT is_bar").select("partition", "offset", "line"), f"{run}/rejects")
    new = written(MSG.latest_message_bars(parsed), "message-bars")
    S.upsert_bars(spark, new, f"{run}/changed_days", stored)
    merged = S.with_changed_days(stored, S.read_bar_table(spark, f"{run}/changed_days"))
    V.update_volume_totals(merged, new, f"{run}/totals")
    return volume_alerts(new, V.average_volumes(spark, f"{run}/totals"), threshold)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller-supplied predictions collapsed to the latest per symbol."""
    rows = read_table(spark, tables_dir, "price_predictions")
    return K.latest_per_key(rows, ["symbol"], ["made_at", "high", "low", "open", "close"],
                            ["high", "low", "open", "close", "made_at"])


def predicted_price_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions merged into an empty predicted-price table; returns the table."""
    path = f"{new_run_dir(spark, 'predicted_price')}/predicted_price"
    S.upsert_predictions(spark, read_table(spark, tables_dir, "price_predictions"), path)
    return S.read_predictions(spark, path)


def next_day_price_forecast(spark: SparkSession, tables_dir: str,
                            half_life_days: float = 20.0) -> DataFrame:
    """Forecast every symbol's next bar and hold it in the predicted-price table."""
    bars = bar_table_scan(spark, table_path(tables_dir, "bar_store"))
    forecasts = FC.next_day_forecast(bars, latest_day(bars), half_life_days)
    path = f"{new_run_dir(spark, 'forecast')}/predicted_price"
    S.upsert_predictions(spark, forecasts, path)
    return S.read_predictions(spark, path)
