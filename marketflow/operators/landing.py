"""Landing CSV files: header-aware scan into text fields, then typed bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..schemas import BAR_MESSAGE_FIELDS, BAR_PRICE_FIELDS, LANDING_HEADER
from .messages import field_count

SCAN_COLUMNS = ["path", "line_no", "flush_epoch", *BAR_MESSAGE_FIELDS]
TABLE_VALUE_ORDER = ["high", "low", "open", "close", "volume"]


def flush_epoch(path: str = "path") -> Column:
    """The integer after the last '.' of the file name (its flush time)."""
    name = F.substring_index(F.col(path), "/", -1)
    return F.substring_index(name, ".", -1).try_cast("bigint")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Data lines of landing files with their seven trimmed text fields.

    ``lines`` has ``path, line_no, line``. Blank and header lines are
    dropped; ``n_fields``, the raw field count, is kept for validation.
    """
    line = F.col("line")
    data = lines.where((T.trimmed(line) != "") & (T.trimmed(line) != F.lit(LANDING_HEADER)))
    parts = F.split(line, ",", -1)
    fields = [T.trimmed(F.get(parts, i)).alias(name) for i, name in enumerate(BAR_MESSAGE_FIELDS)]
    return data.select("path", "line_no", flush_epoch().alias("flush_epoch"), *fields,
                       field_count(line).alias("n_fields"))


def landing_csv_scan(lines: DataFrame) -> DataFrame:
    """Raw text bar rows tagged with file path, line number and flush epoch."""
    return scan_lines(lines).select(*SCAN_COLUMNS)


def _typed() -> list[Column]:
    cols = [T.empty_to_null("symbol").alias("symbol"),
            T.parse_iso_timestamp("trading_date").alias("trading_date")]
    return cols + [T.parse_double(name).alias(name) for name in TABLE_VALUE_ORDER]


def normalize_bars(scanned: DataFrame) -> DataFrame:
    """Landing text fields renamed and typed as bar table columns.

    Fields map by name. Empty symbols become NULL; dates read as ISO-8601
    (UTC when no zone is given); numbers read as decimal or exponent text,
    anything else ('nan', 'None', empty) is NULL.
    """
    return scanned.select(*_typed(), "path", "line_no", "flush_epoch")


def bar_line_ok() -> Column:
    """A scanned line is a bar: seven fields, a symbol, a date, five numbers or 'nan'."""
    ok = ((F.col("n_fields") == 7) & (F.length("symbol") > 0)
          & T.parse_iso_timestamp("trading_date").isNotNull())
    for name in BAR_PRICE_FIELDS:
        ok = ok & T.double_casts(name)
    return F.coalesce(ok, F.lit(False))


def landing_bars(lines: DataFrame) -> DataFrame:
    """Typed bars of landing lines, with ``is_bar`` marking the valid ones."""
    scanned = scan_lines(lines).withColumn("is_bar", bar_line_ok())
    return scanned.select(*_typed(), "path", "line_no", "flush_epoch", "is_bar")
