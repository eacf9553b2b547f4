"""Bar and tick messages: bytes to text, text to fields, fields to typed rows
and JSON documents, and typed rows back to message text.

A message line is split once with ``split(line, ',', -1)`` and fields are
taken by position with ``get``, which yields NULL past the end, so bad
lines never raise. Every step is a built-in expression and works the same
on a batch or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bars as B
from ..functions import text as T
from ..schemas import (
    BAR_KEY, BAR_MESSAGE_FIELDS, BAR_PRICE_FIELDS, BAR_VALUES, TICK_DOUBLE_FIELDS, TICK_FIELDS,
)
from .keyed import latest_per_key

__all__ = ["TICK_FIELDS", "decode_messages", "split_tick_messages", "type_ticks",
           "tick_documents", "valid_tick_documents",
           "tick_documents_untyped", "numeric_or_zero",
           "encode_bar_messages", "parse_bar_lines", "encode_tick_messages"]

COORDS = ["partition", "offset"]


def _coords(df: DataFrame) -> list[str]:
    return [c for c in COORDS if c in df.columns]


def decode_messages(messages: DataFrame) -> DataFrame:
    """``line``: the message value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return messages.select(*_coords(messages), T.decode_utf8("value").alias("line"))


def split_fields(line: Column, names: list[str]) -> list[Column]:
    """Positional comma split: NULL past the end, extra fields ignored."""
    parts = F.split(line, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(names)]


def field_count(line: Column) -> Column:
    return F.size(F.split(line, ",", -1))


def split_tick_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ten text fields per tick message, untrimmed."""
    lines = messages if "line" in messages.columns else decode_messages(messages)
    return lines.select(*_coords(lines), *split_fields(F.col("line"), TICK_FIELDS),
                        *(keep or []))


def type_ticks(fields: DataFrame, compat: bool = False,
               keep: list[str] | None = None) -> DataFrame:
    """Typed tick values plus ``hl_raw`` and ``is_valid``.

    A message is valid when all ten fields exist and price, volume, cp,
    rcp, ba, sa and pcp cast ('nan' casts, to NULL). ``hl`` reads boolean
    words; ``compat=True`` uses plain truthiness of the text instead.
    ``hl`` never affects validity. Columns named in ``keep`` are carried along.
    """
    typed = {name: T.parse_double(name).alias(name) for name in TICK_DOUBLE_FIELDS}
    typed["volume"] = T.parse_long("volume").alias("volume")
    hl = T.truthy("hl") if compat else T.parse_bool("hl")
    checks = [F.col("time").isNotNull(), F.col("symbol").isNotNull(), T.long_casts("volume")]
    checks += [T.double_casts(name) for name in TICK_DOUBLE_FIELDS]
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    cols = [F.col("symbol"), typed["price"], typed["volume"], typed["cp"], typed["rcp"],
            typed["ba"], typed["sa"], hl.alias("hl"), F.col("hl").alias("hl_raw"),
            typed["pcp"], F.col("time"), F.coalesce(valid, F.lit(False)).alias("is_valid")]
    return fields.select(*_coords(fields), *cols, *(keep or []))


def tick_struct() -> Column:
    return F.struct(*[F.col(name) for name in TICK_FIELDS])


def tick_doc() -> Column:
    """The flat JSON document of a typed tick; NULLs written as ``null``."""
    return F.to_json(tick_struct(), {"ignoreNullFields": "false"})


def tick_documents(typed: DataFrame) -> DataFrame:
    """One flat JSON document per valid tick; NULLs written as ``null``."""
    return typed.where(F.col("is_valid")).select(*_coords(typed), tick_doc().alias("doc"))


def valid_tick_documents(messages: DataFrame) -> DataFrame:
    """``tick_documents`` of raw messages in one flatMap-style pass.

    Each message yields a one-element array when valid and none otherwise,
    and ``inline`` emits the elements. Unlike a filter, which Spark would
    push below the typing projection and evaluate field by field a second
    time, this shares one evaluation of the split and typed values.
    """
    typed = type_ticks(split_tick_messages(messages))
    row = F.struct(*[F.col(c) for c in _coords(typed)], tick_doc().alias("doc"))
    return typed.select(F.inline(F.when(F.col("is_valid"), F.array(row))))


def tick_documents_untyped(fields: DataFrame) -> DataFrame:
    """One JSON document per message with every field as its raw text."""
    doc = F.to_json(tick_struct(), {"ignoreNullFields": "false"})
    return fields.select(*_coords(fields), doc.alias("doc"))


def numeric_or_zero(fields: DataFrame, field: str = "price") -> DataFrame:
    """The field's finite numeric value, or 0.0 when missing or not a number."""
    return fields.select(*_coords(fields),
                         T.parse_finite_or_zero(field).alias(f"{field}_or_zero"))


# ---- bar messages --------------------------------------------------------

def encode_bar_messages(bars: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``value``: the bar as ``symbol,open,high,low,close,volume,trading_date``.

    Numbers are written so that they parse back to the same double, the
    date as ISO-8601 UTC text, and a NULL as an empty slot. ``keep`` names
    the columns returned next to ``value`` (default: the bar key).
    """
    fields = [F.col("symbol")] + [T.number_text(name) for name in BAR_PRICE_FIELDS]
    fields.append(B.utc_text("trading_date"))
    value = F.encode(T.join_fields(fields), "UTF-8")
    return bars.select(*(keep if keep is not None else ["symbol", "trading_date"]),
                       value.alias("value"))


def parse_bar_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Bar values of text lines in message field order, with ``is_bar``.

    A line is a bar when it has exactly seven comma-separated fields, a
    non-empty symbol, an ISO-8601 trading date and five fields that read
    as numbers or 'nan' (which becomes NULL). Fields are trimmed.
    """
    line = F.col(line_col)
    raw = {name: T.trimmed(c) for name, c in
           zip(BAR_MESSAGE_FIELDS, [F.get(F.split(line, ",", -1), i)
                                    for i in range(len(BAR_MESSAGE_FIELDS))])}
    ts = T.parse_iso_timestamp(raw["trading_date"])
    ok = (field_count(line) == 7) & (F.length(raw["symbol"]) > 0) & ts.isNotNull()
    for name in BAR_PRICE_FIELDS:
        ok = ok & T.double_casts(raw[name])
    values = [raw["symbol"].alias("symbol"), ts.alias("trading_date")]
    values += [T.parse_double(raw[name]).alias(name) for name in ["high", "low", "open", "close",
                                                                     "volume"]]
    return lines.select("*", *values, F.coalesce(ok, F.lit(False)).alias("is_bar"))


# What ranks the messages of a topic, the latest last.
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def message_bars(messages: DataFrame) -> DataFrame:
    """Bar-topic messages as typed bars with ``is_bar``; ``line`` is kept for the others."""
    lines = messages.select("partition", "offset", "timestamp", T.decode_utf8("value").alias("line"))
    return parse_bar_lines(lines).withColumn("line", F.when(~F.col("is_bar"), F.col("line")))


def latest_message_bars(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One bar per key: the latest message's, then the greater partition's, then offset's."""
    return latest_per_key(parsed.where(F.col("is_bar")), BAR_KEY, MESSAGE_ORDER, [*BAR_VALUES, *(keep or [])])


# ---- tick messages -------------------------------------------------------

def hl_text(hl: Column, hl_raw: Column | None = None) -> Column:
    """Message text of ``hl``: True/False for booleans, the raw number otherwise."""
    as_bool = F.when(hl, F.lit("True")).when(~hl, F.lit("False"))
    if hl_raw is None:
        return as_bool
    # Text or a list could hold a comma, which would shift the fields after it.
    return F.coalesce(as_bool, F.when(T.is_number(hl_raw), hl_raw))


def encode_tick_messages(ticks: DataFrame, keep: list[str] | None = None,
                         numeric_hl: bool = False) -> DataFrame:
    """``value``: the tick as ten comma-separated fields, NULLs as empty slots.

    ``hl`` is written True or False; with ``numeric_hl=True`` a numeric
    ``hl_raw`` is written as its number, as the quote feed sends it.
    """
    hl_raw = F.col("hl_raw") if numeric_hl and "hl_raw" in ticks.columns else None
    fields = [F.col("symbol")] + [T.number_text(name) for name in ["price", "volume", "cp",
                                                                   "rcp", "ba", "sa"]]
    fields += [hl_text(F.col("hl"), hl_raw), T.number_text("pcp"), F.col("time")]
    value = F.encode(T.join_fields(fields), "UTF-8")
    return ticks.select(*(keep or []), value.alias("value"))
