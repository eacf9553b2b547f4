"""Column expressions shared by the operators."""

from .bars import (
    change, change_status, no_nan, on_utc_day, price_range, transaction_value,
    utc_day, utc_text,
)
from .text import (
    decode_utf8, double_casts, join_fields, parse_bool, parse_double,
    parse_finite_or_zero, parse_iso_timestamp, parse_long, truthy,
)

__all__ = [
    "change", "change_status", "no_nan", "on_utc_day", "price_range",
    "transaction_value", "utc_day", "utc_text", "decode_utf8", "double_casts",
    "join_fields", "parse_bool", "parse_double", "parse_finite_or_zero",
    "parse_iso_timestamp", "parse_long", "truthy",
]
