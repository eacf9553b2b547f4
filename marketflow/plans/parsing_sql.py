"""DuckDB SQL fragments shared by the reference queries: the same strict
number, boolean and ISO-8601 rules as ``functions/text.py``."""

from ..functions.text import (
    DATE_ONLY_PATTERN, FALSE_WORDS, ISO_PATTERN, NAN_PATTERN, NUMBER_PATTERN, TRUE_WORDS,
    WHOLE_PATTERN, ZONE_PATTERN,
)


def num(x: str) -> str:
    """Decimal or exponent text as DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_matches({x}, '{NUMBER_PATTERN}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def num_casts(x: str) -> str:
    """The text is a number or 'nan'."""
    return (f"coalesce(regexp_matches({x}, '{NUMBER_PATTERN}') OR "
            f"regexp_matches({x}, '{NAN_PATTERN}'), false)")


def whole(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{WHOLE_PATTERN}') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def words(values: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in values)


def boolean(x: str) -> str:
    return (f"(CASE WHEN lower(trim({x})) IN ({words(TRUE_WORDS)}) THEN true "
            f"WHEN lower(trim({x})) IN ({words(FALSE_WORDS)}) THEN false END)")


def iso_ts(x: str) -> str:
    """ISO-8601 text as TIMESTAMPTZ; no zone means UTC, a date alone is midnight UTC."""
    s = f"trim({x})"
    zoned = (f"CASE WHEN regexp_matches({s}, '{DATE_ONLY_PATTERN}') THEN {s} || 'T00:00:00Z' "
             f"WHEN regexp_matches({s}, '{ZONE_PATTERN}') THEN {s} ELSE {s} || 'Z' END")
    return f"(CASE WHEN regexp_matches({s}, '{ISO_PATTERN}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END)"


def outcome(status: str = "status", body: str = "body") -> str:
    """The triage outcome of a response."""
    return f"""(CASE WHEN {status} = 429 THEN 'rate_limited'
  WHEN {status} IS NULL OR {status} <> 200 THEN 'http_error'
  WHEN {body} IS NULL OR NOT coalesce(json_valid({body}), false) THEN 'bad_json'
  WHEN json_type({body}) <> 'OBJECT' THEN 'bad_json'
  WHEN NOT list_contains(json_keys({body}), 'data') THEN 'no_data'
  WHEN json_type({body}, '$.data') = 'NULL' THEN 'no_data'
  WHEN json_type({body}, '$.data') <> 'ARRAY' THEN 'empty'
  WHEN json_array_length({body}, '$.data') = 0 THEN 'empty'
  ELSE 'ok' END)"""
