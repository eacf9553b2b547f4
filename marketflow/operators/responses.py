"""Quote-feed steps: symbol universe, request rows, response triage and
flattening of response bodies into bars and ticks.

Bodies are parsed with Spark's JSON functions. Element keys of daily bars
match in any case, so each element is read as a map of VARIANT values and
looked up case-insensitively, keeping each value's JSON type; intraday
elements have exact keys and are read into a typed struct. Either way a
malformed value is NULL without nulling its neighbours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bars as B
from ..functions import text as T
from .messages import encode_bar_messages, encode_tick_messages

SECONDS_PER_DAY = 86_400
OUTCOMES = ["rate_limited", "http_error", "bad_json", "no_data", "empty", "ok"]


def symbol_universe(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct symbols of a ticker list: lines trimmed of white space, blanks dropped.

    Case is kept, so 'abc' and 'ABC' are two symbols.
    """
    sym = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    return lines.select(sym.alias("symbol")).where(F.col("symbol") != "").distinct()


def _epoch_of(day: dt.date) -> int:
    return (B.as_date(day) - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def daily_requests(symbols: DataFrame, as_of: str | dt.date, lookback_days: int = 4) -> DataFrame:
    """One fetch window per symbol: UTC midnight of ``as_of - lookback_days`` to ``as_of``."""
    to_epoch = _epoch_of(as_of)
    from_epoch = to_epoch - lookback_days * SECONDS_PER_DAY
    return symbols.select("symbol", F.lit(from_epoch).cast("bigint").alias("from_epoch"),
                          F.lit(to_epoch).cast("bigint").alias("to_epoch"))


def intraday_requests(symbols: DataFrame, as_of: str | dt.date, page: int = 0,
                      size: int = 1) -> DataFrame:
    """One page request per symbol; ``head_index`` is -1 on weekend runs, else NULL."""
    weekend = B.as_date(as_of).weekday() >= 5
    head = F.lit(-1 if weekend else None).cast("int")
    return symbols.select("symbol", F.lit(page).cast("int").alias("page"),
                          F.lit(size).cast("int").alias("size"), head.alias("head_index"))


def data_text(body: str | Column = "body") -> Column:
    return F.get_json_object(B.col_of(body), "$.data")


def outcome(status: str | Column = "status", body: str | Column = "body") -> Column:
    """First matching outcome: rate_limited, http_error, bad_json, no_data, empty, ok."""
    s, b = B.col_of(status), B.col_of(body)
    # Inside brackets, a body is one JSON value exactly if one element comes out.
    values = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    one_object = (F.try_variant_get(values, "$[1]", "variant").isNull()
                  & F.schema_of_variant(F.try_variant_get(values, "$[0]", "variant")).startswith("OBJECT"))
    data = F.schema_of_variant(F.try_variant_get(values, "$[0].data", "variant"))
    n = F.when(data.startswith("ARRAY"), F.json_array_length(data_text(b)))
    return (F.when(s == 429, F.lit("rate_limited"))
            .when(s.isNull() | (s != 200), F.lit("http_error"))
            .when(~F.coalesce(one_object, F.lit(False)), F.lit("bad_json"))
            .when(data.isNull() | (data == "VOID"), F.lit("no_data"))
            .when(n.isNull() | (n == 0), F.lit("empty"))
            .otherwise(F.lit("ok")))


def triage_responses(responses: DataFrame) -> DataFrame:
    """Each response with its ``outcome``; only 'ok' responses are usable."""
    return responses.withColumn("outcome", outcome())


def _elements(responses: DataFrame) -> DataFrame:
    """Usable responses exploded into ``pos`` and element JSON text."""
    ok = triage_responses(responses).where(F.col("outcome") == "ok")
    items = F.from_json(data_text(), "array<string>")
    return ok.select("*", F.posexplode(items).alias("pos", "element"))


def _lookup_ci(m: Column, key: str) -> Column:
    """Value of ``key`` in a map, matching the key in any case."""
    hits = F.filter(F.map_entries(m), lambda e: F.lower(e["key"]) == F.lit(key))
    return F.get(hits, 0)["value"]


NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_number(v: Column) -> Column:
    """A JSON number as DOUBLE; strings, booleans, null and the rest are NULL."""
    return F.when(F.schema_of_variant(v).rlike(NUMERIC_VARIANT),
                  F.try_variant_get(v, "$", "double"))


def _json_text(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def flatten_daily_responses(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed bar row per element of every usable daily response.

    ``symbol`` is the request's; ``pos`` is the element's 0-based position.
    Element keys match in any case; values keep their JSON type, so only
    JSON numbers become prices. Response columns named in ``keep`` are
    carried onto every element row.
    """
    el = _elements(responses).withColumn(
        "_m", F.from_json(F.col("element"), "map<string,variant>"))
    values = [_json_number(_lookup_ci(F.col("_m"), k)).alias(k)
              for k in ["open", "high", "low", "close", "volume"]]
    ts = T.parse_iso_timestamp(_json_text(_lookup_ci(F.col("_m"), "tradingdate")))
    return el.select("request_id", "symbol", F.col("pos").cast("int").alias("pos"), *values,
                     ts.alias("trading_date"), *(keep or []))


def first_record_per_response(flattened: DataFrame) -> DataFrame:
    """Only element 0 of each response, the one the daily feed publishes."""
    return flattened.where(F.col("pos") == 0)


def _json_whole(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).rlike("^(TINYINT|SMALLINT|INT|BIGINT)$"),
                  F.try_variant_get(v, "$", "bigint"))


def _json_boolean(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def flatten_intraday_responses(responses: DataFrame) -> DataFrame:
    """One typed tick row per element of every usable intraday response.

    Keys match exactly: ``p`` is price, ``v`` volume, ``t`` time. Values
    are read with their JSON types, so a string price, a fractional volume
    or a numeric ``hl`` is NULL without affecting the other fields;
    ``hl_raw`` keeps the JSON text of ``hl``, strings with their quotes.
    Numbers there are written plainly: ``1E2`` becomes ``100.0``.
    """
    el = _elements(responses).select(
        "request_id", "symbol", "pos",
        F.from_json(F.col("element"), "map<string,variant>").alias("_e"),
        F.from_json(F.col("element"), "struct<hl:string>")["hl"].alias("_hl"))
    e = F.col("_e")
    hl_raw = F.when(F.schema_of_variant(e["hl"]) == "STRING", F.to_json(e["hl"])).otherwise(F.col("_hl"))
    return el.select(
        "request_id", "symbol", F.col("pos").cast("int").alias("pos"),
        _json_number(e["p"]).alias("price"), _json_whole(e["v"]).alias("volume"),
        *[_json_number(e[k]).alias(k) for k in ["cp", "rcp", "ba", "sa"]],
        _json_boolean(e["hl"]).alias("hl"), hl_raw.alias("hl_raw"), _json_number(e["pcp"]).alias("pcp"),
        _json_text(e["t"]).alias("time"))


def response_outcome_summary(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Requests, attempts and distinct symbols per feed and outcome."""
    cols = ["symbol", "status", "attempts", "body"]
    both = (daily.select(F.lit("daily").alias("feed"), *cols)
            .unionByName(intraday.select(F.lit("intraday").alias("feed"), *cols)))
    return (triage_responses(both).groupBy("feed", "outcome")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.col("attempts").cast("bigint")).alias("attempts"),
                 F.countDistinct("symbol").alias("symbols")))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that are not usable, with their outcome."""
    return (triage_responses(responses).where(F.col("outcome") != "ok")
            .select("request_id", "symbol", "status", "attempts", "outcome"))


def daily_bar_messages(responses: DataFrame) -> DataFrame:
    """The daily feed's messages: each usable response's first bar as message text."""
    first = first_record_per_response(flatten_daily_responses(responses))
    return encode_bar_messages(first, keep=["request_id"])


def intraday_tick_messages(responses: DataFrame) -> DataFrame:
    """The intraday feed's messages: each usable response's first tick as message text."""
    first = flatten_intraday_responses(responses).where(F.col("pos") == 0)
    return encode_tick_messages(first, keep=["request_id"], numeric_hl=True)
