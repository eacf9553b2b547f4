"""Reference SQL (DuckDB) for the message jobs in ``messages.py``."""

from ..schemas import TICK_FIELDS
from .feeds_sql import FLATTEN_INTRADAY_RESPONSES_SQL
from .parsing_sql import boolean, num, num_casts, whole

DECODE_MESSAGES_SQL = 'SELECT "partition", "offset", decode(value) AS line FROM tick_messages'

_SPLIT = ", ".join(f"p[{i + 1}] AS {name}" for i, name in enumerate(TICK_FIELDS))

FIELDS = f"""fields AS (
  SELECT "partition", "offset", {_SPLIT}
  FROM (SELECT "partition", "offset", string_split(decode(value), ',') AS p FROM tick_messages))"""

SPLIT_TICK_MESSAGES_SQL = f"WITH {FIELDS} SELECT * FROM fields"

_VALID = " AND ".join(
    ["time IS NOT NULL", "symbol IS NOT NULL", f"{whole('volume')} IS NOT NULL"]
    + [num_casts(f) for f in ["price", "cp", "rcp", "ba", "sa", "pcp"]])


def _typed(hl: str) -> str:
    return f"""WITH {FIELDS}
SELECT "partition", "offset", symbol, {num('price')} AS price, {whole('volume')} AS volume,
  {num('cp')} AS cp, {num('rcp')} AS rcp, {num('ba')} AS ba, {num('sa')} AS sa,
  {hl} AS hl, hl AS hl_raw, {num('pcp')} AS pcp, time, coalesce({_VALID}, false) AS is_valid
FROM fields"""


TYPE_TICKS_SQL = _typed(boolean("hl"))
TYPE_TICKS_TRUTHY_HL_SQL = _typed("coalesce(length(hl) > 0, false)")

NUMERIC_OR_ZERO_SQL = f"""WITH {FIELDS}
SELECT "partition", "offset",
  CASE WHEN isfinite({num('price')}) THEN {num('price')} ELSE 0.0 END AS price_or_zero
FROM fields"""

STREAM_INDEX_TICKS_SQL = f"""SELECT "partition", "offset", symbol, price, volume, cp, rcp, ba, sa,
  hl, pcp, time FROM ({TYPE_TICKS_SQL}) WHERE is_valid"""

TOPIC_SOURCE_SQL = """SELECT key, value, topic, "partition", "offset", timestamp, timestampType
FROM tick_messages"""

TOPIC_MIRROR_SQL = "SELECT CAST(NULL AS BLOB) AS key, value, 'mirror' AS topic FROM bar_messages"

LANDED_BAR_LINES_SQL = """SELECT CAST(timezone('UTC', timestamp) AS DATE) AS ingest_day,
  decode(value) AS line FROM bar_messages"""

TICK_FEED_SUMMARY_SQL = f"""WITH typed AS ({TYPE_TICKS_SQL}),
with_value AS (SELECT t.*, m.value FROM typed t JOIN tick_messages m USING ("partition", "offset"))
SELECT symbol, count(*) AS messages,
  CAST(sum(CASE WHEN is_valid THEN 1 ELSE 0 END) AS BIGINT) AS valid,
  CAST(sum(CASE WHEN is_valid THEN 0 ELSE 1 END) AS BIGINT) AS rejected,
  count(DISTINCT value) AS distinct_values,
  CAST(sum(CASE WHEN is_valid THEN volume END) AS BIGINT) AS volume,
  min(CASE WHEN is_valid THEN price END) AS low_price,
  max(CASE WHEN is_valid THEN price END) AS high_price
FROM with_value GROUP BY symbol"""

INTRADAY_TICK_HISTORY_SQL = f"""WITH typed AS ({TYPE_TICKS_SQL}),
sent AS (SELECT DISTINCT "partition", "offset", timestamp FROM tick_messages),
days AS (SELECT DISTINCT "partition", "offset", trade_date AS day FROM tick_dates),
ticks AS (SELECT typed.*, sent.timestamp, days.day FROM typed JOIN sent USING ("partition", "offset")
  LEFT JOIN days USING ("partition", "offset") WHERE is_valid)
SELECT symbol, day, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume,
  first(price ORDER BY time, timestamp, "partition", "offset") FILTER (WHERE price IS NOT NULL) AS first_price,
  last(price ORDER BY time, timestamp, "partition", "offset") FILTER (WHERE price IS NOT NULL) AS last_price,
  max(price) AS high_price, min(price) AS low_price
FROM ticks GROUP BY symbol, day"""

LIVE_QUOTE_BOARD_SQL = f"""WITH typed AS ({TYPE_TICKS_SQL}),
sent AS (SELECT t.*, m.timestamp FROM typed t JOIN tick_messages m USING ("partition", "offset")
         WHERE t.is_valid AND m.timestamp >= (SELECT max(timestamp) FROM tick_messages) - INTERVAL 24 HOURS),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) AS r
           FROM sent),
totals AS (SELECT symbol, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume, max(price) AS high, min(price) AS low
           FROM sent GROUP BY symbol)
SELECT r.symbol, r.price, r.cp, r.ba, r.sa, r.time, r.timestamp AS updated_at, t.ticks, t.volume, t.high, t.low
FROM ranked r JOIN totals t ON t.symbol = r.symbol WHERE r.r = 1"""

# A rate-limited call is tried again, five times in all.
INTRADAY_FEED_RUN_SQL = f"""WITH calls AS (
  SELECT *, coalesce(list_position([coalesce(r.status, 0) <> 429 FOR r IN replies[:5]], true),
                     CASE WHEN len(replies) < 5 THEN len(replies) + 1 ELSE 5 END) AS attempts
  FROM quote_requests WHERE feed = 'intraday'),
intraday_responses AS (
  SELECT request_id, symbol, replies[attempts].status AS status, replies[attempts].body AS body FROM calls),
flat AS ({FLATTEN_INTRADAY_RESPONSES_SQL})
SELECT symbol, price, volume, cp, rcp, ba, sa, coalesce(hl, {boolean("hl_raw")}) AS hl, pcp, coalesce(time, '') AS time
FROM flat WHERE pos = 0 AND price IS NOT NULL AND volume IS NOT NULL AND cp IS NOT NULL AND rcp IS NOT NULL
  AND ba IS NOT NULL AND sa IS NOT NULL AND pcp IS NOT NULL"""
