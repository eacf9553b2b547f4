"""Reference SQL (DuckDB) for the store jobs in ``store.py``."""

from ..schemas import (
    BAR_KEY, BAR_MESSAGE_FIELDS, BAR_VALUES, LANDING_HEADER, PREDICTION_COLUMNS,
)
from .feeds_sql import FLATTEN_DAILY_RESPONSES_SQL
from .parsing_sql import iso_ts, num, num_casts

_FIELDS = ", ".join(f"trim(p[{i + 1}]) AS {name}" for i, name in enumerate(BAR_MESSAGE_FIELDS))

SCANNED = f"""scanned AS (
  SELECT path, line_no,
    TRY_CAST(regexp_extract(path, '\\.([^./]*)$', 1) AS BIGINT) AS flush_epoch,
    {_FIELDS}, len(p) AS n_fields
  FROM (SELECT path, line_no, string_split(line, ',') AS p FROM landed_lines
        WHERE trim(line) <> '' AND trim(line) <> '{LANDING_HEADER}'))"""

LANDING_CSV_SCAN_SQL = f"""WITH {SCANNED}
SELECT path, line_no, flush_epoch, {", ".join(BAR_MESSAGE_FIELDS)} FROM scanned"""

_TYPED = (f"CASE WHEN symbol <> '' THEN symbol END AS symbol, "
          f"{iso_ts('trading_date')} AS trading_date, {num('high')} AS high, "
          f"{num('low')} AS low, {num('open')} AS open, {num('close')} AS close, "
          f"{num('volume')} AS volume")

NORMALIZE_BARS_SQL = f"""WITH {SCANNED}
SELECT {_TYPED}, path, line_no, flush_epoch FROM scanned"""

_IS_BAR = " AND ".join(["n_fields = 7", "length(symbol) > 0",
                        f"{iso_ts('trading_date')} IS NOT NULL"]
                       + [num_casts(f) for f in ["open", "high", "low", "close", "volume"]])

_MERGED = """SELECT symbol, trading_date, high, low, open, close, volume FROM bar_store s
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.symbol = s.symbol AND w.trading_date = s.trading_date)
UNION ALL
SELECT symbol, trading_date, high, low, open, close, volume FROM winners"""

LOAD_BARS_SQL = f"""WITH {SCANNED},
bars AS (SELECT {_TYPED}, flush_epoch FROM scanned WHERE coalesce({_IS_BAR}, false)),
winners AS (SELECT * FROM bars QUALIFY row_number() OVER (
  PARTITION BY symbol, trading_date ORDER BY flush_epoch DESC NULLS LAST,
  open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
  volume DESC NULLS LAST) = 1)
{_MERGED}"""

_MSG_FIELDS = ", ".join(f"trim(p[{i + 1}]) AS {name}" for i, name in enumerate(BAR_MESSAGE_FIELDS))

_MESSAGE_WINNERS = f"""msgs AS (
  SELECT "partition", "offset", timestamp, {_MSG_FIELDS}, len(p) AS n_fields
  FROM (SELECT *, string_split(decode(value), ',') AS p FROM bar_messages)),
bars AS (SELECT {_TYPED}, timestamp, "partition", "offset" FROM msgs
         WHERE coalesce({_IS_BAR}, false)),
winners AS (SELECT * FROM bars QUALIFY row_number() OVER (
  PARTITION BY symbol, trading_date ORDER BY timestamp DESC, "partition" DESC,
  "offset" DESC) = 1)"""

BAR_TABLE_UPSERT_SQL = f"WITH {_MESSAGE_WINNERS} {_MERGED}"

REFRESH_BARS_FROM_RESPONSES_SQL = f"""WITH flat AS ({FLATTEN_DAILY_RESPONSES_SQL}),
bars AS (SELECT f.*, r.fetched_at FROM flat f JOIN daily_responses r USING (request_id)
         WHERE f.trading_date IS NOT NULL),
winners AS (SELECT * FROM bars QUALIFY row_number() OVER (
  PARTITION BY symbol, trading_date ORDER BY fetched_at DESC, request_id DESC, pos ASC) = 1)
{_MERGED}"""

_LATEST = """SELECT symbol, high, low, open, close, made_at FROM price_predictions
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY made_at DESC NULLS LAST,
  high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST, close DESC NULLS LAST) = 1"""

LATEST_PER_KEY_SQL = _LATEST
PREDICTED_PRICE_UPSERT_SQL = f"SELECT symbol, high, low, open, close FROM ({_LATEST})"

NEXT_DAY_PRICE_FORECAST_SQL = """WITH clean AS (
  SELECT symbol, trading_date, CAST(timezone('UTC', trading_date) AS DATE) AS day,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS o,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS hi,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS lo,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS c
  FROM bar_store),
weighted AS (
  SELECT *, pow(0.5, datediff('day', day, (SELECT max(day) FROM clean)) / 20.0) AS w,
         CASE WHEN o > 0 THEN hi / o END AS up, CASE WHEN o > 0 THEN lo / o END AS down,
         CASE WHEN o > 0 THEN c / o END AS body
  FROM clean),
model AS (
  SELECT symbol, arg_max(c, trading_date) FILTER (WHERE c IS NOT NULL) AS last,
         coalesce(sum(w * up) / nullif(sum(CASE WHEN up IS NOT NULL THEN w END), 0), 1.0) AS up,
         coalesce(sum(w * down) / nullif(sum(CASE WHEN down IS NOT NULL THEN w END), 0), 1.0)
           AS down,
         coalesce(sum(w * body) / nullif(sum(CASE WHEN body IS NOT NULL THEN w END), 0), 1.0)
           AS body
  FROM weighted GROUP BY symbol)
SELECT symbol, greatest(last * up, last, last * body) AS high,
       least(last * down, last, last * body) AS low, last AS open, last * body AS close
FROM model"""


def _listed(table: str, columns: list[str], key: list[str]) -> str:
    types = {"symbol": "string", "trading_date": "timestamp"}
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS position, "
        f"'{types.get(c, 'double')}' AS type, {key.index(c) + 1 if c in key else 'NULL'} AS key_position, "
        f"count(*) AS rows, count({c}) AS filled FROM {table}" for i, c in enumerate(columns, start=1))


CREATE_TABLES_SQL = f"""WITH bars AS ({BAR_TABLE_UPSERT_SQL}), predictions AS ({PREDICTED_PRICE_UPSERT_SQL})
{_listed("bars", ["symbol", *BAR_VALUES, "trading_date"], BAR_KEY)} UNION ALL
{_listed("predictions", PREDICTION_COLUMNS, ["symbol"])}"""

NEW_BAR_VOLUME_ALERTS_SQL = f"""WITH {_MESSAGE_WINNERS}, merged AS ({_MERGED}),
averages AS (SELECT symbol, avg(CASE WHEN NOT isnan(volume) THEN volume END) AS avg_volume FROM merged GROUP BY symbol)
SELECT symbol, trading_date, volume, avg_volume, volume / avg_volume AS volume_ratio
FROM winners JOIN averages USING (symbol)
WHERE avg_volume <> 0 AND NOT isnan(volume) AND volume / avg_volume > 2.0"""

_LANDED_BARS = f"""{SCANNED}, landed AS (
  SELECT {_TYPED}, false AS sent, flush_epoch FROM scanned WHERE coalesce({_IS_BAR}, false))"""

ARCHIVE_TO_TABLE_SQL = f"""WITH {_MESSAGE_WINNERS.replace("winners AS", "topic AS")}, {_LANDED_BARS},
winners AS (
  SELECT * FROM (SELECT symbol, trading_date, high, low, open, close, volume, true AS sent, NULL AS flush_epoch FROM topic
                 UNION ALL BY NAME SELECT * FROM landed)
  QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY sent DESC, flush_epoch DESC NULLS LAST,
    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1)
{_MERGED}"""

DAILY_FEED_RUN_SQL = f"""WITH daily_responses AS (
  SELECT request_id, symbol, replies[1].status AS status, replies[1].body AS body FROM quote_requests WHERE feed = 'daily'),
flat AS ({FLATTEN_DAILY_RESPONSES_SQL}),
winners AS (
  SELECT * FROM flat
  WHERE pos = 0 AND trading_date IS NOT NULL AND trim(symbol) <> '' AND NOT contains(symbol, ',')
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY request_id DESC) = 1)
{_MERGED}"""
