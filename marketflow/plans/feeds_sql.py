"""Reference SQL (DuckDB) for the feed jobs in ``feeds.py``.

Request builders default to the current UTC date, as the jobs do.
"""

from .parsing_sql import iso_ts, outcome

SYMBOL_UNIVERSE_SQL = r"""SELECT DISTINCT symbol FROM (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS symbol FROM ticker_lines)
WHERE symbol <> ''"""

_TODAY = "CAST(timezone('UTC', now()) AS DATE)"

DAILY_REQUESTS_SQL = f"""WITH s AS ({SYMBOL_UNIVERSE_SQL})
SELECT symbol,
  CAST(epoch(CAST({_TODAY} - INTERVAL 4 DAY AS TIMESTAMP)) AS BIGINT) AS from_epoch,
  CAST(epoch(CAST({_TODAY} AS TIMESTAMP)) AS BIGINT) AS to_epoch
FROM s"""

INTRADAY_REQUESTS_SQL = f"""WITH s AS ({SYMBOL_UNIVERSE_SQL})
SELECT symbol, CAST(0 AS INTEGER) AS page, CAST(1 AS INTEGER) AS size,
  CAST(CASE WHEN isodow({_TODAY}) >= 6 THEN -1 END AS INTEGER) AS head_index
FROM s"""

TRIAGE_RESPONSES_SQL = f"""SELECT request_id, symbol, status, {outcome()} AS outcome
FROM daily_responses"""


def _elements(table: str) -> str:
    return f"""ok AS (SELECT * FROM (SELECT *, {outcome()} AS outcome FROM {table})
          WHERE outcome = 'ok'),
idx AS (SELECT request_id, symbol, body,
               unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i FROM ok),
el AS (SELECT request_id, symbol, CAST(i AS INTEGER) AS pos,
              json_extract(body, '$.data[' || i || ']') AS e FROM idx)"""


NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _path_ci(key: str) -> str:
    found = f"list_filter(json_keys(e), lambda k: lower(k) = '{key}')[1]"
    return f"'$.\"' || {found} || '\"'"


def _num_ci(key: str) -> str:
    """An element's JSON number under ``key`` in any case, as DOUBLE."""
    p = _path_ci(key)
    return (f"(CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, {p}) IN {NUMERIC_TYPES} "
            f"THEN CAST(json_extract_string(e, {p}) AS DOUBLE) END)")


def _text_ci(key: str) -> str:
    p = _path_ci(key)
    return (f"(CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, {p}) = 'VARCHAR' "
            f"THEN json_extract_string(e, {p}) END)")


FLATTEN_DAILY_RESPONSES_SQL = f"""WITH {_elements('daily_responses')}
SELECT request_id, symbol, pos, {_num_ci('open')} AS open, {_num_ci('high')} AS high,
  {_num_ci('low')} AS low, {_num_ci('close')} AS close, {_num_ci('volume')} AS volume,
  {iso_ts(_text_ci('tradingdate'))} AS trading_date
FROM el"""

FIRST_RECORD_PER_RESPONSE_SQL = f"SELECT * FROM ({FLATTEN_DAILY_RESPONSES_SQL}) WHERE pos = 0"


def _key(name: str) -> str:
    return f"(CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.\"{name}\"') END)"


def _typed(name: str, types: str, cast: str) -> str:
    path = f"'$.\"{name}\"'"
    return (f"(CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, {path}) IN {types} "
            f"THEN TRY_CAST(json_extract_string(e, {path}) AS {cast}) END)")


FLATTEN_INTRADAY_RESPONSES_SQL = f"""WITH {_elements('intraday_responses')}
SELECT request_id, symbol, pos, {_typed('p', NUMERIC_TYPES, 'DOUBLE')} AS price,
  {_typed('v', "('BIGINT', 'UBIGINT')", 'BIGINT')} AS volume,
  {_typed('cp', NUMERIC_TYPES, 'DOUBLE')} AS cp, {_typed('rcp', NUMERIC_TYPES, 'DOUBLE')} AS rcp,
  {_typed('ba', NUMERIC_TYPES, 'DOUBLE')} AS ba, {_typed('sa', NUMERIC_TYPES, 'DOUBLE')} AS sa,
  {_typed('hl', "('BOOLEAN')", 'BOOLEAN')} AS hl,
  CASE WHEN {_key('hl')} IS NOT NULL THEN CAST(json_extract(e, '$."hl"') AS VARCHAR) END AS hl_raw, {_typed('pcp', NUMERIC_TYPES, 'DOUBLE')} AS pcp, {_key('t')} AS time
FROM el"""

RESPONSE_OUTCOME_SUMMARY_SQL = f"""WITH r AS (
  SELECT 'daily' AS feed, symbol, attempts, {outcome()} AS outcome FROM daily_responses
  UNION ALL
  SELECT 'intraday', symbol, attempts, {outcome()} FROM intraday_responses)
SELECT feed, outcome, count(*) AS requests, CAST(sum(attempts) AS BIGINT) AS attempts,
  count(DISTINCT symbol) AS symbols
FROM r GROUP BY feed, outcome"""
