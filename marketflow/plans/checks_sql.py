"""Reference SQL (DuckDB) for the feed checks in ``checks.py``."""

from .feeds_sql import SYMBOL_UNIVERSE_SQL
from .messages_sql import INTRADAY_TICK_HISTORY_SQL, TYPE_TICKS_SQL
from .store_sql import BAR_TABLE_UPSERT_SQL

TICK_BAR_CHECK_SQL = f"""WITH current_bars AS ({BAR_TABLE_UPSERT_SQL}),
history AS (SELECT * FROM ({INTRADAY_TICK_HISTORY_SQL}) WHERE day IS NOT NULL),
daily AS (SELECT *, CAST(timezone('UTC', trading_date) AS DATE) AS day FROM current_bars
  WHERE CAST(timezone('UTC', trading_date) AS DATE) IN (SELECT day FROM history)
  QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY trading_date DESC) = 1),
days AS (SELECT DISTINCT "partition", "offset", trade_date AS day FROM tick_dates),
strays AS (SELECT t.symbol, d.day, count(*) AS n FROM ({TYPE_TICKS_SQL}) t
  JOIN days d USING ("partition", "offset") JOIN daily b ON b.symbol = t.symbol AND b.day = d.day
  WHERE t.is_valid AND ((NOT isnan(b.high) AND t.price > b.high) OR (NOT isnan(b.low) AND t.price < b.low))
  GROUP BY ALL)
SELECT symbol, day,
  CASE WHEN b.trading_date IS NULL THEN 'no_bar' WHEN h.ticks IS NULL THEN 'no_ticks' ELSE 'both' END AS status,
  coalesce(h.ticks, 0) AS ticks, coalesce(s.n, 0) AS outside, h.volume AS tick_volume,
  b.volume AS bar_volume, h.last_price, b.close
FROM history h FULL JOIN daily b USING (symbol, day) LEFT JOIN strays s USING (symbol, day)"""


def _error(price: str) -> str:
    return (f"avg(abs(p.{price} - b.{price}) / b.{price} * 100) FILTER (WHERE b.{price} > 0 "
            f"AND NOT isnan(b.{price}) AND NOT isnan(p.{price})) AS {price}_error")


PREDICTION_ACCURACY_SQL = f"""WITH current_bars AS ({BAR_TABLE_UPSERT_SQL}),
made AS (SELECT DISTINCT symbol, made_at, open, high, low, close FROM price_predictions)
SELECT p.symbol, count(*) AS predictions, count(b.trading_date) AS scored,
  {", ".join(_error(p) for p in ["open", "high", "low", "close"])}
FROM made p ASOF LEFT JOIN current_bars b ON p.symbol = b.symbol AND p.made_at < b.trading_date
GROUP BY p.symbol"""

# Every listed symbol against every market day; runs are found by their constant offset.
BACKFILL_REQUESTS_SQL = f"""WITH traded AS (
  SELECT DISTINCT symbol, CAST(timezone('UTC', trading_date + INTERVAL 7 HOUR) AS DATE) AS day
  FROM ({BAR_TABLE_UPSERT_SQL})),
market AS (SELECT day, row_number() OVER (ORDER BY day) AS number FROM (SELECT DISTINCT day FROM traded)),
started AS (SELECT symbol, min(day) AS first_day FROM traded GROUP BY symbol),
missed AS (SELECT u.symbol, m.day, m.number - row_number() OVER (PARTITION BY u.symbol ORDER BY m.day) AS run
  FROM ({SYMBOL_UNIVERSE_SQL}) u CROSS JOIN market m LEFT JOIN started s ON s.symbol = u.symbol
  WHERE (s.first_day IS NULL OR m.day > s.first_day)
    AND NOT EXISTS (SELECT 1 FROM traded t WHERE t.symbol = u.symbol AND t.day = m.day))
SELECT symbol, CAST(epoch(min(day)) AS BIGINT) AS from_epoch,
  CAST(epoch(max(day)) AS BIGINT) + 86400 AS to_epoch, count(*) AS missing_days
FROM missed GROUP BY symbol, run"""
