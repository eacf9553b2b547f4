"""Reference SQL (DuckDB) for the report jobs in ``reports.py``.

Each constant states what its job returns over a view named ``bar_store``,
with the same defaults: the latest UTC day, and that day's most traded
symbol. The tests run both and compare.
"""

BARS = """clean AS (
  SELECT symbol, trading_date, high, low, open, close, volume,
         CAST(timezone('UTC', trading_date) AS DATE) AS day,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS o,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS c,
         CASE WHEN isfinite(volume) OR isinf(volume) THEN volume END AS vol,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS hi,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS lo
  FROM bar_store),
bars AS (
  SELECT *, CASE WHEN o = 0 THEN NULL ELSE (c - o) / o * 100 END AS change FROM clean),
report_day AS (SELECT max(day) AS d FROM bars),
report_ticker AS (
  SELECT symbol AS t FROM bars WHERE day = (SELECT d FROM report_day)
  ORDER BY vol DESC NULLS LAST, symbol, trading_date LIMIT 1),
day_bars AS (SELECT * FROM bars WHERE day = (SELECT d FROM report_day)),
ticker_bars AS (SELECT * FROM bars WHERE symbol = (SELECT t FROM report_ticker))"""

BAR_COLS = "symbol, trading_date, high, low, open, close, volume"


def _ranked(order: str, source: str = "day_bars", n: int = 10) -> str:
    return (f"WITH {BARS} SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, "
            f"{BAR_COLS}, change FROM {source} QUALIFY rank <= {n}")


TOP_GAINERS_SQL = _ranked("change DESC NULLS LAST, symbol, trading_date")
TOP_LOSERS_SQL = _ranked("change ASC NULLS LAST, symbol, trading_date")
TOP_LOSERS_NULLS_FIRST_SQL = _ranked("change ASC NULLS FIRST, symbol, trading_date")
TOP_VOLUME_SQL = _ranked("vol DESC NULLS LAST, symbol, trading_date")
HISTORY_SQL = _ranked("trading_date DESC", "ticker_bars")

STATISTIC_SQL = f"""WITH {BARS},
boards AS (
  SELECT 'gainers' AS board, -change AS k, * FROM day_bars
  UNION ALL SELECT 'losers', change, * FROM day_bars
  UNION ALL SELECT 'volume', -vol, * FROM day_bars)
SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY k ASC NULLS LAST,
       symbol, trading_date) AS INTEGER) AS rank, {BAR_COLS}, change
FROM boards QUALIFY rank <= 10"""

TOP_TRANSACTION_VALUE_SQL = f"""WITH {BARS}
SELECT CAST(row_number() OVER (ORDER BY vol * c
       DESC NULLS LAST, symbol, trading_date) AS INTEGER) AS rank, symbol,
       vol * c AS transaction_value
FROM day_bars QUALIFY rank <= 10"""

MOST_STABLE_STOCKS_SQL = f"""WITH {BARS}
SELECT CAST(row_number() OVER (ORDER BY hi - lo ASC NULLS LAST, symbol, trading_date)
       AS INTEGER) AS rank, symbol, hi - lo AS price_range
FROM day_bars QUALIFY rank <= 10"""

DAILY_EXTREMES_SQL = f"""WITH {BARS}
SELECT * FROM (
  SELECT 'high' AS kind, symbol, hi AS price FROM day_bars WHERE hi IS NOT NULL
  ORDER BY hi DESC, symbol, trading_date LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'low' AS kind, symbol, lo AS price FROM day_bars WHERE lo IS NOT NULL
  ORDER BY lo ASC, symbol, trading_date LIMIT 1)"""

STATUS = ("CASE WHEN change > 0 THEN 'increase' WHEN change < 0 THEN 'decrease' "
          "ELSE 'unchanged' END")

PRICE_CHANGE_SUMMARY_SQL = f"""WITH {BARS}
SELECT {STATUS} AS status, count(*) AS count FROM day_bars GROUP BY 1"""

AVERAGE_CHANGE_SQL = f"WITH {BARS} SELECT avg(change) AS avg_change FROM day_bars"

AVERAGE_VOLUME_SQL = f"WITH {BARS} SELECT symbol, avg(vol) AS avg_volume FROM bars GROUP BY symbol"

UNUSUAL_VOLUME_SQL = f"""WITH {BARS},
averages AS (SELECT symbol, avg(vol) AS avg_volume FROM bars GROUP BY symbol)
SELECT d.symbol, d.trading_date, d.volume, a.avg_volume, d.vol / a.avg_volume AS volume_ratio
FROM day_bars d JOIN averages a USING (symbol)
WHERE a.avg_volume <> 0 AND d.vol / a.avg_volume > 2.0"""

FILTER_TRADING_DAY_SQL = f"WITH {BARS} SELECT {BAR_COLS} FROM day_bars"
FILTER_SYMBOL_SQL = f"WITH {BARS} SELECT {BAR_COLS} FROM ticker_bars"

TIME_SERIES_WEEK_SQL = f"""WITH {BARS}
SELECT CAST(isoyear(day) AS INTEGER) AS year, CAST(weekofyear(day) AS INTEGER) AS week,
       avg(change) AS avg_change FROM ticker_bars GROUP BY 1, 2"""

TIME_SERIES_WEEK_MERGED_YEARS_SQL = f"""WITH {BARS}
SELECT CAST(weekofyear(day) AS INTEGER) AS week, avg(change) AS avg_change
FROM ticker_bars GROUP BY 1"""

TIME_SERIES_MONTH_SQL = f"""WITH {BARS}
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       avg(change) AS avg_change FROM ticker_bars GROUP BY 1, 2"""

TIME_SERIES_YEAR_SQL = f"""WITH {BARS}
SELECT CAST(year(day) AS INTEGER) AS year, avg(change) AS avg_change
FROM ticker_bars GROUP BY 1"""

BAR_TABLE_SCAN_SQL = f"SELECT {BAR_COLS} FROM bar_store"
PERCENT_CHANGE_SQL = f"WITH {BARS} SELECT symbol, trading_date, change FROM bars"
TRANSACTION_VALUE_SQL = f"""WITH {BARS}
SELECT symbol, trading_date, vol * c
       AS transaction_value FROM bars"""
PRICE_RANGE_SQL = f"WITH {BARS} SELECT symbol, trading_date, hi - lo AS price_range FROM bars"
CHANGE_STATUS_SQL = f"WITH {BARS} SELECT symbol, trading_date, {STATUS} AS status FROM bars"

BREADTH_HISTORY_SQL = f"""WITH {BARS}
SELECT day, {STATUS} AS status, count(*) AS count FROM bars GROUP BY 1, 2"""

AVERAGE_CHANGE_HISTORY_SQL = f"""WITH {BARS}
SELECT day, count(*) AS bars, avg(change) AS avg_change FROM bars GROUP BY day"""

LEADERS_HISTORY_SQL = f"""WITH {BARS},
boards AS (
  SELECT 'gainers' AS board, -change AS k, change AS value, * FROM bars
  UNION ALL SELECT 'losers', change, change, * FROM bars
  UNION ALL SELECT 'volume', -vol, vol, * FROM bars)
SELECT day, board, CAST(row_number() OVER (PARTITION BY day, board ORDER BY k ASC NULLS LAST,
       symbol, trading_date) AS INTEGER) AS rank, symbol, trading_date, value
FROM boards QUALIFY rank <= 10"""

EXTREMES_HISTORY_SQL = f"""WITH {BARS}
SELECT day, 'high' AS kind, symbol, hi AS price FROM bars WHERE hi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day ORDER BY hi DESC, symbol, trading_date) = 1
UNION ALL
SELECT day, 'low' AS kind, symbol, lo AS price FROM bars WHERE lo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day ORDER BY lo ASC, symbol, trading_date) = 1"""

UNUSUAL_VOLUME_HISTORY_SQL = f"""WITH {BARS},
averages AS (SELECT symbol, avg(vol) AS avg_volume FROM bars GROUP BY symbol)
SELECT b.day, b.symbol, b.trading_date, b.volume, a.avg_volume,
       b.vol / a.avg_volume AS volume_ratio
FROM bars b JOIN averages a USING (symbol)
WHERE a.avg_volume <> 0 AND b.vol / a.avg_volume > 2.0"""

LATEST_BARS_ALL_SYMBOLS_SQL = f"""WITH {BARS}
SELECT CAST(row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS INTEGER)
       AS rank, {BAR_COLS}, change
FROM bars QUALIFY rank <= 10"""

PERIOD_TRENDS_ALL_SYMBOLS_SQL = f"""WITH {BARS}
SELECT symbol, 'week' AS period, CAST(isoyear(day) AS INTEGER) AS year,
       CAST(weekofyear(day) AS INTEGER) AS number, count(*) AS bars, avg(change) AS avg_change
FROM bars GROUP BY 1, 2, 3, 4
UNION ALL
SELECT symbol, 'month', CAST(year(day) AS INTEGER), CAST(month(day) AS INTEGER), count(*),
       avg(change) FROM bars GROUP BY 1, 2, 3, 4
UNION ALL
SELECT symbol, 'year', CAST(year(day) AS INTEGER), CAST(NULL AS INTEGER), count(*),
       avg(change) FROM bars GROUP BY 1, 2, 3, 4"""

BAR_QUALITY_SUMMARY_SQL = f"""WITH {BARS},
per_day AS (
  SELECT symbol, day, count(*) AS bars,
    sum(CASE WHEN o IS NULL OR hi IS NULL OR lo IS NULL OR c IS NULL THEN 1 ELSE 0 END)
      AS missing_price,
    sum(CASE WHEN vol IS NULL THEN 1 ELSE 0 END) AS missing_volume,
    sum(CASE WHEN o = 0 THEN 1 ELSE 0 END) AS zero_open,
    sum(CASE WHEN hi < lo THEN 1 ELSE 0 END) AS high_below_low,
    sum(CASE WHEN vol = 0 AND hi = lo THEN 1 ELSE 0 END) AS untraded
  FROM bars GROUP BY symbol, day)
SELECT symbol, CAST(sum(bars) AS BIGINT) AS bars, min(day) AS first_day, max(day) AS last_day,
  CAST(sum(missing_price) AS BIGINT) AS missing_price,
  CAST(sum(missing_volume) AS BIGINT) AS missing_volume,
  CAST(sum(zero_open) AS BIGINT) AS zero_open,
  CAST(sum(high_below_low) AS BIGINT) AS high_below_low,
  CAST(sum(untraded) AS BIGINT) AS untraded,
  CAST(sum(CASE WHEN bars > 1 THEN bars ELSE 0 END) AS BIGINT) AS shared_day_bars
FROM per_day GROUP BY symbol"""

MARKET_DAY_REPORT_SQL = f"""WITH {BARS},
boards AS (
  SELECT 'gainers' AS board, -change AS k, change AS value, 'change' AS metric, * FROM day_bars
  UNION ALL SELECT 'losers', change, change, 'change', * FROM day_bars
  UNION ALL SELECT 'volume', -vol, vol, 'volume', * FROM day_bars),
ranked_boards AS (
  SELECT board AS section, CAST(row_number() OVER (PARTITION BY board ORDER BY k ASC NULLS LAST,
         symbol, trading_date) AS INTEGER) AS rank, symbol, trading_date, metric, value
  FROM boards QUALIFY rank <= 10),
traded AS (
  SELECT 'transaction_value' AS section, CAST(row_number() OVER (ORDER BY vol * c DESC NULLS LAST,
         symbol, trading_date) AS INTEGER) AS rank, symbol, CAST(NULL AS TIMESTAMPTZ) AS trading_date,
         'transaction_value' AS metric, vol * c AS value
  FROM day_bars QUALIFY rank <= 10),
stable AS (
  SELECT 'most_stable' AS section, CAST(row_number() OVER (ORDER BY hi - lo ASC NULLS LAST,
         symbol, trading_date) AS INTEGER) AS rank, symbol, CAST(NULL AS TIMESTAMPTZ),
         'price_range', hi - lo
  FROM day_bars QUALIFY rank <= 10),
extremes AS (
  SELECT * FROM (SELECT 'extremes', CAST(NULL AS INTEGER), symbol, CAST(NULL AS TIMESTAMPTZ),
                 'high', hi FROM day_bars WHERE hi IS NOT NULL
                 ORDER BY hi DESC, symbol, trading_date LIMIT 1)
  UNION ALL
  SELECT * FROM (SELECT 'extremes', CAST(NULL AS INTEGER), symbol, CAST(NULL AS TIMESTAMPTZ),
                 'low', lo FROM day_bars WHERE lo IS NOT NULL
                 ORDER BY lo ASC, symbol, trading_date LIMIT 1)),
breadth AS (
  SELECT 'breadth', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ),
         {STATUS}, CAST(count(*) AS DOUBLE) FROM day_bars GROUP BY 5),
mean AS (
  SELECT 'average_change', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR),
         CAST(NULL AS TIMESTAMPTZ), 'avg_change', avg(change) FROM day_bars),
averages AS (SELECT symbol, avg(vol) AS avg_volume FROM bars GROUP BY symbol),
unusual AS (
  SELECT 'unusual_volume', CAST(NULL AS INTEGER), d.symbol, d.trading_date, 'volume_ratio',
         d.vol / a.avg_volume
  FROM day_bars d JOIN averages a USING (symbol)
  WHERE a.avg_volume <> 0 AND d.vol / a.avg_volume > 2.0)
SELECT * FROM ranked_boards UNION ALL SELECT * FROM traded UNION ALL SELECT * FROM stable
UNION ALL SELECT * FROM extremes UNION ALL SELECT * FROM breadth UNION ALL SELECT * FROM mean
UNION ALL SELECT * FROM unusual"""

SYMBOL_RISK_PROFILE_SQL = """WITH closes AS (
  SELECT symbol, CAST(timezone('UTC', trading_date) AS DATE) AS day, arg_max(close, trading_date) AS close
  FROM bar_store WHERE close > 0 AND NOT isnan(close) GROUP BY ALL),
returns AS (
  SELECT *, close / lag(close) OVER w - 1 AS change, 1 - close / max(close) OVER w AS fall
  FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY day)),
market AS (SELECT day, avg(change) AS market FROM returns GROUP BY day)
SELECT symbol, count(change) AS returns, arg_max(close, day) / arg_min(close, day) - 1 AS total_return,
  stddev_samp(change) AS volatility, max(fall) AS max_drawdown,
  covar_samp(change, market) / nullif(var_samp(market) FILTER (WHERE change IS NOT NULL), 0) AS beta
FROM returns JOIN market USING (day) GROUP BY symbol"""
