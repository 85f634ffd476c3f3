"""Reference SQL (DuckDB dialect) for the technical jobs, used to test them.

Each constant is a self-contained query over the raw tables registered as
views under their own names, and states what the job of the same name
returns.  Formulas keep the jobs' operation order so results agree to the
last bit where the arithmetic allows.
"""

# One bar per (symbol, date): the latest fetch wins; tied fetches are identical records.
BARS_SQL = """
SELECT symbol, date, open, high, low, close, volume FROM (
  SELECT stock_id AS symbol, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date,
         CAST(open AS DOUBLE) AS open, CAST("max" AS DOUBLE) AS high, CAST("min" AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close, CAST(Trading_Volume AS BIGINT) AS volume,
         row_number() OVER (PARTITION BY stock_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
                            ORDER BY fetched_at DESC) AS rn
  FROM stock_prices
  WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
) t WHERE rn = 1
"""

NORMALIZE_BARS_SQL = BARS_SQL

PRICE_CHANGES_SQL = f"""
WITH bars AS ({BARS_SQL}),
ch AS (SELECT symbol, date, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS change FROM bars)
SELECT symbol, date, change,
       CASE WHEN change > 0 THEN change ELSE 0e0 END AS gain,
       CASE WHEN change < 0 THEN -change ELSE 0e0 END AS loss
FROM ch
"""


def _rsi_sql(period: int, source: str) -> str:
    return f"""
WITH bars AS ({source}),
ch AS (SELECT symbol, date, close - lag(close) OVER w AS change,
              row_number() OVER w AS pos
       FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
gl AS (SELECT symbol, date, pos, CASE WHEN change > 0 THEN change ELSE 0e0 END AS gain,
              CASE WHEN change < 0 THEN -change ELSE 0e0 END AS loss FROM ch),
av AS (SELECT symbol, date, pos,
              avg(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW) AS g,
              avg(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW) AS l
       FROM gl)
"""


RSI_SQL = (
    _rsi_sql(14, BARS_SQL)
    + """
SELECT symbol, date,
       CASE WHEN pos < 14 THEN NULL
            WHEN l = 0 THEN CASE WHEN g > 0 THEN 100e0 END
            ELSE 100e0 - 100e0 / (1e0 + g / l) END AS rsi
FROM av
"""
)

RSI_NEUTRAL_SQL = (
    _rsi_sql(14, BARS_SQL)
    + """
SELECT symbol, date, g AS avg_gain, l AS avg_loss,
       CASE WHEN l = 0 THEN 50e0 ELSE 100e0 - 100e0 / (1e0 + g / l) END AS rsi_neutral
FROM av
"""
)

WILLIAMS_R_SQL = f"""
WITH bars AS ({BARS_SQL}),
ex AS (SELECT symbol, date, close,
              min(low) OVER w AS ll, max(high) OVER w AS hh, count(low) OVER w AS nl, count(high) OVER w AS nh
       FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date,
       CASE WHEN nl = 14 AND nh = 14 AND hh <> ll THEN 100e0 * (close - hh) / (hh - ll) + 0e0 END AS willr
FROM ex
"""

BAR_COUNTS_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol
"""

PRICE_RANGE_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT symbol, max(close) AS high_close, min(close) AS low_close, avg(close) AS mean_close FROM bars GROUP BY symbol
"""

BAR_DIRECTION_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT symbol, date, CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction FROM bars
"""

FILTER_LOOKBACK_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT * FROM bars WHERE date BETWEEN DATE '2026-12-31' - INTERVAL 90 DAY AND DATE '2026-12-31'
"""

RSI_SCREEN_SQL = f"""
WITH bars AS ({BARS_SQL}),
rb AS (SELECT * FROM bars WHERE date BETWEEN CAST(DATE '2026-12-31' - INTERVAL 90 DAY AS DATE) AND DATE '2026-12-31'),
ch AS (SELECT symbol, date, close, close - lag(close) OVER w AS change, row_number() OVER w AS pos
       FROM rb WINDOW w AS (PARTITION BY symbol ORDER BY date)),
gl AS (SELECT *, CASE WHEN change > 0 THEN change ELSE 0e0 END AS gain,
                 CASE WHEN change < 0 THEN -change ELSE 0e0 END AS loss FROM ch),
av AS (SELECT *, avg(gain) OVER w14 AS g, avg(loss) OVER w14 AS l,
              avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma
       FROM gl WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
r AS (SELECT *, CASE WHEN pos < 14 THEN NULL WHEN l = 0 THEN CASE WHEN g > 0 THEN 100e0 END
                     ELSE 100e0 - 100e0 / (1e0 + g / l) END AS rsi FROM av),
s AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date,
             arg_min_null(close, date) AS start_close, arg_max_null(close, date) AS end_close,
             count(*) AS bars, arg_max_null(ma, date) AS ma20,
             arg_max_null(rsi, date) AS rsi
      FROM r GROUP BY symbol)
SELECT symbol, first_date, last_date, start_close, end_close, end_close - start_close AS change,
       (end_close - start_close) / nullif(start_close, 0) * 100e0 AS change_pct, bars, ma20, rsi,
       CASE WHEN rsi IS NULL THEN 'insufficient' WHEN rsi >= 70 THEN 'overbought'
            WHEN rsi <= 30 THEN 'oversold' ELSE 'normal' END AS status
FROM s
"""

MOVING_AVERAGES_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT symbol, date, close,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS ma60
FROM bars WHERE date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
"""

INDUSTRY_SCREEN_SQL = f"""
WITH s AS ({RSI_SCREEN_SQL}),
c AS (SELECT DISTINCT 'TWSE' AS market, trim(company_code) AS symbol, industry FROM listed_companies
      UNION
      SELECT DISTINCT 'TPEx', trim(company_code), industry FROM otc_companies)
SELECT market, industry, count(*) AS symbols,
       count(*) FILTER (WHERE status = 'overbought') AS overbought,
       count(*) FILTER (WHERE status = 'oversold') AS oversold,
       count(*) FILTER (WHERE status = 'normal') AS normal,
       count(*) FILTER (WHERE status = 'insufficient') AS insufficient,
       avg(change_pct) AS mean_change_pct
FROM s JOIN c USING (symbol)
GROUP BY market, industry
"""
