"""Reference SQL (DuckDB) of the market studies, over the raw tables."""

from equitas.plans.fundamental_sql import PIVOT_INCOME_SQL, VALUATION_SCREEN_SQL
from equitas.plans.technical_sql import NORMALIZE_BARS_SQL, RSI_SCREEN_SQL

_COMPANIES = """
SELECT 0 AS list, company_code, industry, paid_in_capital, par_value FROM listed_companies
UNION ALL SELECT 1, company_code, industry, paid_in_capital, par_value FROM otc_companies
"""

SECTOR_SCREEN_SQL = f"""
WITH companies AS (SELECT DISTINCT industry, trim(company_code) AS symbol FROM ({_COMPANIES})),
r AS ({RSI_SCREEN_SQL}),
v AS ({VALUATION_SCREEN_SQL})
SELECT industry, count(*) AS companies, count(r.status) AS screened,
       count(*) FILTER (r.change > 0) AS advancing, count(*) FILTER (r.change < 0) AS declining,
       avg(r.change_pct) AS mean_change_pct,
       count(*) FILTER (r.status = 'overbought') AS overbought, count(*) FILTER (r.status = 'oversold') AS oversold,
       count(*) FILTER (v.pe_band = 'undervalued') AS undervalued, count(*) FILTER (v.pe_band = 'fair') AS fair,
       count(*) FILTER (v.pe_band = 'elevated') AS elevated, count(*) FILTER (v.pe_band = 'overvalued') AS overvalued,
       median(v.pe) AS median_pe,
       count(*) FILTER (v.position_band = 'high') AS price_high, count(*) FILTER (v.position_band = 'low') AS price_low
FROM companies c LEFT JOIN r ON r.symbol = c.symbol LEFT JOIN v ON v.symbol = c.symbol
GROUP BY industry
"""

INDUSTRY_INDEX_SQL = f"""
WITH shares AS (
  SELECT DISTINCT ON (symbol) trim(company_code) AS symbol, industry,
         paid_in_capital / nullif(TRY_CAST(regexp_extract(par_value, '[0-9]+(\\.[0-9]+)?') AS DOUBLE), 0) AS shares
  FROM ({_COMPANIES}) ORDER BY symbol, list, company_code),
b AS (SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous
      FROM ({NORMALIZE_BARS_SQL}) WHERE close > 0),
d AS (SELECT industry, date, count(*) AS members, sum(shares * close) AS market_value,
             sum(shares * close) FILTER (previous IS NOT NULL) / sum(shares * previous) AS growth
      FROM b JOIN shares USING (symbol) WHERE shares > 0 GROUP BY industry, date)
SELECT industry, date, members, market_value, (growth - 1) * 100 AS return_pct,
       100 * product(coalesce(growth, 1)) OVER (PARTITION BY industry ORDER BY date) AS index_level
FROM d
"""

VALUATION_HISTORY_SQL = f"""
WITH b AS ({NORMALIZE_BARS_SQL}),
i AS ({PIVOT_INCOME_SQL}),
k AS (SELECT b.symbol, b.date, b.close, i.date AS eps_date, i.EPS AS eps
      FROM b ASOF LEFT JOIN i ON b.symbol = i.symbol AND b.date >= i.date),
r AS (SELECT *, CASE WHEN eps > 0 THEN close / eps END AS pe,
             max(close) OVER w AS high_close, min(close) OVER w AS low_close
      FROM k WINDOW w AS (PARTITION BY symbol ORDER BY date)),
p AS (SELECT *, CASE WHEN close IS NULL THEN NULL WHEN high_close = low_close THEN 50e0
                     ELSE (close - low_close) / (high_close - low_close) * 100 END AS position FROM r)
SELECT symbol, date, close, eps_date, eps, pe,
       CASE WHEN pe IS NULL OR pe = 0 THEN NULL WHEN pe < 10 THEN 'undervalued' WHEN pe < 20 THEN 'fair'
            WHEN pe < 30 THEN 'elevated' ELSE 'overvalued' END AS pe_band,
       high_close, low_close, position,
       CASE WHEN position >= 70 THEN 'high' WHEN position <= 30 THEN 'low' WHEN position IS NOT NULL THEN 'mid' END AS position_band
FROM p
"""

STATEMENT_REVISIONS_SQL = """
WITH records AS (
  SELECT 'income' AS statement, stock_id, date, type, seq, trim(value) AS value FROM income_statements
  UNION SELECT 'balance', stock_id, date, type, seq, trim(value) FROM balance_sheets),
figures AS (SELECT * REPLACE (CAST(value AS DOUBLE) AS value) FROM records
            WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')),
compared AS (SELECT *, lag(value) OVER (PARTITION BY statement, stock_id, date, type ORDER BY seq) AS old_value FROM figures)
SELECT statement, stock_id AS symbol, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, type AS account,
       row_number() OVER (PARTITION BY statement, stock_id, date, type ORDER BY seq) AS revision, seq,
       old_value, value AS new_value, (value - old_value) / nullif(abs(old_value), 0) * 100 AS change_pct
FROM compared WHERE value <> old_value
"""
