"""Reference SQL (DuckDB dialect) for the fundamental and valuation jobs, used to test them.

Each constant is a self-contained query over the raw tables registered as
views under their own names, and states what the job of the same name returns.
"""

from equitas.plans.technical_sql import BARS_SQL


def _date(col: str) -> str:
    """Strict ``YYYY-MM-DD`` text -> DATE, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


# Plain number after trimming: optional minus, digits, optional fraction, optional exponent.
_NUMBER = r"'-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _number(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {_NUMBER}) THEN CAST(trim({col}) AS DOUBLE) END"


COERCE_NUMERIC_SQL = f"""
SELECT stock_id, seq, value AS value_text, {_number('value')} AS value FROM income_statements
"""


def _pivot(table: str, accounts: tuple[str, ...]) -> str:
    cols = ",\n  ".join(f"arg_min(v, seq) FILTER (WHERE type = '{a}') AS {a}" for a in accounts)
    return f"""
SELECT symbol, date,
  {cols}
FROM (SELECT stock_id AS symbol, {_date('date')} AS date, type, seq, {_number('value')} AS v FROM {table}) p
WHERE v IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
"""


INCOME_ROWS_SQL = _pivot("income_statements", ("Revenue", "GrossProfit", "OperatingIncome", "IncomeAfterTaxes", "EPS"))
BALANCE_ROWS_SQL = _pivot(
    "balance_sheets", ("TotalAssets", "Assets", "Equity", "Liabilities", "CurrentAssets", "CurrentLiabilities")
)
PIVOT_INCOME_SQL = INCOME_ROWS_SQL
PIVOT_BALANCE_SQL = BALANCE_ROWS_SQL

# Income rows with per-symbol "reports the account" flags and a newest-first rank.
_INC_FLAGGED = f"""
SELECT *, bool_or(Revenue IS NOT NULL) OVER s AS has_rev, bool_or(GrossProfit IS NOT NULL) OVER s AS has_gp,
       bool_or(OperatingIncome IS NOT NULL) OVER s AS has_oi, bool_or(IncomeAfterTaxes IS NOT NULL) OVER s AS has_ni,
       bool_or(EPS IS NOT NULL) OVER s AS has_eps, count(*) OVER s AS n_rows,
       row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk
FROM ({INCOME_ROWS_SQL}) i WINDOW s AS (PARTITION BY symbol)
"""

# Balance rows with the resolved assets figure, flags and rank.
_BAL_FLAGGED = f"""
SELECT * EXCLUDE (Assets), CASE WHEN has_total_assets THEN TotalAssets ELSE Assets END AS assets FROM (
  SELECT *, bool_or(TotalAssets IS NOT NULL) OVER s AS has_total_assets,
         bool_or(TotalAssets IS NOT NULL OR Assets IS NOT NULL) OVER s AS has_any_assets,
         bool_or(Equity IS NOT NULL) OVER s AS has_eq, bool_or(Liabilities IS NOT NULL) OVER s AS has_liab,
         bool_or(CurrentAssets IS NOT NULL) OVER s AS has_ca, bool_or(CurrentLiabilities IS NOT NULL) OVER s AS has_cl,
         row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk
  FROM ({BALANCE_ROWS_SQL}) b WINDOW s AS (PARTITION BY symbol)) x
"""

RESOLVE_ACCOUNTS_SQL = f"SELECT symbol, date, has_total_assets, assets FROM ({_BAL_FLAGGED}) b"

REQUIRE_HISTORY_SQL = f"""
WITH i AS (SELECT symbol, count(*) AS n FROM ({INCOME_ROWS_SQL}) x GROUP BY symbol),
     b AS (SELECT symbol, count(*) AS n FROM ({BALANCE_ROWS_SQL}) y GROUP BY symbol),
     j AS (SELECT coalesce(i.symbol, b.symbol) AS symbol, coalesce(i.n, 0) AS iq, coalesce(b.n, 0) AS bq
           FROM i FULL OUTER JOIN b ON i.symbol = b.symbol)
SELECT symbol, iq AS income_quarters, bq AS balance_quarters, iq >= 5 AS eps_trend_ok, iq >= 4 AS margin_trend_ok,
       iq >= 2 AND bq >= 2 AS fscore_ok, iq >= 1 AND bq >= 1 AS ratios_ok
FROM j
"""

_PAIRS_SAME_QUARTER = f"""
SELECT i.symbol, i.date, i.Revenue, i.IncomeAfterTaxes, i.has_ni, b.Equity, b.assets
FROM ({_INC_FLAGGED}) i JOIN ({_BAL_FLAGGED}) b ON i.symbol = b.symbol AND i.date = b.date
WHERE i.rk <= 8 AND b.rk <= 8
"""

JOIN_STATEMENTS_SQL = f"SELECT symbol, date, Revenue, IncomeAfterTaxes, Equity, assets FROM ({_PAIRS_SAME_QUARTER}) p"

_PAIRS_BY_RANK = f"""
SELECT i.symbol, i.rk, i.date AS income_date, b.date AS balance_date, i.Revenue, i.GrossProfit, i.IncomeAfterTaxes,
       i.EPS, b.Equity, b.Liabilities, b.CurrentAssets, b.CurrentLiabilities, b.assets,
       i.has_rev, i.has_gp, i.has_ni, b.has_any_assets, b.has_eq, b.has_liab, b.has_ca, b.has_cl
FROM ({_INC_FLAGGED}) i JOIN ({_BAL_FLAGGED}) b ON i.symbol = b.symbol AND i.rk = b.rk
WHERE i.rk <= 2
"""

ALIGN_LATEST_STATEMENTS_SQL = f"""
SELECT symbol, CAST(rk AS INTEGER) AS rank, income_date, balance_date, Revenue, GrossProfit, IncomeAfterTaxes, EPS,
       Equity, Liabilities, CurrentAssets, CurrentLiabilities, assets
FROM ({_PAIRS_BY_RANK}) p
"""


def _snapshot(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN {num} / {den} * 100e0 WHEN {den} = 0 THEN NULL ELSE 0e0 END"


FINANCIAL_RATIOS_SQL = f"""
SELECT symbol,
  CASE WHEN has_ni AND has_eq THEN {_snapshot('IncomeAfterTaxes', 'Equity')} END AS roe,
  CASE WHEN has_ni AND has_any_assets THEN {_snapshot('IncomeAfterTaxes', 'assets')} END AS roa,
  CASE WHEN has_gp AND has_rev THEN CASE WHEN Revenue > 0 THEN GrossProfit / Revenue * 100e0 ELSE 0e0 END END
    AS gross_margin,
  CASE WHEN has_ni AND has_rev THEN CASE WHEN Revenue > 0 THEN IncomeAfterTaxes / Revenue * 100e0 ELSE 0e0 END END
    AS net_margin,
  CASE WHEN has_ca AND has_cl THEN CASE WHEN CurrentLiabilities > 0 THEN CurrentAssets / CurrentLiabilities
    ELSE 0e0 END END AS current_ratio,
  CASE WHEN has_liab AND has_any_assets THEN {_snapshot('Liabilities', 'assets')} END AS debt_ratio,
  EPS AS latest_eps
FROM ({_PAIRS_BY_RANK}) p WHERE rk = 1
"""

FSCORE_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN assets > 0 THEN IncomeAfterTaxes / assets ELSE 0e0 END AS r,
            CASE WHEN Revenue > 0 THEN GrossProfit / Revenue ELSE 0e0 END AS m
  FROM ({_PAIRS_BY_RANK}) p),
w AS (
  SELECT symbol, count(*) AS n, bool_or(has_ni) AS has_ni, bool_or(has_gp) AS has_gp, bool_or(has_rev) AS has_rev,
         bool_or(has_any_assets) AS has_assets,
         max(r) FILTER (WHERE rk = 1) AS r1, max(r) FILTER (WHERE rk = 2) AS r2,
         max(m) FILTER (WHERE rk = 1) AS m1, max(m) FILTER (WHERE rk = 2) AS m2,
         max(IncomeAfterTaxes) FILTER (WHERE rk = 1) AS ni1, max(assets) FILTER (WHERE rk = 1) AS a1
  FROM r GROUP BY symbol),
f AS (
  SELECT symbol, r1,
    CASE WHEN NOT has_ni OR coalesce(a1 = 0, false) OR NOT has_assets THEN NULL
         ELSE coalesce(CAST(r1 > 0 AS INTEGER), 0) END AS f_roa,
    CASE WHEN has_ni THEN coalesce(CAST(ni1 > 0 AS INTEGER), 0) END AS f_ni,
    CASE WHEN has_ni THEN coalesce(CAST(r1 > r2 AS INTEGER), 0) END AS f_droa,
    CASE WHEN has_gp AND has_rev THEN coalesce(CAST(m1 > m2 AS INTEGER), 0) END AS f_dgm
  FROM w WHERE n = 2)
SELECT symbol,
  CAST(coalesce(f_roa, 0) + coalesce(f_ni, 0) + coalesce(f_droa, 0) + coalesce(f_dgm, 0) AS INTEGER) AS total_score,
  CAST(9 AS INTEGER) AS max_score,
  CAST(CAST(f_roa IS NOT NULL AS INTEGER) + CAST(f_ni IS NOT NULL AS INTEGER) + CAST(f_droa IS NOT NULL AS INTEGER)
       + CAST(f_dgm IS NOT NULL AS INTEGER) AS INTEGER) AS tests_evaluated,
  f_roa, f_ni, f_droa, f_dgm, r1 AS roa
FROM f
"""

FSCORE_GRADE_SQL = f"""
SELECT symbol, total_score,
  CASE WHEN total_score >= 7 THEN 'excellent' WHEN total_score >= 5 THEN 'good' ELSE 'watch' END AS grade,
  CAST(total_score - 5 AS INTEGER) AS gauge_offset
FROM ({FSCORE_SQL}) s
"""

MARGIN_TREND_SQL = f"""
SELECT symbol, date,
  CASE WHEN coalesce(Revenue > 0, false) AND has_gp THEN GrossProfit / Revenue * 100e0 ELSE 0e0 END AS gross_margin,
  CASE WHEN coalesce(Revenue > 0, false) AND has_oi THEN OperatingIncome / Revenue * 100e0 ELSE 0e0 END
    AS operating_margin
FROM ({_INC_FLAGGED}) i WHERE n_rows >= 4 AND rk <= 4
"""

PROFITABILITY_TREND_SQL = f"""
SELECT symbol, date,
  CASE WHEN Equity IS NOT NULL AND Equity <> 0 THEN
    CASE WHEN has_ni THEN IncomeAfterTaxes / Equity * 100e0 ELSE 0e0 END END AS roe,
  CASE WHEN assets IS NOT NULL AND assets <> 0 THEN
    CASE WHEN has_ni THEN IncomeAfterTaxes / assets * 100e0 ELSE 0e0 END END AS roa
FROM ({_PAIRS_SAME_QUARTER}) p
"""

EPS_TREND_SQL = f"""
WITH c AS (SELECT * FROM ({_INC_FLAGGED}) i WHERE n_rows >= 5 AND has_eps AND rk <= 5),
l AS (SELECT symbol, date, EPS, lag(EPS, 1) OVER w AS b1, lag(EPS, 4) OVER w AS b4
      FROM c WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT symbol, date, EPS AS eps,
  CASE WHEN b1 <> 0 THEN (EPS - b1) / abs(b1) * 100e0 END AS qoq,
  CASE WHEN b4 <> 0 THEN (EPS - b4) / abs(b4) * 100e0 END AS yoy
FROM l
"""

RECENT_STATEMENTS_SQL = f"""
SELECT symbol, date, Revenue, GrossProfit, OperatingIncome, IncomeAfterTaxes, EPS
FROM ({_INC_FLAGGED}) i WHERE n_rows >= 4 AND rk <= 4
"""

REVENUE_PROFIT_TREND_SQL = f"""
SELECT symbol, date, Revenue AS revenue, IncomeAfterTaxes AS net_income
FROM ({_INC_FLAGGED}) i WHERE has_rev AND rk <= 8
"""

PERIOD_LABELS_SQL = f"""
SELECT symbol, date, strftime(date, '%Y-%m-%d') AS day_label, strftime(date, '%Y-%m') AS month_label,
       strftime(date, '%Y') || '-Q' || CAST(quarter(date) AS VARCHAR) AS quarter_label
FROM ({INCOME_ROWS_SQL}) i
"""

REVENUE_UPSERT_SQL = f"""
SELECT symbol, revenue_date, arg_max_null(revenue, published) AS revenue, max(published) AS published
FROM (SELECT stock_id AS symbol,
             CASE WHEN revenue_month BETWEEN 1 AND 12 AND revenue_year BETWEEN 1 AND 9999
                  THEN make_date(revenue_year, revenue_month, 1) END AS revenue_date,
             CAST(revenue AS BIGINT) AS revenue, {_date('date')} AS published
      FROM month_revenue) r
WHERE revenue_date IS NOT NULL
GROUP BY symbol, revenue_date
"""

REVENUE_GROWTH_SQL = f"""
WITH f AS (SELECT *, last_value(revenue IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY revenue_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
           FROM ({REVENUE_UPSERT_SQL}) c),
l AS (SELECT *, lag(filled, 1) OVER w AS b1, lag(filled, 12) OVER w AS b12
      FROM f WINDOW w AS (PARTITION BY symbol ORDER BY revenue_date))
SELECT symbol, revenue_date, revenue,
  CASE WHEN b1 <> 0 THEN (CAST(filled AS DOUBLE) / CAST(b1 AS DOUBLE) - 1e0) * 100e0 END AS mom,
  CASE WHEN b12 <> 0 THEN (CAST(filled AS DOUBLE) / CAST(b12 AS DOUBLE) - 1e0) * 100e0 END AS yoy
FROM l
"""

RECENT_REVENUE_SQL = f"""
SELECT symbol, revenue_date, CAST(pos AS INTEGER) AS pos, revenue, mom, yoy FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY revenue_date DESC) AS pos FROM ({REVENUE_GROWTH_SQL}) g
) x WHERE pos <= 6
"""

_RANGE = "date BETWEEN DATE '2026-10-02' AND DATE '2026-12-31'"

JOIN_PRICE_EPS_SQL = f"""
WITH bars AS ({BARS_SQL}),
lp AS (SELECT symbol, max(date) AS price_date, arg_max_null(close, date) AS price FROM bars WHERE {_RANGE} GROUP BY symbol),
ne AS (SELECT symbol, max(date) AS eps_date, arg_max_null(EPS, date) AS eps FROM ({INCOME_ROWS_SQL}) i GROUP BY symbol),
pr AS (SELECT symbol, max(close) AS high_close, min(close) AS low_close FROM bars GROUP BY symbol)
SELECT lp.symbol, price_date, price, eps_date, eps, high_close, low_close
FROM lp JOIN ne ON lp.symbol = ne.symbol JOIN pr ON lp.symbol = pr.symbol
"""

_PE = "CASE WHEN eps > 0 AND price IS NOT NULL THEN price / eps END"
_POSITION = (
    "CASE WHEN price IS NULL THEN NULL WHEN high_close = low_close THEN 50e0 "
    "ELSE (price - low_close) / (high_close - low_close) * 100e0 END"
)


def _pe_band(pe: str) -> str:
    return (
        f"CASE WHEN {pe} IS NULL OR {pe} = 0 THEN NULL WHEN {pe} < 10 THEN 'undervalued' WHEN {pe} < 20 THEN 'fair' "
        f"WHEN {pe} < 30 THEN 'elevated' ELSE 'overvalued' END"
    )


def _position_band(pos: str) -> str:
    return f"CASE WHEN {pos} >= 70 THEN 'high' WHEN {pos} <= 30 THEN 'low' WHEN {pos} IS NOT NULL THEN 'mid' END"


PE_RATIO_SQL = f"SELECT symbol, price, eps, {_PE} AS pe FROM ({JOIN_PRICE_EPS_SQL}) j"

VALUATION_BAND_SQL = f"SELECT symbol, pe, {_pe_band('pe')} AS band FROM ({PE_RATIO_SQL}) p"

PRICE_POSITION_SQL = f"""
WITH bars AS ({BARS_SQL}),
lp AS (SELECT symbol, arg_max_null(close, date) AS price FROM bars WHERE {_RANGE} GROUP BY symbol),
pr AS (SELECT symbol, max(close) AS high_close, min(close) AS low_close FROM bars GROUP BY symbol)
SELECT lp.symbol, price, {_POSITION} AS position FROM lp JOIN pr ON lp.symbol = pr.symbol
"""

PRICE_BAND_SQL = f"SELECT symbol, position, {_position_band('position')} AS band FROM ({PRICE_POSITION_SQL}) p"

VALUATION_SCREEN_SQL = f"""
WITH j AS (SELECT *, {_PE} AS pe, {_POSITION} AS position FROM ({JOIN_PRICE_EPS_SQL}) x)
SELECT symbol, price_date, price, eps_date, eps, pe, {_pe_band('pe')} AS pe_band, position,
       {_position_band('position')} AS position_band
FROM j
"""

ORDER_SERIES_SQL = f"""
SELECT 'bars' AS series, symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS pos
FROM ({BARS_SQL}) b
UNION ALL
SELECT 'income', symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER)
FROM ({INCOME_ROWS_SQL}) i
UNION ALL
SELECT 'revenue', symbol, revenue_date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY revenue_date DESC) AS INTEGER)
FROM ({REVENUE_UPSERT_SQL}) r
"""

RATIO_HEALTH_SQL = f"""
WITH u AS (UNPIVOT ({FINANCIAL_RATIOS_SQL}) ON roe, roa, gross_margin, net_margin, current_ratio, debt_ratio
           INTO NAME ratio VALUE value)
SELECT symbol, ratio, value,
  CASE WHEN ratio IN ('current_ratio', 'debt_ratio') THEN 'health' ELSE 'profitability' END AS grp,
  CASE WHEN ratio = 'current_ratio' THEN value > 1 WHEN ratio = 'debt_ratio' THEN value < 50 ELSE value > 0 END AS good
FROM u WHERE value IS NOT NULL
"""

COMPANY_DIRECTORY_SQL = """
SELECT 'TWSE' AS market, company_code AS code, company_name AS name FROM listed_companies
UNION ALL
SELECT 'TPEx', company_code, company_name FROM otc_companies
"""

LISTING_COUNTS_SQL = f"""
SELECT market, count(*) AS companies FROM ({COMPANY_DIRECTORY_SQL}) d GROUP BY market
"""
