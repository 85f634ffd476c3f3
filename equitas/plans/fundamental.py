"""Fundamental-analysis jobs: statements, ratios, health score, revenue growth, valuation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas import config
from equitas.functions import labels
from equitas.functions.numeric import parse_number
from equitas.operators import fundamentals as fund
from equitas.operators import revenue as rev
from equitas.operators import statements as st
from equitas.operators import valuation as val
from equitas.operators.bars import lookback_range
from equitas.plans.common import bars
from equitas.sources.sinks import fresh_location
from equitas.sources.tables import read_table


def income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide income table of ``data_dir``."""
    return st.pivot_income(read_table(spark, data_dir, "income_statements"))


def balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide balance table of ``data_dir``."""
    return st.pivot_balance(read_table(spark, data_dir, "balance_sheets"))


def stored_statements(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The wide income and balance tables, stored for jobs that use them several times.

    The long records are so read and pivoted once, however many measures a job takes from them.
    """
    folder = fresh_location(spark, "wide_statements")
    paths = f"{folder}/income", f"{folder}/balance"
    income_rows(spark, data_dir).write.parquet(paths[0])
    balance_rows(spark, data_dir).write.parquet(paths[1])
    return spark.read.parquet(paths[0]), spark.read.parquet(paths[1])


def revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current revenue figure per symbol and month."""
    return rev.current_revenue(rev.report_rows(read_table(spark, data_dir, "month_revenue")))


def coerce_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income statement values as sent and as read by the strict plain-number rule."""
    raw = read_table(spark, data_dir, "income_statements")
    return raw.select("stock_id", "seq", F.col("value").alias("value_text"), parse_number(F.col("value")).alias("value"))


def pivot_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide income table: one row per symbol and quarter."""
    return income_rows(spark, data_dir)


def pivot_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide balance table: one row per symbol and quarter."""
    return balance_rows(spark, data_dir)


def require_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement quarters per symbol and which measures have enough of them."""
    return st.history_counts(income_rows(spark, data_dir), balance_rows(spark, data_dir))


def resolve_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assets figure of each balance row, with the symbol's TotalAssets flag."""
    return st.resolve_accounts(balance_rows(spark, data_dir)).select("symbol", "date", "has_total_assets", "assets")


def join_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-quarter income and balance pairs among each side's newest eight quarters."""
    inc = income_rows(spark, data_dir).select("symbol", "date", "Revenue", "IncomeAfterTaxes")
    bal = st.resolve_accounts(balance_rows(spark, data_dir)).select("symbol", "date", "Equity", "assets")
    return st.join_statements(inc, bal).select("symbol", "date", "Revenue", "IncomeAfterTaxes", "Equity", "assets")


def align_latest_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest and second-newest income rows paired with the same ranks of balance rows."""
    inc = income_rows(spark, data_dir).select("symbol", "date", "Revenue", "GrossProfit", "IncomeAfterTaxes", "EPS")
    bal = st.resolve_accounts(balance_rows(spark, data_dir)).select(
        "symbol", "date", "Equity", "Liabilities", "CurrentAssets", "CurrentLiabilities", "assets"
    )
    return st.align_latest(inc, bal).select(
        "symbol",
        F.col("rank").cast("int"),
        "income_date",
        "balance_date",
        "Revenue",
        "GrossProfit",
        "IncomeAfterTaxes",
        "EPS",
        "Equity",
        "Liabilities",
        "CurrentAssets",
        "CurrentLiabilities",
        "assets",
    )


def financial_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot ratios per symbol from its newest statements."""
    return fund.financial_ratios(income_rows(spark, data_dir), balance_rows(spark, data_dir))


def score_and_ratios(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Health score and snapshot ratios from one reading of the statement tables."""
    income, balance = stored_statements(spark, data_dir)
    pairs = fund.statement_pairs(income, balance)
    return fund.fscore(income, balance, pairs), fund.financial_ratios(income, balance, pairs)


def fscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-test health score per symbol, reported against a maximum of 9."""
    return fund.fscore(income_rows(spark, data_dir), balance_rows(spark, data_dir))


def fscore_grade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade of the health score and its offset from the gauge midpoint."""
    score = fscore_job(spark, data_dir)
    return score.select(
        "symbol",
        "total_score",
        labels.fscore_grade(F.col("total_score")).alias("grade"),
        (F.col("total_score") - F.lit(5)).cast("int").alias("gauge_offset"),
    )


def margin_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross and operating margin of each symbol's newest four quarters."""
    return fund.margin_trend(income_rows(spark, data_dir))


def profitability_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROE and ROA for each paired quarter."""
    return fund.profitability_trend(income_rows(spark, data_dir), balance_rows(spark, data_dir))


def eps_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-on-quarter and year-on-year EPS change over the newest five quarters."""
    return fund.eps_trend(income_rows(spark, data_dir))


def recent_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest four quarters of the key income accounts."""
    return fund.recent_statements(income_rows(spark, data_dir))


def revenue_profit_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and net income of up to eight newest quarters."""
    return fund.revenue_profit_trend(income_rows(spark, data_dir))


def revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month and year-on-year growth of the current monthly revenue."""
    return rev.revenue_growth(revenue_rows(spark, data_dir))


def recent_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's six newest months of revenue with growth."""
    return rev.recent_revenue(rev.revenue_growth(revenue_rows(spark, data_dir)))


def join_price_eps_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Last price in the look-back, newest EPS and all-history close range per symbol."""
    start, end = lookback_range(as_of, days)
    return val.join_price_eps(bars(spark, data_dir), income_rows(spark, data_dir), start, end)


def pe_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-to-earnings ratio from the last close and the newest quarterly EPS."""
    return val.pe_ratio(join_price_eps_job(spark, data_dir))


def valuation_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation band of the P/E ratio."""
    pe = pe_ratio_job(spark, data_dir)
    return pe.select("symbol", "pe", labels.valuation_band(F.col("pe")).alias("band"))


def price_position_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Last close's position in the all-history close range, in percent."""
    start, end = lookback_range(as_of, days)
    return val.price_position(bars(spark, data_dir), start, end)


def price_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, mid or low band of the price position."""
    pos = price_position_job(spark, data_dir)
    return pos.select("symbol", "position", labels.price_band(F.col("position")).alias("band"))


def valuation_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, P/E and position with their bands, for every symbol with EPS."""
    return val.valuation_screen(join_price_eps_job(spark, data_dir))


def fundamental_analysis_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """One row per symbol with both statements: growth, valuation, margins, ratios and score.

    The ratios decide the symbols (both statements required); revenue growth,
    EPS trend, margins, valuation and score are attached where they exist.
    Every part is one row per symbol, so the joins are key-to-key.
    """
    income, balance = stored_statements(spark, data_dir)
    pairs = fund.statement_pairs(income, balance)
    ratios = fund.financial_ratios(income, balance, pairs)
    score = fund.fscore(income, balance, pairs).select(
        "symbol", "total_score", "max_score", "tests_evaluated", labels.fscore_grade(F.col("total_score")).alias("grade")
    )
    growth = rev.newest_growth(rev.revenue_growth(revenue_rows(spark, data_dir)))
    eps = fund.eps_trend(income).groupBy("symbol").agg(
        F.max_by("qoq", "date").alias("eps_qoq"), F.max_by("yoy", "date").alias("eps_yoy")
    )
    margins = fund.margin_trend(income).groupBy("symbol").agg(
        F.max_by("gross_margin", "date").alias("latest_gross_margin"),
        F.max_by("operating_margin", "date").alias("latest_operating_margin"),
    )
    start, end = lookback_range(as_of, days)
    valuation = val.valuation_screen(val.join_price_eps(bars(spark, data_dir), income, start, end)).select(
        "symbol", "price_date", "price", "pe", "pe_band", "position", "position_band"
    )
    return (
        ratios.join(score, "symbol", "left")
        .join(growth, "symbol", "left")
        .join(eps, "symbol", "left")
        .join(margins, "symbol", "left")
        .join(valuation, "symbol", "left")
    )
