"""Market studies: industries, signals, point-in-time valuation and revised statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equitas.operators import industries
from equitas.operators.signals import signal_backtest
from equitas.operators.statements import statement_revisions
from equitas.operators.valuation import valuation_history
from equitas.plans.common import bars, indicators
from equitas.plans.fundamental import income_rows, valuation_screen_job
from equitas.plans.technical import rsi_screen_job
from equitas.sources.tables import read_table


def sector_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market breadth per industry from the RSI and valuation screens."""
    companies = read_table(spark, data_dir, "listed_companies").unionByName(read_table(spark, data_dir, "otc_companies"))
    return industries.sector_breadth(companies, rsi_screen_job(spark, data_dir), valuation_screen_job(spark, data_dir))


def industry_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price index per industry, weighted by market value."""
    lists = (read_table(spark, data_dir, name) for name in ("listed_companies", "otc_companies"))
    return industries.industry_index(bars(spark, data_dir), industries.company_shares(*lists))


def signal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns after KD and MACD crossings and RSI extremes across the whole market."""
    return signal_backtest(indicators(spark, data_dir))


def valuation_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation of every bar from what was known up to its day."""
    return valuation_history(bars(spark, data_dir), income_rows(spark, data_dir))


def statement_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement figure that a later record revised, with its old and new value."""
    income = statement_revisions(read_table(spark, data_dir, "income_statements"), "income")
    return income.unionByName(statement_revisions(read_table(spark, data_dir, "balance_sheets"), "balance"))
