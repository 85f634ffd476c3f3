"""Declared schemas of the raw feed tables and a reader that applies them.

Reading with a declared schema avoids inference, keeps codes such as ``0050``
as text, and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STOCK_PRICES = T.StructType(
    [
        T.StructField("stock_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("Trading_Volume", T.LongType()),
        T.StructField("Trading_money", T.LongType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("Trading_turnover", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

_STATEMENT = T.StructType(
    [
        T.StructField("stock_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("origin_name", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
INCOME_STATEMENTS = _STATEMENT
BALANCE_SHEETS = _STATEMENT

MONTH_REVENUE = T.StructType(
    [
        T.StructField("stock_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("revenue_month", T.IntegerType()),
        T.StructField("revenue_year", T.IntegerType()),
    ]
)

_COMPANIES = T.StructType(
    [
        T.StructField("company_code", T.StringType()),
        T.StructField("report_date", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("founded_date", T.StringType()),
        T.StructField("listing_date", T.StringType()),
        T.StructField("paid_in_capital", T.LongType()),
        T.StructField("par_value", T.StringType()),
    ]
)
LISTED_COMPANIES = _COMPANIES
OTC_COMPANIES = _COMPANIES

ANALYSIS_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("market", T.StringType()),
        T.StructField("symbol_text", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("rsi_period", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "stock_prices": STOCK_PRICES,
    "api_responses": API_RESPONSES,
    "income_statements": INCOME_STATEMENTS,
    "balance_sheets": BALANCE_SHEETS,
    "month_revenue": MONTH_REVENUE,
    "listed_companies": LISTED_COMPANIES,
    "otc_companies": OTC_COMPANIES,
    "analysis_requests": ANALYSIS_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name``: ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
