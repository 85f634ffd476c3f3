"""Jobs answering the analysis requests users submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.operators import requests as req
from equitas.plans.common import bars
from equitas.sources.sinks import checkpoint_dir, table_location
from equitas.sources.tables import read_table

QUARANTINE_TABLE = "request_quarantine"


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis request with its cleaned symbol, validity and reason."""
    known = req.known_tw_symbols(read_table(spark, data_dir, "stock_prices")).unionByName(
        req.known_us_symbols(read_table(spark, data_dir, "api_responses"))
    )
    return req.validate_requests(read_table(spark, data_dir, "analysis_requests"), known)


def stored_sums(bars: DataFrame, averages: tuple[int, ...] = ()) -> DataFrame:
    """The running sums of ``bars``, stored since each range looks several bars up in them."""
    checkpoint_dir(bars.sparkSession)
    return req.running_sums(bars, averages).checkpoint()


def request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every request; rejected ones go to the quarantine table with their reason."""
    checked = validated_requests(spark, data_dir)
    path = table_location(spark, QUARANTINE_TABLE)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(path)
    return checked.select("request_id", "market", "symbol", "valid", "reason")


def request_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid Taiwan request with the move, RSI and status over its own range."""
    return req.request_reports(validated_requests(spark, data_dir), stored_sums(bars(spark, data_dir)))
