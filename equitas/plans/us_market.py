"""US-market jobs over stored price arrays: the indicator table, request answers and report texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas import config
from equitas.operators import requests as req
from equitas.operators.bars import filter_date_range
from equitas.operators.reports import US_BAR_FIELDS, json_array, us_report_prompts
from equitas.plans.ingest import trend_summary, us_bars, us_indicators
from equitas.plans.requests import stored_sums, validated_requests
from equitas.sources.tables import read_table


def us_indicators_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """Every US bar of ``[start, end]`` with its moving averages and neutral RSI."""
    return us_indicators(filter_date_range(us_bars(read_table(spark, data_dir, "api_responses")), start, end))


def us_request_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every valid US request with the move, averages and neutral RSI over its own range."""
    sums = stored_sums(us_bars(read_table(spark, data_dir, "api_responses")), config.MA_PERIODS)
    return req.us_request_reports(validated_requests(spark, data_dir), sums)


def us_report_prompts_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """One report text per US symbol with every bar of ``[start, end]`` as JSON."""
    bars = filter_date_range(us_bars(read_table(spark, data_dir, "api_responses")), start, end)
    return us_report_prompts(trend_summary(bars, bars_json=json_array(F.lit(True), US_BAR_FIELDS)))
