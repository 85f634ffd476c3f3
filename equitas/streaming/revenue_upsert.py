"""Fold monthly revenue reports, revisions included, into the stored monthly revenue table.

Keyed by (symbol, month); the report with the latest publication date wins.
The fold is associative and idempotent, so batches may arrive in any order,
repeat, or be re-run after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.operators.revenue import current_revenue, report_rows
from equitas.sources.sinks import table_location
from equitas.sources.tables import MONTH_REVENUE, read_table, table_path
from equitas.streaming.merge import append_rows, read_if_exists, source_tag, start_merge_stream

PARTITIONS = ("year",)
COLUMNS = ("symbol", "revenue_date", "revenue", "published")


def _fold(rows: DataFrame) -> DataFrame:
    return current_revenue(rows).withColumn("year", F.year("revenue_date"))


def merge_reports(month_revenue: DataFrame, table: str) -> None:
    """Add the reports in raw ``month_revenue`` rows that the table at ``table`` does not have yet."""
    incoming = _fold(report_rows(month_revenue)).select(*COLUMNS, *PARTITIONS)
    stored = read_if_exists(month_revenue.sparkSession, table)
    if stored is not None:
        incoming = incoming.join(stored.select("symbol", "revenue_date", "published"), ["symbol", "revenue_date", "published"], "left_anti")
    append_rows(incoming, table, PARTITIONS)


def read_revenue_table(spark: SparkSession, table: str) -> DataFrame:
    """The current figure of every company and month stored at ``table``."""
    return _fold(spark.read.parquet(table)).select(*COLUMNS)


def start_revenue_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Stream revenue report files landing under ``source`` into the monthly revenue table."""
    return start_merge_stream(
        spark,
        source,
        MONTH_REVENUE,
        lambda batch: merge_reports(batch, table),
        checkpoint,
        processing_time,
        max_files_per_trigger,
    )


def revenue_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``data_dir``'s revenue reports into its maintained table and return the table."""
    tag = source_tag(os.path.abspath(table_path(data_dir, "month_revenue")))
    table = table_location(spark, f"monthly_revenue/{tag}")
    merge_reports(read_table(spark, data_dir, "month_revenue"), table)
    return read_revenue_table(spark, table)
