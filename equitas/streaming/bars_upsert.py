"""Keep the bars table current from the price feed read as a stream.

Each micro-batch is collapsed to the latest fetch per (symbol, date) and added
to the stored table; readers take the latest fetch again, so a late-arriving
older fetch never wins.  The stream's checkpoint records which input files are
done.  A batch that was stopped and runs again only adds rows that fold away.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.functions.numeric import nan_to_null
from equitas.operators.bars import parse_feed_date
from equitas.sources.sinks import table_location
from equitas.sources.tables import STOCK_PRICES, table_path
from equitas.streaming.merge import append_rows, source_tag, start_merge_stream, symbol_bucket

PARTITIONS = ("year", "bucket")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
COLUMNS = ("symbol", "date", *VALUE_COLUMNS, "fetched_at")


def latest_fetches(prices: DataFrame) -> DataFrame:
    """Raw price records -> the latest fetch per (symbol, date), with its ``fetched_at``."""
    parsed = prices.select(
        F.col("stock_id").alias("symbol"),
        parse_feed_date(F.col("date")).alias("date"),
        nan_to_null(F.col("open").cast("double")).alias("open"),
        nan_to_null(F.col("max").cast("double")).alias("high"),
        nan_to_null(F.col("min").cast("double")).alias("low"),
        nan_to_null(F.col("close").cast("double")).alias("close"),
        F.col("Trading_Volume").cast("bigint").alias("volume"),
        "fetched_at",
    ).where(F.col("date").isNotNull())
    return fold_latest(parsed)


def fold_latest(rows: DataFrame) -> DataFrame:
    """Keep, per (symbol, date), the values of the latest ``fetched_at`` (ties are identical records)."""
    folded = rows.groupBy("symbol", "date").agg(
        *[F.max_by(c, "fetched_at").alias(c) for c in VALUE_COLUMNS], F.max("fetched_at").alias("fetched_at")
    )
    return with_partitions(folded)


def with_partitions(bars: DataFrame) -> DataFrame:
    return bars.withColumns({"year": F.year("date"), "bucket": symbol_bucket(F.col("symbol"))})


def merge_batch(batch: DataFrame, table: str) -> None:
    """Add one batch of raw price records to the bars table at ``table``."""
    append_rows(latest_fetches(batch).select(*COLUMNS, *PARTITIONS), table, PARTITIONS)


def run_bars_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every price file now available under ``source`` into ``table``, then stop.

    Run it again (on a schedule, or after new files land) to continue from the
    checkpoint, or use :func:`start_bars_upsert` for a stream that keeps running.
    """
    start_bars_upsert(spark, source, table, checkpoint, None, max_files_per_trigger).awaitTermination()


def start_bars_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = "1 minute",
    max_files_per_trigger: int | None = None,
):
    """Start the bars upsert stream and return its ``StreamingQuery``."""
    return start_merge_stream(
        spark,
        source,
        STOCK_PRICES,
        lambda batch: merge_batch(batch, table),
        checkpoint,
        processing_time,
        max_files_per_trigger,
    )


def read_bars_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest fetch of every bar stored at ``table``."""
    return fold_latest(spark.read.parquet(table)).select(*COLUMNS)


def bars_upsert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``data_dir``'s price feed into its maintained bars table and return the table."""
    source = table_path(data_dir, "stock_prices")
    tag = source_tag(os.path.abspath(source))
    table = table_location(spark, f"bars_stream/{tag}/table")
    checkpoint = table_location(spark, f"bars_stream/{tag}/checkpoint")
    run_bars_upsert(spark, source, table, checkpoint)
    return read_bars_table(spark, table)
