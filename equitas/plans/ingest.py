"""Jobs over stored data-request responses: typed feed rows, rejects, and the US-market trend job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas import config
from equitas.functions.labels import rsi_zone
from equitas.operators.bars import filter_date_range
from equitas.operators.indicators import with_moving_averages, with_rsi_neutral
from equitas.operators.summary import move_columns
from equitas.sources import responses as resp
from equitas.sources.sinks import fresh_location
from equitas.sources.tables import read_table

REJECTS_TABLE = "payload_rejects"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def ingest_prices_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily bars from the stored Taiwan price envelopes."""
    return resp.ingest_prices_envelope(_responses(spark, data_dir))


def ingest_prices_array_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily rows, extra fields kept, from the stored US price arrays."""
    return resp.ingest_prices_array(_responses(spark, data_dir)).drop("requested_at", "seq")


def ingest_income_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long income-statement rows with arrival order from stored responses."""
    return resp.ingest_income(_responses(spark, data_dir))


def ingest_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long balance-sheet rows with arrival order from stored responses."""
    return resp.ingest_balance(_responses(spark, data_dir))


def ingest_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported month from stored revenue responses."""
    return resp.ingest_monthly_revenue(_responses(spark, data_dir))


def payload_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unusable stored response with its reason, and store the list as the rejects table."""
    path = fresh_location(spark, REJECTS_TABLE)
    resp.payload_rejects(_responses(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def us_bars(responses: DataFrame) -> DataFrame:
    """US daily bars from the usable price arrays: the latest request wins per symbol and date.

    Records with no date or no close are skipped.  Ties on request time go to
    the larger response id, and within one response to the earlier record.  An aggregation rather than a ranking window, so
    many copies of one symbol and date (overlapping requests) are collapsed
    on the map side before the shuffle.
    """
    rows = resp.ingest_prices_array(responses).where(F.col("close").isNotNull())
    newest = F.struct("requested_at", "response_id", -F.col("seq"))
    values = ("open", "high", "low", "close", "volume")
    latest = rows.groupBy("symbol", "date").agg(*[F.max_by(c, newest).alias(c) for c in values])
    return latest.select("symbol", "date", *values)


def us_indicators(us: DataFrame, rsi_period: int = config.RSI_PERIOD) -> DataFrame:
    """The bars given with their 5/10/20/60-row averages and neutral RSI."""
    averages = [f"ma{n}" for n in config.MA_PERIODS]
    return with_moving_averages(with_rsi_neutral(us, rsi_period)).select(*us.columns, *averages, "rsi_neutral")


def trend_summary(us: DataFrame, rsi_period: int = config.RSI_PERIOD, **extra: Column) -> DataFrame:
    """Per symbol: move over the bars given, 5/20/60-row averages and neutral RSI on the last bar.

    ``extra`` names further aggregates over the rows of :func:`us_indicators`.
    """
    windowed = us_indicators(us, rsi_period)
    summary = windowed.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("start_close"),
        F.max_by("close", "date").alias("end_close"),
        F.count(F.lit(1)).alias("bars"),
        *[F.max_by(f"ma{n}", "date").alias(f"ma{n}") for n in (5, 20, 60)],
        F.max_by("rsi_neutral", "date").alias("rsi_neutral"),
        *[column.alias(name) for name, column in extra.items()],
    )
    return move_columns(summary).select(
        "symbol",
        "first_date",
        "last_date",
        "start_close",
        "end_close",
        "change",
        "change_pct",
        "bars",
        "ma5",
        "ma20",
        "ma60",
        "rsi_neutral",
        rsi_zone(F.col("rsi_neutral")).alias("rsi_status"),
        *extra,
    )


def trend_analysis_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """US-market trend job: parse stored price arrays, set bad bodies aside, summarise each symbol's range."""
    responses = _responses(spark, data_dir).where(F.col("dataset") == resp.US_PRICE)
    rejects_path = fresh_location(spark, f"{REJECTS_TABLE}_us")
    resp.payload_rejects(responses).write.mode("overwrite").parquet(rejects_path)
    return trend_summary(filter_date_range(us_bars(responses), start, end))
