"""Shared inputs of the jobs: each job reads the raw tables of one data folder.

The bars come from the raw price feed, or from the bars table of the folder once
:func:`store_bars` has made one: all price jobs then start from that.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas import config
from equitas.operators.bars import BAR_COLUMNS, normalize_bars
from equitas.operators.indicators import indicators_with_recency, technical_indicators
from equitas.sources.sinks import fresh_location
from equitas.sources.tables import read_table
from equitas.streaming.merge import source_tag


#: Buckets of a stored bars table; windows over symbols run one task for each.
BAR_BUCKETS = 64


def _bars_table(data_dir: str) -> str:
    return f"equitas_bars_{source_tag(os.path.abspath(data_dir))}"


def store_bars(spark: SparkSession, data_dir: str, buckets: int = BAR_BUCKETS) -> str:
    """Keep the current bars of ``data_dir`` as a table bucketed by symbol and return its name.

    Jobs on that folder read it instead of the raw feed: the feed is not reduced
    again, and windows over a symbol's bars need no shuffle.  Call it again when
    the feed has grown; files of the earlier table stay for those who still read
    them.  :func:`forget_bars` goes back to the feed.
    """
    current = normalize_bars(read_table(spark, data_dir, "stock_prices")).withColumn("year", F.year("date"))
    path = fresh_location(spark, "bars_by_symbol")
    forget_bars(spark, data_dir)
    dealt = current.repartition(buckets, "symbol").sortWithinPartitions("year", "symbol", "date")
    table = dealt.write.partitionBy("year").bucketBy(buckets, "symbol").sortBy("symbol", "date").option("path", path)
    table.saveAsTable(_bars_table(data_dir))
    return _bars_table(data_dir)


def forget_bars(spark: SparkSession, data_dir: str) -> None:
    """Take the bars of ``data_dir`` from its price feed again."""
    spark.sql(f"DROP TABLE IF EXISTS {_bars_table(data_dir)}")


def bars(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The bars of ``data_dir``, stored ones if there are any, optionally restricted to a date range."""
    if spark.catalog.tableExists(_bars_table(data_dir)):
        stored = spark.table(_bars_table(data_dir))
        if start is not None:
            stored = stored.where((F.col("date") >= F.lit(start)) & (F.col("year") >= start.year))
        if end is not None:
            stored = stored.where((F.col("date") <= F.lit(end)) & (F.col("year") <= end.year))
        return stored.select(*BAR_COLUMNS)
    return normalize_bars(read_table(spark, data_dir, "stock_prices"), start, end)


def indicators(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
    rsi_period: int = config.RSI_PERIOD,
) -> DataFrame:
    """The indicators table over ``[start, end]``; warm-up starts at ``start``."""
    return technical_indicators(bars(spark, data_dir, start, end), rsi_period)


def recent_indicators(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """The indicators table over ``[start, end]`` with ``recency`` (1 = each symbol's newest row)."""
    return indicators_with_recency(bars(spark, data_dir, start, end))
