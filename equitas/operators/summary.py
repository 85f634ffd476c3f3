"""Per-symbol summaries of a range of bars: move, averages, latest indicator values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitas import config
from equitas.functions.labels import rsi_status
from equitas.functions.numeric import ratio, strip_space
from equitas.operators.bars import price_changes
from equitas.operators.indicators import moving_average, rsi_expr


def move_columns(df: DataFrame) -> DataFrame:
    """Add ``change`` and ``change_pct`` from ``start_close``/``end_close``."""
    change = F.col("end_close") - F.col("start_close")
    return df.withColumn("change", change).withColumn(
        "change_pct", ratio(F.col("change"), F.col("start_close")) * F.lit(100.0)
    )


def period_summary(
    range_bars: DataFrame,
    rsi_period: int = config.RSI_PERIOD,
    ma_rows: int = 20,
) -> DataFrame:
    """One row per symbol with bars in the range: its move, average and RSI at the end.

    The bars given are taken alone, so the RSI warms up from the range start.
    ``ma20`` is the mean of the closes present among the newest ``ma_rows`` rows,
    as in the indicators table.  One window pass (partitioned by symbol, ordered
    by date) and one aggregation.
    """
    flagged = price_changes(range_bars).withColumns(
        {"rsi": rsi_expr(rsi_period), "ma": moving_average(ma_rows)}
    )
    summary = flagged.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("start_close"),
        F.max_by("close", "date").alias("end_close"),
        F.count(F.lit(1)).alias("bars"),
        F.max_by("ma", "date").alias("ma20"),
        F.max_by("rsi", "date").alias("rsi"),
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
        "ma20",
        "rsi",
        rsi_status(F.col("rsi")).alias("status"),
    )


def industry_breadth(screen: DataFrame, companies: DataFrame) -> DataFrame:
    """Market breadth per (market, industry): how many symbols are overbought, oversold or normal.

    ``screen`` is one row per symbol with ``status`` and ``change_pct`` (the RSI
    screen); ``companies`` has ``market``, ``code`` and ``industry``.  Codes are
    matched after trimming surrounding white space; a company listed twice in
    one list counts once, one listed in both markets counts in each.
    """
    listed = companies.select(
        "market", strip_space(F.col("code")).alias("symbol"), F.col("industry")
    ).distinct()
    joined = screen.join(listed, "symbol", "inner")

    def with_status(name: str):
        return F.count(F.when(F.col("status") == name, F.lit(1))).alias(name)

    return joined.groupBy("market", "industry").agg(
        F.count(F.lit(1)).alias("symbols"),
        with_status("overbought"),
        with_status("oversold"),
        with_status("normal"),
        with_status("insufficient"),
        F.avg("change_pct").alias("mean_change_pct"),
    )
