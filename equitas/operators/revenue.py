"""Monthly revenue: fold reports and revisions into one figure per month, then growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas import config
from equitas.operators.bars import newest, parse_feed_date


def month_start(year: Column, month: Column) -> Column:
    """First day of the month; NULL for a month outside 1-12 or a year outside 1-9999."""
    valid = month.between(1, 12) & year.between(1, 9999)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def report_rows(month_revenue: DataFrame) -> DataFrame:
    """Raw reports -> (symbol, revenue_date, revenue, published); invalid months dropped."""
    return month_revenue.select(
        F.col("stock_id").alias("symbol"),
        month_start(F.col("revenue_year"), F.col("revenue_month")).alias("revenue_date"),
        F.col("revenue").cast("bigint").alias("revenue"),
        parse_feed_date(F.col("date")).alias("published"),
    ).where(F.col("revenue_date").isNotNull())


def current_revenue(reports: DataFrame) -> DataFrame:
    """One row per (symbol, month): the figure of the latest-published report, NULL and 0 kept.

    Reports tied on publication date are identical, so the choice is
    deterministic; the aggregation is associative, so folding batches of
    reports in any order gives the same table.
    """
    return reports.groupBy("symbol", "revenue_date").agg(
        F.max_by("revenue", "published").alias("revenue"), F.max("published").alias("published")
    )


def revenue_growth(current: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year growth (%) over rows in month order.

    Missing revenue is carried forward from the latest earlier figure first;
    lags count rows, not calendar months.  A zero or missing base gives NULL.
    """
    w = Window.partitionBy("symbol").orderBy("revenue_date")
    filled = F.last("revenue", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = current.withColumn("_filled", filled)

    def growth(rows_back: int) -> Column:
        base = F.lag("_filled", rows_back).over(w)
        return F.when(base != 0, (F.col("_filled") / base - F.lit(1.0)) * F.lit(100.0))

    return staged.select("symbol", "revenue_date", "revenue", growth(1).alias("mom"), growth(12).alias("yoy"))


def recent_revenue(growth: DataFrame, months: int = config.RECENT_REVENUE_MONTHS) -> DataFrame:
    recent = newest(growth, months, date_col="revenue_date")
    return recent.select("symbol", "revenue_date", F.col("pos").cast("int"), "revenue", "mom", "yoy")


def newest_growth(growth: DataFrame) -> DataFrame:
    """Each symbol's newest month with its revenue and growth."""
    return growth.groupBy("symbol").agg(
        F.max("revenue_date").alias("revenue_date"),
        F.max_by("revenue", "revenue_date").alias("revenue"),
        F.max_by("mom", "revenue_date").alias("revenue_mom"),
        F.max_by("yoy", "revenue_date").alias("revenue_yoy"),
    )
