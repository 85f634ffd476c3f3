"""Report jobs: display tables, labels, report inputs and the per-symbol report text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas import config
from equitas.operators import fundamentals as fund
from equitas.operators import reports as rep
from equitas.operators import revenue as rev
from equitas.operators.bars import lookback_range, number_rows
from equitas.operators.indicators import indicators_with_recency
from equitas.operators.summary import period_summary
from equitas.plans.common import bars, indicators, recent_indicators
from equitas.plans.fundamental import financial_ratios_job, income_rows, revenue_rows, score_and_ratios


def period_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month and quarter labels of the statement dates."""
    return rep.period_labels(income_rows(spark, data_dir))


def rounded_bars(spark: SparkSession, data_dir: str, n: int = config.RECENT_BARS) -> DataFrame:
    """The ``n`` newest indicator rows with prices, averages and RSI rounded to cents."""
    return rep.rounded_bars(recent_indicators(spark, data_dir).where(F.col("recency") <= n))


def rounded_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's ten newest bars with prices, averages and RSI rounded to cents."""
    return rounded_bars(spark, data_dir)


def formatted_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of the newest four quarters of the key income accounts."""
    return rep.formatted_statements(fund.recent_statements(income_rows(spark, data_dir)))


def trend_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of the six newest months of revenue and their growth."""
    return rep.trend_labels(rev.recent_revenue(rev.revenue_growth(revenue_rows(spark, data_dir))))


def bars_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's ten newest indicator rows as one JSON array."""
    return rep.bars_json(recent_indicators(spark, data_dir))


def fundamentals_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display line per evaluated score test and available ratio."""
    return rep.fundamentals_digest(*score_and_ratios(spark, data_dir))


def sign_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative flags of MACD histogram, net income, EPS and revenue YoY."""
    growth = rev.revenue_growth(revenue_rows(spark, data_dir))
    return rep.sign_flags(indicators(spark, data_dir), income_rows(spark, data_dir), growth)


def ratio_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot ratio with its group and whether it is good."""
    return rep.ratio_health(financial_ratios_job(spark, data_dir))


def _screen(spark: SparkSession, data_dir: str, as_of: dt.date, days: int) -> DataFrame:
    start, end = lookback_range(as_of, days)
    return period_summary(bars(spark, data_dir, start, end))


def join_report_inputs_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """The RSI screen per symbol with health score and ratios attached."""
    score, ratios = score_and_ratios(spark, data_dir)
    return rep.join_report_inputs(_screen(spark, data_dir, as_of, days), score, ratios)


def report_prompts_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """One report text per symbol over the look-back ending at ``as_of``.

    The indicators are computed on the range's bars alone, as the analysis
    screen does, so their warm-up starts at the range start.
    """
    start, end = lookback_range(as_of, days)
    range_indicators = indicators_with_recency(bars(spark, data_dir, start, end))
    score, ratios = score_and_ratios(spark, data_dir)
    revenue = rev.newest_growth(rev.revenue_growth(revenue_rows(spark, data_dir)))
    return rep.report_prompts(rep.report_facts(range_indicators), rep.fundamentals_digest(score, ratios), revenue)


def order_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every row in its series: bars oldest first, statements and revenue newest first."""

    def numbered(df: DataFrame, series: str, date_col: str, newest_first: bool) -> DataFrame:
        rows = number_rows(df.select("symbol", F.col(date_col).alias("date")), "symbol", "date", newest_first)
        return rows.select(F.lit(series).alias("series"), "symbol", "date", F.col("pos").cast("int"))

    return (
        numbered(bars(spark, data_dir), "bars", "date", False)
        .unionByName(numbered(income_rows(spark, data_dir), "income", "date", True))
        .unionByName(numbered(revenue_rows(spark, data_dir), "revenue", "revenue_date", True))
    )
