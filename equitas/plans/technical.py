"""Technical-analysis jobs: bars, indicators, their labels and the RSI screen.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw feed
tables, and returns a lazy DataFrame.  Jobs whose product is a stored table
write it under the session's shared output folder and return the table as read
back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas import config
from equitas.functions import labels
from equitas.operators import bars as bar_ops
from equitas.operators import indicators as ind
from equitas.operators.recursive import add_ema
from equitas.operators.summary import industry_breadth, period_summary
from equitas.plans.common import bars, indicators, recent_indicators
from equitas.sources.sinks import fresh_location, read_by_year, write_by_year
from equitas.sources.tables import read_table

BARS_TABLE = "bars"
INDICATORS_TABLE = "indicators"


def normalize_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the price feed to one bar per symbol and date and store it as the bars table.

    Stored partitioned by year and sorted by symbol and date within each
    file, so readers that select a date range or a symbol skip files and row
    groups.
    """
    path = fresh_location(spark, BARS_TABLE)
    write_by_year(bars(spark, data_dir), path, sort_cols=("symbol", "date"))
    return read_by_year(spark, path).select(*bar_ops.BAR_COLUMNS)


def technical_analysis_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """Compute and store the indicators table over ``[start, end]``."""
    path = fresh_location(spark, INDICATORS_TABLE)
    write_by_year(indicators(spark, data_dir, start, end), path, sort_cols=("symbol", "date"))
    return read_by_year(spark, path).select(*ind.INDICATOR_COLUMNS)


def ema_job(spark: SparkSession, data_dir: str, span: int = config.MACD_FAST) -> DataFrame:
    """EMA of the close over each symbol's whole history."""
    b = bars(spark, data_dir).select("symbol", "date", "close")
    return add_ema(b, "close", span, "ema").select("symbol", "date", "ema")


def moving_averages_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = config.DEFAULT_START,
    end: dt.date = config.DEFAULT_END,
) -> DataFrame:
    """5/10/20/60-row moving averages of the close over ``[start, end]``; partial frames count."""
    b = bars(spark, data_dir, start, end)
    return ind.with_moving_averages(b).select("symbol", "date", "close", "ma5", "ma10", "ma20", "ma60")


def rsi_job(spark: SparkSession, data_dir: str, period: int = config.RSI_PERIOD) -> DataFrame:
    """Simple-mean RSI per symbol and bar over the whole history."""
    return ind.with_rsi(bars(spark, data_dir), period).select("symbol", "date", "rsi")


def rsi_neutral_job(spark: SparkSession, data_dir: str, period: int = config.RSI_PERIOD) -> DataFrame:
    """Neutral-variant RSI (partial frames, 50 on zero loss) with its average gain and loss."""
    return ind.with_rsi_neutral(bars(spark, data_dir), period).select(
        "symbol", "date", "avg_gain", "avg_loss", "rsi_neutral"
    )


def stochastic_kd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stochastic value with its K and D lines per symbol and bar."""
    return ind.stochastic_kd(bars(spark, data_dir))


def macd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal line and histogram per symbol and bar."""
    return ind.macd(bars(spark, data_dir))


def williams_r_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Williams %R over 14 complete rows per symbol and bar."""
    return ind.williams_r(bars(spark, data_dir))


def price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close change per bar with its gain and loss parts."""
    return bar_ops.price_changes(bars(spark, data_dir)).select("symbol", "date", "change", "gain", "loss")


def rsi_screen_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Which symbols are overbought or oversold at the end of the look-back, and how far each moved."""
    start, end = bar_ops.lookback_range(as_of, days)
    return period_summary(bars(spark, data_dir, start, end))


def industry_screen_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Market breadth of the RSI screen per market and industry of the company lists."""
    companies = read_table(spark, data_dir, "listed_companies").select(
        F.lit("TWSE").alias("market"), F.col("company_code").alias("code"), "industry"
    ).unionByName(
        read_table(spark, data_dir, "otc_companies").select(
            F.lit("TPEx").alias("market"), F.col("company_code").alias("code"), "industry"
        )
    )
    return industry_breadth(rsi_screen_job(spark, data_dir, as_of, days), companies)


def filter_lookback_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = config.DEFAULT_AS_OF,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Bars of a preset look-back window ending at ``as_of``."""
    if days not in config.LOOKBACK_PRESETS:
        raise ValueError(f"look-back must be one of {config.LOOKBACK_PRESETS}")
    start, end = bar_ops.lookback_range(as_of, days)
    return bar_ops.filter_date_range(bars(spark, data_dir, start, end), start, end)


def filter_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the Taiwan symbols users requested, each bar once."""
    requests = read_table(spark, data_dir, "analysis_requests")
    return bar_ops.filter_symbols(bars(spark, data_dir), requests)


def bar_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per symbol with the first and last date."""
    return bar_ops.bar_counts(bars(spark, data_dir))


def price_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest, lowest and mean close per symbol over its whole history."""
    return bar_ops.price_range(bars(spark, data_dir))


def bar_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up or down per bar (close against open)."""
    return bar_ops.bar_direction(bars(spark, data_dir))


LATEST_COLUMNS = (
    "close",
    "ma5",
    "ma10",
    "ma20",
    "ma60",
    "rsi",
    "k",
    "d",
    "macd",
    "macd_signal",
    "macd_hist",
    "willr",
)


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest indicator row as it stands, NULLs included."""
    newest_rows = recent_indicators(spark, data_dir).where(F.col("recency") == 1)
    return newest_rows.select("symbol", "date", *LATEST_COLUMNS)


def recent_bars_job(spark: SparkSession, data_dir: str, n: int = config.RECENT_BARS) -> DataFrame:
    """Each symbol's ``n`` newest indicator rows, newest first."""
    recent = recent_indicators(spark, data_dir).where(F.col("recency") <= n)
    return recent.select(
        "symbol", "date", F.col("recency").cast("int").alias("pos"), "close", "ma5", "ma10", "ma20", "ma60", "rsi"
    )


def rsi_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI status label per indicator row."""
    return indicators(spark, data_dir).select("symbol", "date", "rsi", labels.rsi_status(F.col("rsi")).alias("status"))


def kd_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullish or bearish KD state per indicator row."""
    return indicators(spark, data_dir).select(
        "symbol", "date", "k", "d", labels.kd_signal(F.col("k"), F.col("d")).alias("signal")
    )


def macd_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullish or bearish MACD state per indicator row."""
    return indicators(spark, data_dir).select(
        "symbol", "date", "macd", "macd_signal", labels.macd_trend(F.col("macd"), F.col("macd_signal")).alias("trend")
    )


def willr_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Williams %R zone per indicator row (strict bounds)."""
    return indicators(spark, data_dir).select("symbol", "date", "willr", labels.willr_zone(F.col("willr")).alias("zone"))


def kd_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-line zone per indicator row (strict bounds)."""
    return indicators(spark, data_dir).select("symbol", "date", "k", labels.kd_zone(F.col("k")).alias("zone"))
