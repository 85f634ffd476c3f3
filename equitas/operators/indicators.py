"""Technical indicators over row windows of each symbol's bars.

Windows count rows, not calendar days, and gaps are not filled.  All framed
indicators share one partitioning (symbol) and one order (date), so Spark
plans them as a single shuffle and a single sort; the recursive ones follow
in a grouped pass on the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas import config
from equitas.operators.bars import BAR_COLUMNS, in_date_order, price_changes, trailing
from equitas.operators.recursive import add_kd_macd

INDICATOR_COLUMNS = BAR_COLUMNS + (
    "ma5",
    "ma10",
    "ma20",
    "ma60",
    "rsi",
    "rsv",
    "k",
    "d",
    "macd",
    "macd_signal",
    "macd_hist",
    "willr",
)


def moving_average(n: int, col: str = "close") -> Column:
    """Mean of the non-missing values among the current and previous ``n - 1`` rows."""
    return F.avg(col).over(trailing(n))


def with_moving_averages(bars: DataFrame, periods: tuple[int, ...] = config.MA_PERIODS) -> DataFrame:
    return bars.withColumns({f"ma{n}": moving_average(n) for n in periods})


def _rsi_formula(avg_gain: Column, avg_loss: Column) -> Column:
    return F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)


def rsi_expr(period: int) -> Column:
    """Simple-mean RSI on a frame of exactly ``period`` rows (needs ``gain``/``loss`` columns).

    NULL on a symbol's first ``period - 1`` rows; 100 when the average loss is 0
    and the average gain positive; NULL when both are 0.
    """
    g = F.avg("gain").over(trailing(period))
    loss = F.avg("loss").over(trailing(period))
    full = F.row_number().over(in_date_order()) >= period
    value = F.when(loss == 0, F.when(g > 0, F.lit(100.0))).otherwise(_rsi_formula(g, loss))
    return F.when(full, value)


def with_rsi(bars: DataFrame, period: int = config.RSI_PERIOD, name: str = "rsi") -> DataFrame:
    return price_changes(bars).withColumn(name, rsi_expr(period)).drop("change", "gain", "loss")


def with_rsi_neutral(bars: DataFrame, period: int = config.RSI_PERIOD) -> DataFrame:
    """RSI over partial frames; an average loss of 0 gives exactly 50."""
    changed = price_changes(bars)
    changed = changed.withColumns(
        {"avg_gain": F.avg("gain").over(trailing(period)), "avg_loss": F.avg("loss").over(trailing(period))}
    )
    neutral = F.when(F.col("avg_loss") == 0, F.lit(50.0)).otherwise(_rsi_formula(F.col("avg_gain"), F.col("avg_loss")))
    return changed.withColumn("rsi_neutral", neutral).drop("change", "gain", "loss")


def _extremes(n: int) -> tuple[Column, Column, Column]:
    """Lowest low, highest high and whether all ``n`` rows exist with both present."""
    frame = trailing(n)
    both = F.when(F.col("low").isNotNull() & F.col("high").isNotNull(), F.lit(1))
    complete = F.count(both).over(frame) == n
    return F.min("low").over(frame), F.max("high").over(frame), complete


def rsv_expr(n: int = config.KD_WINDOW) -> Column:
    """Raw stochastic value: ``100 * (close - LL) / (HH - LL)`` over ``n`` complete rows."""
    lowest, highest, complete = _extremes(n)
    return F.when(complete & (highest != lowest), F.lit(100.0) * (F.col("close") - lowest) / (highest - lowest))


def willr_expr(n: int = config.WILLR_PERIOD) -> Column:
    """Williams %R: ``-100 * (HH - close) / (HH - LL)`` over ``n`` complete rows.

    Written as ``100 * (close - HH) / (HH - LL)``, which is the same value but
    gives +0, not -0, when the close is the period high.
    """
    lowest, highest, complete = _extremes(n)
    return F.when(complete & (highest != lowest), F.lit(100.0) * (F.col("close") - highest) / (highest - lowest))


def with_framed_indicators(bars: DataFrame, rsi_period: int = config.RSI_PERIOD) -> DataFrame:
    """Moving averages, RSI, RSV and Williams %R in one window pass."""
    changed = price_changes(bars)
    framed = changed.withColumns({f"ma{n}": moving_average(n) for n in config.MA_PERIODS})
    framed = framed.withColumns({"rsi": rsi_expr(rsi_period), "rsv": rsv_expr(), "willr": willr_expr()})
    return framed.drop("change", "gain", "loss")


def technical_indicators(bars: DataFrame, rsi_period: int = config.RSI_PERIOD) -> DataFrame:
    """The indicators table: bars plus every indicator column, one row per bar."""
    framed = with_framed_indicators(bars, rsi_period)
    return add_kd_macd(framed).select(*INDICATOR_COLUMNS)


def recency() -> Column:
    """1 on a symbol's newest row, 2 on the one before, and so on."""
    return F.count(F.lit(1)).over(Window.partitionBy("symbol")) - F.row_number().over(in_date_order()) + 1


def indicators_with_recency(bars: DataFrame, rsi_period: int = config.RSI_PERIOD) -> DataFrame:
    """The indicators table plus ``recency`` (1 = newest row).

    It is computed in the same window pass, before the grouped recursion.  Consumers that need a symbol's newest rows then filter
    on ``recency`` instead of ranking again: the grouped pass does not keep
    Spark's knowledge that rows are partitioned by symbol, so a ranking or
    aggregation after it would shuffle the whole table once more.
    """
    framed = with_framed_indicators(bars, rsi_period).withColumn("recency", recency())
    return add_kd_macd(framed).select(*INDICATOR_COLUMNS, "recency")


def stochastic_kd(bars: DataFrame) -> DataFrame:
    """RSV with its K and D lines (9/3/3)."""
    with_rsv = bars.withColumn("rsv", rsv_expr())
    return add_kd_macd(with_rsv).select("symbol", "date", "rsv", "k", "d")


def macd(bars: DataFrame) -> DataFrame:
    with_rsv = bars.withColumn("rsv", F.lit(None).cast("double"))
    return add_kd_macd(with_rsv).select("symbol", "date", "macd", "macd_signal", "macd_hist")


def williams_r(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "date", willr_expr().alias("willr"))
