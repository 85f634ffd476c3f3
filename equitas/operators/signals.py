"""What followed indicator signals: returns after crossings and extremes, against the average bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitas.operators.bars import in_date_order

HORIZONS = (5, 20, 60)
#: Numbers closer than this are equal, so rounding noise makes no crossing.
TOLERANCE = 1e-9

# Signal -> the state column it is read from, and the state whose start it marks.
SIGNALS = {
    "kd_golden": ("kd", "bullish"),
    "kd_death": ("kd", "bearish"),
    "macd_golden": ("macd_state", "bullish"),
    "macd_death": ("macd_state", "bearish"),
    "rsi_overbought": ("rsi_state", "overbought"),
    "rsi_oversold": ("rsi_state", "oversold"),
}


def _above(a: Column, b: Column) -> Column:
    return F.when(a - b >= TOLERANCE, "bullish").when(a.isNotNull() & b.isNotNull(), "bearish")


def signal_backtest(indicators: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Events, mean return and share of gains per signal and horizon (in rows), with the mean of all rows.

    A signal is a row whose state differs from the one before it, both known.
    A return needs a positive close at both ends.  Every pair of signal and
    horizon has a row, also without events.
    """
    rsi = F.col("rsi")
    states = indicators.select(
        "symbol",
        "date",
        F.when(F.col("close") > 0, F.col("close")).alias("close"),
        _above(F.col("k"), F.col("d")).alias("kd"),
        _above(F.col("macd"), F.col("macd_signal")).alias("macd_state"),
        F.when(rsi > 70 - TOLERANCE, "overbought").when(rsi < 30 + TOLERANCE, "oversold").when(rsi.isNotNull(), "normal").alias("rsi_state"),
    )
    order = in_date_order()
    gains = {f"return_{n}": (F.lead("close", n).over(order) / F.col("close") - 1) * 100 for n in horizons}
    begins = {
        name: F.coalesce((F.col(state) == wanted) & (F.lag(state).over(order) != wanted), F.lit(False))
        for name, (state, wanted) in SIGNALS.items()
    }
    rows = states.select(*[c.alias(name) for name, c in (gains | begins).items()])

    def outcome(signal: str, horizon: int) -> Column:
        every = F.col(f"return_{horizon}")
        found = F.when(F.col(signal), every)
        return F.struct(
            F.lit(signal).alias("signal"),
            F.lit(horizon).alias("horizon"),
            F.count(found).alias("events"),
            F.avg(found).alias("mean_return"),
            (F.avg((found >= TOLERANCE).cast("double")) * 100).alias("up_share"),
            F.avg(every).alias("base_return"),
        )

    return rows.agg(F.array(*[outcome(s, h) for s in SIGNALS for h in horizons]).alias("_all")).select(F.inline("_all"))
