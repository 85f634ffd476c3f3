"""Classification expressions that turn indicator and ratio values into labels.

Labels are English identifiers.  A missing input gives a NULL label (except
``rsi_status``, which has an explicit ``insufficient`` state), and a value of
exactly 0 is an ordinary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rsi_status(rsi: Column) -> Column:
    """``insufficient`` for NULL, ``overbought`` at >= 70, ``oversold`` at <= 30, else ``normal``."""
    return (
        F.when(rsi.isNull(), "insufficient")
        .when(rsi >= 70, "overbought")
        .when(rsi <= 30, "oversold")
        .otherwise("normal")
    )


def rsi_zone(rsi: Column) -> Column:
    """Like :func:`rsi_status` without the missing state (the US-market form)."""
    return F.when(rsi >= 70, "overbought").when(rsi <= 30, "oversold").when(rsi.isNotNull(), "normal")


def kd_signal(k: Column, d: Column) -> Column:
    """``bullish`` when K is above D, ``bearish`` otherwise (a tie is bearish)."""
    return F.when(k > d, "bullish").when(k <= d, "bearish")


def macd_trend(macd: Column, signal: Column) -> Column:
    """``bullish`` when MACD is above its signal line, ``bearish`` otherwise."""
    return F.when(macd > signal, "bullish").when(macd <= signal, "bearish")


def willr_zone(willr: Column) -> Column:
    """Strict bounds: ``overbought`` above -20, ``oversold`` below -80."""
    return F.when(willr > -20, "overbought").when(willr < -80, "oversold")


def kd_zone(k: Column) -> Column:
    """Strict bounds: ``overbought`` above 80, ``oversold`` below 20."""
    return F.when(k > 80, "overbought").when(k < 20, "oversold")


def bar_direction(open_: Column, close: Column) -> Column:
    """``up`` when close >= open, otherwise (including a missing price) ``down``."""
    return F.when(close >= open_, "up").otherwise("down")


def price_band(position: Column) -> Column:
    """``high`` at >= 70, ``low`` at <= 30, else ``mid``; NULL stays NULL."""
    return F.when(position >= 70, "high").when(position <= 30, "low").when(position.isNotNull(), "mid")


def valuation_band(pe: Column) -> Column:
    """P/E below 10 ``undervalued``, below 20 ``fair``, below 30 ``elevated``, else ``overvalued``."""
    usable = pe.isNotNull() & (pe != 0)
    return (
        F.when(~usable, F.lit(None).cast("string"))
        .when(pe < 10, "undervalued")
        .when(pe < 20, "fair")
        .when(pe < 30, "elevated")
        .otherwise("overvalued")
    )


def fscore_grade(score: Column) -> Column:
    """``excellent`` at >= 7, ``good`` at >= 5, else ``watch``."""
    return F.when(score >= 7, "excellent").when(score >= 5, "good").when(score.isNotNull(), "watch")
