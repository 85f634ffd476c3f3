"""Valuation: last price against the newest EPS and the all-history price range.

Each input is first reduced to one row per symbol, so the joins are between
per-symbol tables already partitioned by symbol.  The EPS and price range may
postdate the price date (look-ahead); both dates are output to keep that visible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitas.functions.labels import price_band, valuation_band


def price_facts(all_bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per symbol with a bar in ``[start, end]``: newest in-range date and close, all-history high/low close.

    One aggregation over one read of the bars, instead of a range read and a
    full read joined back together.
    """
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    range_date = F.when(in_range, F.col("date"))
    facts = all_bars.groupBy("symbol").agg(
        F.max(range_date).alias("price_date"),
        F.max_by("close", range_date).alias("price"),
        F.max("close").alias("high_close"),
        F.min("close").alias("low_close"),
    )
    return facts.where(F.col("price_date").isNotNull())


def newest_eps(income: DataFrame) -> DataFrame:
    return income.groupBy("symbol").agg(F.max("date").alias("eps_date"), F.max_by("EPS", "date").alias("eps"))


def join_price_eps(all_bars: DataFrame, income: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Last price in ``[start, end]``, newest EPS and full-history high/low close, per symbol having both."""
    return (
        price_facts(all_bars, start, end)
        .join(newest_eps(income), "symbol", "inner")
        .select("symbol", "price_date", "price", "eps_date", "eps", "high_close", "low_close")
    )


def pe_column(price: F.Column, eps: F.Column) -> F.Column:
    """``price / eps`` for a positive EPS and a known price, else NULL."""
    return F.when((eps > 0) & price.isNotNull(), price / eps)


def pe_ratio(joined: DataFrame) -> DataFrame:
    return joined.select("symbol", "price", "eps", pe_column(F.col("price"), F.col("eps")).alias("pe"))


def position_column(price: F.Column, low: F.Column, high: F.Column) -> F.Column:
    """Where ``price`` sits between ``low`` and ``high`` (%); 50 for a flat range."""
    return (
        F.when(price.isNull(), F.lit(None))
        .when(high == low, F.lit(50.0))
        .otherwise((price - low) / (high - low) * F.lit(100.0))
    )


def price_position(all_bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Where each symbol's last close in ``[start, end]`` sits in its all-history close range (%)."""
    facts = price_facts(all_bars, start, end)
    pos = position_column(F.col("price"), F.col("low_close"), F.col("high_close"))
    return facts.select("symbol", "price", pos.alias("position"))


def valuation_screen(joined: DataFrame) -> DataFrame:
    """Price, P/E with its band and price position with its band, per symbol."""
    pe = pe_column(F.col("price"), F.col("eps"))
    pos = position_column(F.col("price"), F.col("low_close"), F.col("high_close"))
    staged = joined.withColumns({"pe": pe, "position": pos})
    return staged.select(
        "symbol",
        "price_date",
        "price",
        "eps_date",
        "eps",
        "pe",
        valuation_band(F.col("pe")).alias("pe_band"),
        "position",
        price_band(F.col("position")).alias("position_band"),
    )


def valuation_history(bars: DataFrame, income: DataFrame) -> DataFrame:
    """P/E and price position of every bar, from the quarters and closes up to its day.

    Quarters and bars of a symbol are laid into one series by date, a quarter
    before a bar of the same day, so both are carried forward in one window.
    """
    quarter = F.struct(F.col("date").alias("eps_date"), F.col("EPS").alias("eps"))
    series = bars.select("symbol", "date", "close", F.lit(1).alias("_bar")).unionByName(
        income.select("symbol", "date", F.lit(0).alias("_bar"), quarter.alias("_quarter")), allowMissingColumns=True
    )
    so_far = Window.partitionBy("symbol").orderBy("date", "_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = series.select(
        "symbol",
        "date",
        "close",
        "_bar",
        F.last("_quarter", ignorenulls=True).over(so_far).alias("_quarter"),
        F.max("close").over(so_far).alias("high_close"),
        F.min("close").over(so_far).alias("low_close"),
    ).where(F.col("_bar") == 1)
    pe = pe_column(F.col("close"), F.col("eps"))
    position = position_column(F.col("close"), F.col("low_close"), F.col("high_close"))
    valued = known.select("*", "_quarter.*").withColumns({"pe": pe, "position": position})
    return valued.select(
        "symbol",
        "date",
        "close",
        "eps_date",
        "eps",
        "pe",
        valuation_band(F.col("pe")).alias("pe_band"),
        "high_close",
        "low_close",
        "position",
        price_band(F.col("position")).alias("position_band"),
    )
