"""Daily bars: from the raw price feed to one typed bar per symbol and date.

The feed re-sends whole histories, so one (symbol, date) arrives once per
fetch, and a heavily watched symbol can hold a large share of raw rows.  The
collapse to one bar per key is a keyed aggregation with map-side partial
aggregation, so repeated fetches are merged before the shuffle and a hot
symbol costs no more than its number of trading days downstream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas.functions import labels
from equitas.functions.numeric import nan_to_null
from equitas.functions.text import clean_symbol

BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")

# Feed field -> bar column.
_FEED_FIELDS = (("open", "open"), ("max", "high"), ("min", "low"), ("close", "close"), ("Trading_Volume", "volume"))


def in_date_order() -> Window:
    return Window.partitionBy("symbol").orderBy("date")


def trailing(n: int) -> Window:
    """The current row and the ``n - 1`` rows before it, within a symbol."""
    return in_date_order().rowsBetween(1 - n, Window.currentRow)


def _date_string_range(start: dt.date | None, end: dt.date | None) -> Column | None:
    """Range predicate on the raw ``YYYY-MM-DD`` text.

    Dates are parsed strictly as ``yyyy-MM-dd``, so every row that survives
    parsing is a ten-character ISO date whose text order is its date order;
    the predicate on the raw column can therefore be pushed into the Parquet
    scan, where a predicate on the parsed value could not.
    """
    cond = None
    if start is not None:
        cond = F.col("date") >= F.lit(start.isoformat())
    if end is not None:
        upper = F.col("date") <= F.lit(end.isoformat())
        cond = upper if cond is None else cond & upper
    return cond


def parse_feed_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def normalize_bars(prices: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Raw ``stock_prices`` -> bars: one row per (symbol, date), the latest fetch winning.

    Records tied on the latest ``fetched_at`` are identical, so a per-column
    ``max_by`` picks one consistent record while keeping NULL prices of that
    record.  An intraday partial bar survives only if no later fetch covers
    its day.  ``start``/``end`` restrict the dates (inclusive) before the
    aggregation so the restriction reaches the scan.  A NaN price becomes
    NULL, so ordering comparisons never see NaN.
    """
    raw = prices
    cond = _date_string_range(start, end)
    if cond is not None:
        raw = raw.where(cond)
    parsed = raw.select(
        F.col("stock_id").alias("symbol"),
        parse_feed_date(F.col("date")).alias("date"),
        F.col("fetched_at"),
        *[F.col(src).alias(dst) for src, dst in _FEED_FIELDS],
    ).where(F.col("date").isNotNull())
    latest = parsed.groupBy("symbol", "date").agg(
        *[F.max_by(dst, "fetched_at").alias(dst) for _, dst in _FEED_FIELDS]
    )
    return latest.select(
        "symbol",
        "date",
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint"),
    )


def filter_date_range(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Bars with ``start <= date <= end``."""
    return bars.where(F.col("date").between(F.lit(start), F.lit(end)))


def lookback_range(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    """The inclusive range of ``days`` calendar days before ``as_of`` and ``as_of`` itself."""
    return as_of - dt.timedelta(days=days), as_of


def filter_lookback(bars: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    start, end = lookback_range(as_of, days)
    return filter_date_range(bars, start, end)


def watchlist(requests: DataFrame, market: str = "TW") -> DataFrame:
    """Distinct cleaned symbols users asked for in ``market``."""
    cleaned = requests.where(F.col("market") == market).select(clean_symbol(F.col("symbol_text")).alias("watch"))
    return cleaned.where(F.length("watch") > 0).distinct()


def filter_symbols(bars: DataFrame, requests: DataFrame, market: str = "TW") -> DataFrame:
    """Bars of the requested symbols; each bar once however often it was asked for.

    A semi join against the distinct watchlist: adaptive execution broadcasts
    the list when its measured size is small and falls back to a shuffle join
    otherwise.
    """
    watch = watchlist(requests, market)
    return bars.join(watch, F.upper(bars["symbol"]) == watch["watch"], "left_semi")


def price_changes(bars: DataFrame) -> DataFrame:
    """Close-to-close change per bar, and its non-negative gain and loss parts."""
    change = F.col("close") - F.lag("close").over(in_date_order())
    return (
        bars.withColumn("change", change)
        .withColumn("gain", F.when(F.col("change") > 0, F.col("change")).otherwise(F.lit(0.0)))
        .withColumn("loss", F.when(F.col("change") < 0, -F.col("change")).otherwise(F.lit(0.0)))
    )


def bar_counts(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def price_range(bars: DataFrame) -> DataFrame:
    """Highest, lowest and mean close over the whole history given."""
    return bars.groupBy("symbol").agg(
        F.max("close").alias("high_close"), F.min("close").alias("low_close"), F.avg("close").alias("mean_close")
    )


def bar_direction(bars: DataFrame) -> DataFrame:
    """``up`` when the close is at or above the open, else ``down``, per bar."""
    return bars.select("symbol", "date", labels.bar_direction(F.col("open"), F.col("close")).alias("direction"))


def number_rows(df: DataFrame, key: str, date_col: str, newest_first: bool) -> DataFrame:
    """Add ``pos``: the 1-based position of each row within its ``key`` by date."""
    order = F.col(date_col).desc() if newest_first else F.col(date_col).asc()
    return df.withColumn("pos", F.row_number().over(Window.partitionBy(key).orderBy(order)))


def newest(df: DataFrame, n: int, key: str = "symbol", date_col: str = "date") -> DataFrame:
    """The ``n`` newest rows per ``key`` with ``pos`` (1 = newest).

    A ``row_number`` filter that Spark plans as a per-group limit, so rows
    beyond ``n`` are dropped before the shuffle.
    """
    return number_rows(df, key, date_col, newest_first=True).where(F.col("pos") <= n)
