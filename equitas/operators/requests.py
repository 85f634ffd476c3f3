"""Analysis requests: validation, and technical summaries over each request's own range.

Many requests may ask for the same symbol (a popular one draws a large share).
Identical (symbol, range, period) requests are answered once.  Running sums over
each symbol's bars answer a range from its ends, however long it is.  The ends
are looked up by symbol and day, so a popular symbol's requests are spread over
as many tasks as they have dates instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas import config
from equitas.functions.labels import rsi_status, rsi_zone
from equitas.functions.numeric import ratio, strip_space
from equitas.functions.text import clean_symbol
from equitas.operators.bars import in_date_order, parse_feed_date, price_changes
from equitas.operators.indicators import moving_average
from equitas.operators.summary import move_columns

REQUEST_KEY = ("symbol", "range_start", "range_end", "rsi_period")


def known_tw_symbols(prices: DataFrame) -> DataFrame:
    """Upper-cased symbols that have at least one bar (a record with a valid date)."""
    valid = prices.where(parse_feed_date(F.col("date")).isNotNull())
    return valid.select(F.upper("stock_id").alias("symbol")).distinct().withColumn("market", F.lit("TW"))


def known_us_symbols(responses: DataFrame) -> DataFrame:
    us = responses.where(F.col("dataset") == "us_price")
    return us.select(F.upper(strip_space(F.col("symbol"))).alias("symbol")).distinct().withColumn("market", F.lit("US"))


def validate_requests(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Every request with its cleaned symbol, ``valid`` and the first ``reason`` that applies.

    ``known`` holds (market, symbol) pairs that exist.  The lookup is a left
    join on both; adaptive execution broadcasts the known list when its
    measured size is small and shuffles otherwise.
    """
    cleaned = requests.withColumn("symbol", clean_symbol(F.col("symbol_text")))
    found = known.select("market", "symbol", F.lit(True).alias("_known"))
    joined = cleaned.join(found, ["market", "symbol"], "left")
    both_dates = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    checked_market = F.col("market").isin("TW", "US")
    reason = (
        F.when(F.length("symbol") == 0, "blank_symbol")
        .when(both_dates & (F.col("start_date") >= F.col("end_date")), "bad_range")
        .when(checked_market & F.col("_known").isNull(), "unknown_symbol")
    )
    return joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_known")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def request_ranges(valid: DataFrame) -> DataFrame:
    """Add ``range_start``/``range_end``: the explicit dates, else a look-back ending on the request day."""
    day = utc_date(F.col("requested_at"))
    explicit = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    start = F.when(explicit, F.col("start_date")).otherwise(F.date_sub(day, F.col("lookback_days")))
    end = F.when(explicit, F.col("end_date")).otherwise(day)
    return valid.withColumns({"range_start": start, "range_end": end})


def running_sums(bars: DataFrame, averages: tuple[int, ...] = ()) -> DataFrame:
    """The table that request ranges are answered from: each bar with its number ``pos`` in the symbol's history, and sums and counts up to it.

    ``until`` is the last day before the next bar; ``averages`` adds moving averages of so many rows.
    """
    up_to = in_date_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return price_changes(bars.withColumn("symbol", F.upper("symbol"))).select(
        "symbol",
        "date",
        "close",
        F.coalesce(F.date_sub(F.lead("date").over(in_date_order()), 1), "date").alias("until"),
        F.row_number().over(in_date_order()).alias("pos"),
        F.sum(F.coalesce("close", F.lit(0.0))).over(up_to).alias("closes"),
        F.count("close").over(up_to).alias("present"),
        F.sum("gain").over(up_to).alias("gains"),
        F.sum("loss").over(up_to).alias("losses"),
        F.count_if(F.col("gain") > 0).over(up_to).alias("rises"),
        F.count_if(F.col("loss") > 0).over(up_to).alias("falls"),
        *[moving_average(n).alias(f"ma{n}") for n in averages],
    )


def _range_facts(keys: DataFrame, running: DataFrame) -> DataFrame:
    """Move, averages and mean gain and loss of each distinct (symbol, range, RSI period) over that range's bars alone.

    ``keys`` has the ``REQUEST_KEY`` columns with upper-cased symbols.  Three
    bars answer a range of any length: its first, its last, and the one before
    the newest ``rsi_period`` rows.  All else is a difference of running sums.
    Whether there was any gain or loss is taken from counts, since differences
    of sums needn't be exactly 0.  The first bar of a range has no change, as
    its predecessor lies outside.
    """
    bounds = running.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    clamped = keys.join(bounds, "symbol").select(
        *REQUEST_KEY, F.greatest("range_start", "_first").alias("_lo"), F.least("range_end", "_last").alias("_hi")
    )
    # The newest bar of every calendar day of a symbol's history.
    days = running.select("symbol", "pos", "date", F.explode(F.sequence("date", "until")).alias("day"))
    start = days.select("symbol", F.col("day").alias("_lo"), (F.col("pos") + (F.col("date") < F.col("day")).cast("int")).alias("first"))
    end = days.select("symbol", F.col("day").alias("_hi"), F.col("pos").alias("last"))
    found = clamped.where("_lo <= _hi").join(start, ["symbol", "_lo"]).join(end, ["symbol", "_hi"]).where("first <= last")

    places = {"first": F.col("first"), "last": F.col("last"), "base": F.greatest(F.col("last") - F.col("rsi_period"), F.col("first"))}
    wanted = found.select(*REQUEST_KEY, F.explode(F.create_map(*[x for name, at in places.items() for x in (F.lit(name), at)])).alias("role", "pos"))
    bar = F.struct("pos", *[column for column in running.columns if column not in ("symbol", "pos", "until")])
    bars = wanted.join(running, ["symbol", "pos"]).groupBy(*REQUEST_KEY)
    found = bars.agg(*[F.max(F.when(F.col("role") == name, bar)).alias(name) for name in places])
    count = F.col("last.pos") - F.col("first.pos") + 1

    def mean_change(total: str, times: str) -> Column:
        summed = F.col(f"last.{total}") - F.col(f"base.{total}")
        return F.when(F.col(f"last.{times}") == F.col(f"base.{times}"), 0.0).otherwise(summed / F.least(count, "rsi_period"))

    closes = F.col("last.closes") - F.col("first.closes") + F.coalesce("first.close", F.lit(0.0))
    present = F.col("last.present") - F.col("first.present") + F.col("first.close").isNotNull().cast("int")
    return found.select(
        *REQUEST_KEY,
        F.col("first.date").alias("first_date"),
        F.col("last.date").alias("last_date"),
        F.col("first.close").alias("start_close"),
        F.col("last.close").alias("end_close"),
        count.cast("long").alias("bars"),
        mean_change("gains", "rises").alias("_g"),
        mean_change("losses", "falls").alias("_l"),
        *[F.when(count >= n, F.col(f"last.ma{n}")).otherwise(F.try_divide(closes, present)).alias(f"ma{n}") for n in config.MA_PERIODS if f"ma{n}" in running.columns],
    )


def range_summaries(keys: DataFrame, running: DataFrame) -> DataFrame:
    """Technical summary of each distinct (symbol, range, RSI period), with the RSI on the last bar."""
    summary = _range_facts(keys, running)
    g, loss = F.col("_g"), F.col("_l")
    value = F.when(loss == 0, F.when(g > 0, F.lit(100.0))).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / loss))
    rsi = F.when(F.col("bars") >= F.col("rsi_period"), value)
    change_pct = ratio(F.col("end_close") - F.col("start_close"), F.col("start_close")) * F.lit(100.0)
    return summary.select(
        *REQUEST_KEY,
        "first_date",
        "last_date",
        "start_close",
        "end_close",
        change_pct.alias("change_pct"),
        "bars",
        rsi.alias("rsi"),
        rsi_status(rsi).alias("rsi_status"),
    )


def request_reports(validated: DataFrame, running: DataFrame, market: str = "TW") -> DataFrame:
    """Answer each valid request of ``market`` that has bars in its range, from their :func:`running_sums`."""
    valid = request_ranges(validated.where(F.col("valid") & (F.col("market") == market)))
    keys = valid.select(*REQUEST_KEY).distinct()
    answers = range_summaries(keys, running)
    return valid.select("request_id", *REQUEST_KEY).join(answers, list(REQUEST_KEY), "inner").select(
        "request_id",
        "symbol",
        "first_date",
        "last_date",
        "start_close",
        "end_close",
        "change_pct",
        "bars",
        "rsi",
        "rsi_status",
    )


def us_request_reports(validated: DataFrame, running: DataFrame) -> DataFrame:
    """Answer each valid US request that has bars in its range, with averages and the neutral RSI, from :func:`running_sums` with averages."""
    valid = request_ranges(validated.where(F.col("valid") & (F.col("market") == "US")))
    facts = move_columns(_range_facts(valid.select(*REQUEST_KEY).distinct(), running))
    strength = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide("_g", "_l"))
    answers = facts.withColumn("rsi_neutral", F.when(F.col("_l") == 0, F.lit(50.0)).otherwise(strength))
    return valid.select("request_id", *REQUEST_KEY).join(answers, list(REQUEST_KEY)).select(
        "request_id",
        "symbol",
        "first_date",
        "last_date",
        "start_close",
        "end_close",
        "change",
        "change_pct",
        "bars",
        *[f"ma{n}" for n in config.MA_PERIODS],
        "rsi_neutral",
        rsi_zone(F.col("rsi_neutral")).alias("rsi_status"),
    )
