"""Report inputs: display tables, JSON bar arrays, digest lines and the report text per symbol.

All text is built with built-in expressions.  Per-symbol collections are
bounded (ten bars, eleven digest items), so no unbounded group is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas import config
from equitas.functions import text
from equitas.functions.labels import kd_signal, macd_trend, rsi_status, willr_zone
from equitas.functions.numeric import round_half_even

JSON_BAR_FIELDS = (
    "open",
    "high",
    "low",
    "close",
    "volume",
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

US_BAR_FIELDS = ("open", "high", "low", "close", "volume", "ma5", "ma10", "ma20", "ma60", "rsi_neutral")

FLAG_ITEMS = ("f_roa", "f_ni", "f_droa", "f_dgm")
RATIO_ITEMS = ("roe", "roa", "gross_margin", "net_margin", "current_ratio", "debt_ratio", "latest_eps")
# Ratios shown without a percent sign.
PLAIN_RATIOS = ("current_ratio", "latest_eps")
# Display names of the digest items.
ITEM_NAMES = {
    "f_roa": "ROA positive",
    "f_ni": "Net income positive",
    "f_droa": "ROA improved",
    "f_dgm": "Gross margin improved",
    "roe": "ROE",
    "roa": "ROA",
    "gross_margin": "Gross margin",
    "net_margin": "Net margin",
    "current_ratio": "Current ratio",
    "debt_ratio": "Debt ratio",
    "latest_eps": "EPS",
}


def rounded_bars(recent: DataFrame) -> DataFrame:
    """Prices, averages and RSI rounded to two decimals, ties decided on the exact binary value."""
    cols = ("open", "high", "low", "close", "ma5", "ma10", "ma20", "ma60", "rsi")
    return recent.select("symbol", "date", *[round_half_even(F.col(c), 2).alias(c) for c in cols])


def formatted_statements(recent: DataFrame) -> DataFrame:
    names = (
        ("Revenue", "revenue_text"),
        ("GrossProfit", "gross_profit_text"),
        ("OperatingIncome", "operating_income_text"),
        ("IncomeAfterTaxes", "net_income_text"),
        ("EPS", "eps_text"),
    )
    return recent.select("symbol", "date", *[text.whole_with_commas(F.col(a)).alias(b) for a, b in names])


def trend_labels(recent_revenue: DataFrame) -> DataFrame:
    return recent_revenue.select(
        "symbol",
        "revenue_date",
        text.revenue_label(F.col("revenue")).alias("revenue_label"),
        text.fixed_one_decimal(F.col("mom"), "%").alias("mom_label"),
        text.fixed_one_decimal(F.col("yoy"), "%").alias("yoy_label"),
    )


def period_labels(rows: DataFrame) -> DataFrame:
    d = F.col("date")
    return rows.select(
        "symbol",
        "date",
        text.day_label(d).alias("day_label"),
        text.month_label(d).alias("month_label"),
        text.quarter_label(d).alias("quarter_label"),
    )


def json_array(rows_wanted: Column, fields: tuple[str, ...] = JSON_BAR_FIELDS) -> Column:
    """JSON array text of the wanted rows of a group, oldest first, every key written even when NULL."""
    element = F.struct(text.day_label(F.col("date")).alias("date"), *[F.col(c) for c in fields])
    keyed = F.when(rows_wanted, F.struct(F.col("date").alias("at"), element.alias("row")))
    ordered = F.sort_array(F.collect_list(keyed))
    return F.to_json(F.transform(ordered, lambda r: r["row"]), {"ignoreNullFields": "false"})


def bars_json(indicators: DataFrame, n: int = config.RECENT_BARS) -> DataFrame:
    """Each symbol's ``n`` newest indicator rows as one JSON array, oldest first, NULLs written.

    ``indicators`` carries ``recency`` (1 = newest row); only the ``n`` newest
    rows per symbol reach the shuffle and the bounded collection.
    """
    recent = indicators.where(F.col("recency") <= n)
    return recent.groupBy("symbol").agg(json_array(F.lit(True)).alias("bars_json"))


def _long(df: DataFrame, items: tuple[str, ...]) -> DataFrame:
    return df.select(
        "symbol", *[F.col(c).cast("double").alias(c) for c in items]
    ).unpivot("symbol", list(items), "item", "value")


def _digest_line(item: Column, value: Column) -> Column:
    name = F.coalesce(*[F.when(item == k, F.lit(v)) for k, v in ITEM_NAMES.items()], item)
    flag_text = F.when(value == 1, "passed").otherwise("not passed")
    number = F.format_string("%.2f", round_half_even(value, 2))
    suffix = F.when(item.isin(*PLAIN_RATIOS), F.lit("")).otherwise(F.lit("%"))
    shown = F.when(item.isin(*FLAG_ITEMS), flag_text).otherwise(F.concat(number, suffix))
    return F.concat(name, F.lit(": "), shown)


def fundamentals_digest(score: DataFrame, ratios: DataFrame) -> DataFrame:
    """One display line per evaluated score test and available ratio; ``none`` when a symbol has neither.

    Both inputs are unpivoted once and unioned; a per-symbol window decides
    whether a symbol has any item, so each input is read a single time.
    """
    long = _long(score, FLAG_ITEMS).unionByName(_long(ratios, RATIO_ITEMS))
    per_symbol = Window.partitionBy("symbol")
    flagged = long.withColumns(
        {
            "_any": F.max(F.col("value").isNotNull()).over(per_symbol),
            "_first": F.row_number().over(per_symbol.orderBy("item")) == 1,
        }
    )
    kept = flagged.where(F.col("value").isNotNull() | (~F.col("_any") & F.col("_first")))
    item = F.when(F.col("_any"), F.col("item")).otherwise(F.lit("none"))
    line = F.when(F.col("_any"), _digest_line(F.col("item"), F.col("value"))).otherwise(
        F.lit("No fundamental data available")
    )
    return kept.select("symbol", item.alias("item"), "value", line.alias("line"))


def sign_flags(indicators: DataFrame, income: DataFrame, growth: DataFrame) -> DataFrame:
    """Long table of non-negative flags; a missing value is false except for revenue YoY (counted as 0)."""

    def part(df: DataFrame, series: str, col: str, date_col: str, null_as_zero: bool) -> DataFrame:
        value = F.col(col).cast("double")
        flag = F.coalesce(value, F.lit(0.0)) >= 0 if null_as_zero else F.coalesce(value >= 0, F.lit(False))
        return df.select(
            F.lit(series).alias("series"),
            "symbol",
            F.col(date_col).alias("date"),
            value.alias("value"),
            flag.alias("non_negative"),
        )

    return (
        part(indicators, "macd_hist", "macd_hist", "date", False)
        .unionByName(part(income, "net_income", "IncomeAfterTaxes", "date", False))
        .unionByName(part(income, "eps", "EPS", "date", False))
        .unionByName(part(growth, "revenue_yoy", "yoy", "revenue_date", True))
    )


def ratio_health(ratios: DataFrame) -> DataFrame:
    """Each available snapshot ratio with its group and whether it is good."""
    six = RATIO_ITEMS[:-1]
    long = _long(ratios, six).where(F.col("value").isNotNull()).withColumnRenamed("item", "ratio")
    r, v = F.col("ratio"), F.col("value")
    health = r.isin("current_ratio", "debt_ratio")
    good = F.when(r == "current_ratio", v > 1).when(r == "debt_ratio", v < 50).otherwise(v > 0)
    grp = F.when(health, "health").otherwise("profitability")
    return long.select("symbol", "ratio", "value", grp.alias("grp"), good.alias("good"))


def join_report_inputs(summary: DataFrame, score: DataFrame, ratios: DataFrame) -> DataFrame:
    """Technical summary per symbol with score and ratios attached where they exist."""
    return (
        summary.select("symbol", "change_pct", "rsi", "status")
        .join(score.select("symbol", "total_score", "max_score"), "symbol", "left")
        .join(ratios, "symbol", "left")
    )


def report_facts(range_indicators: DataFrame, n: int = config.RECENT_BARS) -> DataFrame:
    """Per symbol: the period summary, the newest indicator values and the recent-bars JSON, in one pass.

    ``range_indicators`` is the indicators table of the report range with
    ``recency``.  One aggregation per symbol, after a shuffle of the range rows only.
    """
    newest_row = F.col("recency") == 1

    def at_newest(col: str) -> Column:
        return F.max(F.when(newest_row, F.col(col))).alias(col)

    facts = range_indicators.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("start_close"),
        F.max_by("close", "date").alias("end_close"),
        F.count(F.lit(1)).alias("bars"),
        *[at_newest(c) for c in ("ma20", "rsi", "k", "d", "macd", "macd_signal", "willr")],
        json_array(F.col("recency") <= n).alias("bars_json"),
    )
    change = F.col("end_close") - F.col("start_close")
    return facts.select(
        "*",
        (F.try_divide(change, F.col("start_close")) * F.lit(100.0)).alias("change_pct"),
        rsi_status(F.col("rsi")).alias("status"),
        kd_signal(F.col("k"), F.col("d")).alias("kd_state"),
        macd_trend(F.col("macd"), F.col("macd_signal")).alias("macd_state"),
        willr_zone(F.col("willr")).alias("willr_state"),
    )


def _num(x: Column, digits: int = 2) -> Column:
    return F.when(x.isNull(), F.lit(text.NA)).otherwise(F.format_string(f"%.{digits}f", round_half_even(x, digits)))


def report_prompts(facts: DataFrame, digest: DataFrame, revenue: DataFrame) -> DataFrame:
    """One analysis-request text per symbol with a technical summary.

    Sections: the period's move, the indicator states on the last bar, the
    fundamentals digest (or its fallback line), the newest monthly revenue and
    the recent bars as JSON.
    Missing values read ``N/A``.
    """
    digest_text = digest.groupBy("symbol").agg(
        F.concat_ws("\n", F.sort_array(F.collect_list(F.concat(F.lit("- "), F.col("line"))))).alias("digest")
    )
    joined = facts.join(digest_text, "symbol", "left").join(revenue, "symbol", "left")
    na = F.lit(text.NA)
    header = F.format_string(
        "Stock %s, %s to %s (%d bars).",
        F.col("symbol"),
        text.day_label(F.col("first_date")),
        text.day_label(F.col("last_date")),
        F.col("bars"),
    )
    move = F.concat(
        F.lit("Close moved from "),
        _num(F.col("start_close")),
        F.lit(" to "),
        _num(F.col("end_close")),
        F.lit(" ("),
        _num(F.col("change_pct")),
        F.lit("%)."),
    )
    states_line = F.concat(
        F.lit("RSI(14) "),
        _num(F.col("rsi")),
        F.lit(" is "),
        F.col("status"),
        F.lit("; KD is "),
        F.coalesce(F.col("kd_state"), na),
        F.lit("; MACD is "),
        F.coalesce(F.col("macd_state"), na),
        F.lit("; Williams %R zone: "),
        F.coalesce(F.col("willr_state"), F.lit("neutral")),
        F.lit("."),
    )
    fundamentals = F.concat(
        F.lit("Fundamentals:\n"), F.coalesce(F.col("digest"), F.lit("- No fundamental data available"))
    )
    sales = F.concat(
        F.lit("Monthly revenue "),
        F.coalesce(text.month_label(F.col("revenue_date")), na),
        F.lit(": "),
        F.coalesce(F.col("revenue").cast("string"), na),
        F.lit(" (month on month "),
        _num(F.col("revenue_mom")),
        F.lit("%, year on year "),
        _num(F.col("revenue_yoy")),
        F.lit("%)."),
    )
    recent = F.concat(F.lit("Recent bars (JSON, oldest first):\n"), F.coalesce(F.col("bars_json"), F.lit("[]")))
    ask = F.lit("Assess the trend, momentum and valuation, name the main risks, and give a short outlook.")
    prompt = F.concat_ws("\n\n", header, move, states_line, fundamentals, sales, recent, ask)
    return joined.select("symbol", prompt.alias("prompt"))


def us_report_prompts(trend: DataFrame) -> DataFrame:
    """One analysis-request text per US symbol from its trend summary and ``bars_json``.

    The array holds every bar of the range, which is bounded by the symbol's trading days.
    """
    prompt = F.concat(
        F.format_string("US stock %s, ", F.col("symbol")),
        text.day_label(F.col("first_date")),
        F.lit(" to "),
        text.day_label(F.col("last_date")),
        F.lit(".\nClose moved from "),
        _num(F.col("start_close")),
        F.lit(" to "),
        _num(F.col("end_close")),
        F.lit(" ("),
        _num(F.col("change_pct")),
        F.lit("%).\nRSI "),
        _num(F.col("rsi_neutral")),
        F.lit(" is "),
        F.coalesce(F.col("rsi_status"), F.lit(text.NA)),
        F.lit(".\nDaily bars with averages, oldest first:\n"),
        F.col("bars_json"),
        F.lit("\nDescribe the trend, its strength and the main risks."),
    )
    columns = ("symbol", "first_date", "last_date", "start_close", "end_close", "change_pct", "rsi_neutral", "rsi_status")
    return trend.select(*columns, "bars_json", prompt.alias("prompt"))
