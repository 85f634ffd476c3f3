"""Industry views: how many companies of each industry rise or fall, and a price index per industry.

Companies come from the lists of both markets.  Their codes are matched to
symbols without surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas.functions.numeric import ratio, strip_space
from equitas.operators.bars import in_date_order

# The first number of a par value such as "新台幣 10.0000元".
_PAR_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"


def _codes(condition: Column, name: str) -> Column:
    return F.count(F.when(condition, F.lit(1))).alias(name)


def sector_breadth(companies: DataFrame, rsi_screen: DataFrame, valuation_screen: DataFrame) -> DataFrame:
    """One row per industry of ``companies``; a company counts once, however often it is listed.

    Industries without any screened company keep their row, with counts of 0.
    """
    listed = companies.select("industry", strip_space(F.col("company_code")).alias("symbol")).distinct()
    moves = rsi_screen.select("symbol", "change", "change_pct", "status")
    values = valuation_screen.select("symbol", "pe", "pe_band", "position_band")
    joined = listed.join(moves, "symbol", "left").join(values, "symbol", "left")
    return joined.groupBy("industry").agg(
        F.count(F.lit(1)).alias("companies"),
        _codes(F.col("status").isNotNull(), "screened"),
        _codes(F.col("change") > 0, "advancing"),
        _codes(F.col("change") < 0, "declining"),
        F.avg("change_pct").alias("mean_change_pct"),
        *[_codes(F.col("status") == name, name) for name in ("overbought", "oversold")],
        *[_codes(F.col("pe_band") == name, name) for name in ("undervalued", "fair", "elevated", "overvalued")],
        F.median("pe").alias("median_pe"),
        _codes(F.col("position_band") == "high", "price_high"),
        _codes(F.col("position_band") == "low", "price_low"),
    )


def company_shares(listed: DataFrame, otc: DataFrame) -> DataFrame:
    """``symbol``, ``industry`` and the number of ``shares`` (capital over par value) of each company.

    A company of both lists is taken from ``listed``; companies without a
    positive number of shares are left out.
    """
    both = listed.withColumn("_list", F.lit(0)).unionByName(otc.withColumn("_list", F.lit(1)))
    par = F.regexp_extract("par_value", _PAR_NUMBER, 1).try_cast("double")
    facts = F.struct("industry", ratio(F.col("paid_in_capital").cast("double"), par).alias("shares"))
    one = both.groupBy(strip_space(F.col("company_code")).alias("symbol")).agg(
        F.min_by(facts, F.struct("_list", "company_code")).alias("_facts")
    )
    return one.select("symbol", "_facts.*").where(F.col("shares") > 0)


def industry_index(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily index per industry, weighted by market value and starting from 100.

    A day's return compares members with their own previous bar, so a company
    does not move the index on its first day.  Bars are summed per industry and
    date before the running product, which then sees one row per trading day.
    """
    priced = bars.where(F.col("close") > 0).select("symbol", "date", "close")
    chained = priced.withColumn("previous", F.lag("close").over(in_date_order())).join(companies, "symbol")
    value = F.col("shares") * F.col("close")
    daily = chained.groupBy("industry", "date").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(value).alias("market_value"),
        ratio(F.sum(F.when(F.col("previous").isNotNull(), value)), F.sum(F.col("shares") * F.col("previous"))).alias("growth"),
    )
    so_far = Window.partitionBy("industry").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "industry",
        "date",
        "members",
        "market_value",
        ((F.col("growth") - 1) * 100).alias("return_pct"),
        (F.exp(F.sum(F.coalesce(F.ln("growth"), F.lit(0.0))).over(so_far)) * 100).alias("index_level"),
    )
