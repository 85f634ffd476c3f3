"""Fundamental measures from the wide statement tables.

Inputs are the wide income and balance tables (one row per symbol and
quarter).  "Never reported" flags are computed over all of a symbol's rows
before any per-symbol cut to the newest quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas import config
from equitas.operators.bars import newest
from equitas.operators.statements import align_latest, join_statements, resolve_accounts, with_reported_flags

_INCOME_FLAGS = ("Revenue", "GrossProfit", "OperatingIncome", "IncomeAfterTaxes", "EPS")
_BALANCE_FLAGS = ("Equity", "Liabilities", "CurrentAssets", "CurrentLiabilities")

RATIO_COLUMNS = ("roe", "roa", "gross_margin", "net_margin", "current_ratio", "debt_ratio", "latest_eps")


def flagged_income(income: DataFrame) -> DataFrame:
    return with_reported_flags(income, _INCOME_FLAGS)


def flagged_balance(balance: DataFrame) -> DataFrame:
    return with_reported_flags(resolve_accounts(balance), _BALANCE_FLAGS)


def has(account: str) -> Column:
    """The row's ``has_<account>`` flag."""
    return F.col(f"has_{account}")


def _snapshot_pct(num: Column, den: Column) -> Column:
    """``num / den * 100`` for a positive denominator, NULL for 0, else 0."""
    return F.when(den > 0, num / den * F.lit(100.0)).when(den == 0, F.lit(None)).otherwise(F.lit(0.0))


def _positive_only(value: Column, den: Column) -> Column:
    return F.when(den > 0, value).otherwise(F.lit(0.0))


def statement_pairs(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Newest and second-newest income/balance pairs with the account flags.

    Computed once and shared by the ratios and the health score, so the
    statement pivots and their exchanges are not repeated.
    """
    return align_latest(flagged_income(income), flagged_balance(balance), ranks=2)


def financial_ratios(income: DataFrame, balance: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Snapshot ratios of each symbol's newest income and balance rows (not annualised).

    A ratio is NULL when the symbol never reports an account it uses.
    """
    if pairs is None:
        pairs = statement_pairs(income, balance)
    pairs = pairs.where(F.col("rank") == 1)
    ni, eq, assets = F.col("IncomeAfterTaxes"), F.col("Equity"), F.col("assets")
    rev, gp = F.col("Revenue"), F.col("GrossProfit")
    ca, cl, liab = F.col("CurrentAssets"), F.col("CurrentLiabilities"), F.col("Liabilities")
    has_assets = F.col("has_any_assets")
    return pairs.select(
        "symbol",
        F.when(has("IncomeAfterTaxes") & has("Equity"), _snapshot_pct(ni, eq)).alias("roe"),
        F.when(has("IncomeAfterTaxes") & has_assets, _snapshot_pct(ni, assets)).alias("roa"),
        F.when(has("GrossProfit") & has("Revenue"), _positive_only(gp / rev * F.lit(100.0), rev)).alias("gross_margin"),
        F.when(has("IncomeAfterTaxes") & has("Revenue"), _positive_only(ni / rev * F.lit(100.0), rev)).alias(
            "net_margin"
        ),
        F.when(has("CurrentAssets") & has("CurrentLiabilities"), _positive_only(ca / cl, cl)).alias("current_ratio"),
        F.when(has("Liabilities") & has_assets, _snapshot_pct(liab, assets)).alias("debt_ratio"),
        F.col("EPS").alias("latest_eps"),
    )


def _flag(cond: Column) -> Column:
    return F.coalesce(cond.cast("int"), F.lit(0))


def fscore(income: DataFrame, balance: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Simplified health score: four one-point tests on the two newest statement pairs.

    Reported against a maximum of 9 although only four tests exist; a test
    whose inputs the symbol never reports is omitted (NULL flag) and not
    counted in ``tests_evaluated``.
    """
    if pairs is None:
        pairs = statement_pairs(income, balance)
    roa_k = F.when(F.col("assets") > 0, F.col("IncomeAfterTaxes") / F.col("assets")).otherwise(F.lit(0.0))
    gm_k = F.when(F.col("Revenue") > 0, F.col("GrossProfit") / F.col("Revenue")).otherwise(F.lit(0.0))
    per_rank = pairs.withColumns({"r": roa_k, "m": gm_k})

    def at(rank: int, col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col("rank") == rank, F.lit(1))).alias(f"{col}{rank}")

    wide = per_rank.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ranks"),
        F.bool_or("has_IncomeAfterTaxes").alias("has_ni"),
        F.bool_or("has_GrossProfit").alias("has_gp"),
        F.bool_or("has_Revenue").alias("has_rev"),
        F.bool_or("has_any_assets").alias("has_assets"),
        at(1, "r"),
        at(2, "r"),
        at(1, "m"),
        at(2, "m"),
        at(1, "IncomeAfterTaxes"),
        at(1, "assets"),
    ).where(F.col("ranks") == 2)
    omit_roa = ~F.col("has_ni") | F.coalesce(F.col("assets1") == 0, F.lit(False)) | ~F.col("has_assets")
    flags = {
        "f_roa": F.when(~omit_roa, _flag(F.col("r1") > 0)),
        "f_ni": F.when(F.col("has_ni"), _flag(F.col("IncomeAfterTaxes1") > 0)),
        "f_droa": F.when(F.col("has_ni"), _flag(F.col("r1") > F.col("r2"))),
        "f_dgm": F.when(F.col("has_gp") & F.col("has_rev"), _flag(F.col("m1") > F.col("m2"))),
    }
    scored = wide.withColumns(flags)
    names = list(flags)
    total = sum((F.coalesce(F.col(n), F.lit(0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0)))
    evaluated = sum((F.col(n).isNotNull().cast("int") for n in names[1:]), F.col(names[0]).isNotNull().cast("int"))
    return scored.select(
        "symbol",
        total.cast("int").alias("total_score"),
        F.lit(config.FSCORE_MAX).cast("int").alias("max_score"),
        evaluated.cast("int").alias("tests_evaluated"),
        *[F.col(n).cast("int").alias(n) for n in names],
        F.col("r1").alias("roa"),
    )


def _rows_per_symbol() -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy("symbol"))


def margin_trend(income: DataFrame, quarters: int = config.TREND_QUARTERS) -> DataFrame:
    """Gross and operating margin (%) of each symbol's newest quarters; needs ``quarters`` rows."""
    flagged = flagged_income(income).withColumn("_n", _rows_per_symbol()).where(F.col("_n") >= quarters)
    recent = newest(flagged, quarters)
    rev = F.col("Revenue")

    def margin(account: str) -> Column:
        usable = F.coalesce(rev > 0, F.lit(False)) & F.col(f"has_{account}")
        return F.when(usable, F.col(account) / rev * F.lit(100.0)).otherwise(F.lit(0.0))

    return recent.select(
        "symbol", "date", margin("GrossProfit").alias("gross_margin"), margin("OperatingIncome").alias("operating_margin")
    )


def profitability_trend(income: DataFrame, balance: DataFrame) -> DataFrame:
    """ROE and ROA (%) for each quarter where income and balance rows pair up.

    A negative denominator divides normally; a zero or NULL one gives NULL.
    """
    pairs = join_statements(flagged_income(income), flagged_balance(balance))
    ni = F.col("IncomeAfterTaxes")

    def pct(den: Column) -> Column:
        usable = den.isNotNull() & (den != 0)
        return F.when(usable, F.when(F.col("has_IncomeAfterTaxes"), ni / den * F.lit(100.0)).otherwise(F.lit(0.0)))

    return pairs.select("symbol", "date", pct(F.col("Equity")).alias("roe"), pct(F.col("assets")).alias("roa"))


def eps_trend(income: DataFrame, quarters: int = config.EPS_TREND_QUARTERS) -> DataFrame:
    """QoQ and YoY EPS change (%) within each symbol's newest ``quarters`` rows."""
    flagged = flagged_income(income).withColumn("_n", _rows_per_symbol())
    eligible = flagged.where((F.col("_n") >= quarters) & F.col("has_EPS"))
    recent = newest(eligible, quarters)
    w = Window.partitionBy("symbol").orderBy("date")
    eps = F.col("EPS")

    def change(lag: int) -> Column:
        base = F.lag("EPS", lag).over(w)
        return F.when(base != 0, (eps - base) / F.abs(base) * F.lit(100.0))

    return recent.select("symbol", "date", eps.alias("eps"), change(1).alias("qoq"), change(4).alias("yoy"))


def recent_statements(income: DataFrame, quarters: int = config.TREND_QUARTERS) -> DataFrame:
    """The newest ``quarters`` rows of the key income accounts, for symbols with that many."""
    counted = income.withColumn("_n", _rows_per_symbol()).where(F.col("_n") >= quarters)
    return newest(counted, quarters).select(
        "symbol", "date", "Revenue", "GrossProfit", "OperatingIncome", "IncomeAfterTaxes", "EPS"
    )


def revenue_profit_trend(income: DataFrame, quarters: int = config.REVENUE_PROFIT_QUARTERS) -> DataFrame:
    """Revenue and net income of up to ``quarters`` newest rows, for symbols that report revenue."""
    flagged = flagged_income(income).where(F.col("has_Revenue"))
    return newest(flagged, quarters).select(
        "symbol", "date", F.col("Revenue").alias("revenue"), F.col("IncomeAfterTaxes").alias("net_income")
    )
