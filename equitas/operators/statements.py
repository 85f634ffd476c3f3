"""Financial statements: long records -> wide quarterly rows, account presence, pairing.

Statement values arrive as text.  They are parsed strictly, records without a
number are dropped, and the first record to arrive (lowest ``seq``) wins per
date and account.  Whether a symbol *ever* reports an account is tracked
separately from a missing cell, because several measures treat "never
reported" and "missing this quarter" differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitas import config
from equitas.functions.numeric import parse_number, ratio
from equitas.operators.bars import parse_feed_date

# Income accounts kept as columns of the wide income table.
INCOME_ACCOUNTS = ("Revenue", "GrossProfit", "OperatingIncome", "IncomeAfterTaxes", "EPS")
# Balance accounts kept as columns of the wide balance table.
BALANCE_ACCOUNTS = ("TotalAssets", "Assets", "Equity", "Liabilities", "CurrentAssets", "CurrentLiabilities")


def coerce_values(records: DataFrame) -> DataFrame:
    """Add ``value_num``: the statement value read by the strict plain-number rule."""
    return records.withColumn("value_num", parse_number(F.col("value")))


def pivot_statements(records: DataFrame, accounts: tuple[str, ...]) -> DataFrame:
    """Long statement records -> one row per (symbol, date) with one column per account.

    Records whose value is not a number are dropped first; any remaining
    record creates its date, even of an account not kept as a column.  Each
    column takes the value of the lowest-``seq`` record with exactly that
    account name.  One hash aggregation with map-side combine: ``min_by`` over
    a ``seq`` that is NULL for other accounts picks per account without a
    pivot pass.
    """
    parsed = coerce_values(records).select(
        F.col("stock_id").alias("symbol"),
        parse_feed_date(F.col("date")).alias("date"),
        "type",
        "value_num",
        "seq",
    )
    kept = parsed.where(F.col("value_num").isNotNull() & F.col("date").isNotNull())
    return kept.groupBy("symbol", "date").agg(
        *[
            F.min_by("value_num", F.when(F.col("type") == acct, F.col("seq"))).alias(acct)
            for acct in accounts
        ]
    )


def pivot_income(income_records: DataFrame) -> DataFrame:
    return pivot_statements(income_records, INCOME_ACCOUNTS)


def pivot_balance(balance_records: DataFrame) -> DataFrame:
    return pivot_statements(balance_records, BALANCE_ACCOUNTS)


def reports(account: str) -> Column:
    """Whether the row's symbol reports ``account`` on any of its rows."""
    return F.max(F.col(account).isNotNull()).over(Window.partitionBy("symbol"))


def with_reported_flags(rows: DataFrame, accounts: tuple[str, ...]) -> DataFrame:
    """Add ``has_<account>`` flags, computed over all of the symbol's rows."""
    return rows.withColumns({f"has_{a}": reports(a) for a in accounts})


def statement_revisions(records: DataFrame, statement: str) -> DataFrame:
    """One row per record whose figure differs from the one before it for the same quarter and account.

    Records without a number are no figures.  A repeated record equals the one
    before it, so repeats need no pass of their own.
    """
    order = Window.partitionBy("stock_id", "date", "type").orderBy("seq")
    figures = coerce_values(records).where(F.col("value_num").isNotNull())
    compared = figures.withColumn("old_value", F.lag("value_num").over(order))
    revised = compared.where(F.col("old_value") != F.col("value_num"))
    old, new = F.col("old_value"), F.col("value_num")
    return revised.select(
        F.lit(statement).alias("statement"),
        F.col("stock_id").alias("symbol"),
        parse_feed_date(F.col("date")).alias("date"),
        F.col("type").alias("account"),
        F.row_number().over(order).alias("revision"),
        "seq",
        "old_value",
        new.alias("new_value"),
        (ratio(new - old, F.abs(old)) * 100).alias("change_pct"),
    )


def resolve_accounts(balance: DataFrame) -> DataFrame:
    """Add ``has_total_assets`` and ``assets``.

    ``assets`` is TotalAssets when the symbol reports TotalAssets anywhere,
    otherwise Assets; a quarter missing TotalAssets never falls back.
    """
    flagged = balance.withColumns(
        {"has_total_assets": reports("TotalAssets"), "has_any_assets": reports("TotalAssets") | reports("Assets")}
    )
    return flagged.withColumn(
        "assets", F.when(F.col("has_total_assets"), F.col("TotalAssets")).otherwise(F.col("Assets"))
    )


def rank_newest(rows: DataFrame, name: str = "rank") -> DataFrame:
    return rows.withColumn(name, F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc())))


def join_statements(income: DataFrame, balance: DataFrame, quarters: int = config.STATEMENT_PAIR_QUARTERS) -> DataFrame:
    """Income and balance rows of the same quarter, each side first cut to its newest ``quarters``.

    ``income`` and ``balance`` may carry extra columns (flags); they pass through.
    """
    inc = rank_newest(income, "_rank").where(F.col("_rank") <= quarters).drop("_rank")
    bal = rank_newest(balance, "_rank").where(F.col("_rank") <= quarters).drop("_rank")
    return inc.join(bal, ["symbol", "date"], "inner")


def align_latest(income: DataFrame, balance: DataFrame, ranks: int = 2) -> DataFrame:
    """Pair the k-th newest income row with the k-th newest balance row, k <= ``ranks``.

    The two dates are kept apart because they may differ.  Both inputs may
    carry extra columns; the balance side's ``date`` becomes ``balance_date``
    and the income side's ``income_date``.
    """
    inc = rank_newest(income).where(F.col("rank") <= ranks).withColumnRenamed("date", "income_date")
    bal = rank_newest(balance).where(F.col("rank") <= ranks).withColumnRenamed("date", "balance_date")
    return inc.join(bal, ["symbol", "rank"], "inner")


def history_counts(income: DataFrame, balance: DataFrame) -> DataFrame:
    """Quarters per symbol on each statement and whether each measure has enough history."""
    inc = income.groupBy("symbol").agg(F.count(F.lit(1)).alias("income_quarters"))
    bal = balance.groupBy("symbol").agg(F.count(F.lit(1)).alias("balance_quarters"))
    both = inc.join(bal, "symbol", "full_outer").fillna(0, ["income_quarters", "balance_quarters"])
    iq, bq = F.col("income_quarters"), F.col("balance_quarters")
    return both.select(
        "symbol",
        iq,
        bq,
        (iq >= config.EPS_TREND_QUARTERS).alias("eps_trend_ok"),
        (iq >= config.TREND_QUARTERS).alias("margin_trend_ok"),
        ((iq >= 2) & (bq >= 2)).alias("fscore_ok"),
        ((iq >= 1) & (bq >= 1)).alias("ratios_ok"),
    )
