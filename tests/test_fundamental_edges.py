"""Hand-worked fundamentals cases on small statement tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equitas.operators import fundamentals as fund
from equitas.operators import revenue as rev
from equitas.operators import statements as st
from equitas.operators import valuation as val

INCOME = "symbol string, date date, Revenue double, GrossProfit double, OperatingIncome double, IncomeAfterTaxes double, EPS double"
BALANCE = (
    "symbol string, date date, TotalAssets double, Assets double, Equity double, Liabilities double, "
    "CurrentAssets double, CurrentLiabilities double"
)
RAW = "stock_id string, date string, type string, value string, origin_name string, seq bigint"


def q(i: int) -> dt.date:
    """Quarter ends going back from 2024-12-31."""
    ends = [dt.date(2024, 12, 31), dt.date(2024, 9, 30), dt.date(2024, 6, 30), dt.date(2024, 3, 31),
            dt.date(2023, 12, 31), dt.date(2023, 9, 30)]
    return ends[i]


def test_pivot_first_numeric_arrival_wins(spark):
    raw = spark.createDataFrame(
        [
            ("S", "2024-03-31", "EPS", "--", "x", 1),
            ("S", "2024-03-31", "EPS", "5", "x", 2),
            ("S", "2024-03-31", "EPS", "7", "x", 3),
            ("S", "2024-03-31", "EPS", "5", "x", 2),
            ("S", "2024-06-30", "Other", "1", "x", 4),
        ],
        RAW,
    )
    rows = {r["date"]: r for r in st.pivot_income(raw).collect()}
    assert rows[dt.date(2024, 3, 31)]["EPS"] == 5.0
    assert rows[dt.date(2024, 6, 30)]["EPS"] is None and len(rows) == 2


def test_assets_never_fall_back_when_total_assets_is_reported(spark):
    bal = spark.createDataFrame(
        [("S", q(1), 90.0, None, 50.0, 40.0, None, None), ("S", q(0), None, 100.0, 50.0, 40.0, None, None)], BALANCE
    )
    inc = spark.createDataFrame([("S", q(0), 100.0, 30.0, 20.0, 10.0, 1.0), ("S", q(1), 90.0, 20.0, 10.0, 5.0, 1.0)], INCOME)
    resolved = {r["date"]: r["assets"] for r in st.resolve_accounts(bal).collect()}
    assert resolved == {q(0): None, q(1): 90.0}
    ratios = fund.financial_ratios(inc, bal).first()
    assert ratios["roa"] == 0.0 and ratios["debt_ratio"] == 0.0


@pytest.mark.parametrize("equity,roe,trend", [(50.0, 20.0, 20.0), (0.0, None, None), (-50.0, 0.0, -20.0)])
def test_roe_guards(spark, equity, roe, trend):
    inc = spark.createDataFrame([("S", q(0), 100.0, 30.0, 20.0, 10.0, 1.0)], INCOME)
    bal = spark.createDataFrame([("S", q(0), 200.0, None, equity, 150.0, 60.0, 30.0)], BALANCE)
    assert fund.financial_ratios(inc, bal).first()["roe"] == (pytest.approx(roe) if roe is not None else None)
    assert fund.profitability_trend(inc, bal).first()["roe"] == (pytest.approx(trend) if trend is not None else None)


def test_fscore_example(spark):
    inc = spark.createDataFrame(
        [("S", q(0), 100.0, 40.0, 20.0, 10.0, 1.0), ("S", q(1), 100.0, 30.0, 20.0, 5.0, 1.0)], INCOME
    )
    bal = spark.createDataFrame(
        [("S", q(0), 100.0, None, 50.0, 50.0, 10.0, 5.0), ("S", q(1), 100.0, None, 50.0, 50.0, 10.0, 5.0)], BALANCE
    )
    row = fund.fscore(inc, bal).first()
    assert (row["total_score"], row["max_score"], row["tests_evaluated"]) == (4, 9, 4)
    assert row["roa"] == pytest.approx(0.1)


def test_fscore_omits_tests_for_accounts_never_reported(spark):
    inc = spark.createDataFrame(
        [("S", q(0), 100.0, None, 20.0, None, 1.0), ("S", q(1), 100.0, None, 20.0, None, 1.0)], INCOME
    )
    bal = spark.createDataFrame(
        [("S", q(0), 100.0, None, 50.0, 50.0, 10.0, 5.0), ("S", q(1), 100.0, None, 50.0, 50.0, 10.0, 5.0)], BALANCE
    )
    row = fund.fscore(inc, bal).first()
    assert (row["f_roa"], row["f_ni"], row["f_droa"], row["f_dgm"]) == (None, None, None, None)
    assert (row["total_score"], row["tests_evaluated"]) == (0, 0)


def test_margin_trend_needs_four_quarters_and_zeroes_bad_revenue(spark):
    three = spark.createDataFrame([("S", q(i), 100.0, 30.0, 20.0, 10.0, 1.0) for i in range(3)], INCOME)
    assert fund.margin_trend(three).count() == 0
    rows = [("S", q(0), 0.0, 30.0, 20.0, 10.0, 1.0), ("S", q(1), None, 30.0, 20.0, 10.0, 1.0)]
    rows += [("S", q(i), 100.0, None if i == 2 else 25.0, 20.0, 10.0, 1.0) for i in (2, 3)]
    got = {r["date"]: (r["gross_margin"], r["operating_margin"]) for r in fund.margin_trend(spark.createDataFrame(rows, INCOME)).collect()}
    assert got == {q(0): (0.0, 0.0), q(1): (0.0, 0.0), q(2): (None, 20.0), q(3): (25.0, 20.0)}


def test_eps_trend_example(spark):
    eps = [3.0, 2.0, 0.0, 1.0, -2.0]
    inc = spark.createDataFrame([("S", q(i), 100.0, 30.0, 20.0, 10.0, e) for i, e in enumerate(eps)], INCOME)
    rows = sorted(fund.eps_trend(inc).collect(), key=lambda r: r["date"])
    assert [r["qoq"] for r in rows] == [None, pytest.approx(150.0), pytest.approx(-100.0), None, pytest.approx(50.0)]
    assert [r["yoy"] for r in rows] == [None, None, None, None, pytest.approx(250.0)]
    four = spark.createDataFrame([("S", q(i), 100.0, 30.0, 20.0, 10.0, 1.0) for i in range(4)], INCOME)
    assert fund.eps_trend(four).count() == 0


def test_revenue_growth_carries_missing_revenue(spark):
    rows = [("S", dt.date(2024, m, 1), v) for m, v in zip(range(1, 6), [100, None, 150, 0, 30])]
    cur = spark.createDataFrame(rows, "symbol string, revenue_date date, revenue bigint")
    got = [r["mom"] for r in rev.revenue_growth(cur).orderBy("revenue_date").collect()]
    assert got == [None, 0.0, pytest.approx(50.0), pytest.approx(-100.0), None]


def test_revision_with_later_date_wins(spark):
    raw = spark.createDataFrame(
        [("S", "2024-04-01", "TW", 100, 3, 2024), ("S", "2024-05-20", "TW", 120, 3, 2024), ("S", "2024-04-01", "TW", 100, 3, 2024),
         ("S", "2024-05-01", "TW", 0, 4, 2024), ("S", "2024-06-01", "TW", 5, 13, 2024)],
        "stock_id string, date string, country string, revenue bigint, revenue_month int, revenue_year int",
    )
    got = {r["revenue_date"]: (r["revenue"], r["published"]) for r in rev.current_revenue(rev.report_rows(raw)).collect()}
    assert got == {dt.date(2024, 3, 1): (120, dt.date(2024, 5, 20)), dt.date(2024, 4, 1): (0, dt.date(2024, 5, 1))}


def test_pe_and_position_bands(spark):
    joined = spark.createDataFrame(
        [(f"S{e}", dt.date(2024, 1, 2), 100.0, dt.date(2023, 12, 31), e, 150.0, 50.0) for e in (20.0, 10.0, 5.0, 2.0, 0.0)],
        "symbol string, price_date date, price double, eps_date date, eps double, high_close double, low_close double",
    )
    got = {r["symbol"]: (r["pe"], r["pe_band"]) for r in val.valuation_screen(joined).collect()}
    assert got == {
        "S20.0": (5.0, "undervalued"),
        "S10.0": (10.0, "fair"),
        "S5.0": (20.0, "elevated"),
        "S2.0": (50.0, "overvalued"),
        "S0.0": (None, None),
    }
    flat = spark.createDataFrame(
        [("F", dt.date(2024, 1, 2), 7.0, 7.0, 7.0)], "symbol string, date date, close double, high double, low double"
    )
    pos = val.price_position(flat, dt.date(2024, 1, 1), dt.date(2024, 1, 31)).first()
    assert pos["position"] == 50.0
    assert val.valuation_screen(
        joined.where(F.col("symbol") == "S10.0").withColumn("low_close", F.lit(100.0)).withColumn("high_close", F.lit(100.0))
    ).first()["position_band"] == "mid"


def test_history_flags(spark):
    inc = spark.createDataFrame([("A", q(i), 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(5)], INCOME)
    bal = spark.createDataFrame([("B", q(0), 1.0, None, 1.0, 1.0, 1.0, 1.0)], BALANCE)
    got = {r["symbol"]: tuple(r)[1:] for r in st.history_counts(inc, bal).collect()}
    assert got == {"A": (5, 0, True, True, False, False), "B": (0, 1, False, False, False, False)}


def test_industry_breadth_counts_each_listing_once(spark):
    from equitas.operators.summary import industry_breadth

    screen = spark.createDataFrame(
        [("2330", "overbought", 10.0), ("2303", "oversold", -4.0), ("6488", "normal", 2.0), ("9999", "normal", 1.0)],
        "symbol string, status string, change_pct double",
    )
    # Made-up listings: a trailing space, a repeated row, a code in both markets.
    companies = spark.createDataFrame(
        [("TWSE", "2330 ", "24"), ("TWSE", "2330 ", "24"), ("TWSE", "2303", "24"), ("TPEx", "6488", "24"),
         ("TWSE", "6488", "24")],
        "market string, code string, industry string",
    )
    got = {(r["market"], r["industry"]): tuple(r)[2:] for r in industry_breadth(screen, companies).collect()}
    assert got == {("TWSE", "24"): (3, 1, 1, 1, 0, pytest.approx(8.0 / 3)), ("TPEx", "24"): (1, 0, 0, 1, 0, 2.0)}


def test_sign_flags_null_rules(spark):
    from equitas.operators.reports import sign_flags

    d = dt.date(2024, 3, 31)
    ind = spark.createDataFrame([("S", d, None), ("T", d, 0.0)], "symbol string, date date, macd_hist double")
    inc = spark.createDataFrame([("S", d, -1.0, None)], "symbol string, date date, IncomeAfterTaxes double, EPS double")
    growth = spark.createDataFrame([("S", d, None), ("T", d, -0.5)], "symbol string, revenue_date date, yoy double")
    got = {(r["series"], r["symbol"]): (r["value"], r["non_negative"]) for r in sign_flags(ind, inc, growth).collect()}
    assert got == {
        ("macd_hist", "S"): (None, False),
        ("macd_hist", "T"): (0.0, True),
        ("net_income", "S"): (-1.0, False),
        ("eps", "S"): (None, False),
        ("revenue_yoy", "S"): (None, True),
        ("revenue_yoy", "T"): (-0.5, False),
    }


def test_ratio_health_and_digest(spark):
    from equitas.operators.reports import fundamentals_digest, ratio_health

    ratios = spark.createDataFrame(
        [("A", 0.0, 1.0, None, -2.0, 1.0, 50.0, 2.5), ("B", None, None, None, None, None, None, None)],
        "symbol string, roe double, roa double, gross_margin double, net_margin double, current_ratio double, "
        "debt_ratio double, latest_eps double",
    )
    health = {(r["symbol"], r["ratio"]): (r["grp"], r["good"]) for r in ratio_health(ratios).collect()}
    assert health == {
        ("A", "roe"): ("profitability", False),
        ("A", "roa"): ("profitability", True),
        ("A", "net_margin"): ("profitability", False),
        ("A", "current_ratio"): ("health", False),
        ("A", "debt_ratio"): ("health", False),
    }
    score = spark.createDataFrame(
        [("A", 1, None, 0, None)], "symbol string, f_roa int, f_ni int, f_droa int, f_dgm int"
    )
    lines = {(r["symbol"], r["item"]): (r["value"], r["line"]) for r in fundamentals_digest(score, ratios).collect()}
    assert lines[("B", "none")][0] is None
    assert {k[1] for k in lines if k[0] == "A"} == {"f_roa", "f_droa", "roe", "roa", "net_margin", "current_ratio",
                                                    "debt_ratio", "latest_eps"}
    assert lines[("A", "debt_ratio")][1].endswith("50.00%") and lines[("A", "current_ratio")][1].endswith("1.00")
    assert lines[("A", "latest_eps")][1].endswith("2.50")
