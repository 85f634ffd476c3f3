"""Column expressions: strict numbers, exact rounding, display text and labels."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from equitas.functions import labels, numeric, text


def _eval(spark, values, expr, type_="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_number_is_strict(spark):
    values = [" 12 ", "-3.5", "1e3", "2E-2", "--", "-", "NaN", "", None, "1,234", "12d", "Infinity", ".5", "5.", "+1"]
    got = _eval(spark, values, numeric.parse_number, "string")
    assert got == [12.0, -3.5, 1000.0, 0.02, None, None, None, None, None, None, None, None, None, None, None]


def test_round_half_even_matches_python_on_binary_value(spark):
    rng = random.Random(7)
    values = [0.125, 0.375, 2.675, 1.005, -0.125, -2.675, 0.0, -0.001, 1234.565, 10.0 / 3]
    values += [rng.uniform(-1000, 1000) for _ in range(2000)]
    values += [round(rng.uniform(0, 500), 3) for _ in range(2000)]
    got = _eval(spark, values, lambda c: numeric.round_half_even(c, 2))
    assert got == [round(v, 2) for v in values]
    got1 = _eval(spark, values, lambda c: numeric.round_half_even(c, 1))
    assert got1 == [round(v, 1) for v in values]
    assert _eval(spark, [None], lambda c: numeric.round_half_even(c, 2)) == [None]


def test_whole_with_commas(spark):
    got = _eval(spark, [1234567.5, 2.5, -0.3, -1234.5, None, 3.5], text.whole_with_commas)
    assert got == ["1,234,568", "2", "-0", "-1,234", "N/A", "4"]


def test_revenue_and_rate_labels(spark):
    assert _eval(spark, [1500, 999, 1049950, None, 1000], text.revenue_label, "bigint") == [
        "1.5",
        "999",
        "1050.0",
        "N/A",
        "1.0",
    ]
    assert _eval(spark, [12.34, -4.0, 0.25, 0.35, None], lambda c: text.fixed_one_decimal(c, "%")) == [
        "12.3%",
        "-4.0%",
        "0.2%",
        "0.3%",
        "N/A",
    ]


def test_quarter_label(spark):
    dates = [dt.date(2024, 6, 30), dt.date(2024, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 9, 30)]
    assert _eval(spark, dates, text.quarter_label, "date") == ["2024-Q2", "2024-Q1", "2023-Q4", "2024-Q3"]


def test_symbol_cleaning(spark):
    # Made-up user input: full-width digits, padding, lower case.
    got = _eval(spark, ["２３３０", "  aapl ", "\t", "0050", None, "00632l　"], text.clean_symbol, "string")
    assert got == ["2330", "AAPL", "", "0050", None, "00632L"]


def test_labels(spark):
    assert _eval(spark, [30.0, 50.0, 70.0, None], labels.rsi_status) == ["oversold", "normal", "overbought", "insufficient"]
    assert _eval(spark, [0.0, -20.0, -80.0, -81.0, None], labels.willr_zone) == ["overbought", None, None, "oversold", None]
    assert _eval(spark, [80.0, 80.1, 20.0, 19.9], labels.kd_zone) == [None, "overbought", None, "oversold"]
    assert _eval(spark, [70.0, 30.0, 50.0, None], labels.price_band) == ["high", "low", "mid", None]
    assert _eval(spark, [5.0, 10.0, 20.0, 50.0, None, 0.0], labels.valuation_band) == [
        "undervalued",
        "fair",
        "elevated",
        "overvalued",
        None,
        None,
    ]
    assert _eval(spark, list(range(10)), labels.fscore_grade, "int") == ["watch"] * 5 + ["good"] * 2 + ["excellent"] * 3


def test_pairwise_labels(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(labels.kd_signal(F.col("a"), F.col("b"))).collect()]
    assert got == ["bearish", "bearish", "bullish", None]
    direction = [r[0] for r in df.select(labels.bar_direction(F.col("b"), F.col("a"))).collect()]
    assert direction == ["down", "up", "up", "down"]


def test_request_day_is_taken_in_utc_whatever_the_session_zone(spark):
    from equitas.operators.requests import utc_date

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
        df = spark.createDataFrame([(dt.datetime(2026, 12, 31, 20, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2026, 12, 31)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2027, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
