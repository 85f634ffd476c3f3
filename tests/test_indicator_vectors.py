"""Hand-worked indicator vectors and edge cases on small series built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equitas.operators import indicators as ind
from equitas.operators.bars import price_changes
from equitas.operators.recursive import add_ema, add_kd_macd

BAR_SCHEMA = "symbol string, date date, open double, high double, low double, close double, volume bigint"


def _bars(spark, closes, symbol="T1", spread=1.0):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        hi = None if c is None else c + spread
        lo = None if c is None else c - spread
        rows.append((symbol, start + dt.timedelta(days=i), c, hi, lo, c, 100))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def _approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None, (values, expected)
        else:
            assert v == pytest.approx(e, abs=tol), (values, expected)


CLOSES = [10.0, 11.0, 13.0, 12.0, 12.0, 15.0]


def test_moving_average_partial_frames(spark):
    df = ind.with_moving_averages(_bars(spark, CLOSES), (5,))
    _approx(_col(df, "ma5"), [10, 10.5, 11.333333, 11.5, 11.6, 12.6])


def test_rsi_period_three(spark):
    df = ind.with_rsi(_bars(spark, CLOSES), 3)
    _approx(_col(df, "rsi"), [None, None, 100, 75, 66.666667, 75])


def test_rsi_neutral_period_three(spark):
    df = ind.with_rsi_neutral(_bars(spark, CLOSES), 3)
    _approx(_col(df, "rsi_neutral"), [50, 50, 50, 75, 66.666667, 75])


def test_rsv_and_kd_window_three(spark):
    df = _bars(spark, CLOSES).withColumn("rsv", ind.rsv_expr(3))
    out = add_kd_macd(df, 3, 3, 3, 7, 3)
    _approx(_col(out, "rsv"), [None, None, 80, 50, 33.333333, 80])
    _approx(_col(out, "k"), [None, None, 80, 65, 49.166667, 64.583333])
    _approx(_col(out, "d"), [None, None, 80, 72.5, 60.833333, 62.708333])


def test_ema_span_three(spark):
    out = add_ema(_bars(spark, CLOSES), "close", 3)
    _approx(_col(out, "ema"), [10, 10.5, 11.75, 11.875, 11.9375, 13.46875])


def test_ema_carries_through_gap(spark):
    out = add_ema(_bars(spark, [None, 10.0, None, 20.0]), "close", 3)
    _approx(_col(out, "ema"), [None, 10, 10, 16.666667])


def test_macd_three_seven_three(spark):
    df = _bars(spark, CLOSES).withColumn("rsv", F.lit(None).cast("double"))
    out = add_kd_macd(df, 3, 3, 3, 7, 3)
    _approx(_col(out, "macd"), [0, 0.25, 0.8125, 0.671875, 0.535156, 1.166992])
    _approx(_col(out, "macd_signal"), [0, 0.125, 0.46875, 0.570313, 0.552734, 0.859863])


def test_williams_r_window_three(spark):
    df = _bars(spark, CLOSES).withColumn("willr", ind.willr_expr(3))
    _approx(_col(df, "willr"), [None, None, -20, -50, -66.666667, -20])


def test_williams_r_at_high_is_positive_zero(spark):
    df = _bars(spark, [10.0, 11.0, 12.0], spread=0.0).withColumn("high", F.col("close") + 0.0)
    df = df.withColumn("low", F.col("close") - 1.0).withColumn("willr", ind.willr_expr(3))
    last = _col(df, "willr")[-1]
    assert last == 0.0 and str(last) == "0.0"


def test_rising_series_rsi_edges(spark):
    bars = _bars(spark, [float(10 + i) for i in range(20)])
    rsi = _col(ind.with_rsi(bars, 14), "rsi")
    assert rsi[:13] == [None] * 13 and all(v == 100 for v in rsi[13:])
    assert all(v == 50 for v in _col(ind.with_rsi_neutral(bars, 14), "rsi_neutral"))


def test_flat_series_edges(spark):
    bars = _bars(spark, [7.0] * 20, spread=0.0)
    full = ind.technical_indicators(bars)
    rows = full.orderBy("date").collect()
    assert all(r["rsi"] is None and r["rsv"] is None and r["willr"] is None for r in rows)
    assert all(r["macd"] == 0 and r["macd_signal"] == 0 and r["macd_hist"] == 0 for r in rows)
    assert all(v == 50 for v in _col(ind.with_rsi_neutral(bars, 14), "rsi_neutral"))


def test_missing_change_gives_zero_gain_and_loss(spark):
    out = price_changes(_bars(spark, [10.0, None, 12.0, 11.0]))
    rows = out.orderBy("date").collect()
    assert [r["change"] for r in rows] == [None, None, None, -1.0]
    assert [r["gain"] for r in rows] == [0.0, 0.0, 0.0, 0.0]
    assert [r["loss"] for r in rows] == [0.0, 0.0, 0.0, 1.0]


def test_indicators_do_not_depend_on_other_symbols_or_partitions(spark):
    a = _bars(spark, [10.0 + (i % 7) for i in range(80)], "A")
    b = _bars(spark, [30.0 - (i % 5) for i in range(80)], "B")
    alone = ind.technical_indicators(a).orderBy("date").collect()
    mixed = ind.technical_indicators(a.unionByName(b).repartition(7)).where("symbol = 'A'").orderBy("date").collect()
    assert alone == mixed


def test_appending_bars_keeps_earlier_values(spark):
    series = [10.0 + ((i * 3) % 11) for i in range(90)]
    short = ind.technical_indicators(_bars(spark, series[:60])).orderBy("date").collect()
    long = ind.technical_indicators(_bars(spark, series)).orderBy("date").collect()[:60]
    assert short == long


def test_bounds_hold(spark):
    series = [10.0 + ((i * 7) % 13) for i in range(120)]
    rows = ind.technical_indicators(_bars(spark, series)).collect()
    for r in rows:
        for name in ("rsi", "k", "d", "rsv"):
            if r[name] is not None:
                assert -1e-9 <= r[name] <= 100 + 1e-9
        if r["willr"] is not None:
            assert -100 - 1e-9 <= r["willr"] <= 1e-9


def test_willr_equals_rsv_minus_100_on_same_window(spark):
    series = [10.0 + ((i * 7) % 13) for i in range(60)]
    df = _bars(spark, series).withColumns({"w": ind.willr_expr(9), "r": ind.rsv_expr(9)})
    for row in df.collect():
        assert (row["w"] is None) == (row["r"] is None)
        if row["w"] is not None:
            assert row["w"] == pytest.approx(row["r"] - 100, abs=1e-9)
