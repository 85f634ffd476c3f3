"""Jobs that combine other jobs' results, compared with the same combination made in pandas."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

from equitas.plans import fundamental, reports, technical


def by_symbol(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.set_index("symbol").sort_index()


def test_newest_bars_are_the_last_indicator_rows(spark, sf0001):
    table = technical.technical_analysis_job(spark, sf0001).toPandas().sort_values(["symbol", "date"])
    snapshot = by_symbol(technical.latest_snapshot_job(spark, sf0001).toPandas())
    last = by_symbol(table.groupby("symbol").tail(1))[snapshot.columns]
    pd.testing.assert_frame_equal(snapshot, last, check_dtype=False)

    recent = technical.recent_bars_job(spark, sf0001).toPandas().sort_values(["symbol", "pos"])
    newest = table.groupby("symbol").tail(10).sort_values(["symbol", "date"], ascending=[True, False])
    newest["pos"] = newest.groupby("symbol").cumcount() + 1
    expected = newest[recent.columns].reset_index(drop=True)
    pd.testing.assert_frame_equal(recent.reset_index(drop=True), expected, check_dtype=False)


def test_report_inputs_attach_score_and_ratios_to_the_screen(spark, sf0001):
    found = by_symbol(reports.join_report_inputs_job(spark, sf0001).toPandas())
    screen = by_symbol(technical.rsi_screen_job(spark, sf0001).toPandas())
    score = by_symbol(fundamental.fscore_job(spark, sf0001).toPandas())[["total_score", "max_score"]]
    ratios = by_symbol(fundamental.financial_ratios_job(spark, sf0001).toPandas())
    expected = screen[["change_pct", "rsi", "status"]].join(score).join(ratios)
    pd.testing.assert_frame_equal(found, expected[found.columns], check_dtype=False)


def test_fundamental_analysis_attaches_each_measure_to_the_ratios(spark, sf0001):
    found = by_symbol(fundamental.fundamental_analysis_job(spark, sf0001).toPandas())

    def newest(frame: pd.DataFrame, date: str, names: dict[str, str]) -> pd.DataFrame:
        return by_symbol(frame.sort_values(["symbol", date]).groupby("symbol").tail(1)).rename(columns=names)[list(names.values())]

    revenue = fundamental.revenue_growth_job(spark, sf0001).toPandas()
    eps = fundamental.eps_trend_job(spark, sf0001).toPandas()
    parts = [
        by_symbol(fundamental.fscore_job(spark, sf0001).toPandas())[["total_score", "tests_evaluated"]],
        newest(revenue, "revenue_date", {"revenue": "revenue"}),
        newest(eps, "date", {"qoq": "eps_qoq", "yoy": "eps_yoy"}),
        by_symbol(fundamental.valuation_screen_job(spark, sf0001).toPandas())[["price", "pe", "pe_band", "position"]],
    ]
    expected = by_symbol(fundamental.financial_ratios_job(spark, sf0001).toPandas()).join(parts)
    pd.testing.assert_frame_equal(found[expected.columns].fillna(float("nan")), expected.fillna(float("nan")), check_dtype=False)


def test_report_texts_tell_the_screen_and_the_newest_revenue(spark, sf0001):
    texts = by_symbol(reports.report_prompts_job(spark, sf0001).toPandas())["prompt"]
    screen = by_symbol(technical.rsi_screen_job(spark, sf0001).toPandas())
    growth = fundamental.revenue_growth_job(spark, sf0001).toPandas().sort_values(["symbol", "revenue_date"])
    newest = by_symbol(growth.groupby("symbol").tail(1))
    assert set(texts.index) == set(screen.index)
    for symbol, text in texts.items():
        month, revenue = re.search(r"Monthly revenue (\S+): (\S+) \(month on month", text).groups()
        if symbol not in newest.index:
            assert (month, revenue) == ("N/A", "N/A")
            continue
        date: dt.date = newest.loc[symbol, "revenue_date"]
        value = newest.loc[symbol, "revenue"]
        assert month == date.strftime("%Y-%m")
        assert revenue == ("N/A" if pd.isna(value) else str(int(value)))
        assert f"is {screen.loc[symbol, 'status']};" in text


def test_combined_fundamentals_read_no_raw_statement_twice(spark, sf0001):
    for job in (fundamental.fundamental_analysis_job, reports.fundamentals_digest_job, reports.join_report_inputs_job):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "origin_name" not in plan and "seq#" not in plan
