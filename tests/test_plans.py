"""Physical-plan checks: filters reach the scan, windows are partitioned, shuffles stay few."""

from __future__ import annotations

import re

from equitas.operators.indicators import technical_indicators
from equitas.plans import technical
from equitas.plans.common import bars, forget_bars, store_bars
from tests.helpers import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _initial(plan: str) -> str:
    """The plan before adaptive execution (the string holds only it until the query runs)."""
    return plan.split("== Initial Plan ==")[-1]


def test_date_range_is_pushed_into_the_scan(spark, sf001):
    plan = _plan(technical.rsi_screen_job(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,", plan) or "GreaterThanOrEqual(date" in plan
    scan = re.search(r"FileScan parquet [^\n]*", plan).group(0)
    assert "Trading_money" not in scan and "spread" not in scan


def test_indicators_shuffle_twice_and_stay_in_the_jvm_except_the_recursion(spark, sf001):
    plan = _initial(_plan(technical_indicators(bars(spark, sf001))))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2, exchanges
    assert plan.count("FlatMapGroupsInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_every_window_is_partitioned(spark, sf001):
    plan = _initial(_plan(technical.rsi_screen_job(spark, sf001)))
    for line in plan.splitlines():
        if line.strip().startswith("+- Window") or line.strip().startswith("Window"):
            assert "[symbol" in line or "symbol#" in line, line


def test_latest_rows_need_no_shuffle_after_the_recursion(spark, sf001):
    plan = _initial(_plan(technical.latest_snapshot_job(spark, sf001)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_stored_bars_need_no_shuffle_before_the_windows(spark, sf0001):
    from_feed = technical.rsi_screen_job(spark, sf0001).toPandas()
    store_bars(spark, sf0001, buckets=4)
    try:
        assert "Exchange" not in _initial(_plan(technical_indicators(bars(spark, sf0001))))
        assert "stock_prices" not in _plan(technical.latest_snapshot_job(spark, sf0001))
        assert_same_rows(technical.rsi_screen_job(spark, sf0001), from_feed, ["symbol"])
        store_bars(spark, sf0001, buckets=4)
        assert bars(spark, sf0001).count() > 0
    finally:
        forget_bars(spark, sf0001)
    assert "stock_prices" in _plan(bars(spark, sf0001))
