"""Technical jobs agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from equitas.plans import technical
from equitas.plans import technical_sql as sql
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    ("normalize_bars_job", sql.NORMALIZE_BARS_SQL, ["symbol", "date"]),
    ("price_changes_job", sql.PRICE_CHANGES_SQL, ["symbol", "date"]),
    ("rsi_job", sql.RSI_SQL, ["symbol", "date"]),
    ("rsi_neutral_job", sql.RSI_NEUTRAL_SQL, ["symbol", "date"]),
    ("williams_r_job", sql.WILLIAMS_R_SQL, ["symbol", "date"]),
    ("bar_counts_job", sql.BAR_COUNTS_SQL, ["symbol"]),
    ("price_range_job", sql.PRICE_RANGE_SQL, ["symbol"]),
    ("bar_direction_job", sql.BAR_DIRECTION_SQL, ["symbol", "date"]),
    ("filter_lookback_job", sql.FILTER_LOOKBACK_SQL, ["symbol", "date"]),
    ("rsi_screen_job", sql.RSI_SCREEN_SQL, ["symbol"]),
]


@pytest.mark.parametrize("job,query,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, query, keys):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(technical, job)(spark, data_dir)
    assert_same_rows(actual, duck_rows(data_dir, query), keys)


EXTRA = [
    ("moving_averages_job", sql.MOVING_AVERAGES_SQL, ["symbol", "date"]),
    ("industry_screen_job", sql.INDUSTRY_SCREEN_SQL, ["market", "industry"]),
]


@pytest.mark.parametrize("job,query,keys", EXTRA, ids=[c[0] for c in EXTRA])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_added_jobs_match_reference_sql(spark, request, folder, job, query, keys):
    data_dir = request.getfixturevalue(folder)
    actual = getattr(technical, job)(spark, data_dir)
    assert_same_rows(actual, duck_rows(data_dir, query), keys)
