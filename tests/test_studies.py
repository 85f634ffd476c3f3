"""Market studies against reference SQL, and the signal, US-market and listing jobs against plain Python."""

from __future__ import annotations

import csv
import json

import pandas as pd
import pytest

from equitas.operators.signals import SIGNALS, signal_backtest
from equitas.plans import ingest, requests, studies, us_market
from equitas.plans import studies_sql as sql
from equitas.sources.listings import PUBLISHED_HEADERS, read_listings
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (studies.sector_screen_job, sql.SECTOR_SCREEN_SQL, ["industry"]),
    (studies.industry_index_job, sql.INDUSTRY_INDEX_SQL, ["industry", "date"]),
    (studies.valuation_history_job, sql.VALUATION_HISTORY_SQL, ["symbol", "date"]),
    (studies.statement_revisions_job, sql.STATEMENT_REVISIONS_SQL, ["statement", "symbol", "date", "account", "revision"]),
]


@pytest.mark.parametrize("job,query,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, query, keys):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_rows(data_dir, query), keys)


def test_signals_and_what_followed(spark):
    closes = [10.0, 11.0, 0.0, 12.0, 6.0, 9.0]
    k = [1.0, 3.0, 3.0, 1.0, 2.0 + 1e-12, None]
    rsi = [50.0, 70.0, 71.0, None, 20.0, 50.0]
    rows = [("A", i, c, x, 2.0, 1.0, 2.0, r) for i, (c, x, r) in enumerate(zip(closes, k, rsi, strict=True))]
    frame = spark.createDataFrame(rows, "symbol string, date int, close double, k double, d double, macd double, macd_signal double, rsi double")
    got = {(r.signal, r.horizon): r for r in signal_backtest(frame, (1, 2)).collect()}
    assert set(got) == {(s, h) for s in SIGNALS for h in (1, 2)}
    # K rises above D on the second row (no close a row later), falls below on the fourth and stays there.
    assert got["kd_golden", 1].events == 0 and got["kd_golden", 1].mean_return is None
    assert got["kd_golden", 2].mean_return == pytest.approx((12 / 11 - 1) * 100)
    assert (got["kd_death", 1].events, got["kd_death", 1].mean_return, got["kd_death", 1].up_share) == (1, -50.0, 0.0)
    assert got["rsi_overbought", 2].events == 1 and got["rsi_oversold", 1].events == 0
    assert got["macd_death", 1].events == 0
    assert got["macd_death", 1].base_return == pytest.approx((10.0 - 50.0 + 50.0) / 3)


def test_us_rows_agree_with_the_trend_and_the_texts(spark, sf001):
    table = us_market.us_indicators_job(spark, sf001).toPandas().sort_values(["symbol", "date"])
    trend = ingest.trend_analysis_job(spark, sf001).toPandas().set_index("symbol")
    texts = us_market.us_report_prompts_job(spark, sf001).toPandas().set_index("symbol")
    assert len(trend) and set(table.symbol) == set(trend.index) == set(texts.index)
    for symbol, rows in table.groupby("symbol"):
        last = rows.iloc[-1]
        for name in ("ma5", "ma20", "ma60", "rsi_neutral"):
            assert last[name] == pytest.approx(trend.loc[symbol, name])
        bars = json.loads(texts.loc[symbol, "bars_json"])
        assert [b["date"] for b in bars] == [str(d) for d in rows.date]
        assert bars[-1].keys() == {"date", *rows.columns} - {"symbol"}
        assert [b["close"] for b in bars] == rows.close.tolist()
        assert texts.loc[symbol, "bars_json"] in texts.loc[symbol, "prompt"]


def test_us_requests_are_answered_over_their_own_range(spark, sf001):
    answers = us_market.us_request_reports_job(spark, sf001).toPandas().set_index("request_id")
    asked = requests.validated_requests(spark, sf001).where("valid and market = 'US'").toPandas()
    bars = us_market.us_bars(spark.read.parquet(f"{sf001}/api_responses.parquet")).toPandas()
    bars["date"] = pd.to_datetime(bars.date)
    expected = 0
    for r in asked.itertuples():
        explicit = not pd.isna(r.start_date) and not pd.isna(r.end_date)
        end = pd.Timestamp(r.end_date) if explicit else pd.Timestamp(r.requested_at).normalize()
        start = pd.Timestamp(r.start_date) if explicit else end - pd.Timedelta(days=int(r.lookback_days))
        rows = bars[(bars.symbol == r.symbol) & bars.date.between(start, end)].sort_values("date")
        if rows.empty:
            continue
        expected += 1
        got, moves = answers.loc[r.request_id], rows.close.diff().fillna(0)
        assert (got.bars, got.end_close) == (len(rows), rows.close.iloc[-1])
        for n in (5, 10, 20, 60):
            assert got[f"ma{n}"] == pytest.approx(rows.close.tail(n).mean())
        gain, loss = (moves.clip(lower=0).tail(r.rsi_period).mean(), -moves.clip(upper=0).tail(r.rsi_period).mean())
        assert got.rsi_neutral == pytest.approx(50 if loss == 0 else 100 - 100 / (1 + gain / loss))
    assert expected == len(answers) > 0


def test_published_lists_keep_every_field(spark, tmp_path):
    # Made-up companies with characters that CSV files must quote.
    row = {
        "company_code": "0050 ", "report_date": "1150101", "company_name": '甲,"乙"\n丙　', "short_name": "",
        "industry": "01", "founded_date": "0890101", "listing_date": " 0900101", "paid_in_capital": "1000", "par_value": "新台幣  10.0000元",
    }
    headers = list(reversed(PUBLISHED_HEADERS.items()))
    with open(tmp_path / "list.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow([header for _, header in headers])
        writer.writerows([[row[name] for name, _ in headers]] * 2)
    got = [r.asDict() for r in read_listings(spark, str(tmp_path / "list.csv"), "TWSE").collect()]
    assert got == [row | {"market": "TWSE", "short_name": None, "paid_in_capital": 1000}] * 2
