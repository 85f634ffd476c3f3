"""Jobs without reference SQL, checked against straightforward pandas versions on the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equitas.plans import ingest, reports, requests, technical
from equitas.plans.technical_sql import BARS_SQL
from tests.helpers import assert_same_rows, duck_rows


def _bars(data_dir: str) -> pd.DataFrame:
    bars = duck_rows(data_dir, BARS_SQL)
    bars["date"] = pd.to_datetime(bars["date"]).dt.date
    return bars.sort_values(["symbol", "date"]).reset_index(drop=True)


def _ema(values: list, span: int) -> list:
    """The recursion written out row by row, gaps carried and reweighted."""
    a = 2.0 / (span + 1)
    out, y, gap = [], None, 0
    for x in values:
        if x is None or (isinstance(x, float) and math.isnan(x)):
            out.append(y)
            if y is not None:
                gap += 1
            continue
        if y is None:
            y = x
        else:
            q = (1 - a) ** (gap + 1)
            y = (q * y + a * x) / (q + a)
        gap = 0
        out.append(y)
    return out


def _kd_macd(group: pd.DataFrame) -> pd.DataFrame:
    g = group.copy()
    low, high, close = g["low"], g["high"], g["close"]
    ll = low.rolling(9, min_periods=9).min()
    hh = high.rolling(9, min_periods=9).max()
    complete = low.notna().rolling(9, min_periods=9).sum().eq(9) & high.notna().rolling(9, min_periods=9).sum().eq(9)
    rsv = np.where(complete & (hh != ll), 100.0 * (close - ll) / (hh - ll), np.nan)
    g["rsv"] = rsv
    k = _ema([None if np.isnan(v) else v for v in rsv], 3)
    g["k"] = k
    g["d"] = _ema(k, 3)
    c = [None if pd.isna(v) else v for v in close]
    fast, slow = _ema(c, 12), _ema(c, 26)
    macd = [None if f is None else f - s for f, s in zip(fast, slow)]
    sig = _ema(macd, 9)
    g["macd"] = macd
    g["macd_signal"] = sig
    g["macd_hist"] = [None if m is None else m - s for m, s in zip(macd, sig)]
    g["ema"] = fast
    return g


@pytest.fixture(scope="module")
def brute(sf001):
    bars = _bars(sf001)
    return pd.concat([_kd_macd(g) for _, g in bars.groupby("symbol")], ignore_index=True)


def test_ema(spark, sf001, brute):
    assert_same_rows(technical.ema_job(spark, sf001), brute[["symbol", "date", "ema"]], ["symbol", "date"], rel=1e-9)


def test_stochastic_kd(spark, sf001, brute):
    expected = brute[["symbol", "date", "rsv", "k", "d"]]
    assert_same_rows(technical.stochastic_kd_job(spark, sf001), expected, ["symbol", "date"], rel=1e-9, abs_=1e-7)


def test_macd(spark, sf001, brute):
    expected = brute[["symbol", "date", "macd", "macd_signal", "macd_hist"]]
    assert_same_rows(technical.macd_job(spark, sf001), expected, ["symbol", "date"], rel=1e-9, abs_=1e-7)


def test_bars_json(spark, sf001):
    ind = technical.technical_analysis_job(spark, sf001).toPandas()
    got = {r["symbol"]: json.loads(r["bars_json"]) for r in reports.bars_json_job(spark, sf001).collect()}
    assert set(got) == set(ind["symbol"])
    for symbol, group in ind.groupby("symbol"):
        recent = group.sort_values("date").tail(10)
        rows = got[symbol]
        assert [r["date"] for r in rows] == [d.isoformat() for d in recent["date"]]
        assert all(len(r) == 17 for r in rows)
        for r, (_, e) in zip(rows, recent.iterrows()):
            for key in ("close", "macd", "k", "willr", "volume"):
                ev = e[key]
                if pd.isna(ev):
                    assert r[key] is None
                else:
                    assert r[key] == pytest.approx(float(ev), rel=1e-12)


def test_filter_symbols(spark, sf001):
    reqs = duck_rows(sf001, "SELECT market, symbol_text FROM analysis_requests")
    watch = {
        unicodedata.normalize("NFKC", s).strip().upper()
        for m, s in zip(reqs["market"], reqs["symbol_text"])
        if m == "TW" and s is not None
    } - {""}
    bars = _bars(sf001)
    expected = bars[bars["symbol"].str.upper().isin(watch)]
    assert_same_rows(technical.filter_symbols_job(spark, sf001), expected, ["symbol", "date"])


def _clean(s):
    return unicodedata.normalize("NFKC", s).strip().upper()


def test_request_validation_and_reports(spark, sf001):
    reqs = duck_rows(sf001, "SELECT * FROM analysis_requests")
    bars = _bars(sf001)
    tw = set(bars["symbol"].str.upper())
    us = set(duck_rows(sf001, "SELECT upper(trim(symbol)) AS s FROM api_responses WHERE dataset = 'us_price'")["s"])
    expected_valid, answers = [], []
    for r in reqs.itertuples():
        sym = _clean(r.symbol_text)
        both = pd.notna(r.start_date) and pd.notna(r.end_date)
        if sym == "":
            reason = "blank_symbol"
        elif both and r.start_date >= r.end_date:
            reason = "bad_range"
        elif (r.market == "TW" and sym not in tw) or (r.market == "US" and sym not in us):
            reason = "unknown_symbol"
        else:
            reason = None
        expected_valid.append((r.request_id, r.market, sym, reason is None, reason))
        if reason is None and r.market == "TW":
            if both:
                lo, hi = pd.Timestamp(r.start_date).date(), pd.Timestamp(r.end_date).date()
            else:
                hi = pd.Timestamp(r.requested_at).tz_convert("UTC").date()
                lo = hi - dt.timedelta(days=int(r.lookback_days))
            g = bars[(bars["symbol"].str.upper() == sym) & (bars["date"] >= lo) & (bars["date"] <= hi)]
            if len(g) == 0:
                continue
            close = g["close"].reset_index(drop=True)
            change = close - close.shift(1)
            gain = change.where(change > 0, 0.0).fillna(0.0)
            loss = (-change).where(change < 0, 0.0).fillna(0.0)
            p = int(r.rsi_period)
            rsi = None
            if len(g) >= p:
                gm, lm = gain.tail(p).mean(), loss.tail(p).mean()
                rsi = (100.0 if gm > 0 else None) if lm == 0 else 100.0 - 100.0 / (1.0 + gm / lm)
            start, end = close.iloc[0], close.iloc[-1]
            pct = None if pd.isna(start) or start == 0 or pd.isna(end) else (end - start) / start * 100.0
            status = "insufficient" if rsi is None else "overbought" if rsi >= 70 else "oversold" if rsi <= 30 else "normal"
            answers.append((r.request_id, sym, g["date"].iloc[0], g["date"].iloc[-1], start, end, pct, len(g), rsi, status))
    valid_cols = ["request_id", "market", "symbol", "valid", "reason"]
    assert_same_rows(
        requests.request_validation_job(spark, sf001), pd.DataFrame(expected_valid, columns=valid_cols), ["request_id"]
    )
    report_cols = ["request_id", "symbol", "first_date", "last_date", "start_close", "end_close", "change_pct", "bars",
                   "rsi", "rsi_status"]
    assert_same_rows(
        requests.request_reports_job(spark, sf001), pd.DataFrame(answers, columns=report_cols), ["request_id"], rel=1e-9
    )


def test_trend_analysis(spark, sf001):
    rows = []
    resp = duck_rows(sf001, "SELECT response_id, symbol, requested_at, body FROM api_responses WHERE dataset = 'us_price'")
    for r in resp.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for e in body:
            if e.get("close") is None or e.get("date") is None:
                continue
            rows.append((r.symbol.strip().upper(), dt.date.fromisoformat(e["date"]), float(e["close"]), r.requested_at,
                         r.response_id))
    df = pd.DataFrame(rows, columns=["symbol", "date", "close", "at", "rid"]).sort_values(["at", "rid"])
    df = df.drop_duplicates(["symbol", "date"], keep="last")
    df = df[(df["date"] >= dt.date(2020, 1, 1)) & (df["date"] <= dt.date(2026, 12, 31))]
    out = []
    for symbol, g in df.sort_values("date").groupby("symbol"):
        c = g["close"].reset_index(drop=True)
        change = c - c.shift(1)
        gain = change.where(change > 0, 0.0).fillna(0.0).tail(14).mean()
        loss = (-change).where(change < 0, 0.0).fillna(0.0).tail(14).mean()
        rsi = 50.0 if loss == 0 else 100.0 - 100.0 / (1.0 + gain / loss)
        start, end = c.iloc[0], c.iloc[-1]
        status = "overbought" if rsi >= 70 else "oversold" if rsi <= 30 else "normal"
        out.append((symbol, g["date"].iloc[0], g["date"].iloc[-1], start, end, end - start,
                    None if start == 0 else (end - start) / start * 100.0, len(c), c.tail(5).mean(), c.tail(20).mean(),
                    c.tail(60).mean(), rsi, status))
    cols = ["symbol", "first_date", "last_date", "start_close", "end_close", "change", "change_pct", "bars", "ma5",
            "ma20", "ma60", "rsi_neutral", "rsi_status"]
    assert_same_rows(ingest.trend_analysis_job(spark, sf001), pd.DataFrame(out, columns=cols), ["symbol"], rel=1e-9)


def test_stored_tables_are_partitioned_by_year_and_sorted(spark, sf0001):
    import pyarrow.parquet as pq

    file = technical.normalize_bars_job(spark, sf0001).inputFiles()[0].removeprefix("file:")
    root = os.path.dirname(os.path.dirname("/" + file.lstrip("/")))
    years = sorted(p for p in os.listdir(root) if p.startswith("year="))
    assert years and all(p[5:].isdigit() for p in years)
    for year in years:
        for part in (f for f in os.listdir(os.path.join(root, year)) if f.endswith(".parquet")):
            rows = pq.read_table(os.path.join(root, year, part), columns=["symbol", "date"]).to_pylist()
            keys = [(r["symbol"], r["date"]) for r in rows]
            assert keys == sorted(keys)
            assert {str(r["date"].year) for r in rows} == {year[5:]}


def test_quarantine_holds_exactly_the_rejected_requests(spark, odd_dir):
    checked = requests.request_validation_job(spark, odd_dir).toPandas()
    folder = spark.conf.get("spark.equitas.output.dir") + "/" + requests.QUARANTINE_TABLE
    quarantined = spark.read.parquet(folder).toPandas()
    assert sorted(quarantined["request_id"]) == sorted(checked.loc[~checked["valid"], "request_id"])
    assert quarantined["reason"].notna().all()
    assert (checked["valid"] == checked["reason"].isna()).all()


def test_lookback_accepts_only_the_presets(spark, sf0001):
    with pytest.raises(ValueError):
        technical.filter_lookback_job(spark, sf0001, days=45)
    for days in (30, 90, 180, 365, 730):
        rows = technical.filter_lookback_job(spark, sf0001, days=days).select("date").distinct().collect()
        assert all(dt.date(2026, 12, 31) - dt.timedelta(days=days) <= r[0] <= dt.date(2026, 12, 31) for r in rows)


def test_display_text_matches_python_formatting(spark, sf001):
    from equitas.plans import fundamental

    recent = fundamental.recent_statements_job(spark, sf001).toPandas().set_index(["symbol", "date"])
    texts = reports.formatted_statements_job(spark, sf001).toPandas().set_index(["symbol", "date"])
    pairs = [("Revenue", "revenue_text"), ("GrossProfit", "gross_profit_text"), ("OperatingIncome", "operating_income_text"),
             ("IncomeAfterTaxes", "net_income_text"), ("EPS", "eps_text")]
    for key, row in texts.iterrows():
        for account, col in pairs:
            value = recent.loc[key, account]
            assert row[col] == ("N/A" if pd.isna(value) else f"{value:,.0f}")
    growth = fundamental.recent_revenue_job(spark, sf001).toPandas().set_index(["symbol", "revenue_date"])
    labels = reports.trend_labels_job(spark, sf001).toPandas().set_index(["symbol", "revenue_date"])
    for key, row in labels.iterrows():
        g = growth.loc[key]
        rev = g["revenue"]
        want = "N/A" if pd.isna(rev) else (f"{rev / 1000:.1f}" if rev >= 1000 else f"{int(rev)}")
        assert row["revenue_label"] == want
        for rate, col in (("mom", "mom_label"), ("yoy", "yoy_label")):
            assert row[col] == ("N/A" if pd.isna(g[rate]) else f"{g[rate]:.1f}%")


def test_rounded_bars_match_python_round(spark, sf001):
    from equitas.plans.common import recent_indicators

    raw = recent_indicators(spark, sf001).where("recency <= 10").toPandas().set_index(["symbol", "date"])
    got = reports.rounded_bars_job(spark, sf001).toPandas().set_index(["symbol", "date"])
    assert len(got) == len(raw)
    for key, row in got.iterrows():
        for col in ("open", "high", "low", "close", "ma5", "ma10", "ma20", "ma60", "rsi"):
            value = raw.loc[key, col]
            assert (pd.isna(row[col]) and pd.isna(value)) or row[col] == round(float(value), 2)


def _above(a, b, yes, no):
    return None if math.isnan(a) or math.isnan(b) else yes if a > b else no


LABELS = {
    "rsi_status": ("status", ["rsi"], lambda x: "insufficient" if math.isnan(x) else "overbought" if x >= 70 else "oversold" if x <= 30 else "normal"),
    "kd_signal": ("signal", ["k", "d"], lambda k, d: _above(k, d, "bullish", "bearish")),
    "macd_trend": ("trend", ["macd", "macd_signal"], lambda m, s: _above(m, s, "bullish", "bearish")),
    "willr_zone": ("zone", ["willr"], lambda x: "overbought" if x > -20 else "oversold" if x < -80 else None),
    "kd_zone": ("zone", ["k"], lambda x: "overbought" if x > 80 else "oversold" if x < 20 else None),
}


@pytest.mark.parametrize("name", sorted(LABELS))
def test_labels_of_every_bar(spark, sf0001, name):
    from equitas.plans import technical
    from equitas.plans.common import indicators

    label, columns, rule = LABELS[name]
    expected = indicators(spark, sf0001).select("symbol", "date", *columns).toPandas()
    values = expected[columns].astype(float).itertuples(index=False)
    expected[label] = pd.Series([rule(*row) for row in values], dtype=object)
    assert expected[label].nunique() > 1
    assert_same_rows(getattr(technical, f"{name}_job")(spark, sf0001), expected, ["symbol", "date"])


def test_sign_flags(spark, sf0001):
    from equitas.plans import fundamental
    from equitas.plans.common import indicators

    def rows(series, df, date, value, missing):
        found = df.select("symbol", date, F.col(value).cast("double").alias("value")).toPandas()
        found = found.set_axis(["symbol", "date", "value"], axis=1)
        flags = [missing if math.isnan(x) else x >= 0 for x in found["value"].astype(float)]
        return found.assign(series=series, non_negative=flags)

    income = fundamental.pivot_income_job(spark, sf0001)
    expected = pd.concat(
        [
            rows("macd_hist", indicators(spark, sf0001), "date", "macd_hist", False),
            rows("net_income", income, "date", "IncomeAfterTaxes", False),
            rows("eps", income, "date", "EPS", False),
            rows("revenue_yoy", fundamental.revenue_growth_job(spark, sf0001), "revenue_date", "yoy", True),
        ]
    )
    found = reports.sign_flags_job(spark, sf0001)
    assert_same_rows(found, expected[found.columns], ["series", "symbol", "date"])
