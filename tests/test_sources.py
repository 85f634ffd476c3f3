"""Stored-response readers and rejects, on bodies built here and on the sample tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from equitas.sources import responses as resp
from equitas.sources.tables import API_RESPONSES, read_table

# Response bodies below are made up for the test, including the broken ones.
BODIES = [
    (1, "2330", "tw_price", '{"msg":"ok","data":[{"date":"2024-01-02","open":10,"max":11,"min":9,"close":10.5,"Trading_Volume":1200},'
     '{"date":"2019-12-31","open":1,"max":1,"min":1,"close":1,"Trading_Volume":1},{"date":"bad","close":3}]}'),
    (2, "2330", "tw_price", '{"msg":"ok","data":[{"date":"2024-01',),
    (3, "2330", "tw_price", '{"msg":"quota exceeded"}'),
    (4, "2330", "tw_price", '{"msg":"ok","data":[]}'),
    (5, "2330", "tw_price", '[{"date":"2024-01-02"}]'),
    (6, "2330", "tw_income", '{"msg":"ok","data":[{"date":"2024-03-31","type":"EPS","value":"--"},'
     '{"date":"2024-03-31","type":"EPS","value":2.5},{"date":"2024-03-31","type":"Revenue","value":" 1,234 "},'
     '{"date":"2024-03-31","type":"Revenue","value":"1e3"},{"date":"2024-03-31","type":"GrossProfit","value":null},'
     '{"date":"2018-12-31","type":"EPS","value":1}]}'),
    (7, "2330", "tw_month_revenue", '{"msg":"ok","data":[{"date":"2024-04-01","revenue":1500,"revenue_month":3,"revenue_year":2024},'
     '{"date":"2024-05-01","revenue":null,"revenue_month":4,"revenue_year":2024},'
     '{"date":"2024-06-01","revenue":7,"revenue_month":13,"revenue_year":2024}]}'),
    (8, "2330", "tw_month_revenue", '{"msg":"ok","data":[{"date":"2024-04-01","revenue_month":3,"revenue_year":2024}]}'),
    (9, " aapl ", "us_price", '[{"symbol":"AAPL","date":"2024-01-03","open":1,"high":2,"low":0.5,"close":1.5,"volume":10,'
     '"change":0.5,"changePercent":50,"vwap":1.2},{"symbol":"AAPL","date":"2024-01-02","close":1.0}]'),
    (10, "AAPL", "us_price", '{"error":"limit"}'),
    (11, "AAPL", "us_price", "[]"),
    (12, "AAPL", "us_price", "<html><body>502 Bad Gateway</body></html>"),
    (13, "2330", "tw_balance", '{"msg":"ok","data":null}'),
]


def _responses(spark):
    rows = [
        (rid, sym, ds, dt.datetime(2024, 1, 1, 0, 0, rid), "2024-01-01", None, 200, body[0] if isinstance(body, tuple) else body)
        for rid, sym, ds, *rest in BODIES
        for body in rest
    ]
    return spark.createDataFrame(rows, API_RESPONSES)


def test_rejects_reasons(spark):
    got = {r["response_id"]: r["reason"] for r in resp.payload_rejects(_responses(spark)).collect()}
    assert got == {
        2: "unparsable",
        3: "no_data",
        4: "empty",
        5: "wrong_shape",
        8: "missing_field",
        10: "wrong_shape",
        11: "empty",
        12: "unparsable",
        13: "no_data",
    }


def test_envelope_prices(spark):
    rows = resp.ingest_prices_envelope(_responses(spark)).collect()
    assert [(r["response_id"], r["date"], r["high"], r["low"], r["volume"]) for r in rows] == [
        (1, dt.date(2024, 1, 2), 11.0, 9.0, 1200)
    ]


def test_statement_values(spark):
    rows = resp.ingest_income(_responses(spark)).orderBy("seq").collect()
    assert [(r["type"], r["value"], r["seq"]) for r in rows] == [
        ("EPS", None, 1),
        ("EPS", 2.5, 2),
        ("Revenue", None, 3),
        ("Revenue", 1000.0, 4),
        ("GrossProfit", None, 5),
    ]


def test_monthly_revenue(spark):
    rows = resp.ingest_monthly_revenue(_responses(spark)).orderBy("revenue_date").collect()
    assert [(r["revenue_date"], r["revenue"], r["published"]) for r in rows] == [
        (dt.date(2024, 3, 1), 1500.0, dt.date(2024, 4, 1)),
        (dt.date(2024, 4, 1), None, dt.date(2024, 5, 1)),
    ]


def test_us_prices_keep_extra_fields(spark):
    rows = resp.ingest_prices_array(_responses(spark)).orderBy("date").collect()
    assert [r["symbol"] for r in rows] == ["AAPL", "AAPL"]
    assert rows[1]["change_percent"] == 50.0 and rows[1]["vwap"] == 1.2 and rows[0]["open"] is None


def test_rejected_and_ingested_are_disjoint(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "sf0.1", "odd"):
        responses = read_table(spark, f"{data_root}/{folder}", "api_responses")
        rejected = {r[0] for r in resp.payload_rejects(responses).select("response_id").collect()}
        ingested = set()
        for reader in (
            resp.ingest_prices_envelope,
            resp.ingest_prices_array,
            resp.ingest_income,
            resp.ingest_balance,
            resp.ingest_monthly_revenue,
        ):
            ingested |= {r[0] for r in reader(responses).select("response_id").distinct().collect()}
        assert not rejected & ingested


def test_cut_off_bodies_are_unparsable(spark, data_root):
    responses = read_table(spark, f"{data_root}/sf0.1", "api_responses")
    got = {r["response_id"]: r["reason"] for r in resp.payload_rejects(responses).collect()}
    assert got.get(27) == "unparsable" and got.get(33) == "unparsable"
    smoke = read_table(spark, f"{data_root}/sf0.001", "api_responses")
    assert resp.payload_rejects(smoke).where(F.col("response_id") == 13).first()["reason"] == "unparsable"


def test_trailing_text_makes_a_body_unparsable(spark):
    """Made-up bodies: complete values with something after them are not valid JSON."""
    bar = '{"date":"2024-01-02","close":1.5}'
    bodies = [f'{{"data":[{bar}]}}', f'{{"data":[{bar}]}} <html>', f'{{"data":[{bar}]}}]', f'{{"data":[{bar}]}},{{"x":1', "", "1},{", "1,2", f'{{"data":[{bar}]}}] ["x"']
    rows = [(i, "2330", "tw_price", None, body) for i, body in enumerate(bodies)]
    sent = spark.createDataFrame(rows, "response_id long, symbol string, dataset string, requested_at timestamp, body string")
    rejected = {row.response_id: row.reason for row in resp.payload_rejects(sent).collect()}
    assert rejected == {i: "unparsable" for i in range(1, len(bodies))}
    assert [row.response_id for row in resp.ingest_prices_envelope(sent).collect()] == [0]
    plan = resp.ingest_prices_envelope(sent)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parse_json") + plan.count("tryParseJson") + plan.count("parseJson") == 1


def test_the_last_value_of_a_repeated_key_counts(spark):
    """Made-up bodies with a key twice in one object, which is valid JSON."""
    bodies = [
        (1, "2330", "tw_price", '{"msg":"a","msg":"b","data":[{"date":"2024-01-02","close":1,"close":2.5}]}'),
        (2, "aapl", "us_price", '[{"date":"2024-01-02","close":1,"date":"2024-01-03"}]'),
        (3, "2330", "tw_price", '{"data":[{"date":"2024-01-02"}],"data":[]}'),
    ]
    rows = [(*head, dt.datetime(2024, 1, 1), body) for *head, body in bodies]
    sent = spark.createDataFrame(rows, "response_id long, symbol string, dataset string, requested_at timestamp, body string")
    assert [(r.response_id, r.reason) for r in resp.payload_rejects(sent).collect()] == [(3, "empty")]
    assert [(r.date, r.close) for r in resp.ingest_prices_envelope(sent).collect()] == [(dt.date(2024, 1, 2), 2.5)]
    assert [(r.date, r.close) for r in resp.ingest_prices_array(sent).collect()] == [(dt.date(2024, 1, 3), 1.0)]


def test_csv_keeps_blanks_at_the_ends(spark, tmp_path):
    from equitas.sources.sinks import write_csv

    codes = ["2330 ", " 2317", "1101\u3000", "a  b"]
    write_csv(spark.createDataFrame([(code,) for code in codes], "code string"), str(tmp_path / "codes"))
    assert sorted(row.code for row in spark.read.option("header", True).csv(str(tmp_path / "codes")).collect()) == sorted(codes)
