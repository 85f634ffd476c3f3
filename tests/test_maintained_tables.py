"""Maintained tables: streaming bar upserts, revenue merges and indicator refreshes.

Inputs are the sample tables cut into batches here; every result is checked
against the batch computation over the whole input.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from equitas.operators.bars import normalize_bars
from equitas.operators.indicators import technical_indicators
from equitas.operators.revenue import current_revenue, report_rows
from equitas.sources.tables import read_table, table_path
from equitas.streaming import bars_upsert, revenue_upsert
from tests.helpers import assert_same_rows


def _expected_bars(spark, data_dir):
    prices = read_table(spark, data_dir, "stock_prices")
    latest = prices.groupBy("stock_id", F.to_date("date").alias("date")).agg(F.max("fetched_at").alias("fetched_at"))
    bars = normalize_bars(prices)
    return bars.join(latest.withColumnRenamed("stock_id", "symbol"), ["symbol", "date"]).toPandas()


def _write_batches(spark, data_dir, folder, order):
    """Cut the price feed into four files by fetch time and write them in ``order``."""
    table = pq.read_table(table_path(data_dir, "stock_prices"))
    df = table.to_pandas()
    ranks = df["fetched_at"].rank(method="dense")
    cut = (ranks * 4 / (ranks.max() + 1)).astype(int)
    paths = []
    for i in order:
        part = pa.Table.from_pandas(df[cut == i], schema=table.schema, preserve_index=False)
        path = os.path.join(folder, f"batch-{len(paths)}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_stream_upsert_survives_restarts_and_late_fetches(spark, sf001, tmp_path):
    source = tmp_path / "landing"
    staging = tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    # Newest fetches first, oldest last: late-arriving old fetches must not win.
    files = _write_batches(spark, sf001, str(staging), [3, 2, 1, 0])
    table, checkpoint = str(tmp_path / "bars"), str(tmp_path / "checkpoint")
    for path in files[:2]:
        os.link(path, source / os.path.basename(path))
    bars_upsert.run_bars_upsert(spark, str(source), table, checkpoint, max_files_per_trigger=1)
    for path in files[2:]:
        os.link(path, source / os.path.basename(path))
    bars_upsert.run_bars_upsert(spark, str(source), table, checkpoint, max_files_per_trigger=1)
    bars_upsert.run_bars_upsert(spark, str(source), table, checkpoint)
    got = bars_upsert.read_bars_table(spark, table)
    assert_same_rows(got, _expected_bars(spark, sf001), ["symbol", "date"])


def test_stream_upsert_of_single_file(spark, sf0001):
    got = bars_upsert.bars_upsert_stream_job(spark, sf0001)
    assert_same_rows(got, _expected_bars(spark, sf0001), ["symbol", "date"])
    again = bars_upsert.bars_upsert_stream_job(spark, sf0001)
    assert_same_rows(again, _expected_bars(spark, sf0001), ["symbol", "date"])


def test_revenue_merge_in_any_order(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "month_revenue")
    parts = [raw.where(F.pmod(F.hash("stock_id", "date"), F.lit(3)) == i) for i in range(3)]
    table = str(tmp_path / "revenue")
    for part in reversed(parts):
        revenue_upsert.merge_reports(part, table)
    revenue_upsert.merge_reports(parts[1], table)
    got = revenue_upsert.read_revenue_table(spark, table)
    assert_same_rows(got, current_revenue(report_rows(raw)).toPandas(), ["symbol", "revenue_date"])


def test_revenue_stream_in_reverse_batches(spark, sf001, tmp_path):
    table = pq.read_table(table_path(sf001, "month_revenue"))
    df = table.to_pandas()
    source = tmp_path / "landing"
    source.mkdir()
    for i, year in enumerate(sorted(df["revenue_year"].unique(), reverse=True)):
        part = pa.Table.from_pandas(df[df["revenue_year"] == year], schema=table.schema, preserve_index=False)
        pq.write_table(part, str(source / f"reports-{i}.parquet"))
    out, checkpoint = str(tmp_path / "revenue"), str(tmp_path / "checkpoint")
    revenue_upsert.start_revenue_upsert(spark, str(source), out, checkpoint, max_files_per_trigger=2).awaitTermination()
    expected = current_revenue(report_rows(read_table(spark, sf001, "month_revenue"))).toPandas()
    assert_same_rows(revenue_upsert.read_revenue_table(spark, out), expected, ["symbol", "revenue_date"])


def test_continuous_bars_stream_stops_and_resumes(spark, sf0001, tmp_path):
    source = tmp_path / "landing"
    staging = tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    files = _write_batches(spark, sf0001, str(staging), [1, 3, 0, 2])
    out, checkpoint = str(tmp_path / "bars"), str(tmp_path / "checkpoint")
    os.link(files[0], source / os.path.basename(files[0]))
    query = bars_upsert.start_bars_upsert(spark, str(source), out, checkpoint, "1 second")
    query.processAllAvailable()
    query.stop()
    for path in files[1:]:
        os.link(path, source / os.path.basename(path))
    query = bars_upsert.start_bars_upsert(spark, str(source), out, checkpoint, "1 second")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(bars_upsert.read_bars_table(spark, out), _expected_bars(spark, sf0001), ["symbol", "date"])


def _files(folder):
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_stopped_batch_loses_no_rows(spark, sf0001, tmp_path):
    """A batch that left only some of its files runs again."""
    prices = read_table(spark, sf0001, "stock_prices")
    first, second = prices.where("date < '2024-01-01'"), prices.where("date >= '2024-01-01'")
    table = str(tmp_path / "bars")
    bars_upsert.merge_batch(first, table)
    before = _files(table)
    bars_upsert.merge_batch(second.where("stock_id < '3'"), table)
    bars_upsert.merge_batch(second, table)
    assert before <= _files(table)
    assert_same_rows(bars_upsert.read_bars_table(spark, table), _expected_bars(spark, sf0001), ["symbol", "date"])


def test_earlier_results_stay_readable(spark, sf0001, odd_dir):
    from equitas.plans import technical

    one = technical.normalize_bars_job(spark, sf0001)
    rows = one.count()
    technical.normalize_bars_job(spark, odd_dir)
    assert one.count() == rows
