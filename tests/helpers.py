"""Test helpers: run reference SQL in DuckDB and compare row sets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = (
    "stock_prices",
    "api_responses",
    "income_statements",
    "balance_sheets",
    "month_revenue",
    "listed_companies",
    "otc_companies",
    "analysis_requests",
)


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v: object) -> object:
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (dt.datetime,)):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def _close(a: object, b: object, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    keys: list[str],
    rel: float = 1e-9,
    abs_: float = 1e-9,
) -> None:
    """Same multiset of rows on the expected columns, matched after sorting by ``keys``."""
    got = actual.toPandas() if isinstance(actual, DataFrame) else actual
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    assert not missing, f"missing columns {missing}"
    a_rows = _rows(got, cols)
    e_rows = _rows(expected, cols)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    key_idx = [cols.index(k) for k in keys]

    def order(r: tuple) -> tuple:
        return _sort_key(tuple(r[i] for i in key_idx)) + _sort_key(r)

    a_rows.sort(key=order)
    e_rows.sort(key=order)
    for ra, re_ in zip(a_rows, e_rows):
        for c, va, ve in zip(cols, ra, re_):
            assert _close(va, ve, rel, abs_), f"column {c}: {va!r} != {ve!r} in row {ra} vs {re_}"
