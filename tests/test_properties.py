"""Property tests of the exact column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equitas.functions.numeric import parse_number, round_half_even

PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _expected_number(text: str | None) -> float | None:
    if text is None:
        return None
    stripped = text.strip()
    if not PLAIN.fullmatch(stripped):
        return None
    value = float(stripped)
    return value


number_like = st.one_of(
    st.from_regex(r"\s{0,2}-?[0-9]{1,6}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})?\s{0,2}", fullmatch=True),
    st.text(alphabet="0123456789-.,eE+ dNaIfty", max_size=8),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_like, min_size=50, max_size=200))
def test_parse_number_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        want = _expected_number(text)
        if want is None or math.isinf(want):
            assert value is None or math.isinf(value), (text, value)
        else:
            assert value == want, (text, value, want)


finite = st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False)
three_places = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda n: n / 1000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, three_places), min_size=100, max_size=300), st.sampled_from([0, 1, 2]))
def test_round_half_even_matches_python(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
    assert got == [round(v, digits) if digits else float(round(v)) for v in values]


FEED_SCHEMA = (
    "stock_id string, date string, open double, max double, min double, close double, Trading_Volume bigint, "
    "Trading_money bigint, spread double, Trading_turnover bigint, fetched_at timestamp"
)

feed_row = st.tuples(
    st.sampled_from(["2330", "0050", "00632L"]),
    st.sampled_from(["2024-01-02", "2024-01-03", "2024-01-04"]),
    st.one_of(st.none(), st.floats(min_value=1, max_value=100, allow_nan=False)),
    st.integers(min_value=1, max_value=5),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(feed_row, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_older_fetches_and_order_never_change_bars(spark, rows, rnd):
    import datetime as dt

    from equitas.operators.bars import normalize_bars

    def record(symbol, date, close, hour):
        fetched = dt.datetime(2024, 2, 1, hour, tzinfo=dt.timezone.utc)
        return (symbol, date, close, close, close, close, 100, 1000, 0.0, 3, fetched)

    # Records equal in (symbol, date, fetch time) are identical, as a re-sent record is.
    unique = {(s, d, h): record(s, d, c, h) for s, d, c, h in rows}
    base = list(unique.values())
    older = [record(s, d, 999.0, 0) for s, d, _, _ in rows]
    shuffled = base + older
    rnd.shuffle(shuffled)
    first = normalize_bars(spark.createDataFrame(base, FEED_SCHEMA)).collect()
    second = normalize_bars(spark.createDataFrame(shuffled, FEED_SCHEMA).repartition(3)).collect()
    assert sorted(first) == sorted(second)
