"""Recursive exponential averages (EMA, stochastic K/D, MACD).

``y = (1 - a) * y_prev + a * x`` reads its own previous output, which no
window function can express, so the recursions run in one grouped pass per
symbol.  The group is one symbol's bars, bounded by its number of trading
days (about 250 a year) however many times the feed re-sent them, and the
pass follows the windows partitioned by symbol, so it adds no shuffle.

The pass receives each group as an Arrow table: only the input series are
turned into pandas for the recursion, the other columns travel through
untouched, and the results are appended as Arrow arrays (NaN becomes NULL).

An average can be continued from its last value and the number of missing inputs
since: that is all it remembers.

Semantics (``ignore_na=False``, no bias adjustment): rows before the first
non-missing input are NULL; that input seeds the average; a missing input
repeats the previous value; after ``g`` missing inputs the next value ``x``
gives ``(q * y_prev + a * x) / (q + a)`` with ``q = (1 - a) ** (g + 1)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from equitas import config


#: What the averages of a symbol remember of its bars so far.
STATE_FIELDS = ("k", "d", "fast", "slow", "signal", "rsv_gap", "close_gap")


def ema_values(x: pd.Series, span: int, last: float | None = None, gap: int = 0) -> pd.Series:
    """EMA of ``x`` with ``a = 2 / (span + 1)`` and the gap rule above.

    It goes on from the value ``last``, followed by ``gap`` missing inputs, if there is one.
    """
    before = [] if last is None else [last] + [np.nan] * gap
    series = pd.Series(np.concatenate([before, x.to_numpy("float64")]))
    return series.ewm(span=span, adjust=False, ignore_na=False).mean().iloc[len(before) :].reset_index(drop=True)


def gaps(x: pd.Series, gap: int = 0) -> pd.Series:
    """Missing inputs in a row up to each one, after ``gap`` earlier ones."""
    place = np.arange(len(x))
    last = np.maximum.accumulate(np.where(x.notna(), place, -1 - gap))
    return pd.Series(place - last, dtype="float64")


def _with_fields(schema: T.StructType, names: tuple[str, ...]) -> T.StructType:
    fields = [f for f in schema.fields if f.name not in names]
    return T.StructType(fields + [T.StructField(n, T.DoubleType()) for n in names])


def _in_date_order(table: pa.Table, replaced: tuple[str, ...]) -> pa.Table:
    kept = table.drop_columns([n for n in replaced if n in table.column_names])
    return kept.take(pc.sort_indices(kept, [("date", "ascending")]))


def _series(table: pa.Table, name: str) -> pd.Series:
    return table.column(name).to_pandas().astype("float64")


def _append(table: pa.Table, columns: dict[str, pd.Series]) -> pa.Table:
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values.to_numpy(), type=pa.float64(), from_pandas=True))
    return table


def add_kd_macd(
    df: DataFrame,
    k_span: int = config.KD_SMOOTH_K,
    d_span: int = config.KD_SMOOTH_D,
    fast: int = config.MACD_FAST,
    slow: int = config.MACD_SLOW,
    signal: int = config.MACD_SIGNAL,
) -> DataFrame:
    """Add ``k``, ``d`` (from ``rsv``) and ``macd``, ``macd_signal``, ``macd_hist`` (from ``close``)."""
    spans = (k_span, d_span, fast, slow, signal)
    schema = _with_fields(df.schema, KD_MACD)

    def per_symbol(table: pa.Table) -> pa.Table:
        table = _in_date_order(table, KD_MACD)
        return _append(table, _kd_macd(table, spans, {})[0])

    return df.groupBy("symbol").applyInArrow(per_symbol, schema)


KD_MACD = ("k", "d", "macd", "macd_signal", "macd_hist")
SPANS = (config.KD_SMOOTH_K, config.KD_SMOOTH_D, config.MACD_FAST, config.MACD_SLOW, config.MACD_SIGNAL)


def _kd_macd(table: pa.Table, spans: tuple[int, ...], state: dict) -> tuple[dict[str, pd.Series], dict[str, pd.Series]]:
    """The averages of one symbol's rows after ``state`` (empty for its first rows), and what they remember at each row."""
    k_span, d_span, fast_span, slow_span, signal_span = spans
    rsv, close = _series(table, "rsv"), _series(table, "close")
    rsv_gap, close_gap = int(state.get("rsv_gap") or 0), int(state.get("close_gap") or 0)
    k = ema_values(rsv, k_span, state.get("k"), rsv_gap)
    fast = ema_values(close, fast_span, state.get("fast"), close_gap)
    slow = ema_values(close, slow_span, state.get("slow"), close_gap)
    macd = fast - slow
    signal = ema_values(macd, signal_span, state.get("signal"))
    d = ema_values(k, d_span, state.get("d"))
    out = {"k": k, "d": d, "macd": macd, "macd_signal": signal, "macd_hist": macd - signal}
    return out, {"k": k, "d": d, "fast": fast, "slow": slow, "signal": signal, "rsv_gap": gaps(rsv, rsv_gap), "close_gap": gaps(close, close_gap)}


def continue_kd_macd(df: DataFrame) -> DataFrame:
    """As :func:`add_kd_macd`, for rows that follow earlier ones.

    ``state`` is a struct of ``STATE_FIELDS``, the same on all rows of a symbol:
    what its averages remember of the earlier rows, null if there are none.  On
    the newest row it is replaced by what they remember there; the others have null.
    """
    state_type = T.StructType([T.StructField(name, T.DoubleType()) for name in STATE_FIELDS])
    schema = _with_fields(df.drop("state").schema, KD_MACD).add("state", state_type)

    def per_symbol(table: pa.Table) -> pa.Table:
        state = table["state"][0].as_py() or {}
        table = _in_date_order(table, (*KD_MACD, "state"))
        out, remembered = _kd_macd(table, SPANS, state)
        newest = {name: None if pd.isna(value := remembered[name].iloc[-1]) else float(value) for name in STATE_FIELDS}
        states = pa.array([None] * (table.num_rows - 1) + [newest], pa.struct([(name, pa.float64()) for name in STATE_FIELDS]))
        return _append(table, out).append_column("state", states)

    return df.groupBy("symbol").applyInArrow(per_symbol, schema)


def add_ema(df: DataFrame, source: str = "close", span: int = config.MACD_FAST, name: str = "ema") -> DataFrame:
    """Add ``name`` = EMA of ``source`` per symbol in date order."""
    schema = _with_fields(df.schema, (name,))

    def per_symbol(table: pa.Table) -> pa.Table:
        table = _in_date_order(table, (name,))
        return _append(table, {name: ema_values(_series(table, source), span)})

    return df.groupBy("symbol").applyInArrow(per_symbol, schema)
