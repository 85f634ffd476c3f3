"""Text columns as numpy arrays inside Arrow tasks.

The functions here work on one slice of rows at a time.  :func:`text_slices`
cuts Arrow batches so that a slice holds about ``limit`` bytes of text; only a
single longer text makes a larger one, so memory stays bounded per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SLICE_ROWS = 1024

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column`` and at most ``rows`` rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = int(np.searchsorted(total, before + limit, side="right"))
            end = min(max(end, start + 1), start + rows, batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts (or binary values) end to end as UTF-8 bytes, and the offsets of the rows in them (a null is empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``data``, and for each row the index of its first word (one more at the end)."""
    if not len(data):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    after_gap = np.empty(len(data), bool)
    after_gap[0] = True
    after_gap[1:] = BLANK[data[:-1]]
    after_gap[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(after_gap & ~BLANK[data])
    return starts, np.searchsorted(starts, offsets)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End of each word in ``data``, in the order of the starts from :func:`word_bounds`."""
    if not len(data):
        return np.empty(0, np.int64)
    before_gap = np.empty(len(data), bool)
    before_gap[-1] = True
    before_gap[:-1] = BLANK[data[1:]]
    before_gap[offsets[1:][offsets[1:] > 0] - 1] = True
    return np.flatnonzero(before_gap & ~BLANK[data]) + 1


def join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> pa.Array:
    """One text per group: its words joined by single spaces.

    ``starts`` and ``ends`` are the words in the order they are wanted;
    ``groups[i] : groups[i + 1]`` are those of group ``i``.
    """
    sizes = ends - starts + 1
    places = np.concatenate(([0], np.cumsum(sizes)))
    source = np.arange(places[-1]) + np.repeat(starts - places[:-1], sizes)
    joined = np.append(data, np.uint8(32))[source]
    joined[places[1:] - 1] = 32
    joined, bounds = joined.tobytes(), places[groups].tolist()
    texts = [joined[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(first, len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE))
    tail = data[first:]
    terms = np.where(BLANK[tail], np.uint64(0), (tail.astype(np.uint64) + np.uint64(1)) * powers[place])
    return mix(np.add.reduceat(terms, starts - first))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets`` (0 for empty rows)."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]
