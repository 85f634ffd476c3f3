"""Quality rules: reject texts that repeat themselves, found with suffix arrays over words.

For a slice of documents one suffix array over all word positions is built by
prefix doubling; suffixes of different documents never compare equal, so each
document has its own part of the array.  The longest common prefix of
neighbouring suffixes gives, for every position, the longest passage that
starts there and occurs again in the same document.  The union of those
passages is the repeated part of a document.

A null, empty or blank text has no words and fails the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.llm.texts import BLANK, row_sums, text_bytes, text_slices, word_bounds, word_hashes

MIN_WORDS = 20
WINDOW = 8
MAX_WINDOW_PERCENT = 30
#: A repeated passage counts from this many words on.
MIN_REPEAT = 5
MAX_REPEAT_PERCENT = 30
MAX_LONGEST_REPEAT = 60

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_repeated long, longest_repeat long"
)


def longest_repeats(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word position, the length in words of the longest passage from there that its row holds twice.

    ``first[i] : first[i + 1]`` are the positions of row ``i``.
    """
    n = len(words)
    if not n:
        return np.empty(0, np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    suffixes = np.lexsort((words, row))
    changes = np.ones(n, bool)
    changes[1:] = (words[suffixes[1:]] != words[suffixes[:-1]]) | (row[suffixes[1:]] != row[suffixes[:-1]])
    place = np.arange(n)
    # A class is named by the place of its first member; one more entry stands for the end of the words.
    names = np.empty(n + 1, np.int64)
    names[suffixes] = np.maximum.accumulate(np.where(changes, place, 0))
    names[n] = -1
    levels, step = [names.copy()], 1
    ends = np.append(first[1:], 0)[np.append(row, len(first) - 1)]
    slots = np.flatnonzero(~changes | ~np.append(changes[1:], True))
    while len(slots):
        here = suffixes[slots]
        after = np.where(here + step < ends[here], names[np.minimum(here + step, n)], -1 - here)
        order = np.lexsort((after, names[here]))
        here, after, old = here[order], after[order], names[here[order]]
        suffixes[slots] = here
        new = np.ones(len(here), bool)
        new[1:] = (old[1:] != old[:-1]) | (after[1:] != after[:-1])
        names[here] = slots[np.maximum.accumulate(np.where(new, np.arange(len(here)), 0))]
        slots = slots[~new | ~np.append(new[1:], True)]
        step *= 2
        levels.append(names.copy())
    pairs = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    left, right = suffixes[pairs - 1].copy(), suffixes[pairs].copy()
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][left] == levels[level][right]
        same &= (left < n) & (right < n)
        common[same] += 1 << level
        left = np.minimum(left + (same << level), n)
        right = np.minimum(right + (same << level), n)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, suffixes[pairs - 1], common)
    np.maximum.at(longest, suffixes[pairs], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeated passage of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without ``text`` and with the measures in ``COLUMNS`` (which replace columns of these names)."""
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    rest = df.drop(*names)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema if f.name != text), COLUMNS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            column = part.column(text)
            data, offsets = text_bytes(column)
            starts, first = word_bounds(data, offsets)
            longest = longest_repeats(word_hashes(data, starts), first)
            most = [int(longest[a:b].max(initial=0)) for a, b in zip(first[:-1], first[1:], strict=True)]
            found = [
                np.diff(first),
                row_sums(~BLANK[data] & ((data & 0xC0) != 0x80), offsets),
                row_sums(SYMBOL[data], offsets),
                np.array([repeated_lines(x) for x in column.to_pylist()], np.int64),
                row_sums(covered(longest, WINDOW), first),
                row_sums(covered(longest, MIN_REPEAT), first),
                np.array(most, np.int64),
            ]
            kept = [(name, part.column(name)) for name in part.schema.names if name != text]
            yield pa.RecordBatch.from_arrays(
                [*(x for _, x in kept), *(pa.array(x.astype(np.int64)) for x in found)], names=[*(x for x, _ in kept), *names]
            )

    return rest.mapInArrow(run, schema)


def judge_repetition(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short, or too many repeated windows) and ``kept``.

    A document is kept if it passes the base rules, repeated passages cover at
    most ``MAX_REPEAT_PERCENT`` of its words and none is longer than
    ``MAX_LONGEST_REPEAT`` words.
    """
    words = F.col("n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * words)
    repeats = (100 * F.col("n_repeated") > MAX_REPEAT_PERCENT * words) | (F.col("longest_repeat") > MAX_LONGEST_REPEAT)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & ~repeats})


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are free of excessive repetition, with the measures behind the decision."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    order = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_repetition(text_measures(documents)).select(*order, "n_repeated", "longest_repeat")
