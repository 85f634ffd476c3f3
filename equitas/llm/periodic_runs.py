"""Periodic runs: stretches of words that repeat themselves over and over, found by seeds and extension.

A run with period ``q`` matches itself when shifted by ``q`` words, so it lies
on the diagonal of lag ``q`` when a text is compared with itself.

1. *Seeds.*  Lags are taken in classes.  The shortest run of a class still
   matches itself over a certain number of words, the guaranteed overlap, so
   every run holds two equal n-grams of that size at a distance of its period.
   The index lists the places of each such n-gram within a document.
2. *Pairs.*  A place is paired with the next one that has the same n-gram.  No
   other pairs are needed: an n-gram at least as long as the period can't
   return earlier within a run, else the run would have a smaller period.
3. *Extension.*  Seeds are taken along each diagonal.  Each covers the words up
   to its own end, and one that begins within what its lag has covered so far
   carries that extension on instead of starting another.

Only places whose n-gram occurs again are looked at for larger lags, so the work
is one sort of the words plus what the repeated parts need, never all pairs.

A null, empty or blank text has no words and no runs.  Equal rows each get
their own result, further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitas.llm.texts import join_words, mix, text_bytes, text_slices, word_bounds, word_ends, word_hashes

MIN_LENGTH = 6
MIN_PERIODS = 4
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_PLACES = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def lag_classes(longest: int, min_length: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """Smallest and largest lag of each class and the overlap that its runs have for certain, for texts of ``longest`` words."""
    lag = 1
    while max(min_length, min_periods * lag) <= longest:
        overlap = max(min_length, min_periods * lag) - lag
        yield lag, overlap, overlap
        lag = overlap + 1


def find_runs(
    words: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and then period.

    ``words`` are hashes and ``first[i] : first[i + 1]`` the words of text ``i``.
    A run has at least ``min_length`` words and ``min_periods`` (two or more) periods.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = first[1:][row]
    grams, size = mix(words + mix(row.astype(np.uint64) + _PLACES[0])), 1
    again = np.ones(len(words), bool)
    places, found = np.arange(len(words)), []
    for low, high, overlap in lag_classes(int(np.diff(first).max(initial=0)), min_length, min_periods):
        here = places[places + overlap <= ends[places]]
        parts = [*range(0, overlap - size, size), overlap - size]
        for part in parts:
            here = here[again[here + part]]
        if not len(here):
            break
        names = mix(sum(grams[here + part] * _PLACES[i] for i, part in enumerate(parts)))
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        one, other = here[order[:-1][same]], here[order[1:][same]]
        grams[here], size = names, overlap
        again[:] = False
        again[one] = again[other] = True
        places = np.flatnonzero(again)

        lag = other - one
        wanted = (lag >= low) & (lag <= high)
        one, lag = one[wanted], lag[wanted]
        order = np.lexsort((one, lag))
        one, lag = one[order], lag[order]
        begins = np.ones(len(one), bool)
        begins[1:] = (lag[1:] != lag[:-1]) | (one[1:] != one[:-1] + 1)
        begins = np.flatnonzero(begins)
        last = np.append(begins[1:], len(one))[: len(begins)] - 1
        start, period = one[begins], lag[begins]
        length = one[last] + overlap + period - start
        long_enough = length >= np.maximum(min_length, min_periods * period)
        found.append(np.stack([start, length, period])[:, long_enough])
    start, length, period = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Per row: ``doc_id``, its ``runs`` (word numbers from 0) and the ``collapsed`` text.

    The collapsed text keeps the first period of each run; its words are joined by single spaces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            begins, first = word_bounds(data, offsets)
            start, length, period = find_runs(word_hashes(data, begins), first, min_length, min_periods)
            owner = np.searchsorted(first, start, "right") - 1
            fields = [pa.array(x) for x in (start - first[owner], length, period)]
            bounds = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

            change = np.zeros(len(begins) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            groups = np.concatenate(([0], np.cumsum(kept)))[first]
            collapsed = join_words(data, begins[kept], word_ends(data, offsets)[kept], groups)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Per row: the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Among runs with equally many periods the earliest counts, then the one with
    the smallest period.  Without runs its columns are null.
    """
    found = collapse_runs(documents)
    # A quotient of whole numbers below 2^26 is equal to another as a double only if it is equal exactly.
    ranked = F.transform(
        "runs", lambda r: F.struct((r.length / r.period).alias("periods"), -r.start, -r.period, r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = found.select("doc_id", "runs", "collapsed", F.array_max(ranked)["run"].alias("best"), listed.alias("listed"))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
