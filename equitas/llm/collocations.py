"""Phrases whose words occur together far more often than apart, mined per language.

Frequent phrases are found by partitioning:

1. *Shards.*  Documents are dealt into a few shards.  Each shard is mined
   completely, with the support lowered in proportion: a phrase as frequent as
   asked overall must reach it in at least one shard.  A shard is a distributed
   count over hashes of phrases, so it may be far larger than a task's memory.
2. *Union.*  The phrases frequent in any shard are the candidates.  They are
   marked in a bit table of fixed size, which is sent to all tasks.
3. *Exact counts.*  All texts are read again and the candidates counted as
   text.  What shares a bit by chance is counted as well and then falls short of
   the support, so a full table costs time but never a right result.

Phrases stay within a piece of text between punctuation marks or line ends.
A null text is empty and a null language is ``und``.  Equal rows count each;
further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitas.llm.texts import LOWER, join_words, mix, text_bytes, text_slices, word_bounds, word_ends, word_hashes
from equitas.sources.sinks import checkpoint_dir

SUPPORT = 10
LONGEST = 3
TOP = 2000
SHARDS = 4
#: Bits of the table of candidates: 16 MB.
FILTER_BITS = 1 << 27
#: A phrase goes if a longer one holds at least this share of its occurrences.
HELD_PERCENT = 50
UNKNOWN = "und"

BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
CLEAN = np.where(BREAK, 32, LOWER).astype(np.uint8)
_PLACES = mix(np.arange(1, 33, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


class Phrases:
    """The words of some texts and the hashes of all phrases in them."""

    def __init__(self, part: pa.RecordBatch) -> None:
        raw, self.offsets = text_bytes(part.column("text"))
        self.data = CLEAN[raw]
        self.starts, first = word_bounds(self.data, self.offsets)
        self.row = np.repeat(np.arange(part.num_rows), np.diff(first))
        # Grows by at least one from one piece of text to the next.
        self.piece = np.cumsum(BREAK[raw])[self.starts] + self.row
        self.lang = pc.fill_null(part.column("lang"), UNKNOWN).dictionary_encode()
        salts = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.lang.dictionary.to_pylist()]
        self.salt = np.array(salts, np.uint64)[self.lang.indices.to_numpy()][self.row]
        self.words = word_hashes(self.data, self.starts)

    def hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``length`` words."""
        count = len(self.words) - length + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.piece[length - 1 :] == self.piece[:count])
        return at, mix(sum(self.words[at + i] * _PLACES[i] for i in range(length)) + self.salt[at])

    def counted(self, at: np.ndarray, names: np.ndarray, length: int) -> pa.RecordBatch:
        """The distinct phrases among those that begin ``at`` some words, as text, with their language and number."""
        _, one, counts = np.unique(names, return_index=True, return_counts=True)
        first = at[one]
        ends = word_ends(self.data, self.offsets)
        picked = (first[:, None] + np.arange(length)).ravel()
        text = join_words(self.data, self.starts[picked], ends[picked], np.arange(len(first) + 1) * length)
        lang = self.lang.dictionary.take(self.lang.indices.take(pa.array(self.row[first])))
        fixed = pa.array(np.full(len(first), length, np.int32))
        return pa.RecordBatch.from_arrays([lang, fixed, text, pa.array(counts, pa.int64())], names=["lang", "words", "phrase", "n"])


def _slots(names: np.ndarray, bits: int) -> np.ndarray:
    """Place in the bit table; the two lowest bits of a hash are left out, they hold the shard."""
    return ((names >> np.uint64(2)) % np.uint64(bits)).astype(np.int64)


def _marked(table: np.ndarray, names: np.ndarray) -> np.ndarray:
    slots = _slots(names, len(table) * 64)
    return (table[slots >> 6] >> (slots & 63)) & 1 == 1


def candidate_bits(documents: DataFrame, support: int, longest: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit table of the phrases of two or more words that reach their share of ``support`` in a shard.

    Shorter phrases come first: a longer one can only be frequent if both phrases are that it has with one word less.
    """
    table = np.zeros(bits // 64, np.int64)
    for length in range(2, longest + 1):
        table |= _frequent_in_a_shard(documents, -(-support // SHARDS), length, table)
    return table


def _frequent_in_a_shard(documents: DataFrame, least: int, length: int, shorter: np.ndarray) -> np.ndarray:
    known = documents.sparkSession.sparkContext.broadcast(shorter)
    bits = len(shorter) * 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, rows=1 << 14):
            phrases = Phrases(part)
            at, names = phrases.hashes(length)
            if length > 2:
                frequent = np.zeros(len(phrases.words) + 1, bool)
                begins, inner = phrases.hashes(length - 1)
                frequent[begins] = _marked(known.value, inner)
                kept = frequent[at] & frequent[at + 1]
                at, names = at[kept], names[kept]
            shard = mix(part.column("doc_id").to_numpy().astype(np.uint64) + _PLACES[0]) % np.uint64(SHARDS)
            keys, counts = np.unique((names & ~np.uint64(3)) | shard[phrases.row[at]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], names=["key", "n"])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places in the table of the sorted keys that come often enough; a key may go on in the next batch."""
        last, total = None, 0
        for batch in batches:
            keys, counts = batch.column("key").to_numpy(), batch.column("n").to_numpy()
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[begins], np.add.reduceat(counts, begins)
            if keys[0] == last:
                counts[0] += total
            # A key is given out again when it goes on: that only sets its bit twice.
            last, total = keys[-1], counts[-1]
            slots = _slots(keys[counts >= least].view(np.uint64), bits)
            yield pa.RecordBatch.from_arrays([pa.array(slots)], names=["slot"])

    # Nearly all keys are different, so they are sorted at once instead of being combined before the shuffle.
    sorted_keys = documents.mapInArrow(run, "key long, n long").repartition("key").sortWithinPartitions("key")
    marked = sorted_keys.mapInArrow(frequent, "slot long").selectExpr("shiftright(slot, 6) AS place", "shiftleft(1L, int(slot & 63)) AS bit")
    table = marked.groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[table["place"].to_numpy()] = table["bits"].to_numpy()
    return out


def phrase_counts(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """Per ``lang``: every word with its count ``n``, and every phrase of 2 to ``longest`` words with at least ``support``."""
    texts = documents.select("doc_id", "lang", "text")
    table = texts.sparkSession.sparkContext.broadcast(candidate_bits(texts, support, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = table.value
        for part in text_slices(batches, rows=1 << 14):
            phrases = Phrases(part)
            for length in range(1, longest + 1):
                at, names = phrases.hashes(length)
                if length > 1:
                    kept = _marked(marked, names)
                    at, names = at[kept], names[kept]
                yield phrases.counted(at, names, length)

    found = texts.mapInArrow(run, "lang string, words int, phrase string, n long")
    counts = found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("words") == 1) | (F.col("n") >= support))


def _part(first: Column, length: Column) -> Column:
    """``length`` words of ``phrase`` from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def score_column() -> Column:
    """Millionths in ``a * a / (l * r)``, exact for counts of up to 15 digits."""
    a, l, r = (f"cast({name} AS decimal(15,0))" for name in "alr")
    return F.expr(f"({a} * {a} * 1000000) div ({l} * {r})")


def collocations(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts the phrase and ``n`` all words.  The score is the number of
    millionths in ``a * a / (l * r)``, where ``l`` and ``r`` count the two parts
    of the phrase at the cut that gives the lowest score.
    """
    checkpoint_dir(documents.sparkSession)
    counts = phrase_counts(documents, support, longest).checkpoint()
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")

    part_counts = counts.where(F.col("n") >= support)
    left = part_counts.select("lang", F.col("phrase").alias("before"), F.col("n").alias("l"))
    right = part_counts.select("lang", F.col("phrase").alias("after"), F.col("n").alias("r"))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"before": _part(F.lit(1), F.col("cut")), "after": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    parts = cuts.join(left, ["lang", "before"]).join(right, ["lang", "after"]).withColumn("score", score_column())
    scored = parts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    inner = phrases.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    held = inner.select("lang", _part(F.col("first"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    free = scored.join(held, ["lang", "phrase"], "left").where(f"held is null or 100 * held < {HELD_PERCENT} * a")

    best = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", F.col("total").alias("n"), "least.score"
    )


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
