"""Suffix-array deduplication: cut passages that an earlier document already has.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.

0. A document equal to an earlier one repeats as a whole and needs no search.
1. Every string of ``length`` bytes has a key, the least hash of the 20-byte
   strings in it.  Neighbouring strings mostly share their key, so a text falls
   into short pieces, one for each run of equal keys.
2. Keys that one document alone has cannot repeat; only the others go on.
3. Pieces with the same key meet in one task.  Equal pieces need no sorting;
   different ones go through an external induced suffix sort
   (:mod:`equitas.llm.suffix_sort`), where neighbours with ``length`` bytes in
   common are repeats.
4. The spans found are joined to their documents and cut out.

The pieces at both ends of a shared passage also hold each document's own text,
so a passage that very many documents share gives as many different pieces with
one key.  Such a key is dealt over several sorts.  Each settles what repeats
within it; of what is left, one row per string and sort, the smallest id of all
sorts decides.

A null or empty text, or one shorter than ``length``, loses nothing.  Rows with
the same id must be copies and never cut each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitas.llm.suffix_sort import sorted_suffixes
from equitas.llm.texts import mix, text_bytes, text_slices
from equitas.sources.sinks import checkpointed

LENGTH = 50
_SEED = 20
#: Keys only choose what is compared, so they need not be unique; short ones take less room in shuffles.
KEY_BITS = 48
_LOW_BITS = 2**31 - 1
#: Bytes hashed at once; a hash takes eight times the room of its byte.
_HASHED = 1 << 16
#: Bytes of pieces sorted together; pieces with one key always stay together.
SORTED_BYTES = 4_000_000
#: A key that more documents share is dealt over several sorts.
KEY_DOCUMENTS = 10_000
_SPANS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])
_PIECES = pa.schema([("key", pa.int64()), *_SPANS, ("piece", pa.binary())])
#: With a ``string``, a span is a repeat only if a smaller id has that string in another sort.
_FOUND = pa.schema([*_SPANS, ("string", pa.binary())])


def _doubled(values: np.ndarray, width: int, join: np.ufunc | None = None) -> np.ndarray:
    """Combine ``width`` neighbours: their minimum, or without ``join`` a hash of the sequence."""
    done, factor = 1, 0x9E3779B97F4A7C15
    while done < width:
        step = min(done, width - done)
        left, right = values[: len(values) - step], values[step:]
        # Overlapping halves are fine for a minimum, and still a function of all neighbours for a hash.
        values = join(left, right) if join else left * np.uint64(factor) + (right ^ (right >> np.uint64(32)))
        done, factor = done + step, (factor * factor + 2) % 2**64
    return values


def keyed_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same key: key, row, first and last start in ``data``."""
    none = np.empty(0, np.int64)
    found, ends = [(none, none, none)], [none]
    for at in range(0, len(data) - length + 1, _HASHED):
        # The last string of the block before tells which runs go on.
        begin = max(at - 1, 0)
        part = data[begin : at + _HASHED + length - 1]
        hashes = mix(_doubled(part.astype(np.uint64) + np.uint64(1), _SEED))
        keys = _doubled(hashes, length - _SEED + 1, np.minimum)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, begin, begin + len(part))))
        whole = row[: len(keys)] == row[length - 1 :]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (row[1 : len(keys)] != row[: len(keys) - 1])
        first = np.flatnonzero((new & whole)[at - begin :]) + at - begin
        found.append(((keys[first] >> np.uint64(64 - KEY_BITS)).view(np.int64), row[first], first + begin))
        # The last string of all ends its run; that of another block is seen again with the next.
        last = begin + len(part) == len(data)
        ends.append(np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], last)) + begin)
    return *map(np.concatenate, zip(*found, strict=True)), np.concatenate(ends)


def _shared_keys(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``keys``: the keys of a document that other documents have as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids = part.column("doc_id").to_numpy()
            keys, row, _, _ = keyed_runs(*text_bytes(part.column("text")), length)
            whose = ids[row]
            order = np.lexsort((whose, keys))
            keys, whose = keys[order], whose[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (whose[1:] != whose[:-1])
            keys, whose = keys[new], whose[new]
            again = np.zeros(len(keys), bool)
            again[1:] = keys[1:] == keys[:-1]
            shared = again | np.append(again[1:], False)[: len(again)]
            # The first document of each key asks the rest of the table; the others know and spread by their ids.
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(whose), pa.array(np.where(again, whose, -1)), pa.array(shared)],
                names=["key", "doc_id", "spread", "shared"],
            )

    found = documents.mapInArrow(run, "key long, doc_id long, spread long, shared boolean")
    same = Window.partitionBy("key", "spread").orderBy("doc_id")
    near = F.lag("doc_id").over(same).isNotNull() | F.lead("doc_id").over(same).isNotNull()
    return found.withColumn("near", near).where("shared or near").groupBy("doc_id").agg(
        F.collect_list(F.col("key").bitwiseAND(_LOW_BITS).cast("int")).alias("keys")
    )


def _common_keys(shared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys that more than ``KEY_DOCUMENTS`` documents share, ascending, and the number of sorts for each."""
    counts = shared.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > KEY_DOCUMENTS)
    found = sorted((row["key"], -(-row["count"] // KEY_DOCUMENTS)) for row in checkpointed(counts).collect())
    keys, sorts = np.array(found, np.int64).reshape(-1, 2).T
    return keys, sorts


def _pieces(documents: DataFrame, length: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The pieces of ``text`` whose key is in ``_keys``; those equal to a piece of a smaller id nearby are spans already.

    Pieces whose key is dealt over several sorts have a negative key, one for each sort.
    """
    common_keys, sorts = common

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids = part.column("doc_id").to_numpy()
            data, offsets = text_bytes(part.column("text"))
            keys, row, first, last = keyed_runs(data, offsets, length)
            cuts, wanted = np.searchsorted(row, np.arange(len(ids) + 1)), part.column("_keys")
            used = [np.isin(keys[a:b] & _LOW_BITS, wanted[i].values) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            used = np.flatnonzero(np.concatenate(used))
            keys, row, first, last = keys[used], row[used], first[used], last[used]
            raw = data.tobytes()
            texts = [raw[a : b + length] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            dealt = np.flatnonzero(np.isin(keys & _LOW_BITS, common_keys))
            if len(dealt):
                number = np.array([crc32(texts[i]) for i in dealt.tolist()]) % sorts[np.searchsorted(common_keys, keys[dealt] & _LOW_BITS)]
                keys[dealt] = (mix(mix(keys[dealt].view(np.uint64)) + number.astype(np.uint64)) | np.uint64(1 << 63)).view(np.int64)
            least: dict[bytes, int] = {}
            for text, doc in zip(texts, ids[row].tolist(), strict=True):
                if doc < least.get(text, doc + 1):
                    least[text] = doc
            held = [text if least[text] == doc else None for text, doc in zip(texts, ids[row].tolist(), strict=True)]
            keys = np.where([text is None for text in held], mix((ids[row] + first).view(np.uint64)).view(np.int64), keys)
            columns = [keys, ids[row], first - offsets[row], last + length - first]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(held, pa.binary())], schema=_PIECES)

    return documents.mapInArrow(run, "key long, doc_id long, start long, length long, piece binary")


def repeats_among(table: pa.Table, length: int) -> pa.Table:
    """Spans of the pieces in ``table`` that repeat a string of a smaller id; all pieces of a key are there.

    Of a key dealt over several sorts, the strings not settled here come as well.
    """
    done = table.filter(table["piece"].is_null()).select(_SPANS.names)
    done = done.append_column("string", pa.nulls(done.num_rows, pa.binary())).cast(_FOUND)
    table = table.filter(table["piece"].is_valid()).combine_chunks()
    if not table.num_rows:
        return done
    codes = table["piece"].combine_chunks().dictionary_encode()
    code, texts = codes.indices.to_numpy(), codes.dictionary
    docs, starts, sizes = (table[name].to_numpy() for name in _SPANS.names)
    # The smallest id of each distinct piece stays in question; its copies in other documents repeat as a whole.
    smallest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(smallest, code, docs)
    copies = docs > smallest[code]
    spans = [(docs[copies], starts[copies], sizes[copies])]
    unsettled = []

    key_of = np.zeros(len(texts), np.int64)
    key_of[code] = table["key"].to_numpy()
    _, which, rivals = np.unique(key_of, return_inverse=True, return_counts=True)
    open_ = np.flatnonzero((rivals[which] > 1) | (key_of < 0))
    if len(open_):
        data, offsets = text_bytes(texts.take(pa.array(open_)))
        lengths = np.diff(offsets)
        # One byte more per piece separates it from the next; the last byte is the only 0.
        text = np.ones(len(data) + len(open_) + 1, np.uint8)
        begins = offsets[:-1] + np.arange(len(open_))
        inside = np.ones(len(text), bool)
        inside[begins + lengths] = inside[-1] = False
        text[inside] = data + np.uint8(2)
        text[-1] = 0
        owner = np.repeat(np.arange(len(open_), dtype=np.int32), lengths + 1)
        repeated, left = np.zeros(len(text), bool), np.zeros(len(text), bool)
        ids, dealt = smallest[open_], key_of[open_] < 0
        for at, common in sorted_suffixes(text, length):
            groups = np.flatnonzero(common < length)
            at_owner = owner[np.minimum(at, len(owner) - 1)]
            low = np.minimum.reduceat(ids[at_owner], groups)
            again = ids[at_owner] > np.repeat(low, np.diff(groups, append=len(at)))
            whole = at + length <= begins[at_owner] + lengths[at_owner]
            repeated[at[again & whole]] = True
            left[at[~again & whole & dealt[at_owner]]] = True
        edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
        run, end = edges[::2], edges[1::2]
        # Every occurrence of the piece in its smallest document gets the spans found in the piece.
        place = np.full(len(texts), -1)
        place[open_] = np.arange(len(open_))
        holders = np.flatnonzero(~copies & (place[code] >= 0))

        def occurrences(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Document and start of every occurrence of what begins at ``found``, and its number there."""
            low, high = (np.searchsorted(owner[found], place[code[holders]], side) for side in ("left", "right"))
            count = high - low
            rows, number = np.repeat(holders, count), np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            return docs[rows], starts[rows] + found[number] - begins[place[code[rows]]], number

        doc, start, number = occurrences(run)
        spans.append((doc, start, (end - run)[number] + length - 1))
        left = np.flatnonzero(left)
        if len(left):
            doc, start, number = occurrences(left)
            strings = np.lib.stride_tricks.sliding_window_view(text, length)[left[number]] - np.uint8(2)
            strings = pa.FixedSizeBinaryArray.from_buffers(pa.binary(length), len(doc), [None, pa.py_buffer(strings.tobytes())])
            unsettled.append(pa.table([doc, start, np.full(len(doc), length), strings.cast(pa.binary())], schema=_FOUND))
    columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*spans, strict=True)]
    settled = pa.table([*columns, pa.nulls(len(columns[0]), pa.binary())], schema=_FOUND)
    return pa.concat_tables([done, settled, *unsettled])


def _repeated_spans(pieces: DataFrame, length: int, dealt: bool) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` of all repeats; ``dealt`` tells whether any key is dealt over several sorts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > SORTED_BYTES:
                table = pa.Table.from_batches(held)
                last = table["key"][-1].as_py()
                ready = pc.sum(pc.not_equal(table["key"], last)).as_py() or 0
                if ready:
                    yield from repeats_among(table.slice(0, ready), length).to_batches()
                    held = table.slice(ready).combine_chunks().to_batches()
                    size = sum(x.nbytes for x in held)
        if held:
            yield from repeats_among(pa.Table.from_batches(held), length).to_batches()

    found = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id long, start long, length long, string binary")
    if dealt:
        # Settled spans have no string and stay with their documents.
        same = Window.partitionBy("string", F.when(F.col("string").isNull(), F.col("doc_id")))
        found = found.withColumn("first", F.min("doc_id").over(same)).where("string is null or doc_id > first")
    return found.select(*_SPANS.names)


def _copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``size`` in bytes of each document whose text a smaller id has as well."""
    digests = documents.where("text is not null").select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("size"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(first, "digest").where("doc_id > first").select("doc_id", "size").distinct()


def cut_spans(text: bytes, spans: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """``text`` without the bytes of ``spans`` (which may overlap), and the number of separate runs removed."""
    kept, runs, end = [], 0, 0
    for start, stop in sorted((x["start"], x["start"] + x["length"]) for x in spans or ()):
        if not runs or start > end:
            kept.append(text[end:start])
            runs += 1
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), runs


def remove_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes of ``text``), ``n_bytes`` and ``n_spans``.

    ``documents`` needs ``doc_id`` (long, not null) and ``text``; columns with
    the names of the new ones are replaced.
    """
    rest = documents.drop("kept", "n_bytes", "n_spans")
    # Both joins below take whole rows by doc_id, so Spark shuffles the texts once for the two.
    whole_rows = rest.where("doc_id is not null")
    texts = whole_rows.select("doc_id", "text")
    copies = checkpointed(_copies(texts))
    # A corpus without copies needs no shuffle of its texts to leave them out.
    first = texts if copies.isEmpty() else texts.join(copies, "doc_id", "left_anti")
    shared = checkpointed(_shared_keys(first, length))
    common = _common_keys(shared)
    pieces = _pieces(whole_rows.join(shared.withColumnRenamed("keys", "_keys"), "doc_id"), length, common)
    whole = copies.where(F.col("size") >= length).select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("length"))
    spans = _repeated_spans(pieces, length, len(common[0]) > 0).unionByName(whole)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    schema = rest.withColumns({name: F.lit(None).cast(kind) for name, kind in (("kept", "binary"), ("n_bytes", "long"), ("n_spans", "long"))}).schema

    columns = rest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            raw = [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]
            cut = [cut_spans(text, found) for text, found in zip(raw, part.column("_spans").to_pylist(), strict=True)]
            new = [pa.array([x[0] for x in cut], pa.binary()), pa.array([len(x) for x in raw], pa.int64()), pa.array([x[1] for x in cut], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(part.column(name) for name in columns), *new], names=schema.names)

    return whole_rows.join(spans, "doc_id", "left").select(*columns, "_spans").mapInArrow(run, schema)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    found = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
