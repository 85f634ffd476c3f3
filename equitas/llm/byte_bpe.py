"""Byte-level BPE encoding and decoding with a ready vocabulary.

Every distinct word of a slice of rows is split by the pattern and encoded once.
New pieces are grouped by similar length into padded matrices of token ids.  In
each round every row merges its leftmost pair of minimum rank, found through a
hashed pair table, together with the later pairs of that rank that would come
next, and closes the gaps.  So a piece of any length takes at most one round per
token of the vocabulary that it holds, except where a merge makes a pair of lower rank.

Ids equal those of an ordinary ``tiktoken`` encoding with the same ranks and
pattern.  A null or empty text has no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitas.llm.texts import mix, text_slices

#: Contractions, letters, numbers, other signs with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Cells of one matrix, unless a single piece is longer.
CELLS = 1 << 17
CACHED_WORDS = 400_000
_NONE = np.int32(2**31 - 1)
_PAD = np.int32(-1)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary at ``path``: one line per token, its bytes in base64 and its rank."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


class PairTable:
    """Rank of the token that two neighbouring tokens make, by open addressing on the pair's hash."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        left, ids = np.array(pairs, np.int64), np.array(merged, np.int32)
        slot = self._slot(left)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = left[free]
            placed = self.keys[slot] == left
            self.values[slot[placed]] = ids[placed]
            left, ids, slot = left[~placed], ids[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged rank of each pair; the largest int where the pair makes no token."""
        pairs = left.astype(np.int64) << 32 | right
        shape, pairs = pairs.shape, pairs.ravel()
        slot = self._slot(pairs)
        keys = self.keys[slot]
        found = np.where(keys == pairs, self.values[slot], _NONE)
        open_ = np.flatnonzero((keys != pairs) & (keys != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            keys = self.keys[slot[open_]]
            hit = keys == pairs[open_]
            found[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (keys != -1)]
        return found.reshape(shape)


def _close_gaps(cells: np.ndarray, stays: np.ndarray, fits: np.ndarray, fill: np.int32) -> np.ndarray:
    closed = np.full(fits.shape, fill, np.int32)
    closed[fits] = cells[stays]
    return closed


def merge_matrix(ids: np.ndarray, pairs: PairTable) -> list[bytes]:
    """Encode rows of byte tokens, each to the bytes of its 32-bit ids; every row ends with at least one ``_PAD``."""
    out = [b""] * len(ids)
    where, ids = np.arange(len(ids)), ids.copy()
    ranks = np.full(ids.shape, _NONE)  # of the pair that begins at each token
    ranks[:, :-1] = pairs.find(ids[:, :-1], ids[:, 1:])
    while True:
        lowest = ranks.min(axis=1)
        done = lowest == _NONE
        if done.any():
            ready = ids[done]
            raw, ends = ready[ready != _PAD].tobytes(), 4 * np.cumsum((ready != _PAD).sum(axis=1))
            for row, start, end in zip(where[done].tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
                out[row] = raw[start:end]
            if done.all():
                return out
            where, ids, ranks, lowest = where[~done], ids[~done], ranks[~done], lowest[~done]
        hit = ranks == lowest[:, None]
        if (hit[:, 1:] & hit[:, :-1]).any():  # of pairs that overlap, every other one merges
            columns = np.arange(hit.shape[1])
            hit &= (columns - np.maximum.accumulate(np.where(hit, -1, columns), axis=1)) % 2 == 1
        line, at = np.nonzero(hit)
        new = lowest[line]
        # The token before is itself new if the pair two places earlier merges; before the first one lies padding.
        joined = (at > 1) & hit[line, at - 2]
        left = pairs.find(np.where(joined, new, ids[line, at - 1]), new)
        right = pairs.find(new, ids[line, at + 2])
        early = (left < new) | (right < new)
        if early.any():  # a pair of lower rank comes before the other merges of its row
            alone = np.zeros(len(ids), bool)
            alone[line[early]] = True
            kept = ~alone[line] | np.diff(line, prepend=-1).astype(bool)
            line, at, new, joined, left, right = (x[kept] for x in (line, at, new, joined, left, right))
        ids[line, at], ranks[line, at] = new, right
        ranks[line, at - 1 - joined] = left
        stays = np.ones(ids.shape, bool)
        stays[line, at + 1] = False
        sizes = stays.sum(axis=1)
        fits = np.arange(sizes.max()) < sizes[:, None]
        ids, ranks = _close_gaps(ids, stays, fits, _PAD), _close_gaps(ranks, stays, fits, _NONE)


class Encoder:
    """Encodes texts; remembers the ids of the words it has seen, up to a bounded number.

    A single space before another sign always begins a new match of the
    pattern, so texts are cut there first and each distinct word is matched
    against the full pattern once.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.match = regex.compile(pattern).findall
        self.cut = re.compile(r" (?=[\S\x1c-\x1f])").split
        self.ranks, self.pairs = ranks, PairTable(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.seen: dict[str | tuple[str], bytes] = {}

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece as 32-bit integers; pieces whose lengths differ by less than a quarter share matrices."""
        known: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:  # a piece that is a token needs no merges, and may not be reachable by them
                known[piece] = self.ranks[raw].to_bytes(4, sys.byteorder)
                continue
            step = 1 << max(0, len(raw).bit_length() - 3)
            by_width.setdefault(-(-len(raw) // step) * step + 1, []).append((piece, raw))
        for width, group in by_width.items():
            rows = max(1, CELLS // width)
            for start in range(0, len(group), rows):
                names, raws = zip(*group[start : start + rows], strict=True)
                padded = np.frombuffer(b"".join([raw.ljust(width) for raw in raws]), np.uint8).reshape(len(raws), width)
                inside = np.arange(width) < np.array([len(raw) for raw in raws])[:, None]
                known.update(zip(names, merge_matrix(np.where(inside, self.of_byte[padded], _PAD), self.pairs), strict=True))
        return known

    def learn(self, words: set[str | tuple[str]]) -> None:
        """Encode words not seen before; a word in a tuple begins a text, the others follow a space."""
        pieces = {word: self.match(word[0] if isinstance(word, tuple) else " " + word) for word in words}
        known = self.encode_pieces({piece for found in pieces.values() for piece in found})
        self.seen.update((word, b"".join([known[piece] for piece in found])) for word, found in pieces.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as consecutive 32-bit integers."""
        words: list[list[str | tuple[str]]] = [self.cut(text) if text else [] for text in texts]
        for found in words:
            if found:
                found[0] = (found[0],)
        if len(self.seen) > CACHED_WORDS:
            self.seen = {}
        self.learn({word for found in words for word in found if word not in self.seen})
        return [b"".join(map(self.seen.__getitem__, found)) for found in words]


class Decoder:
    """Turns token ids back into the bytes they stand for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        known = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.data, self.sizes = np.frombuffer(b"".join(known), np.uint8), np.array([len(x) for x in known])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; a null list gives none."""
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        flat = column.flatten().to_numpy(zero_copy_only=False)
        size = self.sizes[flat]
        ends = np.concatenate(([0], np.cumsum(size)))
        places = np.arange(ends[-1]) + np.repeat(self.starts[flat] - ends[:-1], size)
        bounds = ends[np.concatenate(([0], np.cumsum(lengths)))].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(self.data[places])])


@lru_cache(maxsize=2)
def _coders(packed: bytes, pattern: str) -> tuple[Encoder, Decoder]:
    ranks = _unpack(packed)
    return Encoder(ranks, pattern), Decoder(ranks)


def _pack(ranks: dict[bytes, int]) -> bytes:
    return b"\n".join(base64.b64encode(token) + b" %d" % rank for token, rank in ranks.items())


def _unpack(packed: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, packed.split(b"\n"))}


def encode_texts(
    df: DataFrame,
    ranks: dict[bytes, int],
    text: str = "text",
    ids: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
    decoded: str | None = None,
) -> DataFrame:
    """``df`` with the token ids of ``text`` in the new array column ``ids`` (replaced if it is there).

    With ``decoded`` the ids are decoded again in the same pass, into a binary
    column of that name: a check of the round trip without a second set of
    Python workers.

    The vocabulary goes to the tasks with the function; its size does not
    depend on the data.
    """
    new = {ids: "array<int>"} | ({decoded: "binary"} if decoded else {})
    rest = df.drop(*new)
    schema = rest.withColumns({name: F.lit(None).cast(kind) for name, kind in new.items()}).schema
    packed = _pack(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(packed, pattern)
        for part in text_slices(batches, text):
            found = encoder.encode(part.column(text).to_pylist())
            flat = np.frombuffer(b"".join(found), np.int32)
            offsets = (np.cumsum([0, *map(len, found)]) // 4).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            added = [column, decoder.decode(column)] if decoded else [column]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names=[*part.schema.names, *new])

    return rest.mapInArrow(run, schema)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that ``ids`` stand for in the new binary column ``decoded``."""
    rest = df.drop(decoded)
    schema = rest.withColumn(decoded, F.lit(None).cast("binary")).schema
    packed = _pack(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(_unpack(packed))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                columns = [*part.columns, decoder.decode(part.column(ids))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, decoded])

    return rest.mapInArrow(run, schema)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, a digest of its ids and a digest of the bytes they decode to."""
    ranks = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, ranks, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
