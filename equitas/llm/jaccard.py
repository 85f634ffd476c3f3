"""Near-duplicate join on word n-grams: groups of documents linked by a high Jaccard similarity.

A document is the set of its distinct word n-grams, as 64-bit hashes in
ascending order; that order is the global order of all n-grams.

1. *Sets that can have a partner.*  Most of a set's n-grams must occur in some
   other set too, or no other one is similar enough.  In an ordinary corpus
   that leaves few sets, and the steps below read only those.
2. *Candidates.*  Two sets as similar as asked differ in at most ``d`` n-grams,
   so of more than ``d`` slices of the hash range one holds the same n-grams in
   both.  Sets that agree in a slice are candidates; chains of candidates form
   blocks.  No similar pair is spread over two blocks.
3. *Trie join.*  The sets of a block go into a prefix tree.  Each set walks
   the tree, rare n-grams first, so sets with a common beginning share the work
   of counting their overlap.  It leaves a subtree as soon as the remaining
   lengths cannot reach the similarity, or none below shares its beginning or
   is in another group.
4. Links from all blocks are joined to groups.

Copies with the same n-grams are linked to the smallest id among them, which
alone takes part in the trie join, so no number of copies makes a task larger.
Blocks are cut into a grid of parts, each pair of parts a task of its own, so
large groups of near copies spread over the cluster.

A null or blank text has no n-grams and no links.  A text with fewer words than
``n`` has one n-gram, all its words.  Equal rows are linked as any other copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitas.llm.components import connected_components
from equitas.llm.texts import LOWER, mix, text_bytes, text_slices, word_bounds, word_hashes
from equitas.sources.sinks import checkpoint_dir

#: Sets in one part of a block; a task joins two parts.
PART_SETS = 4000
#: N-grams in a slice that counts as a sure sign.
FULL_SLICE = 3
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def gram_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The ascending distinct n-gram hashes of each text; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, first = word_bounds(data, offsets)
    words = word_hashes(data, starts)
    scale = np.concatenate([_PLACES, mix(np.arange(n, dtype=np.uint64) + _PLACES[0])])[:n]
    grams = mix(sum(words[i : len(words) - n + 1 + i] * scale[i] for i in range(n))) if len(words) >= n else words[:0]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            out.append(mix((words[a:b] * scale[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0])
    return out


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the slices of each set, and the number of the set they belong to.

    Sets compare within a size class and with the next one.  Slices with a few
    n-grams are what unrelated sets agree in most, so a set that has enough
    slices without them leaves them out.  A set too small to fill enough slices
    gives every n-gram as a key as well.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    growth = 100 / percent
    own_class = np.floor(np.log(sizes) / log(growth) + 1e-9).astype(np.int64)
    keys, owners = [], []
    for size_class in (own_class, own_class + 1):
        largest = np.ceil(growth ** (size_class + 1.0) + 1e-6).astype(np.int64)
        differing = (100 - percent) * 2 * largest // (100 + percent)
        slices = differing + differing // 5 + 1
        at = ((grams >> np.uint64(32)) * slices[owner].astype(np.uint64)) >> np.uint64(32)
        begins = np.ones(len(grams), bool)
        begins[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
        begins = np.flatnonzero(begins)
        whose, salt = owner[begins], mix(size_class.astype(np.uint64) + _PLACES[1])
        key = mix(np.add.reduceat(mix(grams), begins) + mix(at[begins] + salt[whose]))
        full = np.diff(begins, append=len(grams)) >= FULL_SLICE
        used = full | (np.bincount(whose[full], minlength=len(sets)) <= differing)[whose]
        keys.append(key[used])
        owners.append(whose[used])
        sparse = (np.bincount(whose, minlength=len(sets)) <= differing)[owner]
        keys.append(mix(grams[sparse] + salt[owner[sparse]]))
        owners.append(owner[sparse])
    return np.concatenate(keys), np.concatenate(owners)


@dataclass
class Node:
    """A stretch of n-grams common to the sets ``low`` to ``high``, whose sizes lie in ``least`` to ``most``."""

    low: int
    high: int
    depth: int
    grams: np.ndarray
    least: int
    most: int
    children: list[Node] = field(default_factory=list)
    lows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))


def build_trie(sets: list[np.ndarray]) -> Node:
    """The prefix tree of distinct sets in lexicographic order."""
    sizes = np.array([len(x) for x in sets])
    root = Node(0, len(sets), 0, sets[0][:0], int(sizes.min()), int(sizes.max()))
    stack = [root]
    while stack:
        node = stack.pop()
        depth, low = node.depth + len(node.grams), node.low
        if node.high - low == 1:
            continue
        if len(sets[low]) == depth:  # it ends here: a leaf without n-grams of its own
            node.children.append(Node(low, low + 1, depth, sets[low][:0], depth, depth))
            low += 1
        heads = np.array([sets[i][depth] for i in range(low, node.high)])
        cuts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1).tolist(), len(heads)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            first, last = sets[low + a], sets[low + b - 1]
            same = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:same] != last[depth:same])
            end = depth + int(differ[0]) if len(differ) else same
            within = sizes[low + a : low + b]
            node.children.append(Node(low + a, low + b, depth, first[depth:end], int(within.min()), int(within.max())))
            stack.append(node.children[-1])
        node.lows = np.array([child.low for child in node.children])
    return root


def rare_first(sets: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct sets with n-grams as ranks from rare to common, in lexicographic order, and their old numbers."""
    grams, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(grams), np.int64)
    rank[np.lexsort((grams, counts))] = np.arange(len(grams))
    ranked = [np.sort(x) for x in np.split(rank[at], np.cumsum([len(x) for x in sets])[:-1])]
    order = sorted(range(len(sets)), key=[x.astype(">i8").tobytes() for x in ranked].__getitem__)
    return [ranked[i] for i in order], np.array(order)


def _sharing_beginnings(sets: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each set, the earlier ones that share one of the n-grams at the beginning of both.

    Similar sets always do: the rest of either is too short to hold all that they must have in common.
    """
    begins = [x[: len(x) - -(-percent * len(x) // 100) + 1] for x in sets]
    grams, owner = np.concatenate(begins), np.repeat(np.arange(len(sets)), [len(x) for x in begins])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    for number, begin in enumerate(begins):
        low, high = np.searchsorted(grams, begin), np.searchsorted(grams, begin, "right")
        shared = high - low > 1
        found = [owner[a:b] for a, b in zip(low[shared].tolist(), high[shared].tolist(), strict=True)]
        found = np.unique(np.concatenate(found)) if found else owner[:0]
        yield found[found < number]


def trie_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each of the distinct sets, in lexicographic order, after linking all similar pairs."""
    group = np.arange(len(sets))
    root = build_trie(sets)
    for number, (query, others) in enumerate(zip(sets, _sharing_beginnings(sets, percent), strict=True)):
        size = len(query)
        stack = [(root, 0, others)]
        while stack:
            node, overlap, others = stack.pop()
            # What is in the same group by now needs no further link.
            others = others[group[others] != group[number]]
            if not len(others):
                continue
            at, step, alive = 0, 16, True
            while True:
                depth = node.depth + at
                rest = size - int(np.searchsorted(query, node.grams[at - 1], "right")) if at else size - overlap
                other = min(max(depth + rest, node.least), node.most)
                if (100 + percent) * (overlap + min(other - depth, rest)) < percent * (size + other):
                    alive = False
                    break
                if at == len(node.grams):
                    break
                part = node.grams[at : at + step]
                places = np.minimum(np.searchsorted(query, part), size - 1)
                overlap += int(np.count_nonzero(query[places] == part))
                at, step = at + len(part), step * 2
            if not alive:
                continue
            if node.high - node.low == 1:
                if (100 + percent) * overlap >= percent * (size + node.most):
                    group[group == group[number]] = group[node.low]
                continue
            which = np.searchsorted(node.lows, others, "right") - 1
            cuts = [0, *(np.flatnonzero(np.diff(which)) + 1).tolist(), len(which)]
            stack.extend((node.children[which[a]], overlap, others[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True))
    return group


def _digest(grams: np.ndarray) -> bytes:
    return blake2b(grams, digest_size=16).digest()


def _sizes(documents: DataFrame, n: int) -> DataFrame:
    """Rows of ``doc_id`` with the ``size`` of its set and the ``digest`` of its n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = gram_sets(part.column("text"), n)
            columns = [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(map(_digest, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "digest"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, digest binary")


def own_grams(documents: DataFrame, n: int, share: float = 1.0) -> DataFrame:
    """For each ``owner``, the first 8 bytes of a set's digest, how many n-grams no other set has (``own``).

    Only n-grams in the first ``share`` of the hash range count.
    """
    end = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, rows=4096):
            sets = gram_sets(part.column("text"), n)
            names = np.array([int.from_bytes(_digest(x)[:8], "big", signed=True) for x in sets], np.int64)
            first = [x[: np.searchsorted(x, end, "right")] for x in sets]
            grams, owner = np.concatenate(first), np.repeat(names, [len(x) for x in first])
            order = np.lexsort((owner, grams))
            grams, owner = grams[order], owner[order]
            # Whether an n-gram has several owners shows in the smallest and the largest of them.
            changes = np.append(grams[1:] != grams[:-1], True)[: len(grams)]
            ends = changes | np.append(True, changes[:-1])[: len(grams)]
            yield pa.RecordBatch.from_arrays([pa.array(grams[ends].view(np.int64)), pa.array(owner[ends])], names=["gram", "owner"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The owner of each n-gram that has one only; an n-gram may go on in the next batch."""
        grams = owner = np.empty(0, np.int64)
        for batch in batches:
            grams = np.append(grams, batch.column("gram").to_numpy())
            owner = np.append(owner, batch.column("owner").to_numpy())
            begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            ends = np.append(begins[1:], len(grams)) - 1
            alone = owner[begins[:-1]][owner[begins[:-1]] == owner[ends[:-1]]]
            names, counts = np.unique(alone, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(counts, pa.int64())], names=["owner", "own"])
            open_run = [begins[-1], ends[-1]]
            grams, owner = grams[open_run], owner[open_run]
        if len(owner) and owner[0] == owner[1]:
            yield pa.RecordBatch.from_arrays([pa.array(owner[:1]), pa.array([1], pa.int64())], names=["owner", "own"])

    spread = documents.select("text").mapInArrow(run, "gram long, owner long").repartition("gram")
    found = spread.sortWithinPartitions("gram", "owner").mapInArrow(single, "owner long, own long")
    return found.groupBy("owner").agg(F.sum("own").alias("own"))


def with_possible_partners(documents: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The rows of ``documents`` that stand for one of ``sets`` and may have a similar partner, stored.

    At most ``100 - percent`` percent of a set's n-grams can be its own.  A part
    of the hash range shows that for most sets; those left are counted in full.
    """
    for share in (1.5 * (100 - percent) / 100, 1.0):
        owner = F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("long")
        counted = sets.withColumn("owner", owner).join(own_grams(documents, n, share), "owner", "left")
        allowed = F.col("size") * (100 - percent) >= 100 * F.coalesce("own", F.lit(0))
        sets = counted.where(allowed).select("digest", "size", "first").checkpoint()
        documents = documents.join(sets.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").checkpoint()
    return documents


def _candidates(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents that agree in a slice.

    Of documents that agree within a slice of rows only the first asks the rest
    of the table; the others come with their link and spread by their own ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "key", "spread", "other")])

        def rows(**columns: np.ndarray) -> pa.RecordBatch:
            length = len(columns["doc_id"])
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(length, x.type) for x in schema], schema=schema
            )

        for part in text_slices(batches, limit=1 << 22, rows=4096):
            ids, sets = part.column("doc_id").to_numpy(), gram_sets(part.column("text"), n)
            filled = [i for i, x in enumerate(sets) if len(x)]
            if not filled:
                continue
            keys, owner = signatures([sets[i] for i in filled], percent)
            whose = ids[filled][owner]
            order = np.lexsort((whose, keys))
            keys, whose = keys[order].view(np.int64), whose[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            leader = whose[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
            yield rows(doc_id=whose[first], key=keys[first])
            links = np.unique(np.stack([whose[~first], leader[~first]]), axis=1)
            yield rows(doc_id=links[0], spread=links[0], other=links[1])

    found = documents.select("doc_id", "text").mapInArrow(run, "doc_id long, key long, spread long, other long")
    same_key = Window.partitionBy("key", "spread").orderBy("doc_id")
    other = F.when(F.col("key").isNotNull(), F.first("doc_id").over(same_key)).otherwise(F.col("other"))
    return found.select(F.col("doc_id").alias("a"), other.alias("b")).where("a != b")


def _block_links(documents: DataFrame, blocks: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` from the trie join of each block; ``blocks`` has ``node`` and ``component``."""
    members = blocks.unionByName(blocks.select(F.col("component").alias("node"), "component").distinct())
    parts = members.groupBy("component").agg(F.count("*").alias("sets")).where("sets > 1")
    parts = parts.select("component", F.ceil(F.col("sets") / PART_SETS).cast("int").alias("parts"))
    members = members.join(parts, "component").select(F.col("node").alias("doc_id"), "component", "parts")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams = [x.astype(">u8").tobytes() for x in gram_sets(part.column("text"), n)]
            names = ["doc_id", "component", "parts"]
            sets = pa.RecordBatch.from_arrays([*(part.column(x) for x in names), pa.array(grams, pa.binary())], names=[*names, "grams"])
            # Repeated rows have the same id and meet here; one of them is enough.
            yield sets.take(pa.array(list({row: i for i, row in enumerate(zip(part.column("doc_id").to_pylist(), grams, strict=True))}.values())))

    schema = "doc_id long, component long, parts int, grams binary"
    sets = documents.select("doc_id", "text").join(members, "doc_id").mapInArrow(to_sets, schema)
    part = F.pmod(F.xxhash64("grams"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    copies = sets.withColumn("part", part).withColumn("other", F.explode(others)).where("parts = 1 or part != other")
    grid = copies.select("doc_id", "component", "grams", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))

    def join(table: pa.Table) -> pa.Table:
        ids, grams = table["doc_id"].to_numpy(), table["grams"].to_pylist()
        order = sorted(range(len(grams)), key=grams.__getitem__)
        links, distinct, heads = [], [], []
        for place, i in enumerate(order):
            if place and grams[i] == grams[order[place - 1]]:
                links.append((ids[i], heads[-1]))
            else:
                distinct.append(np.frombuffer(grams[i], ">u8").astype(np.uint64))
                heads.append(ids[i])
        distinct, number = rare_first(distinct)
        group = trie_groups(distinct, percent)
        links += [(heads[number[i]], heads[number[g]]) for i, g in enumerate(group.tolist()) if i != g]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return grid.groupBy("component", "i", "j").applyInArrow(join, "a long, b long")


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per ``doc_id``: ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when they share at least ``percent`` of all n-grams that
    either has.  ``documents`` needs ``doc_id`` (long) and ``text``; rows with
    the same id are one node of the graph and come out once.
    """
    checkpoint_dir(documents.sparkSession)
    rows = _sizes(documents, n).checkpoint()
    filled = rows.where("size > 0")
    sets = filled.groupBy("digest").agg(F.max("size").alias("size"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).checkpoint()
    copies = filled.join(sets.where("first < last"), "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    likely = with_possible_partners(documents.select("doc_id", "text"), sets, n, percent)
    links = _block_links(likely, connected_components(_candidates(likely, n, percent)), n, percent)
    groups = connected_components(links.unionByName(copies))
    sizes = rows.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    joined = sizes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n=4, percent=85)
