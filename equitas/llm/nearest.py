"""Exact top-k search by inner product with block-at-a-time pruning.

Documents lie in blocks of rows that are close in an order by their strongest
component.  A block knows the maximum and minimum of every component, which
bound the score of any row in it.  Each query goes through the blocks from the
highest bound down and stops when the next bound falls below its k-th score.

Queries and documents meet in a grid of query batches and document shards, so a
task holds one batch and one shard whatever the size of the table.  Before that
each batch goes through one shard alone.  The k-th score found there is a floor
that all shards share: blocks and rows below it are never looked at closer.

Vectors that are null, or hold a null or a value that is not finite, take no
part; a shorter vector counts as filled up with zeros.  Ties go to the smaller
id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 20
BLOCK_ROWS = 128
SHARD_ROWS = 8192
BATCH_ROWS = 8192
RESULT = "query_id long, vec_id long, score long"
#: Stands for a missing id, and its negative for a score below all others.
NONE = np.iinfo(np.int64).max


def _width(column: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(column)).as_py() or 0


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def search_blocks(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, rows: np.ndarray, ids: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` best rows of each query, best first, leaving out the query's own id.

    Rows that score below the query's floor may be missing; their places hold ``NONE`` and ``-NONE``.
    """
    strongest = np.abs(rows).argmax(axis=1) if rows.shape[1] else np.zeros(len(rows), np.int64)
    value = rows[np.arange(len(rows)), strongest] if rows.shape[1] else strongest
    order = np.lexsort((ids, -value, strongest))
    rows, ids = rows[order], ids[order]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    if largest < 2**53:  # then sums of products are exact in double precision
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    cuts = np.arange(0, len(rows), BLOCK_ROWS)
    high, low = np.maximum.reduceat(rows, cuts), np.minimum.reduceat(rows, cuts)
    bounds = (np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T).astype(np.int64)
    turns = np.argsort(-bounds, axis=1, kind="stable")
    scores, found = np.full((len(queries), top), -NONE), np.full((len(queries), top), NONE)
    floors, active = floors.copy(), np.arange(len(queries))
    for turn in range(len(cuts)):
        active = active[bounds[active, turns[active, turn]] >= floors[active]]
        if not len(active):
            break
        block = turns[active, turn]
        by_block = np.argsort(block, kind="stable")
        for part in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
            who, at = active[part], cuts[block[part[0]]]
            new, names = (queries[who] @ rows[at : at + BLOCK_ROWS].T).astype(np.int64), ids[at : at + BLOCK_ROWS]
            hit = (new >= floors[who, None]) & (names != query_ids[who, None])
            some = np.flatnonzero(hit.any(axis=1))
            if not len(some):
                continue
            who, hit = who[some], hit[some]
            both = np.hstack([scores[who], np.where(hit, new[some], -NONE)])
            who_is = np.hstack([found[who], np.where(hit, names, NONE)])
            best = np.lexsort((who_is, -both))[:, :top]
            scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(who_is, best, 1)
            floors[who] = np.maximum(floors[who], scores[who, -1])
    return found, scores


def top_scores(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``vector`` of longs) that is a query: its ``top`` other rows by inner product."""
    rows, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first() or (0, 0)
    shards, batches = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(asked / BATCH_ROWS))
    spread = F.xxhash64("vec_id", F.lit(1))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    documents = vectors.select("vec_id", "vector", F.pmod(spread, F.lit(shards)).cast("int").alias("shard"), every(batches).alias("batch"))
    queries = vectors.where(is_query).select("vec_id", "vector", F.pmod(spread, F.lit(batches)).cast("int").alias("batch"))

    def best(left: pa.Table, right: pa.Table, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = max(_width(left["vector"]), _width(right["vector"]))
        asked, given = _matrix(left["vector"], width), _matrix(right["vector"], width)
        return search_blocks(asked, left["vec_id"].to_numpy(), floors, given, right["vec_id"].to_numpy(), top)

    def first_floor(left: pa.Table, right: pa.Table) -> pa.Table:
        floors = np.full(left.num_rows, -NONE)
        if left.num_rows and right.num_rows:
            floors = best(left, right, floors)[1][:, -1]
        return left.append_column("floor", pa.array(floors))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, scores = best(left, right, left["floor"].to_numpy())
        query, rank = np.nonzero(ids != NONE)
        return pa.table([left["vec_id"].to_numpy()[query], ids[query, rank], scores[query, rank]], schema=schema)

    one_each = documents.where(F.col("shard") == F.col("batch") % shards).drop("shard")
    floored = queries.groupBy("batch").cogroup(one_each.groupBy("batch")).applyInArrow(
        first_floor, "vec_id long, vector array<long>, batch int, floor long"
    )
    asked_everywhere = floored.select("*", every(shards).alias("shard"))
    found = asked_everywhere.groupBy("batch", "shard").cogroup(documents.groupBy("batch", "shard")).applyInArrow(search, RESULT)
    # Spark keeps the best of each task before it brings those of all shards together.
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, components taken in steps of 1/64."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_scores(table.where(finite).select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0)
