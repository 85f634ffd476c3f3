"""Approximate nearest neighbours with a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of its
nearest pivots: what sees the same pivots in the same order lies close
together.  Each shard of the table posts its vectors in inverted files, one for
each pivot, with the place that the pivot has in their order.  A query reads the
files of its own pivots only, which adds up the footrule distance between the
two orders; the vectors with the smallest one are then compared exactly.

The pivots are a bounded sample, every vector is indexed.  Queries go to every
shard in batches, so a task holds one shard and one batch however large the table is.
Vectors that are equal in every component are indexed once, with the smallest
ids that have them, so very many copies take no room from other vectors.

Vectors that are null, zero or hold a null or a value that is not finite take no
part.  A shorter vector counts as filled up with zeros.  An id that comes with
several vectors counts with the one that sorts first.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 10
PIVOTS = 512
#: Nearest pivots of a vector that represent it.
PREFIX = 64
#: The share of a shard, in percent, that is compared exactly, and the least number of vectors.
COMPARED_PERCENT = 20
COMPARED_ROWS = 256
SHARD_ROWS = 8192
BATCH_ROWS = 4096
RESULT = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, values in zip(out, column, strict=True):
        found = values.values.to_numpy(zero_copy_only=False)
        row[: len(found)] = found
    return out


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of the ``prefix`` nearest pivots of each row, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :prefix]


class InvertedFiles:
    """For each pivot the rows that have it among their nearest ones, and its worth: more, the nearer it is."""

    def __init__(self, orders: np.ndarray, pivots: int) -> None:
        self.rows, self.prefix = orders.shape
        entries = np.argsort(orders, axis=None, kind="stable")
        self.bounds = np.searchsorted(orders.ravel()[entries], np.arange(pivots + 1))
        self.row = entries // self.prefix
        self.worth = self.prefix - entries % self.prefix

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """How much nearer each row is to ``order`` by the footrule than one without a common pivot, halved.

        A pivot that both have at places i and j, out of m, saves
        (m - i) + (m - j) - |i - j|, twice the smaller worth; all other pivots save nothing.
        """
        total = np.zeros(self.rows)
        for place, pivot in enumerate(order.tolist()):
            part = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.row[part]] += np.minimum(self.worth[part], self.prefix - place)
        return total


def search_shard(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: list[np.ndarray], pivots: np.ndarray, top: int
) -> tuple[list, list, list]:
    """Query id, id and distance of the nearest rows found; ``ids`` are the ids of each row in ascending order."""
    prefix = min(PREFIX, len(pivots))
    files = InvertedFiles(nearest_pivots(rows, pivots, prefix), len(pivots))
    compared = min(len(rows), max(COMPARED_ROWS, top + 1, len(rows) * COMPARED_PERCENT // 100))
    out: tuple[list, list, list] = ([], [], [])
    for query, name, order in zip(queries, query_ids.tolist(), nearest_pivots(queries, pivots, prefix), strict=True):
        near = np.argpartition(-files.closeness(order), compared - 1)[:compared]
        apart = rows[near] - query
        distance = np.sqrt((apart * apart).sum(axis=1))
        # One more than asked, as the query itself may be among them.
        limit = np.partition(distance, top)[top] if len(distance) > top else np.inf
        hits = [(distance[i], x) for i in np.flatnonzero(distance <= limit).tolist() for x in ids[near[i]].tolist() if x != name]
        for score, x in sorted(hits)[:top]:
            out[0].append(name)
            out[1].append(x)
            out[2].append(score)
    return out


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> list[list[float]]:
    """``pivots`` distinct vectors, the first by a hash."""
    chosen = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(pivots)
    return [row.vector for row in chosen.collect()]


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``vector`` of doubles) that is a query: the ``top`` nearest other rows found."""
    vectors = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    among_equal = Window.partitionBy("vector").orderBy("vec_id")
    firsts = vectors.withColumn("place", F.row_number().over(among_equal)).where(F.col("place") <= top + 1)
    distinct = firsts.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    pivots = choose_pivots(distinct)
    rows = vectors.count()
    asked = vectors.where(is_query).count()
    width = max(map(len, pivots), default=0)
    shards, batches = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(asked / BATCH_ROWS))

    def part(column: str, n: int, name: str) -> Column:
        return F.pmod(F.xxhash64(column, F.lit(1)), F.lit(n)).cast("int").alias(name)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    indexed = distinct.select("vector", "ids", part("vector", shards, "shard"), every(batches, "batch"))
    queries = vectors.where(is_query).select("vec_id", "vector", part("vec_id", batches, "batch"), every(shards, "shard"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        size = max(width, *(len(x) for column in (left["vector"], right["vector"]) for x in column))
        fixed = np.zeros((len(pivots), size))
        for row, values in zip(fixed, pivots, strict=True):
            row[: len(values)] = values
        ids = [x.values.to_numpy() for x in right["ids"]]
        found = search_shard(_matrix(left["vector"], size), left["vec_id"].to_numpy(), _matrix(right["vector"], size), ids, fixed, top)
        return pa.table(list(found), schema=schema)

    found = queries.groupBy("batch", "shard").cogroup(indexed.groupBy("batch", "shard")).applyInArrow(search, RESULT)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth one, by Euclidean distance."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(finite & F.exists("embedding", lambda x: x != 0))
    return nearest(usable.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), F.col("vec_id") % 100 == 0)
