"""Keyed upserts into partitioned Parquet tables that are only ever appended to.

A batch adds its rows and touches no stored file, however small it is.  Reading
folds the rows of each key with an aggregation that is associative and
idempotent.  So a batch that stops half-way loses nothing: what it had added is
right, and its repetition folds away.  :func:`compact` writes the folded rows
to a new folder when reading gets slow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16


def symbol_bucket(symbol: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket of a symbol, used as a second partition level of maintained tables."""
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


def source_tag(source: str) -> str:
    """Short stable name for a source path, so each source keeps its own table and checkpoint."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_rows(rows: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Add ``rows`` to the table at ``path``: one file for each partition they touch, more where a partition is large."""
    rows.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def compact(table: DataFrame, target: str, partition_cols: tuple[str, ...], key_cols: tuple[str, ...] = ("symbol",)) -> None:
    """Write the folded rows of a maintained table to the new folder ``target``, sorted for fast lookups."""
    order = (*partition_cols, *key_cols)
    table.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(*partition_cols).parquet(target)


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source treats a plain path as a folder; a glob lets the
    same job read either a landing folder of files or a single file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def start_merge_stream(
    spark: SparkSession,
    source: str,
    schema,
    merge: Callable[[DataFrame], None],
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a file stream over ``source`` whose micro-batches are merged by ``merge``.

    With ``processing_time`` (for example ``"1 minute"``) the stream keeps
    running; without it, it processes what is available now and stops.  The
    checkpoint records the files already merged, and ``merge`` is idempotent,
    so a batch re-run after a failure changes nothing twice.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(exact_glob(source))
        .writeStream.foreachBatch(lambda df, _batch_id: merge(df))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
