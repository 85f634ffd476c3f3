"""Where stored tables live, and how they are written.

Stored tables go under one shared folder.  It is taken from the session:
``spark.equitas.output.dir`` if set, else a subfolder of the cluster's
``spark.checkpoint.dir``.  Only a local-mode session with neither setting gets
a fresh private folder of its own (and uses it as checkpoint folder too);
a cluster session without a shared folder is an error, since a machine-local
path would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.equitas.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The CSV writer cuts blanks at the ends of values unless told otherwise.
UNTRIMMED = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_DIR_CONF, None) or _conf(spark, CHECKPOINT_DIR_CONF)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder; a cluster job must not use machine-local storage"
        )
    local = tempfile.mkdtemp(prefix="equitas-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpointed(table: DataFrame) -> DataFrame:
    """``table`` stored in the checkpoint folder; the shuffle files of its making are removed at once.

    Otherwise they stay until the driver happens to collect its garbage, beside
    those of the steps that follow.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    before = _conf(spark, SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return table.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def output_root(spark: SparkSession) -> str:
    """Root folder of the stored tables."""
    explicit = _conf(spark, OUTPUT_DIR_CONF)
    if explicit:
        return explicit
    # Spark adds a folder of its own per application below the configured one; tables must outlive it.
    session = checkpoint_dir(spark)
    shared = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None) or _conf(spark, CHECKPOINT_DIR_CONF) or session
    root = os.path.join(shared.rstrip("/"), "equitas-tables")
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), name)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a stored table, so earlier results stay readable."""
    return os.path.join(table_location(spark, name), f"run-{uuid.uuid4().hex}")


def write_by_year(df: DataFrame, path: str, date_col: str = "date", sort_cols: tuple[str, ...] = ()) -> None:
    """Overwrite ``path`` with ``df`` as Parquet partitioned by the year of ``date_col``.

    Rows are hash-partitioned on (year, first sort column), so a large year
    is written by many tasks (not one task per year), each task writes at most
    one file per year, and no sampling pass re-runs the upstream plan.  Each
    file is sorted so that filters on symbol and date skip row groups.
    """
    out = df.withColumn("year", F.year(date_col))
    order = ("year", *sort_cols)
    out.repartition(*order[:2]).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("year").parquet(path)


def read_by_year(spark: SparkSession, path: str, keep_year: bool = False) -> DataFrame:
    df = spark.read.parquet(path)
    return df if keep_year else df.drop("year")


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """Overwrite ``path`` with a headed UTF-8 CSV dataset, rows in the frame's order.

    A frame sorted with ``orderBy`` is range-partitioned, so its part files,
    read in name order, hold the rows in sorted order; no single task has to
    see the whole list.  With ``bom`` the first header gets a U+FEFF prefix so
    spreadsheet tools detect UTF-8.
    """
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, "﻿" + first)
    out.write.mode("overwrite").options(header=True, encoding="UTF-8", **UNTRIMMED).csv(path)
