"""Readers for the ride tables stored as Parquet under one root folder.

Each table is ``{root}/{name}.parquet`` (a file or a folder of part files).
Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RIDE_MESSAGES = "ride_messages"
TRIP_HISTORY = "trip_history"
USER_PROFILES = "user_profiles"
VEHICLES = "vehicles"
TRIP_CLOSINGS = "trip_closings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ride_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RIDE_MESSAGES)


def trip_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRIP_HISTORY)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USER_PROFILES)


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VEHICLES)


def write_table(df: DataFrame, target: str, partition_by: list[str] | None = None,
                checkpoint: str | None = None, mode: str = "append", dynamic_overwrite: bool = False,
                available_now: bool = False):
    """Store a batch or streaming DataFrame as a Parquet table.

    Batch: ``mode`` append or overwrite; with ``dynamic_overwrite`` an
    overwrite replaces only the partitions present in ``df``.  Streaming:
    the file sink with ``checkpoint`` (required), exactly once; returns the
    started query, which the caller awaits or stops.  ``available_now``
    processes what is available and stops.
    """
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming write needs a checkpoint folder")
        w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start(target)
    if partition_by:
        # Rows of a partition meet in few tasks, so it gets few files; large ones are still split.
        df = df.hint("rebalance", *map(F.col, partition_by))
    w = df.write.mode(mode)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return None


def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been stored there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def on_days(column: str, days: list) -> Column:
    """Whether a date column is one of ``days``, which may hold None."""
    return F.col(column).isin([d for d in days if d is not None]) | (F.col(column).isNull() & F.lit(None in days))


def replace_days(df: DataFrame, path: str, column: str, days: list) -> None:
    """Make ``df`` the whole content of the date partitions ``days``; others keep their files.

    Days with rows are replaced by dynamic overwrite, days left without rows
    by an empty result. ``df`` may read the same table.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    present = {r[0] for r in df.select(column).distinct().collect()}
    stored = stored_or_none(df.sparkSession, path)
    held = {r[0] for r in stored.where(on_days(column, days)).select(column).distinct().collect()} if stored else set()
    write_table(df, path, [column], mode="overwrite", dynamic_overwrite=True)
    empty = df.limit(0).drop(column)
    for day in held - present:
        empty.write.mode("overwrite").parquet(f"{path}/{column}={day or '__HIVE_DEFAULT_PARTITION__'}")
    df.unpersist()


def trip_closings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRIP_CLOSINGS)
