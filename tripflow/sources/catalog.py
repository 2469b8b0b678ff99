"""Catalog tables that later loads merge into.

A merge first compares keys and order columns only, to find the partitions in
which a row is new, replaced or gone. Just these are read in full and written
again; a merge that brings nothing new writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import job_dir
from tripflow.sources.tables import on_days

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, before)


def _changes(stored: DataFrame, arrived: DataFrame, key: str, partition: str, order: list[Column]) -> DataFrame:
    """Stored rows that no longer hold, and arrived ones to be stored: key, partition, whether stored."""
    def narrow(df: DataFrame, is_stored: bool, wanted: Column) -> DataFrame:
        ranks = [o.alias(f"_o{i}") for i, o in enumerate(order)]
        return df.select(key, partition, F.lit(is_stored).alias("_stored"), wanted.alias("_wanted"), *ranks)

    both = narrow(stored, True, F.lit(True)).unionByName(narrow(arrived, False, F.col("_wanted")))
    # Of equals the stored row stays, so that nothing is written for a row already there.
    best = Window.partitionBy(key).orderBy(*[F.col(f"_o{i}") for i in range(len(order))], F.desc("_stored"), partition)
    placed = both.withColumn("_place", F.row_number().over(best))
    return placed.where(F.when(F.col("_stored"), F.col("_place") > 1).otherwise((F.col("_place") == 1) & F.col("_wanted"))).select(key, partition, "_stored")


def merge_into_table(rows: DataFrame, table: str, key: str, partition: str, order: list[Column], wanted: Column | None = None) -> int:
    """Merge ``rows`` into the catalog table ``table``, made on first use, and return how many partitions changed.

    ``rows`` has one row for each ``key``. Of a stored and an arrived row with
    the same key the one with the least ``order`` stays. A row for which
    ``wanted`` is false is not stored and removes the one it replaces. The
    distinct values of ``partition`` must be few, such as dates or buckets.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_wanted", F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False)))
    if not spark.catalog.tableExists(table):
        first = rows.where("_wanted").drop("_wanted")
        first.hint("rebalance", F.col(partition)).write.partitionBy(partition).format("parquet").saveAsTable(table)
        return spark.table(table).select(partition).distinct().count()

    # Computed once, as a merge reads them several times.
    path = job_dir(spark, "arrived")
    rows.write.parquet(path)
    arrived = spark.read.parquet(path)
    kept = arrived.where("_wanted").drop("_wanted")
    stored = spark.table(table)
    found = job_dir(spark, "changes")
    _changes(stored, arrived, key, partition, order).write.parquet(found)
    changes = spark.read.parquet(found)
    touched = [r[0] for r in changes.select(partition).distinct().collect()]
    if not touched:
        return 0
    gone = changes.where("_stored").select(F.col(key).alias("_key"), F.col(partition).alias("_part"))
    stays = stored.where(on_days(partition, touched)).join(gone, (F.col(key) == F.col("_key")) & F.col(partition).eqNullSafe(F.col("_part")), "left_anti")
    new = kept.join(changes.where("not _stored").select(key), key, "left_semi")
    content = stays.unionByName(new).select(*stored.columns)
    left = {r[0] for r in content.select(partition).distinct().collect()}
    with _only_written_partitions(spark):
        content.hint("rebalance", F.col(partition)).write.insertInto(table, overwrite=True)
    for value in set(touched) - left:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition} = {'NULL' if value is None else repr(str(value))})")
    return len(touched)
