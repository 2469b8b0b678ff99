"""Places of rows in tables written in order, counted file by file.

A table written by tasks that each hold the next stretch of a sorted sequence
has its order in its files. The place of a row is the number of rows in the
files before plus its place in its own file, so nothing is sorted again and no
task holds more than a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(stored: DataFrame, group: str, few_runs: bool = False) -> DataFrame:
    """Add ``rank``, the place from 0 of each row among those of its ``group``, and ``n``, their number.

    ``stored`` must be read straight from Parquet files of one write, and the
    rows of a group must lie side by side in its order. ``few_runs`` says that
    files are large and of one group each: their list then goes to every task,
    and the rows stay where they are.
    """
    file = F.col("_metadata.file_path")
    placed = stored.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Tasks number their files; the names alone would put task 100000 before task 99999.
    task = F.regexp_extract("_file", r"part-(\d+)-[^/]*$", 1).cast("int")
    runs = placed.groupBy(group, "_file").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    inside = Window.partitionBy(group)
    before = inside.orderBy(task, "_file").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col(group).alias("_group"), F.col("_file").alias("_of"), "_first",
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(inside).alias("n"))
    same = F.col("_file").eqNullSafe(F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return (placed.join(F.broadcast(runs) if few_runs else runs, same).withColumn("rank", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_file", "_row", "_group", "_of", "_first", "_before"))
