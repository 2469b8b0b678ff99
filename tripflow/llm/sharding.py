"""Shards of near equal size, cut from one order of all rows by sampled splitters.

Rows are ordered by a hash of their text, so copies lie side by side and stay in
one shard; copies that together would fill a noticeable part of a shard are
ordered by a hash of their id as well and may be divided. A sample, drawn in
proportion to size, gives splitters at its quantiles. They deal the order into
ranges, whose sizes are then measured, and a range that would overfill its part
of a shard is subdivided where that part is full. Only keys and sizes are read
for this. The rows themselves move once, each part of a shard to one task.

All of it is DataFrame and SQL functions, and a row's shard depends on keys and
sizes alone, so a lost task is repeated with the same result.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.llm.ranks import with_ranks
from tripflow.session import job_dir

#: Sample rows for each range, on average.
DRAWN = 16
#: Text of a range at most, about; a task orders the keys and sizes of one.
RANGE_BYTES = 16 << 30
#: Text of a part of a shard, which one task writes to one file.
PART_BYTES = 256 << 20
#: Copies of a text stay together if they take no more than this share of a shard.
TOGETHER = 0.01


def row_bytes(text: str) -> Column:
    """Size of a row: the UTF-8 bytes of its text, none for null, and 16 for the rest."""
    return (F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + 16).cast("long")


def _digits(*columns: str) -> Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def stretch(key: Column, starts: list[str]) -> Column:
    """How many of the ascending ``starts`` are not above ``key``, by halving."""
    known = F.split(F.lit(",".join(starts)), ",")
    steps = [1 << k for k in reversed(range(len(starts).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0),
                       lambda at, step: F.when(F.get(known, at + step - 1) <= key, at + step).otherwise(at)) if starts else F.lit(0)


def splitters(units: DataFrame, total: int, ranges: int) -> list[str]:
    """Keys at the quantiles of a sample of ``units`` (key, size), drawn in proportion to size."""
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = units.where(draw < F.col("size") * (ranges * DRAWN / total)).select("key")
    tiles = drawn.select("key", F.ntile(ranges).over(Window.orderBy("key")).alias("tile"))
    return sorted(r[1] for r in tiles.groupBy("tile").agg(F.min("key")).collect())


def part_starts(units: DataFrame, total: int, parts: int, ranges: int) -> list[str]:
    """First key of every part but the first, so that the parts of all ``units`` are of near equal size.

    A unit belongs to the part that holds its middle. One larger than a part
    leaves others empty.
    """
    ranged = units.withColumn("range", stretch(F.col("key"), splitters(units, total, ranges)))
    before, offsets = 0, {}
    for r, size in sorted(ranged.groupBy("range").agg(F.sum("size")).collect()):
        offsets[r], before = before, before + size
    ahead = F.element_at(F.from_json(F.lit(json.dumps(offsets)), "map<string,long>"), F.col("range").cast("string"))
    inside = F.sum("size").over(Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    middle = ahead + inside - F.col("size") / 2
    placed = ranged.select("key", F.least(F.floor(middle * (parts / total)), F.lit(parts - 1)).alias("part"))
    opens = dict(placed.groupBy("part").agg(F.min("key")).collect())
    starts = ["~"]  # after all keys
    for part in range(parts - 1, 0, -1):
        starts.append(opens.get(part, starts[-1]))
    return starts[:0:-1]


def write_shards(rows: DataFrame, path: str, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store ``rows`` in the new folder ``path``, one folder for each shard, and return them as stored.

    Every row is kept, with ``shard`` (from 0) and ``slot``, its place from 0 in
    the shard's files; columns of these names give way to them. Sizes
    (``row_bytes``) of shards differ by about a hundredth of a shard or the
    largest row. Null and empty texts are rows like any other. Rows with the
    same id and text cannot be told apart and share a shard. With fewer rows
    than shards, some shards are empty.
    """
    spark, work = rows.sparkSession, job_dir(rows.sparkSession, "shard-sizes")
    rows = rows.drop("shard", "slot")
    rows.select(_digits(text).alias("text"), _digits(id).alias("id"), row_bytes(text).alias("size")).write.parquet(f"{work}/rows")
    sizes = spark.read.parquet(f"{work}/rows")
    total = sizes.agg(F.sum("size")).head()[0] or 1
    # At most shards / TOGETHER texts.
    common = [r[0] for r in sizes.groupBy("text").agg(F.sum("size").alias("all")).where(F.col("all") > total / shards * TOGETHER).select("text").collect()]

    def key(text: Column, id: Column) -> Column:
        return F.when(text.isin(common), F.concat(text, id)).otherwise(text)

    sizes.groupBy(key(F.col("text"), F.col("id")).alias("key")).agg(F.sum("size").alias("size")).write.parquet(f"{work}/units")
    per_shard = -(-total // (shards * PART_BYTES))
    parts = shards * per_shard
    starts = part_starts(spark.read.parquet(f"{work}/units"), total, parts, max(4 * shards, total // RANGE_BYTES))

    own = key(_digits(text), _digits(id))
    placed = rows.withColumn("shard", stretch(own, starts)).repartitionById(parts, F.col("shard")).withColumn("shard", F.floor(F.col("shard") / per_shard).cast("int"))
    placed.sortWithinPartitions("shard", own).write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType())])).parquet(path)
    return with_ranks(stored, "shard", few_runs=True).withColumnRenamed("rank", "slot").drop("n")
