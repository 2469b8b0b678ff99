"""Shards hold every row once, in gapless slots, and are of near equal size."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents, random_documents
from tripflow.llm.sharding import row_bytes, stretch, write_shards


def test_stretch(spark):
    keys = [chr(97 + i) for i in range(26)]
    rows = spark.createDataFrame([(k,) for k in keys], "key string")
    for n in range(12):
        starts = sorted(keys[(5 * i) % 26] for i in range(n)) + ["~"]
        got = {r[0]: r[1] for r in rows.select("key", stretch(F.col("key"), starts)).collect()}
        assert got == {k: sum(s <= k for s in starts) for k in keys}


def slots_are_gapless(rows):
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    return all(sorted(s) == list(range(len(s))) for s in by_shard.values())


@pytest.mark.parametrize("make", [odd_documents, random_documents, no_documents])
def test_rows_come_back_whole(spark, tmp_dir, make):
    docs = make(spark).withColumn("slot", F.lit("own"))
    stored = write_shards(docs, os.path.join(tmp_dir, "shards"), 7)
    assert stored.columns == [*docs.columns[:-1], "shard", "slot"]
    rows = stored.collect()
    assert Counter(map(tuple, stored.drop("shard", "slot").collect())) == Counter(map(tuple, docs.drop("slot").collect()))
    assert all(0 <= r.shard < 7 for r in rows) and slots_are_gapless(rows)


def test_sizes_with_a_third_of_all_rows_alike(spark, tmp_dir):
    """One text fills a third of the table, others have two copies, and lengths differ widely."""
    n = F.col("doc_id")
    text = F.when(n % 3 == 0, F.lit("the same words again " * 9)).otherwise(F.repeat(F.concat(F.floor(n / 6).cast("string"), F.lit(" word ")), (n % 13 + F.floor(n / 500)).cast("int")))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id")).withColumn("text", text).repartition(6)
    stored = write_shards(docs, os.path.join(tmp_dir, "shards"), 10).withColumn("size", row_bytes("text"))
    rows = stored.select("doc_id", "shard", "slot", "size", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 30_000 and slots_are_gapless(rows)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(10)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 10
    places = {}
    for r in rows:
        places.setdefault(r.text, set()).add(r.shard)
    assert [len(s) for t, s in places.items() if len(s) > 1] == [len(places["the same words again " * 9])]


def test_rows_larger_than_a_shard(spark, tmp_dir):
    docs = spark.createDataFrame([(i, "x" * (100_000 if i == 3 else 10)) for i in range(50)], "doc_id long, text string")
    rows = write_shards(docs, os.path.join(tmp_dir, "shards"), 5).collect()
    assert len(rows) == 50 and slots_are_gapless(rows)
