"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.texts import checkpointed


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b: integers), the smallest node it is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. This
    takes about the logarithm of the longest path in passes. A node's
    neighbours are never gathered into one row, and each pass is written to
    the checkpoint folder.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(checkpointed)

    def summary(p: DataFrame):
        return p.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    was = summary(pairs)
    while was[0]:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().transform(checkpointed))
        now = summary(pairs)
        if now == was:
            break
        was = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
