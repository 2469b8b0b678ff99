"""From raw documents to a stored training corpus.

Each stage takes what the one before it kept, written as Parquet and read
again, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import contamination, mixing, repetition, simhash
from tripflow.llm.jobs import DOMAIN, SHARES, store_tokens
from tripflow.llm.texts import table
from tripflow.session import job_dir


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules on length and repetition."""
    return repetition.keep_unrepetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target shares of their domains ask for."""
    return mixing.mix_to_shares(docs, table(spark, sf_dir, "labels"), DOMAIN, SHARES)


def store_token_planes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place and checksum of every document in the stored corpus of token ids."""
    return store_tokens(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_domains),
    ("token output", store_token_planes),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
