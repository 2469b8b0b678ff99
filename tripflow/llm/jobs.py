"""Corpus jobs over the tables under a root folder: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (centroids, contamination, html_text, language_id, merkle, mixing, repetition, secrets, sharding, simhash,
                          substrings, token_counts, token_planes)
from tripflow.llm.texts import table
from tripflow.session import job_dir

#: Domains told from the labelled documents, and the share of tokens each should have.
DOMAIN = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'clean' WHEN quality = 0 THEN 'poor' END"
SHARES = {"clean": 0.99, "poor": 0.01, "toxic": 0.0}


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts.count_tokens(table(spark, root, "documents"), limit=1024)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fourth of them is held out from training."""
    docs = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    tagger = language_id.train_language_tagger(docs.where(~held_out))
    return language_id.identify_language(docs, tagger, extra={"held_out": F.coalesce(held_out, F.lit(False))}).select("doc_id", "held_out", "lang_pred", "score")


def token_plane_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token planes and read back their places and checksums."""
    return store_tokens(table(spark, root, "documents"))


def store_tokens(docs: DataFrame) -> DataFrame:
    path = job_dir(docs.sparkSession, "token-planes")
    token_planes.write_token_planes(docs, path)
    return token_planes.read_token_planes(docs.sparkSession, path)


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that clean text has its target share."""
    return mixing.mixing_rates(table(spark, root, "documents"), table(spark, root, "labels"), DOMAIN, SHARES)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of every web page."""
    return html_text.extract_main_text(table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as text."""
    docs = table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.train_string_models(secrets.sample_strings(docs)))
    fixed = secrets.span_text(F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random")))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(fixed.cast("binary"), 256).alias("base_sha256"), secrets.span_text(F.col("spans")).alias("spans"), "n_random")


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return repetition.repetition_report(table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the benchmark that a document holds."""
    return contamination.benchmark_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document keeps once passages seen earlier are removed."""
    left = substrings.drop_repeated_passages(table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Store all documents in shards of near equal size, and report each one's place, size and checksum."""
    stored = sharding.write_shards(table(spark, root, "documents"), job_dir(spark, "shards"), shards)
    crc = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long")
    return stored.select("doc_id", sharding.row_bytes("text").alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hashes and proofs of all documents, checked against a copy in which half of them lost their line breaks."""
    docs = table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    now = merkle.leaf_hash(*[F.col(f) for f in fields[:-1]], copy)
    proven = merkle.merkle_proofs(docs, fields, carry={"now": now}).withColumn("folded_root", merkle.folded(F.col("now"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", merkle.proof_hash(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and a checksum of the centroid."""
    found = centroids.cluster_vectors(table(spark, root, "embeddings"), k=8, rounds=10, seed=3)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
