"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import bpe, tables
from spokeflow.llm.columns import null_to_empty
from spokeflow.llm.jaccard_join import cluster_near_duplicates
from spokeflow.llm.mixing import interleave, compute_balanced_quotas
from spokeflow.llm.quality_classifier import classify_quality, train_text_model
from spokeflow.llm.quality_rules import apply_quality_rules
from spokeflow.llm.sharding import write_shards
from spokeflow.llm.substrings import annotate_duplicate_substrings
from spokeflow.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from spokeflow.sources.folders import new_workspace_path

SHARDS = 8

# Crawl policy as (verdict, host, path) tuples.
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    classified = apply_url_rules(
        tables.pages(spark, sf_dir), create_rules_df(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs = tables.documents(spark, sf_dir)
    return bpe.encode(docs, bpe.load_vocabulary(spark), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's slot in the most uniform source mix that covers 80% of the corpus."""
    docs = tables.documents(spark, sf_dir)
    scheduled = interleave(
        docs.select("doc_id", "source"), compute_balanced_quotas(docs)
    )
    return scheduled.withColumn("selected", F.isnotnull("position"))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    clustered = cluster_near_duplicates(tables.documents(spark, sf_dir))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and outlier check."""
    return apply_quality_rules(tables.documents(spark, sf_dir))


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest."""
    sharded = write_shards(
        tables.documents(spark, sf_dir), new_workspace_path(spark, "shards"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(null_to_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 20+ words and hash the remaining text."""
    annotated = annotate_duplicate_substrings(
        tables.documents(spark, sf_dir).select("doc_id", "text")
    )
    normalized = F.trim(
        F.regexp_replace(null_to_empty("kept_text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return annotated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of high quality given its text, source and language."""
    docs = tables.documents(spark, sf_dir)
    classified = classify_quality(
        docs, train_text_model(docs, tables.labels(spark, sf_dir))
    )
    return classified.select("doc_id", "kept", "p_quality", "evidence", "site_prior")
