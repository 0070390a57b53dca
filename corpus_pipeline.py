"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the document schema. Each stage's output is checkpointed to shared storage, so losing an
executor only requires recomputing the current stage.

Every stage handles long texts without truncation, accepts nulls in any column and returns empty
output for empty input. Extra columns, regardless of name, pass through unchanged until the last
stage, which drops them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import bpe, tables
from spokeflow.llm.jaccard_join import drop_near_duplicates
from spokeflow.llm.mixing import compute_balanced_quotas, mix, with_stored_position
from spokeflow.llm.quality_classifier import drop_low_quality, train_text_model
from spokeflow.llm.steps import CheckpointManager
from spokeflow.llm.substrings import drop_duplicate_substrings
from spokeflow.session import build_session
from spokeflow.sources.folders import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Documents with a probability of exactly 0.5 are kept. Duplicate rows get the same result.
    """
    return drop_low_quality(docs, train_text_model(docs, tables.labels(spark, sf_dir)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words are never clustered.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are also
    deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents left empty.

    Null and blank texts are unchanged. Null ids sort last, and duplicate rows get the same result.
    """
    return drop_duplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to an equal weight and sort the result in training order.

    Sources below that weight are kept in full, and null is treated as one source. Every row counts
    as a document, including blanks and duplicates.
    """
    return mix(docs, compute_balanced_quotas(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check the round trip. Null text is treated as empty.

    ``position`` is the storage order of the documents, which matches the mix order. Duplicate rows
    get distinct positions.
    """
    encoded = bpe.encode(
        with_stored_position(docs), bpe.load_vocabulary(spark), round_trip=True
    )
    return encoded.select(
        *("doc_id", "position", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr("decoded = coalesce(text, '') AS round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_one_of_each),
    ("substring_dedup", cut_repeats),
    ("source_mix", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Empty input yields empty output."""
    docs = tables.documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with CheckpointManager() as checkpoints:
        for stage in upstream_stages:
            docs = checkpoints.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
