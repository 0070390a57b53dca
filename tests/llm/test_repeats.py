"""Tests that heavily duplicated rows are distributed without skew or data loss."""

from collections import Counter

from pyspark.sql import functions as F

from spokeflow.llm.mixing import Mixture, interleave
from spokeflow.llm.repeats import COPIES_PER_CHUNK, with_distinct_keys
from spokeflow.llm.sharding import shuffle_into_shards
from tests.llm.corpora import EDGE_CASE_ROWS, corpus

DUPLICATE_ROW = (None, "the same row", "en", "web")
ONE_THIRD_DUPLICATES = [DUPLICATE_ROW] * 400 + [
    (n, f"text {n}", "en", "web") for n in range(800)
]


def key_by_doc_id(docs):
    return docs.select(F.xxhash64("doc_id").alias("key"), F.struct("*").alias("row"))


def test_keys_are_distinct_and_independent_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *[DUPLICATE_ROW] * (2 * COPIES_PER_CHUNK + 1)]
    single_partition_rows, multi_partition_rows = (
        dict(
            with_distinct_keys(
                key_by_doc_id(corpus(spark, rows, num_partitions))
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert Counter(single_partition_rows.values()) == Counter(
        corpus(spark, rows).collect()
    )


def test_preserves_rows_that_differ_by_one_microsecond(spark):
    docs = spark.range(2).selectExpr(
        "1 AS doc_id", "timestamp_micros(id) AS at", "map(1, 2) AS m"
    )
    result = with_distinct_keys(key_by_doc_id(docs)).select(F.unix_micros("row.at"))
    assert sorted(micros for (micros,) in result.collect()) == [0, 1]


def test_distributes_duplicates_across_all_shards(spark):
    sharded_df = shuffle_into_shards(
        corpus(spark, ONE_THIRD_DUPLICATES), 4, bucket_bytes=10_000
    )
    duplicate_counts = Counter(
        row.shard for row in sharded_df.collect() if row.doc_id is None
    )
    assert duplicate_counts.total() == 400 and all(
        60 < duplicate_counts[shard] < 140 for shard in range(4)
    )


def test_interleave_distributes_duplicates_evenly(spark):
    interleaved_df = interleave(
        corpus(spark, ONE_THIRD_DUPLICATES), Mixture({"web": 1})
    )
    duplicate_counts = Counter(
        row.position // 300 for row in interleaved_df.collect() if row.doc_id is None
    )
    assert duplicate_counts.total() == 400 and all(
        60 < duplicate_counts[quartile] < 140 for quartile in range(4)
    )
