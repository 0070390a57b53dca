"""Tests that the two-pass shuffle produces a reproducible permutation in balanced shards."""

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spokeflow.llm import queries, tables
from spokeflow.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from spokeflow.sources.tables import create_single_partition_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    corpus,
    sort_rows,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] - len(rows) // num_shards for shard in range(num_shards)} <= {
        0,
        1,
    }
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_fisher_yates_matches_in_place_shuffle(spark):
    rng = random.Random(0)
    cases = [
        [rng.randint(0, step) for step in range(size)] for size in [*range(1, 60), 3000]
    ]
    cases += [[0] * 70, list(range(70)), [0, *range(69)]]
    df = create_single_partition_df(
        spark, [{"draws": draws} for draws in cases], "draws array<int>"
    )
    for draws, actual in df.select("draws", fisher_yates(F.col("draws"))).collect():
        expected = list(range(len(draws)))
        for step in reversed(range(len(draws))):
            expected[step], expected[draws[step]] = (
                expected[draws[step]],
                expected[step],
            )
        assert actual == expected


def test_order_is_random_and_depends_only_on_rows_and_seed(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 else f"text {doc_id}") for doc_id in range(2003)
    ]

    def get_shuffled_ids(num_partitions, seed):
        sharded_df = shuffle_into_shards(
            corpus(spark, rows, num_partitions), 8, seed, bucket_bytes=20_000
        )
        assert_shards_balanced_and_contiguous(result := sharded_df.collect(), 8)
        return [
            row.doc_id for row in sorted(result, key=lambda row: (row.shard, row.slot))
        ]

    ids = get_shuffled_ids(2, seed=1)
    assert sorted(ids) == list(range(2003)) and ids == get_shuffled_ids(
        7, seed=1
    ) != get_shuffled_ids(2, seed=2)
    assert abs(np.corrcoef(ids, range(2003))[0, 1]) < 0.08
    assert abs(np.corrcoef(ids[1:], ids[:-1])[0, 1]) < 0.08


def test_writes_edge_case_rows_unchanged(spark, home):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "key", "bucket", "row", "col", "position"
    )
    written_rows = write_shards(
        docs.withColumn("slot", F.lit("old")), f"{home}/odd", 20
    ).collect()
    assert_shards_balanced_and_contiguous(written_rows, 20)
    actual = ([row[name] for name in docs.columns] for row in written_rows)
    assert sort_rows(actual) == sort_rows(docs.collect())
    assert write_shards(corpus(spark, []), f"{home}/none", 8).collect() == []


def test_query_returns_each_document_once(spark, data_dir, given_texts):
    result = queries.shuffled_shards(spark, data_dir).collect()
    assert_shards_balanced_and_contiguous(result, 8)
    assert sort_rows(row[:4] for row in result) == sort_rows(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in given_texts
    )
    assert_no_python_udfs(shuffle_into_shards(tables.documents(spark, data_dir), 8))
