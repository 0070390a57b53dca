"""Tests that code paths for large or skewed inputs preserve results and distribute work."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spokeflow.operators import joins, labels, reshape, windows
from spokeflow.operators.running import with_running_totals
from spokeflow.plans import events, feature_store, features, forecasts
from spokeflow.sources.feature_table import FeatureTable
from tests.builders import (
    at,
    list_data_files,
    make_event,
    make_events_df,
    feature,
    make_features_df,
)
from tests.comparison import assert_rows_equal, physical_plan, collect_rows


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_large_dimension_join_distributes_skewed_key(spark, many_tasks, monkeypatch):
    join_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 5 > 0, F.col("id"))
    fact_df = spark.range(4000, numPartitions=8).withColumn("key", join_key)
    dim_df = spark.range(3000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    broadcast_join_df = joins.join_dimension(fact_df, dim_df, ["key"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    shuffle_join_df = joins.join_dimension(fact_df, dim_df, ["key"])

    assert "BroadcastHashJoin" in physical_plan(broadcast_join_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert_rows_equal(
        shuffle_join_df, collect_rows(fact_df.join(dim_df, "key", "left"))
    )
    assert largest_task_share(shuffle_join_df) < 0.33
    assert joins.join_dimension(fact_df.limit(0), dim_df, ["key"]).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_finds_late_event_corrections_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [make_event(station_id, at("10:00")) for station_id in "ab"]
    rows.append(make_event("a", at("10:10"), ingested_at=at("13:00")))
    corrections_df = windows.find_late_event_corrections(
        make_events_df(spark, rows), at("12:00")
    )
    assert ("Broadcast" in physical_plan(corrections_df)) == bool(broadcast_bytes)
    assert_rows_equal(
        corrections_df.select("station_id", "old_value", "value"), [("a", 1.0, 2.0)]
    )


@pytest.mark.parametrize("limit", [1000, 2])
def test_cross_join_returns_all_pairs_with_and_without_exchange(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "CONSTANT_ROWS", limit)
    models = [("a", [0.1, 1e-300]), (None, None), ('"', [])]
    models_df = spark.createDataFrame(models, "name string, coef array<double>")
    joined_df = joins.cross_join_small(spark.range(20), models_df)
    assert ("Exchange" in physical_plan(joined_df)) == (limit == 2)
    assert_rows_equal(
        joined_df,
        [(row_id, *model) for row_id in range(20) for model in models],
        tolerance=0,
    )


def test_running_totals_accumulate_across_partitions_per_group(spark, many_tasks):
    rng = random.Random(5)
    sizes = {"big": 400, "one": 1, None: 50}
    amounts = {
        group: [rng.randint(-5, 9) for _ in range(size)]
        for group, size in sizes.items()
    }
    expected = [
        (group, -index, amount, running_total, sum(values))
        for group, values in amounts.items()
        for index, (amount, running_total) in enumerate(zip(values, accumulate(values)))
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "g string, key long, n long"
    )
    assert_rows_equal(
        with_running_totals(df, [F.col("key").desc()], ["n"], ["g"]), expected
    )


def test_rank_by_recency_sorts_and_distributes_skewed_timestamp(spark, many_tasks):
    rows = [feature("a", 1.0, at("10:00"))] * 800
    rows += [
        feature("a", 1.0, as_of) for as_of in (None, at("09:00"), at("11:00"), None)
    ]
    history_df = reshape.rank_by_recency(make_features_df(spark, rows).repartition(8))
    rank_partitions = history_df.select(
        "recency_rank", F.spark_partition_id()
    ).collect()
    assert [rank for rank, _ in rank_partitions] == [1] + [2] * 800 + [802, 803, 803]
    assert (
        len({partition_id for rank, partition_id in rank_partitions if rank == 2}) >= 4
    )


def test_duplicate_feature_rows_are_written_by_multiple_tasks(spark, many_tasks, home):
    duplicates_df = make_features_df(
        spark, [feature("a", 1.0, at("10:00"))] * 800
    ).repartition(8)
    FeatureTable(spark, home).append(duplicates_df)
    assert len(list_data_files(home)) >= 4


def test_window_counts_prune_columns_with_one_scan_and_one_shuffle(spark, data_root):
    plan = physical_plan(features.tumbling_features(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "struct<station_id:string,ts_iso:timestamp,kind:string>" in plan
    assert "partial_count" in plan


def test_feature_catalog_scans_events_once(spark, data_root, monkeypatch):
    captured_dfs = []
    original_materialize = windows.materialize
    monkeypatch.setattr(
        windows,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    captured_dfs.append(features.feature_catalog_run(spark, f"{data_root}/sf0.001"))
    assert "".join(map(physical_plan, captured_dfs)).count("ts_iso:timestamp") == 1


def test_high_volume_hour_is_aggregated_by_interval_without_sorting(spark):
    peak_events = [
        make_event("hub", at("10:00") + timedelta(seconds=n), "dropoff")
        for n in range(3600)
    ]
    boundaries_df = make_events_df(spark, [make_event("hub", at("10:45"))]).selectExpr(
        "station_id", "ts_iso edge"
    )
    intervals_df = labels.changes_between(
        boundaries_df, make_events_df(spark, peak_events).repartition(4)
    )
    assert_rows_equal(
        intervals_df.select("since", "change"),
        [(at("10:00"), 2700), (at("10:45"), 900)],
    )
    assert "partial_sum" in physical_plan(intervals_df) and "Sort" not in physical_plan(
        intervals_df
    )


@pytest.mark.parametrize(
    ("query", "sign"),
    [
        (feature_store.feature_lookup, "EqualTo(station_id,dk-hub)"),
        (features.trailing_counts_wide, "GreaterThanOrEqual(ts_iso"),
        (events.recent_events, "TakeOrderedAndProject"),
        (forecasts.rebalancing_priorities, "WindowGroupLimit"),
    ],
)
def test_filters_and_limits_are_pushed_down(spark, data_root, query, sign):
    assert sign in physical_plan(query(spark, f"{data_root}/sf0.001"))
