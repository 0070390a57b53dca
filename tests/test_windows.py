"""Tests for window boundaries, zero counts and labels, using small, hand-checkable inputs."""

import random
from datetime import timedelta

import pytest

from spokeflow.catalog import (
    AVG_DELTA_PICKUP,
    HOURLY_NET_CHANGE,
    INFLOW_VELOCITY,
    WINDOW_COUNTS,
    pickup_and_dropoff_counts,
    pickup_count,
)
from spokeflow.functions.times import HOUR
from spokeflow.operators import audit, labels, reshape, windows
from spokeflow.sources.tables import create_single_partition_df
from tests.builders import at, make_event, make_events_df, feature, make_features_df
from tests.comparison import assert_rows_equal, collect_rows


def test_window_includes_start_and_excludes_end(spark):
    rows = [
        make_event("a", at("10:00")),
        make_event("a", at("10:29:59.999999"), delta=5),
        make_event("a", at("10:30")),
        make_event(None, at("23:40"), "dropoff"),
        make_event("a", at("10:00"), "Pickup"),
        make_event("a", None),
    ]
    assert_rows_equal(
        windows.aggregate_tumbling_windows(make_events_df(spark, rows)),
        [
            ("a", "pickup_count", "30m", 2.0, at("10:30")),
            ("a", "pickup_count", "30m", 1.0, at("11:00")),
            (None, "dropoff_count", "60m", 1.0, at("00:00", 25)),
        ],
    )


def test_features_sharing_event_kind_match_separate_aggregations(spark):
    rows = [
        make_event("a", at("10:05"), "dropoff", 4),
        make_event("a", at("10:50"), "pickup", 3),
    ] * 3
    events_df = make_events_df(spark, rows)
    features = [*WINDOW_COUNTS, INFLOW_VELOCITY, HOURLY_NET_CHANGE, AVG_DELTA_PICKUP]
    expected = [
        row
        for feature_def in features
        for row in collect_rows(
            windows.aggregate_tumbling_windows(events_df, [feature_def])
        )
    ]
    assert [row[3] for row in expected] == [3.0, 3.0, 0.2, 3.0, 3.0]
    assert_rows_equal(windows.aggregate_tumbling_windows(events_df, features), expected)


def test_trailing_counts_keep_zeros_and_have_no_upper_bound(spark):
    rows = [
        make_event("a", at(event_time)) for event_time in ("06:59:59", "07:00", "13:00")
    ]
    rows += [make_event("b", at("11:00"), "heartbeat"), make_event("gone", at("01:00"))]
    counts_df = windows.aggregate_trailing_wide(
        make_events_df(spark, rows), pickup_and_dropoff_counts("5h"), at("12:00")
    )
    assert_rows_equal(counts_df, [("a", 2, 0, at("12:00")), ("b", 0, 0, at("12:00"))])


def test_sliding_window_length_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="whole number of steps"):
        windows.aggregate_sliding_counts(
            windows.count_by_slot(make_events_df(spark, [])), timedelta(minutes=45)
        )


def test_unpivot_and_pivot_round_trip(spark):
    features = pickup_and_dropoff_counts("2h")
    wide_df = spark.createDataFrame(
        [("a", at("10:00"), 1.0, None), ("b", at("10:00"), 2.0, 3.0)],
        "station_id string, as_of timestamp, pickup_count_2h double, dropoff_count_2h double",
    )
    assert_rows_equal(
        reshape.to_wide(reshape.to_tall(wide_df, features), features),
        collect_rows(wide_df),
    )


def test_feature_is_valid_for_one_window_from_as_of_time(spark):
    feature_rows = [
        feature("a", 1.0, at("10:00"), window_len="2h"),
        feature("a", 2.0, at("12:00:00.000001"), window_len="2h"),
        feature("a", None, at("13:00"), window_len="2h"),
    ]
    label_rows = [
        {"station_id": "a", "label_ts": at(f"{hour:02}:00")} for hour in range(9, 16)
    ]
    joined_df = labels.attach_features_asof(
        create_single_partition_df(
            spark, label_rows, "station_id string, label_ts timestamp"
        ),
        make_features_df(spark, feature_rows),
        [pickup_count("2h")],
    )
    assert [row[2] for row in sorted(collect_rows(joined_df))] == [0, 1, 1, 0, 2, 2, 0]


def test_net_change_matches_brute_force_sum_per_interval(spark):
    rng = random.Random(3)
    timestamps = [
        at("00:00") + timedelta(minutes=20 * rng.randrange(40)) for _ in range(200)
    ]
    rows = [
        make_event(rng.choice("ab"), ts, "dropoff", rng.randint(-3, 9))
        for ts in timestamps
    ]
    intervals = {(rng.choice("abc"), start) for start in timestamps[:40]}

    def sum_deltas(station_id, start):
        station_rows = (row for row in rows if row["station_id"] == station_id)
        return sum(
            row["delta"]
            for row in station_rows
            if start <= row["ts_iso"] < start + 3 * HOUR
        )

    intervals_df = spark.createDataFrame(
        list(intervals), "station_id string, start timestamp"
    )
    actual_df = labels.with_actual_net_change(
        intervals_df, make_events_df(spark, rows), hours=3
    )
    assert_rows_equal(
        actual_df, [(*interval, sum_deltas(*interval)) for interval in intervals]
    )


@pytest.mark.parametrize("stations", [7, audit.STATIONS_PER_TASK + 1])
def test_audit_batches_are_split_in_station_id_order(spark, many_tasks, stations):
    station_ids = [None, "", "B", "a", "b", "～", "\U0001f6b2"]
    rows = [
        make_event(station_id, at("10:00")) for station_id in reversed(station_ids)
    ] + [make_event("a", at("11:00"))] * 2
    lines_df = audit.serialize_batch_lines(
        windows.aggregate_tumbling_windows(make_events_df(spark, rows)),
        stations,
        batch_size=3,
    )
    assert_rows_equal(
        audit.parse_batch_lines(lines_df, stations).drop("feature_name", "window_len"),
        [
            (at("10:30"), 0, station_ids[:3], [1.0] * 3),
            (at("10:30"), 1, station_ids[3:6], [1.0] * 3),
            (at("10:30"), 2, station_ids[6:], [1.0]),
            (at("11:30"), 0, ["a"], [2.0]),
        ],
    )
