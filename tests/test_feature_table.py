"""Tests for feature table merges: upsert semantics, partition I/O and failure recovery."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokeflow import schemas
from spokeflow.jobs import layout
from spokeflow.jobs import features as jobs
from spokeflow.operators import joins
from spokeflow.sources.event_table import open_events
from spokeflow.sources.feature_table import (
    BY_DAY,
    BY_HOUR,
    FeatureTable,
    MergeReport,
    DuplicateKeyError,
)
from spokeflow.sources.formats import read_json
from spokeflow.sources.partitioned import PartitionedTable
from tests.builders import (
    append_parquet_file,
    at,
    list_data_files,
    make_event,
    make_events_df,
    fail_once,
    feature,
    make_features_df,
    make_station,
)
from tests.comparison import assert_rows_equal, collect_rows

NOON = at("12:00")
NOON_PARTITION_DIR = f"as_of_hour={int(NOON.timestamp()) // 3600}"


@pytest.fixture
def table(request, spark, home):
    existing_rows = [
        feature("a", 1.0, NOON),
        feature("b", 2.0, NOON, city_id="c1", event_date=date(2020, 1, 1)),
        feature("b", 5.0, NOON),
        feature("c", 3.0, NOON),
        feature(None, 4.0, NOON),
        feature("old", 9.0, at("12:00", 1)),
    ]
    table = FeatureTable(spark, f"{home}/features", getattr(request, "param", BY_HOUR))
    table.append(make_features_df(spark, existing_rows))
    return table


def values(table):
    return collect_rows(table.read().select("station_id", "value"))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_merge_updates_matched_and_inserts_unmatched_rows(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    updates = [
        feature(station_id, 5.0, NOON, city_id="new")
        for station_id in ("b", "d", None, None)
    ]
    updates += [feature("c", None, NOON), feature("e", 6.0, None)]

    assert table.merge(make_features_df(spark, updates)) == MergeReport(6, 4, 3)

    assert_rows_equal(
        table.read().select("station_id", "value", "city_id", "event_date"),
        [
            ("a", 1.0, None, None),
            ("b", 5.0, "c1", date(2020, 1, 1)),
            ("b", 5.0, None, None),
            ("c", None, None, None),
            ("d", 5.0, "new", NOON.date()),
            ("e", 6.0, None, None),
            ("old", 9.0, None, None),
            (None, 4.0, None, None),
            *[(None, 5.0, "new", NOON.date())] * 2,
        ],
    )
    assert not (table.folder / "_staging").children()


def test_merge_rejects_duplicate_keys_before_writing(spark, table):
    files_before = list_data_files(table.folder.path)
    with pytest.raises(DuplicateKeyError):
        table.merge(make_features_df(spark, [feature("new", 1.0, NOON)] * 2))
    assert list_data_files(table.folder.path) == files_before


@pytest.mark.parametrize(
    ("table", "folder"),
    [(BY_HOUR, NOON_PARTITION_DIR), (BY_DAY, "as_of_date=2025-09-24")],
    indirect=["table"],
)
def test_merge_rewrites_only_partitions_with_changed_values(spark, table, folder):
    table.append(make_features_df(spark, [feature("a", 1.0, at("13:00"))]))
    files_before = list_data_files(table.folder.path)
    table.merge(
        make_features_df(spark, [feature("new", 1.0, NOON), feature("a", 1.0, NOON)])
    )
    assert files_before < list_data_files(table.folder.path)

    updates_df = make_features_df(spark, [feature("a", 7.0, NOON)])
    table.merge(updates_df)
    files_after = list_data_files(table.folder.path)
    assert files_before & files_after == {
        path for path in files_before if not path.startswith(folder)
    }

    assert table.merge(updates_df) == MergeReport(1, 0, 1)
    assert list_data_files(table.folder.path) == files_after


def test_merge_failure_before_overwrite_leaves_rows_unchanged(
    spark, table, monkeypatch
):
    rows_before = values(table)
    fail_once(monkeypatch, PartitionedTable, "overwrite_partitions")
    with pytest.raises(OSError):
        table.merge(make_features_df(spark, [feature("a", 7.0, NOON)]))
    assert_rows_equal(values(table), rows_before)


def test_next_merge_restores_partition_lost_during_overwrite(spark, table, monkeypatch):
    expected = [
        (station_id, {"a": 7.0, "c": 8.0}.get(station_id, value))
        for station_id, value in values(table)
    ]
    fail_once(monkeypatch, PartitionedTable, "overwrite_partitions")
    with pytest.raises(OSError):
        table.merge(make_features_df(spark, [feature("a", 7.0, NOON)]))
    shutil.rmtree(Path(table.folder.path, NOON_PARTITION_DIR))

    table.merge(make_features_df(spark, [feature("c", 8.0, NOON)]))
    table.recover()

    assert_rows_equal(values(table), expected)


def test_clustered_layout_is_sorted_and_supports_merge(spark, home):
    rows = [feature(station_id, 1.0, NOON) for station_id in "dacb"]
    station_rows = [
        make_station(station_id, city)
        for station_id, city in zip("abcd", ["c2", "c1", "c2", "c1"])
    ]
    source_path = append_parquet_file(f"{home}/source", rows, schemas.STATION_FEATURES)
    stations_path = append_parquet_file(
        f"{home}/stations", station_rows, schemas.STATIONS
    )

    layout.cluster_features(spark, source_path, stations_path, f"{home}/table")
    FeatureTable(spark, f"{home}/table").merge(
        make_features_df(spark, [feature("a", 2.0, NOON)])
    )

    (file,) = list_data_files(f"{home}/table")
    assert file.startswith("event_date=2025-09-24/")
    arrow_table = pq.ParquetFile(f"{home}/table/{file}").read(
        ["city_id", "station_id", "value"]
    )
    assert collect_rows(arrow_table) == [
        ("c1", "b", 1),
        ("c1", "d", 1),
        ("c2", "a", 2),
        ("c2", "c", 1),
    ]


def test_merge_rejects_table_with_null_date_partition(spark, home):
    features_df = make_features_df(spark, [feature("a", 1.0, NOON)])
    features_df.write.partitionBy("event_date").parquet(f"{home}/legacy")
    with pytest.raises(ValueError, match="without a day"):
        FeatureTable(spark, f"{home}/legacy").merge(features_df)


def test_daily_run_reads_one_partition_and_writes_only_configured_sinks(
    spark, home, table
):
    events_path = f"{home}/events"
    rows = [make_event("a", at("11:45"))] * 2 + [make_event("a", at("11:45", 23))]
    open_events(spark, events_path).append(make_events_df(spark, rows))
    # Add a synthetic corrupt file so the read fails unless this partition is pruned.
    Path(events_path, "event_date=2025-09-23", "damaged.parquet").write_text(
        "not Parquet"
    )

    audit_only_report = jobs.run_daily_features(
        spark, events_path, NOON, audit_root=f"{home}/audit"
    )
    assert (audit_only_report.events_read, audit_only_report.merge) == (2, None)
    audit_df = read_json(spark, audit_only_report.audit_folder, schemas.FEATURE_ROWS)
    assert_rows_equal(audit_df, [("a", "pickup_count", "30m", 2.0, NOON)])

    report = jobs.run_daily_features(
        spark, events_path, NOON, feature_table=table.folder.path
    )
    assert report == jobs.DailyRunReport(2, None, MergeReport(1, 0, 1))
    empty_day_report = jobs.run_daily_features(
        spark, events_path, at("12:00", 2), table.folder.path
    )
    assert empty_day_report == jobs.DailyRunReport(0, None, MergeReport())
    next_day_args = at("00:20", 25), table.folder.path
    assert (
        jobs.run_daily_features(spark, events_path, *next_day_args, days_back=1)
        == report
    )
    with pytest.raises(ValueError, match="or both"):
        jobs.run_daily_features(spark, events_path, NOON)


def test_trust_event_date_enables_partition_pruning(spark, home, table):
    events_path, day = f"{home}/events", NOON.date()
    rows = [make_event("a", at("11:45")), make_event("a", at("11:45", 23))]
    open_events(spark, events_path).append(make_events_df(spark, rows))
    # Add a synthetic corrupt file so the read fails unless this partition is pruned.
    Path(events_path, "event_date=2025-09-23", "damaged.parquet").write_text(
        "not Parquet"
    )
    common_args = spark, events_path, table.folder.path

    refresh_report = jobs.refresh_trailing_features(
        *common_args, NOON, trust_event_date=True
    )
    backfill_df = jobs.backfill_features(
        *common_args, f"{home}/progress", day, day, trust_event_date=True
    )

    assert refresh_report == MergeReport(2, 2, 0)
    assert_rows_equal(backfill_df, [(day, 1, 1, 0, 1)])


def test_refresh_requires_both_tables_and_distinct_window_label(spark, home):
    with pytest.raises(ValueError, match="event_table, feature_table"):
        jobs.refresh_trailing_features(spark, "", None, NOON)
    with pytest.raises(ValueError, match="would overwrite"):
        jobs.refresh_trailing_features(spark, home, home, NOON, window_len="30m")


def test_merge_batches_matches_sequential_merges(spark, home, table):
    batches = {
        1: [
            feature("a", 10.0, NOON),
            feature("x", 11.0, NOON),
            feature(None, 12.0, NOON),
        ],
        2: [feature("x", None, NOON)] + [feature(None, 13.0, NOON)] * 2,
        3: [feature("a", 14.0, NOON)] + [feature("y", 15.0, NOON)] * 2,
    }
    sequential_table = FeatureTable(spark, f"{home}/one_by_one")
    sequential_table.append(table.read())
    for batch_id in (1, 2):
        sequential_table.merge(make_features_df(spark, batches[batch_id]))
    rows = [
        {**row, "batch_id": batch_id}
        for batch_id in (3, 2, 1)
        for row in batches[batch_id]
    ]
    queue_path = append_parquet_file(f"{home}/queue", rows, schemas.STAGED_FEATURES)

    report = jobs.merge_batches(
        spark, queue_path, table.folder.path, f"{home}/refused", NOON
    )

    assert_rows_equal(table.read(), collect_rows(sequential_table.read()))
    assert_rows_equal(
        spark.read.parquet(report.refused_folder).select("batch_id"), [(3,)] * 3
    )


def test_interrupted_backfill_resumes_with_remaining_days(
    spark, home, table, monkeypatch
):
    rows = [
        make_event("x", at("23:45", 22)),
        make_event("a", at("11:45")),
        make_event("a", at("11:50")),
    ]
    events_path = append_parquet_file(f"{home}/events", rows, schemas.RAW_EVENTS)
    expected = [
        (station_id, 2.0 if station_id == "a" else value)
        for station_id, value in values(table)
    ]
    date_range = date(2025, 9, 22), date(2025, 9, 24)
    backfill_args = (
        spark,
        events_path,
        table.folder.path,
        f"{home}/progress",
        *date_range,
    )
    fail_once(monkeypatch, PartitionedTable, "overwrite_partitions")
    with pytest.raises(OSError):
        jobs.backfill_features(*backfill_args, days_per_step=2)

    report_df = jobs.backfill_features(*backfill_args, days_per_step=2)

    assert [row[1:] for row in sorted(collect_rows(report_df))] == [
        (1, 1, 1, 0),
        (0,) * 4,
        (2, 1, 0, 1),
    ]
    assert_rows_equal(values(table), [*expected, ("x", 1.0)])


def test_backfill_rerun_recomputes_completed_range(spark, home, table):
    for count in (1, 2):
        events_path = append_parquet_file(
            f"{home}/events", [make_event("x", at("11:45"))], schemas.RAW_EVENTS
        )
        paths = events_path, table.folder.path, f"{home}/progress"
        report_df = jobs.backfill_features(spark, *paths, NOON.date(), NOON.date())
        assert report_df.first().events_read == count and ("x", count) in values(table)
