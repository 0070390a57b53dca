"""Tests for loading, repairing and compacting the event table."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from spokeflow import schemas
from spokeflow.jobs import layout
from spokeflow.jobs.features import audit_daily_runs
from spokeflow.sources.event_table import open_events
from spokeflow.sources.folders import Folder
from spokeflow.sources.partitioned import PartitionedTable
from tests.builders import (
    append_parquet_file,
    at,
    list_data_files,
    make_event,
    make_events_df,
    fail_once,
)
from tests.comparison import assert_rows_equal, physical_plan

REPAIRED_PARTITIONS = [
    ("right", date(2025, 9, 24)),
    ("undated", date(2025, 9, 24)),
    ("misfiled", date(2025, 9, 20)),
    ("misfiled", date(2025, 9, 20)),
    ("timeless", date(2025, 9, 1)),
]


@pytest.fixture
def table(spark, home):
    rows = [
        make_event("right", at("10:00")),
        make_event("undated", at("10:00"), event_date=None),
        *[make_event("misfiled", at("10:00", 20), event_date=date(2025, 9, 21))] * 2,
        make_event("timeless", None, event_date=date(2025, 9, 1)),
    ]
    table = open_events(spark, home)
    table.append(make_events_df(spark, rows))
    return table


def read_station_partitions(table):
    return table.read().select("station_id", "event_date")


def test_single_day_read_prunes_other_partitions(table):
    assert "PartitionFilters: [isnotnull(event_date" in physical_plan(
        table.read().filter("event_date = DATE '2025-09-24'")
    )
    (file,) = table.read_partitions(["2025-09-24", "1999-01-01"]).inputFiles()
    assert "/event_date=2025-09-24/" in file


def test_repair_clears_stale_partitions_and_preserves_unaffected_files(
    spark, home, table
):
    unaffected_files = {path for path in list_data_files(home) if "2025-09-01" in path}

    layout.repair_event_partitions(spark, home)

    assert_rows_equal(read_station_partitions(table), REPAIRED_PARTITIONS)
    repaired_files = list_data_files(home)
    assert unaffected_files < repaired_files
    assert (
        layout.repair_event_partitions(spark, home)
        .filter("moved_out + moved_in > 0")
        .isEmpty()
    )
    assert list_data_files(home) == repaired_files


def test_repair_recovers_from_interrupted_swap_without_loss_or_duplicates(
    spark, home, table, monkeypatch
):
    fail_once(monkeypatch, PartitionedTable, "overwrite_partitions")
    with pytest.raises(OSError):
        layout.repair_event_partitions(spark, home)
    # Simulate a partial swap: one partition is already replaced and the next was just removed.
    table.overwrite_partitions(
        make_events_df(spark, [make_event("misfiled", at("10:00", 20))] * 2)
    )
    shutil.rmtree(Path(home, "event_date=2025-09-24"))

    layout.repair_event_partitions(spark, home)

    assert_rows_equal(read_station_partitions(table), REPAIRED_PARTITIONS)


def test_append_once_is_idempotent_after_failure_between_partitions(
    spark, home, monkeypatch
):
    table = open_events(spark, home)
    events_df = make_events_df(
        spark, [make_event("a", at("10:00", day)) for day in (1, 2, 3)]
    )
    fail_once(monkeypatch, Folder, "move_to", after_calls=1)
    with pytest.raises(OSError):
        table.append_once(events_df, "first")

    for _ in range(2):
        assert table.append_once(events_df, "first") == [
            "2025-09-01",
            "2025-09-02",
            "2025-09-03",
        ]
        assert table.read().count() == 3
    table.append_once(events_df, "second")
    assert table.read().count() == 6


def test_multi_file_append_uses_one_move_per_partition(
    spark, table, many_tasks, monkeypatch
):
    files_before = list_data_files(table.folder.path)
    fail_once(monkeypatch, Folder, "move_to", after_calls=1)
    table.append_once(
        make_events_df(spark, [make_event("a", at("10:00"))] * 40).repartition(8),
        "load",
    )
    assert len(list_data_files(table.folder.path) - files_before) > 1
    assert (
        spark.read.parquet(table.folder.path)
        .filter("event_date = '2025-09-24'")
        .count()
        == 41
    )


def test_compaction_preserves_rows_and_reduces_file_count(
    spark, home, many_tasks, monkeypatch
):
    table = open_events(spark, home)
    for station_id in "abc":
        rows = [make_event(station_id, at("10:00", day)) for day in (23, 24)]
        table.append_once(make_events_df(spark, rows), station_id)
    unaffected_files = {path for path in list_data_files(home) if "2025-09-23" in path}
    fail_once(monkeypatch, PartitionedTable, "overwrite_partitions")
    with pytest.raises(OSError):
        layout.compact_events(spark, home, [date(2025, 9, 24)])

    layout.compact_events(spark, home, [date(2025, 9, 24)])

    (compacted_file,) = list_data_files(home) - unaffected_files
    assert unaffected_files < list_data_files(home)
    report = layout.compact_events(spark, home)
    assert_rows_equal(report, [(date(2025, 9, 23), 3, 1), (date(2025, 9, 24), 1, 1)])
    assert compacted_file in list_data_files(home)
    assert_rows_equal(table.read().select("station_id"), [("a",), ("b",), ("c",)] * 2)


def test_audit_reads_only_selected_partitions_and_records_one_run_per_day(
    spark, home, table
):
    # Add a corrupt file so that any read of this partition fails.
    Path(home, "event_date=2025-09-01", "damaged.parquet").write_text("not Parquet")
    for expected_runs in (2, 4):
        audit_df = audit_daily_runs(
            spark, home, f"{home}/_audit", at("18:00"), date(2025, 9, 2)
        )
        assert (
            len(list(Path(home, "_audit", "run").glob("20250924T180000Z_*")))
            == expected_runs
        )
    expected_counts = [(date(2025, 9, 21), 2), (date(2025, 9, 24), 1)]
    assert_rows_equal(audit_df.select("run_day", "event_count"), expected_counts)


def test_open_events_rejects_unpartitioned_directory(spark, home):
    with pytest.raises(ValueError, match="plain partitions"):
        open_events(spark, append_parquet_file(home, [], schemas.RAW_EVENTS))


def test_compaction_raises_instead_of_dropping_unknown_columns(spark, home):
    path = f"{home}/their events"
    events_df = make_events_df(spark, [make_event("a", at("10:00"))]).selectExpr(
        "*", "7 AS firmware"
    )
    events_df.union(events_df).write.option("maxRecordsPerFile", 1).parquet(
        path, partitionBy="event_date"
    )
    with pytest.raises(ValueError, match="firmware"):
        layout.compact_events(spark, path)
