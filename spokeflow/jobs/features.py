"""Scheduled jobs that compute features and keep the feature table up to date."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.catalog import WINDOW_COUNTS, pickup_and_dropoff_counts
from spokeflow.functions.times import (
    DAY,
    as_utc,
    days_between,
    timestamp_literal,
    start_of_day,
    utc_date,
)
from spokeflow.operators import audit, upsert, windows
from spokeflow.operators.messages import parse_event_lines
from spokeflow.sources.feature_table import FeatureTable, MergeReport
from spokeflow.sources.folders import (
    Folder,
    ScratchFolder,
    cached,
    require_locations,
    new_run_path,
    staged,
)
from spokeflow.sources.formats import write_json, write_parquet
from spokeflow.sources.objects import read_lines
from spokeflow.sources.tables import read_table, create_single_partition_df

log = logging.getLogger(__name__)

BACKFILL_REPORT_SCHEMA = (
    "run_day date, events_read bigint, feature_rows bigint, inserted_rows bigint, "
    "updated_rows bigint"
)


@dataclass(frozen=True)
class DailyRunReport:
    """Input and output summary of a daily run. Fields for unconfigured sinks are None."""

    events_read: int
    audit_folder: str | None
    merge: MergeReport | None


@dataclass(frozen=True)
class LinesReport:
    """Counts of parsed events and skipped lines."""

    events_read: int
    lines_skipped: int


@dataclass(frozen=True)
class AuditReport:
    """The audit output folder and the maximum number of stations in any window."""

    folder: str
    stations: int


@dataclass(frozen=True)
class QueueReport:
    """The merge result for a batch queue and the output folder for rejected batches."""

    merge: MergeReport
    refused_folder: str


def run_daily_features(
    spark: SparkSession,
    event_table: str,
    run_time: datetime,
    feature_table: str | None = None,
    audit_root: str | None = None,
    days_back: int = 0,
) -> DailyRunReport:
    """Write the run day's pickup and dropoff counts to audit files, the feature table or both.

    By default, only the partition for the run's UTC date is read. Set ``days_back`` on the first
    run of a day to include events that arrived after the previous day's last run. Reruns write the
    same values.
    """
    if not (feature_table or audit_root):
        raise ValueError("give a feature table, an audit folder or both")
    run_day = as_utc(run_time).date()
    events = read_table(spark, event_table, schemas.RAW_EVENTS)
    events = events.filter(
        F.col("event_date").between(run_day - days_back * DAY, run_day)
    )
    events_read = events.count()
    log.info("Read %d events for the run of %s", events_read, run_day)

    audit_folder = new_run_path(audit_root, run_time) if audit_root else None
    with staged(windows.aggregate_tumbling_windows(events)) as counts:
        if audit_folder:
            write_json(counts, audit_folder)
        merge_report = (
            FeatureTable(spark, feature_table).merge_staged(counts)
            if feature_table
            else None
        )
    return DailyRunReport(events_read, audit_folder, merge_report)


def refresh_trailing_features(
    spark: SparkSession,
    event_table: str,
    feature_table: str,
    run_time: datetime,
    window_len: str = "5h",
    trust_event_date: bool = False,
) -> MergeReport:
    """Merge each active station's trailing pickup and dropoff counts into the feature table.

    Events may be in the wrong date partition, so by default only file statistics narrow the scan.
    If partitions are kept repaired, set ``trust_event_date`` to prune the older ones.
    """
    require_locations(event_table=event_table, feature_table=feature_table)
    features = pickup_and_dropoff_counts(window_len)
    if set(features) & set(WINDOW_COUNTS):
        raise ValueError(
            f"trailing counts over {window_len} would overwrite the tumbling counts"
        )
    events = read_table(spark, event_table, schemas.RAW_EVENTS)
    if trust_event_date:
        events = events.filter(
            F.col("event_date") >= (as_utc(run_time) - features[0].length).date()
        )
    return FeatureTable(spark, feature_table).merge(
        windows.trailing(events, features, run_time)
    )


def merge_late_events(
    spark: SparkSession, event_table: str, feature_table: str, last_run: datetime
) -> MergeReport:
    """Upsert corrections for windows that closed by ``last_run`` and then received late events."""
    events = read_table(spark, event_table, schemas.RAW_EVENTS)
    corrections = windows.find_late_event_corrections(events, last_run).drop(
        "old_value"
    )
    return FeatureTable(spark, feature_table).merge(corrections)


def features_from_json_lines(
    spark: SparkSession, source: str, output: str
) -> LinesReport:
    """Compute pickup and dropoff counts from JSON Lines event files and write them as JSON."""
    with cached(parse_event_lines(read_lines(spark, source))) as lines:
        write_json(windows.aggregate_tumbling_windows(lines.filter("is_event")), output)
        counts = lines.agg(
            F.count_if(lines.is_event), F.count_if(~lines.is_event)
        ).first()
    log.info("Read %d events and skipped %d lines", *counts)
    return LinesReport(*counts)


def audit_windows(
    spark: SparkSession, event_table: str, audit_root: str, run_time: datetime
) -> AuditReport:
    """Write every window's counts as JSON arrays into a new run folder."""
    events = read_table(spark, event_table, schemas.RAW_EVENTS)
    audit_folder = new_run_path(audit_root, run_time)
    with staged(windows.aggregate_tumbling_windows(events)) as counts:
        max_stations = audit.max_rows_per_window(counts)
        audit.serialize_batch_lines(counts, max_stations).write.text(audit_folder)
    return AuditReport(audit_folder, max_stations)


def audit_daily_runs(
    spark: SparkSession,
    event_table: str,
    audit_root: str,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write each daily run's counts as JSON arrays and report those overwritten by later runs.

    Each daily run aggregates one ``event_date`` partition and gets its own new run folder. All
    days, or those in the given range, are aggregated in one pass. The report is computed from the
    written files.
    """
    event_date = F.col("event_date")
    in_range = (event_date >= (first_day or event_date)) & (
        event_date <= (last_day or event_date)
    )
    events = read_table(spark, event_table, schemas.RAW_EVENTS).filter(in_range)
    staging_folder = ScratchFolder(Folder(spark, audit_root), "_writing")
    run_folders = []
    with staged(
        windows.aggregate_tumbling_windows(
            events.withColumn("run_day", event_date), by=["run_day"]
        )
    ) as counts:
        lines = audit.serialize_batch_lines(counts, audit.max_rows_per_window(counts))
        lines.write.partitionBy("run_day").text(staging_folder.path)
    for folder in staging_folder.children():
        if folder.name.startswith("run_day="):
            run_folders.append(Folder(spark, new_run_path(audit_root, run_time)))
            run_folders[-1].make()
            folder.move_to(run_folders[-1] / folder.name)
    staging_folder.remove()

    reader = spark.read.schema("line string").option("recursiveFileLookup", True)
    audit_lines = reader.text([run_folder.path for run_folder in run_folders])
    run_day = F.regexp_extract(
        "_metadata.file_path", "/run_day=([^/]+)/[^/]+$", 1
    ).cast("date")
    return audit.overwritten_counts(audit_lines.withColumn("run_day", run_day))


def merge_batches(
    spark: SparkSession,
    batches: str,
    feature_table: str,
    refused_root: str,
    run_time: datetime,
) -> QueueReport:
    """Upsert a queue of staged batches, quarantining those with duplicate keys.

    Equivalent to merging the batches sequentially, but rewrites the table only once.
    """
    queued_batches = read_table(spark, batches, schemas.STAGED_FEATURES)
    quarantine_folder = new_run_path(refused_root, run_time)
    with staged(upsert.refused_batches(queued_batches)) as rejected_batches:
        flagged_batches = upsert.flag_rejected_batches(queued_batches, rejected_batches)
        write_parquet(
            flagged_batches.filter("refused").drop("refused"), quarantine_folder
        )
        updates = upsert.collapse_batch_updates(
            flagged_batches.filter(~F.col("refused"))
        )
        return QueueReport(
            FeatureTable(spark, feature_table).merge(updates), quarantine_folder
        )


def backfill_features(
    spark: SparkSession,
    event_table: str,
    feature_table: str,
    progress: str,
    first_day: date,
    last_day: date,
    days_per_step: int = 31,
    trust_event_date: bool = False,
) -> DataFrame:
    """Backfill the feature table for a date range and return per-day merge statistics.

    After each step is merged, its report is appended to ``progress`` as a checkpoint. An incomplete
    run of the same range resumes from there, while a completed one starts over. Retrying an
    interrupted step is idempotent, but rows it had already inserted are reported as updated. With
    ``trust_event_date``, each step reads only the partitions for its own days.
    """
    if last_day < first_day:
        raise ValueError("the last day lies before the first")
    events = read_table(spark, event_table, schemas.RAW_EVENTS)
    table = FeatureTable(spark, feature_table)
    runs_root = Folder(spark, progress) / f"{first_day}_{last_day}"
    run_folder, pending_days = _resume_or_create_run(
        runs_root, days_between(first_day, last_day)
    )
    for start in range(0, len(pending_days), days_per_step):
        days = pending_days[start : start + days_per_step]
        candidate_events = (
            events.filter(F.col("event_date").isin(days))
            if trust_event_date
            else events
        )
        report_rows = _backfill_days(candidate_events, table, days)
        create_single_partition_df(
            spark, report_rows, BACKFILL_REPORT_SCHEMA
        ).write.mode("append").parquet(run_folder.path)
    return read_table(spark, run_folder.path, BACKFILL_REPORT_SCHEMA)


def _resume_or_create_run(
    runs_root: Folder, days: list[date]
) -> tuple[Folder, list[date]]:
    """Return the folder and pending days of the latest run if incomplete, else of a new run."""
    previous_runs = runs_root.children()
    for run_folder in previous_runs[-1:]:
        completed_days = {
            row.run_day
            for row in read_table(
                runs_root.spark, run_folder.path, BACKFILL_REPORT_SCHEMA
            ).collect()
        }
        if pending_days := [day for day in days if day not in completed_days]:
            return run_folder, pending_days
    return (
        runs_root / f"{int(previous_runs[-1].name) + 1 if previous_runs else 0:06}",
        days,
    )


def _backfill_days(
    events: DataFrame, table: FeatureTable, days: list[date]
) -> list[dict]:
    """Recompute and merge window counts for the given days, returning one report row per day."""
    ts = F.col("ts_iso")
    in_range = (ts >= timestamp_literal(start_of_day(days[0]))) & (
        ts < timestamp_literal(start_of_day(days[-1]) + DAY)
    )
    events = events.filter(
        in_range & utc_date(ts).isin(days) & F.col("station_id").isNotNull()
    )
    event_counts = dict(events.groupBy(utc_date(ts)).count().collect())
    merge_reports = table.merge(windows.aggregate_tumbling_windows(events)).by_day
    reports_by_day = {day: merge_reports.get(str(day), MergeReport()) for day in days}
    return [
        {
            "run_day": day,
            "events_read": event_counts.get(day, 0),
            "feature_rows": report.staged_rows,
            "inserted_rows": report.inserted_rows,
            "updated_rows": report.updated_rows,
        }
        for day, report in reports_by_day.items()
    ]
