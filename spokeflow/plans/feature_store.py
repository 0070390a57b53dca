"""Queries that merge into, cluster and read the feature table.

Queries that merge whole days or only insert use a copy partitioned by day; other merges use a
copy partitioned by hour.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokeflow.catalog import STORED_FEATURES, pickup_and_dropoff_counts
from spokeflow.jobs import layout
from spokeflow.jobs import features as jobs
from spokeflow.operators import quality, reshape, upsert
from spokeflow.plans.defaults import FIRST_DAY, LAST_DAY, PREVIOUS_RUN_TIME, RUN_TIME
from spokeflow.plans.working_copies import copy_feature_table, read_stored_features
from spokeflow.sources.feature_table import BY_DAY, BY_EVENT_DATE, FeatureTable
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, table_path


def daily_feature_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the scheduled job to upsert one day's window counts and return the feature table."""
    events_path = table_path(data_dir, "raw_events")
    features_path = copy_feature_table(spark, data_dir, BY_DAY)
    jobs.run_daily_features(
        spark, events_path, run_time, features_path, new_workspace_path(spark, "audit")
    )
    return read_stored_features(spark, features_path)


def refresh_trailing_features(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the five-hour trailing counts once and return the feature table."""
    features_path = copy_feature_table(spark, data_dir, BY_DAY)
    jobs.refresh_trailing_features(
        spark, table_path(data_dir, "raw_events"), features_path, run_time
    )
    return read_stored_features(spark, features_path)


def merge_staged_features(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge all staged batches that have no duplicate keys and return the feature table."""
    batches_path = table_path(data_dir, "staged_features")
    features_path = copy_feature_table(spark, data_dir, BY_DAY)
    jobs.merge_batches(
        spark,
        batches_path,
        features_path,
        new_workspace_path(spark, "refused-batches"),
        run_time,
    )
    return read_stored_features(spark, features_path)


def merge_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's staged rows and the rows its merge would insert and update."""
    batches = load_table(spark, data_dir, "staged_features")
    return upsert.compute_batch_merge_counts(
        batches, load_table(spark, data_dir, "station_features")
    )


def backfill_tumbling_features(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill the feature table's window counts for a date range and report changes per day."""
    events_path = table_path(data_dir, "raw_events")
    features_path = copy_feature_table(spark, data_dir, BY_DAY)
    progress_path = new_workspace_path(spark, "backfill-progress")
    return jobs.backfill_features(
        spark, events_path, features_path, progress_path, first_day, last_day
    )


def merge_late_events(
    spark: SparkSession, data_dir: str, last_run: datetime = PREVIOUS_RUN_TIME
) -> DataFrame:
    """Correct the closed windows affected by late events and return the feature table."""
    features_path = copy_feature_table(spark, data_dir)
    jobs.merge_late_events(
        spark, table_path(data_dir, "raw_events"), features_path, last_run
    )
    return read_stored_features(spark, features_path)


def layout_features_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table clustered by day, city and station, with those columns populated."""
    output_path = new_workspace_path(spark, "clustered-features")
    source_paths = [
        table_path(data_dir, name) for name in ("station_features", "stations")
    ]
    layout.cluster_features(spark, *source_paths, output_path)
    return FeatureTable(spark, output_path, BY_EVENT_DATE).read()


def feature_lookup(
    spark: SparkSession,
    data_dir: str,
    station_id: str = "dk-hub",
    window_len: str = "2h",
) -> DataFrame:
    """Return all stored features for one station and window length."""
    stored = load_table(spark, data_dir, "station_features")
    return reshape.select_series(stored, station_id, window_len)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each station, feature and window length."""
    return reshape.get_latest_features(load_table(spark, data_dir, "station_features"))


def pivot_latest_features(
    spark: SparkSession, data_dir: str, window_len: str = "2h"
) -> DataFrame:
    """Pivot the latest pickup and dropoff counts into one row per station, as model input."""
    feature_names = [feature.name for feature in pickup_and_dropoff_counts(window_len)]
    return reshape.get_latest_features_wide(
        load_table(spark, data_dir, "station_features"), window_len, feature_names
    )


def wide_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full feature table into one row per station and timestamp, for training."""
    return reshape.to_wide(
        load_table(spark, data_dir, "station_features"), STORED_FEATURES
    )


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature table, newest first."""
    return reshape.rank_by_recency(load_table(spark, data_dir, "station_features"))


def reconcile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored window counts against the events and return the mismatches."""
    events = load_table(spark, data_dir, "raw_events")
    return quality.reconcile_window_counts(
        events, load_table(spark, data_dir, "station_features")
    )


def feature_freshness(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    window_len: str = "5h",
) -> DataFrame:
    """Count stations with fresh, stale or missing values, per city and trailing count feature."""
    stored, stations = (
        load_table(spark, data_dir, name) for name in ("station_features", "stations")
    )
    return quality.compute_freshness(
        stored, stations, pickup_and_dropoff_counts(window_len), run_time
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of each stored feature for drift monitoring."""
    return quality.compute_feature_quantiles(
        load_table(spark, data_dir, "station_features")
    )
