"""Queries that compute features and training sets from events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.catalog import (
    AVG_DELTA_PICKUP,
    INFLOW_VELOCITY,
    IS_PEAK_STATION,
    WINDOW_COUNTS,
    pickup_and_dropoff_counts,
)
from spokeflow.jobs.features import audit_daily_runs, audit_windows
from spokeflow.operators import audit, labels, reshape, windows
from spokeflow.plans.defaults import (
    FIRST_EXAMPLE_TIME,
    LAST_EXAMPLE_TIME,
    PREVIOUS_RUN_TIME,
    RUN_TIME,
)
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, table_path


def tumbling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's pickups per half hour and dropoffs per hour, over all history."""
    return windows.aggregate_tumbling_windows(load_table(spark, data_dir, "raw_events"))


def inflow_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's dropoffs per minute in 15-minute windows."""
    return windows.aggregate_tumbling_windows(
        load_table(spark, data_dir, "raw_events"), [INFLOW_VELOCITY]
    )


def trailing_counts_wide(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    window_len: str = "2h",
) -> DataFrame:
    """Return one row per recently active station with its trailing pickup and dropoff counts."""
    features = pickup_and_dropoff_counts(window_len)
    wide = windows.aggregate_trailing_wide(
        load_table(spark, data_dir, "raw_events"), features, run_time
    )
    return wide.toDF(
        "station_id", *(feature.name for feature in features), "computed_at"
    )


def avg_delta_pickup(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each station's mean number of bikes per pickup over the last 24 hours."""
    pickups = load_table(spark, data_dir, "raw_events").filter(
        AVG_DELTA_PICKUP.matches_event()
    )
    return windows.trailing(pickups, [AVG_DELTA_PICKUP], run_time)


def is_peak_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for each station in the station table and flag those above their city's mean."""
    counts = windows.count_by_station(load_table(spark, data_dir, "raw_events"))
    flagged = windows.flag_peak_stations(
        counts, load_table(spark, data_dir, "stations")
    )
    value = F.col(IS_PEAK_STATION.column).alias("value")
    return flagged.select(
        "station_id", "city_id", "event_count", *IS_PEAK_STATION.labels(), value
    )


def feature_catalog_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute all trailing features for the station table as of ``run_time``, as tall rows."""
    events = load_table(spark, data_dir, "raw_events")
    return windows.compute_catalog_snapshot(
        events, load_table(spark, data_dir, "stations"), run_time
    )


def backfill_trailing_features(
    spark: SparkSession, data_dir: str, window_len: str = "5h"
) -> DataFrame:
    """Backfill the trailing counts for every past half-hourly run, using only events before it."""
    features = pickup_and_dropoff_counts(window_len)
    slot_counts = windows.count_by_slot(load_table(spark, data_dir, "raw_events"))
    window_counts = windows.aggregate_sliding_counts(slot_counts, features[0].length)
    wide = window_counts.withColumnsRenamed(
        {feature.name: feature.column for feature in features}
    )
    return reshape.to_tall(wide, features)


def late_event_repair(
    spark: SparkSession, data_dir: str, last_run: datetime = PREVIOUS_RUN_TIME
) -> DataFrame:
    """Return old and new counts for closed windows changed by late events since the last run."""
    return windows.find_late_event_corrections(
        load_table(spark, data_dir, "raw_events"), last_run
    )


def audit_window_batches(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each window's counts to JSON audit files in batches and read the batches back."""
    events_path = table_path(data_dir, "raw_events")
    audit_output = audit_windows(
        spark, events_path, new_workspace_path(spark, "audit"), run_time
    )
    return audit.parse_batch_lines(
        spark.read.text(audit_output.folder).toDF("line"), audit_output.stations
    )


def daily_audit_trail(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Summarize each daily run's audit files per window, and how much later runs overwrite."""
    events_path = table_path(data_dir, "raw_events")
    return audit_daily_runs(
        spark, events_path, new_workspace_path(spark, "audit"), run_time
    )


def hourly_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction target: the net change in bikes per station and hour."""
    return labels.hourly_net_change(load_table(spark, data_dir, "raw_events"))


def training_set_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each hourly label to the stored counts valid at the start of its hour."""
    hourly_labels = hourly_net_change(spark, data_dir).withColumnRenamed(
        "hour_start", "label_ts"
    )
    return labels.attach_features_asof(
        hourly_labels.select("station_id", "label_ts", "net_change"),
        load_table(spark, data_dir, "station_features"),
        (*WINDOW_COUNTS, *pickup_and_dropoff_counts("5h")),
    )


def hourly_training_set(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_EXAMPLE_TIME,
    last: datetime = LAST_EXAMPLE_TIME,
) -> DataFrame:
    """Return point-in-time counts and the next three hourly net changes per station and hour."""
    events = load_table(spark, data_dir, "raw_events")
    return labels.hourly_examples(
        events, load_table(spark, data_dir, "stations"), first, last
    )
