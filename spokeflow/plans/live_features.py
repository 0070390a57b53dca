"""Queries that run the feature streams.

Each query replays its source table in two batches, restarting the stream between them. A batch
spans whole days, so the output tables are partitioned by day.
"""

from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas
from spokeflow.plans.working_copies import copy_feature_table, read_stored_features
from spokeflow.sources.feature_table import BY_DAY
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, read_table
from spokeflow.streaming import features as streams
from spokeflow.streaming.replay import replay, split_in_half


def stream_tumbling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream window counts with two hours of allowed lateness, storing later events separately."""
    workspace = new_workspace_path(spark, "closing-windows")
    replay(
        _load_event_deliveries(spark, data_dir),
        streams.count_closing_windows,
        feature_table=f"{workspace}/features",
        late_table=f"{workspace}/late",
        ledger=f"{workspace}/ledger",
        layout=BY_DAY,
    )
    return read_stored_features(spark, f"{workspace}/features")


def stream_upsert_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after streaming upserts of window counts, including late events."""
    features_path = copy_feature_table(spark, data_dir, BY_DAY)
    ledger_path = new_workspace_path(spark, "ledger")
    batches = _load_event_deliveries(spark, data_dir)
    replay(
        batches,
        streams.upsert_window_counts,
        feature_table=features_path,
        ledger=ledger_path,
    )
    return read_stored_features(spark, features_path)


def stream_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-station counts over a two-hour window that slides every 30 minutes."""
    counts_path = new_workspace_path(spark, "trailing-counts")
    replay(
        _load_event_deliveries(spark, data_dir),
        streams.count_trailing_windows,
        counts_table=counts_path,
        ledger=new_workspace_path(spark, "ledger"),
        layout=streams.TRAILING_BY_DAY,
    )
    return read_table(spark, counts_path, streams.TRAILING_COUNTS).drop(
        streams.TRAILING_BY_DAY
    )


def stream_messages_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw messages and compute window counts in a single stream."""
    workspace = new_workspace_path(spark, "message-counts")
    replay(
        split_in_half(load_table(spark, data_dir, "sensor_messages"), "publish_time"),
        streams.count_messages,
        event_table=f"{workspace}/events",
        quarantine=f"{workspace}/quarantine",
        feature_table=f"{workspace}/features",
        ledger=f"{workspace}/ledger",
        layout=BY_DAY,
    )
    return read_stored_features(spark, f"{workspace}/features")


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged batches into the serving table and return the latest feature values."""
    serving_path = new_workspace_path(spark, "serving")
    batches = split_in_half(load_table(spark, data_dir, "staged_features"), "batch_id")
    replay(batches, streams.serve_latest_features, serving_table=serving_path)
    latest_features = read_table(spark, serving_path, schemas.STAGED_FEATURES)
    return latest_features.select(*schemas.FEATURE_COLUMNS, "batch_id")


def _load_event_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_in_half(load_table(spark, data_dir, "raw_events"), "ingested_at")
