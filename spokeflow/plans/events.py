"""Queries that partition, inspect and monitor the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.jobs import layout
from spokeflow.operators import quality
from spokeflow.operators.joins import join_dimension
from spokeflow.operators.stock import compute_daily_stock_needs
from spokeflow.plans.working_copies import copy_event_table, copy_events_as_ingested
from spokeflow.schemas import EVENT_COLUMNS
from spokeflow.sources.event_table import open_events
from spokeflow.sources.tables import load_table


def layout_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the event table by day and return each partition's row count and time range."""
    return quality.count_events_per_day(
        open_events(spark, copy_event_table(spark, data_dir)).read()
    )


def repair_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced events to the correct date partition and report the changes per partition."""
    return layout.repair_event_partitions(spark, copy_event_table(spark, data_dir))


def compact_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with their partition's file counts before and after compaction."""
    events_path = copy_events_as_ingested(spark, data_dir)
    date_hash = F.xxhash64("event_date")
    file_counts = (
        layout.compact_events(spark, events_path)
        .withColumn("day", date_hash)
        .drop("event_date")
    )
    events = (
        open_events(spark, events_path).read().select(*EVENT_COLUMNS, "ingested_at")
    )
    return join_dimension(
        events.withColumn("day", date_hash), file_counts, ["day"]
    ).drop("day")


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks that each station needed at the start of each day."""
    events, stations = (
        load_table(spark, data_dir, name) for name in ("raw_events", "stations")
    )
    return compute_daily_stock_needs(events, stations)


def recent_events(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` events."""
    return quality.get_latest_events(load_table(spark, data_dir, "raw_events"), count)


def preview_events(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary events as a preview."""
    return load_table(spark, data_dir, "raw_events").select(*EVENT_COLUMNS).limit(count)


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs, distinguishing redeliveries from ID reuse."""
    return quality.find_id_conflicts(load_table(spark, data_dir, "raw_events"))


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency per city and day."""
    return quality.compute_ingest_latency(load_table(spark, data_dir, "raw_events"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting stations and received events, per day and overall."""
    return quality.estimate_coverage(load_table(spark, data_dir, "raw_events"))
