"""Working copies of input tables, for queries whose jobs modify a table in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import HOUR, window_index
from spokeflow.jobs import layout
from spokeflow.schemas import FEATURE_COLUMNS
from spokeflow.sources.feature_table import BY_HOUR, FeatureTable
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, table_path


def copy_event_table(spark: SparkSession, data_dir: str) -> str:
    """Copy the events to a new table partitioned by day, and return its path."""
    output_path = new_workspace_path(spark, "events")
    layout.load_events(spark, table_path(data_dir, "raw_events"), output_path)
    return output_path


def copy_events_as_ingested(spark: SparkSession, data_dir: str) -> str:
    """Like ``copy_event_table``, but write separate files for each ingestion hour."""
    output_path = new_workspace_path(spark, "events")
    events_df = load_table(spark, data_dir, "raw_events")
    ingest_hour = window_index("ingested_at", HOUR)
    hours = events_df.agg(F.collect_set(ingest_hour)).first()[0] or [0]
    partition_id = F.array_position(F.lit(hours), ingest_hour).cast("int")
    events_df.repartitionById(len(hours), partition_id).write.partitionBy(
        "event_date"
    ).parquet(output_path)
    return output_path


def copy_feature_table(
    spark: SparkSession, data_dir: str, partition_by: str = BY_HOUR
) -> str:
    """Copy the features to a new table that supports upserts, and return its path."""
    table = FeatureTable(spark, new_workspace_path(spark, "features"), partition_by)
    table.append(load_table(spark, data_dir, "station_features"))
    return table.folder.path


def read_stored_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the key and value columns of a feature table."""
    return FeatureTable(spark, path).read().select(*FEATURE_COLUMNS)
