"""Ingestion output tables: events, quarantined messages and archived messages."""

from pyspark.sql import SparkSession

from spokeflow import schemas
from spokeflow.sources.partitioned import PartitionedTable

STORED_EVENTS = f"{schemas.RAW_EVENTS}, source string, message_id bigint"
QUARANTINED_MESSAGES = (
    f"source string, {schemas.SENSOR_MESSAGES}, reason string, publish_date date"
)
ARCHIVED_MESSAGES = f"{schemas.SENSOR_MESSAGES}, publish_date date"


def open_events(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the event table, partitioned by ``event_date``.

    Ingested events also reference their source message.
    """
    return PartitionedTable(spark, path, STORED_EVENTS, "event_date")


def open_quarantine(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the quarantine table, partitioned by ``publish_date``.

    Each row holds the original message body and the rejection reason.
    """
    return PartitionedTable(spark, path, QUARANTINED_MESSAGES, "publish_date")


def open_message_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the raw message archive, partitioned by ``publish_date``."""
    return PartitionedTable(spark, path, ARCHIVED_MESSAGES, "publish_date")
