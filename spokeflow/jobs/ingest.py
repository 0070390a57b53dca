"""Batch ingestion: load push envelopes, quarantine invalid messages and rebuild the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.operators.messages import (
    accepted,
    parse_envelopes,
    parse_messages,
    refused,
)
from spokeflow.sources.event_table import open_events, open_quarantine
from spokeflow.sources.folders import cached, require_locations
from spokeflow.sources.tables import compute_load_id, read_table


def ingest_envelopes(
    spark: SparkSession,
    envelopes: str,
    event_table: str,
    quarantine: str,
    run_id: str | None = None,
) -> None:
    """Decode push envelopes, append valid events and quarantine the rest with a rejection reason.

    The load is idempotent: a rerun with the same ``run_id`` (by default derived from the input
    files) appends only what an earlier attempt did not write.
    """
    require_locations(
        envelopes=envelopes, event_table=event_table, quarantine=quarantine
    )
    parsed_df = parse_envelopes(read_table(spark, envelopes, schemas.PUSH_ENVELOPES))
    timestamped_df = parsed_df.withColumn("ingested_at", F.current_timestamp())
    _write_events_and_quarantine(
        timestamped_df,
        event_table,
        quarantine,
        run_id or compute_load_id(spark, envelopes),
    )


def quarantine_messages(spark: SparkSession, messages: str, quarantine: str) -> None:
    """Idempotently append invalid messages, including their bodies, to the quarantine table."""
    parsed_df = parse_messages(read_table(spark, messages, schemas.SENSOR_MESSAGES))
    open_quarantine(spark, quarantine).append_once(
        refused(parsed_df), compute_load_id(spark, messages)
    )


def rebuild_event_table(
    spark: SparkSession,
    messages: str,
    envelopes: str,
    event_table: str,
    quarantine: str,
) -> None:
    """Build a new event table from both message archives.

    Messages are deduplicated, event dates are derived from their timestamps, and ``ingested_at``
    is set to the publish time. An interrupted rebuild is safe to rerun.
    """
    table = open_events(spark, event_table)
    load_id = f"rebuild-{compute_load_id(spark, messages, envelopes)}"
    if table.partitions() and not table.has_begun(load_id):
        raise ValueError(
            f"{event_table} holds events already; rebuild into a new location"
        )
    messages_df = parse_messages(
        read_table(spark, messages, schemas.SENSOR_MESSAGES), derive_day=True
    )
    envelopes_df = parse_envelopes(read_table(spark, envelopes, schemas.PUSH_ENVELOPES))
    # Redeliveries are exact duplicates. Deduplicate after parsing to avoid shuffling the larger raw bodies.
    parsed_df = messages_df.unionByName(envelopes_df).distinct()
    _write_events_and_quarantine(
        parsed_df.withColumn("ingested_at", parsed_df.publish_time),
        event_table,
        quarantine,
        load_id,
    )


def _write_events_and_quarantine(
    parsed_df: DataFrame, event_table: str, quarantine: str, load_id: str
) -> None:
    spark = parsed_df.sparkSession
    with cached(parsed_df) as cached_df:
        open_quarantine(spark, quarantine).append_once(refused(cached_df), load_id)
        open_events(spark, event_table).append_once(
            accepted(cached_df, cached_df.ingested_at), load_id
        )
