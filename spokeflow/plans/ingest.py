"""Queries that parse sensor messages into events."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import timestamp_literal
from spokeflow.jobs import ingest as jobs
from spokeflow.operators.messages import (
    REQUIRED_FIELDS,
    parse_envelopes,
    parse_messages,
)
from spokeflow.operators.quality import count_delivery_outcomes
from spokeflow.plans.defaults import MAINTENANCE_TIME
from spokeflow.schemas import EVENT_COLUMNS
from spokeflow.sources.event_table import (
    open_events,
    open_message_archive,
    open_quarantine,
)
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, table_path
from spokeflow.streaming.ingest import drop_redeliveries, ingest_messages
from spokeflow.streaming.replay import write_delivery, replay, split_at, split_in_half
from spokeflow.streaming.runner import finish


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingest on the sensor messages and return the event table."""
    workspace = new_workspace_path(spark, "stream-ingest")
    source_path = table_path(data_dir, "sensor_messages")
    finish(
        ingest_messages(
            spark,
            source_path,
            f"{workspace}/events",
            f"{workspace}/quarantine",
            f"{workspace}/state",
        )
    )
    return (
        open_events(spark, f"{workspace}/events")
        .read()
        .select(*REQUIRED_FIELDS, "event_date")
    )


def stream_ingest_drain_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = MAINTENANCE_TIME
) -> DataFrame:
    """Count the writes per message after draining and restarting the ingest stream twice."""
    workspace = new_workspace_path(spark, "drain-resume")
    input_path = f"{workspace}/inbox"
    events_path = f"{workspace}/events"
    quarantine_path = f"{workspace}/quarantine"
    start_ingest = partial(
        ingest_messages,
        spark,
        input_path,
        events_path,
        quarantine_path,
        f"{workspace}/state",
    )
    messages = load_table(spark, data_dir, "sensor_messages")
    for batch in split_at(
        messages, messages.publish_time, [timestamp_literal(stop_at)]
    ):
        write_delivery(batch, input_path)
        finish(start_ingest())
    finish(start_ingest())

    accepted = open_events(spark, events_path).read().select("message_id")
    quarantined = (
        open_quarantine(spark, quarantine_path).read().select("message_id", "reason")
    )
    outcomes = accepted.unionByName(quarantined, allowMissingColumns=True)
    return outcomes.groupBy("message_id").agg(
        F.count_if(F.col("reason").isNull()).alias("stored"),
        F.count("reason").alias("quarantined"),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages in a stream and return the message archive."""
    archive_path = new_workspace_path(spark, "message-archive")
    batches = split_in_half(
        load_table(spark, data_dir, "sensor_messages"), "publish_time"
    )
    replay(batches, drop_redeliveries, archive=archive_path)
    archived = open_message_archive(spark, archive_path).read()
    return archived.select(
        "message_id", "publish_time", F.octet_length("body").alias("body_bytes")
    )


def push_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run push ingest on the base64 envelopes and return the event table."""
    workspace = new_workspace_path(spark, "push-ingest")
    envelopes_path = table_path(data_dir, "push_envelopes")
    jobs.ingest_envelopes(
        spark, envelopes_path, f"{workspace}/events", f"{workspace}/quarantine"
    )
    return open_events(spark, f"{workspace}/events").read().select(*REQUIRED_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor messages rejected by ingest, each with its first validation error."""
    quarantine_path = new_workspace_path(spark, "quarantine")
    jobs.quarantine_messages(
        spark, table_path(data_dir, "sensor_messages"), quarantine_path
    )
    return (
        open_quarantine(spark, quarantine_path)
        .read()
        .select("message_id", "publish_time", "reason")
    )


def unify_ingest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a single event table from both message archives, deduplicating messages."""
    workspace = new_workspace_path(spark, "rebuild-events")
    archive_paths = [
        table_path(data_dir, name) for name in ("sensor_messages", "push_envelopes")
    ]
    jobs.rebuild_event_table(
        spark, *archive_paths, f"{workspace}/events", f"{workspace}/quarantine"
    )
    events = open_events(spark, f"{workspace}/events").read()
    return events.select("source", "message_id", *EVENT_COLUMNS)


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and redelivered messages by ingest path, day and reason."""
    stream_messages = parse_messages(load_table(spark, data_dir, "sensor_messages"))
    push_messages = parse_envelopes(load_table(spark, data_dir, "push_envelopes"))
    return count_delivery_outcomes(stream_messages.unionByName(push_messages))
