"""Streaming ingestion of sensor messages and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.functions.numbers import parse_integer
from spokeflow.functions.text import csv_fields, csv_records
from spokeflow.functions.times import utc_date
from spokeflow.operators.messages import (
    accepted,
    parse_messages,
    refused,
    with_publish_date,
)
from spokeflow.sources.event_table import (
    open_events,
    open_message_archive,
    open_quarantine,
)
from spokeflow.sources.folders import cached
from spokeflow.sources.objects import object_name
from spokeflow.sources.partitioned import PartitionedTable
from spokeflow.streaming.runner import (
    BYTES_PER_BATCH,
    Source,
    read_stream,
    start_foreach_batch,
)

WHOLE_FILES = "path string, modificationTime timestamp, length bigint, content binary"
CSV_HEADER = ("id", "label", "created_at")
CSV_FIELDS = "id string, label string, created_at string, malformed string"
CSV_RECORDS = (
    "object_name string, id bigint, label string, created_at string, delivery_date date"
)
CSV_QUARANTINED = f"object_name string, {CSV_FIELDS}, reason string, delivery_date date"


def ingest_messages(
    spark: SparkSession,
    source: Source,
    event_table: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid sensor messages to the event table and quarantine invalid ones.

    Each delivery is written exactly once to one of the tables. Redeliveries are not deduplicated.
    """
    event_sink = open_events(spark, event_table)
    quarantine_sink = open_quarantine(spark, quarantine)
    event_sink.create_if_absent()
    quarantine_sink.create_if_absent()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(parse_messages(batch_df)) as parsed_df:
            event_sink.append_once(accepted(parsed_df, F.current_timestamp()), load_id)
            quarantine_sink.append_once(refused(parsed_df), load_id)

    messages = read_stream(spark, source, schemas.SENSOR_MESSAGES)
    return start_foreach_batch(messages, process_batch, checkpoint, every)


def drop_redeliveries(
    spark: SparkSession,
    source: Source,
    archive: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append messages to an archive, dropping duplicates no matter how late they arrive."""
    table = open_message_archive(spark, archive)
    table.create_if_absent()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append_once(
            deduplicate_deliveries(with_publish_date(batch_df), table), load_id
        )

    messages = read_stream(spark, source, schemas.SENSOR_MESSAGES)
    return start_foreach_batch(messages, process_batch, checkpoint, every)


def deduplicate_deliveries(messages: DataFrame, table: PartitionedTable) -> DataFrame:
    """Deduplicate messages and drop those already in ``table``.

    A redelivery is a copy, so it maps to the same partition as the original. Anti-joining against
    that partition avoids a state store that would have to retain every ID indefinitely.
    """
    key_columns = [
        name for name in ("source", "message_id") if name in messages.columns
    ]
    existing_df = table.read_around(messages, "message_id")
    return messages.dropDuplicates(key_columns).join(
        existing_df, key_columns, "left_anti"
    )


def load_csv_deliveries(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load each delivered CSV file of ``id,label,created_at`` once.

    A record with another number of fields, or whose id is no integer, is quarantined with its
    file's name. A file is read whole, so it must fit in a task's memory.
    """
    record_sink = PartitionedTable(spark, table, CSV_RECORDS, "delivery_date")
    quarantine_sink = PartitionedTable(
        spark, quarantine, CSV_QUARANTINED, "delivery_date"
    )
    record_sink.create_if_absent()
    quarantine_sink.create_if_absent()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(_validate_csv_records(batch_df)) as validated_df:
            record_sink.append_once(
                validated_df.filter(F.col("reason").isNull()), load_id
            )
            quarantine_sink.append_once(
                validated_df.filter(F.col("reason").isNotNull()), load_id
            )

    # Spark's CSV reader cannot handle both LF and CRLF line endings while preserving a quoted CR.
    reader = spark.readStream.format("binaryFile").schema(WHOLE_FILES)
    reader = reader.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=BYTES_PER_BATCH,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )
    delivery_date = utc_date("modificationTime").alias("delivery_date")
    files = reader.load(source).select(
        "content", object_name(spark, source), delivery_date
    )
    return start_foreach_batch(files, process_batch, checkpoint, every)


def _validate_csv_records(files: DataFrame) -> DataFrame:
    """Parse CSV records, skipping headers, and set a rejection ``reason`` on invalid ones."""
    records = F.posexplode(csv_records(F.col("content").cast("string"))).alias(
        "number", "record"
    )
    records_df = files.select("object_name", "delivery_date", records).filter(
        "number > 0"
    )
    parsed_df = records_df.withColumn("fields", csv_fields(F.col("record")))
    fields = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(CSV_HEADER)
    }
    is_malformed = F.size("fields") != len(CSV_HEADER)
    reason = F.when(is_malformed, "field_count").when(
        parse_integer(fields["id"]).isNull(), "id"
    )
    error_columns = {
        "malformed": F.when(is_malformed, F.col("record")),
        "reason": reason,
    }
    return parsed_df.withColumns(fields | error_columns).drop(
        "number", "record", "fields"
    )
