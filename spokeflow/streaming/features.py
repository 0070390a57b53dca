"""Streaming jobs that incrementally update feature tables.

``layout`` sets the partitioning of a new table; existing tables keep theirs. Hourly partitions suit
live streams, where each batch touches only a few hours. Daily partitions suit backfills, where
batches span whole days and would otherwise write 24 times as many files.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.catalog import WINDOW_COUNTS, Feature
from spokeflow.functions.columns import all_not_null, is_in
from spokeflow.functions.times import (
    DAY,
    HALF_HOUR,
    HOUR,
    shift_timestamp,
    window_index,
)
from spokeflow.operators import reshape, windows
from spokeflow.operators.messages import accepted, parse_messages, refused
from spokeflow.sources.event_table import open_events, open_quarantine
from spokeflow.sources.feature_table import BY_HOUR, FeatureTable
from spokeflow.sources.folders import cached, staged
from spokeflow.sources.partitioned import PartitionedTable, get_partition_column
from spokeflow.streaming.ingest import deduplicate_deliveries
from spokeflow.streaming.ledger import FeatureSumStore, PartialSumStore
from spokeflow.streaming.runner import Source, read_stream, start_foreach_batch

SLOT_COUNTS = (
    "station_id string, as_of timestamp, pickup_count bigint, dropoff_count bigint"
)
TRAILING_COUNTS = "station_id string, computed_at timestamp, pickup_count bigint, dropoff_count bigint"
TRAILING_BY_HOUR = "computed_hour"
TRAILING_BY_DAY = "computed_day"
_TRAILING_PERIODS = {TRAILING_BY_HOUR: HOUR, TRAILING_BY_DAY: DAY}


def count_closing_windows(
    spark: SparkSession,
    source: Source,
    feature_table: str,
    late_table: str,
    ledger: str,
    checkpoint: str,
    every: str | None = None,
    close_after: timedelta = 2 * HOUR,
    layout: str = BY_HOUR,
) -> StreamingQuery:
    """Maintain window counts with an allowed lateness of ``close_after`` past each window's end.

    Events ingested after their window closes go to ``late_table``; all others are counted.
    Lateness depends only on a row's own timestamps, so input may arrive in any order.
    """
    table = FeatureTable(spark, feature_table, layout)
    late_events = open_events(spark, late_table)
    table.create_if_absent()
    late_events.create_if_absent()
    sum_store = FeatureSumStore(spark, ledger, WINDOW_COUNTS)
    is_window_closed = F.col("ingested_at") >= shift_timestamp(
        windows.event_window_end(), close_after
    )
    is_late = F.col("station_id").isNotNull() & is_window_closed.eqNullSafe(True)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        late_events.append_once(batch_df.filter(is_late), load_id)
        table.merge(sum_store.add_events(batch_df.filter(~is_late), load_id))

    return start_foreach_batch(
        read_stream(spark, source, schemas.RAW_EVENTS), process_batch, checkpoint, every
    )


def upsert_window_counts(
    spark: SparkSession,
    source: Source,
    feature_table: str,
    ledger: str,
    checkpoint: str,
    every: str | None = None,
    features: Sequence[Feature] = WINDOW_COUNTS,
    layout: str = BY_HOUR,
) -> StreamingQuery:
    """Upsert totals into the feature table for the windows affected by each batch.

    Late events are always counted. Totals overwrite existing values, so replays are idempotent.
    """
    table = FeatureTable(spark, feature_table, layout)
    sum_store = FeatureSumStore(spark, ledger, features)
    table.create_if_absent()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(sum_store.add_events(batch_df, load_id))

    return start_foreach_batch(
        read_stream(spark, source, schemas.RAW_EVENTS), process_batch, checkpoint, every
    )


def count_messages(
    spark: SparkSession,
    source: Source,
    event_table: str,
    quarantine: str,
    feature_table: str,
    ledger: str,
    checkpoint: str,
    every: str | None = None,
    features: Sequence[Feature] = WINDOW_COUNTS,
    other_events: str | None = None,
    layout: str = BY_HOUR,
) -> StreamingQuery:
    """Parse and deduplicate raw messages, then update the event and feature tables.

    Events written to ``other_events`` by another ingestion path contribute to the same features.
    """
    event_sink = open_events(spark, event_table)
    quarantine_sink = open_quarantine(spark, quarantine)
    feature_sink = FeatureTable(spark, feature_table, layout)
    sum_store = FeatureSumStore(spark, ledger, features)
    for sink in (event_sink, quarantine_sink, feature_sink):
        sink.create_if_absent()
    stream_df = read_stream(spark, source, schemas.SENSOR_MESSAGES)
    if other_events:
        other_events_df = read_stream(spark, other_events, schemas.RAW_EVENTS)
        stream_df = stream_df.unionByName(other_events_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        is_message = F.col("message_id").isNotNull() if other_events else F.lit(True)
        with cached(parse_messages(batch_df.filter(is_message))) as parsed_df:
            quarantine_sink.append_once(
                deduplicate_deliveries(refused(parsed_df), quarantine_sink), load_id
            )
            with staged(
                deduplicate_deliveries(
                    accepted(parsed_df, F.current_timestamp()), event_sink
                )
            ) as new_events:
                all_events = new_events.unionByName(
                    batch_df.filter(~is_message), allowMissingColumns=True
                )
                # Record sums first: once the events are written, a replay drops them as duplicates.
                updated_totals = sum_store.add_events(all_events, load_id)
                event_sink.append_once(new_events, load_id)
        feature_sink.merge(updated_totals)

    return start_foreach_batch(stream_df, process_batch, checkpoint, every)


def count_trailing_windows(
    spark: SparkSession,
    source: Source,
    counts_table: str,
    ledger: str,
    checkpoint: str,
    every: str | None = None,
    length: timedelta = 2 * HOUR,
    layout: str = TRAILING_BY_HOUR,
) -> StreamingQuery:
    """Maintain per-station counts over trailing windows that slide every 30 minutes.

    Late events are always counted. Affected partitions are recomputed from the stored half-hour
    counts, so a replay also repairs a partial write.
    """
    layout = get_partition_column(spark, counts_table) or layout
    period = _TRAILING_PERIODS[layout]
    slots_per_partition = period // HALF_HOUR
    table = PartitionedTable(
        spark, counts_table, f"{TRAILING_COUNTS}, {layout} bigint", layout
    )
    table.create_if_absent()
    sum_store = PartialSumStore(
        spark, ledger, SLOT_COUNTS, [feature.name for feature in WINDOW_COUNTS]
    )
    slot_index = window_index("as_of", HALF_HOUR)
    offsets = range(length // HALF_HOUR)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        station_events = batch_df.filter(F.col("station_id").isNotNull())
        partial_sums = sum_store.entries(
            sum_store.record(windows.count_by_slot(station_events), load_id)
        )
        batch_slots = (
            partial_sums.filter(partial_sums.load_id == load_id)
            .agg(F.collect_set(slot_index))
            .first()[0]
        )
        partitions = {
            (slot + offset) // slots_per_partition
            for slot in batch_slots
            for offset in offsets
        }
        output_slots = {
            p * slots_per_partition + i
            for p in partitions
            for i in range(slots_per_partition)
        }
        input_slots = {slot - offset for slot in output_slots for offset in offsets}
        input_df = sum_store.entries({slot * HALF_HOUR // DAY for slot in input_slots})
        counts = windows.aggregate_sliding_counts(
            input_df.filter(is_in(slot_index, input_slots)), length
        )
        time_columns = {
            "computed_at": F.col("as_of"),
            layout: window_index("as_of", period),
        }
        with cached(
            counts.filter(is_in(slot_index, output_slots)).withColumns(time_columns)
        ) as output_df:
            table.overwrite_partitions(output_df, packed=True)

    return start_foreach_batch(
        read_stream(spark, source, schemas.RAW_EVENTS), process_batch, checkpoint, every
    )


def serve_latest_features(
    spark: SparkSession,
    source: Source,
    serving_table: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = 128,
) -> StreamingQuery:
    """Maintain a serving table of the latest feature values. Batches may arrive out of order.

    The merge keeps the latest of the existing and incoming rows, so it is idempotent. A new table
    is hash-partitioned by station into ``buckets`` buckets, with the count persisted in the
    partition column name. Each batch rewrites only the buckets for which it has newer values.
    """
    bucket_column = get_partition_column(spark, serving_table) or f"bucket_of_{buckets}"
    bucket_id = F.pmod(
        F.xxhash64("station_id"), F.lit(int(bucket_column.rpartition("_")[2]))
    ).cast("int")
    schema = f"{schemas.STAGED_FEATURES}, {bucket_column} int"
    table = PartitionedTable(spark, serving_table, schema, bucket_column)
    table.create_if_absent()

    def process_batch(batch_df: DataFrame, _: str) -> None:
        updates_df = batch_df.filter(all_not_null(schemas.FEATURE_KEY)).withColumn(
            bucket_column, bucket_id
        )

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            latest_df = reshape.get_latest_features(
                existing_df.unionByName(updates_df), tie_breakers=["batch_id"]
            )
            return latest_df.withColumn(bucket_column, bucket_id).select(
                existing_df.columns
            )

        table.recover()
        serving_df = table.read_partitions(table.partitions_of(updates_df))
        if stale_buckets := table.partitions_of(
            merge_latest(serving_df).subtract(serving_df)
        ):
            is_stale = is_in(F.col(bucket_column).cast("string"), stale_buckets)
            table.rewrite(
                stale_buckets,
                lambda existing_df: merge_latest(existing_df).filter(is_stale),
            )

    stream_df = read_stream(spark, source, schemas.STAGED_FEATURES)
    return start_foreach_batch(stream_df, process_batch, checkpoint, every)
