"""Jobs that load, cluster, compact and repair date-partitioned tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.times import utc_date
from spokeflow.operators.joins import join_dimension
from spokeflow.sources.event_table import open_events
from spokeflow.sources.feature_table import BY_DAY, BY_EVENT_DATE, BY_HOUR, FeatureTable
from spokeflow.sources.folders import materialize
from spokeflow.sources.partitioned import ROWS_PER_FILE
from spokeflow.sources.tables import compute_load_id, read_table


def load_events(spark: SparkSession, source: str, event_table: str) -> None:
    """Idempotently append events, unchanged, to a table partitioned by ``event_date``."""
    events = read_table(spark, source, schemas.RAW_EVENTS)
    open_events(spark, event_table).append_once(events, compute_load_id(spark, source))


def load_features(
    spark: SparkSession, source: str, feature_table: str, by_day: bool = False
) -> None:
    """Idempotently append feature rows, unchanged, to a table that supports upserts.

    A new table is partitioned by hour, or by day if ``by_day`` is set, giving fewer, larger files.
    """
    table = FeatureTable(spark, feature_table, BY_DAY if by_day else BY_HOUR)
    features = read_table(spark, source, schemas.STATION_FEATURES)
    table.append_once(features, compute_load_id(spark, source))


def cluster_features(
    spark: SparkSession, source: str, stations: str, feature_table: str
) -> None:
    """Write a new feature table partitioned by ``event_date`` and clustered by city and station.

    The date is derived from ``as_of``, and a null ``city_id`` is filled from the stations table.
    """
    table = FeatureTable(spark, feature_table, BY_EVENT_DATE)
    if table.folder.children():
        raise ValueError(
            f"{feature_table} is not empty; lay the table out in a new location"
        )
    city_lookup = read_table(spark, stations, schemas.STATIONS).select(
        "station_id", F.col("city_id").alias("listed_city")
    )
    features = join_dimension(
        read_table(spark, source, schemas.STATION_FEATURES), city_lookup, ["station_id"]
    )
    table.append(features.withColumn("city_id", F.coalesce("city_id", "listed_city")))


def compact_events(
    spark: SparkSession, event_table: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Compact small files for ``days`` (default: all) and return file counts before and after.

    Partitions at or below their target file count are skipped, so compaction is idempotent.
    """
    table = open_events(spark, event_table)
    table.recover()
    selected_partitions = (
        table.partitions()
        if days is None
        else [day and day.isoformat() for day in days]
    )
    counts_before = materialize(table.file_counts(selected_partitions))
    fragmented_df = counts_before.filter(
        F.col("files") > F.ceil(F.col("rows") / ROWS_PER_FILE)
    )
    if partitions := table.partitions_of(fragmented_df):
        table.rewrite(partitions, lambda events: events)
    counts_before = counts_before.selectExpr("event_date", "files AS files_before")
    counts_after = table.file_counts(selected_partitions).selectExpr(
        "event_date", "files AS files_after"
    )
    return materialize(
        _sum_counts_by_day(
            counts_before.unionByName(counts_after, allowMissingColumns=True)
        )
    )


def repair_event_partitions(spark: SparkSession, event_table: str) -> DataFrame:
    """Move events with a null or incorrect date to the correct partition and return counts per day.

    Only partitions that lose or gain rows are rewritten. Events without a timestamp are not moved.
    """
    table = open_events(spark, event_table)
    table.recover()
    move_counts = materialize(_count_partition_moves(table.read()))
    expected_row_count = F.col("rows_before") - F.col("moved_out") + F.col("moved_in")
    affected_df = move_counts.filter("moved_out + moved_in > 0")
    counts_by_partition = dict(
        affected_df.select(
            F.col("event_date").cast("string"), expected_row_count
        ).collect()
    )
    if counts_by_partition:
        table.rewrite(
            counts_by_partition,
            lambda events: events.withColumn("event_date", _expected_event_date()),
            emptied=[
                day for day, row_count in counts_by_partition.items() if row_count == 0
            ],
        )
    counts_after = (
        table.read().groupBy("event_date").agg(F.count("*").alias("rows_after"))
    )
    return _sum_counts_by_day(
        move_counts.unionByName(counts_after, allowMissingColumns=True)
    )


def _expected_event_date() -> Column:
    return F.coalesce(utc_date("ts_iso"), "event_date")


def _count_partition_moves(events: DataFrame) -> DataFrame:
    date_pair_counts = events.groupBy(
        "event_date", _expected_event_date().alias("proper_day")
    ).count()
    moved_count = F.when(
        ~F.col("event_date").eqNullSafe(F.col("proper_day")), F.col("count")
    )
    outgoing_counts = date_pair_counts.select(
        "event_date",
        F.col("count").alias("rows_before"),
        moved_count.alias("moved_out"),
    )
    incoming_counts = date_pair_counts.select(
        F.col("proper_day").alias("event_date"), moved_count.alias("moved_in")
    )
    return _sum_counts_by_day(
        outgoing_counts.unionByName(incoming_counts, allowMissingColumns=True)
    )


def _sum_counts_by_day(counts: DataFrame) -> DataFrame:
    count_cols = [name for name in counts.columns if name != "event_date"]
    return counts.groupBy("event_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
