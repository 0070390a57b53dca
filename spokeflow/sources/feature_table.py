"""Long-format feature table, partitioned by ``as_of`` hour or day, clustered by city and station."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.columns import is_in
from spokeflow.functions.times import (
    HOUR,
    MICROSECOND,
    shift_timestamp,
    utc_date,
    window_index,
)
from spokeflow.operators.joins import estimate_row_bytes
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.upsert import match_updates, apply_updates
from spokeflow.schemas import FEATURE_KEY
from spokeflow.sources.folders import Folder, require_locations, staged
from spokeflow.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

BY_HOUR = "as_of_hour"
BY_DAY = "as_of_date"
BY_EVENT_DATE = "event_date"
_SCHEMAS = {
    BY_HOUR: f"{schemas.STATION_FEATURES}, as_of_hour bigint",
    BY_DAY: f"{schemas.STATION_FEATURES}, as_of_date date",
    BY_EVENT_DATE: schemas.STATION_FEATURES,
}


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, making the upsert ambiguous."""


@dataclass(frozen=True)
class MergeReport:
    """Row counts for a merge. Every matched target row counts as updated, even if unchanged.

    ``by_day`` breaks the counts down by the ISO date that the merged windows cover. A window
    ending at midnight is attributed to the previous day.
    """

    staged_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    by_day: Mapping[str | None, "MergeReport"] = field(
        default_factory=dict, repr=False, compare=False
    )

    @property
    def affected_rows(self) -> int:
        return self.inserted_rows + self.updated_rows


class FeatureTable(PartitionedTable):
    """A feature table partitioned on ``as_of``, using one of three layouts.

    - ``BY_HOUR``: hours since the epoch, so that a late event rewrites only one hour
    - ``BY_DAY``: UTC date, for tables that are small or always merged in whole days
    - ``BY_EVENT_DATE``: UTC date stored in ``event_date``, which is often null in older rows

    The partition is derived from the key, so a merge reads and rewrites only affected partitions.
    ``layout`` applies to new tables; for existing tables it is inferred from the directory names.
    """

    def __init__(self, spark: SparkSession, path: str, layout: str = BY_HOUR):
        require_locations(feature_table=path)
        partition_cols = {
            child.name.partition("=")[0] for child in Folder(spark, path).children()
        }
        layout = min(partition_cols & set(_SCHEMAS), default=layout)
        super().__init__(
            spark, path, _SCHEMAS[layout], layout, ["city_id", *FEATURE_KEY]
        )

    def merge(self, updates_df: DataFrame) -> MergeReport:
        """Stage feature rows, upsert them and delete the staged copy."""
        # A stateful stream's own session runs without adaptive execution, and would write one
        # small file per shuffle partition.
        with staged(updates_df, reader=self.spark) as staged_df:
            return self.merge_staged(staged_df)

    def merge_staged(self, updates_df: DataFrame) -> MergeReport:
        """Upsert ``updates_df``, which should be cheap to scan more than once.

        Matched rows update only ``value``, unmatched rows are inserted, and nothing is deleted.
        Duplicate source keys are rejected before any update is applied. A partition is rewritten
        only if an existing value changes; otherwise its new rows are appended. The cost of a
        typical refresh therefore scales with its input, and rerunning a merge is a no-op.
        """
        self.create_if_absent()
        self.recover()
        self._require_days_filled()
        target_df = self.read_around(self._conformed(updates_df), "as_of")
        with staged(match_updates(updates_df, target_df)) as matched_df:
            partition_stats = _summarise_merge(matched_df, self._partition()).collect()
            if any(stats.repeats_key for stats in partition_stats):
                raise DuplicateKeyError(
                    f"the rows to merge into {self.folder.path} repeat a key"
                )
            self._apply(matched_df, partition_stats)
        report = _build_merge_report(partition_stats)
        log.info(
            "Staged %d rows, affected %d", report.staged_rows, report.affected_rows
        )
        return report

    def _partition(self) -> Column:
        return (
            window_index("as_of", HOUR)
            if self.partition_by == BY_HOUR
            else utc_date("as_of")
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return super()._conformed(df.withColumn(self.partition_by, self._partition()))

    def _in_ranges(self, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Range-partition ``df``, keeping full parallelism when it spans many hourly partitions.

        Each output file adds write overhead, however small it is.
        """
        num_tasks = get_shuffle_partitions(df)
        if self.partition_by == BY_HOUR and len(self.partitions_of(df)) > 2 * num_tasks:
            return df.repartitionByRange(num_tasks, *sort_cols)
        return super()._in_ranges(df, *sort_cols)

    def _require_days_filled(self) -> None:
        """Raise if rows with an ``as_of`` are in the null partition, where a merge misses them."""
        if self.partition_by != BY_EVENT_DATE:
            return
        if (
            not self.read_partitions([None])
            .filter(F.col("as_of").isNotNull())
            .isEmpty()
        ):
            raise ValueError(
                f"{self.folder.path} has rows without a day; lay it out first"
            )

    def _apply(self, matched_df: DataFrame, partition_stats: list[Row]) -> None:
        inserts_df = matched_df.filter(F.col("copies") == 0).withColumn(
            "event_date", utc_date("as_of")
        )
        rewrite_partitions = {
            stats.partition for stats in partition_stats if stats.changed_bytes
        }
        insert_partitions = {
            stats.partition for stats in partition_stats if stats.inserted
        }
        if rewrite_partitions:
            # New partitions have no data to copy, so include them to avoid a separate append.
            rewrite_partitions |= insert_partitions - {None, *self.partitions()}
        is_rewritten = is_in(self._partition().cast("string"), rewrite_partitions)

        def upsert(target_df: DataFrame) -> DataFrame:
            changed_bytes = sum(stats.changed_bytes for stats in partition_stats)
            updated_df = apply_updates(
                target_df, matched_df.filter("differs"), changed_bytes
            )
            return updated_df.unionByName(
                inserts_df.filter(is_rewritten), allowMissingColumns=True
            )

        if rewrite_partitions:
            self.rewrite(rewrite_partitions, upsert)
        if insert_partitions - rewrite_partitions:
            self.append(inserts_df.filter(~is_rewritten))


def _summarise_merge(matched_df: DataFrame, partition_col: Column) -> DataFrame:
    """Aggregate merge statistics by partition and covered date (at most two rows per partition)."""
    group_keys = {
        "partition": partition_col,
        "covered": utc_date(shift_timestamp("as_of", -MICROSECOND)),
    }
    summary_df = matched_df.groupBy(
        *(expr.alias(name) for name, expr in group_keys.items())
    ).agg(
        F.sum("staged").alias("staged"),
        F.count_if(F.col("copies") == 0).alias("inserted"),
        F.sum("copies").alias("updated"),
        F.sum(
            F.when(F.col("differs"), estimate_row_bytes(matched_df)).otherwise(0)
        ).alias("changed_bytes"),
        (F.max("staged") > 1).alias("repeats_key"),
    )
    return summary_df.withColumns(
        {name: F.col(name).cast("string") for name in group_keys}
    )


def _build_merge_report(partition_stats: list[Row]) -> MergeReport:
    def sum_counts(rows: list[Row]) -> list[int]:
        return [
            sum(row[name] for row in rows) for name in ("staged", "inserted", "updated")
        ]

    stats_by_day = defaultdict(list)
    for stats in partition_stats:
        stats_by_day[stats.covered].append(stats)
    reports_by_day = {
        day: MergeReport(*sum_counts(rows)) for day, rows in stats_by_day.items()
    }
    return MergeReport(*sum_counts(partition_stats), reports_by_day)
