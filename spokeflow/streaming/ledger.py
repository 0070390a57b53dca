"""Exact incremental window totals that handle arbitrarily late events without streaming state.

A streaming aggregation without a watermark would keep every window in the state store forever.
Instead, each micro-batch appends its partial sums to a table partitioned by day. A window's total
is the sum of its partial sums, so each batch aggregates only the windows it affects. Older
partitions are not read unless a late event arrives for them.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.catalog import Feature
from spokeflow.functions.times import DAY, window_index
from spokeflow.operators.joins import prefilter_by_broadcast
from spokeflow.operators.windows import aggregate_tumbling_windows
from spokeflow.schemas import FEATURE_COLUMNS, FEATURE_KEY, FEATURE_ROWS
from spokeflow.sources.partitioned import PartitionedTable

LOADS_PER_DAY = 24


class PartialSumStore(PartitionedTable):
    """A table of partial sums of ``sum_columns``, partitioned by the epoch ``day`` of ``as_of``."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, amounts: Sequence[str]
    ):
        super().__init__(spark, path, f"{columns}, load_id string, day bigint", "day")
        self.amounts = amounts

    def record(self, partial_sums: DataFrame, load_id: str) -> list[int]:
        """Append a load's partial sums exactly once and return the affected days.

        When a partition reaches ``LOADS_PER_DAY`` loads, all earlier loads are compacted. Only the
        latest load can be replayed, so only its rows need to remain separate.
        """
        load_df = partial_sums.withColumns(
            {"load_id": F.lit(load_id), "day": window_index("as_of", DAY)}
        )
        days = self.append_once(load_df, load_id)

        def compact(existing_df: DataFrame) -> DataFrame:
            tagged_df = existing_df.withColumn(
                "load_id", F.when(existing_df.load_id == load_id, load_id)
            )
            sum_exprs = (F.sum(name).alias(name) for name in self.amounts)
            return tagged_df.groupBy(tagged_df.drop(*self.amounts).columns).agg(
                *sum_exprs
            )

        if days_to_compact := [
            day for day in days if self.added_loads(day) >= LOADS_PER_DAY
        ]:
            self.rewrite(days_to_compact, compact)
        return [int(day) for day in days]

    def entries(self, days: Iterable[int]) -> DataFrame:
        return self.read_partitions(str(day) for day in days)


class FeatureSumStore(PartialSumStore):
    """A partial sum store for additive tumbling-window features, such as counts and net changes."""

    def __init__(self, spark: SparkSession, path: str, features: Sequence[Feature]):
        if any(feature.measure == "mean_delta" for feature in features):
            raise ValueError("means do not add up across batches")
        super().__init__(spark, path, FEATURE_ROWS, ["value"])
        self.features = features

    def record_events(self, events: DataFrame, load_id: str) -> DataFrame:
        """Record a load's events exactly once and return all partial sums for the affected days."""
        station_events = events.filter(F.col("station_id").isNotNull())
        return self.entries(
            self.record(
                aggregate_tumbling_windows(station_events, self.features), load_id
            )
        )

    def add_events(self, events: DataFrame, load_id: str) -> DataFrame:
        """Record a load's events exactly once and return the totals for the affected windows."""
        partial_sums = self.record_events(events, load_id)
        is_new = F.col("load_id") == load_id
        candidates_df = prefilter_by_broadcast(
            partial_sums, partial_sums.filter(is_new).select(*FEATURE_KEY)
        )
        totals = candidates_df.groupBy(*FEATURE_KEY).agg(
            F.sum("value").alias("value"), F.bool_or(is_new).alias("changed")
        )
        return totals.filter("changed").select(*FEATURE_COLUMNS)
