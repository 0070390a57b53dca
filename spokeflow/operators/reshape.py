"""Query the tall feature table for latest values and history, and pivot or unpivot it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.catalog import Feature
from spokeflow.functions.columns import any_of
from spokeflow.operators.joins import join_dimension
from spokeflow.operators.running import with_running_totals
from spokeflow.schemas import FEATURE_SERIES
from spokeflow.sources.folders import materialize


def to_tall(
    wide_df: DataFrame,
    features: Sequence[Feature],
    ids: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Unpivot a wide table with an ``as_of`` column to one row per feature, preserving nulls."""
    feature_structs = [
        F.struct(*feature.labels(), F.col(feature.column).cast("double").alias("value"))
        for feature in features
    ]
    return wide_df.select(*ids, F.inline(F.array(*feature_structs)), "as_of")


def to_wide(tall_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Pivot to one row per station and ``as_of``, with one column per feature.

    Duplicate keys resolve to the maximum value, and missing features are null.
    """
    filtered = tall_df.dropna(subset=["station_id", "as_of"])
    filtered = filtered.filter(any_of(feature.matches_row() for feature in features))
    return filtered.groupBy("station_id", "as_of").agg(
        *(
            F.max(F.when(feature.matches_row(), F.col("value"))).alias(feature.column)
            for feature in features
        )
    )


def select_series(tall_df: DataFrame, station_id: str, window_len: str) -> DataFrame:
    """Filter to one station and window length. Both predicates are pushed down to Parquet."""
    return tall_df.filter(
        (F.col("station_id") == station_id) & (F.col("window_len") == window_len)
    )


def get_latest_features(
    tall_df: DataFrame, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each station, feature and window length.

    Ties on ``as_of`` are broken by ``tie_breakers`` and then by value, highest first.
    """
    latest_expr = F.max(F.struct("as_of", *tie_breakers, "value")).alias("newest")
    latest = (
        tall_df.filter(F.col("as_of").isNotNull())
        .groupBy(*FEATURE_SERIES)
        .agg(latest_expr)
    )
    return latest.select(
        *FEATURE_SERIES,
        *(f"newest.{name}" for name in ("value", "as_of", *tie_breakers)),
    )


def get_latest_features_wide(
    tall_df: DataFrame, window_len: str, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per station with the latest value of each named feature for ``window_len``."""
    filtered = tall_df.filter(
        (F.col("window_len") == window_len) & F.col("as_of").isNotNull()
    )
    timestamped_value = F.struct("as_of", "value")
    return filtered.groupBy("station_id").agg(
        *(
            F.max(F.when(filtered.feature_name == name, timestamped_value))[
                "value"
            ].alias(name)
            for name in feature_names
        )
    )


def rank_by_recency(tall_df: DataFrame) -> DataFrame:
    """Sort rows from newest to oldest and add ``recency_rank``: 1 plus the number of later rows.

    Ranks are derived from row counts per ``as_of``, because ``rank()`` over the whole table would
    run in a single task.
    """
    sort_order = F.col("as_of").desc_nulls_last()
    # Wrap the timestamp in a struct to make the join null-safe.
    join_key = F.struct("as_of").alias("_moment")
    ranks = with_running_totals(
        tall_df.groupBy("as_of").count(), [sort_order], ["count"]
    ).select(
        join_key, (F.col("count_through") - F.col("count") + 1).alias("recency_rank")
    )
    keyed = tall_df.select("*", join_key, F.spark_partition_id().alias("_origin"))
    ranked = join_dimension(keyed, materialize(ranks), ["_moment"])
    # The secondary sort key lets Spark split a skewed timestamp across partitions.
    return ranked.orderBy(sort_order, "_origin").select(
        *tall_df.columns, "recency_rank"
    )
