"""Compute the prediction target (a station's net change) and build training sets."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.catalog import DROPOFF, PICKUP, Feature, delta_for_kind, signed_delta
from spokeflow.functions.columns import any_of, explode_range
from spokeflow.functions.times import (
    HALF_HOUR,
    HOUR,
    MICROSECOND,
    as_utc,
    timestamp_literal,
    shift_timestamp,
    window_end,
    window_index,
    window_start,
)
from spokeflow.operators.joins import join_dimension
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.reshape import to_wide


def filter_movement_events(events: DataFrame) -> DataFrame:
    """Return pickups and dropoffs with a non-null station and timestamp."""
    has_station_and_time = F.col("station_id").isNotNull() & F.col("ts_iso").isNotNull()
    return events.filter(F.col("kind").isin(PICKUP, DROPOFF) & has_station_and_time)


def hourly_net_change(events: DataFrame) -> DataFrame:
    """Sum bike inflow, outflow and net change per station and UTC hour with a pickup or dropoff.

    Here and in the functions below, a sum that overflows 64 bits is null.
    """
    hour = window_start("ts_iso", HOUR).alias("hour_start")
    inflow = F.sum(delta_for_kind(DROPOFF))
    outflow = F.sum(delta_for_kind(PICKUP))
    flows = {"bikes_in": inflow, "bikes_out": outflow, "net_change": inflow - outflow}
    grouped = filter_movement_events(events).groupBy("station_id", hour)
    return grouped.agg(
        *(total.try_cast("long").alias(name) for name, total in flows.items())
    )


def with_actual_net_change(
    intervals: DataFrame, events: DataFrame, hours: Column | int
) -> DataFrame:
    """Add ``actual``, the station's net change over ``hours`` from ``start``, to distinct rows.

    A range join would pair each interval with every event of its station. Instead, each station's
    hours are split into segments at interval boundaries and events are pre-aggregated per segment.
    Each interval then joins only the segments in its own hours, regardless of event volume.
    """
    end = shift_timestamp("start", HOUR, hours)
    hour = shift_timestamp(window_start("start", HOUR), HOUR, F.col("step"))
    interval_hours = intervals.withColumn(
        "step", explode_range(F.lit(hours) + 1)
    ).withColumn("hour", hour)
    boundaries = intervals.select(
        "station_id", F.explode(F.array("start", end)).alias("edge")
    )
    joined = interval_hours.join(
        changes_between(boundaries, events), ["station_id", "hour"], "left"
    )
    change_in_interval = F.when(
        (F.col("since") >= F.col("start")) & (F.col("since") < end), F.col("change")
    )
    actual = F.zeroifnull(F.sum(change_in_interval)).try_cast("long").alias("actual")
    return joined.groupBy(*intervals.columns).agg(actual)


def changes_between(boundaries: DataFrame, events: DataFrame) -> DataFrame:
    """Sum the net ``change`` per station, ``hour`` and segment.

    ``since`` is the segment start: either the start of the hour or an ``edge`` within it.
    """
    hour = window_start("edge", HOUR).alias("hour")
    interior_boundaries = boundaries.filter(F.col("edge") > window_start("edge", HOUR))
    boundaries_by_hour = interior_boundaries.groupBy("station_id", hour).agg(
        F.collect_set("edge").alias("edges")
    )
    movements = filter_movement_events(events).withColumn(
        "hour", window_start("ts_iso", HOUR)
    )
    prior_boundaries = F.filter("edges", lambda boundary: boundary <= F.col("ts_iso"))
    segment_start = F.coalesce(F.array_max(prior_boundaries), "hour").alias("since")
    segments = join_dimension(
        movements, boundaries_by_hour, ["station_id", "hour"]
    ).groupBy("station_id", "hour", segment_start)
    return segments.agg(F.sum(signed_delta()).alias("change"))


def attach_features_asof(
    labels: DataFrame, tall_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Join each label to the latest valid value of each feature as of its ``label_ts``.

    ``label_ts`` must be hour-aligned. A stored value is valid for one window length from its
    ``as_of``. Features without a valid value default to 0, since an empty window stores no row.
    Each value is exploded to the hours in which it is valid, which makes this an equi-join on
    station and hour and avoids sorting a station's history in a single task.
    """
    wide_df = to_wide(tall_df.dropna(subset=["value"]), features)
    max_window_hours = max(math.ceil(feature.length / HOUR) for feature in features)
    first_hour = window_end(shift_timestamp("as_of", -MICROSECOND), HOUR)
    validity_conditions = {
        feature.column: F.col(feature.column).isNotNull()
        & (F.col("label_ts") < shift_timestamp("as_of", feature.length))
        for feature in features
    }
    latest_value_exprs = [
        F.max_by(name, F.when(is_valid, F.col("as_of"))).alias(name)
        for name, is_valid in validity_conditions.items()
    ]
    feature_values = (
        wide_df.withColumn("step", explode_range(max_window_hours))
        .withColumn("label_ts", shift_timestamp(first_hour, HOUR, F.col("step")))
        .filter(any_of(validity_conditions.values()))
        .groupBy("station_id", "label_ts")
        .agg(*latest_value_exprs)
    )
    joined = labels.join(feature_values, ["station_id", "label_ts"], "left")
    return joined.fillna({feature.column: 0.0 for feature in features})


def hourly_examples(
    events: DataFrame,
    stations: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    horizons: int = 3,
    only_known: bool = True,
) -> DataFrame:
    """Build one training example per station in ``stations`` and hourly ``as_of``, without gaps.

    ``as_of`` ranges from ``first_hour`` to ``last_hour`` inclusive. ``pickups_30m`` and
    ``dropoffs_60m`` look back from ``as_of``; with ``only_known`` they count only events ingested
    before then, matching what a model sees at serving time. ``net_change_<h>`` is the net change
    in the h-th hour from ``as_of``. Events are aggregated to one row per hour before a station's
    rows are shuffled to a single task.
    """
    origin = as_utc(first_hour) - HOUR
    hours = (as_utc(last_hour) - origin) // HOUR
    ts = F.col("ts_iso")
    in_range = (ts >= timestamp_literal(origin)) & (
        ts < timestamp_literal(last_hour, horizons * HOUR)
    )
    as_of = shift_timestamp(timestamp_literal(first_hour), HOUR, F.col("hour"))
    is_available = F.col("ingested_at") < as_of if only_known else F.lit(True)
    in_last_half_hour = ts >= shift_timestamp(as_of, -HALF_HOUR)
    activity = (
        filter_movement_events(events)
        .filter(in_range)
        .withColumn("hour", window_index("ts_iso", HOUR, origin))
        .groupBy("station_id", "hour")
        .agg(
            F.count_if(
                (F.col("kind") == PICKUP) & in_last_half_hour & is_available
            ).alias("pickups_30m"),
            F.count_if((F.col("kind") == DROPOFF) & is_available).alias("dropoffs_60m"),
            F.sum(signed_delta()).alias("net_change"),
        )
    )
    window_spec = Window.partitionBy("station_id").orderBy("hour")
    targets = {
        f"net_change_{horizon}": F.lead("net_change", horizon)
        .over(window_spec)
        .try_cast("long")
        for horizon in range(1, horizons + 1)
    }
    sentinel_rows = stations.select("station_id", F.lit(-1).alias("hour"))
    sparse = activity.unionByName(sentinel_rows, allowMissingColumns=True)
    grid = fill_gaps(sparse, "hour", stop=hours + horizons)
    examples = grid.withColumns({"as_of": as_of, **targets}).filter(
        grid.hour.between(0, hours - 1)
    )
    return examples.join(stations, "station_id").select(
        "station_id", "city_id", "as_of", "pickups_30m", "dropoffs_60m", *targets
    )


def fill_gaps(activity: DataFrame, index_col: str, stop: int) -> DataFrame:
    """Zero-fill gaps in ``index_col`` from each station's first index up to ``stop`` (exclusive).

    Rows are exploded after the shuffle, so the dense grid is never shuffled.
    """
    value_cols = [
        name for name in activity.columns if name not in ("station_id", index_col)
    ]
    next_index = F.lead(index_col, 1, stop).over(
        Window.partitionBy("station_id").orderBy(index_col)
    )
    exploded = (
        activity.repartition(get_shuffle_partitions(activity), "station_id")
        .withColumn("_last", next_index - 1)
        .withColumn("_step", F.explode(F.sequence(index_col, "_last")))
    )
    is_original = F.col("_step") == F.col(index_col)
    return exploded.select(
        "station_id",
        F.col("_step").alias(index_col),
        *(
            F.zeroifnull(F.when(is_original, F.col(name))).alias(name)
            for name in value_cols
        ),
    )
