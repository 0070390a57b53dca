"""Features over tumbling and trailing windows of events.

Every operator scans the events once and pre-aggregates before the shuffle to limit skew: even a
station with a third of all events shuffles only one row per window from each task. Events are not
deduplicated, and those with a null ``station_id`` form one group.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.catalog import IS_PEAK_STATION, TRAILING_FEATURES, WINDOW_COUNTS, Feature
from spokeflow.functions.columns import explode_range
from spokeflow.functions.times import (
    HALF_HOUR,
    timestamp_literal,
    shift_timestamp,
    window_end,
)
from spokeflow.operators.joins import join_dimension, prefilter_by_broadcast
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.reshape import to_tall
from spokeflow.sources.folders import materialize


def aggregate_tumbling_windows(
    events: DataFrame,
    features: Sequence[Feature] = WINDOW_COUNTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into tall feature rows over epoch-aligned tumbling windows.

    Windows are ``[start, end)``, with the end as ``as_of``. Empty windows produce no rows, and
    events with a null timestamp are dropped. ``by`` lists additional grouping columns.
    """
    grouped = _assign_windows(events, features).groupBy(
        "station_id", "_feature", "as_of", *by
    )
    value = _select_by_feature_index(
        [feature.aggregate(F.lit(True)).cast("double") for feature in features]
    )
    return _with_feature_labels(
        grouped.agg(value.alias("value")), features, "value", "as_of", *by
    )


def event_window_end(features: Sequence[Feature] = WINDOW_COUNTS) -> Column:
    """Return an event's window end for the first matching feature, or null if none matches."""
    return F.coalesce(
        *(
            F.when(feature.matches_event(), window_end("ts_iso", feature.length))
            for feature in features
        )
    )


def find_late_event_corrections(events: DataFrame, last_run: datetime) -> DataFrame:
    """Return corrected counts for windows that closed by ``last_run`` and then got late events.

    ``old_value`` is the count as of that run, and ``value`` is the current count. When there are
    few late events, as is typical, only the affected windows are recomputed.
    """
    cutoff = timestamp_literal(last_run)
    past_events = events.filter(
        F.col("station_id").isNotNull() & (F.col("ts_iso") < cutoff)
    )
    closed_window_events = _assign_windows(past_events, WINDOW_COUNTS).filter(
        F.col("as_of") <= cutoff
    )
    window_key = ["station_id", "_feature", "as_of"]
    is_on_time = F.col("ingested_at") < cutoff
    affected = prefilter_by_broadcast(
        closed_window_events,
        materialize(
            closed_window_events.filter(~is_on_time).select(*window_key).distinct()
        ),
    )
    counts = affected.groupBy(*window_key).agg(
        F.count_if(is_on_time).cast("double").alias("old_value"),
        F.count("*").cast("double").alias("value"),
    )
    changed = counts.filter(F.col("value") > F.col("old_value"))
    return _with_feature_labels(changed, WINDOW_COUNTS, "as_of", "old_value", "value")


def aggregate_trailing_wide(
    events: DataFrame, features: Sequence[Feature], run_time: datetime
) -> DataFrame:
    """Compute one column per feature over its trailing window, with ``run_time`` as ``as_of``.

    A station gets a row if it has any event in the longest window, so counts can be 0. There is no
    upper bound: a live run also counts events that are future-dated by sensor clock skew.
    """
    max_length = max(feature.length for feature in features)
    recent_events = events.filter(_within(max_length, run_time))
    aggregated = recent_events.groupBy("station_id").agg(
        *_trailing_aggregates(features, run_time)
    )
    return aggregated.withColumn("as_of", timestamp_literal(run_time))


def trailing(
    events: DataFrame, features: Sequence[Feature], run_time: datetime
) -> DataFrame:
    """Return the result of ``aggregate_trailing_wide`` unpivoted into tall feature rows."""
    return to_tall(aggregate_trailing_wide(events, features, run_time), features)


def count_by_slot(events: DataFrame, step: timedelta = HALF_HOUR) -> DataFrame:
    """Count pickups and dropoffs per station in each ``step``-long slot with events of any kind."""
    slot_end = window_end("ts_iso", step).alias("as_of")
    grouped = events.filter(F.col("ts_iso").isNotNull()).groupBy("station_id", slot_end)
    return grouped.agg(
        *(
            F.count_if(feature.matches_event()).alias(feature.name)
            for feature in WINDOW_COUNTS
        )
    )


def aggregate_sliding_counts(
    slot_counts: DataFrame, length: timedelta, step: timedelta = HALF_HOUR
) -> DataFrame:
    """Sum the output of ``count_by_slot`` over windows of ``length`` that slide by ``step``.

    Slot counts, rather than raw events, are exploded into their windows, and only after the
    shuffle. This limits skew, as even the busiest station has just one slot per step.
    """
    if length % step:
        raise ValueError(
            f"a window of {length} is not a whole number of steps of {step}"
        )
    by_station = slot_counts.repartition(
        get_shuffle_partitions(slot_counts), "station_id"
    )
    exploded = by_station.withColumn("_later", explode_range(length // step))
    windows = exploded.groupBy(
        "station_id", shift_timestamp("as_of", step, F.col("_later")).alias("as_of")
    )
    return windows.agg(
        *(F.sum(feature.name).alias(feature.name) for feature in WINDOW_COUNTS)
    )


def count_by_station(events: DataFrame) -> DataFrame:
    """Return each station's total ``event_count``, regardless of event kind or timestamp."""
    return events.groupBy("station_id").agg(F.count("*").alias("event_count"))


def flag_peak_stations(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join ``stations`` to ``counts`` and flag event counts above the city mean with 1.

    City means use ``groupBy`` because a window function would put a whole city in one task.
    The joined rows are materialized first so that reusing them does not rescan the events.
    """
    station_counts = stations.select("station_id", "city_id").join(
        counts, "station_id", "left"
    )
    station_counts = materialize(station_counts.fillna({"event_count": 0}))
    city_means = station_counts.groupBy("city_id").agg(
        F.expr("sum(event_count) div count(*)").alias("_whole_mean")
    )
    # Integer division is safe: an integer exceeds the mean if and only if it exceeds floor(mean).
    is_peak = (F.col("event_count") > F.col("_whole_mean")).cast("double")
    flagged = join_dimension(station_counts, city_means, ["city_id"]).withColumn(
        IS_PEAK_STATION.column, is_peak
    )
    return flagged.drop("_whole_mean")


def compute_catalog_snapshot(
    events: DataFrame, stations: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute all trailing features for ``stations``, using only events before ``run_time``."""
    past_events = events.filter(F.col("ts_iso") < timestamp_literal(run_time))
    aggregated = past_events.groupBy("station_id").agg(
        F.count("*").alias("event_count"),
        *_trailing_aggregates(TRAILING_FEATURES, run_time),
    )
    fill_values = {
        feature.column: 0
        for feature in TRAILING_FEATURES
        if feature.measure != "mean_delta"
    }
    wide = (
        flag_peak_stations(aggregated, stations)
        .fillna(fill_values)
        .withColumn("as_of", timestamp_literal(run_time))
    )
    return to_tall(
        wide, (*TRAILING_FEATURES, IS_PEAK_STATION), ids=["city_id", "station_id"]
    )


def _within(length: timedelta, run_time: datetime) -> Column:
    return F.col("ts_iso") >= timestamp_literal(run_time, -length)


def _trailing_aggregates(
    features: Sequence[Feature], run_time: datetime
) -> list[Column]:
    return [
        feature.aggregate(
            feature.matches_event() & _within(feature.length, run_time)
        ).alias(feature.column)
        for feature in features
    ]


def _assign_windows(events: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return one row per event and matching feature, with ``as_of`` and the feature index.

    The index is used in place of ``feature_name`` and ``window_len`` until after the shuffle.
    """
    kinds = [kind for feature in features for kind in feature.kinds]
    matched = events.filter(F.col("kind").isin(kinds) & F.col("ts_iso").isNotNull())
    feature_indices = [
        F.when(feature.matches_event(), index) for index, feature in enumerate(features)
    ]
    if len(set(kinds)) == len(kinds):
        matched = matched.withColumn("_feature", F.coalesce(*feature_indices))
    else:
        matched = matched.withColumn("_feature", F.explode(F.array(*feature_indices)))
        matched = matched.filter(F.col("_feature").isNotNull())
    window_ends = [window_end("ts_iso", feature.length) for feature in features]
    return matched.withColumn("as_of", _select_by_feature_index(window_ends))


def _select_by_feature_index(exprs: Sequence[Column]) -> Column:
    """Select the expression at the index given by the ``_feature`` column."""
    return F.coalesce(
        *(F.when(F.col("_feature") == index, expr) for index, expr in enumerate(exprs))
    )


def _with_feature_labels(
    rows: DataFrame, features: Sequence[Feature], *columns: str
) -> DataFrame:
    return rows.select(
        "station_id",
        _select_by_feature_index([F.lit(feature.name) for feature in features]).alias(
            "feature_name"
        ),
        _select_by_feature_index(
            [F.lit(feature.window_len) for feature in features]
        ).alias("window_len"),
        *columns,
    )
