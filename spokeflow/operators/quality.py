"""Data quality checks and monitoring metrics for the event and feature tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.catalog import WINDOW_COUNTS, Feature
from spokeflow.functions.columns import any_of, all_not_null
from spokeflow.functions.numbers import is_finite
from spokeflow.functions.times import timestamp_literal, utc_date
from spokeflow.operators.windows import aggregate_tumbling_windows
from spokeflow.schemas import EVENT_COLUMNS, FEATURE_KEY

INGEST_LATENCY_TARGET = timedelta(minutes=5)

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def get_latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest events, breaking ties on the other columns for a deterministic result."""
    tie_breakers = [
        F.col(name).asc_nulls_last() for name in EVENT_COLUMNS if name != "ts_iso"
    ]
    sort_order = [F.col("ts_iso").desc_nulls_last(), *tie_breakers]
    return events.select(*EVENT_COLUMNS).orderBy(*sort_order).limit(limit)


def count_events_per_day(events: DataFrame) -> DataFrame:
    """Return the event count and the first and last timestamps per ``event_date``."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        F.min("ts_iso").alias("first_ts"),
        F.max("ts_iso").alias("last_ts"),
    )


def find_id_conflicts(events: DataFrame) -> DataFrame:
    """Find duplicate event IDs and flag those ``reused`` for different events."""
    events_with_id = events.filter(F.col("event_id").isNotNull())
    distinct_events = events_with_id.groupBy(
        "event_id", "station_id", "ts_iso", "kind", "delta"
    ).count()
    id_counts = distinct_events.groupBy("event_id").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_events")
    )
    return id_counts.filter(F.col("row_count") > 1).withColumn(
        "reused", F.col("distinct_events") > 1
    )


def reconcile_window_counts(events: DataFrame, tall_df: DataFrame) -> DataFrame:
    """Reconcile stored window counts against counts recomputed from ``events``.

    Returns only mismatches, with a status of ``missing``, ``surplus``, ``repeated`` or ``wrong``.
    """
    expected = aggregate_tumbling_windows(
        events.filter(F.col("station_id").isNotNull())
    )
    is_window_count = any_of(feature.matches_row() for feature in WINDOW_COUNTS)
    stored = tall_df.filter(is_window_count & all_not_null(FEATURE_KEY))
    combined = expected.withColumnRenamed("value", "expected").unionByName(
        stored.select(*FEATURE_KEY, "value"), allowMissingColumns=True
    )
    comparison = combined.groupBy(*FEATURE_KEY).agg(
        F.max("expected").alias("expected_value"),
        F.count_if(F.col("expected").isNull()).alias("stored_rows"),
        F.max("value").alias("stored_value"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("expected_value").isNull(), "surplus")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(~F.col("stored_value").eqNullSafe(F.col("expected_value")), "wrong")
    )
    mismatches = comparison.withColumn("status", status).filter(
        F.col("status").isNotNull()
    )
    return mismatches.select(
        *FEATURE_KEY, "status", "expected_value", "stored_rows", "stored_value"
    )


def compute_freshness(
    tall_df: DataFrame,
    stations: DataFrame,
    features: Sequence[Feature],
    run_time: datetime,
) -> DataFrame:
    """Count the ``stations`` whose latest value is fresh, stale or missing, per city and feature.

    A value is fresh for one window length. Values after ``run_time`` are ignored.
    """
    available = tall_df.filter(
        (F.col("as_of") <= timestamp_literal(run_time)) & is_finite(F.col("value"))
    )
    latest_timestamps = available.groupBy("station_id").agg(
        *(
            F.max(F.when(feature.matches_row(), F.col("as_of"))).alias(feature.column)
            for feature in features
        )
    )
    cutoffs = {
        feature: timestamp_literal(run_time, -feature.length) for feature in features
    }
    freshness_structs = [
        F.struct(*feature.labels(), (F.col(feature.column) > cutoff).alias("fresh"))
        for feature, cutoff in cutoffs.items()
    ]
    joined = stations.join(latest_timestamps, "station_id", "left")
    is_fresh = F.col("fresh")
    return (
        joined.select("city_id", F.inline(F.array(*freshness_structs)))
        .groupBy("city_id", "feature_name", "window_len")
        .agg(
            F.count_if(is_fresh).alias("fresh_stations"),
            F.count_if(~is_fresh).alias("stale_stations"),
            F.count_if(is_fresh.isNull()).alias("missing_stations"),
        )
    )


def count_delivery_outcomes(parsed: DataFrame) -> DataFrame:
    """Count distinct messages and redeliveries per source, publish date and ``outcome``.

    The outcome is ``accepted`` or the rejection reason.
    """
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    publish_date = utc_date("publish_time").alias("publish_date")
    message_count = F.count_distinct("message_id")
    return parsed.groupBy("source", publish_date, outcome).agg(
        message_count.alias("messages"),
        (F.count("*") - message_count).alias("redeliveries"),
    )


def compute_ingest_latency(
    events: DataFrame, target: timedelta = INGEST_LATENCY_TARGET
) -> DataFrame:
    """Compute latency quantiles in seconds and ``target`` breaches per city and ingestion date."""
    latency_seconds = (F.unix_micros("ingested_at") - F.unix_micros("ts_iso")) / 1e6
    timestamped_events = events.filter(F.col("ts_iso").isNotNull())
    return timestamped_events.groupBy(
        "city_id", utc_date("ingested_at").alias("ingest_date")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(latency_seconds >= target.total_seconds()).alias("over_target"),
        *_approx_quantiles(
            latency_seconds, {"delay_p50": 0.5, "delay_p95": 0.95, "delay_p99": 0.99}
        ),
    )


def estimate_coverage(events: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stations and event IDs, per ingestion date and overall.

    The overall estimate (period ``all``) merges the daily sketches, so the events are read once.
    """
    daily = events.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.count("*").alias("rows"),
        _hll_sketch("station_id").alias("stations"),
        _hll_sketch("event_id").alias("event_ids"),
    )
    periods = daily.withColumn(
        "period", F.explode(F.array(daily.day.cast("string"), F.lit("all")))
    )
    # Without this row, an empty table would have no overall total.
    default_total = events.sparkSession.sql("SELECT 'all' AS period, 0L AS rows")
    return (
        periods.unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("event_ids")).alias(
                "approx_event_ids"
            ),
        )
    )


def compute_feature_quantiles(tall_df: DataFrame) -> DataFrame:
    """Compute daily quantiles per feature. Null, NaN and infinite values count as missing."""
    has_finite_value = is_finite(F.col("value"))
    valid_rows = tall_df.filter(all_not_null(["feature_name", "window_len", "as_of"]))
    return valid_rows.groupBy(
        "feature_name", "window_len", utc_date("as_of").alias("feature_date")
    ).agg(
        F.count_if(has_finite_value).alias("value_count"),
        F.count_if(~has_finite_value).alias("missing_count"),
        *_approx_quantiles(
            F.when(has_finite_value, F.col("value")),
            {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        ),
    )


def _approx_quantiles(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build named quantile columns that share a single ``percentile_approx`` aggregation."""
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_LG_CONFIG_K
    )
