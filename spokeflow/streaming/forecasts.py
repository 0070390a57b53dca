"""Live forecasting jobs: a streaming refresh and a scheduled end-to-end cycle.

Live net changes are aggregated into five-minute windows. Each forecast starts on a window boundary
and covers the following hours. If no station has reported for a day, ingestion continues but no
forecasts are published.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow import schemas
from spokeflow.catalog import LIVE_NET_CHANGE, WINDOW_COUNTS
from spokeflow.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    floor_time,
    timestamp_literal,
    shift_timestamp,
    window_index,
)
from spokeflow.models.forecast import (
    ForecastWindow,
    fit_forecaster,
    forecast,
    forecast_inputs,
    history_from_features,
    inputs_from_sums,
    period_of_window,
    training_examples,
)
from spokeflow.operators.predictions import with_batch_name
from spokeflow.sources.feature_table import FeatureTable
from spokeflow.sources.folders import Folder, staged
from spokeflow.sources.forecast_models import ForecastModelRegistry
from spokeflow.sources.predictions import write_live
from spokeflow.sources.tables import read_table
from spokeflow.streaming.features import count_messages
from spokeflow.streaming.ledger import FeatureSumStore, PartialSumStore
from spokeflow.streaming.runner import Source, finish, read_stream, start_foreach_batch

log = logging.getLogger(__name__)

FORECAST_INTERVAL = timedelta(minutes=25)
WEEKLY_SUMS = "station_id string, as_of timestamp, reported_day bigint, value double"


class SeasonalityStore:
    """Compact historical aggregates for forecasting that grow little as history accumulates.

    Stores each station's sums by time of week and the days on which it reported. The underlying
    net changes are also stored, but only recent ones are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.changes = FeatureSumStore(spark, f"{path}/changes", [LIVE_NET_CHANGE])
        self.weekly = PartialSumStore(spark, f"{path}/weekly", WEEKLY_SUMS, ["value"])

    def add_events(self, events: DataFrame, load_id: str) -> None:
        """Add events to the aggregates exactly once per ``load_id``."""
        new_changes = self.changes.record_events(events, load_id).filter(
            F.col("load_id") == load_id
        )
        time_of_week = F.pmod(F.unix_micros("as_of"), F.lit(7 * DAY // MICROSECOND))
        grouped = new_changes.groupBy(
            "station_id", F.timestamp_micros(time_of_week).alias("as_of")
        )
        day = window_index(shift_timestamp("as_of", -MICROSECOND), DAY).alias(
            "reported_day"
        )
        reported_days = new_changes.select(
            "station_id", timestamp_literal(EPOCH).alias("as_of"), day
        ).distinct()
        self.weekly.record(
            _union_by_name(grouped.agg(F.sum("value").alias("value")), reported_days),
            load_id,
        )

    def changes_after(self, cutoff: datetime) -> DataFrame:
        """Read partial sums for windows ending after ``cutoff``, even if future-dated by clock skew."""
        days = [
            day
            for day in map(int, self.changes.partitions())
            if day >= (cutoff - EPOCH).days
        ]
        return self.changes.entries(days).filter(
            F.col("as_of") > timestamp_literal(cutoff)
        )

    def sums(self, window: ForecastWindow) -> DataFrame:
        """Return the sums for ``inputs_from_sums``, excluding changes after the forecast start."""
        period = period_of_window(window)
        value = F.col("value")
        day = (F.col("reported_day") - (window.first_day - EPOCH.date()).days).alias(
            "day"
        )
        is_past = F.col("as_of") <= timestamp_literal(window.start)
        recent = F.when(is_past, value)
        future_correction = F.when(~is_past, -value)
        latest_df = self.changes_after(window.start - window.periods * window.period)
        return _union_by_name(
            self.weekly.read().select("station_id", period, value.alias("total"), day),
            latest_df.select(
                "station_id",
                period,
                recent.alias("recent"),
                future_correction.alias("total"),
            ),
        )


def refresh_forecasts(
    spark: SparkSession,
    source: Source,
    stations: str,
    model_table: str,
    output: str,
    ledger: str,
    checkpoint: str,
    every: str | None = None,
    hours: int = 3,
) -> StreamingQuery:
    """Publish a forecast for every station after each batch, partitioned by region and day.

    The forecast starts at the first window boundary after the batch's latest ingestion time. Models
    and stations are reloaded for each batch, so a city's new model takes effect immediately.
    """
    seasonality = SeasonalityStore(spark, ledger)
    registry = ForecastModelRegistry(spark, model_table)
    Folder(spark, output).make()

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        seasonality.add_events(batch_df, load_id)
        max_ingested_micros = batch_df.agg(F.unix_micros(F.max("ingested_at"))).first()[
            0
        ]
        if max_ingested_micros is None:
            return
        window = ForecastWindow(
            _next_boundary(EPOCH + (max_ingested_micros + 1) * MICROSECOND), hours
        )
        if _is_live(
            seasonality.changes_after(window.start - DAY).select(
                period_of_window(window)
            )
        ):
            stations_df = read_table(spark, stations, schemas.STATIONS)
            inputs = inputs_from_sums(seasonality.sums(window), stations_df, window)
            _publish_forecast(inputs, registry, window, output)

    return start_foreach_batch(
        read_stream(spark, source, schemas.RAW_EVENTS), process_batch, checkpoint, every
    )


def run_forecast_cycle(
    spark: SparkSession,
    messages: str,
    events: str,
    stations: str,
    feature_table: str,
    home: str,
    run_time: datetime,
    hours: int = 3,
    retrain_every: timedelta = 2 * HOUR,
) -> None:
    """Run one end-to-end forecast cycle. Intended to be scheduled every 25 minutes.

    Ingests new raw ``messages`` and parsed ``events``, updates the feature table, retrains the city
    models if due, and publishes forecasts from the stored features. The job's own tables and
    checkpoints are stored under ``home``. Safe to rerun.
    """
    ingest_query = count_messages(
        spark,
        source=messages,
        other_events=events,
        event_table=f"{home}/events",
        quarantine=f"{home}/quarantine",
        feature_table=feature_table,
        ledger=f"{home}/ledger",
        checkpoint=f"{home}/checkpoint",
        features=(*WINDOW_COUNTS, LIVE_NET_CHANGE),
    )
    finish(ingest_query)

    start_time = _next_boundary(run_time)
    window = ForecastWindow(start_time, hours)
    stations_df = read_table(spark, stations, schemas.STATIONS)
    registry = ForecastModelRegistry(spark, f"{home}/models")
    Folder(spark, f"{home}/forecasts").make()
    features_df = FeatureTable(spark, feature_table).read()
    with staged(history_from_features(features_df, window)) as history:
        if not _is_live(history):
            return
        if not registry.trained_between(
            floor_time(start_time, retrain_every), start_time
        ):
            log.info("Retraining the city models for %s", start_time)
            examples = training_examples(history, stations_df, window)
            registry.publish(
                fit_forecaster(examples, stations_df, per_city=True), start_time
            )
        _publish_forecast(
            forecast_inputs(history, stations_df, window),
            registry,
            window,
            f"{home}/forecasts",
        )


def _next_boundary(timestamp: datetime) -> datetime:
    """Return the first five-minute boundary at or after ``timestamp``."""
    return (
        floor_time(timestamp - MICROSECOND, LIVE_NET_CHANGE.length)
        + LIVE_NET_CHANGE.length
    )


def _is_live(hourly_df: DataFrame) -> bool:
    if is_stale := hourly_df.filter(
        F.col("period").between(-(DAY // HOUR), -1)
    ).isEmpty():
        log.warning("No station has reported for a day, so no forecast is issued")
    return not is_stale


def _publish_forecast(
    inputs: DataFrame,
    registry: ForecastModelRegistry,
    window: ForecastWindow,
    output: str,
) -> None:
    predictions = forecast(
        inputs, registry.current(window.start), window, per_city=True
    )
    write_live(with_batch_name(predictions), output)


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
