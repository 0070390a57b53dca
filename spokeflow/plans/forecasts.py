"""Queries that forecast each station's net change and process stored forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    as_utc,
    floor_time,
    timestamp_literal,
    utc_date,
)
from spokeflow.jobs import forecasts as jobs
from spokeflow.jobs import predictions as prediction_jobs
from spokeflow.models.counts import fit_count_models
from spokeflow.operators import labels
from spokeflow.operators import predictions as operators
from spokeflow.operators.joins import join_dimension
from spokeflow.plans.defaults import (
    FIRST_EXAMPLE_TIME,
    LAST_EXAMPLE_TIME,
    NIGHTLY_RUN_TIME,
    RUN_TIME,
)
from spokeflow.plans.working_copies import copy_feature_table
from spokeflow.sources.feature_table import BY_DAY
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.formats import read_avro, read_json
from spokeflow.sources.predictions import (
    HOURLY_COLUMNS,
    read_batches,
    read_by_region_day,
    read_live,
)
from spokeflow.sources.tables import load_table, table_path
from spokeflow.streaming import forecasts as streams
from spokeflow.streaming.replay import write_delivery, split_at
from spokeflow.streaming.runner import finish


def fit_net_change_models(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_EXAMPLE_TIME,
    last: datetime = LAST_EXAMPLE_TIME,
) -> DataFrame:
    """Regress future net change on the latest counts for each city and horizon."""
    events, stations = (
        load_table(spark, data_dir, name) for name in ("raw_events", "stations")
    )
    return fit_count_models(
        labels.hourly_examples(events, stations, first, last, only_known=False)
    )


def nightly_train_predict(
    spark: SparkSession,
    data_dir: str,
    env: str = "prod",
    run_time: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Run the nightly job and return each station's predicted net change for the next day."""
    workspace = new_workspace_path(spark, "nightly")
    jobs.run_nightly_forecast(
        spark, *_get_event_and_station_paths(data_dir), workspace, env, run_time
    )
    predictions = read_batches(spark, f"{workspace}/predictions")
    return predictions.select("station_id", "net_change", "prediction_time")


def six_hour_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast each station's net change for the next six hours with a single global model."""
    workspace = new_workspace_path(spark, "six-hour")
    source_paths = _get_event_and_station_paths(data_dir)
    jobs.train_hourly_forecast(spark, *source_paths, f"{workspace}/models", run_time)
    jobs.predict_hourly_forecast(
        spark, *source_paths, f"{workspace}/models", f"{workspace}/forecast", run_time
    )
    predictions = read_avro(spark, f"{workspace}/forecast", HOURLY_COLUMNS)
    return predictions.select(
        "station_id", "horizon", "hour_start", "net_change", "prediction_time"
    )


def regional_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast each station's net change for the next three hours with per-city models."""
    workspace = new_workspace_path(spark, "regional")
    source_paths = _get_event_and_station_paths(data_dir)
    jobs.run_regional_forecast(
        spark, *source_paths, f"{workspace}/models", f"{workspace}/forecast", run_time
    )
    predictions = read_by_region_day(spark, f"{workspace}/forecast", HOURLY_COLUMNS)
    return predictions.select(
        "region", "city_id", "station_id", "horizon", "net_change"
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backtest each city's model on a two-day holdout against a no-change baseline."""
    return jobs.backtest_city_forecasts(
        spark, *_get_event_and_station_paths(data_dir), run_time
    )


def messages_to_forecasts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the forecasts from end-to-end cycles run 25 minutes before and at ``run_time``.

    Each cycle receives the messages and events that had arrived by its run time. A final cycle
    processes everything that arrived after ``run_time``.
    """
    workspace = new_workspace_path(spark, "cycle")
    features_path = copy_feature_table(spark, data_dir, BY_DAY)
    input_paths = (f"{workspace}/messages", f"{workspace}/arrivals")
    stations_path = table_path(data_dir, "stations")
    messages, events = (
        load_table(spark, data_dir, name) for name in ("sensor_messages", "raw_events")
    )
    arrival_times = events.select("ingested_at").union(messages.select("publish_time"))
    max_arrival_micros = arrival_times.agg(
        F.zeroifnull(F.unix_micros(F.max("ingested_at")))
    ).first()[0]
    cycle_times = [run_time - streams.FORECAST_INTERVAL, run_time]
    cutoffs = [timestamp_literal(cycle_time) for cycle_time in cycle_times]
    cycle_times.append(
        max(as_utc(run_time), EPOCH + max_arrival_micros * MICROSECOND)
        + streams.FORECAST_INTERVAL
    )
    batches_by_source = [
        split_at(messages, messages.publish_time, cutoffs),
        split_at(events, events.ingested_at, cutoffs),
    ]
    for cycle_time, *batches in zip(cycle_times, *batches_by_source, strict=True):
        for batch, input_path in zip(batches, input_paths):
            write_delivery(batch, input_path)
        streams.run_forecast_cycle(
            spark, *input_paths, stations_path, features_path, workspace, cycle_time
        )
    return read_live(spark, f"{workspace}/forecasts")


def stream_regional_forecasts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay the events in three batches and return the forecasts emitted by the stream.

    The first batch ends two hours before ``run_time`` and the second at ``run_time``. Each uses
    models retrained as of one hour before its cutoff. The third contains all remaining events.
    """
    workspace, (events_path, stations_path) = new_workspace_path(
        spark, "live-forecasts"
    ), _get_event_and_station_paths(data_dir)
    input_path = f"{workspace}/inbox"
    models_path = f"{workspace}/models"
    output_path = f"{workspace}/forecasts"
    state_paths = f"{workspace}/ledger", f"{workspace}/state"
    events = load_table(spark, data_dir, "raw_events")
    cutoffs = [run_time - 2 * HOUR, run_time]
    batches = split_at(
        events, events.ingested_at, [timestamp_literal(cutoff) for cutoff in cutoffs]
    )
    for cutoff, batch in zip([*cutoffs, None], batches, strict=True):
        if cutoff:
            jobs.train_hourly_forecast(
                spark, events_path, stations_path, models_path, cutoff - HOUR, 3, True
            )
        write_delivery(batch, input_path)
        finish(
            streams.refresh_forecasts(
                spark, input_path, stations_path, models_path, output_path, *state_paths
            )
        )
    return read_live(spark, output_path)


def nightly_predict_saved_model(
    spark: SparkSession,
    data_dir: str,
    env: str = "prod",
    run_time: datetime = NIGHTLY_RUN_TIME,
    nights: int = 3,
) -> DataFrame:
    """Run nightly predictions up to ``run_time`` with a model trained a day before the first run."""
    workspace = new_workspace_path(spark, "saved-nightly")
    source_paths = _get_event_and_station_paths(data_dir)
    jobs.train_nightly_model(
        spark, *source_paths, workspace, env, run_time - nights * DAY
    )
    for days_ago in reversed(range(nights)):
        trained_at = jobs.predict_next_day(
            spark, *source_paths, workspace, env, run_time - days_ago * DAY
        )
    trained_at_col = F.lit(trained_at).cast("timestamp").alias("trained_at")
    predictions = read_batches(spark, f"{workspace}/predictions")
    return predictions.select(
        "station_id", "prediction_time", "net_change", trained_at_col
    )


def forecast_from_stored_counts(
    spark: SparkSession,
    data_dir: str,
    env: str = "prod",
    first: datetime = FIRST_EXAMPLE_TIME,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Forecast each station's next three hours from stored counts with saved per-city models."""
    models_path, (events_path, stations_path) = new_workspace_path(
        spark, "count-models"
    ), _get_event_and_station_paths(data_dir)
    jobs.train_count_models(
        spark, events_path, stations_path, models_path, env, first, run_time
    )
    features_path = table_path(data_dir, "station_features")
    return jobs.predict_from_counts(
        spark, features_path, stations_path, models_path, env, run_time
    )


def published_forecast_accuracy(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return predictions, actuals and per-region error metrics for a day's three forecast jobs."""
    workspace = new_workspace_path(spark, "published-forecasts")
    source_paths = _get_event_and_station_paths(data_dir)
    forecast_paths = [
        f"{workspace}/{name}" for name in ("predictions", "six_hour", "regional")
    ]
    jobs.run_nightly_forecast(
        spark, *source_paths, workspace, "prod", floor_time(run_time, DAY)
    )
    jobs.train_hourly_forecast(
        spark, *source_paths, f"{workspace}/hourly_models", run_time
    )
    jobs.predict_hourly_forecast(
        spark, *source_paths, f"{workspace}/hourly_models", forecast_paths[1], run_time
    )
    jobs.run_regional_forecast(
        spark, *source_paths, f"{workspace}/city_models", forecast_paths[2], run_time
    )

    output_path = f"{workspace}/accuracy"
    comparison = prediction_jobs.measure_scheduled_forecasts(
        spark, *forecast_paths, *source_paths, output_path
    )
    metrics = read_json(
        spark, output_path, f"job string, {prediction_jobs.ACCURACY_SCHEMA}"
    )
    return join_dimension(comparison, metrics, ["job", "region", "dt"]).selectExpr(
        *("job", "region", "station_id", "coalesce(horizon, 1) AS horizon"),
        *("net_change AS predicted", "actual", "bias", "mae", "rmse"),
    )


def predictions_to_avro(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Archive the stored predictions as one Avro batch per run and read them back."""
    workspace = new_workspace_path(spark, "avro-batches")
    predictions_path = table_path(data_dir, "station_predictions")
    prediction_jobs.archive_predictions(
        spark, predictions_path, f"{workspace}/batches", f"{workspace}/aside", run_time
    )
    batches = read_batches(spark, f"{workspace}/batches")
    return batches.select("batch_name", "station_id", "net_change", "prediction_time")


def layout_predictions_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each region/day partition after publishing the latest day twice."""
    output_path = new_workspace_path(spark, "published-predictions")
    source_paths = [
        table_path(data_dir, name) for name in ("station_predictions", "stations")
    ]
    predictions = load_table(spark, data_dir, "station_predictions")
    latest_day = predictions.agg(utc_date(F.max(operators.predicted_at()))).first()[0]
    prediction_jobs.publish_predictions(spark, *source_paths, output_path)
    prediction_jobs.publish_predictions(
        spark, *source_paths, output_path, day=latest_day
    )
    return operators.summarize_by_region_day(read_by_region_day(spark, output_path))


def forecast_accuracy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write error metrics for stored predictions per region and day to JSON and read them back."""
    output_path = new_workspace_path(spark, "accuracy")
    predictions_path = table_path(data_dir, "station_predictions")
    prediction_jobs.measure_accuracy(
        spark, predictions_path, *_get_event_and_station_paths(data_dir), output_path
    )
    metrics = read_json(spark, output_path, prediction_jobs.ACCURACY_SCHEMA)
    return metrics.select("region", "dt", "prediction_count", "bias", "mae", "rmse")


def rebalancing_priorities(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank the stations in each city that are predicted to lose or gain the most bikes."""
    predictions = load_table(spark, data_dir, "station_predictions")
    return operators.rank_rebalancing_priorities(
        predictions, load_table(spark, data_dir, "stations"), top
    )


def _get_event_and_station_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "raw_events"), table_path(data_dir, "stations")
