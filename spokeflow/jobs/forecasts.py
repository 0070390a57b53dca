"""Forecast jobs: nightly next-day forecasts, and hourly forecasts with global or per-city models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.numbers import is_finite
from spokeflow.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MICROSECOND,
    as_utc,
    floor_time,
    timestamp_literal,
)
from spokeflow.models import counts
from spokeflow.models.errors import UnusableModelError
from spokeflow.models.forecast import (
    BLEND_REGRESSION,
    ForecastWindow,
    apply_forecaster,
    fit_forecaster,
    forecast,
    forecast_errors,
    forecast_inputs,
    history_from_events,
    training_examples,
)
from spokeflow.operators.labels import hourly_examples
from spokeflow.operators.predictions import region_or_unknown, with_batch_name
from spokeflow.sources.folders import Folder, cached, materialize, staged
from spokeflow.sources.forecast_models import ForecastModelRegistry
from spokeflow.sources.formats import read_json, write_avro, write_json, write_parquet
from spokeflow.sources.predictions import (
    HOURLY_PREDICTION_AVRO_SCHEMA,
    PREDICTION_AVRO_SCHEMA,
    write_by_region_day,
)
from spokeflow.sources.tables import read_table, create_single_partition_df

NIGHTLY_MODEL = "intercept double, coef array<double>, train_rows bigint"
MODEL_METADATA = (
    "env string, trained_at timestamp, validation_date date, description string"
)


def run_nightly_forecast(
    spark: SparkSession,
    event_table: str,
    stations: str,
    home: str,
    env: str,
    run_time: datetime,
) -> None:
    """Train on historical events, then predict each station's net change for the next 24 hours.

    The ``models``, ``metadata``, ``metrics`` and ``predictions`` outputs under ``home`` are partitioned
    by environment. If training fails, the previous model is kept and no predictions are written.
    """
    stations_df = read_table(spark, stations, schemas.STATIONS)
    outlook = _next_day_forecast_window(run_time)
    with cached(_load_history(spark, event_table, outlook)) as history:
        _train_nightly(history, stations_df, outlook, home, env)
        _predict_nightly(history, stations_df, outlook, home, env)


def train_nightly_model(
    spark: SparkSession,
    event_table: str,
    stations: str,
    home: str,
    env: str,
    run_time: datetime,
) -> None:
    """Validate a next-day model on the last day, then refit it on all days and save it."""
    stations_df = read_table(spark, stations, schemas.STATIONS)
    outlook = _next_day_forecast_window(run_time)
    _train_nightly(
        _load_history(spark, event_table, outlook), stations_df, outlook, home, env
    )


def predict_next_day(
    spark: SparkSession,
    event_table: str,
    stations: str,
    home: str,
    env: str,
    run_time: datetime,
) -> datetime | None:
    """Predict the next 24 hours with an environment's saved model and return its training timestamp.

    Each run writes one Avro batch named after the run's minute. Raises ``UnusableModelError`` if
    the model is missing or unfitted.
    """
    stations_df = read_table(spark, stations, schemas.STATIONS)
    outlook = _next_day_forecast_window(run_time)
    _predict_nightly(
        _load_history(spark, event_table, outlook), stations_df, outlook, home, env
    )
    metadata = read_json(
        spark, f"{home}/metadata", f"{MODEL_METADATA}, environment string"
    )
    trained_at_row = (
        metadata.filter(F.col("environment") == env)
        .select(F.unix_micros("trained_at"))
        .head()
    )
    return EPOCH + trained_at_row[0] * MICROSECOND if trained_at_row else None


def train_hourly_forecast(
    spark: SparkSession,
    event_table: str,
    stations: str,
    model_table: str,
    run_time: datetime,
    hours: int = 6,
    per_city: bool = False,
) -> None:
    """Train a global hourly model, or one per city, and publish the result to the model table."""
    stations_df = read_table(spark, stations, schemas.STATIONS)
    outlook = ForecastWindow(run_time, hours)
    examples = training_examples(
        _load_history(spark, event_table, outlook), stations_df, outlook
    )
    ForecastModelRegistry(spark, model_table).publish(
        fit_forecaster(examples, stations_df, per_city), run_time
    )


def predict_hourly_forecast(
    spark: SparkSession,
    event_table: str,
    stations: str,
    model_table: str,
    output: str,
    run_time: datetime,
    hours: int = 6,
) -> None:
    """Predict the next ``hours`` hours with the latest global model.

    Each run writes its own Avro batch within the day's partition, so runs on the same day do not
    overwrite each other.
    """
    model = (
        ForecastModelRegistry(spark, model_table)
        .current(run_time)
        .filter(F.col("city_id").isNull())
    )
    stations_df = read_table(spark, stations, schemas.STATIONS)
    if model.isEmpty() and not stations_df.isEmpty():
        raise UnusableModelError(
            f"{model_table} has no model for all cities as of {run_time}"
        )
    outlook = ForecastWindow(run_time, hours)
    inputs = forecast_inputs(
        _load_history(spark, event_table, outlook), stations_df, outlook
    )
    predictions = with_batch_name(forecast(inputs, model, outlook, per_city=False))
    write_avro(
        predictions, output, HOURLY_PREDICTION_AVRO_SCHEMA, folders=["dt", "batch_name"]
    )


def run_regional_forecast(
    spark: SparkSession,
    event_table: str,
    stations: str,
    model_table: str,
    output: str,
    run_time: datetime,
    region: str | None = None,
    hours: int = 3,
) -> None:
    """Train one model per city and publish hourly predictions partitioned by region and day.

    If ``region`` is set, only its partition is overwritten. A city with any station in the region
    is still trained on all its stations, so the predictions match those of a full run.
    """
    stations_df = read_table(spark, stations, schemas.STATIONS)
    in_region = F.lit(True) if region is None else region_or_unknown() == region
    if region is not None:
        stations_df = stations_df.join(
            stations_df.filter(in_region).select("city_id").distinct(), "city_id"
        )
    outlook = ForecastWindow(run_time, hours)
    registry = ForecastModelRegistry(spark, model_table)
    with staged(_load_history(spark, event_table, outlook)) as history:
        examples = training_examples(history, stations_df, outlook)
        registry.publish(fit_forecaster(examples, stations_df, per_city=True), run_time)
        inputs = forecast_inputs(history, stations_df.filter(in_region), outlook)
        predictions = forecast(
            inputs, registry.current(run_time), outlook, per_city=True
        )
        write_by_region_day(predictions, output, HOURLY_PREDICTION_AVRO_SCHEMA)


def backtest_city_forecasts(
    spark: SparkSession,
    event_table: str,
    stations: str,
    run_time: datetime,
    hours: int = 3,
    test_days: int = 2,
) -> DataFrame:
    """Return each city's hourly forecast errors for the last ``test_days``, training on earlier days.

    Every station with any history is evaluated on all test hours, even on days with no events.
    """
    stations_df = read_table(spark, stations, schemas.STATIONS)
    outlook = ForecastWindow(run_time, hours)
    is_test_period = F.col("period") >= -outlook.per_day * test_days
    placeholder_periods = F.explode(
        F.lit([-1, *range(-outlook.per_day * test_days, 0, outlook.per_day)])
    )
    history = materialize(_load_history(spark, event_table, outlook))
    placeholders = (
        history.select("station_id")
        .distinct()
        .withColumn("period", placeholder_periods)
    )
    history = history.unionByName(placeholders, allowMissingColumns=True)
    with (
        cached(training_examples(history, stations_df, outlook)) as examples,
        staged(
            fit_forecaster(examples.filter(~is_test_period), stations_df, per_city=True)
        ) as models,
    ):
        predictions = apply_forecaster(
            examples.filter(is_test_period), models, per_city=True
        )
        return materialize(predictions.groupBy("city_id").agg(*forecast_errors()))


def train_count_models(
    spark: SparkSession,
    event_table: str,
    stations: str,
    model_location: str,
    env: str,
    first: datetime,
    run_time: datetime,
    hours: int = 3,
) -> None:
    """Fit one model per city and horizon on the latest counts, and save the models for ``env``.

    Training examples cover the hours from ``first`` onward whose labels are complete at
    ``run_time``. Only events ingested before ``run_time`` are used.
    """
    events = read_table(spark, event_table, schemas.RAW_EVENTS)
    ingested_events = events.filter(F.col("ingested_at") < timestamp_literal(run_time))
    stations_df = read_table(spark, stations, schemas.STATIONS)
    last = floor_time(run_time, HOUR) - hours * HOUR
    examples = hourly_examples(
        ingested_events, stations_df, first, last, hours, only_known=False
    )
    models = counts.fit_count_models(examples, hours).withColumn("env", F.lit(env))
    write_parquet(models, model_location, folders=["env"])


def predict_from_counts(
    spark: SparkSession,
    feature_table: str,
    stations: str,
    model_location: str,
    env: str,
    run_time: datetime,
) -> DataFrame:
    """Apply the saved count models to the feature table. Every city in ``stations`` needs a model."""
    stations_df = read_table(spark, stations, schemas.STATIONS)
    models = _load_models(spark, model_location, counts.COUNT_MODELS_SCHEMA, env)
    if unmatched_station := stations_df.join(models, "city_id", "left_anti").first():
        raise UnusableModelError(
            f"environment {env!r} has no count models for {unmatched_station.city_id}"
        )
    features = read_table(spark, feature_table, schemas.STATION_FEATURES)
    return counts.apply_count_models(
        counts.current_counts(features, stations_df, run_time), models
    )


def _next_day_forecast_window(run_time: datetime) -> ForecastWindow:
    return ForecastWindow(as_utc(run_time), periods=1, period=DAY)


def _train_nightly(
    history: DataFrame,
    stations_df: DataFrame,
    outlook: ForecastWindow,
    home: str,
    env: str,
) -> None:
    if not env:
        raise ValueError("a run needs an environment")
    partition_cols = F.lit(env).alias("env"), F.lit(outlook.first_day - DAY).alias("dt")
    with staged(training_examples(history, stations_df, outlook)) as examples:
        validation_model = fit_forecaster(
            examples.filter("period < -1"), stations_df, per_city=False
        )
        validation_predictions = apply_forecaster(
            examples.filter("period = -1"), validation_model, per_city=False
        )
        metrics = validation_predictions.groupBy(*partition_cols).agg(
            *forecast_errors()
        )
        write_json(metrics, f"{home}/metrics", folders=["env", "dt"])
        model = fit_forecaster(examples, stations_df, per_city=False).drop("city_id")
        write_parquet(
            model.withColumn("env", F.lit(env)), f"{home}/models", folders=["env"]
        )
    _save_metadata(stations_df.sparkSession, f"{home}/metadata", env, outlook.start)


def _predict_nightly(
    history: DataFrame,
    stations_df: DataFrame,
    outlook: ForecastWindow,
    home: str,
    env: str,
) -> None:
    has_valid_coefs = (F.size("coef") == len(BLEND_REGRESSION.features)) & F.forall(
        "coef", is_finite
    )
    model = _load_models(stations_df.sparkSession, f"{home}/models", NIGHTLY_MODEL, env)
    model = model.filter(has_valid_coefs & is_finite(F.col("intercept")))
    if model.isEmpty() and not stations_df.isEmpty():
        raise UnusableModelError(f"environment {env!r} has no fitted model in {home}")
    inputs = forecast_inputs(history, stations_df, outlook)
    predictions = with_batch_name(forecast(inputs, model, outlook, per_city=False))
    write_avro(
        predictions,
        f"{home}/predictions",
        PREDICTION_AVRO_SCHEMA,
        ["env", "batch_name"],
    )


def _load_history(
    spark: SparkSession, event_table: str, outlook: ForecastWindow
) -> DataFrame:
    return history_from_events(
        read_table(spark, event_table, schemas.RAW_EVENTS), outlook
    )


def _load_models(spark: SparkSession, path: str, schema: str, env: str) -> DataFrame:
    if not Folder(spark, path).exists():
        raise UnusableModelError(f"no model was saved in {path}")
    return read_table(spark, path, f"{schema}, env string").filter(F.col("env") == env)


def _save_metadata(
    spark: SparkSession, path: str, env: str, run_time: datetime
) -> None:
    record = {
        "env": env,
        "trained_at": run_time,
        "validation_date": run_time.date() - DAY,
        "description": "Next-day net change from each station's daily means",
    }
    # Partition columns are omitted from the data files, so partition by a copy of env.
    metadata = create_single_partition_df(spark, [record], MODEL_METADATA).withColumn(
        "environment", F.col("env")
    )
    write_json(metadata, path, folders=["environment"])
