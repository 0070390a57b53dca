"""Jobs that store historical predictions and evaluate them against actuals."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.times import DAY, HOUR
from spokeflow.operators import predictions as operators
from spokeflow.sources.folders import materialize, new_run_path
from spokeflow.sources.formats import write_json, write_parquet
from spokeflow.sources.predictions import (
    read_predictions,
    write_batches,
    write_by_region_day,
)
from spokeflow.sources.tables import read_table

ACCURACY_SCHEMA = "region string, dt date, prediction_count bigint, bias double, mae double, rmse double"


def archive_predictions(
    spark: SparkSession,
    predictions: str,
    archive: str,
    set_aside_root: str,
    run_time: datetime,
) -> str:
    """Archive each prediction run as Avro under its batch name.

    Rows without a valid timestamp cannot be assigned to a run. They are quarantined in a new
    directory, whose path is returned.
    """
    predictions_df = read_table(spark, predictions, schemas.STATION_PREDICTIONS)
    quarantine_path = new_run_path(set_aside_root, run_time)
    write_parquet(
        predictions_df.filter(operators.predicted_at().isNull()), quarantine_path
    )
    write_batches(
        operators.with_batch_name(
            operators.filter_valid_prediction_times(predictions_df)
        ),
        archive,
    )
    return quarantine_path


def publish_predictions(
    spark: SparkSession,
    predictions: str,
    stations: str,
    output: str,
    day: date | None = None,
) -> None:
    """Publish predictions as Avro partitioned by region and day, optionally for a single ``day``."""
    predictions_df = operators.with_region_and_day(
        operators.filter_valid_prediction_times(
            read_table(spark, predictions, schemas.STATION_PREDICTIONS)
        ),
        read_table(spark, stations, schemas.STATIONS),
    )
    write_by_region_day(
        predictions_df if day is None else predictions_df.filter(F.col("dt") == day),
        output,
    )


def measure_accuracy(
    spark: SparkSession,
    predictions: str,
    event_table: str,
    stations: str,
    output: str,
    hours: int = 6,
) -> None:
    """Write per-region error metrics for historical predictions as JSON, partitioned by day.

    The input may be Parquet or Avro. Non-hourly predictions cover ``hours`` from their timestamp.
    """
    predictions_df = read_predictions(spark, predictions).withColumn(
        "hours", F.lit(hours)
    )
    evaluation_df = _with_actuals(predictions_df, event_table, stations)
    write_json(
        operators.accuracy(evaluation_df, "region", "dt"), output, folders=["dt"]
    )


def measure_scheduled_forecasts(
    spark: SparkSession,
    nightly: str,
    six_hour: str,
    regional: str,
    event_table: str,
    stations: str,
    output: str,
) -> DataFrame:
    """Evaluate the Avro output of the three forecast jobs and return predictions with their actuals.

    Error metrics per job and region are written as JSON, partitioned by day.
    """
    paths = {"nightly": nightly, "six_hour": six_hour, "regional": regional}
    job_dfs = (
        read_predictions(spark, paths[job]).withColumn("job", F.lit(job))
        for job in paths
    )
    predictions_df = reduce(DataFrame.union, job_dfs).withColumn(
        "hours", F.lit(DAY // HOUR)
    )
    evaluation_df = materialize(_with_actuals(predictions_df, event_table, stations))
    write_json(
        operators.accuracy(evaluation_df, "job", "region", "dt"), output, folders=["dt"]
    )
    return evaluation_df


def plan_rebalancing(
    spark: SparkSession, predictions: str, stations: str, top: int = 5
) -> DataFrame:
    """Return each city's top stations to rebalance, using their latest Parquet or Avro predictions."""
    runs = operators.aggregate_hourly_runs(read_predictions(spark, predictions))
    stations_df = read_table(spark, stations, schemas.STATIONS)
    return operators.rank_rebalancing_priorities(runs, stations_df, top)


def _with_actuals(predictions: DataFrame, event_table: str, stations: str) -> DataFrame:
    events = read_table(predictions.sparkSession, event_table, schemas.RAW_EVENTS)
    stations_df = read_table(predictions.sparkSession, stations, schemas.STATIONS)
    return operators.with_actuals(predictions, events, stations_df)
