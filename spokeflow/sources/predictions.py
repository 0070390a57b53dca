"""Avro readers and writers for predictions."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas
from spokeflow.sources.formats import build_avro_schema, read_avro, write_avro
from spokeflow.sources.tables import read_table

_AVRO_TIMESTAMP = {"type": "long", "logicalType": "timestamp-micros"}

PREDICTION_AVRO_SCHEMA = build_avro_schema(
    "Prediction", station_id="string", net_change="int", prediction_time="string"
)
HOURLY_PREDICTION_AVRO_SCHEMA = build_avro_schema(
    "HourlyPrediction",
    station_id="string",
    net_change="int",
    prediction_time="string",
    city_id="string",
    horizon="int",
    hour_start=_AVRO_TIMESTAMP,
)
LIVE_PREDICTION_AVRO_SCHEMA = build_avro_schema(
    "LivePrediction",
    **{
        field["name"]: field["type"]
        for field in HOURLY_PREDICTION_AVRO_SCHEMA["fields"]
    },
    trained_for=["null", _AVRO_TIMESTAMP],
)
HOURLY_COLUMNS = (
    f"{schemas.STATION_PREDICTIONS}, city_id string, horizon int, hour_start timestamp"
)


def write_batches(predictions: DataFrame, path: str) -> None:
    """Write predictions partitioned by ``batch_name``, overwriting batches with the same name."""
    write_avro(predictions, path, PREDICTION_AVRO_SCHEMA, folders=["batch_name"])


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by ``write_batches``."""
    return read_avro(spark, path, f"{schemas.STATION_PREDICTIONS}, batch_name string")


def write_by_region_day(
    predictions: DataFrame, path: str, avro_schema: dict = PREDICTION_AVRO_SCHEMA
) -> None:
    """Write ``region=.../dt=...`` partitions, overwriting only those present in the input."""
    write_avro(predictions, path, avro_schema, folders=["region", "dt"])


def read_by_region_day(
    spark: SparkSession, path: str, schema: str = schemas.STATION_PREDICTIONS
) -> DataFrame:
    """Read predictions written by ``write_by_region_day``."""
    df = read_avro(spark, path, f"{schema}, region string, dt date")
    # Regions are never null on write, but empty-string partition values are read back as null.
    return df.fillna({"region": ""})


def write_live(predictions: DataFrame, path: str) -> None:
    """Write one live forecast run, partitioned by region, day and ``batch_name``."""
    write_avro(
        predictions,
        path,
        LIVE_PREDICTION_AVRO_SCHEMA,
        folders=["region", "dt", "batch_name"],
    )


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """Read all forecasts written by ``write_live``. ``trained_for`` identifies the model used."""
    schema = f"{HOURLY_COLUMNS}, trained_for timestamp, batch_name string"
    return read_by_region_day(spark, path, schema).select(
        *("prediction_time", "region", "city_id", "station_id"),
        *("horizon", "hour_start", "net_change", "trained_for"),
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions from Parquet or any job's Avro output, regardless of partition layout.

    ``horizon`` and ``hour_start`` are null unless the predictions are hourly.
    """
    df = read_table(spark, path, HOURLY_COLUMNS)
    if any(file.endswith(".avro") for file in df.inputFiles()):
        df = read_avro(spark, path, HOURLY_COLUMNS)
    return df.select(
        "station_id", "net_change", "prediction_time", "horizon", "hour_start"
    )
