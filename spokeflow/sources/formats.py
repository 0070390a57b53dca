"""Parquet, CSV, JSON and Avro I/O, configured for lossless round trips."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from spokeflow.operators.parallelism import rebalance_for_write

# The short name "avro" needs an extra jar; this class ships with Spark itself.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

TIME_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
JSON_OPTIONS = {**TIME_OPTIONS, "ignoreNullFields": "false"}

# RFC 4180: quotes are escaped by doubling; backslashes and whitespace are literal. An explicit
# line separator stops the reader from normalising line breaks inside quoted values.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap their size to allow parallel reads.
CSV_RECORDS_PER_FILE = 500_000


def write_parquet(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write Snappy-compressed Parquet.

    If ``folders`` lists partition columns, use dynamic partition overwrite. Otherwise ``path``
    must not exist.
    """
    _writer(rows, folders).parquet(path, compression="snappy")


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV to a new path, with a header, ISO-8601 timestamps and empty fields for nulls."""
    writer = rows.write.options(**CSV_OPTIONS, **TIME_OPTIONS)
    writer.option("maxRecordsPerFile", CSV_RECORDS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read CSV files written by ``write_csv``.

    Without a schema, column names come from the header. Columns are read as strings unless
    ``infer_types`` enables schema inference, which costs an extra pass over the data.
    """
    reader = spark.read.options(**CSV_OPTIONS, timeZone="UTC")
    return reader.csv(path, schema=schema, inferSchema=infer_types)


def write_json(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write JSON Lines, with the same partitioning and overwrite rules as ``write_parquet``."""
    _writer(rows, folders).options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_json``, failing on records that do not match the schema."""
    return spark.read.schema(schema).options(**TIME_OPTIONS, mode="FAILFAST").json(path)


def build_avro_schema(name: str, **field_types: str | dict) -> dict:
    """Build an Avro record schema with non-nullable fields."""
    fields = [
        {"name": field, "type": avro_type} for field, avro_type in field_types.items()
    ]
    return {"type": "record", "namespace": "spokeflow", "name": name, "fields": fields}


def write_avro(
    rows: DataFrame, path: str, avro_schema: Mapping, folders: Sequence[str] = ()
) -> None:
    """Write Snappy Avro, with the same partitioning and overwrite rules as ``write_parquet``.

    Consumers rely on the Avro schema, so it is never inferred.
    """
    if not avro_schema:
        raise ValueError("Avro files need a declared record schema")
    rows = rows.select(*(field["name"] for field in avro_schema["fields"]), *folders)
    writer = _writer(rows, folders).format(AVRO)
    writer.options(avroSchema=json.dumps(avro_schema), compression="snappy").save(path)


def read_avro(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Avro files. The schema also sets the partition column types."""
    return spark.read.format(AVRO).schema(schema).load(path)


def _writer(rows: DataFrame, folders: Sequence[str]) -> DataFrameWriter:
    if not folders:
        return rows.write
    writer = rebalance_for_write(rows, folders).write.partitionBy(*folders)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
