"""Helpers for Parquet tables with explicit schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. The path may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table registered in ``schemas.TABLES`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def compute_load_id(spark: SparkSession, *paths: str) -> str:
    """Compute a deterministic load ID from input file paths, sizes and modification times."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return f"files-{files.agg(F.hex(digest)).first()[0]}"


def create_single_partition_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame for small data such as model weights or run metadata."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
