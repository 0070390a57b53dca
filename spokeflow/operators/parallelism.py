"""Partitioning helpers that control task parallelism and output file counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SPLIT_FACTOR = 8
TASKS_PER_OUTPUT_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    A few megabytes of compressed messages take seconds to parse. Scans that already have enough
    partitions, as large ones do, are not shuffled.
    """
    if df.isStreaming:
        return df
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_cores, num_partitions * MAX_SPLIT_FACTOR))
        if 0 < 2 * num_partitions < num_cores
        else df
    )


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance each output partition across a few tasks to limit its file count.

    Salting avoids writing a partition from a single task, and adaptive query execution further
    splits large partitions by size.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.lit(TASKS_PER_OUTPUT_PARTITION))
    )
    return salted.hint("rebalance", *partition_cols, "_salt").drop("_salt")


def repartition_by_row_count(
    df: DataFrame, partition_col: str, rows_per_file: int
) -> DataFrame:
    """Repartition so each output partition uses as few tasks as ``rows_per_file`` allows."""
    partition_hash = F.xxhash64(partition_col)
    file_counts = {
        key: math.ceil(n / rows_per_file)
        for key, n in df.groupBy(partition_hash).count().collect()
    }
    num_files = F.coalesce(
        *(F.when(partition_hash == key, n) for key, n in file_counts.items() if n > 1),
        F.lit(1)
    )
    # Include the Spark partition ID in the hash so identical rows can be split across files.
    bucketed = df.withColumn(
        "_file", F.pmod(F.hash("*", F.spark_partition_id()), num_files)
    )
    num_partitions = max(
        get_shuffle_partitions(df), sum(file_counts.values()) - len(file_counts)
    )
    return bucketed.repartition(num_partitions, partition_col, "_file").drop("_file")
