"""Pseudorandom sort keys that stay distinct for duplicate rows.

A row hash is stable across task retries, but it gives all duplicates of a row the same key and so
sends them to the same task. This module numbers the duplicates and derives a separate key for each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import explode_range
from spokeflow.operators.joins import join_dimension
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.sources.folders import materialize

COPIES_PER_CHUNK = 1000


def with_distinct_keys(df: DataFrame) -> DataFrame:
    """Assign a new ``key`` to every ``row`` with a duplicate key, preserving all rows.

    Identical rows are collapsed to one row and a count for the shuffle, then expanded in chunks
    across all tasks. New keys are derived from the old key, the row and the copy index, so they do
    not depend on how the input is partitioned.
    """
    key_counts = df.groupBy("key").agg(F.count("*").alias("uses"))
    duplicate_keys = materialize(key_counts.filter("uses > 1"))
    if duplicate_keys.isEmpty():
        return df
    flagged = join_dimension(df, duplicate_keys, ["key"])

    # JSON preserves field boundaries, and the string cast preserves the microseconds JSON drops.
    digest = F.sha2(F.concat(F.to_json("row"), F.col("row").cast("string")), 256).alias(
        "digest"
    )
    grouped = flagged.filter("uses IS NOT NULL").groupBy("key", digest)
    counts = grouped.agg(F.first("row").alias("row"), F.count("*").alias("copies"))
    chunks = counts.withColumn(
        "piece", explode_range(F.ceil(F.col("copies") / COPIES_PER_CHUNK))
    )
    chunks = chunks.repartition(get_shuffle_partitions(df), "digest", "piece")
    remaining = F.col("copies") - F.col("piece").cast("long") * COPIES_PER_CHUNK
    copies = chunks.withColumn(
        "copy", explode_range(F.least(remaining, F.lit(COPIES_PER_CHUNK)))
    )
    rekeyed = copies.select(
        F.xxhash64("key", "digest", "piece", "copy").alias("key"), "row"
    )
    return (
        flagged.filter("uses IS NULL").select("key", "row").union(materialize(rekeyed))
    )
