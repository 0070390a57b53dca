"""SQL ``MERGE`` semantics on feature rows, for a single set of updates or a sequence of batches.

A merge key that contains a null never matches another key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_not_null
from spokeflow.operators.joins import join_dimension
from spokeflow.schemas import FEATURE_COLUMNS, FEATURE_KEY
from spokeflow.sources.folders import materialize


def match_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate the updates by key and compare them with the stored rows.

    ``staged`` is the number of updates with the key and ``copies`` the number of stored rows;
    ``differs`` is true if any stored row has a different value. Updates with a null in their key
    remain separate, unmatched rows. Using an aggregation instead of a join collapses heavily
    duplicated keys before the shuffle.
    """
    has_key = all_not_null(FEATURE_KEY)
    updates = updates.withColumn("staged", F.lit(1))
    stored_values = stored.select(
        *FEATURE_KEY, F.col("value").alias("old"), F.lit(1).alias("copies")
    )
    payload_columns = [
        name for name in updates.columns if name not in (*FEATURE_KEY, "staged")
    ]
    all_stored_equal = F.min("old").eqNullSafe(F.max("old")) & F.count("old").isin(
        0, F.count("copies")
    )
    up_to_date = all_stored_equal & F.max("old").eqNullSafe(F.max("value"))
    key_stats = (
        updates.unionByName(stored_values, allowMissingColumns=True)
        .filter(has_key)
        .groupBy(*FEATURE_KEY)
        .agg(
            *(F.max(name).alias(name) for name in payload_columns),
            F.count("staged").alias("staged"),
            F.count("copies").alias("copies"),
            ((F.count("copies") > 0) & ~up_to_date).alias("differs"),
        )
    )
    null_key_updates = updates.filter(~has_key).withColumns(
        {"copies": F.lit(0), "differs": F.lit(False)}
    )
    return key_stats.filter(F.col("staged") > 0).unionByName(null_key_updates)


def apply_updates(
    stored: DataFrame, updates: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Overwrite each stored row's ``value`` with that of its matching update, even if null.

    ``updates`` must have unique keys; ``size_bytes`` is its size, if known.
    """
    # Wrap the value in a struct to distinguish a null update from an unmatched row.
    new_values = updates.select(*FEATURE_KEY, F.struct("value").alias("_new"))
    value = F.when(F.col("_new").isNull(), F.col("value")).otherwise(
        F.col("_new.value")
    )
    return (
        join_dimension(stored, new_values, FEATURE_KEY, size_bytes)
        .withColumn("value", value)
        .drop("_new")
    )


def flag_rejected_batches(batches: DataFrame, rejected_ids: DataFrame) -> DataFrame:
    """Add a ``refused`` flag to staged rows, given the batch IDs from ``refused_batches``."""
    flagged = join_dimension(
        batches, rejected_ids.withColumn("refused", F.lit(True)), ["batch_id"]
    )
    return flagged.fillna({"refused": False})


def refused_batches(batches: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of every batch that cannot be merged because of duplicate keys."""
    key_counts = (
        batches.filter(all_not_null(FEATURE_KEY))
        .groupBy("batch_id", *FEATURE_KEY)
        .count()
    )
    return key_counts.filter(F.col("count") > 1).select("batch_id").distinct()


def collapse_batch_updates(batches: DataFrame) -> DataFrame:
    """Return one set of updates equivalent to merging all batches in ascending ``batch_id`` order.

    Each key takes its value from its latest batch. All rows with a null in their key are kept.
    """
    grouped = batches.filter(all_not_null(FEATURE_KEY)).groupBy(*FEATURE_KEY)
    latest = grouped.agg(F.max_by("value", "batch_id").alias("value"))
    return (
        batches.filter(~all_not_null(FEATURE_KEY))
        .select(*FEATURE_COLUMNS)
        .unionByName(latest)
    )


def compute_batch_merge_counts(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows each batch would insert and update if merged in order, without merging.

    A new key is inserted by the first accepted batch that contains it, and later batches with that
    key update the inserted row. For an existing key, each merge updates all matching stored rows.
    """
    flagged = flag_rejected_batches(batches, materialize(refused_batches(batches)))
    is_accepted = ~F.col("refused")
    key_occurrences = flagged.filter(is_accepted).select(*FEATURE_KEY, "batch_id")
    key_occurrences = key_occurrences.unionByName(
        stored.select(*FEATURE_KEY), allowMissingColumns=True
    )
    key_stats = (
        key_occurrences.filter(all_not_null(FEATURE_KEY))
        .groupBy(*FEATURE_KEY)
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.count_if(F.col("batch_id").isNull()).alias("copies"),
        )
        .filter(F.col("first_batch").isNotNull())
    )
    is_first_occurrence = (F.col("copies") == 0) & (
        F.col("batch_id") == F.col("first_batch")
    )
    is_insert = ~all_not_null(FEATURE_KEY) | is_first_occurrence
    match_count = F.when(
        is_accepted & ~is_insert, F.greatest("copies", F.lit(1))
    ).otherwise(0)
    merge_counts = (
        join_dimension(flagged, materialize(key_stats), FEATURE_KEY)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("staged_rows"),
            F.bool_or("refused").alias("refused"),
            F.count_if(is_accepted & is_insert).alias("inserted_rows"),
            F.sum(match_count).alias("updated_rows"),
        )
    )
    return merge_counts.withColumn(
        "affected_rows", F.col("inserted_rows") + F.col("updated_rows")
    )
