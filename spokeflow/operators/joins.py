"""Join helpers with size-based broadcasting and salting for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from spokeflow.functions.columns import explode_range
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.sources.formats import JSON_OPTIONS

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_SHARE = 0.01
CONSTANT_ROWS = 1000


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of a row of scalars, strings and numeric arrays."""
    size = F.lit(8 + 8 * len(rows.columns)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += F.coalesce(8 * F.array_size(field.name), F.lit(0))
    return size


def estimate_table_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame. This evaluates the DataFrame once."""
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Left-join ``dimension``, which has at most one row per join key, to ``facts``.

    A small dimension is broadcast; its ``size`` in bytes is estimated if not provided. Otherwise
    both sides are shuffled and hot keys are salted across all shuffle partitions.
    """
    if size is None:
        size = estimate_table_bytes(dimension)
    if size <= BROADCAST_BYTES:
        return facts.join(F.broadcast(dimension), list(join_keys), "left")
    return _salted_join(facts, dimension, join_keys)


def prefilter_by_broadcast(facts: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Semi-join ``facts`` with ``filter_keys`` if the latter is small enough to broadcast.

    Otherwise ``facts`` is returned unchanged. This is only an optimization, so the caller must
    still filter its result.
    """
    if estimate_table_bytes(filter_keys) > BROADCAST_BYTES:
        return facts
    return facts.join(F.broadcast(filter_keys), filter_keys.columns, "left_semi")


def cross_join_small(rows: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``rows`` with a small DataFrame, such as the models used for scoring.

    With up to ``CONSTANT_ROWS`` rows, ``small_df`` is embedded in the query plan as a literal to
    avoid a shuffle. Above that, ``rows`` is hashed into one block per shuffle partition and
    ``small_df`` is replicated for each block.
    """
    json_rows = small_df.select(F.to_json(F.struct("*"), JSON_OPTIONS)).take(
        CONSTANT_ROWS + 1
    )
    if len(json_rows) <= CONSTANT_ROWS:
        json_literal = F.lit(f"[{','.join(row[0] for row in json_rows)}]")
        row_array = F.from_json(json_literal, ArrayType(small_df.schema), JSON_OPTIONS)
        return rows.select("*", F.inline(row_array))
    num_partitions = get_shuffle_partitions(rows)
    bucketed = rows.withColumn(
        "_block", F.pmod(F.hash(*rows.columns), F.lit(num_partitions))
    )
    replicated = small_df.withColumn("_block", explode_range(num_partitions))
    return bucketed.join(replicated.hint("merge"), "_block").drop("_block")


def _salted_join(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Salt the hot keys (at most ``1 / HOT_SHARE``) and replicate only their dimension rows."""
    key_hash = F.xxhash64(*join_keys)
    hot_key_hashes = (
        facts.select(key_hash.alias("digest"))
        .freqItems(["digest"], HOT_SHARE)
        .first()[0]
    )
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(facts)
    ).otherwise(1)
    salted = facts.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    replicated = dimension.withColumn("_salt", explode_range(num_salts))
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
