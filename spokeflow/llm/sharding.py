"""Two-pass shuffling and sharding of a corpus, using only built-in Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second loads
each bucket and applies a Fisher-Yates shuffle. Concatenating the buckets gives a uniform shuffle of
the corpus, which is split into equally sized shards.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.columns import let
from spokeflow.llm.repeats import with_distinct_keys
from spokeflow.operators.joins import estimate_row_bytes
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.running import with_running_totals
from spokeflow.sources.folders import materialize, staged

BUCKET_BYTES = 4 << 20
BUCKETS_PER_TASK = 4
SHUFFLE_BYTES_PER_ROW = 200


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it. Shard sizes differ by at most one row.

    Slots are consecutive from 0. The order depends on the rows, the seed and the bucket size, but
    not on the input partitioning, so task retries are deterministic. Duplicate texts and duplicate
    rows are preserved and shuffled like any other rows. Null ids and texts are hashed like other
    values. A text larger than the bucket size only enlarges its own bucket. Empty input produces
    empty output. The new columns overwrite existing columns with the same names.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    docs = docs.drop("shard", "slot")
    renamed = docs.toDF(*(f"column{i}" for i in range(len(docs.columns))))
    total_bytes = (
        renamed.agg(F.sum(estimate_row_bytes(renamed) + SHUFFLE_BYTES_PER_ROW)).first()[
            0
        ]
        or 1
    )
    num_buckets = math.ceil(total_bytes / bucket_bytes)
    num_partitions = max(
        get_shuffle_partitions(docs), math.ceil(num_buckets / BUCKETS_PER_TASK)
    )

    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucketed = with_distinct_keys(
        docs.select(key.alias("key"), F.struct("*").alias("row"))
    )
    bucketed = bucketed.withColumn("bucket", F.pmod("key", F.lit(num_buckets)))
    with staged(bucketed.groupBy("bucket").agg(F.count("*").alias("rows"))) as counts:
        bucket_offsets = materialize(
            with_running_totals(counts, [F.col("bucket")], ["rows"])
        )

    grouped = bucketed.repartition(num_partitions, "bucket").groupBy("bucket")
    grouped = grouped.agg(F.collect_list(F.struct("key", "row")).alias("members"))
    with_offsets = grouped.join(bucket_offsets.hint("shuffle_hash"), "bucket")
    indices = F.sequence(F.lit(0), F.size("members") - 1)
    indices_by_key = F.sort_array(
        F.arrays_zip("members.key", indices.alias("arrival"))
    )["arrival"]
    draws = F.transform(
        indices, lambda i: F.pmod(F.xxhash64(F.lit(seed), "bucket", i), i + 1)
    )
    shuffled = let(
        indices_by_key,
        lambda order: F.transform(
            fisher_yates(draws), lambda i: F.col("members")[order[i]]["row"]
        ),
    )
    sharded = with_offsets.select(
        F.expr("rows_through - rows AS start"), "rows_total", F.posexplode(shuffled)
    ).selectExpr("col", "rows_total", "start + pos AS position")
    sharded = sharded.withColumn(
        "shard", F.expr(f"int(position * {num_shards} div rows_total)")
    )
    slot_expr = (
        f"position - (shard * rows_total + {num_shards - 1}) div {num_shards} AS slot"
    )
    return sharded.selectExpr("col.*", "shard", slot_expr)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new path, partitioned by shard, and read it back.

    Each shard has one Parquet file per task that wrote to it, and each file is sorted by slot.
    """
    sharded = shuffle_into_shards(docs, num_shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(draws: Column) -> Column:
    """Permute 0 to n - 1 by swapping index ``i`` with ``draws[i] <= i``, from last to first.

    Spark arrays are immutable, so applying the swaps would take quadratic time. They are traced
    instead. Index ``i`` receives the value then at ``draws[i]``: the original value, unless a
    higher step swapped with that index, in which case the value at the lowest such step, and so on.
    """
    by_place = F.sort_array(F.flatten(F.transform(draws, _swap_and_marker)))
    return let(let(by_place, _with_next_visits), _resolve_permutation)


def _swap_and_marker(draw: Column, step: Column) -> Column:
    """Build a swap entry at the drawn index and a marker that precedes higher steps at ``step``."""
    entry_type = "struct<place: int, step: int, is_marker: boolean>"
    swap = F.struct(draw, step, F.lit(False))
    marker = F.struct(step, step, F.lit(True))
    return F.array(swap.cast(entry_type), marker.cast(entry_type))


def _with_next_visits(by_place: Column) -> Column:
    """Link each entry to the ``next`` higher step at its index, then sort by step, marker first."""

    def link_to_next(entry: Column, index: Column) -> Column:
        next_entry = F.get(by_place, index + 1)
        next_step = F.when(next_entry["place"] == entry["place"], next_entry["step"])
        sort_key = 2 * entry["step"] + (~entry["is_marker"]).cast("int")
        return F.struct(
            sort_key, entry["place"].alias("place"), next_step.alias("next")
        )

    return F.sort_array(F.transform(by_place, link_to_next))


def _resolve_permutation(by_step: Column) -> Column:
    """Resolve the marker chains by pointer doubling and return the value each swap selects."""
    steps = F.sequence(F.lit(0), F.shiftright(F.size(by_step), 1) - 1)
    pointers = F.transform(
        steps, lambda step: F.coalesce(by_step[2 * step]["next"], step)
    )
    rounds = F.sequence(F.lit(1), F.log2(F.size(by_step)).cast("int"))
    chain_ends = F.aggregate(
        rounds, pointers, lambda acc, _: F.transform(acc, lambda step: acc[step])
    )

    def resolve_swaps(origins: Column) -> Column:
        swaps = F.transform(steps, lambda step: by_step[2 * step + 1])
        return F.transform(
            swaps, lambda swap: F.coalesce(origins[swap["next"]], swap["place"])
        )

    return let(chain_ends, resolve_swaps)
