"""Distributed running totals for ordered data that is too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.sources.folders import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_through`` (inclusive running sum) and ``<col>_total`` for each value column.

    ``order_by`` must have no ties within a group. Rows are range-partitioned into blocks, one per
    task. Each block's running sum is computed independently and then offset by the preceding
    blocks' subtotals, so only the subtotals are shuffled to a single task. Range boundaries are
    sampled, so the blocks are materialized to keep them consistent across both passes and retries.
    """
    range_partitioned = df.repartitionByRange(*group_by, *order_by)
    block_key = F.struct(*group_by, F.spark_partition_id().alias("_number"))
    blocks = materialize(range_partitioned.withColumn("_block", block_key))

    group_window = Window.partitionBy(*(f"_block.{name}" for name in group_by)).orderBy(
        "_block._number"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = blocks.groupBy("_block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        "_block",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_before")
            for name in value_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in value_cols
        ),
    )

    running_window = Window.partitionBy("_block").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = blocks.withColumns(
        {f"_{name}_within": F.sum(name).over(running_window) for name in value_cols}
    )
    return local_sums.join(offsets, "_block").selectExpr(
        *df.columns,
        *(f"_{name}_before + _{name}_within AS {name}_through" for name in value_cols),
        *(f"{name}_total" for name in value_cols),
    )
