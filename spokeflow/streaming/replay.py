"""Replay archived data through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.sources.folders import temporary_workspace, new_workspace_path
from spokeflow.streaming.runner import finish


def split_at(df: DataFrame, arrival: Column, split_points: Sequence) -> list[DataFrame]:
    """Split rows into consecutive batches. Rows with a null ``arrival`` go in the first batch."""
    at_or_after = [arrival.isNotNull() & (arrival >= point) for point in split_points]
    bounds = zip([F.lit(True), *at_or_after], [*at_or_after, F.lit(False)])
    return [
        df.filter(reached_start & ~reached_end) for reached_start, reached_end in bounds
    ]


def split_in_half(df: DataFrame, arrival_column: str) -> list[DataFrame]:
    """Split rows into two consecutive batches at the approximate median of ``arrival_column``."""
    arrival = F.col(arrival_column).cast("long")
    median = df.agg(F.percentile_approx(arrival, 0.5, 100)).first()[0]
    return split_at(df, arrival, [median or 0])


def write_delivery(df: DataFrame, source_dir: str) -> None:
    """Append rows as Parquet to a stream's source directory."""
    df.write.mode("append").parquet(source_dir)


def replay(
    batches: Sequence[DataFrame], job: Callable[..., StreamingQuery], **outputs: str
) -> None:
    """Run ``job`` on each batch in order, restarting from its checkpoint between batches."""
    spark = batches[0].sparkSession
    checkpoint = new_workspace_path(spark, "replay-checkpoint")
    with temporary_workspace(spark, "replay-inbox") as source_dir:
        for batch_df in batches:
            write_delivery(batch_df, source_dir)
            finish(job(spark, source=source_dir, checkpoint=checkpoint, **outputs))
