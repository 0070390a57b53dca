"""Serialize feature rows into per-window batches of JSON lines for auditing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_pushdown_barrier
from spokeflow.operators.running import with_running_totals
from spokeflow.schemas import FEATURE_COLUMNS, FEATURE_ROWS
from spokeflow.sources.formats import JSON_OPTIONS, TIME_OPTIONS

BATCH_SIZE = 500
# A window has one row per station. Above this station count, windows are split across tasks.
STATIONS_PER_TASK = 100_000

_WINDOW_KEYS = ["feature_name", "window_len", "as_of"]


def serialize_batch_lines(
    features: DataFrame, station_count: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Serialize each window into JSON arrays of up to ``batch_size`` rows, ordered by station.

    Returns one ``line`` per batch. ``station_count`` is the approximate maximum number of stations
    per window and only affects parallelism. Columns outside the feature schema act as additional
    grouping keys and are preserved in the output.
    """
    extra_cols = features.drop(*FEATURE_COLUMNS).columns
    indexed = _with_row_index(
        features, F.col("station_id"), station_count, [*extra_cols, *_WINDOW_KEYS]
    )
    batches = indexed.groupBy(
        *extra_cols, *_WINDOW_KEYS, F.expr(f"place div {batch_size}")
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct(*FEATURE_COLUMNS)))
    return batches.agg(F.to_json(sorted_rows, JSON_OPTIONS).alias("line")).select(
        "line", *extra_cols
    )


def max_rows_per_window(features: DataFrame) -> int:
    """Return the row count of the largest window."""
    return features.groupBy(_WINDOW_KEYS).count().agg(F.max("count")).first()[0] or 0


def parse_batch_lines(lines: DataFrame, station_count: int) -> DataFrame:
    """Parse ``serialize_batch_lines`` output into window keys, ``batch_no``, stations and values."""
    batches = lines.select(
        with_pushdown_barrier(_parse_feature_rows()).alias("rows")
    ).select(
        *(F.col("rows")[0][name].alias(name) for name in _WINDOW_KEYS),
        F.col("rows.station_id").alias("station_ids"),
        F.col("rows.value").alias("counts"),
    )
    indexed = _with_row_index(
        batches, F.col("station_ids")[0], station_count, _WINDOW_KEYS
    )
    batch_no = F.col("place").cast("int").alias("batch_no")
    return indexed.select(*_WINDOW_KEYS, batch_no, "station_ids", "counts")


def overwritten_counts(lines: DataFrame) -> DataFrame:
    """Count and sum entries per ``run_day`` and window, and count those a later run overwrites."""
    entries = lines.select("run_day", F.inline(_parse_feature_rows()))
    last_run = F.max("run_day").over(Window.partitionBy("station_id", *_WINDOW_KEYS))
    return (
        entries.withColumn("last_run", last_run)
        .groupBy("run_day", *_WINDOW_KEYS)
        .agg(
            F.count("*").alias("entries"),
            F.sum(F.col("value").cast("long")).alias("event_count"),
            F.expr(
                "count_if(station_id IS NOT NULL AND run_day < last_run) AS overwritten"
            ),
        )
    )


def _parse_feature_rows() -> Column:
    return F.from_json("line", f"array<struct<{FEATURE_ROWS}>>", TIME_OPTIONS)


def _with_row_index(
    df: DataFrame, station_col: Column, station_count: int, partition_cols: list[str]
) -> DataFrame:
    """Add ``place``, the zero-based row index within each window, ordered by ``station_col``."""
    sort_order = station_col.asc_nulls_first()
    if station_count <= STATIONS_PER_TASK:
        window_spec = Window.partitionBy(*partition_cols).orderBy(sort_order)
        return df.withColumn("place", F.row_number().over(window_spec) - 1)
    running_counts = with_running_totals(
        df.withColumn("rows", F.lit(1)), [sort_order], ["rows"], partition_cols
    )
    return running_counts.select(
        *df.columns, (F.col("rows_through") - 1).alias("place")
    )
