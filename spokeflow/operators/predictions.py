"""Enrich and evaluate stored predictions, and rank stations for bike rebalancing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_pushdown_barrier
from spokeflow.functions.times import parse_zoned_time, utc_date
from spokeflow.operators.joins import join_dimension
from spokeflow.operators.labels import with_actual_net_change
from spokeflow.sources.folders import materialize

UNKNOWN_REGION = "unknown"


def region_or_unknown() -> Column:
    """Return the station's ``region``, or ``UNKNOWN_REGION`` if it is null."""
    return F.coalesce("region", F.lit(UNKNOWN_REGION))


def predicted_at() -> Column:
    """Parse ``prediction_time``, returning null unless it is a valid timestamp with a time zone."""
    return parse_zoned_time(F.col("prediction_time"))


def filter_valid_prediction_times(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a valid timestamp, adding the parsed value as ``predicted_at``."""
    parsed = predictions.withColumn(
        "predicted_at", with_pushdown_barrier(predicted_at())
    )
    return parsed.filter(F.col("predicted_at").isNotNull())


def with_batch_name(predictions: DataFrame) -> DataFrame:
    """Add ``batch_name`` from the raw run time, to the minute, such as ``202509241800_preds``."""
    minute = F.translate(F.substring("prediction_time", 1, 16), "-T:", "")
    return predictions.withColumn("batch_name", F.concat(minute, F.lit("_preds")))


def with_region_and_day(predictions: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's ``region`` and ``dt``, the UTC date of ``predicted_at``."""
    joined = join_dimension(
        predictions, stations.select("station_id", "region"), ["station_id"]
    )
    return joined.withColumns(
        {"region": region_or_unknown(), "dt": utc_date("predicted_at")}
    )


def summarize_by_region_day(predictions: DataFrame) -> DataFrame:
    """Compute the row count, distinct station count and total net change per region and day."""
    return predictions.groupBy("region", "dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("station_id").alias("station_count"),
        F.sum("net_change").alias("net_change_sum"),
    )


def with_actuals(
    predictions: DataFrame, events: DataFrame, stations: DataFrame
) -> DataFrame:
    """Deduplicate predictions and add their occurrence ``count``, ``actual``, ``region`` and ``dt``.

    An hourly prediction covers one hour from ``hour_start``; any other covers ``hours`` hours from
    its prediction time. Duplicates are aggregated first to avoid join fan-out.
    """
    intervals = filter_valid_prediction_times(predictions).withColumns(
        {
            "start": F.coalesce("hour_start", "predicted_at"),
            "hours": F.when(F.isnull("hour_start"), F.col("hours")).otherwise(1),
        }
    )
    intervals = intervals.drop("prediction_time", "hour_start")
    deduplicated = materialize(intervals.groupBy(intervals.columns).count())
    return with_region_and_day(
        with_actual_net_change(deduplicated, events, F.col("hours")), stations
    )


def accuracy(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute bias, MAE and RMSE per group from the output of ``with_actuals``."""
    error = F.col("net_change").cast("double") - F.col("actual")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    return df.groupBy(*group_cols).agg(
        F.sum("count").alias("prediction_count"),
        weighted_mean(error).alias("bias"),
        weighted_mean(F.abs(error)).alias("mae"),
        F.sqrt(weighted_mean(error * error)).alias("rmse"),
    )


def aggregate_hourly_runs(predictions: DataFrame) -> DataFrame:
    """Sum hourly predictions per station and run, so every row covers its run's full interval."""
    hourly_runs = predictions.filter(F.isnotnull("horizon")).groupBy(
        "station_id", "prediction_time"
    )
    run_totals = hourly_runs.agg(F.sum("net_change").alias("net_change"))
    return (
        predictions.filter(F.isnull("horizon"))
        .select(run_totals.columns)
        .union(run_totals)
    )


def rank_rebalancing_priorities(
    predictions: DataFrame, stations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each city's ``top_n`` ``emptying`` and ``filling`` stations by latest prediction.

    Spark limits each task to the top rows per city before the shuffle.
    """
    latest_expr = F.max(F.struct("predicted_at", "net_change")).alias("newest")
    latest = (
        filter_valid_prediction_times(predictions)
        .groupBy("station_id")
        .agg(latest_expr)
        .select("station_id", "newest.*")
    )
    change = F.col("net_change").cast("long")
    candidates = (
        latest.filter(change != 0)
        .join(stations, "station_id")
        .withColumn("direction", F.when(change < 0, "emptying").otherwise("filling"))
    )
    priority_window = Window.partitionBy("city_id", "direction").orderBy(
        F.abs(change).desc(), "station_id"
    )
    ranked = candidates.withColumn("priority", F.row_number().over(priority_window))
    return ranked.filter(F.col("priority") <= top_n).select(
        "city_id", "direction", "priority", "station_id", "net_change", "predicted_at"
    )
