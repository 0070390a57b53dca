"""Compute each station's daily requirement for bikes and free docks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.catalog import signed_delta
from spokeflow.functions.times import MINUTE, utc_date, window_start
from spokeflow.operators.labels import filter_movement_events


def compute_daily_stock_needs(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the peak bike deficit and surplus per station in ``stations`` and UTC day.

    Both are relative to the balance at 00:00. Events with the same timestamp are applied together.
    Each peak is returned with the timestamp it was first reached, or null if the peak is 0. To
    avoid sorting a station's full day of events, each minute is pre-aggregated to its total and
    extremes, leaving at most 1,440 rows per day.
    """
    timestamp_segments = filter_movement_events(events).groupBy(
        "station_id", F.col("ts_iso").alias("start")
    )
    timestamp_segments = timestamp_segments.agg(
        F.sum(signed_delta()).alias("change")
    ).selectExpr(
        "*",
        "struct(change AS level, start AS at) AS low",
        "struct(-change AS level, start AS at) AS high",
    )
    minute_segments = _merge_segments(
        timestamp_segments.withColumn("span", window_start("start", MINUTE))
    )
    minute_segments = minute_segments.withColumnRenamed("span", "start")
    day_segments = _merge_segments(
        minute_segments.withColumn("span", utc_date("start"))
    )
    return day_segments.join(stations, "station_id").selectExpr(
        *("city_id", "station_id", "span AS dt"),
        "try_cast(greatest(-low.level, 0) AS long) AS bikes_needed",
        "if(low.level < 0, low.at, NULL) AS emptiest_at",
        "try_cast(greatest(-high.level, 0) AS long) AS free_docks_needed",
        "if(high.level < 0, high.at, NULL) AS fullest_at",
        "try_cast(change AS long) AS net_change",
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments into one per station and ``span``.

    Each segment has a net ``change`` and two structs holding a minimum ``level`` and its timestamp
    ``at``: ``low`` for the balance, and ``high`` for the negated balance.
    """
    window_spec = Window.partitionBy("station_id", "span").orderBy("start")
    with_opening_balance = segments.withColumn(
        "opening", F.sum("change").over(window_spec) - F.col("change")
    )
    return with_opening_balance.groupBy("station_id", "span").agg(
        F.sum("change").alias("change"),
        F.expr("min(struct(low.level + opening AS level, low.at)) AS low"),
        F.expr("min(struct(high.level - opening AS level, high.at)) AS high"),
    )
