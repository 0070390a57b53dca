"""Forecast each station's net change from its daily seasonality.

The forecast for a period is a linear combination of three features known in advance: the station's
mean net change at that time of day, its mean on days of the same type (weekday or weekend), and its
deviation from the seasonal mean one horizon earlier. The features are on each station's own scale,
so one set of weights can be shared across a city or the whole network.

The means use a station's full history of raw values, over the days on which it reported a pickup
or dropoff. Days with no events are treated as missing data, not as zero demand.
"""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.catalog import LIVE_NET_CHANGE, signed_delta
from spokeflow.functions.columns import explode_range
from spokeflow.functions.numbers import is_finite
from spokeflow.functions.times import (
    DAY,
    HOUR,
    as_utc,
    floor_time,
    timestamp_literal,
    format_iso_timestamp,
    start_of_day,
    shift_timestamp,
    window_index,
)
from spokeflow.models.least_squares import Regression
from spokeflow.operators.joins import cross_join_small, join_dimension
from spokeflow.operators.labels import filter_movement_events
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.predictions import region_or_unknown

BLEND_REGRESSION = Regression(
    ("usual", "usual_on_like_days", "recent_surprise"), "actual"
)
# Fall back to the station's seasonal mean when the regression has no unique solution.
DEFAULT_WEIGHTS = [1.0, 0.0, 0.0]
# Means over fewer days than this are too noisy to train on.
MIN_HISTORY_DAYS = 3

_INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class ForecastWindow:
    """A forecast window of ``periods`` consecutive periods, with period 0 beginning at ``start``.

    Each period belongs to the UTC day on which it starts. Day 0 is the day of period 0.
    """

    start: datetime
    periods: int
    period: timedelta = HOUR

    def __post_init__(self):
        if self.periods < 1 or DAY % self.period:
            raise ValueError(
                "an outlook needs at least one period, and periods that divide a day"
            )

    @property
    def first_day(self) -> date:
        return as_utc(self.start).date()

    @property
    def per_day(self) -> int:
        return DAY // self.period

    @property
    def earlier_today(self) -> int:
        """The number of periods in day 0 before ``start``."""
        return (as_utc(self.start) - start_of_day(self.first_day)) // self.period

    def day_of(self, period: str | int) -> str:
        """Return a SQL expression for the day index of a period."""
        return f"floor(({period} + {self.earlier_today}) / {self.per_day})"

    def is_weekend(self, day: str) -> str:
        """Return a SQL predicate for whether a day index falls on a Saturday or Sunday."""
        return f"(pmod({day} + {self.first_day.weekday()}, 7) >= {calendar.SATURDAY:d})"

    def period_start(self) -> Column:
        """Return the start timestamp of a row's ``period``."""
        return shift_timestamp(
            timestamp_literal(self.start), self.period, F.col("period")
        )


def history_from_events(events: DataFrame, outlook: ForecastWindow) -> DataFrame:
    """Sum net change per station and past ``period`` from events ingested before the forecast start."""
    start = timestamp_literal(outlook.start)
    available_events = filter_movement_events(events).filter(
        (F.col("ts_iso") < start) & (F.col("ingested_at") < start)
    )
    period = window_index("ts_iso", outlook.period, outlook.start).alias("period")
    net_change = F.sum(signed_delta()).cast("double").alias("net_change")
    return available_events.groupBy("station_id", period).agg(net_change)


def history_from_features(features: DataFrame, outlook: ForecastWindow) -> DataFrame:
    """Sum net change per station and past ``period`` from stored ``LIVE_NET_CHANGE`` values."""
    net_changes = features.filter(
        LIVE_NET_CHANGE.matches_row() & is_finite(F.col("value"))
    )
    closed_windows = net_changes.filter(
        F.col("as_of") <= timestamp_literal(outlook.start)
    )
    by_period = closed_windows.groupBy("station_id", period_of_window(outlook))
    return by_period.agg(F.sum("value").alias("net_change"))


def period_of_window(outlook: ForecastWindow) -> Column:
    """Return the ``period`` containing the ``LIVE_NET_CHANGE`` window that ends at ``as_of``."""
    step = LIVE_NET_CHANGE.length
    if outlook.period % step or floor_time(outlook.start, step) != as_utc(
        outlook.start
    ):
        raise ValueError(
            f"stored net changes can only feed an outlook in steps of {step}"
        )
    return window_index(
        shift_timestamp("as_of", -step), outlook.period, outlook.start
    ).alias("period")


def training_examples(
    history: DataFrame, stations: DataFrame, outlook: ForecastWindow
) -> DataFrame:
    """Build features and the ``actual`` change for each past period of the stations' reported days.

    Features average only earlier periods. Periods with no events are filled in after the single
    shuffle, and each window holds at most one row per period, regardless of event volume. A history
    row with a null change adds that day's periods without counting it as a reported day.
    """
    changes_sql = (
        "collect_list((period, net_change)) FILTER (WHERE net_change IS NOT NULL)"
    )
    station_days = (
        history.repartition(get_shuffle_partitions(history), "station_id")
        .groupBy("station_id", F.expr(f"{outlook.day_of('period')} AS day"))
        .agg(F.expr(f"map_from_entries({changes_sql}) AS changes"))
        .join(stations, "station_id")
    )
    period_grid = station_days.withColumn(
        "time_of_day", explode_range(outlook.per_day)
    ).selectExpr(
        *("station_id", "city_id", "time_of_day"),
        f"day * {outlook.per_day} + time_of_day - {outlook.earlier_today} AS period",
        "coalesce(changes[period], 0) AS actual",
        "if(size(changes) > 0, actual, NULL) AS reported",
        f"{outlook.is_weekend('day')} AS weekend",
    )
    time_of_day_window = Window.partitionBy("station_id", "time_of_day").orderBy(
        "period"
    )
    prior_days_window = time_of_day_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = F.col("reported")
    is_weekend = F.col("weekend")
    seasonal_means = period_grid.filter("period < 0").withColumns(
        {
            "days_seen": F.count(net_change).over(prior_days_window),
            "usual": F.avg(net_change).over(prior_days_window),
            "on_weekends": F.avg(F.when(is_weekend, net_change)).over(
                prior_days_window
            ),
            "on_weekdays": F.avg(F.when(~is_weekend, net_change)).over(
                prior_days_window
            ),
        }
    )
    station_window = Window.partitionBy("station_id").orderBy("period")
    lag_window = station_window.rangeBetween(-outlook.periods, -outlook.periods)
    return seasonal_means.select(
        *("station_id", "city_id", "period", "days_seen", "actual"),
        F.zeroifnull("usual").alias("usual"),
        F.expr(
            "coalesce(if(weekend, on_weekends, on_weekdays), usual, 0) AS usual_on_like_days"
        ),
        F.zeroifnull(F.max(net_change - F.col("usual")).over(lag_window)).alias(
            "recent_surprise"
        ),
    )


def forecast_inputs(
    history: DataFrame, stations: DataFrame, outlook: ForecastWindow
) -> DataFrame:
    """Build features for each station in ``stations`` and each period in the forecast window."""
    day_sql = f"{outlook.day_of('period')} AS day"
    sums = history.selectExpr(
        "station_id", "period", "net_change total", "net_change recent", day_sql
    )
    return inputs_from_sums(sums, stations, outlook)


def inputs_from_sums(
    sums: DataFrame, stations: DataFrame, outlook: ForecastWindow
) -> DataFrame:
    """Compute ``forecast_inputs`` in a single aggregation over rows that may be pre-aggregated.

    Each row has a ``station_id`` and any of: the ``total`` net change for its ``period``'s time of
    week, the ``recent`` net change for that exact period, and a reported ``day``.
    """
    periods_per_day = outlook.per_day

    def build_mean_sql(period: int, same_day_type: bool) -> tuple[str, str]:
        """Return SQL for the time-of-day mean before a period, and for the number of days it covers."""
        is_weekend = outlook.is_weekend(outlook.day_of(period))
        row_filters = [f"pmod(period - {period}, {periods_per_day}) = 0"]
        day_filters = [f"d < {outlook.day_of(min(period, period % periods_per_day))}"]
        if same_day_type:
            row_filters.append(
                f"{outlook.is_weekend(outlook.day_of('period'))} = {is_weekend}"
            )
            day_filters.append(f"{outlook.is_weekend('d')} = {is_weekend}")
        prior_total = (
            f"coalesce(total, 0) - if(period >= {period}, coalesce(recent, 0), 0)"
        )
        day_count = f"size(filter(collect_set(day), d -> {' AND '.join(day_filters)}))"
        return (
            f"try_divide(sum(if({' AND '.join(row_filters)}, {prior_total}, 0)), {day_count})",
            day_count,
        )

    def build_features_sql(period: int) -> str:
        (seasonal_mean, days_seen), lag_period = (
            build_mean_sql(period, same_day_type=False),
            period - outlook.periods,
        )
        residual = f"sum(if(period = {lag_period}, coalesce(recent, 0), 0)) - {build_mean_sql(lag_period, False)[0]}"
        is_reported = f"bool_or(day = {outlook.day_of(lag_period)})"
        return f"""struct(
            {days_seen} AS days_seen,
            {seasonal_mean} AS usual,
            coalesce({build_mean_sql(period, same_day_type=True)[0]}, {seasonal_mean}) AS usual_on_like_days,
            if({is_reported}, {residual}, 0) AS recent_surprise)"""

    period_features = F.expr(
        f"array({', '.join(map(build_features_sql, range(outlook.periods)))}) AS ahead"
    )
    station_features = stations.join(
        sums.groupBy("station_id").agg(period_features), "station_id", "left"
    )
    station_periods = station_features.withColumn(
        "period", explode_range(outlook.periods)
    )
    return station_periods.select(
        *("station_id", "city_id", region_or_unknown().alias("region"), "period"),
        *(
            F.expr(f"coalesce(ahead[period].{name}, 0) AS {name}")
            for name in ("days_seen", *BLEND_REGRESSION.features)
        ),
    )


def fit_forecaster(
    examples: DataFrame, stations: DataFrame, per_city: bool
) -> DataFrame:
    """Fit one model per city in ``stations``, or a single global model with a null ``city_id``.

    Uses weighted least squares. Each station's errors are scaled by the magnitude of its own
    changes, so that one stuck sensor cannot dominate the shared model.
    """
    city_id = (F.col("city_id") if per_city else F.lit(None).cast("string")).alias(
        "city_id"
    )
    station_scale = F.sqrt(
        1 + F.avg(F.col("actual") ** 2).over(Window.partitionBy("station_id"))
    )
    training_rows = examples.withColumn("size", station_scale).filter(
        F.col("days_seen") >= MIN_HISTORY_DAYS
    )
    scaled = training_rows.select(
        city_id,
        *(F.expr(f"{name} / size AS {name}") for name in BLEND_REGRESSION.columns),
    )
    # Add a null placeholder row per station so that cities with no examples still get a model.
    padded = scaled.unionByName(stations.select(city_id), allowMissingColumns=True)
    is_unique = F.col("is_unique")
    return BLEND_REGRESSION.fit(padded, ["city_id"]).select(
        "city_id",
        F.when(is_unique, F.col("intercept")).otherwise(0.0).alias("intercept"),
        F.when(is_unique, F.col("coef"))
        .otherwise(F.lit(DEFAULT_WEIGHTS))
        .alias("coef"),
        "train_rows",
    )


def apply_forecaster(inputs: DataFrame, models: DataFrame, per_city: bool) -> DataFrame:
    """Add the predicted ``net_change``, rounded to an integer. Stations with no history get 0."""
    if per_city:
        joined = join_dimension(inputs, models, ["city_id"])
    else:
        joined = cross_join_small(inputs, models.drop("city_id"))
    joined = joined.withColumns(
        {
            "intercept": F.zeroifnull("intercept"),
            "coef": F.coalesce("coef", F.lit(DEFAULT_WEIGHTS)),
        }
    )
    net_change = F.when(
        F.col("days_seen") > 0, F.rint(BLEND_REGRESSION.prediction())
    ).otherwise(0)
    clamped = F.greatest(F.least(net_change, F.lit(_INT_MAX)), F.lit(-_INT_MAX))
    return joined.withColumn("net_change", clamped.cast("int"))


def forecast(
    inputs: DataFrame, models: DataFrame, outlook: ForecastWindow, per_city: bool
) -> DataFrame:
    """Return one prediction per station and 1-based ``horizon``, timestamped at the forecast start."""
    return apply_forecaster(inputs, models, per_city).withColumns(
        {
            "horizon": (F.col("period") + 1).cast("int"),
            "hour_start": outlook.period_start(),
            "prediction_time": F.lit(format_iso_timestamp(outlook.start)),
            "dt": F.lit(outlook.first_day),
        }
    )


def forecast_errors() -> list[Column]:
    """Return error aggregates for ``net_change`` against ``actual``, plus a no-change baseline RMSE."""
    error = F.col("net_change") - F.col("actual")
    return [
        F.count("*").alias("prediction_count"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
        F.sqrt(F.avg(F.col("actual") ** 2)).alias("no_change_rmse"),
    ]
