"""Forecast net change for the coming hours from a station's latest pickup and dropoff counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.catalog import WINDOW_COUNTS
from spokeflow.functions.columns import any_of
from spokeflow.functions.numbers import is_finite
from spokeflow.functions.times import timestamp_literal
from spokeflow.models.least_squares import Regression
from spokeflow.operators.joins import join_dimension, estimate_table_bytes

COUNT_REGRESSION = Regression(("pickups_30m", "dropoffs_60m"), "target")
COUNT_MODELS_SCHEMA = (
    "city_id string, horizon int, train_rows bigint, intercept double, "
    "coef_pickups double, coef_dropoffs double"
)


def fit_count_models(examples: DataFrame, num_horizons: int = 3) -> DataFrame:
    """Regress future net change on the counts in ``hourly_examples``, per city and ``horizon``."""
    targets = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.col(f"net_change_{horizon}").alias("target"),
        )
        for horizon in range(1, num_horizons + 1)
    ]
    unpivoted = examples.select("*", F.inline(F.array(*targets)))
    models = COUNT_REGRESSION.fit(
        COUNT_REGRESSION.usable(unpivoted), ["city_id", "horizon"]
    )
    return models.select(
        "city_id",
        "horizon",
        "train_rows",
        "intercept",
        F.col("coef")[0].alias("coef_pickups"),
        F.col("coef")[1].alias("coef_dropoffs"),
    )


def current_counts(
    features: DataFrame, stations: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the latest finite counts less than one window old for each station in ``stations``.

    Missing counts default to 0. Timestamp ties are broken by the highest value.
    """
    as_of = F.col("as_of")
    freshness_filters = [
        feature.matches_row() & (as_of > timestamp_literal(run_time, -feature.length))
        for feature in WINDOW_COUNTS
    ]
    valid_rows = features.filter(
        any_of(freshness_filters)
        & (as_of <= timestamp_literal(run_time))
        & is_finite(F.col("value"))
    )
    latest_counts = valid_rows.groupBy("station_id").agg(
        *(
            F.max(F.when(is_fresh, F.struct("as_of", "value")))["value"].alias(name)
            for name, is_fresh in zip(COUNT_REGRESSION.features, freshness_filters)
        )
    )
    return stations.join(latest_counts, "station_id", "left").fillna(
        0.0, COUNT_REGRESSION.features
    )


def apply_count_models(counts: DataFrame, models: DataFrame) -> DataFrame:
    """Return an unrounded ``prediction`` per station and horizon, using its city's models."""
    models_by_city = models.groupBy("city_id").agg(
        F.collect_list(F.struct("*")).alias("models")
    )
    joined = join_dimension(
        counts, models_by_city, ["city_id"], estimate_table_bytes(models)
    )
    return joined.withColumn("model", F.explode("models")).selectExpr(
        *("city_id", "station_id", "model.horizon", *COUNT_REGRESSION.features),
        "model.intercept + model.coef_pickups * pickups_30m"
        " + model.coef_dropoffs * dropoffs_60m AS prediction",
    )
