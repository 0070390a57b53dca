"""Holdout splitting, fitting, comparison and scoring for linear models on the training table."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.numbers import in_hash_sample
from spokeflow.functions.times import HOUR, window_start
from spokeflow.models.errors import TrainingError
from spokeflow.models.least_squares import Regression, r_squared
from spokeflow.operators.joins import cross_join_small, join_dimension
from spokeflow.sources.folders import materialize

LINEAR_REGRESSION = Regression(("feature_a", "feature_b", "feature_c"), "target")

HOLDOUT_SEED = 7
HOLDOUT_FRACTION = 0.2


def held_out(seed: int = HOLDOUT_SEED) -> Column:
    """Return whether a row is in the 20% holdout set for the given seed."""
    return in_hash_sample("row_id", seed, HOLDOUT_FRACTION)


def weights() -> list[Column]:
    """Return a model's ``intercept``, ``coef_a``, ``coef_b`` and ``coef_c`` as separate columns."""
    names = [name.replace("feature", "coef") for name in LINEAR_REGRESSION.features]
    return [
        F.col("intercept"),
        *(F.col("coef")[i].alias(name) for i, name in enumerate(names)),
    ]


def fit_global_model(df: DataFrame) -> DataFrame:
    """Fit a single model on all valid rows, raising ``TrainingError`` if there are none."""
    model = materialize(LINEAR_REGRESSION.fit(LINEAR_REGRESSION.usable(df)))
    if model.first().train_rows == 0:
        raise TrainingError("there is no usable training row")
    return model


def fit_per_city_models(df: DataFrame) -> DataFrame:
    """Fit one model per ``city_id``."""
    return LINEAR_REGRESSION.fit(
        LINEAR_REGRESSION.usable(df).filter(F.col("city_id").isNotNull()), ["city_id"]
    )


def fit_candidates(df: DataFrame, seeds: Mapping[str, int]) -> DataFrame:
    """Fit one candidate model per ``label`` in a single pass.

    Each candidate excludes both the shared holdout set and the holdout set for its own seed.
    """
    labels = F.array(*(F.when(~held_out(seed), label) for label, seed in seeds.items()))
    examples = df.filter(~held_out()).withColumn("label", F.explode(labels))
    return LINEAR_REGRESSION.fit(examples.filter(F.col("label").isNotNull()), ["label"])


def with_holdout_r2(models: DataFrame, df: DataFrame) -> DataFrame:
    """Add each model's ``holdout_r2``. The result is empty if the holdout set is empty.

    The holdout is aggregated once, so the cost does not depend on the number of models.
    """
    holdout_moments = (
        LINEAR_REGRESSION.usable(df)
        .filter(held_out())
        .agg(LINEAR_REGRESSION.moments())
        .filter("moments.n > 0")
    )
    return (
        cross_join_small(models, holdout_moments)
        .withColumn("holdout_r2", LINEAR_REGRESSION.r2())
        .drop("moments")
    )


def select_champions(
    models: DataFrame, df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Select each run's best model by holdout R2, breaking ties within ``tolerance`` by lowest id."""
    best_r2 = F.max("holdout_r2").over(Window.partitionBy("run_id"))
    scored = with_holdout_r2(models, df).withColumn("best", best_r2)
    within_tolerance = F.col("holdout_r2") >= F.col("best") - tolerance
    runs = scored.groupBy("run_id").agg(
        F.count("*").alias("candidates"),
        F.min(
            F.when(within_tolerance, F.struct("model_id", "label", "holdout_r2"))
        ).alias("winner"),
    )
    return runs.select("run_id", "candidates", "winner.*")


def score(df: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join the rows with the models and add each model's ``prediction``."""
    return cross_join_small(df, models).withColumn(
        "prediction", LINEAR_REGRESSION.prediction()
    )


def error_metrics(models: DataFrame, df: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and R2 for each model on all valid rows."""
    df = LINEAR_REGRESSION.usable(df).select(*LINEAR_REGRESSION.columns)
    error = F.col("prediction") - F.col("target")
    metrics = (
        score(df, models.select("model_id", "intercept", "coef"))
        .groupBy("model_id")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error * error).alias("mse"),
        )
    )
    variance = F.when(F.min("target") < F.max("target"), F.var_pop("target")).otherwise(
        0.0
    )
    r2 = r_squared(F.col("mse"), df.agg(variance).scalar()).alias("r2")
    return metrics.select(
        "model_id", "row_count", "mae", F.sqrt("mse").alias("rmse"), r2
    )


def score_by_city(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Score rows with their city's model, falling back to the global model if the city has none."""
    is_global = (F.grouping("city_id") == 1).alias("is_global")
    summaries = (
        LINEAR_REGRESSION.usable(training_df)
        .rollup("city_id")
        .agg(is_global, LINEAR_REGRESSION.moments())
    )
    models = materialize(LINEAR_REGRESSION.solve(summaries)).filter("is_unique")
    global_model = models.filter("is_global").first()
    if global_model is None:
        raise TrainingError("the training rows do not determine a model")
    city_models = models.filter(F.col("city_id").isNotNull()).select(
        "city_id", "intercept", "coef"
    )
    joined = join_dimension(scoring_df, city_models, ["city_id"]).withColumns(
        {
            "model_scope": F.when(F.col("coef").isNull(), "global").otherwise("city"),
            "intercept": F.coalesce("intercept", F.lit(global_model.intercept)),
            "coef": F.coalesce("coef", F.lit(global_model.coef)),
        }
    )
    return joined.select(
        "row_id", "model_scope", LINEAR_REGRESSION.prediction().alias("prediction")
    )


def compare_global_and_city(df: DataFrame) -> DataFrame:
    """Compute each city's holdout RMSE for both the global model and its own model."""
    valid_rows = LINEAR_REGRESSION.usable(df).filter(F.col("city_id").isNotNull())
    by_split = valid_rows.withColumn("held_out", held_out()).groupingSets(
        [["city_id", "held_out"], ["held_out"]], "city_id", "held_out"
    )
    summaries = materialize(by_split.agg(LINEAR_REGRESSION.moments()))
    models = LINEAR_REGRESSION.solve(
        summaries.filter(~F.col("held_out")).drop("held_out")
    )
    rmse = F.sqrt(LINEAR_REGRESSION.squared_error())
    city_metrics = (
        summaries.filter("held_out")
        .join(models, "city_id")
        .withColumn("city_rmse", rmse)
    )
    global_model = models.filter(F.col("city_id").isNull()).select("intercept", "coef")
    return cross_join_small(
        city_metrics.drop("intercept", "coef"), global_model
    ).select(
        "city_id",
        "train_rows",
        F.col("moments.n").alias("test_rows"),
        rmse.alias("global_rmse"),
        "city_rmse",
    )


def rolling_backtest(
    df: DataFrame, interval: timedelta = 2 * HOUR, min_rows: int = 10
) -> DataFrame:
    """Retrain on all earlier rows at each multiple of ``interval`` and test on the following period.

    The input is scanned once and aggregated to one summary per period. All models and errors are
    computed from those summaries, whose count depends on the time range, not the data volume.
    """
    valid_rows = LINEAR_REGRESSION.usable(df).filter(F.col("observed_at").isNotNull())
    by_period = valid_rows.groupBy(
        window_start("observed_at", interval).alias("trained_at")
    )
    cumulative_moments = LINEAR_REGRESSION.with_earlier_moments(
        by_period.agg(LINEAR_REGRESSION.moments()), "trained_at", own="test"
    )
    return LINEAR_REGRESSION.solve(
        cumulative_moments.filter(F.col("moments.n") >= min_rows)
    ).select(
        "trained_at",
        "train_rows",
        F.col("test.n").alias("test_rows"),
        *weights(),
        F.sqrt(LINEAR_REGRESSION.squared_error("test")).alias("rmse"),
    )
