"""Look up each environment's published model in the linear model registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import is_finite
from spokeflow.models.errors import UnusableModelError
from spokeflow.models.linear import LINEAR_REGRESSION
from spokeflow.sources.tables import create_single_partition_df

SERVING_MODEL_SCHEMA = (
    "env string, model_id bigint, intercept double, coef array<double>"
)


def is_usable() -> Column:
    """Return whether a model has a finite intercept and exactly one finite weight per feature."""
    has_expected_size = F.array_size("coef").eqNullSafe(len(LINEAR_REGRESSION.features))
    return (
        is_finite(F.col("intercept")) & has_expected_size & F.forall("coef", is_finite)
    )


def published(models: DataFrame) -> DataFrame:
    """Return one row per ``env`` with its latest published model, if any, and a ``usable`` flag.

    Republishing an older model rolls back to it. Timestamp ties are broken by the highest id.
    """
    sort_key = F.when(
        F.col("published_at").isNotNull(), F.struct("published_at", "model_id")
    )
    model = F.struct(
        "model_id", "label", "version", "published_at", "r2", "intercept", "coef"
    )
    latest_models = models.groupBy("env").agg(
        F.count("*").alias("model_count"), F.max_by(model, sort_key).alias("model")
    )
    return latest_models.select("env", "model_count", "model.*").withColumn(
        "usable", is_usable()
    )


def serving_models(models: DataFrame) -> DataFrame:
    """Return ``env``, ``model_id`` and weights for each environment with a usable published model."""
    return (
        published(models)
        .filter("usable")
        .select("env", "model_id", "intercept", "coef")
    )


def serving_model(models: DataFrame, env: str) -> DataFrame:
    """Return the published model for ``env``.

    Raises ``UnusableModelError`` if it is missing or invalid; never falls back to an older model.
    """
    model = serving_models(models.filter(F.col("env") == env)).first()
    if model is None:
        raise UnusableModelError(f"environment {env!r} has no usable published model")
    return create_single_partition_df(
        models.sparkSession, [model.asDict()], SERVING_MODEL_SCHEMA
    )
