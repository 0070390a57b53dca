"""Queries that train, compare, publish and apply linear models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.jobs import training as jobs
from spokeflow.models import linear, registry
from spokeflow.plans.defaults import RUN_TIME
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, read_table, table_path
from spokeflow.streaming import models as streams
from spokeflow.streaming.replay import replay, split_in_half
from spokeflow.streaming.runner import finish


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid training rows as Parquet and CSV, and return the Parquet copy."""
    output_path = new_workspace_path(spark, "training-set")
    jobs.prepare_training_set(spark, table_path(data_dir, "training_rows"), output_path)
    return jobs.read_training_set(spark, output_path)


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = linear.HOLDOUT_SEED
) -> DataFrame:
    """Assign each row to train or test using a deterministic, roughly 80/20 split."""
    split = F.when(linear.held_out(seed), "test").otherwise("train")
    return load_table(spark, data_dir, "training_rows").select(
        "row_id", split.alias("split")
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a global linear model and return its weights and training R2."""
    model_df = linear.fit_global_model(load_table(spark, data_dir, "training_rows"))
    return model_df.select(*linear.weights(), "train_rows", "r2")


def fit_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return one linear model per city."""
    models_path = new_workspace_path(spark, "city-models")
    jobs.train_city_models(spark, table_path(data_dir, "training_rows"), models_path)
    models_df = read_table(spark, models_path, jobs.CITY_MODELS_SCHEMA)
    return models_df.select("city_id", *linear.weights(), "train_rows", "r2")


def score_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with its city's model, falling back to the global model."""
    training_df = load_table(spark, data_dir, "training_rows")
    return linear.score_by_city(
        training_df, load_table(spark, data_dir, "scoring_rows")
    )


def global_vs_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the global and per-city models on each city's holdout set."""
    return linear.compare_global_and_city(load_table(spark, data_dir, "training_rows"))


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining every two hours, evaluating each model on the next two hours."""
    return linear.rolling_backtest(load_table(spark, data_dir, "training_rows"))


def train_select_publish(
    spark: SparkSession, data_dir: str, env: str = "prod", run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the training pipeline and return both candidates, flagging the published one."""
    input_path = table_path(data_dir, "training_rows")
    work_dir = new_workspace_path(spark, "training")
    return jobs.train_select_publish(spark, input_path, work_dir, env, run_time).select(
        "label",
        *linear.weights(),
        "train_rows",
        F.col("r2").alias("train_r2"),
        "holdout_r2",
        "published",
    )


def published_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each environment's published model and whether it is usable for scoring."""
    return registry.published(load_table(spark, data_dir, "model_runs")).drop(
        "intercept", "coef"
    )


def batch_score(spark: SparkSession, data_dir: str, env: str = "prod") -> DataFrame:
    """Score every row with the model published to ``env``."""
    input_path = table_path(data_dir, "scoring_rows")
    models_path = table_path(data_dir, "model_runs")
    return jobs.score_rows(spark, input_path, models_path, env)


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best stored candidate of each training run using a shared holdout set."""
    models_df = load_table(spark, data_dir, "model_runs").filter(registry.is_usable())
    return linear.select_champions(
        models_df, load_table(spark, data_dir, "training_rows")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for every usable stored model on all labelled rows."""
    models_df = load_table(spark, data_dir, "model_runs").filter(registry.is_usable())
    return linear.error_metrics(models_df, load_table(spark, data_dir, "training_rows"))


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of rows with each environment's published model."""
    work_dir = new_workspace_path(spark, "stream-scores")
    input_path = table_path(data_dir, "scoring_rows")
    models_path = table_path(data_dir, "model_runs")
    finish(
        streams.score_arrivals(
            spark,
            input_path,
            models_path,
            f"{work_dir}/predictions",
            f"{work_dir}/state",
        )
    )
    return read_table(spark, f"{work_dir}/predictions", streams.SCORED_ROWS)


def stream_retrain_on_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training rows in two batches, retrain after each and return the latest model."""
    models_path = new_workspace_path(spark, "retrained-models")
    batches = split_in_half(load_table(spark, data_dir, "training_rows"), "observed_at")
    replay(batches, streams.retrain_on_delivery, model_table=models_path)
    return streams.read_latest_retrained_model(spark, models_path).select(
        *linear.weights(), "train_rows", "r2"
    )
