"""Jobs that prepare data, train and publish linear models, and score with them."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.times import as_utc
from spokeflow.models import linear, registry
from spokeflow.models.errors import TrainingError
from spokeflow.models.linear import LINEAR_REGRESSION
from spokeflow.sources.folders import Folder, new_run_path
from spokeflow.sources.formats import write_csv, write_json, write_parquet
from spokeflow.sources.tables import read_table, create_single_partition_df

log = logging.getLogger(__name__)

TRAINING_SET_SCHEMA = (
    "row_id bigint, feature_a double, feature_b double, feature_c bigint, target double"
)
FITTED_MODEL_SCHEMA = "intercept double, coef array<double>, train_rows bigint, r2 double, is_unique boolean"
CITY_MODELS_SCHEMA = f"city_id string, {FITTED_MODEL_SCHEMA}"
CANDIDATES_SCHEMA = f"env string, label string, version string, {FITTED_MODEL_SCHEMA}"
COMPARISON_SCHEMA = f"{CANDIDATES_SCHEMA}, holdout_r2 double, published boolean"


@dataclass(frozen=True)
class TableShape:
    """Row and column counts of a table."""

    row_count: int
    column_count: int


def prepare_training_set(
    spark: SparkSession, training_rows: str, output: str
) -> TableShape:
    """Write the features and label of valid rows to ``parquet`` and ``csv`` under ``output``.

    The row and column counts are written to ``shape`` and returned.
    """
    valid_df = LINEAR_REGRESSION.usable(
        read_table(spark, training_rows, schemas.TRAINING_ROWS)
    )
    write_parquet(
        valid_df.select("row_id", *LINEAR_REGRESSION.columns), f"{output}/parquet"
    )
    training_df = read_training_set(spark, output)
    write_csv(training_df, f"{output}/csv")
    shape = TableShape(training_df.count(), len(training_df.columns))
    shape_df = create_single_partition_df(
        spark, [asdict(shape)], "row_count bigint, column_count int"
    )
    write_json(shape_df, f"{output}/shape")
    return shape


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    """Read the training set written by ``prepare_training_set``."""
    return read_table(spark, f"{path}/parquet", TRAINING_SET_SCHEMA)


def train_city_models(spark: SparkSession, training_rows: str, output: str) -> None:
    """Fit one linear model per city and save them as a new table."""
    training_df = read_table(spark, training_rows, schemas.TRAINING_ROWS)
    write_parquet(linear.fit_per_city_models(training_df), output)


def train_select_publish(
    spark: SparkSession,
    training_rows: str,
    home: str,
    env: str,
    run_time: datetime,
    first_name: str = "model1",
    second_name: str = "model2",
    version: str = "1.0",
    local: bool = False,
) -> DataFrame:
    """Train two linear models, publish the better one and return their comparison.

    The best model is selected by holdout R2, or by training R2 in ``local`` mode; ties go to the
    first model. Under ``home``, each run writes to its own directory and appends both models to the
    ``model_runs`` table. That table's serving model is then written to ``published/env=<env>``. This
    is the selected model, unless a run with a later run time has already published one.
    """
    if not env or first_name == second_name:
        raise ValueError("a run needs an environment and two different model names")
    run_path = new_run_path(home, run_time)
    prepare_training_set(spark, training_rows, f"{run_path}/training_set")
    training_df = read_training_set(spark, f"{run_path}/training_set")

    seeds = {first_name: 1, second_name: 2}
    candidates = linear.fit_candidates(training_df, seeds)
    metadata_cols = {"env": F.lit(env), "version": F.lit(version)}
    write_parquet(candidates.withColumns(metadata_cols), f"{run_path}/candidates")

    saved_candidates = read_table(spark, f"{run_path}/candidates", CANDIDATES_SCHEMA)
    models = [
        row.asDict()
        for row in linear.with_holdout_r2(saved_candidates, training_df).collect()
    ]
    if sum(model["is_unique"] for model in models) < len(seeds):
        raise TrainingError(
            "the holdout is empty, or the rows do not determine both models"
        )
    models.sort(key=lambda model: seeds[model["label"]])
    best_model = max(models, key=lambda model: model["r2" if local else "holdout_r2"])
    for model in models:
        model["published"] = model is best_model

    _record_run(spark, f"{home}/model_runs", models, as_utc(run_time))
    runs = read_table(spark, f"{home}/model_runs", schemas.MODEL_RUNS)
    write_parquet(
        registry.published(runs.filter(runs.env == env)), f"{home}/published", ["env"]
    )
    log.info("Published %s for %s as of %s", best_model["label"], env, run_time)
    return create_single_partition_df(spark, models, COMPARISON_SCHEMA)


def score_rows(
    spark: SparkSession, scoring_rows: str, model_table: str, env: str
) -> DataFrame:
    """Score every row with an environment's published model, which must be usable."""
    model = registry.serving_model(
        read_table(spark, model_table, schemas.MODEL_RUNS), env
    )
    scoring_df = read_table(spark, scoring_rows, schemas.SCORING_ROWS)
    return linear.score(scoring_df, model).select("row_id", "model_id", "prediction")


def _record_run(
    spark: SparkSession, model_table: str, models: list[dict], run_time: datetime
) -> None:
    """Append a run's models to the model table, assigning the next sequential model and run IDs."""
    Folder(spark, model_table).make()
    max_id_exprs = [F.zeroifnull(F.max(name)) for name in ("model_id", "run_id")]
    max_model_id, max_run_id = (
        read_table(spark, model_table, schemas.MODEL_RUNS).agg(*max_id_exprs).first()
    )
    records = [
        {
            **model,
            "model_id": model_id,
            "run_id": max_run_id + 1,
            "trained_at": run_time,
            "published_at": run_time if model["published"] else None,
        }
        for model_id, model in enumerate(models, start=max_model_id + 1)
    ]
    create_single_partition_df(spark, records, schemas.MODEL_RUNS).write.mode(
        "append"
    ).parquet(model_table)
