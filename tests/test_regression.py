"""Tests for linear regression against NumPy, model selection and model publishing."""

import numpy as np
import pytest

from spokeflow import schemas
from spokeflow.jobs import training
from spokeflow.models import linear, registry
from spokeflow.models.errors import TrainingError, UnusableModelError
from spokeflow.models.least_squares import Regression
from spokeflow.sources.folders import Folder
from spokeflow.sources.tables import create_single_partition_df, table_path
from tests.builders import append_parquet_file, at
from tests.comparison import assert_rows_equal


def make_training_rows(count=200, target=lambda a, b, c: 3 * a - 2 * b + c / 2):
    rng = np.random.default_rng(7)
    feature_values = zip(
        rng.normal(size=count), rng.uniform(-1, 1, count), rng.integers(0, 5, count)
    )
    return [
        {
            "row_id": i,
            "feature_a": a,
            "feature_b": b,
            "feature_c": c,
            "target": target(a, b, c),
        }
        for i, (a, b, c) in enumerate(feature_values)
    ]


def model(model_id, intercept=0.0, coef=(3.0, -2.0, 0.5), **overrides):
    metadata = {
        "model_id": model_id,
        "run_id": 1,
        "env": "prod",
        "label": f"m{model_id}",
    }
    return {**metadata, "intercept": intercept, "coef": coef, **overrides}


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_fit_matches_numpy_across_feature_scales(spark, width):
    rng = np.random.default_rng(width)
    scales = np.array([1, 1e4, 1e-3, 7])[:width]
    correlated = rng.normal(size=(300, width)) @ rng.normal(size=(width, width))
    x = (correlated + 1e4) * scales
    y = correlated.sum(axis=1) + rng.normal(size=300)
    feature_cols = tuple(f"x{i}" for i in range(width))
    training_df = spark.createDataFrame(
        np.column_stack([x, y]).tolist(), [*feature_cols, "y"]
    )

    fitted = Regression(feature_cols, "y").fit(training_df).first()

    coef, (sse,), *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean())
    assert fitted.is_unique
    assert fitted.coef == pytest.approx(coef, rel=1e-7)
    assert fitted.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ coef, rel=1e-7)
    assert fitted.r2 == pytest.approx(1 - sse / (300 * y.var()))


def test_constant_feature_falls_back_to_target_mean(spark):
    rows = [{**row, "feature_b": 0.1} for row in make_training_rows()]
    model_df = linear.fit_global_model(
        create_single_partition_df(spark, rows, schemas.TRAINING_ROWS).repartition(7)
    )
    mean = np.mean([row["target"] for row in rows])
    assert_rows_equal(model_df, [(mean, [0.0, 0.0, 0.0], 200, 0.0, False)])


def test_constant_target_r2_is_one_only_for_perfect_predictions(spark):
    training_df = create_single_partition_df(
        spark, make_training_rows(target=lambda *_: 0.1), schemas.TRAINING_ROWS
    )
    model_rows = [model(1, 0.1, [0.0] * 3), model(2, 0.1001, [0.0] * 3), model(3, 0.1)]
    models_df = create_single_partition_df(spark, model_rows, schemas.MODEL_RUNS)
    expected = [(1, 1.0), (2, 0.0), (3, 0.0)]
    assert_rows_equal(
        linear.error_metrics(models_df, training_df).select("model_id", "r2"), expected
    )
    assert_rows_equal(
        linear.with_holdout_r2(models_df, training_df).select("model_id", "holdout_r2"),
        expected,
    )


def test_champion_selection_breaks_ties_by_lowest_model_id(spark):
    models_df = create_single_partition_df(
        spark, [model(1, 5.0), model(2, 1e-6), model(3)], schemas.MODEL_RUNS
    )
    champions_df = linear.select_champions(
        models_df,
        create_single_partition_df(spark, make_training_rows(), schemas.TRAINING_ROWS),
    )
    assert_rows_equal(champions_df, [(1, 3, 2, "m2", 1.0)])


def test_unusable_serving_model_raises_without_fallback(spark):
    model_rows = [
        model(1, published_at=at("01:00")),
        model(2, coef=None, published_at=at("02:00")),
    ]
    models_df = create_single_partition_df(spark, model_rows, schemas.MODEL_RUNS)
    for env in ("prod", "Prod"):
        with pytest.raises(UnusableModelError):
            registry.serving_model(models_df, env)


def test_scoring_uses_best_model_published_by_each_run(spark, home, data_root):
    data_dir = f"{data_root}/sf0.001"
    training_path = table_path(data_dir, "training_rows")
    scoring_path = table_path(data_dir, "scoring_rows")
    for run_index, (metric, local) in enumerate([("holdout_r2", False), ("r2", True)]):
        candidates = training.train_select_publish(
            spark,
            training_path,
            home,
            "exp/a",
            at(f"0{run_index}:00"),
            "x",
            "y",
            local=local,
        ).collect()
        best = max(candidates, key=lambda candidate: candidate[metric])
        assert [candidate for candidate in candidates if candidate.published] == [best]

        published_df = spark.read.parquet(f"{home}/published").select(
            "env", "label", "coef"
        )
        assert_rows_equal(published_df, [("exp/a", best.label, best.coef)])
        scored_df = training.score_rows(
            spark, scoring_path, f"{home}/model_runs", "exp/a"
        )
        assert scored_df.first().model_id == 2 * run_index + 1 + candidates.index(best)
    assert spark.read.parquet(f"{home}/model_runs").count() == 4


def test_backdated_run_keeps_published_and_serving_models_consistent(spark, home):
    training_path = append_parquet_file(
        f"{home}/rows", make_training_rows(), schemas.TRAINING_ROWS
    )
    for run_time in ("18:00", "16:00"):
        training.train_select_publish(
            spark, training_path, home, "prod", at(run_time), version=run_time
        )
    scored_row = training.score_rows(
        spark, training_path, f"{home}/model_runs", "prod"
    ).first()
    published_df = spark.read.parquet(f"{home}/published").select("model_id", "version")
    assert_rows_equal(published_df, [(scored_row.model_id, "18:00")])


def test_publishes_first_model_on_tie(spark, home):
    training_path = append_parquet_file(
        f"{home}/rows", make_training_rows(target=lambda *_: 2.5), schemas.TRAINING_ROWS
    )
    run_df = training.train_select_publish(
        spark, training_path, home, "dev", at("01:00"), "z", "a"
    )
    actual_df = run_df.select("label", "holdout_r2", "published")
    assert_rows_equal(actual_df, [("z", 1.0, True), ("a", 1.0, False)])


def test_collinear_features_fail_training_without_publishing(spark, home):
    collinear_rows = [
        {**row, "feature_b": 2 * row["feature_a"]} for row in make_training_rows()
    ]
    training_path = append_parquet_file(
        f"{home}/rows", collinear_rows, schemas.TRAINING_ROWS
    )
    with pytest.raises(TrainingError):
        training.train_select_publish(spark, training_path, home, "dev", at("01:00"))
    assert [child.name for child in Folder(spark, home).children()] == ["rows", "run"]
