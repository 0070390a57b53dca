"""Tests for classifiers against Newton's method in NumPy, and metrics against brute force."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.jobs import classification as jobs
from spokeflow.models import classifiers, evaluation
from spokeflow.models.errors import TrainingError, UnusableModelError
from spokeflow.plans import classification
from spokeflow.sources.tables import table_path
from tests.builders import append_parquet_file, write_parquet_file
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(scope="module", params=["usual", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "usual":
        return f"{data_root}/sf0.01"
    rng = np.random.default_rng(1)
    scales = 10.0 ** np.arange(-3, 7)
    features = [(rng.normal(i % 3, 2, 10) * scales + 5).tolist() for i in range(1200)]
    features += [None, [], [1.0], [None, 1.0], [math.nan] * 10, [5.0, 5.0], [5.0] * 11]
    edge_case_scores = [None, math.nan, math.inf, 0.0, -0.0]
    rows = [
        {
            "sample_id": i,
            "features": values,
            "label": None if i % 17 == 0 else [-7, 2, 1][i % 3],
            "logged_score": (
                edge_case_scores[i % 5]
                if i % 7 == 0
                else float(rng.integers(9) + i % 3)
            ),
        }
        for i, values in enumerate(features)
    ]
    samples_dir = str(tmp_path_factory.mktemp("samples"))
    write_parquet_file(
        table_path(samples_dir, "class_samples"), rows, schemas.CLASS_SAMPLES
    )
    return samples_dir


def load_complete_samples(data_dir, num_features, exact=False):
    def is_complete(values):
        has_valid_length = (
            len(values) == num_features if exact else len(values) >= num_features
        )
        return has_valid_length and all(
            v is not None and math.isfinite(v) for v in values[:num_features]
        )

    rows = pq.read_table(table_path(data_dir, "class_samples")).to_pylist()
    return [row for row in rows if is_complete(row["features"] or [])]


def build_design_matrix(rows, num_features):
    return np.array([[1.0, *row["features"][:num_features]] for row in rows])


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_multinomial_newton(x, classes, c):
    """Fit multinomial logistic regression and return one row of intercept and weights per class."""
    onehot = np.eye(classes.max() + 1)[classes]
    num_classes = onehot.shape[1]
    num_columns = x.shape[1]
    scaling = np.diag(1 / np.r_[1, x[:, 1:].std(axis=0)])
    scaling[0, 1:] = -x[:, 1:].mean(axis=0) / x[:, 1:].std(axis=0)
    z = x @ scaling
    penalty = np.kron(np.eye(num_classes), scaling[1:].T @ scaling[1:] / c)
    # Softmax is invariant to shifting all class weights equally, so constrain their sum to 0.
    penalty += np.kron(np.ones((num_classes, num_classes)), np.eye(num_columns))
    weights = np.zeros(num_classes * num_columns)
    for _ in range(30):
        p = softmax(z @ weights.reshape(num_classes, num_columns).T)
        curvature = p[:, :, None] * (np.eye(num_classes) - p[:, None, :])
        hessian = (
            np.einsum("nkl,ni,nj->kilj", curvature, z, z).reshape(penalty.shape)
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, ((p - onehot).T @ z).ravel() + penalty @ weights
        )
    return weights.reshape(num_classes, num_columns) @ scaling.T


def compute_exact_aucs(scores, is_positive):
    positives = np.sort(scores[is_positive])
    negatives = np.sort(scores[~is_positive])
    num_below, num_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    true_positives = len(positives) - np.searchsorted(positives, positives)
    roc_auc = (num_below + num_at_or_below).mean() / 2 / len(negatives)
    return (
        roc_auc,
        (true_positives / (true_positives + len(negatives) - num_below)).mean(),
    )


def test_multinomial_model_matches_newton_reference(spark, data_dir):
    scorable = load_complete_samples(data_dir, 2)
    labelled = [row for row in scorable if row["label"] is not None]
    labels, classes = np.unique([row["label"] for row in labelled], return_inverse=True)
    weights = fit_multinomial_newton(build_design_matrix(labelled, 2), classes, c=1e5)

    report = zip(labels.tolist(), weights.tolist(), np.bincount(classes).tolist())
    expected = [
        (label, *coefficients, 2, count) for label, coefficients, count in report
    ]
    assert_rows_equal(
        classification.train_validate_classifier(spark, data_dir), expected, 1e-6
    )

    sample_probs = zip(
        scorable, softmax(build_design_matrix(scorable, 2) @ weights.T).tolist()
    )
    expected = [
        (row["sample_id"], *pair)
        for row, p in sample_probs
        for pair in zip(labels.tolist(), p)
    ]
    assert_rows_equal(classification.classify_samples(spark, data_dir), expected, 1e-6)


def test_rare_class_scores_match_newton_reference(spark, data_dir, home):
    def is_held_out(row):
        return hashlib.md5(f"7:{row['sample_id']}".encode()).hexdigest()[0] in "0123"

    rows = [
        row
        for row in load_complete_samples(data_dir, 10, exact=True)
        if row["label"] is not None
    ]
    train = [row for row in rows if not is_held_out(row)]
    test = list(filter(is_held_out, rows))
    # A two-class multinomial model splits the binary weights equally, which halves the L2 penalty.
    weights = fit_multinomial_newton(
        build_design_matrix(train, 10),
        np.array([int(r["label"] == 2) for r in train]),
        c=0.5,
    )
    scores = softmax(build_design_matrix(test, 10) @ weights.T)[:, 1]
    expected = [
        (row["sample_id"], row["label"] == 2, score) for row, score in zip(test, scores)
    ]

    actual = jobs.score_rare_class(
        spark, table_path(data_dir, "class_samples"), f"{home}/curve"
    )

    assert_rows_equal(actual, expected, 1e-6)
    _, average_precision = compute_exact_aucs(
        scores, np.array([row[1] for row in expected])
    )
    assert spark.read.parquet(
        f"{home}/curve"
    ).first().average_precision == pytest.approx(average_precision)


def test_single_class_fails_training_and_leaves_no_usable_model(spark, home):
    rows = [
        {"features": [0.0, 1.0], "label": 4},
        {"features": [1.0, 0.0], "label": None},
    ]
    samples_path = append_parquet_file(f"{home}/samples", rows, schemas.CLASS_SAMPLES)
    models_path = append_parquet_file(
        f"{home}/models", [], classifiers.CLASS_WEIGHTS_SCHEMA
    )
    with pytest.raises(TrainingError):
        jobs.train_classifier(spark, samples_path, models_path, "dev")
    with pytest.raises(UnusableModelError):
        jobs.validate_classifier(spark, models_path, "dev")


def test_trains_reloads_and_scores_with_hundreds_of_classes(spark, home):
    rows = [
        {"sample_id": n, "features": [n // 201, 1.0], "label": n % 201}
        for n in range(402)
    ]
    samples_path = append_parquet_file(f"{home}/samples", rows, schemas.CLASS_SAMPLES)
    jobs.train_classifier(spark, samples_path, f"{home}/model", "dev")
    assert jobs.validate_classifier(spark, f"{home}/model", "dev").count() == 201
    scored = jobs.classify_samples(spark, samples_path, f"{home}/model", "dev").where(
        "sample_id = 5"
    )
    assert_rows_equal(scored, [(5, label, 1 / 201) for label in range(201)], 1e-6)


def test_out_of_fold_scores_have_high_roc_auc(spark, data_dir):
    scored = classification.out_of_fold_scores(spark, data_dir).toPandas()
    valid_rows = [
        row
        for row in load_complete_samples(data_dir, 10, True)
        if row["label"] is not None
    ]
    assert sorted(scored.sample_id) == sorted(row["sample_id"] for row in valid_rows)
    assert scored.fold.value_counts(normalize=True).between(0.28, 0.39).sum() == 3
    assert scored.score.between(0, 1).all()
    assert (
        compute_exact_aucs(scored.score.to_numpy(), scored.positive.to_numpy())[0]
        >= 0.85
    )


def test_out_of_fold_scores_do_not_leak_labels(spark):
    noise_df = spark.range(600).select(
        F.col("id").alias("sample_id"),
        F.array(F.rand(1), F.rand(20), F.rand(300)).alias("features"),
        (F.rand(4000) < 0.5).alias("positive"),
    )
    scored = classifiers.out_of_fold_scores(noise_df, trees=10, depth=12).toPandas()
    assert (
        compute_exact_aucs(scored.score.to_numpy(), scored.positive.to_numpy())[0] < 0.6
    )
    assert classifiers.out_of_fold_scores(noise_df.limit(0)).columns == list(
        scored.columns
    )


def test_roc_and_precision_recall_curves_match_known_values(spark, many_tasks):
    samples = [(0.1, False), (0.4, False), (0.35, True), (0.8, True)]
    scores = spark.createDataFrame(samples, "score double, positive boolean")
    assert_rows_equal(
        evaluation.roc_curve(scores).select("threshold", "tpr", "fpr"),
        [(0.8, 0.5, 0.0), (0.4, 0.5, 0.5), (0.35, 1.0, 0.5), (0.1, 1.0, 1.0)],
    )
    points = [(0.8, 1.0, 0.5), (0.4, 0.5, 0.5), (0.35, 2 / 3, 1.0), (0.1, 0.5, 1.0)]
    assert_rows_equal(
        evaluation.precision_recall_curve(scores), [(*point, 5 / 6) for point in points]
    )
    assert_rows_equal(evaluation.approximate_auc_metrics(scores), [(2, 2, 0.75, 5 / 6)])
    assert_rows_equal(
        evaluation.approximate_auc_metrics(scores.where("NOT positive")),
        [(0, 2, None, None)],
    )
    assert_rows_equal(
        evaluation.approximate_auc_metrics(scores.limit(0)), [(0, 0, None, None)]
    )


@pytest.mark.parametrize(
    ("share", "distort"),
    [
        (0.4, lambda scores: scores),
        (0.4, lambda scores: np.where(abs(scores) < 0.5, scores * 0, scores)),
        (0.4, lambda scores: np.exp(60 * scores)),
        (0.001, lambda scores: 0.5 + scores * 1e-12),
    ],
    ids=["smooth", "one huge tie", "long tail", "rare and narrow"],
)
def test_approximate_aucs_are_accurate_across_score_distributions(
    spark, share, distort
):
    rng = np.random.default_rng(4)
    is_positive = rng.random(100_000) < share
    scores = distort(rng.normal(is_positive * 1.0))
    df = spark.createDataFrame(pa.table({"score": scores, "positive": is_positive}))
    ((num_positives, num_negatives, *aucs),) = collect_rows(
        evaluation.approximate_auc_metrics(df)
    )
    assert (num_positives, num_negatives) == (is_positive.sum(), (~is_positive).sum())
    assert aucs == pytest.approx(compute_exact_aucs(scores, is_positive), abs=5e-4)


def test_approximate_ranking_metrics_skip_invalid_samples(spark, data_dir):
    samples = pq.read_table(table_path(data_dir, "class_samples")).to_pandas()
    samples = samples[samples.label.notna() & np.isfinite(samples.logged_score)]
    is_positive = (samples.label == 1).to_numpy()
    counts = int(is_positive.sum()), int((~is_positive).sum())
    expected = (
        *counts,
        *compute_exact_aucs(samples.logged_score.to_numpy(), is_positive),
    )
    assert_rows_equal(
        classification.approx_ranking_metrics(spark, data_dir), [expected], 5e-4
    )


def test_accuracy_is_fraction_of_correct_predictions(spark):
    predictions_df = spark.createDataFrame(
        [(0, 0), (0, 0), (1, 1), (1, 0), (None, 1)], "truth int, guess int"
    )
    assert (
        evaluation.accuracy(
            evaluation.count_class_pairs(predictions_df, "truth", "guess")
        )
        == 0.75
    )
