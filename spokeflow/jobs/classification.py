"""Jobs that train, validate and evaluate classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow import schemas
from spokeflow.functions.numbers import in_hash_sample
from spokeflow.models import classifiers, evaluation
from spokeflow.models.linear import HOLDOUT_SEED
from spokeflow.sources.folders import cached, materialize
from spokeflow.sources.formats import write_parquet
from spokeflow.sources.tables import read_table

log = logging.getLogger(__name__)

NUM_FEATURES = 10


def train_classifier(
    spark: SparkSession,
    samples: str,
    model_location: str,
    env: str,
    feature_count: int = 2,
    c: float = 100_000.0,
) -> int:
    """Fit and save a multinomial logistic regression for ``env``; return the iteration count."""
    samples_df = read_table(spark, samples, schemas.CLASS_SAMPLES)
    classes, iterations = classifiers.fit_multinomial(
        classifiers.select_valid_samples(samples_df, feature_count), c
    )
    log.info("Fitted %d classes in %d iterations", len(classes), iterations)
    model_df = classifiers.classes_to_table(spark, classes).withColumn(
        "env", F.lit(env)
    )
    write_parquet(model_df, model_location, folders=["env"])
    return iterations


def validate_classifier(
    spark: SparkSession, model_location: str, env: str
) -> DataFrame:
    """Load and validate an environment's classifier, and return its per-class coefficients."""
    saved_models = read_table(
        spark, model_location, f"{classifiers.CLASS_WEIGHTS_SCHEMA}, env string"
    )
    model_df = saved_models.filter(F.col("env") == env)
    feature_count = len(classifiers.classes_from_table(model_df)[0].coef)
    return model_df.select(
        "label",
        "intercept",
        *(F.col("coef")[i].alias(f"coef_{i}") for i in range(feature_count)),
        F.array_size("coef").alias("feature_count"),
        "train_rows",
    )


def classify_samples(
    spark: SparkSession, samples: str, model_location: str, env: str
) -> DataFrame:
    """Predict class probabilities for all valid samples using the saved classifier."""
    saved_models = read_table(
        spark, model_location, f"{classifiers.CLASS_WEIGHTS_SCHEMA}, env string"
    )
    classes = classifiers.classes_from_table(saved_models.filter(F.col("env") == env))
    samples_df = read_table(spark, samples, schemas.CLASS_SAMPLES)
    valid_samples = classifiers.select_valid_samples(samples_df, len(classes[0].coef))
    return classifiers.class_probabilities(valid_samples, classes)


def score_rare_class(
    spark: SparkSession,
    samples: str,
    curve: str,
    label: int = 2,
    holdout_share: float = 0.25,
) -> DataFrame:
    """Fit a one-vs-rest logistic regression and return scores for the holdout set.

    The holdout precision-recall curve and average precision are written to ``curve``.
    """
    samples_df = _one_vs_rest_samples(spark, samples, label)
    is_holdout = in_hash_sample("sample_id", HOLDOUT_SEED, holdout_share)
    model = classifiers.fit_binary(samples_df.filter(~is_holdout), c=1.0)
    score = classifiers.positive_probability(model).alias("score")
    scores = samples_df.filter(is_holdout).select("sample_id", "positive", score)
    write_parquet(evaluation.precision_recall_curve(scores), curve)
    return scores


def cross_validate_forest(
    spark: SparkSession,
    samples: str,
    curve: str,
    label: int = 1,
    folds: int = 3,
    trees: int = 50,
) -> DataFrame:
    """Return out-of-fold random forest scores and write the ROC curve to ``curve``."""
    with cached(_one_vs_rest_samples(spark, samples, label)) as samples_df:
        scores = materialize(classifiers.out_of_fold_scores(samples_df, folds, trees))
    write_parquet(evaluation.roc_curve(scores), curve)
    return scores


def review_logged_classes(spark: SparkSession, samples: str) -> DataFrame:
    """Log the accuracy of the logged predictions and return their confusion matrix."""
    samples_df = read_table(spark, samples, schemas.CLASS_SAMPLES)
    pair_counts = materialize(
        evaluation.count_class_pairs(samples_df, "label", "logged_class")
    )
    log.info("Accuracy of the logged classes: %s", evaluation.accuracy(pair_counts))
    return evaluation.confusion_matrix(pair_counts)


def _one_vs_rest_samples(spark: SparkSession, samples: str, label: int) -> DataFrame:
    labeled_samples = read_table(spark, samples, schemas.CLASS_SAMPLES).filter(
        F.col("label").isNotNull()
    )
    valid_samples = classifiers.select_valid_samples(
        labeled_samples, NUM_FEATURES, exact=True
    )
    return valid_samples.select(
        "sample_id", "features", (F.col("label") == label).alias("positive")
    )
