"""Queries that train classifiers and evaluate their scores."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs import classification as jobs
from spokeflow.models import evaluation
from spokeflow.sources.folders import new_workspace_path
from spokeflow.sources.tables import load_table, table_path


def train_validate_classifier(
    spark: SparkSession, data_dir: str, env: str = "prod"
) -> DataFrame:
    """Train, save and reload a multinomial logistic model, and return its classes and weights."""
    model_path = new_workspace_path(spark, "classifier")
    jobs.train_classifier(spark, table_path(data_dir, "class_samples"), model_path, env)
    return jobs.validate_classifier(spark, model_path, env)


def classify_samples(
    spark: SparkSession, data_dir: str, env: str = "prod"
) -> DataFrame:
    """Train a multinomial logistic model and predict class probabilities for every sample."""
    samples_path = table_path(data_dir, "class_samples")
    model_path = new_workspace_path(spark, "classifier")
    jobs.train_classifier(spark, samples_path, model_path, env)
    return jobs.classify_samples(spark, samples_path, model_path, env)


def rare_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rare-class probability of held-out samples with a binary logistic model."""
    samples_path = table_path(data_dir, "class_samples")
    return jobs.score_rare_class(
        spark, samples_path, new_workspace_path(spark, "precision-recall")
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's out-of-fold probability of class 1 from a 50-tree random forest."""
    samples_path = table_path(data_dir, "class_samples")
    return jobs.cross_validate_forest(
        spark, samples_path, new_workspace_path(spark, "roc")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the classifier's logged predictions."""
    return jobs.review_logged_classes(spark, table_path(data_dir, "class_samples"))


def roc_curve(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """Compute the full ROC curve of the logged scores."""
    return evaluation.roc_curve(_load_logged_scores(spark, data_dir, label))


def precision_recall_curve(
    spark: SparkSession, data_dir: str, label: int = 1
) -> DataFrame:
    """Compute the full precision-recall curve and average precision of the logged scores."""
    return evaluation.precision_recall_curve(
        _load_logged_scores(spark, data_dir, label)
    )


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, label: int = 1
) -> DataFrame:
    """Estimate ROC AUC and average precision of the logged scores without building the curves."""
    return evaluation.approximate_auc_metrics(
        _load_logged_scores(spark, data_dir, label)
    )


def _load_logged_scores(spark: SparkSession, data_dir: str, label: int) -> DataFrame:
    return evaluation.logged_scores(load_table(spark, data_dir, "class_samples"), label)
