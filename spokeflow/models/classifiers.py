"""Logistic regression and random forest classifiers, trained with MLlib."""

import json
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.columns import all_of, with_pushdown_barrier
from spokeflow.functions.numbers import is_finite
from spokeflow.models.errors import TrainingError, UnusableModelError
from spokeflow.sources.tables import create_single_partition_df

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12

CLASS_WEIGHTS_SCHEMA = (
    "label int, intercept double, coef array<double>, train_rows bigint"
)


@dataclass(frozen=True)
class ClassWeights:
    """The intercept and coefficients for one class of a logistic regression model."""

    label: int
    intercept: float
    coef: list[float]
    train_rows: int

    def margin(self) -> Column:
        """Return this class's log-odds score for a row's ``features``."""
        terms = (F.col("features")[i] * weight for i, weight in enumerate(self.coef))
        return sum(terms, F.lit(self.intercept))


def select_valid_samples(
    samples: DataFrame, num_features: int, exact: bool = False
) -> DataFrame:
    """Keep samples whose first ``num_features`` features are finite, truncating any extra features.

    With ``exact``, samples that have extra features are dropped instead.
    """
    if exact:
        samples = samples.filter(F.array_size("features") == num_features)
    valid_samples = samples.filter(
        all_of(is_finite(F.get("features", i)) for i in range(num_features))
    )
    return valid_samples.withColumn("features", F.slice("features", 1, num_features))


def fit_multinomial(samples: DataFrame, c: float) -> tuple[list[ClassWeights], int]:
    """Fit a multinomial logistic regression and return its per-class weights and iteration count.

    Minimises the summed log loss plus the squared weights over ``2 * c``, using labelled samples
    and unscaled features. Intercepts and each feature's weights are centred to sum to 0 across classes.
    """
    counts = _class_counts(samples)
    model = _fit_logistic(samples, counts, c, "multinomial")
    weights, intercepts = (
        model.coefficientMatrix.toArray(),
        model.interceptVector.toArray(),
    )
    weights, intercepts = weights - weights.mean(axis=0), intercepts - intercepts.mean()
    classes = [
        ClassWeights(label, float(intercept), coef.tolist(), train_rows)
        for (label, train_rows), intercept, coef in zip(
            counts.items(), intercepts, weights
        )
    ]
    return classes, model.summary.totalIterations


def fit_binary(samples: DataFrame, c: float) -> ClassWeights:
    """Fit a binary logistic regression on ``positive``, with the same loss as ``fit_multinomial``."""
    labelled = samples.withColumn("label", F.col("positive").cast("int"))
    counts = _class_counts(labelled)
    model = _fit_logistic(labelled, counts, c, "binomial")
    return ClassWeights(
        1, model.intercept, model.coefficients.toArray().tolist(), counts[1]
    )


def positive_probability(model: ClassWeights) -> Column:
    """Return the positive-class probability predicted by a ``fit_binary`` model."""
    return 1 / (1 + F.exp(-model.margin()))


def class_probabilities(samples: DataFrame, classes: list[ClassWeights]) -> DataFrame:
    """Return one row per sample and class with its softmax ``probability``."""
    model_json = json.dumps([asdict(class_weights) for class_weights in classes])
    model = F.from_json(F.lit(model_json), f"array<struct<{CLASS_WEIGHTS_SCHEMA}>>")

    def compute_margin(class_weights: Column) -> Column:
        terms = F.zip_with(
            "features", class_weights["coef"], lambda value, weight: value * weight
        )
        return F.aggregate(
            terms, class_weights["intercept"], lambda acc, term: acc + term
        )

    return (
        samples.withColumn("margins", F.transform(model, compute_margin))
        # Subtracting the largest margin keeps the exponentials from overflowing.
        .withColumn("largest", with_pushdown_barrier(F.array_max("margins")))
        .withColumn(
            "odds", F.expr("transform(margins, margin -> exp(margin - largest))")
        )
        .withColumn(
            "total", F.expr("aggregate(odds, 0d, (total, more) -> total + more)")
        )
        .select("sample_id", "total", F.posexplode("odds").alias("position", "own"))
        .select(
            "sample_id",
            model["label"][F.col("position")].alias("class_label"),
            F.expr("own / total AS probability"),
        )
    )


def classes_to_table(spark: SparkSession, classes: list[ClassWeights]) -> DataFrame:
    """Convert a logistic regression model to a DataFrame with one row per class."""
    return create_single_partition_df(
        spark, [asdict(weights) for weights in classes], CLASS_WEIGHTS_SCHEMA
    )


def classes_from_table(table: DataFrame) -> list[ClassWeights]:
    """Load a model from ``classes_to_table`` output, raising ``UnusableModelError`` if invalid."""
    rows = table.select("label", "intercept", "coef", "train_rows").collect()
    classes = [ClassWeights(*row) for row in rows]
    if error := next(_validation_errors(classes), None):
        raise UnusableModelError(f"the saved classifier {error}")
    return sorted(classes, key=lambda weights: weights.label)


def out_of_fold_scores(
    samples: DataFrame,
    num_folds: int = 3,
    trees: int = 50,
    depth: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Score each sample for ``positive`` with a random forest trained only on the other folds."""
    fold = (
        F.pmod(F.xxhash64("sample_id", F.lit(seed)), F.lit(num_folds))
        .cast("int")
        .alias("fold")
    )
    if samples.isEmpty():
        return samples.select("sample_id", "positive", fold, F.lit(0.0).alias("score"))
    label = _label_with_metadata(F.col("positive"), classes=2)
    feature_vector = array_to_vector("features").alias("features")
    examples = samples.select("sample_id", "positive", fold, label, feature_vector)

    def score_fold(fold_index: int) -> DataFrame:
        estimator = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, seed=seed + fold_index
        )
        # Copying drops the training summary, which references the session and may not serialise.
        model = estimator.fit(examples.filter(F.col("fold") != fold_index)).copy()
        return model.transform(examples.filter(F.col("fold") == fold_index)).select(
            "sample_id",
            "positive",
            "fold",
            vector_to_array("probability")[1].alias("score"),
        )

    with ThreadPoolExecutor(num_folds) as pool:
        thread_target = inheritable_thread_target(samples.sparkSession)(score_fold)
        return reduce(DataFrame.unionByName, pool.map(thread_target, range(num_folds)))


def _class_counts(samples: DataFrame) -> dict[int, int]:
    labelled = samples.filter(F.col("label").isNotNull())
    counts = dict(sorted(labelled.groupBy("label").count().collect()))
    if len(counts) < 2:
        raise TrainingError("a classifier needs samples of at least two classes")
    return counts


def _fit_logistic(samples: DataFrame, counts: dict[int, int], c: float, family: str):
    label_index = F.array_position(F.lit(list(counts)), F.col("label")) - 1
    examples = samples.filter(F.col("label").isNotNull()).select(
        _label_with_metadata(label_index, len(counts)),
        array_to_vector("features").alias("features"),
    )
    # MLlib regularises the mean loss, not the summed loss, so divide the penalty by the row count.
    estimator = LogisticRegression(
        family=family,
        regParam=1 / (c * sum(counts.values())),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(examples)


def _label_with_metadata(label_index: Column, classes: int) -> Column:
    """Build a label column with the class count in its metadata, saving MLlib a pass over the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    return label_index.cast("double").alias("label", metadata=metadata)


def _validation_errors(classes: list[ClassWeights]) -> Iterator[str]:
    if len(classes) < 2:
        yield f"has {len(classes)} classes"
    if len({weights.label for weights in classes} - {None}) < len(classes):
        yield "repeats or lacks a label"
    if len({len(weights.coef or ()) for weights in classes}) > 1:
        yield "has classes with different numbers of weights"
    values = [
        value
        for weights in classes
        for value in (weights.intercept, *(weights.coef or [None]))
    ]
    if not all(value is not None and math.isfinite(value) for value in values):
        yield "has a missing or infinite weight"
