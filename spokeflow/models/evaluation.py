"""Confusion matrices, plus ROC and precision-recall metrics from ``score`` and ``positive``."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import is_finite
from spokeflow.operators.parallelism import get_shuffle_partitions
from spokeflow.operators.running import with_running_totals

# The approximate metrics split the positive samples into this many bins of roughly equal size.
NUM_QUANTILES = 2000


def logged_scores(samples: DataFrame, positive_label: int) -> DataFrame:
    """Return ``score`` and ``positive`` for labelled samples with a finite logged score."""
    valid_samples = samples.filter(
        F.col("label").isNotNull() & is_finite(F.col("logged_score"))
    )
    return valid_samples.select(
        F.col("logged_score").alias("score"),
        (F.col("label") == positive_label).alias("positive"),
    )


def count_class_pairs(
    samples: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Return the ``sample_count`` of each observed (``actual_class``, ``predicted_class``) pair."""
    pairs = samples.select(
        F.col(actual_col).alias("actual_class"),
        F.col(predicted_col).alias("predicted_class"),
    )
    return (
        pairs.dropna().groupBy(*pairs.columns).agg(F.count("*").alias("sample_count"))
    )


def accuracy(pair_counts: DataFrame) -> float | None:
    """Compute accuracy from ``count_class_pairs`` output, or return None if there are no samples."""
    correct_count = F.when(
        F.col("actual_class") == F.col("predicted_class"), F.col("sample_count")
    )
    return pair_counts.agg(
        F.sum(correct_count.otherwise(0)) / F.sum("sample_count")
    ).first()[0]


def confusion_matrix(pair_counts: DataFrame) -> DataFrame:
    """Expand ``count_class_pairs`` output to a square matrix, filling unobserved pairs with 0."""
    observed_classes = pair_counts.select(
        F.explode(F.array("actual_class", "predicted_class")).alias("class")
    )
    zero_counts = (
        observed_classes.agg(F.collect_set("class").alias("classes"))
        .withColumn("actual_class", F.explode("classes"))
        .repartition(get_shuffle_partitions(pair_counts), "actual_class")
        .select("actual_class", F.explode("classes").alias("predicted_class"))
        .withColumn("sample_count", F.lit(0))
    )
    cells = pair_counts.unionByName(zero_counts).groupBy(
        "actual_class", "predicted_class"
    )
    return cells.agg(F.sum("sample_count").alias("sample_count"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC curve, with one point per distinct score.

    Tied samples share a threshold. The rate is null for a class with no samples.
    """
    return _cumulative_class_counts(scores).select(
        "threshold",
        F.col("positives_through").alias("true_positives"),
        F.col("negatives_through").alias("false_positives"),
        F.try_divide("positives_through", "positives_total").alias("tpr"),
        F.try_divide("negatives_through", "negatives_total").alias("fpr"),
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Compute the precision-recall curve, with one point per distinct score.

    Every row includes the curve's ``average_precision``: the sum of precision times the increase
    in recall, without interpolation.
    """
    true_positives = F.col("positives_through")
    false_positives = F.col("negatives_through")
    points = _cumulative_class_counts(scores).withColumn(
        "precision", true_positives / (true_positives + false_positives)
    )
    average_precision = points.agg(
        F.sum(F.col("precision") * F.try_divide("positives", "positives_total"))
    )
    return points.select(
        "threshold",
        "precision",
        F.try_divide(true_positives, "positives_total").alias("recall"),
        average_precision.scalar().alias("average_precision"),
    )


def approximate_auc_metrics(scores: DataFrame) -> DataFrame:
    """Compute class counts, ``roc_area`` and ``average_precision`` from a fixed-size histogram.

    Bin edges are quantiles of the positive samples' scores. Each quantile value gets its own bin,
    so heavily tied scores are handled exactly. Only the order within the other bins is lost, and
    each holds under 0.1% of the positives. For any distribution, this bounds the ROC AUC error by
    0.0005, and the average precision error by 0.005 for up to a trillion samples.
    """
    # Adding 0 normalises -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    scores = scores.withColumn("score", F.col("score") + 0.0)
    probabilities = [step / NUM_QUANTILES for step in range(NUM_QUANTILES + 1)]
    quantiles = set(
        scores.filter("positive").approxQuantile(
            "score", probabilities, 0.2 / NUM_QUANTILES
        )
    ) or {0.0}
    edges = sorted(
        {
            -math.inf,
            *quantiles,
            *(math.nextafter(q, math.inf) for q in quantiles),
            math.inf,
        }
    )
    binned = Bucketizer(splits=edges, inputCol="score", outputCol="bin").transform(
        scores
    )
    bins = binned.groupBy("bin").agg(
        *_class_counts(), (F.min("score") == F.max("score")).alias("tied")
    )
    bins_descending = F.sort_array(F.collect_list(F.struct(*bins.columns)), asc=False)
    initial_totals = F.expr(
        "struct(0L AS positives, 0L AS negatives, 0D AS wins, 0D AS precisions)"
    )
    totals = bins.agg(
        F.aggregate(bins_descending, initial_totals, _accumulate_bin).alias("totals")
    ).select("totals.*")
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(
        "positives",
        "negatives",
        F.when(num_pairs > 0, F.col("wins") / num_pairs).alias("roc_area"),
        F.when(num_pairs > 0, F.col("precisions") / F.col("positives")).alias(
            "average_precision"
        ),
    )


def _class_counts() -> list[Column]:
    is_positive = F.col("positive")
    return [
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    ]


def _cumulative_class_counts(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy(F.col("score").alias("threshold")).agg(*_class_counts())
    return with_running_totals(
        counts, [F.col("threshold").desc()], ["positives", "negatives"]
    )


def _accumulate_bin(above: Column, own: Column) -> Column:
    """Add the current bin (``own``) to the running totals of the higher-scoring bins (``above``).

    If the order within a bin is unknown, each positive is assumed to rank below half of the bin's
    other samples.
    """
    fraction_above = F.when(own["tied"], 1.0).otherwise(0.5)
    true_positives = above["positives"] + 1 + (own["positives"] - 1) * fraction_above
    false_positives = above["negatives"] + own["negatives"] * fraction_above
    precision = F.when(
        own["positives"] > 0, true_positives / (true_positives + false_positives)
    ).otherwise(0.0)
    concordant_pairs = own["negatives"] * (above["positives"] + own["positives"] / 2)
    return F.struct(
        (above["positives"] + own["positives"]).alias("positives"),
        (above["negatives"] + own["negatives"]).alias("negatives"),
        (above["wins"] + concordant_pairs).alias("wins"),
        (above["precisions"] + own["positives"] * precision).alias("precisions"),
    )
