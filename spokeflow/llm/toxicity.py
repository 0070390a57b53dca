"""Multi-label toxicity scoring with a chain of linear classifiers.

Each category's model uses a document's terms and the preceding categories' probabilities as
features. It is trained on *out-of-fold* probabilities, from models that never saw the document, so
its weights reflect how well the preceding classifiers generalize to unseen text.

Training uses a sample of at most ``SAMPLE_ROWS`` labelled documents. Scoring reads each text in
full and requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokeflow.llm.arrays import count_within_lists, from_list_array, to_list_array
from spokeflow.llm.columns import with_struct_fields
from spokeflow.llm.logistic import SparseRows, fit_logistic, labelled_sample, sigmoid
from spokeflow.llm.texts import Texts, chunked_udf

SAMPLE_ROWS = 10_000
NUM_FOLDS = 4
FEATURE_BITS = 22
STEM_BYTES = 6
SHORT_TEXT_TERMS = 50
TERMS_PER_LINK = 4000
# Critical value of the G statistic at the 1% significance level.
G_TEST_THRESHOLD = 6.63
L2_PENALTY = 0.01


class Link(NamedTuple):
    """One category's classifier, with weights for its terms and then the upstream probabilities."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, features: SparseRows, upstream_probs: list[np.ndarray], targets: np.ndarray
    ) -> "Link":
        """Fit on the rows with a non-NaN target. Without positives, the model flags nothing."""
        if not (targets > 0).any():
            return cls(np.zeros(0, int), np.zeros(len(upstream_probs)), -np.inf)
        terms = _select_discriminative_terms(features, targets)
        return cls(
            terms,
            *fit_logistic(
                _build_link_inputs(features, terms, upstream_probs), targets, L2_PENALTY
            ),
        )

    def predict(
        self, features: SparseRows, upstream_probs: list[np.ndarray]
    ) -> np.ndarray:
        return sigmoid(
            _build_link_inputs(features, self.terms, upstream_probs).times(self.weights)
            + self.intercept
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, Link]:
    """Train one classifier per category, in order. Each is a ``labels`` column of 0, 1 or null.

    A null label excludes the document for that category only. Each classifier's threshold is
    chosen to maximize the out-of-fold F1 score.
    """

    def featurize(texts: Texts) -> pa.Array:
        features = term_features(texts)
        arrays = [
            to_list_array(features.columns, features.offsets),
            to_list_array(features.values, features.offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    features_col = chunked_udf(featurize, "columns array<int>, values array<float>")(
        "text"
    )
    sample = labelled_sample(docs, labels, categories, features_col, sample_rows)
    columns, offsets = from_list_array(pc.struct_field(sample["features"], "columns"))
    values, _ = from_list_array(pc.struct_field(sample["features"], "values"))
    targets = {name: sample[name].to_numpy() for name in categories}
    return fit_chain(SparseRows(columns, values, offsets, 1 << FEATURE_BITS), targets)


def fit_chain(features: SparseRows, targets: dict[str, np.ndarray]) -> dict[str, Link]:
    """Fit each classifier on upstream out-of-fold predictions. Rows must be in random order."""
    chain, upstream_probs = {}, []
    for category, y_true in targets.items():
        oof_probs = np.zeros(len(y_true))
        for fold in range(NUM_FOLDS):
            held_out = np.arange(len(y_true)) % NUM_FOLDS == fold
            model = Link.fit(
                features, upstream_probs, np.where(held_out, np.nan, y_true)
            )
            oof_probs[held_out] = model.predict(features, upstream_probs)[held_out]
        threshold = _best_threshold(oof_probs, y_true)
        chain[category] = Link.fit(features, upstream_probs, y_true)._replace(
            threshold=threshold
        )
        upstream_probs.append(oof_probs)
    return chain


def score_toxicity(docs: DataFrame, chain: dict[str, Link]) -> DataFrame:
    """Add a probability ``p_<category>`` and a prediction ``is_<category>`` for each category.

    Texts without terms, including null and empty ones, get probability 0; long texts are not
    truncated. A probability equal to the threshold is not flagged. Rows are scored independently,
    so null ids and duplicate rows pass through, and empty input produces empty output. The new
    columns overwrite existing columns with the same names.
    """

    def score(texts: Texts) -> pa.Array:
        features = term_features(texts)
        probs = []
        fields = {}
        for category, model in chain.items():
            probs.append(
                model.predict(features, probs) * (np.diff(features.offsets) > 0)
            )
            fields |= {
                f"p_{category}": probs[-1],
                f"is_{category}": probs[-1] > model.threshold,
            }
        return pa.record_batch(fields).to_struct_array()

    schema = ", ".join(f"`p_{name}` double, `is_{name}` boolean" for name in chain)
    return with_struct_fields(docs, chunked_udf(score, schema)("text"))


def term_features(texts: Texts) -> SparseRows:
    """Hash terms and their prefixes into features: the square root of their smoothed frequency."""
    terms = texts.terms()
    stems = terms._replace(ends=np.minimum(terms.ends, terms.starts + STEM_BYTES))
    hashes = np.stack((terms.hashes(), ~stems.hashes()), axis=1).ravel() >> (
        64 - FEATURE_BITS
    )
    columns, counts, offsets = count_within_lists(
        hashes.astype(np.int32), 2 * terms.offsets
    )
    length_norms = np.repeat(1 + terms.counts / SHORT_TEXT_TERMS, np.diff(offsets))
    values = np.sqrt(counts / length_norms, dtype=np.float32)
    return SparseRows(columns, values, offsets, 1 << FEATURE_BITS)


def _build_link_inputs(
    features: SparseRows, terms: np.ndarray, upstream_probs: list[np.ndarray]
) -> SparseRows:
    inputs = features.select(terms)
    for probs in upstream_probs:
        inputs = inputs.beside(probs)
    return inputs


def _select_discriminative_terms(
    features: SparseRows, targets: np.ndarray
) -> np.ndarray:
    """Select the terms most significantly over-represented in positive rows, using a G-test."""
    positive, negative = (
        np.bincount(
            features.columns[np.repeat(class_mask, np.diff(features.offsets))],
            minlength=features.width,
        )
        for class_mask in (targets >= 0.5, targets < 0.5)
    )
    base_rate = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    terms = np.flatnonzero(positive > 1)
    pos_counts = positive[terms]
    neg_counts = negative[terms]
    rate = pos_counts / (pos_counts + neg_counts)
    g_statistic = pos_counts * np.log(rate / base_rate) + neg_counts * np.log(
        (1 - rate + 1e-12) / (1 - base_rate)
    )
    g_statistic = 2 * g_statistic * (rate > base_rate)
    top_indices = np.argsort(-g_statistic, kind="stable")[:TERMS_PER_LINK]
    return terms[top_indices[g_statistic[top_indices] > G_TEST_THRESHOLD]]


def _best_threshold(scores: np.ndarray, y_true: np.ndarray) -> float:
    """Return the F1-optimal threshold, midway between the last flagged score and the next."""
    is_labelled = ~np.isnan(y_true)
    negated_scores, score_ranks = np.unique(-scores[is_labelled], return_inverse=True)
    if len(negated_scores) < 2 or not y_true[is_labelled].any():
        return 0.5
    true_pos = np.cumsum(np.bincount(score_ranks, y_true[is_labelled]))
    predicted_pos = np.cumsum(np.bincount(score_ranks))
    best = np.argmax((true_pos / (predicted_pos + true_pos[-1]))[:-1])
    return (
        float(-(negated_scores[best] + negated_scores[best + 1]) / 2)
        if 2 * true_pos[best] > predicted_pos[best]
        else 0.5
    )
