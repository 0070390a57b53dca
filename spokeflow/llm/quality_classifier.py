"""Classify document quality from text and site using hierarchical empirical Bayes.

A classifier scores each text with a log-likelihood ratio (the evidence). The site supplies the
prior: a host's rate of high-quality documents is shrunk towards the corpus rate, and a path's rate
towards its host's. Shrinkage strength at each level is estimated from the between-group variance.
A small site therefore stays close to the global prior, while a large one approaches its own rate.

The classifier is fitted on at most ``SAMPLE_ROWS`` labelled documents. The site statistics cover
every document and are partially aggregated before the shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    count_within_lists,
    from_list_array,
    sum_lists,
    to_list_array,
)
from spokeflow.llm.logistic import SparseRows, fit_logistic, labelled_sample
from spokeflow.llm.steps import CheckpointManager
from spokeflow.llm.texts import (
    PUNCTUATION,
    WHITESPACE,
    Texts,
    chunked_udf,
    window_hashes,
)
from spokeflow.operators.joins import join_dimension
from spokeflow.sources.folders import materialize

SAMPLE_ROWS = 20_000
L2_PENALTY = 0.3
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6

_NUM_FEATURES = 10
_UPPER_CASE = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = PUNCTUATION.translate(None, WHITESPACE + b".,;:'\"-()?")


class TextModel(NamedTuple):
    """Linear model over ``text_features`` that predicts the log-likelihood ratio of high quality."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def evidence(self, text: Column | str) -> Column:
        """Return each text's log-likelihood ratio, or null if it has no words."""

        def score(texts: Texts) -> pa.Array:
            features = text_features(texts)
            return pa.array(
                features @ self.weights + self.intercept, mask=features[:, 0] == 0
            )

        return chunked_udf(score, "double")(text)


def train_text_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> TextModel:
    """Train on the ``quality`` column of ``labels``. With no labels, all evidence is 0."""

    def extract_features(texts: Texts) -> pa.Array:
        rows = SparseRows.of(text_features(texts))
        return to_list_array(rows.values, rows.offsets)

    features = chunked_udf(extract_features, "array<double>")("text")
    sample = labelled_sample(docs, labels, ["quality"], features, sample_rows)
    if not len(sample):
        return TextModel(np.zeros(_NUM_FEATURES), 0.0, 0.5)
    matrix = from_list_array(sample["features"])[0].reshape(-1, _NUM_FEATURES)
    targets = sample["quality"].to_numpy()
    mean = matrix.mean(axis=0)
    scale = matrix.std(axis=0) + 1e-3
    weights, intercept = fit_logistic(
        SparseRows.of((matrix - mean) / scale), targets, L2_PENALTY
    )
    base_rate = float(targets.sum() + 0.5) / (len(targets) + 1)
    intercept -= weights @ (mean / scale) + np.log(base_rate / (1 - base_rate))
    return TextModel(weights / scale, intercept, base_rate)


def classify_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column | str = "source",
    path: Column | str = "lang",
) -> DataFrame:
    """Classify every document, adding or overwriting the following columns.

    - ``evidence``: the text's log-likelihood ratio
    - ``site_prior``: the *leave-one-out* posterior rate of high quality for its host and path
    - ``p_quality``: the probability from combining both, and ``kept``: whether it is at least 0.5

    ``host`` and ``path`` identify a document's origin and default to source and language for
    corpora without URLs. A null host or path forms its own group. Null or blank text has null
    evidence, scores 0 and is excluded from site statistics. Long text is not truncated. Null IDs
    and duplicate rows are preserved, and each row counts once. Empty input produces empty output.
    """
    new_columns = ["evidence", "site_prior", "p_quality", "kept"]
    host_key = F.xxhash64(host, F.isnull(host))
    scored = docs.drop(*new_columns).select(
        F.struct("*").alias("row"),
        host_key.alias("host"),
        F.xxhash64(host_key, path, F.isnull(path)).alias("site"),
        model.evidence("text").alias("evidence"),
    )
    scored = scored.withColumn(
        "own", _apply_bayes_rule(F.col("evidence"), F.lit(model.base_rate))
    )
    with CheckpointManager() as checkpoints:
        aggregations = [
            F.count("own").alias("n"),
            F.zeroifnull(F.sum("own")).alias("good"),
        ]
        paths = checkpoints.save(scored.groupBy("host", "site").agg(*aggregations))
        hosts = paths.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
        count, positives = paths.agg(F.sum("n"), F.sum("good")).first()
        global_rate = F.lit(((positives or 0) + 0.5) / ((count or 0) + 1))
        host_strength = _prior_strength(hosts, global_rate)
        hosts = checkpoints.save(hosts.toDF("host", "host_n", "host_good"))
        sites = materialize(paths.join(hosts, "host").drop("host"))
    host_rate = _posterior_mean(
        F.col("host_good"), F.col("host_n"), global_rate, host_strength
    )
    path_strength = _prior_strength(sites, host_rate)

    p_text = F.col("own")
    host_rate = _posterior_mean(
        F.col("host_good") - p_text, F.col("host_n") - 1, global_rate, host_strength
    )
    path_rate = _posterior_mean(
        F.col("good") - p_text, F.col("n") - 1, host_rate, path_strength
    )
    joined = join_dimension(scored, sites, ["site"]).withColumn("site_prior", path_rate)
    prob = F.zeroifnull(_apply_bayes_rule(F.col("evidence"), F.col("site_prior")))
    return joined.withColumns({"p_quality": prob, "kept": prob >= 0.5}).select(
        "row.*", *new_columns
    )


def drop_low_quality(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return the rows that ``classify_quality`` marks as ``kept``, with the input schema."""
    packed = docs.select("text", "source", "lang", F.struct("*").alias("whole"))
    return classify_quality(packed, model).filter("kept").select("whole.*")


def text_features(texts: Texts) -> np.ndarray:
    """Compute length, character-class and repetition features, with one row per text."""
    words = texts.words()
    hashes = words.hashes()
    word_counts = np.maximum(words.counts, 1)
    word_bytes = np.maximum(sum_lists(words.ends - words.starts, words.offsets), 1)

    def count_chars(characters: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(texts.among(characters)), texts.offsets)
        )

    _, term_counts, vocab_offsets = count_within_lists(hashes, words.offsets)
    bigrams, bigram_offsets = words.windows(2)
    trigrams, trigram_offsets = words.windows(3)
    *_, distinct_offsets = count_within_lists(
        window_hashes(hashes, 3)[trigrams], trigram_offsets
    )
    return np.column_stack(
        (
            np.log1p(words.counts),
            word_counts**-0.5,
            np.log(word_bytes / word_counts),
            count_chars(_UPPER_CASE) / word_bytes,
            count_chars(b"0123456789") / word_bytes,
            np.minimum(count_chars(_SYMBOLS) / word_counts, 1),
            1 - np.diff(vocab_offsets) / word_counts,
            np.sqrt(sum_lists(term_counts * (term_counts - 1), vocab_offsets))
            / word_counts,
            sum_lists(hashes[bigrams] == hashes[bigrams + 1], bigram_offsets, np.int64)
            / word_counts,
            np.diff(trigram_offsets - distinct_offsets) / word_counts,
        )
    )


def _apply_bayes_rule(evidence: Column, prior: Column) -> Column:
    """Combine a log-likelihood ratio and a prior probability into a posterior probability."""
    return 0.5 + 0.5 * F.tanh(
        (evidence + F.log((prior + 1e-12) / (1 - prior + 1e-12))) / 2
    )


def _posterior_mean(
    positives: Column, count: Column, prior: Column, strength: float
) -> Column:
    """Return the posterior mean under a beta prior with a pseudo-count of ``strength``."""
    return (F.least(F.greatest(positives, F.lit(0)), count) + strength * prior) / (
        count + strength
    )


def _prior_strength(groups: DataFrame, prior: Column) -> float:
    """Estimate the prior's pseudo-count using the beta-binomial method of moments."""
    count, variance = F.col("n"), prior * (1 - prior)
    excess_variance = (F.col("good") - count * prior) ** 2 / count - variance
    ratio = F.try_divide(F.sum(excess_variance), F.sum((count - 1) * variance))
    correlation = groups.filter("n > 1").agg(ratio).first()[0] or 0
    return max(1 / max(correlation, 1 / STRONGEST_PRIOR) - 1, WEAKEST_PRIOR)
