"""Tests for text quality metrics against a Python reference and MCD robustness to outliers."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.llm import mcd, queries, tables
from spokeflow.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from spokeflow.llm.steps import CheckpointManager
from spokeflow.sources.tables import create_single_partition_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    corpus,
    sort_rows,
    generate_low_quality_text,
    generate_text,
    with_conflicting_columns,
    words_in,
)


def brute_force_quality_metrics(doc_id, text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, len(words) < 50 or 2 * len(repeated) > len(words)


def assert_counts(result, rows):
    expected = (brute_force_quality_metrics(*row[:2]) for row in rows)
    assert sort_rows(row[: len(COUNT_COLUMNS) + 2] for row in result) == sort_rows(
        expected
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


def test_mcd_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([10, -5], covariance, 4000)
    outliers = rng.multivariate_normal([12, -7.5], 0.05 * np.eye(2), 1000)
    cohorts = {1: np.vstack((inliers, outliers)), 2: np.ones((50, 2))}
    records = [
        {"cohort": c, "x": x, "y": y}
        for c, points in cohorts.items()
        for x, y in points
    ]
    df = create_single_partition_df(spark, records, "cohort long, x double, y double")
    with CheckpointManager() as checkpoints:
        models_df = mcd.MCDEstimator({"x": 0.01, "y": 0.01}).fit(df, checkpoints)
        model, constant_model = sorted(models_df.collect(), key=lambda row: row.cohort)
    cholesky_factor = np.array([[model.l0_0, 0], [model.l1_0, model.l1_1]])
    assert [model.m0, model.m1] == pytest.approx([10, -5], abs=0.1)
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, rel=0.15)
    assert (constant_model.m0, constant_model.l0_0) == pytest.approx((1, 0.01))


def test_detects_outliers_per_cohort(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 60 + 5 * n), "en", "web") for n in range(60)),
        *(
            (n, generate_low_quality_text(n, 2), "en", "tables")
            for n in range(100, 135)
        ),
        (200, generate_low_quality_text(200, 2), "en", "web"),
        (201, generate_low_quality_text(201, 0), "en", None),
        (202, generate_low_quality_text(202, 0), None, "web"),
        (203, "a b a b a b\na b a b a b\n \n \nc"),
        (204, "a a a a"),
    ]
    result = apply_quality_rules(
        with_conflicting_columns(corpus(spark, rows), "words", "kept", "cohort")
    ).collect()
    assert_counts(result, rows)
    kept_ids = {row.doc_id for row in result if row.kept}
    assert kept_ids >= {*range(60), *range(100, 135), 202} and not kept_ids & {200, 201}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(corpus(spark, [])).collect() == []


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, data_dir, given_texts
):
    result = queries.quality_rules(spark, data_dir)
    assert_counts(result.collect(), given_texts)
    assert_no_python_udfs(result)
    labelled_df = result.filter("NOT base_failed").join(
        tables.labels(spark, data_dir), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
