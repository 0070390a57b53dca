"""Tests for quality classifier accuracy on held-out labels and Bayesian site-prior adjustment."""

import numpy as np
import pytest

from spokeflow.llm import queries, tables
from spokeflow.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    train_text_model,
)
from spokeflow.sources.tables import create_single_partition_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_low_quality_text,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_low_quality_text(n, n // 2) if n % 2 else generate_text(n, 30 + n))
        for n in range(200)
    ]
    labels = [{"doc_id": n % 200, "quality": 1 - n % 2} for n in range(230)] + [
        {"doc_id": 1},
        {},
    ]
    return train_text_model(
        corpus(spark, rows),
        create_single_partition_df(spark, labels, tables.LABELS_SCHEMA),
        150,
    )


def test_predicts_held_out_labels(spark, data_dir):
    docs = tables.documents(spark, data_dir)
    labels = tables.labels(spark, data_dir)
    classified_df = classify_quality(
        docs, train_text_model(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = classified_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([row.kept for row in held_out if row.quality]) > 0.98
    assert np.mean([row.kept for row in held_out if not row.quality]) < 0.1


def test_large_sites_use_own_prior_and_sparse_sites_shrink_to_parent(spark, model):
    site_counts = {
        **{(f"good{n}", "/"): (30, 0) for n in range(6)},
        ("spam", "/"): (0, 60),
        ("spam", "/new"): (1, 0),
        ("mixed", "/news"): (40, 0),
        ("mixed", "/ads"): (0, 40),
        ("sparse", "/"): (0, 2),
        ("lonely", "/"): (0, 1),
    }
    rows = [
        (
            n,
            generate_text(n, 100) if n < num_good else generate_low_quality_text(n, n),
            path,
            host,
        )
        for (host, path), (num_good, num_bad) in site_counts.items()
        for n in range(num_good + num_bad)
    ]
    result = classify_quality(corpus(spark, rows), model).collect()
    priors = {(row.source, row.lang): row.site_prior for row in result}
    assert priors["lonely", "/"] == pytest.approx(221 / 324, abs=0.02)
    assert (
        priors["spam", "/"] < priors["spam", "/new"] < 0.1 < priors["sparse", "/"] < 0.6
    )
    assert priors["mixed", "/ads"] < 0.2 and priors["mixed", "/news"] > 0.8
    for row in result:
        odds = np.exp(row.evidence) * row.site_prior / (1 - row.site_prior)
        assert row.p_quality == pytest.approx(odds / (1 + odds), abs=1e-6)


def test_classifies_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "kept", "host", "site", "row", "whole", "n"
    )
    result = classify_quality(docs, model).collect()
    assert len(result) == len(EDGE_CASE_ROWS) and all(
        0 <= row.p_quality <= 1 for row in result
    )
    assert {row.doc_id for row in result if row.evidence is None} == {
        9001,
        9002,
        9003,
        None,
    }
    filtered_df = drop_low_quality(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == sum(row.kept for row in result) > 0
    )


def test_untrained_model_keeps_non_null_texts_and_empty_input_returns_no_rows(
    spark, model
):
    docs = corpus(spark, [(1, "a b"), (2, generate_low_quality_text(1, 0)), (3, None)])
    untrained_model = train_text_model(
        docs, create_single_partition_df(spark, [], tables.LABELS_SCHEMA)
    )
    assert {
        row.doc_id for row in drop_low_quality(docs, untrained_model).collect()
    } == {1, 2}
    assert classify_quality(corpus(spark, []), model).collect() == []


def test_query_classifies_every_document(spark, data_dir, given_texts):
    rows = queries.quality_classifier(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in given_texts
    )
