"""Tests for classifier chain training on out-of-fold probabilities and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.llm import tables
from spokeflow.llm.logistic import SparseRows, fit_logistic, sigmoid
from spokeflow.llm.texts import Texts
from spokeflow.llm.toxicity import (
    Link,
    fit_chain,
    score_toxicity,
    term_features,
    train_chain,
)
from spokeflow.sources.tables import create_single_partition_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)


def abusive(number):
    """Return a synthetic document and its labels, with nonsense words for insults and threats."""
    is_insult = number % 5 == 0
    is_threat = number % 7 == 0
    text = (
        generate_text(number, 40)
        + " Zorp! zorp" * is_insult
        + " grak, GRAK" * is_threat
    )
    return text, {
        "insult": int(is_insult),
        "threat": int(is_threat),
        "toxic": int(is_insult or is_threat),
    }


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    targets = (rng.random(300) < sigmoid(features @ [2, -1, 0, 0] + 1)).astype(float)
    weights, intercept = fit_logistic(
        SparseRows.of(features), np.append(targets[:-1], np.nan)
    )
    errors = (sigmoid(features @ weights + intercept) - targets)[:-1]
    assert errors @ features[:-1] + weights == pytest.approx(np.zeros(4), abs=0.01)


def test_downstream_classifiers_train_on_out_of_fold_probabilities(monkeypatch):
    texts, labels = zip(*map(abusive, range(200)))
    features = term_features(Texts.of(pa.array(texts)))
    original_fit, captured_inputs = Link.fit, []
    monkeypatch.setattr(
        Link,
        "fit",
        lambda *args: captured_inputs.append(list(args[1])) or original_fit(*args),
    )

    def capture_insult_probs(first_insult_label):
        targets = {
            name: np.array([row[name] for row in labels], float) for name in labels[0]
        }
        targets["insult"][0] = first_insult_label
        assert all(fit_chain(features, targets)["toxic"].weights[-2:] > 0)
        return captured_inputs[-1][0]

    baseline_probs = capture_insult_probs(1)
    flipped_label_probs = capture_insult_probs(0)
    assert (
        baseline_probs[0] == flipped_label_probs[0]
        and baseline_probs[5] != flipped_label_probs[5]
    )


def test_distinguishes_categories_and_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, *((doc_id, abusive(doc_id)[0]) for doc_id in range(300))]
    labels = [{"doc_id": n % 200, **abusive(n % 200)[1]} for n in range(220)] + [
        {"toxic": 1}
    ]
    labels += [{"doc_id": 9001, "toxic": 0}, {"doc_id": 9006, "insult": 0}]
    schema = "doc_id long, insult int, threat int, toxic int"
    docs = with_conflicting_columns(
        corpus(spark, rows), "toxic", "p_toxic", "features", "order"
    )
    categories = ["insult", "threat", "toxic"]
    chain = train_chain(
        docs,
        create_single_partition_df(spark, labels, schema),
        categories,
        sample_rows=190,
    )
    result = score_toxicity(docs, chain).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = abusive(row.doc_id if row.doc_id in range(300) else 1)[1]
        assert [row.is_insult, row.is_threat, row.is_toxic] == list(expected.values())
        assert row.toxic == "extra" and (row.text or row.p_toxic == 0)


def test_untrained_chain_flags_nothing_and_empty_input_returns_no_rows(spark):
    chain = train_chain(
        corpus(spark, []),
        create_single_partition_df(spark, [], tables.LABELS_SCHEMA),
        ["toxic"],
    )
    assert score_toxicity(corpus(spark, [(1, "zorp")]), chain).first().is_toxic is False
    assert score_toxicity(corpus(spark, []), chain).collect() == []


def test_predicts_held_out_labels(spark, data_root):
    docs, labels = (
        read(spark, f"{data_root}/sf0.1") for read in (tables.documents, tables.labels)
    )
    chain = train_chain(docs, labels.filter("doc_id % 4 > 0"), ["toxic"])
    held_out = score_toxicity(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    rows = held_out.select("toxic", "is_toxic").collect()
    assert np.mean([row.is_toxic for row in rows if row.toxic]) > 0.9
    assert np.mean([row.is_toxic for row in rows if not row.toxic]) < 0.01
