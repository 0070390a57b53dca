"""Fixtures for the corpus tests."""

import pytest

from spokeflow.llm import tables


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def given_texts(spark, data_dir):
    """Return ``(doc_id, text)`` for every document in the test dataset."""
    return [
        (row.doc_id, row.text) for row in tables.documents(spark, data_dir).collect()
    ]
