"""Test the corpus pipeline end to end, and each stage on edge-case rows."""

import os
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spokeflow.llm import bpe, tables
from spokeflow.sources.folders import materialize
from spokeflow.sources.tables import table_path
from tests.builders import write_parquet_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_low_quality_text,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(1000, 60)
CLEAN_DOCS = [
    (n, generate_text(n, 80 + n), "en", "books" if n % 4 == 0 else "web")
    for n in range(96)
]
LOW_QUALITY_DOCS = [
    (n, generate_low_quality_text(n, n), "en", "web") for n in range(200, 240)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1], "en", "books"),
    (301, replace_random_words(CLEAN_DOCS[4][1], 1, 1), "en", "books"),
    *(
        (n, f"{generate_text(n, 70)}\n{SHARED_PASSAGE}", "en", "books")
        for n in range(302, 306)
    ),
]


@pytest.fixture
def folder(home):
    labels = [
        {"doc_id": row[0], "quality": int(row in CLEAN_DOCS)}
        for row in CLEAN_DOCS[:60] + LOW_QUALITY_DOCS[:30]
    ]
    write_parquet_file(table_path(home, "labels"), labels, tables.LABELS_SCHEMA)
    return home


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, folder, many_tasks):
    corpus(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS).write.parquet(
        table_path(folder, "documents")
    )
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_TOKENIZER_FILE}"
    )

    rows = corpus_pipeline.run(spark, folder).sort("position").collect()

    decoded_texts = {
        row.doc_id: reference_tokenizer.decode(row.token_ids) for row in rows
    }
    expected_books = {row[0]: row[1] for row in [*CLEAN_DOCS[::4], INJECTED_DOCS[2]]}
    expected_books |= {n: f"{generate_text(n, 70)}\n" for n in range(303, 306)}
    web_doc_ids = {row.doc_id for row in rows if row.source == "web"}
    # The web-to-books ratio is 13:7 in four-row blocks; web gets one more block before books is exhausted.
    assert len(web_doc_ids) == 56 and decoded_texts == expected_books | {
        n: CLEAN_DOCS[n][1] for n in web_doc_ids
    }
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert [row.position for row in rows] == list(range(84))
    cumulative_web_counts = accumulate(row.source == "web" for row in rows)
    assert all(
        abs(count - 13 / 20 * prefix_length) < 4
        for prefix_length, count in enumerate(cumulative_web_counts, 1)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, folder, rows):
    conflicting_columns = (
        "row",
        "whole",
        "others",
        "kept",
        "digest",
        "block",
        "position",
        "kept_text",
        "decoded",
    )
    docs_df = materialize(
        with_conflicting_columns(corpus(spark, rows), *conflicting_columns)
    )
    stage_outputs = [
        stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    row_counts = [len(df.collect()) for df in stage_outputs]
    # Four texts are blank, one row is a duplicate, and no source exceeds the two-block quota cap.
    assert row_counts == ([9, 12, 13, 13, 13] if rows else [0] * 5)
