"""Tests for substring deduplication and its FM-index against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import queries, queries_sql
from spokeflow.llm.arrays import lengths_to_offsets
from spokeflow.llm.fm_index import FMIndex
from spokeflow.llm.substrings import (
    OCCURRENCES_PER_SHARD,
    annotate_duplicate_substrings,
)
from tests.comparison import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_corpus_sql,
    corpus,
    replace_random_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words_in,
)


def brute_force_retained_words(rows, width):
    """Return each distinct document's words after removing previously seen `width`-word windows."""
    seen, retained = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        words, removed_positions = words_in(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained


def assert_matches_brute_force(result, rows, width):
    expected = brute_force_retained_words(rows, width)
    assert sort_rows((row.doc_id, row.text) for row in result) == sort_rows(
        row[:2] for row in rows
    )
    for row in result:
        words, retained = words_in(row.text), expected[row.doc_id, row.text]
        removed_positions = {
            i for span in row.removed for i in range(span.start, span.end)
        }
        assert words_in(row.kept_text) == retained
        assert [
            word for i, word in enumerate(words) if i not in removed_positions
        ] == retained
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(retained))
        assert row.n_removed or row.kept_text == row.text


passages = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=25), min_size=1, max_size=5
)


@settings(max_examples=200, deadline=None, database=None)
@given(passages, passages)
def test_matching_statistics_return_longest_earlier_match_lengths(
    indexed_texts, other_texts
):
    def flatten_texts(texts):
        positions = 100 * (np.arange(len(texts)) % 7)
        return (
            np.concatenate(texts),
            lengths_to_offsets([len(text) for text in texts]),
            positions,
        )

    def list_suffixes(texts):
        positions = flatten_texts(texts)[2]
        return [
            (p + i, text[i:])
            for p, text in zip(positions, texts)
            for i in range(len(text))
        ]

    def common_prefix_length(left, right):
        return next(
            n for n, (a, b) in enumerate(zip(left + [-1], right + [-2])) if a != b
        )

    query_texts = indexed_texts + other_texts
    expected = [
        max(
            [
                0,
                *(
                    common_prefix_length(suffix, other)
                    for start, other in list_suffixes(indexed_texts)
                    if start < pos
                ),
            ]
        )
        for pos, suffix in list_suffixes(query_texts)
    ]
    index = FMIndex(*flatten_texts(indexed_texts), alphabet=3)
    assert index.matching_statistics(*flatten_texts(query_texts)).tolist() == expected


def test_removes_duplicate_passages_and_preserves_edge_case_rows(spark):
    passage = generate_text(1, 400)
    short_passage = generate_text(2, 19)
    rows = [
        *EDGE_CASE_ROWS,
        (
            5,
            f"{generate_text(3, 30)} {passage}\n\n{generate_text(4, 30)} {short_passage}",
        ),
        (2, f"{short_passage} a {passage}"),
        (7, passage.replace(" ", "\t \n")),
        (8, passage.upper()),
        (9, replace_random_words(passage, 1, 6)),
        (10, "echo " * 3000),
        (11, f"{generate_text(5, 25)} and {generate_text(5, 25)}"),
        (12, generate_text(9008, 20)),
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows), "block", "others", "n_words", "start"
    )
    result = annotate_duplicate_substrings(docs, block_bytes=20_000).collect()
    assert_matches_brute_force(result, rows, 20)
    assert {(row.block, row.others, row["a.b c"]) for row in result} == {("extra",) * 3}
    deduped_texts = {row.doc_id: row.kept_text for row in result}
    assert (
        deduped_texts[5]
        == f"{generate_text(3, 30)} {generate_text(4, 30)} {short_passage}"
    )
    assert (deduped_texts[7], deduped_texts[10], deduped_texts[9001]) == (
        "",
        "echo ",
        None,
    )


@pytest.mark.parametrize("width, vocabulary", [(1, 300), (9, 2)])
def test_small_vocabulary_matches_brute_force(spark, width, vocabulary):
    rows = [
        (doc_id, generate_text(doc_id, doc_id * 7 % 90, vocabulary))
        for doc_id in range(40)
    ]
    result = annotate_duplicate_substrings(
        corpus(spark, rows), width, block_bytes=1000
    ).collect()
    assert_matches_brute_force(result, rows, width)


def test_deduplicates_passage_exceeding_shard_occurrence_limit(spark):
    ids = random.Random(0).sample(range(10**6), 4 * OCCURRENCES_PER_SHARD)
    rows = [
        (doc_id, replace_random_words(generate_text(1, 150), doc_id, doc_id % 3))
        for doc_id in ids
    ]
    result = annotate_duplicate_substrings(
        corpus(spark, rows), block_bytes=50_000
    ).collect()
    assert_matches_brute_force(result, rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert annotate_duplicate_substrings(corpus(spark, [])).collect() == []


def test_query_matches_brute_force_and_scans_input_once(spark, data_dir, given_texts):
    result = queries.substring_dedup(spark, data_dir)
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in brute_force_retained_words(
            given_texts, 20
        ).items()
        for num_words in [len(words_in(text))]
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)
    assert_matches_corpus_sql(result, queries_sql.SUBSTRING_DEDUP_SQL, data_dir)
    assert (
        physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )
