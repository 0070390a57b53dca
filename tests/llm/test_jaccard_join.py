"""Test the trie-based Jaccard join and connected components against a brute-force reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import jaccard_join, queries
from spokeflow.llm.components import connected_components
from spokeflow.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from spokeflow.llm.set_trie import SetTrie
from spokeflow.llm.steps import CheckpointManager
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words_in,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def shingles(text, width):
    words = [word.encode().lower() for word in words_in(text)]
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return {b" ".join(words[start : start + width]) for start in starts}


def brute_force_components(rows, width=5, threshold_percent=75):
    shingle_sets = [shingles(row[1], width) for row in rows]
    components, degrees = [{i} for i in range(len(rows))], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components = [
                    merged if i in merged else component
                    for i, component in enumerate(components)
                ]
    component_doc_ids = [
        {rows[i][0] for i in component} - {None} for component in components
    ]
    return sort_rows(
        (row[0], len(shingle_set), min(doc_ids, default=None), degree)
        for row, shingle_set, doc_ids, degree in zip(
            rows, shingle_sets, component_doc_ids, degrees
        )
    )


small_sets = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


@settings(max_examples=200, deadline=None, database=None)
@given(
    small_sets, small_sets, st.sets(st.integers(0, 9)), st.sampled_from([1, 2, 3, 4])
)
def test_trie_finds_similar_pairs_with_allowed_first_shared_element(
    indexed_sets, probe_sets, excluded, threshold_numerator
):
    def to_arrays_and_sizes(sets):
        return [np.array(sorted(elements)) for elements in sets], np.array(
            [len(elements) for elements in sets]
        )

    allowed_mask = np.array([element not in excluded for element in range(10)])
    matches = SetTrie(*to_arrays_and_sizes(indexed_sets)).similar(
        *to_arrays_and_sizes(probe_sets), Fraction(threshold_numerator, 4), allowed_mask
    )
    assert sorted((a, b) for a, probe_indices in matches for b in probe_indices) == [
        (a, b)
        for a, left in enumerate(indexed_sets)
        for b, right in enumerate(probe_sets)
        if 4 * len(left & right) >= threshold_numerator * len(left | right)
        and min(left & right) not in excluded
    ]


def test_deduplication_handles_exact_duplicates_chains_ties_and_edge_cases(spark):
    words = generate_text(1, 400).split()
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 - step, " ".join(words[10 * step : 10 * step + 100]))
            for step in range(25)
        ),
        (1, "a b c d e f g"),
        (2, "A b c d e f G h"),
        (3, "a b c d e f"),
        (4, "ONE\n"),
        (5, "él"),
        (6, "Él"),
        (7, generate_text(9008, 70)),
        (8, replace_random_words(generate_text(9009, 60_000), 1, 500)),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, rows), "digest", "row", "n_links", "leads", "copies"
    )
    result_df = cluster_near_duplicates(docs_df, block_bytes=100_000)
    assert result_df.columns[-3:] == RESULT_COLUMNS[1:] and "row" in result_df.columns
    assert sort_rows(
        result_df.select(RESULT_COLUMNS).collect()
    ) == brute_force_components(rows)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        9001,
        9002,
        9003,
        9005,
        9006,
        9007,
        9007,
        None,
        -(2**63),
        76,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in expected_ids
    )


@pytest.mark.parametrize("width, percent, vocabulary", [(5, 75, 5000), (1, 60, 25)])
def test_tiling_large_group_preserves_all_matches(spark, width, percent, vocabulary):
    rows = [
        (n, replace_random_words(generate_text(1, 120, vocabulary), n // 2, n % 7))
        for n in range(200)
    ]
    rows += [(n, generate_text(n, n % 30, vocabulary)) for n in range(200, 400)]
    result_df = cluster_near_duplicates(
        corpus(spark, rows), width, percent / 100, 20_000, part_sets=20
    )
    assert sort_rows(
        result_df.select(RESULT_COLUMNS).collect()
    ) == brute_force_components(rows, width, percent)


def test_templated_documents_are_deduplicated_before_join(spark, monkeypatch):
    def make_templated_rows(template_seed, doc_ids, num_suffix_words):
        return [
            (
                n,
                f"{generate_text(template_seed, 44)} {generate_text(n, num_suffix_words, 10**9)}",
            )
            for n in doc_ids
        ]

    rows = make_templated_rows(1, range(10, 400), 1) + make_templated_rows(
        1, range(400, 405), 12
    )
    rows += make_templated_rows(2, range(500, 505), 12) + [(600, rows[0][1])]
    join_input_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(sets_df, *args):
        join_input_counts.append(sets_df.count())
        return original_tiles(sets_df, *args)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    assert sort_rows(
        cluster_near_duplicates(corpus(spark, rows)).select(RESULT_COLUMNS).collect()
    ) == brute_force_components(rows)
    assert join_input_counts == [3]


def test_chain_and_star_graphs_form_two_components(spark):
    edges_df = spark.range(400).selectExpr("id AS a", "if(id < 200, id + 1, 1000) AS b")
    with CheckpointManager() as checkpoints:
        labels = dict(
            connected_components(edges_df.filter("a != 200"), checkpoints).collect()
        )
    assert len({labels[node] for node in range(201)}) == 1
    assert len(set(labels.values())) == 2 and len(labels) == 401


def test_empty_corpus_returns_no_rows(spark):
    assert cluster_near_duplicates(corpus(spark, [])).collect() == []


def test_jaccard_join_query_matches_brute_force(spark, data_dir, given_texts):
    assert sort_rows(
        queries.jaccard_join(spark, data_dir).collect()
    ) == brute_force_components(given_texts)
