"""Test that I-Match fingerprints are determined by lexicon terms and reflect text similarity."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from spokeflow.llm import tables
from spokeflow.llm.fingerprints import (
    add_fingerprints,
    build_lexicon,
    compute_fingerprint,
    fingerprint_similarity,
)
from spokeflow.llm.texts import Texts
from spokeflow.sources.tables import create_single_partition_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def extract_terms(text):
    return frozenset(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def lexicon_of(terms):
    return np.sort(Texts.of(pa.array(list(terms))).terms().hashes())


def test_lexicon_and_fingerprint_groups_match_brute_force(spark, data_dir, given_texts):
    texts = {text or "" for _, text in given_texts}
    doc_frequency = Counter(term for text in texts for term in extract_terms(text))
    lexicon_terms = {
        term for term, count in doc_frequency.items() if 5 <= count <= len(texts) / 10
    }
    docs_df = tables.documents(spark, data_dir)
    lexicon = build_lexicon(docs_df.repartition(3), rarest=5 / len(given_texts))
    assert np.array_equal(lexicon, lexicon_of(lexicon_terms))

    rows = add_fingerprints(docs_df, lexicon).collect()
    pairs = {
        (
            row.fingerprint,
            extract_terms(row.text) & lexicon_terms or extract_terms(row.text),
        )
        for row in rows
    }
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


def test_similarity_decreases_with_edit_rate_for_short_and_long_texts(spark):
    lexicon = lexicon_of(f"w{i}" for i in range(5000))
    records = [
        {
            "size": num_words,
            "percent": edit_percent,
            "a": text,
            "b": replace_random_words(text, 1, num_words * edit_percent // 100),
        }
        for num_words in (100, 1000)
        for text in (generate_text(seed, num_words) for seed in range(20))
        for edit_percent in (0, 1, 10, 2000)
    ]
    pairs_df = create_single_partition_df(
        spark, records, "size int, percent int, a string, b string"
    )
    similarity = fingerprint_similarity(
        compute_fingerprint("a", lexicon), compute_fingerprint("b", lexicon)
    )
    mean_similarity_df = (
        pairs_df.withColumn("near", similarity).groupBy("size", "percent").avg("near")
    )
    for identical, light_edit, heavy_edit, unrelated in np.reshape(
        [row[2] for row in sorted(mean_similarity_df.collect())], (2, 4)
    ):
        assert (
            identical == 1 > light_edit > 0.5
            and light_edit > heavy_edit > 0.1
            and unrelated < 0.01
        )


def test_duplicate_texts_do_not_change_lexicon(spark):
    rows = [(i, generate_text(i, 100, vocabulary=2000)) for i in range(100)]
    duplicates = [(100 + i, rows[0][1]) for i in range(50)]
    lexicon = build_lexicon(corpus(spark, rows))
    assert np.isin(lexicon_of(rows[0][1].split()), lexicon).mean() > 0.5
    assert np.array_equal(build_lexicon(corpus(spark, rows + duplicates)), lexicon)


def test_out_of_lexicon_texts_are_similar_only_to_near_duplicates(spark):
    lexicon = lexicon_of(["absent"])
    texts = [generate_text(seed, 100) for seed in range(21)]
    records = [{"a": a, "b": f"{a} new", "c": c} for a, c in zip(texts, texts[1:])]
    a, b, c = (compute_fingerprint(column, lexicon) for column in "abc")
    triples_df = create_single_partition_df(
        spark, records, "a string, b string, c string"
    )
    near_dup_scores, unrelated_scores = np.transpose(
        triples_df.select(
            fingerprint_similarity(a, b), fingerprint_similarity(a, c)
        ).collect()
    )
    assert (
        near_dup_scores.min() > 0
        and near_dup_scores.mean() > 0.5
        and near_dup_scores.max() < 1
        and unrelated_scores.mean() < 0.01
    )


def test_handles_edge_case_rows_and_out_of_lexicon_terms(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "w1 w2 w3"),
        (2, "W3, w2: serial-77 w1 w1"),
        (3, "w1 w2"),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows), "fingerprint", "term")
    result_df = add_fingerprints(docs_df, lexicon_of(["w1", "w2", "w3"]))
    fingerprints = {row.doc_id: row.fingerprint for row in result_df.collect()}
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert (
        fingerprints[9001]
        == fingerprints[9002]
        == fingerprints[9003]
        != fingerprints[9004]
        != fingerprints[9005]
    )
    self_similarity_df = add_fingerprints(docs_df).select(
        fingerprint_similarity("fingerprint", "fingerprint")
    )
    assert self_similarity_df.collect() == [(1.0,)] * len(rows)
    assert add_fingerprints(corpus(spark, [])).collect() == []
