"""Test the trie-based BPE encoder and the decoder against the tokenizers library."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeflow.llm import bpe, queries
from spokeflow.llm.bpe_trie import Decoder, Encoder
from spokeflow.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\u2003\x85\x1c'.<|aAé漢1²",
    "  ",
    "'s",
    "'ll",
    "'re",
    "re",
    "ll",
]
TEXT_FRAGMENTS.append("<|endoftext|>")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(
        spark, f"file://{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_TOKENIZER_FILE}"
    )


def assert_matches_reference_tokenizer(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(Texts.of(pa.array(texts, pa.string()))).to_pylist() == expected
    )


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_encoder_matches_reference_on_arbitrary_text(encoder, library, texts):
    assert_matches_reference_tokenizer(encoder, library, texts)


def test_encoder_matches_reference_on_repeats_token_pairs_and_unicode(
    encoder, library, vocabulary
):
    tokens = [token.decode(errors="ignore").strip() for token in vocabulary.tokens[::3]]
    repeats = [
        pattern * count
        for pattern in ("a", "0", "=", "-", "ab", "ÃÂ", ".")
        for count in range(70)
    ]
    unicode_texts = [
        f"a{chr(codepoint)}'s"
        for codepoint in [*range(0, 0xD800, 7), *range(0xE000, 0x33500, 31)]
    ]
    assert_matches_reference_tokenizer(
        encoder,
        library,
        [*map(str.__add__, tokens, tokens[::-1]), *repeats, *unicode_texts],
    )


def test_decoder_matches_reference_on_invalid_utf8_and_unknown_ids(vocabulary, library):
    sequences = [[], [127], [102, 64], [50256, 60000, 172, 253], list(range(90, 200))]
    decoded = (
        Decoder(vocabulary)
        .decode(pa.array([*sequences, None, [None, -1, 64]]))
        .to_pylist()
    )
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "token_ids", "decoded", "old", "new"
    )
    rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.decoded, row.old, row["a.b c"]) == (
            row.text or "",
            "extra",
            "extra",
        )
    assert bpe.encode(corpus(spark, []), vocabulary, round_trip=True).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_round_trip_query_hashes_match_reference(spark, data_dir, given_texts, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text in given_texts
        for ids in [library.encode(text, add_special_tokens=False).ids]
    ]
    assert sort_rows(queries.bpe_round_trip(spark, data_dir).collect()) == sort_rows(
        expected
    )
