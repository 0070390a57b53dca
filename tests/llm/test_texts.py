"""Tests that executor-side helpers match plain Python and load without spokeflow installed."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from spokeflow.llm.arrays import decode_varints, encode_varints
from spokeflow.llm.bpe_trie import Encoder, Vocabulary
from spokeflow.llm.census import DistributedCounter
from spokeflow.llm.quality_classifier import TextModel
from spokeflow.llm.texts import iter_chunks
from spokeflow.llm.toxicity import Link
from tests.llm.corpora import words_in


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \n\x0b\x1c", max_size=40), max_size=8))
def test_chunked_tokenization_matches_python_and_hashes_are_unique_per_word(texts):
    actual, hashes = [], []
    for chunk in iter_chunks(pa.array(["before", *texts], pa.string())[1:], size=30):
        words = chunk.words()
        decoded_words = [
            chunk.data[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ]
        actual += [
            decoded_words[start:end]
            for start, end in zip(words.offsets, words.offsets[1:])
        ]
        hashes += zip(decoded_words, words.hashes())
    assert actual == list(map(words_in, texts))
    assert len(set(hashes)) == len(dict(hashes)) == len(set(dict(hashes).values()))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**40)))
def test_varint_round_trip(values):
    encoded = encode_varints(
        np.array(values, np.int64), np.array([0, len(values) // 2, len(values)])
    )
    assert decode_varints(encoded).tolist() == values


def test_task_code_unpickles_without_spokeflow_installed():
    pickled = cloudpickle.dumps(
        [DistributedCounter, Encoder, Link, TextModel, Vocabulary]
    )
    script = "import pickle, sys; sys.modules['spokeflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
