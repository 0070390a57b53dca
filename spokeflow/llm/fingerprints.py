"""I-Match fingerprints: hashes of a text's sorted, distinct terms that appear in a lexicon.

The lexicon contains terms with mid-range inverse document frequency (IDF), so stop words, typos
and serial numbers do not affect a fingerprint. Changing any other term would, so each text is also
hashed against random subsets of the lexicon. The sampling rate halves at each level: the more two
texts differ, the fewer of their hashes match, regardless of text length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    count_within_lists,
    list_parent_indices,
    splitmix64,
    sum_lists,
)
from spokeflow.llm.columns import null_to_empty
from spokeflow.llm.texts import Texts, chunked_udf, iter_chunks
from spokeflow.operators.joins import join_dimension
from spokeflow.sources.folders import staged

MIN_DOC_FREQUENCY = 1 / 5000
MAX_DOC_FREQUENCY = 1 / 10
SAMPLING_LEVELS = 8
SUBSETS_PER_LEVEL = 4

_EMPTY_HASH = "0" * 16


def build_lexicon(
    docs: DataFrame,
    rarest: float = MIN_DOC_FREQUENCY,
    max_doc_freq: float = MAX_DOC_FREQUENCY,
) -> np.ndarray:
    """Return the sorted hashes of terms whose relative document frequency is within the bounds.

    This corresponds to an IDF from ``ln(1 / max_doc_freq)`` to ``ln(1 / rarest)``, inclusive.
    Duplicate texts count once, so they cannot push their terms out of range. A term must also
    appear in at least two texts. At any corpus size, the lexicon size is bounded by the average
    number of distinct terms per text divided by ``rarest``: about a million entries.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.concatenate(
                [_term_sets(texts)[0] for texts in iter_chunks(batch["text"])]
            )
            terms, counts = np.unique(terms, return_counts=True)
            yield pa.record_batch({"term": terms.view(np.int64), "documents": counts})

    texts = docs.select(null_to_empty("text").alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    key_counts = texts.groupBy("key").agg(F.count("*").alias("uses"))
    with staged(key_counts.filter("uses > 1")) as duplicate_keys:
        # Only texts that share a hash can be duplicates, so deduplicate just those.
        joined_df = join_dimension(texts, duplicate_keys, ["key"])
        with staged(
            joined_df.filter("uses IS NOT NULL").select("text").distinct()
        ) as deduped_df:
            num_texts = (
                docs.count()
                - (duplicate_keys.agg(F.sum("uses")).first()[0] or 0)
                + deduped_df.count()
            )
            distinct_texts = (
                joined_df.filter("uses IS NULL").select("text").union(deduped_df)
            )
            counts = distinct_texts.mapInArrow(count_terms, "term long, documents long")
            frequencies = counts.groupBy("term").agg(
                F.sum("documents").alias("documents")
            )
            in_range = F.col("documents").between(
                max(2, math.ceil(rarest * num_texts)), max_doc_freq * num_texts
            )
            terms = frequencies.filter(in_range).select("term").toArrow()["term"]
    return np.sort(terms.to_numpy().view(np.uint64))


def compute_fingerprint(
    text: Column | str, lexicon: np.ndarray, seed: int = 0
) -> Column:
    """Return hex hashes joined by ``-``: one for the full lexicon, then one per subset.

    A subset containing none of the text's terms hashes to zeros. A text with no lexicon terms falls
    back to hashing all its terms and their subsets, so that such texts do not all collide and
    remain similar to their near-duplicates.
    """
    salts = np.random.default_rng(seed).integers(0, 2**64, SUBSETS_PER_LEVEL, np.uint64)

    def hash_texts(texts: Texts) -> pa.Array:
        term_sets = _term_sets(texts)
        candidates = np.append(lexicon, np.uint64(0))[
            np.searchsorted(lexicon, term_sets[0])
        ]
        in_lexicon = candidates == term_sets[0]
        use_fallback = sum_lists(in_lexicon, term_sets[1], np.int64) == 0
        selected = _filter_terms(
            *term_sets, in_lexicon | use_fallback[list_parent_indices(term_sets[1])]
        )
        hashes = [_hash_sets(*selected) | use_fallback]
        for salt in salts:
            subset = selected
            for bit in range(SAMPLING_LEVELS):
                subset = _filter_terms(*subset, splitmix64(subset[0] ^ salt) >> bit & 1)
                hashes.append(_hash_sets(*subset))
        hash_matrix = np.column_stack(hashes).astype(">u8")
        return pa.array([row.tobytes().hex("-", 8) for row in hash_matrix], pa.string())

    return chunked_udf(hash_texts, "string")(text)


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray | None = None) -> DataFrame:
    """Add or replace the ``fingerprint`` column, building a lexicon from ``docs`` if none is given.

    Terms are words normalised for ASCII punctuation and case; texts with the same terms get the
    same fingerprint. Null text is treated as empty, and long text is not truncated. Null ids and
    duplicate rows are preserved, and duplicate texts count once. Empty input yields empty output.
    """
    lexicon = build_lexicon(docs) if lexicon is None else lexicon
    return docs.withColumn("fingerprint", compute_fingerprint("text", lexicon))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching hashes (0 to 1), ignoring those empty on both sides."""

    def hashes_match(left_hash: Column, right_hash: Column) -> Column:
        return F.when(
            (left_hash != _EMPTY_HASH) | (right_hash != _EMPTY_HASH),
            left_hash == right_hash,
        )

    matches = F.array_compact(
        F.zip_with(F.split(left, "-"), F.split(right, "-"), hashes_match)
    )
    return F.size(F.array_remove(matches, False)) / F.size(matches)


def _term_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes in ascending order, with list offsets."""
    terms = texts.terms()
    distinct_hashes, _, offsets = count_within_lists(terms.hashes(), terms.offsets)
    return distinct_hashes, offsets


def _filter_terms(
    terms: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(mask)
    return terms[indices], np.searchsorted(indices, offsets)


def _hash_sets(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each sorted list of terms. An empty list hashes to 0."""
    ranks = np.arange(len(terms)) - offsets[list_parent_indices(offsets)]
    return sum_lists(splitmix64(terms + ranks.view(np.uint64)), offsets)
