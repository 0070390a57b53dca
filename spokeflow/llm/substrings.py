"""Exact substring deduplication using one FM-index per shard.

Querying every shard's index with every document would take quadratic time, so the data is sharded
by content: all occurrences of a window go to the same shard.

1. Count all windows and filter out text known to be unique. Split the rest into passages, each
   keyed by the anchor of its windows.
2. In each shard, index the distinct passages of its anchors. Probe that index with the passages of
   all documents, and derive the duplicate intervals from their matching statistics.
3. Shuffle the intervals back to their documents' blocks and remove them from the text.

An anchor is a segment of ``STRETCH`` windows, so it has a bounded number of distinct passages
however often they occur. Frequent passages are replicated across shards to spread the probe load.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.columns import explode_range
from spokeflow.llm.arrays import (
    combine_chunks,
    from_list_array,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_starts,
    sum_lists,
    to_list_array,
)
from spokeflow.llm.census import BLOCK_BYTES, DistributedCounter
from spokeflow.llm.columns import hash_bucket, quoted
from spokeflow.llm.fm_index import FMIndex
from spokeflow.llm.texts import Texts, Words, window_hashes

STRETCH = 128
OCCURRENCES_PER_SHARD = 256

_DOCUMENT_KEYS = ["doc_order", "text_order"]
_POSITION_SCHEMA = "block int, doc_order long, text_order long, start long"
_PASSAGES_SCHEMA = (
    f"{_POSITION_SCHEMA}, passage string, anchor long, fewest long, most long"
)
_INTERVALS_SCHEMA = f"{_POSITION_SCHEMA}, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ADDED_COLUMNS_SCHEMA = (
    f"kept_text string, n_words long, n_removed long, removed {_SPANS_TYPE}"
)


def annotate_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Annotate every run of ``min_words`` or more words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a
    smaller ``doc_id``, or at a lower offset in the same one, so the first occurrence is always kept.

    Every row is returned with four new columns, which overwrite any with the same names:

    - ``kept_text``: the text without the removed words and their trailing whitespace
    - ``n_words`` and ``n_removed``
    - ``removed``: the word index intervals, from ``start`` (inclusive) to ``end`` (exclusive)

    Null or empty texts have no words and are unchanged; long texts are not truncated. A null
    ``doc_id`` sorts last, and different texts with the same id are ordered by hash. Rows with the
    same id and text count as one document and get the same result. Empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    counter = DistributedCounter(docs, block_bytes)
    keyed = docs.select(
        hash_bucket(counter.blocks, "doc_id", "text").alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_order"),
        F.xxhash64("text").alias("text_order"),
        "text",
        F.struct(*quoted(docs.drop("text").columns)).alias("others"),
    )
    blocks = counter.deal(keyed, "block")

    def search_shard(index_side: pa.Table, probe_side: pa.Table) -> pa.Table:
        return _find_duplicate_intervals(index_side, probe_side, min_words)

    index_side = _shard_index_passages(
        _find_candidate_passages(blocks, counter, min_words), counter.blocks
    )
    probe_side = _shard_probe_passages(
        _find_candidate_passages(blocks, counter, min_words), counter.blocks
    )
    index_side, probe_side = (
        counter.deal(side, "shard").groupBy("shard")
        for side in (index_side, probe_side)
    )
    intervals = index_side.cogroup(probe_side).applyInArrow(
        search_shard, _INTERVALS_SCHEMA
    )

    schema = StructType([keyed.schema["text"], keyed.schema["others"], *added_schema])
    annotated = counter.side_by_side(blocks, intervals, _remove_intervals, schema)
    return annotated.select("others.*", "text", *added_schema.names).select(
        *quoted(docs.columns), *added_schema.names
    )


def drop_duplicate_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove duplicate substrings from ``text`` and update ``n_chars``; other columns are unchanged.

    Documents that lose all their words are dropped. See ``annotate_duplicate_substrings``.
    """
    other_columns = F.struct(*quoted(docs.drop("text").columns)).alias("others")
    annotated = annotate_duplicate_substrings(
        docs.select("doc_id", "text", other_columns), min_words
    )
    deduplicated = annotated.filter("n_removed = 0 OR n_removed < n_words")
    deduplicated = deduplicated.selectExpr("others.*", "kept_text AS text")
    return deduplicated.withColumn("n_chars", F.length("text").cast("long")).select(
        *quoted(docs.columns)
    )


def _find_candidate_passages(
    blocks: DataFrame, counter: DistributedCounter, width: int
) -> DataFrame:
    """Find runs of possibly duplicated windows, with each run's min and max window frequency."""

    def hash_windows(block: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
        words = Texts.of(block["text"]).words()
        window_starts, _ = words.windows(width)
        return words, window_starts, window_hashes(words.hashes(), width)[window_starts]

    def assign_segments(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, window_starts, hashes = hash_windows(_sorted_distinct_documents(block))
        return hashes, window_starts // STRETCH

    def extract_passages(block: pa.Table, window_counts: pa.Table) -> pa.Table:
        block = _sorted_distinct_documents(block)
        words, window_starts, hashes = hash_windows(block)
        repeated, counts, anchors = counter.read(window_counts, hashes)
        window_starts = window_starts[repeated]
        rows = np.searchsorted(words.offsets, window_starts, side="right") - 1
        run_offsets = run_starts(
            anchors, rows, window_starts - np.arange(len(window_starts))
        )
        index_in_run = concat_ranges(
            np.zeros_like(run_offsets), np.diff(run_offsets, append=len(window_starts))
        )
        passage_offsets = np.flatnonzero(index_in_run % STRETCH == 0)
        first_words, rows = window_starts[passage_offsets], rows[passage_offsets]
        last_words = (
            first_words
            + np.diff(passage_offsets, append=len(window_starts))
            + width
            - 2
        )
        spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
        texts = pa.array([words.data[start:end] for start, end in spans], pa.binary())
        return pa.table(
            {
                **{name: block[name].take(rows) for name in ("block", *_DOCUMENT_KEYS)},
                "start": first_words - words.offsets[rows],
                "passage": texts.view(pa.string()),
                "anchor": anchors[passage_offsets],
                "fewest": np.minimum.reduceat(counts, passage_offsets),
                "most": np.maximum.reduceat(counts, passage_offsets),
            }
        )

    return counter.side_by_side(
        blocks,
        counter.count(blocks, assign_segments),
        extract_passages,
        _PASSAGES_SCHEMA,
    )


def _shard_index_passages(passages: DataFrame, num_shards: int) -> DataFrame:
    """Replicate the first occurrence of each frequent passage to all of its salted shards."""
    frequent = passages.filter(F.col("most") > OCCURRENCES_PER_SHARD)
    distinct = frequent.groupBy("anchor", "passage", "most").agg(
        F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("first")
    )
    salted = distinct.withColumn(
        "salt", explode_range(F.ceil(F.col("most") / OCCURRENCES_PER_SHARD))
    )
    return salted.select(
        hash_bucket(num_shards, "anchor", "salt").alias("shard"), "first.*", "passage"
    )


def _shard_probe_passages(passages: DataFrame, num_shards: int) -> DataFrame:
    """Assign each passage to one shard that indexes all of its windows, including the rarest."""
    num_salts = F.ceil(F.col("fewest") / OCCURRENCES_PER_SHARD)
    shard = hash_bucket(
        num_shards, "anchor", F.pmod(F.xxhash64(*_DOCUMENT_KEYS, "start"), num_salts)
    )
    return passages.select(
        shard.alias("shard"), "block", *_DOCUMENT_KEYS, "start", "passage"
    )


def _find_duplicate_intervals(
    index_side: pa.Table, probe_side: pa.Table, width: int
) -> pa.Table:
    """Build one shard's FM-index and return the probe intervals matching ``width`` or more words."""
    positions = probe_side.select(["block", *_DOCUMENT_KEYS, "start"])
    if not len(probe_side):
        return positions.append_column("end", positions["start"])
    columns = [*_DOCUMENT_KEYS, "start", "passage"]
    sides = [index_side.select(columns), probe_side.select(columns)]
    combined = pa.concat_tables(sides, promote_options="default")
    words = combine_chunks(pc.ascii_split_whitespace(combined["passage"]))
    encoded = words.flatten().dictionary_encode()
    symbols = encoded.indices.to_numpy() + 1
    offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    sort_keys = _document_ranks(combined) << 32 | combined["start"].to_numpy()

    sorted_rows = np.argsort(sort_keys)
    passage_ids = combine_chunks(combined["passage"]).dictionary_encode().indices
    distinct_rows = sorted_rows[
        np.unique(passage_ids.to_numpy()[sorted_rows], return_index=True)[1]
    ]
    indexed = from_list_array(to_list_array(symbols, offsets).take(distinct_rows))
    index = FMIndex(*indexed, sort_keys[distinct_rows], len(encoded.dictionary))

    first_probe_row = len(index_side)
    first_probe_symbol = offsets[len(index_side)]
    offsets = offsets[first_probe_row:] - first_probe_symbol
    match_lengths = index.matching_statistics(
        symbols[first_probe_symbol:], offsets, sort_keys[first_probe_row:]
    )

    hits = np.flatnonzero(match_lengths >= width)
    run_offsets = run_starts(
        list_parent_indices(offsets)[hits], hits - np.arange(len(hits))
    )
    starts = hits[run_offsets]
    ends = np.maximum.reduceat(hits + match_lengths[hits], run_offsets)
    rows = list_parent_indices(offsets)[starts]
    shift = positions["start"].to_numpy()[rows] - offsets[rows]
    matches = positions.drop_columns("start").take(rows)
    return matches.append_column("start", [starts + shift]).append_column(
        "end", [ends + shift]
    )


def _remove_intervals(block: pa.Table, intervals: pa.Table) -> pa.Table:
    """Merge the intervals of each document in a block and remove the words they cover."""
    doc_ranks = _document_ranks(block, intervals)
    documents = _sorted_distinct_documents(block)
    texts = Texts.of(documents["text"])
    words = texts.words()
    starts = intervals["start"].to_numpy()
    ends = intervals["end"].to_numpy()
    covered = np.zeros(len(words.starts), bool)
    covered[
        concat_ranges(words.offsets[doc_ranks[len(block) :]] + starts, ends - starts)
    ] = True

    removed_words = np.flatnonzero(covered)
    doc_indices = list_parent_indices(words.offsets)[removed_words]
    run_offsets = run_starts(doc_indices, removed_words - np.arange(len(removed_words)))
    span_starts = removed_words[run_offsets]
    doc_indices = doc_indices[run_offsets]
    span_ends = span_starts + np.diff(run_offsets, append=len(removed_words))
    span_offsets = np.searchsorted(doc_indices, np.arange(len(documents) + 1))
    spans = [
        span_starts - words.offsets[doc_indices],
        span_ends - words.offsets[doc_indices],
    ]

    span_byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[span_ends],
        texts.offsets[doc_indices + 1],
    )
    kept_ranges = zip(
        [0, *span_byte_ends.tolist()],
        [*words.starts[span_starts].tolist(), len(texts.data)],
    )
    kept_texts = Texts(
        b"".join(texts.data[start:end] for start, end in kept_ranges),
        texts.offsets
        - lengths_to_offsets(span_byte_ends - words.starts[span_starts])[span_offsets],
    )
    results = pa.table(
        {
            "kept_text": pc.if_else(
                documents["text"].is_null(), None, kept_texts.to_arrow()
            ),
            "n_words": words.counts,
            "n_removed": sum_lists(span_ends - span_starts, span_offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
            ),
        }
    ).take(doc_ranks[: len(block)])
    return results.append_column("text", block["text"]).append_column(
        "others", block["others"]
    )


def _sorted_distinct_documents(block: pa.Table) -> pa.Table:
    """Return a block's distinct documents in corpus order, so every pass sees the same layout."""
    _, first_indices = np.unique(_document_ranks(block), return_index=True)
    return block.select(["block", *_DOCUMENT_KEYS, "text"]).take(first_indices)


def _document_ranks(*tables: pa.Table) -> np.ndarray:
    """Return the dense rank of each row's document key across the concatenated tables."""
    ids, hashes = (
        np.concatenate([t[name].to_numpy() for t in tables]) for name in _DOCUMENT_KEYS
    )
    order = np.lexsort((hashes, ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = list_parent_indices(
        np.append(run_starts(ids[order], hashes[order]), len(order))
    )
    return ranks
