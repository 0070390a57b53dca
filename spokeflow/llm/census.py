"""Distributed n-gram counting without shuffling one row per n-gram.

The corpus is partitioned into blocks that fit in task memory. Each block pre-aggregates its
n-grams and emits one row of arrays per bucket. Each bucket merges these partial counts and returns
only n-grams that occur more than once. Even a hot n-gram produces just one entry per block.

N-grams are keyed by *cell*: their bucket plus 32 more bits of their hash. A bucket holds about a
million n-grams, so about one in 4,000 collides with another at any corpus size. Collisions can only
overestimate a count. Callers use counts to generate candidates, never to decide a match.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.llm.arrays import (
    from_list_array,
    decode_varints,
    lengths_to_offsets,
    run_starts,
    to_list_array,
    encode_varints,
)
from spokeflow.operators.parallelism import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
MIN_BLOCK_BYTES = 512 << 10
BLOCKS_PER_BUCKET = 2
BLOCKS_PER_TASK = 4

_LOW_32_BITS_MASK = 0xFFFFFFFF
_PARTIAL_COUNTS_SCHEMA = (
    "block int, bucket int, cells array<int>, counts array<byte>, steps array<byte>"
)
_MERGED_COUNTS_SCHEMA = (
    "block int, bucket int, cells array<int>, counts array<long>, anchors array<long>"
)


class DistributedCounter:
    """Counts n-grams using block, bucket and task counts derived from the corpus size."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + 64
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        min_parallelism = min(
            get_shuffle_partitions(docs), total_bytes // MIN_BLOCK_BYTES
        )
        self.blocks = max(math.ceil(total_bytes / block_bytes), min_parallelism)
        self.buckets = math.ceil(self.blocks / BLOCKS_PER_BUCKET)
        self.tasks = max(math.ceil(self.blocks / BLOCKS_PER_TASK), min_parallelism)

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys``. A query that reuses the result shuffles it only once."""
        return df.repartition(self.tasks, *keys)

    def side_by_side(
        self,
        blocks: DataFrame,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the pre-partitioned ``blocks`` with ``other_df`` by block and apply ``func``."""
        other_grouped = self.deal(other_df, "block").groupBy("block")
        return blocks.groupBy("block").cogroup(other_grouped).applyInArrow(func, schema)

    def count(
        self,
        blocks: DataFrame,
        extract_ngrams: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return the global counts of each block's repeated n-grams, for lookup with ``read``.

        ``extract_ngrams`` returns a block's n-gram hashes and their positions in the block, as
        small integers in ascending order. A cell's *anchor* is the first block and position at
        which it occurs. Identical n-grams share an anchor, as do most n-grams of a duplicated
        passage, which makes it the grouping key for comparing candidate texts.
        """

        def count_block(block: pa.Table) -> pa.Table:
            hashes, positions = extract_ngrams(block)
            return _build_partial_counts(
                block["block"][0].as_py(), self._cells(hashes), positions
            )

        partial_counts = blocks.groupBy("block").applyInArrow(
            count_block, _PARTIAL_COUNTS_SCHEMA
        )
        return (
            self.deal(partial_counts, "bucket")
            .groupBy("bucket")
            .applyInArrow(_merge_partial_counts, _MERGED_COUNTS_SCHEMA)
        )

    def read(
        self, merged_counts: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, counts and anchors of a block's n-grams that may be repeated."""
        cells, offsets = from_list_array(merged_counts["cells"])
        buckets = np.repeat(
            merged_counts["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
        )
        cell_keys = pa.array(buckets << 32 | cells.view(np.uint32))
        indices = (
            pc.index_in(self._cells(hashes), value_set=cell_keys)
            .fill_null(-1)
            .to_numpy()
        )
        repeated = np.flatnonzero(indices >= 0)
        counts = from_list_array(merged_counts["counts"])[0]
        anchors = from_list_array(merged_counts["anchors"])[0]
        return repeated, counts[indices[repeated]], anchors[indices[repeated]]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> 32) * self.buckets >> 32
        return (buckets << 32 | hashes & _LOW_32_BITS_MASK).view(np.int64)


def _build_partial_counts(
    block_id: int, cells: np.ndarray, positions: np.ndarray
) -> pa.Table:
    """Build one row per bucket. Cells stay in text order so positions delta-encode compactly."""
    order = np.argsort(cells)
    group_starts = run_starts(cells[order])
    first_indices = np.minimum.reduceat(order, group_starts)
    counts = np.zeros(len(cells), np.int32)
    counts[first_indices] = np.diff(group_starts, append=len(cells))

    first_indices = (
        np.sort(cells[first_indices] & ~_LOW_32_BITS_MASK | first_indices)
        & _LOW_32_BITS_MASK
    )
    cells = cells[first_indices]
    positions = positions[first_indices]
    bucket_starts = run_starts(cells >> 32)
    deltas = np.diff(positions, prepend=0)
    deltas[bucket_starts] = positions[bucket_starts]
    offsets = np.append(bucket_starts, len(cells))
    return pa.table(
        {
            "block": np.full(len(bucket_starts), block_id, np.int32),
            "bucket": (cells[bucket_starts] >> 32).astype(np.int32),
            "cells": to_list_array(cells.astype(np.int32), offsets),
            "counts": encode_varints(counts[first_indices], offsets),
            "steps": encode_varints(deltas, offsets),
        }
    )


def _merge_partial_counts(tallies: pa.Table) -> pa.Table:
    """Merge one bucket's partial counts and return each block's cells with a total above one."""
    cells, offsets = from_list_array(tallies["cells"])
    delta_sums = lengths_to_offsets(decode_varints(tallies["steps"]))
    block_ids = tallies["block"].to_numpy().astype(np.int64)
    positions = delta_sums[1:] + np.repeat(
        (block_ids << 32) - delta_sums[offsets[:-1]], np.diff(offsets)
    )

    order = np.argsort(cells)
    group_starts = run_starts(cells[order])
    totals = np.add.reduceat(decode_varints(tallies["counts"])[order], group_starts)
    anchors = np.minimum.reduceat(positions[order], group_starts)
    group_ids = np.empty(len(cells), np.int32)
    group_ids[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(cells))
    )

    repeated = np.flatnonzero((totals > 1)[group_ids])
    offsets = np.searchsorted(repeated, offsets)
    merged_counts = {
        "block": tallies["block"],
        "bucket": tallies["bucket"],
        "cells": to_list_array(cells[repeated], offsets),
        "counts": to_list_array(totals[group_ids[repeated]], offsets),
        "anchors": to_list_array(anchors[group_ids[repeated]], offsets),
    }
    return pa.table(merged_counts).filter(np.diff(offsets) > 0)
