"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Deduplicate identical texts, then count all shingles to order them globally, rarest first.
2. Apply prefix filtering: similar sets must share a shingle within their *prefixes* in that order.
   Prune sets with no shared prefix shingle and shuffle the rest by their prefix's anchors.
   Near-duplicates have few distinct anchors, so a set is shuffled about once, not once per shingle.
3. Index each anchor's sets in a trie and probe it in batch (``set_trie``). Sets that differ only
   in unique shingles share one representative, and skewed anchors are split into bounded tiles.
4. Emit a spanning forest and link counts per tile instead of all pairs, then merge the forests.

Shingles are compared by 58 bits of their hash.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import explode_range
from spokeflow.llm.arrays import (
    count_within_lists,
    from_list_array,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    to_list_array,
)
from spokeflow.llm.census import BLOCK_BYTES, DistributedCounter
from spokeflow.llm.columns import hash_bucket
from spokeflow.llm.components import connected_components
from spokeflow.llm.set_trie import SetTrie
from spokeflow.llm.steps import CheckpointManager
from spokeflow.llm.texts import Texts, window_hashes
from spokeflow.operators.joins import join_dimension
from spokeflow.sources.folders import materialize

PART_SETS = 256
PART_SHINGLES = 500_000

_SETS = (
    "node long, digest binary, first_id long, copies long, n_shingles long,"
    " shingles array<long>, anchors array<long>"
)
_LINKS = "node long, root long, links long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    block_bytes: int = BLOCK_BYTES,
    part_sets: int = PART_SETS,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets meet a Jaccard similarity threshold.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words has one shingle. Null or blank text has none and never links. Long text is not truncated.

    Returns every input row with three added columns, replacing any with the same names:

    - ``n_shingles``: the number of distinct shingles
    - ``component_id``: the smallest ``doc_id`` in the row's connected component, including its own
    - ``n_links``: the number of other rows it is linked to

    Links depend only on text, so duplicate rows are linked and rows that merely share an id are
    not. Null ids are ignored when choosing the smallest. The threshold is inclusive. Empty input
    yields empty output. ``block_bytes`` and ``part_sets`` control task size and do not affect
    the result.
    """
    added_cols = ["n_shingles", "component_id", "n_links"]
    texts = _cluster_texts(docs, shingle_size, threshold, block_bytes, part_sets)
    joined_df = _key_by_digest(docs.drop(*added_cols)).join(
        texts.select("digest", *added_cols), "digest"
    )
    component_id = F.expr("if(n_shingles > 0, component_id, row.doc_id)")
    return joined_df.withColumn("component_id", component_id).select(
        "row.*", *added_cols
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_near_duplicates`` component.

    Exactly one row is kept even if that id is null or duplicated. The schema is unchanged.
    """
    texts = _cluster_texts(docs, shingle_size, threshold, BLOCK_BYTES, PART_SETS)
    linked_df = texts.filter("n_links > 0").select(
        "digest", "first_id", "copies", "leads"
    )
    joined_df = join_dimension(_key_by_digest(docs), linked_df, ["digest"])
    unique_df = joined_df.filter("leads IS NULL OR leads AND copies = 1")
    duplicates_df = joined_df.filter("leads AND copies > 1 AND row.doc_id <=> first_id")
    deduped_df = duplicates_df.groupBy("digest").agg(
        F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    )
    return unique_df.select("row").union(deduped_df.select("row")).select("row.*")


def _digest() -> Column:
    return (
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        .substr(1, 16)
        .alias("digest")
    )


def _key_by_digest(docs: DataFrame) -> DataFrame:
    return docs.select(_digest(), F.struct("*").alias("row"))


def _cluster_texts(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    block_bytes: int,
    part_sets: int,
) -> DataFrame:
    """Cluster the distinct texts, flagging each component's canonical text with ``leads``."""
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be positive, and the threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    counter = DistributedCounter(docs, block_bytes)
    with CheckpointManager() as steps:
        sets = steps.save(
            _ordered_sets(
                _distinct_texts(docs, counter), counter, shingle_size, min_similarity
            )
        )
        sets = _with_representatives(sets, min_similarity, steps)
        linked_df = _cluster_sets(
            sets.filter("node = twin"), min_similarity, part_sets, counter, steps
        )
        texts = sets.join(
            linked_df.withColumnRenamed("node", "twin"), "twin", "left"
        ).selectExpr(
            *("node", "digest", "first_id", "copies", "n_shingles"),
            "coalesce(label, if(twin_links > 0, twin, NULL)) AS label",
            "if(n_shingles > 0, copies - 1 + twin_links + coalesce(links, 0), 0) AS n_links",
        )
        return materialize(_with_canonical_ids(steps.save(texts), steps))


def _with_representatives(
    sets: DataFrame, threshold: Fraction, steps: CheckpointManager
) -> DataFrame:
    """Assign one representative (``twin``) to sets that differ only in globally unique shingles.

    These sets have identical links to other sets, so a billion instances of a template are joined
    once, with their total row count as ``weight``. ``twin_links`` counts links within the group.
    """
    signature = {
        "rarest": F.coalesce(F.get("shingles", 0), "node"),
        "all": F.xxhash64("shingles"),
    }
    sets = sets.withColumns(signature)
    keys = ["n_shingles", *signature]
    groups = sets.filter("size(shingles) > 0").groupBy(keys)
    groups = groups.agg(
        F.min("node").alias("twin"), F.sum("copies").alias("weight"), F.max("node")
    )
    groups = steps.save(
        groups.toDF(*keys, "twin", "weight", "last").filter("twin < last")
    )
    joined_df = join_dimension(sets, groups, keys).withColumns(
        {"twin": F.coalesce("twin", "node"), "weight": F.coalesce("weight", "copies")}
    )
    overlap = F.size("shingles").cast("long")
    union_size = 2 * F.col("n_shingles") - overlap
    is_similar = overlap * threshold.denominator >= union_size * threshold.numerator
    return joined_df.withColumn(
        "twin_links", F.when(is_similar, F.expr("weight - copies")).otherwise(0)
    )


def _cluster_sets(
    sets: DataFrame,
    threshold: Fraction,
    part_sets: int,
    counter: DistributedCounter,
    steps: CheckpointManager,
) -> DataFrame:
    """Return each linked ``node`` with its weighted degree (``links``) and component ``label``."""
    tile_keys = ["anchor", "low", "high"]
    tiles = counter.deal(_tiles(sets, part_sets, steps), *tile_keys).groupBy(tile_keys)
    links = steps.save(
        tiles.applyInArrow(lambda tile: _join_tile(tile, threshold), _LINKS)
    )
    forest = links.filter("node != root").selectExpr("node AS a", "root AS b")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    return steps.save(degrees.join(connected_components(forest, steps), "node"))


def _with_canonical_ids(texts: DataFrame, steps: CheckpointManager) -> DataFrame:
    """Replace each label with its component's smallest id, and flag the canonical text."""
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    canonical_df = (
        texts.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min(sort_key).alias("leader"))
    )
    labelled_df = texts.withColumn("label", F.coalesce("label", "node"))
    return labelled_df.join(steps.save(canonical_df), "label", "left").selectExpr(
        *("digest", "first_id", "copies", "n_shingles", "n_links"),
        "coalesce(leader.first_id, first_id) AS component_id",
        "coalesce(leader.digest = digest, true) AS leads",
    )


def _distinct_texts(docs: DataFrame, counter: DistributedCounter) -> DataFrame:
    """Deduplicate texts and partition them into blocks, pre-aggregating before the shuffle."""

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch]).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = table.group_by("digest", use_threads=False).aggregate(
                [("row", "min"), ("row", "count"), ("doc_id", "min")]
            )
            first_rows = table.select(["digest", "text"]).take(groups["row_min"])
            deduped = first_rows.append_column("doc_id", groups["doc_id_min"])
            yield from deduped.append_column("copies", groups["row_count"]).to_batches(
                1000
            )

    keyed_df = docs.select(_digest(), "text", F.col("doc_id").cast("long"))
    partial_counts = keyed_df.mapInArrow(
        deduplicate_batches, "digest binary, text string, doc_id long, copies long"
    )
    partitioned_df = counter.deal(
        partial_counts.withColumn("block", hash_bucket(counter.blocks, "digest")),
        "block",
    )
    return partitioned_df.groupBy("block", "digest").agg(
        F.first("text").alias("text"),
        F.min("doc_id").alias("first_id"),
        F.sum("copies").alias("copies"),
    )


def _shingle_sets(block: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes. Short texts are padded to form one shingle."""
    words = Texts.of(block["text"]).lower().words()
    padded_lengths = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    shingles = window_hashes(padded, shingle_size)[concat_ranges(starts[:-1], counts)]
    distinct_hashes, _, offsets = count_within_lists(
        shingles, lengths_to_offsets(counts)
    )
    return distinct_hashes, offsets


def _ordered_sets(
    blocks: DataFrame,
    counter: DistributedCounter,
    shingle_size: int,
    threshold: Fraction,
) -> DataFrame:
    """Return each text's shared shingles, rarest first, and the anchors of its prefix shingles."""

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = _shingle_sets(block.sort_by("digest"), shingle_size)
        return hashes, list_parent_indices(offsets)

    def sort_shingles(block: pa.Table, merged_counts: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        hashes, offsets = _shingle_sets(block, shingle_size)
        shared, counts, anchors = counter.read(merged_counts, hashes)
        sizes = np.diff(offsets)
        shared_offsets = np.searchsorted(shared, offsets)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        lengths = np.where(
            np.diff(shared_offsets) >= min_overlap, np.diff(shared_offsets), 0
        )
        prefix_lengths = np.where(lengths > 0, lengths - min_overlap + 1, 0)

        indices = concat_ranges(shared_offsets[:-1], lengths)
        offsets = lengths_to_offsets(lengths)
        log_counts = np.minimum(np.frexp(counts[indices])[1], 31).astype(np.int64)
        keys = log_counts << 58 | (hashes[shared[indices]] >> 6).view(np.int64)
        order = np.lexsort((keys, list_parent_indices(offsets)))
        prefix_indices = indices[order[concat_ranges(offsets[:-1], prefix_lengths)]]
        return pa.table(
            {
                "node": block["block"].to_numpy().astype(np.int64) << 32
                | np.arange(len(block)),
                **{name: block[name] for name in ("digest", "first_id", "copies")},
                "n_shingles": sizes,
                "shingles": to_list_array(keys[order], offsets),
                "anchors": to_list_array(
                    anchors[prefix_indices], lengths_to_offsets(prefix_lengths)
                ),
            }
        )

    return counter.side_by_side(
        blocks, counter.count(blocks, extract_shingles), sort_shingles, _SETS
    )


def _tiles(sets: DataFrame, part_sets: int, steps: CheckpointManager) -> DataFrame:
    """Explode sets by anchor, splitting skewed anchors into parts with a tile per pair of parts."""
    exploded_df = sets.select(
        *("node", "weight", "n_shingles", "shingles", "anchors"),
        F.explode(F.array_distinct("anchors")).alias("anchor"),
    )
    load = F.greatest(F.count("*") / part_sets, F.sum("n_shingles") / PART_SHINGLES)
    skewed_anchors = steps.save(
        exploded_df.groupBy("anchor")
        .agg(F.ceil(load).alias("parts"))
        .filter("parts > 1")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    replicated_df = join_dimension(exploded_df, skewed_anchors, ["anchor"]).select(
        "*",
        F.pmod(F.xxhash64("node"), num_parts).alias("part"),
        explode_range(num_parts).alias("other"),
    )
    tile_cols = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return replicated_df.withColumns(tile_cols).drop("parts", "other")


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the spanning tree root and linked row count for each linked text in a tile."""
    keys, offsets = from_list_array(tile["shingles"])
    anchors, prefix_offsets = from_list_array(tile["anchors"])
    vocabulary, shingle_ids = np.unique(keys, return_inverse=True)
    prefix_ids = shingle_ids[concat_ranges(offsets[:-1], np.diff(prefix_offsets))]
    is_anchor_shingle = np.zeros(len(vocabulary), bool)
    is_anchor_shingle[prefix_ids[anchors == tile["anchor"][0].as_py()]] = True

    nodes, weights, sizes, parts, low, high = (
        tile[name].to_numpy()
        for name in ("node", "weight", "n_shingles", "part", "low", "high")
    )
    sets = np.split(shingle_ids, offsets[1:-1])
    build_rows = np.flatnonzero(parts == low)
    probe_rows = np.flatnonzero(parts == high)
    roots = nodes.copy()
    links = np.zeros(len(tile), np.int64)
    if len(tile) > 1 and len(build_rows):
        trie = SetTrie([sets[row] for row in build_rows], sizes[build_rows])
        probes = [sets[row] for row in probe_rows]
        for build_idx, probe_indices in trie.similar(
            probes, sizes[probe_rows], threshold, is_anchor_shingle
        ):
            row, matches = build_rows[build_idx], probe_rows[probe_indices]
            if low[0] == high[0]:
                matches = matches[matches < row]
            links[row] += weights[matches].sum()
            links[matches] += weights[row]
            linked_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, linked_roots[linked_roots > linked_roots.min()])] = (
                linked_roots.min()
            )
    return pa.table({"node": nodes, "root": roots, "links": links}).filter(links > 0)
