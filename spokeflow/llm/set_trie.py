"""Trie-based set similarity join within a single tile."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from spokeflow.llm.arrays import lengths_to_offsets, list_parent_indices

MEMBERSHIP_CELLS = 16 << 20


class SetTrie:
    """A compressed trie over sets of small integers, each sorted in ascending order.

    The sets are stored in sorted order, along with the longest common prefix (LCP) length of each
    adjacent pair. A node is a range of sets, and its incoming edge is their next run of shared
    elements. A set's *size* may exceed its length, since elements unique to it can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.numbers = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
        )
        self.paths = [sets[set_id] for set_id in self.numbers]
        self.sizes = sizes[self.numbers]
        self.lengths = np.array([len(path) for path in self.paths])
        self.forks = np.array(
            list(map(_common_prefix_length, self.paths, self.paths[1:])), np.int64
        )

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_match_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for pairs with Jaccard similarity >= ``threshold``.

        A pair is reported only if ``first_match_mask`` is true for its first common element. This
        deduplicates pairs that appear in multiple tiles.
        """
        batch_size = max(1, MEMBERSHIP_CELLS // len(first_match_mask))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, matches in self._traverse(
                probes[batch], sizes[batch], threshold, first_match_mask
            ):
                yield set_id, matches + start

    def _traverse(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_match_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie with all probes together, matching each edge once for its subtree."""
        offsets = lengths_to_offsets([len(probe) for probe in probes])
        elements = np.concatenate(probes)
        probe_ids = list_parent_indices(offsets)
        membership = np.zeros((len(first_match_mask), len(probes)), bool)
        membership[elements, probe_ids] = True
        probe_keys = probe_ids * len(first_match_mask) + elements
        numerator = threshold.numerator
        denominator = threshold.denominator

        all_probes = np.arange(len(probes))
        stack = [(0, len(self.paths), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            lcp_lengths = self.forks[low : high - 1]
            path = self.paths[low]
            end = lcp_lengths.min() if len(lcp_lengths) else len(path)
            if end > depth:
                edge_matches = membership[path[depth:end]].take(active, axis=1)
                edge_overlap = edge_matches.sum(axis=0)
                in_tile = (
                    (overlap > 0)
                    | (edge_overlap == 0)
                    | first_match_mask[path[depth + edge_matches.argmax(axis=0)]]
                )
                active, overlap = active[in_tile], (overlap + edge_overlap)[in_tile]

            # Further overlap is bounded by the rest of the probe and of the subtree's longest set.
            cursor_keys = active * len(first_match_mask) + (
                path[end - 1] if end else -1
            )
            remaining = offsets[active + 1] - np.searchsorted(
                probe_keys, cursor_keys, side="right"
            )
            max_overlap = overlap + np.minimum(
                remaining, self.lengths[low:high].max() - end
            )
            can_match = denominator * max_overlap >= numerator * (
                sizes[active] + self.sizes[low:high].min() - max_overlap
            )
            active, overlap = active[can_match], overlap[can_match]

            if len(active) and len(lcp_lengths):
                bounds = [
                    low,
                    *(np.flatnonzero(lcp_lengths == end) + low + 1).tolist(),
                    high,
                ]
                stack += [
                    (a, b, end, active, overlap) for a, b in zip(bounds, bounds[1:])
                ]
            elif len(active):
                yield self.numbers[low], active


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
