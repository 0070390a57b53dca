"""FM-index over one shard's passages, with search vectorised across query passages."""

import numpy as np

from spokeflow.llm.arrays import lengths_to_offsets, concat_ranges

_INT64_MAX = np.iinfo(np.int64).max


class WaveletTree:
    """Stores a symbol sequence in 1.5 bits per symbol per level.

    The nodes of each level share one bit vector (the wavelet matrix layout), packed into 64-bit
    words with a cumulative popcount.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in range(int(alphabet).bit_length()):
            bits = (symbols >> bit & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<u8")
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self.levels.append((words, word_ranks, len(bits) - int(word_ranks[-1])))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count smaller ones plus equal ones before its position (LF mapping)."""
        low_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for bit, (words, word_ranks, num_zeros) in enumerate(self.levels):
            word_idx = positions >> 6
            rank1 = word_ranks[word_idx] + np.bitwise_count(
                words[word_idx] & low_masks[positions & 63]
            )
            positions = np.where(
                symbols >> bit & 1, num_zeros + rank1, positions - rank1
            )
        return positions


class FMIndex:
    """Indexes passages as a wavelet tree over their Burrows-Wheeler transform, without the text.

    A *row* is a suffix array entry, and a pattern maps to the interval of rows that start with it.
    A symbol's corpus *position* is its passage's start position plus its offset in the passage.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        alphabet: int,
    ):
        """Index passages of symbols from 1 to ``alphabet``, using 0 as the passage terminator."""
        lengths = np.diff(offsets)
        symbol_indices = concat_ranges(offsets[:-1] + np.arange(len(lengths)), lengths)
        text = np.zeros(len(symbols) + len(lengths), np.int32)
        text[symbol_indices] = symbols
        corpus_positions = np.full(len(text), _INT64_MAX)
        corpus_positions[symbol_indices] = concat_ranges(positions, lengths)

        suffix_array, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1], alphabet)
        self.earliest = _build_min_tree(corpus_positions[suffix_array])
        self.common = np.concatenate(([0], lcp, [0]), dtype=np.int32)
        self.opens = _previous_smaller(self.common)
        self.closes = self.size - _previous_smaller(self.common[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest substring starting at each symbol that occurs earlier.

        Uses backward search on each passage. Each step extends the match one symbol to the left
        or, if the result has no earlier occurrence, shortens the match to its parent LCP interval.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start = offsets[:-1]
        cursor = offsets[1:] - 1
        shift = positions - offsets[:-1]
        length = np.zeros(len(cursor), np.int64)
        intervals = np.stack((length, length + self.size))
        while (active := cursor >= start).any():
            if not active.all():
                start = start[active]
                cursor = cursor[active]
                shift = shift[active]
                length = length[active]
                intervals = intervals[:, active]
            extended = self.preceding.sorted_position(symbols[cursor], intervals)
            found = self._starts_before(*extended, cursor + shift)
            depth, parents = self._enclosing(*intervals)
            advance = found | (length == 0)
            length = np.where(found, length + 1, depth)
            intervals = np.where(found, extended, parents)
            match_lengths[cursor] = length
            cursor = cursor - advance
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and row bounds of each interval's parent LCP interval."""
        boundary = np.where(self.common[low] >= self.common[high], low, high)
        return self.common[boundary], np.stack(
            (self.opens[boundary], self.closes[boundary])
        )

    def _starts_before(
        self, low: np.ndarray, high: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Check whether each interval has a suffix that starts before the given corpus position."""
        found = np.zeros(len(low), bool)
        query_ids = np.arange(len(low))
        active = low < high
        for minima in self.earliest:
            query_ids = query_ids[active]
            low = low[active]
            high = high[active]
            if not len(query_ids):
                break
            found[query_ids] = is_earlier = (
                np.minimum(minima[low], minima[high - 1]) < positions[query_ids]
            )
            low, high = (low + 1) >> 1, high >> 1
            active = ~is_earlier & (low < high)
        return found


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    Each 0 terminator is treated as unique, so the longest passage bounds the number of doublings.
    """
    size = len(text)
    terminator_counts = np.cumsum(text == 0)
    keys = np.where(text == 0, terminator_counts, text + terminator_counts[-1])
    ranks = []
    while True:
        suffix_array = np.argsort(keys)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if rank[suffix_array[-1]] == size - 1:
            break
        keys = rank.astype(np.int64) * size + np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
    lcp = np.zeros(size - 1, np.int32)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += 1 << level
    return suffix_array, lcp


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a segment tree for range minimum queries, as levels of pairwise minima."""
    levels = [values]
    while len(values) > 1:
        values = np.minimum(values[:-1:2], values[1::2])
        levels.append(values)
    return levels


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value. Zeros, such as the first entry, map to 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    active = np.flatnonzero(values > 0)
    while len(active := active[values[previous[active]] >= values[active]]):
        previous[active] = previous[previous[active]]
    return previous
