"""Vectorized tokenization and sliding word windows over batches of text, for use inside tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.llm.arrays import (
    combine_chunks,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sum_lists,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(code for code in range(128) if not bytes([code]).isalnum())
CHUNK_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """A batch of texts stored as a contiguous UTF-8 buffer with offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return an Arrow string array backed by the same data buffer."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self.offsets) - 1, buffers)

    def repaired(self) -> "Texts":
        """Return the texts with invalid UTF-8 bytes replaced by U+FFFD."""
        try:
            self.to_arrow().validate(full=True)
        except pa.ArrowInvalid:
            raw = self.to_arrow().view(pa.binary()).to_pylist()
            return Texts.of(pa.array([text.decode(errors="replace") for text in raw]))
        return self

    def lower(self) -> "Texts":
        """Return the texts with only ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def among(self, characters: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``characters``."""
        table = bytes(code in characters for code in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, separators: bytes = WHITESPACE) -> "Words":
        """Tokenize the texts into maximal runs of non-separator bytes."""
        in_word = ~self.among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def terms(self) -> "Words":
        """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
        return self.lower().words(PUNCTUATION)


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups them by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading eight bytes at a time."""
        block_counts = (self.ends - self.starts + 7) >> 3
        offsets = lengths_to_offsets(block_counts)
        block_starts = 8 * np.arange(offsets[-1]) + np.repeat(
            self.starts - 8 * offsets[:-1], block_counts
        )
        remaining_bytes = (np.repeat(self.ends, block_counts) - block_starts).view(
            np.uint64
        )
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        values = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
        return sum_lists(
            splitmix64(splitmix64(values) + remaining_bytes * _GOLDEN_RATIO), offsets
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a rolling hash for every complete window of ``width`` words."""
    rolling = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling *= _GOLDEN_RATIO
        rolling += word_hashes[shift : shift + len(rolling)]
    return splitmix64(rolling)


def iter_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Yield whole texts in chunks of about ``size`` bytes to bound intermediate array sizes."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(column)]):
        yield Texts.of(column[start:end])


def chunked_udf(
    func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk, producing one value per text."""

    @F.arrow_udf(return_type)
    def map_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for texts in iter_chunks(column)])

    return map_chunks
