"""Tokenize and hash batches of texts without creating a Python object per word.

A word is a run of characters other than space and U+0009 to U+000D. A null text has no words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkrank.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    ranges,
    is_run_start,
)

SLICE_BYTES = 2**20
# Per-row overhead, so that empty texts also count toward the slice size.
ROW_BYTES = 64
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``slice_bytes`` plus its last text."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0)) + ROW_BYTES
    starts = np.flatnonzero(
        is_run_start(lengths_to_bounds(sizes)[:-1] // slice_bytes)
    ).tolist()
    return (slice(*span) for span in pairwise([*starts, len(texts)]))


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        data: the UTF-8 bytes of all texts, each followed by a space.
        text_bounds: the byte offsets of each text in ``data``, including its trailing space.
        starts, ends: the byte offsets of each word in ``data``.
        bounds: the offsets of each text's words in ``starts`` and ``ends``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize an Arrow string column."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
        text_bounds = lengths_to_bounds(np.fromiter(map(len, encoded), np.int64) + 1)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, processed in eight-byte chunks."""
        windows = eight_byte_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
        chunks = windows[self.starts[word_indices] + offsets]
        chunks &= LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into n-gram hashes, including n-grams that cross text boundaries."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)
