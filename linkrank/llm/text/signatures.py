"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from linkrank.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    ranges,
    is_run_start,
)
from linkrank.llm.common.words import Words, hash_ngrams

# Shingle hashes are reduced modulo this size. In expectation, collisions can only add candidates.
POSITIONS = 2**20
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of consecutive words in a shingle.
        min_percent: minimum Jaccard similarity of a near-duplicate pair, as a percentage.
        bands, band_rows: two documents are a candidate pair if all rows of any band match. With
            the defaults, the false negative rate at exactly 80% is about three in a million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError(
                f"min_percent must lie between 1 and 100, not {self.min_percent}"
            )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Requires at least one text.

    A-Z is lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it has
    no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = words.counts
    # Zero-pad each text so that a short text still forms one full shingle.
    padded_bounds = lengths_to_bounds(counts + shingle_words - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[ranges(padded_bounds[:-1], counts)] = words.hashes()
    shingle_counts = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = hash_ngrams(padded, shingle_words)[
        ranges(padded_bounds[:-1], shingle_counts)
    ]
    sorted_shingles = map(
        np.sort, np.split(shingles, lengths_to_bounds(shingle_counts)[1:-1])
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]


class CirculantHasher:
    """Computes a full MinHash signature from only two permutations.

    The first permutation randomizes a set's positions. Signature value k is the minimum of the
    second permutation over those positions after a circular shift by k. A position's values for
    all shifts are contiguous, so a signature is the element-wise minimum of slices of one table.
    """

    def __init__(self, settings: MinHashSettings) -> None:
        self._shape = (settings.bands, settings.band_rows)
        num_hashes = settings.bands * settings.band_rows
        rng = np.random.default_rng(settings.seed)
        self.first = rng.permutation(POSITIONS).astype(np.uint32)
        self.second = rng.permutation(POSITIONS).astype(np.uint32)
        wrapped = np.concatenate([self.second[-num_hashes:], self.second])
        self._shifted = sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a shingle set's MinHash values, ordered by shift starting from 1."""
        positions = self.first[shingles % POSITIONS]
        min_hashes = np.full(self._shifted.shape[1], POSITIONS, np.uint32)
        for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
            values = self._shifted[positions[start : start + SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes[::-1]

    def band_keys(self, doc_shingles: list[np.ndarray]) -> np.ndarray:
        """Return one row per shingle set, with a hash of each LSH band of its signature."""
        bands = np.array(
            [self.signature(shingles) for shingles in doc_shingles]
        ).reshape(-1, *self._shape)
        keys = np.arange(1, self._shape[0] + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self._shape[1]):
            keys = mix64(keys + bands[:, :, row])
        return keys.view(np.int64)
