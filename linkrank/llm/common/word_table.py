"""Assign integer ids to the words in a stream of texts using a fixed amount of memory."""

import numpy as np

from linkrank.llm.common.arrays import GOLDEN_RATIO_64, mix64
from linkrank.llm.common.words import LOW_BYTE_MASKS, eight_byte_windows

# Maximum word size in bytes that fits, along with its length, in a key of two 64-bit integers.
KEY_BYTES = 15


def _keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    windows = eight_byte_windows(data)
    low = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = (
        windows[starts + np.minimum(lengths, 8)]
        & LOW_BYTE_MASKS[np.maximum(lengths - 8, 0)]
    )
    return [low, high | lengths.view(np.uint64) << 56]


class WordTable:
    """A hash table mapping up to ``capacity`` words to 0-based ids, with vectorized linear probing.

    Keys store the word itself, so different words never share an id. Words too long for a key are
    rare and seldom repeated, so they get a new id on every occurrence.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        self._slots = np.full(2 << (capacity - 1).bit_length(), -1, np.int32)
        self._keys = np.empty((capacity, 2), np.uint64)

    def clear(self) -> None:
        """Remove all words from the table."""
        self._slots[:], self.count = -1, 0

    def _new_numbers(self, count: int) -> np.ndarray:
        self.count += count
        return np.arange(self.count - count, self.count)

    def number(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up or assign ids for the words at the given offsets in ``data``.

        The table must have enough capacity for all of them.

        Returns:
            The id of each word and, for each new id in order, the index of a word with that id.
        """
        lengths = ends - starts
        word_ids = np.empty(len(starts), np.int64)
        too_long = np.flatnonzero(lengths > KEY_BYTES)
        pending = np.flatnonzero(lengths <= KEY_BYTES)
        word_ids[too_long], new_word_indices = self._new_numbers(len(too_long)), [
            too_long
        ]
        low, high = _keys(data, starts[pending], lengths[pending])
        slots = mix64(low + high * GOLDEN_RATIO_64).view(np.int64)
        while len(pending):
            slots &= len(self._slots) - 1
            stored_ids = self._slots[slots]
            vacant = np.flatnonzero(stored_ids < 0)
            to_insert = vacant[np.unique(slots[vacant], return_index=True)[1]]
            self._slots[slots[to_insert]] = new_ids = self._new_numbers(len(to_insert))
            self._keys[new_ids] = np.column_stack([low[to_insert], high[to_insert]])
            new_word_indices.append(pending[to_insert])

            stored_ids[vacant] = self._slots[slots[vacant]]
            word_ids[pending], stored_keys = stored_ids, self._keys.take(
                stored_ids, axis=0
            )
            collided = np.flatnonzero(
                (stored_keys[:, 0] != low) | (stored_keys[:, 1] != high)
            )
            pending = pending[collided]
            low = low[collided]
            high = high[collided]
            slots = slots[collided] + 1
        return word_ids, np.concatenate(new_word_indices)
