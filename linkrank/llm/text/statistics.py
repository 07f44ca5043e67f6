"""Language-agnostic document statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from linkrank.llm.common.arrays import row_numbers, row_sums, is_run_start
from linkrank.llm.common.words import Words, hash_ngrams, text_slices

BYTE_CLASSES = {
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "space": b" \t\v\f\r",
    "newline": b"\n",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".",
    "pause": b",;:",
    "outcry": b"!?",
    "symbol": b"\"#$%&'()*+-/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
CLASS_NUMBERS = {name: class_id for class_id, name in enumerate(BYTE_CLASSES)}
CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in BYTE_CLASSES.values()].index(True)
        for byte in range(256)
    ],
    np.uint8,
)
REPEAT_LENGTHS = (1, 2, 5)
# A slice has fewer than 2 ** ROW_BITS texts, so a row index fits in a truncated hash's high bits.
ROW_BITS = 16


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_class_ratios(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a matrix of byte class ratios, with one row per class and one column per text."""
    num_classes = len(BYTE_CLASSES)
    num_texts = len(bounds) - 1
    counts = np.bincount(
        row_numbers(bounds) * num_classes + classes, minlength=num_texts * num_classes
    )
    return _safe_ratio(counts.reshape(num_texts, num_classes).T, np.diff(bounds))


def _character_statistics(words: Words) -> dict[str, np.ndarray]:
    classes = CLASS_OF_BYTE[words.data]
    newlines = np.flatnonzero(classes == CLASS_NUMBERS["newline"])
    ratios_by_position = {
        "bytes": _byte_class_ratios(classes, words.text_bounds),
        "word_starts": _byte_class_ratios(classes[words.starts], words.bounds),
        "word_ends": _byte_class_ratios(classes[words.ends - 1], words.bounds),
        "line_ends": _byte_class_ratios(
            classes[newlines - 1], np.searchsorted(newlines, words.text_bounds)
        ),
    }
    return {
        f"{name}_{position}": ratios[class_id]
        for position, ratios in ratios_by_position.items()
        for name, class_id in CLASS_NUMBERS.items()
        if position == "bytes" or name in ("upper", "stop", "pause", "symbol")
    }


def _length_statistics(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    counts = words.counts
    mean = _safe_ratio(row_sums(lengths, words.bounds), counts)
    return {
        "bytes": np.diff(words.text_bounds) - 1,
        "words": counts,
        "word_length": mean,
        "word_length_variance": _safe_ratio(row_sums(lengths**2, words.bounds), counts)
        - mean**2,
        "short_words": _safe_ratio(row_sums(lengths <= 3, words.bounds), counts),
        "long_words": _safe_ratio(row_sums(lengths >= 15, words.bounds), counts),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    word_rows = row_numbers(words.bounds).view(np.uint64)
    statistics = {}
    for length in REPEAT_LENGTHS:
        starts = words.run_starts(length)
        counts = np.maximum(words.counts - length + 1, 0)
        keys = (
            word_rows[starts] << (64 - ROW_BITS)
            | hash_ngrams(hashes, length)[starts] >> ROW_BITS
        )
        keys.sort()
        group_offsets = np.flatnonzero(is_run_start(keys))
        group_rows = (keys[group_offsets] >> (64 - ROW_BITS)).view(np.int64)
        max_counts = np.zeros_like(counts)
        np.maximum.at(max_counts, group_rows, np.diff(group_offsets, append=len(keys)))
        distinct_counts = np.bincount(group_rows, minlength=len(counts))
        statistics[f"repeated_{length}_grams"] = _safe_ratio(
            counts - distinct_counts, counts
        )
        statistics[f"commonest_{length}_gram"] = _safe_ratio(max_counts, counts)
    return statistics


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics for one slice of texts, keyed by name. A null text is treated as empty."""
    words = Words.of(texts)
    return (
        _length_statistics(words)
        | _character_statistics(words)
        | _repetition_statistics(words)
    )


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Each row depends only on its own text."""
    batches = [texts[row_slice] for row_slice in text_slices(texts)] or [texts]
    matrices = [
        np.column_stack(list(compute_text_statistics(batch).values()))
        for batch in batches
    ]
    return np.concatenate(matrices, dtype=np.float32)
