"""Passage-level deduplication against earlier documents, using seed-and-extend matching.

1. *Anchors.* In every window of ``min_words`` words, the short n-gram with the minimum hash is an
   anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same
   anchor at the same offset, so no match is missed even though few n-grams are selected.
2. *Seeds.* Documents are joined on their anchors. An anchor found in multiple documents is a seed.
3. *Extension.* Each seed is extended word by word to the left and right until it spans
   ``min_words``. All occurrences of a seed are compared at once by grouping equal extensions, so
   the cost is linear rather than quadratic in the number of documents that share a passage.
4. *Repeats.* Extensions that match an earlier document are merged into maximal repeats.

Words are compared by 64-bit hash. Texts are shuffled once, into blocks that every step reads. The
only other shuffled data is the hashes of anchors and extended seeds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkrank.llm.common.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    row_numbers,
    row_sums,
    is_run_start,
)
from linkrank.llm.common.frames import select_texts_with_id
from linkrank.llm.common.tallies import (
    BucketAggregator,
    BlockCounter,
    group_into_blocks,
    request_schema,
)
from linkrank.llm.common.words import Words, hash_ngrams

REQUEST_SCHEMA = request_schema("values")
RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, end: long, source_id: long>>"
)


@dataclass(frozen=True)
class _SearchSettings:
    min_words: int
    anchor_words: int
    buckets: BucketAggregator

    @property
    def slack(self) -> int:
        """Number of words needed to extend an anchor to ``min_words``."""
        return self.min_words - self.anchor_words


def _anchor_offsets(ngram_hashes: np.ndarray, slack: int) -> np.ndarray:
    """Return the first argmin of each window of ``slack + 1`` hashes, tracked in the low bits."""
    offset_mask = np.uint64(2 ** slack.bit_length() - 1)
    high_bits = ngram_hashes & ~offset_mask
    min_keys = high_bits[: max(len(ngram_hashes) - slack, 0)].copy()
    for offset in range(1, slack + 1):
        np.minimum(
            min_keys,
            high_bits[offset : offset + len(min_keys)] | np.uint64(offset),
            out=min_keys,
        )
    return (min_keys & offset_mask).view(np.int64)


class _Block:
    """A block of documents and their anchors. ``stretches`` holds the start of each window."""

    def __init__(self, docs: pa.Table, settings: _SearchSettings) -> None:
        self.search = settings
        self.number = docs["block"][0].as_py()
        self.words = Words.of(docs["text"])
        self.hashes = self.words.hashes()
        self.word_rows = row_numbers(self.words.bounds)
        self.doc_ids = np.asarray(docs["doc_id"])
        self.stretches = self.words.run_starts(settings.min_words)
        ngram_hashes = hash_ngrams(self.hashes, settings.anchor_words)
        anchor_starts = (
            self.stretches
            + _anchor_offsets(ngram_hashes, settings.slack)[self.stretches]
        )
        is_new_anchor = is_run_start(anchor_starts)
        self.anchors = anchor_starts[is_new_anchor]
        self.stretch_anchors = np.cumsum(is_new_anchor) - 1
        self.anchor_hashes = ngram_hashes[self.anchors]
        self.anchor_tally = BlockCounter(self.anchor_hashes, settings.buckets)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the document id for each word index."""
        return self.doc_ids[self.word_rows[word_indices]]

    def anchor_questions(self) -> pa.Table:
        """Build requests with each anchor's document count in this block, capped at 2."""
        groups = self.anchor_tally.groups
        doc_ids = self.owners(self.anchors)
        in_multiple_docs = groups.reduce(np.minimum, doc_ids) != groups.reduce(
            np.maximum, doc_ids
        )
        return self.anchor_tally.questions(self.number, values=1 + in_multiple_docs)

    def _grow(
        self, seed_hashes: np.ndarray, edge_indices: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return a matrix whose row n holds the hashes extended n words past ``edge_indices``."""
        extended_hashes = [seed_hashes]
        for step in range(1, self.search.slack + 1):
            word_hashes = self.hashes.take(edge_indices + direction * step, mode="clip")
            extended_hashes.append(extended_hashes[-1] * GOLDEN_RATIO_64 + word_hashes)
        return np.array(extended_hashes)

    def extend(self, doc_counts: pa.Table) -> tuple[np.ndarray, BlockCounter]:
        """Extend each seed to the windows that selected it; return their starts and counter."""
        is_seed = self.anchor_tally.read(doc_counts, "values") > 1
        seeds = self.anchors[is_seed]
        seed_hashes = self.anchor_hashes[is_seed]
        left_hashes = self._grow(seed_hashes, seeds, -1)
        right_hashes = self._grow(seed_hashes, seeds + self.search.anchor_words - 1, 1)
        has_seed = is_seed[self.stretch_anchors]
        starts = self.stretches[has_seed]
        seed_indices = (np.cumsum(is_seed) - 1)[self.stretch_anchors[has_seed]]
        offsets = seeds[seed_indices] - starts
        extensions = (
            mix64(left_hashes[offsets, seed_indices])
            + right_hashes[self.search.slack - offsets, seed_indices]
        )
        return starts, BlockCounter(extensions, self.search.buckets)

    def extension_questions(self, doc_counts: pa.Table) -> pa.Table:
        """Build requests with each extension's minimum document id in this block."""
        starts, counter = self.extend(doc_counts)
        min_doc_ids = counter.groups.reduce(np.minimum, self.owners(starts))
        return counter.questions(self.number, values=min_doc_ids)

    def maximal_repeats(
        self, doc_counts: pa.Table, min_doc_ids: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Merge overlapping or adjacent matches; return starts, ends and minimum source ids."""
        starts, counter = self.extend(doc_counts)
        source_ids = counter.read(min_doc_ids, "values")
        is_duplicate = source_ids < self.owners(starts)
        starts = starts[is_duplicate]
        source_ids = source_ids[is_duplicate]
        ends = starts + self.search.min_words
        is_span_start = is_run_start(self.word_rows[starts])
        is_span_start[1:] |= starts[1:] > ends[:-1]
        span_offsets = np.flatnonzero(is_span_start)
        return (
            starts[span_offsets],
            np.maximum.reduceat(ends, span_offsets),
            np.minimum.reduceat(source_ids, span_offsets),
        )


def _remove_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans removed, preserving surrounding whitespace."""
    data = words.data.tobytes()
    byte_starts = words.starts[starts].tolist()
    byte_ends = words.ends[ends - 1].tolist()
    texts = []
    for row in range(len(bounds) - 1):
        row_spans = slice(bounds[row], bounds[row + 1])
        keep_starts = [words.text_bounds[row], *byte_ends[row_spans]]
        keep_ends = [*byte_starts[row_spans], words.text_bounds[row + 1] - 1]
        texts.append(
            b"".join(data[start:end] for start, end in zip(keep_starts, keep_ends))
        )
    return pa.array(texts, pa.binary()).view(pa.string())


def _remove_block_repeats(block: _Block, responses: pa.Table) -> pa.Table:
    is_anchor = responses["on_anchors"]
    doc_counts = responses.filter(is_anchor)
    min_doc_ids = responses.filter(pc.invert(is_anchor))
    starts, ends, source_ids = block.maximal_repeats(doc_counts, min_doc_ids)
    bounds = np.searchsorted(starts, block.words.bounds)
    repeats = pa.StructArray.from_arrays(
        [starts, ends, source_ids], ["start", "end", "source_id"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": _remove_spans(block.words, starts, ends, bounds),
            "n_words": block.words.counts,
            "n_removed": row_sums(ends - starts, bounds),
            "repeats": to_list_array(repeats, bounds),
        }
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    *,
    anchor_words: int = 5,
    block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Passages are matched against the original input, not the deduplicated text, and repeats within
    a document are ignored. A null text is treated as empty. Each text is processed in full by a
    single task, regardless of length. Rows with a null ``doc_id`` are dropped; rows that share an
    id each produce a result and are not matched against each other. Other columns are ignored, and
    empty input produces empty output.

    Args:
        anchor_words: anchor length in words. It affects performance only, not the result.
        block_bytes: approximate amount of text a task holds in memory at once.

    Returns:
        ``(doc_id, text, n_words, n_removed, repeats)``: the deduplicated text, the original and
        removed word counts, and the removed spans as 0-based, end-exclusive word indices, each
        with the minimum id of the documents it matched.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("min_words and anchor_words must be positive")
    blocks, buckets = group_into_blocks(select_texts_with_id(docs), block_bytes)
    settings = _SearchSettings(min_words, min(anchor_words, min_words), buckets)

    anchor_requests = blocks.applyInArrow(
        lambda rows: _Block(rows, settings).anchor_questions(), REQUEST_SCHEMA
    )
    doc_counts = buckets.answer(anchor_requests, values=np.add)
    extension_requests = blocks.cogroup(buckets.by_block(doc_counts)).applyInArrow(
        lambda rows, responses: _Block(rows, settings).extension_questions(responses),
        REQUEST_SCHEMA,
    )
    min_doc_ids = buckets.answer(extension_requests, values=np.minimum)
    all_responses = doc_counts.selectExpr("*", "true AS on_anchors").union(
        min_doc_ids.selectExpr("*", "false")
    )
    return blocks.cogroup(buckets.by_block(all_responses)).applyInArrow(
        lambda rows, responses: _remove_block_repeats(
            _Block(rows, settings), responses
        ),
        RESULT_SCHEMA,
    )
