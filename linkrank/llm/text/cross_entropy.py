"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and a background model on the full corpus. Both
use the same order, smoothing and vocabulary, and the background counts are scaled to the target's
size. A document's mean target loss minus its mean background loss therefore measures its distance
from the target, rather than its length or predictability. Scoring is leave-one-out: a document's
own counts are subtracted from the models to avoid memorisation.

The vocabulary and both models grow with the corpus, so they stay distributed. Each block of
documents shuffles its partial counts to hash buckets and receives global totals for its own keys
only (see ``common.tallies``): first for words, which determines the vocabulary, then for n-grams.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common.arrays import lengths_to_bounds, mix64, ranges, row_numbers
from linkrank.llm.common.frames import select_texts_with_id, doc_id_as_long
from linkrank.llm.common.tallies import (
    BucketAggregator,
    KeyGroups,
    BlockCounter,
    group_into_blocks,
    request_schema,
)
from linkrank.llm.common.words import Words

# Tokens are word hashes. These reserved keys are no more likely to collide than any other hash.
BOUNDARY, UNKNOWN, ANY_TOKEN, VOCABULARY_ENTRY = np.arange(1, 5, dtype=np.uint64)
TOTAL_KEYS = np.array([UNKNOWN, ANY_TOKEN, VOCABULARY_ENTRY])
# A bucket holds under two million keys, so fewer than one key in a hundred million collides.
KEY_BYTES = 6

COUNT_AGGREGATIONS = {"target": np.add, "background": np.add}
SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters shared by the target and background models.

    Attributes:
        order: the maximum n-gram length.
        prior: the Dirichlet smoothing pseudo-count given to the next lower order in each context.
            Unigrams use add-one smoothing.
        min_word_count: the minimum corpus frequency of a vocabulary word. The vocabulary size is
            not capped. Rarer words map to a single unknown token in both models.
    """

    order: int = 2
    prior: float = 1000.0
    min_word_count: int = 2

    def __post_init__(self) -> None:
        if min(self.order, self.min_word_count) < 1 or self.prior <= 0:
            raise ValueError(
                f"order, prior and min_word_count must be positive: {self}"
            )


DEFAULTS = ModelSettings()


class _Block:
    """A block of tokenized documents, each terminated by a boundary token.

    Attributes:
        counted: a boolean mask per model that selects its training tokens.
    """

    def __init__(self, rows: pa.Table, buckets: BucketAggregator) -> None:
        docs = rows.filter(rows["text"].is_valid())
        target_markers = rows.filter(rows["text"].is_null())
        words = Words.of(pc.utf8_lower(docs["text"]))
        self.buckets = buckets
        self.number = rows["block"][0].as_py()
        self.doc_ids = np.asarray(docs["doc_id"])
        self.lengths = words.counts + 1
        self.bounds = lengths_to_bounds(self.lengths)
        self.words = np.insert(words.hashes(), words.bounds[1:], BOUNDARY)
        self.tally = BlockCounter(self.words, buckets)
        in_target = np.repeat(
            np.isin(self.doc_ids, target_markers["doc_id"]), self.lengths
        )
        self.counted = {"target": in_target, "background": np.ones_like(in_target)}

    def questions(self) -> pa.Table:
        """Build aggregation requests with this block's word counts.

        ``first_block`` ensures that only one block counts each word towards the vocabulary size.
        """
        groups = self.tally.groups
        counts = {
            model: groups.reduce(np.add, mask) for model, mask in self.counted.items()
        }
        block_ids = np.full(len(groups.distinct), self.number)
        return self.tally.questions(self.number, **counts, first_block=block_ids)


class _NGrams:
    """The n-grams ending at each token of a block, built using the global word counts."""

    def __init__(
        self, block: _Block, word_totals: pa.Table, settings: ModelSettings
    ) -> None:
        self._block = block
        self._word_totals = word_totals
        self._prior = settings.prior
        is_rare = block.tally.read(word_totals, "background") < settings.min_word_count
        self._is_unknown = is_rare & (block.words != BOUNDARY)
        tokens = np.where(self._is_unknown, UNKNOWN, block.words)
        positions = ranges(np.zeros_like(block.lengths), block.lengths)
        self._keys = [tokens]
        for lag in range(1, settings.order):
            lagged_tokens = np.where(positions < lag, BOUNDARY, np.roll(tokens, lag))
            self._keys.append(mix64(self._keys[-1]) + lagged_tokens)
        self._tally = BlockCounter(
            np.concatenate([TOTAL_KEYS, *self._keys[1:]]), block.buckets
        )

    def questions(self) -> pa.Table:
        """Build aggregation requests with counts for ``TOTAL_KEYS`` and higher-order n-grams."""
        block, counts = self._block, {}
        is_first_block = (
            block.tally.read(self._word_totals, "first_block") == block.number
        )
        n_entries = block.tally.groups.reduce(
            np.logical_or, is_first_block & ~self._is_unknown
        ).sum()
        for model, mask in block.counted.items():
            totals = [mask[self._is_unknown].sum(), mask.sum(), n_entries]
            increments = np.concatenate([totals, np.tile(mask, len(self._keys) - 1)])
            counts[model] = self._tally.groups.reduce(np.add, increments)
        return self._tally.questions(block.number, **counts)

    def _own_counts(self) -> np.ndarray:
        """Return each n-gram's frequency within its own document, with one row per order."""
        doc_indices = row_numbers(self._block.bounds).view(np.uint64)
        groups_by_order = (
            KeyGroups.of(mix64(keys) + doc_indices) for keys in self._keys
        )
        return np.array([groups.spread(groups.sizes) for groups in groups_by_order])

    def _mean_losses(self, counts: np.ndarray, unigram_total: np.ndarray) -> np.ndarray:
        """Compute each document's loss in bits per token from counts with one row per order."""
        first_indices = self._block.bounds[:-1]
        last_indices = self._block.bounds[1:] - 1
        probs = (counts[0] + 1) / unigram_total
        for lower_order_counts, n_gram_counts in zip(counts, counts[1:]):
            context_counts = np.roll(lower_order_counts, 1)
            # The start-of-document context occurs as often as the end-of-document token.
            context_counts[first_indices] = counts[0][last_indices]
            probs = (n_gram_counts + self._prior * probs) / (
                context_counts + self._prior
            )
        return -np.add.reduceat(np.log2(probs), first_indices) / self._block.lengths

    def scores(self, n_gram_totals: pa.Table) -> pa.Table:
        """Return each document's leave-one-out losses as a table matching ``SCORES_SCHEMA``."""
        block = self._block
        own_counts = self._own_counts()
        totals = {
            model: self._tally.read(n_gram_totals, model) for model in block.counted
        }
        _, n_target_tokens, n_entries = totals["target"][: len(TOTAL_KEYS)]
        vocabulary_size = n_entries + len([UNKNOWN])
        scores = {"doc_id": block.doc_ids, "n_tokens": block.lengths}
        for model, mask in block.counted.items():
            (n_unknown, n_tokens, _), n_gram_counts = np.split(
                totals[model], [len(TOTAL_KEYS)]
            )
            unigram_counts = np.where(
                self._is_unknown, n_unknown, block.tally.read(self._word_totals, model)
            )
            counts = (
                np.append(unigram_counts, n_gram_counts).reshape(own_counts.shape)
                - mask * own_counts
            )
            n_other_tokens = n_tokens - mask * np.repeat(block.lengths, block.lengths)
            scale = n_target_tokens / max(n_tokens, 1)
            losses = self._mean_losses(
                counts * scale, n_other_tokens * scale + vocabulary_size
            )
            scores[f"{model}_loss"] = losses
        return pa.table(scores)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    settings: ModelSettings = DEFAULTS,
    *,
    block_bytes: int = 6 * 2**20,
) -> DataFrame:
    """Score each document against those whose ``doc_id`` is in ``target``; lower is more similar.

    To use external text as the target, add it to ``docs`` first. Tokens are the lower-cased words
    of the full text plus a boundary token, so a null or empty text has one token. Identical texts
    get the same score if both or neither are in the target. Rows with a null ``doc_id`` are
    dropped; duplicate rows are each counted and scored. Other columns are ignored, and empty input
    produces empty output. With an empty target, both models are uniform and all scores are 0.

    Args:
        block_bytes: the approximate size of the text a task holds in memory at once. The texts are
            shuffled once.

    Returns:
        ``(doc_id, n_tokens, target_loss, background_loss, score)``, the last three in bits per
        token, where ``score = target_loss - background_loss``.
    """
    # A row with null text marks its id as a target and is partitioned into that document's block.
    target_markers = target.select(doc_id_as_long(target)).dropna().distinct()
    rows = select_texts_with_id(docs).unionByName(
        target_markers, allowMissingColumns=True
    )
    blocks, buckets = group_into_blocks(rows, block_bytes, KEY_BYTES)

    def count_words(block: pa.Table) -> pa.Table:
        return _Block(block, buckets).questions()

    def count_n_grams(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _NGrams(_Block(block, buckets), totals, settings).questions()

    def score_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        n_grams = _NGrams(
            _Block(block, buckets), totals.filter(totals["of_words"]), settings
        )
        return n_grams.scores(totals.filter(pc.invert(totals["of_words"])))

    word_requests = blocks.applyInArrow(
        count_words, request_schema(*COUNT_AGGREGATIONS, "first_block")
    )
    word_totals = buckets.answer(
        word_requests, **COUNT_AGGREGATIONS, first_block=np.minimum
    )
    with_word_totals = blocks.cogroup(buckets.by_block(word_totals))
    n_gram_requests = with_word_totals.applyInArrow(
        count_n_grams, request_schema(*COUNT_AGGREGATIONS)
    )
    n_gram_totals = buckets.answer(n_gram_requests, **COUNT_AGGREGATIONS).selectExpr(
        "*", "false AS of_words"
    )
    all_totals = n_gram_totals.union(
        word_totals.drop("first_block").selectExpr("*", "true")
    )
    losses = blocks.cogroup(buckets.by_block(all_totals)).applyInArrow(
        score_block, SCORES_SCHEMA
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))
