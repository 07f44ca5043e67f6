"""Collocation extraction: find frequent phrases whose parts rarely occur separately.

Most n-grams are rare, and materializing them as strings would take several times the corpus size.
They are counted by Rabin-Karp fingerprint instead, each the difference of two prefix hashes:

1. Each document block emits every fingerprint once, with its count and a pointer to an occurrence.
2. Buckets sum the counts and return the pointers of the frequent fingerprints.
3. Each block resolves its pointers to phrase text, and the counts are aggregated by that text.

A hash collision can only increase a fingerprint's count, so no frequent phrase is missed. Counts
are also exact: a block compares the words of occurrences before merging them, and step 3 separates
phrases that collided across blocks.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    to_list_array,
    mix64,
    ranges,
    is_run_start,
)
from linkrank.llm.common.frames import top_k_per_group
from linkrank.llm.common.packed import (
    to_binary_array,
    decode_deltas,
    decode_varints,
    encode_deltas,
    varint_bounds,
    encode_varints,
)
from linkrank.llm.common.tallies import (
    BucketAggregator,
    BucketedKeys,
    group_into_blocks,
    packed_schema,
    request_schema,
)
from linkrank.llm.common.words import Words, text_slices
from linkrank.operators.lineage import materialize, tidy
from linkrank.operators.skew import lookup_join

UNKNOWN_LANGUAGE = "und"
# Phrase delimiters: a phrase never spans one of these characters.
BREAKS = ".,;:!?\n\v\f\r"
# Lowercases A-Z, and maps word separators to spaces and phrase delimiters to newlines.
NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{BREAKS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(BREAKS),
)
SCORE_SCALE = 1_000_000

# Polynomial hashes are computed modulo 2^64, where any odd base is invertible.
BASE = GOLDEN_RATIO_64
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))


@dataclass(frozen=True)
class PhraseSettings:
    """Settings for phrase counting and filtering.

    Attributes:
        max_words: maximum phrase length in words.
        min_count: minimum number of occurrences of a phrase within its language.
        nested_percent: a phrase is dropped if a longer phrase containing it accounts for at least
            this percentage of its occurrences.
        block_bytes: approximate amount of text a task holds in memory at once.
        fingerprint_bytes: number of bytes shuffled per fingerprint. Like ``block_bytes``, it
            affects performance only, not the result.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    block_bytes: int = 8 * 2**20
    fingerprint_bytes: int = 4

    def __post_init__(self) -> None:
        must_be_positive = (
            self.max_words - 1,
            self.min_count,
            self.block_bytes,
            self.fingerprint_bytes,
        )
        if min(must_be_positive) < 1 or self.nested_percent < 0:
            raise ValueError(
                f"needs two words or more, and positive counts and sizes: {self}"
            )


DEFAULTS = PhraseSettings()


class PolynomialHasher:
    """Computes the rolling hash of any window of 64-bit symbols in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._prefixes = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(
            symbols * np.cumprod(np.full(len(symbols), BASE)), out=self._prefixes[1:]
        )
        self._shifts = np.cumprod(np.full(len(symbols), INVERSE_BASE))

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the sum of ``symbols[start + i] * BASE**i`` over the window at each start."""
        hashes = self._prefixes[length:][starts]
        hashes -= self._prefixes[starts]
        hashes *= self._shifts[starts]
        return hashes


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the words, a mask of those preceding a phrase boundary, and per-text word counts."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words = Words.of(
        pa.array([text.translate(NORMALIZATION_TABLE) for text in encoded])
    )
    is_break = words.data == ord("\n")
    word_bytes = words.data[~is_break & (words.data != ord(" "))]
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[words.bounds] = is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(is_break))
    ] = True
    return (
        to_binary_array(word_bytes, lengths_to_bounds(words.ends - words.starts)),
        is_boundary[1:],
        words.counts,
    )


class _Block:
    """A tokenized block of documents. A *pointer* is ``start index * max_words + length - 1``."""

    def __init__(self, rows: pa.Table, max_words: int) -> None:
        self._number = rows["block"][0].as_py()
        self._max_words = max_words
        # Sort so that pointers stay valid when the block is re-read in a different row order.
        rows = rows.sort_by([("lang", "ascending"), ("text", "ascending")])
        texts = rows["text"]
        words, boundary_masks, counts = zip(
            *(_tokenize(texts[row_slice]) for row_slice in text_slices(texts))
        )
        self._words = pa.concat_arrays(words)
        self._closes = np.concatenate(boundary_masks)
        languages = rows["lang"].combine_chunks().dictionary_encode()
        self._languages = languages.dictionary
        self._language_of = np.repeat(
            np.asarray(languages.indices), np.concatenate(counts)
        )

    def _symbols(self) -> tuple[np.ndarray, PolynomialHasher]:
        """Return dictionary-encoded word ids and a hasher over the (word, language) hashes."""
        encoded = self._words.dictionary_encode()
        word_ids = np.asarray(encoded.indices)
        languages = self._languages.to_pylist()
        symbols = Words.of(encoded.dictionary).hashes()[word_ids]
        symbols ^= mix64(np.array(list(map(zlib.crc32, languages)), np.uint64))[
            self._language_of
        ]
        return word_ids, PolynomialHasher(symbols)

    def _first_occurrences(
        self,
        starts: np.ndarray,
        length: int,
        word_ids: np.ndarray,
        hasher: PolynomialHasher,
    ) -> np.ndarray:
        """Map each occurrence to the first with its fingerprint, or to itself on a collision."""
        # Pack the start index into the low bits so a single integer sort groups by fingerprint.
        start_bits = len(word_ids).bit_length()
        sort_keys = hasher.fingerprints(starts, length)
        sort_keys >>= start_bits
        sort_keys <<= start_bits
        sort_keys |= starts.view(np.uint64)
        sort_keys.sort()
        starts = (sort_keys & (2**start_bits - 1)).astype(np.int32)
        group_offsets = np.flatnonzero(is_run_start(sort_keys >> start_bits))
        first_starts = np.repeat(
            starts[group_offsets], np.diff(group_offsets, append=len(starts))
        )
        is_collision = self._language_of[starts] != self._language_of[first_starts]
        for offset in range(length):
            is_collision |= word_ids[offset:][starts] != word_ids[offset:][first_starts]
        return np.where(is_collision, starts, first_starts)

    def questions(self, buckets: BucketAggregator) -> pa.Table:
        """Build requests with fingerprints, counts and pointers, one row per bucket and length."""
        word_ids, hasher = self._symbols()
        is_valid_start = np.ones(len(word_ids), bool)
        requests = []
        for length in range(1, self._max_words + 1):
            first_starts = self._first_occurrences(
                np.flatnonzero(is_valid_start), length, word_ids, hasher
            )
            counts = np.bincount(first_starts)
            starts = np.flatnonzero(counts)
            keys = BucketedKeys(hasher.fingerprints(starts, length), buckets)
            starts = starts[keys.order]
            pointers = encode_deltas(starts * self._max_words + length - 1, keys.bounds)
            counts = encode_varints(counts[starts], keys.bounds)
            requests.append(keys.rows(self._number, counts=counts, pointers=pointers))
            is_valid_start = is_valid_start[:-1] & ~self._closes[length - 1 : -1]
        return pa.concat_tables(requests)

    def spelled(self, responses: pa.Table) -> pa.Table:
        """Resolve the responses' pointers to compressed ``language<TAB>phrase`` lines."""
        starts, extra_words = np.divmod(
            decode_deltas(responses["pointers"]), self._max_words
        )
        words = to_list_array(
            self._words.take(ranges(starts, extra_words + 1)),
            lengths_to_bounds(extra_words + 1),
        )
        languages = self._languages.take(self._language_of[starts])
        lines = pc.binary_join_element_wise(
            languages, pc.binary_join(words, b" "), b"\t"
        )
        texts = pc.binary_join(
            to_list_array(lines, varint_bounds(responses["counts"])), b"\n"
        )
        compressed = pa.array(
            map(zstandard.ZstdCompressor(1).compress, texts.to_pylist()), pa.binary()
        )
        return responses.select(["block", "bucket", "counts"]).append_column(
            "lines", compressed
        )

    def word_totals(self, buckets: BucketAggregator) -> pa.Table:
        """Return per-language word totals as empty phrases, in the row format of ``spelled``."""
        counts = np.bincount(self._language_of, minlength=len(self._languages))
        lines = b"\n".join(language + b"\t" for language in self._languages.to_pylist())
        return pa.table(
            {
                "block": [self._number],
                "bucket": [self._number % buckets.count],
                "counts": encode_varints(counts, np.array([0, len(counts)])),
                "lines": [zstandard.compress(lines)],
            }
        )


def _sum_counts_by_text(rows: pa.Table) -> pa.Table:
    texts = pa.array(map(zstandard.decompress, rows["lines"].to_pylist()), pa.binary())
    lines = pc.list_flatten(pc.split_pattern(texts, b"\n"))
    line_counts = pa.table({"line": lines, "count": decode_varints(rows["counts"])})
    return line_counts.group_by("line", use_threads=False).aggregate([("count", "sum")])


def frequent_phrases(docs: DataFrame, settings: PhraseSettings = DEFAULTS) -> DataFrame:
    """Return the exact ``(lang, phrase, count)`` of every frequent phrase, including unigrams.

    The empty phrase holds its language's total word count. See ``collocations`` for tokenization
    and input handling.
    """

    def filter_frequent_pointers(
        rows: pa.Table, bounds: np.ndarray, totals: Mapping[str, np.ndarray]
    ) -> pa.Table:
        frequent_indices = np.flatnonzero(totals["counts"] >= settings.min_count)
        bounds = np.searchsorted(frequent_indices, bounds)
        return (
            rows.select(["block", "bucket"])
            .append_column(
                "counts",
                encode_varints(
                    decode_varints(rows["counts"])[frequent_indices], bounds
                ),
            )
            .append_column(
                "pointers",
                encode_deltas(
                    decode_deltas(rows["pointers"])[frequent_indices], bounds
                ),
            )
            .filter(np.diff(bounds) > 0)
        )

    def resolve_phrases(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, settings.max_words)
        return pa.concat_tables([block.word_totals(buckets), block.spelled(responses)])

    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_id"),
        # Hex-encode the language so it cannot contain a line or field delimiter.
        F.hex(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))).cast("binary").alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    blocks, buckets = group_into_blocks(
        texts, settings.block_bytes, settings.fingerprint_bytes
    )
    # A block has one key per word and phrase length, so scale up the bucket count to match.
    buckets = replace(buckets, count=buckets.count * settings.max_words)
    requests = blocks.applyInArrow(
        lambda rows: _Block(rows, settings.max_words).questions(buckets),
        request_schema("counts", "pointers"),
    )
    pointers = buckets.respond(
        requests,
        {"counts": np.add},
        filter_frequent_pointers,
        packed_schema("counts", "pointers"),
    )
    with_pointers = blocks.cogroup(buckets.by_block(pointers))
    resolved = with_pointers.applyInArrow(
        resolve_phrases, packed_schema("counts", "lines")
    )
    partial_counts = buckets.by_bucket(resolved).applyInArrow(
        _sum_counts_by_text, "line binary, count_sum long"
    )
    language, phrase = (
        F.substring_index(F.col("line").cast("string"), "\t", n) for n in (1, -1)
    )
    by_phrase = partial_counts.groupBy(
        F.unhex(language).cast("string").alias("lang"), phrase.alias("phrase")
    )
    exact_counts = by_phrase.agg(F.sum("count_sum").alias("count"))
    return exact_counts.filter(F.col("count") >= settings.min_count)


def _subphrase_key(start: Column | int, length: Column | int) -> Column:
    """Return the ``(lang, phrase)`` join key for a slice of ``words``; ``start`` is 1-based."""
    return F.struct(
        "lang", F.array_join(F.slice("words", start, length), " ").alias("phrase")
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    outer_counts = (
        candidates.filter("size(words) > 2")
        .withColumn("length", F.expr("explode(sequence(2, size(words) - 1))"))
        .withColumn("start", F.expr("explode(sequence(1, size(words) - length + 1))"))
        .groupBy(_subphrase_key(F.col("start"), F.col("length")).alias("inner"))
        .agg(F.max("count").alias("outer_count"))
        .select("inner.*", "outer_count")
    )
    is_nested = f"100BD * outer_count >= {nested_percent}BD * count"
    return candidates.join(outer_counts, ["lang", "phrase"], "left").filter(
        f"({is_nested}) IS NOT TRUE"
    )


def score_phrases(
    counts: DataFrame, nested_percent: int = DEFAULTS.nested_percent
) -> DataFrame:
    """Compute the ``collocations`` output from a materialized ``frequent_phrases`` result."""
    candidates = counts.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    splits = materialize(
        _drop_nested_phrases(candidates, nested_percent).selectExpr(
            "lang", "phrase", "count", "explode(sequence(1, size(words) - 1)) AS cut"
        )
    ).withColumn("words", F.split("phrase", " "))

    split_pos, with_counts = F.col("cut"), splits
    for side, join_key in {
        "left": _subphrase_key(1, split_pos),
        "right": _subphrase_key(split_pos + 1, F.size("words")),
    }.items():
        subphrase_counts = counts.selectExpr(
            "struct(lang, phrase) AS part", f"count AS {side}_count"
        )
        # The join key is skewed: a common word appears in a large number of phrases.
        keys = splits.select(join_key.alias("part"))
        with_counts = lookup_join(
            with_counts.withColumn("part", join_key),
            subphrase_counts,
            "part",
            keys_like=keys,
        )
    score = f"({SCORE_SCALE}BD * count * count) DIV (1BD * left_count * right_count)"
    weakest_split = F.expr(
        f"min(struct({score} AS score, cut, left_count, right_count)) AS weakest"
    )
    scored = with_counts.groupBy("lang", "phrase", "count").agg(weakest_split)
    totals = materialize(
        counts.filter("phrase = ''").selectExpr("lang", "count AS word_total")
    )
    return lookup_join(scored, totals, "lang", keys_like=splits).select(
        "lang", "phrase", "count", "weakest.*", "word_total"
    )


@tidy
def collocations(docs: DataFrame, settings: PhraseSettings = DEFAULTS) -> DataFrame:
    """Score every frequent phrase of two or more words, separately for each ``lang``.

    A-Z is lowercased. Spaces and tabs delimit words, ``BREAKS`` delimit phrases, and overlapping
    occurrences are all counted. Each two-way split of a phrase is scored from the counts of its
    parts as ``floor(10^6 * count^2 / (left * right))``, which is exact for counts below 10^16. The
    lowest-scoring split is used, with ties going to the first. A phrase that mostly occurs inside
    a single longer frequent phrase is dropped.

    A null text is treated as empty and a null language as ``und``. Each text is processed in full
    by a single task, regardless of length. All rows are counted, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input produces empty output.

    Returns:
        ``(lang, phrase, count, score, cut, left_count, right_count, word_total)``: ``cut`` is the
        number of words before the lowest-scoring split, and ``word_total`` is the language's total
        word count.
    """
    return score_phrases(
        materialize(frequent_phrases(docs, settings)), settings.nested_percent
    )


def top_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return each language's top ``k`` with a ``rank``, by score, count, then UTF-8 byte order."""
    return top_k_per_group(
        scored, "lang", [F.desc("score"), F.desc("count"), F.asc("phrase")], k
    )
