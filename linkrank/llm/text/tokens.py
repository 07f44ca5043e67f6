"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linkrank.llm.common.arrays import lengths_to_bounds, ranges, row_numbers, row_sums
from linkrank.llm.common.frames import select_texts_with_id, limit_arrow_batch_size
from linkrank.llm.common.packed import to_binary_array
from linkrank.llm.common.word_table import WordTable
from linkrank.llm.common.words import Words, text_slices

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Word cache limits: the cache is cleared at this many words or this many bytes of token ids.
REMEMBERED_WORDS = 2**21
REMEMBERED_BYTES = 24 * 2**20
WORD_BATCH_SIZE = 512
SEPARATOR = b" ~ "
# If per-word and full-text ids match here, the tokenizer ignores whitespace and adjacent words.
PROBE_TEXT = "A cat,  a\tCat's\n\n cat. 12 3 é \r\n"

Ragged = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes each text in full. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the concatenated token ids and the token count of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder:
    """Caches token ids per word. Several times faster, but words must tokenize independently."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._separator_ids = self._ids_of(SEPARATOR)
        self._table = WordTable(REMEMBERED_WORDS)
        self._ids = bytearray()
        self._bounds = np.zeros(REMEMBERED_WORDS + 1, np.uint32)

    def _ids_of(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(encoding.ids, self._id_type, len(encoding))

    def _encode_new(self, words: list[bytes]) -> Ragged:
        """Encode the words as one joined text, or individually if the separator is ambiguous."""
        if len(self._separator_ids) == 1:
            ids = self._ids_of(SEPARATOR.join([b"", *words, b""]))
            is_separator = ids == self._separator_ids[0]
            if is_separator.sum() == len(words) + 1:
                return ids[~is_separator], np.diff(np.flatnonzero(is_separator)) - 1
        ids_per_word = list(map(self._ids_of, words))
        return np.concatenate(ids_per_word), np.fromiter(
            map(len, ids_per_word), np.int64
        )

    def _encode_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Ragged:
        """Look up token ids for the words at these ``data`` offsets, encoding any cache misses."""
        cache = self._table
        if (
            cache.count + len(starts) > cache.capacity
            or len(self._ids) > REMEMBERED_BYTES
        ):
            cache.clear()
            self._ids.clear()
        num_cached, text = cache.count, data.tobytes()
        word_ids, misses = cache.number(data, starts, ends)
        for spans in batched(
            zip(starts[misses].tolist(), ends[misses].tolist()), WORD_BATCH_SIZE
        ):
            ids, lengths = self._encode_new([text[start:end] for start, end in spans])
            self._ids += ids.tobytes()
            self._bounds[num_cached : num_cached + len(spans) + 1] = self._bounds[
                num_cached
            ] + lengths_to_bounds(lengths)
            num_cached += len(spans)
        offsets = self._bounds[word_ids].astype(np.int64)
        lengths = self._bounds[word_ids + 1] - offsets
        return (
            np.frombuffer(self._ids, self._id_type)[ranges(offsets, lengths)],
            lengths,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the concatenated token ids and the token count of each text."""
        words = Words.of(texts)
        batch_size = self._table.capacity // 8
        ids, lengths = zip(
            *(
                self._encode_words(
                    words.data,
                    words.starts[i : i + batch_size],
                    words.ends[i : i + batch_size],
                )
                for i in range(0, len(words.starts) + 1, batch_size)
            )
        )
        return np.concatenate(ids, dtype=ID_TYPE), row_sums(
            np.concatenate(lengths), words.bounds
        )


def create_encoder(definition: str) -> TextEncoder | WordEncoder:
    """Load a tokenizer from its JSON definition and return the fastest compatible encoder."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = TextEncoder(tokenizer)
    word_encoder = WordEncoder(tokenizer)
    probe = pa.array([PROBE_TEXT])
    ids_match = np.array_equal(
        text_encoder.encode(probe)[0], word_encoder.encode(probe)[0]
    )
    return word_encoder if ids_match else text_encoder


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    rows = row_numbers(lengths_to_bounds(piece_counts))
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(lengths[rows] - piece_indices * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": to_binary_array(
                ids, lengths_to_bounds(piece_lengths) * ID_TYPE.itemsize
            ),
        }
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split sequences longer than ``max_length``.

    A null or empty text produces one piece containing only ``eos_id``. Rows with a null ``doc_id``
    are dropped, and duplicate rows produce duplicate pieces. Other columns are ignored.

    Args:
        tokenizer_file: a ``tokenizers`` JSON file, read on the driver and broadcast to executors.

    Returns:
        ``(doc_id, piece, start, length, ids)``: ``piece`` is 0-based, ``start`` is the piece's
        token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be positive, not {max_length}")
    limit_arrow_batch_size(docs.sparkSession)
    definition = Path(tokenizer_file).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast_state.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast_state.value["encoder"] = create_encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, lengths = encoder.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids_with_eos, lengths + 1, max_length
                )

    return select_texts_with_id(docs).mapInArrow(encode_batches, PIECES_SCHEMA)
