"""Tests for tokenization, bin completion and corpus-level sequence packing."""

import math
import os
import random
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkrank.errors import BadInputError
from linkrank.llm.text import bin_completion, tokens
from linkrank.llm.text.bin_completion import BinCompletionSearch, best_fit
from linkrank.llm.text.packing import pack, packing_report, assemble_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def min_bin_count(lengths, capacity):
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(lengths)):
        prev_states = [
            (*best[subset ^ 1 << n], x)
            for n, x in enumerate(lengths)
            if subset >> n & 1
        ]
        best.append(
            min(
                (n, used + x) if used + x <= capacity else (n + 1, x)
                for n, used, x in prev_states
            )
        )
    return best[-1][0]


def validate_and_count_sequences(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 40) | st.integers(8, 22), max_size=10))
def test_bin_completion_is_optimal(lengths):
    bins = BinCompletionSearch(lengths, 40, budget=10**6).run()
    assert sorted(chain.from_iterable(bins)) == sorted(lengths)
    assert all(sum(items) <= 40 for items in bins)
    assert len(bins) == min_bin_count(lengths, 40)


def test_search_prunes_dominated_completions():
    completions = list(
        BinCompletionSearch([60, 30, 20, 18, 12, 10], 100, budget=1000).fillings(
            max_waste=100
        )
    )
    assert completions == [[60, 30, 10], [60, 20, 18]]


def test_search_improves_on_or_falls_back_to_best_fit():
    lengths = [5, 5, 4, 4, 3, 3] * 50
    assert (
        len(BinCompletionSearch(lengths, 12, budget=1000).run())
        == 100
        < len(best_fit(lengths, 12))
    )
    assert BinCompletionSearch(lengths, 12, budget=3).run() == best_fit(lengths, 12)


def test_hard_instance_is_packed_near_lower_bound():
    lengths = np.random.default_rng(0).integers(400, 1001, 20_000).tolist()
    bins, gap = bin_completion.pack_bins(lengths, 2048, fillings_per_item=4)
    assert (
        sorted(chain.from_iterable(bins)) == sorted(lengths)
        and max(map(sum, bins)) <= 2048
    )
    assert len(bins) - gap == math.ceil(sum(lengths) / 2048) and gap <= 0.02 * (
        len(bins) - gap
    )


def test_exhausted_budget_is_logged_and_unlimited_budget_is_optimal(spark, caplog):
    chunks = make_df(spark, zip([5, 5, 4, 4, 3, 3] * 50), "length int")
    exact = packing_report(pack(chunks, 12, fillings_per_piece=math.inf), 12)
    assert exact.first() == (100, 100, 0) and "out of budget" not in caplog.text
    approximate = packing_report(pack(chunks, 12, fillings_per_piece=0), 12).first()
    assert (
        approximate.gap > 0
        and f"at most {approximate.gap} sequences short" in caplog.text
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 1000)
    tricky_texts = [
        "a ~ b~ ~",
        "x<|endoftext|> <|ENDOFTEXT|>",
        "e ́ é İΣ it's 'S",
        "   ",
    ]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *tricky_texts]))
    docs = make_docs_df(spark, [*rows, (None, "no id")])
    actual = sorted(
        tokens.tokenize_documents(docs, tokenizer_file(name), 64, 0).collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = [ids[start : start + 64] for start in range(0, len(ids), 64)]
        expected += [
            (doc_id, n, 64 * n, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    assert list(map(tuple, actual)) == expected


@pytest.mark.parametrize("remembered_words", [16, 4096])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, remembered_words):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered_words)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(0)
    word_encoder = tokens.WordEncoder(tokenizer)
    text_encoder = tokens.TextEncoder(tokenizer)
    fragments = [
        *"aS'~   \t\v\f\x1c\x85\xa0\u0301Σİß1.\0😀",
        "'s",
        "abcdefg",
        "<|endoftext|>",
    ]
    for _ in range(300):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3)]
        )
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


def test_sharded_packing_stays_near_lower_bound(spark, without_broadcasts):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(3, 1)) + 1, 128) for _ in range(4000)] + [
        7
    ] * 2000
    chunks = with_conflicting_columns(
        make_df(spark, [(length,) for length in lengths], "length int")
    )
    packed = pack(chunks, 128, shard_pieces=300).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert (
        validate_and_count_sequences(packed, 128) <= math.ceil(sum(lengths) / 128) + 4
    )


def test_assembled_sequences_contain_every_chunk(spark):
    rows = [(n, generate_text(n, n)) for n in range(40)] + [
        (5, generate_text(5, 5)),
        (50, None),
    ]
    packed = pack(
        tokens.tokenize_documents(make_docs_df(spark, rows), tokenizer_file(), 32, 0),
        32,
    )
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed).collect()
    }
    chunks = packed.collect()
    assert sum(chunk.piece == 0 for chunk in chunks) == len(rows)
    for chunk in chunks:
        assert (
            sequences_by_id[chunk.sequence_id]
            .ids[4 * chunk.offset :]
            .startswith(chunk.ids)
        )


def test_empty_input_returns_no_rows(spark):
    assert pack(
        tokens.tokenize_documents(make_docs_df(spark, []), tokenizer_file(), 8, 0), 8
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(BadInputError):
        pack(make_df(spark, [(length,)], "length long"), 8)
