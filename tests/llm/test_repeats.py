"""Test substring deduplication against a brute-force implementation."""

import random

import pytest

from linkrank.llm.text.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    mutate_text,
    get_executed_plan,
    generate_text,
    split_words,
)


def brute_force(rows, min_length):
    tokenized = [
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids, result = {}, []
    for doc_id, words in sorted(tokenized):
        removed_indices = set()
        for start in range(len(words) - min_length + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + min_length]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + min_length))
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        result.append((doc_id, len(words), len(removed_indices), remaining_words))
    return sorted(result)


def assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeats(make_docs_df(spark, rows), min_length, **options).collect()
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )
    assert actual == brute_force(rows, min_length)


@pytest.mark.parametrize(("length", "anchor_words"), [(13, 5), (9, 1), (4, 5), (1, 1)])
def test_small_vocabulary_texts_match_brute_force(spark, length, anchor_words):
    rng = random.Random(length)
    rows = [
        (n - 50, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(200)
    ]
    assert_matches_brute_force(
        spark, rows, length, anchor_words=anchor_words, block_bytes=2000
    )


def test_handles_edge_cases_duplicate_rows_and_frequent_passage(spark):
    passage = generate_text("passage", 70)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, passage),
        (900, generate_text(9, 80)),
        (900, generate_text(9, 80)),
    ]
    rows += [
        (100 + n, f"{generate_text(n, 20)}\n{mutate_text(passage, n % 3, n)} tail{n}")
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_removes_maximal_repeats_and_preserves_surrounding_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, "Start.\n\na b  c d e f\tEnd. a b x c d e"),
    ]
    rows += [(10 + n, generate_text(n, 2)) for n in range(40)]
    result = (
        remove_repeats(make_docs_df(spark, rows), 3, anchor_words=2)
        .filter("doc_id = 3")
        .first()
    )
    assert result.text == "Start.\n\n\tEnd. a b x "
    assert list(map(tuple, result.repeats)) == [(1, 7, 1), (11, 14, 2)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_docs_df(spark, [])).collect() == []


def test_plan_scans_texts_once(spark, small_crawl):
    result = remove_repeats(spark.read.parquet(f"{small_crawl}/documents.parquet"))
    result.collect()
    assert (
        get_executed_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
