"""Test MinHash deduplication against a brute-force all-pairs comparison."""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm.text import near_duplicates as grouping
from linkrank.llm.text.signatures import (
    POSITIONS,
    CirculantHasher,
    MinHashSettings,
    shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    mutate_text,
    label_components,
    generate_text,
    split_words,
)
from tests.support import collect_sorted

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows, shingle_size):
    shingles_by_id = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles_by_id.items(), 2)
        if set_a and 180 * len(set_a & set_b) >= 80 * (len(set_a) + len(set_b))
    ]
    roots = label_components(shingles_by_id, edges)
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def groups(spark, rows, shingle_size):
    groups_df = grouping.near_duplicates(
        make_docs_df(spark, rows), MinHashSettings(shingle_size)
    )
    return collect_sorted(groups_df.drop("n_rows"))


def test_signature_value_is_minimum_under_circular_shift():
    hasher = CirculantHasher(MinHashSettings())
    (shingle_hashes,) = shingle_sets(pa.array([generate_text(0, 1500)]), 2)
    positions = hasher.first[shingle_hashes % POSITIONS]
    for shift in (1, 2, 77, 160):
        assert (
            hasher.signature(shingle_hashes)[shift - 1]
            == np.roll(hasher.second, shift)[positions].min()
        )


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = CirculantHasher(MinHashSettings())
    errors = []
    for seed in range(100):
        a, b = shingle_sets(
            pa.array(
                [
                    generate_text(seed, 200),
                    mutate_text(generate_text(seed, 200), 12, seed),
                ]
            ),
            2,
        )
        jaccard = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append((hasher.signature(a) == hasher.signature(b)).mean() - jaccard)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def test_large_clusters_near_threshold_match_brute_force(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(grouping, "TILE_SIDE_BYTES", 30_000)
    template = generate_text("template", 100)
    mutation_chain = [generate_text("chain", 100)]
    for step in range(40):
        mutation_chain.append(mutate_text(mutation_chain[-1], 4, step))
    texts = [
        mutate_text(template, 8 - seed % 6, seed) for seed in range(150)
    ] + mutation_chain
    rows = [(index * 37 % 191, text) for index, text in enumerate(texts)]
    assert groups(spark, rows, 2) == brute_force(rows, 2)


@pytest.mark.parametrize(("size", "own_words"), [(2, 120), (5, 35)])
def test_templated_pages_avoid_all_pairs_comparison(
    spark, monkeypatch, size, own_words
):
    monkeypatch.setattr(grouping, "TILE_SIDE_BYTES", 20_000)
    texts = [
        f"{generate_text('frame', 180)} {generate_text(seed, own_words)}"
        for seed in range(600)
    ]
    texts += [mutate_text(texts[-index], 3, index) for index in range(1, 20)] + [
        generate_text("frame", 180)
    ]
    rows = list(enumerate(texts))
    tiled_row_counts = []
    original_tiled = grouping.tiled

    def spy_tiled(*args):
        tiled_row_counts.append((tiles := original_tiled(*args)).count())
        return tiles

    monkeypatch.setattr(grouping, "tiled", spy_tiled)
    assert groups(spark, rows, size) == brute_force(rows, size)
    assert tiled_row_counts[-1] < 3 * len(rows)


def test_duplicate_id_with_different_texts_merges_groups(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (1, text_a),
        (2, text_b),
        (9, text_a),
        (9, text_b),
        (9, None),
        (5, text_b),
        (7, "alone"),
    ]
    assert [row[::2] for row in groups(spark, rows, 5)] == [
        (1, 1),
        (2, 1),
        (5, 1),
        (7, 7),
        (9, 1),
    ]


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "one"),
        (3, "one"),
        (-7, "É a"),
        (-8, "é A"),
    ]
    rows += [(50, "a b c d e f g h"), (51, "a b c d e f g h i"), (52, "a b c d e f g")]
    rows += [
        (60, mutate_text(EDGE_CASE_TEXTS[-1], 500, "long")),
        *((100 + n, "copy " * 9) for n in range(60)),
    ]
    actual = groups(spark, rows, 5)
    assert actual == brute_force(rows, 5)
    assert (51, 5, 50, False) in actual and (52, 3, 52, True) in actual


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 50)
    rows = [
        (5, text_a),
        (2, mutate_text(text_a, 1, 0)),
        (7, text_b),
        (7, text_b),
        (8, None),
        (None, text_a),
    ]
    docs = make_docs_df(spark, rows).select("kept", "text", "doc_id", "n_rows")
    deduplicated = grouping.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "kept")) == [
        (n, "mine") for n in (None, 2, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, [], 5) == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        MinHashSettings(min_percent=0)
