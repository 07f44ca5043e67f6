"""Test collocation extraction against brute-force phrase counts."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from linkrank.llm.common import frames, tallies
from linkrank.llm.text import phrases
from linkrank.llm.text.phrases import PhraseSettings, collocations, top_collocations
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

SMALL_SETTINGS = PhraseSettings(min_count=3, block_bytes=20_000)


def counted(rows, settings):
    counts = Counter()
    for _, lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for start in range(len(words)):
                for end in range(
                    start, min(start + settings.max_words, len(words)) + 1
                ):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return {key: count for key, count in counts.items() if count >= settings.min_count}


def scored(rows, settings):
    counts = counted(rows, settings)
    nested = set()
    results = []
    for (lang, words), count in counts.items():
        subphrases = {words[i:j] for j in range(len(words) + 1) for i in range(j)} - {
            words
        }
        threshold = settings.nested_percent
        nested |= {
            (lang, phrase)
            for phrase in subphrases
            if 100 * count >= threshold * counts[lang, phrase]
        }
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in nested:
            split_points = range(1, len(words))
            split_counts = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in split_points
            ]
            weakest_split = min(
                (10**6 * count**2 // (a * b), k, a, b) for k, a, b in split_counts
            )
            results.append(
                (lang, " ".join(words), count, *weakest_split, counts[lang, ()])
            )
    return sorted(results)


def generate_corpus():
    rng = random.Random(0)
    tokens = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "new york city",
        "d\u00a0e",
        "\t",
        *".,;:!?\n\v\f\r",
    ]
    weights = [8] * 7 + [1] * 11
    texts = [
        " ".join(rng.choices(tokens, weights, k=rng.randrange(80))) for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-1] * 3,
        generate_text("phrases", 6_000),
        "only.broken,up;here" * 9,
    ]
    return [
        (n % 50 or None, rng.choice(["en", "de", "", None]), t)
        for n, t in enumerate(texts)
    ]


def make_corpus_df(spark, rows):
    docs = make_df(spark, rows, "doc_id long, lang string, text string").repartition(3)
    return with_conflicting_columns(docs)


@pytest.mark.parametrize(
    "settings",
    [SMALL_SETTINGS, replace(SMALL_SETTINGS, max_words=5, nested_percent=30)],
)
def test_scores_match_brute_force(spark, without_broadcasts, settings):
    rows = generate_corpus() + generate_corpus()[:5]
    assert collect_sorted(
        collocations(make_corpus_df(spark, rows), settings)
    ) == scored(rows, settings)


def test_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    # Allow only 16 distinct fingerprints to force collisions within and across blocks.
    original = phrases.PolynomialHasher.fingerprints
    monkeypatch.setattr(
        phrases.PolynomialHasher, "fingerprints", lambda *args: original(*args) << 60
    )
    monkeypatch.setattr(tallies, "COHORT_BLOCKS", 8)
    actual = phrases.frequent_phrases(
        make_corpus_df(spark, generate_corpus()),
        replace(SMALL_SETTINGS, fingerprint_bytes=1),
    )
    expected = [
        (lang, " ".join(words), n)
        for (lang, words), n in counted(generate_corpus(), SMALL_SETTINGS).items()
    ]
    assert collect_sorted(actual) == sorted(expected)


def test_fingerprint_matches_polynomial_hash_of_window():
    symbols = np.random.default_rng(0).integers(2**64, size=50, dtype=np.uint64)
    actual = phrases.PolynomialHasher(symbols).fingerprints(np.arange(47), 4)
    base = int(phrases.BASE)
    expected = [
        sum(int(symbols[start + i]) * base**i for i in range(4)) % 2**64
        for start in range(47)
    ]
    assert actual.tolist() == expected


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 - 1
    left = 10**15
    right = 10**15 - 1
    rows = [
        ("en", "a b", count),
        ("en", "a", left),
        ("en", "b", right),
        ("en", "", 2**62),
    ]
    counts = make_df(spark, rows, "lang string, phrase string, count long")
    expected = ("en", "a b", count, 999_999, 1, left, right, 2**62)
    assert collect_sorted(phrases.score_phrases(counts)) == [expected]


def test_multi_stage_top_k_breaks_ties_by_byte_order(spark, monkeypatch):
    monkeypatch.setattr(frames, "HEAT_ROWS", 1)
    texts = [a + b for a in "az\uffff\U00010000" for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(lang, text, n % 2, n % 3) for lang in "xy" for n, text in enumerate(texts)]
    scores_df = make_df(
        spark, rows, "lang string, phrase string, count long, score long"
    )
    top_rows = sorted(
        rows[: len(texts)], key=lambda row: (-row[3], -row[2], row[1].encode())
    )[:15]
    expected = [
        (lang, *row[1:], rank) for lang in "xy" for rank, row in enumerate(top_rows, 1)
    ]
    assert collect_sorted(top_collocations(scores_df, 15)) == sorted(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "en", " . ")]], ids=["empty", "blank"]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        collect_sorted(top_collocations(collocations(make_corpus_df(spark, rows)), 5))
        == []
    )
