"""Test cross-entropy difference scoring against a brute-force n-gram model."""

import math
from collections import Counter

import pytest

from linkrank.llm.queries import target_likeness
from linkrank.llm.recipe import read_corpus_table
from linkrank.llm.text.cross_entropy import ModelSettings, cross_entropy_difference
from tests.brute_force import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_executed_plan,
    generate_text,
    split_words,
)

TARGET_PREDICATE = "doc_id % 3 = 0"


def n_grams(tokens, order):
    padded = ["<start>"] * order + tokens
    ends = range(order + 1, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


def count_n_grams(documents):
    grams = Counter(gram for tokens in documents for token in tokens for gram in token)
    contexts = Counter(
        gram[:-1] for tokens in documents for token in tokens for gram in token
    )
    return grams, contexts


def brute_force(rows, settings, in_target=lambda doc_id: doc_id % 3 == 0):
    tokenized = [(doc_id, split_words((text or "").lower())) for doc_id, text in rows]
    word_counts = Counter(word for _, words in tokenized for word in words)
    vocab = {
        word for word, count in word_counts.items() if count >= settings.min_word_count
    }
    normalized = [
        (doc_id, [w if w in vocab else "<unknown>" for w in words])
        for doc_id, words in tokenized
    ]
    documents = [
        (doc_id, n_grams([*words, "<end>"], settings.order))
        for doc_id, words in normalized
    ]
    target = count_n_grams(
        [tokens for doc_id, tokens in documents if in_target(doc_id)]
    )
    background = count_n_grams([tokens for _, tokens in documents])

    def compute_loss(tokens, model, leave_one_out):
        (grams, contexts), (doc_grams, doc_contexts) = model, count_n_grams(
            [tokens] * leave_one_out
        )
        scale = target[1][()] / contexts[()]
        vocab_size = len(vocab) + 2
        bits = 0
        for token in tokens:
            prob = 1 / vocab_size
            for gram in token:
                prior = vocab_size if len(gram) == 1 else settings.prior
                context_count = (contexts[gram[:-1]] - doc_contexts[gram[:-1]]) * scale
                prob = ((grams[gram] - doc_grams[gram]) * scale + prior * prob) / (
                    context_count + prior
                )
            bits -= math.log2(prob)
        return bits / len(tokens)

    for doc_id, tokens in documents:
        losses = compute_loss(tokens, target, in_target(doc_id)), compute_loss(
            tokens, background, True
        )
        yield doc_id, len(tokens), *losses, losses[0] - losses[1]


def assert_matches_brute_force(spark, rows, settings):
    docs = make_docs_df(spark, [*rows, (None, "no id")])
    scored = cross_entropy_difference(
        docs, docs.filter(TARGET_PREDICATE), settings, block_bytes=20_000
    )
    expected_rows = sorted(brute_force(rows, settings))
    for row, expected in zip(sorted(scored.collect()), expected_rows, strict=True):
        assert tuple(row) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("order", "min_word_count"), [(1, 2), (2, 1), (2, 2), (3, 7), (4, 2)]
)
def test_scores_match_brute_force(spark, order, min_word_count):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + [generate_text(n, n) for n in range(120)]),
        (3, "one"),
    ]
    assert_matches_brute_force(spark, rows, ModelSettings(order, 5.0, min_word_count))


def test_sample_corpus_scores_match_brute_force(spark, small_crawl):
    labels = load(small_crawl, "labels", "doc_id", "quality", "toxic")
    target_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    rows = load(small_crawl, "documents", "doc_id", "text")
    expected = sorted(brute_force(rows, ModelSettings(), target_ids.__contains__))
    actual = sorted(target_likeness(spark, small_crawl).collect())
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_end_token_is_in_vocabulary_for_single_document(spark):
    assert_matches_brute_force(spark, [(0, "one two one")], ModelSettings())


def test_word_seen_twice_is_in_vocabulary_regardless_of_corpus_size(spark):
    rows = [(0, "rare"), (1, "rare"), (2, "scarce"), (4, "scarce")]
    docs = make_docs_df(spark, rows + [(n, "a " * 100_000) for n in range(10, 40)])
    scored = cross_entropy_difference(docs, docs.filter(TARGET_PREDICATE))
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[1] < scores[2]


def test_plan_scans_texts_once_without_broadcast(spark, small_crawl):
    docs, labels = (
        read_corpus_table(spark, small_crawl, name) for name in ("documents", "labels")
    )
    scored = cross_entropy_difference(docs, labels)
    scored.collect()
    final_plan = get_executed_plan(scored).partition("Initial Plan")[0]
    scans = [
        line
        for line in final_plan.splitlines()
        if "FileScan" in line and "text#" in line
    ]
    assert len(scans) == 1 and "Broadcast" not in final_plan


def test_unlabeled_documents_similar_to_target_score_lower(spark):
    rows = [(n, generate_text(n, 2000)[:: -1 if n % 3 == 2 else 1]) for n in range(150)]
    docs = make_docs_df(spark, rows)
    scored = cross_entropy_difference(docs, docs.filter(TARGET_PREDICATE)).collect()
    similar, dissimilar = (
        [row.score for row in scored if row.doc_id % 3 == group] for group in (1, 2)
    )
    assert max(similar) < 0 < min(dissimilar)


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    unmatched_target = make_docs_df(spark, [(None, ""), (999, "")])
    scored = cross_entropy_difference(
        make_docs_df(spark, enumerate(EDGE_CASE_TEXTS)), unmatched_target
    ).collect()
    assert [row.score for row in scored] == [0] * len(EDGE_CASE_TEXTS)
    assert (
        cross_entropy_difference(make_docs_df(spark, []), unmatched_target).collect()
        == []
    )
