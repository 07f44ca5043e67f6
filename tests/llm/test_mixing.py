"""Tests for data mixture raking (iterative proportional fitting) and sampling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.errors import BadInputError
from linkrank.llm.text.mixing import Target, fit_mixture, mixture_report, sample_mixture
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import make_df, collect_sorted


def make_corpus_df(spark, rows):
    docs = make_df(
        spark,
        rows,
        "doc_id long, source string, lang string, topic string, tokens long",
    )
    return with_conflicting_columns(docs.withColumn("text", F.lit("any")))


def test_raking_matches_dense_reference_and_sample_meets_targets(spark):
    rng = random.Random(0)
    token_counts = np.zeros((3, 2, 2))
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(range(3), (6, 2, 2))[0]
        cell = (source, int(rng.random() < 0.2 + 0.2 * source), rng.randrange(2))
        rows.append((doc_id, *map(str, cell), rng.randrange(10, 30)))
        token_counts[cell] += rows[-1][-1]
    targets = {
        "source": Target(),
        "lang": Target({"0": 3, "1": 2}),
        "topic": Target(exponent=0.5),
    }
    topic_weights = np.sqrt(token_counts.sum(axis=(0, 1)))
    shares = [
        np.full(3, 1 / 3),
        np.array([0.6, 0.4]),
        topic_weights / topic_weights.sum(),
    ]
    raked = token_counts.copy()
    for axis in [0, 1, 2] * 50:
        view = np.moveaxis(raked, axis, -1)
        view *= 0.3 * token_counts.sum() * shares[axis] / view.sum(axis=(0, 1))

    docs = make_corpus_df(spark, rows)
    mixture = fit_mixture(docs, targets, docs.tokens, token_share=0.3)
    sample_df = sample_mixture(docs, mixture)
    assert mixture.settled and not any(
        keyword in get_executed_plan(sample_df) for keyword in ("Python", "Arrow")
    )
    sampled_tokens = np.zeros_like(token_counts)
    for row in sample_df.collect():
        cell = (int(row.source), int(row.lang), int(row.topic))
        assert abs(row.probability - raked[cell] / token_counts[cell]) < 1e-3
        sampled_tokens[cell] += row.tokens * row.sampled
    for axis, expected in enumerate(shares):
        actual = (
            np.moveaxis(sampled_tokens, axis, -1).sum(axis=(0, 1))
            / sampled_tokens.sum()
        )
        assert actual == pytest.approx(expected, abs=0.02)


def test_handles_underrepresented_excluded_and_null_values(spark, without_broadcasts):
    rows = [(n, "web", "en", None, 10) for n in range(100)]
    rows += [(200, "books", "en", None, 10), (201, "spam", "en", None, 10)]
    rows += [(202, None, None, None, 490)] * 2 + [(None, "void", "en", None, None)]
    docs = make_corpus_df(spark, rows)
    target = Target({"web": 2, "books": 1, "": 1, "absent": 9, "void": 9}, others=0)
    mixture = fit_mixture(docs, {"source": target}, docs.tokens)
    sample_df = sample_mixture(docs, mixture)
    probs = dict(sample_df.select("source", "probability").distinct().collect())
    assert probs == pytest.approx(
        {"web": 0.5, "books": 1, "spam": 0, None: 250 / 980, "void": 0}
    )
    assert ("source", "books", 10, 250, 10) in collect_sorted(mixture_report(mixture))
    assert collect_sorted(sample_df) == collect_sorted(
        sample_mixture(docs.repartition(5), mixture)
    )
    assert sample_df.count() == len(rows)


def test_last_conflicting_target_takes_precedence(spark, caplog):
    docs = make_corpus_df(spark, [(1, "a", "en", None, 100), (2, "b", "de", None, 100)])
    targets = {"lang": Target({"en": 4}), "source": Target({"b": 3})}
    mixture = fit_mixture(docs, targets, docs.tokens)
    probs = dict(
        sample_mixture(docs, mixture).select("doc_id", "probability").collect()
    )
    assert probs == pytest.approx({1: 0.25, 2: 0.75})
    assert (
        not mixture.settled
        and mixture.miss == pytest.approx(1.1)
        and "110.0%" in caplog.text
    )
    with pytest.raises(BadInputError, match="cannot meet the targets"):
        fit_mixture(docs, targets, docs.tokens, strict=True)


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    assert sample_mixture(
        docs, fit_mixture(docs, {"source": Target()}, docs.tokens)
    ).isEmpty()
