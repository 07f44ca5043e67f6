"""Tests for the sketches used to estimate supporter counts in large graphs."""

import random

import numpy as np
import pytest

from linkrank.operators import short_sketches, sketches
from tests import brute_force
from tests.support import make_edges_df


def test_sketch_encoding_is_compact_and_lossless():
    rng = np.random.default_rng(0)
    registers = np.zeros((5, 512), np.uint8)
    registers[0, rng.choice(512, 70)] = 1
    registers[1, 511], registers[2, 0], registers[3, [30, 61, 93]] = 56, 7, [8, 14, 15]
    registers[4] = rng.integers(1, 30, 512)
    encoded = short_sketches.encode(*np.nonzero(registers), registers[registers > 0])
    assert len(encoded[0].as_py()) < 80
    merged = np.zeros((4, 512), np.uint8)
    short_sketches.merge_into(merged, np.array([3, 0, 2, 0, 1]), encoded)
    assert (
        merged
        == [
            np.maximum(registers[1], registers[3]),
            registers[4],
            registers[2],
            registers[0],
        ]
    ).all()


def test_supporter_estimates_are_within_tolerance_on_skewed_graph(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(sketches, "MIN_EDGES", 0)
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(400)) for _ in range(600)] + [
        (999, 999)
    ] * 2
    edges += [(leaf, 0) for leaf in range(1000, 3000)] + [
        (0, leaf) for leaf in range(200, 700)
    ]
    rows = sketches.supporter_counts(make_edges_df(spark, edges)).collect()
    exact_counts = brute_force.count_supporters(edges, brute_force.vertices(edges))
    assert len(rows) == len(exact_counts)
    assert {row[:2]: row[2] for row in rows} == pytest.approx(
        exact_counts, rel=0.2, abs=2
    )
