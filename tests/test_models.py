"""Tests for the learned models on held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from linkrank.learning.new_links import suggest_links
from tests import brute_force
from tests.support import make_edges_df, collect_sorted


def load_observed_links(data_dir):
    changes = brute_force.load(data_dir, "link_changes", "src", "dst", "copies")
    return {(src, dst) for src, dst, copies in changes if copies and copies > 0}


def assert_complete_suggestions(rows, edges):
    all_vertices = set(brute_force.vertices(edges))
    suggestions = defaultdict(dict)
    for row in rows:
        suggestions[row.src][row.position] = row.dst
    successors = brute_force.successors(edges)
    assert suggestions.keys() <= successors.keys()
    for src, neighbours in successors.items():
        suggested = set(suggestions[src].values())
        expected_count = min(10, len(all_vertices) - len(neighbours | {src}))
        assert sorted(suggestions[src]) == list(range(1, expected_count + 1))
        assert (
            len(suggested) == expected_count
            and suggested <= all_vertices
            and not suggested & (neighbours | {src})
        )


def test_suggestions_are_deterministic_under_id_shift(spark):
    rng = random.Random(1)
    edges = [(src, dst) for dst in range(40) for src in rng.sample(range(40), dst)]
    shifted_edges = [(src + 1000, dst + 1000) for src, dst in edges]
    original, shifted = (
        collect_sorted(suggest_links(make_edges_df(spark, e), 3))
        for e in (edges, shifted_edges)
    )
    assert [
        (src + 1000, dst + 1000, position) for src, dst, position in original
    ] == shifted
