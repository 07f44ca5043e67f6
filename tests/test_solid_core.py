"""Test the large-graph cut vertex algorithm, whose Euler tour skips the core, on small graphs."""

import random
from itertools import combinations, pairwise
from unittest import mock

import pytest

from linkrank.operators import cuts
from tests import brute_force
from tests.support import make_edges_df, collect_sorted, tiled


@pytest.mark.parametrize(
    "least", [1, 900], ids=["root outside the core", "root inside it"]
)
def test_euler_tour_excludes_core_of_dense_graph(spark, as_if_large, least):
    rng = random.Random(least)
    edges = [
        (page, rng.randrange(10, 130)) for page in range(10, 130) for _ in range(4)
    ]
    edges += [
        *pairwise([10, 200, least]),
        (11, 201),
        (201, 11),
        (11, 201),
        (50, 202),
        (202, 202),
    ]
    edges += [
        *combinations([60, 210, 211, 212], 2),
        *pairwise([12, 220, least + 1, 12]),
    ]
    edges += [*pairwise([70, 230, 231, 232, 71]), (300, 301), (301, 302), (400, 400)]
    forest_sizes = []
    original_euler_tour = cuts.euler_tour

    def euler_tour_spy(forest):
        forest_sizes.append(forest.members.count())
        return original_euler_tour(forest)

    with tiled(block_bytes=1024), mock.patch.object(cuts, "euler_tour", euler_tour_spy):
        assert collect_sorted(
            cuts.cut_vertices(make_edges_df(spark, edges))
        ) == brute_force.cut_rows(edges)
    assert forest_sizes[0] < 30


def test_finds_cut_vertices_in_tree_without_core(spark):
    edges = [("hub", "a"), ("a", "hub"), ("hub", "b"), ("a", "c"), ("hub", "d")]
    with tiled():
        actual = collect_sorted(
            cuts.cut_vertices(make_edges_df(spark, edges, "string"))
        )
    assert actual == brute_force.cut_rows(edges)
