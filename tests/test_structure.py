"""Test components, bow-tie regions, peeling and distances against brute-force implementations."""

import random
from functools import cache
from itertools import pairwise
from unittest.mock import patch

import pytest

from linkrank.operators import components, islands, narrowing, paths
from tests import brute_force
from tests.support import make_edges_df, collect_sorted


def hops_from_top_ranked(data_dir):
    edges = brute_force.load_edges(data_dir)
    ranks = dict(brute_force.load(data_dir, "published_ranks", "id", "rank_value"))
    ranked_vertices = [
        vertex for vertex in brute_force.vertices(edges) if vertex in ranks
    ]
    return brute_force.nearest_origin_rows(
        edges, sorted(ranked_vertices, key=lambda v: (-ranks[v], v))[:10]
    )


def with_loaded_edges(solver):
    return lambda data_dir: solver(brute_force.load_edges(data_dir))


@pytest.fixture
def impatient(monkeypatch):
    for module in (islands, narrowing, paths):
        monkeypatch.setattr(module, "PATIENCE", 6)


def test_inactive_components_are_pruned(spark, impatient, monkeypatch):
    monkeypatch.setattr(narrowing, "FEW_EDGES", 0)
    edges = [*pairwise(range(12)), *pairwise(range(100, 104))]
    origin_df = spark.range(1)
    with patch.object(
        narrowing, "laid_out", side_effect=narrowing.laid_out
    ) as layout_spy:
        assert collect_sorted(
            paths.downstream(make_edges_df(spark, edges), origin_df)
        ) == [*zip(range(12))]
    assert {row.src for row in layout_spy.call_args.args[0].collect()} == set(
        range(6, 11)
    )


def test_strongly_connected_components_of_sparse_graph_with_string_ids(spark):
    rng = random.Random(3)
    candidate_edges = [(v, v + rng.randint(-3, 4)) for v in range(60) for _ in range(2)]
    edges = [
        (f"v{src}", f"v{dst}")
        for src, dst in candidate_edges
        if src // 15 == dst // 15 or src < dst
    ]
    edges_df = make_edges_df(spark, edges, "string")
    components_df = components.flag_traps(
        edges_df, components.strongly_connected(edges_df)
    )
    assert collect_sorted(components_df) == brute_force.strong_component_rows(edges)


@pytest.mark.parametrize(
    "edges",
    [
        [
            (5, 9),
            (6, 9),
            (9, 7),
            (9, 8),
            (8, 3),
            (3, 4),
            (4, 3),
            (1, 2),
            (2, 1),
            (2, 7),
        ],
        [(3, 2), (2, 1), (1, 4), (3, 5)],
    ],
    ids=["busiest page outside two equal cores", "no cycle"],
)
def test_bow_tie_core_is_largest_component_with_min_id_tiebreak(spark, edges):
    assert collect_sorted(
        components.bow_tie(make_edges_df(spark, edges))
    ) == brute_force.bow_tie_rows(edges)
