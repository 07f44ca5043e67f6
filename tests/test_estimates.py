"""Tests that approximate queries stay within their error bounds."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from linkrank.operators.closeness import harmonic_centrality
from linkrank.operators.convergence import error_bounds, preview_top
from linkrank.operators.sketches import find_heavy_hitters
from linkrank.operators.walks import related_vertices
from linkrank.sources.tables import read_crawl_edges, read_table
from tests import brute_force
from tests.support import collect_by_id, make_edges_df, make_df, collect_sorted


def heavy_hitter_rows(edges, min_share):
    counts = Counter(
        endpoint for edge in edges for endpoint in zip(("source", "target"), edge)
    )
    return sorted(
        (*endpoint, count)
        for endpoint, count in counts.items()
        if count >= min_share * len(edges)
    )


def test_sampled_heavy_hitters_match_exact_counts(spark, medium_crawl):
    actual = collect_sorted(
        find_heavy_hitters(read_crawl_edges(spark, medium_crawl), share=0.09)
    )
    assert actual and actual == heavy_hitter_rows(
        brute_force.load_edges(medium_crawl), 0.09
    )


def test_random_walks_run_to_termination(spark):
    ring = [*pairwise(range(60)), (59, 0)]
    result = related_vertices(make_edges_df(spark, ring), spark.range(1), min_score=0.0)
    scores = collect_by_id(result, "score_estimate")
    assert [scores[hops] for hops in range(1, 23)] == pytest.approx(
        [0.2 * 0.8**hops for hops in range(1, 23)], rel=0.02
    )


def test_preview_stops_early_when_possible(spark, small_crawl):
    _, top_id, estimate = preview_top(read_crawl_edges(spark, small_crawl), k=1).first()
    edges = brute_force.load_edges(small_crawl)
    early_ranks = [
        brute_force.ranks(edges, iterations)[top_id] for iterations in range(8, 18, 2)
    ]
    assert pytest.approx(estimate, rel=1e-12) in early_ranks


def test_preview_waits_for_rank_to_propagate_along_long_paths(spark):
    edges = [(hub, hub) for hub in range(251)]
    edges += [(1000 + leaf, 1 + leaf // 20) for leaf in range(5000)]
    for head in range(10_000, 14_000, 1000):
        edges += pairwise([*range(head, head + 8), 0])
        edges += [(head + 100 + leaf, head) for leaf in range(90)]
    true_ranks = brute_force.ranks(edges)
    assert len(edges) == 5643 and max(true_ranks, key=true_ranks.get) == 0
    top_row = collect_sorted(preview_top(make_edges_df(spark, edges)))[0]
    assert top_row == (1, 0, pytest.approx(true_ranks[0], rel=0.2))


@pytest.mark.parametrize(
    "published",
    [{0: 0.9, 5000: 0.1}, {-1: 0.5, -2: 3.0}, dict.fromkeys(range(100), 0.01)],
    ids=["mostly missing", "no id in common", "exact"],
)
def test_error_bounds_use_ranks_without_normalising(spark, published):
    ring = [*pairwise(range(100)), (99, 0)]
    ranks = make_df(spark, published.items(), "id long, rank double")
    bounds = error_bounds(make_edges_df(spark, ring), ranks, iterations=2).first()
    distance = brute_force.l1_distance(brute_force.ranks(ring), published)
    assert [bounds.min_error, bounds.max_error] == pytest.approx(
        [distance] * 2, abs=1e-12
    )


def test_harmonic_centrality_counts_paths_of_any_length(spark):
    edges = [*pairwise(range(40)), (-1, -2), (-2, -1)]
    actual = collect_by_id(
        harmonic_centrality(make_edges_df(spark, edges)), "centrality_estimate"
    )
    assert actual == pytest.approx(
        brute_force.harmonic_centralities(edges, range(-2, 40))
    )
