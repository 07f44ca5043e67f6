"""Test rank attribution and betweenness centrality against exact single-machine implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from linkrank.operators.origins import rank_origins
from tests import brute_force
from tests.support import make_edges_df


def assert_origins(
    rows, edges, target_vertices, min_share=0.05, max_error=0.02, damping=0.8
):
    estimated_shares = defaultdict(dict)
    for vertex, origin, share in rows:
        estimated_shares[vertex][origin] = share
    assert sum(map(len, estimated_shares.values())) == len(rows)
    for vertex, exact_shares in brute_force.origin_shares(
        edges, target_vertices, damping
    ).items():
        assert {
            origin for origin in exact_shares if exact_shares[origin] >= min_share
        } <= estimated_shares[vertex].keys()
        for origin, estimate in estimated_shares[vertex].items():
            assert abs(estimate - exact_shares[origin]) <= max_error
            assert exact_shares[origin] >= min_share - 2 * max_error


def test_rank_origins_downstream_of_hub_and_in_spider_trap(spark):
    edges = [(leaf, 0) for leaf in range(100, 400)] + [
        *pairwise([*range(20), 17]),
        (30, 30),
    ] * 2
    settings = {"min_share": 0.01, "max_error": 0.004, "damping": 0.6}
    actual = rank_origins(make_edges_df(spark, edges), **settings).collect()
    assert_origins(actual, edges, [*range(20), 30, 100], **settings)
