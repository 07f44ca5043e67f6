"""Tests for rank origin tracing, forcing the large-graph code path on small graphs."""

import random
from unittest import mock

import pytest

from linkrank.operators import heavy_paths
from linkrank.operators.origins import rank_origins
from tests import brute_force
from tests.support import make_edges_df, tiled
from tests.test_tracing import assert_origins


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_finds_origins_contributing_through_many_low_weight_paths(
    spark, monkeypatch, id_type
):
    rng = random.Random(0)
    edges = [
        edge
        for intermediate in range(100, 200)
        for edge in ((1, intermediate), (intermediate, 2))
    ]
    edges += [(0, 1), (3, 3), (3, 3), (4, 3)]
    edges += [(rng.randrange(10, 40), rng.randrange(10, 60)) for _ in range(200)]
    if id_type == "string":
        edges = [(f"p{src}", f"p{dst}") for src, dst in edges]
    monkeypatch.setattr(heavy_paths, "LIST_LINKS", 4)
    monkeypatch.setattr(heavy_paths, "PUSHES_PER_JOB", 1000)
    settings = {"min_share": 0.0035, "max_error": 0.001, "damping": 0.4}
    audit_patch = mock.patch.object(
        heavy_paths, "_audited", side_effect=heavy_paths._audited
    )
    with tiled(block_bytes=4096), audit_patch as audit_spy:
        actual = rank_origins(
            make_edges_df(spark, edges, id_type), **settings
        ).collect()
    assert audit_spy.call_count > 1
    assert_origins(actual, edges, brute_force.vertices(edges), **settings)
