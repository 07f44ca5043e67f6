"""Test that the bucketed graph store produces correct ranks without shuffling its links."""

import re

import pytest

from linkrank import RankSettings, StoredStateError
from linkrank.cli import main
from linkrank.plans.stored_graph import StoredGraph
from linkrank.sources.stored import VersionedTable
from tests import brute_force
from tests.crawls import EDGE_CASE_EDGES
from tests.support import collect_by_id, make_edges_df, write_lines, read_output_lines

TWO_ITERATIONS = RankSettings(0.85, iterations=2)


def reopen_store(spark, path):
    """Drop the linkrank catalog entries and reopen the store to simulate a new application."""
    for table in spark.catalog.listTables(pattern="linkrank_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return StoredGraph(spark, path)


@pytest.mark.parametrize("with_hot_source", [False, True])
def test_reopened_store_reads_bucketed_links_without_shuffle(
    spark, request, tmp_path, with_hot_source
):
    if with_hot_source:
        request.getfixturevalue("as_if_large")
    path = f"{tmp_path}/it's a graph"
    StoredGraph.write(make_edges_df(spark, EDGE_CASE_EDGES), path)
    store = reopen_store(spark, path)
    assert ("key_slice" in store.links.columns) == with_hot_source
    ranks_df = store.rank(TWO_ITERATIONS, start=store.rank(TWO_ITERATIONS))
    assert collect_by_id(ranks_df) == pytest.approx(
        brute_force.ranks(EDGE_CASE_EDGES, 4, 0.85), abs=1e-12
    )
    with store.laid_out() as (graph, routes):
        plan = (
            routes.send(graph.vertices)._jdf.queryExecution().executedPlan().toString()
        )
        assert len(list(tmp_path.glob("*/links/part-*"))) <= graph.tasks
    # Only vertex values are shuffled, and only to join with the salted keys of a hot source.
    assert (
        len(re.findall("Exchange", plan)) == with_hot_source
        and "Bucketed: true" in plan
    )


def test_partially_written_store_cannot_be_opened_or_overwritten(
    spark, tmp_path, monkeypatch
):
    edges_df = make_edges_df(spark, [(1, 2)])
    path = f"{tmp_path}/graph"
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "replace")
        StoredGraph.write(edges_df, path)
    assert not StoredGraph.exists(spark, path)
    with pytest.raises(StoredStateError):
        StoredGraph(spark, path)
    with pytest.raises(FileExistsError):
        StoredGraph.write(edges_df, path)


def test_cli_stores_urls_as_numeric_ids(spark, tmp_path):
    edges = [
        tuple(f"https://pages.example/archive/{vertex}" for vertex in edge)
        for edge in EDGE_CASE_EDGES
    ]
    source = write_lines(tmp_path / "edges", "a.txt", map(" ".join, edges))
    path = f"{tmp_path}/graph"
    assert main(["store", source, path]) == 0
    assert dict(reopen_store(spark, path).links.dtypes)["src"] == "bigint"
    assert main(["rank-stored", path, f"{tmp_path}/out_", "--iterations", "3"]) == 0
    actual = dict(line.split("\t") for line in read_output_lines(tmp_path / "out_vf"))
    assert {vertex: float(rank) for vertex, rank in actual.items()} == pytest.approx(
        brute_force.ranks(edges, 3)
    )
