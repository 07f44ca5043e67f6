"""Tests that ranking large graphs keeps shuffle and write volume low."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from linkrank import RankSettings, rank
from linkrank.operators import changes, convergence, layout, skew, tiles
from linkrank.operators.graph import reverse_edges
from linkrank.operators.iteration import get_ranks_after
from linkrank.operators.layout import laid_out
from linkrank.operators.ranking import rank_iterations
from linkrank.plans import rankings
from linkrank.sources.tables import read_crawl_edges, read_table
from linkrank.streaming import links
from tests import brute_force
from tests.crawls import EDGE_CASE_EDGES
from tests.support import (
    collect_by_id,
    make_edges_df,
    make_df,
    collect_sorted,
    list_checkpoints_and_scratch_tables,
    tiled,
)


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


@pytest.mark.parametrize(
    ("max_error", "precision"), [(1e-3, np.float32), (1e-6, np.float64)]
)
def test_refresh_sends_float32_when_error_bound_allows(spark, max_error, precision):
    edges = make_edges_df(spark, EDGE_CASE_EDGES)
    sent_dtypes = set()
    original_step = tiles.Tiles.step

    def record_sent_dtype(self, state, *args):
        sent_dtypes.add(
            tiles._deserialise_matrix(state.toArrow()["sent"][0]).dtype.type
        )
        return original_step(self, state, *args)

    with tiled(block_bytes=4096) as step_spy:
        step_spy.side_effect = record_sent_dtype
        ranks = collect_by_id(
            convergence.refresh(edges, None, max_error, 0.2, may_round=True)
        )
    expected = brute_force.ranks(EDGE_CASE_EDGES, 40, 0.2)
    assert sent_dtypes == {precision}
    assert sum(abs(ranks[page] - expected[page]) for page in expected) <= max_error
    assert sum(ranks.values()) == pytest.approx(1, abs=2e-7)


def test_stream_buckets_crawl_edges_with_one_shuffle(spark):
    crawl = make_edges_df(spark, EDGE_CASE_EDGES)
    initial_states = links._bucket_crawl_edges(crawl)
    assert count_shuffles(initial_states) == 1
    assert (
        initial_states.collect()
        == links._merge_and_bucket_states(changes.build_crawl_states(crawl)).collect()
    )


def test_tiled_convergence_avoids_join_on_id(spark):
    edges = make_edges_df(spark, EDGE_CASE_EDGES)
    with tiled(block_bytes=4096), mock.patch.object(
        convergence, "_side_by_side"
    ) as join_mock:
        last_iteration = convergence.converge(edges, tolerance=1e-2, damping=0.5)
    assert not join_mock.called
    assert (
        last_iteration.number
        == convergence.converge(edges, tolerance=1e-2, damping=0.5).number
    )


def count_grid_blocks(edges, tasks, width):
    with laid_out(edges) as graph, mock.patch.object(
        tiles, "task_count", return_value=tasks
    ):
        grid = tiles.Grid(graph, width)
    assert grid.blocks * grid.strips >= tasks
    return grid.blocks


def test_rank_and_trust_grid_uses_four_blocks_for_100_tasks(spark):
    assert (
        count_grid_blocks(make_edges_df(spark, EDGE_CASE_EDGES), tasks=100, width=2)
        == 4
    )


def test_rank_history_writes_zstd_and_cleans_up_intermediate_data(
    spark, small_crawl, tmp_path
):
    before = list_checkpoints_and_scratch_tables(spark)
    history = rankings.rank_history(spark, small_crawl, str(tmp_path / "history"))
    assert list_checkpoints_and_scratch_tables(spark) <= before
    assert {file.suffixes[-2] for file in Path(tmp_path).rglob("*.parquet")} == {
        ".zstd"
    }
    assert history.select("iteration").distinct().count() == 20


def test_tiles_init_shuffles_ids_once_for_all_strips(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PART_BYTES", 32)
    patcher = mock.patch.object(
        tiles.Grid, "by_block", autospec=True, side_effect=tiles.Grid.by_block
    )
    with laid_out(
        make_edges_df(spark, EDGE_CASE_EDGES)
    ) as graph, patcher as by_block_spy:
        assert tiles.Tiles(tiles.Grid(graph), graph.edges).grid.strips > 1
    assert by_block_spy.call_count == 1


def test_reports_are_applied_with_one_shuffle_per_side(spark, odd_crawl):
    crawl = read_crawl_edges(spark, odd_crawl)
    reports = read_table(spark, odd_crawl, "link_changes").filter(
        changes.is_valid_report()
    )
    edges = changes.apply_reports_to_crawl(crawl, reports)
    assert count_shuffles(edges) == 2
    states = changes.apply_reports(changes.build_crawl_states(crawl), reports)
    assert collect_sorted(edges) == collect_sorted(changes.live_edges(states))


def test_reversed_graph_uses_min_blocks_for_60_tasks(spark):
    assert (
        count_grid_blocks(
            reverse_edges(make_edges_df(spark, EDGE_CASE_EDGES)), tasks=60, width=1
        )
        == tiles.MIN_BLOCKS
    )


def test_rank_grid_uses_four_blocks_for_100_tasks(spark):
    assert (
        count_grid_blocks(make_edges_df(spark, EDGE_CASE_EDGES), tasks=100, width=1)
        == 4
    )


def test_links_are_read_once_for_all_strips(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PART_BYTES", 64)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with laid_out(reverse_edges(make_edges_df(spark, EDGE_CASE_EDGES))) as graph:
        links = graph.edges.mapInArrow(count_rows, graph.edges.schema)
        grid = tiles.Grid(graph)
        ones = grid.pack(graph.vertices.selectExpr("id", "1D"), tiles.PartitionState)
        state = tiles.Tiles(grid, links).step(
            ones, lambda inbox: (None, inbox.folded(1), ())
        )
        message_sums = collect_by_id(grid.unpack([state], ["arrived"]), "arrived")
    assert grid.strips > 1
    assert rows_read.value == len(EDGE_CASE_EDGES)
    assert message_sums == collect_by_id(graph.vertices, "in_degree")


def test_bundles_contain_every_link_of_their_tile(monkeypatch):
    monkeypatch.setattr(tiles, "SORTING_BYTES", 1000)
    ids = np.arange(100)
    links = pa.table(
        {"src": ids, "src_part": ids % 4, "dst_part": ids % 5, "tile": ids % 6}
    )
    bundles = pa.Table.from_batches(tiles._bundle_links(3, links.to_batches(7)))
    actual = []
    for bundle in bundles.to_pylist():
        sources = pa.ipc.open_stream(bundle["links"]).read_all()["src"].to_pylist()
        actual += [(src, bundle["block"], bundle["strip"]) for src in sources]
    assert len(bundles) == 3 * 6
    assert sorted(actual) == [(src, *divmod(src % 6, 3)) for src in range(100)]


def make_skewed_edges(spark, monkeypatch, tasks):
    """Return edges skewed to a hot target and patch task sizing to use at least `tasks` tasks."""
    edges = [(page % 97, page * page % 89 if page % 3 else 0) for page in range(1200)]
    tasks = max(tasks, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(layout, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(layout, "TARGET_TASK_ROWS", len(edges) / tasks)
    return edges


def test_step_reads_block_once_for_multiple_strips(spark, monkeypatch):
    edges = make_skewed_edges(spark, monkeypatch, tasks=12)
    with tiled(block_bytes=4096) as step_spy:
        with mock.patch.object(
            tiles, "_cogrouped", side_effect=tiles._cogrouped
        ) as cogroup_spy:
            reverse_ranks = collect_by_id(
                rank(
                    reverse_edges(make_edges_df(spark, edges)),
                    RankSettings(iterations=1),
                )
            )
    read_count = sum(
        call.args[-1] is tiles.MESSAGE_SCHEMA for call in cogroup_spy.call_args_list
    )
    assert 0 < read_count < step_spy.call_args.args[0].grid.strips
    reversed_edges = [(dst, src) for src, dst in edges]
    assert reverse_ranks == pytest.approx(
        brute_force.ranks(reversed_edges, 1), abs=1e-12
    )


def test_block_count_is_unchanged_when_graph_grows_sixfold(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    with laid_out(make_edges_df(spark, EDGE_CASE_EDGES)) as graph:
        small_grid, large_grid = (
            tiles.Grid(
                replace(
                    graph, vertex_count=5_500_000 * scale, edge_rows=60_000_000 * scale
                )
            )
            for scale in (1, 6)
        )
    assert large_grid.blocks == small_grid.blocks
    assert (
        large_grid.blocks * large_grid.strips * layout.TARGET_TASK_ROWS
        >= large_grid.graph.edge_rows
    )


def test_links_to_hot_target_are_distributed_across_strips(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 4)
    edges = make_skewed_edges(spark, monkeypatch, tasks=8)
    rows = [(*edge, 1) for edge in edges] + [(999, 0, 2), (999, 0, -2)]
    with tiled(block_bytes=4096) as step_spy:
        with laid_out(make_df(spark, rows, "src long, dst long, copies long")) as graph:
            ranks = collect_by_id(
                get_ranks_after(2, rank_iterations(graph, RankSettings()))
            )
            graph_tiles = step_spy.call_args.args[0]
            max_senders = graph_tiles._inboxes.selectExpr("max(size(places))").first()[
                0
            ]
    assert max_senders > graph_tiles.grid.blocks
    assert ranks == pytest.approx(brute_force.ranks(edges, 2), abs=1e-12)
