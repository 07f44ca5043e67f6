"""Tests for persisted job output, recovery after interruption and idempotent reruns."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from linkrank import (
    BadInputError,
    RankSettings,
    StoredStateError,
    parse_edges,
    read_state,
)
from linkrank.plans import rankings, upkeep, upkeep_sql
from linkrank.plans.restartable import iteration_part, rank_with_checkpoints
from linkrank.sources import snapshots
from linkrank.sources.stored import PartitionedTable, VersionedTable
from linkrank.sources.tables import read_table
from tests import brute_force
from tests.crawls import MONDAY, EDGE_CASE_EDGES, feed_row, write_crawl
from tests.support import (
    assert_same_rows,
    collect_by_id,
    make_edges_df,
    make_df,
    collect_sorted,
    run_sql,
    read_versioned_table,
)

FOUR_ITERATIONS = RankSettings(iterations=4)


def count_versions(table_dir):
    return {
        partition.name: len(list(partition.iterdir()))
        for partition in table_dir.iterdir()
    }


@contextmanager
def recorded_saves(stop_at=None):
    saved_partitions = []
    original_replace = VersionedTable.replace

    def replace_spy(table, df):
        partition = table.path.rpartition("/")[2]
        if partition == stop_at:
            raise InterruptedError
        saved_partitions.append(partition)
        return original_replace(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "replace", replace_spy)
        yield saved_partitions


def test_interrupted_run_resumes_from_last_complete_checkpoint(
    spark, tmp_path, monkeypatch
):
    edges_df = make_edges_df(spark, EDGE_CASE_EDGES)
    store = PartitionedTable(spark, str(tmp_path))
    original_replace = VersionedTable.replace

    def fail_during_third_checkpoint(table, df):
        if table.path.endswith(iteration_part(3)):
            no_marker_options = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
            }
            df.limit(5).write.options(**no_marker_options).parquet(table.next_folder())
            raise InterruptedError
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", fail_during_third_checkpoint)
        rank_with_checkpoints(edges_df, store, FOUR_ITERATIONS)

    assert count_versions(tmp_path) == {
        "parameters": 1,
        iteration_part(2): 1,
        iteration_part(3): 1,
    }
    with recorded_saves() as saved_partitions:
        run = rank_with_checkpoints(edges_df, store, FOUR_ITERATIONS)
    assert run.resumed_after == 2 and saved_partitions == [
        iteration_part(3),
        iteration_part(4),
        "final",
    ]
    assert collect_by_id(run.ranks) == pytest.approx(
        brute_force.ranks(EDGE_CASE_EDGES, 4), abs=1e-12
    )
    # The resumed run must not delete checkpoints written by the interrupted attempt.
    version_counts = count_versions(tmp_path)
    assert version_counts == {
        "parameters": 1,
        iteration_part(2): 1,
        iteration_part(3): 1,
        "final": 1,
    }

    assert collect_by_id(
        rank_with_checkpoints(edges_df, store, FOUR_ITERATIONS).ranks
    ) == collect_by_id(run.ranks)
    assert count_versions(tmp_path) == version_counts


def test_long_ids_are_encoded_once_and_checkpointed_as_integers(spark, tmp_path):
    url_edges = [
        tuple(f"https://pages.example/news/{vertex}" for vertex in edge)
        for edge in EDGE_CASE_EDGES
    ]
    edges_df = make_edges_df(spark, url_edges, "string")
    store = PartitionedTable(spark, str(tmp_path))
    with recorded_saves(stop_at=iteration_part(4)) as initial_saves, pytest.raises(
        InterruptedError
    ):
        rank_with_checkpoints(edges_df, store, FOUR_ITERATIONS)
    assert initial_saves[:3] == ["parameters", "dictionary", "numbered-edges"]
    assert count_versions(tmp_path).keys() == {*initial_saves[:3], iteration_part(3)}
    assert (
        dict(read_versioned_table(spark, tmp_path / iteration_part(3)).dtypes)["id"]
        == "bigint"
    )
    with recorded_saves() as resumed_saves:
        run = rank_with_checkpoints(edges_df, store, FOUR_ITERATIONS)
    assert resumed_saves == [iteration_part(4), "final"]
    assert collect_by_id(run.ranks) == pytest.approx(
        brute_force.ranks(url_edges, 4), abs=1e-12
    )


def test_typed_snapshot_splits_adjacency_lists_and_matches_text_snapshot(
    spark, odd_crawl, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "LINKS_PER_ROW", 5)
    upkeep.write_snapshot(spark, odd_crawl, str(tmp_path))
    typed_df = read_state(spark, f"{tmp_path}/typed")
    text_df = read_state(spark, f"{tmp_path}/text", "text")
    link_chunks = [row.links for row in typed_df.filter("id = 1").collect()]
    assert sorted(sum(link_chunks, [])) == sorted(
        dst for src, dst in EDGE_CASE_EDGES if src == 1
    )
    assert max(map(len, link_chunks)) <= 10 and snapshots.state_checksums_match(
        typed_df, text_df
    )
    for overrides in (
        {"links": F.array_distinct("links")},
        {"rank": F.col("rank") * 2},
    ):
        assert not snapshots.state_checksums_match(
            typed_df.withColumns(overrides), text_df
        )


def test_link_history_supports_point_in_time_queries(spark, tmp_path):
    rng = random.Random(0)
    event_hours = enumerate(rng.randrange(40) / 4 for _ in range(200))
    feed = [
        feed_row(n, 1, rng.choice([2, 2, 99]), rng.randrange(3), hour)
        for n, hour in event_hours
    ]
    raw_feed = [*feed, *feed[:9], feed_row(999, None, 2, 1, 0)]
    crawl = write_crawl(tmp_path, link_edges=EDGE_CASE_EDGES, link_changes=raw_feed)
    history_df = upkeep.link_history(spark, crawl, f"{tmp_path}/history")
    assert_same_rows(history_df.toArrow(), run_sql(crawl, upkeep_sql.LINK_HISTORY))
    assert read_versioned_table(spark, tmp_path / "history/quarantine").count() == 1
    for hours in (-1, 0, 3.25, 3.3, 99):
        as_of, edge_counts = MONDAY + timedelta(hours=hours), Counter(EDGE_CASE_EDGES)
        for _, src, dst, count, seen_at, _ in sorted(
            feed, key=lambda row: (row[4], row[0])
        ):
            if seen_at <= as_of:
                edge_counts[src, dst] = count
        expected = sorted(
            (*edge, count) for edge, count in edge_counts.items() if count
        )
        assert (
            collect_sorted(upkeep.graph_as_of(spark, f"{tmp_path}/history", as_of))
            == expected
        )


def test_rejects_checkpoints_from_different_input_or_settings(spark, tmp_path):
    store = PartitionedTable(spark, str(tmp_path))
    settings = RankSettings(iterations=1)
    rank_with_checkpoints(make_edges_df(spark, [(1, 2)]), store, settings)
    with pytest.raises(StoredStateError):
        rank_with_checkpoints(make_edges_df(spark, [(2, 1)]), store, settings)
    with pytest.raises(StoredStateError):
        rank_with_checkpoints(
            make_edges_df(spark, [(1, 2)]), store, RankSettings(0.85, 1)
        )


def test_rank_edge_table_writes_ranks_and_quarantines_null_rows(
    spark, odd_crawl, tmp_path
):
    with pytest.raises(BadInputError):
        rankings.rank_edge_table(spark, odd_crawl, str(tmp_path), strict=True)
    ranks_df = rankings.rank_edge_table(
        spark, odd_crawl, str(tmp_path), RankSettings(iterations=1)
    )
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/ranks")) == collect_by_id(
        ranks_df
    )
    assert read_versioned_table(spark, tmp_path / "quarantine").count() == 4


def test_rank_history_is_partitioned_by_iteration(spark, odd_crawl, tmp_path):
    rankings.rank_history(spark, odd_crawl, f"{tmp_path}/history")
    iteration_df = spark.read.parquet(f"{tmp_path}/history/iteration=7")
    assert collect_by_id(iteration_df) == pytest.approx(
        brute_force.ranks(EDGE_CASE_EDGES, 7), abs=1e-12
    )


def test_rerunning_a_week_overwrites_only_its_partition(spark, odd_crawl, tmp_path):
    initial_rows = collect_sorted(
        rankings.weekly_rank_series(spark, odd_crawl, str(tmp_path))
    )
    second_week = [date(2025, 3, 10)]
    rerun_rows = collect_sorted(
        rankings.weekly_rank_series(spark, odd_crawl, str(tmp_path), second_week)
    )
    assert count_versions(tmp_path) == {
        "2025-03-03": 1,
        "2025-03-10": 2,
        "2025-03-24": 1,
    }
    assert [row[:2] for row in rerun_rows] == [row[:2] for row in initial_rows]
    assert [row[2] for row in rerun_rows] == pytest.approx(
        [row[2] for row in initial_rows], abs=1e-12
    )


def test_merge_is_idempotent_and_ignores_stale_changes(spark, odd_crawl, tmp_path):
    output_dir = f"{tmp_path}/merged"
    merged = collect_sorted(upkeep.merge_link_changes(spark, odd_crawl, output_dir))
    quarantined_df = read_versioned_table(spark, f"{output_dir}/quarantine")
    assert sorted(row.change_id for row in quarantined_df.collect()) == [
        11,
        12,
        13,
        14,
        15,
    ]
    assert (
        collect_sorted(upkeep.merge_link_changes(spark, odd_crawl, output_dir))
        == merged
    )
    stale_crawl = write_crawl(tmp_path, link_changes=[feed_row(999, 60, 60, 5, 1)])
    assert (
        collect_sorted(upkeep.merge_link_changes(spark, stale_crawl, output_dir))
        == merged
    )


def test_only_ranks_that_sum_to_one_are_published(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, [(1, 0.5), (2, 0.5)], "id long, rank_value double"))
    with pytest.raises(StoredStateError):
        upkeep.publish_ranks(table, make_df(spark, [(1, 0.5)], "id long, rank double"))
    new_ranks_df = make_df(spark, [(2, 0.5), (3, 0.5)], "id long, rank double")
    initial_actions, rerun_actions = (
        collect_by_id(upkeep.publish_ranks(table, new_ranks_df), "action")
        for _ in range(2)
    )
    assert initial_actions == {1: "delete", 2: "update", 3: "insert"}
    assert rerun_actions == {2: "update", 3: "update"}
    assert collect_sorted(table.read()) == collect_sorted(new_ranks_df)


def test_vertex_id_encoding_round_trips(spark, small_crawl, tmp_path, as_if_large):
    dictionary_df = upkeep.encode_vertex_ids(spark, small_crawl, str(tmp_path))
    original_ids = {row.vertex_no: row.id for row in dictionary_df.collect()}
    encoded = spark.read.parquet(f"{tmp_path}/edges").collect()
    parsed = collect_sorted(parse_edges(read_table(spark, small_crawl, "edge_lines")))
    assert (
        sorted((original_ids[src], original_ids[dst]) for src, dst in encoded) == parsed
    )


@pytest.mark.parametrize("crawl", ["small_crawl", "odd_crawl"])
def test_refreshed_ranks_approximate_full_recomputation(spark, request, crawl):
    data_dir = request.getfixturevalue(crawl)
    ranks = collect_by_id(upkeep.refresh_ranks_after_changes(spark, data_dir))
    expected_ranks = brute_force.ranks(brute_force.load_updated_edges(data_dir), 200)
    assert brute_force.distance(ranks, expected_ranks) <= 1e-3
    assert min(ranks.values()) > 0
    assert sum(ranks.values()) == pytest.approx(1)
