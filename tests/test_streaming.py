"""Test streaming jobs with synthetic out-of-order events, mid-batch failures and restarts."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkrank.streaming import batch_table
from linkrank.streaming.activity import DailyTopTargets, HourlyActivity, InlinkBursts
from linkrank.streaming.job import FEED_SCHEMA, read_feed_stream, read_line_stream
from linkrank.streaming.links import EdgeFiles, LinkUpserts, LiveDegrees, LiveRanks
from linkrank.streaming.returns import ReciprocalLinks
from tests import brute_force
from tests.crawls import EDGE_CASE_EDGES, EDGE_CASE_FEED, EDGE_CASE_TABLES, feed_row
from tests.support import (
    make_arrow_table,
    collect_by_id,
    make_edges_df,
    make_df,
    collect_sorted,
    list_checkpoints_and_scratch_tables,
    write_lines,
)

REPORTS = sorted({row for row in EDGE_CASE_FEED if None not in row and row[3] >= 0})
LINK_OBSERVATIONS = [
    (src, dst, seen_at)
    for _, src, dst, copies, seen_at, _ in REPORTS
    if copies and src != dst
]
HOUR = timedelta(hours=1)


def crash_before_commit(job, source):
    """Fail the job after its next micro-batch is written but before Spark commits it."""
    original_store = job.store

    def store_and_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    job.store = store_and_crash
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(source)


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Deliver the feed out of order in overlapping files, restarting the job for each file."""

    def run(job_class, *args, feed=EDGE_CASE_FEED):
        rows = random.Random(7).sample(feed, len(feed))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = read_feed_stream(spark, str(input_dir), files_per_batch=1)

        def write_batch_and_create_job(name, batch_rows):
            pq.write_table(
                make_arrow_table(batch_rows, FEED_SCHEMA), input_dir / f"{name}.parquet"
            )
            return job_class(spark, f"{tmp_path}/job", *args)

        write_batch_and_create_job("first", rows[:14]).catch_up(source)
        crash_before_commit(write_batch_and_create_job("second", rows[10:26]), source)
        job = write_batch_and_create_job("third", rows[26:] + rows[:3])
        job.catch_up(source)
        return job

    return run


def collect_utc_rows(df):
    return sorted(tuple(row.values()) for row in df.toArrow().to_pylist())


def test_edge_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/job"
    source = read_line_stream(
        spark, write_lines(input_dir, "a.txt", ["# note", "1 2", "1 2", "01 1"]), 1
    )
    assert collect_sorted(EdgeFiles(spark, output_dir).catch_up(source)) == [
        ("01", "1", 1),
        ("1", "2", 2),
    ]
    write_lines(input_dir, "b.txt", ["1\t2", "broken", "3 3"])
    crash_before_commit(EdgeFiles(spark, output_dir), source)
    write_lines(input_dir, "c.txt", ["", "x y 3 3"])
    job = EdgeFiles(spark, output_dir)
    assert collect_sorted(job.catch_up(source)) == [
        ("01", "1", 1),
        ("1", "2", 3),
        ("3", "3", 2),
    ]
    (quarantined_row,) = job.quarantine.read().collect()
    assert quarantined_row.line == "broken" and quarantined_row.file_name.endswith(
        "b.txt"
    )


def test_link_upserts(run_with_stops):
    job = run_with_stops(LinkUpserts)
    ordered_changes = sorted(REPORTS, key=lambda row: (row[4], row[0]))
    latest_by_edge = {row[1:3]: (*row[1:5], row[0]) for row in ordered_changes}
    assert collect_utc_rows(job.read()) == sorted(latest_by_edge.values())
    assert {row.change_id for row in job.quarantine.read().collect()} == {
        11,
        12,
        13,
        14,
        15,
    }


def test_live_degrees(spark, odd_crawl, run_with_stops):
    edges = brute_force.load_updated_edges(odd_crawl)
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    initial_sources = {src for src, _ in EDGE_CASE_EDGES}
    expected = [
        (
            page,
            out_degrees[page],
            in_degrees[page],
            page in initial_sources and not out_degrees[page],
        )
        for page in brute_force.vertices(
            EDGE_CASE_EDGES + [row[1:3] for row in REPORTS]
        )
    ]
    assert any(became_dangling for *_, became_dangling in expected)
    assert (
        collect_sorted(
            run_with_stops(LiveDegrees, make_edges_df(spark, EDGE_CASE_EDGES)).read()
        )
        == expected
    )


def test_live_ranks(spark, odd_crawl, run_with_stops):
    ranks = collect_by_id(
        run_with_stops(LiveRanks, make_edges_df(spark, EDGE_CASE_EDGES)).read()
    )
    expected_ranks = brute_force.ranks(brute_force.load_updated_edges(odd_crawl), 200)
    assert brute_force.distance(ranks, expected_ranks) <= 1e-3


def test_live_ranks_clean_up_temp_data_and_skip_noop_batches(
    spark, tmp_path, as_if_large
):
    job = LiveRanks(
        spark, str(tmp_path), make_edges_df(spark, EDGE_CASE_EDGES), max_error=0.5
    )
    before = list_checkpoints_and_scratch_tables(spark)
    for batch_id, target in enumerate([26, 27, 27, 27, 28]):
        batch_df = make_df(spark, [feed_row(batch_id, 1, target, 0, 1)], FEED_SCHEMA)
        job.store(job.transform(batch_df), batch_id)
        assert list_checkpoints_and_scratch_tables(spark) <= before
    assert len(list((tmp_path / "ranks").iterdir())) == 3
    remaining_edges = [
        (src, dst) for src, dst in EDGE_CASE_EDGES if dst not in (26, 27, 28)
    ]
    assert (
        brute_force.distance(
            collect_by_id(job.read()), brute_force.ranks(remaining_edges, 200)
        )
        <= 0.5
    )


def test_small_batch_prunes_scan_of_stored_links(spark, tmp_path):
    edges_df = spark.range(400_000).selectExpr("id DIV 4 AS src", "id AS dst")
    job = LiveDegrees(spark, str(tmp_path), edges_df)
    changes_df = job.links.unmerged().filter("src = 5")
    affected_df = job.touched_states(changes_df, batch_id=0)
    assert {20, 21, 22, 23} <= {row.dst for row in affected_df.collect()}
    scan = affected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_hourly_activity(run_with_stops):
    changes_by_hour = defaultdict(list)
    for _, src, _, copies, seen_at, logged_at in REPORTS:
        hour = seen_at.replace(minute=0, second=0, microsecond=0)
        changes_by_hour[hour].append((copies == 0, src, logged_at - seen_at > HOUR))
    expected = []
    for hour, changes in sorted(changes_by_hour.items()):
        removal_flags, sources, late_flags = zip(*changes)
        expected.append(
            (hour, len(changes), sum(removal_flags), len(set(sources)), sum(late_flags))
        )
    assert collect_utc_rows(run_with_stops(HourlyActivity).read()) == expected


def test_inlink_bursts(run_with_stops):
    window_sources = defaultdict(set)
    for src, dst, seen_at in LINK_OBSERVATIONS:
        latest_window_start = seen_at.replace(
            minute=seen_at.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            window_sources[latest_window_start - offset * HOUR / 4, dst].add(src)
    expected = sorted(
        (*key, len(sources))
        for key, sources in window_sources.items()
        if len(sources) >= 10
    )
    assert (
        expected and collect_utc_rows(run_with_stops(InlinkBursts).read()) == expected
    )


def test_daily_top_targets(spark, as_if_large, run_with_stops):
    ranks = dict(EDGE_CASE_TABLES["published_ranks"])
    source_ranks = defaultdict(dict)
    for src, dst, seen_at in LINK_OBSERVATIONS:
        if src in ranks:
            source_ranks[seen_at.date(), dst][src] = ranks[src]
    job = run_with_stops(
        DailyTopTargets, make_df(spark, ranks.items(), "id long, rank double")
    )
    assert collect_sorted(job.read()) == [
        (day, 1, dst, len(rank_by_source), pytest.approx(sum(rank_by_source.values())))
        for (day, dst), rank_by_source in sorted(source_ranks.items())
    ]


def test_rollups_limit_read_amplification_and_replays_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_ROLLUP", 3)
    table = batch_table.BatchTable(
        spark, str(tmp_path), batch_table.make_sum_merge("key")
    )

    def make_amount_df(amount):
        return make_df(spark, [("a", amount)], "key string, amount long")

    table.seed(make_amount_df(100))
    table.seed(make_amount_df(999))
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        table.add(batch_id, make_amount_df(batch_id))
    assert table.unmerged().count() == 2
    assert collect_sorted(table.read()) == [("a", 121)]
    assert collect_sorted(table.read(through=4)) == [("a", 110)]


def test_reciprocal_links(run_with_stops):
    rng = random.Random(1)
    reciprocal_events = [(90, 91, 5.5), (91, 90, 5.5), (92, 93, 0.9), (93, 92, 1.9)]
    reciprocal_events += [(94, 95, 0), (95, 94, 600)]
    reciprocal_events += [
        (*rng.sample([96, 97, 98], 2), rng.uniform(0, 30)) for _ in range(40)
    ]
    extra_rows = [
        feed_row(500 + n, src, dst, 1, hour)
        for n, (src, dst, hour) in enumerate(reciprocal_events)
    ]
    event_times = defaultdict(list)
    for src, dst, seen_at in LINK_OBSERVATIONS + [
        (row[1], row[2], row[4]) for row in extra_rows
    ]:
        event_times[src, dst].append(seen_at)
    expected = []
    for a, b in sorted(
        edge for edge in event_times if edge[0] < edge[1] and edge[::-1] in event_times
    ):
        gaps = [
            abs(forward_ts - reverse_ts)
            for forward_ts in event_times[a, b]
            for reverse_ts in event_times[b, a]
        ]
        reciprocated_at = max(min(event_times[a, b]), min(event_times[b, a]))
        min_gap = min(gaps)
        expected.append(
            (
                a,
                b,
                len(gaps),
                min_gap // HOUR.resolution,
                min_gap <= HOUR,
                reciprocated_at,
            )
        )
    assert (
        collect_utc_rows(
            run_with_stops(ReciprocalLinks, feed=EDGE_CASE_FEED + extra_rows).read()
        )
        == expected
    )
