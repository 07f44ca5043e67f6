"""Tests for core PageRank: known vectors, small graphs, invariants and iteration query plans."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank import BadInputError, RankSettings, converge, history, rank, refresh
from linkrank.operators import steps
from linkrank.operators.graph import link_counts, vertices
from linkrank.operators.iteration import build_transition_routes
from linkrank.operators.layout import laid_out
from linkrank.operators.lineage import checkpoint
from linkrank.plans import rankings
from linkrank.session import shared_folder
from tests import brute_force
from tests.crawls import EDGE_CASE_EDGES
from tests.support import collect_by_id, make_edges_df, make_df, collect_sorted

FIVE_PAGE_EDGES = [(1, 2), (1, 3), (2, 4), (3, 1), (3, 4), (3, 5), (5, 1), (5, 4)]

# Ranks of pages 1 to 5 after iterations 1 and 10, before and after redistributing leaked rank.
EXPECTED_DAMPED_RANKS = {
    1: [0.173333333333, 0.12, 0.12, 0.333333333333, 0.093333333333],
    10: [
        0.140490636383,
        0.117258338909,
        0.117258338909,
        0.276411443415,
        0.085306935677,
    ],
}
EXPECTED_RANKS = {
    1: [0.205333333333, 0.152, 0.152, 0.365333333333, 0.125333333333],
    10: [
        0.193145497724,
        0.169913200250,
        0.169913200250,
        0.329066304756,
        0.137961797019,
    ],
}


def close_to(expected):
    return pytest.approx(expected, abs=1e-12)


def test_history_matches_known_vectors(spark):
    rows = (
        history(make_edges_df(spark, FIVE_PAGE_EDGES), RankSettings(iterations=10))
        .sort("id")
        .collect()
    )
    assert len(rows) == 50
    for iteration in (1, 10):
        damped, ranks = zip(
            *[(row.damped, row.rank) for row in rows if row.iteration == iteration]
        )
        assert damped == close_to(EXPECTED_DAMPED_RANKS[iteration])
        assert ranks == close_to(EXPECTED_RANKS[iteration])


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([(1, 2)], [3 / 10, 7 / 10]),
        ([(1, 1)], [1]),
        ([(1, 2), (2, 3), (3, 1)], [1 / 3, 1 / 3, 1 / 3]),
        ([(1, 2), (1, 2), (1, 3)], [11 / 45, 19 / 45, 1 / 3]),
        ([(1, 2), (2, 2)], [1 / 10, 9 / 10]),
        ([(1, 4), (2, 4), (3, 4)], [1 / 10, 1 / 10, 1 / 10, 7 / 10]),
        ([(1, 2), (2, 1), (3, 4)], [3 / 10, 3 / 10, 1 / 10, 3 / 10]),
    ],
    ids=[
        "dead end",
        "one page",
        "cycle",
        "repeat",
        "self-loop",
        "no in-links",
        "islands",
    ],
)
def test_one_iteration_on_small_graphs(spark, edges, expected):
    ranks = rank(make_edges_df(spark, edges), RankSettings(iterations=1))
    assert collect_by_id(ranks) == close_to(dict(enumerate(expected, start=1)))


def test_vertex_count_override_affects_ranks_but_adds_no_rows(spark):
    ranks = collect_by_id(
        rank(make_edges_df(spark, FIVE_PAGE_EDGES), RankSettings(vertex_count=10876))
    )
    assert len(ranks) == 5
    assert sum(ranks.values()) == close_to(0.001190128382929)
    assert ranks[4] == close_to(0.000391639682130)


def test_rejects_null_edge_endpoint(spark):
    with pytest.raises(BadInputError):
        rank(make_edges_df(spark, [(1, 2), (2, None)]))


def test_zero_iterations_return_initial_ranks(spark):
    ranks = rank(make_edges_df(spark, FIVE_PAGE_EDGES), RankSettings(iterations=0))
    assert collect_by_id(ranks) == dict.fromkeys(range(1, 6), 0.2)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    edges=st.lists(
        st.tuples(*[st.sampled_from(["1", "01", "a", "A", "@,"])] * 2), min_size=1
    ),
    damping=st.sampled_from([0, 0.5, 0.85, 1]),
)
def test_ranks_sum_to_one_and_match_brute_force(spark, edges, damping):
    ranks = collect_by_id(
        rank(make_edges_df(spark, edges, "string"), RankSettings(damping, iterations=2))
    )
    assert ranks == close_to(brute_force.ranks(edges, 2, damping))
    assert sum(ranks.values()) == close_to(1)
    assert min(ranks.values()) >= (1 - damping) / len(ranks) - 1e-15


def test_doubling_edge_counts_does_not_change_ranks(spark):
    weighted_edges = link_counts(make_edges_df(spark, EDGE_CASE_EDGES * 2))
    ranks = rank(weighted_edges, RankSettings(iterations=3))
    assert collect_by_id(ranks) == close_to(brute_force.ranks(EDGE_CASE_EDGES, 3))


def test_resumed_run_matches_uninterrupted_run(spark):
    edges = make_edges_df(spark, EDGE_CASE_EDGES)
    intermediate_ranks = rank(edges, RankSettings(iterations=2))
    expected = close_to(brute_force.ranks(EDGE_CASE_EDGES, 3))
    assert (
        collect_by_id(rank(edges, RankSettings(iterations=1), start=intermediate_ranks))
        == expected
    )
    assert collect_by_id(steps.step(edges, intermediate_ranks)) == expected


def test_chained_stages_match_one_iteration(spark):
    edges = make_edges_df(spark, EDGE_CASE_EDGES)
    state = steps.build_state(edges, steps.initial_ranks(vertices(edges)))
    next_state = steps.redistribute_leaked_rank(
        steps.apply_damping(steps.spread(state))
    )
    assert collect_by_id(next_state) == close_to(brute_force.ranks(EDGE_CASE_EDGES, 1))
    assert collect_by_id(next_state, "links") == collect_by_id(state, "links")


def test_top_ten_by_iteration_matches_brute_force(spark, small_crawl):
    edges = brute_force.load_edges(small_crawl)
    rows = collect_sorted(rankings.top_ten_by_iteration(spark, small_crawl))
    expected = []
    for iteration in range(1, 21):
        top_ten = sorted(
            brute_force.ranks(edges, iteration).items(), key=lambda item: -item[1]
        )[:10]
        expected += [
            (iteration, n, v, pytest.approx(r))
            for n, (v, r) in enumerate(top_ten, start=1)
        ]
    assert rows == expected


def test_hot_source_is_split_across_partitions_without_changing_ranks(
    spark, as_if_large
):
    edges = make_edges_df(spark, EDGE_CASE_EDGES)
    with laid_out(edges) as graph:
        links = build_transition_routes(graph).links.filter("src = 1")
        assert links.selectExpr("spark_partition_id()").distinct().count() > 1
    ranks = rank(edges, RankSettings(iterations=3))
    assert collect_by_id(ranks) == close_to(brute_force.ranks(EDGE_CASE_EDGES, 3))


def test_each_step_shuffles_only_messages_and_reads_cached_links(spark):
    with laid_out(make_edges_df(spark, FIVE_PAGE_EDGES)) as graph:
        routes = build_transition_routes(graph)
        state = checkpoint(
            graph.vertices.selectExpr("id", "1D AS rank").repartition("id")
        )
        for _ in range(3):
            state = routes.send(state).groupBy("dst").sum("rank").toDF("id", "rank")
        plan = state._jdf.queryExecution().executedPlan()
        node_types, stack = [], [plan]
        while stack:
            node = stack.pop()
            node_types.append(node.getClass().getSimpleName())
            stack += [node.children().apply(i) for i in range(node.children().size())]
    assert node_types.count("ShuffleExchangeExec") == 3
    assert node_types.count("InMemoryTableScanExec") == 3
    assert not {"SortExec", "BroadcastExchangeExec"} & set(node_types)


def test_run_restores_settings_and_cleans_up_caches_and_old_checkpoints(spark):
    checkpoint_dir = Path(urlparse(shared_folder(spark)).path)
    settings_before = spark.conf.getAll
    checkpoints_before = set(checkpoint_dir.iterdir())
    rank(make_edges_df(spark, FIVE_PAGE_EDGES), RankSettings(iterations=5))
    assert spark.conf.getAll == settings_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert len(set(checkpoint_dir.iterdir()) - checkpoints_before) == 2


@pytest.mark.parametrize("tolerance", [3, 0.05, 1e-3])
def test_converge_stops_at_first_iteration_within_tolerance(spark, tolerance):
    vectors = [
        brute_force.ranks(FIVE_PAGE_EDGES, iterations) for iterations in range(20)
    ]
    deltas = map(brute_force.distance, vectors, vectors[1:])
    expected_iteration = next(
        iteration
        for iteration, delta in enumerate(deltas, start=1)
        if delta < tolerance
    )
    result = converge(make_edges_df(spark, FIVE_PAGE_EDGES), tolerance)
    assert result.number == expected_iteration
    assert collect_by_id(result.ranks) == close_to(vectors[expected_iteration])


@pytest.mark.parametrize(
    "previous",
    [[(4, 1e300), (99, 1.0)], [(1, 1.7e308), (2, 1.7e308)], [(99, 1.0)]],
    ids=["lopsided", "overflowing", "unrelated"],
)
def test_refresh_meets_error_bound_from_any_initial_ranks(spark, previous):
    initial_ranks = make_df(spark, previous, "id long, rank double")
    ranks = collect_by_id(refresh(make_edges_df(spark, FIVE_PAGE_EDGES), initial_ranks))
    assert brute_force.distance(ranks, brute_force.ranks(FIVE_PAGE_EDGES, 200)) <= 1e-3


@pytest.mark.parametrize(
    "wrong",
    [
        {"damping": 1.1},
        {"damping": float("nan")},
        {"iterations": -1},
        {"vertex_count": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        RankSettings(**wrong)
