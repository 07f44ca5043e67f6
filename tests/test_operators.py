"""Tests for the skew-handling operators against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank import sort_ranks, top_k
from linkrank.operators import ordering
from linkrank.operators.correlation import correlations
from linkrank.operators.graph import adjacency, link_counts
from linkrank.operators.ordering import (
    order_by_score_desc,
    balanced_range_sort,
    top_per_group,
    with_positions,
)
from linkrank.operators.skew import SALT_COLUMN, find_hot_keys, lookup_join
from tests import brute_force
from tests.crawls import EDGE_CASE_EDGES
from tests.support import collect_by_id, make_edges_df, make_df, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and some keys are null."""
    return spark.range(0, 900, 1, 12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 200 END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


def test_salting_splits_identical_rows_of_hot_key(skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, "key")
    assert list(hot_keys.slices) == [0]
    group_sizes = hot_keys.deal(skewed, "key").groupBy("key", SALT_COLUMN).count()
    assert group_sizes.agg(F.max("count")).first()[0] <= 100


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(150).selectExpr("id AS key", "-id AS value")
    assert collect_sorted(lookup_join(skewed, lookup_df, "key", how)) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "key", ["string(key)", "key / 7", "struct(key AS low, 'x' AS name)"]
)
def test_hot_keys_of_any_type_are_salted(spark, skewed, as_if_large, key):
    df = skewed.selectExpr(f"{key} AS key", "payload")
    lookup_df = spark.range(150).toDF("key").selectExpr(f"{key} AS key", "1 AS value")
    assert (
        find_hot_keys(df, "key").deal(df, "key").select(SALT_COLUMN).distinct().count()
        > 1
    )
    assert collect_sorted(lookup_join(df, lookup_df, "key")) == collect_sorted(
        df.join(lookup_df, "key")
    )


def test_range_sort_splits_identical_rows_across_partitions(skewed, as_if_large):
    partition_ids = (
        balanced_range_sort(skewed, ["payload"])
        .selectExpr("spark_partition_id() AS task")
        .collect()
    )
    assert max(Counter(partition_ids).values()) < 150


def test_positions_have_no_gaps_across_partitions(skewed, as_if_large):
    numbered = with_positions(skewed, [F.desc("payload")]).sort("position").collect()
    assert [row.position for row in numbered] == list(range(1, 901))
    payloads = [row.payload for row in numbered]
    assert payloads == sorted(payloads, reverse=True)


@pytest.mark.parametrize(("k", "expected"), [(0, ""), (2, "ba"), (10, "bacd")])
def test_ranks_sort_at_full_precision_with_id_tiebreak(spark, k, expected):
    rows = [("c", 0.25), ("b", 0.2500001), ("a", 0.25), ("d", 0.2499999)]
    ranks = make_df(spark, rows, "id string, rank double")
    assert [row.id for row in sort_ranks(ranks).collect()] == list("bacd")
    assert [row[:2] for row in collect_sorted(top_k(ranks, k))] == list(
        enumerate(expected, start=1)
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, "key", order_by_score_desc("payload", "key"), 3)
    assert (
        "Partial"
        in top_df._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    )


def test_adjacency_lists_of_hot_sources_are_complete_and_sorted(spark, as_if_large):
    expected = {
        src: sorted(d for s, d in EDGE_CASE_EDGES if s == src)
        for src, _ in EDGE_CASE_EDGES
    }
    edges = make_edges_df(spark, EDGE_CASE_EDGES)
    assert collect_by_id(adjacency(edges), "links") == expected
    assert collect_by_id(adjacency(link_counts(edges)), "links") == expected


def test_correlations_with_many_ties(spark, as_if_large):
    rng = np.random.default_rng(5)
    x = np.where(rng.random(600) < 1 / 3, 0.5, rng.integers(0, 200, 600) / 200)
    y = (rng.integers(0, 30, 600) * (1.2 - x)).astype(int)
    observations = make_df(spark, zip(x.tolist(), y.tolist()), "x double, y long")
    expected = (600, *brute_force.correlations(x, y))
    assert tuple(correlations(observations).first()) == pytest.approx(
        expected, abs=1e-12
    )


@pytest.mark.parametrize(
    "rows", [[(0.1, 1)], [(0.1, 1), (0.1, 2), (0.1, 3)], [(0.1, 1), (0.2, 1)]]
)
def test_correlations_with_constant_column_are_null(spark, rows):
    result = correlations(make_df(spark, rows, "x double, y long"))
    assert collect_sorted(result) == [(len(rows), None, None, None)]


@pytest.mark.parametrize("count", [0, 2, 6, 7])
def test_pagination_yields_every_row_once_in_order(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "PAGE_ROWS", 3)
    df = spark.range(count).repartition(4)
    assert [row.id for row in ordering.paginate_rows(df, "id")] == list(range(count))
