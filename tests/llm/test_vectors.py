"""Tests for vector search and deduplication against brute-force references."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import PySparkException

from linkrank.llm.common.frames import bounded_sample
from linkrank.llm.vectors import near_duplicates, quantiser, search
from linkrank.llm.vectors.matrices import unit_rows
from linkrank.llm.vectors.near_duplicates import (
    estimate_link_recall,
    find_near_duplicate_vectors,
)
from linkrank.llm.vectors.quantiser import IndexSettings
from linkrank.llm.vectors.search import quantise_vectors, top_k_search
from tests import brute_force
from tests.llm.support import label_components, with_conflicting_columns
from tests.support import make_df, collect_sorted

INVALID_VECTORS = [None, [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(make_df(spark, rows, schema).repartition(3))


def top_k_dot_products(vectors, k):
    for query_id, query in sorted(vectors.items()):
        candidates = [
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        ]
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) <= -neg_score < 2**63 else None
            )


@pytest.mark.parametrize("spread", [1, 30, 10**5, 10**8])
def test_search_is_exact_with_ties_and_large_values(spark, spread, monkeypatch):
    monkeypatch.setattr(search, "RANGE_ROWS", 16)
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-spread, spread + 1, (300, 12)) // rng.integers(
        1, 9, (300, 12)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    corpus = make_df(spark, vectors.items(), "vec_id long, embedding array<long>")
    result = top_k_search(
        corpus, corpus, 5, skip_own_id=True, block_rows=90, shard_rows=120
    )
    assert collect_sorted(result) == list(top_k_dot_products(vectors, 5))


def test_search_handles_large_norm_vector_as_query_and_match(spark):
    rows = [(1, [0.5, 0.25]), (2, [4e7, 0.0]), (3, [0.25, 0.5])]
    corpus = quantise_vectors(make_vectors_df(spark, rows), 64)
    expected = [
        (1, 1, 2, 81_920_000_000),
        (2, 1, 1, 81_920_000_000),
        (3, 1, 2, 40_960_000_000),
    ]
    assert collect_sorted(top_k_search(corpus, corpus, 1, skip_own_id=True)) == expected


@pytest.mark.parametrize(
    "kind, extremes",
    [("long", [2**63 - 1, -(2**63), 2**32]), ("double", [1e30, -1e300, 1e300])],
)
@pytest.mark.parametrize("k", [2, 30])
def test_scores_overflowing_long_are_null_but_ranked_exactly(spark, kind, extremes, k):
    rows = list(enumerate([x, y] for x in [*extremes, -1, 0, 1] for y in (-1, 0, 1)))
    corpus = make_df(spark, rows, f"vec_id long, embedding array<{kind}>")
    result = top_k_search(corpus, corpus, k, skip_own_id=True, shard_rows=7)
    assert collect_sorted(result) == list(
        top_k_dot_products({n: [*map(int, row)] for n, row in rows}, k)
    )


def test_threshold_overflowing_double_still_prunes():
    postings = search.Postings(
        np.arange(2), np.array([[10**400, 0], [10**400, 1]], object)
    )
    _, ids, scores = postings.above(
        np.array([[1, 1]], object), np.array([10**400], object)
    )
    assert ids.tolist() == [1] and scores.tolist() == [10**400 + 1]


def test_quantisation_rejects_overflowing_component(spark):
    with pytest.raises(PySparkException, match="does not fit a double"):
        quantise_vectors(make_vectors_df(spark, [(1, [1e308])]), 64).collect()


def test_low_impact_posting_lists_are_read_only_for_candidates():
    postings = search.Postings(
        np.arange(3), np.array([[100, 1], [10, 2], [90, 3]], object)
    )
    postings.lists[1, 1] = None
    _, ids, scores = postings.above(np.array([[1, 1]], object), np.array([91], object))
    assert ids.tolist() == [0, 2] and scores.tolist() == [101, 93]


def test_search_prunes_more_postings_with_initial_threshold(medium_crawl):
    rows = sorted(brute_force.load(medium_crawl, "embeddings", "vec_id", "embedding"))
    matrix = np.floor(64 * np.array([vector for _, vector in rows]))
    queries = matrix[::20]
    top_scores = np.sort(queries @ matrix.T)[:, :-21:-1]

    def measure_scored_fraction(thresholds):
        shard = search.Shard(np.arange(len(matrix)), matrix, 20)
        assert (
            shard.search(queries, thresholds)[2].tolist() == top_scores.ravel().tolist()
        )
        return (
            sum(postings.scored for postings in shard.ranges)
            / len(queries)
            / matrix.size
        )

    assert (
        measure_scored_fraction(top_scores[:, -1] - 1)
        < measure_scored_fraction(np.full(len(queries), -np.inf))
        < 0.85
    )


def test_skips_range_that_cannot_exceed_threshold():
    postings = search.Postings(np.arange(2), np.array([[3.0, -1.0], [1.0, -4.0]]))
    assert (
        not len(postings.above(np.array([[1.0, -1.0]]), np.array([7.0]))[0])
        + postings.scored
    )


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [-1.0, 1.0, 9.0]),
        (1, [0.5, -0.01]),
    ]
    rows += [*enumerate([*INVALID_VECTORS, [1e30, 1.0]], 10), (None, [1.0, 1.0])]
    corpus = with_conflicting_columns(
        quantise_vectors(make_vectors_df(spark, rows), 64)
    )
    result = top_k_search(
        corpus, corpus, 20, skip_own_id=True, block_rows=1, shard_rows=1
    )
    valid_vectors = {
        1: [32, -1],
        2: [0, 0],
        3: [],
        4: [-64, 64, 576],
        14: [64 * int(1e30), 64],
    }
    assert collect_sorted(result) == list(top_k_dot_products(valid_vectors, 20))
    assert top_k_search(corpus.limit(0), corpus, 3).isEmpty()
    assert top_k_search(corpus, corpus.limit(0), 3).isEmpty()


def brute_force_clusters(matrix, labels, min_cosine):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency.sum(axis=1), label_components(
        range(len(matrix)), zip(*adjacency.nonzero())
    )


def test_recalls_pairs_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(2000, 64))
    matrix = np.concatenate([centres, centres + 0.38 * rng.normal(size=centres.shape)])
    labels = np.arange(4000) % 2
    vectors = make_vectors_df(spark, zip(range(4000), matrix.tolist(), labels.tolist()))
    result = find_near_duplicate_vectors(vectors, 0.93)
    true_degrees, _ = brute_force_clusters(matrix, labels, 0.93)
    degrees = np.array([row[1] for row in collect_sorted(result)])
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.97 * true_degrees.sum() > 1000
    assert estimate_link_recall(vectors, result, 0.93, 4000) == pytest.approx(
        degrees.sum() / true_degrees.sum()
    )


def test_recalls_high_dimensional_pairs_outside_small_sample(spark):
    rng = np.random.default_rng(2)
    centres, offsets = (unit_rows(rng.normal(size=(3000, 384))) for _ in range(2))
    offsets = unit_rows(
        offsets - centres * (offsets * centres).sum(axis=1, keepdims=True)
    )
    matrix = np.concatenate([centres, 0.94 * centres + np.sqrt(1 - 0.94**2) * offsets])
    # 6,000 rows produce 77 inverted lists, so this gives 8 sample rows per list.
    settings = IndexSettings(sample_rows=616)
    # Randomise the sampled rows so the sample has no near-duplicate pairs, as with millions of rows.
    sampled_ids = [
        row.id for row in bounded_sample(spark.range(6000), "id", 616).collect()
    ]
    matrix[sampled_ids] = rng.normal(size=(616, 384))
    vectors = make_vectors_df(
        spark, [(n, vector, 0) for n, vector in enumerate(matrix.tolist())]
    )
    true_degrees, _ = brute_force_clusters(matrix, np.zeros(6000), 0.93)
    degrees = np.array(
        [
            row[1]
            for row in collect_sorted(
                find_near_duplicate_vectors(vectors, 0.93, settings)
            )
        ]
    )
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.97 * true_degrees.sum() > 4000


def make_neighbours_at_cosine(cosine, unit_vectors, offsets):
    orthogonal = unit_rows(
        offsets - unit_vectors * (offsets * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_calibrated_reach_covers_unsampled_anisotropic_pairs():
    rng = np.random.default_rng(3)
    transform = (
        np.arange(1, 385)[:, None] ** -0.5
        * np.linalg.qr(rng.normal(size=(384, 384)))[0]
    )
    matrix = unit_rows(rng.normal(size=(10_000, 384)) @ transform)
    sample, unit_vectors, offsets = np.split(matrix, [8200, 9100])
    index = quantiser.fit_quantiser(sample, 316, 0.93, IndexSettings())
    required_reaches = index.needed_reaches(
        unit_vectors, make_neighbours_at_cosine(0.94, unit_vectors, offsets)
    ).diagonal()
    assert (required_reaches <= index.reach).mean() >= 0.97


@pytest.mark.parametrize(
    ("recall", "least"), [(0.99, 0.97), (1, 1)], ids=["audited", "exact"]
)
def test_maintains_recall_when_calibration_fails(spark, monkeypatch, recall, least):
    monkeypatch.setattr(quantiser, "_sufficient_reach", lambda *_: 0.0)
    unit_vectors, offsets = map(
        unit_rows, np.random.default_rng(4).normal(size=(2, 1200, 32))
    )
    matrix = np.concatenate(
        [unit_vectors, make_neighbours_at_cosine(0.931, unit_vectors, offsets)]
    )
    vectors = make_vectors_df(
        spark, [(n, vector, 0) for n, vector in enumerate(matrix.tolist())]
    )
    true_degrees, _ = brute_force_clusters(matrix, np.zeros(2400), 0.93)
    result = find_near_duplicate_vectors(
        vectors, 0.93, IndexSettings(sample_rows=800, recall=recall)
    )
    degrees = np.array([row[1] for row in collect_sorted(result)])
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= least * true_degrees.sum()


def test_oversized_vectors_are_compared_in_full_without_padding_others(spark):
    head, tail = [1.0] + [0.0] * 15, [0.0] * 20_000
    oversized = [
        head + tail + [0.1],
        head + tail + [9.0],
        head + tail + [9.5],
        head + tail + [-9.0],
    ]
    rows = [(n, [float(n), 1e3], 1) for n in range(10, 600)]
    vectors = make_vectors_df(
        spark, [*rows, *((n, v, 0) for n, v in enumerate([head, *oversized]))]
    )
    with patch.object(
        near_duplicates, "fit_quantiser", wraps=quantiser.fit_quantiser
    ) as fit_spy:
        actual = collect_sorted(find_near_duplicate_vectors(vectors, 0.93))
    assert [row[1:3] for row in actual[:5]] == [(1, 0), (1, 0), (1, 2), (1, 2), (0, 4)]
    assert fit_spy.call_args.args[0].shape[1] == 16


def test_counts_all_links_in_dense_cluster_with_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE_ROWS", 40)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 20))
    labels = (np.arange(900) % 10 == 0).astype(int)
    matrix[:300] = matrix[0] + 0.05 * rng.normal(size=(300, 20))
    matrix[300:600] = matrix[7]
    vectors = make_vectors_df(spark, zip(range(900), matrix.tolist(), labels.tolist()))
    true_degrees, roots = brute_force_clusters(matrix, labels, 0.93)
    expected = [(n, true_degrees[n], roots[n], roots[n] == n) for n in range(900)]
    assert collect_sorted(find_near_duplicate_vectors(vectors, 0.93)) == expected


def test_invalid_vectors_form_singleton_clusters(spark):
    unmatched = [(vector, 1) for vector in [*INVALID_VECTORS, [], [0.0, 0.0]] * 2] + [
        ([1.0], None)
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate([*unmatched, ([1.0], 2)], 10)]
    parallel = [
        (1, [1e300], 1),
        (2, [1e-300, 0.0, 0.0], 1),
        (3, [2.0, 0.1], 1),
        (3, [2.0, 0.1], 1),
    ]
    result = find_near_duplicate_vectors(
        make_vectors_df(spark, [*rows, *parallel, (None, [1.0], 1)]), 0.93
    )
    singletons = [(row[0], 0, row[0], True) for row in rows]
    assert collect_sorted(result) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, []), 0.93).isEmpty()
