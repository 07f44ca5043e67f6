"""Link prediction: suggest the links that a page is likely to add next.

The probability of a link from s to d is modelled as a non-negative weighted sum of three features:
a reverse link from d to s, the *focus* of that link (1 / out-degree of d), and the popularity
(in-degree) of d. Each is computed over all edges in linear time. None depends on whether the link
itself exists, so existing links serve as training labels and the highest-scoring missing links
become suggestions.

A pair without a reverse link is scored by popularity alone. Each source therefore also gets enough
of the most popular vertices as candidates that no excluded pair could outscore them.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import total
from linkrank.operators.graph import degrees
from linkrank.operators.lineage import materialize, materialize_with_metrics, tidy
from linkrank.operators.ordering import (
    order_by_score_desc,
    top_per_group,
    with_positions,
)
from linkrank.operators.sizing import small_tasks
from linkrank.operators.skew import lookup_join, lookup_endpoints
from linkrank.session import get_shuffle_partitions

FEATURE_COLUMNS = ("links_back", "focus", "popularity")
POSITIONS_PER_RANGE = 2**16
# Used for task sizing: each edge yields about three candidate rows, each three times as wide.
ROWS_PER_EDGE = 9


def _build_pair_features(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, src, dst, 1, 0, 0D, dst_in_degree,"
        " dst, src, 0, 1, 1 / src_out_degree, src_in_degree)"
        " AS (src, dst, linked, links_back, focus, popularity)",
        "dst_out_degree",
    ).filter("linked = 1 OR dst_out_degree > 0")


def _generate_popular_candidates(
    links: DataFrame, vertices: DataFrame, k: int
) -> DataFrame:
    """Pair each source with enough popular vertices to leave ``k`` new, non-self links."""
    candidate_count = F.expr(
        f"{k} + 1 + count_if(dst_position <= {k} + 1 + src_out_degree) AS needed"
    )
    num_partitions = get_shuffle_partitions(links.sparkSession)
    # High-degree sources need many positions, so distribute ranges before exploding to avoid skew.
    candidate_positions = (
        links.groupBy("src")
        .agg(candidate_count)
        .selectExpr(
            "*", f"explode(sequence(1L, needed, {POSITIONS_PER_RANGE})) AS first"
        )
        .selectExpr(
            "src", "first", f"least(first + {POSITIONS_PER_RANGE} - 1, needed) AS last"
        )
        .repartition(num_partitions, "src", "first")
        .selectExpr("src", "explode(sequence(first, last)) AS position")
    )
    ranked_vertices = vertices.selectExpr(
        "position", "id AS dst", "in_degree AS popularity"
    )
    return lookup_join(candidate_positions, ranked_vertices, "position")


def _least_squares_sums() -> list[Column]:
    return [
        total(F.expr(f"double({left}) * {right}")).alias(f"{left}_{right}")
        for left in FEATURE_COLUMNS
        for right in (*FEATURE_COLUMNS, "linked")
    ]


def _fit_least_squares(sums: dict[str, float]) -> Column:
    """Solve the normal equations and return the model's score expression."""
    gram = np.array(
        [
            [sums[f"{left}_{right}"] for right in FEATURE_COLUMNS]
            for left in FEATURE_COLUMNS
        ]
    )
    moments = np.array([sums[f"{feature}_linked"] for feature in FEATURE_COLUMNS])
    scale = np.sqrt(np.diag(gram)).clip(min=1e-12)
    weights = np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale)[0] / scale
    return sum(
        F.col(name) * max(float(weight), 0.0)
        for name, weight in zip(FEATURE_COLUMNS, weights)
    )


@tidy
def _compute_suggestions(edges: DataFrame, k: int) -> DataFrame:
    distinct_edges = materialize(edges.select("src", "dst").distinct())
    vertices = with_positions(
        degrees(distinct_edges).select("id", "in_degree", "out_degree"),
        order_by_score_desc("in_degree"),
    )
    vertices = materialize(vertices)
    links = materialize(lookup_endpoints(distinct_edges, vertices))
    popular_candidates = _generate_popular_candidates(links, vertices, k)
    pair_features = _build_pair_features(links).unionByName(
        popular_candidates, allowMissingColumns=True
    )
    candidates, sums = materialize_with_metrics(
        pair_features.filter("src != dst")
        # Each pair has at most three rows, so map-side aggregation would only cause spills.
        .repartition("src", "dst")
        .groupBy("src", "dst")
        .agg(
            *[total(name).alias(name) for name in ("linked", "links_back", "focus")],
            F.max("popularity").alias("popularity"),
        ),
        *_least_squares_sums(),
    )
    sort_order = [
        _fit_least_squares(sums).desc(),
        *order_by_score_desc("popularity", "dst"),
    ]
    top_candidates = top_per_group(
        candidates.filter("linked = 0"), "src", sort_order, k
    )
    return top_candidates.select("src", "dst", "position")


def suggest_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(src, dst, position)`` for each source's top ``k`` new, non-self links."""
    with small_tasks(edges, ROWS_PER_EDGE):
        return _compute_suggestions(edges, k)
