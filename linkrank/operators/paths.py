"""Directed graph traversals of unbounded depth: reachability, distances and dead-end depth."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from linkrank.functions.totals import coalesce_zero
from linkrank.operators.graph import (
    out_degrees,
    reverse_edges,
    unordered_pairs,
    with_copies,
)
from linkrank.operators.layout import Layout, LoadDirection, Routes, laid_out
from linkrank.operators.lineage import materialize, tidy
from linkrank.operators.narrowing import SearchSpec, build_label_search, run_to_fixpoint
from linkrank.operators.ordering import order_by_score_desc
from linkrank.operators.propagation import (
    ANY_LINK,
    PATIENCE,
    PropagationRule,
    forward_routes,
    min_label_rule,
    spread,
    two_way_routes,
    with_self_loops,
)
from linkrank.operators.shortcuts import forced_shortcuts
from linkrank.operators.skew import lookup_endpoint, lookup_endpoints

# A removed vertex notifies its in-neighbors, which reduce their out-degree and update their depth.
PEELING_RULE = PropagationRule(
    gathered=[
        "sum(if(src = dst, remaining, -copies)) AS remaining",
        "max(if(src = dst, remaining, NULL)) AS old_remaining",
        "max(if(src = dst, depth, depth + length)) AS depth",
    ],
    state=["remaining", "depth", "remaining <= 0 AND old_remaining > 0 AS active"],
)


def _backward_routes(graph: Layout) -> Routes:
    return graph.routes(
        with_self_loops(graph, reverse_edges(graph.edges)), LoadDirection.BACKWARD
    )


def reach(graph: Layout, pivot: object, directions: Mapping[str, str]) -> DataFrame:
    """Flag each vertex in one column per direction: true if reachable from the pivot, else null."""
    is_pivot = F.when(F.col("id") == F.lit(pivot), True)
    initial = graph.vertices.select(
        "id", *[is_pivot.alias(name) for name in (*directions, "active")]
    )
    return run_to_fixpoint(
        graph, initial, build_label_search(two_way_routes, directions)
    )


def _marked(graph: Layout, ids: DataFrame) -> DataFrame:
    """Return the initial search state with ``ids``, which must be distinct, set to ``reached``."""
    seeds = ids.selectExpr("id", "true AS reached", "true AS active")
    return graph.vertices.select("id").join(seeds, "id", "left")


def downstream(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the ``id`` of each vertex reachable from the distinct origins, origins included."""
    with laid_out(edges) as graph:
        search = build_label_search(forward_routes, {"reached": ANY_LINK})
        return (
            run_to_fixpoint(graph, _marked(graph, origins), search)
            .filter("reached")
            .select("id")
        )


@tidy
def hops_from_best(edges: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(id, hops, origin)``: each vertex's distance from the nearest top-``k`` vertex.

    Ties between equidistant origins are broken by lowest id. ``hops`` and ``origin`` are null for
    unreachable vertices.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    with laid_out(edges.selectExpr("src", "dst", "1L AS length")) as graph:
        top_ranked = (
            ranks.join(graph.vertices, "id", "semi")
            .orderBy(*order_by_score_desc())
            .limit(k)
            .collect()
        )
        origins = F.lit(sorted(row.id for row in top_ranked)).cast(
            ArrayType(graph.id_type)
        )
        # Encode each label as hops * k + origin index, so a single min() resolves both.
        index = F.nullif(F.array_position(origins, F.col("id")), F.lit(0)) - 1
        initial = graph.vertices.select(
            "id", index.alias("label"), index.isNotNull().alias("active")
        )
        search = build_label_search(
            forward_routes, {"label": ANY_LINK}, toll=f"length * {k}"
        )
        labels = run_to_fixpoint(graph, initial, search)
    return labels.select(
        "id",
        F.expr(f"int(label DIV {k}) AS hops"),
        F.get(origins, (F.col("label") % k).cast("int")).alias("origin"),
    )


def _edges_left_to_peel(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Drop peeled edges and the out-edges of vertices that can never be peeled.

    A vertex is never peeled if it can reach a cycle. The search is seeded with self-loops and
    reciprocal edges, which any large core has. It need not be exhaustive: a missed vertex just
    stays in the working set.
    """
    triplets = lookup_endpoints(edges, state.select("id", "remaining", "active"))
    unpeeled = triplets.filter(
        "src_remaining > 0 AND (dst_remaining > 0 OR dst_active)"
    )
    edges = materialize(unpeeled.select(*edges.columns))
    cycle_pairs = unordered_pairs(edges).filter(
        "low = high OR least(upward, downward) > 0"
    )
    with laid_out(edges) as graph:
        initial = _marked(graph, cycle_pairs.selectExpr("low AS id").distinct())
        result = spread(
            _backward_routes(graph),
            initial,
            min_label_rule({"reached": ANY_LINK}),
            PATIENCE,
        )
    return lookup_endpoint(
        edges, result.state.filter("reached").select("id"), "src", "anti"
    )


@tidy
def peel_dead_ends(edges: DataFrame) -> DataFrame:
    """Iteratively remove vertices that have no out-edge to a remaining vertex.

    Returns ``(id, peel_round, remaining_out_degree)``. ``peel_round`` is the round that removes the
    vertex, or null if it remains because it can reach a cycle. ``remaining_out_degree`` counts its
    edges to remaining vertices.
    """
    with laid_out(
        with_copies(edges).selectExpr("src", "dst", "copies", "1L AS length")
    ) as graph:
        initial = graph.vertices.selectExpr(
            "id", "out_degree AS remaining", "1L AS depth", "out_degree = 0 AS active"
        )
        search = SearchSpec(
            _backward_routes, PEELING_RULE, _edges_left_to_peel, forced_shortcuts
        )
        peeled = run_to_fixpoint(graph, initial, search)
    remaining_edges = lookup_endpoint(
        edges, peeled.filter("remaining > 0").select("id"), "dst", "semi"
    )
    return peeled.join(out_degrees(remaining_edges), "id", "left").select(
        "id",
        F.expr("if(remaining <= 0, int(depth), NULL) AS peel_round"),
        coalesce_zero("out_degree").alias("remaining_out_degree"),
    )
