"""Core numbers and clustering coefficients, ignoring edge direction, duplicates and self-loops."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import unordered_pairs
from linkrank.operators.islands import weakly_connected
from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import ScratchTables, materialize, tidy
from linkrank.operators.narrowing import SearchSpec, run_to_fixpoint
from linkrank.operators.propagation import forward_routes
from linkrank.operators.sizing import small_tasks
from linkrank.operators.skew import lookup_join, lookup_endpoint, lookup_endpoints
from linkrank.operators.tiles import (
    Grid,
    Inbox,
    Tiles,
    PartitionState,
    downcast_integers,
    should_use_tiles,
    aggregate_totals,
)


def _build_undirected_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct undirected ``(src, dst)`` edges and each vertex's ``neighbour_count``."""
    with small_tasks(edges):
        pairs = materialize(
            unordered_pairs(edges).selectExpr("low AS src", "high AS dst")
        )
    endpoints = pairs.selectExpr(
        "explode(array(src, dst)) AS id", "src != dst AS is_bond"
    )
    degrees = endpoints.groupBy("id").agg(
        F.count_if("is_bond").alias("neighbour_count")
    )
    return pairs.filter("src != dst"), materialize(degrees)


def _tighten_core_bounds(messages: DataFrame) -> DataFrame:
    """Lower each ``bound`` to the largest k such that k neighbours have a bound of at least k.

    Equal bounds are counted before the shuffle, so a hub only sorts its few distinct values. A
    vertex that receives no messages from neighbours has converged and keeps its bound.
    """
    cumulative_count = (
        "sum(votes) OVER (PARTITION BY dst ORDER BY bound DESC) AS at_least"
    )
    return (
        messages.groupBy("dst", "bound")
        .agg(
            F.expr("count_if(src != dst) AS votes"),
            F.expr("bool_or(src = dst) AS is_own"),
        )
        .selectExpr("*", cumulative_count)
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.expr("max(if(is_own, bound, NULL)) AS before"),
            F.expr("nullif(max(least(bound, at_least)), 0) AS supported"),
        )
        .selectExpr(
            "id",
            "least(before, supported) bound",
            "before",
            "supported < before active",
        )
    )


def _filter_unconverged_links(links: DataFrame, state: DataFrame) -> DataFrame:
    """Keep the links to vertices whose bound can still decrease.

    A decrease from k cannot affect a bound above k, so bounds above all those just lowered are final.
    """
    max_changed_bound = state.filter("active").agg(F.max("before")).first()[0]
    return lookup_endpoint(
        links,
        state.filter(F.col("bound") <= max_changed_bound).select("id"),
        "dst",
        "semi",
    )


def _expand_bounds_per_edge(
    bounds: np.ndarray, copies: np.ndarray, _: np.ndarray
) -> np.ndarray:
    return bounds if copies.max() == 1 else np.repeat(bounds, copies)


def _tighten_tile_core_bounds(inbox: Inbox, own: np.ndarray) -> PartitionState:
    """Like ``_tighten_core_bounds``, but using a histogram with bins from each vertex's bound to 0."""
    old_bounds = own[0].astype(np.int64)
    zero_bin = np.cumsum(old_bounds + 1) - 1
    histogram = np.zeros(zero_bin[-1] + 1, np.int64)
    for vertex_idx, counts, (neighbour_bounds,) in zip(
        inbox.places, inbox.counts, inbox.values
    ):
        capped = np.minimum(neighbour_bounds, np.repeat(own[0, vertex_idx], counts))
        histogram += np.bincount(
            np.repeat(zero_bin[vertex_idx], counts) - capped, minlength=len(histogram)
        )
    cumulative_counts = np.cumsum(histogram)
    first_bin = zero_bin - old_bounds
    count_offsets = cumulative_counts[first_bin] - histogram[first_bin]
    # A bin's k is zero_bin minus its index; the vertex's bins up to it count bounds of at least k.
    has_k_neighbours = cumulative_counts + np.arange(len(histogram)) >= np.repeat(
        count_offsets + zero_bin, old_bounds + 1
    )
    bounds = downcast_integers(np.add.reduceat(has_k_neighbours, first_bin) - 1)
    return PartitionState(bounds, bounds, [np.count_nonzero(bounds < old_bounds)])


def _compute_coreness_on_tiles(graph: Layout) -> DataFrame:
    """Return the converged ``(id, bound)``, shuffling about one byte per edge per iteration."""
    grid = Grid(graph)
    tiles = Tiles(grid, graph.edges)
    # A k-core has at least k * k directed edges, which caps the initial bound.
    initial_bounds = graph.vertices.selectExpr(
        "id", f"least(out_rows, {math.isqrt(graph.edge_rows)})"
    )
    with ScratchTables() as scratch:
        state = scratch.keep(
            grid.pack(
                initial_bounds,
                lambda bounds: PartitionState(
                    downcast_integers(bounds), downcast_integers(bounds)
                ),
            )
        )
        metrics = {"fallen": True}
        while metrics["fallen"]:
            next_state = tiles.step(
                state,
                _tighten_tile_core_bounds,
                grid.kept(state),
                _expand_bounds_per_edge,
            )
            state, metrics = scratch.supersede(next_state, *aggregate_totals("fallen"))
        return materialize(grid.unpack([state], ["bound"], np.int64))


def _compute_coreness_on_rows(graph: Layout) -> DataFrame:
    initial_bounds = graph.vertices.selectExpr("id", "out_rows AS bound")
    return run_to_fixpoint(
        graph,
        initial_bounds,
        SearchSpec(forward_routes, _tighten_core_bounds, _filter_unconverged_links),
    )


def _find_degree_two_chains(
    undirected_edges: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Return ``(id, stand_in)``, mapping each vertex in a degree-2 chain to its representative."""
    degree_two_vertices = materialize(
        degrees.filter("neighbour_count = 2").select("id")
    )
    chain_edges = materialize(
        lookup_endpoints(undirected_edges, degree_two_vertices, "semi")
    )
    if chain_edges.isEmpty():
        return chain_edges.toDF("id", "stand_in")
    return weakly_connected(chain_edges).selectExpr("id", "component AS stand_in")


@tidy
def cores(edges: DataFrame) -> DataFrame:
    """Return ``(id, core_number)``: the largest k for which the vertex belongs to a k-core.

    Each vertex starts with its degree as an upper bound k and lowers it until k neighbours have a
    bound of at least k (Montresor, De Pellegrini and Miorandi, 2013), so all cores are computed at
    once. The vertices of a degree-2 chain share a core number, so each chain is contracted to one
    vertex and its length adds no iterations.
    """
    undirected_edges, degrees = _build_undirected_graph(edges)
    chains = _find_degree_two_chains(undirected_edges, degrees)
    endpoint_exprs = [
        f"coalesce({endpoint}_stand_in, {endpoint}) AS {endpoint}"
        for endpoint in ("src", "dst")
    ]
    undirected_edges = materialize(
        lookup_endpoints(undirected_edges, chains, "left")
        .selectExpr(*endpoint_exprs)
        .filter("src != dst")
    )
    with laid_out(
        undirected_edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    ) as graph:
        coreness = (
            _compute_coreness_on_tiles(graph)
            if should_use_tiles(graph)
            else _compute_coreness_on_rows(graph)
        )
    vertices = degrees.join(chains, "id", "left").withColumn(
        "stand_in", F.coalesce("stand_in", "id")
    )
    bounds = materialize(coreness.selectExpr("id AS stand_in", "bound"))
    # An unmatched vertex is isolated or on an isolated cycle, so its core number is its degree.
    return lookup_join(
        vertices, bounds, "stand_in", "left", keys_like=chains
    ).selectExpr("id", "coalesce(bound, neighbour_count) AS core_number")


@tidy
def clustering(edges: DataFrame) -> DataFrame:
    """Return ``(id, neighbour_count, triangle_count, clustering)``, exact for every vertex.

    Each edge is oriented towards its higher-degree endpoint, and each triangle is found once by
    intersecting the adjacency lists of its two lower-degree vertices. No list is longer than the
    square root of twice the edge count, however large the hubs are (Schank and Wagner, 2005).
    """
    undirected_edges, degrees = _build_undirected_graph(edges)
    is_degree_ordered = "src_neighbour_count <= dst_neighbour_count"
    oriented_edges = lookup_endpoints(undirected_edges, degrees).selectExpr(
        f"if({is_degree_ordered}, src, dst) AS id",
        f"if({is_degree_ordered}, dst, src) AS dst",
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("id").agg(F.collect_list("dst").alias("above"))
    )
    candidate_edges = adjacency_lists.filter("size(above) > 1").selectExpr(
        "id AS src", "above", "explode(above) AS dst"
    )
    per_vertex_counts_expr = (
        "inline(concat(array(struct(src, size(tips)), struct(dst AS src, size(tips))),"
        " transform(tips, tip -> struct(tip AS src, 1)))) AS (id, triangles)"
    )
    triangle_counts = (
        lookup_endpoint(candidate_edges, adjacency_lists, "dst")
        .selectExpr(
            "src", "dst", "explode(array(array_intersect(above, dst_above))) AS tips"
        )
        .filter("size(tips) > 0")
        .selectExpr(per_vertex_counts_expr)
        .groupBy("id")
        .agg(F.sum("triangles").alias("triangles"))
    )
    neighbour_pairs = "double(neighbour_count) * (neighbour_count - 1) / 2"
    return degrees.join(triangle_counts, "id", "left").selectExpr(
        "id",
        "neighbour_count",
        "coalesce(triangles, 0) AS triangle_count",
        f"coalesce(triangles / ({neighbour_pairs}), 0) AS clustering",
    )
