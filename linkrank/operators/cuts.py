"""Cut vertices and bridges without a depth-first search (Tarjan and Vishkin, 1985).

The algorithm works with any spanning forest. Its Euler tour maps each subtree to a time interval,
so a range minimum and maximum show whether a non-tree edge leaves the subtree. If none does, the
tree edge above it is a bridge. Tree edges on a common cycle belong to one biconnected component
(*block*), and removing a vertex leaves one connected component for each block that contains it.

Most of a large graph lies in a ``solid_core``, which has no cut vertices or bridges of its own. It
is replaced by a small proxy graph, so the forest and the tour cover only the remainder.

In this module, a tree edge is identified by its child vertex.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import total
from linkrank.operators.forests import (
    build_weighted_undirected_edges,
    euler_tour,
    find_roots,
    spanning_forest,
)
from linkrank.operators.graph import explode_endpoints, vertices
from linkrank.operators.islands import assign_component_ids, weakly_connected
from linkrank.operators.layout import laid_out
from linkrank.operators.lineage import materialize, materialize_with_metrics, tidy
from linkrank.operators.sizing import small_tasks
from linkrank.operators.skew import lookup_join, lookup_endpoint, lookup_endpoints
from linkrank.operators.solid_core import solid_core
from linkrank.operators.tiles import should_use_tiles


class _OmittedVertices(NamedTuple):
    """The ``size`` omitted core vertices, attached to ``anchor`` (``deputy`` if it is removed)."""

    size: int
    anchor: object
    deputy: object


def _compute_subtree_low_high(tour: DataFrame, others: DataFrame) -> DataFrame:
    """Return ``(id, low, high)``: the min and max entry times a subtree's non-tree edges reach.

    Times are aggregated into a segment tree with aligned segments of length 1, 2, 4, ... An
    interval needs at most two per level, so the number of steps is independent of forest depth.
    """
    low_high_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    endpoints = others.selectExpr(
        "stack(2, src, dst_enters, dst, src_enters) AS (id, low)"
    )
    vertex_bounds = (
        endpoints.withColumn("high", F.col("low"))
        .groupBy("id")
        .agg(*low_high_aggs)
        .join(tour, "id")
    )
    segments = (
        vertex_bounds.selectExpr(
            "*", "explode(sequence(0, int(log2(2 * component_size)))) AS level"
        )
        .groupBy(
            F.expr(
                "struct(component, level, shiftright(enters, level) AS at) AS segment"
            )
        )
        .agg(*low_high_aggs)
    )
    query_segments = (
        tour.selectExpr(
            "*", "explode(sequence(0, int(log2(leaves - enters)))) AS level"
        )
        .selectExpr(
            "*", "-shiftright(-enters, level) start", "shiftright(leaves, level) stop"
        )
        .selectExpr("*", "stack(2, start, start, stop, stop - 1) AS (border, at)")
        .filter("start < stop AND border % 2 = 1")
        .selectExpr("id", "struct(component, level, at) AS segment")
    )
    return (
        lookup_join(query_segments, segments, "segment")
        .groupBy("id")
        .agg(*low_high_aggs)
    )


def _classify_tree_edges(tour: DataFrame, others: DataFrame) -> DataFrame:
    """Flag bridges (``is_bridge``) and edges on a cycle with their parent edge (``goes_on``)."""
    subtree_bounds = tour.join(_compute_subtree_low_high(tour, others), "id", "left")
    times = tour.select("id", "enters", "leaves")
    return lookup_endpoint(subtree_bounds, times, "parent", keys_like=tour).selectExpr(
        "id",
        "parent",
        "(leaves - enters + 1) DIV 2 AS size",
        "(low < enters OR high > leaves) IS NOT TRUE AS is_bridge",
        "(low < parent_enters OR high > parent_leaves) IS TRUE AS goes_on",
    )


def _aggregate_subtree_components(tree: DataFrame, others: DataFrame) -> DataFrame:
    """Aggregate, per vertex, the components that removing it would split off from its subtree."""
    cross_edges = others.filter(
        "src_leaves < dst_enters OR dst_leaves < src_enters"
    ).select("src", "dst")
    blocks = weakly_connected(
        materialize(cross_edges.union(tree.filter("goes_on").select("id", "parent")))
    )
    child_blocks = (
        tree.join(blocks, "id", "left")
        .groupBy(F.col("parent"), F.coalesce("component", "id"))
        .agg(
            F.sum("size").alias("size"),
            F.bool_and(~F.col("goes_on")).alias("is_piece"),
            F.count_if("is_bridge").alias("bridges"),
        )
    )
    return (
        child_blocks.filter("is_piece")
        .groupBy(F.col("parent").alias("id"))
        .agg(
            F.count("*").alias("pieces"),
            F.sum("size").alias("in_pieces"),
            F.max("size").alias("largest"),
            total("bridges").alias("bridges"),
        )
    )


@tidy
def cut_vertices(edges: DataFrame) -> DataFrame:
    """Compute how removing each vertex splits its component, ignoring direction and duplicates.

    Returns:
        ``id``; ``piece_count``, the number of components the rest of its component forms;
        ``is_cut``, whether there is more than one; ``cut_off_count``, the number of vertices
        outside the largest; ``bridge_count``, the number of incident bridges; and ``group_id``,
        the minimum id reachable without crossing a bridge.
    """
    with laid_out(edges.select("src", "dst").dropna()) as graph:
        members = solid_core(graph) if should_use_tiles(graph) else None
    anchor_rows = (
        [] if members is None else members.filter("is_core").orderBy("id").take(3)
    )
    if len(anchor_rows) < 3:
        return _find_cuts_by_euler_tour(edges)
    return _find_cuts_around_core(graph.edges, members, [row.id for row in anchor_rows])


def _find_cuts_around_core(
    edges: DataFrame, members: DataFrame, anchor_ids: list
) -> DataFrame:
    """Compute cut statistics for all vertices, given ``is_core`` and the three smallest core ids.

    Core edges are replaced by edges from the first two ``anchor_ids`` to the third and to each
    core vertex with a non-core neighbour. Like the core, this proxy graph is biconnected.
    """
    core = members.filter("is_core").select("id")
    non_core = materialize(members.filter("NOT is_core").select("id"))
    with small_tasks(edges):
        outgoing, incoming = (
            lookup_endpoint(edges, non_core, endpoint, "semi")
            for endpoint in ("src", "dst")
        )
        non_core_edges = materialize(outgoing.unionByName(incoming))
    required_ids = (
        explode_endpoints(non_core_edges)
        .select("id")
        .union(core.filter(F.col("id").isin(anchor_ids)))
        .distinct()
    )
    core, metrics = materialize_with_metrics(
        core.join(
            required_ids.withColumn("is_needed", F.lit(True)), "id", "left"
        ).fillna(False),
        F.count_if(~F.col("is_needed")).alias("omitted"),
    )
    hubs = F.array(
        *[F.lit(hub_id).cast(core.schema["id"].dataType) for hub_id in anchor_ids[:2]]
    )
    proxy_edges = (
        core.filter("is_needed").select("id", F.explode(hubs)).toDF("src", "dst")
    )
    omitted = _OmittedVertices(metrics["omitted"], *anchor_ids[:2])
    cut_stats = materialize(
        _find_cuts_by_euler_tour(non_core_edges.unionByName(proxy_edges), omitted)
    )
    core_group = cut_stats.filter(F.col("id") == omitted.anchor).select("group_id")
    interior = core.filter("NOT is_needed").crossJoin(F.broadcast(core_group))
    return cut_stats.union(
        interior.selectExpr("id", "1L", "false", "0L", "0L", "group_id")
    )


def _add_omitted_counts(
    tour: DataFrame, tree: DataFrame, omitted: _OmittedVertices
) -> tuple[DataFrame, DataFrame]:
    """Add the omitted vertices to the sizes of the component and subtrees that contain them."""
    anchor, fallback = (
        tour.filter(F.col("id") == vertex_id).first() for vertex_id in omitted[1:]
    )

    def omitted_count_if(condition: Column) -> Column:
        in_anchor_component = F.col("component") == anchor.component
        return F.when(condition & in_anchor_component, omitted.size).otherwise(0)

    entry_time = F.when(F.col("parent") == anchor.id, fallback.enters).otherwise(
        anchor.enters
    )
    tree_with_times = tree.join(
        tour.select("id", "component", "enters", "leaves"), "id"
    )
    size = F.col("size") + omitted_count_if(
        entry_time.between(F.col("enters"), F.col("leaves"))
    )
    return (
        tour.withColumn(
            "component_size", F.col("component_size") + omitted_count_if(F.lit(True))
        ),
        materialize(tree_with_times.withColumn("size", size).select(tree.columns)),
    )


def _find_cuts_by_euler_tour(
    edges: DataFrame, omitted: _OmittedVertices | None = None
) -> DataFrame:
    undirected_edges = materialize(build_weighted_undirected_edges(edges))
    tour = euler_tour(spanning_forest(undirected_edges))
    edges_with_times = lookup_endpoints(
        undirected_edges.select("src", "dst"),
        tour.select("id", "parent", "enters", "leaves"),
    )
    non_tree_edges = materialize(
        edges_with_times.filter("NOT (src_parent <=> dst OR dst_parent <=> src)")
    )
    tree = materialize(_classify_tree_edges(tour, non_tree_edges))
    if omitted:
        tour, tree = _add_omitted_counts(tour, tree, omitted)

    members = tour.join(tree.select("id", "is_bridge"), "id", "left")
    roots = find_roots(
        members.selectExpr("id", "if(NOT is_bridge, parent, id) AS next")
    )
    groups = assign_component_ids(roots.selectExpr("id", "end AS label"))
    cut_stats = (
        vertices(edges)
        .join(
            members.selectExpr("id", "component_size - 1 AS rest", "is_bridge"),
            "id",
            "left",
        )
        .join(_aggregate_subtree_components(tree, non_tree_edges), "id", "left")
        .fillna(0, ["rest", "pieces", "in_pieces", "largest", "bridges"])
        .join(groups.select("id", "component"), "id", "left")
        .withColumn("piece_count", F.expr("pieces + int(rest > in_pieces)"))
    )
    return cut_stats.selectExpr(
        "id",
        "piece_count",
        "piece_count > 1 AS is_cut",
        "rest - greatest(largest, rest - in_pieces) AS cut_off_count",
        "bridges + int(is_bridge IS TRUE) AS bridge_count",
        "coalesce(component, id) AS group_id",
    )
