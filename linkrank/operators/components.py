"""Strongly connected components (SCCs), rank traps and the bow-tie structure of a graph.

These searches have no depth limit: each runs until its result is exact.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.islands import assign_component_ids, pseudorandom_label
from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import materialize, materialize_with_metrics, tidy
from linkrank.operators.narrowing import build_label_search, run_to_fixpoint
from linkrank.operators.paths import reach
from linkrank.operators.propagation import (
    BACKWARD_LINK,
    FORWARD_LINK,
    ANY_LINK,
    two_way_routes,
)
from linkrank.operators.skew import lookup_join, lookup_endpoints

BOTH_DIRECTIONS = {"upstream": FORWARD_LINK, "downstream": BACKWARD_LINK}
MAY_BE_ON_CYCLE = "out_rows > 0 AND in_rows > 0"


def _propagate_bidirectional_labels(graph: Layout, phase: int) -> DataFrame:
    """Assign each vertex the minimum label among its ancestors and among its descendants."""
    if phase == 0:
        # A single label traverses each edge once and usually resolves the giant component.
        return reach(graph, graph.busiest, BOTH_DIRECTIONS)
    is_candidate = F.expr(MAY_BE_ON_CYCLE)
    initial_label = F.when(is_candidate, pseudorandom_label(graph, phase))
    initial_state = graph.vertices.select(
        "id",
        *[initial_label.alias(name) for name in BOTH_DIRECTIONS],
        is_candidate.alias("active"),
    )
    return run_to_fixpoint(
        graph, initial_state, build_label_search(two_way_routes, BOTH_DIRECTIONS)
    )


def _filter_unresolved_edges(graph: Layout, labels: DataFrame) -> DataFrame:
    unresolved_vertices = labels.filter("(upstream = downstream) IS NOT TRUE").join(
        graph.vertices.filter(MAY_BE_ON_CYCLE), "id", "semi"
    )
    return (
        lookup_endpoints(
            graph.edges.filter("src != dst"), materialize(unresolved_vertices)
        )
        .filter("src_upstream <=> dst_upstream AND src_downstream <=> dst_downstream")
        .select("src", "dst")
    )


@tidy
def strongly_connected(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` for the strongly connected components.

    Labels propagate forward and backward. A vertex that gets the same label in both directions is
    in the same component as that label's source vertex. Within any other component all vertices
    have the same pair of labels, so only edges with matching pairs enter the next phase. Random
    labels make the expected number of phases logarithmic (Fleischer, Hendrickson and Pinar, 2000).
    """
    remaining_edges = edges.select("src", "dst")
    phase_results = []
    for phase in count():
        with laid_out(remaining_edges) as graph:
            labels = _propagate_bidirectional_labels(graph, phase)
        if phase == 0:
            all_vertices = graph.vertices
        resolved_vertices = labels.filter("upstream = downstream")
        phase_results.append(
            resolved_vertices.selectExpr(
                "id", f"concat('{phase} ', string(upstream)) AS label"
            )
        )
        remaining_edges, metrics = materialize_with_metrics(
            _filter_unresolved_edges(graph, labels), F.count("*").alias("edges")
        )
        if not metrics["edges"]:
            break
    components = assign_component_ids(reduce(DataFrame.union, phase_results))
    return all_vertices.join(components, "id", "left").selectExpr(
        "id",
        "coalesce(component, id) AS component",
        "coalesce(component_size, 1) AS component_size",
    )


def flag_traps(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``is_trap``: whether the vertex's component has an internal edge and no outgoing edges."""
    components = materialize(components)
    traps = (
        lookup_endpoints(edges, components.select("id", "component"))
        .groupBy(F.col("src_component").alias("component"))
        .agg(F.expr("bool_and(src_component = dst_component) AS is_trap"))
    )
    flagged = lookup_join(components, traps, "component", "left")
    return flagged.select(*components.columns, F.expr("is_trap IS TRUE AS is_trap"))


def _classify_bow_tie_regions(graph: Layout, pivot: object) -> DataFrame:
    directions = {"reached": FORWARD_LINK, "reaches": BACKWARD_LINK, "joined": ANY_LINK}
    return reach(graph, pivot, directions).selectExpr(
        "id",
        """CASE WHEN reached AND reaches THEN 'core' WHEN reaches THEN 'in' WHEN reached THEN 'out'
                WHEN joined THEN 'tendril' ELSE 'island' END AS region""",
    )


@tidy
def bow_tie(edges: DataFrame) -> DataFrame:
    """Return ``(id, region)`` relative to the largest SCC (Broder et al., 2000).

    Regions are first computed with a high-degree vertex as the pivot. No SCC spans two regions, so
    if the pivot's SCC is larger than every other region, it is the core. Only otherwise are all
    SCCs computed, with ties in size broken by the smallest component id.
    """
    edges = edges.select("src", "dst")
    with laid_out(edges) as graph:
        regions = _classify_bow_tie_regions(graph, graph.busiest)
    region_sizes = dict(regions.groupBy("region").count().collect())
    if region_sizes.pop("core", 1) > max(region_sizes.values(), default=0):
        return regions
    largest_scc = (
        strongly_connected(edges).orderBy(F.desc("component_size"), "component").first()
    )
    with laid_out(edges) as graph:
        return _classify_bow_tie_regions(graph, largest_scc.component)
