"""Spanning forests and their Euler tours in a logarithmic number of steps, regardless of depth.

An undirected edge is a row ``(src, dst)`` with ``src < dst`` that represents all edges between the
two vertices. The ``bond`` column and ``Forest.bonds`` hold such edges.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import unordered_pairs
from linkrank.operators.islands import assign_component_ids
from linkrank.operators.lineage import (
    ScratchTables,
    materialize,
    materialize_with_metrics,
    tidy,
)
from linkrank.operators.ordering import with_positions
from linkrank.operators.skew import lookup_join, lookup_endpoint, lookup_endpoints

# Pointers followed per pointer-jumping step; the step count is logarithmic in this base.
JUMPS_PER_STEP = 3


class Forest(NamedTuple):
    """A spanning tree for each connected component.

    Attributes:
        bonds: the tree edges as ``(src, dst, strength)``.
        members: ``(id, component, component_size)`` per vertex, labelled by the tree's minimum id.
    """

    bonds: DataFrame
    members: DataFrame


def build_weighted_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return undirected edges weighted by ``strength``, the edge count in both directions."""
    pairs = unordered_pairs(edges.filter("src != dst"))
    return pairs.selectExpr(
        "low AS src", "high AS dst", "upward + downward AS strength"
    )


def find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve ``(id, next)`` pointers to their roots by pointer jumping.

    Returns ``(id, end, distance)``. Every chain must reach a root, an id that points to itself.
    """
    state = pointers.selectExpr(
        "id", "next", "bigint(id != next) AS distance", "id = next AS done"
    )
    pending_count = F.count_if(~F.col("done")).alias("open")
    with ScratchTables() as scratch:
        state, metrics = scratch.supersede(state, pending_count)
        while metrics["open"]:
            successors = state.toDF("next", "beyond", "further", "arrives")
            advanced = pending = state.filter("NOT done")
            for _ in range(JUMPS_PER_STEP - 1):
                advanced = lookup_join(
                    advanced, successors, "next", keys_like=pending
                ).selectExpr(
                    "id",
                    "beyond AS next",
                    "distance + further AS distance",
                    "arrives AS done",
                )
            state, metrics = scratch.supersede(
                advanced.union(state.filter("done")), pending_count
            )
        return materialize(state.selectExpr("id", "next AS end", "distance"))


def _select_best_links(links: DataFrame) -> DataFrame:
    """Return each vertex's highest-weight incident edge as ``(id, next, bond)``.

    In each resulting tree, exactly two vertices select each other. The one with the smaller id
    becomes the root: it points to itself and its ``bond`` is null.
    """
    candidates = links.selectExpr("stack(2, src, dst, dst, src) AS (id, next)", "bond")
    best = candidates.groupBy("id").agg(F.expr("min(struct(bond, next)) AS pick"))
    selected = best.select("id", "pick.*")
    is_root = "id < next AND count(*) OVER (PARTITION BY bond) = 2"
    return selected.withColumn("is_root", F.expr(is_root)).selectExpr(
        "id", "if(is_root, id, next) AS next", "if(is_root, NULL, bond) AS bond"
    )


def spanning_forest(undirected_edges: DataFrame) -> Forest:
    """Find the maximum spanning forest by ``strength``, breaking ties by lowest ``(src, dst)``.

    Each round of Boruvka's algorithm selects every tree's best edge and contracts the joined trees,
    at least halving their number. Parallel edges are deduplicated, so the edge set shrinks too.
    """
    links = undirected_edges.selectExpr(
        "src", "dst", "struct(-strength AS weakness, src, dst) AS bond"
    )
    selected = links.select("bond").limit(0)
    contractions = []
    metrics = {"links": True}
    while metrics["links"]:
        best_links = materialize(_select_best_links(links))
        selected = selected.union(best_links.select("bond").dropna())
        contractions.append(find_roots(best_links).selectExpr("id", "end AS label"))
        crossing_links = lookup_endpoints(links, contractions[-1]).filter(
            "src_label != dst_label"
        )
        endpoints = [
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        ]
        merged = crossing_links.groupBy(*map(F.expr, endpoints)).agg(
            F.min("bond").alias("bond")
        )
        links, metrics = materialize_with_metrics(merged, F.count("*").alias("links"))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        relabelled = lookup_join(
            contraction, labels.toDF("label", "outer"), "label", "left"
        )
        labels = materialize(
            relabelled.selectExpr("id", "coalesce(outer, label) AS label")
        )
    tree_edges = selected.selectExpr(
        "bond.src", "bond.dst", "-bond.weakness AS strength"
    )
    return Forest(tree_edges, materialize(assign_component_ids(labels)))


@tidy
def backbone(edges: DataFrame) -> DataFrame:
    """Return the edges of the maximum spanning forest as ``(id_a, id_b, strength, component)``."""
    forest = spanning_forest(materialize(build_weighted_undirected_edges(edges)))
    return lookup_endpoint(forest.bonds, forest.members, "src").selectExpr(
        "src AS id_a", "dst AS id_b", "strength", "src_component AS component"
    )


@tidy
def euler_tour(forest: Forest) -> DataFrame:
    """Compute each tree's Euler tour from its minimum id, traversing every edge once each way.

    Returns the members with their ``parent`` (null at the root), entry time (``enters``) and exit
    time (``leaves``). That interval covers the entry times of exactly the vertex's subtree, which
    has ``(leaves - enters + 1) / 2`` vertices.
    """
    symmetric_edges = forest.bonds.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    # Number each vertex's outgoing arcs consecutively without shuffling them to a single task.
    arcs = with_positions(symmetric_edges, ["src", "dst"])
    arc_ranges = arcs.groupBy(F.col("src").alias("id")).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    successors = lookup_endpoint(
        arcs, materialize(arc_ranges.join(forest.members, "id")), "src"
    ).selectExpr(
        "dst AS src",
        "src AS dst",
        """CASE WHEN position < src_last THEN position + 1
                WHEN src != src_component THEN src_first END AS next""",
    )
    # An arc's successor is the arc after its reverse. The last arc back to the root ends the tour.
    linked_arcs = materialize(
        arcs.join(successors, ["src", "dst"]).withColumnRenamed("position", "id")
    )
    ranked = linked_arcs.join(
        find_roots(linked_arcs.selectExpr("id", "coalesce(next, id) next")), "id"
    )
    visits = ranked.groupBy(F.least("src", "dst"), F.greatest("src", "dst")).agg(
        F.max_by("dst", "distance").alias("id"),
        F.max_by("src", "distance").alias("parent"),
        F.max("distance").alias("after_entering"),
        F.min("distance").alias("after_leaving"),
    )
    return forest.members.join(visits, "id", "left").selectExpr(
        *forest.members.columns,
        "parent",
        "coalesce(2 * component_size - 2 - after_entering, 0) AS enters",
        "2 * component_size - 2 - coalesce(after_leaving, -1) AS leaves",
    )
