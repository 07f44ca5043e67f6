"""Weak components: the islands of a graph, in logarithmically many steps whatever their shape."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import materialize, tidy
from linkrank.operators.propagation import (
    ANY_LINK,
    PATIENCE,
    min_label_rule,
    spread,
    two_way_routes,
)
from linkrank.operators.skew import lookup_join, lookup_endpoints

MIN_LONG = -(2**63)


def pseudorandom_label(graph: Layout, seed: int) -> Column:
    """Give each vertex a label of its own, in an order unrelated to the ids.

    The busiest vertex gets the least, which so overtakes the others within a few steps.
    """
    busiest = F.xxhash64(F.lit(seed), F.lit(graph.busiest).cast(graph.id_type))
    hashed = F.xxhash64(F.lit(seed), "id").bitwiseXOR(busiest).bitwiseXOR(MIN_LONG)
    # On one integer the hash is a bijection; other ids need themselves to rule out collisions.
    is_integer = isinstance(graph.id_type, IntegralType)
    return hashed if is_integer else F.struct(hashed.alias("hash"), "id")


def assign_component_ids(members: DataFrame) -> DataFrame:
    """Turn ``(id, label)`` into ``(id, component, component_size)``, named by the least id."""
    names = members.groupBy("label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    # Once stored, the names have a known size, so a few reach the members where those lie.
    return lookup_join(members, materialize(names), "label").select(
        "id", "component", "component_size"
    )


def _label_weak_components(edges: DataFrame, depth: int) -> DataFrame:
    with laid_out(edges) as graph:
        own = pseudorandom_label(graph, depth).alias("label")
        start = graph.vertices.select("id", own, F.lit(True).alias("active"))
        progress = spread(
            two_way_routes(graph), start, min_label_rule({"label": ANY_LINK}), PATIENCE
        )
    labels = progress.state.select("id", "label")
    if progress.settled:
        return labels
    between = lookup_endpoints(edges, labels).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    merged = _label_weak_components(
        materialize(between.filter("src != dst").distinct()), depth + 1
    )
    roots = assign_component_ids(merged).selectExpr("id AS label", "component AS root")
    relabelled = lookup_join(labels, roots, "label", "left")
    return materialize(relabelled.selectExpr("id", "coalesce(root, label) AS label"))


@tidy
def weakly_connected(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)``, ignoring the direction of the edges.

    Labels spread for a limited number of steps, which settles a graph of small diameter. If that
    is not enough, vertices with one label are contracted and the smaller graph is solved the same
    way, so even one long path takes a logarithmic number of steps.
    """
    return assign_component_ids(_label_weak_components(edges.select("src", "dst"), 0))
