"""Rank inflow and outflow metrics for a given ``(id, rank)`` vector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import total
from linkrank.operators.graph import (
    degrees,
    link_counts,
    neighbours,
    out_degrees,
    with_copies,
)
from linkrank.operators.lineage import materialize
from linkrank.operators.ordering import (
    order_by_score_desc,
    top_per_group,
    with_positions,
)
from linkrank.operators.skew import lookup_join, lookup_endpoint
from linkrank.operators.steps import edge_shares, sum_inbound
from linkrank.settings import DEFAULTS


def mass_balance(
    edges: DataFrame, ranks: DataFrame, damping: float = DEFAULTS.damping
) -> DataFrame:
    """Return a one-row breakdown of rank mass, including how much the next iteration would leak."""
    is_vertex = F.col("out_degree").isNotNull()
    masses = (
        degrees(edges)
        .join(ranks, "id", "full")
        .agg(
            F.count_if(is_vertex).alias("vertex_count"),
            total("rank", is_vertex).alias("mass"),
            total("rank", F.col("out_degree") == 0).alias("dangling_mass"),
            total("rank", ~is_vertex).alias("stale_mass"),
        )
    )
    retained_mass = (1 - damping) + damping * (F.col("mass") - F.col("dangling_mass"))
    damped_mass = F.when(F.col("vertex_count") > 0, retained_mass).otherwise(0.0)
    return masses.withColumns({"damped_mass": damped_mass, "leaked": 1 - damped_mass})


def top_backlinks(edges: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return each target's top ``k`` contributions as ``(dst, position, src, share, fraction)``."""
    sources = out_degrees(edges).join(ranks, "id")
    contributions = lookup_endpoint(
        link_counts(edges), sources, "src", keys_like=edges
    ).selectExpr("src", "dst", "src_rank * (copies / src_out_degree) AS share")
    return (
        top_per_group(contributions, "dst", order_by_score_desc("share", "src"), k)
        .join(sum_inbound(contributions).withColumnRenamed("id", "dst"), "dst")
        .selectExpr(
            "dst", "position", "src", "share", "try_divide(share, inbound) AS fraction"
        )
    )


def mutual_inflow(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return how much of each target's inbound rank comes from reciprocal links."""
    links = neighbours(edges).filter("forward > 0")
    contribution = F.col("src_share") * F.col("forward")
    is_mutual = F.col("backward") > 0
    return (
        lookup_endpoint(
            links, edge_shares(edges, ranks), "src", "left", keys_like=edges
        )
        .groupBy(F.col("dst").alias("id"))
        .agg(
            total(contribution).alias("inbound"),
            total(contribution, is_mutual).alias("mutual_inbound"),
            F.count_if(is_mutual).alias("mutual_sources"),
        )
        .withColumn("mutual_share", F.try_divide("mutual_inbound", "inbound"))
    )


def flow_between_sites(
    edges: DataFrame, ranks: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return ``(src_site, dst_site, edge_count, flow, inflow_share)`` for ``(id, site_id)``."""
    sources = sites.join(edge_shares(edges, ranks), "id", "left")
    with_source = lookup_endpoint(with_copies(edges), sources, "src")
    flows = materialize(
        lookup_endpoint(with_source, sites, "dst", keys_like=edges)
        .groupBy(
            F.col("src_site_id").alias("src_site"),
            F.col("dst_site_id").alias("dst_site"),
        )
        .agg(
            F.sum("copies").alias("edge_count"),
            total(F.col("src_share") * F.col("copies")).alias("flow"),
        )
    )
    inflows = flows.groupBy("dst_site").agg(F.sum("flow").alias("inflow"))
    return lookup_join(flows, inflows, "dst_site").select(
        *flows.columns, F.try_divide("flow", "inflow").alias("inflow_share")
    )


def unknown_targets(edges: DataFrame, ranks: DataFrame, known: DataFrame) -> DataFrame:
    """Return ``(position, id, in_degree, inbound)`` for unknown targets, highest inbound first."""
    unmatched_edges = lookup_endpoint(
        with_copies(edges), known.select("id"), "dst", "anti"
    )
    target_stats = (
        lookup_endpoint(
            unmatched_edges, edge_shares(edges, ranks), "src", "left", keys_like=edges
        )
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.sum("copies").alias("in_degree"),
            total(F.col("src_share") * F.col("copies")).alias("inbound"),
        )
    )
    return with_positions(target_stats, order_by_score_desc("inbound")).select(
        "position", *target_stats.columns
    )
