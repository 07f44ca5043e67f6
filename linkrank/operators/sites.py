"""Site-level graph views. ``sites`` has one ``(id, site_id)`` row per page with a known site."""

from pyspark.sql import DataFrame

from linkrank.operators.graph import link_counts, with_copies
from linkrank.operators.skew import lookup_endpoints


def inter_site_links(edges: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate page edges into site-to-site edges, excluding edges within a site."""
    cross_site = lookup_endpoints(with_copies(edges), sites).filter(
        "src_site_id != dst_site_id"
    )
    return link_counts(
        cross_site.selectExpr("src_site_id AS src", "dst_site_id AS dst", "copies")
    )


def intra_site_links(edges: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the edges whose endpoints belong to the same site."""
    return (
        lookup_endpoints(edges, sites)
        .filter("src_site_id = dst_site_id")
        .select(*edges.columns)
    )
