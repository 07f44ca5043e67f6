"""Data quality and analytics reports for a crawl and its published ranks."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import flows, profile, standings
from linkrank.operators.cocitation import cocited_pairs
from linkrank.operators.convergence import error_bounds
from linkrank.operators.correlation import correlations
from linkrank.operators.graph import out_degrees, reverse_edges
from linkrank.operators.lineage import materialize
from linkrank.operators.ranking import rank
from linkrank.operators.sizing import small_tasks
from linkrank.sources.edge_list import audit_edge_lines
from linkrank.sources.snapshots import audit_state_lines
from linkrank.sources.tables import (
    read_crawl_edges,
    read_page_sites,
    published_ranks,
    read_table,
)


def audit_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each edge-list file before a run: line counts by type and the first malformed line."""
    return audit_edge_lines(read_table(spark, data_dir, "edge_lines"))


def audit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a text snapshot before resuming: invalid lines, duplicate or missing ids, rank mass."""
    return audit_state_lines(read_table(spark, data_dir, "state_lines"))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge table before ranking: size, data quality, dangling vertices, max degrees."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    with small_tasks(raw_edges):
        return materialize(profile.summarize(raw_edges))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-degree and out-degree histograms with the share of pages at or above each degree."""
    return profile.degree_histogram(read_crawl_edges(spark, data_dir))


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published page's position, with and without tie-breaking."""
    return standings.places(published_ranks(spark, data_dir))


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total published rank held by the top 1%, 2%, etc. of pages."""
    return standings.concentration(published_ranks(spark, data_dir))


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the current graph; return the top 100 gains and top 100 losses since publication."""
    current_ranks = rank(read_crawl_edges(spark, data_dir))
    return standings.biggest_movers(
        published_ranks(spark, data_dir), current_ranks, 100
    )


def rank_degree_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson, Spearman and Kendall correlations between published rank and in-degree."""
    in_degrees = out_degrees(reverse_edges(read_crawl_edges(spark, data_dir))).toDF(
        "id", "in_degree"
    )
    pages = published_ranks(spark, data_dir).join(in_degrees, "id", "left")
    observations = pages.selectExpr("rank AS x", "coalesce(in_degree, 0) AS y")
    return correlations(observations).withColumnRenamed("count", "page_count")


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top ten backlinks by rank contribution."""
    edges = read_crawl_edges(spark, data_dir)
    return flows.top_backlinks(edges, published_ranks(spark, data_dir), 10)


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top ten pages with the site's page count and total rank."""
    pages = read_table(spark, data_dir, "web_pages").filter("site_id IS NOT NULL")
    top_pages = standings.top_ranks_per_group(
        pages.join(published_ranks(spark, data_dir), "id"), "site_id"
    )
    return top_pages.selectExpr(
        "site_id",
        "position",
        "id",
        "url",
        "rank",
        "group_size AS site_pages",
        "group_rank AS site_rank",
    )


def site_rank_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rank flow by source and destination site, including intra-site flow."""
    edges = read_crawl_edges(spark, data_dir)
    ranks = published_ranks(spark, data_dir)
    return flows.flow_between_sites(edges, ranks, read_page_sites(spark, data_dir))


def mutual_link_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's inbound rank from reciprocal links to detect link exchanges."""
    return flows.mutual_inflow(
        read_crawl_edges(spark, data_dir), published_ranks(spark, data_dir)
    )


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of related pages that are co-cited by at least five pages."""
    return cocited_pairs(read_crawl_edges(spark, data_dir), min_citers=5)


def published_rank_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound the error of the published ranks on the current graph to decide whether to rerun."""
    return error_bounds(
        read_crawl_edges(spark, data_dir), published_ranks(spark, data_dir)
    )


def crawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize link targets missing from the catalogue by their inbound rank."""
    edges = read_crawl_edges(spark, data_dir)
    ranks = published_ranks(spark, data_dir)
    return flows.unknown_targets(edges, ranks, read_table(spark, data_dir, "web_pages"))
