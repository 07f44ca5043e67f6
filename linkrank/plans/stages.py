"""Individual steps of a PageRank iteration, applied to a crawl and its published ranks."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import graph, steps
from linkrank.operators.flows import mass_balance
from linkrank.operators.lineage import materialize
from linkrank.operators.sizing import small_tasks
from linkrank.sources.tables import read_crawl_edges, published_ranks


def vertex_start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex with the initial rank 1/N."""
    return steps.initial_ranks(graph.vertices(read_crawl_edges(spark, data_dir)))


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with no outgoing edges, which leak rank mass, and their in-degrees."""
    return graph.dead_ends(read_crawl_edges(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's out-degree and in-degree, with and without duplicate edges."""
    edges = read_crawl_edges(spark, data_dir)
    with small_tasks(edges):
        degrees = materialize(graph.degrees(graph.link_counts(edges)))
    return degrees.withColumnsRenamed(
        {"out_rows": "distinct_targets", "in_rows": "distinct_sources"}
    )


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probability from ``src`` to ``dst`` for each distinct edge."""
    return graph.transition_weights(read_crawl_edges(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's contribution: its source's published rank divided by the out-degree."""
    return steps.contributions(
        read_crawl_edges(spark, data_dir), published_ranks(spark, data_dir)
    )


def inbound_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transition matrix by the published ranks."""
    return steps.sum_inbound(rank_contributions(spark, data_dir))


def rank_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the published ranks over the current graph and compute the mass an iteration would leak."""
    return mass_balance(
        read_crawl_edges(spark, data_dir), published_ranks(spark, data_dir)
    )


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full PageRank iteration starting from the published ranks."""
    return steps.step(
        read_crawl_edges(spark, data_dir), published_ranks(spark, data_dir)
    )
