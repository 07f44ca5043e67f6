"""Ranking jobs for a crawl's link graph."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes, variants
from linkrank.operators.convergence import converge
from linkrank.operators.graph import reverse_edges
from linkrank.operators.groups import rank_groups
from linkrank.operators.hubs import hub_authority_scores
from linkrank.operators.iteration import get_ranks_after
from linkrank.operators.layout import laid_out
from linkrank.operators.lineage import materialize, tidy, transient
from linkrank.operators.ordering import top_k
from linkrank.operators.ranking import (
    history,
    top_k_per_iteration,
    rank,
    rank_iterations,
    trace_convergence,
)
from linkrank.operators.sites import inter_site_links, intra_site_links
from linkrank.operators.sizing import small_tasks
from linkrank.operators.skew import lookup_endpoints
from linkrank.operators.verdicts import spam_labels
from linkrank.session import new_scratch_path
from linkrank.settings import DEFAULTS, RankSettings
from linkrank.sources.files import require_path_absent
from linkrank.sources.stored import PartitionedTable, write_table
from linkrank.sources.tables import (
    read_crawl_edges,
    read_page_sites,
    read_edge_table,
    read_table,
    table_path,
)

DAMPING_PERCENTS = (50, 80, 85, 95)
DEFAULT_DAMPING_PERCENT = 80


def rank_edge_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RankSettings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Compute PageRank for every page and write ``(id, rank)`` to ``<output>/ranks``.

    Edges with a null endpoint go to ``<output>/quarantine``, or fail the job if ``strict`` is set.
    """
    output = output or new_scratch_path(spark, "ranks")
    require_path_absent(spark, f"{output}/ranks")
    edges = read_edge_table(
        spark,
        table_path(data_dir, "link_edges"),
        strict=strict,
        quarantine=f"{output}/quarantine",
    )
    return write_table(rank(edges, settings), f"{output}/ranks")


def top_ten_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank and return the top ten pages as ``(position, id, rank)``."""
    return top_k(rank(read_crawl_edges(spark, data_dir)), 10)


def rank_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every iteration's damped and leak-corrected ranks, partitioned by iteration."""
    output = output or new_scratch_path(spark, "history")
    with transient():
        history_df = history(read_crawl_edges(spark, data_dir))
        history_df.write.partitionBy("iteration").parquet(output, compression="zstd")
    return (
        spark.read.schema(history_df.schema).parquet(output).select(*history_df.columns)
    )


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leaked mass and rank change per iteration to assess convergence."""
    return trace_convergence(read_crawl_edges(spark, data_dir))


def rank_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate until the L1 change is below 1e-6; return the ranks and the iteration count."""
    final_iteration = converge(read_crawl_edges(spark, data_dir), tolerance=1e-6)
    return final_iteration.ranks.withColumn("rounds", F.lit(final_iteration.number))


def rank_declared_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the linked pages with N counting all known pages, including isolated catalogue pages."""
    catalogue = read_table(spark, data_dir, "web_pages")
    with laid_out(read_crawl_edges(spark, data_dir)) as graph:
        page_count = (
            graph.vertex_count + catalogue.join(graph.vertices, "id", "anti").count()
        )
        settings = RankSettings(vertex_count=page_count or None)
        return get_ranks_after(settings.iterations, rank_iterations(graph, settings))


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for four damping factors; ``ratio`` is relative to the default's rank."""
    dampings = {f"rank_{percent}": percent / 100 for percent in DAMPING_PERCENTS}
    wide_ranks = variants.rank_dampings(read_crawl_edges(spark, data_dir), dampings)
    rank_structs = [
        F.struct(
            F.lit(percent).alias("damping_percent"),
            "id",
            F.col(f"rank_{percent}").alias("rank"),
            (F.col(f"rank_{percent}") / F.col(f"rank_{DEFAULT_DAMPING_PERCENT}")).alias(
                "ratio"
            ),
        )
        for percent in DAMPING_PERCENTS
    ]
    return wide_ranks.select(F.inline(F.array(*rank_structs)))


def topic_biased_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank per directory topic, teleporting only to that topic's pages."""
    topic_pages = read_table(spark, data_dir, "topic_pages")
    return variants.rank_by_topic(read_crawl_edges(spark, data_dir), topic_pages)


def trusted_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each page's rank originating at trusted pages, which is low for spam."""
    trusted_pages = spam_labels(read_table(spark, data_dir, "spam_verdicts")).filter(
        "NOT is_spam"
    )
    ranks = variants.rank_with_trust(read_crawl_edges(spark, data_dir), trusted_pages)
    return ranks.selectExpr(
        "id", "rank", "trust", "least(trust / rank, 1D) AS trusted_share"
    )


@tidy
def rank_without_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank after removing pages labelled as spam and all edges from or to them."""
    spam = (
        spam_labels(read_table(spark, data_dir, "spam_verdicts"))
        .filter("is_spam")
        .select("id")
    )
    return rank(
        materialize(lookup_endpoints(read_crawl_edges(spark, data_dir), spam, "anti"))
    )


@tidy
def site_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from inter-site links."""
    links = inter_site_links(
        read_crawl_edges(spark, data_dir), read_page_sites(spark, data_dir)
    )
    return rank(materialize(links)).withColumnRenamed("id", "site_id")


@tidy
def rank_within_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's pages using only intra-site links; each site's ranks sum to 1."""
    sites = read_page_sites(spark, data_dir)
    links = materialize(intra_site_links(read_crawl_edges(spark, data_dir), sites))
    return rank_groups(links, sites, "site_id")


def weekly_rank_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weeks: list[date] | None = None,
) -> DataFrame:
    """Rank each end-of-week graph snapshot and return all stored ``(week_start, id, rank)`` rows.

    Args:
        weeks: start dates (Mondays) of the weeks to compute. Defaults to every week with a
            link change report. Partitions for other weeks are left unchanged.
    """
    weekly_table = PartitionedTable(spark, output or new_scratch_path(spark, "weekly"))
    edges = read_crawl_edges(spark, data_dir)
    crawl_states = changes.build_crawl_states(edges)
    reports = read_table(spark, data_dir, "link_changes").filter(
        changes.is_valid_report()
    )
    weeks = changes.report_weeks(reports) if weeks is None else weeks
    for week_batch in batched(weeks, variants.WALKS_PER_PASS):
        with small_tasks(edges):
            edge_counts = materialize(
                changes.count_edges_by_week(crawl_states, reports, week_batch)
            )
        ranks = variants.rank_versions(
            edge_counts, [changes.week_column(week) for week in week_batch]
        )
        for week in week_batch:
            week_ranks = ranks.filter(F.col("version") == changes.week_column(week))
            partition_df = week_ranks.select(
                F.lit(week).alias("week_start"), "id", "rank"
            )
            weekly_table.part(week.isoformat()).replace(partition_df)
    if not weekly_table.names():
        return crawl_states.selectExpr(
            "date(NULL) AS week_start", "src AS id", "0D AS rank"
        ).limit(0)
    return weekly_table.read()


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for every page."""
    return hub_authority_scores(read_crawl_edges(spark, data_dir))


def top_ten_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages after each iteration to show when the list stabilizes."""
    return top_k_per_iteration(read_crawl_edges(spark, data_dir), 10)


def trust_seed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled pages as TrustRank seeds by how far trust would propagate from them.

    ``reach`` is inverse PageRank (the rank in the reversed graph), so the highest-scoring pages
    should be labelled next (Gyongyi, Garcia-Molina and Pedersen, 2004).
    """
    labels = spam_labels(read_table(spark, data_dir, "spam_verdicts"))
    inverse_ranks = rank(
        reverse_edges(read_crawl_edges(spark, data_dir))
    ).withColumnRenamed("rank", "reach")
    return inverse_ranks.join(labels, "id", "anti")
