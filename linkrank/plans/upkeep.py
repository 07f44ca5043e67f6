"""Maintenance jobs that keep a crawl's stored tables up to date."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.errors import StoredStateError
from linkrank.operators import changes, graph, steps
from linkrank.operators.convergence import refresh
from linkrank.operators.encoding import encode_edges, number_vertices
from linkrank.operators.lineage import ScratchTables, materialized, transient
from linkrank.operators.periods import link_periods, links_as_of
from linkrank.operators.ranking import rank
from linkrank.operators.sizing import small_tasks
from linkrank.operators.standings import diff_rankings
from linkrank.plans import text_jobs
from linkrank.plans.stored_graph import StoredGraph
from linkrank.session import new_scratch_path
from linkrank.sources.edge_list import parse_edges
from linkrank.sources.quarantine import validate_rows
from linkrank.sources.rankings import read_ranking
from linkrank.sources.snapshots import (
    read_state,
    read_text_state,
    state_checksums_match,
    split_state,
    aggregate_vertex_ranks,
    write_state,
)
from linkrank.sources.stored import VersionedTable, write_table
from linkrank.sources.tables import (
    read_crawl_edges,
    published_ranks,
    read_table,
    table_path,
)

MASS_TOLERANCE = 1e-6


def write_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the published ranks and current links to ``<output>/typed`` and ``<output>/text``.

    The typed snapshot splits long adjacency lists across several rows. It is written first, so it
    exists even if a vertex has too many links for one text line. Both snapshots are read back and
    compared by checksum. Returns the text snapshot's rows.
    """
    output = output or new_scratch_path(spark, "snapshot")
    edges = read_crawl_edges(spark, data_dir)
    vertex_ranks = graph.vertices(edges).join(
        published_ranks(spark, data_dir), "id", "left"
    )
    write_state(split_state(edges, vertex_ranks), f"{output}/typed")
    typed_snapshot = read_state(spark, f"{output}/typed")
    text_state = steps.build_state(
        edges, aggregate_vertex_ranks(typed_snapshot), graph.link_texts
    )
    write_state(text_state, f"{output}/text", "text")
    if not state_checksums_match(
        typed_snapshot, read_state(spark, f"{output}/text", "text")
    ):
        raise StoredStateError(f"the two snapshots in {output} differ")
    text_snapshot = read_text_state(spark, f"{output}/text")
    return text_snapshot.withColumn(
        "id", F.col("id").cast(typed_snapshot.schema["id"].dataType)
    )


def tidy_typed_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the crawl's Parquet snapshot into ``<output>/state``, preserving ranks and links.

    Each vertex's ranks are summed and its links are repacked into the minimum number of
    bounded-size rows. Invalid rows go to ``<output>/quarantine``. Reads the output back and
    returns ``(id, rank, link_count, row_count)`` per vertex.
    """
    output = output or new_scratch_path(spark, "tidied")
    state = read_state(
        spark, table_path(data_dir, "state_rows"), quarantine=f"{output}/quarantine"
    )
    write_state(
        split_state(steps.extract_edges(state), aggregate_vertex_ranks(state)),
        f"{output}/state",
    )
    agg_exprs = [
        "sum(rank) AS rank",
        "sum(size(links)) AS link_count",
        "count(*) AS row_count",
    ]
    return (
        read_state(spark, f"{output}/state").groupBy("id").agg(*map(F.expr, agg_exprs))
    )


def resume_from_typed_snapshot(
    spark: SparkSession, data_dir: str, iteration: int = 10, prefix: str | None = None
) -> DataFrame:
    """Resume a run from the crawl's Parquet snapshot and return the ranking it writes."""
    prefix = prefix or f"{new_scratch_path(spark, 'resumed')}/"
    snapshot_path = table_path(data_dir, "state_rows")
    ranks = text_jobs.resume(spark, snapshot_path, iteration, prefix, form="parquet")
    id_col = F.col("id").cast(ranks.schema["id"].dataType)
    return read_ranking(spark, text_jobs.ranking_path(prefix)).select(
        id_col, "rank", "position"
    )


def encode_vertex_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode string ids as consecutive integers so later jobs shuffle integers instead of URLs.

    Writes ``<output>/dictionary``, which is returned, and the encoded ``<output>/edges``.
    """
    output = output or new_scratch_path(spark, "encoded")
    with materialized(parse_edges(read_table(spark, data_dir, "edge_lines"))) as edges:
        dictionary = write_table(number_vertices(edges), f"{output}/dictionary")
        write_table(encode_edges(edges, dictionary), f"{output}/edges")
    return dictionary


def merge_link_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the link table at ``<output>/links`` and return its active links.

    The table is seeded from the crawl. Each merge writes invalid change records to a new version
    of ``<output>/quarantine``.
    """
    output = output or new_scratch_path(spark, "merged")
    links_table = VersionedTable(spark, f"{output}/links")
    current_links = links_table.seed(
        changes.build_crawl_states(read_crawl_edges(spark, data_dir))
    )
    feed = read_table(spark, data_dir, "link_changes")
    valid_changes = validate_rows(
        feed,
        changes.is_valid_report(),
        "not a report",
        quarantine=f"{output}/quarantine",
    )
    merged = links_table.replace(changes.apply_reports(current_links, valid_changes))
    return merged.filter("copies > 0").selectExpr(
        "src", "dst", "copies", "change_id AS last_change_id"
    )


def publish_ranks(table: VersionedTable, ranks: DataFrame) -> DataFrame:
    """Replace a published table's contents with ``(id, rank)`` rows and return the change log.

    Ranks that do not sum to 1 are rejected, leaving the table unchanged.
    """
    totals = steps.total_rank(ranks).first()
    if totals.vertex_count and not math.isclose(totals.mass, 1, abs_tol=MASS_TOLERANCE):
        raise StoredStateError(
            f"the new ranks sum to {totals.mass}, so they were not published"
        )
    old_df = table.read()
    new_df = table.replace(ranks.selectExpr("id", "rank AS rank_value"))
    return diff_rankings(
        *[df.withColumnRenamed("rank_value", "rank") for df in (old_df, new_df)]
    )


def upsert_published_ranks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the current graph's ranks to ``output``, a table seeded from ``published_ranks``."""
    table = VersionedTable(spark, output or new_scratch_path(spark, "published"))
    table.seed(read_table(spark, data_dir, "published_ranks"))
    return publish_ranks(table, rank(read_crawl_edges(spark, data_dir)))


def refresh_ranks_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the updated graph's ranks, to within 0.001, warm-starting from the published ranks."""
    valid_changes = read_table(spark, data_dir, "link_changes").filter(
        changes.is_valid_report()
    )
    crawl_edges = read_crawl_edges(spark, data_dir)
    with ScratchTables() as scratch:
        with small_tasks(crawl_edges):
            edges = scratch.keep(
                changes.apply_reports_to_crawl(crawl_edges, valid_changes)
            )
        ranks = refresh(edges, published_ranks(spark, data_dir), may_round=True)
    return write_table(ranks, output or new_scratch_path(spark, "refreshed"))


def rank_stored_graph(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Rank the graph in ``store`` without shuffling links; build it from the crawl if missing."""
    store = store or new_scratch_path(spark, "graph")
    if not StoredGraph.exists(spark, store):
        StoredGraph.write(read_crawl_edges(spark, data_dir), store)
    return StoredGraph(spark, store).rank()


def link_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each link's validity periods, from the crawl and change feed, to ``<output>/periods``.

    Invalid change records go to ``<output>/quarantine``. Query the result with ``graph_as_of``.
    """
    output = output or new_scratch_path(spark, "history")
    feed = read_table(spark, data_dir, "link_changes")
    valid_changes = validate_rows(
        feed,
        changes.is_valid_report(),
        "not a report",
        quarantine=f"{output}/quarantine",
    )
    with transient():
        periods = link_periods(read_crawl_edges(spark, data_dir), valid_changes)
        # Sort so that readers can use Parquet min/max statistics to skip expired periods.
        sorted_periods = periods.sortWithinPartitions("valid_to", "valid_from")
        return VersionedTable(spark, f"{output}/periods").replace(sorted_periods)


def graph_as_of(spark: SparkSession, history: str, instant: datetime) -> DataFrame:
    """Return ``(src, dst, copies)`` as of ``instant``, reading only the ``link_history`` output."""
    return links_as_of(VersionedTable(spark, f"{history}/periods").read(), instant)
