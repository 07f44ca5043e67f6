"""Ranking jobs with text input and output, run end to end or one stage at a time.

Output directories share a prefix: ``<prefix>v0`` is the initial snapshot, ``<prefix>v<2i>`` the
snapshot after iteration i, and ``<prefix>vf`` the final ranking. Invalid input lines are written
to ``<output>-quarantine``, next to the output directory; with ``strict`` they fail the job
instead. No job overwrites an existing output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.edge_text import COMMENT_MARK
from linkrank.functions.snapshot_text import contains_delimiter, joined_links
from linkrank.operators import steps
from linkrank.operators.encoding import rank_numbered, rank_text_edges
from linkrank.operators.graph import link_texts, vertices
from linkrank.operators.lineage import tidy, transient
from linkrank.operators.ordering import top_k
from linkrank.session import new_scratch_path
from linkrank.settings import DEFAULTS, RankSettings
from linkrank.sources.edge_list import read_edge_list
from linkrank.sources.files import require_path_absent
from linkrank.sources.quarantine import validate_rows
from linkrank.sources.rankings import write_ranking
from linkrank.sources.snapshots import (
    read_state,
    read_text_state,
    validate_line_sizes,
    split_state,
    aggregate_vertex_ranks,
    write_state,
)
from linkrank.sources.stored import write_table


def snapshot_path(prefix: str, iteration: int) -> str:
    """Return the snapshot path after an iteration; odd numbers are reserved for damped ones."""
    return f"{prefix}v{2 * iteration}"


def ranking_path(prefix: str) -> str:
    """Return the path of the final ranking."""
    return f"{prefix}vf"


def quarantine_path(output: str, kind: str = "lines") -> str:
    """Return the path of the quarantine table for an output's rejected input rows."""
    return f"{output.rstrip('/')}-quarantine/{kind}"


def _prepare_read_options(spark: SparkSession, output: str, strict: bool) -> dict:
    """Check that the output does not exist and return reader options for handling invalid lines."""
    require_path_absent(spark, output)
    return {"strict": strict, "quarantine": quarantine_path(output)}


def _read_edges(
    spark: SparkSession, source: str, output: str, comment: str | None, strict: bool
) -> DataFrame:
    options = _prepare_read_options(spark, output, strict)
    return read_edge_list(spark, source, comment=comment, parse_once=True, **options)


def _read_snapshot(
    spark: SparkSession, source: str, output: str, strict: bool, form: str = "text"
) -> DataFrame:
    options = _prepare_read_options(spark, output, strict)
    return read_state(spark, source, form, parse_once=True, **options)


def rank_files(
    spark: SparkSession,
    source: str,
    prefix: str,
    settings: RankSettings = DEFAULTS,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
    single_file: bool = False,
) -> str:
    """Rank the edge lists at ``source``, write the ranking and return its path."""
    output = ranking_path(prefix)
    with transient():
        edges = _read_edges(spark, source, output, comment, strict)
        write_ranking(rank_text_edges(edges, settings), output, single_file=single_file)
    return output


@tidy
def rank_numbered_files(
    spark: SparkSession,
    source: str,
    prefix: str,
    settings: RankSettings = DEFAULTS,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Like ``rank_files``, but always dictionary-encode ids; return ``(id, vertex_no, rank)``."""
    output = ranking_path(prefix)
    ranks = rank_numbered(_read_edges(spark, source, output, comment, strict), settings)
    write_ranking(ranks, output, single_file=single_file)
    return ranks


@tidy
def top_of_files(
    spark: SparkSession,
    source: str,
    count: int = 10,
    settings: RankSettings = DEFAULTS,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Rank the edge lists and return ``(position, id, rank)`` for the top ``count`` vertices.

    Invalid lines go to ``quarantine``, which defaults to a new directory on shared storage.
    """
    options = {
        "strict": strict,
        "quarantine": quarantine or new_scratch_path(spark, "quarantine"),
    }
    edges = read_edge_list(spark, source, comment=comment, parse_once=True, **options)
    return top_k(rank_text_edges(edges, settings), count)


def ingest(
    spark: SparkSession,
    source: str,
    prefix: str,
    settings: RankSettings = DEFAULTS,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
) -> DataFrame:
    """Write the initial snapshot from the edge lists and return its ``(id, rank, links)`` rows.

    Only source vertices get a line, though N counts all vertices. Edges whose ids contain a
    delimiter of the snapshot format are treated as invalid.
    """
    output = snapshot_path(prefix, 0)
    parsed = _read_edges(spark, source, output, comment, strict)
    has_valid_ids = ~contains_delimiter(F.col("src")) & ~contains_delimiter(
        F.col("dst")
    )
    edges = validate_rows(
        parsed,
        has_valid_ids,
        "id holds @ or ,",
        strict,
        quarantine_path(output, "edges"),
    )
    vertex_count = settings.vertex_count or max(vertices(edges).count(), 1)
    state = steps.initial_ranks(
        link_texts(edges), replace(settings, vertex_count=vertex_count)
    )
    write_state(state, output, "text")
    return read_text_state(spark, output)


def spread_and_damp(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Propagate a snapshot's ranks along its links, apply damping and write the result.

    Returns ``(id, inbound, rank, links)``.
    """
    state = _read_snapshot(spark, source, output, strict)
    damped = steps.apply_damping(steps.spread(state, link_texts), settings)
    write_state(damped, output, "text")
    return damped.select("id", "inbound", "rank", "links")


def restore_leak(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Redistribute a damped snapshot's leaked rank and write the result.

    Returns ``(id, damped, rank, links)``.
    """
    state = _read_snapshot(spark, source, output, strict)
    corrected = steps.redistribute_leaked_rank(state, settings)
    write_state(corrected, output, "text")
    return corrected.select(
        "id", "damped", "rank", joined_links(F.col("links")).alias("links")
    )


def report(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> str:
    """Write a ranking with one line per valid snapshot line and return its path."""
    state = _read_snapshot(spark, source, output, strict)
    write_ranking(steps.extract_ranks(state), output, single_file=single_file)
    return output


def resume(
    spark: SparkSession,
    source: str,
    iteration: int,
    prefix: str,
    settings: RankSettings = DEFAULTS,
    *,
    form: str = "text",
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Resume a run from the snapshot taken after ``iteration``; return the final ``(id, rank)``.

    The graph is rebuilt from the snapshot's links, and ranks are summed for ids with multiple
    rows. Writes both the ranking and the final snapshot, which uses the input format (``form``).
    Parquet snapshots preserve the id type and split long adjacency lists across several rows.
    """
    if not 0 <= iteration <= settings.iterations:
        raise ValueError(
            f"iteration must lie between 0 and {settings.iterations}, not {iteration}"
        )
    final_snapshot_path = snapshot_path(prefix, settings.iterations)
    require_path_absent(spark, final_snapshot_path)
    state = _read_snapshot(spark, source, ranking_path(prefix), strict, form)
    edges = steps.extract_edges(state).select("src", "dst")
    if form == "text":
        validate_line_sizes(edges)
    resume_settings = replace(settings, iterations=settings.iterations - iteration)
    ranks = rank_text_edges(edges, resume_settings, aggregate_vertex_ranks(state))
    final_state = (
        steps.build_state(edges, ranks, link_texts)
        if form == "text"
        else split_state(edges, ranks)
    )
    write_ranking(ranks, ranking_path(prefix), single_file=single_file)
    write_state(final_state, final_snapshot_path, form)
    return ranks


def convert_edges(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    comment: str | None = COMMENT_MARK,
    strict: bool = False,
) -> DataFrame:
    """Convert edge lists to a Parquet table of ``(src, dst)`` and return it."""
    options = _prepare_read_options(spark, output, strict)
    return write_table(
        read_edge_list(spark, source, comment=comment, **options), output
    )


def convert_snapshot(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Convert a text snapshot to a Parquet table of ``(id, rank, links)`` and return it."""
    options = _prepare_read_options(spark, output, strict)
    return write_table(read_state(spark, source, "text", **options), output)
