"""The stages of one power iteration, each usable on its own.

With N vertices and damping factor b, an iteration is

    inbound(v) = sum of rank(u) / out_degree(u) over the edges u -> v
    damped(v)  = b * inbound(v) + (1 - b) / N
    rank(v)    = damped(v) + (1 - sum of all damped) / N

The last line uniformly redistributes the rank that leaked at dangling vertices.
``linkrank.operators.ranking`` fuses the same stages for runs of many iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkrank.functions.totals import coalesce_zero, total
from linkrank.operators.graph import adjacency, out_degrees, vertices, with_copies
from linkrank.operators.lineage import checkpoint_with_metrics
from linkrank.operators.skew import lookup_endpoint
from linkrank.settings import DEFAULTS, RankSettings

# Groups edges into ``(id, links)``: ``graph.adjacency`` for arrays, ``graph.link_texts`` for text.
LinkCollector = Callable[[DataFrame], DataFrame]


def _with_uniform_share(
    df: DataFrame, settings: RankSettings
) -> tuple[DataFrame, float]:
    """Return the per-vertex DataFrame and 1/N; if N must be counted, checkpoint to compute it once."""
    if settings.vertex_count is not None:
        return df, settings.uniform_share(settings.vertex_count)
    df, metrics = checkpoint_with_metrics(df, F.count("*").alias("count"))
    return df, settings.uniform_share(metrics["count"])


def initial_ranks(
    vertex_ids: DataFrame, settings: RankSettings = DEFAULTS
) -> DataFrame:
    """Initialise every vertex's ``rank`` to 1/N."""
    vertex_ids, share = _with_uniform_share(vertex_ids, settings)
    return vertex_ids.withColumn("rank", F.lit(share))


def edge_shares(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(id, share)``: each ranked source's contribution per outgoing edge."""
    return (
        out_degrees(edges)
        .join(ranks, "id")
        .selectExpr("id", "rank / out_degree AS share")
    )


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(src, dst, share)`` for every edge row whose source has a rank."""
    edges_with_shares = lookup_endpoint(
        with_copies(edges), edge_shares(edges, ranks), "src"
    )
    return edges_with_shares.selectExpr("src", "dst", "src_share * copies AS share")


def sum_inbound(shares: DataFrame) -> DataFrame:
    """Return ``(id, inbound)``: the sum of the contributions to each target."""
    return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inbound"))


def _links_or_empty(adjacency_lists: DataFrame) -> Column:
    is_text = isinstance(adjacency_lists.schema["links"].dataType, StringType)
    return F.coalesce("links", F.lit("") if is_text else F.array()).alias("links")


def merge_inbound(adjacency_lists: DataFrame, inbound: DataFrame) -> DataFrame:
    """Return ``(id, inbound, links)`` for every vertex that has links or receives rank.

    The links may be arrays or snapshot text.
    """
    merged = adjacency_lists.join(inbound, "id", "full")
    return merged.select(
        "id",
        coalesce_zero("inbound").alias("inbound"),
        _links_or_empty(adjacency_lists),
    )


def apply_damping(inbound: DataFrame, settings: RankSettings = DEFAULTS) -> DataFrame:
    """Add a damped ``rank`` column, given the ``inbound`` sums of all vertices."""
    inbound, share = _with_uniform_share(inbound, settings)
    teleport = (1 - settings.damping) * share
    return inbound.withColumn("rank", F.col("inbound") * settings.damping + teleport)


def total_rank(ranks: DataFrame) -> DataFrame:
    """Return one row with ``vertex_count``, the total rank ``mass`` and the ``leaked`` mass."""
    mass = total("rank")
    return ranks.agg(
        F.count("*").alias("vertex_count"),
        mass.alias("mass"),
        (1 - mass).alias("leaked"),
    )


def redistribute_leaked_rank(
    ranks: DataFrame, settings: RankSettings = DEFAULTS
) -> DataFrame:
    """Add an equal share of the leaked mass to every ``rank``; keep the old value as ``damped``."""
    totals = total_rank(ranks).first()
    correction = totals.leaked * settings.uniform_share(totals.vertex_count)
    return ranks.withColumns(
        {"damped": F.col("rank"), "rank": F.col("rank") + correction}
    )


def step(
    edges: DataFrame, ranks: DataFrame, settings: RankSettings = DEFAULTS
) -> DataFrame:
    """Run one iteration from arbitrary ranks and return ``(id, start_rank, damped, rank)``.

    A vertex without a rank starts at 0, and ranks of ids not in the graph are ignored.
    """
    inbound = (
        vertices(edges)
        .join(ranks, "id", "left")
        .join(sum_inbound(contributions(edges, ranks)), "id", "left")
        .select(
            "id",
            coalesce_zero("rank").alias("start_rank"),
            coalesce_zero("inbound").alias("inbound"),
        )
    )
    new_ranks = redistribute_leaked_rank(apply_damping(inbound, settings), settings)
    return new_ranks.select("id", "start_rank", "damped", "rank")


def extract_ranks(state: DataFrame) -> DataFrame:
    """Drop the links from a state of ``(id, rank, links)``."""
    return state.select("id", "rank")


def extract_edges(state: DataFrame) -> DataFrame:
    """Explode a state's links into edges, each with its ``share`` of the source row's rank."""
    sources = state.selectExpr(
        "id AS src", "try_divide(rank, size(links)) AS share", "links"
    )
    return sources.select("src", F.explode("links").alias("dst"), "share")


def build_state(
    edges: DataFrame, ranks: DataFrame, collect_links: LinkCollector = adjacency
) -> DataFrame:
    """Join each ranked vertex to its sorted adjacency list, returning ``(id, rank, links)``."""
    adjacency_lists = collect_links(edges)
    return ranks.join(adjacency_lists, "id", "left").select(
        "id", "rank", _links_or_empty(adjacency_lists)
    )


def spread(state: DataFrame, collect_links: LinkCollector = adjacency) -> DataFrame:
    """Propagate each row's rank along its links and return ``(id, inbound, links)`` per vertex."""
    edges = extract_edges(state)
    return merge_inbound(collect_links(edges), sum_inbound(edges))
