"""HITS hub and authority scores (Kleinberg, "Authoritative sources in a hyperlinked environment")."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import total
from linkrank.operators.graph import reverse_edges, with_copies
from linkrank.operators.layout import Layout, LoadDirection, laid_out
from linkrank.operators.lineage import RollingCheckpoint
from linkrank.operators.tiles import (
    Grid,
    Inbox,
    Tiles,
    PartitionState,
    should_use_tiles,
    aggregate_totals,
)

# A pass multiplies the total by at most the number of edges, so ten passes without normalisation
# stay far from overflowing a double.
PASSES_PER_CHECKPOINT = 10


def _run_hits_on_rows(graph: Layout, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Return the authority and hub scores from the last two passes, each as ``(id, score)``.

    Normalisation commutes with both passes, so it is deferred to the next checkpoint and the
    passes between checkpoints run as one job.
    """
    sum_copies = F.sum("copies").alias("copies")
    target_id = F.col("dst").alias("id")
    inbound_score = F.expr("sum(copies * score) AS score")
    directions = [
        graph.routes(graph.edges, LoadDirection.FORWARD, sum_copies),
        graph.routes(reverse_edges(graph.edges), LoadDirection.BACKWARD, sum_copies),
    ]
    checkpoints = RollingCheckpoint(keep=2)
    scores = graph.vertices.selectExpr("id", "1D AS score")
    for pass_number, routes in enumerate(directions * iterations, start=1):
        previous = scores
        scores = routes.send(scores).groupBy(target_id).agg(inbound_score)
        if (
            pass_number % PASSES_PER_CHECKPOINT == 0
            or pass_number >= 2 * iterations - 1
        ):
            scores, metrics = checkpoints.save(scores, total("score").alias("mass"))
            scores = scores.withColumn("score", F.col("score") / (metrics["mass"] or 1))
    return previous, scores


def _sum_and_normalise(mass: float, inbox: Inbox) -> PartitionState:
    scores = inbox.folded(1) / mass
    return PartitionState(scores, scores, [np.sum(scores)])


def _run_hits_on_tiles(graph: Layout, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Run HITS on tiles for a large graph, normalising each pass by the previous pass's total."""
    grid = Grid(graph)
    checkpoints = RollingCheckpoint(keep=2)
    directions = [
        Tiles(grid, links, ["copies"])
        for links in (graph.edges, reverse_edges(graph.edges))
    ]
    state, _ = checkpoints.save(
        grid.pack(graph.vertices.selectExpr("id", "1D"), PartitionState)
    )
    mass = 1.0
    for tiles in directions * iterations:
        previous, next_state = (state, mass), tiles.step(
            state, partial(_sum_and_normalise, mass)
        )
        state, metrics = checkpoints.save(next_state, *aggregate_totals("mass"))
        mass = metrics["mass"] or 1.0
    return tuple(
        grid.unpack([state], ["score"]).withColumn("score", F.col("score") / mass)
        for state, mass in (previous, (state, mass))
    )


def hub_authority_scores(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ``(id, hub, authority)``; each score sums to 1 over the vertices.

    Each iteration propagates hub scores forward along the edges to compute authority scores, then
    propagates those backward to compute hub scores.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, not {iterations}")
    with laid_out(with_copies(edges).select("src", "dst", "copies")) as graph:
        run_hits = _run_hits_on_tiles if should_use_tiles(graph) else _run_hits_on_rows
        authority_scores, hub_scores = run_hits(graph, iterations)
    authorities = authority_scores.withColumnRenamed("score", "authority")
    hubs = hub_scores.withColumnRenamed("score", "hub")
    return hubs.join(authorities, "id", "full").fillna(0.0, ["hub", "authority"])
