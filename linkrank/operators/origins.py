"""Rank attribution to origin vertices by backward residual push (Andersen et al., 2007).

The weight of a walk is the product of ``damping / out-degree`` over its steps. A vertex's converged
rank is proportional to its *intake*, the total weight of all walks that end there. An origin's
share is the fraction of that intake contributed by walks starting at the origin.

All vertices are traced at once. Each starts with its own share as a *residual*; a push propagates
a vertex's residual to its in-neighbors. The total weight of the walks from any vertex is at most
``1 / (1 - damping)``. This bounds both the error from residuals left below the push threshold and
the number of pushes at any vertex, so no hub becomes a hot key.

Large graphs use ``heavy_paths``, which meets the same bound while shuffling far fewer rows.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import reverse_edges, transition_weights
from linkrank.operators.heavy_paths import tiled_intakes, trace_origin_shares
from linkrank.operators.layout import Layout, LoadDirection, laid_out
from linkrank.operators.lineage import ScratchTables, materialize, tidy
from linkrank.operators.propagation import PropagationRule, spread
from linkrank.operators.tiles import should_use_tiles
from linkrank.settings import DEFAULTS

# Fraction of the error budget allocated to underestimated intakes.
INTAKE_ERROR_FRACTION = 0.25
# Approximate peak number of residuals per vertex, used to size the tasks.
RESIDUALS_PER_VERTEX = 100
# Bytes per edge while grouping edges into their target's adjacency list.
LINK_BYTES = 48
# Large graphs are traced in single precision, which cannot meet a tighter error bound.
MIN_PACKED_ERROR = 1e-3


def _estimate_intakes(graph: Layout, damping: float, tolerance: float) -> DataFrame:
    """Return ``(id, intake)``, underestimated by a relative error of at most ``tolerance``."""
    push_rule = PropagationRule(
        gathered=[
            f"sum(if(active, {damping!r}D * weight * residual, 0)) AS arrived",
            "max(if(src = dst AND NOT active, residual, 0)) AS waiting",
            "max(if(src = dst, intake, 0)) AS before",
        ],
        state=[
            "before + arrived AS intake",
            "waiting + arrived AS residual",
            f"waiting + arrived > {tolerance!r}D AS active",
        ],
    )
    self_loops = graph.vertices.selectExpr("id AS src", "id AS dst", "0D AS weight")
    routes = graph.routes(graph.edges.unionByName(self_loops), LoadDirection.FORWARD)
    initial = graph.vertices.selectExpr(
        "id", "1D AS intake", "1D AS residual", "true AS active"
    )
    return spread(routes, initial, push_rule, math.inf).state.select("id", "intake")


@tidy
def rank_origins(
    edges: DataFrame,
    min_share: float = 0.05,
    max_error: float = 0.02,
    damping: float = DEFAULTS.damping,
) -> DataFrame:
    """Return ``(id, origin, share_estimate)``: the fraction of a vertex's rank from each origin.

    Every estimate is guaranteed to be within ``max_error``, over walks of any length. The result
    includes all origins with at least ``min_share``, and none below ``min_share - 2 * max_error``.
    """
    if not (0 < max_error < min_share and 0 < damping < 1):
        raise ValueError(
            "needs 0 < max_error < min_share, and a damping strictly between 0 and 1"
        )
    push_threshold = max_error * (1 - damping) / damping
    min_estimate = min_share - max_error
    tolerance = max_error * INTAKE_ERROR_FRACTION
    with laid_out(edges, value_bytes=LINK_BYTES) as graph:
        use_tiles = should_use_tiles(graph) and max_error >= MIN_PACKED_ERROR
        intakes = tiled_intakes(graph, damping, tolerance) if use_tiles else None
    if use_tiles:
        return trace_origin_shares(
            graph, intakes, damping, push_threshold, min_estimate
        )
    return _push_residuals(edges, damping, tolerance, push_threshold, min_estimate)


def _push_residuals(
    edges: DataFrame,
    damping: float,
    tolerance: float,
    push_threshold: float,
    min_estimate: float,
) -> DataFrame:
    """Push residuals, stored one per row, until none exceeds ``push_threshold``."""
    needs_push = F.col("residual") > push_threshold
    is_reported = F.col("share") >= min_estimate
    matrix = materialize(transition_weights(edges))
    with laid_out(matrix) as graph:
        intakes = _estimate_intakes(graph, damping, tolerance)

    residual_count = graph.vertex_count * RESIDUALS_PER_VERTEX
    with laid_out(
        reverse_edges(matrix), residual_count
    ) as graph, ScratchTables() as scratch:
        reverse_routes = graph.routes(graph.edges, LoadDirection.FORWARD)
        pairs = intakes.selectExpr(
            "id AS traced",
            "id",
            "1 / intake AS share",
            "1 / intake AS residual",
            "true AS is_open",
        )
        metrics = {"open": True}
        while metrics["open"]:
            contribution = F.col("residual") * F.col("weight") * damping
            pushed = reverse_routes.send(
                pairs.filter(needs_push).select("traced", "id", "residual")
            )
            unpushed_residual = (
                F.when(needs_push, 0.0).otherwise(F.col("residual")).alias("residual")
            )
            updated = (
                pairs.filter("is_open")
                .select("traced", "id", "share", unpushed_residual)
                .union(pushed.select("traced", "dst", contribution, contribution))
                .repartition("traced")
                .groupBy("traced", "id")
                .agg(F.sum("share").alias("share"), F.sum("residual").alias("residual"))
                .withColumn(
                    "is_open", F.bool_or(needs_push).over(Window.partitionBy("traced"))
                )
            )
            # Converged vertices keep only the origins to report and skip further shuffles.
            pairs = updated.filter(F.col("is_open") | is_reported).union(
                pairs.filter("NOT is_open")
            )
            pairs, metrics = scratch.supersede(
                pairs, F.bool_or("is_open").alias("open")
            )
        return materialize(
            pairs.select("traced", "id", "share").toDF("id", "origin", "share_estimate")
        )
