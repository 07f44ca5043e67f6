"""Rank any number of disjoint graphs, of any size, in one job.

Leaked rank is redistributed within each graph. A naive implementation would aggregate each graph
and join the totals back on every iteration, adding two shuffles as skewed as the graph sizes.
Instead, the loop only propagates mass along edges and the totals are applied once at the end:

Let ``x(j)`` be a vertex's mass after ``j`` damped propagation steps from the all-ones vector,
and ``c(i)`` the restart coefficient that iteration ``i`` adds to every vertex of a graph. The rank
after ``k`` iterations is the sum of ``c(k - j) * x(j)`` for ``j`` from 0 to ``k``. Each ``c`` is
derived from the previous ones and the graph's totals of ``x``, because ranks always sum to 1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.iteration import build_transition_routes
from linkrank.operators.layout import laid_out
from linkrank.operators.lineage import RollingCheckpoint, checkpoint
from linkrank.operators.skew import lookup_join
from linkrank.settings import DEFAULTS, RankSettings


def _dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, truncated to the shorter length."""
    products = F.zip_with(left, right, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _compute_restart_coefficients(totals: Column, iterations: int) -> Column:
    """Compute ``c(k), ..., c(0)`` from a graph's totals of ``x(0), x(1), ...``."""
    vertex_count = totals[0]
    propagated_totals = F.slice(totals, 2, iterations)
    return F.aggregate(
        totals,
        F.array().cast("array<double>"),
        lambda acc, _: F.array_prepend(
            acc, (1 - _dot(acc, propagated_totals)) / vertex_count
        ),
    )


def _with_iterate_history(
    edges: DataFrame, members: DataFrame, settings: RankSettings
) -> DataFrame:
    """Return the members present in the graph with ``trail``, the array of iterates ``x(j)``."""
    with laid_out(edges) as graph:
        routes = build_transition_routes(graph)
        inbound_mass = F.sum(F.col("weight") * F.col("held") * settings.damping).alias(
            "held"
        )
        checkpoints = RollingCheckpoint(keep=settings.iterations)
        iterates = [graph.vertices.selectExpr("id", "1D AS held").repartition("id")]
        for _ in range(settings.iterations):
            propagated = (
                routes.send(iterates[-1])
                .groupBy(F.col("dst").alias("id"))
                .agg(inbound_mass)
            )
            iterates.append(checkpoints.save(propagated)[0])

        tagged = [
            df.selectExpr("*", f"{step} AS step") for step, df in enumerate(iterates)
        ]
        step_sums = ", ".join(
            f"sum(held) FILTER (WHERE step = {step})" for step in range(len(iterates))
        )
        history = F.expr(f"array({step_sums}) AS trail")
        # The iterates are co-partitioned, so their union is grouped without a shuffle.
        histories = reduce(DataFrame.union, tagged).groupBy("id").agg(history)
        result = checkpoint(histories.join(members, "id"))
        checkpoints.clear()
        return result


def rank_groups(
    edges: DataFrame,
    members: DataFrame,
    group_col: str,
    settings: RankSettings = DEFAULTS,
) -> DataFrame:
    """Return ``(id, group_col, rank)``, ranking each group as an independent graph.

    Args:
        edges: edges whose endpoints are both in the same group.
        members: ``id`` and the ``group_col`` column, one row per vertex.
    """
    if settings.vertex_count is not None:
        raise ValueError(
            "each group's vertices are counted; vertex_count cannot be declared"
        )
    histories = _with_iterate_history(edges, members, settings)
    step_sums = ", ".join(
        f"sum(trail[{step}])" for step in range(settings.iterations + 1)
    )
    totals = histories.groupBy(group_col).agg(F.expr(f"array({step_sums}) AS totals"))
    coefficients = _compute_restart_coefficients(
        F.col("totals"), settings.iterations
    ).alias("amounts")
    return lookup_join(
        histories, totals.select(group_col, coefficients), group_col
    ).select("id", group_col, _dot(F.col("amounts"), F.col("trail")).alias("rank"))
