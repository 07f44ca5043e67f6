"""Rankings that stop when they are good enough instead of after a fixed number of iterations."""

import math
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero, total
from linkrank.operators.iteration import Iteration, build_transition_matrix
from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import checkpoint_with_metrics, tidy
from linkrank.operators.ordering import top_k
from linkrank.operators.ranking import rank_iterations
from linkrank.operators.tiles import should_use_tiles
from linkrank.settings import DEFAULTS, RankSettings

MAX_STRIDE = 8
MIN_TOLERANCE = 1e-14
# A rank that travels in single precision is rounded twice, so an iteration is off by this in all.
FLOAT32_ROUNDING_ERROR = 2 * 2**-24
MAX_ROUNDING_FRACTION = 0.01


def _side_by_side(before: Iteration, after: Iteration) -> DataFrame:
    earlier = before.ranks.selectExpr("id", "rank AS earlier").hint("shuffle_hash")
    return after.ranks.join(earlier, "id")


def _l1_distance(before: Iteration, after: Iteration) -> float:
    if before.packed and after.packed:
        (grid, earlier), (_, later) = before.packed, after.packed
        return grid.total(
            [earlier, later], lambda ranks: np.abs(ranks[1] - ranks[0]).sum()
        )
    return (
        _side_by_side(before, after)
        .agg(total(F.expr("abs(rank - earlier)")))
        .first()[0]
    )


def _rank_ratio_range(before: Iteration, after: Iteration) -> tuple[float, float]:
    """Return the least and the greatest factor by which any vertex's rank has changed."""
    growth = F.expr(
        "if(rank = earlier, 1, coalesce(try_divide(rank, earlier), double('inf')))"
    )
    extremes = [F.coalesce(pick(growth), F.lit(1.0)) for pick in (F.min, F.max)]
    return tuple(_side_by_side(before, after).agg(*extremes).first())


def _iterate_until_converged(
    graph: Layout,
    tolerance: float,
    damping: float,
    start: DataFrame | None,
    precision: type = np.float64,
) -> list[Iteration]:
    """Iterate until the total change is below ``tolerance``; return the last stride's iterations.

    Each iteration shrinks the change at least by the damping factor. So it is measured only once
    per stride, and a stride ends at the latest where that bound promises success.
    """
    if tolerance < MIN_TOLERANCE or damping >= 1:
        raise ValueError(
            f"convergence needs tolerance >= {MIN_TOLERANCE} and damping < 1"
        )
    routes = build_transition_matrix(graph, precision=precision)
    run = rank_iterations(
        graph, RankSettings(damping), start, keep=MAX_STRIDE + 1, routes=routes
    )
    recent = list(islice(run, 3))
    while (change := _l1_distance(*recent[-2:])) >= tolerance:
        stride = min(MAX_STRIDE, int(math.log(tolerance / change, damping)) + 1)
        recent = [recent[-1], *islice(run, stride)]
    return recent


def converge(
    edges: DataFrame, tolerance: float = 1e-6, damping: float = DEFAULTS.damping
) -> Iteration:
    """Return the first iteration whose absolute rank changes add up to less than ``tolerance``."""
    with laid_out(edges) as graph:
        recent = _iterate_until_converged(graph, tolerance, damping, None)
        while len(recent) > 2 and _l1_distance(*recent[-3:-1]) < tolerance:
            recent.pop()
        return recent[-1]


def _warm_start(graph: Layout, previous: DataFrame) -> DataFrame | None:
    """Fit an old ranking to the graph: new vertices get 1/N and the others share the rest."""
    known, measured = checkpoint_with_metrics(
        graph.vertices.select("id").join(previous.filter("rank > 0"), "id", "left"),
        F.count("rank").alias("count"),
        total("rank").alias("mass"),
    )
    if not 0 < measured["mass"] < math.inf:
        return None
    rescaled = (
        F.col("rank") / measured["mass"] * (measured["count"] / graph.vertex_count)
    )
    return known.select(
        "id", F.coalesce(rescaled, F.lit(1 / graph.vertex_count)).alias("rank")
    )


@tidy
def refresh(
    edges: DataFrame,
    previous: DataFrame | None,
    max_error: float = 1e-3,
    damping: float = DEFAULTS.damping,
    *,
    may_round: bool = False,
) -> DataFrame:
    """Return ``(id, rank)`` within ``max_error``, summed over all vertices, of the fixed point.

    All later changes add up to at most ``damping / (1 - damping)`` times the last one, so the
    bound holds for any ``previous`` ranking, however stale. A good one saves iterations.

    Args:
        may_round: lets a large graph send single precision, which halves an iteration's bytes,
            where that takes only a sliver of the allowed error.
    """
    allowed = max_error * (1 - damping)
    precision = np.float64
    has_room = FLOAT32_ROUNDING_ERROR <= allowed * (1 - damping) * MAX_ROUNDING_FRACTION
    with laid_out(edges) as graph:
        if may_round and has_room and should_use_tiles(graph):
            allowed, precision = allowed - FLOAT32_ROUNDING_ERROR, np.float32
        tolerance = allowed / damping if damping else math.inf
        start = None if previous is None else _warm_start(graph, previous)
        return _iterate_until_converged(graph, tolerance, damping, start, precision)[
            -1
        ].ranks


@tidy
def error_bounds(
    edges: DataFrame,
    ranks: DataFrame,
    iterations: int = 8,
    damping: float = DEFAULTS.damping,
) -> DataFrame:
    """Return one row that brackets the distance of ``(id, rank)``, as it is, from the fixed point.

    The distance adds up the absolute differences over all ids. A vertex that the ranking lacks
    (``missing_count``) has 0 there, and an id that has left the graph (``vanished_count``) has a
    true rank of 0. A few iterations lead to a vector whose own error is bounded as in ``refresh``,
    so the distance to that vector, less and plus this bound, gives ``min_error`` and ``max_error``.
    """
    if iterations < 1 or damping >= 1:
        raise ValueError("the bounds need at least one iteration and damping < 1")
    with laid_out(edges) as graph:
        run = rank_iterations(graph, RankSettings(damping), keep=2)
        before, latest = islice(run, iterations - 1, iterations + 1)
        doubt = _l1_distance(before, latest) * damping / (1 - damping)
    both = latest.ranks.join(ranks.selectExpr("id", "rank AS given"), "id", "full")
    distance = total(F.abs(coalesce_zero("rank") - coalesce_zero("given")))
    return both.agg(
        F.count("rank").alias("vertex_count"),
        F.count_if(F.col("given").isNull()).alias("missing_count"),
        F.count_if(F.col("rank").isNull()).alias("vanished_count"),
        F.greatest(distance - doubt, F.lit(0.0)).alias("min_error"),
        (distance + doubt).alias("max_error"),
    )


@tidy
def preview_top(
    edges: DataFrame,
    k: int = 100,
    relative_error: float = 0.2,
    settings: RankSettings = DEFAULTS,
) -> DataFrame:
    """Estimate the top ``k`` of the full run as ``(position, id, rank)``, stopping early if safe.

    All ranks are compared with two iterations before, which cancels the swing of pages that link
    to each other. An iteration only mixes ranks with non-negative weights, so no later pair of them
    can change any rank by a factor outside the range seen now (the Collatz-Wielandt bounds). The
    run ends early only if that puts every vertex, returned or not, within ``relative_error`` of its
    final rank. Otherwise the result is that of the full run.
    """
    with laid_out(edges) as graph:
        run = islice(rank_iterations(graph, settings, keep=3), settings.iterations + 1)
        # With a declared vertex count an iteration is no such mixing, so nothing is proven.
        checks = 0 if settings.vertex_count else settings.iterations // 3
        *_, latest = islice(run, settings.iterations - 2 * checks + 1)
        for pairs_ahead in reversed(range(checks)):
            earlier = latest
            _, latest = islice(run, 2)
            least, greatest = (
                factor**pairs_ahead for factor in _rank_ratio_range(earlier, latest)
            )
            if greatest * (1 - relative_error) <= 1 <= least * (1 + relative_error):
                break
    return top_k(latest.ranks, k)
