"""Ranking the vertices of one graph by a damped random walk with uniform teleports."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import coalesce_zero
from linkrank.operators.iteration import (
    Iteration,
    TransitionMatrix,
    Walk,
    get_ranks_after,
    iterate,
    init_walk_ranks,
    build_transition_matrix,
)
from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import checkpoint, tidy
from linkrank.operators.ordering import top_k
from linkrank.settings import DEFAULTS, RankSettings


def uniform_walk(graph: Layout, settings: RankSettings, name: str = "rank") -> Walk:
    """Describe the walk that restarts at every vertex alike."""
    share = settings.uniform_share(graph.vertex_count)
    return Walk(name, settings.damping, share, coverage=graph.vertex_count * share)


def rank_iterations(
    graph: Layout,
    settings: RankSettings,
    start: DataFrame | None = None,
    *,
    done: int = 0,
    keep: int | None = 1,
    routes: TransitionMatrix | None = None,
) -> Iterator[Iteration]:
    """Run ``iterate`` for the uniform walk; see ``rank`` for ``start``.

    Args:
        routes: the graph's ``transitions``, if they are at hand.
    """
    walk = uniform_walk(graph, settings)
    if start is None:
        ranks = init_walk_ranks(graph.vertices, [walk])
    else:
        ranks = graph.vertices.join(start, "id", "left").select(
            "id", coalesce_zero("rank").alias("rank")
        )
    return iterate(
        routes or build_transition_matrix(graph), [walk], ranks, done=done, keep=keep
    )


def rank(
    edges: DataFrame, settings: RankSettings = DEFAULTS, start: DataFrame | None = None
) -> DataFrame:
    """Return ``(id, rank)`` for every vertex after ``settings.iterations`` iterations.

    Args:
        start: ``(id, rank)`` to continue from instead of 1/N. It is used as it is: a vertex
            that it lacks starts at 0, and its other ids are ignored.
    """
    with laid_out(edges) as graph:
        return get_ranks_after(
            settings.iterations, rank_iterations(graph, settings, start)
        )


def history(edges: DataFrame, settings: RankSettings = DEFAULTS) -> DataFrame:
    """Return ``(iteration, id, damped, rank)``: all ranks before and after the leak correction."""
    with laid_out(edges) as graph:
        run = islice(
            rank_iterations(graph, settings, keep=None), settings.iterations + 1
        )
        frames = [_history_rows(graph, settings, iteration) for iteration in run]
    return reduce(DataFrame.union, frames).filter("iteration > 0")


def _history_rows(
    graph: Layout, settings: RankSettings, iteration: Iteration
) -> DataFrame:
    correction = iteration.leaked["rank"] * settings.uniform_share(graph.vertex_count)
    return iteration.ranks.selectExpr(
        f"{iteration.number} AS iteration",
        "id",
        f"rank - {correction!r}D AS damped",
        "rank",
    )


@tidy
def _summarize_iterations(
    edges: DataFrame,
    settings: RankSettings,
    sum_up: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Reduce the history rows before and after each iteration at once, holding only those two."""
    with laid_out(edges) as graph:
        run = islice(
            rank_iterations(graph, settings, keep=2), max(settings.iterations, 1) + 1
        )
        states = (_history_rows(graph, settings, iteration) for iteration in run)
        frames = [checkpoint(sum_up(*pair)) for pair in pairwise(states)]
    return reduce(DataFrame.union, frames).filter(
        F.col("iteration") <= settings.iterations
    )


def trace_convergence(edges: DataFrame, settings: RankSettings = DEFAULTS) -> DataFrame:
    """Return per iteration the damped ``mass``, what ``leaked``, and how far the ranks moved."""

    def movement(before: DataFrame, latest: DataFrame) -> DataFrame:
        earlier = before.selectExpr("id", "rank AS earlier").hint("shuffle_hash")
        change = F.abs(F.col("rank") - F.col("earlier"))
        return latest.join(earlier, "id").agg(
            F.max("iteration").alias("iteration"),
            F.sum("damped").alias("mass"),
            (1 - F.sum("damped")).alias("leaked"),
            F.sum(change).alias("total_change"),
            F.max(change).alias("max_change"),
        )

    return _summarize_iterations(edges, settings, movement)


def top_k_per_iteration(
    edges: DataFrame, k: int = 10, settings: RankSettings = DEFAULTS
) -> DataFrame:
    """Return ``(iteration, position, id, rank)``: the ``k`` best after every iteration."""
    best = _summarize_iterations(edges, settings, lambda _, latest: top_k(latest, k))
    return best.selectExpr("iteration", "int(position) AS position", "id", "rank")
