"""Estimate harmonic centrality with HyperLogLog sketches (Boldi and Vigna, "HyperBall", 2013).

A vertex's *ball* is the set of vertices that reach it within a given number of hops. In a large
graph most ball sketches become dense and are then sent over every edge in each iteration. But a
vertex reachable from that many others is also reachable from many vertices of a random sample, the
*pivots*, whose searches need one bit each (Eppstein and Wang, 2004). In such graphs only the
remaining vertices need sketches.
"""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.layout import Layout, laid_out
from linkrank.operators.lineage import ScratchTables, materialize, tidy
from linkrank.operators.narrowing import SearchSpec, run_to_fixpoint
from linkrank.operators.paths import downstream
from linkrank.operators.propagation import PropagationRule, forward_routes
from linkrank.operators.skew import lookup_endpoint
from linkrank.operators.tiles import (
    Grid,
    Inbox,
    Tiles,
    PartitionState,
    should_use_tiles,
    aggregate_totals,
)

# Gives a standard error of 3%; balls of up to about a hundred vertices are counted exactly.
SKETCH_BITS = 10

# A vertex is widely reachable if at least this fraction of the pivots reaches it.
WIDE_REACH_FRACTION = 0.2
# Sample sizes to try. A sample is accepted if at most NOISY_VERTEX_FRACTION of all vertices are
# widely reachable and have a relative standard error above SAMPLING_ERROR.
PIVOT_COUNTS = (256, 1024, 4096)
SAMPLING_ERROR = 0.04
NOISY_VERTEX_FRACTION = 0.0005

# After h steps a ball holds the vertices within h hops. Each one added in step h contributes 1 / h.
BALL_GROWTH_RULE = PropagationRule(
    gathered=[
        "hll_union_agg(ball) AS ball",
        "max(hops) + 1 AS hops",
        "max(if(src = dst, size, NULL)) AS old_size",
        "max(if(src = dst, centrality, NULL)) AS old_centrality",
    ],
    state=[
        "ball",
        "hops",
        "greatest(hll_sketch_estimate(ball), old_size) AS size",
        "old_centrality + (size - old_size) / hops AS centrality",
        "size > old_size AS active",
    ],
)


def _filter_growable_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Keep the edges downstream of active vertices, since only balls there can still grow."""
    return lookup_endpoint(
        edges, downstream(edges, state.filter("active")), "src", "semi"
    )


def _estimate_with_sketches(graph: Layout) -> DataFrame:
    """Return ``(id, centrality)``. Only sketches that grew in the last step are propagated."""
    sketches = graph.vertices.groupBy("id").agg(
        F.hll_sketch_agg("id", SKETCH_BITS).alias("ball")
    )
    initial_state = sketches.selectExpr(
        "*", "0 AS hops", "1L AS size", "0D AS centrality", "true AS active"
    )
    final_state = run_to_fixpoint(
        graph,
        initial_state,
        SearchSpec(forward_routes, BALL_GROWTH_RULE, _filter_growable_edges),
    )
    return final_state.select("id", "centrality")


def _init_pivot_state(words: int, numbers: np.ndarray) -> PartitionState:
    """Set one bit per pivot. Two rows after the bitset hold each vertex's sums as raw doubles."""
    pivot_idx = np.flatnonzero(numbers)
    word, bit = np.divmod(numbers[0, pivot_idx].astype(np.uint64) - 1, 64)
    state = np.zeros((words + 2, numbers.size), np.uint64)
    state[word, pivot_idx] = 1 << bit
    return PartitionState(state[:words], state)


def _merge_bitsets(bits: np.ndarray, _: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(bits, starts)


def _update_pivot_state(hops: int, inbox: Inbox, own: np.ndarray) -> PartitionState:
    """Add 1 / hops and its square for each pivot that reaches a vertex for the first time."""
    seen, sums = own[:-2], own[-2:].view(np.float64)
    new_bits = inbox.folded(len(seen), np.uint64, np.bitwise_or) & ~seen
    new_counts = np.bitwise_count(new_bits).sum(axis=0)
    sums = sums + [new_counts / hops, new_counts / hops**2]
    return PartitionState(
        new_bits, np.vstack([seen | new_bits, sums.view(np.uint64)]), [new_counts.sum()]
    )


def _unpack_pivot_sums(kept: np.ndarray) -> np.ndarray:
    return np.vstack(
        [np.bitwise_count(kept[:-2]).sum(axis=0), kept[-2:].view(np.float64)]
    )


def _estimate_with_pivots(graph: Layout, pivot_count: int) -> DataFrame:
    """Return ``(id, sampled, error, is_wide)``: the centrality estimate and its standard error."""
    sources = graph.vertices.filter("out_rows > 0").select("id")
    sample_order = [F.xxhash64("id"), "id"]
    source_count = max(sources.count(), 1)
    pivot_count = min(pivot_count, source_count)
    words = -(-pivot_count // 64)
    scale = source_count / pivot_count
    pivot_number = F.row_number().over(Window.orderBy("id"))
    pivots = (
        sources.orderBy(*sample_order).limit(pivot_count).select("id", pivot_number)
    )
    grid = Grid(graph, words)
    tiles = Tiles(grid, graph.edges)
    with ScratchTables() as scratch:
        state = scratch.keep(grid.pack(pivots, partial(_init_pivot_state, words)))
        for hops in count(1):
            next_state = tiles.step(
                state,
                partial(_update_pivot_state, hops),
                grid.kept(state),
                _merge_bitsets,
            )
            state, metrics = scratch.supersede(next_state, *aggregate_totals("gained"))
            if not metrics["gained"]:
                break
        squared_deviations = f"greatest(squares - sum * sum / {pivot_count}, 0)"
        return materialize(
            grid.unpack(
                [state], ["pivots", "sum", "squares"], read=_unpack_pivot_sums
            ).selectExpr(
                "id",
                f"sum * {scale!r}D AS sampled",
                f"sqrt({squared_deviations} * {scale * (scale - 1)!r}D) AS error",
                f"pivots >= {WIDE_REACH_FRACTION * pivot_count!r}D AS is_wide",
            )
        )


def _fill_in_with_sketches(edges: DataFrame, pivot_estimates: DataFrame) -> DataFrame:
    """Use sketches for vertices that are not widely reachable; their ancestors are not either."""
    sketch_vertices = materialize(pivot_estimates.filter("NOT is_wide").select("id"))
    incoming_edges = materialize(
        lookup_endpoint(edges, sketch_vertices, "dst", "semi").select("src", "dst")
    )
    with laid_out(incoming_edges, value_bytes=2**SKETCH_BITS) as graph:
        joined = pivot_estimates.join(_estimate_with_sketches(graph), "id", "left")
    return joined.selectExpr(
        "id", "if(is_wide, sampled, nvl(centrality, 0)) AS centrality_estimate"
    )


@tidy
def harmonic_centrality(edges: DataFrame) -> DataFrame:
    """Return ``(id, centrality_estimate)``: the sum of 1 / distance from all other vertices.

    There is no limit on path length.
    """
    with laid_out(edges.select("src", "dst"), value_bytes=2**SKETCH_BITS) as graph:
        for pivot_count in PIVOT_COUNTS if should_use_tiles(graph) else ():
            pivot_estimates = _estimate_with_pivots(graph, pivot_count)
            noisy_vertices = pivot_estimates.filter(
                f"is_wide AND error > {SAMPLING_ERROR!r}D * sampled"
            )
            if noisy_vertices.count() <= NOISY_VERTEX_FRACTION * graph.vertex_count:
                break
        else:
            return _estimate_with_sketches(graph).toDF("id", "centrality_estimate")
    return _fill_in_with_sketches(graph.edges, pivot_estimates)
