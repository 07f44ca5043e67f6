"""Find a large set of vertices that stay connected when any single vertex or edge is removed.

Colour the vertices red and blue at random, and grow one connected set in each colour. Removing a
vertex leaves at least one set intact, so the vertices adjacent to both stay connected. So does any
vertex with two neighbours among those. This *core* is valid after any number of iterations, and in
a well-connected graph it quickly covers nearly every vertex.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.layout import Layout, LoadDirection
from linkrank.operators.lineage import RollingCheckpoint, tidy
from linkrank.operators.tiles import (
    Grid,
    Inbox,
    Tiles,
    PartitionState,
    aggregate_totals,
)

# Per-vertex bit flags. Shifted by COLOUR_SHIFT, RED and BLUE mark which set the vertex may join.
RED, BLUE, CORE, TWICE_CORE = 1, 2, 4, 8
COLOUR_SHIFT = 4
# Stop iterating once a step increases the number of set flags by no more than this fraction.
MIN_GROWTH = 0.005
MAX_STEPS = 24


def _build_state(flags: np.ndarray) -> PartitionState:
    flags = flags.astype(np.uint8)
    outgoing_flags = flags & (RED | BLUE | CORE)
    return PartitionState(
        outgoing_flags, flags, [np.bitwise_count(outgoing_flags).sum()]
    )


def _reduce_neighbour_flags(
    flags: np.ndarray, _: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Combine the flags of each target's neighbours; a tile lists each neighbour only once."""
    core_counts = np.add.reduceat(flags & CORE, starts, dtype=np.int64) // CORE
    return (
        np.bitwise_or.reduceat(flags, starts) | (core_counts > 1) * TWICE_CORE
    ).astype(np.uint8)


def _merge_flags(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return one | other | (one & other & CORE) * (TWICE_CORE // CORE)


def _grow_core(inbox: Inbox, own: np.ndarray) -> PartitionState:
    neighbour_flags = inbox.folded(1, np.uint8, _merge_flags)
    is_core = ((neighbour_flags | own) & (RED | BLUE) == RED | BLUE) | (
        neighbour_flags & TWICE_CORE > 0
    )
    return _build_state(
        own | (neighbour_flags & (own >> COLOUR_SHIFT)) | is_core * CORE
    )


@tidy
def solid_core(graph: Layout) -> DataFrame:
    """Return ``(id, is_core)`` for every vertex, treating the graph as undirected."""
    roots = graph.vertices.orderBy(
        F.expr(LoadDirection.TWO_WAY.value).desc(), "id"
    ).take(2)
    flags = F.when(F.hash("id") < 0, RED << COLOUR_SHIFT).otherwise(
        BLUE << COLOUR_SHIFT
    )
    for root, colour in zip(roots, (RED, BLUE)):
        flags = F.when(
            F.col("id") == root.id, colour << COLOUR_SHIFT | colour
        ).otherwise(flags)
    links = graph.edges.filter("src != dst")
    undirected_links = links.select("src", "dst").union(links.select("dst", "src"))
    grid = Grid(graph, links_per_edge=2)
    checkpointer = RollingCheckpoint()
    tiles = Tiles(grid, undirected_links)
    metric_exprs = aggregate_totals("reached")
    state, metrics = checkpointer.save(
        grid.pack(graph.vertices.select("id", flags), _build_state), *metric_exprs
    )
    for _ in range(MAX_STEPS):
        previous_reached = metrics["reached"]
        state, metrics = checkpointer.save(
            tiles.step(state, _grow_core, grid.kept(state), _reduce_neighbour_flags),
            *metric_exprs
        )
        if metrics["reached"] <= previous_reached * (1 + MIN_GROWTH):
            break
    vertex_flags = grid.unpack([state], ["flags"], np.int8)
    return vertex_flags.select(
        "id", (F.col("flags").bitwiseAND(CORE) > 0).alias("is_core")
    )
