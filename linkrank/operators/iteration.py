"""Power iteration loop shared by all ranking algorithms.

Each iteration is one job with one shuffle. It checkpoints the inbound sums and totals them in the
same pass. Damping and the leak correction depend only on that total, so they become a projection
that the next iteration applies on read. Multiple walks over the same links run as columns of one
state and share the job.

Large graphs run the same iterations on ``tiles``, which shuffle a fraction of the bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.totals import total
from linkrank.operators.graph import link_counts, with_copies
from linkrank.operators.layout import Layout, LoadDirection, Routes
from linkrank.operators.lineage import RollingCheckpoint
from linkrank.operators.tiles import (
    Grid,
    Inbox,
    Tiles,
    PartitionState,
    should_use_tiles,
    aggregate_totals,
)


@dataclass(frozen=True)
class Walk:
    """A random walk's rank vector and restart (teleport) distribution.

    Attributes:
        name: the column that holds the vector.
        share: the fraction of the restart mass that a vertex with preference 1 receives.
        preference: a per-vertex column that scales ``share``; if omitted, all vertices have 1.
        coverage: the fraction of the restart mass assigned to the graph's vertices.
        weight: the link column that holds the transition probability.
        restarts_with: another walk whose restart mass this one uses instead of its own.
    """

    name: str
    damping: float
    share: float
    preference: str | None = None
    coverage: float = 1.0
    weight: str = "weight"
    restarts_with: str | None = None

    def restarted(self, mass: float) -> str:
        """Return the SQL expression for a vertex's share of the restart ``mass``."""
        # Spark would inline a scalar literal in its generated code and recompile it in every
        # iteration, whereas an array is passed in as data. The index is always 0.
        amount = f"array({float(mass * self.share)!r}D)[int(id IS NULL)]"
        return (
            f"{amount} * coalesce({self.preference}, 0)" if self.preference else amount
        )

    def leaked(self, inbound_mass: float) -> float:
        """Return 1 minus the sum of the damped vector, given the total mass received over links."""
        return 1 - (self.damping * inbound_mass + (1 - self.damping) * self.coverage)

    def restarting(self, leaked_mass: dict[str, float]) -> float:
        """Return the restart mass for an iteration, given each walk's leaked mass."""
        return 1 - self.damping + leaked_mass[self.restarts_with or self.name]

    def next_rank(self, leaked_mass: dict[str, float]) -> str:
        """Return the SQL expression that converts the walk's column of inbound sums to ranks."""
        restart_expr = self.restarted(self.restarting(leaked_mass))
        return f"{float(self.damping)!r}D * {self.name} + {restart_expr}"


@dataclass(frozen=True)
class Iteration:
    """The result of one iteration.

    Attributes:
        ranks: ``id`` and one column per walk, read from a checkpoint.
        leaked: the rank mass that each walk lost at dangling vertices and redistributed.
        packed: for tiled runs, the grid and the state that store the ranks without their ids.
    """

    number: int
    ranks: DataFrame
    leaked: dict[str, float]
    packed: tuple[Grid, DataFrame] | None = None


def build_transition_routes(graph: Layout) -> Routes:
    """Cache the transition matrix as ``(src, dst, weight)``, shuffling the edges once.

    A vertex with no in-edges gets a self-loop of weight 0. It then appears in every aggregation
    result, so the loop needs no outer join to retain it. Rows with negative ``copies`` retract
    earlier rows, and a pair whose copies sum to zero is dropped.
    """
    self_loops = graph.vertices.filter("in_degree = 0").selectExpr("id", "id", "0L")
    edges = with_copies(graph.edges).select("src", "dst", "copies")
    if hot_keys := graph.hot_vertices(LoadDirection.FORWARD):
        # Rows that cancel each other must not end up in different salt buckets.
        is_hot = hot_keys.slice_count("src") > 1
        edges = edges.filter(~is_hot).union(link_counts(edges.filter(is_hot)))
    return graph.routes(
        edges.union(self_loops),
        LoadDirection.FORWARD,
        F.expr("sum(copies) / greatest(max(out_degree), 1) AS weight"),
        sources=graph.vertices.select("id", "out_degree"),
        having="weight != 0 OR src = dst",
    )


class TiledMatrix(NamedTuple):
    """A transition matrix stored as tiles of edge counts.

    Attributes:
        out_degrees: ``id`` and either one shared out-degree column or one per walk.
        precision: the dtype of the shuffled messages; ranks and sums are always doubles.
    """

    tiles: Tiles
    out_degrees: DataFrame
    precision: type = np.float64


TransitionMatrix = Routes | TiledMatrix


def build_transition_matrix(
    graph: Layout, walk_count: int = 1, precision: type = np.float64
) -> TransitionMatrix:
    """Cache the transition matrix for ``walk_count`` walks, as routes or tiles to suit the graph."""
    if not should_use_tiles(graph):
        return build_transition_routes(graph)
    tiles = Tiles(Grid(graph, walk_count), with_copies(graph.edges), ["copies"])
    return TiledMatrix(tiles, graph.vertices.select("id", "out_degree"), precision)


def init_walk_ranks(vertices: DataFrame, walks: Sequence[Walk]) -> DataFrame:
    """Initialise each walk to its restart distribution; ``vertices`` holds the preferences."""
    return vertices.selectExpr(
        "id", *[f"{walk.restarted(1.0)} AS {walk.name}" for walk in walks]
    )


def _distribute_ranks(
    precision: type, ranks: np.ndarray, constants: np.ndarray
) -> PartitionState:
    """Divide ranks among the out-edges. The total outbound mass is the next inbound mass."""
    degrees = constants[: -len(ranks)]
    outbound = np.where(degrees > 0, ranks, 0.0)
    return PartitionState(
        (outbound / np.maximum(degrees, 1)).astype(precision),
        ranks,
        outbound.sum(axis=1),
    )


def _apply_damping(
    precision: type, dampings: list, restarts: list, inbox: Inbox, constants: np.ndarray
) -> PartitionState:
    damped_inbound = np.c_[dampings] * inbox.folded(len(dampings))
    ranks = damped_inbound + np.c_[restarts] * constants[-len(restarts) :]
    return _distribute_ranks(precision, ranks, constants)


def _cache_tile_constants(
    matrix: TiledMatrix, walks: Sequence[Walk], preferences: DataFrame | None
) -> DataFrame:
    """Cache each partition's out-degrees, followed by one row of preferences per walk."""
    grid = matrix.tiles.grid
    is_uniform = np.c_[[walk.preference is None for walk in walks]]

    def stack_constants(
        preference_values: np.ndarray | float, degrees: np.ndarray
    ) -> PartitionState:
        ones = np.ones_like(degrees[0])
        return PartitionState(
            kept=np.vstack([degrees, np.where(is_uniform, ones, preference_values)])
        )

    if preferences is None:
        constants = grid.pack(matrix.out_degrees, partial(stack_constants, 0))
    else:
        degrees = grid.pack(
            matrix.out_degrees, lambda values: PartitionState(kept=values)
        )
        columns = [f"double(coalesce({walk.preference or 0}, 0))" for walk in walks]
        constants = grid.pack(
            preferences.selectExpr("id", *columns), stack_constants, grid.kept(degrees)
        )
    return grid.graph.cache(grid.kept(constants))


def _iterate_on_tiles(
    matrix: TiledMatrix,
    walks: Sequence[Walk],
    first: Iteration,
    preferences: DataFrame | None,
    saves: RollingCheckpoint,
) -> Iterator[Iteration]:
    yield first
    grid = matrix.tiles.grid
    walk_names = [walk.name for walk in walks]
    constants = _cache_tile_constants(matrix, walks, preferences)
    mass_exprs = aggregate_totals(*walk_names)
    initial_ranks = first.ranks.selectExpr(
        "id", *[f"double({name})" for name in walk_names]
    )
    packed = grid.pack(
        initial_ranks, partial(_distribute_ranks, matrix.precision), constants
    )
    state, inbound_mass = saves.save(packed, *mass_exprs)
    for iteration in count(first.number + 1):
        leaked_mass = {
            walk.name: walk.leaked(inbound_mass[walk.name]) for walk in walks
        }
        restarts = [walk.restarting(leaked_mass) * walk.share for walk in walks]
        update = partial(
            _apply_damping, matrix.precision, [walk.damping for walk in walks], restarts
        )
        state, inbound_mass = saves.save(
            matrix.tiles.step(state, update, constants), *mass_exprs
        )
        yield Iteration(
            iteration, grid.unpack([state], walk_names), leaked_mass, (grid, state)
        )


def iterate(
    routes: TransitionMatrix,
    walks: Sequence[Walk],
    initial_ranks: DataFrame,
    preferences: DataFrame | None = None,
    *,
    done: int = 0,
    keep: int | None = 1,
) -> Iterator[Iteration]:
    """Yield the initial state, then successive iterations indefinitely.

    Args:
        initial_ranks: ``id`` and one column per walk, with a row for every vertex.
        preferences: ``id`` and the walks' preference columns; missing vertices default to 0.
        done: the number of iterations already applied to ``initial_ranks``.
        keep: the number of most recent iterations that stay readable, or None to retain all.
    """
    checkpoints = RollingCheckpoint(keep)
    first = Iteration(done, initial_ranks, {walk.name: 0.0 for walk in walks})
    run_iterations = (
        _iterate_on_tiles if isinstance(routes, TiledMatrix) else _iterate_on_rows
    )
    return run_iterations(routes, walks, first, preferences, checkpoints)


def _iterate_on_rows(
    routes: Routes,
    walks: Sequence[Walk],
    first: Iteration,
    preferences: DataFrame | None,
    saves: RollingCheckpoint,
) -> Iterator[Iteration]:
    sum_exprs = [
        F.expr(f"sum({walk.weight} * {walk.name}) AS {walk.name}") for walk in walks
    ]
    mass_exprs = [total(walk.name).alias(walk.name) for walk in walks]
    target_id = F.col("dst").alias("id")
    ranks, leaked_mass = first.ranks, first.leaked
    for iteration in count(first.number):
        yield Iteration(iteration, ranks, leaked_mass)
        inbound = routes.send(ranks).groupBy(target_id).agg(*sum_exprs)
        if preferences is not None:
            inbound = inbound.join(preferences.hint("shuffle_hash"), "id", "left")
        inbound, inbound_mass = saves.save(inbound, *mass_exprs)
        leaked_mass = {
            walk.name: walk.leaked(inbound_mass[walk.name]) for walk in walks
        }
        rank_exprs = [f"{walk.next_rank(leaked_mass)} AS {walk.name}" for walk in walks]
        ranks = inbound.selectExpr("id", *rank_exprs)


def get_ranks_after(num_iterations: int, run: Iterator[Iteration]) -> DataFrame:
    """Return the ranks after ``num_iterations`` iterations of a fresh run."""
    return next(islice(run, num_iterations, None)).ranks
