"""Pregel-style message passing that propagates values along edges until convergence.

Each vertex also sends a message to itself, which carries its state through the step's single
shuffle. A step therefore reads the previous state once, and several steps run as one job between
checkpoints. Under a ``PropagationRule``, only ``active`` vertices (those that changed in the
previous step) propagate to their neighbors.
"""

from collections.abc import Callable, Mapping
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.layout import Layout, LoadDirection, Routes
from linkrank.operators.lineage import RollingCheckpoint

STEPS_PER_CHECKPOINT = 6
# A search that exceeds this many steps is traversing long paths and gets optimized for them.
PATIENCE = 24

# SQL predicates on ``two_way_routes`` rows: forward edges, reversed edges, or both.
FORWARD_LINK = "along"
BACKWARD_LINK = "NOT along"
ANY_LINK = "true"


class PropagationRule(NamedTuple):
    """One propagation step, defined by SQL expressions.

    Attributes:
        gathered: aggregates over a vertex's incoming messages. A message has the columns of its
            edge and of its sender's state; the self-message has ``src = dst``.
        state: the columns of the next state, including ``active``, in terms of the aggregates.
    """

    gathered: list[str]
    state: list[str]

    def __call__(self, messages: DataFrame) -> DataFrame:
        """Aggregate one step's messages into the next state."""
        filtered = messages.filter("active OR src = dst")
        aggregated = filtered.groupBy(F.col("dst").alias("id")).agg(
            *map(F.expr, self.gathered)
        )
        return aggregated.selectExpr("id", *self.state)


Step = Callable[[DataFrame], DataFrame]


class PropagationResult(NamedTuple):
    """A checkpointed per-vertex state, and whether it has converged."""

    state: DataFrame
    settled: bool


def with_self_loops(graph: Layout, edges: DataFrame) -> DataFrame:
    """Give every vertex exactly one self-loop, with null in any extra columns."""
    self_loops = graph.vertices.selectExpr("id AS src", "id AS dst")
    return edges.filter("src != dst").unionByName(self_loops, allowMissingColumns=True)


def two_way_routes(graph: Layout) -> Routes:
    """Cache every edge in both directions, with ``along`` marking the original direction."""
    edges = graph.edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
    )
    return graph.routes(with_self_loops(graph, edges), LoadDirection.TWO_WAY)


def forward_routes(graph: Layout) -> Routes:
    """Cache the edges in their original direction."""
    return graph.routes(with_self_loops(graph, graph.edges), LoadDirection.FORWARD)


def min_label_rule(
    directions: Mapping[str, str], edge_cost: str | None = None
) -> PropagationRule:
    """Build a rule that assigns each vertex the minimum label reaching it; null means unlabeled.

    Args:
        directions: maps each label column to a predicate selecting the edges it may traverse.
        edge_cost: SQL expression added to a numeric label for each edge traversed.
    """
    aggs = []
    for name, predicate in directions.items():
        incoming = f"{name} + {edge_cost}" if edge_cost else name
        candidate = (
            f"CASE WHEN src = dst THEN {name} WHEN {predicate} THEN {incoming} END"
        )
        aggs += [
            f"min({candidate}) AS {name}",
            f"min(if(src = dst, {name}, NULL)) AS old_{name}",
        ]
    has_changed = " OR ".join(f"NOT {name} <=> old_{name}" for name in directions)
    return PropagationRule(aggs, [*directions, f"{has_changed} AS active"])


def spread(
    routes: Routes, state: DataFrame, step: Step, max_steps: int
) -> PropagationResult:
    """Repeat a step, such as a ``PropagationRule``, while any vertex is active.

    Args:
        routes: edges that include exactly one self-loop per vertex.
        state: ``id`` and the step's state columns, for every vertex.
        max_steps: stop at the first checkpoint at or after this many steps, even if not converged.
    """
    active_count = F.count_if("active").alias("active")
    checkpointer = RollingCheckpoint()
    for step_count in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            state = step(routes.send(state))
        state, metrics = checkpointer.save(state, active_count)
        if not metrics["active"] or step_count >= max_steps:
            return PropagationResult(state, settled=not metrics["active"])
