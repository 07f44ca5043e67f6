"""Graph searches whose cost per step scales with the unconverged subgraph, not the whole graph.

Most of a web graph converges within a few steps, and the long tail, such as the pages of an
archive, is small. After each round of steps, edges that can no longer cause an update are pruned,
vertices with no remaining edges are finalised, and only the remaining subgraph is repartitioned.
Searches have no depth limit.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.islands import weakly_connected
from linkrank.operators.layout import Layout, Routes, laid_out
from linkrank.operators.lineage import materialize
from linkrank.operators.propagation import (
    BACKWARD_LINK,
    FORWARD_LINK,
    PATIENCE,
    Step,
    min_label_rule,
    spread,
)
from linkrank.operators.shortcuts import path_shortcuts
from linkrank.operators.skew import (
    literal,
    lookup_join,
    lookup_endpoint,
    lookup_endpoints,
)

# Up to this many open edges, pruning inactive components costs more than it saves.
FEW_EDGES = 50_000


class SearchSpec(NamedTuple):
    """The definition of a search for ``run_to_fixpoint``.

    Attributes:
        open_edges: selects the edges that may still propagate an update, given the state.
        shortcuts_of: builds additional shortcut edges along paths of open edges.
    """

    routes_of: Callable[[Layout], Routes]
    step: Step
    open_edges: Callable[[DataFrame, DataFrame], DataFrame]
    shortcuts_of: Callable[[DataFrame], DataFrame] | None = None


def build_label_search(
    build_routes: Callable[[Layout], Routes],
    directions: Mapping[str, str],
    toll: str | None = None,
) -> SearchSpec:
    """Build the search spec for ``propagation.min_label_rule``.

    No label can drop below the minimum active label, so labels at or below that bound are final.
    An edge is open if the receiver's label is not final and the sender's is active or not final.
    """

    def filter_open_edges(edges: DataFrame, state: DataFrame) -> DataFrame:
        min_active_labels = state.filter("active").agg(*map(F.min, directions)).first()
        conditions = []
        for (label_col, direction), min_label in zip(
            directions.items(), min_active_labels
        ):
            if min_label is not None:
                lower_bound = literal(min_label).cast(state.schema[label_col].dataType)
                conditions += [
                    _can_lower_label(label_col, lower_bound, "src", "dst")
                ] * (direction != BACKWARD_LINK)
                conditions += [
                    _can_lower_label(label_col, lower_bound, "dst", "src")
                ] * (direction != FORWARD_LINK)
        return lookup_endpoints(edges, state).filter(reduce(or_, conditions))

    return SearchSpec(
        build_routes,
        min_label_rule(directions, toll),
        filter_open_edges,
        path_shortcuts,
    )


def _can_lower_label(
    label_col: str, lower_bound: Column, sender: str, receiver: str
) -> Column:
    def can_decrease(endpoint: str) -> Column:
        return F.coalesce(F.col(f"{endpoint}_{label_col}") > lower_bound, F.lit(True))

    return can_decrease(receiver) & (can_decrease(sender) | F.col(f"{sender}_active"))


def _filter_active_edges(
    edges: DataFrame, state: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return the open edges, pruning components with no active vertex if above ``FEW_EDGES``."""
    edges = materialize(search.open_edges(edges, state).select(*edges.columns))
    if edges.count() <= FEW_EDGES:
        return edges
    components = weakly_connected(edges)
    active_components = (
        components.join(state.filter("active"), "id").select("component").distinct()
    )
    candidate_ids = lookup_join(
        components, materialize(active_components), "component", "semi"
    ).select("id")
    return materialize(
        lookup_endpoint(edges, candidate_ids, "src", "semi").select(*edges.columns)
    )


def run_to_fixpoint(graph: Layout, state: DataFrame, search: SearchSpec) -> DataFrame:
    """Run a search on all vertices until it converges, and return the state without ``active``."""
    progress = spread(search.routes_of(graph), state, search.step, PATIENCE)
    edges, converged_states = graph.edges, []
    while not progress.settled:
        state = materialize(progress.state)
        edges = _filter_active_edges(edges, state, search)
        if search.shortcuts_of and not converged_states:
            edges = materialize(
                edges.union(search.shortcuts_of(edges).select(*edges.columns))
            )
        with laid_out(edges, value_bytes=graph.value_bytes) as subgraph:
            converged_states.append(
                materialize(state.join(subgraph.vertices, "id", "anti"))
            )
            state = state.join(subgraph.vertices, "id", "semi")
            max_steps = PATIENCE * 2 ** len(converged_states)
            progress = spread(search.routes_of(subgraph), state, search.step, max_steps)
    return reduce(DataFrame.unionByName, converged_states, progress.state).drop(
        "active"
    )
