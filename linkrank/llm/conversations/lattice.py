"""Build a conversation's edit lattice and find its shortest path with bidirectional Dijkstra.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn
pairs. A lattice node is the number of rows consumed plus a *state*: the initial of the last role
emitted. Each row adds a *layer* of state transitions, one for each edit allowed on that row.

Consecutive layers can be condensed into a single layer whose transitions are their shortest paths.
This preserves the overall shortest path, so a long conversation can be split across many tasks.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

START = "^"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
END = "$"
EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"

# A row is encoded as its role's initial or ``OTHER_ROLE``, uppercased if the row is truncated.
OTHER_ROLE = "o"
UNUSABLE = "x"

SHAPE_CACHE_SIZE = 4096
FORWARD, REVERSE = 1, -1


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free; retaining a truncated one adds ``truncated``."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                f"no cost may be negative, and inserting must not be free: {self}"
            )


class Transition(NamedTuple):
    """An edge between two states. It advances to the next layer unless ``advance`` is 0."""

    source: str
    target: str
    letter: str
    cost: int
    advance: int = 1


class Path(NamedTuple):
    """A path through the lattice, ordered by cost with ties broken by ``letters`` in ASCII order."""

    cost: int
    letters: str


Layer = Sequence[Transition]
Node = tuple[int, str]


def _neighbours(
    layers: Sequence[Layer], node: Node, direction: int
) -> Iterator[tuple[Node, Transition]]:
    depth, state = node
    for start in [depth] if direction == FORWARD else [depth - 1, depth]:
        for edge in layers[start] if 0 <= start < len(layers) else ():
            if direction == FORWARD and edge.source == state:
                yield (start + edge.advance, edge.target), edge
            elif (
                direction == REVERSE
                and edge.target == state
                and start + edge.advance == depth
            ):
                yield (start, edge.source), edge


def find_shortest_path(
    layers: Sequence[Layer], source: str, target: str
) -> Path | None:
    """Return the shortest path through all layers from ``source`` to ``target``, if one exists.

    Both searches continue until their combined frontier cost exceeds that of the best path. By then
    every minimum-cost path has an edge connecting the two settled sets, so all ties have been
    compared. Among equal-cost nodes, each search settles the one closest to its origin first,
    because a zero-cost edge can still give the others a lexicographically smaller path.
    """
    heaps = {FORWARD: [(0, 0, "", source)], REVERSE: [(0, -len(layers), "", target)]}
    settled: dict[int, dict[Node, Path]] = {FORWARD: {}, REVERSE: {}}
    best = None
    while all(heaps.values()):
        if best and sum(heap[0][0] for heap in heaps.values()) > best.cost:
            break
        direction = min(heaps, key=lambda side: (heaps[side][0][0], len(settled[side])))
        cost, signed_depth, letters, state = heappop(heaps[direction])
        node = (signed_depth * direction, state)
        if node in settled[direction]:
            continue
        settled[direction][node] = Path(cost, letters)
        for neighbour, edge in _neighbours(layers, node, direction):
            extended = (
                letters + edge.letter if direction == FORWARD else edge.letter + letters
            )
            if rest := settled[-direction].get(neighbour):
                joined = (
                    extended + rest.letters
                    if direction == FORWARD
                    else rest.letters + extended
                )
                candidate = Path(cost + edge.cost + rest.cost, joined)
                best = min(best or candidate, candidate)
            if neighbour not in settled[direction]:
                heappush(
                    heaps[direction],
                    (
                        cost + edge.cost,
                        neighbour[0] * direction,
                        extended,
                        neighbour[1],
                    ),
                )
    return best


def _trace_path(layers: Sequence[Layer], state: str, letters: str) -> Iterator[str]:
    depth, trace = 0, state
    for letter in letters:
        edge = next(
            e for e in layers[depth] if e.source == trace[-1] and e.letter == letter
        )
        trace += letter + edge.target
        if edge.advance:
            yield trace
            depth, trace = depth + 1, edge.target


class LatticeSolver:
    """Solves lattices encoded as one code per layer, caching results for repeated inputs."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._insertions = [
            Transition(*step, INSERT, costs.insert, 0)
            for step in EXPECTED_NEXT_ROLE.items()
        ]
        self._ending = [
            *self._insertions,
            *(Transition(s, END, END, 0) for s in (START, ASSISTANT)),
        ]
        self._layer = lru_cache(SHAPE_CACHE_SIZE)(self._layer)
        self.trails = lru_cache(SHAPE_CACHE_SIZE)(self.trails)

    def _layer(self, code: str) -> Layer:
        if len(code) > 1:
            return [Transition(*edge) for edge in json.loads(code)]
        edges = [
            *self._insertions,
            *(Transition(s, s, DELETE, self._costs.delete) for s in EXPECTED_NEXT_ROLE),
        ]
        if code == UNUSABLE:
            return edges
        role = code.lower()
        penalty = self._costs.truncated * code.isupper()
        for state, expected_role in EXPECTED_NEXT_ROLE.items():
            if role == expected_role or (state, role) == (START, SYSTEM):
                edges.append(Transition(state, role, KEEP, penalty))
            if role != expected_role:
                edges.append(
                    Transition(
                        state, expected_role, REROLE, penalty + self._costs.rerole
                    )
                )
        return edges

    def condensed(self, codes: Sequence[str]) -> str:
        """Condense the given layers into one equivalent layer and return its code.

        Its transition letters are digits that preserve the lexicographic order of the paths.
        """
        layers, edges = list(map(self._layer, codes)), []
        for source in EXPECTED_NEXT_ROLE:
            paths = {
                target: find_shortest_path(layers, source, target)
                for target in EXPECTED_NEXT_ROLE
            }
            ordered = sorted(
                (path.letters, target, path.cost)
                for target, path in paths.items()
                if path
            )
            edges += [
                (source, target, str(rank), cost)
                for rank, (_, target, cost) in enumerate(ordered)
            ]
        return json.dumps(edges)

    def trails(
        self, codes: Sequence[str], source: str = START, target: str = END
    ) -> list[str]:
        """Return the shortest path as one trace per layer.

        A trace is the starting state followed by each transition's letter and target state. For
        example, ``^IuKa`` inserts a user turn at the start and then keeps an assistant turn.
        """
        layers = [*map(self._layer, codes), *[self._ending] * (target == END)]
        traces = list(
            _trace_path(
                layers, source, find_shortest_path(layers, source, target).letters
            )
        )
        if target == END:
            end_trace = traces.pop()
            traces[-1] += end_trace[1:]
        return traces
