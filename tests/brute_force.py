"""Plain single-machine versions of the graph computations, written for clarity only."""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from itertools import combinations, islice

import numpy as np
import pyarrow.parquet as pq

from linkrank.sources.tables import table_path

Edges = list[tuple]


def load(data_dir: str, table: str, *columns: str) -> list[tuple]:
    data = pq.read_table(table_path(data_dir, table), columns=list(columns)).to_pydict()
    return list(zip(*(data[column] for column in columns)))


def load_edges(data_dir: str) -> Edges:
    return [
        edge for edge in load(data_dir, "link_edges", "src", "dst") if None not in edge
    ]


def load_updated_edges(data_dir: str) -> Edges:
    copies = Counter(load_edges(data_dir))
    feed = load(
        data_dir, "link_changes", "seen_at", "change_id", "src", "dst", "copies"
    )
    for _, _, src, dst, count in sorted(
        row for row in feed if None not in row and row[-1] >= 0
    ):
        copies[src, dst] = count
    return list(copies.elements())


def vertices(edges: Edges) -> list:
    return sorted({vertex for edge in edges for vertex in edge})


def index_edges(edges: Edges) -> tuple[list, np.ndarray, np.ndarray]:
    ids = vertices(edges)
    index = {vertex: number for number, vertex in enumerate(ids)}
    src, dst = (np.array([index[edge[end]] for edge in edges], int) for end in (0, 1))
    return ids, src, dst


def ranks(edges: Edges, iterations: int = 20, damping: float = 0.8) -> dict:
    if not edges:
        return {}
    ids, src, dst = index_edges(edges)
    size, out_degree = len(ids), np.bincount(src)
    rank = np.full(size, 1 / size)
    for _ in range(iterations):
        inbound = np.bincount(dst, rank[src] / out_degree[src], size)
        damped = damping * inbound + (1 - damping) / size
        rank = damped + (1 - damped.sum()) / size
    return dict(zip(ids, rank))


def distance(first: dict, second: dict) -> float:
    assert first.keys() == second.keys()
    return sum(abs(first[vertex] - second[vertex]) for vertex in first)


def l1_distance(first: dict, second: dict) -> float:
    return sum(
        abs(first.get(vertex, 0) - second.get(vertex, 0)) for vertex in first | second
    )


def personalized_ranks(edges: Edges, origins: Iterable) -> dict:
    """Map each origin to the time shares, above 0, of a walk that always restarts there."""
    ids, src, dst = index_edges(edges)
    weight = 1 / np.bincount(src)[src]
    scores = {}
    for origin in origins:
        home = np.array([vertex == origin for vertex in ids], dtype=float)
        score = home
        for _ in range(40):
            moved = 0.8 * np.bincount(dst, score[src] * weight, len(ids))
            score = moved + (1 - moved.sum()) * home
        scores[origin] = {ids[index]: score[index] for index in np.flatnonzero(score)}
    return scores


def successors(edges: Edges) -> dict:
    targets = defaultdict(set)
    for src, dst in edges:
        targets[src].add(dst)
    return targets


def reverse_edges(edges: Edges) -> Edges:
    return [(dst, src) for src, dst in edges]


def bfs_distances(targets: dict, start: object, limit: int | None = None) -> dict:
    hops, frontier, depth = {start: 0}, {start}, 0
    while frontier and depth != limit:
        depth += 1
        frontier = set().union(*(targets[vertex] for vertex in frontier)) - hops.keys()
        hops.update(dict.fromkeys(frontier, depth))
    return hops


def strong_components(edges: Edges) -> dict:
    """Map each vertex to the set of those that it reaches and that reach it."""
    forward = successors(edges)
    backward = successors(reverse_edges(edges))
    component = {}
    for vertex in vertices(edges):
        if vertex not in component:
            members = (
                bfs_distances(forward, vertex).keys()
                & bfs_distances(backward, vertex).keys()
            )
            component.update(dict.fromkeys(members, frozenset(members)))
    return component


def weak_component_rows(edges: Edges) -> list[tuple]:
    components = set(strong_components(edges + reverse_edges(edges)).values())
    named = [(members, min(members)) for members in components]
    return sorted(
        (vertex, name, len(members)) for members, name in named for vertex in members
    )


def strong_component_rows(edges: Edges) -> list[tuple]:
    targets, rows = successors(edges), []
    for members in set(strong_components(edges).values()):
        reached = set().union(*(targets[vertex] for vertex in members))
        summary = (min(members), len(members), bool(reached) and reached <= members)
        rows += [(vertex, *summary) for vertex in members]
    return sorted(rows)


def bow_tie_rows(edges: Edges) -> list[tuple]:
    if not edges:
        return []
    core = min(set(strong_components(edges).values()), key=lambda c: (-len(c), min(c)))
    regions = dict.fromkeys(vertices(edges), "island")
    searches = {
        "tendril": edges + reverse_edges(edges),
        "out": edges,
        "in": reverse_edges(edges),
    }
    for region, links in searches.items():
        regions.update(
            dict.fromkeys(bfs_distances(successors(links), min(core)), region)
        )
    return sorted((regions | dict.fromkeys(core, "core")).items())


def peeling_rows(edges: Edges) -> list[tuple]:
    remaining, removed_in, passes = set(vertices(edges)), {}, 0
    while dead := remaining - {src for src, dst in edges if dst in remaining}:
        passes += 1
        removed_in.update(dict.fromkeys(dead, passes))
        remaining -= dead
    degree = Counter(src for src, dst in edges if dst in remaining)
    return [
        (vertex, removed_in.get(vertex), degree[vertex]) for vertex in vertices(edges)
    ]


def nearest_origin_rows(edges: Edges, origins: Iterable) -> list[tuple]:
    targets = successors(edges)
    routes = defaultdict(list)
    for origin in origins:
        for vertex, hops in bfs_distances(targets, origin).items():
            routes[vertex].append((hops, origin))
    return [
        (vertex, *min(routes[vertex], default=(None, None)))
        for vertex in vertices(edges)
    ]


def count_supporters(edges: Edges, chosen: Iterable) -> dict:
    """Map ``(vertex, hops)`` to the number of other vertices within that many links of it."""
    sources = successors(reverse_edges(edges))
    counts = {}
    for vertex in chosen:
        at_depth = Counter(bfs_distances(sources, vertex, 3).values())
        for hops in (1, 2, 3):
            counts[vertex, hops] = sum(at_depth[depth] for depth in range(1, hops + 1))
    return counts


def harmonic_centralities(edges: Edges, chosen: Iterable) -> dict:
    sources = successors(reverse_edges(edges))
    return {
        v: sum(1 / hops for hops in bfs_distances(sources, v).values() if hops)
        for v in chosen
    }


def _neighbours(edges: Edges) -> dict:
    linked = successors(edges + reverse_edges(edges))
    return {vertex: linked[vertex] - {vertex} for vertex in vertices(edges)}


def core_rows(edges: Edges) -> list[tuple]:
    remaining, rows, k = _neighbours(edges), [], 0
    while remaining:
        weak = [vertex for vertex, others in remaining.items() if len(others) <= k]
        rows += [(vertex, k) for vertex in weak]
        k += not weak
        for vertex in weak:
            for other in remaining.pop(vertex):
                remaining[other].discard(vertex)
    return sorted(rows)


def triangle_rows(edges: Edges) -> list[tuple]:
    linked, rows = _neighbours(edges), []
    for vertex, others in linked.items():
        closed = sum(len(others & linked[other]) for other in others)
        size = len(others)
        rows.append(
            (vertex, size, closed // 2, closed / (size * (size - 1)) if closed else 0)
        )
    return rows


def cocited_rows(edges: Edges, min_citers: int) -> list[tuple]:
    citers = successors([(dst, src) for src, dst in edges if src != dst])
    return [
        (a, b, common, common / len(citers[a] | citers[b]))
        for a, b in combinations(sorted(citers), 2)
        if (common := len(citers[a] & citers[b])) >= min_citers
    ]


def average_ranks(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return (
        np.searchsorted(ordered, values) + np.searchsorted(ordered, values, "right") + 1
    ) / 2


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    dx = np.sign(x[:, None] - x)
    dy = np.sign(y[:, None] - y)
    kendall = (dx * dy).sum() / np.sqrt(abs(dx).sum() * abs(dy).sum())
    return (
        np.corrcoef(x, y)[0, 1],
        np.corrcoef(average_ranks(x), average_ranks(y))[0, 1],
        kendall,
    )


def area_under_roc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    gaps = np.array(list(positives))[:, None] - np.array(list(negatives))
    return (gaps > 0).mean() + (gaps == 0).mean() / 2


def modularity(edges: Edges, community: dict) -> float:
    bonds = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    inside = sum(len({community[vertex] for vertex in bond}) == 1 for bond in bonds)
    volumes = Counter(community[vertex] for bond in bonds for vertex in bond)
    return inside / len(bonds) - sum(
        (ends / (2 * len(bonds))) ** 2 for ends in volumes.values()
    )


def popular_suggestions(edges: Edges, k: int = 10) -> set:
    targets = successors(edges)
    sources = successors(reverse_edges(edges))
    popular = sorted(
        vertices(edges), key=lambda vertex: (-len(sources[vertex]), vertex)
    )
    suggestions = set()
    for src, linked in targets.items():
        unlinked = (dst for dst in popular if dst != src and dst not in linked)
        suggestions.update((src, dst) for dst in islice(unlinked, k))
    return suggestions


def _connected_components(linked: dict) -> list[set]:
    found, left = [], set(linked)
    while left:
        found.append(set(bfs_distances(linked, next(iter(left)))))
        left -= found[-1]
    return found


def _component_labels(linked: dict) -> dict:
    return {
        v: least
        for island in _connected_components(linked)
        for least in [min(island)]
        for v in island
    }


def spanning_forest_rows(edges: Edges) -> list[tuple]:
    strengths = Counter(tuple(sorted(edge)) for edge in edges if edge[0] != edge[1])
    tree = {vertex: {vertex} for vertex in vertices(edges)}
    kept = []
    for a, b in sorted(strengths, key=lambda bond: (-strengths[bond], bond)):
        small, large = sorted((tree[a], tree[b]), key=len)
        if small is not large:
            kept.append((a, b))
            large |= small
            tree.update(dict.fromkeys(small, large))
    least = _component_labels(_neighbours(kept))
    return sorted((a, b, strengths[a, b], least[a]) for a, b in kept)


def _components_after_removal(
    linked: dict, lost: object, island_size: int
) -> list[tuple[int, set]]:
    """Return each piece's size and the lost vertex's neighbours in it.

    Pieces grow in turn, and the last one that is still growing holds all that the others lack.
    """
    owner = {start: start for start in linked[lost]}
    pieces = {start: ({start}, deque([start])) for start in linked[lost]}
    while len(growing := [name for name, (_, queue) in pieces.items() if queue]) > 1:
        for name in filter(pieces.__contains__, growing):
            members, queue = pieces[name]
            for vertex in linked[queue.popleft()] - members - {lost}:
                if owner.get(vertex) != name:
                    others, waiting = pieces.pop(
                        owner.get(vertex), ([vertex], [vertex])
                    )
                    members.update(others)
                    queue.extend(waiting)
                    owner.update(dict.fromkeys(others, name))
    rest = (
        island_size
        - 1
        - sum(len(members) for members, queue in pieces.values() if not queue)
    )
    return [
        (rest if queue else len(part), part & linked[lost])
        for part, queue in pieces.values()
    ]


def cut_rows(edges: Edges) -> list[tuple]:
    linked, rows, firm = _neighbours(edges), [], {}
    for island in _connected_components(linked):
        for vertex in island:
            pieces = _components_after_removal(linked, vertex, len(island))
            sizes = sorted(size for size, _ in pieces)
            bridged = {other for _, near in pieces if len(near) == 1 for other in near}
            firm[vertex] = linked[vertex] - bridged
            rows.append(
                (vertex, len(sizes), len(sizes) > 1, sum(sizes[:-1]), len(bridged))
            )
    least = _component_labels(firm)
    return sorted((*row, least[row[0]]) for row in rows)


def bicliques(
    edges: Edges, min_sources: int, min_targets: int
) -> dict[tuple, frozenset]:
    """Map each core's targets to its sources, which are an intersection of targets' sources."""
    edges = [edge for edge in edges if edge[0] != edge[1]]
    targets = successors(edges)
    sources = successors(reverse_edges(edges))
    found = {}
    waiting = [frozenset(all_of_one) for all_of_one in sources.values()]
    while waiting:
        group = waiting.pop()
        if len(group) >= min_sources and group not in found:
            shares = Counter(target for source in group for target in targets[source])
            found[group] = tuple(
                sorted(one for one in shares if shares[one] == len(group))
            )
            waiting += [
                group & sources[one] for one in shares if shares[one] >= min_sources
            ]
    return {
        shared: group for group, shared in found.items() if len(shared) >= min_targets
    }


def core_summary_rows(edges: Edges) -> list[tuple]:
    cores = bicliques(edges, 10, 5).items()
    return sorted(
        (",".join(map(str, to)), len(to), len(by), min(by)) for to, by in cores
    )


def equivalence_rows(edges: Edges) -> list[tuple]:
    names, before = dict.fromkeys(vertices(edges)), None
    while names != before:
        heard, firsts, before = defaultdict(Counter), {}, names
        for src, dst in edges:
            heard[src]["to", before[dst]] += 1
            heard[dst]["from", before[src]] += 1
        names = {
            v: firsts.setdefault((before[v], frozenset(heard[v].items())), v)
            for v in before
        }
    sizes = Counter(names.values())
    return [(vertex, name, sizes[name]) for vertex, name in names.items()]


def origin_shares(edges: Edges, chosen: Iterable, damping: float = 0.8) -> dict:
    """Map each chosen vertex to the shares of its origins."""
    ids, src, dst = index_edges(edges)
    weight = damping / np.bincount(src)[src]
    shares = {}
    for vertex in chosen:
        walks = own = np.array([one == vertex for one in ids], dtype=float)
        for _ in range(80):
            walks = own + np.bincount(src, weight * walks[dst], len(ids))
        shares[vertex] = dict(zip(ids, walks / walks.sum()))
    return shares


def betweenness(edges: Edges) -> dict:
    ids, src, dst = index_edges(sorted(set(edges)))
    scores = np.zeros(len(ids))
    firsts = np.searchsorted(src, np.arange(len(ids) + 1))
    for start in np.unique(src):
        paths = np.zeros(len(ids))
        frontier = np.array([start])
        steps = []
        paths[start] = 1
        while len(frontier):
            degrees = firsts[frontier + 1] - firsts[frontier]
            ahead = np.repeat(firsts[frontier + 1] - degrees.cumsum(), degrees)
            leaving = ahead + np.arange(len(ahead))
            leaving = leaving[paths[dst[leaving]] == 0]
            steps.append((src[leaving], dst[leaving]))
            np.add.at(paths, dst[leaving], paths[src[leaving]])
            frontier = np.unique(dst[leaving])
        through = np.zeros(len(ids))
        for near, far in reversed(steps[1:]):
            np.add.at(through, near, paths[near] / paths[far] * (1 + through[far]))
        scores += through
    return dict(zip(ids, scores / max(len(ids) * (len(ids) - 1), 1)))
