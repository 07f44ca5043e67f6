"""What the stages, rankings and reports should return, worked out with plain loops.

Each function is named after its job and yields that job's rows for a ``Crawl``. None shares any
code with the library or with its SQL statements.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from tests import brute_force


class Crawl:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.edges = brute_force.load_edges(data_dir)
        self.vertices = brute_force.vertices(self.edges)
        self.pairs = Counter(self.edges)
        self.leaving = Counter(src for src, _ in self.edges)
        self.entering = Counter(dst for _, dst in self.edges)
        self.published = dict(self.load("published_ranks", "id", "rank_value"))
        self.sites = dict(
            row for row in self.load("web_pages", "id", "site_id") if None not in row
        )
        self.spam_votes = Counter()
        for page, is_spam in self.load("spam_verdicts", "id", "is_spam"):
            self.spam_votes[page] += {True: 1, False: -1, None: 0}[is_spam]
        self.carried = {
            (src, dst): self.published.get(src, 0) * (copies / self.leaving[src])
            for (src, dst), copies in self.pairs.items()
        }

    def load(self, table, *columns):
        return brute_force.load(self.data_dir, table, *columns)


def _grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def _best_first(scores):
    return list(
        enumerate(sorted(scores, key=lambda page: (-scores[page], page)), start=1)
    )


def _walk(crawl):
    """Yield for each of 20 iterations the ranks before, damped and after, and the trust."""
    ids, src, dst = brute_force.indexed(crawl.edges)
    size, degree = len(ids), np.bincount(src)[src]
    is_good = np.array([crawl.spam_votes[page] < 0 for page in ids])
    rank = np.ones(size) / max(size, 1)
    trust = is_good / max(size, 1)
    for _ in range(20 if size else 0):
        damped = 0.2 / size + 0.8 * np.bincount(dst, rank[src] / degree, size)
        leak = (1 - damped.sum()) / size
        trust = 0.8 * np.bincount(dst, trust[src] / degree, size) + is_good * (
            0.2 / size + leak
        )
        before, rank = rank, damped + leak
        yield before, damped, rank, trust


def dangling_vertices(crawl):
    return [
        (page, count)
        for page, count in crawl.entering.items()
        if not crawl.leaving[page]
    ]


def vertex_degrees(crawl):
    targets, sources = (Counter(pair[end] for pair in crawl.pairs) for end in (0, 1))
    for page in crawl.vertices:
        yield page, crawl.leaving[page], crawl.entering[page], targets[page], sources[
            page
        ]


def transition_matrix(crawl):
    return [
        (src, dst, copies / crawl.leaving[src])
        for (src, dst), copies in crawl.pairs.items()
    ]


def rank_mass(crawl):
    ranks = {page: crawl.published.get(page, 0) for page in crawl.vertices}
    dangling = sum(rank for page, rank in ranks.items() if not crawl.leaving[page])
    stale = sum(rank for page, rank in crawl.published.items() if page not in ranks)
    damped = 0.2 * bool(ranks) + 0.8 * sum(crawl.carried.values())
    yield len(ranks), sum(ranks.values()), dangling, stale, damped, 1 - damped


def damping_sweep(crawl):
    usual = brute_force.ranks(crawl.edges)
    for percent in (50, 80, 85, 95):
        for page, rank in brute_force.ranks(crawl.edges, damping=percent / 100).items():
            yield percent, page, rank, rank / usual[page]


def trusted_rank_share(crawl):
    for *_, rank, trust in list(_walk(crawl))[-1:]:
        yield from zip(crawl.vertices, rank, trust, trust / rank)


def rank_without_spam(crawl):
    clean = [
        edge for edge in crawl.edges if all(crawl.spam_votes[end] <= 0 for end in edge)
    ]
    return brute_force.ranks(clean).items()


def site_graph_rank(crawl):
    links = [tuple(map(crawl.sites.get, edge)) for edge in crawl.edges]
    return brute_force.ranks(
        [(a, b) for a, b in links if None not in (a, b) and a != b]
    ).items()


def rank_within_sites(crawl):
    for (site, other), edges in _grouped(
        (tuple(map(crawl.sites.get, e)), e) for e in crawl.edges
    ):
        if site == other and site is not None:
            yield from (
                (page, site, rank) for page, rank in brute_force.ranks(edges).items()
            )


def weekly_rank_series(crawl):
    feed = crawl.load("link_changes", "seen_at", "change_id", "src", "dst", "copies")
    reports = sorted(row for row in feed if None not in row and row[-1] >= 0)
    copies = crawl.pairs.copy()
    for monday, week in _grouped(
        (r[0].date() - timedelta(r[0].weekday()), r) for r in reports
    ):
        for _, _, src, dst, count in week:
            copies[src, dst] = count
        yield from (
            (monday, *row) for row in brute_force.ranks(list(copies.elements())).items()
        )


def hubs_and_authorities(crawl):
    ids, src, dst = brute_force.indexed(crawl.edges)
    hub = np.ones(len(ids))
    for _ in range(20):
        authority = np.bincount(dst, hub[src], len(ids)) / hub[src].sum()
        hub = np.bincount(src, authority[dst], len(ids)) / authority[dst].sum()
    return zip(ids, hub, authority)


def convergence_trace(crawl):
    for number, (before, damped, rank, _) in enumerate(_walk(crawl), start=1):
        change = abs(rank - before)
        yield number, damped.sum(), 1 - damped.sum(), change.sum(), change.max()


def trust_seed_candidates(crawl):
    reach = brute_force.ranks(brute_force.turned(crawl.edges))
    return [(page, rank) for page, rank in reach.items() if not crawl.spam_votes[page]]


def audit_edge_files(crawl):
    rows = crawl.load("edge_lines", "file_name", "byte_offset", "line")
    for name, lines in _grouped((row[0], row[1:]) for row in rows):
        split = {
            at: re.findall("[^ \t\f]+", line) for at, line in lines if line[:1] != "#"
        }
        odd = [at for at, tokens in split.items() if len(tokens) % 2]
        edges = [tokens for tokens in split.values() if tokens and len(tokens) % 2 == 0]
        kinds = (
            len(lines) - len(split),
            len(split) - len(odd) - len(edges),
            len(odd),
            len(edges),
        )
        extra = sum(len(tokens) > 2 for tokens in edges)
        delimited = sum(bool(set("@,") & set("".join(tokens[-2:]))) for tokens in edges)
        yield name, len(lines), *kinds, extra, delimited, min(odd, default=None)


def audit_snapshot(crawl):
    lines = [line for (line,) in crawl.load("state_lines", "line")]
    form = re.compile(
        r"([^\t @]+)[\t ](\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)@([^\t @]*)", re.ASCII
    )
    valid = [
        (match[1], float(match[2]), re.findall("[^,]+", match[3]))
        for match in map(form.fullmatch, lines)
        if match and math.isfinite(float(match[2]))
    ]
    ids = Counter(row[0] for row in valid)
    links = [link for row in valid for link in row[2]]
    repeated = sum(count > 1 for count in ids.values())
    missing = len(set(links) - set(ids))
    masses = sum(row[1] for row in valid), sum(row[1] for row in valid if not row[2])
    yield len(lines), len(lines) - len(valid), len(ids), repeated, missing, len(
        links
    ), *masses


def graph_summary(crawl):
    rows = len(crawl.load("link_edges", "src"))
    size = len(crawl.vertices)
    loops = sum(src == dst for src, dst in crawl.edges)
    mutual = sum(src < dst and (dst, src) in crawl.pairs for src, dst in crawl.pairs)
    counts = (
        rows,
        rows - len(crawl.edges),
        len(crawl.edges),
        len(crawl.pairs),
        loops,
        size,
    )
    largest = [
        max(side.values(), default=0) for side in (crawl.leaving, crawl.entering)
    ]
    yield *counts, size - len(crawl.leaving), size - len(
        crawl.entering
    ), mutual, *largest


def degree_distribution(crawl):
    for direction, side in {"in": crawl.entering, "out": crawl.leaving}.items():
        degrees = np.array([side[page] for page in crawl.vertices])
        for degree in set(degrees):
            yield direction, degree, (degrees == degree).sum(), (
                degrees >= degree
            ).mean()


def rank_positions(crawl):
    ranks = np.array(list(crawl.published.values()))
    for position, page in _best_first(crawl.published):
        yield page, crawl.published[page], position, 1 + (
            ranks > crawl.published[page]
        ).sum()


def rank_concentration(crawl):
    ranks, so_far = crawl.published, 0
    placed = (
        (-(-100 * place // len(ranks)), ranks[page])
        for place, page in _best_first(ranks)
    )
    for percentile, values in _grouped(placed):
        share = sum(values) / sum(ranks.values())
        so_far += share
        yield percentile, len(values), min(values), max(values), share, so_far


def rank_movers(crawl):
    new = brute_force.ranks(crawl.edges)
    mass = sum(crawl.published.values())
    old = {page: rank / mass for page, rank in crawl.published.items() if page in new}
    for direction, sign in {"up": 1, "down": -1}.items():
        gains = {
            page: gain for page in old if (gain := sign * (new[page] - old[page])) > 0
        }
        yield from (
            (page, direction, old[page], new[page])
            for _, page in _best_first(gains)[:100]
        )


def top_contributors(crawl):
    ranked = (
        (dst, (src, x))
        for (src, dst), x in crawl.carried.items()
        if src in crawl.published
    )
    for dst, shares in ((dst, dict(shares)) for dst, shares in _grouped(ranked)):
        for position, src in _best_first(shares)[:10]:
            yield dst, position, src, shares[src], shares[src] / sum(shares.values())


def top_pages_per_site(crawl):
    urls = dict(crawl.load("web_pages", "id", "url"))
    for site, pages in _grouped(
        (s, p) for p, s in crawl.sites.items() if p in crawl.published
    ):
        ranks = {page: crawl.published[page] for page in pages}
        for position, page in _best_first(ranks)[:10]:
            yield site, position, page, urls[page], ranks[page], len(ranks), sum(
                ranks.values()
            )


def site_rank_flow(crawl):
    by_sites = _grouped(
        (tuple(map(crawl.sites.get, pair)), pair) for pair in crawl.pairs
    )
    rows = [
        (*sites, sum(map(crawl.pairs.get, pairs)), sum(map(crawl.carried.get, pairs)))
        for sites, pairs in by_sites
        if None not in sites
    ]
    inflow = {
        site: sum(flows) for site, flows in _grouped((row[1], row[3]) for row in rows)
    }
    return [(*row, row[3] / inflow[row[1]] if inflow[row[1]] else None) for row in rows]


def mutual_link_inflow(crawl):
    for page, sources in _grouped((dst, src) for src, dst in crawl.pairs if src != dst):
        mutual = [src for src in sources if (page, src) in crawl.pairs]
        whole, part = (
            sum(crawl.carried[src, page] for src in some) for some in (sources, mutual)
        )
        yield page, whole, part, len(mutual), part / whole if whole else None


def crawl_priorities(crawl):
    listed = {page for (page,) in crawl.load("web_pages", "id")}
    waiting = _grouped(
        (dst, x) for (_, dst), x in crawl.carried.items() if dst not in listed
    )
    inbound = {page: sum(shares) for page, shares in waiting}
    return [
        (at, page, crawl.entering[page], inbound[page])
        for at, page in _best_first(inbound)
    ]
