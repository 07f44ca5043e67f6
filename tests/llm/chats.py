"""Brute-force conversation repair, used as a reference for the lattice search."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")
ROLES = ("user", "assistant")


def _detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _extend_repairs(repairs, edits):
    """Apply each edit, keeping the minimum ``(cost, audit, lines)`` per valid role prefix."""
    best = {}
    for prefix, (cost, audit, lines) in repairs.items():
        for edit_code, edit_cost, role, text in edits:
            next_prefix = prefix if role is None else prefix + (role[:1] or "?")
            new_lines = [] if role is None else [f"{role}:{text}"]
            if VALID_ROLE_PREFIX.fullmatch(next_prefix):
                repair = (cost + edit_cost, audit + edit_code, lines + new_lines)
                best[next_prefix] = min(best.get(next_prefix, repair), repair)
    return best


def find_min_cost_repair(rows, rerole=1, delete=2, insert=5, truncated=5):
    def with_insertions(repairs):
        edits = [("", 0, None, None), *[("I", insert, role, "") for role in ROLES]]
        return _extend_repairs(
            _extend_repairs(_extend_repairs(repairs, edits), edits), edits
        )

    repairs = with_insertions({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, _detect_faults(rows)):
        edits = [("D", delete, None, None)]
        if fault in (None, "truncated"):
            penalty = truncated if fault else 0
            edits += [
                ("K", penalty, role, text),
                *[("R", rerole + penalty, r, text) for r in ROLES],
            ]
        repairs = with_insertions(_extend_repairs(repairs, edits))
    return min(
        repair
        for prefix, repair in repairs.items()
        if VALID_ROLE_SEQUENCE.fullmatch(prefix)
    )


def build_report(rows, **costs):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in rows} - {None}
    faults = list(_detect_faults(rows))
    cost, audit, lines = find_min_cost_repair(rows, **costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def build_reports(rows, **costs):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    conversations.pop(None, None)
    return sorted(
        (conv_id, *build_report(turns, **costs))
        for conv_id, turns in conversations.items()
    )
