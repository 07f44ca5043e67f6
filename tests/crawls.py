"""Small crawl datasets generated by the tests. All rows, including invalid ones, are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from linkrank.sources.tables import table_path
from linkrank.streaming.job import FEED_SCHEMA
from tests.support import make_arrow_table

SCHEMAS = {
    "link_edges": "src long, dst long",
    "edge_lines": "file_name string, byte_offset long, line string",
    "state_lines": "file_name string, byte_offset long, line string",
    "address_lines": "file_name string, byte_offset long, line string",
    "state_rows": "id long, rank_value double, links array<long>",
    "published_ranks": "id long, rank_value double",
    "link_changes": FEED_SCHEMA,
    "web_pages": "id long, site_id long, url string",
    "topic_pages": "id long, topic string, weight double",
    "spam_verdicts": "id long, is_spam boolean",
}

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
HUGE_ID = 2**62 + 1


def feed_row(change_id, src, dst, copies, offset_hours, delay_hours=0):
    """Build a change feed row whose ``seen_at`` is ``offset_hours`` after ``MONDAY``."""
    seen_at = None if offset_hours is None else MONDAY + timedelta(hours=offset_hours)
    return (
        change_id,
        src,
        dst,
        copies,
        seen_at,
        (seen_at or MONDAY) + timedelta(hours=delay_hours),
    )


def _with_byte_offsets(file_name, lines):
    return [(file_name, 100 * index, line) for index, line in enumerate(lines)]


# Skewed keys: page 1 is the source of a third of the links and page 2 the target of another third.
EDGE_CASE_EDGES = [
    *[(1, target) for target in range(2, 32)],
    *[(source, 2) for source in range(8, 26)],
    *[(1, 2)] * 12,
    *[(source, target) for source in range(10, 17) for target in (5, 6)],
    *[(2, 1), (2, 3), (3, 3), (3, 4), (4, 1), (5, 6), (6, 5), (7, 7), (9, 1), (9, 1)],
    *[
        (-5, 1),
        (HUGE_ID, -5),
        (HUGE_ID, 40),
        (31, 32),
        (32, 33),
        (50, 51),
        (51, 50),
        (60, 60),
    ],
]

EDGE_CASE_FEED = [
    feed_row(1, 1, 2, 3, 0),
    feed_row(1, 1, 2, 3, 0),
    feed_row(2, 4, 1, 0, 0.5, delay_hours=1),
    feed_row(3, 70, 71, 2, 23.99, delay_hours=1.01),
    feed_row(5, 9, 1, 0, 24),
    feed_row(4, 9, 1, 7, 24, delay_hours=-2),
    feed_row(6, 80, 81, 0, 30),
    feed_row(7, 70, 71, 0, 168),
    feed_row(8, 4, 1, 1, 167.999, delay_hours=70),
    feed_row(9, 60, 60, 0, 520),
    feed_row(10, 33, 33, 1, 521),
    feed_row(11, None, 2, 1, 2),
    feed_row(12, 2, None, 1, 2),
    feed_row(13, 2, 3, None, 2),
    feed_row(14, 2, 3, -1, 2),
    feed_row(15, 2, 3, 0, None),
    *[
        feed_row(100 + source, source, 2, 1, 50 + source / 30)
        for source in range(3, 18)
    ],
    *[feed_row(200 + source, source, 2, 2, 50.4) for source in range(3, 8)],
]

EDGE_CASE_EDGE_LINES = [
    *[
        "# two words",
        " # x",
        "",
        " \t\f",
        "1\t2",
        "1\t2",
        "  01   1 ",
        "a b c d",
        "7",
        "1 2 3",
    ],
    *["a@x\tb,c", "no break\vid\f2", "\U0001d45b ｎ", "é é", "2 2", '"q" \\'],
]

EDGE_CASE_STATE_LINES = [
    *[
        "1\t0.2@2,3",
        "1\t0.2@2,3",
        "1\t0.1@9,,2,",
        "2 0.25@2,2",
        "3\t0.2500001@",
        "4\t2.5E-1@,",
    ],
    *[
        "a,b\t7@1",
        "5\t0.0@1",
        "",
        "6",
        "\t0.1@1",
        "7\t@1",
        "7\tNaN@1",
        "7\t1e999@1",
        "7\t0,1@1",
    ],
    *["7\t-0.1@1", "7\t0.1@1@2", "7\t0.1@1 2", "7\t.5@1", "7\t0.1", "8\t0.5@x "],
]

EDGE_CASE_TABLES = {
    "link_edges": [*EDGE_CASE_EDGES, (None, 1), (33, None), (None, None), (99, None)],
    "edge_lines": _with_byte_offsets("a.txt", EDGE_CASE_EDGE_LINES)
    + _with_byte_offsets("A.txt", ["2 1", "#"]),
    "state_lines": _with_byte_offsets("state.txt", EDGE_CASE_STATE_LINES),
    "address_lines": _with_byte_offsets(
        "a.txt", [*EDGE_CASE_EDGE_LINES, f"{'x' * 3000}1 {'x' * 3000}2"]
    ),
    "state_rows": [
        *[
            (1, 0.2, [2, None, 2, HUGE_ID]),
            (1, 0.0, [2] * 9),
            (2, 0.1, None),
            (2, 0.1, None),
        ],
        *[
            (HUGE_ID, 0.3, [-10, -9, 9, 10]),
            (77, 0.5, []),
            (3, 0.2, [3, 1]),
            (None, 0.1, [1]),
        ],
        *[(4, rank, [1]) for rank in (None, -0.1, float("nan"), float("inf"))],
    ],
    "published_ranks": [
        *[(page, 0.01) for page in range(10, 28)],
        *[
            (1, 0.25),
            (2, 0.2500001),
            (3, 0.25),
            (5, 3.0),
            (9, 1e-9),
            (HUGE_ID, 0.02),
            (777, 0.5),
        ],
    ],
    "link_changes": EDGE_CASE_FEED,
    "web_pages": [
        *[
            (page, 100, f"http://big.example/{page % 9}")
            for page in (1, 2, *range(10, 28))
        ],
        *[(3, 200, None), (4, 200, ""), (5, 300, "x "), (6, 300, "x "), (7, 400, "y")],
        *[
            (8, 600, ""),
            (9, None, "z"),
            (50, 500, "u"),
            (51, 501, "v"),
            (888, 700, "unlinked"),
        ],
    ],
    "topic_pages": [
        *[
            (1, "a", 1.0),
            (1, "a", 1.0),
            (50, "a", 0.5),
            (33, "A ", 2.0),
            (777, "gone", 1.0),
        ],
        *[(2, "a", 0.0), (3, "a", -1.0), (4, "a", None), (5, "a", float("nan"))],
        *[
            (6, "a", float("inf")),
            (None, "a", 1.0),
            (7, None, 1.0),
            (7, "it's `odd`", 1.0),
        ],
    ],
    "spam_verdicts": [
        *[(1, False), (1, False), (1, True), (5, True), (6, True), (6, None)],
        *[
            (3, True),
            (3, False),
            (4, None),
            (50, False),
            (51, True),
            (777, True),
            (12, False),
        ],
    ],
}


def write_crawl(folder: Path, **tables: list[tuple]) -> str:
    """Write every crawl table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)
