"""Common table expressions that the SQL statements of the results are composed from.

Each expects the names that the ones before it define: first ``edges``, then ``vertices``, then
``matrix`` and ``seeds``, then ``walk``.
"""

CRAWL_EDGES = """
edges AS MATERIALIZED (
    SELECT src, dst, 1 AS copies FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL
)"""

CLASSIFIED_LINES = r"""
classified AS (
    SELECT *, CASE WHEN starts_with(line, '#') THEN 'comment'
                   WHEN len(tokens) = 0 THEN 'blank'
                   WHEN len(tokens) % 2 = 1 THEN 'malformed'
                   ELSE 'edge' END AS kind
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\f]+') AS tokens FROM edge_lines)
)"""

TEXT_EDGES = f"""{CLASSIFIED_LINES},
edges AS MATERIALIZED (
    SELECT tokens[-2] AS src, tokens[-1] AS dst, 1 AS copies FROM classified WHERE kind = 'edge'
)"""

STATE = r"""
state AS MATERIALIZED (
    SELECT parts.id, try_cast(parts.rank AS DOUBLE) AS rank,
           [link FOR link IN string_split(parts.links, ',') IF link <> ''] AS links
    FROM (
        SELECT regexp_extract(
            line, '^([^\t @]+)[\t ]([0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)@([^\t @]*)$',
            ['id', 'rank', 'links']
        ) AS parts
        FROM state_lines
    )
    WHERE isfinite(try_cast(parts.rank AS DOUBLE))
)"""

REPORTS = """
reports AS MATERIALIZED (
    SELECT DISTINCT *, make_timestamp(epoch_us(seen_at)) AS seen_utc FROM link_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL AND copies >= 0
)"""

CRAWLED_PAIRS = """
crawled AS MATERIALIZED (
    SELECT src, dst, count(*) AS copies FROM link_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
)"""

LATEST_REPORTS = f"""{REPORTS},
latest AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY seen_at DESC, change_id DESC) = 1
)"""

MERGED_PAIRS = f"""{LATEST_REPORTS}, {CRAWLED_PAIRS},
merged AS MATERIALIZED (
    SELECT src, dst, coalesce(latest.copies, crawled.copies) AS copies, change_id
    FROM crawled FULL JOIN latest USING (src, dst)
)"""

SPAM_LABELS = """
spam_labels AS (
    SELECT id, count(*) FILTER (is_spam) > count(*) FILTER (NOT is_spam) AS is_spam
    FROM spam_verdicts GROUP BY id HAVING count(*) FILTER (is_spam) <> count(*) FILTER (NOT is_spam)
)"""

VERTICES = """
vertices AS MATERIALIZED (
    SELECT id, sum(leaving)::BIGINT AS out_degree, sum(entering)::BIGINT AS in_degree,
           1::DOUBLE / count(*) OVER () AS uniform
    FROM (SELECT src AS id, copies AS leaving, 0 AS entering FROM edges
          UNION ALL SELECT dst, 0, copies FROM edges)
    GROUP BY id
)"""

EDGE_CONTRIBUTIONS = f"""{CRAWL_EDGES}, {VERTICES},
carried AS MATERIALIZED (
    SELECT src, dst, rank_value / out_degree AS share
    FROM edges JOIN vertices ON vertices.id = src LEFT JOIN published_ranks p ON p.id = src
)"""

MATRIX = """
matrix AS MATERIALIZED (
    SELECT part, src, dst, copies / out_degree AS weight
    FROM edges JOIN vertices ON id = src, (SELECT DISTINCT part FROM seeds)
)"""

UNIFORM_SEEDS = """
seeds AS (SELECT 0 AS part, id, 0.8::DOUBLE AS damping, uniform AS teleport, uniform AS start_rank
          FROM vertices)"""


def build_walk_cte(condition: str = "iteration < 20") -> str:
    """Iterate every ``part`` of the seeds for as long as its last rows meet the condition."""
    return f"""
walk(iteration, part, id, damped, rank, change, total_change) AS (
    SELECT 0, part, id, start_rank, start_rank, 0::DOUBLE, 'inf'::DOUBLE FROM seeds
    UNION ALL
    SELECT iteration + 1, part, id, damped, rank, abs(rank - earlier),
           sum(abs(rank - earlier)) OVER (PARTITION BY part)
    FROM (
        SELECT *, damped + (1 - sum(damped) OVER (PARTITION BY part)) * teleport AS rank
        FROM (
            SELECT iteration, part, id, teleport, rank AS earlier,
                   (1 - damping) * teleport + damping * coalesce(inbound, 0) AS damped
            FROM walk JOIN seeds USING (part, id) LEFT JOIN (
                SELECT walk.part, dst AS id, sum(rank * weight) AS inbound
                FROM walk JOIN matrix ON matrix.part = walk.part AND src = walk.id
                GROUP BY walk.part, dst
            ) USING (part, id)
            WHERE {condition}
        )
    )
)"""


RANKS = f"""{VERTICES}, {UNIFORM_SEEDS}, {MATRIX}, {build_walk_cte()},
ranks AS MATERIALIZED (SELECT id, rank FROM walk WHERE iteration = 20)"""
