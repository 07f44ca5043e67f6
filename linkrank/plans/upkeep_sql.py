"""DuckDB reference queries for the jobs in ``upkeep``."""

from linkrank.plans.common_sql import (
    CRAWL_EDGES,
    CRAWLED_PAIRS,
    MATRIX,
    MERGED_PAIRS,
    RANKS,
    REPORTS,
    TEXT_EDGES,
    VERTICES,
    build_walk_cte,
)

WRITE_SNAPSHOT = f"""
WITH {CRAWL_EDGES}, {VERTICES}
SELECT id, coalesce(rank_value, 0) AS rank, coalesce(links, '') AS links
FROM vertices LEFT JOIN published_ranks USING (id) LEFT JOIN (
    SELECT src AS id, string_agg(dst, ',' ORDER BY dst) AS links FROM edges GROUP BY src
) USING (id)
"""

ENCODE_VERTEX_IDS = f"""
WITH {TEXT_EDGES}, {VERTICES}
SELECT id, row_number() OVER (ORDER BY id) - 1 AS vertex_no FROM vertices
"""

MERGE_LINK_CHANGES = f"""
WITH {MERGED_PAIRS}
SELECT src, dst, copies, change_id AS last_change_id FROM merged WHERE copies > 0
"""

UPSERT_PUBLISHED_RANKS = f"""
WITH RECURSIVE {CRAWL_EDGES}, {RANKS}
SELECT id, rank_value AS old_rank, rank AS new_rank,
       CASE WHEN rank_value IS NULL THEN 'insert' WHEN rank IS NULL THEN 'delete' ELSE 'update' END
           AS action
FROM published_ranks FULL JOIN ranks USING (id)
"""

RESUME_FROM_TYPED_SNAPSHOT = f"""
WITH RECURSIVE
state AS (SELECT * FROM state_rows WHERE id NOTNULL AND isfinite(rank_value) AND rank_value >= 0),
edges AS MATERIALIZED (
    SELECT * FROM (SELECT id AS src, unnest(links) AS dst, 1 AS copies FROM state) WHERE dst NOTNULL
), {VERTICES},
seeds AS MATERIALIZED (
    SELECT 0 AS part, id, 0.8::DOUBLE AS damping, uniform AS teleport,
           coalesce(sum(rank_value), 0) AS start_rank
    FROM vertices LEFT JOIN state USING (id) GROUP BY id, uniform
), {MATRIX}, {build_walk_cte("iteration < 10")}
SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position
FROM walk WHERE iteration = 10
"""

RANK_STORED_GRAPH = f"WITH RECURSIVE {CRAWL_EDGES}, {RANKS} SELECT id, rank FROM ranks"

LINK_HISTORY = f"""
WITH {REPORTS}, {CRAWLED_PAIRS},
states AS (
    SELECT src, dst, seen_utc, arg_max(copies, change_id)::BIGINT AS copies
    FROM reports GROUP BY ALL
    UNION ALL SELECT src, dst, NULL, copies FROM crawled
),
changes AS (
    SELECT * FROM states
    QUALIFY copies <> lag(copies, 1, 0) OVER (PARTITION BY src, dst ORDER BY seen_utc NULLS FIRST)
)
SELECT src, dst, count(*) FILTER (copies > 0) OVER pair AS period_no, copies,
       seen_utc AS valid_from, lead(seen_utc) OVER pair AS valid_to
FROM changes WINDOW pair AS (PARTITION BY src, dst ORDER BY seen_utc NULLS FIRST) QUALIFY copies > 0
"""

TIDY_TYPED_SNAPSHOT = """
SELECT id, sum(rank_value) AS rank, coalesce(sum(list_count(links)), 0)::BIGINT AS link_count,
       greatest(ceil(link_count / 20000), 1)::BIGINT AS row_count
FROM state_rows WHERE id NOTNULL AND isfinite(rank_value) AND rank_value >= 0 GROUP BY id
"""
