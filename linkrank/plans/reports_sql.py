"""DuckDB reference SQL for the queries in ``reports``."""

from linkrank.plans.common_sql import (
    EDGE_CONTRIBUTIONS,
    CLASSIFIED_LINES,
    CRAWL_EDGES,
    MATRIX,
    RANKS,
    STATE,
    UNIFORM_SEEDS,
    VERTICES,
    build_walk_cte,
)

AUDIT_EDGE_FILES = f"""
WITH {CLASSIFIED_LINES}
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'comment') AS comment_count,
       count(*) FILTER (kind = 'blank') AS blank_count,
       count(*) FILTER (kind = 'malformed') AS malformed_count,
       count(*) FILTER (kind = 'edge') AS edge_count,
       count(*) FILTER (kind = 'edge' AND len(tokens) > 2) AS extra_token_count,
       count(*) FILTER (kind = 'edge' AND regexp_matches(tokens[-2] || tokens[-1], '[@,]'))
           AS delimiter_count,
       min(byte_offset) FILTER (kind = 'malformed') AS first_malformed_offset
FROM classified GROUP BY file_name
"""

AUDIT_SNAPSHOT = f"""
WITH {STATE}
SELECT (SELECT count(*) FROM state_lines) AS line_count,
       (SELECT count(*) FROM state_lines) - count(*) AS invalid_count,
       count(DISTINCT id) AS id_count,
       (SELECT count(*) FROM (SELECT id FROM state GROUP BY id HAVING count(*) > 1))
           AS repeated_ids,
       (SELECT count(*) FROM (SELECT unnest(links) FROM state EXCEPT SELECT id FROM state))
           AS missing_ids,
       coalesce(sum(len(links)), 0)::BIGINT AS link_count,
       coalesce(sum(rank), 0) AS mass,
       coalesce(sum(rank) FILTER (len(links) = 0), 0) AS dangling_mass
FROM state
"""

GRAPH_SUMMARY = f"""
WITH {CRAWL_EDGES}, {VERTICES}
SELECT (SELECT count(*) FROM link_edges) AS row_count,
       (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
       (SELECT count(*) FROM edges) AS edge_count,
       (SELECT count(DISTINCT (src, dst)) FROM edges) AS distinct_pairs,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       count(*) AS vertex_count,
       count(*) FILTER (out_degree = 0) AS dangling_count,
       count(*) FILTER (in_degree = 0) AS unlinked_count,
       (SELECT count(*) FROM (SELECT src, dst FROM edges WHERE src < dst
                              INTERSECT SELECT dst, src FROM edges)) AS mutual_pairs,
       coalesce(max(out_degree), 0) AS max_out_degree,
       coalesce(max(in_degree), 0) AS max_in_degree
FROM vertices
"""

DEGREE_DISTRIBUTION = f"""
WITH {CRAWL_EDGES}, {VERTICES}
SELECT direction, degree, count(*) AS vertex_count,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
           / (SELECT count(*) FROM vertices) AS share_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM vertices
      UNION ALL SELECT 'out', out_degree FROM vertices)
GROUP BY direction, degree
"""

RANK_POSITIONS = """
SELECT id, rank_value AS rank, row_number() OVER (ORDER BY rank_value DESC, id) AS position,
       rank() OVER (ORDER BY rank_value DESC) AS tied_position
FROM published_ranks
"""

RANK_CONCENTRATION = """
SELECT percentile, count(*) AS page_count, min(rank_value) AS min_rank, max(rank_value) AS max_rank,
       sum(part) AS share, sum(sum(part)) OVER (ORDER BY percentile) AS cumulative_share
FROM (
    SELECT rank_value, rank_value / sum(rank_value) OVER () AS part,
           ceil(100 * row_number() OVER (ORDER BY rank_value DESC, id) / count(*) OVER ())::INT
               AS percentile
    FROM published_ranks
)
GROUP BY percentile
"""

RANK_MOVERS = f"""
WITH RECURSIVE {CRAWL_EDGES}, {RANKS},
earlier AS (SELECT id, rank_value / sum(rank_value) OVER () AS old_rank FROM published_ranks)
SELECT id, if(rank > old_rank, 'up', 'down') AS direction, old_rank, rank
FROM ranks JOIN earlier USING (id) WHERE rank <> old_rank
QUALIFY row_number() OVER (PARTITION BY direction ORDER BY abs(rank - old_rank) DESC, id) <= 100
"""

RANK_DEGREE_AGREEMENT = f"""
WITH {CRAWL_EDGES}, {VERTICES},
observations AS MATERIALIZED (
    SELECT rank_value AS x, coalesce(in_degree, 0) AS y
    FROM published_ranks LEFT JOIN vertices USING (id)
),
placed AS (
    SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_place,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_place
    FROM observations
),
signs AS (SELECT sign(a.x - b.x) AS dx, sign(a.y - b.y) AS dy FROM observations a, observations b)
SELECT count(*) AS page_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_place, y_place), NULL) AS spearman,
       (SELECT sum(dx * dy) / nullif(sqrt(sum(abs(dx)) * sum(abs(dy))), 0) FROM signs) AS kendall
FROM placed
"""

TOP_CONTRIBUTORS = f"""
WITH {CRAWL_EDGES}, {VERTICES}
SELECT dst, (row_number() OVER (PARTITION BY dst ORDER BY share DESC, src))::INT AS position,
       src, share, share / sum(share) OVER (PARTITION BY dst) AS fraction
FROM (
    SELECT src, dst, rank_value * (count(*) / out_degree) AS share
    FROM edges JOIN vertices ON id = src JOIN published_ranks USING (id)
    GROUP BY src, dst, rank_value, out_degree
)
QUALIFY position <= 10
"""

TOP_PAGES_PER_SITE = """
SELECT site_id, (row_number() OVER (site ORDER BY rank_value DESC, id))::INT AS position, id, url,
       rank_value AS rank, count(*) OVER site AS site_pages, sum(rank_value) OVER site AS site_rank
FROM published_ranks JOIN web_pages USING (id) WHERE site_id IS NOT NULL
WINDOW site AS (PARTITION BY site_id)
QUALIFY position <= 10
"""

SITE_RANK_FLOW = f"""
WITH {EDGE_CONTRIBUTIONS}
SELECT *, flow / nullif(sum(flow) OVER (PARTITION BY dst_site), 0) AS inflow_share
FROM (
    SELECT a.site_id AS src_site, b.site_id AS dst_site, count(*) AS edge_count,
           coalesce(sum(share), 0) AS flow
    FROM carried JOIN web_pages a ON a.id = src JOIN web_pages b ON b.id = dst
    WHERE a.site_id IS NOT NULL AND b.site_id IS NOT NULL GROUP BY ALL
)
"""

MUTUAL_LINK_INFLOW = f"""
WITH {EDGE_CONTRIBUTIONS}
SELECT dst AS id, coalesce(sum(share), 0) AS inbound,
       coalesce(sum(share) FILTER (is_mutual), 0) AS mutual_inbound,
       count(DISTINCT src) FILTER (is_mutual) AS mutual_sources,
       mutual_inbound / nullif(inbound, 0) AS mutual_share
FROM (
    SELECT *, EXISTS (FROM edges back WHERE back.src = carried.dst AND back.dst = carried.src)
        AS is_mutual
    FROM carried WHERE src <> dst
)
GROUP BY dst
"""

COCITED_PAGES = """
WITH citations AS MATERIALIZED (
    SELECT src, dst, count(*) OVER (PARTITION BY dst) AS citers
    FROM (SELECT DISTINCT src, dst FROM link_edges WHERE src <> dst)
)
SELECT a.dst AS id_a, b.dst AS id_b, count(*) AS common_citers,
       count(*) / (a.citers + b.citers - count(*)) AS jaccard
FROM citations a JOIN citations b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.citers, b.citers HAVING count(*) >= 5
"""

PUBLISHED_RANK_ERROR = f"""
WITH RECURSIVE {CRAWL_EDGES}, {VERTICES}, {UNIFORM_SEEDS}, {MATRIX}, {build_walk_cte("iteration < 8")}
SELECT * EXCLUDE (distance, doubt), greatest(distance - doubt, 0) AS min_error,
       distance + doubt AS max_error
FROM (
    SELECT count(rank) AS vertex_count, count(*) - count(rank_value) AS missing_count,
           count(*) - count(rank) AS vanished_count,
           coalesce(sum(abs(coalesce(rank, 0) - coalesce(rank_value, 0))), 0) AS distance,
           coalesce(sum(change), 0) * 4 AS doubt
    FROM (SELECT * FROM walk WHERE iteration = 8) FULL JOIN published_ranks USING (id)
)
"""

CRAWL_PRIORITIES = f"""
WITH {EDGE_CONTRIBUTIONS}
SELECT row_number() OVER (ORDER BY inbound DESC, id) AS position, *
FROM (
    SELECT dst AS id, count(*) AS in_degree, coalesce(sum(share), 0) AS inbound
    FROM carried WHERE dst NOT IN (SELECT id FROM web_pages) GROUP BY dst
)
"""
