"""DuckDB reference SQL for the queries in ``stages``."""

from linkrank.plans.common_sql import EDGE_CONTRIBUTIONS, CRAWL_EDGES, VERTICES

VERTEX_START_RANKS = (
    f"WITH {CRAWL_EDGES}, {VERTICES} SELECT id, uniform AS rank FROM vertices"
)

DANGLING_VERTICES = f"""
WITH {CRAWL_EDGES}
SELECT dst AS id, count(*) AS in_degree FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
"""

VERTEX_DEGREES = f"""
WITH {CRAWL_EDGES}, {VERTICES}
SELECT id, out_degree, in_degree,
       (SELECT count(DISTINCT dst) FROM edges WHERE src = id) AS distinct_targets,
       (SELECT count(DISTINCT src) FROM edges WHERE dst = id) AS distinct_sources
FROM vertices
"""

TRANSITION_MATRIX = f"""
WITH {CRAWL_EDGES}
SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS weight
FROM edges GROUP BY src, dst
"""

RANK_CONTRIBUTIONS = f"WITH {EDGE_CONTRIBUTIONS} SELECT src, dst, share FROM carried WHERE share IS NOT NULL"

INBOUND_SUMS = f"""
WITH {EDGE_CONTRIBUTIONS}
SELECT dst AS id, sum(share) AS inbound FROM carried WHERE share IS NOT NULL GROUP BY dst
"""

RANK_MASS = f"""
WITH {CRAWL_EDGES}, {VERTICES}
SELECT count(out_degree) AS vertex_count,
       coalesce(sum(rank_value) FILTER (out_degree IS NOT NULL), 0) AS mass,
       coalesce(sum(rank_value) FILTER (out_degree = 0), 0) AS dangling_mass,
       coalesce(sum(rank_value) FILTER (out_degree IS NULL), 0) AS stale_mass,
       if(vertex_count = 0, 0, 0.2 + 0.8 * (mass - dangling_mass)) AS damped_mass,
       1 - damped_mass AS leaked
FROM vertices FULL JOIN published_ranks USING (id)
"""

RANK_STEP = f"""
WITH {EDGE_CONTRIBUTIONS}
SELECT id, start_rank, damped, damped + (1 - sum(damped) OVER ()) * uniform AS rank
FROM (
    SELECT id, uniform, coalesce(rank_value, 0) AS start_rank,
           0.2 * uniform + 0.8 * coalesce(inbound, 0) AS damped
    FROM vertices LEFT JOIN published_ranks USING (id)
    LEFT JOIN (SELECT dst AS id, sum(share) AS inbound FROM carried GROUP BY dst) USING (id)
)
"""
