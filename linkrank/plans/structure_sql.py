"""DuckDB reference queries for the jobs in ``structure`` that can be expressed in SQL."""

from linkrank.plans.common_sql import CRAWL_EDGES, VERTICES

TRIANGLE_CLUSTERING = f"""
WITH {CRAWL_EDGES}, {VERTICES},
bonds AS MATERIALIZED (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM edges WHERE src != dst
),
triangles AS (
    SELECT [a.low, a.high, b.high] AS corners
    FROM bonds a JOIN bonds b ON a.high = b.low JOIN bonds c ON c.low = a.low AND c.high = b.high
)
SELECT id, coalesce(d, 0) AS neighbour_count, coalesce(t, 0) AS triangle_count,
       coalesce(2 * t / (d * (d - 1)), 0) AS clustering
FROM vertices
LEFT JOIN (SELECT id, count(*) AS d FROM (SELECT unnest([low, high]) id FROM bonds) GROUP BY id)
    USING (id)
LEFT JOIN (SELECT id, count(*) AS t FROM (SELECT unnest(corners) id FROM triangles) GROUP BY id)
    USING (id)
"""

LINK_FARM_CORES = """
WITH RECURSIVE
links AS MATERIALIZED (SELECT DISTINCT src, dst FROM link_edges WHERE src <> dst),
crowds(sources) AS (
    SELECT list_sort(list(src)) FROM links GROUP BY dst HAVING count(*) >= 10
    UNION
    SELECT list_sort(list(src))
    FROM (SELECT md5(sources::TEXT) AS crowd, unnest(sources) AS src FROM crowds)
    JOIN links USING (src) GROUP BY crowd, dst HAVING count(*) >= 10
),
shared AS (
    SELECT crowd, dst, size, min(src) AS first_source
    FROM (SELECT md5(sources::TEXT) AS crowd, len(sources) AS size, unnest(sources) src FROM crowds)
    JOIN links USING (src) GROUP BY crowd, dst, size HAVING count(*) = size
)
SELECT string_agg(dst, ',' ORDER BY dst) AS targets, count(*) AS target_count,
       size AS source_count, first_source
FROM shared GROUP BY crowd, size, first_source HAVING target_count >= 5
"""

MIRRORED_LINK_STRUCTURES = f"""
WITH RECURSIVE {CRAWL_EDGES},
ends AS MATERIALIZED (
    SELECT src AS id, dst AS other, true AS leaves FROM edges
    UNION ALL SELECT dst, src, false FROM edges
),
classes(step, id, class_id, has_split) AS (
    SELECT DISTINCT 0, id, min(id) OVER (), true FROM ends
    UNION ALL
    SELECT step + 1, id, finer, bool_or(finer <> class_id) OVER ()
    FROM (
        SELECT own.step, own.id, own.class_id, list_sort(list((leaves, far.class_id))) AS heard,
               min(own.id) OVER (PARTITION BY own.class_id, heard) AS finer
        FROM classes own JOIN ends USING (id) JOIN classes far ON far.id = other
        WHERE own.has_split GROUP BY own.step, own.id, own.class_id
    )
)
SELECT id, class_id, count(*) OVER (PARTITION BY class_id) AS class_size
FROM classes WHERE NOT has_split
"""
