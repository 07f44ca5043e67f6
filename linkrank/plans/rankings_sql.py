"""DuckDB reference SQL for the jobs in ``rankings``."""

from linkrank.plans.common_sql import (
    CRAWL_EDGES,
    CRAWLED_PAIRS,
    MATRIX,
    RANKS,
    REPORTS,
    SPAM_LABELS,
    UNIFORM_SEEDS,
    VERTICES,
    build_walk_cte,
)

_SITE_LINKS = """
site_links AS (
    SELECT src, dst, a.site_id AS src_site, b.site_id AS dst_site
    FROM link_edges JOIN web_pages a ON a.id = src JOIN web_pages b ON b.id = dst
)"""

_PARTITIONED_WALKS = f"""
matrix AS MATERIALIZED (
    SELECT part, src, dst, copies / sum(copies) OVER (PARTITION BY part, src) AS weight FROM parted
),
seeds AS MATERIALIZED (
    SELECT part, id, 0.8::DOUBLE AS damping,
           1::DOUBLE / count(*) OVER (PARTITION BY part) AS teleport, teleport AS start_rank
    FROM (SELECT part, src AS id FROM parted UNION SELECT part, dst FROM parted)
), {build_walk_cte()}"""

RANK_EDGE_TABLE = f"WITH RECURSIVE {CRAWL_EDGES}, {RANKS} SELECT id, rank FROM ranks"

TOP_TEN_VERTICES = f"""
WITH RECURSIVE {CRAWL_EDGES}, {RANKS}
SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank
FROM ranks QUALIFY position <= 10
"""

RANK_HISTORY = f"""
WITH RECURSIVE {CRAWL_EDGES}, {RANKS}
SELECT iteration, id, damped, rank FROM walk WHERE iteration > 0
"""

CONVERGENCE_TRACE = f"""
WITH RECURSIVE {CRAWL_EDGES}, {RANKS}
SELECT iteration, sum(damped) AS mass, 1 - sum(damped) AS leaked,
       sum(change) AS total_change, max(change) AS max_change
FROM walk WHERE iteration > 0 GROUP BY iteration
"""

RANK_UNTIL_CONVERGED = f"""
WITH RECURSIVE {CRAWL_EDGES}, {VERTICES}, {UNIFORM_SEEDS}, {MATRIX}, {build_walk_cte("total_change >= 1e-6")}
SELECT id, rank, iteration AS rounds FROM walk WHERE total_change < 1e-6
"""

RANK_DECLARED_VERTEX_COUNT = f"""
WITH RECURSIVE {CRAWL_EDGES}, {VERTICES},
seeds AS MATERIALIZED (
    SELECT 0 AS part, id, 0.8::DOUBLE AS damping, 1 / n AS teleport, 1 / n AS start_rank
    FROM vertices,
         (SELECT count(*) AS n FROM (SELECT id FROM vertices UNION SELECT id FROM web_pages))
), {MATRIX}, {build_walk_cte()}
SELECT id, rank FROM walk WHERE iteration = 20
"""

DAMPING_SWEEP = f"""
WITH RECURSIVE {CRAWL_EDGES}, {VERTICES},
seeds AS MATERIALIZED (
    SELECT part, id, part / 100 AS damping, uniform AS teleport, uniform AS start_rank
    FROM vertices, (VALUES (50), (80), (85), (95)) percents(part)
), {MATRIX}, {build_walk_cte()}
SELECT part AS damping_percent, id, rank,
       rank / max(rank) FILTER (part = 80) OVER (PARTITION BY id) AS ratio
FROM walk WHERE iteration = 20
"""

TOPIC_BIASED_RANK = f"""
WITH RECURSIVE {CRAWL_EDGES}, {VERTICES},
listed AS (
    SELECT topic, id, sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS share
    FROM topic_pages JOIN vertices USING (id)
    WHERE topic IS NOT NULL AND isfinite(weight) AND weight > 0 GROUP BY topic, id
),
seeds AS MATERIALIZED (
    SELECT topic AS part, id, 0.8::DOUBLE AS damping,
           coalesce(share, 0) AS teleport, teleport AS start_rank
    FROM (SELECT topic, id FROM vertices, (SELECT DISTINCT topic FROM listed))
    LEFT JOIN listed USING (topic, id)
), {MATRIX}, {build_walk_cte()}
SELECT part AS topic, id, rank FROM walk WHERE iteration = 20
"""

TRUSTED_RANK_SHARE = f"""
WITH RECURSIVE {CRAWL_EDGES}, {RANKS}, {SPAM_LABELS},
grants AS MATERIALIZED (
    SELECT iteration, id,
           CASE WHEN is_spam IS NOT FALSE THEN 0 WHEN iteration = 0 THEN uniform
                ELSE 0.2 * uniform + rank - damped END AS granted
    FROM walk JOIN vertices USING (id) LEFT JOIN spam_labels USING (id)
),
trusts(iteration, id, trust) AS (
    SELECT 0, id, granted FROM grants WHERE iteration = 0
    UNION ALL
    SELECT grants.iteration, grants.id, granted + 0.8 * coalesce(inbound, 0)
    FROM trusts JOIN grants ON grants.id = trusts.id AND grants.iteration = trusts.iteration + 1
    LEFT JOIN (
        SELECT dst, sum(trust * weight) AS inbound FROM trusts JOIN matrix ON src = id GROUP BY dst
    ) ON dst = grants.id
)
SELECT id, rank, trust, trust / rank AS trusted_share
FROM ranks JOIN trusts USING (id) WHERE iteration = 20
"""

RANK_WITHOUT_SPAM = f"""
WITH RECURSIVE {SPAM_LABELS},
spam AS (SELECT id FROM spam_labels WHERE is_spam),
edges AS MATERIALIZED (
    SELECT src, dst, 1 AS copies FROM link_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND src NOT IN (FROM spam) AND dst NOT IN (FROM spam)
), {RANKS}
SELECT id, rank FROM ranks
"""

SITE_GRAPH_RANK = f"""
WITH RECURSIVE {_SITE_LINKS},
edges AS MATERIALIZED (
    SELECT src_site AS src, dst_site AS dst, 1 AS copies FROM site_links WHERE src_site <> dst_site
), {RANKS}
SELECT id AS site_id, rank FROM ranks
"""

RANK_WITHIN_SITES = f"""
WITH RECURSIVE {_SITE_LINKS},
parted AS (
    SELECT src_site AS part, src, dst, 1 AS copies FROM site_links WHERE src_site = dst_site
),
{_PARTITIONED_WALKS}
SELECT id, part AS site_id, rank FROM walk WHERE iteration = 20
"""

WEEKLY_RANK_SERIES = f"""
WITH RECURSIVE {REPORTS}, {CRAWLED_PAIRS},
weeks AS (SELECT DISTINCT date_trunc('week', seen_utc)::DATE AS part FROM reports),
reported AS (
    SELECT part, src, dst, copies FROM weeks JOIN reports ON seen_utc < part + 7
    WINDOW recency AS (PARTITION BY part, src, dst ORDER BY seen_at DESC, change_id DESC)
    QUALIFY row_number() OVER recency = 1
),
parted AS MATERIALIZED (
    SELECT part, src, dst, coalesce(reported.copies, base.copies) AS copies
    FROM (FROM weeks, crawled) base FULL JOIN reported USING (part, src, dst)
    WHERE coalesce(reported.copies, base.copies) > 0
), {_PARTITIONED_WALKS}
SELECT part AS week_start, id, rank FROM walk WHERE iteration = 20
"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {CRAWL_EDGES}, {VERTICES},
moves AS MATERIALIZED (
    SELECT 0 AS parity, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges
),
scores(pass, id, score) AS (
    SELECT 0, id, uniform FROM vertices
    UNION ALL
    SELECT pass + 1, dst, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN moves ON src = id AND parity = pass % 2 WHERE pass < 40 GROUP BY pass, dst
)
SELECT id, coalesce(max(score) FILTER (pass = 40), 0) AS hub,
       coalesce(max(score) FILTER (pass = 39), 0) AS authority
FROM scores GROUP BY id
"""

TRUST_SEED_CANDIDATES = f"""
WITH RECURSIVE {SPAM_LABELS},
edges AS MATERIALIZED (
    SELECT link.dst AS src, link.src AS dst, 1 AS copies FROM link_edges link
    WHERE link.src IS NOT NULL AND link.dst IS NOT NULL
), {RANKS}
SELECT id, rank AS reach FROM ranks WHERE id NOT IN (SELECT id FROM spam_labels)
"""
