"""DuckDB reference queries for the graph structure jobs."""

from linktide.jobs.shared_sql import (
    DISTINCT_LINKS,
    LINE_IDS,
    TOKEN_PATTERN,
    TABLE_GRAPH,
    TEXT_GRAPH,
)

DEGREE_PROFILE = f"""
WITH {TABLE_GRAPH},
outward AS (
  SELECT src AS node_id, count(*) AS links, count(DISTINCT dst) AS others, count(*) FILTER (src = dst) AS own
  FROM edges GROUP BY src),
inward AS (SELECT dst AS node_id, count(*) AS links, count(DISTINCT src) AS others FROM edges GROUP BY dst)
SELECT node_id, coalesce(o.links, 0) AS out_degree, coalesce(i.links, 0) AS in_degree,
       coalesce(o.others, 0) AS distinct_targets, coalesce(i.others, 0) AS distinct_sources,
       coalesce(own, 0) AS self_links,
       CASE WHEN out_degree + in_degree = 0 THEN 'isolated' WHEN out_degree = 0 THEN 'dead_end'
            WHEN in_degree = 0 THEN 'orphan' ELSE 'inner' END AS kind,
       node_id IN (SELECT node_id FROM crawl_nodes) AS listed
FROM nodes LEFT JOIN outward o USING (node_id) LEFT JOIN inward i USING (node_id)"""

DEGREE_DISTRIBUTION = f"""
WITH histogram AS (
  SELECT direction, degree, count(*) AS nodes
  FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_degree, out_degree]) AS degree FROM ({DEGREE_PROFILE}))
  GROUP BY ALL)
SELECT *, (sum(nodes) OVER heavier)::BIGINT AS nodes_at_least,
       sum(degree * nodes) OVER heavier / nullif(sum(degree * nodes) OVER (PARTITION BY direction), 0)
         AS edge_share_at_least
FROM histogram WINDOW heavier AS (PARTITION BY direction ORDER BY degree DESC)"""

CRAWL_DIFF = f"""
WITH {TEXT_GRAPH}, {TABLE_GRAPH},
pairs AS (
  FROM (SELECT DISTINCT src, dst, true AS was FROM text_edges)
  FULL JOIN (SELECT DISTINCT src, dst, true AS stays FROM edges) USING (src, dst)),
presences AS (
  SELECT node_id, CASE WHEN n.node_id IS NULL THEN 'old' WHEN o.node_id IS NULL THEN 'new' ELSE 'both' END AS presence
  FROM text_nodes o FULL JOIN nodes n USING (node_id))
SELECT node_id, presence, count(*) FILTER (was AND stays) AS kept_links,
       count(stays) FILTER (was IS NULL) AS gained_links, count(was) FILTER (stays IS NULL) AS lost_links
FROM presences LEFT JOIN pairs ON src = node_id GROUP BY ALL"""

EXPORT_ADJACENCY = f"""
WITH edges AS (FROM crawl_links WHERE regexp_full_match(src, {TOKEN_PATTERN}) AND regexp_full_match(dst, {TOKEN_PATTERN})),
nodes AS (
  SELECT node_id FROM crawl_nodes WHERE regexp_full_match(node_id, {TOKEN_PATTERN})
  UNION SELECT src FROM edges UNION SELECT dst FROM edges)
SELECT node_id, concat_ws(' ', node_id, string_agg(dst, ' ' ORDER BY dst)) AS line
FROM nodes LEFT JOIN edges ON src = node_id GROUP BY node_id"""

RENUMBER_GRAPH = f"""
WITH {LINE_IDS}, {TABLE_GRAPH},
loads AS (SELECT node_id, 1 AS load_no FROM line_ids UNION SELECT node_id, 2 FROM nodes),
numbers AS (
  SELECT node_id, row_number() OVER (ORDER BY min(load_no), node_id) - 1 AS node_no FROM loads GROUP BY node_id)
SELECT src, dst, s.node_no AS src_no, d.node_no AS dst_no, count(*) AS copies
FROM edges JOIN numbers s ON src = s.node_id JOIN numbers d ON dst = d.node_id GROUP BY ALL"""

SAMPLE_GRAPH = f"""
WITH RECURSIVE chosen AS (
  FROM (SELECT DISTINCT src, dst FROM crawl_links WHERE regexp_full_match(dst, {TOKEN_PATTERN}))
  QUALIFY row_number() OVER (PARTITION BY src ORDER BY dst) <= 5),
walks AS (
  SELECT node_id, 0::BIGINT AS depth FROM topic_picks WHERE regexp_full_match(node_id, {TOKEN_PATTERN})
  UNION SELECT dst, depth + 1 FROM walks JOIN chosen ON src = node_id WHERE depth < 4)
SELECT node_id, depth, coalesce(string_agg(dst, ' ' ORDER BY dst) FILTER (depth < 4), '') AS links
FROM (SELECT node_id, min(depth) AS depth FROM walks GROUP BY node_id) LEFT JOIN chosen ON src = node_id GROUP BY ALL"""

RESOLVE_REDIRECTS = """
WITH RECURSIVE redirects AS (SELECT node_id, redirect_to FROM crawl_nodes WHERE redirect_to IS NOT NULL),
ending AS (
  SELECT node_id, redirect_to AS final_id, 1::BIGINT AS hops FROM redirects
  WHERE redirect_to NOT IN (SELECT node_id FROM redirects)
  UNION ALL SELECT r.node_id, final_id, hops + 1 FROM ending e JOIN redirects r ON r.redirect_to = e.node_id)
SELECT node_id, final_id, hops, hops IS NULL AS looping, count(src) AS in_links
FROM redirects LEFT JOIN ending USING (node_id) LEFT JOIN crawl_links ON dst = node_id GROUP BY ALL"""

PRUNE_DEAD_ENDS = f"""
WITH RECURSIVE {TABLE_GRAPH},
remaining AS (
  SELECT 0::BIGINT AS pass, node_id, true AS shrank FROM nodes
  UNION ALL
  SELECT pass + 1, src, count(*) OVER () < (SELECT count(*) FROM remaining)
  FROM remaining JOIN edges ON dst = node_id WHERE shrank GROUP BY pass, src),
fates AS (SELECT node_id, CASE WHEN bool_and(shrank) THEN max(pass) + 1 END AS removed_in FROM remaining GROUP BY ALL)
SELECT node_id, removed_in, count(dst) AS remaining_out_degree
FROM fates LEFT JOIN (FROM edges WHERE dst IN (SELECT node_id FROM fates WHERE removed_in IS NULL)) ON src = node_id
GROUP BY ALL"""

LINK_DEPTH = f"""
WITH RECURSIVE {TABLE_GRAPH},
reached(node_id, depth, nearest_pick) USING KEY (node_id) AS (
  SELECT node_id, 0::BIGINT, node_id FROM nodes SEMI JOIN topic_picks USING (node_id)
  UNION ALL
  SELECT dst, min(depth) + 1, min(nearest_pick) FROM reached JOIN edges ON src = node_id
  WHERE dst NOT IN (SELECT node_id FROM recurring.reached) GROUP BY dst)
FROM nodes LEFT JOIN reached USING (node_id)"""

WEAK_COMPONENTS = f"""
WITH RECURSIVE {TABLE_GRAPH},
ties AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
smallest(node_id, component_id) USING KEY (node_id) AS (
  SELECT node_id, node_id FROM nodes
  UNION ALL
  SELECT dst, min(offer.component_id)
  FROM smallest offer JOIN ties ON src = offer.node_id JOIN recurring.smallest held ON held.node_id = dst
  WHERE offer.component_id < held.component_id GROUP BY dst)
SELECT node_id, component_id, count(*) OVER component AS component_nodes,
       (sum(count(src)) OVER component)::BIGINT AS component_links
FROM smallest LEFT JOIN edges ON src = node_id GROUP BY node_id, component_id
WINDOW component AS (PARTITION BY component_id)"""

LINK_TRIANGLES = f"""
WITH {DISTINCT_LINKS},
ties AS (SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM links),
corners AS (
  SELECT unnest([a.low, a.high, b.high]) AS node_id
  FROM ties a JOIN ties b ON b.low = a.high JOIN ties c ON c.low = a.low AND c.high = b.high)
SELECT node_id, neighbours, coalesce(found, 0) AS triangles,
       IF(neighbours = 1, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering
FROM (SELECT node_id, count(*) AS neighbours FROM (SELECT unnest([low, high]) AS node_id FROM ties) GROUP BY ALL)
LEFT JOIN (SELECT node_id, count(*) AS found FROM corners GROUP BY ALL) USING (node_id)"""

_COOCCURRENCE_TEMPLATE = """
meetings AS (
  SELECT a.{member} AS one, b.{member} AS another, count(*) AS shared
  FROM links a JOIN links b USING ({place}) WHERE a.{member} <> b.{member} GROUP BY ALL)"""

COCITED_NODES = f"""
WITH {DISTINCT_LINKS}, {_COOCCURRENCE_TEMPLATE.format(member="dst", place="src")}
SELECT one AS node_id, row_number() OVER (PARTITION BY one ORDER BY shared DESC, another) AS position,
       another AS related_id, shared AS shared_sources
FROM meetings WHERE shared >= 3 QUALIFY position <= 5"""

MIRROR_NODES = f"""
WITH {DISTINCT_LINKS}, {_COOCCURRENCE_TEMPLATE.format(member="src", place="dst")},
sizes AS (SELECT src, count(*) AS size FROM links GROUP BY src HAVING size >= 5)
SELECT one AS node_a, another AS node_b, shared AS shared_targets, shared / (a.size + b.size - shared) AS similarity
FROM meetings JOIN sizes a ON a.src = one JOIN sizes b ON b.src = another
WHERE one < another AND 5 * shared >= 4 * (a.size + b.size - shared)"""

SUPPORTERS = f"""
WITH RECURSIVE {DISTINCT_LINKS},
walks AS (
  SELECT node_id AS supporter, node_id, 0 AS length FROM (SELECT unnest([src, dst]) AS node_id FROM links)
  UNION SELECT supporter, dst, length + 1 FROM walks JOIN links ON src = node_id WHERE length < 4)
SELECT node_id, count(*) FILTER (distance BETWEEN 1 AND 2) AS within_2,
       count(*) FILTER (distance BETWEEN 1 AND 3) AS within_3, count(*) FILTER (distance > 0) AS within_4
FROM (SELECT supporter, node_id, min(length) AS distance FROM walks GROUP BY ALL) GROUP BY node_id"""
