"""DuckDB reference queries for the site jobs."""

from linktide.jobs.shared_sql import (
    UNWEIGHTED_ARCS,
    UNIFORM_MEMBERS,
    SNAPSHOTS,
    TEN_STEPS,
    UNTIL_CONVERGED,
)

_LINKS_WITH_SITES = """
sited AS (
  SELECT src, dst, seen_at, s.site_id AS src_site, d.site_id AS dst_site
  FROM crawl_links JOIN crawl_nodes s ON s.node_id = src JOIN crawl_nodes d ON d.node_id = dst),
edges AS (SELECT src_site AS src, dst_site AS dst FROM sited WHERE src_site <> dst_site)"""

RANK_SITES = f"""
WITH RECURSIVE {_LINKS_WITH_SITES},
nodes AS (SELECT DISTINCT site_id AS node_id FROM crawl_nodes WHERE site_id IS NOT NULL),
{UNIFORM_MEMBERS}, {UNWEIGHTED_ARCS}, {TEN_STEPS}
SELECT node_id AS site_id, host, (SELECT count(*) FROM edges WHERE dst = node_id) AS in_links,
       (SELECT count(*) FROM edges WHERE src = node_id) AS out_links, rank
FROM ranks LEFT JOIN crawl_sites ON crawl_sites.site_id = node_id"""

# Compare site IDs with xor: a plain equality makes DuckDB self-join all pages of each site first.
RANK_WITHIN_SITES = f"""
WITH RECURSIVE {_LINKS_WITH_SITES},
members AS (
  SELECT site_id AS model, node_id, 1 / count(*) OVER (PARTITION BY site_id) AS base, 1::DOUBLE AS start,
         0.85::DOUBLE AS damping
  FROM crawl_nodes WHERE site_id IS NOT NULL),
arcs AS (SELECT src_site AS model, src, dst, 1 AS strength FROM sited WHERE xor(src_site, dst_site) = 0),
{UNTIL_CONVERGED}
SELECT node_id, model AS site_id, rank, iterations FROM ranks"""

SITE_RANK_REPORT = f"""
WITH {SNAPSHOTS}
SELECT site_id, host, count(*) AS ranked_nodes, sum(rank) AS total_rank,
       total_rank / (SELECT nullif(sum(rank), 0) FROM newest) AS share,
       first(node_id ORDER BY rank DESC, node_id) AS best_node, max(rank) AS best_rank
FROM newest JOIN crawl_nodes USING (node_id) LEFT JOIN crawl_sites USING (site_id)
WHERE site_id IS NOT NULL GROUP BY site_id, host"""

SITE_LINK_EXCHANGE = f"""
WITH {_LINKS_WITH_SITES},
pairs AS (SELECT src, dst, count(*) AS links, sum(count(*)) OVER (PARTITION BY src) AS outward FROM edges GROUP BY 1, 2)
SELECT a.src AS site_a, b.src AS site_b, a.links AS links_ab, b.links AS links_ba,
       (a.links + b.links) / (a.outward + b.outward) AS exchange_share
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""

BROKEN_LINK_LOSS = f"""
WITH {SNAPSHOTS},
links AS (
  SELECT s.site_id, dst, contribution, d.http_status IN (404, 410) AS broken
  FROM sent JOIN crawl_nodes s ON s.node_id = src LEFT JOIN crawl_nodes d ON d.node_id = dst)
SELECT site_id, count(*) AS total_links, count(*) FILTER (broken) AS broken_links,
       count(DISTINCT dst) FILTER (broken) AS broken_targets,
       coalesce(sum(contribution) FILTER (broken), 0) AS lost_rank
FROM links WHERE site_id IS NOT NULL GROUP BY site_id"""

CRAWL_FRONTIER = f"""
WITH {SNAPSHOTS},
chosen AS (
  SELECT node_id, site_id, url, rank FROM crawl_nodes JOIN newest USING (node_id)
  WHERE http_status IS NULL AND site_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY rank DESC, node_id) <= 3)
SELECT *, row_number() OVER (ORDER BY rank DESC, node_id) AS position FROM chosen"""

REFERRERS = f"""
WITH {_LINKS_WITH_SITES}
SELECT dst_site AS site_id, period, count(DISTINCT src) AS referring_nodes, count(DISTINCT src_site) AS referring_sites
FROM (SELECT *, unnest(['all', strftime(make_timestamp(epoch_us(seen_at)), '%Y-%m')]) AS period FROM sited)
WHERE src_site <> dst_site AND period IS NOT NULL GROUP BY ALL"""
