"""DuckDB reference queries for the final results of the change feed jobs."""

from linktide.jobs.shared_sql import (
    DEGREE_SUMMARY,
    UNWEIGHTED_ARCS,
    UNIFORM_MEMBERS,
    FIXED_POINT,
    SNAPSHOTS,
    TEXT_GRAPH,
    TOKENS,
)

_LATEST_ADJACENCY = f"""
fresh AS (
  SELECT tokens[1] AS node_id, tokens[2:] AS links, coalesce(array_to_string(tokens[2:], ' '), '') AS link_text,
         fetch_id, fetched_at, count(DISTINCT fetch_id) OVER (PARTITION BY tokens[1]) AS fetches
  FROM (SELECT *, {TOKENS} AS tokens FROM recrawl_lines) WHERE len(tokens) > 0
  QUALIFY row_number() OVER (PARTITION BY tokens[1] ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

_DEDUPLICATED_EVENTS = """
changes AS (
  SELECT DISTINCT *, epoch_us(event_at) AS micros, make_timestamp(epoch_us(event_at))::DATE AS event_day
  FROM link_events WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL AND event_at IS NOT NULL)"""

_LIVE_EDGES = f"""{_DEDUPLICATED_EVENTS},
edges AS (
  SELECT src, dst, coalesce(copies, 1) AS copies, event_at AS changed_at
  FROM (SELECT src, dst, count(*) AS copies FROM crawl_links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL)
  FULL JOIN (FROM changes QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_at DESC, event_id DESC) = 1)
  USING (src, dst) WHERE op IS DISTINCT FROM 'remove')"""

MERGE_RECRAWL = f"""
WITH {TEXT_GRAPH}, {_LATEST_ADJACENCY}
SELECT node_id, coalesce(f.link_text, l.link_text) AS links,
       CASE WHEN f.link_text IS NULL THEN 'kept' WHEN l.link_text IS NULL THEN 'inserted'
            WHEN f.link_text = l.link_text THEN 'confirmed' ELSE 'replaced' END AS action, fetched_at
FROM lists l FULL JOIN fresh f USING (node_id)"""

MERGE_LINK_EVENTS = f"WITH {_LIVE_EDGES} SELECT * FROM edges"

LINK_HISTORY = f"""
WITH {_DEDUPLICATED_EVENTS},
spells AS (
  SELECT *, count(*) FILTER (op = 'remove') OVER (PARTITION BY src, dst ORDER BY event_at DESC, event_id DESC) AS spell
  FROM changes)
SELECT first(event_id ORDER BY event_at, event_id) AS opened_by, src, dst, min(event_at) AS valid_from,
       max(event_at) FILTER (op = 'remove') AS valid_to
FROM spells GROUP BY src, dst, spell HAVING bool_or(op = 'add')"""

STREAM_ADJACENCY_UPSERT = f"""
WITH {_LATEST_ADJACENCY} SELECT node_id, link_text AS links, fetch_id, fetched_at, fetches FROM fresh"""

STREAM_GRAPH_REPORT = f"""
WITH {_LATEST_ADJACENCY},
degrees AS (
  SELECT node_id, coalesce(len(links), 0) AS out_degree
  FROM (SELECT node_id FROM fresh UNION SELECT unnest(links) FROM fresh) LEFT JOIN fresh USING (node_id))
{DEGREE_SUMMARY}"""

STREAM_LIVE_DEGREES = f"""
WITH {_LIVE_EDGES}
SELECT node_id, count(*) FILTER (outward) AS out_degree, count(*) FILTER (NOT outward) AS in_degree
FROM (SELECT unnest([src, dst]) AS node_id, unnest([true, false]) AS outward FROM edges) GROUP BY node_id"""

STREAM_LINK_WINDOWS = f"""
WITH {_DEDUPLICATED_EVENTS}
SELECT dst, event_day, count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
       adds - removes AS net_links
FROM changes WHERE epoch_us(arrived_at) - micros <= 3600e6 GROUP BY dst, event_day"""

STREAM_SITE_RANK_GAINS = f"""
WITH {_DEDUPLICATED_EVENTS}, {SNAPSHOTS}
SELECT d.site_id, event_day, count(*) AS adds, count(rank) AS ranked_adds, coalesce(sum(rank), 0) AS source_rank
FROM changes JOIN crawl_nodes s ON s.node_id = src JOIN crawl_nodes d ON d.node_id = dst
LEFT JOIN newest ON newest.node_id = src
WHERE op = 'add' AND s.site_id <> d.site_id GROUP BY ALL"""

STREAM_LINK_BURSTS = f"""
WITH {_DEDUPLICATED_EVENTS},
pauses AS (
  SELECT *, micros - lag(micros) OVER (PARTITION BY dst ORDER BY micros) AS pause FROM changes WHERE op = 'add'),
bursts AS (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY dst ORDER BY micros) AS burst FROM pauses)
SELECT dst, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS adds, count(DISTINCT src) AS sources
FROM bursts GROUP BY dst, burst HAVING sources >= 10"""

STREAM_SHORT_LIVED_LINKS = f"""
WITH {_DEDUPLICATED_EVENTS}
SELECT a.event_id AS add_id, r.event_id AS remove_id, src, dst, a.event_at AS added_at, r.event_at AS removed_at
FROM changes a JOIN changes r USING (src, dst)
WHERE a.op = 'add' AND r.op = 'remove' AND (r.micros, r.event_id) > (a.micros, a.event_id)
  AND r.micros - a.micros <= 86400e6
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY r.micros, r.event_id) = 1"""

LIVE_RANKS = f"""
WITH RECURSIVE {_LIVE_EDGES},
nodes AS (SELECT src AS node_id FROM edges UNION SELECT dst FROM edges UNION SELECT node_id FROM crawl_nodes),
{UNIFORM_MEMBERS}, {UNWEIGHTED_ARCS}, {FIXED_POINT}
SELECT node_id, rank FROM ranks"""

ADDS_PER_TARGET = "SELECT dst, count(*) AS adds FROM link_events WHERE op = 'add' AND dst IS NOT NULL GROUP BY dst"
