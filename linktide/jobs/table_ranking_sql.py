"""DuckDB reference queries for the table ranking jobs."""

from linktide.jobs.shared_sql import (
    RANKING_ORDER,
    UNWEIGHTED_ARCS,
    UNIFORM_MEMBERS,
    FIXED_POINT,
    LABELS,
    SNAPSHOTS,
    TABLE_GRAPH,
    TEN_STEPS,
    UNTIL_CONVERGED,
)

RANK_FROM_TABLES = f"""
WITH RECURSIVE {TABLE_GRAPH}, {UNIFORM_MEMBERS}, {UNWEIGHTED_ARCS}, {UNTIL_CONVERGED}
SELECT node_id, rank, iterations FROM ranks"""

RANK_WARM_START = f"""
WITH RECURSIVE {TABLE_GRAPH}, {SNAPSHOTS},
members AS (
  SELECT 0 AS model, node_id, 1 / count(*) OVER () AS base, coalesce(rank, 0.15 * base) AS start,
         0.85::DOUBLE AS damping
  FROM nodes LEFT JOIN newest USING (node_id)),
{UNWEIGHTED_ARCS}, {UNTIL_CONVERGED}
SELECT node_id, rank, iterations, node_id IN (SELECT node_id FROM newest) AS warm FROM ranks"""

RANK_DAMPING_SWEEP = f"""
WITH RECURSIVE {TABLE_GRAPH},
members AS (
  SELECT *, 1 / count(*) OVER (PARTITION BY model) AS base, 1::DOUBLE AS start, model / 100 AS damping
  FROM (SELECT unnest([50, 70, 85, 95]) AS model, node_id FROM nodes)),
{UNWEIGHTED_ARCS}, {TEN_STEPS}
SELECT model AS damping_pct, node_id, rank, row_number() OVER (PARTITION BY model ORDER BY {RANKING_ORDER}) AS position
FROM ranks"""

RANK_WEIGHTED = f"""
WITH RECURSIVE {TABLE_GRAPH}, {UNIFORM_MEMBERS},
arcs AS (
  SELECT 0 AS model, src, dst,
         CASE WHEN nofollow THEN 0 WHEN weight IS NULL THEN 1 WHEN isfinite(weight) THEN weight END AS strength
  FROM edges),
{TEN_STEPS}
SELECT node_id, rank FROM ranks"""

RANK_BY_TOPIC = f"""
WITH RECURSIVE {TABLE_GRAPH},
picks AS (
  SELECT topic AS model, node_id, 1 / count(*) OVER (PARTITION BY topic) AS share
  FROM (SELECT DISTINCT topic, node_id FROM topic_picks SEMI JOIN nodes USING (node_id))),
members AS (
  SELECT model, node_id, coalesce(share, 0) AS base, base AS start, 0.85::DOUBLE AS damping
  FROM (SELECT unnest((SELECT list(DISTINCT model) FROM picks)) AS model, node_id FROM nodes)
  LEFT JOIN picks USING (model, node_id)),
{UNWEIGHTED_ARCS}, {TEN_STEPS}
SELECT model AS topic, node_id, rank FROM ranks WHERE rank > 0"""

RANK_BY_MONTH = f"""
WITH RECURSIVE {TABLE_GRAPH},
dated AS (SELECT src, dst, date_trunc('month', make_timestamp(epoch_us(seen_at)))::DATE AS month FROM edges),
arcs AS (
  SELECT months.month AS model, src, dst, 1 AS strength
  FROM dated JOIN (SELECT DISTINCT month FROM dated) months ON dated.month <= months.month),
members AS (
  SELECT *, 1 / count(*) OVER (PARTITION BY model) AS base, 1::DOUBLE AS start, 0.85::DOUBLE AS damping
  FROM (SELECT model, src AS node_id FROM arcs UNION SELECT model, dst FROM arcs)),
{TEN_STEPS}
SELECT model AS month_start, node_id, rank, lag(rank) OVER (PARTITION BY node_id ORDER BY model) AS previous_rank
FROM ranks"""

RANK_TRUSTED_SHARE = f"""
WITH RECURSIVE {TABLE_GRAPH}, {LABELS},
members AS (
  SELECT model, node_id, IF(model = 'all' OR NOT label, 1 / count(*) OVER (PARTITION BY model), 0) AS base,
         base AS start, 0.85::DOUBLE AS damping
  FROM (SELECT unnest(['all', 'trusted']) AS model, node_id FROM nodes) LEFT JOIN labels USING (node_id)),
{UNWEIGHTED_ARCS}, {TEN_STEPS}
SELECT node_id, a.rank, t.rank AS trusted_rank, t.rank / a.rank AS trusted_share
FROM ranks a JOIN ranks t USING (node_id) WHERE a.model = 'all' AND t.model = 'trusted'"""

RANK_DISTRUST = f"""
WITH RECURSIVE {TABLE_GRAPH}, {LABELS},
members AS (
  SELECT 0 AS model, node_id, IF(label, 1 / count(*) FILTER (label) OVER (), 0) AS base, base AS start,
         0.85::DOUBLE AS damping
  FROM nodes LEFT JOIN labels USING (node_id)),
arcs AS (SELECT 0 AS model, dst AS src, src AS dst, 1 AS strength FROM edges),
{TEN_STEPS}
SELECT node_id, rank AS distrust, coalesce(label, false) AS known_spam FROM ranks LEFT JOIN labels USING (node_id)"""

HUBS_AUTHORITIES = f"""
WITH RECURSIVE {TABLE_GRAPH},
turns AS (SELECT src, dst, 0 AS parity FROM edges UNION ALL SELECT dst, src, 1 FROM edges),
scores AS (
  SELECT 0 AS half_step, node_id, 1::DOUBLE AS score FROM nodes
  UNION ALL
  SELECT half_step + 1, dst, sum(score) / sum(sum(score)) OVER ()
  FROM scores JOIN turns ON src = node_id AND parity = half_step % 2
  WHERE half_step < 20 GROUP BY half_step, dst)
SELECT node_id, coalesce(max(score) FILTER (half_step = 20), 0) AS hub,
       coalesce(max(score) FILTER (half_step = 19), 0) AS authority
FROM scores GROUP BY node_id"""

SETTLED_RANKS = f"""
WITH RECURSIVE {TABLE_GRAPH}, {UNIFORM_MEMBERS}, {UNWEIGHTED_ARCS}, {FIXED_POINT} SELECT node_id, rank FROM ranks"""
