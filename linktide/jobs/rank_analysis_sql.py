"""DuckDB reference queries for the rank analysis jobs."""

from linktide.jobs.shared_sql import RANKING_ORDER, SNAPSHOTS

CONTRIBUTIONS = f"WITH {SNAPSHOTS} SELECT * FROM sent"

INBOUND_MASS = f"""
WITH {SNAPSHOTS} SELECT dst AS node_id, count(*) AS in_links, sum(contribution) AS mass FROM sent GROUP BY dst"""

TOP_CONTRIBUTORS = f"""
WITH {SNAPSHOTS},
pairs AS (
  SELECT dst, src, max(rank) * count(*) / max(len(links)) AS contribution
  FROM sent JOIN newest ON src = node_id GROUP BY dst, src)
SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY contribution::FLOAT DESC, src) AS position, src,
       contribution, contribution / nullif(sum(contribution) OVER (PARTITION BY dst), 0) AS share
FROM pairs QUALIFY position <= 3"""

RANKING = f"""
WITH {SNAPSHOTS} SELECT node_id, rank, row_number() OVER (ORDER BY {RANKING_ORDER}) AS position FROM newest"""

TOP_K = f"""
WITH {SNAPSHOTS}
SELECT step, row_number() OVER (PARTITION BY step ORDER BY {RANKING_ORDER}) AS position, node_id, rank
FROM saved QUALIFY position <= 10"""

RANK_DIFF = f"""
WITH {SNAPSHOTS}
SELECT node_id, coalesce(max(rank) FILTER (age = 2), 0) AS old_rank,
       coalesce(max(rank) FILTER (age = 1), 0) AS new_rank, abs(new_rank - old_rank) AS abs_diff
FROM saved JOIN steps USING (step) WHERE age <= 2 GROUP BY node_id"""

RANK_MOVERS = f"""
WITH {SNAPSHOTS},
placed AS (
  SELECT node_id, age, rank() OVER (PARTITION BY step ORDER BY rank DESC) AS place
  FROM saved JOIN steps USING (step))
SELECT node_id, old.place AS old_position, new.place AS new_position, old.place - new.place AS places_gained
FROM placed old JOIN placed new USING (node_id) WHERE old.age = 2 AND new.age = 1"""

RANKING_AGREEMENT = f"""
WITH {SNAPSHOTS},
marked AS (SELECT *, row_number() OVER (PARTITION BY step ORDER BY rank DESC, node_id) <= 100 AS leads FROM saved),
common AS (
  SELECT s.step, old.leads AND new.leads AS leads,
         rank() OVER (PARTITION BY s.step ORDER BY old.rank)
           + (count(*) OVER (PARTITION BY s.step, old.rank) - 1) / 2 AS old_place,
         rank() OVER (PARTITION BY s.step ORDER BY new.rank)
           + (count(*) OVER (PARTITION BY s.step, new.rank) - 1) / 2 AS new_place
  FROM steps s JOIN marked old ON old.step = s.previous_step
  JOIN marked new ON new.step = s.step AND new.node_id = old.node_id)
SELECT step, previous_step, count(old_place) AS common_nodes,
       CASE WHEN min(old_place) < max(old_place) AND min(new_place) < max(new_place)
            THEN corr(old_place, new_place) END AS spearman,
       count(*) FILTER (leads) AS top_overlap
FROM steps LEFT JOIN common USING (step) WHERE previous_step IS NOT NULL GROUP BY step, previous_step"""

RANK_CONCENTRATION = f"""
WITH {SNAPSHOTS},
ascending AS (
  SELECT step, rank, row_number() OVER (PARTITION BY step ORDER BY rank) AS i, count(*) OVER (PARTITION BY step) AS n
  FROM saved)
SELECT step, n AS nodes, sum((2 * i - n - 1) * rank) / nullif(n * sum(rank), 0) AS gini,
       sum(rank) FILTER (i > n - ceil(n / 100)) / nullif(sum(rank), 0) AS top_1_share,
       sum(rank) FILTER (i > n - ceil(n / 10)) / nullif(sum(rank), 0) AS top_10_share
FROM ascending GROUP BY step, n"""

RANK_MASS_AUDIT = f"""
WITH {SNAPSHOTS}
SELECT *, lead(total_rank) OVER (ORDER BY step) AS next_total FROM (
  SELECT step, count(node_id) AS nodes, count(*) FILTER (len(links) = 0) AS linkless_nodes,
         coalesce(sum(rank), 0) AS total_rank, coalesce(sum(rank) FILTER (len(links) = 0), 0) AS linkless_rank,
         0.15 + 0.85 * coalesce(sum(rank) FILTER (len(links) > 0), 0) AS expected_next_total
  FROM finished_steps LEFT JOIN saved USING (step) GROUP BY step)"""

SAVED_RANKS = f"WITH {SNAPSHOTS} SELECT step, node_id, rank FROM saved"
