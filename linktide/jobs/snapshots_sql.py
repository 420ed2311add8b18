"""DuckDB reference queries for the snapshot jobs."""

from linktide.jobs.shared_sql import (
    RANKING_ORDER,
    ONE_STEP,
    TOKEN_PATTERN,
    SNAPSHOTS,
    UNTIL_CONVERGED,
)

_FROM_LATEST_SNAPSHOT = f"""
WITH RECURSIVE {SNAPSHOTS},
members AS (
  SELECT 0 AS model, node_id, 1 / count(*) OVER () AS base, coalesce(rank, 0) AS start, 0.85::DOUBLE AS damping
  FROM (SELECT node_id FROM newest UNION SELECT dst FROM sent) LEFT JOIN newest USING (node_id)),
arcs AS (SELECT 0 AS model, src, dst, 1 AS strength FROM sent)"""

READ_RANK_STATE = (
    f"WITH {SNAPSHOTS} SELECT step, node_id, rank, link_text AS links FROM saved"
)

VALIDATE_RANK_STATE = f"""
WITH {SNAPSHOTS},
good AS (SELECT * FROM state_lines WHERE rank IS NOT NULL),
undeclared AS (SELECT step, unnest(links) FROM good EXCEPT SELECT step, node_id FROM good)
SELECT step, step IN (SELECT step FROM finished_steps) AS finished, count(tokens) AS total_lines,
       count(*) FILTER (len(tokens) = 0) AS blank_lines, count(*) FILTER (len(tokens) = 1) AS missing_ranks,
       count(*) FILTER (len(tokens) > 1 AND rank IS NULL) AS bad_ranks,
       count(DISTINCT node_id) FILTER (rank IS NOT NULL) AS nodes, count(rank) - nodes AS surplus_lines,
       (SELECT count(*) FROM undeclared u WHERE u.step = known.step) AS undeclared_targets
FROM (SELECT step FROM finished_steps UNION SELECT step FROM state_lines) known LEFT JOIN state_lines USING (step)
GROUP BY step"""

RANK_STEP = f"""{_FROM_LATEST_SNAPSHOT}, {ONE_STEP}
SELECT node_id, ranks.rank, coalesce(link_text, '') AS links FROM ranks LEFT JOIN newest USING (node_id)"""

RANK_RESUME_SAVED = f"""{_FROM_LATEST_SNAPSHOT}, {UNTIL_CONVERGED}
SELECT node_id, rank, (SELECT max(step) FROM finished_steps) AS resumed_from, iterations FROM ranks"""

CONVERGENCE_DELTA = f"""
WITH {SNAPSHOTS},
old AS (SELECT steps.step, node_id, rank FROM saved JOIN steps ON saved.step = steps.previous_step),
units AS (
  SELECT step, floor(abs(coalesce(saved.rank, 0) - coalesce(old.rank, 0)) / 0.001::DOUBLE) AS units
  FROM saved FULL JOIN old USING (step, node_id))
SELECT step, previous_step, coalesce(sum(units), 0)::BIGINT AS delta, delta = 0 AS converged
FROM steps LEFT JOIN units USING (step) WHERE previous_step IS NOT NULL GROUP BY step, previous_step"""

WRITE_RANKING = f"""
WITH {SNAPSHOTS} SELECT node_id, rank, row_number() OVER (ORDER BY {RANKING_ORDER}) AS position FROM newest"""

ATTACH_LINKS = f"""
WITH {SNAPSHOTS}
SELECT node_id, rank, coalesce(string_agg(dst, ' ' ORDER BY dst), '') AS links
FROM newest LEFT JOIN (FROM crawl_links WHERE regexp_full_match(dst, {TOKEN_PATTERN})) ON src = node_id
GROUP BY node_id, rank"""

MERGE_PUBLISHED_RANKS = f"""
WITH {SNAPSHOTS}
SELECT node_id, arg_max(saved.rank, step) AS rank, list(saved.rank ORDER BY step DESC)[2] AS previous_rank,
       min(step) AS first_step, max(step) AS last_step, min(age) = 1 AS active
FROM saved JOIN steps USING (step) GROUP BY node_id"""
