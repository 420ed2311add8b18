"""The results of the text ranking jobs, stated in SQL for DuckDB."""

from linktide.jobs.shared_sql import (
    BEST_FIRST,
    EVEN_ARCS,
    EVEN_MEMBERS,
    ONE_STEP,
    TEN_STEPS,
    TEXT_GRAPH,
    UNTIL_SETTLED,
)

_MODEL = f"""
WITH RECURSIVE {TEXT_GRAPH}, nodes AS (FROM text_nodes), edges AS (FROM text_edges), {EVEN_MEMBERS}, {EVEN_ARCS}"""

RANK_JOB_CONVERGED = f"""{_MODEL}, {UNTIL_SETTLED}
SELECT node_id, rank, row_number() OVER (ORDER BY {BEST_FIRST}) AS position, iterations FROM ranks"""

RANK_JOB_FIXED = f"""{_MODEL}, {TEN_STEPS}
SELECT node_id, rank, row_number() OVER (ORDER BY {BEST_FIRST}) AS position FROM ranks"""

RUN_REPORT = f"SELECT position, node_id, rank, iterations FROM ({RANK_JOB_CONVERGED}) WHERE position <= 10"

RANK_ONCE = f"{_MODEL}, {ONE_STEP} SELECT node_id, rank FROM ranks"

RANK_FIXED = f"{_MODEL}, {TEN_STEPS} SELECT node_id, rank FROM ranks"

RANK_CONVERGED = f"{_MODEL}, {UNTIL_SETTLED} SELECT node_id, rank FROM ranks"

CONVERGENCE_TRACE = f"""{_MODEL}, {UNTIL_SETTLED}
SELECT iteration, sum(floor(change / 0.001::DOUBLE))::BIGINT AS delta, sum(rank) AS total_rank
FROM history WHERE iteration > 0 GROUP BY iteration"""

WRITE_RANK_STATE = f"""{_MODEL}, {ONE_STEP}
SELECT node_id, rank, coalesce(array_to_string(list_sort(links), ' '), '') AS links
FROM ranks LEFT JOIN lists USING (node_id)"""
