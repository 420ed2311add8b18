"""DuckDB reference queries for the text graph jobs."""

from linktide.jobs.shared_sql import DECLARATIONS, DEGREE_SUMMARY, TEXT_GRAPH, TOKENS

READ_ADJACENCY = f"""
WITH {TEXT_GRAPH}
SELECT node_id, links IS NOT NULL AS declared, coalesce(array_to_string(list_sort(links), ' '), '') AS links
FROM text_nodes LEFT JOIN lists USING (node_id)"""

VALIDATE_ADJACENCY = f"""
WITH {DECLARATIONS},
occurrences AS (
  SELECT node_id, file_name, line_no,
         IF(count(DISTINCT link_text) OVER node > 1, 'conflicting_node', 'repeated_node') AS problem
  FROM declarations WINDOW node AS (PARTITION BY node_id) QUALIFY count(*) OVER node > 1
  UNION ALL
  SELECT *, 'undeclared_target' FROM (SELECT unnest(links) AS node_id, file_name, line_no FROM declarations)
  ANTI JOIN declarations USING (node_id))
SELECT node_id, problem, count(*) AS occurrences, min(file_name) AS file_name,
       first(o.line_no ORDER BY o.file_name, o.line_no) AS line_no
FROM occurrences o GROUP BY node_id, problem"""

FILTER_RECORDS = f"""
SELECT file_name, line_no, len(tokens) AS token_count, array_to_string(tokens, ' ') AS record
FROM (SELECT *, {TOKENS} AS tokens FROM adjacency_lines) WHERE len(tokens) > 0"""

EXPLODE_EDGES = f"WITH {TEXT_GRAPH} SELECT * FROM text_edges"

OUT_DEGREES = f"WITH {TEXT_GRAPH} SELECT * FROM degrees"

NODE_COUNT = f"WITH {TEXT_GRAPH} SELECT count(*) AS num_nodes FROM text_nodes"

EDGE_COUNT = f"WITH {TEXT_GRAPH} SELECT count(*) AS num_edges FROM text_edges"

GRAPH_REPORT = f"WITH {TEXT_GRAPH} {DEGREE_SUMMARY}"

MIN_OUT_DEGREE = (
    f"SELECT min_node AS node_id, min_out_degree AS out_degree FROM ({GRAPH_REPORT})"
)

MAX_OUT_DEGREE = (
    f"SELECT max_node AS node_id, max_out_degree AS out_degree FROM ({GRAPH_REPORT})"
)

AVG_OUT_DEGREE = f"SELECT avg_out_degree FROM ({GRAPH_REPORT})"

INIT_RANKS = f"WITH {TEXT_GRAPH} SELECT node_id, 1::DOUBLE AS rank FROM text_nodes"

WRITE_INITIAL_STATE = f"""
WITH {TEXT_GRAPH}
SELECT node_id, 1::DOUBLE AS rank, coalesce(link_text, '') AS links FROM text_nodes LEFT JOIN lists USING (node_id)"""
