"""Common table expressions, in DuckDB's dialect, from which the jobs' SQL statements are put together."""

TOKENS = r"regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')"
ONE_TOKEN = r"'[^ \t\n\x0B\f\r]+'"
BEST_FIRST = "rank::FLOAT DESC, node_id"

LINE_IDS = f"""
line_ids AS (SELECT unnest({TOKENS}) AS node_id FROM adjacency_lines)"""

DECLARATIONS = f"""
declarations AS (
  SELECT file_name, line_no, tokens[1] AS node_id, tokens[2:] AS links,
         coalesce(array_to_string(tokens[2:], ' '), '') AS link_text
  FROM (SELECT *, {TOKENS} AS tokens FROM adjacency_lines) WHERE len(tokens) > 0)"""

TEXT_GRAPH = f"""{DECLARATIONS},
lists AS (
  SELECT * FROM declarations
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY len(links) DESC, link_text DESC) = 1),
text_edges AS (SELECT node_id AS src, generate_subscripts(links, 1) AS link_no, unnest(links) AS dst FROM lists),
text_nodes AS (SELECT node_id FROM lists UNION SELECT dst FROM text_edges),
degrees AS (SELECT node_id, coalesce(len(links), 0) AS out_degree FROM text_nodes LEFT JOIN lists USING (node_id))"""

TABLE_GRAPH = """
edges AS (SELECT * FROM crawl_links WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS (SELECT src AS node_id FROM edges UNION SELECT dst FROM edges UNION SELECT node_id FROM crawl_nodes)"""

DISTINCT_LINKS = """
links AS (SELECT DISTINCT src, dst FROM crawl_links WHERE src <> dst)"""

SNAPSHOTS = rf"""
state_lines AS (
  SELECT step, tokens, tokens[1] AS node_id, tokens[3:] AS links,
         coalesce(array_to_string(tokens[3:], ' '), '') AS link_text,
         CASE WHEN regexp_full_match(tokens[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(tokens[2] AS DOUBLE)) THEN try_cast(tokens[2] AS DOUBLE) END AS rank
  FROM (SELECT step, {TOKENS} AS tokens FROM rank_state_lines)),
saved AS (
  SELECT step, node_id, rank, links, link_text FROM state_lines SEMI JOIN finished_steps USING (step)
  WHERE rank IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY step, node_id ORDER BY rank DESC, link_text DESC) = 1),
steps AS (
  SELECT step, lag(step) OVER (ORDER BY step) AS previous_step, row_number() OVER (ORDER BY step DESC) AS age
  FROM finished_steps),
newest AS (SELECT saved.* FROM saved JOIN steps USING (step) WHERE age = 1),
sent AS (
  SELECT node_id AS src, generate_subscripts(links, 1) AS link_no, unnest(links) AS dst,
         rank / len(links) AS contribution
  FROM newest)"""

LABELS = """
labels AS (
  SELECT node_id, avg(is_spam::INT) > 0.5 AS label FROM spam_labels
  GROUP BY node_id HAVING avg(is_spam::INT) <> 0.5)"""

# Reads `degrees`.
DEGREE_SUMMARY = """
SELECT count(*) AS num_nodes, coalesce(sum(out_degree), 0)::BIGINT AS num_edges,
       first(node_id ORDER BY out_degree, node_id) AS min_node, min(out_degree) AS min_out_degree,
       first(node_id ORDER BY out_degree DESC, node_id) AS max_node, max(out_degree) AS max_out_degree,
       coalesce(avg(out_degree), 0) AS avg_out_degree
FROM degrees"""

# The rank recursions below run several independent models at once, told apart by `model`. They read
# `members(model, node_id, base, start, damping)` and `arcs(model, src, dst, strength)`.
EVEN_MEMBERS = """
members AS (
  SELECT 0 AS model, node_id, 1 / count(*) OVER () AS base, 1::DOUBLE AS start, 0.85::DOUBLE AS damping FROM nodes)"""

EVEN_ARCS = """
arcs AS (SELECT unnest((SELECT list(DISTINCT model) FROM members)) AS model, src, dst, 1 AS strength FROM edges)"""

_HISTORY = """
shares AS MATERIALIZED (SELECT *, sum(strength) OVER (PARTITION BY model, src) AS total FROM arcs WHERE strength > 0),
history AS (
  SELECT model, node_id, base, damping, 0::BIGINT AS iteration, start AS rank, 'inf'::DOUBLE AS change FROM members
  UNION ALL
  (WITH running AS (SELECT * FROM history {keep_running}),
   mass AS (
     SELECT r.model, s.dst AS node_id, sum(r.rank * s.strength / s.total) AS mass
     FROM running r JOIN shares s ON s.model = r.model AND s.src = r.node_id GROUP BY ALL)
   SELECT model, node_id, base, damping, iteration + 1,
          (1 - damping) * base + damping * coalesce(mass, 0) AS stepped, abs(stepped - rank)
   FROM running LEFT JOIN mass USING (model, node_id))),
ranks AS (
  SELECT model, node_id, rank, iteration AS iterations FROM history
  QUALIFY iteration = max(iteration) OVER (PARTITION BY model))"""

ONE_STEP = _HISTORY.format(keep_running="WHERE iteration < 1")
TEN_STEPS = _HISTORY.format(keep_running="WHERE iteration < 10")
UNTIL_SETTLED = _HISTORY.format(
    keep_running="QUALIFY max(change) OVER (PARTITION BY model) >= 0.001"
)
FIXED_POINT = _HISTORY.format(
    keep_running="QUALIFY max(change) OVER (PARTITION BY model) >= 1e-11"
)
