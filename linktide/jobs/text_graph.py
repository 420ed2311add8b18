"""Jobs that build, load, validate and profile a graph stored as adjacency text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide import ranking_job
from linktide.functions.text import join_links
from linktide.jobs import prepare_output_folder
from linktide.operators import degrees, lists, rank
from linktide.operators.graph import Graph
from linktide.plans.staging import materialize
from linktide.sources import adjacency, lines, validation
from linktide.sources.crawl import CrawlData
from linktide.sources.pages import FetchedPages
from linktide.sources.reports import write_graph_report
from linktide.sources.snapshots import SnapshotFolder, read_raw_snapshot
from linktide.sources.tables import publish_table


def extract_link_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert fetched HTML pages to adjacency text that the text ranking job can read in strict mode.

    Writes ``adjacency``, with a line for every page and link target. Invalid pages and links go to
    ``quarantine`` with a rejection reason. Returns each node's links in page order, read back from storage.
    """
    output = prepare_output_folder(
        spark, output_dir, "extract_link_graph", "quarantine", "adjacency"
    )
    pages = FetchedPages(CrawlData(spark, data_dir).table("pages"))
    pages.dropped_pages().write.parquet(f"{output}/quarantine/pages")
    pages.dropped_links().write.parquet(f"{output}/quarantine/links")
    adjacency.write_adjacency(pages.lists, f"{output}/adjacency")
    declarations = adjacency.parse_declarations(
        lines.read_lines(spark, f"{output}/adjacency")
    )
    return declarations.select("node_id", join_links("links").alias("links"))


def read_adjacency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert adjacency text to Parquet, so downstream jobs do not have to parse it again.

    Writes ``nodes`` and ``edges``, and records input repairs in ``quarantine``. Returns each node with
    its sorted links and a ``declared`` flag (true if it had its own line), read back from those tables.
    """
    output = prepare_output_folder(
        spark, output_dir, "read_adjacency", "quarantine", "nodes", "edges"
    )
    parsed = adjacency.read_adjacency(
        spark, CrawlData(spark, data_dir).restore_adjacency(f"{output}/input"), strict
    )
    parsed.write_repairs(f"{output}/quarantine")
    nodes = publish_table(parsed.lists.select("node_id", "declared"), f"{output}/nodes")
    edges = publish_table(lists.explode_edges(parsed.lists), f"{output}/edges")
    return lists.attach_links(edges, nodes).withColumn("links", join_links("links"))


def validate_adjacency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report duplicate node declarations and undeclared targets in adjacency text.

    Returns one row per affected ID, with the file and line of its first occurrence; the result is empty
    for a valid graph. The offending lines are written to ``quarantine``.
    """
    output = prepare_output_folder(
        spark, output_dir, "validate_adjacency", "quarantine"
    )
    adjacency_lines = CrawlData(spark, data_dir).table("adjacency_lines")
    problems = materialize(validation.adjacency_problems(adjacency_lines))
    validation.offending_lines(adjacency_lines, problems).write.parquet(
        f"{output}/quarantine"
    )
    return problems


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank adjacency lines and normalize the whitespace between tokens to single spaces."""
    records = lines.filter_records(CrawlData(spark, data_dir).table("adjacency_lines"))
    count = F.size("tokens").cast("long")
    return records.select(
        "file_name",
        "line_no",
        count.alias("token_count"),
        join_links("tokens").alias("record"),
    )


def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the adjacency lists into ``(src, link_no, dst)`` rows for use in joins."""
    return lists.explode_edges(CrawlData(spark, data_dir).declared_lists())


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's out-degree, which is 0 for dangling nodes and undeclared targets."""
    return degrees.declared_degrees(CrawlData(spark, data_dir).declared_lists())


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes, including undeclared targets. This is N in the PageRank formula."""
    return degrees.node_count(_graph(spark, data_dir))


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges, including duplicates and self-loops."""
    return degrees.edge_count(_graph(spark, data_dir))


def min_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node with the minimum out-degree."""
    return degrees.extreme_degree(out_degrees(spark, data_dir), "min")


def max_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node with the maximum out-degree."""
    return degrees.extreme_degree(
        degrees.list_degrees(CrawlData(spark, data_dir).declared_lists()), "max"
    )


def avg_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean out-degree across all nodes."""
    return degrees.degree_summary(out_degrees(spark, data_dir)).select("avg_out_degree")


def graph_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe a text graph before it is ranked: how large it is and how its out-degrees range.

    Writes the report folder, which also has a line per node, and returns the summary row.
    """
    output = prepare_output_folder(
        spark, output_dir, "graph_report", ranking_job.GRAPH_REPORT
    )
    parsed = adjacency.read_adjacency(
        spark, CrawlData(spark, data_dir).restore_adjacency(f"{output}/input")
    )
    return write_graph_report(
        degrees.list_degrees(parsed.lists), f"{output}/{ranking_job.GRAPH_REPORT}"
    )


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the initial rank to every node."""
    return rank.init_ranks(_graph(spark, data_dir))


def write_initial_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a resumable run by saving step 0, with rank 1.0 and the links in input order.

    Writes ``snapshots``, including a record of input repairs. Returns the snapshot, read back from storage.
    """
    output = prepare_output_folder(
        spark, output_dir, "write_initial_state", "snapshots"
    )
    parsed = adjacency.read_adjacency(
        spark, CrawlData(spark, data_dir).restore_adjacency(f"{output}/input")
    )
    snapshots = SnapshotFolder(spark, f"{output}/snapshots")
    ranking_job.write_initial_state(parsed, snapshots)
    return read_raw_snapshot(spark, snapshots.path(0))


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return CrawlData(spark, data_dir).text_graph()
