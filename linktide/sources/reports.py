"""Published text outputs: the ranking, graph report and run report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide import filesystem
from linktide.functions.numbers import ranking_order
from linktide.functions.text import parse_rank, token_at
from linktide.operators.degrees import SUMMARY_SCHEMA, degree_summary
from linktide.operators.rank import Run
from linktide.operators.ranking import top_k
from linktide.plans.literals import literal_table
from linktide.sources.ids import validated_id
from linktide.sources.lines import read_numbered_lines, write_lines

# Report templates. Downstream scripts parse this exact wording.
GRAPH_HEADING = "Graph Property Summary:\t\n\n"
GRAPH_SIZE = (
    "number of nodes = {num_nodes}\nnumber of edges (directional) = {num_edges}\n"
)
GRAPH_EXTREMES = (
    "node [{min_node}] has min out-degree = {min_out_degree}\n"
    "node [{max_node}] has max out-degree = {max_out_degree}\n"
)
GRAPH_MEAN = "average of out-degree = {avg_out_degree:f}\n\n"
DEGREES_HEADING = "Following are details of each node's out-degrees:\n\n"
DEGREE_LINE = "node [%s] has out-degree = %s"
RUN_STEPS = "number of iterations = {}\n"
RUN_FIRST_SECONDS = "execution time for first 10 runs = {:.3f} seconds\n"
RUN_TOTAL_SECONDS = "total execution time = {:.3f} seconds\n\n"
RUN_TOP_HEADING = "Top 10 largest page rank nodes are: \n"

# Sorts before the part files, so the summary comes first when a report is read in filename order.
SUMMARY_FILE = "0-summary.txt"

MERGED_SUFFIX = ".txt"


def write_ranking(ranks: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write ``id<TAB>rank`` lines in parallel, sorted by descending rank across part files in filename order.

    ``single_file`` also merges the part files into ``<folder>.txt``.
    """
    write_lines(
        ranks.select("node_id", "rank").orderBy(*ranking_order()),
        _ranking_line(),
        folder,
    )
    if single_file:
        merge_ranking(ranks.sparkSession, folder, folder.rstrip("/") + MERGED_SUFFIX)


def merge_ranking(spark: SparkSession, folder: str, output_path: str) -> None:
    """Concatenate a ranking's part files. Slow on large graphs, as all data streams through one machine."""
    part_files = [
        f"{folder}/{name}"
        for name in filesystem.list_names(spark, folder)
        if name.startswith("part-")
    ]
    filesystem.concatenate(spark, part_files, output_path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking as ``(node_id, rank, position)``, where ``position`` is the line number."""
    line = F.col("line")
    return read_numbered_lines(spark, path, across_files=True).select(
        token_at(line, 0).alias("node_id"),
        parse_rank(token_at(line, 1)).alias("rank"),
        F.col("line_no").alias("position"),
    )


def write_graph_report(degrees: DataFrame, folder: str) -> DataFrame:
    """Write summary statistics and one line per ``(node_id, out_degree)`` row. Return the summary row."""
    spark = degrees.sparkSession
    write_lines(degrees, F.format_string(DEGREE_LINE, "node_id", "out_degree"), folder)
    summary = degree_summary(degrees).first()
    min_max_template = GRAPH_EXTREMES if summary["num_nodes"] else ""
    template = (
        GRAPH_HEADING + GRAPH_SIZE + min_max_template + GRAPH_MEAN + DEGREES_HEADING
    )
    filesystem.write_text(
        spark, f"{folder}/{SUMMARY_FILE}", template.format(**summary.asDict())
    )
    return literal_table(spark, [summary], SUMMARY_SCHEMA)


def write_run_report(run: Run, path: str, earlier_steps: int = 0) -> None:
    """Write a run's iteration count, timings and top 10 nodes to a single file.

    ``earlier_steps`` were completed before the run resumed; they are included in the count but not the timings.
    """
    report = RUN_STEPS.format(earlier_steps + run.iterations)
    if run.first_10_seconds is not None:
        report += RUN_FIRST_SECONDS.format(run.first_10_seconds)
    report += RUN_TOTAL_SECONDS.format(run.total_seconds) + RUN_TOP_HEADING
    report += "".join(
        f"{line}\n" for (line,) in top_k(run.ranks).select(_ranking_line()).collect()
    )
    filesystem.write_text(run.ranks.sparkSession, path, report)


def _ranking_line() -> Column:
    return F.concat_ws("\t", validated_id("node_id"), F.col("rank").cast("string"))
