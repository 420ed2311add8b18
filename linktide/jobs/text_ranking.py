"""Jobs that run PageRank on a graph stored as adjacency text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.jobs import prepare_output_folder
from linktide.operators import rank
from linktide.operators.graph import Graph
from linktide.operators.surfer import FIXED_STEPS
from linktide.ranking_job import RANKING, RUN_REPORT, RankSettings, rank_text
from linktide.sources import snapshots
from linktide.sources.adjacency import AdjacencyText, read_adjacency
from linktide.sources.crawl import CrawlData
from linktide.sources.reports import read_ranking, write_run_report


def rank_job_converged(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full ranking job until the ranks converge.

    Writes the graph report, the ranking and the run report. Returns the ranking read back from storage,
    with the iteration count.
    """
    output = prepare_output_folder(spark, output_dir, "rank_job_converged")
    run = rank_text(
        spark, CrawlData(spark, data_dir).restore_adjacency(f"{output}/input"), output
    )
    return read_ranking(spark, f"{output}/{RANKING}").withColumn(
        "iterations", F.lit(run.iterations).cast("long")
    )


def rank_job_fixed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = FIXED_STEPS,
) -> DataFrame:
    """Run the full ranking job for a fixed number of iterations, which makes its cost predictable.

    Writes the graph report, the ranking and the run report. Returns the ranking, read back from storage.
    """
    output = prepare_output_folder(spark, output_dir, "rank_job_fixed")
    rank_text(
        spark,
        CrawlData(spark, data_dir).restore_adjacency(f"{output}/input"),
        output,
        RankSettings(iterations),
    )
    return read_ranking(spark, f"{output}/{RANKING}")


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run PageRank to convergence and write only the run report, as a quick summary.

    Returns the top ten nodes with their positions and the iteration count.
    """
    output = prepare_output_folder(spark, output_dir, "run_report", RUN_REPORT)
    parsed = read_adjacency(
        spark, CrawlData(spark, data_dir).restore_adjacency(f"{output}/input")
    )
    run = rank.rank_converged(parsed.graph)
    write_run_report(run, f"{output}/{RUN_REPORT}")
    return rank.run_report(run)


def rank_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks after the first iteration."""
    graph = _load_text_graph(spark, data_dir)
    return rank.rank_once(graph, rank.init_ranks(graph))


def rank_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks after ten iterations, without writing any reports."""
    return rank.rank_fixed(_load_text_graph(spark, data_dir), FIXED_STEPS).ranks


def rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged ranks, without writing any reports."""
    return rank.rank_converged(_load_text_graph(spark, data_dir)).ranks


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delta and total rank per iteration, to help choose a tolerance or iteration count."""
    return rank.convergence_trace(
        rank.rank_converged(_load_text_graph(spark, data_dir))
    )


def write_rank_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of the ranks and sorted links after the first iteration, and return its contents."""
    snapshot_path = f"{prepare_output_folder(spark, output_dir, 'write_rank_state', 'snapshot')}/snapshot"
    graph = _load_text_graph(spark, data_dir)
    snapshots.write_rank_state(
        graph, rank.rank_once(graph, rank.init_ranks(graph)), snapshot_path
    )
    return snapshots.read_raw_snapshot(spark, snapshot_path)


def _load_text_graph(spark: SparkSession, data_dir: str) -> Graph:
    return AdjacencyText(CrawlData(spark, data_dir).table("adjacency_lines")).graph
