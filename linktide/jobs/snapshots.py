"""Jobs that read, validate, resume from and publish the snapshots of a ranking run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide import ranking_job
from linktide.functions.text import join_links
from linktide.jobs import prepare_output_folder
from linktide.operators import comparison, lists, rank
from linktide.operators.graph import Graph
from linktide.operators.merging import PublishedRanks
from linktide.plans.literals import literal_table
from linktide.sources import reports, snapshots
from linktide.sources.crawl import CrawlData
from linktide.sources.ids import quarantine_invalid_ids
from linktide.sources.snapshots import SnapshotFolder
from linktide.sources.tables import publish_table
from linktide.sources.validation import snapshot_audit


def read_rank_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a run's completed snapshots into a ``state`` table partitioned by step.

    Lines without a valid rank are written to ``quarantine``.
    """
    output = prepare_output_folder(
        spark, output_dir, "read_rank_state", "quarantine", "state"
    )
    folder = _restore_snapshots(spark, data_dir, output)
    state = snapshots.saved_state(
        _read_lines_with_quarantine(folder, folder.finished_steps(), output)
    )
    return publish_table(
        state.withColumn("links", join_links("links")), f"{output}/state", "step"
    )


def validate_rank_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the malformed lines, duplicate nodes and undeclared targets in each snapshot.

    Incomplete snapshots are included, so the result shows where a run can safely be resumed. Lines
    without a valid rank are written to ``quarantine`` with their file name and line number.
    """
    output = prepare_output_folder(
        spark, output_dir, "validate_rank_state", "quarantine"
    )
    data = CrawlData(spark, data_dir)
    lines = data.table("rank_state_lines")
    snapshots.rejected_lines(lines).write.parquet(f"{output}/quarantine")
    return snapshot_audit(lines, data.finished_steps)


def rank_step(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run one PageRank iteration from the latest completed snapshot and save it as the next snapshot.

    A partially written snapshot for that step is moved aside. Returns the new snapshot, read back from storage.
    """
    output = prepare_output_folder(spark, output_dir, "rank_step", "quarantine")
    folder = _restore_snapshots(spark, data_dir, output, newest_only=True)
    latest_steps = folder.finished_steps()[-1:]
    state = snapshots.state_with_missing_targets(
        _read_lines_with_quarantine(folder, latest_steps, output)
    )
    next_step = latest_steps[0] + 1 if latest_steps else 0
    folder.write(
        next_step,
        rank.apply_rank_update(
            state, rank.inbound_mass(lists.list_contributions(state))
        ),
    )
    return snapshots.read_raw_snapshot(spark, folder.path(next_step))


def rank_resume_saved(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume a saved run and iterate to convergence, without recomputing completed steps.

    Writes the ranking and the run report. Returns the converged ranks, the step the run resumed from
    and the number of additional iterations. The result is empty if there is no completed snapshot.
    """
    output = prepare_output_folder(spark, output_dir, "rank_resume_saved")
    folder = _restore_snapshots(spark, data_dir, output, newest_only=True)
    if not folder.finished_steps():
        return literal_table(
            spark,
            [],
            "node_id string, rank double, resumed_from bigint, iterations bigint",
        )
    resumed = ranking_job.resume(folder, output)
    metadata = {
        "resumed_from": resumed.resumed_from,
        "iterations": resumed.run.iterations,
    }
    return resumed.run.ranks.withColumns(
        {name: F.lit(value).cast("long") for name, value in metadata.items()}
    )


def convergence_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check convergence between each pair of consecutive completed snapshots.

    Returns the sum of per-node rank changes in whole multiples of the tolerance, which is 0 once a run
    has converged. Lines without a valid rank are written to ``quarantine``.
    """
    output = prepare_output_folder(spark, output_dir, "convergence_delta", "quarantine")
    folder = _restore_snapshots(spark, data_dir, output)
    steps = folder.finished_steps()
    return comparison.successive_deltas(
        snapshots.saved_ranks(_read_lines_with_quarantine(folder, steps, output)), steps
    )


def write_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the ranking file from a run's latest completed snapshot.

    Returns the ranking read back from storage, with each node's line number as its position.
    """
    output_names = (
        "quarantine",
        ranking_job.RANKING,
        ranking_job.RANKING + reports.MERGED_SUFFIX,
    )
    output = prepare_output_folder(spark, output_dir, "write_ranking", *output_names)
    folder = _restore_snapshots(spark, data_dir, output, newest_only=True)
    ranking_path = f"{output}/{ranking_job.RANKING}"
    lines = _read_lines_with_quarantine(folder, folder.finished_steps()[-1:], output)
    reports.write_ranking(snapshots.saved_ranks(lines), ranking_path, single_file)
    return reports.read_ranking(spark, ranking_path)


def attach_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a snapshot from the saved ranks and the link table, so a run can resume with updated links.

    Links with IDs invalid in the text format go to ``quarantine``. Returns ``snapshot``, read back from storage.
    """
    output = prepare_output_folder(
        spark, output_dir, "attach_links", "quarantine", "snapshot"
    )
    data = CrawlData(spark, data_dir)
    graph = Graph.from_tables(
        quarantine_invalid_ids(data.links, ["src", "dst"], f"{output}/quarantine")
    )
    snapshots.write_rank_state(graph, data.latest_ranks(), f"{output}/snapshot")
    return snapshots.read_raw_snapshot(spark, f"{output}/snapshot")


def merge_published_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the completed snapshots into the published ``ranks`` table.

    Each node has its latest and previous rank and the first and last step in which it appeared. Nodes
    missing from the latest snapshot are retained and marked inactive.
    """
    data = CrawlData(spark, data_dir)
    published = PublishedRanks(
        spark,
        f"{prepare_output_folder(spark, output_dir, 'merge_published_ranks')}/ranks",
    )
    for step in data.finished_steps:
        published.merge(step, data.ranks([step]))
    return published.read()


def _restore_snapshots(
    spark: SparkSession, data_dir: str, output: str, newest_only: bool = False
) -> SnapshotFolder:
    return CrawlData(spark, data_dir).restore_snapshots(
        f"{output}/snapshots", newest_only
    )


def _read_lines_with_quarantine(
    folder: SnapshotFolder, steps: list[int], output: str
) -> DataFrame:
    """Return all snapshot lines for ``steps``, copying those the parser will skip to ``quarantine``."""
    lines = folder.lines(steps)
    snapshots.rejected_lines(lines).write.parquet(f"{output}/quarantine")
    return lines
