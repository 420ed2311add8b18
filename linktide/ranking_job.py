"""End-to-end ranking job: read adjacency text and write a graph report, a ranking and a run report."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide import filesystem
from linktide.operators.comparison import convergence_delta
from linktide.operators.degrees import list_degrees
from linktide.operators.graph import Graph
from linktide.operators.lists import explode_edges, graph_from_lists
from linktide.operators.rank import Run, StepHook, rank_converged, rank_fixed
from linktide.operators.surfer import DAMPING, INITIAL_RANK, TOLERANCE
from linktide.sources.adjacency import AdjacencyText, read_adjacency
from linktide.sources.lines import read_lines
from linktide.sources.reports import (
    MERGED_SUFFIX,
    merge_ranking,
    write_graph_report,
    write_ranking,
    write_run_report,
)
from linktide.sources.snapshots import (
    SnapshotFolder,
    state_with_missing_targets,
    validate_ranks,
    rejected_lines,
    saved_ranks,
)
from linktide.sources.tables import content_digest

# Downstream jobs depend on these output names.
GRAPH_REPORT = "Graph_property"
RANKING = "results_ranked"
RUN_REPORT = "statistics.txt"

QUARANTINE = "quarantine"
RUN_RECORD = "_run.json"


class ForeignSnapshotsError(ValueError):
    """Raised when a snapshot directory was created from a different graph or with different settings."""


@dataclass(frozen=True)
class RankSettings:
    """Ranking job configuration. If ``iterations`` is zero or less, the job runs until convergence.

    ``strict`` fails on invalid input instead of repairing it. ``single_file`` also merges the ranking into one file.
    """

    iterations: int = 0
    damping: float = DAMPING
    tolerance: float = TOLERANCE
    initial_rank: float = INITIAL_RANK
    strict: bool = False
    single_file: bool = False


DEFAULT_SETTINGS = RankSettings()


@dataclass(frozen=True)
class ResumedRun:
    """Result of a resumed job. ``run`` covers only the steps after snapshot ``resumed_from``."""

    run: Run
    resumed_from: int


def rank_text(
    spark: SparkSession,
    source: str,
    output: str,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> Run:
    """Rank the nodes in a file or directory of adjacency text.

    ``output`` is marked complete only after all outputs are written; any failure raises.
    """
    _prepare_output(spark, output, QUARANTINE, GRAPH_REPORT)
    text = read_adjacency(spark, source, settings.strict)
    text.write_repairs(f"{output}/{QUARANTINE}")
    write_graph_report(list_degrees(text.lists), f"{output}/{GRAPH_REPORT}")
    run = _iterate(text.graph, settings.initial_rank, 0, settings)
    _publish_results(run, 0, output, settings)
    return run


def rank_text_restartable(
    spark: SparkSession,
    source: str,
    snapshots: SnapshotFolder,
    output: str,
    settings: RankSettings = DEFAULT_SETTINGS,
) -> ResumedRun:
    """Like :func:`rank_text`, but snapshot every step so that repeating the call resumes an interrupted run.

    Completed steps are not recomputed, and the result matches an uninterrupted run. Snapshots created
    from different input or settings raise :class:`ForeignSnapshotsError`. The only change allowed is
    increasing ``iterations`` for a fixed-iteration run.
    """
    finished_steps = snapshots.finished_steps()
    _prepare_output(spark, output, GRAPH_REPORT)
    _record_or_validate_run(snapshots, source, settings, is_new=not finished_steps)
    if finished_steps:
        start_step, state = finished_steps[-1], _load_snapshot(
            snapshots, finished_steps[-1], settings
        )
    else:
        text = read_adjacency(spark, source, settings.strict)
        start_step, state = 0, write_initial_state(
            text, snapshots, settings.initial_rank
        )
    write_graph_report(list_degrees(state), f"{output}/{GRAPH_REPORT}")

    def save_snapshot(step_offset: int, step_state: DataFrame) -> None:
        snapshots.write(start_step + step_offset, step_state)

    if settings.iterations <= 0 and _has_converged(
        snapshots, finished_steps, settings.tolerance
    ):
        run = Run(state, ())
    else:
        run = _iterate(
            Graph(state.drop("rank"), explode_edges(state)),
            state,
            start_step,
            settings,
            save_snapshot,
        )
    run = replace(run, ranks=run.ranks.drop("links"))
    _publish_results(run, start_step, output, settings)
    return ResumedRun(run, start_step)


def resume(
    snapshots: SnapshotFolder, output: str, settings: RankSettings = DEFAULT_SETTINGS
) -> ResumedRun:
    """Resume another run from its latest completed snapshot, without writing new snapshots.

    ``settings.iterations`` counts from step 0. Running until convergence takes at least one step.
    """
    finished_steps = snapshots.finished_steps()
    if not finished_steps:
        raise FileNotFoundError(f"{snapshots.root} holds no finished snapshot")
    _prepare_output(snapshots.spark, output, QUARANTINE)
    state = _load_snapshot(
        snapshots, finished_steps[-1], settings, f"{output}/{QUARANTINE}"
    )
    run = _iterate(graph_from_lists(state), state, finished_steps[-1], settings)
    _publish_results(run, finished_steps[-1], output, settings)
    return ResumedRun(run, finished_steps[-1])


def write_initial_state(
    text: AdjacencyText, snapshots: SnapshotFolder, rank: float = INITIAL_RANK
) -> DataFrame:
    """Write and return the step 0 state, recording input repairs in the snapshots' quarantine directory."""
    text.write_repairs(snapshots.quarantine("input"))
    state = text.lists.select("node_id", F.lit(float(rank)).alias("rank"), "links")
    snapshots.write(0, state)
    return state


def _prepare_output(spark: SparkSession, output: str, *early_parts: str) -> None:
    """Raise if ``output`` is already complete; otherwise archive any partial output from a previous run."""
    if filesystem.is_finished(spark, output):
        raise FileExistsError(f"{output} already holds the results of a finished job")
    for part in (*early_parts, RANKING, RANKING + MERGED_SUFFIX, RUN_REPORT):
        filesystem.archive_existing(spark, f"{output}/{part}")


def _record_or_validate_run(
    snapshots: SnapshotFolder, source: str, settings: RankSettings, is_new: bool
) -> None:
    """Record the input digest and settings for a new run, or validate them against the saved metadata."""
    spark = snapshots.spark
    path = f"{snapshots.root}/{RUN_RECORD}"
    metadata = {
        "source": content_digest(read_lines(spark, source).select("line")),
        "stop_rule": "settled" if settings.iterations <= 0 else "fixed",
        **{
            name: getattr(settings, name)
            for name in ("damping", "tolerance", "initial_rank", "strict")
        },
    }
    if is_new:
        filesystem.archive_existing(spark, path)
        filesystem.write_text(spark, path, json.dumps(metadata))
        return
    if not filesystem.exists(spark, path):
        raise ForeignSnapshotsError(
            f"{snapshots.root} does not say what it was made from; use resume to take it over"
        )
    saved_metadata = json.loads(filesystem.read_text(spark, path))
    if mismatched_keys := [
        name for name, value in metadata.items() if saved_metadata.get(name) != value
    ]:
        raise ForeignSnapshotsError(
            f"{snapshots.root} belongs to a run with another {' and '.join(mismatched_keys)}"
        )


def _load_snapshot(
    snapshots: SnapshotFolder,
    step: int,
    settings: RankSettings,
    quarantine: str | None = None,
) -> DataFrame:
    lines = snapshots.lines([step])
    if settings.strict:
        validate_ranks(lines)
    rejected_lines(lines).write.parquet(
        quarantine or snapshots.quarantine(f"step-{step}")
    )
    return state_with_missing_targets(lines)


def _has_converged(
    snapshots: SnapshotFolder, finished_steps: list[int], tolerance: float
) -> bool:
    """Return whether the latest snapshot has converged, meaning the run was interrupted while publishing."""
    if len(finished_steps) < 2:
        return False
    previous_ranks, latest_ranks = (
        saved_ranks(snapshots.lines([step])) for step in finished_steps[-2:]
    )
    return (
        convergence_delta(previous_ranks, latest_ranks, tolerance).first()["delta"] == 0
    )


def _iterate(
    graph: Graph,
    initial: float | DataFrame,
    start_step: int,
    settings: RankSettings,
    after_step: StepHook | None = None,
) -> Run:
    """Run the remaining iterations after ``start_step``."""
    options = {
        "damping": settings.damping,
        "tol": settings.tolerance,
        "initial": initial,
        "after_step": after_step,
    }
    if settings.iterations <= 0:
        return rank_converged(graph, **options)
    if settings.iterations < start_step:
        raise ValueError(
            f"the snapshots are at step {start_step}, beyond the {settings.iterations} steps asked for"
        )
    if settings.iterations == start_step:
        return Run(initial.select("node_id", "rank"), ())
    return rank_fixed(graph, settings.iterations - start_step, **options)


def _publish_results(
    run: Run, start_step: int, output: str, settings: RankSettings
) -> None:
    spark = run.ranks.sparkSession
    ranking_path = f"{output}/{RANKING}"
    write_ranking(run.ranks, ranking_path)
    write_run_report(run, f"{output}/{RUN_REPORT}", earlier_steps=start_step)
    if settings.single_file:
        merge_ranking(spark, ranking_path, ranking_path + MERGED_SUFFIX)
    filesystem.mark_finished(spark, output)
