"""Command-line interface: ``python -m linktide <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from linktide import filesystem, ranking_job
from linktide.jobs import (
    changes,
    learning,
    rank_analysis,
    sites,
    snapshots,
    structure,
    table_ranking,
    text_graph,
    text_ranking,
)
from linktide.operators.graph import InvalidGraphError
from linktide.plans.staging import staging_scope
from linktide.ranking_job import ForeignSnapshotsError, RankSettings
from linktide.session import build_session
from linktide.sources import validation
from linktide.sources.lines import read_numbered_lines
from linktide.sources.snapshots import STEP_PREFIX, SnapshotFolder, rejected_lines
from linktide.sources.tables import outdated_versions, publish_table

JOB_FAMILIES = (
    text_graph,
    text_ranking,
    snapshots,
    rank_analysis,
    table_ranking,
    structure,
    sites,
    changes,
    learning,
)

EXIT_REJECTED = 1
EXIT_VALIDATION_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Staged data is cleaned up when the command ends."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_jobs().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linktide").setLevel(logging.INFO)
    try:
        with staging_scope():
            return arguments.run(
                SparkSession.getActiveSession() or build_session(), arguments
            )
    except (
        InvalidGraphError,
        ForeignSnapshotsError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"linktide: {error}", file=sys.stderr)
        return EXIT_REJECTED


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in JOB_FAMILIES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _rank(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if arguments.snapshots is None:
        ranking_job.rank_text(
            spark, arguments.input, arguments.output, _build_rank_settings(arguments)
        )
    else:
        snapshot_folder = SnapshotFolder(spark, arguments.snapshots)
        ranking_job.rank_text_restartable(
            spark,
            arguments.input,
            snapshot_folder,
            arguments.output,
            _build_rank_settings(arguments),
        )
    return 0


def _resume(spark: SparkSession, arguments: argparse.Namespace) -> int:
    ranking_job.resume(
        SnapshotFolder(spark, arguments.input, arguments.prefix),
        arguments.output,
        _build_rank_settings(arguments),
    )
    return 0


def _check_graph(spark: SparkSession, arguments: argparse.Namespace) -> int:
    lines = read_numbered_lines(spark, arguments.input)
    problems = publish_table(
        validation.adjacency_problems(lines), f"{arguments.output}/problems"
    )
    validation.offending_lines(lines, problems).write.parquet(
        f"{arguments.output}/quarantine"
    )
    problems.groupBy("problem").count().show()
    return 0 if problems.isEmpty() else EXIT_VALIDATION_FAILED


def _check_snapshots(spark: SparkSession, arguments: argparse.Namespace) -> int:
    snapshot_folder = SnapshotFolder(spark, arguments.input, arguments.prefix)
    lines = snapshot_folder.lines(snapshot_folder.all_steps(), numbered=True)
    audit = publish_table(
        validation.snapshot_audit(lines, snapshot_folder.finished_steps()),
        f"{arguments.output}/audit",
    )
    rejected_lines(lines).write.parquet(f"{arguments.output}/quarantine")
    audit.orderBy("step", ascending=False).show()
    corrupt_snapshots = audit.filter(
        "finished AND missing_ranks + bad_ranks + surplus_lines + undeclared_targets > 0"
    )
    return 0 if corrupt_snapshots.isEmpty() else EXIT_VALIDATION_FAILED


def _job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.name]
    job_kwargs = (
        {"output_dir": arguments.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, arguments.input, **job_kwargs)
    filesystem.archive_existing(spark, f"{arguments.output}/result")
    result.write.parquet(f"{arguments.output}/result")
    return 0


def _outdated(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for version_dir in outdated_versions(
        spark, arguments.table.rstrip("/"), arguments.keep
    ):
        print(version_dir)
    return 0


def _build_rank_settings(arguments: argparse.Namespace) -> RankSettings:
    return RankSettings(
        **{field.name: getattr(arguments, field.name) for field in fields(RankSettings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linktide", description="Link analysis on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    adjacency_help = "file or folder of adjacency text"
    snapshots_help = "folder with one subfolder per snapshot"

    rank_parser = subparsers.add_parser(
        "rank", help="rank a graph and write its reports"
    )
    _add_path_arguments(rank_parser, _rank, adjacency_help)
    _add_rank_arguments(rank_parser)
    rank_parser.add_argument(
        "--snapshots",
        help="save every step in this folder, and go on from there after a stop",
    )

    resume_parser = subparsers.add_parser(
        "resume", help="go on from the newest finished snapshot"
    )
    _add_path_arguments(resume_parser, _resume, snapshots_help)
    _add_rank_arguments(resume_parser)

    _add_path_arguments(
        subparsers.add_parser("check-graph", help="find repeated and undeclared nodes"),
        _check_graph,
        adjacency_help,
    )
    audit_parser = subparsers.add_parser(
        "check-snapshots", help="count the damage in each snapshot"
    )
    _add_path_arguments(audit_parser, _check_snapshots, snapshots_help)
    for subparser in (resume_parser, audit_parser):
        subparser.add_argument(
            "--prefix",
            default=STEP_PREFIX,
            help="what precedes the step in a subfolder's name",
        )

    subparsers.add_parser("jobs", help="list the jobs over a crawl data set")
    job_parser = subparsers.add_parser(
        "job", help="run one of them; its result goes to <output>/result"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    _add_path_arguments(job_parser, _job, "folder of the crawl data set")

    outdated_parser = subparsers.add_parser(
        "outdated", help="list the versions of a stored table that may be deleted"
    )
    outdated_parser.add_argument(
        "table", help="folder of a table that a merge or stream maintains"
    )
    outdated_parser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="full versions that readers may be on (%(default)s)",
    )
    outdated_parser.set_defaults(run=_outdated)
    return parser


def _add_path_arguments(
    parser: argparse.ArgumentParser, handler: Callable[..., int], input_help: str
) -> None:
    parser.add_argument("input", help=input_help)
    parser.add_argument("output", help="folder for the results")
    parser.set_defaults(run=handler)


def _add_rank_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "iterations",
        nargs="?",
        type=int,
        help="number of steps; 0 or less runs until settled",
    )
    parser.add_argument(
        "--damping", type=float, help="chance of following a link (%(default)s)"
    )
    parser.add_argument(
        "--tolerance",
        type=float,
        help="change below which a rank has settled (%(default)s)",
    )
    parser.add_argument(
        "--initial-rank", type=float, help="every node's starting rank (%(default)s)"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on faulty input instead of repairing it",
    )
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="also merge the ranking into one file",
    )
    parser.set_defaults(**asdict(RankSettings()))
