"""End-to-end tests for the ranking job and its CLI, including crashes and restarts."""

import re
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

import linktide as lt
from linktide import cli, ranking_job
from tests.helpers import (
    collect_by_key,
    read_text_lines,
    collect_sorted_rows,
    write_crawl_dataset,
)

MIXED_GRAPH = "\na b c\nb c d\nc a\nd\ne c\n"
STAR_GRAPH = "h\nx h\ny h\nz h\n"
RANKS_AFTER_TEN_STEPS = {
    "a": 0.267859821,
    "b": 0.157206350,
    "c": 0.255171498,
    "d": 0.102465148,
    "e": 0.03,
}


class SimulatedCrash(Exception):
    pass


def stop(*arguments, **options):
    raise SimulatedCrash


class CrashingSnapshots(lt.SnapshotFolder):
    """Simulate a crash in step 5, leaving behind a synthetic truncated part file."""

    def write(self, step, state):
        if step == 5:
            Path(self.path(step)).mkdir()
            Path(self.path(step), "part-00000").write_text("a\t99.0 b")
            raise SimulatedCrash
        super().write(step, state)


def write_graph_file(directory: Path, text: str) -> str:
    (directory / "graph.txt").write_text(text)
    return str(directory / "graph.txt")


def get_modification_times(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.glob("step=[0-4]/*")}


def test_job_writes_ranking_graph_properties_and_statistics(spark, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        cli.main(
            [
                "rank",
                write_graph_file(tmp_path, MIXED_GRAPH),
                str(output_dir),
                "10",
                "--single-file",
            ]
        )
        == 0
    )

    ranking = read_text_lines(output_dir / "results_ranked")
    assert [line.split("\t")[0] for line in ranking] == list("acbde")
    assert {node: float(rank) for node, rank in map(str.split, ranking)} == approx(
        RANKS_AFTER_TEN_STEPS, abs=1e-9
    )
    assert (output_dir / "results_ranked.txt").read_text().splitlines() == ranking

    summary = (output_dir / "Graph_property" / "0-summary.txt").read_text()
    assert re.findall(r"= (\S+)", summary) == ["5", "6", "0", "2", "1.200000"]
    assert re.findall(r"\[(.)\] has (min|max)", summary) == [("d", "min"), ("a", "max")]
    expected_degree_lines = [
        f"node [{node}] has out-degree = {degree}"
        for node, degree in zip("abcde", "22101")
    ]
    assert (
        sorted(read_text_lines(output_dir / "Graph_property")) == expected_degree_lines
    )

    report = (output_dir / "statistics.txt").read_text().splitlines()
    assert report[0].endswith("= 10") and report[5:] == ranking
    assert all(re.search(r"= \d+\.\d{3} seconds$", line) for line in report[1:3])
    assert (output_dir / "_SUCCESS").exists()


@pytest.mark.parametrize("steps", [[], ["0"], ["-3"]])
def test_job_runs_to_convergence_without_positive_step_count(spark, tmp_path, steps):
    cli.main(
        ["rank", write_graph_file(tmp_path, STAR_GRAPH), str(tmp_path / "out"), *steps]
    )
    report = (tmp_path / "out" / "statistics.txt").read_text()
    assert report.startswith("number of iterations = 3\n") and "first 10" not in report


def test_large_graph_reports_correct_delta_and_total_rank_per_step(spark, tmp_path):
    num_sources, num_nodes = 1_100, 4_000
    targets = np.array(
        [
            np.random.default_rng(source).permutation(num_nodes)[:500]
            for source in range(num_sources)
        ]
    )
    text = "".join(
        f"{source} {' '.join(map(str, links))}\n"
        for source, links in enumerate(targets)
    )
    run = lt.rank_text(spark, write_graph_file(tmp_path, text), str(tmp_path / "out"))
    ranks = np.ones(num_nodes)
    for step in run.steps:
        previous_ranks = ranks
        ranks = 0.15 / num_nodes + 0.85 * np.bincount(
            targets.ravel(), np.repeat(ranks[:num_sources] / 500, 500)
        )
        assert step.delta == approx(
            np.floor(np.abs(ranks - previous_ranks) / 0.001).sum(), rel=0.001
        )
        assert step.total_rank == approx(ranks.sum())
    assert targets.size > 500_000 and run.iterations > 3 and run.converged


def test_run_report_is_written_even_if_merge_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranking_job, "merge_ranking", stop)
    with pytest.raises(SimulatedCrash):
        lt.rank_text(
            spark,
            write_graph_file(tmp_path, STAR_GRAPH),
            str(tmp_path / "out"),
            lt.RankSettings(1, single_file=True),
        )
    assert (tmp_path / "out" / "statistics.txt").exists()


def test_resuming_from_snapshots_requires_matching_graph_and_settings(spark, tmp_path):
    snapshots = lt.SnapshotFolder(spark, str(tmp_path / "snapshots"))

    def run_job(text, output_name, *settings):
        input_path = write_graph_file(tmp_path, text)
        return lt.rank_text_restartable(
            spark,
            input_path,
            snapshots,
            str(tmp_path / output_name),
            lt.RankSettings(*settings),
        )

    run_job("a b\nc a", "first", 1)
    with pytest.raises(lt.ForeignSnapshotsError, match="another source"):
        run_job("x y", "second", 1)
    with pytest.raises(lt.ForeignSnapshotsError, match="another stop_rule and damping"):
        run_job("a b\nc a", "second", 0, 0.5)
    assert run_job("c a\na b", "second", 2).resumed_from == 1
    first_dir, second_dir = (
        tmp_path / output_name / "Graph_property" for output_name in ("first", "second")
    )
    assert (first_dir / "0-summary.txt").read_text() == (
        second_dir / "0-summary.txt"
    ).read_text()
    assert (
        sorted(read_text_lines(first_dir)) == sorted(read_text_lines(second_dir)) != []
    )


def test_completed_output_is_not_overwritten(spark, tmp_path):
    arguments = (
        spark,
        write_graph_file(tmp_path, STAR_GRAPH),
        str(tmp_path / "out"),
        lt.RankSettings(1),
    )
    lt.rank_text(*arguments)
    with pytest.raises(FileExistsError):
        lt.rank_text(*arguments)


def test_failed_job_writes_no_success_marker_and_can_be_rerun(
    spark, tmp_path, monkeypatch
):
    arguments = spark, write_graph_file(tmp_path, STAR_GRAPH), str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ranking_job, "write_run_report", stop)
        lt.rank_text(*arguments)
    assert not (tmp_path / "out" / "_SUCCESS").exists()
    assert lt.rank_text(*arguments).iterations == 3


def test_restart_skips_completed_steps_and_matches_uninterrupted_run(spark, tmp_path):
    input_path = write_graph_file(tmp_path, MIXED_GRAPH)
    snapshot_dir = tmp_path / "snapshots"
    output_dir = str(tmp_path / "out")
    with pytest.raises(SimulatedCrash):
        lt.rank_text_restartable(
            spark,
            input_path,
            CrashingSnapshots(spark, str(snapshot_dir)),
            output_dir,
            lt.RankSettings(10),
        )
    snapshots = lt.SnapshotFolder(spark, str(snapshot_dir))
    original_mtimes = get_modification_times(snapshot_dir)
    assert (snapshots.finished_steps(), snapshots.all_steps()) == (
        [0, 1, 2, 3, 4],
        [0, 1, 2, 3, 4, 5],
    )

    resumed = lt.rank_text_restartable(
        spark, input_path, snapshots, output_dir, lt.RankSettings(10)
    )
    assert (resumed.resumed_from, resumed.run.iterations) == (4, 6)
    assert collect_by_key(resumed.run.ranks) == approx(RANKS_AFTER_TEN_STEPS, abs=1e-9)
    assert (snapshots.finished_steps(), get_modification_times(snapshot_dir)) == (
        list(range(11)),
        original_mtimes,
    )
    assert sorted(read_text_lines(snapshot_dir / "step=0")) == [
        "a\t1.0 b c",
        "b\t1.0 c d",
        "c\t1.0 a",
        "d\t1.0",
        "e\t1.0 c",
    ]
    assert len(read_text_lines(snapshot_dir / "step=5")) == 5
    assert (
        Path(output_dir, "statistics.txt")
        .read_text()
        .startswith("number of iterations = 10\n")
    )


@pytest.mark.parametrize("iterations", [0, 3])
def test_restart_after_final_step_runs_no_extra_iterations(
    spark, tmp_path, monkeypatch, iterations
):
    snapshots = lt.SnapshotFolder(spark, str(tmp_path / "snapshots"))
    arguments = (
        spark,
        write_graph_file(tmp_path, STAR_GRAPH),
        snapshots,
        str(tmp_path / "out"),
        lt.RankSettings(iterations),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(ranking_job, "write_run_report", stop)
        lt.rank_text_restartable(*arguments)
    resumed = lt.rank_text_restartable(*arguments)
    assert (resumed.resumed_from, resumed.run.iterations) == (3, 0)
    assert collect_by_key(resumed.run.ranks)["h"] == approx(0.133125)


def test_snapshots_with_custom_prefix_can_be_validated_and_resumed(
    spark, tmp_path, capsys
):
    # The corrupt lines are synthetic test data.
    for name, text in {
        "input1": "a\t0.5 b\nb\t0.5\nc\tNaN\n",
        "input2": "a\t0.",
    }.items():
        (tmp_path / "temp" / name).mkdir(parents=True)
        (tmp_path / "temp" / name / "part-r-00000").write_text(text)
    arguments = [str(tmp_path / "temp"), "--prefix", "input"]
    assert cli.main(["resume", *arguments, str(tmp_path / "out")]) == cli.EXIT_REJECTED
    assert "holds no finished snapshot" in capsys.readouterr().err
    (tmp_path / "temp" / "input1" / "_SUCCESS").touch()

    assert (
        cli.main(["check-snapshots", *arguments, str(tmp_path / "check")])
        == cli.EXIT_VALIDATION_FAILED
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "check" / "quarantine"))
    assert collect_sorted_rows(quarantine_df.select("step", "line_no", "reason")) == [
        (1, 3, "bad_rank")
    ]

    cli.main(["resume", *arguments, str(tmp_path / "out")])
    ranking = collect_by_key(
        lt.read_ranking(spark, str(tmp_path / "out" / "results_ranked"))
    )
    assert ranking == {"b": (approx(0.13875), 1), "a": (approx(0.075), 2)}


@pytest.mark.parametrize(
    ("text", "status"), [(MIXED_GRAPH, 0), ("a b\n", cli.EXIT_VALIDATION_FAILED)]
)
def test_check_graph_sets_exit_status(spark, tmp_path, text, status):
    assert (
        cli.main(
            ["check-graph", write_graph_file(tmp_path, text), str(tmp_path / "out")]
        )
        == status
    )


def test_jobs_are_listed_and_run_by_name(spark, tmp_path, capsys):
    cli.main(["jobs"])
    assert re.search(
        r"^graph_report +Describe a text graph", capsys.readouterr().out, re.MULTILINE
    )
    data_dir = write_crawl_dataset(tmp_path / "data", adjacency_lines=[("f", 1, "a b")])
    cli.main(["job", "graph_report", data_dir, str(tmp_path / "out")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "result"))
    ) == [(2, 1, "b", 0, "a", 1, 0.5)]
    assert (tmp_path / "out" / "Graph_property").is_dir()
