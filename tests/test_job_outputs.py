"""Test the files that jobs write as side outputs. The malformed rows are synthetic."""

import pytest

import linktide as lt
from linktide import ranking_job
from linktide.jobs import snapshots, structure, text_graph, text_ranking
from tests.helpers import (
    timestamp_at,
    collect_by_key,
    read_text_lines,
    collect_sorted_rows,
    write_crawl_dataset,
)
from tests.odd_crawl import EDGE_CASE_TABLES


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns a reader for its output tables."""

    def run_job(job, **tables):
        job(
            spark,
            write_crawl_dataset(tmp_path / "data", **tables),
            str(tmp_path / "out"),
        )
        return lambda table_name, *columns: collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / table_name)).select(*columns)
        )

    return run_job


def test_redirected_links_are_resolved_or_quarantined(run):
    redirects = [
        (node, None, None, None, None, target) for node, target in ["ab", "bc", "ll"]
    ]
    read_output = run(
        structure.resolve_redirects,
        crawl_links=["xa", "xa", "ax", "xl"],
        crawl_nodes=redirects,
    )
    assert read_output("edges", "src", "dst") == [("a", "x"), ("x", "c"), ("x", "c")]
    assert read_output("quarantine", "src", "dst", "reason") == [
        ("x", "l", "looping_target")
    ]


def test_prune_dead_ends_writes_remaining_graph(run):
    read_output = run(
        structure.prune_dead_ends, crawl_links=["ab", "ab", "bb", "bc", "cd"]
    )
    assert read_output("nodes", "node_id") == [("a",), ("b",)]
    assert read_output("edges", "src", "dst") == [("a", "b"), ("a", "b"), ("b", "b")]


@pytest.mark.parametrize("job", [structure.export_adjacency, structure.sample_graph])
def test_exported_adjacency_parses_in_strict_mode(spark, tmp_path, run, job):
    run(job, **EDGE_CASE_TABLES)
    assert not lt.read_adjacency(
        spark, str(tmp_path / "out" / "adjacency"), strict=True
    ).lists.isEmpty()


def test_rank_step_overwrites_incomplete_snapshot_without_restoring_older_ones(
    spark, tmp_path, run
):
    lines = [
        (0, "f", 1, "a\t1.0"),
        (1, "f", 1, "a\t2.0 b"),
        (1, "f", 2, "c\t0,5"),
        (2, "f", 1, "cut\t0."),
    ]
    read_output = run(
        snapshots.rank_step,
        rank_state_lines=lines,
        finished_steps=[(0, timestamp_at()), (1, timestamp_at())],
    )
    snapshot_dir = tmp_path / "out" / "snapshots"
    assert lt.SnapshotFolder(spark, str(snapshot_dir)).finished_steps() == [1, 2]
    assert sorted(read_text_lines(snapshot_dir / "step=1")) == ["a\t2.0 b", "c\t0,5"]
    assert collect_by_key(
        lt.read_rank_state(spark, str(snapshot_dir / "step=2"))[1]
    ) == pytest.approx({"a": 0.075, "b": 1.775})
    assert read_output("quarantine", "step", "line", "reason") == [
        (1, "c\t0,5", "bad_rank")
    ]


def test_failed_ranking_job_can_rerun_in_same_output_dir(tmp_path, run, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(ranking_job, "write_run_report", None)
        run(text_ranking.rank_job_converged, adjacency_lines=[("f", 1, "a b")])
    run(text_ranking.rank_job_converged, adjacency_lines=[("f", 1, "x y")])
    assert [
        line[0] for line in read_text_lines(tmp_path / "out" / "results_ranked")
    ] == ["y", "x"]
    with pytest.raises(FileExistsError):
        run(text_ranking.rank_job_converged)


@pytest.mark.parametrize(
    "job",
    [
        text_graph.read_adjacency,
        text_graph.graph_report,
        text_graph.write_initial_state,
        text_ranking.run_report,
        snapshots.read_rank_state,
        snapshots.rank_step,
        snapshots.write_ranking,
        structure.export_adjacency,
    ],
)
def test_rerun_archives_previous_output(tmp_path, run, job):
    run(job)
    run(job)
    assert any((tmp_path / "out" / "_set_aside").iterdir())
