"""Test dense node ID assignment across incremental loads."""

from linktide.jobs.structure import renumber_graph
from linktide.sources.dictionary import NodeDictionary
from tests.helpers import (
    collect_by_key,
    make_nodes_df,
    collect_sorted_rows,
    write_crawl_dataset,
)


def test_ids_are_contiguous_and_stable_across_loads(spark, tmp_path):
    assert (
        NodeDictionary(spark, str(tmp_path)).load(
            make_nodes_df(spark, ["7", "b", "007", "b", None])
        )
        == 3
    )
    reopened = NodeDictionary(spark, str(tmp_path))
    assert reopened.load(make_nodes_df(spark, ["\U00020bb7", "ｎ", "b", ""])) == 3
    assert collect_by_key(reopened.read()) == {
        "007": 0,
        "7": 1,
        "b": 2,
        "": 3,
        "ｎ": 4,
        "\U00020bb7": 5,
    }


def test_renumber_graph_writes_numeric_edges_and_is_idempotent(spark, tmp_path):
    data_dir = write_crawl_dataset(
        tmp_path / "data",
        adjacency_lines=[("f", 1, "m\tz"), ("f", 2, "m y"), ("f", 3, " ")],
        crawl_links=[("z", "a"), ("z", "a"), ("a", "a"), ("half", None)],
        crawl_nodes=[("alone",), ("z",)],
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert collect_sorted_rows(
            renumber_graph(spark, data_dir, str(output_dir))
        ) == [("a", "a", 3, 3, 1), ("z", "a", 2, 3, 2)]
        assert collect_sorted_rows(spark.read.parquet(str(output_dir / "edges"))) == [
            (2, 3, 2),
            (3, 3, 1),
        ]
        assert len(list((output_dir / "dictionary").iterdir())) == 2
    dense_ids = collect_by_key(
        NodeDictionary(spark, str(output_dir / "dictionary")).read()
    )
    assert dense_ids == {"m": 0, "y": 1, "z": 2, "a": 3, "alone": 4}
