"""Tests for reading and writing adjacency text, snapshots and rankings. The malformed lines are synthetic."""

import random

import pytest

import linktide as lt
from linktide.plans.literals import literal_table
from linktide.session import scoped_settings
from linktide.sources import validation
from linktide.sources.adjacency import AdjacencyText
from linktide.sources.ids import quarantine_invalid_ids
from linktide.sources.lines import read_numbered_lines
from linktide.sources.reports import merge_ranking
from linktide.sources.snapshots import parse_state, rejected_lines
from tests.helpers import (
    collect_by_key,
    make_lines_df,
    make_links_df,
    read_text_lines,
    collect_sorted_rows,
)
from tests.odd_crawl import EDGE_CASE_IDS

ADJACENCY_SCHEMA = "node_id string, links array<string>"
RANKS_SCHEMA = "node_id string, rank double"


def test_splits_tokens_on_ascii_whitespace_only(spark):
    lines_df = make_lines_df(
        spark, "/ \t/\x0b a\t\tb\fc /a\N{NO-BREAK SPACE}b\N{IDEOGRAPHIC SPACE}c/x y"
    )
    assert collect_by_key(lt.filter_records(lines_df).select("line_no", "tokens")) == {
        3: ["a", "b", "c"],
        4: ["a\N{NO-BREAK SPACE}b\N{IDEOGRAPHIC SPACE}c"],
        5: ["x", "y"],
    }
    assert collect_sorted_rows(
        lt.filter_records(lines_df, min_tokens=2).select("line_no")
    ) == [(3,), (5,)]


def test_reads_adjacency_from_file_or_directory(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes(b"\r\n7 007 x:1\r\n007\r\n")
    (tmp_path / "two.txt").write_text("x:1 p->q\np->q")
    assert collect_by_key(
        lt.read_adjacency(spark, str(tmp_path / "two.txt")).lists
    ) == {
        "x:1": (["p->q"], True),
        "p->q": ([], True),
    }
    graph = lt.read_adjacency(spark, str(tmp_path), strict=True).graph
    assert collect_sorted_rows(graph.edges) == [
        ("7", "007"),
        ("7", "x:1"),
        ("x:1", "p->q"),
    ]


def test_reports_dropped_declarations_and_undeclared_targets(spark, both_plans):
    adjacency = AdjacencyText(
        make_lines_df(spark, "a b z/a b c/a z/" + "b a/" * 9 + "c z z")
    )
    assert collect_by_key(adjacency.lists.filter("declared").drop("declared")) == {
        "a": ["b", "z"],
        "b": ["a"],
        "c": ["z", "z"],
    }
    assert collect_sorted_rows(adjacency.lists.filter("NOT declared")) == [
        ("z", [], False)
    ]
    assert collect_sorted_rows(adjacency.dropped()) == [
        ("a", "b c", 1, "conflicting_node"),
        ("a", "z", 1, "conflicting_node"),
        ("b", "a", 8, "repeated_node"),
    ]
    assert collect_sorted_rows(adjacency.undeclared) == [("z", 3)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("a b", "'b' is linked to"), ("a b\na c\nb\nc", "'a' is declared 2")],
)
def test_strict_read_error_identifies_invalid_node(spark, tmp_path, text, complaint):
    (tmp_path / "graph.txt").write_text(text)
    with pytest.raises(lt.InvalidGraphError, match=complaint):
        lt.read_adjacency(spark, str(tmp_path), strict=True)


def test_offending_lines_are_listed_once_per_problem(spark):
    lines_df = make_lines_df(spark, "a x y x/a/b b")
    offending_df = validation.offending_lines(
        lines_df, validation.adjacency_problems(lines_df)
    )
    assert collect_sorted_rows(
        offending_df.select("line_no", "line", "problem", "node_ids")
    ) == [
        (1, "a x y x", "conflicting_node", ["a"]),
        (1, "a x y x", "undeclared_target", ["x", "y"]),
        (2, "a", "conflicting_node", ["a"]),
    ]


def test_rank_must_be_finite_decimal(spark):
    invalid_ranks = [
        "NaN",
        "Infinity",
        "0.1null",
        "0,25",
        "3.1E",
        "1.0E999",
        "1d",
        "0x1p3",
        ".",
        "1\N{LINE SEPARATOR}",
    ]
    lines_df = make_lines_df(
        spark,
        "/".join(
            [
                "a\t4.7E-4 b",
                "b +.5",
                " c  -2. ",
                "d",
                " ",
                *(f"e {rank}" for rank in invalid_ranks),
            ]
        ),
    )
    parsed = collect_by_key(parse_state(lines_df).select("node_id", "rank", "links"))
    assert parsed == {"a": (0.00047, ["b"]), "b": (0.5, []), "c": (-2.0, [])}
    reasons = collect_by_key(rejected_lines(lines_df).select("line", "reason"))
    assert reasons == {
        "d": "missing_rank",
        **{f"e {rank}": "bad_rank" for rank in invalid_ranks},
    }


def test_strict_read_rejects_malformed_rank(spark, tmp_path):
    (tmp_path / "part-0").write_text("a\t0.1null b\nb\t0.5 c\n")
    with pytest.raises(lt.InvalidGraphError, match="'a' has the rank '0.1null'"):
        lt.read_rank_state(spark, str(tmp_path), strict=True)
    assert collect_by_key(lt.read_rank_state(spark, str(tmp_path))[1]) == {
        "b": 0.5,
        "c": 0.0,
    }


def test_adjacency_round_trip_preserves_lists(spark, tmp_path):
    adjacency_lists = {
        node: [*EDGE_CASE_IDS[i::5], node, node][: i % 7]
        for i, node in enumerate(EDGE_CASE_IDS)
    }
    lt.write_adjacency(
        literal_table(spark, list(adjacency_lists.items()), ADJACENCY_SCHEMA),
        str(tmp_path / "out"),
    )
    assert (
        collect_by_key(
            lt.read_adjacency(spark, str(tmp_path / "out"), strict=True).lists.drop(
                "declared"
            )
        )
        == adjacency_lists
    )


def test_round_trip_preserves_leading_bom_character_in_id(spark, tmp_path):
    row = "\N{ZERO WIDTH NO-BREAK SPACE}a", []
    lt.write_adjacency(
        literal_table(spark, [row], ADJACENCY_SCHEMA), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        lt.read_adjacency(spark, str(tmp_path / "out")).lists
    ) == [(*row, True)]


def test_snapshot_round_trip_preserves_precision(spark, tmp_path):
    rng = random.Random(1)
    ranks = {
        node: rng.random() * 10 ** rng.randint(-300, 300) for node in EDGE_CASE_IDS
    } | {"7": 5e-324}
    edges = sorted(zip(EDGE_CASE_IDS, ["7", "7", *EDGE_CASE_IDS[4:]]))
    graph = lt.Graph.from_tables(make_links_df(spark, edges))
    lt.write_rank_state(
        graph,
        literal_table(spark, list(ranks.items()), RANKS_SCHEMA),
        str(tmp_path / "out"),
    )
    loaded_graph, loaded_ranks_df = lt.read_rank_state(
        spark, str(tmp_path / "out"), strict=True
    )
    assert (
        collect_sorted_rows(loaded_graph.edges),
        collect_by_key(loaded_ranks_df),
    ) == (edges, ranks)


@pytest.mark.parametrize(
    "row",
    [
        ("a b", []),
        ("", []),
        (None, []),
        ("a", ["b\tc"]),
        ("a", [""]),
        ("a", ["b", None]),
    ],
)
def test_write_adjacency_rejects_invalid_ids(spark, tmp_path, row):
    with pytest.raises(Exception, match="cannot be written as one token"):
        lt.write_adjacency(
            literal_table(spark, [row], ADJACENCY_SCHEMA), str(tmp_path / "out")
        )


def test_quarantines_rows_with_invalid_ids(spark, tmp_path):
    links_df = make_links_df(spark, [("a", "b"), ("a", "b "), (None, "b"), ("a", "")])
    assert collect_sorted_rows(
        quarantine_invalid_ids(links_df, ["src", "dst"], str(tmp_path / "bad"))
    ) == [("a", "b")]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "bad"))) == [
        (None, "b", "unwritable_src"),
        ("a", "", "unwritable_dst"),
        ("a", "b ", "unwritable_dst"),
    ]


def test_ranking_is_sorted_across_part_files(spark, as_if_large, tmp_path):
    ranks = [(f"n{i:03d}", float(i % 7)) for i in range(400)]
    sorted_ranks = sorted(ranks, key=lambda row: (-row[1], row[0]))
    ranking_dir = tmp_path / "ranking"
    merged_path = tmp_path / "ranking.txt"
    lt.write_ranking(literal_table(spark, ranks, RANKS_SCHEMA), str(ranking_dir))
    assert len(list(ranking_dir.glob("part-*"))) > 1
    assert read_text_lines(ranking_dir) == [
        f"{node}\t{rank}" for node, rank in sorted_ranks
    ]

    merge_ranking(spark, str(ranking_dir), str(merged_path))
    assert merged_path.read_text().splitlines() == read_text_lines(ranking_dir)
    for path in (ranking_dir, merged_path):
        ranking_df = lt.read_ranking(spark, str(path)).select(
            "position", "node_id", "rank"
        )
        assert collect_by_key(ranking_df) == dict(enumerate(sorted_ranks, 1))


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 301))
        )
    with scoped_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        per_file_line_numbers = collect_by_key(
            read_numbered_lines(spark, str(tmp_path)).select("line", "line_no")
        )
        global_line_numbers = collect_by_key(
            read_numbered_lines(spark, str(tmp_path), across_files=True).select(
                "line", "line_no"
            )
        )
    assert per_file_line_numbers == {
        f"{name} {line_no}": line_no for name in "ab" for line_no in range(1, 301)
    }
    assert global_line_numbers == {
        line: line_no + (300 if line[0] == "b" else 0)
        for line, line_no in per_file_line_numbers.items()
    }
