"""Test core numbers and betweenness centrality against brute-force reference implementations."""

from itertools import combinations, pairwise

import pytest

from linktide.jobs import structure
from linktide.operators.cores import core_numbers
from linktide.plans.loop import LinkLoop
from tests import brute_force
from tests.helpers import collect_by_key, make_links_df, run_sql, collect_sorted_rows


def chain(
    prefix: str, length: int, start: str | None = None, end: str | None = None
) -> list[tuple[str, str]]:
    return list(
        pairwise(filter(None, [start, *(f"{prefix}{i}" for i in range(length)), end]))
    )


def load_sample_edges(data_dir) -> list[tuple[str, str]]:
    return collect_sorted_rows(
        run_sql("SELECT DISTINCT src, dst FROM crawl_links WHERE src <> dst", data_dir)
    )


def test_hub_has_lower_core_number_than_small_clique(spark, as_if_large):
    edges = [
        *combinations("abcd", 2),
        ("b", "a"),
        ("a", "b"),
        ("a", "hub"),
        *(("hub", leaf) for leaf in "uvwxyz"),
    ]
    actual = collect_by_key(
        core_numbers(make_links_df(spark, [*edges, ("self", "self"), (None, "half")]))
    )
    assert actual == {
        "hub": (1, 7),
        **dict.fromkeys("abcd", (3, 3)),
        **dict.fromkeys("uvwxyz", (1, 1)),
    }


def test_sample_core_numbers_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert collect_by_key(
        structure.link_cores(spark, str(data_dir))
    ) == brute_force.cores(load_sample_edges(data_dir))


def test_long_chains_converge_in_few_passes_and_cycles_keep_core_number(
    spark, monkeypatch
):
    edges = [
        *combinations("abcde", 2),
        *chain("tail", 200, "a"),
        *chain("branch", 60, "tail100"),
        *chain("handle", 30, "b", "b"),
        *chain("ring", 30, end="ring0"),
        *chain("bridge", 30, "c", "bridge20"),
        *((f"tail{i}", f"leaf{i}") for i in range(0, 200, 3)),
    ]
    commit_calls = []
    original_commit = LinkLoop.commit
    monkeypatch.setattr(
        LinkLoop,
        "commit",
        lambda *args, **metrics: commit_calls.append(1)
        or original_commit(*args, **metrics),
    )
    assert collect_by_key(
        core_numbers(make_links_df(spark, edges), passes_per_phase=2)
    ) == brute_force.cores(edges)
    assert len(commit_calls) < 20


def test_sample_betweenness_is_within_tolerance(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = collect_by_key(structure.approx_betweenness(spark, str(data_dir)))
    exact = brute_force.betweenness(load_sample_edges(data_dir))
    assert actual.keys() == exact.keys()
    errors = {node: abs(actual[node] - value) for node, value in exact.items()}
    assert all(
        errors[node] <= (0.005 + 0.2 * value if value else 0)
        for node, value in exact.items()
    )
    assert sum(errors.values()) <= 0.01 + 0.25 * sum(exact.values())


@pytest.mark.parametrize("operator", [core_numbers])
def test_self_loops_and_null_endpoints_produce_no_rows(spark, operator):
    assert (
        collect_sorted_rows(operator(make_links_df(spark, [("a", "a"), (None, "b")])))
        == []
    )
