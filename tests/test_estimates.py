"""Test that approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pytest import approx

from linktide import Graph
from linktide.jobs import (
    rank_analysis,
    rank_analysis_sql,
    sites,
    sites_sql,
    structure,
    structure_sql,
)
from tests import brute_force
from tests.helpers import (
    collect_by_key,
    run_sql,
    collect_sorted_rows,
    write_crawl_dataset,
)
from tests.odd_crawl import EDGE_CASE_TABLES


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    request.getfixturevalue("as_if_large")
    return write_crawl_dataset(tmp_path, **EDGE_CASE_TABLES)


def assert_counts_close(
    actual: dict, exact: dict, usually: float, always: float
) -> None:
    assert actual.keys() == exact.keys()
    for estimates, counts in zip(
        zip(*actual.values()), zip(*(exact[key] for key in actual))
    ):
        errors = [
            (abs(estimate - count), count) for estimate, count in zip(estimates, counts)
        ]
        assert sum(
            error <= max(1, usually * count) for error, count in errors
        ) >= 0.95 * len(errors)
        assert all(
            error <= (max(5, always * count) if count else 0) for error, count in errors
        )


def assert_neighbourhoods_close(
    actual: dict, edges: list, seed_nodes: list[str]
) -> None:
    nodes = brute_force.edge_endpoints(edges)
    scores = brute_force.personalised_pagerank(edges, nodes)
    exact = {
        (seed, node): score
        for seed in seed_nodes
        if seed in nodes
        for node, score in zip(nodes, scores[:, nodes.index(seed)])
    }
    assert (
        actual.keys()
        >= {pair for pair, score in exact.items() if score >= 0.03}
        != set()
    )
    assert all(
        exact[pair] >= 0.01 and abs(score - exact[pair]) <= 0.01
        for pair, score in actual.items()
    )


def test_approx_supporters_are_within_error_bounds(spark, data_dir):
    actual = collect_by_key(structure.approx_supporters(spark, data_dir))
    assert_counts_close(
        actual,
        collect_by_key(run_sql(structure_sql.SUPPORTERS, data_dir)),
        usually=0.15,
        always=0.5,
    )
    assert all(
        0 <= two_hop <= three_hop <= four_hop
        for two_hop, three_hop, four_hop in actual.values()
    )


def test_approx_referrers_are_within_error_bounds(spark, data_dir):
    actual = collect_by_key(sites.approx_referrers(spark, data_dir), 2)
    assert_counts_close(
        actual,
        collect_by_key(run_sql(sites_sql.REFERRERS, data_dir), 2),
        usually=0.1,
        always=0.25,
    )


def test_approx_rank_quantiles_are_within_error_bounds(spark, data_dir):
    saved_ranks = collect_sorted_rows(run_sql(rank_analysis_sql.SAVED_RANKS, data_dir))
    actual = collect_by_key(rank_analysis.approx_rank_quantiles(spark, data_dir), 2)
    assert actual.keys() == {
        (step, per_mille)
        for step, _, _ in saved_ranks
        for per_mille in (250, 500, 750, 900, 990, 999)
    }
    for (step, per_mille), (node_count, threshold) in actual.items():
        ranks = sorted(
            rank for saved_step, _, rank in saved_ranks if saved_step == step
        )
        assert node_count == len(ranks) and threshold in ranks
        assert (
            bisect_left(ranks, threshold) <= (per_mille + 0.5) / 1000 * node_count + 1
        )
        assert (
            bisect_right(ranks, threshold) >= (per_mille - 0.5) / 1000 * node_count - 1
        )
