"""Test graph construction and degree statistics."""

from collections import Counter

import pytest

import linktide as lt
from tests import brute_force
from tests.helpers import (
    collect_by_key,
    make_graph,
    make_links_df,
    make_nodes_df,
    collect_sorted_rows,
)


def test_degree_summary_includes_dangling_nodes_and_breaks_ties_by_id(spark):
    graph = make_graph(spark, "b c d / a b c / c a / d / e c")
    assert collect_by_key(lt.out_degrees(graph)) == {
        "a": 2,
        "b": 2,
        "c": 1,
        "d": 0,
        "e": 1,
    }
    assert collect_sorted_rows(lt.degree_summary(lt.out_degrees(graph))) == [
        (5, 6, "d", 0, "a", 2, 1.2)
    ]
    metrics = (
        lt.node_count,
        lt.edge_count,
        lt.min_out_degree,
        lt.max_out_degree,
        lt.avg_out_degree,
    )
    assert [collect_sorted_rows(metric(graph)) for metric in metrics] == [
        [(5,)],
        [(6,)],
        [("d", 0)],
        [("a", 2)],
        [(1.2,)],
    ]


def test_degree_summary_handles_empty_graph(spark):
    assert collect_sorted_rows(
        lt.degree_summary(lt.out_degrees(make_graph(spark, " ")))
    ) == [(0, 0, None, None, None, None, 0.0)]


def test_from_tables_drops_edges_with_null_endpoints_and_adds_missing_nodes(spark):
    graph = lt.Graph.from_tables(
        make_links_df(spark, [("a", "b"), ("c", None), (None, "d")]),
        make_nodes_df(spark, "az"),
    )
    assert (collect_sorted_rows(graph.nodes), collect_sorted_rows(graph.edges)) == (
        [("a",), ("b",), ("z",)],
        [("a", "b")],
    )


@pytest.mark.parametrize(
    ("listed", "complaint"),
    [("a", "'b' is linked but not"), ("aab", "'a' is listed 2 times")],
)
def test_from_tables_rejects_missing_or_duplicate_nodes_in_error_mode(
    spark, listed, complaint
):
    with pytest.raises(lt.InvalidGraphError, match=complaint):
        lt.Graph.from_tables(
            make_links_df(spark, [("a", "b")]),
            make_nodes_df(spark, listed),
            missing="error",
        )


@pytest.mark.parametrize("hash_bits", [1, 6, 63])
def test_keys_remain_unique_under_hash_collisions(spark, both_plans, hash_bits):
    edges = brute_force.random_edges(2, 50, 200, hub_share=0.3)
    keyed_graph = lt.Graph.from_tables(make_links_df(spark, edges)).keyed(hash_bits)
    node_by_key = collect_by_key(keyed_graph.nodes.select("id", "node_id"))
    assert sorted(node_by_key.values()) == brute_force.edge_endpoints(edges)
    assert {
        (node_by_key[src], node_by_key[dst]): weight
        for src, dst, weight in collect_sorted_rows(keyed_graph.links)
    } == Counter(edges)
    assert (keyed_graph.node_count, keyed_graph.link_count) == (
        len(node_by_key),
        len(set(edges)),
    )


def test_attach_links_sorts_targets_and_preserves_duplicates(spark, both_plans):
    edges = brute_force.random_edges(3, 80, 300, hub_share=0.4)
    nodes = [*brute_force.edge_endpoints(edges), "alone"]
    expected = {
        node: sorted(dst for src, dst in edges if src == node) for node in nodes
    }
    assert (
        collect_by_key(
            lt.attach_links(make_links_df(spark, edges), make_nodes_df(spark, nodes))
        )
        == expected
    )
