"""Tests for components, paths and similarity against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from linktide import Graph
from linktide.jobs import sites_sql, structure, structure_sql, table_ranking_sql
from linktide.operators import components, mirrors, paths, variants
from linktide.operators.cocitation import cocited_nodes
from linktide.operators.communities import link_communities
from linktide.operators.mirrors import mirror_pairs
from linktide.operators.within_sites import ranks_within_sites
from linktide.plans.literals import literal_table
from linktide.plans.skew import tiled_join
from linktide.sources.crawl import CrawlData
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    make_links_df,
    make_nodes_df,
    get_operator_row_counts,
    run_sql,
    collect_sorted_rows,
    write_crawl_dataset,
)
from tests.odd_crawl import EDGE_CASE_TABLES


def path(prefix: str, length: int) -> list[str]:
    return [f"{prefix}{i:04d}" for i in range(length)]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force_on_sparse_random_graphs(spark, both_plans, seed):
    edges = brute_force.random_edges(seed, 120, 150, hub_share=0.05)
    edges += [(dst, src) for src, dst in edges[:25]] + [
        ("n1", "loop"),
        ("loop", "loop"),
        ("", " "),
        (" ", ""),
    ]
    nodes = [*brute_force.edge_endpoints(edges), "alone"]
    graph = Graph.from_tables(make_links_df(spark, edges), make_nodes_df(spark, nodes))
    assert collect_by_key(components.bow_tie(graph)) == brute_force.bow_tie(
        edges, nodes
    )
    assert collect_by_key(components.rank_traps(graph)) == brute_force.spider_traps(
        edges
    )


def test_components_match_brute_force_on_sample_crawl(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    graph = CrawlData(spark, data_dir).graph()
    edges = collect_sorted_rows(graph.edges.select("src", "dst"))
    nodes = [node for (node,) in collect_sorted_rows(graph.nodes)]
    assert collect_by_key(structure.bow_tie(spark, data_dir)) == brute_force.bow_tie(
        edges, nodes
    )
    assert collect_by_key(
        structure.rank_traps(spark, data_dir)
    ) == brute_force.spider_traps(edges)


@pytest.mark.parametrize("edges", [[], [("b", "a"), ("b", "c")]])
def test_acyclic_graph_uses_smallest_id_as_core(spark, edges):
    graph = Graph.from_tables(make_links_df(spark, edges), make_nodes_df(spark, "abcd"))
    assert collect_by_key(components.bow_tie(graph)) == brute_force.bow_tie(
        edges, "abcd"
    )
    assert components.rank_traps(graph).isEmpty()


def test_resolves_long_redirect_chains_and_detects_cycles(spark, both_plans):
    chain = path("chain", 300)
    cycle = path("loop", 37)
    redirects = [
        *pairwise([*chain, "end"]),
        *pairwise(["entry", *cycle, cycle[0]]),
        ("self", "self"),
        ("end", None),
    ]
    redirects += [(node, chain[0]) for node in path("fan", 20)]
    resolved_df = paths.resolve_redirects(
        literal_table(spark, redirects, "node_id string, redirect_to string")
    )
    assert collect_by_key(resolved_df) == {
        **{node: ("end", 300 - i, False) for i, node in enumerate(chain)},
        **dict.fromkeys(path("fan", 20), ("end", 301, False)),
        **dict.fromkeys(["entry", "self", *cycle], (None, None, True)),
    }


@pytest.mark.parametrize("directory_links", [1, 12, 1000])
def test_cocitation_is_exact_for_any_directory_threshold(
    spark, as_if_large, tmp_path, directory_links
):
    rng = random.Random(4)
    edges = brute_force.random_edges(4, 60, 420, hub_share=0.1)
    edges += [
        (source, f"n{target}")
        for source in "abcde"
        for target in rng.sample(range(120), 90)
    ]
    data_dir = write_crawl_dataset(tmp_path, crawl_links=edges)
    actual_df = cocited_nodes(
        make_links_df(spark, edges), directory_links=directory_links
    )
    assert_same_rows(actual_df, run_sql(structure_sql.COCITED_NODES, data_dir))


def test_cocitation_does_not_materialize_target_pairs_for_high_degree_sources(
    spark, stored_rows
):
    rng = random.Random(8)
    sources_by_target = {
        f"n{target:04d}": set(rng.sample(range(20), 10)) for target in range(1_200)
    }
    edges = [
        (f"wide{source}", target)
        for target, sources in sources_by_target.items()
        for source in sources
    ]
    actual = collect_sorted_rows(cocited_nodes(make_links_df(spark, edges)))
    assert max(stored_rows()) <= 2 * len(edges)
    for target in list(sources_by_target)[::40]:
        candidates = sorted(
            (-len(sources_by_target[target] & sources), other)
            for other, sources in sources_by_target.items()
            if other != target
        )
        expected = [
            (target, position, other, -neg_count)
            for position, (neg_count, other) in enumerate(candidates[:5], 1)
        ]
        assert [row for row in actual if row[0] == target] == expected


def test_mirror_join_prunes_pages_sharing_only_menu_links(spark, monkeypatch):
    join_row_counts = []

    def spy_tiled_join(*args):
        join_row_counts.extend(get_operator_row_counts(tiled_join(*args), "Join"))
        return tiled_join(*args)

    monkeypatch.setattr(mirrors, "tiled_join", spy_tiled_join)
    pages = path("page", 1_000)
    edges = [
        (page, target)
        for page in pages
        for target in (*path("menu", 20), *path(page, 3))
    ]
    assert mirror_pairs(make_links_df(spark, edges)).isEmpty()
    assert 0 < sum(join_row_counts) < len(pages)


def test_finds_all_mirrors_near_similarity_threshold(spark, as_if_large, tmp_path):
    rng, edges = random.Random(5), []
    for group, size in enumerate([4, 5, 8, 9, 10, 18, 25, 40]):
        base_targets = rng.sample(range(60), size)
        for member in range(7):
            perturbed_targets = rng.sample(base_targets, size - rng.randint(0, 2))
            perturbed_targets += rng.sample(range(60), rng.randint(0, 2))
            edges += [
                (f"page {group}.{member}", f"n{target}") for target in perturbed_targets
            ]
    expected = run_sql(
        structure_sql.MIRROR_NODES, write_crawl_dataset(tmp_path, crawl_links=edges)
    )
    assert 0.8 in expected["similarity"].to_pylist()
    assert_same_rows(mirror_pairs(make_links_df(spark, edges)), expected)


@pytest.mark.parametrize("small_site_rows", [0, 15])
def test_within_site_ranks_match_sql_for_any_site_size_threshold(
    spark, as_if_large, tmp_path, small_site_rows
):
    data_dir = write_crawl_dataset(tmp_path, **EDGE_CASE_TABLES)
    data = CrawlData(spark, data_dir)
    actual_df = ranks_within_sites(
        data.links, data.nodes, small_site_rows=small_site_rows
    )
    assert_same_rows(actual_df, run_sql(sites_sql.RANK_WITHIN_SITES, data_dir))


def test_batched_topic_and_monthly_ranks_match_sql(spark, tmp_path):
    data_dir = write_crawl_dataset(tmp_path, **EDGE_CASE_TABLES)
    data = CrawlData(spark, data_dir)
    topic_ranks_df = variants.topic_ranks(
        data.graph(), data.table("topic_picks"), per_run=2
    )
    assert_same_rows(topic_ranks_df, run_sql(table_ranking_sql.RANK_BY_TOPIC, data_dir))
    assert_same_rows(
        variants.monthly_ranks(data.links, per_run=3),
        run_sql(table_ranking_sql.RANK_BY_MONTH, data_dir),
    )


def test_detects_link_rings_despite_shared_hub(spark, both_plans):
    rings = [path(f"ring{i}-", 7) for i in range(6)]
    edges = [pair for ring in rings for pair in combinations(ring, 2)] + list(
        pairwise(ring[0] for ring in rings)
    )
    edges += [(node, "zhub") for ring in rings for node in ring] + [
        ("alone", "alone"),
        ("x", None),
    ]
    node_sites = [(node, int(node[-1]) % 3) for ring in rings for node in ring]
    pages_df = literal_table(spark, node_sites, "node_id string, site_id bigint")
    actual = collect_by_key(
        link_communities(Graph.from_tables(make_links_df(spark, edges)), pages_df)
    )
    assert all(
        actual[node][0] == ring[0] and actual[node][2] == 3
        for ring in rings
        for node in ring
    )
    assert all(
        actual[ring[0]][1] in (7, 8) and actual[ring[0]][3] > 0.5 for ring in rings
    )
    assert actual["alone"] == ("alone", 1, 0, 0.0)


def test_sample_crawl_communities_have_high_modularity_and_negligible_merge_gain(
    spark, data_root
):
    data = CrawlData(spark, str(data_root / "sf0.01"))
    edges = collect_sorted_rows(data.graph().edges.select("src", "dst"))
    community_by_node = collect_by_key(
        structure.link_communities(spark, str(data_root / "sf0.01")).select(
            "node_id", "community_id"
        )
    )
    site_by_node = dict.fromkeys(community_by_node) | collect_by_key(
        data.nodes.select("node_id", "site_id")
    )
    assert brute_force.modularity(edges, community_by_node) >= max(
        0.48, brute_force.modularity(edges, site_by_node)
    )
    community_edges = [
        (community_by_node[src], community_by_node[dst])
        for src, dst in set(edges)
        if src != dst
    ]
    volume = Counter(community for edge in community_edges for community in edge)
    cut_sizes = Counter(
        tuple(sorted(edge)) for edge in community_edges if edge[0] != edge[1]
    )
    merge_gains = (
        count - volume[a] * volume[b] / (2 * len(community_edges))
        for (a, b), count in cut_sizes.items()
    )
    assert max(merge_gains) / len(community_edges) < 0.001
