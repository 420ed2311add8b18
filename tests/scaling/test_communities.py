from itertools import combinations

from linktide.operators.communities import link_communities
from linktide.operators.graph import Graph
from linktide.plans.literals import literal_table
from tests.helpers import collect_by_key, make_links_df


def test_community_reassignment_avoids_per_link_shuffle(spark, shuffled_rows):
    cliques = [[f"{prefix}{i:02d}" for i in range(60)] for prefix in "abcd"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    graph = Graph.from_tables(make_links_df(spark, edges))
    pages_df = literal_table(spark, [], "node_id string, site_id bigint")
    actual, shuffled_count = shuffled_rows(
        lambda: collect_by_key(link_communities(graph, pages_df))
    )
    assert actual == {
        node: (clique[0], 60, 0, 1.0) for clique in cliques for node in clique
    }
    assert shuffled_count < 8 * len(edges)
