from linktide.operators.cores import core_numbers
from tests import brute_force
from tests.helpers import collect_by_key, make_links_df


def test_graph_without_chains_is_not_reshuffled_each_phase(spark, shuffled_rows):
    edges = brute_force.random_edges(seed=4, nodes=300, edges=9_000, hub_share=0.05)
    actual, shuffled_count = shuffled_rows(
        lambda: collect_by_key(
            core_numbers(make_links_df(spark, edges), passes_per_phase=3)
        )
    )
    assert actual == brute_force.cores(edges)
    assert shuffled_count < 4 * len(edges)
