"""Evaluate the models on held-out data."""

import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx
from linktide.learning.new_links import POPULARITY_BASELINE, LinkModel, LinkSuggester
from linktide.plans.literals import literal_table
from tests import brute_force
from tests.helpers import (
    timestamp_at,
    collect_by_key,
    make_links_df,
    read_text_lines,
    collect_sorted_rows,
)

EARLY = timestamp_at(days=-60)
LATE = timestamp_at(days=-5)


def quality(output_dir) -> dict:
    return json.loads(*read_text_lines(output_dir / "quality"))


@pytest.mark.parametrize("model", [LinkModel(0.4, 0.1, 0.3, 0.2), POPULARITY_BASELINE])
def test_suggestions_match_brute_force_top_k(spark, as_if_large, model):
    edges = brute_force.random_edges(6, 40, 400, hub_share=0.3)
    links = {(src, dst) for src, dst in edges if src != dst}
    nodes = brute_force.edge_endpoints(links)
    in_degrees = Counter(dst for _, dst in links)
    site_by_node = {node: [1, 1, 2, None][i % 4] for i, node in enumerate(nodes)}

    def score_link(src: str, dst: str) -> float:
        probability = model.web_popular * (
            in_degrees[dst] / len(links)
        ) + model.web_blind / len(nodes)
        if site_by_node[src] is not None and site_by_node[src] == site_by_node[dst]:
            site_in_degrees = [
                in_degrees[node]
                for node in nodes
                if site_by_node[node] == site_by_node[dst]
            ]
            probability += model.site_popular * (
                in_degrees[dst] / sum(site_in_degrees)
            ) + model.site_blind / len(site_in_degrees)
        return probability

    expected = {}
    for src in {src for src, _ in links}:
        candidates = sorted(
            (-score_link(src, dst), dst)
            for dst in nodes
            if dst != src and (src, dst) not in links
        )
        expected |= {
            (src, position): (dst, approx(-neg_score))
            for position, (neg_score, dst) in enumerate(candidates[:10], 1)
        }
    pages_df = literal_table(
        spark, list(site_by_node.items()), "node_id string, site_id bigint"
    )
    assert ("n0", 10) not in expected
    assert (
        collect_by_key(
            LinkSuggester(
                make_links_df(spark, [*edges, ("n1", None)]), pages_df
            ).suggest(model),
            2,
        )
        == expected
    )
