"""Connected component labels for keyed graphs, computed by minimum-label propagation.

Keys are hashes, so their order is independent of the graph's topology. That keeps the number of
contractions and phases logarithmic. ``edges`` must be materialized, distinct pairs, and
``edge_count`` is their approximate count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.operators.graph import edge_endpoints, reverse_edges
from linktide.plans.propagation import Outcome, Rule, propagate, run_passes
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import stage

PASSES_PER_CONTRACTION = 5

_MIN_LABEL_RULE = Rule(
    {"offer": "min(label)"}, ["least(label, offer) AS label", "offer < label AS fresh"]
)
_BIDIRECTIONAL_MIN_LABEL_RULE = Rule(
    inbox={
        "above": "min(upstream) FILTER (WHERE onward)",
        "below": "min(downstream) FILTER (WHERE NOT onward)",
    },
    update=[
        "least(upstream, above) AS upstream",
        "least(downstream, below) AS downstream",
        "NOT (least(upstream, above) <=> upstream AND least(downstream, below) <=> downstream) AS fresh",
    ],
    link_kind=["onward"],
)


def weak_component_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``(id, label)`` for each linked node, using the minimum id in its weakly connected component.

    After a few passes, nodes with the same label are contracted into one, and propagation continues
    on the much smaller contracted graph.
    """
    edges = edges.select("src", "dst")
    max_nodes = 2 * edge_count
    levels = []
    while edge_count or not levels:
        initial = (
            edge_endpoints(edges, "id")
            .distinct()
            .selectExpr("id", "id AS label", "true AS fresh")
        )
        result = run_passes(
            edges.union(reverse_edges(edges)),
            initial,
            _MIN_LABEL_RULE,
            2 * edge_count,
            PASSES_PER_CONTRACTION,
        )
        levels.append(result.rows.drop("fresh"))
        if not result.fresh:
            break
        cut_edges = with_endpoint_labels(edges, levels[-1], edge_count).filter(
            "src_label <> dst_label"
        )
        pairs = cut_edges.selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        contracted = stage(pairs.distinct())
        edges = contracted.rows
        edge_count = contracted.count
    return compose_labels(levels, max_nodes)


def strong_component_labels(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``(id, label)`` using the minimum id in each strongly connected component.

    Each phase finds the minimum id upstream and downstream of every node. If the two are equal,
    that id is the node's label. Nodes that differ in either value cannot share a component, so the
    next phase keeps only the edges between unresolved nodes that match on both. Singleton
    components may be omitted from the result.
    """
    edges = edges.select("src", "dst").filter("src <> dst")
    resolved = []
    while edge_count or not resolved:
        endpoints = edges.select(
            F.posexplode(F.array("src", "dst")).alias("side", "id")
        )
        internal_nodes = (
            endpoints.groupBy("id")
            .agg((F.min("side") < F.max("side")).alias("through"))
            .filter("through")
        )
        min_labels, links = propagate_labels_bidirectionally(
            edges, internal_nodes.selectExpr("id", "id AS label"), edge_count
        )
        resolved.append(
            min_labels.filter("upstream = downstream").selectExpr(
                "id", "upstream AS label"
            )
        )
        unresolved = min_labels.filter("upstream <> downstream").selectExpr(
            "id", "(upstream, downstream) AS label"
        )
        same_label_edges = with_endpoint_labels(
            links.filter("onward"), unresolved, edge_count
        ).filter("src_label = dst_label")
        remaining = stage(same_label_edges.select("src", "dst").distinct())
        edges = remaining.rows
        edge_count = remaining.count
    return reduce(DataFrame.union, resolved)


def propagate_labels_bidirectionally(
    edges: DataFrame, labels: DataFrame, edge_count: int
) -> Outcome:
    """Find each node's minimum ``upstream`` and ``downstream`` label, including its own.

    Only nodes with an ``(id, label)`` row are traversed. Null labels are ignored.
    """
    edges = edges.select("src", "dst")
    links = edges.withColumn("onward", F.lit(True)).union(
        reverse_edges(edges).withColumn("onward", F.lit(False))
    )
    initial = labels.selectExpr(
        "id", "label AS upstream", "label AS downstream", "label IS NOT NULL AS fresh"
    )
    return propagate(links, initial, _BIDIRECTIONAL_MIN_LABEL_RULE, 2 * edge_count)


def compose_labels(levels: Sequence[DataFrame], node_count: int) -> DataFrame:
    """Resolve final labels across ``(id, label)`` mappings, where each level's labels are the next level's ids."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        hot_labels = estimate_hot_keys(level, "label", rows=node_count)
        joined = salted_join(
            level, labels.toDF("label", "final"), "label", "left", hot_labels
        )
        labels = joined.select("id", F.coalesce("final", "label").alias("label"))
    return labels


def with_endpoint_labels(
    edges: DataFrame, labels: DataFrame, edge_count: int
) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` to materialized edges by inner joining ``(id, label)`` on both endpoints."""
    labelled = edges
    for endpoint in ("src", "dst"):
        labelled = salted_join(
            labelled,
            labels.toDF(endpoint, f"{endpoint}_label"),
            endpoint,
            hot=estimate_hot_keys(edges, endpoint, rows=edge_count),
        )
    return labelled
