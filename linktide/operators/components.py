"""Graph connectivity: weakly and strongly connected components, bow-tie structure, and rank traps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import Graph
from linktide.operators.labelling import (
    propagate_labels_bidirectionally,
    strong_component_labels,
    weak_component_labels,
    with_endpoint_labels,
)
from linktide.plans.propagation import Rule, propagate
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage

_CORE_LABEL = 0

_REACHES_DEAD_END_RULE = Rule(
    inbox={"told": "bool_or(leaks)"},
    update=["leaks OR told IS NOT NULL AS leaks", "told AND NOT leaks AS fresh"],
    is_open="fresh OR NOT leaks",
)


def weak_components(graph: Graph) -> DataFrame:
    """Return each node's weakly connected component, identified by its smallest node id, with its size."""
    keyed = graph.keyed()
    members = _with_component_labels(
        keyed.nodes, weak_component_labels(keyed.links, keyed.link_count)
    )
    members = materialize(members.join(keyed.out_degrees(), "id", "left"))
    components = members.groupBy("label").agg(
        F.min("node_id").alias("component_id"),
        F.count("*").alias("component_nodes"),
        zero_if_null(F.sum("out_degree")).alias("component_links"),
    )
    return _join_components_to_members(members, components, keyed.node_count)


def bow_tie(graph: Graph) -> DataFrame:
    """Return each node's strongly connected component and its ``region`` relative to the largest one (the core).

    ``in`` can reach the core, ``out`` is reachable from it, ``tendril`` is only weakly connected
    to it, and ``island`` is disconnected from it. Regions are computed on the much smaller
    condensation graph, which has one node per component.
    """
    keyed = graph.keyed()
    members = materialize(
        _with_component_labels(
            keyed.nodes, strong_component_labels(keyed.links, keyed.link_count)
        )
    )
    components = members.groupBy("label").agg(
        F.min("node_id").alias("component_id"), F.count("*").alias("size")
    )
    components = stage(
        components,
        largest=F.min(F.struct(-F.col("size"), "component_id", "label"))["label"],
    )
    labelled_edges = with_endpoint_labels(
        keyed.links, members.select("id", "label"), keyed.link_count
    )
    condensed_edges = stage(
        labelled_edges.selectExpr("src_label AS src", "dst_label AS dst")
        .filter("src <> dst")
        .distinct()
    )

    is_core = F.col("id") == components.metrics["largest"]
    condensed_nodes = components.rows.withColumnRenamed("label", "id")
    seed_labels = condensed_nodes.select(
        "id", F.when(is_core, _CORE_LABEL).alias("label")
    )
    reachability = propagate_labels_bidirectionally(
        condensed_edges.rows, seed_labels, condensed_edges.count + components.count
    ).state
    weak_labels = _with_component_labels(
        condensed_nodes,
        weak_component_labels(condensed_edges.rows, condensed_edges.count),
    )
    weak_labels = stage(weak_labels, of_core=F.max(F.when(is_core, F.col("label"))))
    region = (
        F.when(is_core, "core")
        .when(F.col("downstream") == _CORE_LABEL, "in")
        .when(F.col("upstream") == _CORE_LABEL, "out")
        .when(F.col("label") == weak_labels.metrics["of_core"], "tendril")
        .otherwise("island")
    )
    regions = weak_labels.rows.join(reachability, "id").select(
        F.col("id").alias("label"), "component_id", region.alias("region")
    )
    return _join_components_to_members(members, regions, keyed.node_count)


def rank_traps(graph: Graph) -> DataFrame:
    """Find rank traps: strongly connected components with internal links but no outgoing links.

    A node that can reach a dangling node cannot be in a trap, which prunes most nodes before the component search.
    """
    keyed = graph.keyed()
    initial_state = keyed.nodes.join(keyed.out_degrees(), "id", "left")
    initial_state = initial_state.selectExpr(
        "id", "out_degree IS NULL AS leaks", "out_degree IS NULL AS fresh"
    )
    candidates = propagate(
        keyed.reversed().links, initial_state, _REACHES_DEAD_END_RULE, keyed.size
    ).state.filter("NOT leaks")
    candidates = materialize(keyed.nodes.join(candidates, "id", "left_semi"))
    candidate_edges = stage(
        salted_join(
            keyed.links,
            candidates.selectExpr("id AS src"),
            "src",
            "left_semi",
            keyed.hubs("src"),
        )
    )
    members = materialize(
        _with_component_labels(
            candidates,
            strong_component_labels(candidate_edges.rows, candidate_edges.count),
        )
    )

    is_internal = F.col("src_label") == F.col("dst_label")
    labelled_edges = with_endpoint_labels(
        candidate_edges.rows, members.select("id", "label"), candidate_edges.count
    )
    sinks = labelled_edges.groupBy(F.col("src_label").alias("label"))
    sinks = sinks.agg(
        F.sum("weight").alias("inner_links"), F.bool_and(is_internal).alias("closed")
    ).filter("closed")
    in_links = salted_join(
        keyed.links,
        members.selectExpr("id AS dst", "label"),
        "dst",
        hot=keyed.hubs("dst"),
    )
    in_links = in_links.groupBy("label").agg(F.sum("weight").alias("in_links"))
    traps = members.groupBy("label").agg(
        F.min("node_id").alias("trap_id"), F.count("*").alias("nodes")
    )
    traps = traps.join(sinks, "label").join(in_links, "label")
    return traps.selectExpr(
        "trap_id", "nodes", "inner_links", "in_links - inner_links AS entering_links"
    )


def _with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a component ``label`` to every node. Unlabelled nodes become singleton components."""
    return nodes.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )


def _join_components_to_members(
    members: DataFrame, components: DataFrame, node_count: int
) -> DataFrame:
    hot_keys = estimate_hot_keys(members, "label", rows=node_count)
    return salted_join(
        members.select("node_id", "label"), components, "label", hot=hot_keys
    ).drop("label")
