"""K-core decomposition: compute the core number of each node.

Each node starts with its degree as an upper bound and lowers it to the h-index of its neighbours' bounds:
the largest h such that h neighbours have a bound of at least h. The bounds converge to the core numbers
(Montresor et al., 2013) for all k at once, so higher core numbers need no extra passes.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.operators.graph import Graph, reverse_edges
from linktide.operators.labelling import (
    compose_labels,
    weak_component_labels,
    with_endpoint_labels,
)
from linktide.plans.blocks import Arrays, BlockLoop
from linktide.plans.propagation import SHALLOW_PASSES
from linktide.plans.staging import Staged, materialize, stage


def core_numbers(links: DataFrame, passes_per_phase: int = SHALLOW_PASSES) -> DataFrame:
    """Return ``(node_id, core_number, core_neighbours)``, ignoring direction, duplicate links and self-links.

    The k-core is the maximal subgraph in which every node has at least k neighbours. ``core_number`` is
    the largest k whose core contains the node, and ``core_neighbours`` counts its neighbours in that core.

    Chains are peeled one node per pass, so if peeling continues after ``passes_per_phase`` passes, each
    chain is contracted to a single node. This affects only the number of passes, not the result.
    """
    if passes_per_phase < 1:
        raise ValueError(f"a phase needs at least one pass, not {passes_per_phase}")
    canonical_edges = links.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    graph = Graph.from_tables(canonical_edges).keyed()
    all_edges = graph.links.unionByName(reverse_edges(graph.links)).withColumn(
        "weight", F.lit(1).cast("long")
    )
    row_count = graph.size + graph.link_count

    edges, contractions = all_edges, []
    state = _refine_core_bounds(
        edges, _degrees(edges).toDF("id", "bound"), row_count, passes_per_phase
    )
    while state.metrics["moved"]:
        edges, bounds, chain_labels = _contract_graph(
            edges, state.rows.select("id", "bound"), row_count
        )
        if chain_labels is not None:
            contractions.append(chain_labels)
        state = _refine_core_bounds(edges, bounds, row_count, passes_per_phase)

    if edges is all_edges:
        return graph.named(
            state.rows.selectExpr(
                "id", "bound AS core_number", "support AS core_neighbours"
            )
        )
    cores = materialize(
        compose_labels(
            [*contractions, state.rows.select("id", "bound")], graph.node_count
        )
    )
    core_edges = with_endpoint_labels(all_edges, cores, row_count).filter(
        "dst_label >= src_label"
    )
    return graph.named(
        core_edges.groupBy("src", "src_label")
        .count()
        .toDF("id", "core_number", "core_neighbours")
    )


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree"))


def _refine_core_bounds(
    edges: DataFrame, bounds: DataFrame, row_count: int, passes: int
) -> Staged:
    """Refine the bounds to convergence, stopping early if any drop to 1 (as along a chain) once ``passes`` have run."""
    schema = "id bigint, bound bigint, support bigint, moved boolean"
    metrics = {
        "moved": F.count_if("moved"),
        "unravelled": F.count_if(F.expr("moved AND bound = 1")),
    }
    with BlockLoop(edges.filter("src < dst"), row_count, undirected=True) as loop:
        for iteration in count(1):
            state = loop.commit(
                loop.poll(bounds, ["bound"], _compute_next_bounds, schema), **metrics
            )
            if not state.metrics["moved"] or (
                iteration >= passes and state.metrics["unravelled"]
            ):
                return state
            bounds = state.rows.select("id", "bound")


def _compute_next_bounds(
    own: Arrays, node: np.ndarray, weight: np.ndarray, heard: np.ndarray
) -> Arrays:
    """Compute each node's next bound from a histogram of its neighbours' bounds (``heard``).

    ``support`` counts the neighbours whose bound is at least the node's previous bound.
    """
    node_count, bound = len(own["id"]), own["bound"]
    degree = np.bincount(node, weight, node_count).astype(np.int64)
    weight_at_least = degree.cumsum()[node] - weight.cumsum() + weight
    h_index = np.where(degree > 0, 0, bound)
    np.maximum.at(h_index, node, np.minimum(heard, weight_at_least))
    support = np.bincount(node, weight * (heard >= bound[node]), node_count).astype(
        np.int64
    )
    return {
        "id": own["id"],
        "bound": np.minimum(bound, h_index),
        "support": support,
        "moved": h_index < bound,
    }


def _contract_graph(
    edges: DataFrame, bounds: DataFrame, row_count: int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Contract the graph while preserving core numbers.

    Returns the remaining edges, the bounds, and an ``id`` to ``label`` mapping (``None`` if no chain was contracted).
    Nodes with a bound of 1 are final, so their edges are dropped. Nodes left with degree 2 form the chains.
    A cycle contracts to an isolated node, which keeps its bound.
    """
    weight = F.expr("IF(src_label > 1 AND dst_label > 1, weight, 0)").alias("weight")
    reweighted = materialize(
        with_endpoint_labels(edges, bounds, row_count).select("src", "dst", weight)
    )
    edges = reweighted.filter("weight > 0")
    nodes = materialize(bounds.join(_degrees(reweighted), "id", "left"))
    bounds = nodes.selectExpr("id", "IF(degree = 0, 1, least(bound, degree)) AS bound")
    chain_nodes = nodes.filter("degree = 2").drop("bound")
    chain_edges = stage(
        with_endpoint_labels(edges.filter("src < dst"), chain_nodes, row_count).select(
            "src", "dst"
        )
    )
    if not chain_edges.count:
        return edges, bounds, None
    labels = weak_component_labels(chain_edges.rows, chain_edges.count)
    chain_labels = materialize(
        nodes.join(labels, "id", "left").select(
            "id", F.coalesce("label", "id").alias("label")
        )
    )
    external_edges = with_endpoint_labels(edges, chain_labels, row_count).filter(
        "src_label <> dst_label"
    )
    return (
        materialize(
            external_edges.groupBy("src_label", "dst_label")
            .sum("weight")
            .toDF(*edges.columns)
        ),
        bounds,
        chain_labels,
    )
