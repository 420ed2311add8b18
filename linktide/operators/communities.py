"""Community detection by Louvain modularity optimization (Blondel et al., 2008)."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import hash_fraction, zero_if_null
from linktide.operators.graph import Graph
from linktide.operators.labelling import compose_labels, with_endpoint_labels
from linktide.operators.surfer import require_positive
from linktide.plans.blocks import Arrays, BlockLoop
from linktide.plans.ordering import with_position
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import Staged, materialize, stage

MIN_GAIN = 0.001

# If all nodes moved at once, neighbours would keep swapping communities.
_MOVE_FRACTION = 0.6

# Moves are sampled at random, so a single pass without a gain does not imply convergence.
_MAX_PASSES_WITHOUT_GAIN = 3

_MOVES_SCHEMA = "id bigint, degree bigint, label bigint, choice bigint, best_gain double, own_gain double"


def link_communities(
    graph: Graph, pages: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return each node's community, identified by its smallest node id, with community statistics.

    ``community_sites`` counts the distinct sites of its nodes in ``pages``, and ``inner_share`` is the
    fraction of its total degree from internal links. A small multi-site community with a high share
    is likely a link ring. Duplicate links and self-links are ignored, and a reciprocal link has weight 2.

    Moves single nodes first, then whole communities level by level, until the modularity gain is below ``min_gain``.
    """
    require_positive("min_gain", min_gain)
    keyed = Graph(graph.nodes, graph.edges.filter("src <> dst")).keyed(
        weight=F.lit(1).cast("long")
    )
    edges = _merge_undirected_edges(keyed.links)
    assignments = []
    while True:
        assignment, gain = _move_nodes(edges, len(assignments), min_gain)
        assignments.append(assignment)
        if gain < min_gain:
            break
        edges = _merge_undirected_edges(
            with_endpoint_labels(edges.rows, assignment, edges.count).select(
                "src_label", "dst_label", "weight"
            )
        )
    labels = compose_labels(assignments, keyed.node_count)

    community_edges = with_endpoint_labels(edges.rows, assignments[-1], edges.count)
    community_edges = community_edges.withColumn(
        "label", F.explode(F.array("src_label", "dst_label"))
    ).groupBy("label")
    internal_weight = F.sum(F.when(F.expr("src_label = dst_label"), F.col("weight")))
    cohesion = community_edges.agg(
        (internal_weight / F.sum("weight")).alias("inner_share")
    )
    members = keyed.nodes.join(labels, "id", "left").join(
        pages.select("node_id", "site_id"), "node_id", "left"
    )
    members = materialize(
        members.select("node_id", "site_id", F.coalesce("label", "id").alias("label"))
    )
    communities = members.groupBy("label").agg(
        F.min("node_id").alias("community_id"),
        F.count("*").alias("community_nodes"),
        F.count_distinct("site_id").alias("community_sites"),
    )
    communities = communities.join(cohesion, "label", "left").withColumn(
        "inner_share", zero_if_null("inner_share")
    )
    hot_keys = estimate_hot_keys(members, "label", rows=keyed.node_count)
    return salted_join(
        members.drop("site_id"), communities, "label", hot=hot_keys
    ).drop("label")


def _merge_undirected_edges(edges: DataFrame) -> Staged:
    """Sum edge weights per unordered node pair. The ``total`` metric counts each weight twice, once per endpoint."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    pairs = edges.toDF("src", "dst", "weight").groupBy(*endpoints)
    return stage(pairs.agg(F.sum("weight").alias("weight")), total=2 * F.sum("weight"))


def _move_nodes(edges: Staged, level: int, min_gain: float) -> tuple[DataFrame, float]:
    """Run the local moving phase and return the best ``(id, label)`` assignment with its modularity gain."""
    total_weight = edges.metrics["total"] or 1
    metrics = {
        "gained": zero_if_null(F.sum("own_gain")) / total_weight,
        "within_reach": 2
        * zero_if_null(F.sum(F.col("best_gain") - F.col("own_gain")))
        / total_weight,
    }
    endpoints = edges.rows.selectExpr("explode(array(src, dst)) AS id", "weight")
    # Use positions as labels: they sort in the same order as the ids and are much smaller to shuffle.
    nodes = with_position(
        endpoints.groupBy("id").agg(F.sum("weight").alias("degree")), ["id"]
    )
    with BlockLoop(
        edges.rows.filter("src <> dst"), 2 * edges.count, undirected=True
    ) as loop:
        best_state = state = stage(
            nodes.selectExpr("id", "degree", "position AS label", "degree AS volume")
        )
        best_gains = [0.0]
        for iteration in count():
            choices = loop.poll(
                state.rows,
                ["label", "volume"],
                _make_move_selector(total_weight),
                _MOVES_SCHEMA,
            )
            moves = loop.commit(choices, **metrics)
            if state is not best_state:
                best_state, worse_state = (
                    (state, best_state)
                    if moves.metrics["gained"] > best_gains[-1]
                    else (best_state, state)
                )
                worse_state.discard()
                best_gains.append(max(best_gains[-1], moves.metrics["gained"]))
            has_stalled = (
                iteration >= _MAX_PASSES_WITHOUT_GAIN
                and best_gains[-1] - best_gains[-1 - _MAX_PASSES_WITHOUT_GAIN]
                < min_gain
            )
            if has_stalled or moves.metrics["within_reach"] < min_gain:
                break
            state = stage(_apply_moves(moves, f"{level} {iteration}"))
    label_ids = nodes.selectExpr("position AS label", "id AS founder")
    labelled = salted_join(
        best_state.rows,
        label_ids,
        "label",
        hot=estimate_hot_keys(best_state.rows, "label", rows=best_state.count),
    )
    return materialize(labelled.selectExpr("id", "founder AS label")), best_gains[-1]


def _make_move_selector(total_weight: int) -> Callable[..., Arrays]:
    """Build a function that sets each node's ``choice`` to the community with the highest modularity gain.

    The gain is the node's edge weight to the community minus the weight expected from the community's
    ``volume``. Ties prefer the current community, then the largest label.
    """

    def select_moves(
        state: Arrays,
        node_idx: np.ndarray,
        weight: np.ndarray,
        candidate_label: np.ndarray,
        volume: np.ndarray,
    ) -> Arrays:
        degree, label = state["degree"], state["label"]
        is_current = candidate_label == label[node_idx]
        own_gain = np.bincount(node_idx, weight * is_current, len(label)) - degree * (
            (state["volume"] - degree) / total_weight
        )
        gain = np.where(
            is_current, -np.inf, weight - degree[node_idx] * (volume / total_weight)
        )
        best_gain = own_gain.copy()
        np.maximum.at(best_gain, node_idx, gain)
        is_best = gain == best_gain[node_idx]
        choice = np.zeros_like(label)
        np.maximum.at(choice, node_idx[is_best], candidate_label[is_best])
        choice = np.where(best_gain > own_gain, choice, label)
        return dict(
            id=state["id"],
            degree=degree,
            label=label,
            choice=choice,
            best_gain=best_gain,
            own_gain=own_gain,
        )

    return select_moves


def _apply_moves(moves: Staged, seed: str) -> DataFrame:
    """Apply the moves of a hash-based sample of nodes, then recompute each node's community ``volume``."""
    should_move = hash_fraction("id", F.lit(seed)) < _MOVE_FRACTION
    label = F.when(should_move, F.col("choice")).otherwise(F.col("label"))
    nodes = moves.rows.select("id", "degree", label.alias("label"))
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    return salted_join(
        nodes, volumes, "label", hot=estimate_hot_keys(nodes, "label", rows=moves.count)
    )
