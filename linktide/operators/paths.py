"""Graph traversal: shortest paths, dead-end pruning, redirect resolution and sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.text import is_single_token, empty_links
from linktide.operators.graph import Graph
from linktide.plans.ordering import top_per_group
from linktide.plans.propagation import Rule, propagate
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage

SAMPLE_LINKS = 5
SAMPLE_DEPTH = 4

_SHORTEST_PATH_RULE = Rule(
    inbox={
        "offer": "min(named_struct('depth', route.depth + length, 'nearest_pick', route.nearest_pick))"
    },
    update=[
        "least(route, offer) AS route",
        "offer IS NOT NULL AND (route IS NULL OR offer < route) AS fresh",
    ],
    is_open="route IS NULL OR fresh",
)

# A skip link represents a chain of single-target nodes, so any message received over it prunes the node.
_DEAD_END_PRUNING_RULE = Rule(
    inbox={
        "lost": "sum(weight)",
        "lost_all": "bool_or(length > 1)",
        "not_before": "max(removed_in + length)",
    },
    update=[
        "greatest(removed_in, not_before) AS removed_in",
        "IF(lost_all OR lost >= remaining, 0, remaining - coalesce(lost, 0)) AS remaining",
        "remaining > 0 AND (lost_all OR lost = remaining) AS fresh",
    ],
    is_open="remaining > 0 OR fresh",
    two_way_chains=False,
)


def link_depth(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return ``(node_id, depth, nearest_pick)``: each node's shortest distance from a seed, and that seed.

    Ties are broken by the smallest seed id. Both columns are null for unreachable nodes.
    """
    keyed = graph.keyed()
    seed_routes = seeds.selectExpr(
        "node_id", "named_struct('depth', 0L, 'nearest_pick', node_id) AS route"
    ).distinct()
    initial = keyed.nodes.join(seed_routes, "node_id", "left").selectExpr(
        "id", "route", "route IS NOT NULL AS fresh"
    )
    routes = propagate(
        keyed.links.select("src", "dst").filter("src <> dst"),
        initial,
        _SHORTEST_PATH_RULE,
        keyed.size,
    )
    return keyed.named(routes.state.select("id", "route.*"))


def prune_dead_ends(graph: Graph) -> DataFrame:
    """Iteratively remove every node with no link to a remaining node.

    Returns ``(node_id, removed_in, remaining_out_degree)``. ``removed_in`` is the 1-based pass that
    removed the node, or null for retained nodes, which are those that can reach a cycle.
    """
    keyed = graph.keyed()
    initial = keyed.nodes.join(keyed.out_degrees(), "id", "left").selectExpr(
        "id",
        "1L AS removed_in",
        "coalesce(out_degree, 0) AS remaining",
        "out_degree IS NULL AS fresh",
    )
    state = propagate(
        keyed.reversed().links, initial, _DEAD_END_PRUNING_RULE, keyed.size
    ).state
    return keyed.named(
        state.selectExpr(
            "id",
            "IF(remaining = 0, removed_in, NULL) AS removed_in",
            "remaining AS remaining_out_degree",
        )
    )


def build_pruned_graph(graph: Graph, pruned: DataFrame) -> Graph:
    """Build the subgraph retained by :func:`prune_dead_ends`. A retained target implies a retained source."""
    retained_nodes = materialize(
        pruned.filter(F.col("removed_in").isNull()).select("node_id")
    )
    return Graph(
        retained_nodes,
        salted_join(graph.edges, retained_nodes.toDF("dst"), "dst", "left_semi"),
    )


def resolve_redirects(nodes: DataFrame) -> DataFrame:
    """Return ``(node_id, final_id, hops, looping)`` for each node with a ``redirect_to``.

    Uses pointer jumping, which doubles the distance covered on each pass. A chain of a given length
    implies chains of all shorter lengths, so once a pass resolves no chain, the rest must end in loops.
    """
    redirects = nodes.filter(F.col("redirect_to").isNotNull())
    chains = stage(
        redirects.selectExpr(
            "node_id", "redirect_to AS target", "1L AS hops", "false AS ended"
        )
    )
    prev_pending_count = None
    pending_count = chains.count
    while pending_count not in (0, prev_pending_count):
        pending = chains.rows.filter("NOT ended")
        successors = chains.rows.toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        hot_targets = estimate_hot_keys(pending, "target", rows=pending_count)
        extended = salted_join(
            pending, successors, "target", "left", hot_targets
        ).selectExpr(
            "node_id",
            "coalesce(next_target, target)",
            "hops + coalesce(next_hops, 0)",
            "coalesce(next_ended, true)",
        )
        prev_chains = chains
        chains = stage(
            chains.rows.filter("ended").union(extended),
            open=F.count_if(~F.col("ended")),
        )
        prev_chains.discard()
        prev_pending_count = pending_count
        pending_count = chains.metrics["open"]
    return chains.rows.selectExpr(
        "node_id",
        "IF(ended, target, NULL) AS final_id",
        "IF(ended, hops, NULL) AS hops",
        "NOT ended AS looping",
    )


def apply_redirects(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Replace each redirecting ``dst`` with its final id, flagging links into redirect loops as ``looping``."""
    final_targets = redirects.select(
        F.col("node_id").alias("dst"), "final_id", "looping"
    )
    updates = {
        "dst": F.coalesce("final_id", "dst"),
        "looping": F.coalesce("looping", F.lit(False)),
    }
    return (
        salted_join(links, final_targets, "dst", "left")
        .withColumns(updates)
        .select(*links.columns, "looping")
    )


def sample_graph(
    links: DataFrame,
    seeds: DataFrame,
    per_node: int = SAMPLE_LINKS,
    max_depth: int = SAMPLE_DEPTH,
) -> DataFrame:
    """Sample a self-contained subgraph breadth-first from the seeds, as ``(node_id, depth, links)``.

    Each visited node keeps its ``per_node`` smallest targets; those at ``max_depth`` keep none.
    Ids that cannot be written in the adjacency text format are excluded.
    """
    valid_links = links.filter(is_single_token(F.col("dst"))).select(
        F.col("src").alias("node_id"), "dst"
    )
    hot_sources = estimate_hot_keys(links, "src")
    frontier = (
        seeds.select("node_id").filter(is_single_token(F.col("node_id"))).distinct()
    )
    levels = []
    for depth in range(max_depth):
        # Materialize so that a small frontier is broadcast and the links are scanned without a shuffle.
        visited = materialize(frontier)
        candidates = salted_join(
            valid_links, visited, "node_id", "left_semi", hot_sources
        ).distinct()
        sampled_links = top_per_group(candidates, ["node_id"], ["dst"], per_node)
        adjacency = sampled_links.groupBy("node_id").agg(
            F.sort_array(F.collect_list("dst")).alias("links")
        )
        levels.append(
            materialize(
                _sample_level(visited.join(adjacency, "node_id", "left"), depth)
            )
        )
        targets = levels[-1].select(F.explode("links").alias("node_id")).distinct()
        frontier = targets.join(reduce(DataFrame.union, levels), "node_id", "left_anti")
    return reduce(
        DataFrame.union,
        [
            *levels,
            _sample_level(frontier.withColumn("links", empty_links()), max_depth),
        ],
    )


def _sample_level(adjacency: DataFrame, depth: int) -> DataFrame:
    links = F.coalesce("links", empty_links())
    return adjacency.select(
        "node_id", F.lit(depth).cast("long").alias("depth"), links.alias("links")
    )
