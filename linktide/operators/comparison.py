"""Metrics for saved snapshots and comparisons between them.

``ranks`` has ``(step, node_id, rank)`` rows, ``state`` also has a ``links`` column, and ``steps`` lists
the snapshots in ascending order, including empty ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import ranking_order, zero_if_null, quantize_change
from linktide.operators.graph import Graph
from linktide.operators.surfer import DAMPING, TOLERANCE
from linktide.plans.literals import literal_table
from linktide.plans.ordering import top_per_group, with_group_position, with_tie_span
from linktide.plans.staging import materialize

TOP_OVERLAP_NODES = 100
TOP_CONTRIBUTORS = 3


def rank_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join two sets of ranks into ``(node_id, old_rank, new_rank, abs_diff)``. Missing ranks default to 0."""
    old = old.selectExpr("node_id", "rank AS old_rank")
    new = new.selectExpr("node_id", "rank AS new_rank")
    return (
        old.join(new, "node_id", "full")
        .fillna(0.0)
        .withColumn("abs_diff", F.expr("abs(new_rank - old_rank)"))
    )


def convergence_delta(
    old: DataFrame, new: DataFrame, tol: float = TOLERANCE
) -> DataFrame:
    """Return one row with ``delta``, the sum of rank changes quantized by ``tol``. 0 means converged."""
    return rank_diff(old, new).agg(
        zero_if_null(F.sum(quantize_change(F.col("abs_diff"), tol))).alias("delta")
    )


def successive_deltas(
    ranks: DataFrame, steps: Sequence[int], tol: float = TOLERANCE
) -> DataFrame:
    """Compute :func:`convergence_delta` and a ``converged`` flag for each pair of consecutive snapshots."""
    signed_rank = F.when(F.col("is_new"), F.col("rank")).otherwise(-F.col("rank"))
    changes = (
        _assign_to_comparisons(ranks, steps)
        .groupBy("step", "node_id")
        .agg(F.sum(signed_rank).alias("change"))
    )
    deltas = changes.groupBy("step").agg(
        F.sum(quantize_change(F.col("change"), tol)).alias("delta")
    )
    deltas = _step_pairs(ranks, steps).join(deltas, "step", "left").fillna(0)
    return deltas.withColumn("converged", F.col("delta") == 0)


def rank_movers(ranks: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Return each node's change in position between the last two snapshots. Tied nodes share a position."""
    ranked = with_tie_span(
        _assign_to_comparisons(ranks, steps[-2:]), ["is_new"], "rank", "node_id"
    )
    positions = _pivot_old_and_new(ranked, F.col("first_position")).dropna()
    return positions.selectExpr(
        "node_id",
        "old AS old_position",
        "new AS new_position",
        "old - new AS places_gained",
    )


def ranking_agreement(
    ranks: DataFrame, steps: Sequence[int], top_n: int = TOP_OVERLAP_NODES
) -> DataFrame:
    """Measure the similarity of node rankings between consecutive snapshots.

    ``spearman`` is the rank correlation over the ``common_nodes``, using the average position for ties.
    ``top_overlap`` counts the nodes in the first ``top_n`` of both snapshots.
    """
    ranks = materialize(ranks)
    common_nodes = _pivot_old_and_new(
        _assign_to_comparisons(ranks, steps), F.col("rank")
    ).dropna()
    unpivoted = common_nodes.selectExpr(
        "step", "node_id", "stack(2, false, old, true, new) AS (is_new, rank)"
    )
    ranked = with_tie_span(unpivoted, ["step", "is_new"], "rank", "node_id")
    positions = _pivot_old_and_new(
        ranked, (F.col("first_position") + F.col("last_position")) / 2
    )
    # Rounding error can give a constant column a variance slightly above 0, so compare min and max instead.
    both_vary = (F.min("old") < F.max("old")) & (F.min("new") < F.max("new"))
    spearman = F.when(
        both_vary,
        F.covar_pop("old", "new") / F.sqrt(F.var_pop("old") * F.var_pop("new")),
    )
    correlations = positions.groupBy("step").agg(
        F.count("*").alias("common_nodes"), spearman.alias("spearman")
    )

    top_nodes = top_per_group(ranks, ["step"], [F.desc("rank"), "node_id"], top_n)
    common_top_nodes = _pivot_old_and_new(
        _assign_to_comparisons(top_nodes, steps), F.col("position")
    ).dropna()
    overlaps = common_top_nodes.groupBy("step").agg(F.count("*").alias("top_overlap"))
    agreement = (
        _step_pairs(ranks, steps)
        .join(correlations, "step", "left")
        .join(overlaps, "step", "left")
    )
    return agreement.fillna(0, ["common_nodes", "top_overlap"])


def rank_concentration(ranks: DataFrame) -> DataFrame:
    """Compute each snapshot's Gini coefficient and the share of total rank in its top 1% and 10% of nodes."""
    position = F.col("position")
    size = F.col("group_size")
    rank = F.col("rank")
    total = F.sum(rank)

    def top_share(num_quantiles: int) -> Column:
        return F.try_divide(
            F.sum(F.when((position - 1) * num_quantiles < size, rank)), total
        )

    return (
        with_group_position(ranks, ["step"], [F.desc("rank"), "node_id"])
        .groupBy("step")
        .agg(
            F.count("*").alias("nodes"),
            F.try_divide(
                F.sum((size + 1 - 2 * position) * rank), F.count("*") * total
            ).alias("gini"),
            top_share(100).alias("top_1_share"),
            top_share(10).alias("top_10_share"),
        )
    )


def mass_audit(
    state: DataFrame, steps: Sequence[int], damping: float = DAMPING
) -> DataFrame:
    """Report each snapshot's total rank, the rank lost at dangling nodes, and the expected and actual next total."""
    is_dangling = F.size("links") == 0
    rank = F.col("rank")
    totals = materialize(
        state.groupBy("step").agg(
            F.count("*").alias("nodes"),
            F.count_if(is_dangling).alias("linkless_nodes"),
            F.sum(rank).alias("total_rank"),
            F.sum(F.when(is_dangling, rank)).alias("linkless_rank"),
            F.sum(F.when(~is_dangling, rank)).alias("passed_on"),
        )
    )
    step_pairs = literal_table(
        state.sparkSession,
        list(pairwise([*steps, None])),
        "step bigint, next_step bigint",
    )
    next_totals = totals.selectExpr("step AS next_step", "total_rank AS next_total")
    audit = (
        step_pairs.join(totals, "step", "left")
        .fillna(0, totals.columns)
        .join(next_totals, "next_step", "left")
    )
    return audit.select(
        *totals.columns[:-1],
        ((1 - damping) + damping * F.col("passed_on")).alias("expected_next_total"),
        F.when(F.col("next_step").isNotNull(), zero_if_null("next_total")).alias(
            "next_total"
        ),
    )


def top_contributors(state: DataFrame, k: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Return each target's top ``k`` contributing sources in one snapshot, with their ``share`` of its incoming rank."""
    links = state.selectExpr(
        "node_id AS src", "rank", "size(links) AS out_degree", "links"
    )
    links = links.select("src", "rank", "out_degree", F.explode("links").alias("dst"))
    contributions = links.groupBy("dst", "src").agg(
        (F.max("rank") * F.count("*") / F.max("out_degree")).alias("contribution")
    )
    totals = contributions.groupBy("dst").agg(F.sum("contribution").alias("mass"))
    top_sources = top_per_group(
        contributions, ["dst"], ranking_order("contribution", "src"), k
    ).join(totals, "dst")
    return top_sources.select(
        "dst",
        "position",
        "src",
        "contribution",
        F.try_divide("contribution", "mass").alias("share"),
    )


def crawl_diff(old: Graph, new: Graph) -> DataFrame:
    """Return each node's ``presence`` in two graphs and its counts of distinct targets kept, added and removed."""

    def to_tagged_rows(graph: Graph, is_old: bool) -> DataFrame:
        rows = graph.edges.select("src", "dst").union(
            graph.nodes.select("node_id", F.lit(None))
        )
        return rows.withColumn("is_old", F.lit(is_old))

    in_old = F.col("in_old")
    in_new = F.col("in_new")
    is_link = F.col("dst").isNotNull()
    presence = (
        F.when(~F.bool_or(in_new), "old")
        .when(~F.bool_or(in_old), "new")
        .otherwise("both")
    )
    return (
        to_tagged_rows(old, True)
        .union(to_tagged_rows(new, False))
        .groupBy("src", "dst")
        .agg(
            F.bool_or("is_old").alias("in_old"),
            F.bool_or(~F.col("is_old")).alias("in_new"),
        )
        .groupBy(F.col("src").alias("node_id"))
        .agg(
            presence.alias("presence"),
            F.count_if(is_link & in_old & in_new).alias("kept_links"),
            F.count_if(is_link & ~in_old).alias("gained_links"),
            F.count_if(is_link & ~in_new).alias("lost_links"),
        )
    )


def _step_pairs(ranks: DataFrame, steps: Sequence[int]) -> DataFrame:
    pairs = [(step, previous) for previous, step in pairwise(steps)]
    return literal_table(ranks.sparkSession, pairs, "step bigint, previous_step bigint")


def _assign_to_comparisons(ranks: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Emit each row once per snapshot comparison it belongs to, keyed by the comparison's newer ``step``."""
    step_mapping = [
        row
        for old, new in pairwise(steps)
        for row in ((old, new, False), (new, new, True))
    ]
    step_mapping = literal_table(
        ranks.sparkSession, step_mapping, "own_step bigint, step bigint, is_new boolean"
    )
    return (
        ranks.withColumnRenamed("step", "own_step")
        .join(F.broadcast(step_mapping), "own_step")
        .drop("own_step")
    )


def _pivot_old_and_new(df: DataFrame, value: Column) -> DataFrame:
    is_new = F.col("is_new")
    return df.groupBy("step", "node_id").agg(
        F.max(F.when(~is_new, value)).alias("old"),
        F.max(F.when(is_new, value)).alias("new"),
    )
