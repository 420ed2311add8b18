"""Ranks under other assumptions: other damping, weighted links, one topic's view, an earlier month.

Where several rankings of one graph are wanted, they travel as columns of one state and share
every join and shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktide.functions.numbers import ranking_order, is_finite
from linktide.functions.time import utc_month
from linktide.operators.graph import Graph, has_both_endpoints
from linktide.operators.surfer import (
    FIXED_STEPS,
    Score,
    run_from_uniform_ranks,
    run_steps,
)
from linktide.plans.literals import literal_table
from linktide.plans.ordering import with_group_position
from linktide.plans.skew import salted_join
from linktide.plans.staging import materialize

DAMPING_PERCENTS = (50, 70, 85, 95)
RANKINGS_PER_RUN = 16


def damping_sweep(
    graph: Graph, percents: Sequence[int] = DAMPING_PERCENTS, steps: int = FIXED_STEPS
) -> DataFrame:
    """``(damping_pct, node_id, rank, position)`` under each damping factor."""
    keyed = graph.keyed()
    scores = {
        percent: Score(f"rank_{percent}", keyed.even_share, percent / 100)
        for percent in percents
    }
    ranks = keyed.named(run_from_uniform_ranks(keyed, list(scores.values()), steps))
    rows = _unpivot_scores(ranks, "damping_pct", scores).select(
        "damping_pct", "node_id", "rank"
    )
    return with_group_position(rows, ["damping_pct"], ranking_order()).drop(
        "group_size"
    )


def link_strength() -> Column:
    """A link's ``weight``; 1 if that is null, and 0 if it is unusable or the link is ``nofollow``."""
    weight = F.coalesce("weight", F.lit(1.0))
    return (
        F.when(F.col("nofollow"), 0.0)
        .when((weight > 0) & is_finite(weight), weight)
        .otherwise(0.0)
    )


def weighted_ranks(graph: Graph, steps: int = FIXED_STEPS) -> DataFrame:
    """``(node_id, rank)`` when each source splits its rank in proportion to :func:`link_strength`."""
    keyed = graph.keyed(weight=F.sum(link_strength()))
    return keyed.named(
        run_from_uniform_ranks(keyed, [Score("rank", keyed.even_share)], steps)
    )


def topic_ranks(
    graph: Graph,
    picks: DataFrame,
    steps: int = FIXED_STEPS,
    per_run: int = RANKINGS_PER_RUN,
) -> DataFrame:
    """``(topic, node_id, rank)`` for a surfer who restarts at the topic's picks. Unreached nodes get no row."""
    keyed = graph.keyed()
    picked = salted_join(
        picks.select("topic", "node_id").dropna().distinct(), keyed.nodes, "node_id"
    )
    picked = materialize(picked.select("topic", "id"))
    runs = [
        literal_table(
            picks.sparkSession, [], "topic string, node_id string, rank double"
        )
    ]
    for sizes in _batch_value_counts(picked, "topic", per_run):
        scores = {
            topic: Score(f"rank_{i}", F.col(f"base_{i}"))
            for i, topic in enumerate(sizes)
        }
        shares = (
            F.max(F.when(F.col("topic") == topic, 1.0 / size)).alias(f"base_{i}")
            for i, (topic, size) in enumerate(sizes.items())
        )
        bases = (
            keyed.nodes.select("id")
            .join(picked.groupBy("id").agg(*shares), "id", "left")
            .fillna(0.0)
        )
        start = bases.withColumns({score.name: score.base for score in scores.values()})
        ranks = keyed.named(run_steps(keyed, start, list(scores.values()), steps))
        runs.append(
            _unpivot_scores(ranks, "topic", scores)
            .filter("rank > 0")
            .select(*runs[0].columns)
        )
    return reduce(DataFrame.union, runs)


def monthly_ranks(
    links: DataFrame, steps: int = FIXED_STEPS, per_run: int = RANKINGS_PER_RUN
) -> DataFrame:
    """Rank the graph as it was known at the end of each month in which a link was seen.

    Returns ``(month_start, node_id, rank, previous_rank)``.
    """
    edges = (
        links.filter(has_both_endpoints())
        .select("src", "dst", utc_month("seen_at").alias("month"))
        .dropna()
    )
    runs = [
        literal_table(
            links.sparkSession, [], "month_start date, node_id string, rank double"
        )
    ]
    runs += [
        _rank_months(edges, list(months), steps)
        for months in _batch_value_counts(edges, "month", per_run)
    ]
    # A node stays in every later graph, so its preceding row belongs to the preceding graph.
    previous = F.lag("rank").over(Window.partitionBy("node_id").orderBy("month_start"))
    return reduce(DataFrame.union, runs).withColumn("previous_rank", previous)


def _rank_months(edges: DataFrame, months: list[date], steps: int) -> DataFrame:
    edges = edges.filter(F.col("month") <= months[-1])
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node_id"), "month")
    known_by = {
        f"weight_{i}": F.count_if(F.col("month") <= month)
        for i, month in enumerate(months)
    }
    keyed = Graph(
        ends.groupBy("node_id").agg(F.min("month").alias("month")), edges
    ).keyed(**known_by)
    sizes = keyed.nodes.agg(*known_by.values()).first()
    scores = {
        month: Score(f"rank_{i}", 1.0 / sizes[i], weight=f"weight_{i}")
        for i, month in enumerate(months)
    }
    ranks = keyed.named(run_from_uniform_ranks(keyed, list(scores.values()), steps))
    rows = _unpivot_scores(ranks, "month_start", scores)
    return rows.filter("month <= month_start").select("month_start", "node_id", "rank")


def _unpivot_scores(
    ranks: DataFrame, label: str, scores: dict[object, Score]
) -> DataFrame:
    cells = (
        F.struct(F.lit(value).alias(label), F.col(s.name).alias("rank"))
        for value, s in scores.items()
    )
    return ranks.select("*", F.inline(F.array(*cells)))


def _batch_value_counts(frame: DataFrame, column: str, size: int) -> Iterator[dict]:
    """The distinct values of a column with their row counts, in ascending order, ``size`` at a time."""
    remaining = counts = materialize(frame.groupBy(column).count())
    while batch := remaining.orderBy(column).take(size):
        yield dict(batch)
        remaining = counts.filter(F.col(column) > batch[-1][column])
