"""The damped random-surfer update on a keyed graph, which every kind of rank is built from."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import KeyedGraph
from linktide.plans.loop import LinkLoop, numeric_row_bytes
from linktide.plans.skew import salted_join
from linktide.plans.staging import stage

# The model's defaults: the chance of following a link, the starting rank and the stop tolerance.
DAMPING = 0.85
INITIAL_RANK = 1.0
TOLERANCE = 0.001

FIXED_STEPS = 10


@dataclass(frozen=True, eq=False)
class Score:
    """One column of ranks: ``(1 - damping) * base + damping * inbound mass``.

    ``base`` says where the surfer restarts, as a number or an expression over the node's columns.
    A source splits its rank by the link column ``weight``. Sources without weight pass nothing on.
    """

    name: str
    base: Column | float
    damping: float = DAMPING
    weight: str = "weight"

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping must be at least 0 and below 1, not {self.damping}"
            )

    @property
    def out_weight(self) -> str:
        return f"out_{self.weight}"

    @cached_property
    def inbound_mass(self) -> Column:
        return F.sum(F.col(self.name) * F.col(self.weight) / F.col(self.out_weight))

    @cached_property
    def damped(self) -> Column:
        return (1 - self.damping) * self.base + self.damping * zero_if_null(self.name)


def require_positive(name: str, value: float) -> None:
    if not value > 0:
        raise ValueError(f"{name} must be positive, not {value}")


def require_finite(total_rank: float) -> None:
    """Fail a run whose ranks could never settle."""
    if not math.isfinite(total_rank):
        raise ArithmeticError(
            "the ranks are no longer finite; check the starting ranks"
        )


def with_out_weights(
    graph: KeyedGraph, state: DataFrame, scores: Sequence[Score]
) -> DataFrame:
    """Add each node's total link weight, null if it has none."""
    weights = {score.out_weight: score.weight for score in scores}
    totals = graph.links.groupBy(F.col("src").alias("id")).agg(
        *(
            F.nullif(F.sum(weight), F.lit(0)).alias(name)
            for name, weight in weights.items()
        )
    )
    return state.join(totals, "id", "left")


def drop_dead_ends(graph: KeyedGraph, start: DataFrame, score: Score) -> KeyedGraph:
    """The nodes that have links, with their starting state, and the links among them.

    Most of a web graph is dead ends. They affect no other node, and their own rank follows from the
    others' in a single step, so a long run needs them only at its end (Lee et al., 2003).
    """
    nodes = stage(
        with_out_weights(graph, start, [score]).dropna(subset=score.out_weight)
    )
    links = stage(
        salted_join(
            graph.links,
            nodes.rows.selectExpr("id AS dst"),
            "dst",
            "left_semi",
            graph.hubs("dst"),
        )
    )
    return KeyedGraph(nodes.rows, links.rows, nodes.count, links.count)


def restore_dead_ends(graph: KeyedGraph, ranks: DataFrame) -> DataFrame:
    """Extend ``(id, rank)`` to all nodes. The next step gives the added ones their true rank."""
    return graph.nodes.select("id").join(ranks, "id", "left").fillna(0.0)


def damped_step(
    loop: LinkLoop, nodes: DataFrame, state: DataFrame, scores: Sequence[Score]
) -> DataFrame:
    """Give ``nodes`` the scores that follow from those in ``state``, all in the same shuffle."""
    arrived = loop.deliver(
        nodes, state, **{score.name: score.inbound_mass for score in scores}
    )
    return arrived.withColumns({score.name: score.damped for score in scores})


def run_steps(
    graph: KeyedGraph, start: DataFrame, scores: Sequence[Score], steps: int
) -> DataFrame:
    """Advance ``start``, which has an ``id`` and the scores of every node, by exactly ``steps`` steps."""
    require_positive("steps", steps)
    state_columns = len(start.columns) + len({score.weight for score in scores})
    with LinkLoop(
        graph.links,
        graph.size,
        numeric_row_bytes(max(state_columns, len(graph.links.columns))),
    ) as loop:
        state = loop.commit(with_out_weights(graph, loop.align(start), scores)).rows
        for _ in range(steps):
            state = loop.commit(
                damped_step(
                    loop, state.drop(*(score.name for score in scores)), state, scores
                )
            ).rows
    return state.select(*start.columns)


def run_from_uniform_ranks(
    graph: KeyedGraph, scores: Sequence[Score], steps: int
) -> DataFrame:
    """:func:`run_steps` with every score of every node starting at :data:`INITIAL_RANK`."""
    start = graph.nodes.select(
        "id", *(F.lit(INITIAL_RANK).alias(score.name) for score in scores)
    )
    return run_steps(graph, start, scores, steps)
