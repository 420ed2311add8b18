"""PageRank for a fixed number of steps or until convergence.

Ranks start at 1.0, and each step sets each of the N nodes to ``(1 - d) / N + d * inbound mass``.
The rank of dangling nodes is not redistributed, so ranks need not sum to 1.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null, quantize_change
from linktide.operators.graph import Graph, KeyedGraph
from linktide.operators.ranking import top_k
from linktide.operators.surfer import (
    DAMPING,
    INITIAL_RANK,
    TOLERANCE,
    Score,
    damped_step,
    require_finite,
    require_positive,
    restore_dead_ends,
    with_out_weights,
    drop_dead_ends,
)
from linktide.plans.literals import literal_table
from linktide.plans.loop import LinkLoop
from linktide.plans.skew import salted_join
from linktide.plans.staging import Staged, checkpoint, materialize

TIMED_STEPS = 10

StepHook = Callable[[int, DataFrame], None]

_log = logging.getLogger(__name__)


class StepSummary(NamedTuple):
    """Metrics for one step. A metric is None if it is unknown or overflows.

    ``delta`` sums each node's rank change, measured in whole multiples of the tolerance.
    """

    iteration: int
    delta: int | None
    total_rank: float | None
    elapsed_seconds: float


@dataclass(frozen=True)
class Run:
    """The result of a PageRank run: the graph's nodes with their ``rank``, and a summary of each step."""

    ranks: DataFrame
    steps: tuple[StepSummary, ...]

    @property
    def iterations(self) -> int:
        return len(self.steps)

    @property
    def converged(self) -> bool:
        return not self.steps or self.steps[-1].delta == 0

    @property
    def total_seconds(self) -> float:
        return self.steps[-1].elapsed_seconds if self.steps else 0.0

    @property
    def first_10_seconds(self) -> float | None:
        return (
            self.steps[TIMED_STEPS - 1].elapsed_seconds
            if self.iterations >= TIMED_STEPS
            else None
        )


def init_ranks(graph: Graph, initial: float = INITIAL_RANK) -> DataFrame:
    """Assign the same initial ``rank`` to every node."""
    return graph.nodes.select("node_id", F.lit(float(initial)).alias("rank"))


def contributions(graph: Graph, ranks: DataFrame) -> DataFrame:
    """Split each node's rank evenly over its links: one ``(src, dst, contribution)`` row per link."""
    edges = graph.edges.select("src", "dst")
    sources = (
        edges.groupBy("src")
        .count()
        .join(ranks.selectExpr("node_id AS src", "rank"), "src")
    )
    return salted_join(
        edges, sources.selectExpr("src", "rank / count AS contribution"), "src"
    )


def inbound_mass(link_contributions: DataFrame) -> DataFrame:
    """Sum contributions by target: ``(node_id, in_links, mass)``."""
    by_target = link_contributions.groupBy(F.col("dst").alias("node_id"))
    return by_target.agg(
        F.count("*").alias("in_links"), F.sum("contribution").alias("mass")
    )


def apply_rank_update(
    nodes: DataFrame, mass: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute each node's ``rank`` from its inbound mass. Nodes with no inbound mass get ``(1 - d) / N``."""
    teleport = (1 - damping) / max(nodes.count(), 1)
    with_mass = nodes.join(mass.select("node_id", "mass"), "node_id", "left")
    return with_mass.withColumn("rank", teleport + damping * zero_if_null("mass")).drop(
        "mass"
    )


def rank_once(graph: Graph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Run one synchronous update of all ranks. For multiple steps, :func:`rank_fixed` is faster."""
    return apply_rank_update(
        graph.nodes.select("node_id"),
        inbound_mass(contributions(graph, ranks)),
        damping,
    )


def rank_fixed(
    graph: Graph,
    iterations: int,
    damping: float = DAMPING,
    initial: float | DataFrame = INITIAL_RANK,
    tol: float = TOLERANCE,
    after_step: StepHook | None = None,
) -> Run:
    """Run exactly ``iterations`` steps, regardless of convergence.

    ``initial`` is either a constant rank or saved ``(node_id, rank)`` rows; nodes missing from those
    rows start at ``(1 - d) / N``. ``after_step`` is called with each step's number and the graph's
    nodes with their ranks. That DataFrame is only valid until the callback returns.
    """
    require_positive("iterations", iterations)
    keyed = graph.keyed()
    runner = _StepRunner(keyed, damping, tol, lambda step: step.iteration == iterations)
    return runner.finish(starting_ranks(keyed, initial, damping), after_step)


def rank_converged(
    graph: Graph,
    tol: float = TOLERANCE,
    damping: float = DAMPING,
    initial: float | DataFrame = INITIAL_RANK,
    max_iterations: int | None = None,
    after_step: StepHook | None = None,
    dead_ends_last: bool = False,
) -> Run:
    """Run PageRank until a step changes every rank by less than ``tol``.

    Damping guarantees convergence. A run stopped early by ``max_iterations`` is not ``converged``.
    The tolerance is absolute while ranks shrink as 1/N, so scale it down for large graphs or use
    :func:`linktide.operators.settling.settled_ranks`.

    ``dead_ends_last`` excludes dangling nodes until the final steps. This gives the same ranks and
    step count and is faster on large graphs, but only the last step's delta and total are reported.
    """
    if max_iterations is not None:
        require_positive("max_iterations", max_iterations)
    if dead_ends_last and after_step:
        raise ValueError(
            "after_step needs the ranks of all nodes, which dead_ends_last does not compute"
        )
    keyed = graph.keyed()
    runner = _StepRunner(
        keyed,
        damping,
        tol,
        lambda step: step.delta == 0 or step.iteration == max_iterations,
    )
    initial_ranks = starting_ranks(keyed, initial, damping)
    if keyed.node_count == 0:
        return Run(keyed.named(initial_ranks), ())
    if not dead_ends_last:
        return runner.finish(initial_ranks, after_step)
    run = runner.finish(runner.skip_ahead(initial_ranks))
    return Run(
        run.ranks,
        (
            *(step._replace(delta=None, total_rank=None) for step in run.steps[:-1]),
            run.steps[-1],
        ),
    )


def convergence_trace(run: Run) -> DataFrame:
    """Return a run's convergence history: one ``(iteration, delta, total_rank)`` row per step."""
    rows = [(step.iteration, step.delta, step.total_rank) for step in run.steps]
    return literal_table(
        run.ranks.sparkSession,
        rows,
        "iteration bigint, delta bigint, total_rank double",
    )


def run_report(run: Run) -> DataFrame:
    """Return a run's top ten nodes and its step count as ``(position, node_id, rank, iterations)``."""
    return top_k(run.ranks).withColumn("iterations", F.lit(run.iterations).cast("long"))


def starting_ranks(
    graph: KeyedGraph, initial: float | DataFrame, damping: float
) -> DataFrame:
    """Return the initial ``(id, rank)`` of every node, from a constant or from saved ranks."""
    if not isinstance(initial, DataFrame):
        return graph.nodes.select("id", F.lit(float(initial)).alias("rank"))
    saved = graph.nodes.select("id", "node_id").join(
        initial.select("node_id", "rank"), "node_id", "left"
    )
    return saved.select(
        "id", F.coalesce("rank", F.lit((1 - damping) * graph.even_share)).alias("rank")
    )


class _StepRunner:
    """Runs steps until ``should_stop`` is true. Each step is one Spark job that checkpoints and collects metrics."""

    def __init__(
        self,
        graph: KeyedGraph,
        damping: float,
        tol: float,
        should_stop: Callable[[StepSummary], bool],
    ):
        require_positive("tol", tol)
        self._graph = graph
        self._score = Score("rank", graph.even_share, damping)
        quantized_delta = quantize_change(F.col("rank") - F.col("previous"), tol)
        self._metrics = {
            "delta": F.try_sum(quantized_delta),
            "total_rank": zero_if_null(F.sum("rank")),
        }
        self._is_last = should_stop
        self._steps: list[StepSummary] = []
        self._started = time.monotonic()

    def skip_ahead(self, initial: DataFrame) -> DataFrame:
        """Iterate on non-dangling nodes only, and return ranks from which :meth:`finish` can resume.

        The full graph cannot converge before those nodes do. The last two steps are rolled back so
        they can be rerun on all nodes: one to rank the dangling nodes, and one to measure their delta.
        """
        subgraph = drop_dead_ends(self._graph, initial, self._score)
        with LinkLoop(subgraph.links, subgraph.size) as loop:
            state = self._iterate(loop, loop.align(subgraph.nodes), None)
        del self._steps[-2:]
        return (
            restore_dead_ends(self._graph, state.selectExpr("id", "earlier AS rank"))
            if self._steps
            else initial
        )

    def finish(self, initial: DataFrame, after_step: StepHook | None = None) -> Run:
        """Iterate on the full graph until the stop condition is met."""
        graph = self._graph
        with LinkLoop(graph.links, graph.size) as loop:
            state = self._iterate(
                loop,
                with_out_weights(graph, loop.align(initial), [self._score]),
                after_step,
            )
        return Run(
            materialize(graph.named(state.select("id", "rank"))), tuple(self._steps)
        )

    def _iterate(
        self, loop: LinkLoop, initial: DataFrame, after_step: StepHook | None
    ) -> DataFrame:
        state = loop.commit(
            initial.withColumn("previous", F.lit(None).cast("double"))
        ).rows
        # Co-partition with the state so that joining node ids back after each step needs no shuffle.
        lookup = checkpoint(loop.align(self._graph.nodes)).rows if after_step else None
        while True:
            nodes = state.selectExpr(
                "id", "out_weight", "previous AS earlier", "rank AS previous"
            )
            committed = loop.commit(
                damped_step(loop, nodes, state, [self._score]), **self._metrics
            )
            state = committed.rows
            step = self._record(committed)
            if after_step:
                after_step(
                    step.iteration,
                    lookup.join(
                        state.select("id", "rank").hint("shuffle_hash"), "id"
                    ).drop("id"),
                )
            if self._is_last(step):
                return state

    def _record(self, committed: Staged) -> StepSummary:
        total_rank = committed.metrics["total_rank"]
        require_finite(total_rank)
        delta = committed.metrics["delta"] if committed.count else 0
        self._steps.append(
            StepSummary(
                len(self._steps) + 1,
                delta,
                total_rank,
                time.monotonic() - self._started,
            )
        )
        _log.info(
            "step %d over %d nodes: delta %s", len(self._steps), committed.count, delta
        )
        return self._steps[-1]
