"""Iterative message passing over a fixed set of links, with one shuffle per iteration."""

from __future__ import annotations

import math
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.plans.skew import SALT_COLUMN, HotKeys, estimate_hot_keys
from linktide.plans.staging import Staged, checkpoint
from linktide.session import scoped_settings

MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_BYTES = 192 << 20
NUMERIC_ROW_BYTES = 24


def partition_count(
    spark: SparkSession, rows: int, row_bytes: int = NUMERIC_ROW_BYTES
) -> int:
    """Return a partition count that uses as many cores as the row count justifies and bounds partition size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_PARTITION_ROWS)
    )
    return max(2, parallelism, math.ceil(rows * row_bytes / MAX_PARTITION_BYTES))


def numeric_row_bytes(num_columns: int) -> int:
    """Return the in-memory size of a numeric row: 8 bytes per column, plus 8 for the null bitmap."""
    return 8 * (num_columns + 1)


class LinkLoop:
    """Iteratively propagates values from nodes along their links.

    ``links`` holds distinct ``(src, dst, ...)`` rows and should be backed by a stored table, so
    partitions can be recomputed after executor loss. A state is a DataFrame with an ``id`` column.
    ``rows`` is the number of links plus state rows; with ``row_bytes`` it sets the partition count.

    The links are partitioned by source once and cached. States stay co-partitioned with them, so
    an iteration shuffles only the per-target values, after map-side aggregation. The links of a
    hub (a source that would dominate its partition) are salted, and only the hub's state row is
    replicated across the salts.

    Adaptive query execution is disabled inside the ``with`` block because it causes checkpoints to
    lose their partitioning. Run concurrent loops in separate sessions.
    """

    def __init__(self, links: DataFrame, rows: int, row_bytes: int = NUMERIC_ROW_BYTES):
        self._links = links
        self._rows = rows
        self._spark = links.sparkSession
        self._partitions = partition_count(self._spark, rows, row_bytes)
        self._latest: Staged | None = None
        self.hubs = HotKeys()

    def __enter__(self) -> LinkLoop:
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
            "spark.sql.shuffle.partitions": str(self._partitions),
        }
        with ExitStack() as cleanup:
            cleanup.enter_context(scoped_settings(self._spark, settings))
            hub_threshold = self._rows // (2 * self._partitions)
            self.hubs = estimate_hot_keys(
                self._links, "src", rows=self._rows, min_rows=hub_threshold
            )
            is_hub_link = self.hubs.holds("src")
            self._plain_links = self._cache(
                cleanup, self._links.filter(~is_hub_link), "src"
            )
            if self.hubs:
                salted = self.hubs.scatter(self._links.filter(is_hub_link), "src")
                self._hub_links = self._cache(cleanup, salted, "src", SALT_COLUMN)
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    def align(self, state: DataFrame) -> DataFrame:
        """Co-partition ``state`` with the links."""
        return state.repartition(self._partitions, "id")

    def send(self, state: DataFrame) -> DataFrame:
        """Join each link to its source's row in ``state``, keeping the columns of both."""
        senders = state.withColumnRenamed("id", "src")
        messages = self._plain_links.join(senders.hint("shuffle_hash"), "src")
        if not self.hubs:
            return messages
        hub_senders = self.hubs.replicate(senders.filter(self.hubs.holds("src")), "src")
        return messages.unionByName(
            self._hub_links.join(
                hub_senders.hint("shuffle_hash"), ["src", SALT_COLUMN]
            ).drop(SALT_COLUMN)
        )

    def send_crowd(self, state: DataFrame, hot_nodes: HotKeys = HotKeys()) -> DataFrame:
        """Like :meth:`send`, for a state with any number of rows per node.

        The state is the streamed side of the hash join, so it never has to fit in memory. The state
        rows of ``hot_nodes`` are salted, and those nodes' links are replicated across the salts.
        """
        senders = state.withColumnRenamed("id", "src")
        join_inputs = [
            (senders.filter(~hot_nodes.holds("src")), self._plain_links, ["src"])
        ]
        if hot_nodes:
            rows, links = (
                df.filter(hot_nodes.holds("src")) for df in (senders, self._plain_links)
            )
            join_inputs.append(
                (
                    hot_nodes.scatter(rows, "src"),
                    hot_nodes.replicate(links, "src"),
                    ["src", SALT_COLUMN],
                )
            )
        if self.hubs:
            hub_senders = self.hubs.replicate(
                senders.filter(self.hubs.holds("src")), "src"
            )
            join_inputs.append((hub_senders, self._hub_links, ["src", SALT_COLUMN]))
        messages = (
            rows.join(links.hint("shuffle_hash"), keys).drop(SALT_COLUMN)
            for rows, links, keys in join_inputs
        )
        return reduce(DataFrame.unionByName, messages)

    def deliver(
        self, state: DataFrame, senders: DataFrame, **aggregations: Column
    ) -> DataFrame:
        """Left-join the aggregated messages from ``senders`` to ``state``; nodes with no messages get nulls."""
        return state.join(
            self.inbox(senders, **aggregations).hint("shuffle_hash"), "id", "left"
        )

    def inbox(self, senders: DataFrame, **aggregations: Column) -> DataFrame:
        """Aggregate the messages from ``senders``, returning one row per receiving node ``id``."""
        by_target = self.send(senders).groupBy(F.col("dst").alias("id"))
        return by_target.agg(*(expr.alias(name) for name, expr in aggregations.items()))

    def commit(self, state: DataFrame, **metrics: Column) -> Staged:
        """Checkpoint the next state and release the previous checkpoint."""
        previous, self._latest = self._latest, checkpoint(state, **metrics)
        if previous is not None:
            previous.discard()
        return self._latest

    def _cache(
        self, cleanup: ExitStack, links: DataFrame, *partition_cols: str
    ) -> DataFrame:
        # Sorting by target improves CPU cache locality during map-side aggregation.
        cached = (
            links.repartition(self._partitions, *partition_cols)
            .sortWithinPartitions("dst")
            .persist()
        )
        cleanup.callback(cached.unpersist)
        return cached
