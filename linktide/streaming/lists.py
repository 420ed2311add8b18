"""Streaming jobs on the fetch feed, where each line replaces a node's entire adjacency list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.functions.text import split_links
from linktide.operators.degrees import (
    SUMMARY_SCHEMA,
    merge_degree_summaries,
    degree_summary,
)
from linktide.plans.staging import materialize
from linktide.sources.feeds import FETCH_ORDER, parse_fetches
from linktide.sources.tables import DELETED
from linktide.streaming.base import StreamJob, deduplicate_stream


class CurrentLists(StreamJob):
    """Maintains the latest adjacency list and the fetch count for each node.

    Adjacency lists are stored only in the table. The streaming state holds just the fetch ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "node_id string, links string, fetch_id bigint, fetched_at timestamp, fetches bigint"
        self.lists = self.table("lists", schema, "node_id")

    def transform(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(parse_fetches(feed), "fetch_id").select(
            "node_id", "links", *FETCH_ORDER
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        existing = materialize(self.lists.lookup(batch, before=version))
        fetches = (
            batch.withColumn("fetches", F.lit(1))
            .unionByName(existing)
            .groupBy("node_id")
        )
        latest = fetches.agg(
            F.max(F.struct(*FETCH_ORDER, "links")).alias("latest"),
            F.sum("fetches").alias("fetches"),
        )
        self._replace_lists(
            existing, latest.select("node_id", "latest.*", "fetches"), version
        )

    def result(self) -> DataFrame:
        return self.lists.read()

    def _replace_lists(
        self, old_lists: DataFrame, new_lists: DataFrame, version: int
    ) -> None:
        self.lists.merge(new_lists, version)


class CurrentGraphReport(CurrentLists):
    """Extends :class:`CurrentLists` to publish the graph's size and out-degree summary after each batch.

    A target with no adjacency list counts as a node only while a current list references it. Reference
    counts are therefore incremented for each new list and decremented for the list it replaces. Each node
    shard has its own summary, so a batch reads only the shards it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.nodes = self.table(
            "nodes", "node_id string, out_degree bigint, mentions bigint", "node_id"
        )
        self.shards = self.table("shards", f"shard int, {SUMMARY_SCHEMA}", "shard")
        self.summary = self.table("summary", SUMMARY_SCHEMA)

    def result(self) -> DataFrame:
        return (
            self.summary.read()
            if self.summary.has_version(1)
            else degree_summary(self.nodes.read())
        )

    def _replace_lists(
        self, old_lists: DataFrame, new_lists: DataFrame, version: int
    ) -> None:
        new_lists = materialize(new_lists)
        node_deltas = _explode_node_references(new_lists, 1).union(
            _explode_node_references(old_lists, -1)
        )
        self.nodes.accumulate(node_deltas, version, delete_if="mentions = 0")
        shard = self.nodes.shard.alias("shard")
        summaries = degree_summary(self.nodes.around(node_deltas).groupBy(shard))
        updated_shards = (
            node_deltas.select(shard).distinct().join(summaries, "shard", "left")
        )
        self.shards.merge(
            updated_shards.withColumn(DELETED, F.col("num_nodes").isNull()), version
        )
        self.summary.replace(merge_degree_summaries(self.shards.read()), version)
        super()._replace_lists(old_lists, new_lists, version)


def _explode_node_references(adjacency: DataFrame, sign: int) -> DataFrame:
    """Return one signed row per node reference in each list; the source node's row carries its out-degree."""
    adjacency = adjacency.select("node_id", split_links(F.col("links")).alias("links"))
    sources = adjacency.select("node_id", (sign * F.size("links")).alias("out_degree"))
    return sources.union(adjacency.select(F.explode("links"), F.lit(0))).withColumn(
        "mentions", F.lit(sign)
    )
