"""Dense surrogate keys for nodes that are stable across crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.plans.ordering import with_position
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import stage
from linktide.sources.tables import VersionedTable


class NodeDictionary:
    """A persistent ``(node_id, node_no)`` lookup table. Surrogate keys are contiguous from 0 and immutable.

    Each load commits a single table version, so an interrupted load allocates no keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, "node_id string, node_no bigint", ["node_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, nodes: DataFrame) -> int:
        """Assign each new, non-null ``node_id`` the next key, in bytewise order. Return the number added."""
        existing_nodes = self.read()
        new_nodes = stage(
            nodes.select("node_id")
            .dropna()
            .distinct()
            .join(existing_nodes, "node_id", "left_anti")
        )
        if new_nodes.count:
            node_no = F.col("position") + existing_nodes.count() - 1
            self._table.merge(
                with_position(new_nodes.rows, ["node_id"]).withColumn(
                    "node_no", node_no
                )
            )
        new_nodes.discard()
        return new_nodes.count

    def numbered_edges(self, edges: DataFrame) -> DataFrame:
        """Return ``(src, dst, src_no, dst_no, copies)`` per distinct edge. Unmatched endpoints get a null key."""
        edge_counts = stage(
            edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
        )
        encoded_edges = edge_counts.rows
        for endpoint in ("src", "dst"):
            hot_keys = estimate_hot_keys(
                edge_counts.rows, endpoint, rows=edge_counts.count
            )
            encoded_edges = salted_join(
                encoded_edges,
                self.read().toDF(endpoint, f"{endpoint}_no"),
                endpoint,
                "left",
                hot_keys,
            )
        return encoded_edges.select("src", "dst", "src_no", "dst_no", "copies")
