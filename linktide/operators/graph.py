"""The graph model: a directed multigraph with string node ids, and an integer-keyed form for iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.plans.ordering import with_position
from linktide.plans.skew import HotKeys, estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage


class InvalidGraphError(ValueError):
    """Raised when the input fails a validation check requested by the caller."""


def raise_on_invalid_rows(invalid_rows: DataFrame, message: str) -> None:
    """Raise :class:`InvalidGraphError` if there are invalid rows, formatting ``message`` with the first in sort order."""
    for row in invalid_rows.orderBy(*invalid_rows.columns).take(1):
        raise InvalidGraphError(message.format(**row.asDict()))


def has_both_endpoints() -> Column:
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def edge_endpoints(edges: DataFrame, output_col: str = "node_id") -> DataFrame:
    """Return both endpoints of every edge, including duplicates."""
    return edges.select(F.explode(F.array("src", "dst")).alias(output_col))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``nodes`` has one row per ``node_id``; ``edges`` has one ``(src, dst)`` row per link.

    Duplicate links and self-links are preserved. Both DataFrames may have additional columns.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def from_tables(
        cls,
        links: DataFrame,
        nodes: DataFrame | None = None,
        missing: Literal["add", "error"] = "add",
    ) -> Graph:
        """Build a graph from a link table and an optional node table, dropping links with a null endpoint.

        Ids are cast to strings. Endpoints missing from the node table are added as nodes. With
        ``missing="error"``, a missing endpoint or a duplicate node raises :class:`InvalidGraphError`.
        """
        if missing not in ("add", "error"):
            raise ValueError(f"missing must be 'add' or 'error', not {missing!r}")
        edges = links.filter(has_both_endpoints()).withColumns(
            {endpoint: F.col(endpoint).cast("string") for endpoint in ("src", "dst")}
        )
        ids = edge_endpoints(edges)
        if nodes is not None:
            listed_ids = nodes.select(F.col("node_id").cast("string")).dropna()
            if missing == "error":
                duplicates = listed_ids.groupBy("node_id").count().filter("count > 1")
                raise_on_invalid_rows(
                    duplicates, "node {node_id!r} is listed {count} times"
                )
                raise_on_invalid_rows(
                    unlisted_endpoints(edges, listed_ids),
                    "node {node_id!r} is linked but not listed",
                )
            ids = ids.unionByName(listed_ids)
        return cls(ids.distinct(), edges)

    def keyed(self, hash_bits: int = 63, **weights: Column) -> KeyedGraph:
        """Replace ids with integer surrogate keys and aggregate duplicate links into one row.

        ``weights`` are aggregates over each link's duplicates; the default is a row count named ``weight``.
        Keys are hashes, so edges can be mapped without a shuffle. Ids with hash collisions (about
        one in ten million for a trillion ids) are assigned negative keys instead.
        """
        nodes = stage(_with_key(self.nodes, "node_id", "id", hash_bits, None))
        fallback_keys = _collision_fallback_keys(nodes.rows)
        keyed_nodes = nodes.rows
        if fallback_keys is not None:
            keyed_nodes = materialize(
                _with_key(keyed_nodes, "node_id", "id", hash_bits, fallback_keys)
            )
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = _with_key(edges, endpoint, endpoint, hash_bits, fallback_keys)
        weights = weights or {"weight": F.count("*")}
        links = stage(
            edges.groupBy("src", "dst").agg(
                *(value.alias(name) for name, value in weights.items())
            )
        )
        return KeyedGraph(keyed_nodes, links.rows, nodes.count, links.count)


@dataclass(frozen=True)
class KeyedGraph:
    """A materialized graph: ``nodes`` maps ``id`` to ``node_id``, and ``links`` holds distinct pairs of ids."""

    nodes: DataFrame
    links: DataFrame
    node_count: int
    link_count: int

    @property
    def size(self) -> int:
        return self.node_count + self.link_count

    @property
    def even_share(self) -> float:
        """The probability of each node under a uniform distribution."""
        return 1.0 / max(self.node_count, 1)

    def reversed(self) -> KeyedGraph:
        return replace(self, links=reverse_edges(self.links))

    def out_degrees(self) -> DataFrame:
        """Return ``(id, out_degree)`` for nodes with outgoing links."""
        return self.links.groupBy(F.col("src").alias("id")).agg(
            F.sum("weight").alias("out_degree")
        )

    def hubs(self, endpoint: str) -> HotKeys:
        """Estimate the hot keys in ``src`` or ``dst``: nodes with too many links for one task."""
        return estimate_hot_keys(self.links, endpoint, rows=self.link_count)

    def named(self, state: DataFrame) -> DataFrame:
        """Replace ``id`` in ``state`` with the columns of ``nodes``. Assumes few rows per node."""
        return self.nodes.join(state, "id").drop("id")


def unlisted_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edge endpoints missing from ``nodes``, with their reference counts as ``mentions``."""
    reference_counts = (
        edge_endpoints(edges).groupBy("node_id").agg(F.count("*").alias("mentions"))
    )
    return reference_counts.join(nodes, "node_id", "left_anti")


def node_reference_counts(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(node_id, mentions, listed)`` for all edge endpoints and ids in ``nodes``, using one aggregation."""
    listed_ids = nodes.select("node_id").dropna().withColumn("is_end", F.lit(False))
    rows = edge_endpoints(edges).withColumn("is_end", F.lit(True)).union(listed_ids)
    return rows.groupBy("node_id").agg(
        F.count_if("is_end").alias("mentions"), (~F.bool_and("is_end")).alias("listed")
    )


def without_self_links(links: DataFrame) -> Graph:
    """Build a graph from ``links``, excluding self-links."""
    return Graph.from_tables(links.filter(F.col("src") != F.col("dst")))


def _with_key(
    df: DataFrame,
    input_col: str,
    output_col: str,
    hash_bits: int,
    fallback_keys: DataFrame | None,
) -> DataFrame:
    hashed = F.shiftrightunsigned(
        F.xxhash64(F.col(input_col).cast("string")), 64 - hash_bits
    )
    if fallback_keys is None:
        return df.withColumn(output_col, hashed)
    joined = salted_join(
        df, fallback_keys.withColumnRenamed("node_id", input_col), input_col, "left"
    )
    return joined.withColumn(output_col, F.coalesce("_spare_key", hashed)).drop(
        "_spare_key"
    )


def _collision_fallback_keys(nodes: DataFrame) -> DataFrame | None:
    duplicate_keys = nodes.groupBy("id").count().filter("count > 1")
    if duplicate_keys.isEmpty():
        return None
    colliding_nodes = with_position(
        nodes.join(duplicate_keys, "id", "left_semi").select("node_id"), ["node_id"]
    )
    return materialize(
        colliding_nodes.select("node_id", (-F.col("position")).alias("_spare_key"))
    )
