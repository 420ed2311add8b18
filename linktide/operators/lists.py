"""Conversions between ``(node_id, links)`` adjacency lists and edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.text import empty_links
from linktide.operators.graph import Graph
from linktide.plans.ordering import SLICE_COLUMN, sorted_slices
from linktide.plans.skew import SALT_COLUMN, estimate_hot_keys


def explode_edges(adjacency: DataFrame) -> DataFrame:
    """Return one ``(src, link_no, dst)`` row per link, numbered from 1, including duplicates and self-links."""
    links = adjacency.select(
        F.col("node_id").alias("src"), F.posexplode("links").alias("index", "dst")
    )
    return links.select(
        "src", (F.col("index").cast("long") + 1).alias("link_no"), "dst"
    )


def list_contributions(state: DataFrame) -> DataFrame:
    """Split the rank of each ``(node_id, rank, links)`` row evenly over its links, with no shuffle."""
    links = state.select(
        F.col("node_id").alias("src"),
        F.try_divide("rank", F.size("links")).alias("contribution"),
        "links",
    ).select("src", "contribution", F.posexplode("links").alias("index", "dst"))
    return links.select(
        "src", (F.col("index").cast("long") + 1).alias("link_no"), "dst", "contribution"
    )


def undeclared_targets(adjacency: DataFrame) -> DataFrame:
    """Return the targets that have no adjacency row, with their inbound link count as ``mentions``."""
    targets = adjacency.select(F.explode("links").alias("node_id"))
    return (
        targets.groupBy("node_id")
        .agg(F.count("*").alias("mentions"))
        .join(adjacency, "node_id", "left_anti")
    )


def graph_from_lists(adjacency: DataFrame) -> Graph:
    """Build a graph from adjacency lists in which every target has its own row."""
    return Graph(
        adjacency.select("node_id"), explode_edges(adjacency).select("src", "dst")
    )


def graph_from_declarations(adjacency: DataFrame) -> Graph:
    """Build a graph from adjacency lists, adding targets that have no row as dangling nodes."""
    ids = adjacency.select(
        F.explode(F.array_prepend("links", F.col("node_id"))).alias("node_id")
    )
    return Graph(ids.distinct(), explode_edges(adjacency).select("src", "dst"))


def attach_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a sorted ``links`` array to each node, keeping duplicates. Dangling nodes get an empty array.

    The line-based formats need all of a node's links in one row. To limit skew, the links of hot
    keys are sorted in slices across many tasks and then concatenated.
    """
    edges = edges.select(F.col("src").alias("node_id"), "dst")
    sorted_targets = F.sort_array(F.collect_list("dst")).alias("links")
    hot_keys = estimate_hot_keys(edges, "node_id")
    adjacency = (
        edges.filter(~hot_keys.holds("node_id")).groupBy("node_id").agg(sorted_targets)
    )
    if hot_keys:
        salted = hot_keys.scatter(edges.filter(hot_keys.holds("node_id")), "node_id")
        slices = (
            sorted_slices(salted, ["node_id", "dst", SALT_COLUMN])
            .groupBy("node_id", SLICE_COLUMN)
            .agg(sorted_targets)
        )
        ordered = F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "links")))
        adjacency = adjacency.unionByName(
            slices.groupBy("node_id").agg(F.flatten(ordered["links"]).alias("links"))
        )
    return nodes.join(adjacency, "node_id", "left").withColumn(
        "links", F.coalesce("links", empty_links())
    )
