"""Graph size and degree statistics."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import Graph

SUMMARY_SCHEMA = (
    "num_nodes bigint, num_edges bigint, min_node string, min_out_degree bigint, "
    "max_node string, max_out_degree bigint, avg_out_degree double"
)


def out_degrees(graph: Graph) -> DataFrame:
    """Return ``(node_id, out_degree)`` for every node, including those with out-degree 0."""
    link_counts = graph.nodes.selectExpr("node_id", "0 AS links").union(
        graph.edges.selectExpr("src", "1")
    )
    return link_counts.groupBy("node_id").agg(F.sum("links").alias("out_degree"))


def list_degrees(adjacency_lists: DataFrame) -> DataFrame:
    """Compute :func:`out_degrees` from adjacency lists without a shuffle."""
    return adjacency_lists.select(
        "node_id", F.size("links").cast("long").alias("out_degree")
    )


def declared_degrees(adjacency_lists: DataFrame) -> DataFrame:
    """Compute :func:`out_degrees` from adjacency lists in one pass, including targets with no row of their own."""
    exploded_ids = F.posexplode(F.array_prepend("links", F.col("node_id"))).alias(
        "place", "node_id"
    )
    references = adjacency_lists.select(
        F.size("links").alias("size"), "node_id", "links"
    ).select("size", exploded_ids)
    return references.groupBy("node_id").agg(
        _sum_if(F.col("place") == 0, F.col("size")).alias("out_degree")
    )


def extreme_degree(degrees: DataFrame, stat: Literal["min", "max"]) -> DataFrame:
    """Return the minimum or maximum out-degree and the smallest node id with that degree."""
    return degree_summary(degrees).selectExpr(
        f"{stat}_node AS node_id", f"{stat}_out_degree AS out_degree"
    )


def degree_summary(degrees: DataFrame | GroupedData) -> DataFrame:
    """Return node and edge counts and the min, max and mean out-degree, as one row per graph or group.

    Ties are broken by smallest node id. For an empty graph, the counts and mean are 0 and the other columns are null.
    """
    degree = F.col("out_degree")
    return degrees.agg(
        F.count("*").alias("num_nodes"),
        zero_if_null(F.sum(degree)).alias("num_edges"),
        F.min(F.struct(degree, "node_id"))["node_id"].alias("min_node"),
        F.min(degree).alias("min_out_degree"),
        F.min(F.struct(-degree, "node_id"))["node_id"].alias("max_node"),
        F.max(degree).alias("max_out_degree"),
        zero_if_null(F.avg(degree)).alias("avg_out_degree"),
    )


def merge_degree_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial :func:`degree_summary` results into a summary of the whole graph."""
    num_nodes = zero_if_null(F.sum("num_nodes"))
    num_edges = zero_if_null(F.sum("num_edges"))
    return summaries.agg(
        num_nodes.alias("num_nodes"),
        num_edges.alias("num_edges"),
        F.min(F.struct("min_out_degree", "min_node"))["min_node"].alias("min_node"),
        F.min("min_out_degree").alias("min_out_degree"),
        F.min(F.struct(-F.col("max_out_degree"), "max_node"))["max_node"].alias(
            "max_node"
        ),
        F.max("max_out_degree").alias("max_out_degree"),
        zero_if_null(F.try_divide(num_edges, num_nodes)).alias("avg_out_degree"),
    )


def node_count(graph: Graph) -> DataFrame:
    return graph.nodes.agg(F.count("*").alias("num_nodes"))


def edge_count(graph: Graph) -> DataFrame:
    return graph.edges.agg(F.count("*").alias("num_edges"))


def min_out_degree(graph: Graph) -> DataFrame:
    """Return the minimum out-degree and the smallest node id with that degree."""
    return extreme_degree(out_degrees(graph), "min")


def max_out_degree(graph: Graph) -> DataFrame:
    """Return the maximum out-degree and the smallest node id with that degree."""
    return extreme_degree(out_degrees(graph), "max")


def avg_out_degree(graph: Graph) -> DataFrame:
    """Return the mean out-degree over all nodes, including those without links."""
    rows = graph.nodes.select(F.lit(True).alias("is_node")).union(
        graph.edges.select(F.lit(False))
    )
    mean = F.try_divide(F.count_if(~F.col("is_node")), F.count_if("is_node"))
    return rows.agg(zero_if_null(mean).alias("avg_out_degree"))


def degree_profile(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute degrees for all edge endpoints and ``nodes``, flagging dead ends, orphans and unlisted nodes."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    is_outgoing = F.col("outward")
    multiplicity = F.col("copies")
    profile = _group_by_node(
        pairs.withColumn("to_self", F.col("src") == F.col("dst")), nodes
    ).agg(
        _sum_if(is_outgoing, multiplicity).alias("out_degree"),
        _sum_if(~is_outgoing, multiplicity).alias("in_degree"),
        F.count_if(is_outgoing).alias("distinct_targets"),
        F.count_if(~is_outgoing).alias("distinct_sources"),
        _sum_if(is_outgoing & F.col("to_self"), multiplicity).alias("self_links"),
        F.bool_or(is_outgoing.isNull()).alias("listed"),
    )
    no_out_links = F.col("out_degree") == 0
    no_in_links = F.col("in_degree") == 0
    kind = (
        F.when(no_out_links & no_in_links, "isolated")
        .when(no_out_links, "dead_end")
        .when(no_in_links, "orphan")
    )
    return profile.select(
        *profile.columns[:-1], kind.otherwise("inner").alias("kind"), "listed"
    )


def degree_distribution(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return in-degree and out-degree histograms, with the node count and edge share at or above each degree."""
    degrees = _group_by_node(edges.select("src", "dst"), nodes).agg(
        F.count_if(~F.col("outward")).alias("in"), F.count_if("outward").alias("out")
    )
    histogram = degrees.unpivot([], ["in", "out"], "direction", "degree").groupBy(
        "direction", "degree"
    )
    # A graph with E edges has at most sqrt(2E) + 1 distinct degrees, which bounds the window partition size.
    direction_window = Window.partitionBy("direction")
    cumulative_window = direction_window.orderBy(F.desc("degree"))
    num_edges = F.sum(F.col("degree") * F.col("nodes"))
    return histogram.agg(F.count("*").alias("nodes")).withColumns(
        {
            "nodes_at_least": F.sum("nodes").over(cumulative_window),
            "edge_share_at_least": F.try_divide(
                num_edges.over(cumulative_window), num_edges.over(direction_window)
            ),
        }
    )


def _group_by_node(edges: DataFrame, nodes: DataFrame):
    """Group each edge under both endpoints with an ``outward`` flag, which is null for rows from ``nodes``."""
    endpoints = edges.selectExpr(
        "*", "stack(2, src, true, dst, false) AS (node_id, outward)"
    ).drop("src", "dst")
    return endpoints.unionByName(
        nodes.select("node_id"), allowMissingColumns=True
    ).groupBy("node_id")


def _sum_if(condition: Column, value: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, value)))
