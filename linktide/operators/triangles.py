"""Triangle counts and local clustering coefficients, used as link farm signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import Graph, edge_endpoints
from linktide.operators.labelling import with_endpoint_labels
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize


def triangle_counts(links: DataFrame) -> DataFrame:
    """Return ``(node_id, neighbours, triangles, clustering)``, ignoring direction, duplicates and self-links.

    Each edge is oriented from its lower-degree endpoint to its higher-degree one. This bounds every
    adjacency list at sqrt(2E) entries and keeps those of hubs shortest. Each triangle is found
    exactly once, in the intersection of two lists.
    """
    undirected = links.filter("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    graph = Graph.from_tables(undirected).keyed()
    degrees = materialize(
        edge_endpoints(graph.links, "id")
        .groupBy("id")
        .agg(F.count("*").alias("neighbours"))
    )
    src_is_lower = F.expr(
        "src_label < dst_label OR (src_label = dst_label AND src < dst)"
    )
    oriented = with_endpoint_labels(graph.links, degrees, graph.link_count).select(
        F.when(src_is_lower, F.col("src")).otherwise(F.col("dst")).alias("low"),
        F.when(src_is_lower, F.col("dst")).otherwise(F.col("src")).alias("high"),
    )
    adjacency = materialize(
        oriented.groupBy("low").agg(F.collect_list("high").alias("above_low"))
    )

    candidates = adjacency.filter(F.size("above_low") > 1).withColumn(
        "middle", F.explode("above_low")
    )
    hot_keys = estimate_hot_keys(candidates, "middle", rows=graph.link_count)
    triangles = salted_join(
        candidates, adjacency.toDF("middle", "above_middle"), "middle", hot=hot_keys
    ).select(
        "low",
        "middle",
        F.explode(F.array_intersect("above_low", "above_middle")).alias("high"),
    )
    counts = (
        triangles.select(F.explode(F.array("low", "middle", "high")).alias("id"))
        .groupBy("id")
        .count()
    )

    degree = F.col("neighbours").cast("double")
    return graph.named(degrees.join(counts, "id", "left")).select(
        "node_id",
        "neighbours",
        zero_if_null("count").alias("triangles"),
        zero_if_null(F.try_divide("count", degree * (degree - 1) / 2)).alias(
            "clustering"
        ),
    )
