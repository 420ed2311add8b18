"""HITS hub and authority scores (Kleinberg, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.operators.graph import Graph
from linktide.operators.surfer import FIXED_STEPS, require_positive
from linktide.plans.loop import LinkLoop


def hubs_and_authorities(graph: Graph, steps: int = FIXED_STEPS) -> DataFrame:
    """Run HITS and return ``(node_id, hub, authority)``, with each score normalized to sum to 1."""
    require_positive("steps", steps)
    keyed = graph.keyed()
    hubs = keyed.nodes.select("id", F.lit(1.0).alias("score"))
    with LinkLoop(keyed.links, keyed.size) as forward, LinkLoop(
        keyed.reversed().links, keyed.size
    ) as backward:
        for _ in range(steps):
            authorities = _sum_and_normalize(forward, hubs)
            hubs = _sum_and_normalize(backward, authorities)
    scores = keyed.nodes.join(hubs.toDF("id", "hub"), "id", "left")
    scores = scores.join(authorities.toDF("id", "authority"), "id", "left")
    return scores.select("node_id", "hub", "authority").fillna(0.0)


def _sum_and_normalize(loop: LinkLoop, scores: DataFrame) -> DataFrame:
    sums = (
        loop.send(scores)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.expr("sum(score * weight) AS score"))
    )
    committed = loop.commit(sums, total=F.sum("score"))
    return committed.rows.withColumn(
        "score", F.col("score") / (committed.metrics["total"] or 1.0)
    )
