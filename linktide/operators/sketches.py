"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.time import utc_month
from linktide.operators.graph import without_self_links
from linktide.operators.sites import links_with_sites
from linktide.plans.loop import LinkLoop

# 2^10 and 2^12 HyperLogLog registers give standard errors of about 3.3% and 1.6%.
SUPPORTER_SKETCH_BITS = 10
REFERRER_SKETCH_BITS = 12

SUPPORTER_DISTANCES = (2, 3, 4)
TIER_PER_MILLE = (250, 500, 750, 900, 990, 999)
QUANTILE_ACCURACY = 10_000


def supporters(
    links: DataFrame,
    distances: Sequence[int] = SUPPORTER_DISTANCES,
    sketch_bits: int = SUPPORTER_SKETCH_BITS,
) -> DataFrame:
    """Estimate how many other nodes can reach each node in at most k hops, as ``within_<k>``.

    Each node keeps a HyperLogLog sketch of the nodes that can reach it, and each pass merges in the
    sketches of its in-neighbours (Boldi et al., 2011).
    """
    graph = without_self_links(links).keyed()
    initial_sketches = graph.nodes.groupBy("id").agg(
        F.hll_sketch_agg("id", sketch_bits).alias("behind")
    )
    merged_sketch = F.coalesce(F.hll_union("behind", "arrived"), "behind")
    with LinkLoop(
        graph.links.select("src", "dst"), graph.size, row_bytes=(1 << sketch_bits) // 2
    ) as loop:
        state = loop.commit(
            initial_sketches.withColumn("within_0", F.lit(0).cast("long"))
        ).rows
        for distance in range(1, max(distances) + 1):
            state = loop.deliver(
                state, state, arrived=F.hll_union_agg("behind")
            ).withColumn("behind", merged_sketch)
            estimate = F.greatest(
                F.hll_sketch_estimate("behind") - 1, f"within_{distance - 1}"
            )
            state = loop.commit(
                state.withColumn(f"within_{distance}", estimate).drop("arrived")
            ).rows
    return graph.named(
        state.select("id", *(f"within_{distance}" for distance in distances))
    )


def referrers(
    links: DataFrame, nodes: DataFrame, sketch_bits: int = REFERRER_SKETCH_BITS
) -> DataFrame:
    """Estimate the distinct external nodes and sites linking to each site, per ``YYYY-MM`` period and for ``all``."""
    month = F.date_format(utc_month("seen_at"), "yyyy-MM").alias("month")
    cross_site = links_with_sites(links.select("src", "dst", month), nodes).filter(
        "src_site <> dst_site"
    )
    monthly = cross_site.groupBy(F.col("dst_site").alias("site_id"), "month").agg(
        # Hash the id first: the sketch skips empty strings, but an empty string is a valid node id.
        F.hll_sketch_agg(F.xxhash64("src"), sketch_bits).alias("nodes"),
        F.hll_sketch_agg("src_site", sketch_bits).alias("sites"),
    )
    periods = monthly.withColumn(
        "period", F.explode(F.array("month", F.lit("all")))
    ).dropna(subset="period")
    return periods.groupBy("site_id", "period").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(f"referring_{kind}")
            for kind in ("nodes", "sites")
        )
    )


def rank_quantiles(
    ranks: DataFrame,
    per_mille: Sequence[int] = TIER_PER_MILLE,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return rank quantiles as ``(step, per_mille, nodes, rank)``, accurate to ``nodes / accuracy`` positions."""
    thresholds = F.percentile_approx(
        "rank", [quantile / 1000 for quantile in per_mille], accuracy
    )
    summary = ranks.groupBy("step").agg(
        F.count("*").alias("nodes"), thresholds.alias("thresholds")
    )
    tiers = summary.select(
        "step", "nodes", F.posexplode("thresholds").alias("index", "rank")
    )
    return tiers.select(
        "step",
        F.lit(list(per_mille))[F.col("index")].alias("per_mille"),
        "nodes",
        "rank",
    )
