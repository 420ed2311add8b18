"""Full and top-k orderings of nodes by rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import ranking_order
from linktide.plans.ordering import top_per_group, with_position

TOP_NODES = 10


def ranking(ranks: DataFrame) -> DataFrame:
    """Return all nodes as ``(node_id, rank, position)``, with the highest rank at position 1."""
    return with_position(ranks.select("node_id", "rank"), ranking_order())


def top_k(ranks: DataFrame, k: int = TOP_NODES) -> DataFrame:
    """Return the top ``k`` nodes as ``(position, node_id, rank)``, without a global sort."""
    top_nodes = ranks.select("node_id", "rank").orderBy(*ranking_order()).limit(k)
    entries = F.sort_array(
        F.collect_list(F.struct(-F.col("rank").cast("float"), "node_id", "rank"))
    )
    numbered = top_nodes.agg(entries.alias("entries")).select(
        F.posexplode("entries").alias("index", "entry")
    )
    return numbered.select(
        (F.col("index").cast("long") + 1).alias("position"),
        "entry.node_id",
        "entry.rank",
    )


def top_k_by_step(ranks: DataFrame, k: int = TOP_NODES) -> DataFrame:
    """Return the top ``k`` nodes of each snapshot as ``(step, position, node_id, rank)``."""
    return top_per_group(ranks, ["step"], ranking_order(), k).select(
        "step", "position", "node_id", "rank"
    )
