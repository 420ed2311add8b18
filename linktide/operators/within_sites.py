"""Ranking each site's pages by its internal links alone: millions of graphs of very different size."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linktide.operators.graph import Graph
from linktide.operators.sites import node_sites, links_with_sites
from linktide.operators.surfer import (
    DAMPING,
    INITIAL_RANK,
    TOLERANCE,
    Score,
    damped_step,
    require_positive,
    with_out_weights,
)
from linktide.plans.loop import LinkLoop, partition_count
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage

# A site with up to this many pages and links is solved inside one task.
SMALL_SITE_ROWS = 250_000

_ROW_BYTES = 200
_BUCKETS_PER_PARTITION = 4
_RESULT_SCHEMA = "node_id string, site_id bigint, rank double, iterations bigint"


def ranks_within_sites(
    links: DataFrame,
    nodes: DataFrame,
    tol: float = TOLERANCE,
    damping: float = DAMPING,
    small_site_rows: int = SMALL_SITE_ROWS,
) -> DataFrame:
    """``(node_id, site_id, rank, iterations)``; each site stops once none of its ranks moves by ``tol``.

    Small sites are shuffled once and then iterate inside their tasks. The few large ones iterate
    across the cluster. Both ways give the same result.
    """
    require_positive("tol", tol)
    score = Score("rank", 1.0 / F.col("pages"), damping)
    pages = node_sites(nodes)
    inner = links_with_sites(links.select("src", "dst"), nodes).filter(
        "src_site = dst_site"
    )
    inner = materialize(
        inner.groupBy("src", "dst", "src_site")
        .count()
        .toDF("src", "dst", "site_id", "copies")
    )
    rows = pages.selectExpr("site_id", "true AS is_page").union(
        inner.selectExpr("site_id", "false")
    )
    is_large = F.col("rows") > small_site_rows
    sizes = rows.groupBy("site_id").agg(
        F.count("*").alias("rows"), F.count_if("is_page").alias("pages")
    )
    sizes = stage(sizes, total=F.sum("rows"), large=F.count_if(is_large))
    buckets = _BUCKETS_PER_PARTITION * partition_count(
        nodes.sparkSession, sizes.metrics["total"] or 0, _ROW_BYTES
    )
    if not sizes.metrics["large"]:
        return _rank_small_sites(pages, inner, buckets, tol, damping)

    large = materialize(sizes.rows.filter(is_large).select("site_id", "pages"))
    pages, inner = (
        materialize(salted_join(frame, large, "site_id", "left"))
        for frame in (pages, inner)
    )
    small = F.col("pages").isNull()
    in_tasks = _rank_small_sites(
        pages.filter(small), inner.filter(small), buckets, tol, damping
    )
    return in_tasks.unionByName(
        _rank_large_sites(Graph(pages.filter(~small), inner.filter(~small)), score, tol)
    )


def _rank_small_sites(
    pages: DataFrame, links: DataFrame, buckets: int, tol: float, damping: float
) -> DataFrame:
    # Defined here so that it travels to the workers by value, and they need not have the package.
    def solve(pages: pa.Table, links: pa.Table) -> pa.Table:
        names = pages["node_id"].combine_chunks()
        src, dst = (pc.index_in(links[end], names).to_numpy() for end in ("src", "dst"))
        copies = links["copies"].to_numpy()
        _, site, sizes = np.unique(
            pages["site_id"].to_numpy(), return_inverse=True, return_counts=True
        )
        out_degree = np.bincount(src, copies, len(names))
        rank = np.full(len(names), INITIAL_RANK)
        iterations = np.zeros(len(sizes), dtype=np.int64)
        running = np.ones(len(sizes), dtype=bool)
        while running.any():
            live = running[site[src]]
            src = src[live]
            dst = dst[live]
            copies = copies[live]
            mass = np.bincount(dst, rank[src] * copies / out_degree[src], len(names))
            stepped = np.where(
                running[site], (1 - damping) / sizes[site] + damping * mass, rank
            )
            iterations += running
            running = np.bincount(site, np.abs(stepped - rank) >= tol) > 0
            rank = stepped
        return pa.table(
            {
                "node_id": names,
                "site_id": pages["site_id"],
                "rank": rank,
                "iterations": iterations[site],
            }
        )

    def by_bucket(frame: DataFrame) -> GroupedData:
        return frame.withColumn(
            "bucket", F.pmod(F.xxhash64("site_id"), F.lit(buckets))
        ).groupBy("bucket")

    return (
        by_bucket(pages).cogroup(by_bucket(links)).applyInArrow(solve, _RESULT_SCHEMA)
    )


def _rank_large_sites(graph: Graph, score: Score, tol: float) -> DataFrame:
    """Step all sites together; a site that has settled is written out and leaves the state."""
    keyed = graph.keyed(weight=F.sum("copies"))
    large = estimate_hot_keys(keyed.nodes, "site_id", rows=keyed.node_count)
    results = []
    with LinkLoop(keyed.links, keyed.size) as loop:
        start = loop.align(
            keyed.nodes.drop("node_id").withColumn("rank", F.lit(INITIAL_RANK))
        )
        state = loop.commit(with_out_weights(keyed, start, [score]))
        for iteration in count(1):
            previous = state.rows.drop("previous").withColumnRenamed("rank", "previous")
            state = loop.commit(damped_step(loop, previous, state.rows, [score]))
            moves = state.rows.groupBy("site_id").agg(
                F.max(F.abs(F.col("rank") - F.col("previous"))).alias("move")
            )
            settled = stage(moves.filter(F.col("move") < tol).select("site_id"))
            if not settled.count:
                continue
            final = salted_join(state.rows, settled.rows, "site_id", "left_semi", large)
            results.append(
                materialize(
                    final.select(
                        "id", "rank", F.lit(iteration).cast("long").alias("iterations")
                    )
                )
            )
            state = loop.commit(
                loop.align(
                    salted_join(state.rows, settled.rows, "site_id", "left_anti", large)
                )
            )
            if not state.count:
                return keyed.named(reduce(DataFrame.union, results)).drop("pages")
