"""Links and ranks seen by site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import zero_if_null
from linktide.operators.graph import KeyedGraph, has_both_endpoints
from linktide.operators.surfer import FIXED_STEPS, Score, run_from_uniform_ranks
from linktide.plans.ordering import top_per_group, with_position
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage

GONE_STATUSES = (404, 410)
FETCHES_PER_SITE = 3


def node_sites(nodes: DataFrame) -> DataFrame:
    """``(node_id, site_id)`` for the nodes that have a site."""
    return nodes.select("node_id", "site_id").dropna()


def links_with_sites(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The link rows whose ends both have a site, with ``src_site`` and ``dst_site``."""
    sited = links = links.filter(has_both_endpoints())
    for end in ("src", "dst"):
        sited = salted_join(
            sited,
            node_sites(nodes).toDF(end, f"{end}_site"),
            end,
            hot=estimate_hot_keys(links, end),
        )
    return sited


def site_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: how many links lead from each site to each other site."""
    crossing = links_with_sites(links.select("src", "dst"), nodes).filter(
        "src_site <> dst_site"
    )
    return crossing.groupBy("src_site", "dst_site").count().toDF("src", "dst", "weight")


def rank_sites(
    links: DataFrame, nodes: DataFrame, steps: int = FIXED_STEPS
) -> DataFrame:
    """Rank the sites by the links between them: ``(site_id, in_links, out_links, rank)``."""
    sites = stage(node_sites(nodes).select(F.col("site_id").alias("id")).distinct())
    between = stage(site_links(links, nodes))
    graph = KeyedGraph(sites.rows, between.rows, sites.count, between.count)
    ranks = run_from_uniform_ranks(graph, [Score("rank", graph.even_share)], steps)
    ends = graph.links.selectExpr(
        "stack(2, dst, weight, 0L, src, 0L, weight) AS (id, in_links, out_links)"
    )
    degrees = ends.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in ("in_links", "out_links"))
    )
    return (
        ranks.join(degrees, "id", "left")
        .fillna(0)
        .selectExpr("id AS site_id", "in_links", "out_links", "rank")
    )


def with_hosts(report: DataFrame, sites: DataFrame) -> DataFrame:
    """Put each site's ``host``, null if unknown, after the ``site_id`` of a per-site report."""
    return report.join(sites, "site_id", "left").select(
        "site_id", "host", *report.drop("site_id").columns
    )


def link_exchanges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs of sites that link to each other, and the share of their outward links that this makes up."""
    between = stage(site_links(links, nodes))
    upward = F.col("src") < F.col("dst")
    pairs = between.rows.groupBy(
        F.least("src", "dst").alias("site_a"), F.greatest("src", "dst").alias("site_b")
    )
    pairs = pairs.agg(
        F.sum(F.when(upward, F.col("weight"))).alias("links_ab"),
        F.sum(F.when(~upward, F.col("weight"))).alias("links_ba"),
    ).dropna()
    outward = between.rows.groupBy("src").agg(F.sum("weight"))
    portals = estimate_hot_keys(between.rows, "src", rows=between.count)
    for side in "ab":
        pairs = salted_join(
            pairs,
            outward.toDF(f"site_{side}", f"outward_{side}"),
            f"site_{side}",
            hot=portals,
        )
    share = "(links_ab + links_ba) / (outward_a + outward_b) AS exchange_share"
    return pairs.selectExpr("site_a", "site_b", "links_ab", "links_ba", share)


def site_rank_totals(ranks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each site's number of ranked nodes, total rank, ``share`` of all rank, and best node."""
    totals = ranks.join(node_sites(nodes), "node_id", "left").groupBy("site_id")
    totals = totals.agg(
        F.count("*").alias("ranked_nodes"),
        F.sum("rank").alias("total_rank"),
        F.min(F.struct(-F.col("rank"), "node_id"))["node_id"].alias("best_node"),
        F.max("rank").alias("best_rank"),
    )
    totals = stage(totals, all_rank=F.sum("total_rank"))
    share = F.try_divide("total_rank", F.lit(totals.metrics["all_rank"] or 0.0)).alias(
        "share"
    )
    sites = totals.rows.dropna(subset="site_id")
    return sites.select(
        "site_id", "ranked_nodes", "total_rank", share, "best_node", "best_rank"
    )


def broken_link_loss(state: DataFrame, nodes: DataFrame) -> DataFrame:
    """How many of each site's links lead to pages that are gone, and how much rank they carry."""
    sources = materialize(
        state.filter(F.size("links") > 0).join(node_sites(nodes), "node_id")
    )
    links = sources.selectExpr("site_id", "rank / size(links) AS carried", "links")
    links = links.select("site_id", "carried", F.explode("links").alias("node_id"))
    targets = links.groupBy("site_id", "node_id").agg(
        F.count("*").alias("links"), F.sum("carried").alias("carried")
    )
    gone = nodes.filter(F.col("http_status").isin(*GONE_STATUSES)).select(
        "node_id", F.lit(True).alias("gone")
    )
    return (
        salted_join(
            targets, gone, "node_id", "left", estimate_hot_keys(links, "node_id")
        )
        .groupBy("site_id")
        .agg(
            F.sum("links").alias("total_links"),
            zero_if_null(F.sum(F.when(F.col("gone"), F.col("links")))).alias(
                "broken_links"
            ),
            F.count("gone").alias("broken_targets"),
            zero_if_null(F.sum(F.when(F.col("gone"), F.col("carried")))).alias(
                "lost_rank"
            ),
        )
    )


def crawl_frontier(
    ranks: DataFrame, nodes: DataFrame, per_site: int = FETCHES_PER_SITE
) -> DataFrame:
    """The unfetched pages to fetch next, best-ranked first, at most ``per_site`` of each site."""
    unfetched = nodes.filter("http_status IS NULL AND site_id IS NOT NULL").select(
        "node_id", "site_id", "url"
    )
    order = [F.desc("rank"), "node_id"]
    chosen = top_per_group(
        unfetched.join(ranks, "node_id"), ["site_id"], order, per_site
    ).drop("position")
    return with_position(chosen, order)
