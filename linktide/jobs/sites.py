"""Site-level reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linktide.operators import sites, sketches
from linktide.operators.within_sites import ranks_within_sites
from linktide.sources.crawl import CrawlData


def rank_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by running ten PageRank iterations on the cross-site link graph."""
    data = CrawlData(spark, data_dir)
    return sites.with_hosts(
        sites.rank_sites(data.links, data.nodes), data.table("crawl_sites")
    )


def rank_within_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages within each site by running PageRank to convergence on that site's subgraph."""
    data = CrawlData(spark, data_dir)
    return ranks_within_sites(data.links, data.nodes)


def site_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest snapshot's ranks by site: page count, total rank, rank share and top page."""
    data = CrawlData(spark, data_dir)
    return sites.with_hosts(
        sites.site_rank_totals(data.latest_ranks(), data.nodes),
        data.table("crawl_sites"),
    )


def site_link_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect link exchanges: reciprocally linked sites and the share of their outbound links involved."""
    data = CrawlData(spark, data_dir)
    return sites.link_exchanges(data.links, data.nodes)


def broken_link_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's broken link count (404 or 410) and the rank lost to them in the latest snapshot."""
    data = CrawlData(spark, data_dir)
    return sites.broken_link_loss(data.latest_state(), data.nodes)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize unfetched pages by their latest rank, with a crawl politeness limit of three per site."""
    data = CrawlData(spark, data_dir)
    return sites.crawl_frontier(data.latest_ranks(), data.nodes)


def approx_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct external pages and sites linking to each site, per month and overall."""
    data = CrawlData(spark, data_dir)
    return sketches.referrers(data.links, data.nodes)
