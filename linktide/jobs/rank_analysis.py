"""Jobs that analyze and compare ranks in completed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linktide.operators import comparison, lists, rank, sketches
from linktide.operators import ranking as order
from linktide.sources.crawl import CrawlData


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's rank contribution in the latest snapshot, before damping."""
    return lists.list_contributions(CrawlData(spark, data_dir).latest_state())


def inbound_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inbound link count and rank mass per target in the latest snapshot, before damping."""
    return rank.inbound_mass(contributions(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's top three rank contributors and their shares of its inbound rank."""
    return comparison.top_contributors(CrawlData(spark, data_dir).latest_state())


def ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a ranking position to every node in the latest completed snapshot."""
    return order.ranking(CrawlData(spark, data_dir).latest_ranks())


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten nodes for each completed iteration."""
    return order.top_k_by_step(CrawlData(spark, data_dir).ranks())


def rank_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks between the last two snapshots to find nodes that have not converged.

    A rank missing from either snapshot is treated as 0.
    """
    data = CrawlData(spark, data_dir)
    return comparison.rank_diff(
        data.ranks(data.finished_steps[-2:-1]), data.latest_ranks()
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each node's ranking position between the last two snapshots.

    Positions matter more to consumers than raw rank values. Tied ranks share a position.
    Nodes present in only one snapshot are excluded.
    """
    data = CrawlData(spark, data_dir)
    steps = data.finished_steps[-2:]
    return comparison.rank_movers(data.ranks(steps), steps)


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ranking stability between consecutive snapshots, for use as a stopping criterion.

    Returns the Spearman correlation over their common nodes and their top-100 overlap.
    """
    data = CrawlData(spark, data_dir)
    return comparison.ranking_agreement(data.ranks(), data.finished_steps)


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's Gini coefficient and the rank shares of its top 1% and 10% of nodes."""
    return comparison.rank_concentration(CrawlData(spark, data_dir).ranks())


def rank_mass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total rank mass between iterations, accounting for mass lost at dangling nodes.

    Returns the expected and actual totals. A mismatch indicates a corrupt snapshot.
    """
    data = CrawlData(spark, data_dir)
    return comparison.mass_audit(data.state(), data.finished_steps)


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles (p25 to p99.9) as rank tier thresholds, without sorting."""
    return sketches.rank_quantiles(CrawlData(spark, data_dir).ranks())
