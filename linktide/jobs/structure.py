"""Jobs that analyse and clean the structure of the table graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.functions.text import join_links, token_at, tokens
from linktide.jobs import prepare_output_folder
from linktide.operators import (
    cocitation,
    communities,
    comparison,
    components,
    degrees,
    paths,
    sketches,
)
from linktide.operators.betweenness import betweenness
from linktide.operators.cores import core_numbers
from linktide.operators.graph import Graph, has_both_endpoints
from linktide.operators.lists import attach_links
from linktide.operators.mirrors import mirror_pairs
from linktide.operators.triangles import triangle_counts
from linktide.plans.staging import materialize
from linktide.sources.adjacency import write_adjacency
from linktide.sources.crawl import CrawlData
from linktide.sources.dictionary import NodeDictionary
from linktide.sources.ids import quarantine_invalid_ids
from linktide.sources.lines import read_lines


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's in-degree, out-degree and distinct neighbour counts for crawl diagnostics.

    ``kind`` is isolated, dead_end, orphan or inner. ``listed`` is true if the node is in the node table.
    """
    data = CrawlData(spark, data_dir)
    return degrees.degree_profile(data.graph().edges, data.nodes)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build in-degree and out-degree histograms, with cumulative totals in descending degree order."""
    data = CrawlData(spark, data_dir)
    return degrees.degree_distribution(data.graph().edges, data.nodes)


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nodes and link targets of the text graph (old) with those of the table graph (new)."""
    data = CrawlData(spark, data_dir)
    return comparison.crawl_diff(data.text_graph(), data.graph())


def export_adjacency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the crawl tables as adjacency text that the text ranking job can read in strict mode.

    Writes ``adjacency`` and returns its lines. Rows with IDs invalid in the text format are written to
    ``quarantine``.
    """
    output = prepare_output_folder(
        spark, output_dir, "export_adjacency", "quarantine", "adjacency"
    )
    data = CrawlData(spark, data_dir)
    graph = Graph.from_tables(
        quarantine_invalid_ids(
            data.links, ["src", "dst"], f"{output}/quarantine/links"
        ),
        quarantine_invalid_ids(data.nodes, ["node_id"], f"{output}/quarantine/nodes"),
    )
    write_adjacency(attach_links(graph.edges, graph.nodes), f"{output}/adjacency")
    lines = read_lines(spark, f"{output}/adjacency")
    return lines.select(
        token_at(F.col("line"), 0).alias("node_id"), F.ltrim("line").alias("line")
    )


def renumber_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stable, contiguous integer IDs to nodes, for tools that cannot use string IDs.

    Extends the stored ``dictionary`` with the IDs in the adjacency lines, then with the table graph's
    nodes. Writes that graph's deduplicated ``edges`` with integer IDs and returns them with both ID types.
    """
    output = prepare_output_folder(spark, output_dir, "renumber_graph", "edges")
    data = CrawlData(spark, data_dir)
    graph = data.graph()
    dictionary = NodeDictionary(spark, f"{output}/dictionary")
    dictionary.load(
        data.table("adjacency_lines").select(
            F.explode(tokens(F.col("line"))).alias("node_id")
        )
    )
    dictionary.load(graph.nodes)
    edges = materialize(dictionary.numbered_edges(graph.edges))
    edges.drop("src", "dst").write.parquet(f"{output}/edges")
    return edges


def sample_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample a subgraph for test runs, following up to five links per node to depth four from the topic seeds.

    Writes it as ``adjacency`` text in which every target has its own line, and returns each node's depth
    and links.
    """
    data = CrawlData(spark, data_dir)
    sample = paths.sample_graph(data.links, data.table("topic_picks"))
    write_adjacency(
        sample,
        f"{prepare_output_folder(spark, output_dir, 'sample_graph', 'adjacency')}/adjacency",
    )
    return sample.withColumn("links", join_links("links"))


def resolve_redirects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve redirect chains so that the final target receives the rank from their inbound links.

    Writes the resolved links to ``edges`` and links into redirect loops to ``quarantine``. Returns one
    row per redirecting node, with its inbound link count.
    """
    output = prepare_output_folder(
        spark, output_dir, "resolve_redirects", "edges", "quarantine"
    )
    data = CrawlData(spark, data_dir)
    edges = data.links.filter(has_both_endpoints())
    redirects = paths.resolve_redirects(data.nodes)
    resolved_edges = paths.apply_redirects(edges, redirects)
    resolved_edges.filter("NOT looping").drop("looping").write.parquet(
        f"{output}/edges"
    )
    rejected_edges = (
        resolved_edges.filter("looping")
        .drop("looping")
        .withColumn("reason", F.lit("looping_target"))
    )
    rejected_edges.write.parquet(f"{output}/quarantine")
    in_degrees = edges.groupBy(F.col("dst").alias("node_id")).agg(
        F.count("*").alias("in_links")
    )
    return redirects.join(in_degrees, "node_id", "left").fillna(0, "in_links")


def prune_dead_ends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively remove dangling nodes to prevent rank leakage, keeping only nodes that can reach a cycle.

    Writes the remaining ``nodes`` and ``edges``. Returns every node with the pass that removed it, if any.
    """
    output = prepare_output_folder(
        spark, output_dir, "prune_dead_ends", "nodes", "edges"
    )
    graph = CrawlData(spark, data_dir).graph()
    pruning_result = paths.prune_dead_ends(graph)
    pruned_graph = paths.build_pruned_graph(graph, pruning_result)
    pruned_graph.nodes.write.parquet(f"{output}/nodes")
    pruned_graph.edges.write.parquet(f"{output}/edges")
    return pruning_result


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click distance from the nearest topic seed, or null if it is unreachable."""
    data = CrawlData(spark, data_dir)
    return paths.link_depth(data.graph(), data.table("topic_picks"))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the weakly connected components and count the nodes and links in each."""
    return components.weak_components(CrawlData(spark, data_dir).graph())


def bow_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node a strongly connected component and a bow-tie region: core, in, out, tendril or island."""
    return components.bow_tie(CrawlData(spark, data_dir).graph())


def rank_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rank sinks (cyclic components with no outbound links), with their sizes and inbound link counts."""
    return components.rank_traps(Graph.from_tables(CrawlData(spark, data_dir).links))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the link graph. Dense communities spanning several sites are candidate link rings."""
    data = CrawlData(spark, data_dir)
    return communities.link_communities(data.graph(), data.nodes)


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked node's triangle count and clustering coefficient; link farms score unusually high."""
    return triangle_counts(CrawlData(spark, data_dir).links)


def link_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked node's k-core number, which is high in dense subgraphs and low for hubs outside them."""
    return core_numbers(CrawlData(spark, data_dir).links)


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's betweenness centrality; nodes that bridge regions of the graph score highest."""
    return betweenness(CrawlData(spark, data_dir).links)


def cocited_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related pages per node, each co-cited with it by at least three sources."""
    return cocitation.cocited_nodes(CrawlData(spark, data_dir).links)


def approx_mirror_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mirror pairs, whose links count twice: pages with 5+ targets and target Jaccard similarity >= 0.8."""
    return mirror_pairs(CrawlData(spark, data_dir).links)


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many nodes reach each node within two, three and four hops; link farm counts plateau early."""
    return sketches.supporters(CrawlData(spark, data_dir).links)
