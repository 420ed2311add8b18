"""Co-citation analysis: find related nodes by counting the sources that link to both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.operators.graph import KeyedGraph, without_self_links
from linktide.plans.literals import literal_table
from linktide.plans.ordering import top_per_group, with_position
from linktide.plans.skew import estimate_hot_keys, salted_join, tiled_join
from linktide.plans.staging import materialize

MIN_SHARED_SOURCES = 3
RELATED_NODES = 5

DIRECTORY_LINKS = 100
MAX_DIRECTORIES = 1_000

_SETS_PER_RUN = 32


def cocited_nodes(
    links: DataFrame,
    min_shared: int = MIN_SHARED_SOURCES,
    k: int = RELATED_NODES,
    directory_links: int = DIRECTORY_LINKS,
) -> DataFrame:
    """Return each node's exact top ``k`` co-cited nodes as ``(node_id, position, related_id, shared_sources)``.

    The sources with the highest out-degree ("directories") would generate a quadratic number of target
    pairs, so their pairs are never enumerated. Instead, each target stores the set of directories that
    link to it. Pairs that share a regular source add the size of their sets' intersection, and pairs that
    share only directories are computed once per distinct set. ``directory_links`` affects only performance.
    """
    graph = without_self_links(links).keyed()
    eligible_targets = (
        graph.links.groupBy("dst").count().filter(F.col("count") >= min_shared)
    )
    hot_keys = graph.hubs("dst")
    edges = materialize(
        salted_join(
            graph.links.select("src", "dst"),
            eligible_targets,
            "dst",
            "left_semi",
            hot_keys,
        )
    )

    directories = _top_sources_by_degree(edges, directory_links)
    memberships = edges.join(F.broadcast(directories), "src").groupBy("dst")
    memberships = materialize(
        memberships.agg(F.sort_array(F.collect_list("directory")).alias("listed_in"))
    )
    regular_edges = edges.join(F.broadcast(directories), "src", "left_anti")
    regular_edges = materialize(
        salted_join(regular_edges, memberships, "dst", "left", hot_keys).select(
            "src", "dst", "listed_in"
        )
    )

    regular_pairs = materialize(_pairs_from_regular_sources(regular_edges, min_shared))
    candidates = salted_join(
        regular_pairs,
        graph.nodes.selectExpr("id AS other", "node_id AS related_id"),
        "other",
    )
    candidates = candidates.drop("other").unionByName(
        _top_related_via_directories(graph, memberships, min_shared, k)
    )
    # If both methods find a pair, take the max: only the regular-source row has the full count.
    related = candidates.groupBy("id", "related_id").agg(
        F.max("shared").alias("shared_sources")
    )
    top_related = top_per_group(
        related, ["id"], [F.desc("shared_sources"), "related_id"], k
    )
    return graph.named(top_related).select(
        "node_id", "position", "related_id", "shared_sources"
    )


def _top_sources_by_degree(edges: DataFrame, min_links: int) -> DataFrame:
    """Return up to :data:`MAX_DIRECTORIES` sources with at least ``min_links`` links, indexed by descending degree."""
    high_degree_sources = (
        edges.groupBy("src").count().filter(F.col("count") >= min_links)
    )
    top_sources = high_degree_sources.orderBy(F.desc("count"), "src").take(
        MAX_DIRECTORIES
    )
    rows = [(row["src"], index) for index, row in enumerate(top_sources)]
    return literal_table(edges.sparkSession, rows, "src bigint, directory int")


def _shared_directories() -> Column:
    return F.array_intersect("listed_in", "other_listed_in")


def _pairs_from_regular_sources(edges: DataFrame, min_shared: int) -> DataFrame:
    """Return ``(id, other, shared)`` in both directions for related pairs that share a non-directory source."""
    joined = tiled_join(
        edges.toDF("src", "id", "listed_in"),
        edges.toDF("src", "other", "other_listed_in"),
        "src",
    )
    directory_count = F.coalesce(F.array_size(_shared_directories()), F.lit(0))
    pairs = (
        joined.filter("id < other")
        .groupBy("id", "other")
        .agg((F.count("*") + F.max(directory_count)).alias("shared"))
    )
    related = pairs.filter(F.col("shared") >= min_shared)
    return related.selectExpr("stack(2, id, other, other, id) AS (id, other)", "shared")


def _top_related_via_directories(
    graph: KeyedGraph, memberships: DataFrame, min_shared: int, k: int
) -> DataFrame:
    """Return ``(id, related_id, shared)`` for each node's top ``k`` matches, counting only directory sources.

    Nodes with the same directory set differ only by id, so the first ``k + 1`` represent the whole
    group. Each set is first compared with its neighbours in sort order to get a lower bound, ``floor``,
    on the overlap of its best matches. Two sets with that much overlap must share a directory outside
    the ``floor - 1`` highest-degree ones of each, so those are excluded from the join (prefix filtering).
    """
    members = memberships.filter(F.size("listed_in") >= min_shared).withColumnRenamed(
        "dst", "id"
    )
    members = materialize(members.join(graph.nodes, "id"))
    representatives = top_per_group(members, ["listed_in"], ["node_id"], k + 1)
    sets = with_position(
        representatives.groupBy("listed_in").agg(
            F.collect_list("node_id").alias("first_ids")
        ),
        ["listed_in"],
    )

    buckets = sets.select(
        F.expr(f"position DIV {_SETS_PER_RUN}").alias("run"), "listed_in", "first_ids"
    )
    bucket_pairs = buckets.drop("first_ids").join(
        buckets.withColumnRenamed("listed_in", "other_listed_in"), "run"
    )
    lower_bounds = (
        _top_matches_per_set(bucket_pairs, k + 1)
        .filter(F.col("position") == k + 1)
        .selectExpr("listed_in", "shared AS floor")
    )
    sets = sets.join(lower_bounds, "listed_in", "left").withColumn(
        "floor", F.greatest("floor", F.lit(min_shared))
    )
    entries = materialize(sets).select(
        "*", F.posexplode("listed_in").alias("wider", "directory")
    )

    probes = entries.filter("wider + 1 >= floor").select(
        "listed_in", F.struct("directory", "floor").alias("key")
    )
    probe_keys = materialize(probes.select("key.*").distinct())
    candidates = salted_join(entries.drop("floor"), probe_keys, "directory").filter(
        "wider + 1 >= floor"
    )
    candidates = candidates.select(
        F.struct("directory", "floor").alias("key"), "listed_in", "first_ids"
    )
    matches = tiled_join(
        probes,
        materialize(candidates).withColumnRenamed("listed_in", "other_listed_in"),
        "key",
    )
    overlap = _shared_directories()
    matches = matches.filter(
        (F.size(overlap) >= F.col("key.floor"))
        & (F.array_max(overlap) == F.col("key.directory"))
    )

    hot_keys = estimate_hot_keys(members, "listed_in", rows=graph.node_count)
    related = salted_join(
        members, _top_matches_per_set(matches, k + 1), "listed_in", hot=hot_keys
    )
    return related.filter("related_id <> node_id").select("id", "related_id", "shared")


def _top_matches_per_set(matches: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` nodes by overlap for each set, applying the limit per task before the shuffle."""
    overlaps = matches.withColumn("shared", F.size(_shared_directories()))
    candidates = overlaps.select(
        "listed_in", "shared", F.explode("first_ids").alias("related_id")
    )
    return top_per_group(
        candidates, ["listed_in"], [F.desc("shared"), "related_id"], limit
    )
