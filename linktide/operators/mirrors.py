"""Mirror detection: find nodes with near-duplicate target sets, which inflate the rank of those targets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.operators.graph import without_self_links
from linktide.plans.ordering import with_skewed_position
from linktide.plans.skew import HotKeys, estimate_hot_keys, salted_join, tiled_join
from linktide.plans.staging import materialize

MIN_TARGETS = 5
MIN_SIMILARITY = Fraction(4, 5)

_FINGERPRINT_COLUMNS = ["size", "digest_1", "digest_2"]


def mirror_pairs(
    links: DataFrame,
    min_targets: int = MIN_TARGETS,
    min_similarity: Fraction = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``(node_a, node_b, shared_targets, similarity)`` for all pairs meeting the Jaccard threshold.

    Nodes with identical target sets are grouped and compared through one representative. Similar
    sets must share one of their least frequent targets (Bayardo et al., 2007), so prefix filtering
    keeps frequent targets out of the join without missing any pair. The exact overlap is then
    computed for every candidate.
    """
    graph = without_self_links(links).keyed()
    edges = graph.links.select("src", "dst")
    digests = (
        F.bit_xor(F.xxhash64(F.lit(name), "dst")).alias(name)
        for name in _FINGERPRINT_COLUMNS[1:]
    )
    fingerprints = edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("size"), *digests
    )
    fingerprints = materialize(
        fingerprints.filter(F.col("size") >= min_targets).join(graph.nodes, "id")
    )
    groups = materialize(
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min("id").alias("src"), F.count("*").alias("members")
        )
    )
    hot_fingerprints = estimate_hot_keys(
        fingerprints, *_FINGERPRINT_COLUMNS, rows=graph.node_count
    )
    members = materialize(
        salted_join(
            fingerprints, groups, _FINGERPRINT_COLUMNS, hot=hot_fingerprints
        ).select("src", "node_id")
    )

    hot_sources = graph.hubs("src")
    edges = materialize(
        salted_join(edges, groups.select("src", "size"), "src", hot=hot_sources)
    )
    candidates = _prefix_filter_candidates(
        edges, min_similarity, hot_sources, graph.hubs("dst")
    )
    similar = _with_shared_targets(candidates, edges, hot_sources).filter(
        _ratio_at_least(F.col("shared_targets"), F.col("either"), min_similarity)
    )
    identical = groups.filter("members > 1").selectExpr("src", "src", "size", "size")
    group_pairs = materialize(
        similar.select("a", "b", "shared_targets", "either").union(identical)
    )

    expanded_a = materialize(tiled_join(group_pairs, members.toDF("a", "one"), "a"))
    pairs = tiled_join(expanded_a, members.toDF("b", "another"), "b").filter(
        "a <> b OR one < another"
    )
    return pairs.selectExpr(
        "least(one, another) AS node_a",
        "greatest(one, another) AS node_b",
        "shared_targets",
        "shared_targets / either AS similarity",
    )


def _ratio_at_least(numerator: Column, denominator: Column, share: Fraction) -> Column:
    return numerator * share.denominator >= denominator * share.numerator


def _prefix_filter_candidates(
    edges: DataFrame,
    min_similarity: Fraction,
    hot_sources: HotKeys,
    hot_targets: HotKeys,
) -> DataFrame:
    """Return ``(a, b, sizes)`` for the candidate pairs that could reach ``min_similarity``.

    The upper bound depends only on each set's size and its suffix length from the shared target.
    Sets that match on both are tested as one equivalence class, so pages that share only navigation
    links are never paired.
    """
    by_frequency = salted_join(
        edges, edges.groupBy("dst").count(), "dst", hot=hot_targets
    )
    by_frequency = with_skewed_position(
        by_frequency, ["src"], ["count", "dst"], hot_sources
    )
    by_frequency = by_frequency.withColumn(
        "rest", F.col("size") - F.col("position") + 1
    )
    prefixes = by_frequency.filter(
        _ratio_at_least(F.col("rest"), F.col("size"), min_similarity)
        & (F.col("count") > 1)
    )
    prefixes = materialize(
        prefixes.select(
            "dst",
            "src",
            "size",
            "rest",
            F.xxhash64("dst", "size", "rest").alias("class"),
        )
    )
    classes = materialize(prefixes.drop("src").distinct())
    sides = (
        classes.toDF("dst", f"size_{side}", f"rest_{side}", f"class_{side}")
        for side in "ab"
    )
    # The overlap is bounded by the shorter suffix, starting at the least frequent shared target.
    size_sum = F.col("size_a") + F.col("size_b")
    max_overlap = F.least("rest_a", "rest_b")
    class_pairs = tiled_join(*sides, "dst").filter(
        _ratio_at_least(max_overlap, size_sum - max_overlap, min_similarity)
    )
    pairs = class_pairs.filter("class_a <= class_b").select(
        "class_a", "class_b", size_sum.alias("sizes")
    )
    for side in "ab":
        members = prefixes.selectExpr(f"class AS class_{side}", f"src AS {side}")
        pairs = tiled_join(materialize(pairs), members, f"class_{side}")
    return (
        pairs.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "sizes")
        .distinct()
    )


def _with_shared_targets(
    candidates: DataFrame, edges: DataFrame, hot_sources: HotKeys
) -> DataFrame:
    """Add the intersection size (``shared_targets``) and union size (``either``) of each pair's target sets."""
    targets_a = salted_join(
        edges.selectExpr("src AS a", "dst"), candidates, "a", hot=hot_sources
    )
    shared_targets = targets_a.join(
        edges.selectExpr("src AS b", "dst"), ["b", "dst"], "left_semi"
    )
    overlap_counts = shared_targets.groupBy("a", "b", "sizes").agg(
        F.count("*").alias("shared_targets")
    )
    return overlap_counts.withColumn("either", F.col("sizes") - F.col("shared_targets"))
