"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, cosine and Euclidean distance rank pairs identically. Each hash table assigns buckets
using quantized Gaussian projections, and vectors in the same bucket are compared exactly. Bucket sizes
are computed from the keys alone, so vectors are never shuffled to singleton buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import is_finite, zero_if_null
from linktide.llm.batches import (
    batch_udf,
    flatten_lists,
    to_list_array,
    matrix_to_list_array,
    find_runs,
    splitmix64,
    group_offsets,
)
from linktide.llm.clusters import UnionFind, with_component_min
from linktide.plans.skew import estimate_hot_keys, salted_join, shuffle_partitions
from linktide.plans.staging import Staged, materialize, stage

MIN_COSINE = 0.98
MISS_PROBABILITY = 1e-4
TILE_ROWS = 512

_BUCKET_WIDTH_FACTOR = 10
_FALSE_POSITIVES_PER_BUCKET = 0.1
_BUNDLE_ROWS = 4_096
_BUNDLES_PER_PARTITION = 8
_SIGN_BIT = -(1 << 63)
_TILE_LINKS_SCHEMA = "point bigint, n_links bigint, src bigint, dst bigint"


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``tables`` hash tables, each using ``projections`` Gaussian projections with bin size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def tuned(cls, vectors: int, min_cosine: float, miss_chance: float) -> PStableLSH:
        """Choose enough projections to limit false positives and enough tables to meet ``miss_chance``."""
        distance = max(math.sqrt(2 - 2 * min_cosine), 1e-6)
        width = _BUCKET_WIDTH_FACTOR * distance
        false_positive_prob = collision_probability(math.sqrt(2), width)
        projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(vectors, 1), false_positive_prob)
        )
        tables = math.ceil(
            math.log(miss_chance)
            / math.log1p(-(collision_probability(distance, width) ** projections))
        )
        return cls(tables, projections, width)

    def buckets(self, group_hashes: pa.Array, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's bucket key per table. Different groups and dimensions get different buckets."""
        values, dims = flatten_lists(_normalize_vectors(vectors))
        keys = np.empty((len(dims), self.tables), np.uint64)
        for dim in np.unique(dims):
            rng = np.random.default_rng([self.seed, dim])
            row_mask = dims == dim
            unit_vectors = values[np.repeat(row_mask, dims)].reshape(-1, dim)
            for table in range(self.tables):
                projected = unit_vectors @ rng.standard_normal((dim, self.projections))
                bins = np.floor(
                    projected / self.width + rng.random(self.projections)
                ).astype(np.int64)
                keys[row_mask, table] = splitmix64(
                    bins + rng.integers(1 << 62, size=self.projections)
                ).sum(axis=1)
        return matrix_to_list_array(
            keys.view(np.int64) ^ group_hashes.to_numpy()[:, None]
        )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points at Euclidean ``distance`` collide in one quantized projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    miss_chance: float = MISS_PROBABILITY,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding)`` row.

    Vectors with the same dimension and ``within`` column value are linked if their double-precision cosine
    similarity is at least ``min_cosine``. There are no false positives, and a pair exactly at the threshold
    is missed with probability ``miss_chance`` regardless of input size. ``component_id`` is the smallest id
    in the connected component, and rows with that id are marked ``kept``.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have a null ``within``
    value are never linked. Each row counts as a separate vector, so duplicate rows link to each other.
    A null id is kept only if its component has no non-null id.
    """
    if not (0 < min_cosine <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_cosine and miss_chance must lie between 0 and 1")
    rows = _with_digests(embeddings, within)
    points = rows.filter("digest IS NOT NULL").groupBy("digest", "group", "vector")
    points = points.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    lsh = PStableLSH.tuned(rows.count(), min_cosine, miss_chance)
    buckets = batch_udf(rows.sparkSession, lsh.buckets, "array<bigint>")(
        F.xxhash64("group"), "vector"
    )
    points = points.withColumns(
        {"point": F.monotonically_increasing_id(), "buckets": buckets}
    )
    points = stage(points, most_copies=F.max("copies"))

    bucket_counts = (
        points.rows.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    bucket_counts = stage(
        bucket_counts.filter("count > 1"), largest=zero_if_null(F.max("count"))
    )
    members = _with_cliques(points.rows, bucket_counts, min_cosine, tile_rows)
    tile_links = materialize(
        _compare_in_tiles(members, bucket_counts, min_cosine, tile_rows)
    )

    cliques = members.groupBy("node").agg(
        F.min("first").alias("first"), F.sum("copies").alias("clique_size")
    )
    cliques = with_component_min(
        cliques, stage(tile_links.filter("src <> dst").select("src", "dst").distinct())
    )
    outside_links = tile_links.groupBy("point").agg(
        F.sum("n_links").alias("outside_links")
    )
    point_stats = members.select("digest", "point", "node").join(
        outside_links, "point", "left"
    )
    point_stats = salted_join(
        point_stats,
        cliques,
        "node",
        hot=estimate_hot_keys(members, "node", rows=bucket_counts.metrics["largest"]),
    )
    valid_rows = rows.filter("digest IS NOT NULL").select("vec_id", "digest")
    clustered = salted_join(
        valid_rows,
        point_stats,
        "digest",
        hot=estimate_hot_keys(valid_rows, "digest", rows=points.metrics["most_copies"]),
    )
    clustered = clustered.selectExpr(
        "vec_id", "clique_size - 1 + coalesce(outside_links, 0)", "first"
    )
    invalid_rows = rows.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    result = clustered.union(invalid_rows).toDF("vec_id", "n_links", "component_id")
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _with_digests(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return ``(vec_id, group, vector, digest)``. Exact duplicates share a 128-bit digest; invalid rows get null."""
    is_float32 = dict(embeddings.dtypes).get("embedding") == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col(within) if within else F.lit(0), vector
    )
    is_valid = (
        F.col("group").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "group", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    return rows.toDF("vec_id", "group", "vector").withColumn(
        "digest", F.when(is_valid, digest)
    )


def _with_cliques(
    points: DataFrame, census: Staged, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Add a ``node`` column holding the point's own id, or a negative id shared by its clique.

    Points within half the threshold angle of a centroid are all pairwise linked. Collapsing them in each
    oversized bucket lets a large group of near duplicates be counted without pairwise comparisons.
    """
    if census.metrics["largest"] <= tile_rows:
        return points.withColumn("node", F.col("point"))
    entries = points.select("point", F.explode("buckets").alias("bucket"))
    hot_entries = salted_join(
        entries, census.rows.filter(F.col("count") > tile_rows), "bucket"
    )
    clique_id = F.max(F.struct("count", "bucket"))["bucket"].bitwiseOR(_SIGN_BIT)
    unit_vector = batch_udf(points.sparkSession, _normalize_vectors, "array<double>")(
        "vector"
    )
    candidates = points.join(
        hot_entries.groupBy("point").agg(clique_id.alias("node")), "point"
    )
    candidates = materialize(
        candidates.select("point", "node", unit_vector.alias("unit"))
    )
    sums = (
        candidates.select("node", F.posexplode("unit"))
        .groupBy("node", "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("pos", "total")))["total"].alias("centre")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12
    in_clique = _dot("unit", "centre") > half_angle_cosine * F.sqrt(
        _dot("centre", "centre")
    )
    clique_members = (
        salted_join(candidates, materialize(centroids), "node")
        .filter(in_clique)
        .select("point", "node")
    )
    return materialize(
        points.join(clique_members, "point", "left").withColumn(
            "node", F.coalesce("node", "point")
        )
    )


def _compare_in_tiles(
    members: DataFrame, census: Staged, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Split each bucket into blocks and compare all block pairs (tiles), except those within its largest clique.

    Most tiles hold only two or three vectors, so they are batched into bundles of bounded size.
    """
    entries = members.select(
        "point", "node", F.posexplode("buckets").alias("table", "bucket")
    )
    core_cliques = (
        entries.filter("node < 0")
        .groupBy("bucket", "node")
        .agg(F.count("*").alias("size"))
    )
    core_cliques = core_cliques.groupBy("bucket").agg(
        F.max(F.struct("size", "node")).alias("core")
    )
    block_counts = census.rows.join(core_cliques, "bucket", "left").select(
        "bucket",
        "count",
        F.col("core.node").alias("core"),
        F.ceil((F.col("count") - zero_if_null("core.size")) / tile_rows).alias(
            "open_blocks"
        ),
        F.ceil(zero_if_null("core.size") / tile_rows).alias("core_blocks"),
    )
    block_counts = stage(
        block_counts.filter("open_blocks > 0"),
        visits=zero_if_null(F.sum(F.col("count") * F.col("open_blocks"))),
    )
    hot_buckets = estimate_hot_keys(entries, "bucket", rows=census.metrics["largest"])
    bucket_points = salted_join(
        entries.drop("node"), block_counts.rows, "bucket", hot=hot_buckets
    )
    in_core = F.col("node") == F.col("core")
    point_hash = F.xxhash64("point")
    open_blocks = F.col("open_blocks")
    block = F.when(in_core, open_blocks + F.pmod(point_hash, "core_blocks")).otherwise(
        F.pmod(point_hash, open_blocks)
    )
    n_partner_blocks = F.when(in_core, open_blocks).otherwise(
        open_blocks + F.col("core_blocks")
    )
    replicated = bucket_points.join(members, "point").select(
        *("bucket", "point", "node", "copies", "vector"),
        F.size("vector").alias("length"),
        F.slice("buckets", 1, F.col("table")).alias("earlier_buckets"),
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)).alias("partner"),
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    n_partitions = shuffle_partitions(members.sparkSession)
    tile_id = F.xxhash64("bucket", "low", "high")
    n_bundles = max(
        _BUNDLES_PER_PARTITION * n_partitions,
        block_counts.metrics["visits"] // _BUNDLE_ROWS,
    )
    tiles = tiles.withColumns(
        {"tile": tile_id, "bundle": F.pmod(tile_id, F.lit(n_bundles))}
    ).drop("bucket", "partner")

    def link_bundle(bundle: pa.Table) -> pa.Table:
        return _compute_tile_links(bundle.sort_by("tile"), min_cosine)

    # Use a fixed partition count because AQE sizes tasks by bytes, not by the number of comparisons.
    return (
        tiles.repartition(n_partitions, "bundle")
        .groupBy("bundle", "length")
        .applyInArrow(link_bundle, _TILE_LINKS_SCHEMA)
    )


def _compute_tile_links(tiles: pa.Table, min_cosine: float) -> pa.Table:
    """Return per-point link counts and a spanning forest per tile. Pairs count only in their first shared bucket."""
    column_names = "tile", "low", "high", "block", "point", "node", "copies"
    tile, low, high, block, point, node, copies = (
        tiles[name].to_numpy() for name in column_names
    )
    unit_vectors = (
        _normalize_vectors(tiles["vector"].combine_chunks())
        .flatten()
        .to_numpy()
        .reshape(len(point), -1)
    )
    earlier_buckets, earlier_counts = flatten_lists(
        tiles["earlier_buckets"].combine_chunks()
    )
    offsets = group_offsets(earlier_counts)
    n_links = np.zeros(len(point), np.int64)
    union_find = UnionFind(len(point))
    for start, size in zip(*find_runs(tile)):
        left, right = (
            start + np.flatnonzero(block[start : start + size] == side[start])
            for side in (low, high)
        )
        pair_mask = (
            node[left, None] < node[right]
            if low[start] == high[start]
            else node[left, None] != node[right]
        )
        rows, columns = np.nonzero(
            pair_mask & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        left, right = left[rows], right[columns]
        for table in range(earlier_counts[start]):
            if not len(left):
                break
            is_new = (
                earlier_buckets[offsets[left] + table]
                != earlier_buckets[offsets[right] + table]
            )
            left, right = left[is_new], right[is_new]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_find.join(left, right)
    return pa.table(
        {
            "point": point,
            "n_links": n_links,
            "src": node,
            "dst": node[union_find.roots()],
        }
    ).filter(n_links > 0)


def _normalize_vectors(vectors: pa.ListArray) -> pa.ListArray:
    """L2-normalize each vector, scaling by its largest absolute value first to avoid overflow and underflow."""
    values, dims = flatten_lists(vectors)
    offsets = group_offsets(dims)
    scaled = values.astype(np.float64) / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets), dims
    )
    return to_list_array(
        scaled / np.repeat(np.sqrt(np.add.reduceat(scaled**2, offsets)), dims), dims
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
