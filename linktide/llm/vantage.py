"""An exact Hamming-distance join using vantage-point trees (Yianilos, 1993).

Each split partitions points by whether they are within some radius of a vantage point. By the
triangle inequality, a point can have a neighbour across the split only if it lies near that radius.
Over all 64 bits most points do, so the splits on a path measure distance on disjoint bits. Their lower
bounds are then additive, and a search within k bits crosses at most k such splits to reach a leaf.

The top levels of a tree partition the fingerprints into shards, and each task builds the rest locally.
There are k // 2 + 1 partitioning trees, each on its own block of bits. Two points within k bits differ in
at most one bit of some block, so a row is routed only to shards at most one boundary away from its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.numbers import hash_fraction
from linktide.llm.batches import batch_udf, to_list_array
from linktide.llm.clusters import UnionFind
from linktide.plans.skew import shuffle_partitions
from linktide.plans.staging import Staged

# With 64 * sqrt(N) rows per shard, both task size and tree size grow sublinearly.
SHARD_ROWS_SQRT_FACTOR = 64
SAMPLES_PER_SHARD = 64
LEAF_ROWS = 32
LEAF_PAIRS = 1 << 16

_ALL_BITS = (1 << 64) - 1
_ROUTES_TYPE = "array<struct<home: int, shard: int, spent: int>>"


class Probes(NamedTuple):
    """Query rows for a subtree.

    ``spent`` is a lower bound on each row's distance to any point in the subtree, over the bits used above it.
    """

    rows: np.ndarray
    spent: np.ndarray


@dataclass(frozen=True)
class Ball:
    """A Hamming ball of ``radius`` around ``vantage``, measured over the bitmask ``bits``."""

    vantage: np.uint64
    bits: int
    radius: int

    @property
    def used_bits(self) -> int:
        """The bits this ball consumes, or zero if it spans all bits, since its bound is then not additive."""
        return 0 if self.bits == _ALL_BITS else self.bits

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the points inside and outside the ball."""
        inside = _hamming_distances(points, self.vantage, self.bits) <= self.radius
        return inside, ~inside

    def followers(
        self, points: np.ndarray, probes: Probes, budget: int, max_distance: int
    ) -> Iterator[Probes]:
        """Yield the probes that may have a neighbour inside the ball, then those that may have one outside.

        A neighbour differs in at most ``budget`` of the bits used on the path, and ``max_distance`` bits overall.
        """
        signed_distance = (
            _hamming_distances(points[probes.rows], self.vantage, self.bits)
            - self.radius
        )
        for min_distance in (
            np.maximum(signed_distance, 0),
            np.maximum(1 - signed_distance, 0),
        ):
            lower_bounds = (
                probes.spent + min_distance if self.used_bits else probes.spent
            )
            candidates = np.flatnonzero(
                (lower_bounds <= budget) & (min_distance <= max_distance)
            )
            yield Probes(probes.rows[candidates], lower_bounds[candidates])


@dataclass(frozen=True)
class Split:
    """An internal tree node with branches for the inside and outside of a ball. Leaves are shard ids."""

    ball: Ball
    branches: tuple[Split | int, ...]


class ShardPartitioner:
    """Partitioning trees, built by splitting a sample until each shard has at most ``leaf_size`` sample points.

    ``free_bits`` holds, for each shard, a mask of the bits not used on its path.
    """

    def __init__(self, sample: np.ndarray, leaf_size: int, max_distance: int):
        self._leaf_size = leaf_size
        self._reach = min(max_distance, 64)
        self.free_bits: list[int] = []
        budgets = [min(1, remaining) for remaining in range(self._reach, -1, -2)]
        blocks = (
            sum(1 << bit for bit in range(first_bit, 64, len(budgets)))
            for first_bit in range(len(budgets))
        )
        self._trees = [
            (self._grow(sample, block, _ALL_BITS), budget)
            for block, budget in zip(blocks, budgets)
        ]

    def visits(self, fingerprints: pa.Array) -> pa.ListArray:
        """Return each fingerprint's routes: every candidate ``shard``, with its ``home`` shard in the same tree."""
        points = _to_uint64(fingerprints)
        probes = Probes(
            np.arange(len(points), dtype=np.int32), np.zeros(len(points), np.int8)
        )
        routes = []
        for tree, budget in self._trees:
            home_rows, home_shards, _ = np.hstack(
                list(self._descend(tree, points, probes, 0, 0))
            )
            rows, shards, lower_bounds = np.hstack(
                list(self._descend(tree, points, probes, budget, self._reach))
            )
            routes.append(
                np.stack(
                    [
                        rows,
                        home_shards[np.argsort(home_rows)][rows],
                        shards,
                        lower_bounds,
                    ]
                )
            )
        routes = np.hstack(routes)
        rows, *columns = routes.take(np.argsort(routes[0], kind="stable"), axis=1)
        route_structs = pa.StructArray.from_arrays(columns, ["home", "shard", "spent"])
        return to_list_array(route_structs, np.bincount(rows, minlength=len(points)))

    def _grow(self, points: np.ndarray, block: int, free_bits: int) -> Split | int:
        if len(points) <= self._leaf_size:
            self.free_bits.append(free_bits)
            return len(self.free_bits) - 1
        ball = _choose_ball(points, block & free_bits, len(points) / self._leaf_size)
        free_bits &= ~ball.used_bits
        return Split(
            ball,
            tuple(
                self._grow(points[side], block, free_bits)
                for side in ball.sides(points)
            ),
        )

    def _descend(
        self,
        tree: Split | int,
        points: np.ndarray,
        probes: Probes,
        budget: int,
        max_distance: int,
    ) -> Iterator[np.ndarray]:
        """For each shard, yield the ``(row, shard, spent)`` columns of the probes that may have a neighbour in it."""
        if isinstance(tree, int):
            yield np.stack([probes.rows, np.full_like(probes.rows, tree), probes.spent])
            return
        for branch, branch_probes in zip(
            tree.branches, tree.ball.followers(points, probes, budget, max_distance)
        ):
            yield from self._descend(
                branch, points, branch_probes, budget, max_distance
            )


def hamming_links(
    fingerprints: Staged, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Return ``(src, dst)`` links with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must hold distinct ``fingerprint`` values. Each pair of shards is compared in one tile,
    which receives only the rows near the other shard's boundary. A tile finds all its pairs and returns their
    spanning forest, so a dense cluster costs one link per member. The partitioning trees are built from a
    sample of 64 rows per shard, which affects load balancing but never the result.
    """
    rows = fingerprints.rows.select("fingerprint")
    shard_rows = shard_rows or SHARD_ROWS_SQRT_FACTOR * math.isqrt(
        fingerprints.count + 1
    )
    sample_fraction = min(1.0, SAMPLES_PER_SHARD / shard_rows)
    sample = _to_uint64(
        rows.filter(hash_fraction("fingerprint") < sample_fraction).toArrow()[
            "fingerprint"
        ]
    )
    partitioner = ShardPartitioner(
        np.sort(sample), round(sample_fraction * shard_rows), max_distance
    )
    free_bits = partitioner.free_bits

    route_udf = batch_udf(rows.sparkSession, partitioner.visits, _ROUTES_TYPE)
    routes = rows.select("fingerprint", F.inline(route_udf("fingerprint")))
    tiles = routes.withColumns(
        {"low": F.least("home", "shard"), "high": F.greatest("home", "shard")}
    ).drop("shard")

    def link_tile(tile: pa.Table) -> pa.Table:
        points = _to_uint64(tile["fingerprint"])
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left, right = (
            np.flatnonzero(tile["home"].to_numpy() == shard) for shard in (low, high)
        )
        union_find = UnionFind(len(points))
        for pair in find_pairs_within_distance(
            points,
            left,
            right,
            max_distance,
            tile["spent"].to_numpy()[left],
            free_bits[high],
        ):
            union_find.join(*pair)
        roots = points[union_find.roots()]
        is_non_root = roots != points
        return pa.table(
            {
                "src": points[is_non_root].view(np.int64),
                "dst": roots[is_non_root].view(np.int64),
            }
        )

    # Use a fixed partition count, because AQE sizes tasks by bytes rather than by number of comparisons.
    tiles = tiles.repartition(shuffle_partitions(rows.sparkSession), "low", "high")
    return tiles.groupBy("low", "high").applyInArrow(
        link_tile, "src bigint, dst bigint"
    )


def find_pairs_within_distance(
    points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    lower_bounds: np.ndarray | int = 0,
    free_bits: int = _ALL_BITS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all pairs of a ``left`` and a ``right`` row within ``max_distance``.

    The right side is split recursively, and left rows are pruned from each branch by the triangle inequality.
    Outside ``free_bits``, each left row must differ from every right row in at least ``lower_bounds`` bits.
    """
    stack = [
        (Probes(left, np.full(len(left), lower_bounds, np.int8)), right, free_bits)
    ]
    while stack:
        probes, node_rows, node_free_bits = stack.pop()
        if (
            len(node_rows) <= LEAF_ROWS
            or len(probes.rows) * len(node_rows) <= LEAF_PAIRS
        ):
            yield from _compare(points, probes.rows, node_rows, max_distance)
            continue
        ball = _choose_ball(
            points[node_rows], node_free_bits, len(node_rows) / LEAF_ROWS
        )
        probes_by_branch = ball.followers(points, probes, max_distance, max_distance)
        for branch_probes, side in zip(probes_by_branch, ball.sides(points[node_rows])):
            stack.append(
                (branch_probes, node_rows[side], node_free_bits & ~ball.used_bits)
            )


def _compare(
    points: np.ndarray, queries: np.ndarray, leaf: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    block_size = math.ceil(LEAF_PAIRS / max(len(leaf), 1))
    for start in range(0, len(queries), block_size):
        block = queries[start : start + block_size]
        matches = np.flatnonzero(
            np.bitwise_count(points[leaf, None] ^ points[block]) <= max_distance
        )
        if len(matches):
            yield block[matches % len(block)], leaf[matches // len(block)]


def _choose_ball(points: np.ndarray, free_bits: int, n_leaves: float) -> Ball:
    """Choose a ball that splits two or more distinct points, for a subtree of about ``n_leaves`` leaves.

    The ball uses this level's share of the free bits, rounded to an odd count to split random points evenly.
    A cluster of near-duplicates agrees on most bits, so it falls back to distances over all bits.
    """
    vantage = points[len(points) // 2]
    varying = free_bits & int(np.bitwise_or.reduce(points ^ vantage))
    if varying:
        depth = max(1, math.ceil(math.log2(n_leaves)))
        n_bits = max(0, varying.bit_count() // depth - 1) | 1
        ball = _median_split_ball(
            points,
            vantage,
            sum(islice((1 << bit for bit in range(64) if varying >> bit & 1), n_bits)),
        )
        if 4 * min(map(np.count_nonzero, ball.sides(points))) >= len(points):
            return ball
    return _median_split_ball(points, vantage, _ALL_BITS)


def _median_split_ball(points: np.ndarray, vantage: np.uint64, bits: int) -> Ball:
    cumulative_counts = np.cumsum(
        np.bincount(_hamming_distances(points, vantage, bits))
    )[:-1]
    return Ball(
        vantage, bits, int(np.abs(2 * cumulative_counts - len(points)).argmin())
    )


def _hamming_distances(points: np.ndarray, vantage: np.uint64, bits: int) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & np.uint64(bits)).view(np.int8)


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
