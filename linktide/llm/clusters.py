"""Connected components of near-duplicate links, computed within each task and then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.operators.labelling import weak_component_labels
from linktide.plans.skew import estimate_hot_keys, salted_join
from linktide.plans.staging import Staged, stage


class UnionFind:
    """Vectorized union-find over the rows of one task. Reduces any number of pairs to one link per row."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self._find(left), self._find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        """Return each row's root, which is the smallest row index in its set."""
        return self._find(np.arange(len(self._parents)))

    def _find(self, rows: np.ndarray) -> np.ndarray:
        while ((parents := self._parents[rows]) != rows).any():
            self._parents[rows] = self._parents[parents]
            rows = self._parents[rows]
        return rows


def with_component_min(members: DataFrame, links: Staged) -> DataFrame:
    """Replace each member's ``first`` with the minimum over its connected component.

    ``members`` has a 64-bit ``node`` id, which need not be unique. ``links`` holds ``(src, dst)`` node pairs.
    """
    # Labelling needs randomized node ids. XXH64 is a bijection on 64-bit integers, so no ids collide.
    labelled = members.withColumn("label", F.xxhash64("node"))
    if links.count:
        edges = links.rows.select(
            F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst")
        )
        labels = weak_component_labels(edges, links.count).toDF("label", "group")
        labelled = salted_join(labelled, labels, "label", "left").withColumn(
            "label", F.coalesce("group", "label")
        )
    labelled = stage(labelled.drop("group"))
    component_mins = labelled.rows.groupBy("label").agg(F.min("first").alias("first"))
    hot_keys = estimate_hot_keys(labelled.rows, "label", rows=labelled.count)
    return salted_join(
        labelled.rows.drop("first"), component_mins, "label", hot=hot_keys
    ).drop("label")
