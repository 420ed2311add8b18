"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, and set a small Arrow batch size unless one is configured.

    Tasks use tens of bytes of memory per character in a batch, so Spark's default of 64 MB is too large.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to an array of the same length."""
    configure_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    return F.arrow_udf(apply, return_type)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list. Null lists are treated as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), sizes


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, given the sizes of consecutive groups."""
    return np.cumsum(sizes) - sizes


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(sizes.sum()) - np.repeat(group_offsets(sizes), sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values to uint64 with the SplitMix64 finaliser, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def modular_powers(
    base: int, count: int, dtype: type[np.unsignedinteger]
) -> tuple[np.ndarray, np.ndarray]:
    """Return powers 1 to ``count`` of an odd ``base`` and their modular inverses, in wrapping ``dtype`` arithmetic."""
    inverse = pow(base, -1, np.iinfo(dtype).max + 1)
    return tuple(
        np.cumprod(np.full(count, factor, dtype), dtype=dtype)
        for factor in (base, inverse)
    )
