"""Stage intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linktide import filesystem
from linktide.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "staging_scope", default=None
)


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: ManagedFolder

    @property
    def count(self) -> int:
        return self.metrics["count"]

    def discard(self) -> None:
        """Delete the staged data. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by the driver and executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="linktide-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    return f"{shared_root(spark)}/linktide/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory at a :func:`new_folder_path` that is cleaned up like staged data."""
    path = new_folder_path(spark, label)
    filesystem.make_folder(spark, path)
    return _register_owned_folder(spark, path).path


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back with ``reader``, which defaults to its own session.

    Besides truncating lineage, this gives Spark accurate size statistics, so it broadcasts the result
    only when that is safe.
    """
    return _write_table(frame, reader or frame.sparkSession)[0]


def stage(frame: DataFrame, **metrics: Column) -> Staged:
    """Like :func:`materialize`, but also collect the row count and ``metrics`` in the same pass."""
    observed_df, observation = _observe(frame, metrics)
    staged_df, folder = _write_table(observed_df, frame.sparkSession)
    return Staged(staged_df, observation.get, folder)


def checkpoint(frame: DataFrame, **metrics: Column) -> Staged:
    """Like :func:`stage`, but use a reliable checkpoint, which preserves the DataFrame's partitioning."""
    spark = frame.sparkSession
    shared_root(spark)
    observed_df, observation = _observe(frame, metrics)
    checkpointed_df = observed_df.checkpoint()
    # PySpark has no public API for getting the path of a DataFrame checkpoint.
    path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return Staged(checkpointed_df, observation.get, _register_owned_folder(spark, path))


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete data staged inside a ``with`` block when the block exits, rather than at application exit.

    Write final outputs inside the block: DataFrames that depend on staged data cannot be
    read after it exits.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _observe(
    frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    all_metrics = {"count": F.count("*"), **metrics}
    return (
        frame.observe(
            observation, *(expr.alias(name) for name, expr in all_metrics.items())
        ),
        observation,
    )


def _write_table(
    frame: DataFrame, reader: SparkSession
) -> tuple[DataFrame, ManagedFolder]:
    path = new_folder_path(reader, "staged")
    frame.write.parquet(path)
    return reader.read.schema(frame.schema).parquet(path), _register_owned_folder(
        reader, path
    )


def _register_owned_folder(spark: SparkSession, path: str) -> ManagedFolder:
    folder = ManagedFolder(spark, path)
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    else:
        folder.remove_at_exit()
    return folder
