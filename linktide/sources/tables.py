"""Parquet table utilities for initial writes, partition overwrites, appends and upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linktide import filesystem
from linktide.filesystem import ManagedFolder
from linktide.plans.literals import literal_table
from linktide.plans.sieve import sieved
from linktide.plans.staging import materialize, stage

DELETED = "deleted"

# Compact pending changes once they are both numerous and large enough, or once their count hits the maximum.
MIN_PENDING_MERGES = 8
MAX_PENDING_MERGES = 200
MAX_PENDING_SHARE = 0.25

# Rows are sorted by shard. Filtering on more than MAX_LISTED_SHARDS skips too little data to be worthwhile.
SHARDS = 1 << 16
MAX_LISTED_SHARDS = 2_000

_SHARD = "_shard"
_VERSION_FOLDER = re.compile(r"(\d+)-(full|changes)-[0-9a-f]{32}")


def publish_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Overwrite one partition of a published table with the matching rows of ``df``.

    The new rows are fully written before the swap, and the old partition is archived.
    """
    spark = df.sparkSession
    partition_path = f"{path}/{column}={value}"
    staging_path = f"{path}/_incoming-{uuid.uuid4().hex}"
    df.filter(F.col(column) == value).drop(column).write.parquet(staging_path)
    filesystem.archive_existing(spark, partition_path)
    filesystem.move(spark, staging_path, partition_path)


def content_digest(df: DataFrame) -> str:
    """Return an order-independent checksum of a DataFrame's rows, including duplicates."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(28)"))
    ).first()
    return f"{row_count}:{hash_sum or 0}"


def append_new_rows(
    df: DataFrame, path: str, layout_fn: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Append the rows missing from a table as a new subfolder, or do nothing if none are missing.

    Duplicates are preserved: a row that occurs three times in ``df`` and once in the table is appended twice.
    ``layout_fn`` optionally controls the file layout. New rows are fully written before being moved into place.
    """
    spark = df.sparkSession
    load_folders = [
        name
        for name in filesystem.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    if load_folders:
        existing = (
            spark.read.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        if (
            content_digest(existing) == content_digest(df)
            or not (staged := stage(df.exceptAll(existing))).count
        ):
            return
        df = staged.rows
    staging_path = f"{path}/_incoming-{uuid.uuid4().hex}"
    (layout_fn(df) if layout_fn else df).write.parquet(staging_path)
    filesystem.move(spark, staging_path, f"{path}/load={len(load_folders):06d}")


class _Version(NamedTuple):
    number: int
    is_full: bool
    path: str


def outdated_versions(
    spark: SparkSession, path: str, retained_snapshots: int = 2
) -> list[str]:
    """List the :class:`VersionedTable` folders that predate the retained full snapshots and are safe to delete.

    A writer only cleans up its own versions, so these are left over from earlier runs.
    """
    snapshots = (
        version.number for version in _finished_versions(spark, path) if version.is_full
    )
    oldest_retained = next(islice(snapshots, retained_snapshots - 1, None), 0)
    return [
        version.path
        for version in _version_folders(spark, path)
        if version.number < oldest_retained
    ]


def _version_folders(spark: SparkSession, path: str) -> list[_Version]:
    matches = map(_VERSION_FOLDER.fullmatch, filesystem.list_names(spark, path))
    return sorted(
        _Version(int(match[1]), match[2] == "full", f"{path}/{match[0]}")
        for match in matches
        if match
    )


def _finished_versions(
    spark: SparkSession, path: str, before: int | None = None
) -> Iterator[_Version]:
    """Yield committed versions, newest first, checking their commit markers lazily."""
    for version in reversed(_version_folders(spark, path)):
        if (before is None or version.number < before) and filesystem.is_finished(
            spark, version.path
        ):
            yield version


class VersionedTable:
    """A keyed Parquet table stored as numbered versions, with one folder per version.

    A version is either a full snapshot or a delta of changed rows, so most merges write only a
    delta. It is committed once its folder is marked finished: readers never see a partial merge,
    and an interrupted write leaves the table unchanged. Writing an existing version is a no-op,
    which makes micro-batch replays idempotent. Concurrent writers are not supported.

    Rows are clustered by shard, a hash of the first key column. Lookups of a few keys can then use
    Parquet statistics to skip unrelated pages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._fields = StructType.fromDDL(schema)
        self._columns = self._fields.names
        self._key = list(key)
        self._written: dict[int, ManagedFolder] = {}

    @property
    def shard(self) -> Column:
        """An expression that computes a row's shard from the table's first key column."""
        shard_columns = [
            F.col(name).cast(self._fields[name].dataType) for name in self._key[:1]
        ]
        return F.pmod(F.xxhash64(F.lit(_SHARD), *shard_columns), F.lit(SHARDS)).cast(
            "int"
        )

    def latest_version(self) -> int | None:
        return next(
            (version.number for version in _finished_versions(self._spark, self.path)),
            None,
        )

    def has_version(self, version: int) -> bool:
        latest = self.latest_version()
        return latest is not None and latest >= version

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before`` was written."""
        return self._read(before, F.lit(True))

    def around(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the rows in the shards of ``keys_df``, which is materialized and has the first key column."""
        shard_filter = self._in_shards_of(keys_df)
        return (
            self.read(before)
            if shard_filter is None
            else self._read(before, shard_filter)
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys_df`` on the key columns it contains, which must include the first.

        Large key sets require a full table scan, but few non-matching rows are shuffled.
        """
        keys = keys_df.select(*(name for name in self._key if name in keys_df.columns))
        shard_filter = self._in_shards_of(keys)
        candidates = (
            self._read(before, F.lit(True), keys)
            if shard_filter is None
            else self._read(before, shard_filter)
        )
        return candidates.join(keys.distinct(), keys.columns, "left_semi").select(
            *self._columns
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.select(*self._typed_columns()), "full", version)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, or delete the key where the optional ``deleted`` column is true.

        Changes are periodically compacted into a full snapshot to keep reads cheap. An empty merge
        writes nothing unless ``version`` is specified.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        changes = changes.select(*self._typed_columns(), DELETED)
        if version is None:
            if not (staged := stage(changes)).count:
                return
            changes = staged.rows
        if self._is_due_for_folding():
            self.replace(self._apply(self.read(), changes), version)
        else:
            self._write(changes, "changes", version)

    def accumulate(
        self,
        df: DataFrame,
        version: int,
        delete_if: str = "false",
        **aggregations: Column,
    ) -> None:
        """Aggregate ``df`` into the existing rows by key, summing columns not overridden in ``aggregations``."""
        agg_exprs = [
            aggregations.get(name, F.sum(name)).alias(name)
            for name in self._columns
            if name not in self._key
        ]
        df = materialize(df.groupBy(*self._key).agg(*agg_exprs))
        totals = (
            df.unionByName(self.lookup(df, before=version))
            .groupBy(*self._key)
            .agg(*agg_exprs)
        )
        self.merge(totals.withColumn(DELETED, F.expr(delete_if)), version)

    def _in_shards_of(self, keys_df: DataFrame) -> Column | None:
        """Build a predicate for the shards of the given keys, or return None if there are too many shards."""
        shards = [
            shard
            for (shard,) in keys_df.select(self.shard)
            .distinct()
            .take(MAX_LISTED_SHARDS + 1)
        ]
        if len(shards) > MAX_LISTED_SHARDS:
            return None
        # The shard column reads as null in files written before sharding was introduced.
        return F.expr(
            f"{_SHARD} IS NULL OR {_SHARD} IN ({', '.join(map(str, shards or [-1]))})"
        )

    def _is_due_for_folding(self) -> bool:
        versions = self._since_full()
        if len(versions) <= MIN_PENDING_MERGES:
            return False
        base_size, *delta_sizes = (
            filesystem.size_in_bytes(self._spark, version.path) for version in versions
        )
        return (
            len(delta_sizes) >= MAX_PENDING_MERGES
            or sum(delta_sizes) >= MAX_PENDING_SHARE * base_size
        )

    def _typed_columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self._fields]

    def _since_full(self, before: int | None = None) -> list[_Version]:
        """List the latest full snapshot and subsequent deltas, oldest first, without opening older folders."""
        versions = []
        for version in _finished_versions(self._spark, self.path, before):
            versions.insert(0, version)
            if version.is_full:
                break
        return versions

    def _read(
        self, before: int | None, predicate: Column, keys: DataFrame | None = None
    ) -> DataFrame:
        versions = self._since_full(before)
        if versions and versions[0].is_full:
            snapshot = self._scan(self._schema, [versions.pop(0)], predicate)
        else:
            snapshot = literal_table(self._spark, [], self._schema)
        if keys is not None:
            snapshot = sieved(snapshot, keys)
        return (
            self._apply(snapshot, self._latest_changes(versions, predicate))
            if versions
            else snapshot
        )

    def _scan(
        self, schema: str, versions: list[_Version], predicate: Column
    ) -> DataFrame:
        df = self._spark.read.schema(f"{schema}, {_SHARD} int").parquet(
            *(version.path for version in versions)
        )
        return df.filter(predicate).drop(_SHARD)

    def _latest_changes(self, versions: list[_Version], predicate: Column) -> DataFrame:
        changes = self._scan(f"{self._schema}, {DELETED} boolean", versions, predicate)
        if len(versions) == 1:
            return changes
        version = F.regexp_extract(
            "_metadata.file_path", rf"/{_VERSION_FOLDER.pattern}/[^/]*\z", 1
        ).cast("long")
        values = F.struct(
            *(name for name in self._columns if name not in self._key), DELETED
        )
        latest = changes.groupBy(*self._key).agg(
            F.max_by(values, version).alias("_row")
        )
        return latest.select(*self._key, "_row.*")

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(changes.select(*self._key), self._key, "left_anti")
        return unchanged.unionByName(
            changes.filter(~F.col(DELETED)).drop(DELETED)
        ).select(*self._columns)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        prior_versions = self._since_full()
        next_version = prior_versions[-1].number + 1 if prior_versions else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        folder = ManagedFolder(
            self._spark, f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        )
        df.withColumn(_SHARD, self.shard).orderBy(_SHARD, *self._key).write.parquet(
            folder.path
        )
        filesystem.mark_finished(self._spark, folder.path)
        self._written[version] = folder
        if kind == "full" and prior_versions:
            # Readers may still be using the previous snapshot, so only delete this writer's versions that predate it.
            for outdated in [
                number for number in self._written if number < prior_versions[0].number
            ]:
                self._written.pop(outdated).remove()
