"""Shared infrastructure for streaming jobs: feed readers, checkpoints, side outputs and exactly-once writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linktide import filesystem
from linktide.plans.loop import partition_count
from linktide.plans.staging import materialize, staging_scope
from linktide.session import scoped_settings
from linktide.sources.feeds import rejected_events, valid_events
from linktide.sources.tables import VersionedTable, append_new_rows

BACKFILL_BATCHES = 3

_FEED_ROW_BYTES = 200
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(folder)


def deduplicate_stream(feed: DataFrame, id_column: str) -> DataFrame:
    """Drop redelivered rows, which are exact duplicates.

    Ids are kept in state indefinitely unless the feed has a watermark on ``arrived_at``. If the feed
    is read in arrival order, that watermark bounds the state without dropping late events.
    """
    return feed.dropDuplicates([id_column, "arrived_at"])


class StreamJob(ABC):
    """Incrementally updates tables under ``folder`` from a feed, resuming from its checkpoint on restart.

    Micro-batch n writes version n + 1 of each table; version 0 is reserved for an initial load. A
    batch replayed after a failure skips the versions it has already written.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[VersionedTable] = []
        # Blocks the first batch until the session settings overridden for query startup have been restored.
        self._starting = threading.Lock()

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the feed."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the tables to ``version`` from a micro-batch of the transformed feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def side_outputs(self, feed: DataFrame) -> dict[str, DataFrame]:
        """Return the side output streams, keyed by Parquet folder name."""
        return {}

    def start(
        self, feed: DataFrame, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the job's queries, with a trigger such as ``processingTime="1 minute"``.

        ``state_partitions`` defaults to the session's shuffle partitions, and is fixed at the first start.
        """
        self._require_checkpoint()
        trigger = trigger or {"processingTime": "0 seconds"}
        writers = {
            "main": self.transform(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        }
        for name, df in self.side_outputs(feed).items():
            writers[name] = df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
        # State never expires, so keep it on disk in RocksDB unless the session already configures a state store.
        settings = (
            {}
            if self.spark.conf.get(_STATE_STORE_SETTING, None)
            else dict(_ROCKSDB_STATE_STORE_SETTINGS)
        )
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with self._starting, scoped_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in writers.items()
            ]

    def catch_up(
        self, feed: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all currently available data, stop the queries and return the result."""
        queries = self.start(feed, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def backfill(
        self, archive: DataFrame, num_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Replay an archived feed in several batches, sizing the state partitions from its row count.

        Each call appends any missing rows to the job's ``feed`` folder in arrival order, so the archive
        may grow or be rewritten between calls. This scans the whole archive; for an append-only feed,
        it is cheaper to use :meth:`catch_up` with :func:`read_parquet_stream`.
        """
        folder = f"{self.folder}/feed"
        row_count = archive.count()
        files_per_batch = partition_count(
            self.spark, row_count // num_batches, _FEED_ROW_BYTES
        )
        arrival_order = "arrived_at", F.xxhash64(*archive.columns)
        append_new_rows(
            archive,
            folder,
            lambda df: df.repartitionByRange(
                num_batches * files_per_batch, *arrival_order
            ),
        )
        state_partitions = partition_count(self.spark, row_count, _FEED_ROW_BYTES)
        return self.catch_up(
            read_parquet_stream(self.spark, folder, archive.schema, files_per_batch),
            state_partitions,
        )

    def table(self, name: str, schema: str, *key: str) -> VersionedTable:
        self._tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)
        )
        return self._tables[-1]

    def _require_checkpoint(self) -> None:
        """Fail if the checkpoint was lost: batch ids would restart at 0 and new batches would be skipped as replays."""
        has_checkpoint = filesystem.exists(
            self.spark, f"{self.folder}/checkpoints/main"
        )
        if not has_checkpoint and any(table.has_version(1) for table in self._tables):
            raise FileNotFoundError(
                f"{self.folder} has tables from earlier batches, but no checkpoint"
            )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run once and it is read by a session with AQE enabled.
        with self._starting, staging_scope():
            self.apply(materialize(batch, reader=self.spark), batch_id + 1)


class LinkEventJob(StreamJob):
    """Base class for jobs on the link event feed. Invalid events are written to the ``quarantine`` folder."""

    def transform(self, feed: DataFrame) -> DataFrame:
        return valid_events(feed)

    def side_outputs(self, feed: DataFrame) -> dict[str, DataFrame]:
        return {"quarantine": rejected_events(feed)}
