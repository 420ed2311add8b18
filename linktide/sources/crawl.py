"""Read a crawl dataset: a directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide import filesystem
from linktide.operators.graph import Graph
from linktide.operators.lists import graph_from_declarations
from linktide.sources.adjacency import deduplicate_declarations
from linktide.sources.lines import write_lines
from linktide.sources.snapshots import SnapshotFolder, saved_ranks, saved_state

SCHEMAS = {
    "adjacency_lines": "file_name string, line_no bigint, line string",
    "rank_state_lines": "step bigint, file_name string, line_no bigint, line string",
    "finished_steps": "step bigint, finished_at timestamp",
    "recrawl_lines": "fetch_id bigint, fetched_at timestamp, arrived_at timestamp, line string",
    "crawl_nodes": (
        "node_id string, site_id bigint, url string, found_at timestamp, http_status int, redirect_to string"
    ),
    "crawl_links": "src string, dst string, weight double, nofollow boolean, seen_at timestamp",
    "crawl_sites": "site_id bigint, host string",
    "link_events": (
        "event_id bigint, op string, src string, dst string, event_at timestamp, arrived_at timestamp"
    ),
    "topic_picks": "topic string, node_id string",
    "spam_labels": "node_id string, is_spam boolean, judged_at timestamp",
    "pages": "page_id bigint, url string, html string",
}


class CrawlData:
    """Reader for the tables in :data:`SCHEMAS`, stored at ``<folder>/<table>.parquet``.

    ``adjacency_lines`` and ``rank_state_lines`` are archives of text directories, with one row per line.
    They can be queried directly or restored to text files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    @property
    def links(self) -> DataFrame:
        return self.table("crawl_links")

    @property
    def nodes(self) -> DataFrame:
        return self.table("crawl_nodes")

    def graph(self) -> Graph:
        """Build a graph from links with non-null endpoints. Its nodes are those endpoints plus all listed nodes."""
        return Graph.from_tables(self.links, self.nodes)

    def text_graph(self) -> Graph:
        """Build a lazily evaluated graph from the adjacency lines, intended for a single pass."""
        return graph_from_declarations(self.declared_lists())

    def declared_lists(self) -> DataFrame:
        """Return ``(node_id, links)`` for the nodes that have an adjacency line."""
        return deduplicate_declarations(self.table("adjacency_lines")).select(
            "node_id", "links"
        )

    @cached_property
    def finished_steps(self) -> list[int]:
        """The step numbers of completed snapshots, in ascending order."""
        return sorted(
            row["step"] for row in self.table("finished_steps").select("step").collect()
        )

    def ranks(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Return ``(step, node_id, rank)`` for the given steps, defaulting to all completed snapshots."""
        return saved_ranks(self._snapshot_lines(steps))

    def state(self, steps: Sequence[int] | None = None) -> DataFrame:
        """Like :meth:`ranks`, but include each node's ``links``."""
        return saved_state(self._snapshot_lines(steps))

    def latest_ranks(self) -> DataFrame:
        return self.ranks(self.finished_steps[-1:]).drop("step")

    def latest_state(self) -> DataFrame:
        return self.state(self.finished_steps[-1:]).drop("step")

    def restore_adjacency(self, folder: str) -> str:
        """Restore the adjacency lines to a text directory and return its path. Existing output is archived."""
        filesystem.archive_existing(self._spark, folder)
        write_lines(self.table("adjacency_lines"), F.col("line"), folder)
        return folder

    def restore_snapshots(self, root: str, latest_only: bool = False) -> SnapshotFolder:
        """Restore the snapshots to text directories, writing completion markers for the completed ones.

        ``latest_only`` skips snapshots before the latest completed one. Existing output is archived.
        """
        lines = self.table("rank_state_lines")
        finished_steps = self.finished_steps
        if latest_only and finished_steps:
            lines = lines.filter(F.col("step") >= finished_steps[-1])
            finished_steps = finished_steps[-1:]
        filesystem.archive_existing(self._spark, root)
        write_lines(lines, F.col("line"), root, "step")
        snapshots = SnapshotFolder(self._spark, root)
        for step in finished_steps:
            filesystem.mark_finished(self._spark, snapshots.path(step))
        return snapshots

    def _snapshot_lines(self, steps: Sequence[int] | None) -> DataFrame:
        selected_steps = self.finished_steps if steps is None else list(steps)
        return self.table("rank_state_lines").filter(F.col("step").isin(selected_steps))
