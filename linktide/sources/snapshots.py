"""Read and write rank snapshots: one directory of ``node<TAB>rank link link ...`` lines per step."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide import filesystem
from linktide.functions.text import (
    has_min_tokens,
    join_links,
    empty_links,
    parse_rank,
    split_links,
    token_at,
    tokens,
    tokens_from,
)
from linktide.operators.graph import Graph, raise_on_invalid_rows
from linktide.operators.lists import attach_links, graph_from_lists, undeclared_targets
from linktide.plans.staging import materialize
from linktide.sources.ids import validated_id, validated_links
from linktide.sources.lines import read_lines, read_numbered_lines, write_lines

STEP_PREFIX = "step="


def line_rejection_reason(line: Column) -> Column:
    """Return a snapshot line's rejection reason (``blank``, ``missing_rank`` or ``bad_rank``), or null if valid."""
    return (
        F.when(parse_rank(token_at(line, 1)).isNotNull(), F.lit(None))
        .when(has_min_tokens(line, 2), "bad_rank")
        .when(has_min_tokens(line), "missing_rank")
        .otherwise("blank")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed, non-blank lines with their rejection ``reason``."""
    return lines.withColumn("reason", line_rejection_reason(F.col("line"))).filter(
        "reason <> 'blank'"
    )


def validate_ranks(lines: DataFrame) -> None:
    """Raise :class:`InvalidGraphError` with an example node if any rank is not a finite decimal."""
    invalid_lines = rejected_lines(lines).filter("reason = 'bad_rank'")
    invalid_ranks = invalid_lines.select(
        *(token_at(F.col("line"), index) for index in (0, 1))
    ).toDF("node", "rank")
    raise_on_invalid_rows(invalid_ranks, "node {node!r} has the rank {rank!r}")


def parse_state(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into additional ``node_id``, ``rank`` and ``links`` columns, dropping invalid lines."""
    return _split_lines(lines).dropna(subset="rank")


def saved_ranks(lines: DataFrame) -> DataFrame:
    """Return ``(step, node_id, rank)``, keeping the highest rank per step and node."""
    return (
        _split_lines(lines)
        .groupBy("step", "node_id")
        .agg(F.max("rank").alias("rank"))
        .dropna(subset="rank")
    )


def saved_state(lines: DataFrame) -> DataFrame:
    """Return ``(step, node_id, rank, links)``, deduplicated by step and node.

    Keep the highest rank, breaking ties by the lexicographically greatest links.
    """
    candidate = F.struct("rank", join_links("links").alias("text")).alias("candidate")
    max_candidate = F.max("candidate")
    return (
        _split_lines(lines)
        .select("step", "node_id", candidate)
        .groupBy("step", "node_id")
        .agg(
            max_candidate["rank"].alias("rank"),
            split_links(max_candidate["text"]).alias("links"),
        )
        .dropna(subset="rank")
    )


def state_with_missing_targets(lines: DataFrame) -> DataFrame:
    """Parse one snapshot as ``(node_id, rank, links)``, adding undeclared targets as dangling nodes with rank 0."""
    state = materialize(saved_state(lines).drop("step"))
    return state.union(
        materialize(undeclared_targets(state)).select(
            "node_id", F.lit(0.0), empty_links()
        )
    )


def read_rank_state(
    spark: SparkSession, path: str, strict: bool = False
) -> tuple[Graph, DataFrame]:
    """Read one snapshot as a graph and its ranks. ``strict`` fails if a rank is not a finite decimal."""
    lines = read_lines(spark, path).withColumn("step", F.lit(0))
    if strict:
        validate_ranks(lines)
    state = state_with_missing_targets(lines)
    return graph_from_lists(state), state.select("node_id", "rank")


def state_line() -> Column:
    """Return an expression that serializes a ``(node_id, rank, links)`` row as a snapshot line."""
    rank_and_links = F.concat_ws(
        " ", F.col("rank").cast("string"), validated_links("links")
    )
    return F.concat_ws("\t", validated_id("node_id"), rank_and_links)


def write_state(state: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write ``(node_id, rank, links)`` rows with full-precision ranks, then mark the directory complete."""
    write_lines(state, state_line(), folder, compression=compression)
    filesystem.mark_finished(state.sparkSession, folder)


def read_raw_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot as ``(node_id, rank, links)`` without deduplication, with ``links`` as a string."""
    return parse_state(read_lines(spark, folder)).select(
        "node_id", "rank", join_links("links").alias("links")
    )


def write_rank_state(graph: Graph, ranks: DataFrame, folder: str) -> None:
    """Write a snapshot of each node's rank and sorted links."""
    write_state(attach_links(graph.edges, ranks.select("node_id", "rank")), folder)


class SnapshotFolder:
    """Snapshot store for one run, with subdirectories named ``<prefix><step>``.

    A snapshot is valid only once marked complete, and is immutable afterwards. Every snapshot contains
    all links, so a ``compression`` codec such as ``"gzip"`` is worthwhile when saving every step.
    Compressed snapshots are read transparently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = STEP_PREFIX,
        compression: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self._prefix = prefix
        self._compression = compression

    def path(self, step: int) -> str:
        return f"{self.root}/{self._prefix}{step}"

    def quarantine(self, label: str) -> str:
        """Return a unique path under the snapshot root for the records quarantined by one run attempt."""
        return f"{self.root}/quarantine/{label}-{uuid.uuid4().hex}"

    def all_steps(self) -> list[int]:
        """Return all steps that have a snapshot directory, complete or not, in ascending order."""
        pattern = re.compile(rf"{re.escape(self._prefix)}(0|-?[1-9]\d*)")
        names = filesystem.list_names(self.spark, self.root)
        return sorted(
            int(match[1]) for name in names if (match := pattern.fullmatch(name))
        )

    def finished_steps(self) -> list[int]:
        return [
            step
            for step in self.all_steps()
            if filesystem.is_finished(self.spark, self.path(step))
        ]

    def lines(self, steps: Sequence[int], numbered: bool = False) -> DataFrame:
        """Read the lines of the given snapshots with a ``step`` column, plus ``line_no`` if ``numbered``."""
        reader = read_numbered_lines if numbered else read_lines
        step_col = F.regexp_extract(
            "file_name", rf"\Q{self._prefix}\E(-?\d+)/[^/]*\z", 1
        ).cast("long")
        return reader(self.spark, [self.path(step) for step in steps]).select(
            step_col.alias("step"), "*"
        )

    def write(self, step: int, state: DataFrame) -> None:
        """Write a step's snapshot. Partial output from an interrupted run is archived for inspection."""
        folder = self.path(step)
        if filesystem.is_finished(self.spark, folder):
            raise FileExistsError(f"{folder} already holds a finished snapshot")
        filesystem.archive_existing(self.spark, folder)
        write_state(state, folder, self._compression)


def _split_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, giving invalid ones a null rank. Filtering them after aggregation avoids parsing twice."""
    line = F.col("line")
    raw_columns = {
        "node_id": token_at(line, 0),
        "rank": token_at(line, 1),
        "links": tokens(line),
    }
    parsed_columns = {
        "rank": parse_rank(F.col("rank")),
        "links": tokens_from(F.col("links"), 2),
    }
    return lines.withColumns(raw_columns).withColumns(parsed_columns)
