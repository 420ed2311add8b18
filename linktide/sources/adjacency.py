"""Read and write adjacency text: one ``node link link ...`` line per node."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.functions.text import join_links, empty_links, split_links, tokens_from
from linktide.operators.graph import Graph, raise_on_invalid_rows
from linktide.operators.lists import graph_from_lists, undeclared_targets
from linktide.plans.skew import HotKeys, hot_key_rows, estimate_hot_keys, salted_join
from linktide.plans.staging import materialize, stage
from linktide.sources.ids import validated_id, validated_links
from linktide.sources.lines import filter_records, read_lines, write_lines


def parse_declarations(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into additional ``node_id`` and ``links`` columns, dropping blank lines."""
    tokens = F.col("tokens")
    parsed_columns = {"node_id": tokens[0], "links": tokens_from(tokens, 1)}
    return filter_records(lines).withColumns(parsed_columns).drop("tokens")


def deduplicate_declarations(lines: DataFrame) -> DataFrame:
    """Return one ``(node_id, links, declarations)`` row per declared node.

    For duplicate nodes, keep the longest link list, breaking ties by the lexicographically greatest text.
    """
    candidate = F.struct(
        F.size("links").alias("size"), join_links("links").alias("text")
    )
    return (
        parse_declarations(lines)
        .select("node_id", candidate.alias("candidate"))
        .groupBy("node_id")
        .agg(
            split_links(F.max("candidate")["text"]).alias("links"),
            F.count("*").alias("declarations"),
        )
    )


class AdjacencyText:
    """A graph parsed from a DataFrame of adjacency lines, with the repairs applied to the input.

    The text is parsed and materialized once, on first use.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines

    @cached_property
    def _kept(self) -> DataFrame:
        return materialize(deduplicate_declarations(self._lines))

    @cached_property
    def undeclared(self) -> DataFrame:
        """``(node_id, mentions)`` for undeclared link targets, which become dangling nodes."""
        return materialize(undeclared_targets(self._kept))

    @property
    def lists(self) -> DataFrame:
        """``(node_id, links, declared)`` for every node, with links in input order."""
        declared = self._kept.select("node_id", "links", F.lit(True).alias("declared"))
        return declared.union(
            self.undeclared.select("node_id", empty_links(), F.lit(False))
        )

    @property
    def graph(self) -> Graph:
        return graph_from_lists(self.lists)

    def dropped(self) -> DataFrame:
        """Return the declarations removed by deduplication as ``(node_id, links, lines, reason)``."""
        duplicates = stage(
            self._kept.filter("declarations > 1")
            .withColumn("kept", join_links("links"))
            .drop("links"),
            most=F.max("declarations"),
        )
        declarations = (
            parse_declarations(self._lines)
            .withColumn("links", join_links("links"))
            .drop("line")
        )
        is_skewed = (duplicates.metrics["most"] or 0) >= hot_key_rows(
            self._lines.sparkSession
        )
        hot_keys = (
            estimate_hot_keys(declarations, "node_id") if is_skewed else HotKeys()
        )
        is_exact_duplicate = F.col("links") == F.col("kept")
        return (
            salted_join(declarations, duplicates.rows, "node_id", hot=hot_keys)
            .groupBy("node_id", "links", is_exact_duplicate.alias("is_copy"))
            .agg((F.count("*") - F.col("is_copy").cast("long")).alias("lines"))
            .filter("lines > 0")
            .selectExpr(
                "node_id",
                "links",
                "lines",
                "IF(is_copy, 'repeated_node', 'conflicting_node') AS reason",
            )
        )

    def write_repairs(self, folder: str) -> None:
        """Write the dropped declarations and undeclared targets as two Parquet tables."""
        self.dropped().write.parquet(f"{folder}/dropped_declarations")
        self.undeclared.write.parquet(f"{folder}/undeclared_targets")

    def require_valid(self) -> None:
        """Raise :class:`InvalidGraphError` with an example node if any node is duplicated or undeclared."""
        duplicates = self._kept.filter("declarations > 1").select(
            "node_id", "declarations"
        )
        raise_on_invalid_rows(
            duplicates, "node {node_id!r} is declared {declarations} times"
        )
        raise_on_invalid_rows(
            self.undeclared, "node {node_id!r} is linked to but never declared"
        )


def read_adjacency(
    spark: SparkSession, path: str, strict: bool = False
) -> AdjacencyText:
    """Read a file or directory of adjacency text. ``strict`` fails on invalid input instead of repairing it."""
    adjacency = AdjacencyText(read_lines(spark, path))
    if strict:
        adjacency.require_valid()
    return adjacency


def write_adjacency(adjacency_lists: DataFrame, folder: str) -> None:
    """Write ``(node_id, links)`` rows as text. Fails if an ID is not exactly one token."""
    write_lines(
        adjacency_lists,
        F.concat_ws(" ", validated_id("node_id"), validated_links("links")),
        folder,
    )
