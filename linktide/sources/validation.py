"""Data quality checks on numbered text lines, run before ranking a graph or resuming from a snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.functions.text import join_links
from linktide.plans.literals import literal_table
from linktide.plans.skew import salted_join
from linktide.sources.lines import filter_records
from linktide.sources.snapshots import line_rejection_reason, parse_state

_LOCATION_COLUMNS = ["file_name", "line_no"]
_UNDECLARED = "undeclared_target"


def adjacency_problems(lines: DataFrame) -> DataFrame:
    """Return one row per duplicated or undeclared node id, with its first occurrence.

    ``problem`` is ``repeated_node`` if the node's adjacency lists are identical, ``conflicting_node``
    if they differ, and ``undeclared_target`` if it only appears as a link target.
    """
    is_declaration = F.col("declares")
    location = F.struct(*_LOCATION_COLUMNS)
    declaration_count = F.count_if(is_declaration)
    problem = (
        F.when(declaration_count == 0, _UNDECLARED)
        .when(F.min("digest") != F.max("digest"), "conflicting_node")
        .when(declaration_count > 1, "repeated_node")
    )
    findings = (
        _explode_node_references(lines)
        .groupBy("node_id")
        .agg(
            problem.alias("problem"),
            F.when(declaration_count > 0, declaration_count)
            .otherwise(F.count("*"))
            .alias("occurrences"),
            F.coalesce(F.min(F.when(is_declaration, location)), F.min(location)).alias(
                "first"
            ),
        )
    )
    return findings.dropna(subset="problem").select(
        "node_id", "problem", "occurrences", "first.*"
    )


def offending_lines(lines: DataFrame, problems: DataFrame) -> DataFrame:
    """Return one row per offending line and problem type, with the affected ``node_ids``."""
    problem_keys = problems.select(
        "node_id", (F.col("problem") != _UNDECLARED).alias("declares"), "problem"
    )
    findings = salted_join(
        _explode_node_references(lines).drop("digest"),
        problem_keys,
        ["node_id", "declares"],
    )
    by_line = findings.groupBy(*_LOCATION_COLUMNS, "problem").agg(
        F.sort_array(F.collect_set("node_id")).alias("node_ids")
    )
    return lines.join(by_line, _LOCATION_COLUMNS)


def snapshot_audit(lines: DataFrame, finished_steps: Sequence[int]) -> DataFrame:
    """Count data quality issues in each snapshot that has lines or is listed in ``finished_steps``."""
    problem = F.col("problem")
    line_counts = (
        lines.select("step", line_rejection_reason(F.col("line")).alias("problem"))
        .groupBy("step")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(problem == "blank").alias("blank_lines"),
            F.count_if(problem == "missing_rank").alias("missing_ranks"),
            F.count_if(problem == "bad_rank").alias("bad_ranks"),
        )
    )
    declaration_count = F.col("declarations")
    id_counts = (
        parse_state(lines)
        .select(
            "step",
            F.posexplode(F.array_prepend("links", F.col("node_id"))).alias(
                "index", "id"
            ),
        )
        .groupBy("step", "id")
        .agg(F.count_if(F.col("index") == 0).alias("declarations"))
        .groupBy("step")
        .agg(
            F.count_if(declaration_count > 0).alias("nodes"),
            F.sum(F.greatest(declaration_count - 1, F.lit(0))).alias("surplus_lines"),
            F.count_if(declaration_count == 0).alias("undeclared_targets"),
        )
    )
    finished_df = literal_table(
        lines.sparkSession, [(step,) for step in finished_steps], "step bigint"
    )
    counts = (
        finished_df.join(line_counts, "step", "full")
        .join(id_counts, "step", "left")
        .fillna(0)
    )
    return counts.select(
        "step",
        F.col("step").isin(*finished_steps).alias("finished"),
        *counts.columns[1:],
    )


def _explode_node_references(lines: DataFrame) -> DataFrame:
    """Return one row per token, with a ``declares`` flag and, for declarations, a ``digest`` of the line's tokens."""
    records = filter_records(lines).withColumn(
        "digest", F.unhex(F.sha2(join_links("tokens"), 256))
    )
    tokens = records.select(
        *_LOCATION_COLUMNS, "digest", F.posexplode("tokens").alias("index", "node_id")
    )
    is_declaration = F.col("index") == 0
    return tokens.withColumns(
        {"declares": is_declaration, "digest": F.when(is_declaration, F.col("digest"))}
    ).drop("index")
