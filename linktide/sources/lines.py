"""Read and write text files as DataFrames with one row per line."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linktide.functions.text import has_min_tokens, tokens
from linktide.plans.literals import literal_table
from linktide.plans.staging import materialize

_SPLIT_COLUMNS = ["file_name", "split_start"]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files or directories as ``(file_name, split_start, line)``, where ``file_name`` is the full path."""
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession, paths: str | list[str], across_files: bool = False
) -> DataFrame:
    """Read ``(file_name, line_no, line)``, numbered from 1 per file, or across all files in name order.

    Input splits are read in parallel, and offsets are computed from per-split line counts only.
    """
    lines = materialize(
        read_lines(spark, paths).withColumn("counter", F.monotonically_increasing_id())
    )
    splits = lines.groupBy(*_SPLIT_COLUMNS).agg(
        F.count("*").alias("size"), F.min("counter").alias("first")
    )
    if across_files:
        sorted_splits = sorted(splits.collect())
        start_lines = accumulate((split["size"] for split in sorted_splits), initial=1)
        offset_rows = [
            (*split[:2], start - split["first"])
            for split, start in zip(sorted_splits, start_lines)
        ]
        offsets = literal_table(
            spark, offset_rows, "file_name string, split_start bigint, shift bigint"
        )
    else:
        lines_before = F.sum("size").over(
            Window.partitionBy("file_name").orderBy("split_start")
        ) - F.col("size")
        offsets = materialize(
            splits.select(
                *_SPLIT_COLUMNS, (lines_before + 1 - F.col("first")).alias("shift")
            )
        )
    return lines.join(offsets, _SPLIT_COLUMNS).selectExpr(
        "file_name", "counter + shift AS line_no", "line"
    )


def write_lines(
    df: DataFrame,
    line: Column,
    folder: str,
    *partition_by: str,
    compression: str | None = None,
) -> None:
    """Write one line per row to a new directory, optionally using a Spark ``compression`` codec.

    Readers treat a byte order mark at the start of a file as an encoding marker, so lines that begin
    with that character are prefixed with a space.
    """
    text = F.col("line")
    escaped_line = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), text)
    ).otherwise(text)
    lines = df.withColumn("line", line).select(*partition_by, escaped_line)
    lines.write.partitionBy(*partition_by).text(folder, compression=compression)


def filter_records(lines: DataFrame, min_tokens: int = 1) -> DataFrame:
    """Keep rows whose ``line`` has at least ``min_tokens`` tokens, and add a ``tokens`` column."""
    if min_tokens < 1:
        raise ValueError(f"min_tokens must be at least 1, not {min_tokens}")
    return lines.filter(has_min_tokens(F.col("line"), min_tokens)).withColumn(
        "tokens", tokens(F.col("line"))
    )
