"""Distributed row numbering and lag operations that avoid sending a whole group to one task.

A window function sorts each group in a single task. Here the rows are instead split into range
partitions (slices) of similar size, and only per-slice summary rows are combined across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linktide.plans.skew import HotKeys
from linktide.plans.staging import materialize

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"
_ROW_COLUMN = "_row"


def sorted_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort ``df`` and add each row's slice (partition) ID and a row ID that is consecutive within the slice."""
    index_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        _ROW_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(index_cols))


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a global 1-based row number. ``order_by`` must not produce ties."""
    sorted_df = sorted_slices(df, order_by)
    slice_stats = sorted(_slice_sizes(sorted_df, []).collect())
    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 1)
    for stats, first_position in zip(
        slice_stats, accumulate((stats["size"] for stats in slice_stats), initial=1)
    ):
        offsets[stats[SLICE_COLUMN]] = first_position - stats["first_row"]
    return sorted_df.withColumn(
        "position", F.col(_ROW_COLUMN) + F.lit(offsets)[F.col(SLICE_COLUMN)]
    ).drop(SLICE_COLUMN, _ROW_COLUMN)


def with_group_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group, and ``group_size``. Intended for large groups."""
    return _assign_slice_positions(
        sorted_slices(df, [*group_cols, *order_by]), group_cols
    ).drop(SLICE_COLUMN)


def with_skewed_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, hot: HotKeys
) -> DataFrame:
    """Add ``position`` within each group, using range partitioning for ``hot`` groups and a window for the rest."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
    )
    small_groups = df.filter(~hot.holds(*group_cols)).withColumn("position", row_number)
    if not hot:
        return small_groups
    hot_groups = with_group_position(
        df.filter(hot.holds(*group_cols)), group_cols, order_by
    )
    return small_groups.unionByName(hot_groups.drop("group_size"))


def with_tie_span(
    df: DataFrame, group_cols: Sequence[str], score_col: str, unique_col: str
) -> DataFrame:
    """Add the ``first_position`` and ``last_position`` shared by tied rows in a group, by descending score.

    Using ``unique_col`` as a tiebreaker lets a very common score span several slices.
    """
    numbered = _assign_slice_positions(
        sorted_slices(df, [*group_cols, F.desc(score_col), unique_col]), group_cols
    )
    join_keys = [*group_cols, score_col, SLICE_COLUMN]
    tie_window = Window.partitionBy(*group_cols, score_col)
    spans = numbered.groupBy(*join_keys).agg(
        F.min(F.min("position")).over(tie_window).alias("first_position"),
        F.max(F.max("position")).over(tie_window).alias("last_position"),
    )
    return numbered.join(spans, join_keys).drop(SLICE_COLUMN, "position", "group_size")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position``.

    For ``k`` below 1,000, Spark limits every group to ``k`` rows per task before the shuffle.
    """
    numbered = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("long")
    )


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    hot: HotKeys,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` among the preceding rows of each row's group."""
    small_groups = df.filter(~hot.holds(*group_cols)).withColumn(
        output_col, _last_non_null_before(value, group_cols, order_by)
    )
    if not hot:
        return small_groups
    sorted_df = sorted_slices(
        df.filter(hot.holds(*group_cols)), [*group_cols, *order_by]
    )
    last_in_slice = F.max_by(value, F.when(value.isNotNull(), F.col(_ROW_COLUMN)))
    fill_values = sorted_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        _last_non_null_before(last_in_slice, group_cols, [SLICE_COLUMN]).alias(
            "_carried"
        )
    )
    hot_groups = sorted_df.join(
        materialize(fill_values), [*group_cols, SLICE_COLUMN]
    ).withColumn(
        output_col,
        F.coalesce(
            _last_non_null_before(value, [*group_cols, SLICE_COLUMN], [_ROW_COLUMN]),
            "_carried",
        ),
    )
    return small_groups.unionByName(hot_groups.select(*small_groups.columns))


def _last_non_null_before(
    value: Column, group_cols: Sequence[str], order_by: Order
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(preceding_window)


def _slice_sizes(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols, SLICE_COLUMN).agg(
        F.count("*").alias("size"), F.min(_ROW_COLUMN).alias("first_row")
    )


def _assign_slice_positions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("size").over(group_window.orderBy(SLICE_COLUMN)) - F.col(
        "size"
    )
    offsets = _slice_sizes(df, group_cols).select(
        *group_cols,
        SLICE_COLUMN,
        (preceding_count + 1 - F.col("first_row")).alias("_shift"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    with_offsets = df.join(materialize(offsets), [*group_cols, SLICE_COLUMN])
    return with_offsets.withColumn(
        "position", F.col(_ROW_COLUMN) + F.col("_shift")
    ).drop(_ROW_COLUMN, "_shift")
