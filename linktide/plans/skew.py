"""Data skew handling: detect hot keys and distribute their rows across tasks.

Which keys are treated as hot affects only load balancing, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

from linktide.plans.staging import stage

HOT_KEY_ROWS_SETTING = "spark.linktide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 40_000

TILE_ROWS = 500
RANGE_BLOCK = 50_000
SALT_COLUMN = "_salt"

_SAMPLED_ROWS_PER_HOT_KEY = 200
_SALTS_PER_PARTITION = 4
_HOT_KEYS_PER_PARTITION = 8
_STABLE_TYPES = (StringType, IntegralType, TimestampType)


@dataclass(frozen=True)
class HotKeys:
    """The 64-bit hashes of the most frequent keys, and the number of salts per key."""

    hashes: tuple[int, ...] = ()
    salts: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(
            tuple(sorted({*self.hashes, *other.hashes})), max(self.salts, other.salts)
        )

    def holds(self, *key_cols: str) -> Column:
        return F.xxhash64(*key_cols).isin(*self.hashes) if self else F.lit(False)

    def scatter(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Assign one salt to each row of a hot key.

        The salt is a hash of the row's values and partition ID, so duplicate rows are spread too. A retried
        task must produce the same salts, so columns that can vary with summation order are excluded.
        """
        stable_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _STABLE_TYPES)
        ]
        salt = F.pmod(
            F.xxhash64(*stable_cols, F.spark_partition_id()), F.lit(self.salts)
        ).cast("int")
        return df.withColumn(
            SALT_COLUMN, F.when(self.holds(*key_cols), salt).otherwise(0)
        )

    def replicate(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Replicate each row of a hot key across all salts."""
        max_salt = F.when(self.holds(*key_cols), self.salts - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a key is treated as hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_hot_keys(
    df: DataFrame, *key_cols: str, rows: int | None = None, min_rows: int = 0
) -> HotKeys:
    """Estimate which keys have too many rows for one task by sampling the key columns in a single scan.

    Returns up to eight keys per shuffle partition, most frequent first, so any other key holds less than
    an eighth of an average partition. Pass an upper bound on the row count as ``rows`` to skip the scan
    when ``df`` is small.
    """
    spark = df.sparkSession
    min_rows = max(min_rows, hot_key_rows(spark))
    if rows is not None and rows < min_rows:
        return HotKeys()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_keys = (
        df.select(*key_cols)
        .sample(fraction, seed=1)
        .groupBy(F.xxhash64(*key_cols).alias("hash"))
        .count()
        .filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"), "hash")
        .take(_HOT_KEYS_PER_PARTITION * shuffle_partitions(spark))
    )
    return HotKeys(
        tuple(row["hash"] for row in top_keys),
        _SALTS_PER_PARTITION * shuffle_partitions(spark),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup``, salting the hot keys of ``facts`` so that none overloads a task.

    Pass ``hot`` when the hot keys are already known or are cheaper to estimate upstream of ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the lookup side"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if facts.select(*join_keys).dtypes != lookup.select(*join_keys).dtypes:
        raise TypeError(
            f"{join_keys} must have the same types on both sides, or equal keys would hash differently"
        )
    if hot is None:
        hot = estimate_hot_keys(facts, *join_keys)
    if not hot:
        return facts.join(lookup, join_keys, how)
    return (
        hot.scatter(facts, *join_keys)
        .join(hot.replicate(lookup, *join_keys), [*join_keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on a many-to-many key, splitting large keys into tiles with bounded output size.

    Both sides should be materialized, as they are read twice, and should contain no duplicate rows.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / tile_rows).alias("_down"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_across"),
    )
    grid_sizes = stage(grid_sizes.filter("_down * _across > 1"))
    join_keys = [key]
    if grid_sizes.count:
        left = _replicate_across_grid(left, grid_sizes.rows, key, "_down", "_across")
        right = _replicate_across_grid(right, grid_sizes.rows, key, "_across", "_down")
        join_keys += ["_down", "_across"]
    # Use a fixed partition count, because adaptive query execution sizes tasks by input rather than output.
    return (
        left.repartition(shuffle_partitions(left.sparkSession), *join_keys)
        .join(right, join_keys)
        .drop(*join_keys[1:])
    )


def explode_range(
    df: DataFrame, count_col: str, output_col: str, block: int = RANGE_BLOCK
) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from 1 to ``count_col``, splitting long ranges across tasks."""
    size, start = F.col(count_col), F.col("_start")
    short_ranges = df.filter(size.between(1, block)).withColumn(
        "_start", F.lit(1).cast("long")
    )
    block_starts = F.explode(
        F.sequence(F.lit(1).cast("long"), size.cast("long"), F.lit(block).cast("long"))
    )
    long_ranges = df.filter(size > block).withColumn("_start", block_starts)
    blocks = short_ranges.union(
        long_ranges.repartition(
            shuffle_partitions(df.sparkSession), *long_ranges.columns
        )
    )
    return blocks.withColumn(
        output_col, F.explode(F.sequence(start, F.least(size, start + block - 1)))
    ).drop("_start")


def _replicate_across_grid(
    df: DataFrame, grid_sizes: DataFrame, key: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each row to one bucket along ``hash_axis`` and replicate it along ``replica_axis``."""
    with_grid_size = salted_join(df, grid_sizes, key, "left").fillna(
        1, [hash_axis, replica_axis]
    )
    bucketed = with_grid_size.withColumn(
        hash_axis, F.pmod(F.xxhash64(*df.columns), F.col(hash_axis))
    )
    return bucketed.withColumn(
        replica_axis,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_axis) - 1)),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
