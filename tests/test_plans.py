"""Tests for the skew handling, partitioning and staging utilities, and the query plans they produce."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import linktide as lt
from linktide.jobs import rank_analysis, structure
from linktide.plans import ordering
from linktide.plans.literals import literal_table
from linktide.plans.loop import MAX_PARTITION_BYTES, LinkLoop, partition_count
from linktide.plans.skew import (
    explode_range,
    estimate_hot_keys,
    salted_join,
    tiled_join,
)
from linktide.plans.staging import (
    checkpoint,
    materialize,
    shared_root,
    stage,
    staging_scope,
)
from linktide.session import scoped_settings
from tests.helpers import collect_by_key, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which about half the rows share one key and about half share one score."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([0, row_id]),
            row_id,
            rng.choice([1.0, float(row_id % 50)]),
            rng.choice([None, row_id]),
        )
        for row_id in range(600)
    ]
    return literal_table(
        spark, rows, "key bigint, row bigint, score double, note bigint"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_sorted_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    tags = [(0, "a"), (0, "b"), *((key, "c") for key in range(1, 300))]
    lookup_df = literal_table(spark, tags, "key bigint, tag string")
    assert collect_sorted_rows(
        salted_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, skewed):
    lookup_df = spark.range(600).toDF("key")
    assert len(estimate_hot_keys(skewed, "key").hashes) == 1
    assert (
        largest_partition_fraction(salted_join(skewed, lookup_df, "key"))
        < 0.25
        < 0.45
        < largest_partition_fraction(skewed.join(lookup_df, "key"))
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = materialize(
        spark.range(0, 640, 1, 32).select(F.lit(0).cast("long").alias("key"))
    )
    assert (
        largest_partition_fraction(
            salted_join(duplicates_df, spark.range(5).toDF("key"), "key")
        )
        <= 0.5
    )


def test_salts_are_unaffected_by_floating_point_error(spark, as_if_large, skewed):
    hot_keys = estimate_hot_keys(skewed, "key")
    perturbed_df = skewed.withColumn("score", F.col("score") + 1e-13)
    assert collect_sorted_rows(
        hot_keys.scatter(skewed, "key").drop("score")
    ) == collect_sorted_rows(hot_keys.scatter(perturbed_df, "key").drop("score"))


def test_salted_join_rejects_mismatched_key_types_and_full_outer_join(spark, skewed):
    with pytest.raises(TypeError):
        salted_join(skewed, spark.range(5).selectExpr("int(id) AS key"), "key")
    with pytest.raises(ValueError):
        salted_join(skewed, spark.range(5).toDF("key"), "key", "full")


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert collect_sorted_rows(
        df.filter(estimate_hot_keys(df, "key").holds("key")).distinct()
    ) == [(0,)]


def test_hot_key_count_scales_with_shuffle_partitions(spark, as_if_large):
    df = spark.range(6_000).select((F.col("id") % 1_200).alias("key"))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert len(estimate_hot_keys(df, "key").hashes) == 1_200


def test_tiled_join_distributes_hot_key_output_across_partitions(
    spark, as_if_large, skewed
):
    left_df = skewed.select("key", "row")
    right_df = skewed.filter("row < 200").selectExpr("key", "row AS other")
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_partition_fraction(joined_df) < 0.3


def test_ranges_are_exploded_in_blocks(spark):
    sizes_df = literal_table(
        spark, [(size,) for size in (0, 1, 4, 5, 8, 11)], "size bigint"
    )
    expected = [
        (size, number) for size in (1, 4, 5, 8, 11) for number in range(1, size + 1)
    ]
    assert (
        collect_sorted_rows(explode_range(sizes_df, "size", "number", block=4))
        == expected
    )


def test_ordering_helpers_match_window_functions(spark, as_if_large, skewed):
    order_by = [F.desc("score"), "row"]
    key_window = Window.partitionBy("key")
    hot_keys = estimate_hot_keys(skewed, "key")

    def assert_columns_match(df, **expected):
        assert collect_by_key(df.select("row", *expected)) == collect_by_key(
            skewed.select("row", *expected.values())
        )

    group_row_number = F.row_number().over(key_window.orderBy(*order_by))
    assert_columns_match(
        ordering.with_position(skewed, order_by),
        position=F.row_number().over(Window.orderBy(*order_by)),
    )
    assert_columns_match(
        ordering.with_group_position(skewed, ["key"], order_by),
        position=group_row_number,
        group_size=F.count("*").over(key_window),
    )
    assert_columns_match(
        ordering.with_skewed_position(skewed, ["key"], order_by, hot_keys),
        position=group_row_number,
    )
    score_window = key_window.orderBy(F.desc("score"))
    tie_spans_df = ordering.with_tie_span(skewed, ["key"], "score", "row")
    assert_columns_match(
        tie_spans_df,
        first_position=F.rank().over(score_window),
        last_position=F.count("*").over(score_window),
    )
    preceding_window = key_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    for value in (F.col("note"), F.when(F.col("row") % 97 == 0, F.col("row"))):
        previous_values_df = ordering.with_previous_value(
            skewed, ["key"], order_by, value, "found", hot_keys
        )
        assert_columns_match(
            previous_values_df,
            found=F.last(value, ignorenulls=True).over(preceding_window),
        )


def test_loop_iteration_uses_single_shuffle_with_partial_aggregation(spark, plan_of):
    links_df = materialize(spark.range(100).selectExpr("id AS src", "id % 7 AS dst"))
    with LinkLoop(links_df, 200) as loop:
        state_df = loop.commit(
            loop.align(spark.range(100).withColumn("value", F.lit(1)))
        ).rows
        for _ in range(2):
            next_state_df = loop.deliver(
                state_df.drop("value"), state_df, value=F.sum("value")
            )
            plan = plan_of(next_state_df)
            state_df = loop.commit(next_state_df).rows
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "partial_sum" in plan
    assert "Broadcast" not in plan and "SortMergeJoin" not in plan


def test_loop_distributes_hub_links_across_partitions(spark, as_if_large):
    links_df = materialize(
        spark.range(200_000).selectExpr("IF(id % 2 = 0, 0, id) AS src", "id AS dst")
    )
    with LinkLoop(links_df, 400_000) as loop:
        messages_df = loop.send(loop.align(spark.range(200_000)))
        partition_sizes = collect_by_key(
            messages_df.groupBy(F.spark_partition_id()).count()
        )
    assert (
        sum(partition_sizes.values()) == 200_000
        and max(partition_sizes.values()) < 75_000
    )


def test_loop_distributes_skewed_multi_source_state_across_partitions(
    spark, as_if_large
):
    links_df = materialize(spark.range(100).selectExpr("id AS src", "id + 1 AS dst"))
    state_df = materialize(
        spark.range(2_000).selectExpr("id AS start", "IF(id < 100, id, 7) AS id")
    )
    with LinkLoop(links_df, 8 * MAX_PARTITION_BYTES, row_bytes=1) as loop:
        messages_df = loop.send_crowd(state_df, estimate_hot_keys(state_df, "id"))
        assert collect_sorted_rows(
            messages_df.select("start", "dst")
        ) == collect_sorted_rows(state_df.selectExpr("start", "id + 1"))
        assert (
            largest_partition_fraction(messages_df)
            < 0.3
            < 0.9
            < largest_partition_fraction(loop.send_crowd(state_df))
        )


def test_loop_restores_session_config_and_deletes_stale_state(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), LinkLoop(
        spark.range(3).selectExpr("id AS src", "id AS dst"), 6
    ) as loop:
        first_state = loop.commit(spark.range(3))
        second_state = loop.commit(spark.range(4))
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
    assert [
        Path(state.folder.path.removeprefix("file:")).exists()
        for state in (first_state, second_state)
    ] == [False, True]


def test_partition_count_scales_with_data_size(spark):
    assert partition_count(spark, 0) == 2
    assert 10**12 / partition_count(spark, 10**12) < 10**7


def test_staging_scope_deletes_only_its_own_directories(spark):
    staged_outside = stage(spark.range(3))
    with staging_scope():
        staged_inside = [
            stage(spark.range(3)),
            checkpoint(spark.range(3), most=F.max("id")),
        ]
        assert staged_inside[1].metrics == {"count": 3, "most": 2}
    paths = [
        Path(staged.folder.path.removeprefix("file:"))
        for staged in (staged_outside, *staged_inside)
    ]
    assert [path.exists() for path in paths] == [True, False, False]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)


def test_top_k_avoids_full_sort(spark, data_root, plan_of):
    ranks_df = spark.range(99).selectExpr("'n' || id AS node_id", "id AS rank")
    assert "TakeOrderedAndProject" in plan_of(lt.top_k(ranks_df))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(rank_analysis.top_k(spark, str(data_root / "sf0.001"))),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root, plan_of):
    data_dir = str(data_root / "sf0.001")
    assert re.search(
        r"PushedFilters: \[[^\]]*\(step,",
        plan_of(rank_analysis.inbound_mass(spark, data_dir)),
    )
    schemas = set(
        re.findall(
            r"ReadSchema: (\S+)", plan_of(structure.degree_profile(spark, data_dir))
        )
    )
    assert schemas == {"struct<src:string,dst:string>", "struct<node_id:string>"}
