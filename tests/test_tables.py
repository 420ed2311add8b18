"""Tests for versioned tables, merges and partition overwrites."""

import random
from pathlib import Path

import pytest

from linktide import cli
from linktide.plans.literals import literal_table
from linktide.sources.tables import VersionedTable, publish_table, replace_partition
from tests.helpers import collect_by_key, count_scanned_rows, collect_sorted_rows

SCHEMA = "name string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"])


def rows(spark, **values):
    changes = [(name, value, value is None) for name, value in values.items()]
    return literal_table(spark, changes, f"{SCHEMA}, deleted boolean").coalesce(1)


def test_merge_applies_inserts_updates_and_deletes(spark, table):
    assert (table.latest_version(), table.read().count()) == (None, 0)
    table.replace(rows(spark, a=1, b=2, c=3))
    table.merge(rows(spark, a=None, b=20, d=4))
    table.merge(rows(spark, a=100, d=None, z=None))
    assert collect_by_key(table.read()) == {"a": 100, "b": 20, "c": 3}
    assert collect_by_key(table.read(before=2)) == {"b": 20, "c": 3, "d": 4}
    assert collect_by_key(table.lookup(rows(spark, c=0, d=0))) == {"c": 3}


def test_accumulate_is_idempotent_per_version(spark, table):
    for _ in range(2):
        table.accumulate(rows(spark, a=1), version=1)
        table.accumulate(rows(spark, a=2, b=5), version=2)
    table.accumulate(rows(spark, b=-5), version=3, delete_if="value = 0")
    assert collect_by_key(table.read()) == {"a": 3}


def test_failed_merge_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, a=1))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS name", "IF(id = 7, raise_error('stop'), id) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df)
    assert collect_by_key(table.read()) == {"a": 1}
    table.merge(rows(spark, b=2))
    assert (table.latest_version(), collect_by_key(table.read())) == (
        1,
        {"a": 1, "b": 2},
    )


def test_writer_compacts_merges_and_removes_only_its_own_versions(
    spark, table, tmp_path
):
    VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["name"]).replace(
        rows(spark, old=0)
    )
    rng, expected = random.Random(2), {"old": 0}
    for value in range(28):
        changes = {name: rng.choice([value, None]) for name in rng.sample("abcdef", 2)}
        table.merge(rows(spark, **changes))
        expected |= changes
    assert collect_by_key(table.read()) == {
        name: value for name, value in expected.items() if value is not None
    }
    assert sorted(
        int(version_dir.name[:10]) for version_dir in (tmp_path / "table").iterdir()
    ) == [0, *range(18, 29)]


def test_cli_lists_outdated_versions_from_previous_writers(spark, tmp_path, capsys):
    for value in range(4):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, ["name"])
        table.replace(rows(spark, a=value))
        table.merge(rows(spark, b=value))
    cli.main(["outdated", str(tmp_path)])
    assert [int(Path(line).name[:10]) for line in capsys.readouterr().out.split()] == [
        0,
        1,
        2,
        3,
    ]


def test_point_lookup_avoids_full_table_scan(spark, table):
    table.replace(spark.range(1_000_000).selectExpr("'n' || id AS name", "id AS value"))
    table.merge(spark.range(200_000).selectExpr("'n' || id AS name", "-id AS value"))
    actual_df = table.lookup(rows(spark, n777=0))
    assert count_scanned_rows(actual_df) < 100_000
    assert collect_by_key(actual_df) == {"n777": -777}


def test_replace_partition_overwrites_only_target_partition(spark, tmp_path):
    path = str(tmp_path / "table")
    publish_table(rows(spark, a=1, b=1, c=2), path, "value")
    replace_partition(rows(spark, x=1, y=2), path, "value", 1)
    assert collect_sorted_rows(spark.read.parquet(path).select("name", "value")) == [
        ("c", 2),
        ("x", 1),
    ]
