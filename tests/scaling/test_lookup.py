from linktide.sources.tables import VersionedTable
from tests.helpers import collect_by_key


def test_bulk_lookup_avoids_full_table_shuffle(spark, shuffled_rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.replace(spark.range(100_000).selectExpr("id AS key", "id AS value"))
    table.merge(
        spark.range(2).selectExpr("id AS key", "-1 AS value", "id = 0 AS deleted")
    )
    keys_df = spark.range(-10, 3_000).selectExpr("int(id) AS key")
    actual, shuffled_count = shuffled_rows(
        lambda: collect_by_key(table.lookup(keys_df))
    )
    assert actual == {1: -1, **{key: key for key in range(2, 3_000)}}
    assert shuffled_count < 25_000
