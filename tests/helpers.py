"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktide.operators.graph import Graph
from linktide.plans.literals import literal_table
from linktide.plans.skew import HOT_KEY_ROWS_SETTING
from linktide.sources.adjacency import AdjacencyText
from linktide.sources.crawl import SCHEMAS

BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)

# Force small inputs through the large-data code paths: salted keys, no broadcast joins, many partitions.
LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def make_lines_df(spark, text: str) -> DataFrame:
    """Build a DataFrame of numbered lines from slash-delimited text."""
    rows = [
        ("graph.txt", line_number, line)
        for line_number, line in enumerate(text.split("/"), 1)
    ]
    return literal_table(spark, rows, SCHEMAS["adjacency_lines"])


def make_graph(spark, text: str) -> Graph:
    return AdjacencyText(make_lines_df(spark, text)).graph


def make_links_df(spark, edges) -> DataFrame:
    return literal_table(spark, list(edges), "src string, dst string")


def make_nodes_df(spark, node_ids) -> DataFrame:
    return literal_table(spark, [(node_id,) for node_id in node_ids], "node_id string")


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timezone-aware timestamps."""
    table = _to_arrow_table(df)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def collect_by_key(df: DataFrame | pa.Table, num_key_columns: int = 1) -> dict:
    """Map the leading key columns, which must be unique, to the remaining columns. One-element tuples are unwrapped."""
    rows = collect_sorted_rows(df)
    values_by_key = {
        _unwrap(row[:num_key_columns]): _unwrap(row[num_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows), "a key occurs twice"
    return values_by_key


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows output by its Parquet scans, after data skipping."""
    return sum(get_operator_row_counts(df, "Scan parquet"))


def get_operator_row_counts(df: DataFrame, operator_name: str) -> list[int]:
    """Execute a DataFrame and return the output row count of each physical operator whose name contains ``operator_name``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif operator_name in node.nodeName():
            row_counts.append(node.metrics().apply("numOutputRows").value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return row_counts


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    return [
        line
        for part_file in sorted(directory.glob("part-*"))
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def write_table(path: Path, schema: str, rows) -> None:
    """Write rows to a single Parquet file, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )


def write_crawl_dataset(data_dir: Path, **tables) -> str:
    """Write a crawl dataset and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance as summation order varies."""
    actual_table = _to_arrow_table(actual)
    assert actual_table.column_names == expected.column_names
    assert [_normalise_type(field.type) for field in actual_table.schema] == [
        _normalise_type(field.type) for field in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for found, wanted in zip(
        collect_sorted_rows(actual_table), collect_sorted_rows(expected)
    ):
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def _to_arrow_table(df: DataFrame | pa.Table) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def _normalise_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted


def _unwrap(values: tuple):
    return values[0] if len(values) == 1 else values
