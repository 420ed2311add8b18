import os
from pathlib import Path

import pytest

from linktide.plans import staging
from linktide.session import build_session, scoped_settings
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.getbasetemp() / "warehouse"),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("linktide-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def stored_rows(monkeypatch):
    """Provide a function that returns the row counts of the intermediate tables written since its last call."""
    tables, original_write = [], staging._write_table

    def write_and_record(df, reader):
        result = original_write(df, reader)
        tables.append(result[0])
        return result

    def pop_row_counts() -> list[int]:
        return [tables.pop().count() for _ in range(len(tables))]

    monkeypatch.setattr(staging, "_write_table", write_and_record)
    return pop_row_counts


@pytest.fixture(params=["small", "as_if_large"])
def both_plans(request):
    """Run a test twice: with the query plans for small inputs and with those for large inputs."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
