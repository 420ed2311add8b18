"""Compare each job that has a SQL equivalent with its reference query on sample, edge-case and empty data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from linktide.jobs import structure, structure_sql
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_sql,
    write_crawl_dataset,
)
from tests.odd_crawl import EDGE_CASE_TABLES

JOB_MODULES = "text_graph text_ranking snapshots rank_analysis table_ranking structure sites changes".split()
MAX_CONCURRENT_JOBS = 4


def get_jobs_with_sql():
    """Yield (job, SQL statement) test cases, matching each job to the constant with its name in uppercase."""
    for module_name in JOB_MODULES:
        job_module = importlib.import_module(f"linktide.jobs.{module_name}")
        for name, statement in vars(
            importlib.import_module(f"linktide.jobs.{module_name}_sql")
        ).items():
            if name.isupper() and callable(
                job := getattr(job_module, name.lower(), None)
            ):
                yield pytest.param(job, statement, id=job.__name__)
    yield pytest.param(
        structure.approx_mirror_nodes,
        structure_sql.MIRROR_NODES,
        id="approx_mirror_nodes",
    )


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def crawl(request, spark, data_root, tmp_path_factory):
    """Yield a dataset directory and futures for the selected jobs, which run concurrently in separate sessions.

    The edge-case dataset runs with the query plans for large data.
    """
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
    else:
        data_dir = write_crawl_dataset(
            tmp_path_factory.mktemp("crawl"),
            **(EDGE_CASE_TABLES if request.param == "odd" else {}),
        )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return job(session, data_dir).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        settings = LARGE_DATA_SETTINGS if request.param == "odd" else {}
        yield data_dir, {
            case["job"]: pool.submit(run_job, case["job"])
            for case in cases
            if case["crawl"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "statement"), list(get_jobs_with_sql()))
def test_job_matches_reference_sql(crawl, job, statement):
    data_dir, futures = crawl
    assert_same_rows(futures[job].result(), run_sql(statement, data_dir))
