"""Ready-to-run jobs over a crawl dataset.

Each job takes a SparkSession and the dataset directory and returns a DataFrame. Jobs that write files
also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A failed
job can be rerun with the same ``output_dir``. Where a job can be expressed in SQL, the adjacent
``*_sql`` module provides the equivalent DuckDB query.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from linktide import filesystem
from linktide.plans.staging import new_folder_path

_log = logging.getLogger(__name__)


def prepare_output_folder(
    spark: SparkSession,
    output_dir: str | None,
    job_name: str,
    *subpaths_to_archive: str,
) -> str:
    """Return the job's output directory, archiving any ``subpaths_to_archive`` left by a previous attempt."""
    output_path = (
        output_dir.rstrip("/") if output_dir else new_folder_path(spark, job_name)
    )
    if filesystem.is_finished(spark, output_path):
        raise FileExistsError(
            f"{output_path} already holds the results of a finished job"
        )
    for subpath in subpaths_to_archive:
        filesystem.archive_existing(spark, f"{output_path}/{subpath}")
    _log.info("%s writes to %s", job_name, output_path)
    return output_path
