"""Directory and small-file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
ARCHIVE_FOLDER = "_set_aside"
_COPY_BUFFER_BYTES = 1 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode("utf-8")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def concatenate(spark: SparkSession, part_paths: Iterable[str], path: str) -> None:
    """Concatenate the files in ``part_paths``, in order, into a new file. Fails if the file exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    io_utils = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part_path in part_paths:
            part_fs, part_hadoop_path = _get_fs_and_path(spark, part_path)
            with closing(part_fs.open(part_hadoop_path)) as input_stream:
                io_utils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES, False
                )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if the target exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing file or directory at ``path`` into a hidden sibling archive directory."""
    if exists(spark, path):
        parent, _, name = path.rpartition("/")
        move(spark, path, f"{parent}/{ARCHIVE_FOLDER}/{name}-{uuid.uuid4().hex}")


def is_finished(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Write the ``_SUCCESS`` marker if it is missing, since some output committers do not write one."""
    if not is_finished(spark, directory):
        write_text(spark, f"{directory}/{SUCCESS_MARKER}", "")


class ManagedFolder:
    """A uniquely named directory created by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
