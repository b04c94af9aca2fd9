"""Utilities for the cluster's shared file system, addressed by any Hadoop URI.

PySpark has no file system API, so this is the only module that calls the JVM directly.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession

from laborlake.schemas import LOAD_YEAR_COLUMN

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Lake:
    """Paths of the zones and side outputs under a data lake's root directory."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def raw_pattern(self) -> str:
        return f"{self.raw}/{LOAD_YEAR_COLUMN}=*/*.parquet"

    @property
    def processed(self) -> str:
        return f"{self.root}/processed"

    def warehouse(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a small directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog would resolve a relative path against its warehouse directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file unless it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local-mode sessions. It is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="laborlake-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_root().name


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory for data that backs a returned DataFrame.

    An application's scratch paths share one parent directory, which can be cleaned up after it exits.
    """
    return f"{_shared_root(spark)}/laborlake/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a temporary directory, in shared scratch space by default, and delete it if the block succeeds.

    On failure the directory is kept for recovery or inspection.
    """
    folder = (
        f"{parent}/{uuid.uuid4().hex}" if parent else scratch_folder(spark, "temporary")
    )
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    yield folder
    file_system.delete(hadoop_path, True)
