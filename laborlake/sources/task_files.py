"""List, read and move files on executors, so the full file list is never collected in one process.

Python workers cannot access Hadoop connectors, so they use Arrow file systems instead.
"""

import posixpath
import re
from collections import deque
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.scaling.reuse import create_literal_df, materialize
from laborlake.session import get_shuffle_partitions

# After listing this many entries, a task defers its unvisited subdirectories to the next pass.
ENTRIES_PER_TASK = 10_000
# After buffering this many bytes, a task emits a batch before opening the next file.
CONTENT_BATCH_BYTES = 1024 * 1024

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a percent-encoded Hadoop URI."""
    file_system, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return file_system, path.rstrip("/")


def _walk(
    uri: str, names: str, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matching files under the given directories. Rows with a null size are unvisited directories."""
    file_system, root = open_file_system(uri)
    for batch in batches:
        pending_dirs, inputs_remaining = deque(batch["path"].to_pylist()), len(batch)
        while pending_dirs and (inputs_remaining > 0 or budget > 0):
            entries = file_system.get_file_info(
                fs.FileSelector(f"{root}/{pending_dirs.popleft()}".rstrip("/"))
            )
            inputs_remaining = inputs_remaining - 1
            budget = budget - len(entries)
            pending_dirs += [
                entry.path[len(root) + 1 :]
                for entry in entries
                if entry.type == fs.FileType.Directory
            ]
            files = [
                {
                    "path": entry.path[len(root) + 1 :],
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                }
                for entry in entries
                if entry.is_file and re.fullmatch(names, entry.base_name, re.DOTALL)
            ]
            yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"path": folder} for folder in pending_dirs], _LISTING_SCHEMA
        )


def list_files(spark: SparkSession, folder: str, names: str) -> DataFrame:
    """Recursively list ``path`` (relative), ``size_bytes`` and ``modified_at`` of files whose names match a regex.

    Unlike Spark's built-in listing, this includes empty files and paths starting with a dot or an underscore.
    """
    walk = partial(_walk, storage.to_uri(spark, folder), names, ENTRIES_PER_TASK)
    pending_dirs = create_literal_df(spark, [("",)], {"path": "string"})
    files = None
    while True:
        entries = materialize(
            pending_dirs.mapInArrow(
                walk, "path string, size_bytes bigint, modified_at timestamp"
            )
        )
        files = entries if files is None else files.union(entries)
        pending_dirs = entries.filter(F.isnull("size_bytes"))
        if pending_dirs.isEmpty():
            return files.filter(F.isnotnull("size_bytes"))
        pending_dirs = pending_dirs.repartition(get_shuffle_partitions(spark), "path")


def _read_files(uri: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each file's full content in order, rebatched by size since a small batch of paths can name large files."""
    file_system, root = open_file_system(uri)
    for paths in batches:
        contents, buffered_bytes = [], 0
        for relative_path in paths.to_pylist():
            with file_system.open_input_stream(
                f"{root}/{relative_path}", compression=None
            ) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= CONTENT_BATCH_BYTES:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
        if contents:
            yield pa.array(contents, pa.binary())


def read_file_content(spark: SparkSession, folder: str, path: Column) -> Column:
    """Read the file at ``path`` under ``folder`` as a binary column. Files of filtered-out rows are not opened."""
    uri = storage.to_uri(spark, folder)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_files(uri, batches)

    return F.arrow_udf(read, "binary")(path)


def move_files(moves: DataFrame, folder: str) -> None:
    """Move each ``source`` to its ``target``, both relative to ``folder``. Already completed moves are skipped."""
    uri = storage.to_uri(moves.sparkSession, folder)

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(uri)
        for batch in batches:
            for source, target in (
                (f"{root}/{row['source']}", f"{root}/{row['target']}")
                for row in batch.to_pylist()
            ):
                file_system.create_dir(posixpath.dirname(target))
                try:
                    file_system.move(source, target)
                except OSError:
                    if (
                        file_system.get_file_info(source).is_file
                        or not file_system.get_file_info(target).is_file
                    ):
                        raise
            yield batch

    repartitioned = moves.repartition(
        moves.sparkSession.sparkContext.defaultParallelism, "source"
    )
    repartitioned.mapInArrow(move_partition, moves.schema).write.save(
        format="noop", mode="append"
    )
