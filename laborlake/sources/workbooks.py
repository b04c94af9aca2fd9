"""Discover landed workbooks and decode them into sheet rows.

A *files* DataFrame has ``file_id``, ``source_file``, ``modified_at`` and ``content``. It comes
from a landing folder, or from a Parquet archive of a versioned folder, which scales better to many
small files. A *sheet* DataFrame has ``source_file``, ``row_no``, ``last_row_no`` and ``cells``.
Each row includes its row number and the sheet's row count, so trimming needs no shuffle.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from laborlake.functions.file_names import (
    WORKBOOK_SUFFIX,
    file_year,
    encoded_name_pattern,
    decode_storage_path,
    two_digit_year,
    year_range,
)
from laborlake.functions.rules import first_matching_rule
from laborlake.scaling.skew import salted_join
from laborlake.schemas import (
    FIRST_YEAR,
    LAST_YEAR,
    WORKBOOK_FILES_SCHEMA,
    Schema,
    to_ddl,
)
from laborlake.session import limit_arrow_batch_size
from laborlake.sources._xlsx import Cells, read_first_sheet
from laborlake.sources.task_files import read_file_content, list_files

WORKBOOK_NAME_PATTERN = f".*{re.escape(WORKBOOK_SUFFIX)}"

# Called with a file's non-content columns, the non-empty rows of its first sheet, and the read error, if any.
SheetReader = Callable[[dict, dict[int, Cells], str | None], Iterable[tuple]]

_DECODED_SCHEMA = {
    "row_no": "int",
    "last_row_no": "int",
    "cells": "array<string>",
    "error": "string",
}
_CELLS_PER_BATCH = 200_000
_BYTES_PER_TASK = 8 * 1024 * 1024


def list_workbook_files(
    spark: SparkSession, folder: str, names: str = WORKBOOK_NAME_PATTERN
) -> DataFrame:
    """List files like :func:`scan_workbook_files` without opening them. A rewritten file gets a new ``file_id``."""
    listing = list_files(spark, folder, encoded_name_pattern(names)).withColumn(
        "source_file", decode_storage_path(F.col("path"))
    )
    return listing.withColumn(
        "file_id", F.xxhash64("source_file", "modified_at", "size_bytes")
    )


def open_workbook_files(listing: DataFrame, folder: str) -> DataFrame:
    """Load a :func:`list_workbook_files` listing as a *files* DataFrame, scaling partition count with total size."""
    spark = listing.sparkSession
    total_bytes = listing.agg(F.sum("size_bytes")).first()[0] or 0
    files = listing.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK),
        "file_id",
    )
    return files.withColumn(
        "content", read_file_content(spark, folder, F.col("path"))
    ).select(*WORKBOOK_FILES_SCHEMA)


def scan_workbook_files(
    spark: SparkSession, folder: str, names: str = WORKBOOK_NAME_PATTERN
) -> DataFrame:
    """Recursively read files whose names match a regex, with paths relative to the landing folder.

    Other files are never opened. Empty files are included so that failed downloads are reported.
    """
    return open_workbook_files(list_workbook_files(spark, folder, names), folder)


def select_year_files(
    files: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Add ``file_year`` from the file name and keep the employment workbooks within the year range."""
    return files.withColumn(
        "file_year", file_year(F.col("source_file"), first, last)
    ).dropna(subset="file_year")


def summarize_versions(files: DataFrame) -> DataFrame:
    """Return the ``versions`` count and ``latest_id`` for each path, breaking ties by highest file ID."""
    latest_id = F.max(F.struct("modified_at", "file_id"))["file_id"]
    return files.groupBy("source_file").agg(
        F.count("*").alias("versions"), latest_id.alias("latest_id")
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest version of each path. File content is only joined against the small set of superseded IDs."""
    superseded_ids = files.select("file_id").exceptAll(
        summarize_versions(files).select("latest_id")
    )
    return files.join(superseded_ids, "file_id", "left_anti").select(files.columns)


def explain_file_selection(
    files: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Assign each version a ``status``: selected for a load of the year range, or the reason it is skipped."""
    path = F.col("source_file")
    listing = files.select(
        "file_id",
        "source_file",
        file_year(path, first, last).alias("file_year"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )
    status = first_matching_rule(
        {
            "not_xlsx": ~path.endswith(WORKBOOK_SUFFIX),
            "other_name": two_digit_year(path).isNull(),
            "out_of_range": F.col("file_year").isNull(),
            "superseded": F.col("file_id") != F.col("latest_id"),
        },
        otherwise="selected",
    )
    return salted_join(listing, summarize_versions(files), ["source_file"]).select(
        "file_id", "source_file", "file_year", status.alias("status"), "size_bytes"
    )


def find_years_without_files(
    files: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> list[int]:
    """Return the years in the range that have no employment workbook."""
    available_years = (
        select_year_files(files, first, last).select("file_year").distinct().collect()
    )
    return sorted(
        set(year_range(first, last)) - {row.file_year for row in available_years}
    )


def _try_read_first_sheet(content: bytes) -> tuple[dict[int, Cells], str | None]:
    try:
        return read_first_sheet(content), None
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise many exception types, and one bad file must not fail the others.
        return {}, f"{type(error).__name__}: {error}"


def map_first_sheets(
    files: DataFrame, sheet_reader: SheetReader, schema: Schema
) -> DataFrame:
    """Replace ``content`` with the records ``sheet_reader`` yields per file. Their ``schema`` must include ``cells``.

    A task buffers only a few MB of files at a time, regardless of file count. Larger files are never split.
    """
    limit_arrow_batch_size(files.sparkSession)
    arrow_types = [
        to_arrow_type(field.dataType) for field in StructType.fromDDL(to_ddl(schema))
    ]
    cells_index = list(schema).index("cells")

    def build_record_batch(
        metadata: pa.RecordBatch, file_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        batch = metadata.take(pa.array(file_indices))
        for name, values, arrow_type in zip(schema, zip(*records), arrow_types):
            batch = batch.append_column(name, pa.array(values, arrow_type))
        return batch

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            file_indices, records, cell_count = [], [], 0
            for file_index, (file, content) in enumerate(
                zip(metadata.to_pylist(), batch["content"])
            ):
                for record in sheet_reader(
                    file, *_try_read_first_sheet(content.as_py())
                ):
                    file_indices.append(file_index)
                    records.append(record)
                    cell_count += len(record[cells_index])
                    if cell_count >= _CELLS_PER_BATCH:
                        yield build_record_batch(metadata, file_indices, records)
                        file_indices, records, cell_count = [], [], 0
            if records:
                yield build_record_batch(metadata, file_indices, records)

    return files.mapInArrow(
        decode_partition, to_ddl({**dict(files.drop("content").dtypes), **schema})
    )


def _iter_sheet_rows(
    pad: bool, _file: dict, rows: dict[int, Cells], error: str | None
) -> Iterator[tuple]:
    if not rows:
        yield None, 0, [], error
        return
    last_row_no = max(rows)
    padding = [None] * max(map(len, rows.values())) if pad else []
    for row_no in range(1, last_row_no + 1):
        cells = rows.get(row_no, [])
        yield row_no, last_row_no, cells + padding[len(cells) :], None


def decode_first_sheets(files: DataFrame, pad: bool = True) -> DataFrame:
    """Explode ``content`` into one row per sheet row, including blank rows. Other columns are preserved.

    No file is dropped: an empty or unreadable one produces a single row with a null ``row_no``,
    with any read failure in ``error``. Spark cannot push filters down through this step, so
    filter the files first. If ``pad`` is false, each row ends at its last non-empty cell.
    """
    return map_first_sheets(files, partial(_iter_sheet_rows, pad), _DECODED_SCHEMA)


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Select the sheet rows from the output of :func:`decode_first_sheets`."""
    return decoded_df.dropna(subset="row_no").drop("error")


def select_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Select the files that :func:`decode_first_sheets` could not read, each with its ``error``."""
    return decoded_df.dropna(subset="error").drop("row_no", "last_row_no", "cells")


def read_workbooks(files: DataFrame) -> DataFrame:
    """Read the first sheet of every readable workbook as rows of positional string cells."""
    return sheet_rows(decode_first_sheets(files))
