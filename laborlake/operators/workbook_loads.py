"""Parse yearly employment workbooks with file-level validation.

Each workbook is processed by a single task, which validates it before emitting any rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import is_parsable_number
from laborlake.operators.employment import STANDARD_LAYOUT, EmploymentLayout, parse_rows
from laborlake.scaling.reuse import cached
from laborlake.schemas import (
    LOAD_YEAR_COLUMN,
    NUMERIC_SCHEMA,
    RAW_SCHEMA,
    WORKBOOK_LINEAGE_SCHEMA,
)
from laborlake.sources.workbooks import map_first_sheets

FILE_KEY = ["source_file", "file_id"]

_VALIDATION_SCHEMA = {
    "verdict": "string",
    "error": "string",
    "data_rows": "bigint",
    "unreported_cells": "bigint",
}
_RECORD_SCHEMA = {
    "row_no": "int",
    "cells": "array<string>",
    "second_year": "int",
    **_VALIDATION_SCHEMA,
}


def _iter_validated_records(
    layout: EmploymentLayout, file: dict, rows: dict[int, list], error: str | None
) -> Iterator[tuple]:
    """Yield a file-level record with a null ``row_no``, then one record per data row if the verdict is ``ok``."""
    data_row_numbers = range(
        layout.first_data_row, max(rows, default=0) - layout.footer_rows + 1
    )
    data_rows = [cells for row_no, cells in rows.items() if row_no in data_row_numbers]

    def get_distinct_values(field: str, source_rows: list[list]) -> set[str]:
        index = layout.cell_index(field)
        values = {cells[index] for cells in source_rows if index < len(cells)}
        return {
            layout.replacement if text == layout.marker else text for text in values
        } - {None}

    if error:
        verdict = "unreadable"
    elif max(map(len, rows.values()), default=0) != layout.width:
        verdict = "wrong_width"
    elif not data_row_numbers:
        verdict = "no_data"
    elif not all(
        is_parsable_number(text, sql_type)
        for field, sql_type in NUMERIC_SCHEMA.items()
        for text in get_distinct_values(field, data_rows)
    ):
        verdict = "bad_number"
    elif "file_year" in file and set(
        map(float, get_distinct_values("year", data_rows))
    ) - {file["file_year"]}:
        verdict = "wrong_year"
    else:
        verdict = "ok"

    second_data_row = [
        rows.get(row_no, []) for row_no in data_row_numbers[1:2] if verdict == "ok"
    ]
    second_year = next(
        (int(float(text)) for text in get_distinct_values("year", second_data_row)),
        None,
    )
    counts = (
        (None, None)
        if error
        else (
            len(data_row_numbers),
            sum(cells.count(layout.marker) for cells in data_rows),
        )
    )
    yield None, [], second_year, verdict, error, *counts
    for row_no in data_row_numbers if verdict == "ok" else ():
        cells = rows.get(row_no, [])
        yield row_no, cells + [None] * (layout.width - len(cells)), second_year, *[
            None
        ] * len(_VALIDATION_SCHEMA)


def is_accepted() -> Column:
    """Check whether a file passed validation. A well-formed sheet with no data rows is accepted."""
    return F.col("verdict").isin("ok", "no_data")


@dataclass(frozen=True)
class WorkbookLoad:
    """Decoded workbook records. ``second_year`` is the year in a valid file's second data row."""

    records: DataFrame
    layout: EmploymentLayout

    def verdicts(self) -> DataFrame:
        """Return each file's metadata with its ``verdict``, ``error``, ``data_rows`` and ``unreported_cells``."""
        return self.records.filter(F.isnull("row_no")).drop("row_no", "cells")

    def rejected_files(self) -> DataFrame:
        """Return the validation results for rejected files."""
        return self.verdicts().filter(~is_accepted()).drop("second_year")

    def accepted_rows(self) -> DataFrame:
        """Return the parsed data rows of accepted files."""
        return parse_rows(
            self.records.filter(F.isnotnull("row_no")).drop(*_VALIDATION_SCHEMA),
            self.layout,
        )

    def zone_rows(self) -> DataFrame:
        """Return accepted rows in the raw zone schema, with lineage columns and the file's year as partition key."""
        return self.accepted_rows().select(
            *RAW_SCHEMA,
            *WORKBOOK_LINEAGE_SCHEMA,
            F.col("file_year").alias(LOAD_YEAR_COLUMN),
        )


def decode_and_validate_workbooks(
    files: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> WorkbookLoad:
    """Decode and validate files without caching. A file with a ``file_year`` is rejected if it contains other years."""
    return WorkbookLoad(
        map_first_sheets(
            files, partial(_iter_validated_records, layout), _RECORD_SCHEMA
        ),
        layout,
    )


@contextmanager
def open_load(
    files: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> Iterator[WorkbookLoad]:
    """Cache the result of :func:`decode_and_validate_workbooks` within the block, so files are decoded only once."""
    with cached(decode_and_validate_workbooks(files, layout).records) as records:
        yield WorkbookLoad(records, layout)
