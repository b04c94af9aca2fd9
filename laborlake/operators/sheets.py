"""Positional transformations on sheet rows. All operate row by row and require no shuffle."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import parse_number
from laborlake.schemas import Schema

# Sentinel that the source uses for unreported values.
UNREPORTED_MARKER = "N.A."

_POSITIONAL_NAME_PATTERN = re.compile(r"_c\d+")


def cell(position: int) -> Column:
    """Return the cell at a one-based ``position``. Empty and missing cells are null."""
    return F.expr(f"nullif(get(cells, {position - 1}), '')")


def drop_leading_rows(sheet: DataFrame, n: int = 5) -> DataFrame:
    """Drop each sheet's title row and the ``n`` banner rows after it."""
    return sheet.filter(F.col("row_no") > n + 1)


def drop_trailing_rows(sheet: DataFrame, n: int = 3) -> DataFrame:
    """Drop each sheet's last ``n`` rows."""
    return sheet.filter(F.col("row_no") <= F.col("last_row_no") - n)


def drop_rows_at(sheet: DataFrame, indices: Collection[int]) -> DataFrame:
    """Drop rows by their original zero-based index below the title row. Earlier drops do not shift indices."""
    return sheet.filter(~F.col("row_no").isin([index + 2 for index in indices]))


def extract_leading_cells(sheet: DataFrame, count: int) -> DataFrame:
    """Replace ``cells`` with the string columns ``_c0`` to ``_c{count - 1}``, regardless of row width."""
    return sheet.withColumns(
        {f"_c{index}": cell(index + 1) for index in range(count)}
    ).drop("cells")


def cells_to_columns(sheet: DataFrame, width: int, strict: bool = True) -> DataFrame:
    """Apply :func:`extract_leading_cells`, requiring exactly ``width`` cells per row.

    Any other width would misalign values and columns, so it fails the job. With ``strict=False``, the row
    instead gets null columns, ``problem`` set to ``wrong_width``, and its cells in ``rejected_cells``.
    """
    cells = F.col("cells")
    has_valid_width = F.size("cells") == width
    if strict:
        message = F.format_string(
            f"row %d of %s has %d cells, not {width}",
            "row_no",
            "source_file",
            F.size(cells),
        )
        return extract_leading_cells(
            sheet.withColumn(
                "cells",
                F.when(has_valid_width, cells).otherwise(F.raise_error(message)),
            ),
            width,
        )
    error_columns = {
        "problem": F.when(~has_valid_width, "wrong_width"),
        "rejected_cells": F.when(~has_valid_width, cells),
    }
    expanded_df = extract_leading_cells(
        sheet.withColumns({"cells": F.when(has_valid_width, cells), **error_columns}),
        width,
    )
    return expanded_df.select(*expanded_df.drop(*error_columns).columns, *error_columns)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error for unknown names."""
    if unknown_columns := sorted(set(names) - set(df.columns)):
        raise ValueError(f"no such columns: {', '.join(unknown_columns)}")
    return df.drop(*names)


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the positional columns from left to right. Requires exactly one name per column."""
    positional_columns = [
        name for name in df.columns if _POSITIONAL_NAME_PATTERN.fullmatch(name)
    ]
    if len(positional_columns) != len(names):
        raise ValueError(f"{len(names)} names for {len(positional_columns)} columns")
    return df.withColumnsRenamed(dict(zip(positional_columns, names)))


def replace_sentinel(
    df: DataFrame,
    sentinel: str = UNREPORTED_MARKER,
    replacement: str | None = "0",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace exact matches of ``sentinel`` in ``columns``, or in all string columns by default."""
    return df.replace(
        {sentinel: replacement}, subset=None if columns is None else list(columns)
    )


def parse_numeric(df: DataFrame, schema: Schema, strict: bool = True) -> DataFrame:
    """Parse string columns as numbers. An invalid number fails the job, or becomes null with ``strict=False``."""

    def parse_column(name: str, sql_type: str) -> Column:
        text = F.col(name)
        number = parse_number(text, sql_type)
        if not strict:
            return number
        message = F.concat(F.lit(f"{name} is not a valid {sql_type}: "), text)
        return F.coalesce(number, F.when(text != "", F.raise_error(message)))

    return df.withColumns(
        {name: parse_column(name, sql_type) for name, sql_type in schema.items()}
    )
