"""Validate employment sheets and parse them into typed raw rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import is_invalid_number
from laborlake.functions.rules import any_of, first_matching_rule
from laborlake.operators import sheets
from laborlake.scaling.reuse import materialize_lookup
from laborlake.scaling.skew import salted_join
from laborlake.schemas import (
    MEASURE_COLUMNS,
    NUMERIC_SCHEMA,
    RAW_SCHEMA,
    SHEET_FIELDS_SCHEMA,
)


@dataclass(frozen=True)
class EmploymentLayout:
    """Row and column layout of an employment sheet, and how to handle unreported values.

    Banner rows lie between the title row and the data. Use ``replacement=None`` to distinguish
    unreported values from actual zeros.
    """

    banner_rows: int = 5
    footer_rows: int = 3
    spacer_cell: int = 6
    marker: str = sheets.UNREPORTED_MARKER
    replacement: str | None = "0"

    @property
    def width(self) -> int:
        return len(SHEET_FIELDS_SCHEMA) + 1

    @property
    def first_data_row(self) -> int:
        return self.banner_rows + 2

    def is_data_row(self) -> Column:
        """Check whether a row lies between the banner and the footer."""
        return F.col("row_no").between(
            self.first_data_row, F.col("last_row_no") - self.footer_rows
        )

    def cell_index(self, field: str) -> int:
        """Return the zero-based cell index of a ``SHEET_FIELDS_SCHEMA`` field."""
        index = list(SHEET_FIELDS_SCHEMA).index(field)
        return index if index + 1 < self.spacer_cell else index + 1

    def cell(self, field: str) -> Column:
        """Return the unparsed cell value of a ``SHEET_FIELDS_SCHEMA`` field."""
        return F.get("cells", self.cell_index(field))

    def lacks_spacer(self) -> Column:
        """Check whether a row is a title row with a non-empty cell in the spacer position."""
        return (F.col("row_no") == 1) & sheets.cell(self.spacer_cell).isNotNull()

    def is_unparsable(self, field: str) -> Column:
        """Check whether a numeric field holds a value that is neither a valid number nor the unreported marker."""
        return is_invalid_number(self.cell(field), NUMERIC_SCHEMA[field]) & (
            self.cell(field) != self.marker
        )


STANDARD_LAYOUT = EmploymentLayout()


def trim_rows(
    sheet: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Drop the title, banner and footer rows based only on position."""
    return sheets.drop_trailing_rows(
        sheets.drop_leading_rows(sheet, layout.banner_rows), layout.footer_rows
    )


def drop_spacer(
    df: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT, strict: bool = True
) -> DataFrame:
    """Expand ``cells`` into positional columns and drop the spacer column.

    A row with the wrong width fails the job if ``strict``; otherwise it is flagged as in ``cells_to_columns``.
    """
    return sheets.drop_columns(
        sheets.cells_to_columns(df, layout.width, strict), f"_c{layout.spacer_cell - 1}"
    )


def name_fields(
    df: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT, strict: bool = True
) -> DataFrame:
    """Apply :func:`drop_spacer` and name the columns from ``SHEET_FIELDS_SCHEMA``. Values remain strings."""
    return sheets.name_columns(
        drop_spacer(df, layout, strict), list(SHEET_FIELDS_SCHEMA)
    )


def add_fips(df: DataFrame) -> DataFrame:
    """Add ``fips`` by concatenating the state and county codes without padding. It is null if either is null."""
    return df.withColumn("fips", F.concat("state_fips", "county_fips"))


def _to_raw_text(df: DataFrame, layout: EmploymentLayout) -> DataFrame:
    return add_fips(
        sheets.replace_sentinel(
            df, layout.marker, layout.replacement, list(SHEET_FIELDS_SCHEMA)
        )
    )


def clean_employment(
    sheet: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse valid sheets into the raw table. A missing spacer, wrong width or invalid number fails the job."""
    missing_spacer_error = F.raise_error(
        F.concat("source_file", F.lit(" has no spacer column"))
    )
    data_df = sheet.filter(
        F.when(layout.lacks_spacer(), missing_spacer_error).otherwise(
            layout.is_data_row()
        )
    )
    return sheets.parse_numeric(
        _to_raw_text(name_fields(data_df, layout), layout), NUMERIC_SCHEMA
    ).select(*RAW_SCHEMA)


def flag_invalid_numbers(df: DataFrame) -> DataFrame:
    """Parse numeric columns, recording failures as ``bad_number`` with the invalid values in ``rejected_cells``.

    The input must already have the ``problem`` and ``rejected_cells`` columns.
    """
    invalid_exprs = (
        F.when(is_invalid_number(F.col(name), sql_type), F.col(name))
        for name, sql_type in NUMERIC_SCHEMA.items()
    )
    invalid_values = F.array_compact(F.array(*invalid_exprs))
    error_columns = {
        "problem": F.when(F.size(invalid_values) > 0, "bad_number").otherwise(
            F.col("problem")
        ),
        "rejected_cells": F.when(F.size(invalid_values) > 0, invalid_values).otherwise(
            F.col("rejected_cells")
        ),
    }
    return sheets.parse_numeric(
        df.withColumns(error_columns), NUMERIC_SCHEMA, strict=False
    )


def parse_numbers_leniently(df: DataFrame) -> DataFrame:
    """Parse the year and measures, setting ``bad_number`` on rows where any of them fails to parse."""
    flagged_df = df.withColumn(
        "_filled",
        F.struct(*(F.col(name).isNotNull().alias(name) for name in NUMERIC_SCHEMA)),
    )
    parse_failed = any_of(
        F.col(f"_filled.{name}") & F.col(name).isNull() for name in NUMERIC_SCHEMA
    )
    return (
        sheets.parse_numeric(flagged_df, NUMERIC_SCHEMA, strict=False)
        .withColumn("bad_number", parse_failed)
        .drop("_filled")
    )


def parse_fields(
    df: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse the ``SHEET_FIELDS_SCHEMA`` strings into raw columns and add ``unreported`` and ``bad_number`` flags."""
    flagged_df = df.withColumn(
        "unreported", any_of(F.col(name) == layout.marker for name in MEASURE_COLUMNS)
    )
    return parse_numbers_leniently(_to_raw_text(flagged_df, layout))


def parse_rows(df: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT) -> DataFrame:
    """Expand ``cells`` and apply :func:`parse_fields`. Never fails: rows flagged ``wrong_width`` get null fields."""
    flagged_df = df.withColumn("wrong_width", F.size("cells") != layout.width)
    return parse_fields(
        name_fields(flagged_df, layout, strict=False).drop("problem", "rejected_cells"),
        layout,
    )


def split_valid_rows(
    sheet: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Split data rows into parsed valid rows and invalid rows with their ``reason`` and original cells."""
    error_rules = {
        "wrong_width": F.size("cells") != layout.width,
        "bad_number": any_of(map(layout.is_unparsable, NUMERIC_SCHEMA)),
    }
    data_df = trim_rows(sheet, layout)
    is_invalid = any_of(error_rules.values())
    valid_df = parse_rows(data_df.filter(~is_invalid), layout).select(
        "source_file", "row_no", *RAW_SCHEMA, "unreported"
    )
    invalid_df = data_df.filter(is_invalid).select(
        "source_file",
        "row_no",
        first_matching_rule(error_rules).alias("reason"),
        "cells",
    )
    return valid_df, invalid_df


def faulty_sheets(parsed_df: DataFrame, expected_year: int | None = None) -> DataFrame:
    """Return each ``source_file`` that contains an invalid parsed data row, with the ``reason``.

    If ``expected_year`` is given, rows from other years are also invalid. Null years pass this check.
    """
    error_rules = {
        "wrong_width": F.bool_or("wrong_width"),
        "bad_number": F.bool_or("bad_number"),
    }
    if expected_year is not None:
        error_rules["wrong_year"] = F.bool_or(F.col("year") != expected_year)
    return (
        parsed_df.groupBy("source_file")
        .agg(first_matching_rule(error_rules).alias("reason"))
        .dropna(subset="reason")
    )


def exclude_sheets(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop all rows whose ``source_file`` appears in ``excluded_df``."""
    return salted_join(
        df, excluded_df.select("source_file"), ["source_file"], "left_anti"
    )


def validate_sheets(
    sheet: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each sheet's ``width``, ``trimmed_rows`` and ``verdict`` (the first failed check, or ``ok``)."""
    width = F.max(F.size("cells"))
    error_rules = {
        "no_spacer": (width < layout.spacer_cell) | F.bool_or(layout.lacks_spacer()),
        "wrong_width": F.bool_or(F.size("cells") != layout.width),
        "bad_number": F.bool_or(
            layout.is_data_row() & any_of(map(layout.is_unparsable, NUMERIC_SCHEMA))
        ),
    }
    return sheet.groupBy("source_file").agg(
        width.alias("width"),
        first_matching_rule(error_rules, otherwise="ok").alias("verdict"),
        F.count_if(~layout.is_data_row()).alias("trimmed_rows"),
    )


def clean_or_reject(
    sheet: DataFrame,
    validation_df: DataFrame,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Parse the data rows of ``ok`` sheets; return the rest with their cells and the sheet's verdict as ``problem``."""
    invalid_sheets = materialize_lookup(
        validation_df.filter("verdict != 'ok'").select("source_file", "verdict")
    )
    is_valid = F.isnull("verdict")
    cells = F.col("cells")
    data_df = trim_rows(sheet, layout).join(invalid_sheets, "source_file", "left")
    data_df = data_df.withColumns(
        {"cells": F.when(is_valid, cells), "withheld": F.when(~is_valid, cells)}
    )
    error_columns = F.col("verdict").alias("problem"), F.col("withheld").alias(
        "rejected_cells"
    )
    return parse_rows(data_df, layout).select(
        "source_file", "row_no", *RAW_SCHEMA, *error_columns
    )
