"""Column names and types of the lake's tables, in their stored order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

FIRST_YEAR = 1990
LAST_YEAR = 2021

# The natural key of the panel. Nothing upstream enforces it.
KEY_COLUMNS = ["fips", "year"]

# The partition column of yearly datasets. It equals ``year`` whenever that is not null.
# A row with a null year falls back to the year of its source file, if the file has one,
# so that reloading the file replaces the row instead of duplicating it.
LOAD_YEAR_COLUMN = "load_year"

COUNT_COLUMNS = ["labor_force", "employed", "unemployed"]
MEASURE_COLUMNS = [*COUNT_COLUMNS, "unemployment_rate"]

NUMERIC_SCHEMA: Schema = {
    "year": "int",
    "labor_force": "bigint",
    "employed": "bigint",
    "unemployed": "bigint",
    "unemployment_rate": "double",
}

# The columns of an employment sheet, from left to right, excluding its spacer column.
SHEET_FIELDS_SCHEMA: Schema = {
    "laus_code": "string",
    "state_fips": "string",
    "county_fips": "string",
    "county_state": "string",
    **NUMERIC_SCHEMA,
}

RAW_SCHEMA: Schema = {**SHEET_FIELDS_SCHEMA, "fips": "string"}

# Lineage columns record each raw row's source file or revision, so that a later load can replace exactly those rows.
WORKBOOK_LINEAGE_SCHEMA: Schema = {
    "source_file": "string",
    "row_no": "int",
    "file_id": "bigint",
}
STORED_RAW_SCHEMA: Schema = {
    **RAW_SCHEMA,
    **WORKBOOK_LINEAGE_SCHEMA,
    "revision_id": "bigint",
}
RAW_ZONE_SCHEMA: Schema = {**STORED_RAW_SCHEMA, LOAD_YEAR_COLUMN: "int"}

# The yearly CSV exports declare 32-bit numeric types and name the series code column ``LAUS_code``.
DECLARED_CSV_SCHEMA: Schema = {
    **RAW_SCHEMA,
    **dict.fromkeys(COUNT_COLUMNS, "int"),
    "unemployment_rate": "float",
}
CSV_HEADER = ["LAUS_code", *list(RAW_SCHEMA)[1:]]

PANEL_SCHEMA: Schema = {
    "year": "int",
    "fips": "string",
    "state_fips": "string",
    "county_fips": "string",
    "state": "string",
    "state_full": "string",
    "county": "string",
    **{name: NUMERIC_SCHEMA[name] for name in MEASURE_COLUMNS},
}

# Legacy raw files store all numeric columns as doubles.
LEGACY_SCHEMA: Schema = {**RAW_SCHEMA, **dict.fromkeys(NUMERIC_SCHEMA, "double")}

SHEET_SCHEMA: Schema = {
    "source_file": "string",
    "row_no": "int",
    "last_row_no": "int",
    "cells": "array<string>",
}

CSV_LINES_SCHEMA: Schema = {
    "source_file": "string",
    "line_no": "int",
    "line_text": "string",
}

WORKBOOK_FILES_SCHEMA: Schema = {
    "file_id": "bigint",
    "source_file": "string",
    "modified_at": "timestamp",
    "content": "binary",
}

REVISIONS_SCHEMA: Schema = {
    "revision_id": "bigint",
    "released_at": "timestamp",
    "received_at": "timestamp",
    "withdrawn": "boolean",
    **RAW_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {sql_type}" for name, sql_type in schema.items()
    )
