"""Standalone queries that run each cleaning and enrichment step on a snapshot.

Snapshots also contain invalid sheets. Where a step would fail on a row, its query returns that row with
``problem`` and ``rejected_cells`` set, so that every data row is accounted for.
"""

from pyspark.sql import DataFrame, SparkSession

from laborlake import snapshot
from laborlake.operators import employment, panel, sheets
from laborlake.schemas import SHEET_FIELDS_SCHEMA


def _read_employment_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshot.read_table(spark, sf_dir, "employment_sheets")


def _read_population_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshot.read_table(spark, sf_dir, "population_sheets")


def _read_data_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return employment.trim_rows(_read_employment_sheets(spark, sf_dir)).drop(
        "last_row_no"
    )


def drop_leading_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the title and banner rows from the employment sheets."""
    return sheets.drop_leading_rows(_read_employment_sheets(spark, sf_dir))


def drop_trailing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the footer rows from the employment sheets."""
    return sheets.drop_trailing_rows(_read_employment_sheets(spark, sf_dir))


def drop_rows_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop population sheet rows at the header, total and footnote positions of a full-length sheet."""
    return sheets.drop_rows_at(
        _read_population_sheets(spark, sf_dir), [*range(4), *range(3147, 3152)]
    )


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the employment data rows into positional columns and drop the spacer column."""
    return employment.drop_spacer(_read_data_rows(spark, sf_dir), strict=False)


def name_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the employment data rows into named string columns."""
    return employment.name_fields(_read_data_rows(spark, sf_dir), strict=False)


def replace_sentinel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the unreported marker with zero in the named columns."""
    return sheets.replace_sentinel(
        name_columns(spark, sf_dir), columns=list(SHEET_FIELDS_SCHEMA)
    )


def add_fips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the combined state and county FIPS code to the employment data rows."""
    return employment.add_fips(name_columns(spark, sf_dir))


def parse_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the numeric columns of the employment data rows."""
    return employment.flag_invalid_numbers(replace_sentinel(spark, sf_dir))


def clean_employment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid employment sheets into raw rows, and flag other data rows with their sheet's validation error."""
    sheets_df = _read_employment_sheets(spark, sf_dir)
    return employment.clean_or_reject(sheets_df, employment.validate_sheets(sheets_df))


def cast_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the county-years of the legacy raw files, with the floating-point year downcast to an integer."""
    legacy_df = snapshot.read_table(spark, sf_dir, "legacy_employment")
    return panel.cast_year(legacy_df).select(
        "laus_code", "fips", "county_state", "year"
    )


def split_county_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ``county`` and ``state`` to the raw rows by splitting ``county_state``."""
    return panel.split_county_state(snapshot.read_raw(spark, sf_dir))


def add_state_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the county, state and full state name to the raw rows."""
    return panel.add_state_name(split_county_state(spark, sf_dir))


def project_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the twelve-column panel, including ``laus_code``."""
    return panel.project_panel(add_state_name(spark, sf_dir), with_laus_code=True)


def enrich_employment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the county-year panel."""
    return panel.enrich_employment(snapshot.read_raw(spark, sf_dir))


def filter_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the panel, excluding rows with a blank state or year."""
    return panel.filter_panel(enrich_employment(spark, sf_dir), drop_blanks=True)
