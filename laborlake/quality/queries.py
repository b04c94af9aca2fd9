"""Queries that run data quality checks and repairs on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from laborlake import snapshot, storage
from laborlake.quality import (
    area_codes,
    blank_states,
    csv_lines,
    layouts,
    population,
    raw_zone,
    series,
    sheets,
    workbooks,
)
from laborlake.schemas import MEASURE_COLUMNS, KEY_COLUMNS


def validate_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each employment workbook version would load, with the reason for any failure."""
    return workbooks.validate_workbooks(snapshot.read_all_workbooks(spark, sf_dir))


def diff_workbook_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the data rows of each superseded workbook with its current version."""
    return workbooks.diff_versions(snapshot.read_all_workbooks(spark, sf_dir))


def report_unparsable_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cells that would fail numeric parsing during a load."""
    return sheets.find_unparsable_cells(
        snapshot.read_table(spark, sf_dir, "employment_sheets")
    )


def audit_sheet_trimming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that positional trimming would incorrectly drop or keep."""
    return sheets.audit_trimming(
        snapshot.read_table(spark, sf_dir, "employment_sheets")
    )


def reconcile_reissued_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which counties a reload of the last year would add, remove, change or leave unchanged."""
    return sheets.reconcile_year(
        snapshot.read_raw(spark, sf_dir),
        snapshot.read_table(spark, sf_dir, "employment_sheets"),
    )


def detect_sheet_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the layout of each employment and population sheet from its content."""
    employment, population = (
        snapshot.read_table(spark, sf_dir, f"{kind}_sheets")
        for kind in ("employment", "population")
    )
    return layouts.detect_sheet_layouts(employment.unionByName(population))


def clean_drifted_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all employment sheets into raw rows using detected layouts instead of fixed offsets."""
    rows = snapshot.read_table(spark, sf_dir, "employment_sheets")
    return layouts.clean_by_detected_layout(rows, layouts.detect_sheet_layouts(rows))


def report_malformed_csv_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the CSV lines that would be parsed incorrectly with the declared schema."""
    return csv_lines.find_malformed_lines(
        snapshot.read_table(spark, sf_dir, "employment_csv_lines")
    )


def infer_csv_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each CSV export and report where leading zeros would be lost."""
    return csv_lines.infer_column_types(
        snapshot.read_table(spark, sf_dir, "employment_csv_lines")
    )


def find_repeated_county_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate county-year keys."""
    return raw_zone.find_duplicate_county_years(snapshot.read_raw(spark, sf_dir))


def check_labor_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rows with inconsistent counts or rates, once per violated rule."""
    violations = raw_zone.check_labor_figures(
        snapshot.read_raw(spark, sf_dir), storage.scratch_folder(spark, "figures")
    )
    return violations.select(*KEY_COLUMNS, *MEASURE_COLUMNS, "broken_rule")


def check_area_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invalid combinations of series, state and county codes."""
    return area_codes.check_area_codes(snapshot.read_raw(spark, sf_dir))


def repair_area_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all raw rows with area codes repaired where possible, so county keys match across years."""
    return area_codes.repair_area_codes(snapshot.read_raw(spark, sf_dir))


def profile_raw_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each raw column by year."""
    return raw_zone.profile_columns(snapshot.read_raw(spark, sf_dir))


def reporting_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the counties that reported data for each state and year."""
    return raw_zone.reporting_coverage(snapshot.read_raw(spark, sf_dir))


def explain_blank_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels with no parsable state name and the reason for each."""
    return blank_states.explain_blank_states(snapshot.read_raw(spark, sf_dir))


def repair_blank_states(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a state to each raw row, deriving it from the state code when the label has none."""
    return blank_states.repair_blank_states(snapshot.read_raw(spark, sf_dir))


def find_missing_year_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gaps in each county's time series."""
    return series.find_year_gaps(snapshot.read_raw(spark, sf_dir))


def interpolate_missing_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each county's rates with missing years linearly interpolated."""
    return series.interpolate_missing_years(snapshot.read_raw(spark, sf_dir))


def flag_labor_force_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return single-year spikes and dips in each county's labor force."""
    return series.find_labor_force_spikes(snapshot.read_raw(spark, sf_dir))


def check_population_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each population sheet's per-column area sums with the total row dropped during cleaning."""
    return population.check_population_totals(
        snapshot.read_table(spark, sf_dir, "population_sheets")
    )
