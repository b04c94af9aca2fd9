"""Ingest landed workbooks, reissued sheets and CSV exports into the raw zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.functions.file_names import employment_name_pattern, year_range
from laborlake.operators import employment
from laborlake.operators.csv_lines import parse_csv_lines
from laborlake.operators.employment import STANDARD_LAYOUT, EmploymentLayout
from laborlake.operators.workbook_loads import FILE_KEY, is_accepted, open_load
from laborlake.scaling.reuse import cached, create_literal_df, materialize
from laborlake.schemas import (
    CSV_LINES_SCHEMA,
    FIRST_YEAR,
    LAST_YEAR,
    LOAD_YEAR_COLUMN,
    RAW_SCHEMA,
    RAW_ZONE_SCHEMA,
    STORED_RAW_SCHEMA,
)
from laborlake.sinks.parquet import (
    collect_distinct_years,
    replace_rows_by_key,
    write_parquet,
    write_yearly_parquet,
)
from laborlake.sources.csv import read_csv_lines
from laborlake.sources.parquet import read_stored_table, read_year_partitions
from laborlake.sources.workbooks import (
    list_workbook_files,
    open_workbook_files,
    scan_workbook_files,
    select_year_files,
)
from laborlake.storage import Lake

log = logging.getLogger(__name__)

PROCESSED_FILES_SCHEMA = {
    "run_no": "int",
    "source_file": "string",
    "file_id": "bigint",
    "modified_at": "timestamp",
    "file_year": "int",
    "verdict": "string",
    "error": "string",
    "zone_rows": "bigint",
    "labor_force": "bigint",
}
QUARANTINED_ROWS_SCHEMA = {
    "source_file": "string",
    "row_no": "int",
    "reason": "string",
    "cells": "array<string>",
}
QUARANTINED_LINES_SCHEMA = {
    **CSV_LINES_SCHEMA,
    "line_no": "bigint",
    "problem": "string",
}


class IncompleteLoadError(RuntimeError):
    """Raised when a strict load finds an invalid workbook or sheet, or a year with no accepted workbook."""


@dataclass(frozen=True)
class YearLoadSummary:
    """File and row counts for one year of a load."""

    year: int
    accepted_files: int = 0
    rejected_files: int = 0
    row_count: int = 0


@dataclass(frozen=True)
class LoadReport:
    """Per-year load summaries and the path of the rejected files report."""

    years: tuple[YearLoadSummary, ...]
    rejected_path: str

    @property
    def missing_years(self) -> list[int]:
        return [summary.year for summary in self.years if not summary.accepted_files]

    @property
    def rejected_files(self) -> int:
        return sum(summary.rejected_files for summary in self.years)

    @property
    def is_complete(self) -> bool:
        return not self.missing_years and not self.rejected_files

    def __str__(self) -> str:
        return (
            f"{sum(summary.row_count for summary in self.years)} rows accepted, {self.rejected_files} workbooks rejected, "
            f"years without an accepted workbook: {self.missing_years or 'none'}"
        )


def _summarize_years(
    validation_results: DataFrame, years: range
) -> tuple[YearLoadSummary, ...]:
    totals = validation_results.groupBy("file_year").agg(
        F.count_if(is_accepted()),
        F.count_if(~is_accepted()),
        F.sum(F.when(is_accepted(), F.col("data_rows")).otherwise(0)),
    )
    summary_by_year = {row.file_year: YearLoadSummary(*row) for row in totals.collect()}
    return tuple(summary_by_year.get(year, YearLoadSummary(year)) for year in years)


def load_workbooks(
    files: DataFrame,
    lake: Lake,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    strict: bool = False,
    clear_missing_years: bool = False,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> LoadReport:
    """Overwrite the raw zone partitions in the year range with the rows from valid workbooks.

    ``files`` must contain one version per path. An invalid workbook is rejected in full and reported. A
    year with no accepted workbook keeps its existing rows unless ``clear_missing_years`` is set. With
    ``strict``, either case raises :class:`IncompleteLoadError` before anything is written.
    """
    with open_load(select_year_files(files, first, last), layout) as load:
        report = LoadReport(
            _summarize_years(load.verdicts(), year_range(first, last)),
            f"{lake.report('rejected_workbooks')}/years={first}-{last}",
        )
        if not report.is_complete:
            if strict:
                examples = [
                    f"; {row.source_file}: {row.verdict}"
                    for row in load.rejected_files().take(5)
                ]
                raise IncompleteLoadError(f"{report}{''.join(examples)}")
            log.warning("%s; see %s", report, report.rejected_path)
        write_parquet(load.rejected_files(), report.rejected_path)
        years_to_clear = [
            summary.year
            for summary in report.years
            if not summary.row_count and (summary.accepted_files or clear_missing_years)
        ]
        write_yearly_parquet(load.zone_rows(), lake.raw, years_to_clear)
    return report


def ingest_workbooks(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    strict: bool = False,
) -> LoadReport:
    """Load a range of years from a landing folder into the raw zone. Source files are not modified."""
    files = scan_workbook_files(spark, landing, employment_name_pattern(first, last))
    return load_workbooks(files, lake, first, last, strict)


def read_processed_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the log of files processed by all runs of :func:`ingest_new_workbooks`, including rejected files."""
    return read_stored_table(
        spark, lake.report("handled_workbooks"), PROCESSED_FILES_SCHEMA
    )


def _summarize_stored_rows_by_file(
    spark: SparkSession, lake: Lake, count: str, years: Sequence[int] | None = None
) -> DataFrame:
    sums = (F.try_sum(name).alias(name) for name in ("labor_force", "unemployed"))
    raw = read_year_partitions(spark, lake.raw, STORED_RAW_SCHEMA, years)
    return raw.groupBy("source_file").agg(F.count("*").alias(count), *sums)


def ingest_new_workbooks(spark: SparkSession, landing: str, lake: Lake) -> DataFrame:
    """Incrementally load new or modified workbooks for any year, and return this run's log entries.

    An accepted file replaces the rows previously loaded from its path; a rejected file changes nothing.
    Files are logged only after their rows are written, so an interrupted run is safe to retry.
    Unchanged files are never opened, and a run with no new files writes nothing to the lake.
    """
    year_bounds = FIRST_YEAR, FIRST_YEAR + 99
    processed_files = read_processed_files(spark, lake)
    latest_versions = processed_files.groupBy("source_file").agg(
        F.max_by("file_id", "run_no").alias("file_id")
    )
    landed_files = list_workbook_files(
        spark, landing, employment_name_pattern(*year_bounds)
    )
    with storage.temporary_folder(spark) as temp_dir:
        new_files = materialize(
            select_year_files(landed_files, *year_bounds).join(
                latest_versions, FILE_KEY, "left_anti"
            ),
            f"{temp_dir}/new",
        )
        if not (years := collect_distinct_years(new_files, "file_year")):
            return create_literal_df(spark, [], PROCESSED_FILES_SCHEMA)
        run_no = (processed_files.agg(F.max("run_no")).first()[0] or 0) + 1
        with open_load(
            select_year_files(open_workbook_files(new_files, landing), *year_bounds)
        ) as load:
            accepted_files = load.verdicts().filter(is_accepted()).select("source_file")
            replace_rows_by_key(
                lake.raw, RAW_ZONE_SCHEMA, accepted_files, load.zone_rows(), years
            )
            run_log = load.verdicts().join(
                _summarize_stored_rows_by_file(spark, lake, "zone_rows", years),
                "source_file",
                "left",
            )
            run_log = run_log.fillna({"zone_rows": 0}).select(
                list(PROCESSED_FILES_SCHEMA)[1:]
            )
            write_parquet(
                run_log, f"{lake.report('handled_workbooks')}/run_no={run_no}"
            )
    return read_processed_files(spark, lake).filter(F.col("run_no") == run_no)


def load_sheets(
    sheets: DataFrame,
    lake: Lake,
    strict: bool = False,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Load valid sheets into the raw zone, quarantine the data rows of invalid sheets, and return an audit report.

    The report has each sheet's width, validation result and trimmed row count, plus loaded and quarantined
    row counts and loaded totals computed from the written data. A redelivered sheet replaces its previous
    rows; if it is invalid, it replaces only its quarantined rows. With ``strict``, an invalid sheet raises
    :class:`IncompleteLoadError` before anything is written.
    """
    spark = sheets.sparkSession
    quarantine_path = lake.quarantine("faulty_sheets")
    validation_results = materialize(employment.validate_sheets(sheets, layout))
    is_valid = F.col("verdict") == "ok"
    if strict and (
        invalid_sheet := validation_results.filter(~is_valid)
        .orderBy("source_file")
        .first()
    ):
        raise IncompleteLoadError(
            f"{invalid_sheet.source_file}: {invalid_sheet.verdict}"
        )
    rows = employment.clean_or_reject(sheets, validation_results, layout)
    valid_rows = rows.filter(F.isnull("problem")).select(
        *RAW_SCHEMA, "source_file", "row_no"
    )
    rejected_rows = (
        rows.filter(F.isnotnull("problem"))
        .drop(*RAW_SCHEMA)
        .toDF(*QUARANTINED_ROWS_SCHEMA)
    )
    replace_rows_by_key(
        lake.raw,
        RAW_ZONE_SCHEMA,
        validation_results.filter(is_valid).select("source_file"),
        valid_rows,
    )
    replace_rows_by_key(
        quarantine_path,
        QUARANTINED_ROWS_SCHEMA,
        validation_results.select("source_file"),
        rejected_rows,
    )

    loaded_totals = _summarize_stored_rows_by_file(
        spark, lake, "loaded_rows"
    ).withColumn("verdict", F.lit("ok"))
    quarantined_counts = (
        read_stored_table(spark, quarantine_path, QUARANTINED_ROWS_SCHEMA)
        .groupBy("source_file")
        .count()
    )
    report = validation_results.join(
        loaded_totals, ["source_file", "verdict"], "left"
    ).join(quarantined_counts, "source_file", "left")
    counts = F.zeroifnull("loaded_rows").alias("loaded_rows"), F.zeroifnull(
        "count"
    ).alias("quarantined_rows")
    return materialize(
        report.select(*validation_results.columns, *counts, "labor_force", "unemployed")
    )


def reload_year(
    sheets: DataFrame, lake: Lake, year: int, layout: EmploymentLayout = STANDARD_LAYOUT
) -> None:
    """Overwrite one year partition of the raw zone with its reissued sheets, leaving other years unchanged.

    Invalid sheets are skipped entirely and reported, and rows with a null year are quarantined.
    If no rows remain, the existing partition is preserved.
    """
    rows = employment.trim_rows(select_year_files(sheets, year, year), layout)
    with cached(employment.parse_rows(rows, layout)) as parsed:
        skipped_sheets = write_parquet(
            employment.faulty_sheets(parsed, year),
            f"{lake.report('skipped_sheets')}/{LOAD_YEAR_COLUMN}={year}",
        )
        valid_rows = employment.exclude_sheets(
            parsed.select(*RAW_SCHEMA, "source_file", "row_no"), skipped_sheets
        )
        write_parquet(
            valid_rows.filter(F.col("year").isNull()),
            f"{lake.quarantine('undated_rows')}/{LOAD_YEAR_COLUMN}={year}",
        )
        write_yearly_parquet(valid_rows.filter(F.col("year").isNotNull()), lake.raw)


def clean_sheets_by_row(
    sheets: DataFrame, quarantine_path: str, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the valid data rows and quarantine invalid rows individually, without rejecting the whole sheet."""
    valid_rows, invalid_rows = employment.split_valid_rows(sheets, layout)
    write_parquet(invalid_rows, quarantine_path)
    return valid_rows


def load_csv_lines(lines: DataFrame, lake: Lake, years: Sequence[int] = ()) -> None:
    """Load valid CSV lines into the raw zone, partitioned by each line's year, and quarantine the rest.

    In both datasets, a file replaces only the rows previously loaded from that file. If ``years`` is given,
    lines from any other year are also quarantined.
    """
    parsed = parse_csv_lines(lines)
    if years:
        is_unexpected_year = ~F.col("year").isin(list(years)).eqNullSafe(True)
        parsed = parsed.withColumn(
            "problem", F.coalesce("problem", F.when(is_unexpected_year, "other_year"))
        )
    with cached(parsed):
        is_valid = F.col("problem").isNull()
        source_files = lines.select("source_file").distinct()
        invalid_rows = parsed.filter(~is_valid).select(
            [
                F.col(name).cast(sql_type)
                for name, sql_type in QUARANTINED_LINES_SCHEMA.items()
            ]
        )
        valid_rows = parsed.filter(is_valid).select(
            *RAW_SCHEMA, "source_file", F.col("line_no").try_cast("int").alias("row_no")
        )
        replace_rows_by_key(
            lake.quarantine("csv_lines"),
            QUARANTINED_LINES_SCHEMA,
            source_files,
            invalid_rows,
        )
        replace_rows_by_key(lake.raw, RAW_ZONE_SCHEMA, source_files, valid_rows)


def ingest_csv_exports(
    spark: SparkSession, exports: str, lake: Lake, years: Sequence[int] = ()
) -> None:
    """Load a folder of yearly CSV exports into the raw zone, quarantining malformed lines.

    If ``years`` is given, lines from any other year are also quarantined.
    """
    load_csv_lines(read_csv_lines(spark, exports), lake, years)
