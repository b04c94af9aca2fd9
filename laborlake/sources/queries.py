"""Queries that run the source readers against a snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import snapshot, storage
from laborlake.functions.file_names import WORKBOOK_SUFFIX
from laborlake.schemas import LAST_YEAR, RAW_SCHEMA
from laborlake.sinks.parquet import (
    replace_all_years,
    write_parquet,
    write_yearly_parquet,
)
from laborlake.sources import catalog, parquet, workbooks

log = logging.getLogger(__name__)


def scan_workbook_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and checksum of each workbook in the landing folder, skipping other files."""
    landing_dir = storage.scratch_folder(spark, "landing")
    snapshot.restore_landing_folder(spark, sf_dir, landing_dir)
    return workbooks.scan_workbook_files(spark, landing_dir).select(
        "source_file",
        F.length("content").cast("bigint").alias("size_bytes"),
        F.md5("content").alias("md5"),
    )


def select_year_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every employment workbook version with the year parsed from its file name."""
    return workbooks.select_year_files(
        snapshot.read_table(spark, sf_dir, "workbook_files")
    ).select("file_id", "source_file", "file_year")


def select_year_workbooks(
    spark: SparkSession, sf_dir: str, first: int = 1995, last: int = 2010
) -> DataFrame:
    """Report which file versions a load of the year range would select and why the others are skipped."""
    files = snapshot.read_table(spark, sf_dir, "workbook_files")
    if missing_years := workbooks.find_years_without_files(files, first, last):
        log.warning("no workbook has landed for %s", missing_years)
    return workbooks.explain_file_selection(files, first, last)


def read_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the first sheet of the current version of each workbook."""
    files = snapshot.read_current_workbooks(spark, sf_dir).filter(
        F.col("source_file").endswith(WORKBOOK_SUFFIX)
    )
    return workbooks.read_workbooks(files.select("source_file", "content"))


def decode_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the first sheet of every workbook version and write a report of unreadable files."""
    output_dir = storage.scratch_folder(spark, "decoded")
    files = snapshot.read_all_workbooks(spark, sf_dir).filter(
        F.col("source_file").endswith(WORKBOOK_SUFFIX)
    )
    decoded_df = write_parquet(
        workbooks.decode_first_sheets(files.drop("modified_at")), f"{output_dir}/sheets"
    )
    write_parquet(
        workbooks.select_unreadable_files(decoded_df), f"{output_dir}/unreadable"
    )
    log.info("unreadable workbooks are listed in %s/unreadable", output_dir)
    return workbooks.sheet_rows(decoded_df)


def read_parquet_glob(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all year partitions of the raw zone using a glob pattern."""
    return parquet.read_parquet_glob(
        spark, snapshot.restore_lake(spark, sf_dir).raw_pattern
    )


def register_external_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register an external table over the archived raw data and return its rows."""
    table_name = snapshot.new_table_name(spark, "raw_employment")
    return catalog.register_external_table(
        spark, table_name, snapshot.table_path(sf_dir, "raw_employment")
    )


def register_raw_external_table(
    spark: SparkSession, sf_dir: str, added_year: int = LAST_YEAR
) -> DataFrame:
    """Count rows by year and state in an external table over the raw zone, before and after adding a year."""
    raw_df = snapshot.read_raw(spark, sf_dir)
    lake = snapshot.create_scratch_lake(spark)
    table_name = snapshot.new_table_name(spark, "raw_employment")
    keys = ["year", "state_fips"]
    is_added_year = F.col("year").eqNullSafe(added_year)

    replace_all_years(raw_df.filter(~is_added_year), lake.raw)
    table = catalog.register_external_table(spark, table_name, lake.raw)
    before_df = write_parquet(
        table.groupBy(*keys).agg(F.count("*").alias("rows_before")),
        lake.report("row_counts"),
    )

    write_yearly_parquet(raw_df.filter(is_added_year), lake.raw)
    after_df = catalog.refresh_external_table(spark, table_name).select(
        *keys, F.lit(1).alias("rows_after")
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(column)
                for column in ("rows_before", "rows_after")
            )
        )
    )
