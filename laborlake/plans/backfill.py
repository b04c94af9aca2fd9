"""Multi-year backfills, run either end to end into the warehouse or in resumable batches."""

from pyspark.sql import DataFrame, SparkSession

from laborlake.functions.file_names import year_range
from laborlake.plans.ingest import ingest_workbooks, load_workbooks
from laborlake.plans.publish import publish_panel
from laborlake.scaling.reuse import create_literal_df
from laborlake.schemas import FIRST_YEAR, LAST_YEAR, LOAD_YEAR_COLUMN, RAW_SCHEMA
from laborlake.sinks.parquet import write_parquet
from laborlake.sources.parquet import (
    read_stored_table,
    read_year_partitions,
    read_yearly_parquet,
)
from laborlake.storage import Lake

PROGRESS_SCHEMA = {
    "year": "int",
    "accepted_files": "bigint",
    "rejected_files": "bigint",
    "row_count": "bigint",
    "finished_in_run": "int",
}


def backfill_and_publish(
    spark: SparkSession,
    landing: str,
    lake: Lake,
    table: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Ingest workbooks for a range of years from the landing zone, then republish the entire raw zone.

    With ``strict``, a rejected workbook or a missing year fails the job before any write.
    """
    ingest_workbooks(spark, landing, lake, first, last, strict)
    return publish_panel(read_yearly_parquet(spark, lake.raw), lake, table)


def _progress_path(lake: Lake, backfill: str) -> str:
    return lake.report(f"backfills/{backfill}")


def read_completed_years(
    spark: SparkSession, lake: Lake, backfill: str = "initial"
) -> DataFrame:
    """Read a backfill's progress table, which has one row per completed year."""
    return read_stored_table(spark, _progress_path(lake, backfill), PROGRESS_SCHEMA)


def _batch_consecutive_years(years: list[int], years_per_step: int) -> list[list[int]]:
    batches: list[list[int]] = []
    for year in years:
        if (
            batches
            and batches[-1][-1] == year - 1
            and len(batches[-1]) < years_per_step
        ):
            batches[-1].append(year)
        else:
            batches.append([year])
    return batches


def resume_backfill(
    files: DataFrame,
    lake: Lake,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    backfill: str = "initial",
    years_per_step: int = 4,
) -> DataFrame:
    """Load the named backfill's pending years in the range and return its progress table.

    A year is marked complete only after its rows are written and counted from storage. Pending years are fully
    overwritten, which removes partial output from interrupted runs. Smaller batches lose less work on
    interruption; larger ones scan ``files`` less often.
    """
    spark = files.sparkSession
    completed_years = dict(
        read_completed_years(spark, lake, backfill)
        .select("year", "finished_in_run")
        .collect()
    )
    run_number = max(completed_years.values(), default=0) + 1
    pending_years = [
        year for year in year_range(first, last) if year not in completed_years
    ]
    for batch in _batch_consecutive_years(pending_years, years_per_step):
        report = load_workbooks(
            files, lake, batch[0], batch[-1], clear_missing_years=True
        )
        row_counts = dict(
            read_year_partitions(spark, lake.raw, RAW_SCHEMA, batch)
            .groupBy(LOAD_YEAR_COLUMN)
            .count()
            .collect()
        )
        progress_rows = [
            (
                load.year,
                load.accepted_files,
                load.rejected_files,
                row_counts.get(load.year, 0),
                run_number,
            )
            for load in report.years
        ]
        progress_df = create_literal_df(spark, progress_rows, PROGRESS_SCHEMA)
        write_parquet(
            progress_df,
            f"{_progress_path(lake, backfill)}/run={run_number}/step={batch[0]}",
        )
    return read_completed_years(spark, lake, backfill)
