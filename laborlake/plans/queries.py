"""Run the batch jobs end to end on a snapshot. Each query returns its job's stored output."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import snapshot, storage
from laborlake.operators import revisions
from laborlake.operators.employment import EmploymentLayout
from laborlake.operators.workbook_loads import is_accepted
from laborlake.plans import backfill, consolidate, ingest, maintenance, publish
from laborlake.schemas import LAST_YEAR
from laborlake.sources.parquet import read_yearly_parquet
from laborlake.sources.workbooks import get_latest_versions

INGEST_RUN_TIMES = (
    datetime(2022, 7, 15, tzinfo=UTC),
    datetime(2022, 10, 15, tzinfo=UTC),
)
VINTAGE = datetime(2023, 4, 15, 12, tzinfo=UTC)


def ingest_workbooks_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed workbooks for all years into a new raw zone."""
    lake = snapshot.create_scratch_lake(spark)
    with storage.temporary_folder(spark) as landing_dir:
        snapshot.restore_landing_folder(spark, sf_dir, landing_dir)
        ingest.ingest_workbooks(spark, landing_dir, lake)
    return read_yearly_parquet(spark, lake.raw)


def _publish(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    raw_path = snapshot.table_path(sf_dir, "raw_employment")
    return publish.enrich_and_publish(
        spark, snapshot.create_scratch_lake(spark), table, raw_path
    )


def enrich_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the archived raw files as the warehouse table."""
    return _publish(spark, sf_dir, snapshot.new_table_name(spark, "county_employment"))


def reconcile_published_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the panel, then check each year for missing, duplicated or modified rows."""
    table = snapshot.new_table_name(spark, "county_employment")
    _publish(spark, sf_dir, table)
    return publish.reconcile_publication(snapshot.read_raw(spark, sf_dir), table)


def backfill_and_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all years from the landed workbooks and publish the warehouse table."""
    table = snapshot.new_table_name(spark, "county_employment")
    with storage.temporary_folder(spark) as landing_dir:
        snapshot.restore_landing_folder(spark, sf_dir, landing_dir)
        return backfill.backfill_and_publish(
            spark, landing_dir, snapshot.create_scratch_lake(spark), table
        )


def reload_revised_year(
    spark: SparkSession, sf_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Overwrite one year with its reissued sheets and return the full raw zone."""
    lake = snapshot.restore_lake(spark, sf_dir)
    ingest.reload_year(
        snapshot.read_table(spark, sf_dir, "employment_sheets"), lake, year
    )
    return read_yearly_parquet(spark, lake.raw)


def clean_sheets_unreported_as_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid rows of the employment sheets, with null instead of zero for unreported values."""
    sheets = snapshot.read_table(spark, sf_dir, "employment_sheets")
    quarantine_path = snapshot.create_scratch_lake(spark).quarantine("sheet_rows")
    return ingest.clean_sheets_by_row(
        sheets, quarantine_path, EmploymentLayout(replacement=None)
    )


def csv_to_yearly_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid lines of the CSV exports into a new raw zone."""
    lake = snapshot.create_scratch_lake(spark)
    ingest.load_csv_lines(
        snapshot.read_table(spark, sf_dir, "employment_csv_lines"), lake
    )
    return read_yearly_parquet(spark, lake.raw)


def unify_raw_number_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the current and legacy raw files into one dataset with the canonical types."""
    patterns = {
        origin: snapshot.table_path(sf_dir, f"{origin}_employment")
        for origin in ("raw", "legacy")
    }
    return maintenance.unify_number_types(
        spark, patterns, snapshot.create_scratch_lake(spark).raw
    )


def deduplicate_county_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw zone deduplicated by county and year."""
    deduplicated_rows, _ = maintenance.deduplicate_county_years(
        snapshot.read_raw(spark, sf_dir), storage.scratch_folder(spark, "unique")
    )
    return deduplicated_rows


def upsert_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the revision feed and return the full raw zone."""
    revision_feed = snapshot.read_table(spark, sf_dir, "employment_revisions")
    return maintenance.upsert_revisions(
        revision_feed, snapshot.restore_lake(spark, sf_dir)
    )


def ingest_new_workbooks(
    spark: SparkSession, sf_dir: str, run_times: Sequence[datetime] = INGEST_RUN_TIMES
) -> DataFrame:
    """Simulate incremental loads at ``run_times`` and once after all files have landed; return the run logs."""
    lake = snapshot.create_scratch_lake(spark)
    files = snapshot.read_all_workbooks(spark, sf_dir)
    run_logs = []
    assigned_run_no = sum(
        ((F.col("modified_at") >= run_time).cast("int") for run_time in run_times),
        F.lit(1),
    )
    with storage.temporary_folder(spark) as landing_dir:
        for run_no in range(1, len(run_times) + 2):
            snapshot.land_files(
                get_latest_versions(files.filter(assigned_run_no == run_no)),
                landing_dir,
            )
            run_logs.append(
                ingest.ingest_new_workbooks(spark, landing_dir, lake).withColumn(
                    "run_no", F.lit(run_no)
                )
            )
    return reduce(DataFrame.union, run_logs).select(
        "run_no",
        "source_file",
        "file_year",
        is_accepted().alias("accepted"),
        "zone_rows",
        "labor_force",
    )


def load_sheets_or_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid employment sheets, quarantine the rest, and return a per-sheet audit report."""
    return ingest.load_sheets(
        snapshot.read_table(spark, sf_dir, "employment_sheets"),
        snapshot.create_scratch_lake(spark),
    )


def panel_as_of(
    spark: SparkSession, sf_dir: str, as_of: datetime = VINTAGE
) -> DataFrame:
    """Return the point-in-time panel, applying only the revisions received before ``as_of``."""
    revision_feed = snapshot.read_table(spark, sf_dir, "employment_revisions")
    return revisions.panel_as_of(snapshot.read_raw(spark, sf_dir), revision_feed, as_of)


def consolidate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the highest-ranked row per county-year from the raw zone, CSV exports and legacy raw files."""
    raw_path, legacy_path = (
        snapshot.table_path(sf_dir, f"{origin}_employment")
        for origin in ("raw", "legacy")
    )
    exports_dir = snapshot.restore_csv_exports(spark, sf_dir)
    table = snapshot.new_table_name(spark, "county_employment")
    return consolidate.consolidate_deliveries(
        spark,
        exports_dir,
        snapshot.create_scratch_lake(spark),
        table,
        raw_path,
        legacy_path,
    )
