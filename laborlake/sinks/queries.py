"""Queries that run the writers against a snapshot. Each reads its output back and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import snapshot, storage
from laborlake.operators.panel import enrich_employment
from laborlake.schemas import LOAD_YEAR_COLUMN, RAW_SCHEMA
from laborlake.sinks import catalog, compaction, parquet
from laborlake.sources.catalog import register_external_table
from laborlake.sources.parquet import read_yearly_parquet


def write_yearly_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw rows partitioned by year."""
    lake = snapshot.create_scratch_lake(spark)
    parquet.write_yearly_parquet(snapshot.read_raw(spark, sf_dir), lake.raw)
    return read_yearly_parquet(spark, lake.raw)


def write_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the panel as the processed dataset."""
    return parquet.write_parquet(
        enrich_employment(snapshot.read_raw(spark, sf_dir)),
        snapshot.create_scratch_lake(spark).processed,
    )


def materialize_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the raw rows from an external table into a managed table partitioned by year."""
    table_name = snapshot.new_table_name(spark, "raw_employment")
    register_external_table(
        spark, table_name, snapshot.table_path(sf_dir, "raw_employment")
    )
    return catalog.materialize_table(
        spark, table_name, f"{table_name}_by_year", ["year"]
    )


def _compact(spark: SparkSession, sf_dir: str, target: str, **options) -> DataFrame:
    with storage.temporary_folder(spark) as zone:
        snapshot.restore_fragmented_zone(spark, sf_dir, zone)
        return compaction.compact_parquet(
            spark, zone, target, [LOAD_YEAR_COLUMN], **options
        )


def compact_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a raw zone of small files and return its rows."""
    target = storage.scratch_folder(spark, "compacted")
    _compact(spark, sf_dir, target)
    return read_yearly_parquet(spark, target)


def compact_raw_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a raw zone of small files, and report each year's row statistics and file counts before and after."""
    target = storage.scratch_folder(spark, "compacted")
    report = _compact(spark, sf_dir, target, read_back=compaction.summarize_years)
    return report.select(
        F.col(LOAD_YEAR_COLUMN).alias("year"),
        "row_count",
        "distinct_rows",
        "labor_force",
        "files_before",
        "files_after",
    )
