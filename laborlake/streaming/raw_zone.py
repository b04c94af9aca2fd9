"""Streaming jobs that ingest workbooks and enrich raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlake.operators.county_years import keep_max_row_per_key
from laborlake.operators.panel import enrich_employment
from laborlake.operators.workbook_loads import FILE_KEY, is_accepted, open_load
from laborlake.scaling.reuse import cached
from laborlake.schemas import (
    FIRST_YEAR,
    LAST_YEAR,
    PANEL_SCHEMA,
    RAW_SCHEMA,
    RAW_ZONE_SCHEMA,
    WORKBOOK_FILES_SCHEMA,
    WORKBOOK_LINEAGE_SCHEMA,
)
from laborlake.session import get_shuffle_partitions
from laborlake.sinks.parquet import collect_distinct_years, replace_rows_by_key
from laborlake.sources.parquet import read_stored_table
from laborlake.sources.workbooks import select_year_files
from laborlake.storage import Lake
from laborlake.streaming.feeds import Feed, append_batch, read_batches

RAW_WITH_LINEAGE_SCHEMA = {**WORKBOOK_LINEAGE_SCHEMA, **RAW_SCHEMA}
VERSION_LOG_SCHEMA = {
    "source_file": "string",
    "modified_at": "timestamp",
    "file_id": "bigint",
    "file_year": "int",
    "verdict": "string",
    "error": "string",
}


def _get_version_log_path(lake: Lake) -> str:
    return lake.report("workbook_versions")


def read_rejected_versions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the versions rejected by :func:`ingest_workbook_feed`, each with its ``verdict``."""
    return read_batches(spark, _get_version_log_path(lake), VERSION_LOG_SCHEMA).filter(
        ~is_accepted()
    )


def _get_new_current_versions(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the incoming versions that are now the latest accepted version of their path."""
    incoming, history = (
        versions.filter(is_accepted()).select(*VERSION_LOG_SCHEMA)
        for versions in (incoming, history)
    )
    history = history.join(incoming, "source_file", "left_semi")
    versions = incoming.withColumn("is_new", F.lit(True)).unionByName(
        history.withColumn("is_new", F.lit(False))
    )
    return (
        keep_max_row_per_key(versions, ["source_file"])
        .filter("is_new")
        .select(*FILE_KEY, "file_year")
    )


def ingest_workbook_feed(
    spark: SparkSession,
    feed: Feed,
    lake: Lake,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> StreamingQuery:
    """Upsert the latest valid version of each workbook into the raw zone from a feed of file versions.

    Rejected or stale versions never overwrite existing rows. Each row records its source file and sheet
    row, so the feed also replaces rows that a batch load ingested from the same path.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = select_year_files(batch_df, first, last).repartition(
            get_shuffle_partitions(spark), "file_id"
        )
        with open_load(files.dropDuplicates(["file_id"])) as load:
            log_entries = load.verdicts().select(*VERSION_LOG_SCHEMA)
            sorted_entries = log_entries.hint(
                "rebalance", "file_year"
            ).sortWithinPartitions("file_year")
            incoming = append_batch(
                sorted_entries, _get_version_log_path(lake), batch_id
            )
            years = collect_distinct_years(incoming, "file_year")
            history = read_batches(
                spark, _get_version_log_path(lake), VERSION_LOG_SCHEMA, before=batch_id
            )
            with cached(
                _get_new_current_versions(
                    incoming, history.filter(F.col("file_year").isin(years))
                )
            ) as latest:
                new_rows = load.zone_rows().join(latest, FILE_KEY, "left_semi")
                replace_rows_by_key(
                    lake.raw,
                    RAW_ZONE_SCHEMA,
                    latest.select("source_file"),
                    new_rows,
                    years,
                )

    return feed.start(
        spark,
        feed.read(spark, WORKBOOK_FILES_SCHEMA).writeStream.foreachBatch(process_batch),
    )


def enrich_raw_feed(spark: SparkSession, feed: Feed, processed: str) -> StreamingQuery:
    """Enrich incoming raw files and append each row exactly once to a year-partitioned panel."""
    panel = enrich_employment(feed.read(spark, RAW_SCHEMA))
    return feed.start(
        spark,
        panel.writeStream.format("parquet")
        .partitionBy("year")
        .option("path", processed),
    )


def read_streamed_panel(spark: SparkSession, processed: str) -> DataFrame:
    """Read the rows committed by :func:`enrich_raw_feed`."""
    return read_stored_table(spark, processed, PANEL_SCHEMA)
