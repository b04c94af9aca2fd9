"""Queries that replay a snapshot through the streaming jobs.

A table is replayed in several deliveries. After each, the job resumes from its checkpoint, processes
the new files and stops. Each query returns the job's final output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laborlake import snapshot, storage
from laborlake.sources.parquet import read_yearly_parquet
from laborlake.streaming import raw_zone, revisions, totals
from laborlake.streaming.feeds import Feed


def _run_stream_replay(
    spark: SparkSession,
    sf_dir: str,
    table: str,
    start_query: Callable[[Feed], StreamingQuery],
    deliveries: int = 3,
) -> None:
    num_partitions = spark.sparkContext.defaultParallelism
    with storage.temporary_folder(spark) as temp_dir:
        for inbox in snapshot.replay_table(spark, sf_dir, table, temp_dir, deliveries):
            start_query(
                Feed(inbox, f"{temp_dir}/checkpoint", state_partitions=num_partitions)
            ).awaitTermination()


def stream_ingest_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all workbook versions and return the resulting raw zone."""
    lake = snapshot.create_scratch_lake(spark)
    _run_stream_replay(
        spark,
        sf_dir,
        "workbook_files",
        lambda feed: raw_zone.ingest_workbook_feed(spark, feed, lake),
    )
    return read_yearly_parquet(spark, lake.raw, raw_zone.RAW_WITH_LINEAGE_SCHEMA)


def stream_enrich_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all raw files, restarting the job once, and return the processed panel."""
    path = snapshot.create_scratch_lake(spark).processed
    _run_stream_replay(
        spark,
        sf_dir,
        "raw_employment",
        lambda feed: raw_zone.enrich_raw_feed(spark, feed, path),
        deliveries=2,
    )
    return raw_zone.read_streamed_panel(spark, path)


def stream_latest_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all revisions and return the latest figures for each revised county-year."""
    path = storage.scratch_folder(spark, "latest")
    _run_stream_replay(
        spark,
        sf_dir,
        "employment_revisions",
        lambda feed: revisions.track_latest_figures(spark, feed, path),
    )
    return revisions.read_latest_figures(spark, path)


def stream_state_year_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all revisions and return the totals by state and year."""
    raw_df = snapshot.read_raw(spark, sf_dir)
    path = storage.scratch_folder(spark, "totals")
    _run_stream_replay(
        spark,
        sf_dir,
        "employment_revisions",
        lambda feed: totals.track_state_year_totals(raw_df, feed, path),
    )
    return totals.read_state_year_totals(spark, path)


def stream_daily_revision_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all revisions and return counts of revisions, withdrawals and late arrivals per release date."""
    path = storage.scratch_folder(spark, "daily")
    _run_stream_replay(
        spark,
        sf_dir,
        "employment_revisions",
        lambda feed: revisions.count_daily_revisions(spark, feed, path),
    )
    return revisions.read_daily_counts(spark, path)


def stream_revision_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all revisions and return the alerts raised against the published figures."""
    raw_df = snapshot.read_raw(spark, sf_dir)
    path = storage.scratch_folder(spark, "alerts")
    _run_stream_replay(
        spark,
        sf_dir,
        "employment_revisions",
        lambda feed: revisions.raise_revision_alerts(raw_df, feed, path),
    )
    return revisions.read_alerts(spark, path)
