"""Enrich the raw zone and publish it as a warehouse table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.panel import enrich_employment, project_panel
from laborlake.schemas import PANEL_SCHEMA
from laborlake.sinks.catalog import materialize_table
from laborlake.sinks.parquet import (
    recover_pending_rewrites,
    cluster_by_year_if_needed,
    write_parquet,
)
from laborlake.sources.catalog import register_external_table
from laborlake.sources.parquet import read_parquet_glob
from laborlake.storage import Lake


def external_table_name(table: str) -> str:
    """Return the name of the external table that a warehouse table is built from."""
    return f"{table}_external"


def publish_panel(raw: DataFrame, lake: Lake, table: str) -> DataFrame:
    """Rebuild the processed zone, its external table and the warehouse table from raw rows.

    Small or mixed-year raw files are compacted by year in one shuffle; large single-year files skip it.
    Writing the year-partitioned warehouse table then requires no further shuffle.
    """
    spark = raw.sparkSession
    write_parquet(enrich_employment(cluster_by_year_if_needed(raw)), lake.processed)
    register_external_table(spark, external_table_name(table), lake.processed)
    return project_panel(
        materialize_table(
            spark, external_table_name(table), table, ["year"], lake.warehouse(table)
        )
    )


def enrich_and_publish(
    spark: SparkSession, lake: Lake, table: str, raw_pattern: str | None = None
) -> DataFrame:
    """Publish all years of the raw zone, or the raw files that match ``raw_pattern``.

    Raises an error if no raw files are found. Publishing does not modify the raw files.
    """
    recover_pending_rewrites(spark, lake.raw)
    return publish_panel(
        read_parquet_glob(spark, raw_pattern or lake.raw_pattern), lake, table
    )


def reconcile_publication(raw: DataFrame, table: str) -> DataFrame:
    """Return per-year row counts for the raw zone, processed zone and warehouse table, and whether their data matches.

    Contents are compared by checksum (a sum of row hashes), which avoids a join, is order-independent
    and still detects missing, duplicated or modified rows.
    """
    spark = raw.sparkSession
    stages = {
        "raw": enrich_employment(raw),
        "processed": spark.table(external_table_name(table)),
        "published": spark.table(table),
    }
    # F.hash skips nulls, so also hash a null indicator for each column.
    row_hash = F.hash(*PANEL_SCHEMA, *map(F.isnull, PANEL_SCHEMA))
    summaries = (
        df.groupBy("year").agg(
            F.struct(
                F.count("*").alias("rows"), F.sum(row_hash).alias("checksum")
            ).alias(stage)
        )
        for stage, df in stages.items()
    )
    stages_match = F.col("raw").eqNullSafe(F.col("processed")) & F.col(
        "raw"
    ).eqNullSafe(F.col("published"))
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            summaries,
        )
        .groupBy("year")
        .agg(*(F.max(stage).alias(stage) for stage in stages))
        .select(
            "year",
            *(
                F.coalesce(f"{stage}.rows", F.lit(0)).alias(f"{stage}_rows")
                for stage in stages
            ),
            stages_match.alias("agrees"),
        )
    )
