"""Merge the raw zone, CSV exports and legacy raw files into one published panel."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.functions.rules import first_matching_rule
from laborlake.operators.county_years import has_key
from laborlake.operators.csv_lines import parse_csv_lines
from laborlake.operators.number_types import to_canonical_types
from laborlake.operators.panel import add_state_name, split_county_state
from laborlake.plans.maintenance import DEDUP_ORDER_COLUMNS
from laborlake.scaling.reuse import PART_COLUMN, materialized
from laborlake.scaling.skew import mark_first_per_key
from laborlake.schemas import PANEL_SCHEMA, RAW_SCHEMA
from laborlake.session import setting
from laborlake.sinks.catalog import replace_table
from laborlake.sinks.parquet import write_parquet
from laborlake.sources.csv import read_csv_lines
from laborlake.sources.parquet import read_parquet_by_schema
from laborlake.storage import Lake

# Deduplication precedence: reported rows first, then ORIGINS order, then TIE_BREAKERS descending.
ORIGINS = ["raw", "csv", "legacy"]
TIE_BREAKERS = [name for name in DEDUP_ORDER_COLUMNS if name != "laus_code"]

# A task with at most this many output partitions (years or reasons) uses concurrent writers and skips the sort.
_MAX_OPEN_PARTITIONS = 16

_SOURCE_COLUMNS = [*RAW_SCHEMA, "source_file", "line_no"]


def _read_export_rows(spark: SparkSession, exports: str) -> DataFrame:
    """Read and parse the CSV exports. Only malformed lines keep ``line_text``, with their error in ``PART_COLUMN``."""
    lines = parse_csv_lines(read_csv_lines(spark, exports)).withColumnRenamed(
        "problem", PART_COLUMN
    )
    return lines.withColumns(
        {
            "origin": F.lit("csv"),
            "line_text": F.when(F.isnotnull(PART_COLUMN), F.col("line_text")),
        }
    )


def _prepare_for_ranking(df: DataFrame, origin: str) -> DataFrame:
    """Add ``origin_rank`` and ``keyless_group``.

    Null-key rows are kept to save a scan, and salted with their input partition ID to avoid skew.
    """
    null_key_salt = F.when(~has_key(), F.spark_partition_id())
    return df.withColumns(
        {"origin_rank": F.lit(ORIGINS.index(origin)), "keyless_group": null_key_salt}
    )


def _union_sources(
    spark: SparkSession, export_rows: DataFrame, patterns: dict[str, str | None]
) -> DataFrame:
    """Union all sources, excluding malformed CSV lines, and add ``origin_rank`` and ``keyless_group``."""
    source_dfs = [
        _prepare_for_ranking(
            export_rows.filter(F.isnull(PART_COLUMN)).select(*_SOURCE_COLUMNS), "csv"
        )
    ]
    source_dfs += [
        _prepare_for_ranking(to_canonical_types(df).select(*RAW_SCHEMA), origin)
        for origin, pattern in patterns.items()
        if pattern
        for df in read_parquet_by_schema(spark, pattern)
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )


def _rank_candidates(df: DataFrame) -> DataFrame:
    """Rank rows per county-year and return them all, with any rejection reason in ``PART_COLUMN``.

    Selected rows have a null reason and carry the number of ``candidates``.
    """
    sort_order = [
        (F.col("labor_force") > 0).eqNullSafe(True).desc(),
        F.asc("origin_rank"),
        *map(F.desc_nulls_last, TIE_BREAKERS),
    ]
    ranked_df = mark_first_per_key(
        df, ["year", "fips", "keyless_group"], sort_order, "wins", count="candidates"
    )
    reason = first_matching_rule({"no_key": ~has_key(), "outranked": ~F.col("wins")})
    origin = F.get(F.lit(ORIGINS), "origin_rank")
    return ranked_df.select(
        origin.alias("origin"),
        *_SOURCE_COLUMNS,
        "candidates",
        reason.alias(PART_COLUMN),
    )


def _select_rejected_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.filter(F.isnotnull(PART_COLUMN)).select(
        "origin", F.col(PART_COLUMN).alias("reason"), *_SOURCE_COLUMNS, *extra_columns
    )


def consolidate_deliveries(
    spark: SparkSession,
    exports: str,
    lake: Lake,
    table: str,
    raw: str | None = None,
    legacy: str | None = None,
) -> DataFrame:
    """Publish one row per county-year from CSV exports and optional raw and legacy Parquet files.

    Each output row comes from a single candidate and records its ``origin`` and the number of ``candidates``.
    Malformed lines, null-key rows and lower-ranked duplicates overwrite the table's quarantine in the lake, so
    the table and quarantine together account for every input row. Sources are unmodified and the job is idempotent.

    A single shuffle ranks and counts the candidates and clusters them by year for the table write. Its output is
    materialized partitioned by outcome, so the table and quarantine writes each scan only their own rows.
    """
    with (
        setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_PARTITIONS
        ),
        materialized(_read_export_rows(spark, exports)) as export_rows,
        materialized(
            _rank_candidates(
                _union_sources(spark, export_rows, {"raw": raw, "legacy": legacy})
            )
        ) as ranked_df,
    ):
        rejected_df = _select_rejected_rows(export_rows, "line_text").unionByName(
            _select_rejected_rows(ranked_df), allowMissingColumns=True
        )
        write_parquet(rejected_df, lake.quarantine(table))
        panel = add_state_name(
            split_county_state(ranked_df.filter(F.isnull(PART_COLUMN)))
        ).select(*PANEL_SCHEMA, "origin", "candidates")
        return replace_table(panel, table, ["year"], lake.warehouse(table))
