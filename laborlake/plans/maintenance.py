"""Raw zone maintenance: deduplication, type normalization and revision upserts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators.county_years import has_key, deduplicate_by_county_year
from laborlake.operators.number_types import to_canonical_types
from laborlake.operators.revisions import (
    RELEASE_ORDER,
    REVISED_RAW_SCHEMA,
    get_latest_revisions,
)
from laborlake.scaling.skew import mark_first_per_key
from laborlake.schemas import (
    KEY_COLUMNS,
    LOAD_YEAR_COLUMN,
    RAW_SCHEMA,
    RAW_ZONE_SCHEMA,
    REVISIONS_SCHEMA,
)
from laborlake.sinks.parquet import (
    append_parquet,
    collect_distinct_years,
    replace_all_years,
    replace_rows_by_key,
    write_parquet,
)
from laborlake.sources.parquet import (
    read_parquet_by_schema,
    read_stored_table,
    read_yearly_parquet,
)
from laborlake.storage import Lake

# Deduplication keeps the first row per county-year, sorted by these columns in descending order.
DEDUP_ORDER_COLUMNS = [
    "labor_force",
    "unemployed",
    "employed",
    "unemployment_rate",
    "county_state",
    "laus_code",
    "state_fips",
    "county_fips",
]


def deduplicate_county_years(
    raw: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate to one intact row per county and year; return the retained and dropped rows.

    Reported rows take precedence over zero-filled rows, and the result does not depend on input order.
    Rows with a missing key are dropped. A single write to ``folder`` overwrites both ``outcome=kept``
    (partitioned like the raw zone) and ``outcome=left_out``, so together they always match the input.
    """
    sort_order = [F.desc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]
    keyed_rows = mark_first_per_key(
        raw.filter(has_key()), ["year", "fips"], sort_order, "is_kept"
    )
    flagged_rows = keyed_rows.unionByName(
        raw.filter(~has_key()), allowMissingColumns=True
    )
    is_kept = F.col("is_kept")
    partition_columns = {
        "outcome": F.when(is_kept, "kept").otherwise("left_out"),
        LOAD_YEAR_COLUMN: F.when(is_kept, F.col("year")),
    }
    stored_rows = write_parquet(
        flagged_rows.withColumns(partition_columns).drop("is_kept"),
        folder,
        partition_by=list(partition_columns),
    )
    deduplicated_rows, dropped_rows = (
        stored_rows.filter(F.col("outcome") == outcome).select(raw.columns)
        for outcome in ("kept", "left_out")
    )
    return deduplicated_rows, dropped_rows


def unify_number_types(
    spark: SparkSession, patterns: Mapping[str, str], output_path: str
) -> DataFrame:
    """Merge raw files with different numeric types into one dataset partitioned by year, and return it.

    ``patterns`` maps a source name, stored in the ``origin`` column, to a glob pattern. Types
    may also differ between files that match the same pattern.
    """
    source_dfs = [
        to_canonical_types(df).select(
            *RAW_SCHEMA, F.lit(origin).alias("origin"), "value_lost"
        )
        for origin, pattern in patterns.items()
        for df in read_parquet_by_schema(spark, pattern)
    ]
    unified = reduce(DataFrame.unionByName, source_dfs)
    replace_all_years(unified, output_path)
    return read_yearly_parquet(spark, output_path, dict(unified.dtypes))


def _quarantine_missing_keys(revisions: DataFrame, lake: Lake) -> None:
    quarantine_path = lake.quarantine("keyless_revisions")
    already_quarantined = read_stored_table(
        revisions.sparkSession, quarantine_path, REVISIONS_SCHEMA
    )
    append_parquet(
        revisions.filter(~has_key())
        .distinct()
        .join(already_quarantined, "revision_id", "left_anti"),
        quarantine_path,
    )


def upsert_revisions(revisions: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the latest revision for each key into the raw zone, and return the full zone.

    Every applied revision is logged, including withdrawals, so a late-arriving revision cannot overwrite
    a newer one. Only year partitions with revisions are read, and only files that contain a revised key
    are rewritten. The upsert is idempotent, even when retried after a failure at any point.
    Revisions with a missing key are quarantined once each.
    """
    spark = revisions.sparkSession
    log_path = lake.report("merged_revisions")
    _quarantine_missing_keys(revisions, lake)
    years = collect_distinct_years(revisions.filter(has_key()))
    logged_revisions = read_stored_table(spark, log_path, REVISIONS_SCHEMA).filter(
        F.col("year").isin(years)
    )
    current_versions = deduplicate_by_county_year(
        logged_revisions.select(
            *KEY_COLUMNS, F.struct(*RELEASE_ORDER).alias("in_force")
        )
    )
    candidates = get_latest_revisions(
        revisions, *(name for name in RAW_SCHEMA if name not in KEY_COLUMNS)
    ).join(current_versions, KEY_COLUMNS, "left")
    # The log is written before the data, so a logged revision may still be missing from the raw zone.
    should_apply = F.isnull("in_force") | (
        F.struct(*RELEASE_ORDER) >= F.col("in_force")
    )
    changes = append_parquet(
        candidates.filter(should_apply).drop("in_force").sortWithinPartitions("year"),
        log_path,
    )
    replace_rows_by_key(
        lake.raw,
        RAW_ZONE_SCHEMA,
        changes.select(*KEY_COLUMNS),
        changes.filter(~F.col("withdrawn")).select(*REVISED_RAW_SCHEMA),
        years,
    )
    return read_yearly_parquet(spark, lake.raw, REVISED_RAW_SCHEMA)
