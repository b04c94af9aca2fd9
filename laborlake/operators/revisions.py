"""Apply the county-year revision feed. Precedence follows release order, never arrival order."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.operators.county_years import keep_max_row_per_key, has_key
from laborlake.operators.panel import add_state_name, split_county_state
from laborlake.scaling.ranking import add_group_row_numbers, assign_range_slices
from laborlake.scaling.skew import find_hot_keys, salted_join
from laborlake.schemas import KEY_COLUMNS, PANEL_SCHEMA, RAW_SCHEMA

RELEASE_ORDER = ["released_at", "revision_id"]
REVISED_RAW_SCHEMA = {**RAW_SCHEMA, "revision_id": "bigint"}

_HISTORY_VALUE_COLUMNS = ["withdrawn", "labor_force", "unemployed", "unemployment_rate"]


def get_latest_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest revision per key, with ``withdrawn`` and ``columns``. Supports streaming DataFrames."""
    return keep_max_row_per_key(
        revisions.filter(has_key()).select(
            *KEY_COLUMNS, *RELEASE_ORDER, "withdrawn", *columns
        ),
        KEY_COLUMNS,
    )


def apply_revisions(target_df: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert ``latest_revisions``, replacing all rows of each revised key and deleting withdrawn keys."""
    unchanged_df = salted_join(
        target_df, latest_revisions.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti"
    )
    upserts_df = latest_revisions.filter(~F.col("withdrawn")).select(
        *REVISED_RAW_SCHEMA
    )
    return upserts_df.unionByName(unchanged_df, allowMissingColumns=True)


def panel_as_of(raw: DataFrame, revisions: DataFrame, instant: datetime) -> DataFrame:
    """Return the point-in-time panel as of ``instant``. A naive datetime is treated as UTC.

    Only revisions received strictly before ``instant`` apply. ``revision_id`` is null for unrevised rows.
    """
    received_df = revisions.filter(
        F.col("received_at")
        < F.lit(instant if instant.tzinfo else instant.replace(tzinfo=UTC))
    )
    revised_df = apply_revisions(
        raw.select(*RAW_SCHEMA),
        get_latest_revisions(
            received_df, *(name for name in RAW_SCHEMA if name not in KEY_COLUMNS)
        ),
    )
    return add_state_name(split_county_state(revised_df)).select(
        *PANEL_SCHEMA, "revision_id"
    )


def _build_versions_by_window(revisions: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY_COLUMNS).orderBy(*RELEASE_ORDER)
    is_duplicate = F.lag("revision_id").over(window).eqNullSafe(F.col("revision_id"))
    deduplicated_df = (
        revisions.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )
    return deduplicated_df.withColumns(
        {
            "position": F.row_number().over(window),
            "valid_to": F.lead("released_at").over(window),
        }
    )


def _build_versions_by_slices(revisions: DataFrame) -> DataFrame:
    sliced_df = assign_range_slices(
        revisions.distinct(), [*KEY_COLUMNS, *RELEASE_ORDER]
    )
    numbered_df = add_group_row_numbers(sliced_df, KEY_COLUMNS, RELEASE_ORDER).drop(
        "group_size"
    )
    next_versions = numbered_df.select(
        *KEY_COLUMNS,
        (F.col("position") - 1).alias("position"),
        F.col("released_at").alias("valid_to"),
    )
    return numbered_df.join(next_versions, [*KEY_COLUMNS, "position"], "left")


def revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity interval for each revision of a key.

    ``valid_to`` is exclusive, and null for the latest revision. Hot keys are numbered in range slices
    across many tasks; all other keys use a single window.
    """
    keyed_df = revisions.filter(has_key()).select(
        *KEY_COLUMNS, *RELEASE_ORDER, *_HISTORY_VALUE_COLUMNS
    )
    is_hot = find_hot_keys(keyed_df, KEY_COLUMNS)
    if is_hot is None:
        versions = _build_versions_by_window(keyed_df)
    else:
        versions = _build_versions_by_window(keyed_df.filter(~is_hot)).unionByName(
            _build_versions_by_slices(keyed_df.filter(is_hot))
        )
    return versions.select(
        "revision_id",
        *KEY_COLUMNS,
        F.col("position").cast("int").alias("version_no"),
        F.col("released_at").alias("valid_from"),
        "valid_to",
        (F.col("valid_to").isNull() & ~F.col("withdrawn")).alias("is_current"),
        *_HISTORY_VALUE_COLUMNS,
    )
