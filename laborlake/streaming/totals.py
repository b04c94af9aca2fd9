"""Update state totals incrementally from the revision feed, without re-aggregating the full panel.

The job maintains two tables under its folder. ``contributions`` is a changelog of each county-year's
contribution to its total; it is initialized from the published figures and gains a row whenever a revision
supersedes a key's latest entry. ``totals`` has one small version per micro-batch: the previous version
plus that batch's deltas. A batch reads only what earlier batches wrote for its own buckets and years,
so its cost scales with the size of the change, and replaying it after a restart is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlake import storage
from laborlake.functions.geography import fips_state
from laborlake.functions.numbers import percent
from laborlake.operators.county_years import (
    has_valid_counts,
    has_key,
    deduplicate_by_county_year,
)
from laborlake.operators.revisions import RELEASE_ORDER, get_latest_revisions
from laborlake.schemas import KEY_COLUMNS, REVISIONS_SCHEMA, to_ddl
from laborlake.streaming.county_log import PUBLISHED_BATCH_ID, CountyLog
from laborlake.streaming.feeds import BATCH_COLUMN, Feed, append_batch, get_batch_path

_MEASURES_SCHEMA = dict.fromkeys(["counties", "labor_force", "unemployed"], "bigint")
_CONTRIBUTIONS_SCHEMA = {
    **{name: REVISIONS_SCHEMA[name] for name in (*KEY_COLUMNS, *RELEASE_ORDER)},
    **_MEASURES_SCHEMA,
}
_TOTALS_SCHEMA = {"state_fips": "string", "year": "int", **_MEASURES_SCHEMA}


def _compute_contributions(df: DataFrame, is_included: Column) -> DataFrame:
    measure_exprs = {
        name: F.when(is_included, F.col(name)).otherwise(0).cast("bigint")
        for name in _MEASURES_SCHEMA
    }
    return df.withColumn("counties", F.lit(1)).withColumns(measure_exprs)


def _sum_by_state_year(df: DataFrame) -> DataFrame:
    return df.groupBy("state_fips", "year").agg(
        *(F.sum(name).alias(name) for name in _MEASURES_SCHEMA)
    )


def _read_totals(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    return spark.read.schema(to_ddl(_TOTALS_SCHEMA)).parquet(
        get_batch_path(f"{folder}/totals", batch_id)
    )


def _initialize_from_published(
    raw: DataFrame, changelog: CountyLog, folder: str
) -> None:
    published_df = deduplicate_by_county_year(
        raw.filter(has_key()).select(*KEY_COLUMNS, "labor_force", "unemployed")
    )
    contributions_df = changelog.append(
        _compute_contributions(published_df, has_valid_counts()), PUBLISHED_BATCH_ID
    )
    append_batch(
        _sum_by_state_year(contributions_df.withColumn("state_fips", fips_state())),
        f"{folder}/totals",
        PUBLISHED_BATCH_ID,
    )


def _get_superseding_revisions(
    changelog_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    """Return revisions newer than their key's latest changelog entry, with that entry in the ``replaces`` column."""
    latest_df = get_latest_revisions(revisions_df, "labor_force", "unemployed")
    incoming_df = _compute_contributions(
        latest_df, ~F.col("withdrawn") & has_valid_counts()
    ).select(*_CONTRIBUTIONS_SCHEMA)
    existing_df = changelog_df.join(incoming_df, KEY_COLUMNS, "left_semi").select(
        *KEY_COLUMNS, F.struct(*RELEASE_ORDER, *_MEASURES_SCHEMA).alias("replaces")
    )
    # Published figures and new keys have a null release time, which sorts first in a struct comparison.
    is_newer = F.struct(*RELEASE_ORDER) > F.struct(
        *(f"replaces.{name}" for name in RELEASE_ORDER)
    )
    return (
        deduplicate_by_county_year(existing_df)
        .join(incoming_df, KEY_COLUMNS, "right")
        .filter(is_newer)
    )


def track_state_year_totals(raw: DataFrame, feed: Feed, folder: str) -> StreamingQuery:
    """Initialize the totals from ``raw`` (read on the first run only), then apply each micro-batch of revisions."""
    spark = raw.sparkSession
    changelog = CountyLog.open(spark, f"{folder}/contributions", _CONTRIBUTIONS_SCHEMA)
    if not storage.is_complete(
        spark, get_batch_path(f"{folder}/totals", PUBLISHED_BATCH_ID)
    ):
        _initialize_from_published(raw, changelog, folder)

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        superseding_df = changelog.append(
            _get_superseding_revisions(
                changelog.near(batch_df, before=batch_id), batch_df
            ),
            batch_id,
        )
        deltas_df = superseding_df.select(
            fips_state().alias("state_fips"),
            "year",
            *(
                (F.col(name) - F.coalesce(f"replaces.{name}", F.lit(0))).alias(name)
                for name in _MEASURES_SCHEMA
            ),
        )
        totals_df = _sum_by_state_year(
            _read_totals(spark, folder, batch_id - 1).unionByName(deltas_df)
        )
        append_batch(totals_df, f"{folder}/totals", batch_id)

    revisions_df = feed.read(spark, REVISIONS_SCHEMA).select(
        *KEY_COLUMNS, *RELEASE_ORDER, "withdrawn", "labor_force", "unemployed"
    )
    return feed.start(spark, revisions_df.writeStream.foreachBatch(update_totals))


def read_state_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete version of the totals, so readers never see a partially applied batch."""
    table = f"{folder}/totals"
    batch_ids = sorted(
        (
            int(name.removeprefix(f"{BATCH_COLUMN}="))
            for name in storage.children(spark, table)
        ),
        reverse=True,
    )
    latest_batch_id = next(
        (
            batch_id
            for batch_id in batch_ids
            if storage.is_complete(spark, get_batch_path(table, batch_id))
        ),
        None,
    )
    if latest_batch_id is None:
        raise FileNotFoundError(f"no totals have been stored below {folder}")
    totals_df = _read_totals(spark, folder, latest_batch_id).filter(
        F.col("counties") > 0
    )
    return totals_df.withColumn("rate", percent("unemployed", "labor_force"))
