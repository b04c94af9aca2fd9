"""Streaming jobs over the revision feed: latest figures, daily counts and alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborlake.functions.rules import first_matching_rule
from laborlake.operators.county_years import (
    has_key,
    deduplicate_by_county_year,
    select_valid_counts,
)
from laborlake.operators.revisions import get_latest_revisions
from laborlake.scaling.skew import salted_join
from laborlake.schemas import (
    MEASURE_COLUMNS,
    KEY_COLUMNS,
    LOAD_YEAR_COLUMN,
    REVISIONS_SCHEMA,
)
from laborlake.sinks.parquet import collect_distinct_years, replace_rows_by_key
from laborlake.sources.parquet import read_yearly_parquet
from laborlake.streaming.county_log import PUBLISHED_BATCH_ID, CountyLog
from laborlake.streaming.feeds import (
    Feed,
    append_batch,
    deduplicate_stream,
    read_batches,
    stored_batch,
)

LATEST_FIGURES_SCHEMA = {
    name: REVISIONS_SCHEMA[name]
    for name in (
        *KEY_COLUMNS,
        "revision_id",
        "released_at",
        "county_state",
        *MEASURE_COLUMNS,
    )
}
DAILY_COUNTS_SCHEMA = {
    "release_day": "date",
    "revisions": "bigint",
    "withdrawals": "bigint",
    "late_revisions": "bigint",
    "last_received_at": "timestamp",
}
ALERTS_SCHEMA = {
    "revision_id": "bigint",
    "fips": "string",
    "year": "int",
    "published_unemployed": "bigint",
    "revised_unemployed": "bigint",
    "alert": "string",
}

_MICROSECOND = timedelta(microseconds=1)


def track_latest_figures(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Upsert the latest revision per key into a table partitioned by year, deleting withdrawn keys.

    Withdrawals stay in the streaming state, so an older revision that arrives late cannot restore a deleted key.
    Each micro-batch reads only the affected years and rewrites only the files that contain its keys.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with stored_batch(spark, batch_df) as changes_df:
            upserts_df = changes_df.filter(~F.col("withdrawn")).select(
                *LATEST_FIGURES_SCHEMA
            )
            schema = {**LATEST_FIGURES_SCHEMA, LOAD_YEAR_COLUMN: "int"}
            replace_rows_by_key(
                table,
                schema,
                changes_df.select(*KEY_COLUMNS),
                upserts_df,
                collect_distinct_years(changes_df),
            )

    latest_df = get_latest_revisions(
        feed.read(spark, REVISIONS_SCHEMA), "county_state", *MEASURE_COLUMNS
    )
    return feed.start(
        spark, latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    )


def read_latest_figures(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by :func:`track_latest_figures`."""
    return read_yearly_parquet(spark, table, LATEST_FIGURES_SCHEMA)


def count_daily_revisions(
    spark: SparkSession,
    feed: Feed,
    table: str,
    late_after: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Maintain a table of revision, withdrawal and late-arrival counts per UTC release date.

    Duplicate deliveries are counted once, and late revisions always count toward their release date.
    """
    released_micros = F.unix_micros("released_at")
    received_micros = F.unix_micros("received_at")
    release_day = F.date_from_unix_date(
        F.floor(released_micros / (timedelta(days=1) // _MICROSECOND)).cast("int")
    )
    is_late = received_micros - released_micros > late_after // _MICROSECOND

    def append_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = batch_df.groupBy(release_day.alias("release_day")).agg(
            F.count("*").alias("revisions"),
            F.count_if("withdrawn").alias("withdrawals"),
            F.count_if(is_late).alias("late_revisions"),
            F.max("received_at").alias("last_received_at"),
        )
        append_batch(daily_counts_df, table, batch_id)

    revisions_df = feed.read(spark, REVISIONS_SCHEMA).select(
        "revision_id", "released_at", "received_at", "withdrawn"
    )
    return feed.start(
        spark,
        deduplicate_stream(revisions_df)
        .writeStream.outputMode("update")
        .foreachBatch(append_daily_counts),
    )


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """Aggregate the per-batch counts written by :func:`count_daily_revisions` into one row per day."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("revisions", "withdrawals", "late_revisions")
    )
    grouped_by_day = read_batches(spark, table, DAILY_COUNTS_SCHEMA).groupBy(
        "release_day"
    )
    return grouped_by_day.agg(
        *sum_exprs, F.max("last_received_at").alias("last_received_at")
    )


def _build_alerts(
    revisions_df: DataFrame, published_df: DataFrame, change_pct: int
) -> DataFrame:
    # A direct left join would shuffle all published figures; the semi join lets Spark broadcast a small batch instead.
    matched_published_df = published_df.join(
        revisions_df.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi"
    )
    old_value, new_value = (
        F.col(name).cast("decimal(20)")
        for name in ("published_unemployed", "unemployed")
    )
    alert_type = first_matching_rule(
        {
            "withdrawn": F.col("withdrawn"),
            "new_figure": old_value.isNull() & new_value.isNotNull(),
            "large_change": F.abs(new_value - old_value) * 100 > old_value * change_pct,
        }
    )
    return (
        salted_join(revisions_df, matched_published_df, KEY_COLUMNS, "left")
        .withColumns({"revised_unemployed": F.col("unemployed"), "alert": alert_type})
        .filter(F.isnotnull("alert"))
        .select(*ALERTS_SCHEMA)
    )


def raise_revision_alerts(
    raw: DataFrame, feed: Feed, table: str, change_pct: int = 10
) -> StreamingQuery:
    """Append exactly one alert for each revision that withdraws, adds or makes a large change to a county-year.

    A change is large if ``unemployed`` differs by more than ``change_pct`` percent. The first run saves the figures
    from ``raw`` under the table directory as the baseline that all revisions are compared against.
    """
    spark = raw.sparkSession
    published_df = deduplicate_by_county_year(
        select_valid_counts(raw).select(
            *KEY_COLUMNS, F.col("unemployed").alias("published_unemployed")
        )
    )
    published_log = CountyLog.open(
        spark, f"{table}/_published/figures", dict(published_df.dtypes)
    )
    if not published_log.has(spark, PUBLISHED_BATCH_ID):
        published_log.append(published_df, PUBLISHED_BATCH_ID)

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with stored_batch(spark, batch_df) as materialized_df:
            append_batch(
                _build_alerts(
                    materialized_df, published_log.near(materialized_df), change_pct
                ),
                table,
                batch_id,
            )

    revisions_df = (
        feed.read(spark, REVISIONS_SCHEMA)
        .filter(has_key())
        .select("revision_id", *KEY_COLUMNS, "withdrawn", "unemployed")
    )
    return feed.start(
        spark,
        deduplicate_stream(revisions_df)
        .writeStream.outputMode("update")
        .foreachBatch(append_alerts),
    )


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Read all alerts written by :func:`raise_revision_alerts`."""
    return read_batches(spark, table, ALERTS_SCHEMA)
