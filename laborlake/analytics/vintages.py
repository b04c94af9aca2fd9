"""Analyze the impact of revisions on the originally published figures."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.totals import county_totals
from laborlake.functions.geography import fips_state
from laborlake.operators.county_years import (
    has_valid_counts,
    has_key,
    deduplicate_by_county_year,
    select_valid_counts,
)
from laborlake.operators.revisions import RELEASE_ORDER, get_latest_revisions
from laborlake.schemas import KEY_COLUMNS


def quarter_starts(start_date: date, count: int) -> list[date]:
    """Return ``count`` quarterly dates starting at ``start_date``, all on the same day of the month."""
    month_indices = (
        start_date.year * 12 + start_date.month - 1 + 3 * quarter
        for quarter in range(count)
    )
    return [
        start_date.replace(year=year, month=month + 1)
        for year, month in (divmod(i, 12) for i in month_indices)
    ]


def totals_by_vintage(
    raw_df: DataFrame, revisions_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute national totals per year as of 00:00 UTC on each of ``as_of_dates``.

    Both tables are reduced to one row per key and joined once, regardless of the number of dates.
    """
    revision_struct = F.struct(
        *RELEASE_ORDER,
        "withdrawn",
        F.struct("labor_force", "unemployed").alias("figures")
    )

    def latest_revision_as_of(as_of: date) -> Column:
        return F.max(
            F.when(
                F.col("received_at") < F.lit(datetime.combine(as_of, time.min, UTC)),
                revision_struct,
            )
        )

    effective_df = (
        revisions_df.filter(has_key())
        .groupBy(*KEY_COLUMNS)
        .agg(F.array(*map(latest_revision_as_of, as_of_dates)).alias("in_force"))
    )
    original_df = deduplicate_by_county_year(
        raw_df.filter(has_key()).select(
            *KEY_COLUMNS, F.struct("labor_force", "unemployed").alias("first")
        )
    )
    revision = F.get("in_force", "index")
    figures = F.when(revision.isNull(), F.col("first")).when(
        ~revision["withdrawn"], revision["figures"]
    )
    return (
        original_df.join(effective_df, KEY_COLUMNS, "full")
        .select(
            "year",
            "first",
            "in_force",
            F.posexplode(F.lit(list(as_of_dates))).alias("index", "as_of"),
        )
        .select("as_of", "year", figures.alias("figures"))
        .select("as_of", "year", "figures.*")
        .filter(has_valid_counts())
        .groupBy("as_of", "year")
        .agg(*county_totals())
    )


def revision_sizes(raw_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Summarize the change from original to latest revised unemployment counts by state and year."""
    original_df = deduplicate_by_county_year(select_valid_counts(raw_df)).select(
        *KEY_COLUMNS, F.col("unemployed").alias("first_unemployed")
    )
    latest_df = get_latest_revisions(revisions_df, "labor_force", "unemployed").filter(
        ~F.col("withdrawn") & has_valid_counts()
    )
    change = F.col("unemployed") - F.col("first_unemployed")
    return (
        original_df.join(latest_df, KEY_COLUMNS)
        .groupBy(fips_state().alias("state_fips"), "year")
        .agg(
            F.count("*").alias("counties"),
            F.count_if(change > 0).alias("raised"),
            F.count_if(change < 0).alias("lowered"),
            F.sum(change).alias("net_change"),
            F.avg(F.abs(change)).alias("mean_absolute_change"),
        )
    )
