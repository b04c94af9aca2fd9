"""Rankings and distributions across counties.

A single year or state is far too large for one task. Top-N queries rely on Spark's window group limit,
which keeps only the top rows per group in each task before the shuffle. Ranks and medians are
computed from a histogram, which has at most 1,001 rows per group for rates with one decimal place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.geography import fips_state
from laborlake.functions.numbers import percent
from laborlake.operators.county_years import (
    build_county_series,
    deduplicate_by_county_year,
    select_valid_counts,
    select_valid_rates,
)
from laborlake.scaling.reuse import join_summary
from laborlake.schemas import KEY_COLUMNS, LAST_YEAR


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    """Return the top ``n`` counties per group with their rank in ``place``, breaking ties by lowest FIPS code."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(order_by, "fips")
    )
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_counties(raw: DataFrame, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` counties by rate for each state and year."""
    rates = deduplicate_by_county_year(select_valid_rates(raw)).withColumn(
        "state_fips", fips_state()
    )
    highest = top_n_per_group(
        rates, ["state_fips", "year"], F.desc("rate"), n
    ).withColumn("side", F.lit("highest"))
    lowest = top_n_per_group(
        rates, ["state_fips", "year"], F.asc("rate"), n
    ).withColumn("side", F.lit("lowest"))
    return highest.unionByName(lowest).select(
        "state_fips", "year", "side", "place", "fips", "rate"
    )


def relocation_shortlist(
    raw: DataFrame,
    last_year: int = LAST_YEAR,
    min_labor_force: int = 10_000,
    n: int = 10,
) -> DataFrame:
    """Return each state's ``n`` eligible counties with the lowest rate over the five years ending in ``last_year``.

    Eligible counties report all five years and have a growing labor force that ends at ``min_labor_force`` or more.
    """
    first_year = last_year - 4

    def get_labor_force(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col("labor_force")))

    counties = (
        build_county_series(
            select_valid_counts(raw).filter(
                F.col("year").between(first_year, last_year)
            )
        )
        .groupBy("fips")
        .agg(
            F.count("*").alias("years"),
            percent(F.sum("unemployed"), F.sum("labor_force")).alias("five_year_rate"),
            get_labor_force(last_year).alias("labor_force"),
            (get_labor_force(last_year) - get_labor_force(first_year)).alias(
                "labor_force_gain"
            ),
        )
    )
    eligible_counties = (
        counties.filter(F.col("years") == last_year - first_year + 1)
        .filter(
            (F.col("labor_force") >= min_labor_force) & (F.col("labor_force_gain") > 0)
        )
        .withColumn("state_fips", fips_state())
    )
    return top_n_per_group(
        eligible_counties, ["state_fips"], F.asc("five_year_rate"), n
    ).select(
        "state_fips",
        "place",
        "fips",
        "five_year_rate",
        "labor_force",
        "labor_force_gain",
    )


def rank_county_quintiles(raw: DataFrame) -> DataFrame:
    """Compute each county's national unemployment rank and quintile per year. Tied rates share a rank."""
    rates = deduplicate_by_county_year(select_valid_rates(raw))
    year_window = Window.partitionBy("year")
    count_below = F.sum("count").over(year_window.orderBy("rate")) - F.col("count")
    total_count = F.sum("count").over(year_window)
    rate_ranks = (
        rates.groupBy("year", "rate")
        .count()
        .select(
            "year",
            "rate",
            (count_below + 1).alias("national_rank"),
            (count_below / total_count).alias("share_below"),
            (F.floor(5 * count_below / total_count) + 1).cast("int").alias("quintile"),
        )
    )
    join_keys = select_valid_rates(raw).select("year", "rate")
    return join_summary(rates, rate_ranks, join_keys).select(
        *KEY_COLUMNS, "rate", "national_rank", "share_below", "quintile"
    )


def state_rate_dispersion(raw: DataFrame) -> DataFrame:
    """Compute the min, max, exact median and labor-force-weighted median of county rates per state and year."""
    histogram = (
        deduplicate_by_county_year(select_valid_rates(raw, "labor_force"))
        .groupBy(fips_state().alias("state_fips"), "year", "rate")
        .agg(F.count("*").alias("counties"), F.sum("labor_force").alias("workers"))
    )
    state_year_window = Window.partitionBy("state_fips", "year")

    def cumulative_minus_remaining(weight_col: str) -> Column:
        cumulative_weight = F.sum(weight_col).over(state_year_window.orderBy("rate"))
        return cumulative_weight - (
            F.sum(weight_col).over(state_year_window) - cumulative_weight
        )

    def min_rate_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("rate")))

    return (
        histogram.withColumns(
            {
                "county_lead": cumulative_minus_remaining("counties"),
                "worker_lead": cumulative_minus_remaining("workers"),
            }
        )
        .groupBy("state_fips", "year")
        .agg(
            F.sum("counties").alias("counties"),
            F.min("rate").alias("min_rate"),
            (
                (
                    min_rate_where(F.col("county_lead") >= 0)
                    + min_rate_where(F.col("county_lead") > 0)
                )
                / 2
            ).alias("median_rate"),
            F.max("rate").alias("max_rate"),
            min_rate_where(F.col("worker_lead") >= 0).alias("worker_median_rate"),
        )
    )
