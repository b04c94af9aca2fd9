"""Sums over counties, and how each county compares with them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.geography import fips_state
from laborlake.functions.numbers import percent
from laborlake.operators.county_years import (
    build_county_series,
    deduplicate_by_county_year,
    select_valid_counts,
    previous_year_value,
)
from laborlake.scaling.reuse import join_summary
from laborlake.schemas import KEY_COLUMNS


def county_totals() -> list[Column]:
    """Aggregates over one row per county: their number, summed counts and the rate of those sums."""
    return [
        F.count("*").alias("counties"),
        F.sum("labor_force").alias("labor_force"),
        F.sum("unemployed").alias("unemployed"),
        percent(F.sum("unemployed"), F.sum("labor_force")).alias("rate"),
    ]


def national_trend(raw: DataFrame) -> DataFrame:
    """National totals by year. Growth is measured only on counties that also reported the year before."""
    years = build_county_series(select_valid_counts(raw)).withColumn(
        "earlier", previous_year_value("labor_force")
    )
    return years.groupBy("year").agg(
        *county_totals(),
        F.count("earlier").alias("matched_counties"),
        percent(F.sum(F.col("labor_force") - F.col("earlier")), F.sum("earlier")).alias(
            "matched_growth_pct"
        ),
    )


def decompose_state_rate_change(raw: DataFrame) -> DataFrame:
    """Split each state's change of rate from the year before into three parts that add up to it.

    ``within_counties`` is the change of the counties' own rates at last year's weights.
    ``between_counties`` comes from the labor force shifting among them, and ``coverage`` from
    counties that reported in only one of the two years.
    """
    earlier_size = F.col("earlier_size")
    is_matched = earlier_size.isNotNull()
    # Rates of the counties that reported in both years: last year's, this year's at last year's weights, this year's.
    matched_rates = {
        "before": percent(F.sum("earlier_unemployed"), F.sum(earlier_size)),
        "reweighted": F.sum(earlier_size * percent("unemployed", "labor_force"))
        / F.sum(earlier_size),
        "now": percent(
            *(
                F.sum(F.when(is_matched, F.col(name)))
                for name in ("unemployed", "labor_force")
            )
        ),
    }
    states = (
        build_county_series(select_valid_counts(raw))
        .withColumns(
            {
                "earlier_size": previous_year_value("labor_force"),
                "earlier_unemployed": previous_year_value("unemployed"),
            }
        )
        .groupBy(fips_state().alias("state_fips"), "year")
        .agg(
            *county_totals(),
            *(
                F.coalesce(rate, F.lit(0.0)).alias(name)
                for name, rate in matched_rates.items()
            ),
        )
        .withColumn("earlier_rate", previous_year_value("rate", "state_fips"))
    )
    rate = F.col("rate")
    earlier_rate = F.col("earlier_rate")
    before, reweighted, now = map(F.col, matched_rates)
    return states.filter(earlier_rate.isNotNull()).select(
        "state_fips",
        "year",
        rate,
        (rate - earlier_rate).alias("rate_change"),
        (reweighted - before).alias("within_counties"),
        (now - reweighted).alias("between_counties"),
        ((rate - now) - (earlier_rate - before)).alias("coverage"),
    )


def county_against_state_and_nation(raw: DataFrame) -> DataFrame:
    """Each county-year's rate next to its state's and the nation's, and its share of the state's labor force."""
    groups = ["state_fips", "year"]
    # The join infers this filter for one side only; stated here, both sides share one shuffle.
    rows = select_valid_counts(raw).filter(fips_state().isNotNull())
    counts = deduplicate_by_county_year(rows).withColumn("state_fips", fips_state())
    nation = Window.partitionBy("year")
    states = (
        counts.groupBy(*groups)
        .agg(*county_totals())
        .select(
            *groups,
            F.col("labor_force").alias("state_labor_force"),
            F.col("rate").alias("state_rate"),
            percent(
                F.sum("unemployed").over(nation), F.sum("labor_force").over(nation)
            ).alias("national_rate"),
        )
    )
    return join_summary(
        counts, states, rows.select(fips_state().alias("state_fips"), "year")
    ).select(
        *KEY_COLUMNS,
        "state_fips",
        percent("unemployed", "labor_force").alias("county_rate"),
        "state_rate",
        "national_rate",
        (F.col("labor_force") / F.col("state_labor_force")).alias("state_share"),
    )


def county_cycle_sensitivity(raw: DataFrame, min_years: int = 10) -> DataFrame:
    """The slope and correlation of each county's rate against the national rate.

    Counties with fewer than ``min_years``, or over whose years either rate is constant, have neither.
    """
    counts = build_county_series(select_valid_counts(raw))
    nation = counts.groupBy("year").agg(
        percent(F.sum("unemployed"), F.sum("labor_force")).alias("national_rate")
    )
    moments = (
        join_summary(counts, nation, raw.select("year"))
        .withColumn("rate", percent("unemployed", "labor_force"))
        .groupBy("fips")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            (
                (F.min("rate") < F.max("rate"))
                & (F.min("national_rate") < F.max("national_rate"))
            ).alias("varies"),
            F.covar_pop("rate", "national_rate").alias("covariance"),
            F.var_pop("rate").alias("variance"),
            F.var_pop("national_rate").alias("national_variance"),
        )
    )
    return moments.filter(F.col("varies") & (F.col("year_count") >= min_years)).select(
        "fips",
        "year_count",
        F.try_divide("covariance", "national_variance").alias("slope"),
        F.try_divide(
            "covariance", F.sqrt(F.col("variance") * F.col("national_variance"))
        ).alias("correlation"),
    )
