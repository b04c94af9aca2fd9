"""Approximate aggregations using small, mergeable sketches, where exact results would need a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.histories import HIGH_RATE
from laborlake.functions.geography import fips_state
from laborlake.operators.county_years import has_valid_rate, select_valid_rates

PERCENTS = (5, 25, 50, 75, 95)
YEAR_RANGES = ((1990, 1999), (2000, 2009), (2010, 2021), (1990, 2021))

# 2**14 registers give an 8 KB sketch with a standard error of 0.8%.
SKETCH_BITS = 14


def rate_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTS, accuracy: int = 1_000
) -> DataFrame:
    """Estimate rate percentiles per year. Each is an observed rate with relative rank error <= ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    yearly_quantiles = (
        raw.filter(F.isnotnull("year") & has_valid_rate())
        .groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("unemployment_rate", probabilities, accuracy).alias(
                "rates"
            ),
        )
    )
    return yearly_quantiles.select(
        "year", "row_count", F.posexplode("rates").alias("index", "rate")
    ).select(
        "year",
        F.get(F.lit(list(percentiles)), "index").alias("percent"),
        "row_count",
        "rate",
    )


def high_unemployment_sketches(
    raw: DataFrame, threshold: float = HIGH_RATE
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the counties with a rate >= ``threshold`` for each state and year."""
    high_rates = select_valid_rates(raw).filter(F.col("rate") >= threshold)
    # Hash the FIPS code first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("fips"), SKETCH_BITS)
    return high_rates.groupBy(fips_state().alias("state_fips"), "year").agg(
        sketch.alias("sketch")
    )


def estimate_distinct_counties(
    sketches: DataFrame, year_ranges: Sequence[tuple[int, int]] = YEAR_RANGES
) -> DataFrame:
    """Merge the sketches to estimate the distinct county count in each year range, per state and for ``all``."""
    year_range_array = F.array(
        *(
            F.struct(
                F.lit(first_year).alias("first_year"),
                F.lit(last_year).alias("last_year"),
            )
            for first_year, last_year in year_ranges
        )
    )
    return (
        sketches.select("*", F.inline(year_range_array))
        .filter(F.col("year").between(F.col("first_year"), F.col("last_year")))
        .withColumn("state_fips", F.explode(F.array("state_fips", F.lit("all"))))
        .groupBy("state_fips", "first_year", "last_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("counties"))
    )
