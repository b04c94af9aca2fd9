"""Gap detection, interpolation and spike detection for county time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.rules import first_matching_rule
from laborlake.operators.county_years import (
    ordered_county_window,
    build_county_series,
    select_valid_rates,
    select_positive_values,
    previous_year_value,
)
from laborlake.schemas import FIRST_YEAR, KEY_COLUMNS, LAST_YEAR


def find_year_gaps(raw: DataFrame) -> DataFrame:
    """Return the ranges of unreported years between two reported years for each county."""
    reported = build_county_series(
        select_positive_values(raw, "labor_force")
    ).withColumn("next_year", F.lead("year").over(ordered_county_window()))
    gap = F.col("next_year").cast("bigint") - F.col("year") - 1
    return reported.filter(gap > 0).select(
        "fips",
        (F.col("year") + 1).alias("first_year"),
        (F.col("next_year") - 1).alias("last_year"),
        gap.try_cast("int").alias("year_count"),
    )


def interpolate_missing_years(
    raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Fill gaps in each county's rate series by linear interpolation, without extrapolating."""
    observed = build_county_series(
        select_valid_rates(raw).filter(F.col("year").between(first_year, last_year))
    ).withColumns(
        {
            "span": F.coalesce(
                F.lead("year").over(ordered_county_window()) - F.col("year"), F.lit(1)
            ),
            "rise": F.lead("rate").over(ordered_county_window()) - F.col("rate"),
        }
    )
    step = F.col("step")
    return observed.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        "fips",
        (F.col("year") + step).alias("year"),
        (
            F.col("rate")
            + F.when(step > 0, F.col("rise") * step / F.col("span")).otherwise(0)
        ).alias("rate"),
        (step > 0).alias("interpolated"),
    )


def _more_than_twice(larger: Column, smaller: Column) -> Column:
    # Subtract instead of doubling so that positive counts cannot overflow.
    return larger - smaller > smaller


def find_labor_force_spikes(raw: DataFrame) -> DataFrame:
    """Return county-years whose labor force is more than twice, or less than half, that of both adjacent years."""
    has_next_year = (
        F.lead("year").over(ordered_county_window()) - F.col("year").cast("bigint") == 1
    )
    county_years = build_county_series(
        select_positive_values(raw, "labor_force")
    ).select(
        *KEY_COLUMNS,
        "labor_force",
        previous_year_value("labor_force").alias("previous_labor_force"),
        F.when(
            has_next_year, F.lead("labor_force").over(ordered_county_window())
        ).alias("next_labor_force"),
    )
    current = F.col("labor_force")
    previous = F.col("previous_labor_force")
    following = F.col("next_labor_force")
    direction = first_matching_rule(
        {
            "up": _more_than_twice(current, previous)
            & _more_than_twice(current, following),
            "down": _more_than_twice(previous, current)
            & _more_than_twice(following, current),
        }
    )
    return county_years.withColumn("direction", direction).filter(
        F.col("direction").isNotNull()
    )
