"""Per-county time series reports. Each report requires one shuffle, by county."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.numbers import percent
from laborlake.functions.rules import first_matching_rule
from laborlake.operators.county_years import (
    ordered_county_window,
    build_county_series,
    has_key,
    county_window,
    select_valid_counts,
    select_valid_rates,
    select_positive_values,
    previous_year_value,
)
from laborlake.schemas import KEY_COLUMNS

HIGH_RATE = 8.0
BAND_LIMITS = (4.0, 6.0, 8.0, 10.0)


def year_over_year(raw: DataFrame) -> DataFrame:
    """Return each county-year's counts and their change from the previous calendar year."""
    prev_labor_force = previous_year_value("labor_force")
    return build_county_series(select_valid_counts(raw)).withColumns(
        {
            "labor_force_change": F.col("labor_force") - prev_labor_force,
            "unemployed_change": F.col("unemployed")
            - previous_year_value("unemployed"),
            "labor_force_growth_pct": percent(
                F.col("labor_force") - prev_labor_force, prev_labor_force
            ),
        }
    )


def moving_rate(raw: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute the moving average rate over the trailing ``window_years`` calendar years and flag record highs."""
    year_window = county_window().orderBy(F.col("year").cast("bigint"))
    trailing_window = year_window.rangeBetween(1 - window_years, Window.currentRow)
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    return build_county_series(select_valid_rates(raw)).withColumns(
        {
            "years_used": F.count("*").over(trailing_window).cast("int"),
            "moving_rate": F.avg("rate").over(trailing_window),
            "record_high": (
                F.col("rate") > F.max("rate").over(preceding_window)
            ).eqNullSafe(True),
        }
    )


def high_unemployment_spells(
    raw: DataFrame, threshold: float = HIGH_RATE, min_years: int = 3
) -> DataFrame:
    """Find spells of at least ``min_years`` consecutive years with a rate >= ``threshold``, and their peaks."""
    high_rates = build_county_series(
        select_valid_rates(raw).filter(F.col("rate") >= threshold)
    )
    spell_id = F.col("year").cast("bigint") - F.row_number().over(
        ordered_county_window()
    )
    return (
        high_rates.withColumn("spell", spell_id)
        .groupBy("fips", "spell")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("year_count"),
            F.max("rate").alias("peak_rate"),
            F.min_by("year", F.struct(-F.col("rate"), "year")).alias("peak_year"),
        )
        .filter(F.col("year_count") >= min_years)
        .drop("spell")
    )


def recession_recovery(
    raw: DataFrame, base_year: int = 2007, last_trough_year: int = 2012
) -> DataFrame:
    """Compute each county's job loss from ``base_year`` to its trough, and the first year of full recovery."""
    year, employed = F.col("year"), F.col("employed")
    in_trough_period = year.between(base_year + 1, last_trough_year)
    county_years = build_county_series(
        select_positive_values(raw, "employed").filter(year >= base_year)
    ).withColumns(
        {
            "base_employed": F.max(F.when(year == base_year, employed)).over(
                county_window()
            ),
            "trough": F.min(F.when(in_trough_period, F.struct(employed, year))).over(
                county_window()
            ),
        }
    )
    jobs_lost = F.greatest(F.col("base_employed") - F.col("trough.employed"), F.lit(0))
    is_recovered = (
        (jobs_lost > 0)
        & (year > F.col("trough.year"))
        & (employed >= F.col("base_employed"))
    )
    status = first_matching_rule(
        {"no_loss": F.col("jobs_lost") == 0, "recovered": F.isnotnull("recovery_year")},
        otherwise="not_recovered",
    )
    return (
        county_years.dropna(subset=["base_employed", "trough"])
        .groupBy(
            "fips",
            "base_employed",
            F.col("trough.year").alias("trough_year"),
            F.col("trough.employed").alias("trough_employed"),
            jobs_lost.alias("jobs_lost"),
        )
        .agg(F.min(F.when(is_recovered, year)).alias("recovery_year"))
        .withColumn("status", status)
    )


def long_run_growth(raw: DataFrame) -> DataFrame:
    """Compute each county's compound annual employment growth from its first to last year, and its peak year."""
    county_summary = (
        build_county_series(select_positive_values(raw, "employed"))
        .groupBy("fips")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("employed", "year").alias("first_employed"),
            F.max_by("employed", "year").alias("last_employed"),
            F.min_by("year", F.struct(-F.col("employed"), "year")).alias("peak_year"),
            F.max("employed").alias("peak_employed"),
        )
    )
    elapsed_years = F.col("last_year").cast("bigint") - F.col("first_year")
    growth_factor = F.pow(
        F.col("last_employed") / F.col("first_employed"), 1 / elapsed_years
    )
    return county_summary.filter(elapsed_years > 0).select(
        "fips",
        "first_year",
        "last_year",
        "first_employed",
        "last_employed",
        growth_factor.alias("yearly_growth_factor"),
        "peak_year",
        "peak_employed",
    )


def rate_band_transitions(
    raw: DataFrame, limits: Sequence[float] = BAND_LIMITS
) -> DataFrame:
    """Count county transitions between unemployment rate bands per year. Band 1 is below the first limit."""
    band = sum(((F.col("rate") >= limit).cast("int") for limit in limits), F.lit(1))
    bands = build_county_series(
        select_valid_rates(raw).select(*KEY_COLUMNS, band.alias("to_band"))
    )
    transitions = (
        bands.withColumn("from_band", previous_year_value("to_band"))
        .dropna(subset="from_band")
        .groupBy("year", "from_band", "to_band")
        .agg(F.count("*").alias("counties"))
    )
    from_band_window = Window.partitionBy("year", "from_band")
    return transitions.withColumn(
        "share", F.col("counties") / F.sum("counties").over(from_band_window)
    )


def build_label_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 county dimension, with one row per period in which a FIPS code kept the same label."""
    label = F.col("county_state")
    unbounded_window = ordered_county_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    county_years = build_county_series(
        raw.filter(has_key() & (label != "")).select(*KEY_COLUMNS, label), least=True
    ).withColumns(
        {
            "starts_run": ~label.eqNullSafe(F.lag(label).over(ordered_county_window())),
            "previous_year": F.lag("year").over(ordered_county_window()),
            "final_year": F.max("year").over(unbounded_window),
        }
    )
    version_end_year = F.lead("previous_year").over(ordered_county_window())
    return county_years.filter("starts_run").select(
        "fips",
        F.row_number().over(ordered_county_window()).alias("version_no"),
        label,
        F.col("year").alias("first_year"),
        F.coalesce(version_end_year, "final_year").alias("last_year"),
        version_end_year.isNull().alias("is_current"),
    )
