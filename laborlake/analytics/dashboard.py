"""Summary tables for the dashboard's pickers and charts."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.rankings import top_n_per_group
from laborlake.analytics.totals import county_totals
from laborlake.functions.geography import (
    fips_state,
    label_county,
    label_postal_code,
    label_state,
)
from laborlake.functions.numbers import percent
from laborlake.operators.county_years import (
    ordered_county_window,
    build_county_series,
    has_valid_counts,
    has_key,
    deduplicate_by_county_year,
    select_valid_counts,
)
from laborlake.operators.panel import add_state_name, filter_panel
from laborlake.scaling.reuse import materialize
from laborlake.schemas import COUNT_COLUMNS, KEY_COLUMNS

NATION = "US"


def picker_options(raw: DataFrame) -> DataFrame:
    """Return the state and year picker options with row and distinct county counts. The blank option is null."""
    options = F.create_map(
        F.lit("state"),
        F.nullif(label_state(F.col("county_state")), F.lit("")),
        F.lit("year"),
        F.col("year").cast("string"),
    )
    return (
        raw.select("fips", F.explode(options).alias("picker", "option_text"))
        .groupBy("picker", "option_text")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("fips").alias("counties")
        )
    )


def state_year_totals(panel: DataFrame) -> DataFrame:
    """Aggregate the panel by state and year, excluding blanks. Rows are not deduplicated, matching the dashboard."""
    totals = panel.groupBy("state", "year").agg(
        F.count("*").alias("row_count"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    return add_state_name(filter_panel(totals, drop_blanks=True)).select(
        "state",
        "year",
        "state_full",
        "row_count",
        *COUNT_COLUMNS,
        percent("unemployed", "labor_force").alias("rate"),
    )


def picker_cube(raw: DataFrame) -> DataFrame:
    """Build a cube of totals over state and year, with the aggregation level in ``grain``.

    Distinct county counts across years use only each county's first year, so all four
    grains can be computed as plain sums over the small state-year aggregate.
    """
    state_year_agg = (
        build_county_series(select_valid_counts(raw))
        .withColumn("is_first", F.row_number().over(ordered_county_window()) == 1)
        .groupBy(fips_state().alias("state_fips"), "year")
        .agg(*county_totals(), F.count_if("is_first").alias("new_counties"))
    )
    agg_exprs = county_totals()[1:]
    subtotals = state_year_agg.groupingSets(
        [["state_fips", "year"], ["state_fips"], ["year"]], "state_fips", "year"
    ).agg(
        F.get(
            F.lit(["state_year", "state", "year"]), F.grouping_id().cast("int")
        ).alias("grain"),
        F.when(F.grouping("year") == 1, F.sum("new_counties"))
        .otherwise(F.sum("counties"))
        .alias("counties"),
        *agg_exprs,
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when the input is empty.
    grand_total = subtotals.filter(F.col("grain") == "state").agg(
        F.lit("all").alias("grain"),
        F.coalesce(F.sum("counties"), F.lit(0)).alias("counties"),
        *agg_exprs,
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", "state_fips", "year", "counties", "labor_force", "unemployed", "rate"
    )


def _select_chart_points(
    df: DataFrame,
    chart: str,
    area_col: str,
    label: Column,
    value: Column,
    position: Column | None = None,
) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        F.col(area_col).alias("area"),
        "year",
        label.cast("string").alias("label"),
        (F.lit(None) if position is None else position).cast("int").alias("place"),
        value.cast("double").alias("value"),
    )


def _build_area_charts(df: DataFrame, state: str, year: int) -> Iterator[DataFrame]:
    area_totals = materialize(
        deduplicate_by_county_year(df)
        .withColumn(
            "state", F.explode(F.array(F.nullif("state", F.lit(NATION)), F.lit(NATION)))
        )
        .groupBy("state", "year")
        .agg(*county_totals())
        .withColumn("employed", F.col("labor_force") - F.col("unemployed"))
    )
    measures = area_totals.unpivot(
        ["state", "year"], ["counties", *COUNT_COLUMNS, "rate"], "measure", "amount"
    )
    measure = F.col("measure")
    is_state_or_nation = F.col("state").isin(state, NATION)
    chart_filters = {
        "scorecard": is_state_or_nation & (F.col("year") == year),
        "rate_trend": is_state_or_nation & (measure == "rate"),
        "jobs_trend": (F.col("state") == state) & measure.isin(COUNT_COLUMNS),
    }
    for chart, condition in chart_filters.items():
        yield _select_chart_points(
            measures.filter(condition), chart, "state", measure, F.col("amount")
        )
    states = add_state_name(area_totals.filter(F.col("year") == year)).dropna(
        subset="state_full"
    )
    yield _select_chart_points(
        states, "state_map", "state", F.col("state_full"), F.col("rate")
    )


def _build_county_charts(
    df: DataFrame, state: str, year: int, bars: int
) -> Iterator[DataFrame]:
    counties = materialize(
        deduplicate_by_county_year(df.filter(F.col("year") == year))
        .filter(F.col("state") == state)
        .withColumn("rate", percent("unemployed", "labor_force"))
    )
    county_name = F.col("county")
    rate = F.col("rate")
    labor_force = F.col("labor_force")
    yield _select_chart_points(counties, "county_map", "fips", county_name, rate)
    for chart, value, order_by in [
        ("highest_rates", rate, rate.desc()),
        ("lowest_rates", rate, rate.asc()),
        ("largest_markets", labor_force, labor_force.desc()),
    ]:
        yield _select_chart_points(
            top_n_per_group(counties, ["state"], order_by, bars),
            chart,
            "fips",
            county_name,
            value,
            F.col("place"),
        )
    bins = counties.groupBy(
        "state", "year", F.floor(F.least(rate, F.lit(100))).alias("bin")
    ).count()
    yield _select_chart_points(
        bins,
        "rate_histogram",
        "state",
        F.format_string("%d%%", "bin"),
        F.col("count"),
        F.col("bin"),
    )


def build_chart_data(
    raw: DataFrame, state: str, year: int, bars: int = 10
) -> DataFrame:
    """Return all chart points for a state and year: ``chart``, ``area``, ``year``, ``label``, ``place``, ``value``.

    ================== ==========================================================================
    ``scorecard``      county count, labor counts and rate for the year, state and national
    ``rate_trend``     state and national rate over all years
    ``jobs_trend``     the state's labor force, employed and unemployed over all years
    ``state_map``      rate per state for the year
    ``county_map``     rate per county in the state for the year
    ``highest_rates``  the state's top ``bars`` counties by rate; ``lowest_rates`` reverses the
                       order and ``largest_markets`` ranks by labor force
    ``rate_histogram`` the state's county count per one-percentage-point bin
    ================== ==========================================================================

    Rows are deduplicated by county-year, zero-filled rows are excluded, and rates are computed from summed counts.
    """
    label = F.col("county_state")
    valid_rows = raw.filter(has_key() & has_valid_counts()).select(
        *KEY_COLUMNS,
        "labor_force",
        "unemployed",
        label_postal_code(label).alias("state"),
        label_county(label).alias("county"),
    )
    charts = [
        *_build_area_charts(valid_rows.drop("county"), state, year),
        *_build_county_charts(valid_rows, state, year, bars),
    ]
    return reduce(DataFrame.unionByName, charts)
