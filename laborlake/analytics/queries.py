"""Entry points that run the analytics reports against a snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from laborlake import snapshot, storage
from laborlake.analytics import (
    dashboard,
    histories,
    identity,
    population,
    rankings,
    sampling,
    sketches,
    totals,
    vintages,
)
from laborlake.operators import revisions
from laborlake.operators.panel import enrich_employment, filter_panel
from laborlake.schemas import LAST_YEAR
from laborlake.sinks.catalog import replace_table
from laborlake.sinks.parquet import cluster_by_year_if_needed, write_parquet


def _read_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshot.read_table(spark, sf_dir, "employment_revisions")


def _read_population_sheets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshot.read_table(spark, sf_dir, "population_sheets")


def dashboard_filter_panel(
    spark: SparkSession,
    sf_dir: str,
    states: Sequence[str] = ("CA", "LA", "TX"),
    years: Sequence[int] = (2005, 2009, 2020, 2021),
    drop_blanks: bool = False,
) -> DataFrame:
    """Publish the panel partitioned by year and apply the picker filters, pruning unselected year partitions."""
    panel = enrich_employment(
        cluster_by_year_if_needed(snapshot.read_raw(spark, sf_dir))
    )
    published = replace_table(
        panel, snapshot.new_table_name(spark, "county_employment"), ["year"]
    )
    return filter_panel(published, states, years, drop_blanks)


def dashboard_picker_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the state and year picker options."""
    return dashboard.picker_options(snapshot.read_raw(spark, sf_dir))


def state_year_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the summary table of the panel by state and year."""
    summary = dashboard.state_year_totals(
        enrich_employment(snapshot.read_raw(spark, sf_dir))
    )
    return replace_table(summary, snapshot.new_table_name(spark, "state_year_totals"))


def dashboard_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute totals for every combination of picker values."""
    return dashboard.picker_cube(snapshot.read_raw(spark, sf_dir))


def dashboard_charts(
    spark: SparkSession, sf_dir: str, state: str = "TX", year: int = LAST_YEAR
) -> DataFrame:
    """Return all chart points for a state and year."""
    return dashboard.build_chart_data(snapshot.read_raw(spark, sf_dir), state, year)


def national_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National unemployment and like-for-like labor-force growth by year."""
    return totals.national_trend(snapshot.read_raw(spark, sf_dir))


def decompose_state_rate_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decompose each state's yearly rate change into actual change and the effect of reporting gaps."""
    return totals.decompose_state_rate_change(snapshot.read_raw(spark, sf_dir))


def county_against_state_and_nation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each county's rate with the state and national rates."""
    return totals.county_against_state_and_nation(snapshot.read_raw(spark, sf_dir))


def county_cycle_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each county's sensitivity to the national business cycle."""
    return totals.county_cycle_sensitivity(snapshot.read_raw(spark, sf_dir))


def county_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each county's year-over-year change."""
    return histories.year_over_year(snapshot.read_raw(spark, sf_dir))


def county_moving_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each county's five-year moving average rate and flag record highs."""
    return histories.moving_rate(snapshot.read_raw(spark, sf_dir))


def high_unemployment_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each county's multi-year spells of high unemployment."""
    return histories.high_unemployment_spells(snapshot.read_raw(spark, sf_dir))


def recession_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each county's job loss after 2007 and its recovery status."""
    return histories.recession_recovery(snapshot.read_raw(spark, sf_dir))


def county_long_run_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each county's long-run employment growth and peak year."""
    return histories.long_run_growth(snapshot.read_raw(spark, sf_dir))


def rate_band_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count county transitions between unemployment rate bands per year."""
    return histories.rate_band_transitions(snapshot.read_raw(spark, sf_dir))


def county_label_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 dimension table of labels per FIPS code."""
    dimension = histories.build_label_history(snapshot.read_raw(spark, sf_dir))
    return replace_table(dimension, snapshot.new_table_name(spark, "county_labels"))


def link_recoded_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the table that maps each FIPS code to a canonical county ID."""
    id_mapping = identity.link_recoded_counties(snapshot.read_raw(spark, sf_dir))
    return replace_table(
        id_mapping, snapshot.new_table_name(spark, "county_identities")
    )


def stitch_county_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each county's history across FIPS code changes into a single time series."""
    raw = snapshot.read_raw(spark, sf_dir)
    return identity.merge_county_histories(raw, identity.link_recoded_counties(raw))


def top_counties_by_state_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top and bottom five counties by rate for each state and year."""
    return rankings.top_counties(snapshot.read_raw(spark, sf_dir))


def relocation_shortlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's top ten job markets for relocation."""
    return rankings.relocation_shortlist(snapshot.read_raw(spark, sf_dir))


def county_map_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each county's national rank and quintile per year, for choropleth maps."""
    return rankings.rank_county_quintiles(snapshot.read_raw(spark, sf_dir))


def state_rate_dispersion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dispersion of county rates within each state and year."""
    return rankings.state_rate_dispersion(snapshot.read_raw(spark, sf_dir))


def approx_rate_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate rate percentiles per year, for map legends and box plots."""
    return sketches.rate_quantiles(snapshot.read_raw(spark, sf_dir))


def approx_distinct_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write HyperLogLog sketches per state and year, then estimate the distinct counties with high unemployment."""
    hll_sketches = sketches.high_unemployment_sketches(snapshot.read_raw(spark, sf_dir))
    return sketches.estimate_distinct_counties(
        write_parquet(hll_sketches, storage.scratch_folder(spark, "sketches"))
    )


def sample_counties_by_state(
    spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a sample of county histories stratified by state, and return all counties with a ``drawn`` flag."""
    return sampling.sample_counties(
        snapshot.read_raw(spark, sf_dir),
        storage.scratch_folder(spark, "sample"),
        fraction,
        seed,
    )


def revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the table of every released version of a county-year and its validity period."""
    history = revisions.revision_history(_read_revisions(spark, sf_dir))
    return replace_table(history, snapshot.new_table_name(spark, "revision_history"))


def yearly_totals_by_vintage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute point-in-time national totals after each quarter of 2022 and 2023."""
    as_of_dates = vintages.quarter_starts(date(2022, 4, 1), 8)
    return vintages.totals_by_vintage(
        snapshot.read_raw(spark, sf_dir), _read_revisions(spark, sf_dir), as_of_dates
    )


def revision_size_by_state_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the size of revisions against the originally published counts."""
    return vintages.revision_sizes(
        snapshot.read_raw(spark, sf_dir), _read_revisions(spark, sf_dir)
    )


def employment_to_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each county's employment-to-population ratio."""
    return population.employment_to_population(
        snapshot.read_raw(spark, sf_dir), _read_population_sheets(spark, sf_dir)
    )


def unemployment_by_county_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute yearly unemployment for small, medium and large counties."""
    return population.unemployment_by_county_size(
        snapshot.read_raw(spark, sf_dir), _read_population_sheets(spark, sf_dir)
    )


def match_population_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fuzzy-match each county label to a population area, ignoring case and minor misspellings."""
    return population.match_population_labels(
        snapshot.read_raw(spark, sf_dir), _read_population_sheets(spark, sf_dir)
    )
