"""Tests for reports with no SQL equivalent, using reference calculations and documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from laborlake import snapshot
from laborlake.analytics import dashboard, queries, sampling, sketches
from laborlake.functions.geography import US_STATES
from tests.brute_force import edit_distance
from tests.builders import make_df, make_raw_row
from tests.comparing import assert_same_rows, collect_rows


def test_match_population_labels(spark, awkward_snapshot, awkward_db):
    areas_by_state = defaultdict(list)
    for (area,) in awkward_db.sql(
        "SELECT DISTINCT cells[1] FROM population_sheets WHERE row_no > 5 AND cells[1] LIKE '%, %'"
    ).fetchall():
        name, _, state = area.rpartition(", ")
        areas_by_state[state].append((name.removeprefix(".").lower(), area))
    expected = []
    for (label,) in awkward_db.sql(
        "SELECT DISTINCT county_state FROM raw_employment WHERE year = 2021 AND county_state LIKE '%, %'"
    ).fetchall():
        name, _, state_code = label.rpartition(", ")
        if state_code in US_STATES:
            name = name.lower()
            # Each edit removes at most one distinct character, so this prefilter cannot drop a match.
            candidates = (
                (area_name, area)
                for area_name, area in areas_by_state[US_STATES[state_code]]
                if len(set(name) - set(area_name)) <= 2
            )
            distance, area = min(
                (
                    (edit_distance(name, area_name), area)
                    for area_name, area in candidates
                ),
                default=(3, None),
            )
            expected.append(
                (label, area, distance) if distance <= 2 else (label, None, None)
            )
    assert {row[2] for row in expected} == {0, 1, 2, None}
    assert_same_rows(queries.match_population_labels(spark, awkward_snapshot), expected)


def test_approx_quantiles_are_within_rank_error(spark, awkward_snapshot, awkward_db):
    valid_filter = (
        "year IS NOT NULL AND labor_force > 0 AND unemployment_rate BETWEEN 0 AND 100"
    )
    rates_by_year = dict(
        awkward_db.sql(
            f"SELECT year, list(unemployment_rate) FROM raw_employment WHERE {valid_filter} GROUP BY year"
        ).fetchall()
    )
    actual = collect_rows(queries.approx_rate_quantiles(spark, awkward_snapshot))
    assert sorted(row[:2] for row in actual) == [
        (year, percentile)
        for year in sorted(rates_by_year)
        for percentile in sketches.PERCENTS
    ]
    for year, percentile, row_count, rate in actual:
        assert row_count == len(rates_by_year[year]) and rate in rates_by_year[year]
        assert (
            100 * sum(other_rate < rate for other_rate in rates_by_year[year])
            <= (percentile + 1) * row_count
        )
        assert (
            100 * sum(other_rate <= rate for other_rate in rates_by_year[year])
            >= (percentile - 1) * row_count
        )


def test_approx_distinct_counts_are_within_tolerance(
    spark, awkward_snapshot, awkward_db
):
    high_rate_filter = "fips IS NOT NULL AND year IS NOT NULL AND labor_force > 0 AND unemployment_rate BETWEEN 8 AND 100"
    exact_counties = defaultdict(set)
    for fips, year in awkward_db.sql(
        f"SELECT fips, year FROM raw_employment WHERE {high_rate_filter}"
    ).fetchall():
        for first_year, last_year in sketches.YEAR_RANGES:
            if first_year <= year <= last_year:
                exact_counties[fips[:2], first_year, last_year].add(fips)
                exact_counties["all", first_year, last_year].add(fips)
    actual = {
        row[:3]: row[3]
        for row in collect_rows(
            queries.approx_distinct_counties(spark, awkward_snapshot)
        )
    }
    assert actual == pytest.approx(
        {key: len(counties) for key, counties in exact_counties.items()},
        rel=0.05,
        abs=2,
    )


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    counties_df = spark.range(300_000).selectExpr(
        "concat('44', id) AS fips",
        "2005 AS year",
        "9 AS labor_force",
        "9D AS unemployment_rate",
    )
    sketches_df = sketches.high_unemployment_sketches(counties_df)
    assert sketches_df.select(F.length("sketch")).first()[0] < 20_000
    assert sketches.estimate_distinct_counties(
        sketches_df
    ).first().counties == pytest.approx(300_000, rel=0.05)


def test_stratified_sample_selects_ten_percent_per_state_with_full_histories(
    spark, awkward_snapshot, tmp_path
):
    raw_df = snapshot.read_raw(spark, awkward_snapshot)
    rows = collect_rows(raw_df)
    row_counts = Counter(row[-1] for row in rows if row[-1] is not None)
    stratum_sizes = Counter(fips[:2] for fips in row_counts)
    selection = collect_rows(sampling.sample_counties(raw_df, str(tmp_path)))
    assert_same_rows(
        [row[:4] for row in selection],
        [
            (fips, fips[:2], stratum_sizes[fips[:2]], n)
            for fips, n in row_counts.items()
        ],
    )

    sampled_fips = {row[0] for row in selection if row[4]}
    sample_sizes = Counter(fips[:2] for fips in sampled_fips)
    assert all(
        sample_sizes[stratum] >= 1 and abs(sample_sizes[stratum] - size / 10) < 1
        for stratum, size in stratum_sizes.items()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        [row for row in rows if row[-1] in sampled_fips],
    )

    assert_same_rows(sampling.draw_counties(raw_df.repartition(7)), selection)
    reseeded_fips = {
        row.fips
        for row in sampling.draw_counties(raw_df, seed=1).filter("drawn").collect()
    }
    assert len(sampled_fips & reseeded_fips) < len(sampled_fips) / 3


def test_rate_change_components_sum_to_total(spark, sample_snapshot):
    for *_, change, within, between, coverage in collect_rows(
        queries.decompose_state_rate_change(spark, sample_snapshot)
    ):
        assert within + between + coverage == pytest.approx(change, abs=1e-12)


def test_chart_data(spark):
    def make_county_row(fips, year, label, labor_force, unemployed):
        return make_raw_row(
            fips,
            year,
            county_state=label,
            labor_force=labor_force,
            unemployed=unemployed,
        )

    rows = [
        make_county_row("01001", 2021, "Alder, AL", 100, 10),
        make_county_row("01001", 2021, "Alder, AL", 100, 10),
        make_county_row("01003", 2021, "Birch, AL", 300, 6),
        make_county_row("01005", 2021, "Unreported, AL", 0, 0),
        make_county_row("01001", 2020, "Alder, AL", 50, 10),
        make_county_row("44001", 2021, "Cedar, TX", 500, 25),
        make_county_row("08001", 2021, "District of Columbia", 100, 9),
    ]
    charts = defaultdict(list)
    for chart, *point in collect_rows(
        dashboard.build_chart_data(make_df(spark, rows), "AL", 2021, bars=1)
    ):
        charts[chart].append(point)
    measures = ["counties", "labor_force", "employed", "unemployed", "rate"]
    scorecards = {
        "AL": [2.0, 400.0, 384.0, 16.0, 4.0],
        "US": [4.0, 1000.0, 950.0, 50.0, 5.0],
    }
    counts_by_year = {2020: [50.0, 40.0, 10.0], 2021: [400.0, 384.0, 16.0]}
    expected = {
        "scorecard": [
            (area, 2021, name, None, value)
            for area in scorecards
            for name, value in zip(measures, scorecards[area])
        ],
        "rate_trend": [
            (area, year, "rate", None, rate)
            for area in scorecards
            for year, rate in [(2020, 20.0), (2021, scorecards[area][4])]
        ],
        "jobs_trend": [
            ("AL", year, name, None, value)
            for year in counts_by_year
            for name, value in zip(measures[1:], counts_by_year[year])
        ],
        "state_map": [
            ("AL", 2021, "Alabama", None, 4.0),
            ("TX", 2021, "Texas", None, 5.0),
            ("DC", 2021, "District of Columbia", None, 9.0),
        ],
        "county_map": [
            ("01001", 2021, "Alder", None, 10.0),
            ("01003", 2021, "Birch", None, 2.0),
        ],
        "highest_rates": [("01001", 2021, "Alder", 1, 10.0)],
        "lowest_rates": [("01003", 2021, "Birch", 1, 2.0)],
        "largest_markets": [("01003", 2021, "Birch", 1, 300.0)],
        "rate_histogram": [("AL", 2021, "2%", 2, 1.0), ("AL", 2021, "10%", 10, 1.0)],
    }
    assert set(charts) == set(expected)
    for chart, points in expected.items():
        assert_same_rows(charts[chart], points)
