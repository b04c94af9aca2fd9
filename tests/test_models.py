"""Tests for the models, using holdout accuracy and NumPy reference calculations."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from laborlake import snapshot
from laborlake.equivalent_sql import load_statement
from laborlake.models import (
    anomalies,
    clusters,
    effects,
    forecasts,
    imputation,
    queries,
)
from tests.builders import make_df, make_raw_row
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def raw(spark, awkward_snapshot):
    return snapshot.read_raw(spark, awkward_snapshot)


@pytest.fixture(scope="module")
def rates(awkward_db) -> dict[tuple[str, int], float]:
    return {
        (fips, year): rate
        for fips, year, rate in awkward_db.sql(
            load_statement("county_rates")
        ).fetchall()
    }


def _pivot_rate_histories(rates, first_year, last_year) -> pd.DataFrame:
    return pd.Series(rates).unstack()[list(range(first_year, last_year + 1))].dropna()


def _perturb_rates(raw_df, condition):
    """Replace the rate with ``100 - rate`` where ``condition`` holds, without changing which rows are valid."""
    rate = F.col("unemployment_rate")
    return raw_df.withColumn(
        "unemployment_rate", F.when(condition, 100 - rate).otherwise(rate)
    )


def _build_forecast_targets(rates):
    return [
        (fips, year + 1, rate, rates.get((fips, year + 1)))
        for (fips, year), rate in rates.items()
        if year + 1 in forecasts.TARGET_YEARS
    ]


def test_forecasts_beat_naive_baseline_without_leakage(spark, raw, rates, tmp_path):
    result_df = forecasts.forecast_county_rates(raw, f"{tmp_path}/real")
    assert_same_rows(result_df.drop("forecast_rate"), _build_forecast_targets(rates))
    result_pdf = result_df.toPandas()
    assert result_pdf.forecast_rate.between(0, 100).all()
    mean_abs_errors = [
        (result_pdf[column] - result_pdf.actual_rate).abs().mean()
        for column in ("forecast_rate", "previous_rate")
    ]
    assert mean_abs_errors[0] < mean_abs_errors[1]
    overall_metrics = (
        spark.read.parquet(f"{tmp_path}/real/backtest")
        .where("target_year IS NULL")
        .first()
    )
    assert [
        overall_metrics.model_error,
        overall_metrics.previous_rate_error,
    ] == pytest.approx(mean_abs_errors)

    perturbed_df = forecasts.forecast_county_rates(
        _perturb_rates(raw, F.col("year") >= 2017), f"{tmp_path}/altered"
    )
    before_df, after_df = (
        df.where("target_year <= 2017").drop("actual_rate")
        for df in (result_df, perturbed_df)
    )
    assert_same_rows(after_df, collect_rows(before_df))


def test_onset_predictions_have_high_auc_without_leakage(spark, raw, rates, tmp_path):
    result_df = forecasts.predict_unemployment_onset(raw, f"{tmp_path}/real")
    expected = [
        (*row[:3], None if row[3] is None else row[3] >= 8)
        for row in _build_forecast_targets(rates)
        if row[2] < 8
    ]
    assert_same_rows(result_df.drop("probability"), expected)
    result_pdf = result_df.toPandas()
    assert result_pdf.probability.between(0, 1).all()
    positive_scores, negative_scores = (
        result_pdf.probability[result_pdf.onset.eq(label)].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert len(positive_scores) >= 50 and auc >= 0.9
    overall_metrics = (
        spark.read.parquet(f"{tmp_path}/real/backtest")
        .where("target_year IS NULL")
        .first()
    )
    assert overall_metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    perturbed_df = forecasts.predict_unemployment_onset(
        _perturb_rates(raw, F.col("year") >= 2017), f"{tmp_path}/altered"
    )
    before_df, after_df = (
        df.where("target_year <= 2017").drop("onset")
        for df in (result_df, perturbed_df)
    )
    assert_same_rows(after_df, collect_rows(before_df))


def test_imputation_beats_county_mean_without_leakage(raw, rates, awkward_db):
    rates_by_county = defaultdict(dict)
    for (fips, year), rate in rates.items():
        if 1990 <= year <= 2021:
            rates_by_county[fips][year] = rate
    expected, baseline_errors = [], []

    def is_held_out(fips, year):
        return (
            year + sum(int(digit) for digit in fips if digit in "0123456789")
        ) % 20 == 0

    for fips, year in awkward_db.sql(
        "SELECT DISTINCT fips, year FROM raw_employment WHERE year BETWEEN 1990 AND 2021"
    ).fetchall():
        if len(rates_by_county[fips]) >= 10 and year not in rates_by_county[fips]:
            expected.append((fips, year, "unreported", None))
        elif len(rates_by_county[fips]) >= 10 and is_held_out(fips, year):
            expected.append((fips, year, "held_out", rates_by_county[fips][year]))
            training_rates = [
                rate
                for other_year, rate in rates_by_county[fips].items()
                if not is_held_out(fips, other_year)
            ]
            baseline_errors.append(
                abs(np.mean(training_rates) - rates_by_county[fips][year])
            )

    result_df = imputation.impute_unreported_rates(raw)
    assert_same_rows(result_df.drop("estimated_rate"), expected)
    result_pdf = result_df.toPandas()
    assert result_pdf.estimated_rate.between(0, 100).all()
    assert (
        result_pdf.estimated_rate - result_pdf.actual_rate
    ).abs().mean() <= 0.7 * np.mean(baseline_errors)

    held_out_keys = [
        f"{fips}/{year}" for fips, year, kind, _ in expected if kind == "held_out"
    ]
    perturbed_df = imputation.impute_unreported_rates(
        _perturb_rates(raw, F.concat_ws("/", "fips", "year").isin(held_out_keys))
    )
    assert_same_rows(
        perturbed_df.drop("actual_rate"), collect_rows(result_df.drop("actual_rate"))
    )


def _assert_matches_two_way_fit(effects_pdf: pd.DataFrame) -> None:
    for group_key in ("fips", "year"):
        marginal_totals = effects_pdf.groupby(group_key)[
            ["unemployed", "expected_unemployed"]
        ].sum()
        np.testing.assert_allclose(
            marginal_totals.expected_unemployed, marginal_totals.unemployed, rtol=1e-9
        )
    log_rates = effects_pdf.assign(
        log=np.log(effects_pdf.expected_unemployed / effects_pdf.labor_force)
    ).pivot(index="fips", columns="year", values="log")
    yearly_diffs = log_rates.diff(axis=1)
    assert (yearly_diffs.max() - yearly_diffs.min()).fillna(0).max() < 1e-9
    np.testing.assert_allclose(
        effects_pdf.excess_ratio,
        effects_pdf.unemployed / effects_pdf.expected_unemployed,
    )


def test_effects_reproduce_county_and_year_totals(raw, awkward_db):
    result_df = effects.county_and_year_effects(raw)
    valid_rows_sql = load_statement("county_counts").replace(
        "unemployed >= 0", "unemployed > 0"
    )
    assert_same_rows(
        result_df.select(result_df.columns[:4]),
        [row[:4] for row in awkward_db.sql(valid_rows_sql).fetchall()],
    )
    _assert_matches_two_way_fit(result_df.toPandas())


def test_effects_fit_weakly_connected_and_disconnected_years_exactly(spark):
    # The county-year graph is acyclic, so the model can fit every row exactly.
    observations = [
        ("a", 1990, 10**9, 10**8),
        ("a", 1991, 10**9, 10**7),
        ("link", 1991, 50, 1),
        ("link", 1992, 10, 9),
    ]
    observations += [
        ("b", 1992, 10**9, 10**5),
        ("b", 1993, 10**8, 10**7),
        ("apart", 2000, 9, 1),
        ("apart", 2001, 9, 5),
        ("alone", 2010, 7, 3),
    ]
    rows = [
        make_raw_row(fips, year, labor_force=labor_force, unemployed=unemployed)
        for fips, year, labor_force, unemployed in observations
    ]
    ratios = [
        row.excess_ratio
        for row in effects.county_and_year_effects(make_df(spark, rows)).collect()
    ]
    assert ratios == pytest.approx([1.0] * len(observations), rel=1e-7)


def test_effects_fit_across_multiple_year_blocks(spark):
    rng = np.random.default_rng(0)
    rows = [
        make_raw_row(
            fips,
            year,
            labor_force=int(rng.integers(500, 900)),
            unemployed=int(rng.integers(10, 90)),
        )
        for fips, step in [("a", 1), ("b", 2), ("c", 3)]
        for year in range(0, effects.BLOCK_YEARS + 30, step)
    ]
    _assert_matches_two_way_fit(
        effects.county_and_year_effects(make_df(spark, rows)).toPandas()
    )


def test_clusters_explain_most_variance(spark, raw, rates, tmp_path):
    histories = _pivot_rate_histories(rates, 2002, 2021).loc[
        lambda pdf: pdf.min(axis=1) > 0
    ]
    normalized = histories.div(histories.mean(axis=1), axis=0)
    result_pdf = (
        clusters.cluster_county_histories(raw, str(tmp_path))
        .toPandas()
        .set_index("fips")
        .sort_index()
    )
    assert list(result_pdf.index) == list(normalized.index)
    np.testing.assert_allclose(result_pdf.mean_rate, histories.mean(axis=1))
    by_cluster = normalized.groupby(result_pdf.cluster_no)
    np.testing.assert_allclose(
        result_pdf.distance,
        np.linalg.norm(normalized - by_cluster.transform("mean"), axis=1),
    )
    assert (result_pdf.distance**2).sum() <= 0.45 * (
        (normalized - normalized.mean()) ** 2
    ).to_numpy().sum()
    summary = sorted(collect_rows(spark.read.parquet(str(tmp_path))))
    assert [row[:2] for row in summary] == list(
        zip(range(1, 6), by_cluster.size(), strict=True)
    )
    np.testing.assert_allclose([row[2] for row in summary], by_cluster.mean())


@pytest.mark.parametrize("shape_count", [0, 2, 5])
def test_each_history_shape_gets_own_cluster_despite_imbalance(
    spark, tmp_path, shape_count
):
    peak_offsets = [*range(shape_count), *[0] * 20 * shape_count]
    rows = [
        make_raw_row(
            str(county),
            2002 + offset,
            unemployment_rate=(1 + county / 10) * (3 if offset == peak_offset else 1),
        )
        for county, peak_offset in enumerate(peak_offsets)
        for offset in range(20)
    ]
    assignments = clusters.cluster_county_histories(
        make_df(spark, rows), str(tmp_path)
    ).collect()
    assert {row.cluster_no for row in assignments} == set(range(1, shape_count + 1))
    assert all(row.distance < 1e-9 for row in assignments)


def test_similar_counties_have_high_nearest_neighbor_recall(
    spark, awkward_snapshot, rates
):
    histories = _pivot_rate_histories(rates, 2012, 2021)
    vectors = histories.to_numpy()
    index_by_fips = {fips: index for index, fips in enumerate(histories.index)}
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    kth_distances = np.sort(distances)[:, 5]
    actual = sorted(collect_rows(queries.similar_counties(spark, awkward_snapshot)))
    assert [row[:2] for row in actual] == [
        (fips, rank) for fips in sorted(index_by_fips) for rank in range(1, 6)
    ]
    assert all(
        fips != neighbor_fips
        and math.isclose(
            distance, distances[index_by_fips[fips], index_by_fips[neighbor_fips]]
        )
        for fips, _, neighbor_fips, distance in actual
    )
    assert (np.diff(np.reshape([row[3] for row in actual], (-1, 5))) >= 0).all()
    assert (
        np.mean(
            [
                distance <= kth_distances[index_by_fips[fips]] + 1e-9
                for fips, _, _, distance in actual
            ]
        )
        >= 0.97
    )


def test_anomaly_scores_flag_injected_errors_but_not_recession(spark):
    # Smooth synthetic histories with a recession in 2009 and four injected data errors.
    rng = np.random.default_rng(5)
    rows = {}
    for county in range(60):
        for year in range(2000, 2015):
            labor_force = int(10_000 * rng.normal(1, 0.01))
            unemployed = int(
                labor_force * rng.normal(0.05, 0.002) * (2 if year == 2009 else 1)
            )
            counts = {
                "labor_force": labor_force,
                "employed": labor_force - unemployed,
                "unemployed": unemployed,
            }
            rows[county, year] = make_raw_row(
                str(county),
                year,
                **counts,
                unemployment_rate=round(100 * unemployed / labor_force, 1),
            )
    rows[1, 2005] |= {
        column: rows[1, 2005][column] * 10
        for column in ("labor_force", "employed", "unemployed")
    }
    rows[2, 2012] |= {
        "labor_force": 10_000,
        "employed": 8_000,
        "unemployed": 2_000,
        "unemployment_rate": 20.0,
    }
    rows[3, 2000] |= {"unemployment_rate": 999.9}
    rows[4, 2014] |= {"employed": 5_000}
    scores = anomalies.score_county_anomalies(make_df(spark, rows.values())).collect()
    flagged = sorted(
        (row for row in scores if row.review_rank), key=lambda row: -row.score
    )
    assert len(scores) == len(rows)
    assert [row.review_rank for row in flagged] == [1, 2, 3, 4]
    assert sorted((row.fips, row.year, row.reason) for row in flagged) == [
        ("1", 2005, "labor_force_jump"),
        ("2", 2012, "rate_jump"),
        ("3", 2000, "rate_mismatch"),
        ("4", 2014, "sum_mismatch"),
    ]
