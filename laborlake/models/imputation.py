"""Impute unemployment rates that are missing from the source data.

On a log scale, a rate is the year's national mean plus the county's deviation from it. A missing
year's deviation is predicted from the county's nearest observed years and its mean over all other years.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.models.regression import (
    TrainingExamples,
    make_absolute_loss,
    fit_linear_models,
    to_rate_matrix,
)
from laborlake.operators.county_years import has_key, has_valid_rate, pivot_years
from laborlake.scaling.partial_sums import slice_batches, sum_over_batches
from laborlake.scaling.reuse import materialize
from laborlake.schemas import FIRST_YEAR, LAST_YEAR

HOLDOUT_INTERVAL = 20

# Marks a county-year that has rows but no valid rate. Lower than any valid rate.
_UNREPORTED_SENTINEL = -1.0
_ESTIMATES_SCHEMA = (
    "fips string, year int, kind string, actual_rate double, estimated_rate double"
)


def _build_rate_histories(
    raw: DataFrame, first: int, last: int, min_observations: int
) -> DataFrame:
    """Pivot each county's rates by year and add the ``phase`` offset that determines its holdout years."""
    rate = F.when(has_valid_rate(), F.col("unemployment_rate")).otherwise(
        _UNREPORTED_SENTINEL
    )
    pivoted = pivot_years(raw.filter(has_key()).withColumn("rate", rate), first, last)
    rate_count = F.size(
        F.filter(
            F.array(*pivoted.columns[1:]), lambda value: value != _UNREPORTED_SENTINEL
        )
    )
    digits = F.regexp_extract_all("fips", F.lit("[0-9]"), 0)
    holdout_offset = F.aggregate(
        digits, F.lit(first), lambda acc, digit: acc + digit.cast("int")
    )
    return pivoted.filter(rate_count >= min_observations).withColumn(
        "phase", holdout_offset
    )


def _get_training_log_rates(batch: pa.RecordBatch) -> np.ndarray:
    """Return log rates with unreported and held-out values masked as NaN. This is the model's only input."""
    rates = to_rate_matrix(batch)
    is_held_out = (
        np.add.outer(np.arange(len(rates)), batch["phase"].to_numpy())
        % HOLDOUT_INTERVAL
        == 0
    )
    return np.log1p(
        np.where(is_held_out | (rates == _UNREPORTED_SENTINEL), np.nan, rates)
    )


def _compute_national_means(histories: DataFrame, num_years: int) -> np.ndarray:
    """Return each year's mean training log rate as a column vector, interpolating years with no data."""

    def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        log_rates = _get_training_log_rates(batch)
        return np.array(
            [np.nansum(log_rates, axis=1), (~np.isnan(log_rates)).sum(axis=1)]
        )

    sums, counts = sum_over_batches(histories, compute_sums_and_counts, (2, num_years))
    observed = np.flatnonzero(counts)
    levels = (
        np.interp(range(num_years), observed, sums[observed] / counts[observed])
        if observed.size
        else sums
    )
    return levels[:, None]


def _get_previous_observed(deviations: np.ndarray) -> np.ndarray:
    previous = np.full_like(deviations, np.nan)
    for year in range(1, len(deviations)):
        previous[year] = np.where(
            np.isnan(deviations[year - 1]), previous[year - 1], deviations[year - 1]
        )
    return previous


def _build_features(deviations: np.ndarray) -> np.ndarray:
    """Build leave-one-out features per year and county: an intercept and the previous, next and mean deviation."""
    previous = _get_previous_observed(deviations)
    following = _get_previous_observed(deviations[::-1])[::-1]
    zero_filled = np.nan_to_num(deviations)
    is_observed = ~np.isnan(deviations)
    leave_one_out_mean = (zero_filled.sum(axis=0) - zero_filled) / np.maximum(
        is_observed.sum(axis=0) - is_observed, 1
    )
    nearest = [
        np.nan_to_num(np.where(np.isnan(primary), fallback, primary))
        for primary, fallback in [(previous, following), (following, previous)]
    ]
    return np.stack([np.ones_like(deviations), *nearest, leave_one_out_mean], axis=-1)


def _build_training_examples(
    levels: np.ndarray, batch: pa.RecordBatch
) -> Iterator[TrainingExamples]:
    deviations = _get_training_log_rates(batch) - levels
    is_observed = ~np.isnan(deviations)
    yield TrainingExamples(
        _build_features(deviations)[is_observed], deviations[is_observed]
    )


def _estimate_rates(
    first: int, levels: np.ndarray, model: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rates = to_rate_matrix(batch)
        deviations = _get_training_log_rates(batch) - levels
        year_idx, county_idx = impute_idx = np.nonzero(
            np.isnan(deviations) & ~np.isnan(rates)
        )
        is_unreported = rates[impute_idx] == _UNREPORTED_SENTINEL
        yield pa.record_batch(
            {
                "fips": batch["fips"].take(county_idx),
                "year": (first + year_idx).astype(np.int32),
                "kind": np.where(is_unreported, "unreported", "held_out"),
                "actual_rate": pa.array(rates[impute_idx], mask=is_unreported),
                "estimated_rate": np.expm1(
                    levels[year_idx, 0]
                    + _build_features(deviations)[impute_idx] @ model
                ).clip(0, 100),
            }
        )


def impute_unreported_rates(
    raw: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    min_observations: int = 10,
) -> DataFrame:
    """Return an ``estimated_rate`` for each county-year present without a rate (``kind`` is ``unreported``).

    For evaluation, an observed rate is also masked and estimated (``held_out``) when its year plus the digit
    sum of its FIPS code is divisible by 20. Counties need at least ``min_observations`` observed rates.
    """
    histories = materialize(_build_rate_histories(raw, first, last, min_observations))
    levels = _compute_national_means(histories.drop("fips"), last - first + 1)
    initial_coefficients = np.array([[0, 1 / 3, 1 / 3, 1 / 3]])
    (model,) = fit_linear_models(
        histories.drop("fips"),
        partial(_build_training_examples, levels),
        make_absolute_loss(0.05),
        initial_coefficients,
        passes=2,
    )
    return histories.mapInArrow(
        partial(_estimate_rates, first, levels, model), _ESTIMATES_SCHEMA
    )
