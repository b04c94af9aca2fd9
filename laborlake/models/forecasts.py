"""One-year-ahead county forecasts of the unemployment rate and the probability of high-unemployment onset.

Each target year has its own model, trained only on earlier years, so past target years provide a
backtest without data leakage. Recent years are weighted more heavily in the fit.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.analytics.histories import HIGH_RATE
from laborlake.models.regression import (
    TrainingExamples,
    make_absolute_loss,
    fit_linear_models,
    logistic_loss,
    to_rate_matrix,
)
from laborlake.operators.county_years import pivot_valid_rates
from laborlake.scaling.partial_sums import slice_batches
from laborlake.scaling.reuse import materialized
from laborlake.schemas import FIRST_YEAR
from laborlake.sinks.parquet import write_parquet

TARGET_YEARS = (2015, 2016, 2017, 2018, 2019, 2022)
# Kept short so the model does not learn from a past recession that low rates tend to spike.
HALF_LIFE_YEARS = 1.0
RECENT_YEARS = 5

# Rates revert toward the county's baseline after a shock, so most features describe that baseline.
FEATURES = [
    "constant",
    "rate",
    "rate_before",
    "recent_mean",
    "recent_low",
    "lifetime_mean",
    "lifetime_low",
]

_PREDICTION_SCHEMA = "fips string, target_year int, previous_rate double, actual_rate double, linear double"
_SCORE_STEPS = 10_000


def _build_features(rates: np.ndarray, threshold: float | None) -> np.ndarray:
    """Build ``FEATURES`` for each year and county from the rates up to and including that year.

    Rates are centered on ``threshold``, if given, so the intercept can stay near zero.
    """
    rates = rates - (threshold or 0.0)

    def lag(values: np.ndarray, periods: int, fill_value: float) -> np.ndarray:
        return np.pad(values, [(periods, 0), (0, 0)], constant_values=fill_value)[
            : len(values)
        ]

    sums = np.nancumsum(rates, axis=0)
    counts = np.cumsum(~np.isnan(rates), axis=0)
    recent_sums, recent_counts = (
        totals - lag(totals, RECENT_YEARS, 0) for totals in (sums, counts)
    )
    previous_rates = lag(rates, 1, np.nan)
    features = {
        "constant": np.ones_like(rates),
        "rate": rates,
        "rate_before": np.where(np.isnan(previous_rates), rates, previous_rates),
        "recent_mean": recent_sums / np.maximum(recent_counts, 1),
        "recent_low": reduce(
            np.fmin, (lag(rates, periods, np.nan) for periods in range(RECENT_YEARS))
        ),
        "lifetime_mean": sums / np.maximum(counts, 1),
        "lifetime_low": np.fmin.accumulate(rates),
    }
    return np.stack([features[name] for name in FEATURES], axis=-1)


def _build_training_examples(
    first: int,
    target_years: Sequence[int],
    threshold: float | None,
    batch: pa.RecordBatch,
) -> Iterator[TrainingExamples]:
    """Yield training examples for each target year from the year-over-year transitions that ended before it.

    With a ``threshold``, only transitions starting below it are used, labeled by whether they reach it.
    """
    rates = to_rate_matrix(batch)
    is_eligible = ~np.isnan(rates[:-1] + rates[1:])
    outcomes = rates[1:]
    if threshold is not None:
        is_eligible = is_eligible & (rates[:-1] < threshold)
        outcomes = outcomes >= threshold
    features = _build_features(rates, threshold)[:-1][is_eligible]
    targets = outcomes[is_eligible]
    outcome_years = first + 1 + np.nonzero(is_eligible)[0]
    for target_year in target_years:
        cutoff = np.searchsorted(outcome_years, target_year)
        yield TrainingExamples(
            features[:cutoff],
            targets[:cutoff],
            np.exp2((outcome_years[:cutoff] - target_year) / HALF_LIFE_YEARS),
        )


def _predict(
    histories: DataFrame,
    first: int,
    models: dict[int, np.ndarray],
    threshold: float | None,
) -> DataFrame:
    """Compute each target year's ``linear`` prediction for counties with a rate in the previous year."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rates = to_rate_matrix(batch)
            features = _build_features(rates, threshold)
            for target_year, model in models.items():
                origin_idx = target_year - 1 - first
                county_idx = np.flatnonzero(~np.isnan(rates[origin_idx]))
                yield pa.record_batch(
                    {
                        "fips": batch["fips"].take(county_idx),
                        "target_year": np.full(len(county_idx), target_year, np.int32),
                        "previous_rate": rates[origin_idx, county_idx],
                        "actual_rate": pa.array(
                            rates[origin_idx + 1, county_idx], from_pandas=True
                        ),
                        "linear": features[origin_idx, county_idx] @ model,
                    }
                )

    return histories.mapInArrow(predict_batches, _PREDICTION_SCHEMA)


def _build_rate_histories(
    raw: DataFrame, first: int, target_years: Sequence[int]
) -> DataFrame:
    if min(target_years) <= first:
        raise ValueError(
            f"target years must lie after {first}, the first year of the histories"
        )
    return pivot_valid_rates(raw, first, max(target_years))


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the MAE of the model and of a previous-year baseline, per target year and overall (null year)."""

    def mean_absolute_error(column: str) -> Column:
        return F.avg(F.abs(F.col(column) - F.col("actual_rate")))

    return (
        forecasts.dropna(subset="actual_rate")
        .rollup("target_year")
        .agg(
            F.count("*").alias("county_years"),
            mean_absolute_error("forecast_rate").alias("model_error"),
            mean_absolute_error("previous_rate").alias("previous_rate_error"),
        )
    )


def forecast_county_rates(
    raw: DataFrame,
    folder: str,
    target_years: Sequence[int] = TARGET_YEARS,
    first: int = FIRST_YEAR,
) -> DataFrame:
    """Write one-year-ahead ``forecasts`` and their ``backtest`` errors under ``folder``, and return the forecasts."""
    initial_coefficients = np.array(
        [[float(name == "rate") for name in FEATURES]] * len(target_years)
    )
    build_examples = partial(_build_training_examples, first, target_years, None)
    with materialized(_build_rate_histories(raw, first, target_years)) as histories:
        models = fit_linear_models(
            histories.drop("fips"),
            build_examples,
            make_absolute_loss(0.3),
            initial_coefficients,
            passes=3,
        )
        forecast_rate = F.least(F.greatest("linear", F.lit(0.0)), F.lit(100.0))
        scored = _predict(
            histories, first, dict(zip(target_years, models)), None
        ).withColumn("forecast_rate", forecast_rate)
        forecasts = write_parquet(scored.drop("linear"), f"{folder}/forecasts")
    write_parquet(compute_forecast_errors(forecasts), f"{folder}/backtest")
    return forecasts


def compute_onset_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC per target year and overall (null year), with probabilities truncated to four decimals."""
    score_buckets = (
        predictions.dropna(subset="onset")
        .withColumn("target_year", F.explode(F.array("target_year", F.lit(None))))
        .groupBy(
            "target_year", F.floor(F.col("probability") * _SCORE_STEPS).alias("step")
        )
        .agg(
            F.count_if("onset").alias("onsets"),
            F.count_if(~F.col("onset")).alias("others"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("target_year").orderBy("step"))
        - F.col("others") / 2
    )
    pair_count = F.sum("onsets").cast("double") * F.sum("others")
    return (
        score_buckets.withColumn("outranked", negatives_below)
        .groupBy("target_year")
        .agg(
            F.sum("onsets").alias("onsets"),
            F.sum("others").alias("others"),
            F.try_divide(F.sum(F.col("onsets") * F.col("outranked")), pair_count).alias(
                "area_under_roc"
            ),
        )
    )


def predict_unemployment_onset(
    raw: DataFrame,
    folder: str,
    target_years: Sequence[int] = TARGET_YEARS,
    first: int = FIRST_YEAR,
    threshold: float = HIGH_RATE,
) -> DataFrame:
    """Predict the probability that a county below ``threshold`` reaches it next year, using logistic regression.

    Writes ``predictions`` and their ``backtest`` scores under ``folder``, and returns the predictions.
    """
    initial_coefficients = np.zeros((len(target_years), len(FEATURES)))
    build_examples = partial(_build_training_examples, first, target_years, threshold)
    with materialized(_build_rate_histories(raw, first, target_years)) as histories:
        models = fit_linear_models(
            histories.drop("fips"),
            build_examples,
            logistic_loss,
            initial_coefficients,
            passes=7,
        )
        scored = _predict(
            histories, first, dict(zip(target_years, models)), threshold
        ).select(
            "fips",
            "target_year",
            "previous_rate",
            (F.col("actual_rate") >= threshold).alias("onset"),
            (1 / (1 + F.exp(-F.col("linear")))).alias("probability"),
        )
        predictions = write_parquet(
            scored.where(F.col("previous_rate") < threshold), f"{folder}/predictions"
        )
    write_parquet(compute_onset_auc(predictions), f"{folder}/backtest")
    return predictions
