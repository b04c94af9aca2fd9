"""Anomaly detection that ranks county-years for analyst review.

Each county-year is scored on four signals. A signal's baseline is computed per year from the median
and interquartile range across all counties, so a nationwide recession is not flagged and outliers
do not inflate the spread.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import percent
from laborlake.functions.rules import evaluate_once, first_matching_rule
from laborlake.operators.county_years import (
    ordered_county_window,
    build_county_series,
    has_key,
)
from laborlake.scaling.ranking import add_global_row_numbers
from laborlake.scaling.reuse import join_summary, materialize
from laborlake.schemas import MEASURE_COLUMNS, KEY_COLUMNS

# Lower bound on each signal's spread, for when nearly all counties have the same value.
MIN_SPREADS = {
    "labor_force_jump": 0.02,
    "rate_jump": 0.08,
    "rate_mismatch": 0.05,
    "sum_mismatch": 0.001,
}

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_SCORED_FIGURES = ["labor_force", "unemployed", "employed", "unemployment_rate"]


def _deviation_from_trimmed_mean(value: Column) -> Column:
    """Return the deviation from the mean of a centered five-year window, excluding its minimum and maximum.

    Trimming keeps a spike out of both its own baseline and those of neighboring years.
    """
    window = ordered_county_window().rowsBetween(-2, 2)
    trimmed_sum = (
        F.sum(value).over(window)
        - F.max(value).over(window)
        - F.min(value).over(window)
    )
    trimmed_count = F.count(value).over(window) - 2
    return F.when(trimmed_count > 0, value - trimmed_sum / trimmed_count)


def _compute_signals(raw: DataFrame) -> DataFrame:
    rate = F.when(F.abs("unemployment_rate") < float("inf"), F.col("unemployment_rate"))
    reported = build_county_series(
        raw.filter(has_key() & (F.col("labor_force") > 0)).select(
            *KEY_COLUMNS, *_SCORED_FIGURES
        )
    )
    return reported.withColumns(
        {"log_size": F.log("labor_force"), "log_rate": F.log1p(rate)}
    ).select(
        *KEY_COLUMNS,
        *MEASURE_COLUMNS,
        _deviation_from_trimmed_mean(F.col("log_size")).alias("labor_force_jump"),
        _deviation_from_trimmed_mean(F.col("log_rate")).alias("rate_jump"),
        (rate - percent("unemployed", "labor_force")).alias("rate_mismatch"),
        (
            (F.col("employed").cast("double") + F.col("unemployed"))
            / F.col("labor_force")
            - 1
        ).alias("sum_mismatch"),
    )


def _median_and_spread(signal: str) -> list[Column]:
    quartiles = F.percentile_approx(signal, [0.25, 0.5, 0.75], 1_000)
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(MIN_SPREADS[signal])
    )
    return [quartiles[1].alias(f"{signal}_median"), spread.alias(f"{signal}_spread")]


def _robust_z_score(signal: str) -> Column:
    return F.abs(F.col(signal) - F.col(f"{signal}_median")) / F.col(f"{signal}_spread")


def score_county_anomalies(raw: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Compute a ``score`` for each reported county-year: the largest absolute robust z-score of its signals.

    Rows scoring at least ``review_threshold`` get a ``review_rank`` (1 is most anomalous) and a ``reason``:
    ``labor_force_jump`` or ``rate_jump`` relative to the county's neighboring years, or ``rate_mismatch``
    or ``sum_mismatch`` between its measures. County-years are deduplicated by keeping the greatest row.
    """
    signals = materialize(_compute_signals(raw))
    baselines = signals.groupBy("year").agg(
        *(column for name in MIN_SPREADS for column in _median_and_spread(name))
    )
    z_scores = F.struct(*(_robust_z_score(name).alias(name) for name in MIN_SPREADS))
    scored = (
        join_summary(signals, baselines, signals.select("year"))
        .select(
            *KEY_COLUMNS, *MEASURE_COLUMNS, evaluate_once(z_scores).alias("surprise")
        )
        .select(*KEY_COLUMNS, *MEASURE_COLUMNS, "surprise.*")
        .withColumn("score", F.greatest(*MIN_SPREADS, F.lit(0.0)))
    )
    score = F.col("score")
    reason = first_matching_rule({name: F.col(name) == score for name in MIN_SPREADS})
    anomalies = scored.filter(score >= review_threshold).select(
        *KEY_COLUMNS, *MEASURE_COLUMNS, score, reason.alias("reason")
    )
    ranked = add_global_row_numbers(
        anomalies, [score.desc(), *KEY_COLUMNS]
    ).withColumnRenamed("position", "review_rank")
    return ranked.unionByName(
        scored.filter(score < review_threshold).select(
            *KEY_COLUMNS, *MEASURE_COLUMNS, score
        ),
        allowMissingColumns=True,
    )
