"""Decompose unemployment into each county's baseline level and the national cycle.

This is a Poisson model with two-way fixed effects: the expected number of unemployed is the labor
force times a county factor times a year factor, fitted so that expected and observed totals match
for every county and year. Given the year factors, each county factor follows from that county's rows.
The remaining unknowns, one per year, are solved with Newton's method. It converges in a few passes even
when missing data links the years so weakly that iterative proportional fitting would need thousands.

Year factors are kept in a DataFrame. Tasks solve blocks of adjacent years, and the block boundaries
shift between iterations, so the number of years is unbounded.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.operators.county_years import (
    build_county_series,
    county_window,
    select_valid_counts,
)
from laborlake.scaling.partial_sums import slice_batches
from laborlake.scaling.ranking import add_global_row_numbers
from laborlake.scaling.reuse import materialize, materialize_lookup

BLOCK_YEARS = 1_024

# Convergence tolerances for the relative error of each year's total and for the factor updates.
_MARGIN_ERROR = 1e-10
_FINAL_STEP = 1e-8
_SINGULAR_BELOW = 1e-14
# Without damping, blocks that correct the same error simultaneously would overshoot.
_STEP_DAMPING = 2 / 3


def _with_expected_counts(counts: DataFrame, factors: DataFrame) -> DataFrame:
    """Allocate each county's unemployed total across its years, weighted by labor force times year factor."""
    weight = F.col("labor_force") * F.exp("log_factor")
    shares = counts.join(factors, "year").withColumn(
        "share", weight / F.sum(weight).over(county_window())
    )
    county_total = F.sum(F.col("unemployed").cast("double")).over(county_window())
    return shares.withColumn("expected", F.col("share") * county_total)


def _compute_hessian_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield Hessian terms per year pair in a block. Diagonal rows hold the residual, total and cross-block coupling."""
    for batch in slice_batches(batches):
        for block in batch["block"].unique().to_pylist():
            counties = batch.filter(batch["block"].to_numpy() == block)
            cells = counties["cells"].flatten()
            years, year_idx = np.unique(
                cells.field("year").to_numpy(), return_inverse=True
            )
            share, expected, unemployed = matrices = np.zeros(
                (3, len(counties), len(years))
            )
            for matrix, name in zip(matrices, ("share", "expected", "unemployed")):
                matrix[
                    counties["cells"].value_parent_indices().to_numpy(), year_idx
                ] = cells.field(name).to_numpy()
            coupling = share.T @ expected
            np.fill_diagonal(
                coupling, counties["share_elsewhere"].to_numpy() @ expected
            )
            rows, cols = np.nonzero(coupling + np.eye(len(years)))
            sums = {
                "excess": (unemployed - expected).sum(axis=0),
                "total": unemployed.sum(axis=0),
            }
            pairs = {
                "block": [block] * len(rows),
                "year": years[rows],
                "other": years[cols],
                "tie": coupling[rows, cols],
            }
            yield pa.record_batch(
                pairs
                | {name: values[rows] * (rows == cols) for name, values in sums.items()}
            )


def _newton_step(block: pa.Table) -> pa.Table:
    """Solve a block by pseudo-inverse: the Hessian is singular, as only ratios of linked years' factors matter."""
    years, year_idx = np.unique(block["year"].to_numpy(), return_inverse=True)
    residual, total = (
        np.bincount(year_idx, block[name].to_numpy()) for name in ("excess", "total")
    )
    hessian = np.zeros((len(years), len(years)))
    hessian[year_idx, np.searchsorted(years, block["other"].to_numpy())] = block[
        "tie"
    ].to_numpy()
    row_sums = hessian.sum(axis=1)
    np.fill_diagonal(hessian, -row_sums)
    scale = np.divide(
        1, np.sqrt(row_sums), out=np.zeros_like(row_sums), where=row_sums > 0
    )
    inverse = np.linalg.pinv(
        -hessian * np.outer(scale, scale), rcond=_SINGULAR_BELOW, hermitian=True
    )
    return pa.table(
        {
            "year": years,
            "step": scale * (inverse @ (scale * residual)),
            "error": np.abs(residual) / total,
        }
    )


def _compute_newton_steps(
    counts: DataFrame, factors: DataFrame, block_offset: int
) -> DataFrame:
    """Compute each year's Newton ``step`` with other blocks held fixed, and the relative ``error`` of its total."""
    cell = F.struct("year", "share", "expected", "unemployed")
    county_blocks = (
        _with_expected_counts(counts, factors)
        .groupBy(
            "fips",
            F.floor((F.col("position") - 1 + block_offset) / BLOCK_YEARS).alias(
                "block"
            ),
        )
        .agg(F.collect_list(cell).alias("cells"), F.sum("share").alias("share"))
        .withColumn(
            "share_elsewhere", F.sum("share").over(county_window()) - F.col("share")
        )
    )
    return (
        county_blocks.mapInArrow(
            _compute_hessian_terms,
            "block bigint, year int, other int, tie double, excess double, total double",
        )
        .groupBy("block", "year", "other")
        .agg(*(F.sum(name).alias(name) for name in ("tie", "excess", "total")))
        .groupBy("block")
        .applyInArrow(_newton_step, "year int, step double, error double")
    )


def _fit_year_factors(counts: DataFrame, temp_dir: str) -> DataFrame:
    pooled_rate = F.sum(F.col("unemployed").cast("double")) / F.sum(
        F.col("labor_force").cast("double")
    )
    initial_factors = add_global_row_numbers(
        counts.groupBy("year").agg(F.log(pooled_rate).alias("log_factor")), ["year"]
    )
    factors = materialize_lookup(initial_factors, f"{temp_dir}/start")
    has_multiple_blocks = factors.count() > BLOCK_YEARS
    min_error = np.inf
    for iteration in count():
        block_offset = BLOCK_YEARS // 2 if has_multiple_blocks and iteration % 2 else 0
        steps = materialize_lookup(
            factors.join(_compute_newton_steps(counts, factors, block_offset), "year"),
            f"{temp_dir}/pass-{iteration}",
        )
        error, step_range = (
            steps.agg(F.max("error"), F.max("step") - F.min("step")).fillna(0).first()
        )
        # This step size guarantees an improved fit while leaving small steps almost unchanged.
        step_size = (np.log1p(step_range) / step_range if step_range else 1) * (
            _STEP_DAMPING if has_multiple_blocks else 1
        )
        updated_log_factor = F.col("log_factor") + F.col("step") * float(step_size)
        factors = steps.select(
            "year", "position", updated_log_factor.alias("log_factor")
        )
        # The error stops decreasing once floating-point rounding dominates the steps.
        if error <= _MARGIN_ERROR and (step_range <= _FINAL_STEP or error >= min_error):
            return materialize_lookup(factors)
        min_error = min(min_error, error)


def county_and_year_effects(raw: DataFrame) -> DataFrame:
    """Return each county-year's ``expected_unemployed`` and ``excess_ratio`` (above 1 means worse than expected)."""
    counts = materialize(
        build_county_series(select_valid_counts(raw).filter(F.col("unemployed") > 0))
    )
    with storage.temporary_folder(raw.sparkSession) as temp_dir:
        fitted = _with_expected_counts(counts, _fit_year_factors(counts, temp_dir))
    expected = F.col("expected")
    return fitted.select(
        *counts.columns,
        expected.alias("expected_unemployed"),
        (F.col("unemployed") / expected).alias("excess_ratio"),
    )
