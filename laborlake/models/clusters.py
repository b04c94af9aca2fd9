"""Labor market segmentation: k-means on each county's mean-normalized unemployment history.

A single k-means initialization often converges to a poor local optimum, and each restart would rescan
the data. Several initializations are therefore fitted together, sharing one pass per iteration.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.operators.county_years import get_complete_histories
from laborlake.scaling.partial_sums import as_matrix, sum_over_batches
from laborlake.scaling.reuse import create_literal_df, materialize
from laborlake.schemas import LAST_YEAR
from laborlake.sinks.parquet import write_parquet

CLUSTER_SCHEMA = {
    "cluster_no": "int",
    "counties": "bigint",
    "mean_shape": "array<double>",
}

NUM_INITIALIZATIONS = 8
# Stop when an iteration reduces the best sum of squared distances by less than this fraction.
MIN_GAIN = 0.005


def _normalize_rates(rates: np.ndarray) -> np.ndarray:
    return rates / rates.mean(axis=-1, keepdims=True)


def _assign_clusters(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin(
        [np.square(vectors - center).sum(axis=1) for center in centers], axis=0
    )


def _cluster_sums(starts: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the count, sum of squared norms and sum of normalized rate vectors per initialization and cluster."""
    vectors = _normalize_rates(as_matrix(batch["rates"]))
    terms = np.column_stack(
        [np.ones(len(vectors)), np.square(vectors).sum(axis=1), vectors]
    )
    return np.array(
        [
            np.eye(len(centers))[_assign_clusters(vectors, centers)].T @ terms
            for centers in starts
        ]
    )


def _initialize_centers(histories: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample up to ``NUM_INITIALIZATIONS`` sets of ``k`` distinct centers by hash, independent of row order."""
    sample_key = F.xxhash64(
        F.lit(seed),
        F.transform("rates", lambda rate: F.rint(rate / F.col("mean_rate") * 1e9)),
    )
    samples = (
        histories.groupBy(sample_key.alias("ticket"))
        .agg(F.min("rates"))
        .orderBy("ticket")
        .take(NUM_INITIALIZATIONS * k)
    )
    if not samples:
        return np.zeros((0, 0, 0))
    k = min(k, len(samples))
    vectors = _normalize_rates(np.array([rates for _, rates in samples]))
    return vectors[: len(vectors) // k * k].reshape(-1, k, vectors.shape[1])


def _fit_kmeans(
    histories: DataFrame, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centers, cluster means and cluster sizes of the lowest-cost clustering with no empty cluster."""
    best, best_cost = None, np.inf
    while True:
        shape = (*starts.shape[:2], starts.shape[2] + 2)
        sums = sum_over_batches(
            histories.select("rates"), partial(_cluster_sums, starts), shape
        )
        sizes, sum_squares, vector_sums = sums[..., 0], sums[..., 1], sums[..., 2:]
        means = np.divide(
            vector_sums, sizes[..., None], out=starts.copy(), where=sizes[..., None] > 0
        )
        costs = np.maximum(
            (sum_squares - sizes * np.square(means).sum(axis=2)).sum(axis=1), 0
        )
        costs[(sizes == 0).any(axis=1)] = np.inf
        best_run = costs.round(9).argmin()
        has_improved = costs[best_run] < best_cost * (1 - MIN_GAIN)
        if costs[best_run] < best_cost:
            largest_first = np.argsort(-sizes[best_run], kind="stable")
            best = tuple(
                array[best_run, largest_first] for array in (starts, means, sizes)
            )
            best_cost = costs[best_run]
        if not has_improved:
            return best
        starts = means


def cluster_county_histories(
    raw: DataFrame,
    summary_path: str,
    k: int = 5,
    num_years: int = 20,
    last_year: int = LAST_YEAR,
    seed: int = 0,
) -> DataFrame:
    """Return each county's ``cluster_no`` and ``distance`` to its cluster mean. Cluster 1 is the largest.

    Rates are normalized by the county's mean, so only counties with a positive rate in all
    ``num_years`` years are included. Cluster sizes and means are written to ``summary_path``.
    """
    complete_histories = get_complete_histories(
        raw, last_year - num_years + 1, last_year
    ).where(F.array_min("rates") > 0)
    rate_sum = F.aggregate("rates", F.lit(0.0), lambda acc, rate: acc + rate)
    histories = materialize(
        complete_histories.withColumn("mean_rate", rate_sum / num_years)
    )
    starts = _initialize_centers(histories, k, seed)
    centers, means, sizes = (
        _fit_kmeans(histories, starts) if starts.size else ([], [], [])
    )
    summary = [
        (cluster_no, int(size), mean.tolist())
        for cluster_no, (size, mean) in enumerate(zip(sizes, means), start=1)
    ]
    write_parquet(
        create_literal_df(raw.sparkSession, summary, CLUSTER_SCHEMA), summary_path
    )

    @F.pandas_udf("cluster_no int, distance double")
    def predict_cluster(rates: pd.Series) -> pd.DataFrame:
        vectors = _normalize_rates(np.stack(rates))
        labels = _assign_clusters(vectors, centers)
        return pd.DataFrame(
            {
                "cluster_no": labels + 1,
                "distance": np.linalg.norm(vectors - means[labels], axis=1),
            }
        )

    return histories.withColumn("member", predict_cluster("rates")).select(
        "fips", "mean_rate", "member.*"
    )
