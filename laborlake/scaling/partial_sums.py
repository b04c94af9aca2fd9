"""Sum a fixed-size NumPy array over all rows, the only distributed step in model fitting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 1_000


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that the NumPy arrays derived from each slice fit in the CPU cache."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def as_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_column, pa.ChunkedArray):
        list_column = list_column.combine_chunks()
    return list_column.flatten().to_numpy().reshape(len(list_column), -1)


def sum_over_batches(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``statistic`` to every Arrow batch of ``df`` and sum the resulting arrays of the given ``shape``.

    Each task computes a partial sum and Spark aggregates them, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in slice_batches(batches):
            total += statistic(batch)
        yield pa.record_batch({"slot": np.arange(total.size), "value": total.ravel()})

    sums = (
        df.mapInArrow(sum_partition, "slot bigint, value double")
        .groupBy("slot")
        .agg(F.sum("value"))
    )
    return np.array(
        [value for _, value in sorted(sums.collect())] or np.zeros(shape)
    ).reshape(shape)
