"""Distributed row numbering for groups that are too large for one task.

Each group is range-partitioned into slices. Rows are numbered within each slice and offset by the
total size of the preceding slices, so only one count per slice needs to be combined.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.scaling.reuse import materialize
from laborlake.session import get_shuffle_partitions

SLICE_COLUMN = "_slice"


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal slices and add the slice ID as ``SLICE_COLUMN``.

    The boundaries come from a sample, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def add_group_row_numbers(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    ``sliced`` must have non-null keys and a ``SLICE_COLUMN`` that is non-decreasing when sorted by ``order_by``.
    """
    group_window = Window.partitionBy(*keys)
    slice_offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .count()
        .select(
            *keys,
            SLICE_COLUMN,
            (
                F.sum("count").over(group_window.orderBy(SLICE_COLUMN)) - F.col("count")
            ).alias("position"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        sliced.join(slice_offsets, [*keys, SLICE_COLUMN])
        .withColumn("position", F.col("position") + slice_row_number)
        .drop(SLICE_COLUMN)
    )


def add_global_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within the whole DataFrame."""
    sliced = assign_range_slices(df, order_by)
    slice_sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=0,
    )
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"),
        F.col(SLICE_COLUMN),
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    return sliced.withColumn("position", offset + slice_row_number).drop(SLICE_COLUMN)
