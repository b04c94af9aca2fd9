"""Cache and materialize DataFrames for reuse in ways that tolerate executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.scaling.skew import salted_join
from laborlake.schemas import Schema, to_ddl

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

PART_COLUMN = "_part"

_ROW_BYTES = 48
_FIELD_BYTES = 8


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate the lineage by writing ``rows`` to a new shared folder as Parquet and reading it back."""
    spark = rows.sparkSession
    path = path or storage.scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`materialize` and delete the files when the context exits.

    If ``PART_COLUMN`` is present, the output is partitioned by it to enable partition pruning.
    """
    with storage.temporary_folder(rows.sparkSession) as folder:
        path = f"{folder}/rows"
        if PART_COLUMN in rows.columns:
            rows.write.parquet(path, partitionBy=PART_COLUMN)
            yield rows.sparkSession.read.schema(rows.schema).parquet(path)
        else:
            yield materialize(rows, path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def materialize_lookup(
    rows: DataFrame, path: str | None = None, array_bytes: Column | None = None
) -> DataFrame:
    """Store the smaller side of a join, and mark it for broadcast if it has at most ``MAX_BROADCAST_BYTES``.

    ``array_bytes`` measures a row's arrays, if it has any. A larger table is joined by a shuffle.
    As it is then a plain scan, adaptive execution can split the hot keys of the other side.
    """
    lookup = materialize(rows, path)
    variable_field_bytes = [
        F.octet_length(name) for name, sql_type in lookup.dtypes if sql_type == "string"
    ]
    variable_field_bytes += [] if array_bytes is None else [array_bytes]
    row_bytes = sum(
        map(F.zeroifnull, variable_field_bytes),
        F.lit(_ROW_BYTES + _FIELD_BYTES * len(lookup.columns)),
    )
    return (
        F.broadcast(lookup)
        if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
        else lookup
    )


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys_df: DataFrame,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows`` on the columns of ``keys_df`` to a narrow ``summary`` with at most one row per join key.

    ``keys_df`` should be cheap to scan and have the same hot keys as ``rows``. If it has at most ``max_rows``
    distinct keys, the summary is broadcast and can share a shuffle with ``rows``. Otherwise hot keys are salted.
    """
    if keys_df.distinct().count() <= max_rows:
        return rows.join(F.broadcast(summary), keys_df.columns, how)
    return salted_join(rows, summary, keys_df.columns, how, keys_like=keys_df)
