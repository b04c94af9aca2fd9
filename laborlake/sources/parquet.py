"""Parquet readers for glob patterns, year partitions and files with conflicting schemas."""

from collections.abc import Collection, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from laborlake import storage
from laborlake.scaling.reuse import create_literal_df, materialize
from laborlake.schemas import LOAD_YEAR_COLUMN, RAW_SCHEMA, Schema, to_ddl
from laborlake.session import get_shuffle_partitions
from laborlake.sources.task_files import open_file_system

_BATCH_ROWS = 10_000


def read_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all files matching a glob pattern without deduplicating. Raise an error if no file matches."""
    return spark.read.parquet(pattern)


def detect_schema(spark: SparkSession, path: str) -> Schema:
    """Infer the merged schema of a Parquet directory, including its partition columns."""
    dtypes = spark.read.parquet(path, mergeSchema=True).dtypes
    # Spark infers void for a year column that only has a null partition.
    return {
        name: "int" if sql_type == "void" else sql_type for name, sql_type in dtypes
    }


def read_stored_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the ``schema`` columns of a job's table, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def read_year_partitions(
    spark: SparkSession, path: str, schema: Schema, years: Collection[int] | None = None
) -> DataFrame:
    """Read a year-partitioned dataset, including ``load_year``. The result is empty if it does not exist yet.

    Partitions are pruned to ``years``, if given. Columns missing from older files are null.
    """
    df = read_stored_table(spark, path, {**schema, LOAD_YEAR_COLUMN: "int"})
    return df if years is None else df.where(F.col(LOAD_YEAR_COLUMN).isin(list(years)))


def read_yearly_parquet(
    spark: SparkSession, path: str, schema: Schema = RAW_SCHEMA
) -> DataFrame:
    """Read the ``schema`` columns from all partitions of a year-partitioned dataset."""
    return read_year_partitions(spark, path, schema).select(*schema)


def _open_parquet_file(uri: str) -> pq.ParquetFile:
    file_system, path = open_file_system(quote(uri, safe="%/:@"))
    return pq.ParquetFile(
        path, filesystem=file_system, coerce_int96_timestamp_unit="us"
    )


def _list_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with _open_parquet_file(uri) as file:
            if not file.metadata.num_rows:
                continue
            schema_bytes = (
                pa.schema([(field.name, field.type) for field in file.schema_arrow])
                .serialize()
                .to_pybytes()
            )
            row_groups = [
                {"uri": uri, "types": schema_bytes, "row_group": i}
                for i in range(file.num_row_groups)
            ]
        yield pa.RecordBatch.from_pylist(row_groups)


def _read_listed_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with _open_parquet_file(entry["uri"]) as file:
            row_groups = [entry["row_group"]] if "row_group" in entry else None
            for file_batch in file.iter_batches(
                _BATCH_ROWS, row_groups, use_threads=False
            ):
                columns = dict(zip(file_batch.column_names, file_batch.columns))
                for field in (field for field in schema if field.name not in columns):
                    columns[field.name] = pa.repeat(
                        pa.scalar(entry.get(field.name), field.type), len(file_batch)
                    )
                yield pa.record_batch(columns).select(schema.names).cast(schema)


def read_listed_files(listing: DataFrame, schema: StructType) -> DataFrame:
    """Read the Parquet file at each ``uri``, or only its ``row_group``, in the task that holds the listing entry.

    Spark's built-in reader needs the file list on the driver and controls how files are assigned to tasks.
    Columns missing from a file are filled from ``listing`` if present there, otherwise with null.
    """
    return listing.mapInArrow(
        partial(_read_listed_files, to_arrow_schema(schema)), schema
    )


def read_parquet_by_schema(spark: SparkSession, pattern: str) -> list[DataFrame]:
    """Return one DataFrame per distinct schema among the non-empty files matching ``pattern``.

    Footers are read on executors, and only the distinct schemas are collected. Spark's built-in reader cannot
    skip files with a different schema, so when schemas differ the data is read with Arrow, by row group.
    """
    fallback_df = read_parquet_glob(spark, pattern)
    # binaryFile returns one row per file without opening it. A Parquet scan would repeat the path for every row.
    paths = (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(F.col("_metadata.file_path").alias("uri"))
    )
    files = paths.distinct().repartition(get_shuffle_partitions(spark), "uri")
    row_groups = materialize(
        files.mapInArrow(_list_row_groups, "uri string, types binary, row_group bigint")
    )
    ipc_schemas = sorted(
        bytes(row.types) for row in row_groups.select("types").distinct().collect()
    )
    schemas = [
        from_arrow_schema(pa.ipc.read_schema(pa.py_buffer(ipc_schema)))
        for ipc_schema in ipc_schemas
    ]
    if len(schemas) <= 1:
        return [spark.read.schema(schema).parquet(pattern) for schema in schemas] or [
            fallback_df
        ]
    listings = (
        row_groups.where(F.col("types") == ipc_schema).select("uri", "row_group")
        for ipc_schema in ipc_schemas
    )
    repartitioned = (
        listing.repartition(get_shuffle_partitions(spark), *listing.columns)
        for listing in listings
    )
    return list(map(read_listed_files, repartitioned, schemas))
