"""Test helpers for comparing results as multisets of rows."""

import io
import math
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from laborlake.snapshot import TABLE_SCHEMAS, table_path


def open_duckdb(snapshot: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with the snapshot's tables."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)", [table_path(snapshot, name)]
        )
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch microseconds so they are time zone independent."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics, such as ``inputRecords()``, for each stage of the jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by a relative ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _values_match(*pair, tolerance)
                for pair in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual_table = actual_df.toArrow()
    expected_table = connection.sql(sql).to_arrow_table()

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual_table) == get_column_types(
        expected_table
    ), f"{actual_table.schema} is not {expected_table.schema}"
    assert_same_rows(collect_rows(actual_table), collect_rows(expected_table))
