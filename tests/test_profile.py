"""Tests for yearly profiling of raw columns: edge-case counts and task sizing."""

import pytest
from pyspark.sql import functions as F

from laborlake.quality.raw_zone import PROFILE_TASK_BYTES, profile_columns
from laborlake.schemas import RAW_SCHEMA, to_ddl
from laborlake.session import SHUFFLE_PARTITIONS_KEY, small_tasks
from tests.builders import make_df, make_raw_row, write_table
from tests.comparing import assert_same_rows, collect_stage_metrics

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_profile_uses_small_tasks_regardless_of_session_config(spark, tmp_path):
    session, row_count = spark.newSession(), 160_000
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 1)
    # Use long synthetic codes to increase the file size.
    codes_df = session.range(0, row_count, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 512).alias("laus_code")
    )
    codes_df.write.parquet(f"{tmp_path}/raw", compression="none")
    raw_df = session.read.schema(to_ddl(RAW_SCHEMA)).parquet(f"{tmp_path}/raw")
    original_conf = session.conf.getAll
    stages = collect_stage_metrics(session, lambda: profile_columns(raw_df).collect())
    task_counts = [
        stage.numTasks()
        for stage in stages
        if stage.inputRecords() + stage.shuffleReadRecords() >= row_count
    ]
    assert len(task_counts) == 2
    assert min(task_counts) >= 128 * row_count / PROFILE_TASK_BYTES
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("given", "used"), [("16MB", 2048), ("1k", 1024), ("500", 500)]
)
def test_small_tasks_scales_partitions_with_input_and_preserves_smaller_limit(
    spark, tmp_path, given, used
):
    session = spark.newSession()
    path = tmp_path / "raw.parquet"
    session.conf.set(MAX_PARTITION_BYTES_KEY, given)
    write_table(path, [make_raw_row(f"{county:05}") for county in range(10_000)])
    with small_tasks(session.read.parquet(str(path)), 2048):
        assert int(session.conf.get(MAX_PARTITION_BYTES_KEY)) == used
        assert (
            int(session.conf.get(SHUFFLE_PARTITIONS_KEY)) >= path.stat().st_size / used
        )
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == given


def test_profile_counts_nulls_duplicates_and_edge_cases(spark):
    rate_rows = [
        {"unemployment_rate": rate} for rate in (0.0, -0.0, float("nan"), float("nan"))
    ]
    fips_rows = [{"fips": fips} for fips in ("", "a", "a", "A", "a ")]
    expected_counts = {"unemployment_rate": (7, 2, 2), "fips": (6, 1, 4)}
    expected = [
        (None, column, 11, *expected_counts.get(column, (11, 0, 0)))
        for column in RAW_SCHEMA
        if column != "year"
    ]
    assert_same_rows(
        profile_columns(make_df(spark, [{}, {}, *rate_rows, *fips_rows])), expected
    )
    assert profile_columns(make_df(spark, [])).isEmpty()
