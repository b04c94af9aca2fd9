"""Tests for readers, writers and catalog tables."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from laborlake import snapshot, storage
from laborlake.equivalent_sql import load_statement
from laborlake.plans.maintenance import upsert_revisions
from laborlake.schemas import (
    CSV_HEADER,
    CSV_LINES_SCHEMA,
    LOAD_YEAR_COLUMN,
    RAW_SCHEMA,
    REVISIONS_SCHEMA,
)
from laborlake.sinks import compaction, parquet
from laborlake.sinks import queries as sinks
from laborlake.sinks.catalog import replace_table
from laborlake.sinks.compaction import compact_parquet
from laborlake.sources.catalog import refresh_external_table, register_external_table
from laborlake.sources.parquet import read_parquet_glob, read_yearly_parquet
from tests.builders import (
    get_data_file_mtimes,
    make_df,
    make_raw_row,
    make_revision,
    values,
    write_files,
    write_table,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
    collect_rows,
    collect_stage_metrics,
)

CSV_LINE = 'CN0100100000000,01,001,"Alder County, AL",2005,2000,1918,82,4.5,01001'


def _write_csv_folder(
    folder: Path, *lines: str, header: str = ",".join(CSV_HEADER)
) -> str:
    return write_files(folder, {"export.csv": "\n".join([header, *lines]).encode()})


def test_restores_csv_lines_in_order_per_source_file(spark, tmp_path):
    lines = [
        ("a", 2, "#x"),
        ("a", 1, "one"),
        ("b", 1, "two"),
        ("b", 3, '"z'),
        ("b", 2, " "),
    ]
    write_table(tmp_path / "employment_csv_lines.parquet", lines, CSV_LINES_SCHEMA)
    exports_dir = Path(snapshot.restore_csv_exports(spark, str(tmp_path)))
    assert sorted(
        (exports_dir / name).read_text() for name in get_data_file_mtimes(exports_dir)
    ) == ["one\n#x\n", 'two\n \n"z\n']


def test_glob_read_preserves_duplicates_and_fails_without_matches(spark, tmp_path):
    for name in ("raw_1.parquet", "raw_2.parquet", "other.parquet"):
        write_table(tmp_path / name, [make_raw_row()])
    assert_same_rows(
        read_parquet_glob(spark, f"{tmp_path}/raw_*.parquet"),
        values([make_raw_row()] * 2),
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_parquet_glob(spark, f"{tmp_path}/none_*.parquet")


def test_yearly_write_overwrites_only_target_partitions(spark, lake):
    unaffected_rows = [make_raw_row(year=2000), make_raw_row(year=None)]
    parquet.write_yearly_parquet(
        make_df(
            spark, [*unaffected_rows, make_raw_row(year=2001), make_raw_row(year=2002)]
        ),
        lake.raw,
    )
    mtimes_before = get_data_file_mtimes(f"{lake.raw}/{LOAD_YEAR_COLUMN}=2000")
    parquet.write_yearly_parquet(
        make_df(spark, [make_raw_row("02002", 2001)]),
        lake.raw,
        emptied_years=[2002, 2003],
    )
    assert_same_rows(
        read_yearly_parquet(spark, lake.raw),
        values([*unaffected_rows, make_raw_row("02002", 2001)]),
    )
    assert get_data_file_mtimes(f"{lake.raw}/{LOAD_YEAR_COLUMN}=2000") == mtimes_before


def test_shuffles_only_when_not_clustered_by_year(spark):
    df = spark.range(0, 800, 1, 8)
    for year_expr, expect_shuffle in [("id DIV 100", False), ("id % 8", True)]:
        clustered_df = parquet.cluster_by_year_if_needed(
            df.selectExpr(f"{year_expr} AS year")
        )
        assert ("Exchange" in plan_of(clustered_df)) == expect_shuffle


def test_compaction_preserves_rows_and_source_files(spark, tmp_path):
    source = tmp_path / "source"
    rows = [make_raw_row(f"01{county:03}") for county in range(100)]
    for part in range(4):
        write_table(source / f"part-{part}.parquet", rows[part::4])
    mtimes_before = get_data_file_mtimes(source)
    total_bytes = sum(path.stat().st_size for path in source.iterdir())
    for options, expected_file_count in [
        ({}, 1),
        ({"files": 3}, 3),
        ({"file_bytes": total_bytes // 2 + 1}, 2),
    ]:
        report = compact_parquet(
            spark, str(source), str(tmp_path / "target"), **options
        ).first()
        assert (report.row_count, report.files_before) == (100, 4)
        assert (
            report.files_after
            == len(get_data_file_mtimes(tmp_path / "target"))
            == expected_file_count
        )
        assert_same_rows(spark.read.parquet(str(tmp_path / "target")), values(rows))
    assert get_data_file_mtimes(source) == mtimes_before
    for target in (source, source / "inside", tmp_path):
        with pytest.raises(ValueError, match="separate folders"):
            compact_parquet(spark, str(source), str(target))


def test_upsert_compaction_and_registration_preserve_all_columns(spark, lake, tmp_path):
    parquet.replace_all_years(
        make_df(spark, [make_raw_row(year=year) for year in (2004, 2005, 2006)]),
        lake.raw,
    )
    upsert_revisions(make_df(spark, [make_revision(7, day=1)], REVISIONS_SCHEMA), lake)
    compact_parquet(spark, lake.raw, f"{tmp_path}/compact", [LOAD_YEAR_COLUMN])
    for location in (lake.raw, f"{tmp_path}/compact"):
        table_df = register_external_table(
            spark, snapshot.new_table_name(spark, "raw"), location
        )
        assert_same_rows(
            table_df.select("year", "revision_id"),
            [(2004, None), (2005, 7), (2006, None)],
        )


def test_compaction_preserves_data_types(spark, tmp_path):
    df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id > 0, timestamp_seconds(id * 5e9), NULL) AS time",
        "date_from_unix_date(int(id % 2)) AS day",
        "map('a', array(id, NULL)) AS nested",
        "named_struct('amount', cast(id AS decimal(20, 2)), 'bytes', x'00ff') AS `a.b`",
    )
    df.write.parquet(f"{tmp_path}/source", partitionBy="day")
    compact_parquet(spark, f"{tmp_path}/source", f"{tmp_path}/target", ["day"])
    source_df, target_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("source", "target")
    )
    assert target_df.schema == source_df.schema
    assert_same_rows(target_df, collect_rows(source_df))


def test_compaction_detects_changed_value(spark, tmp_path, monkeypatch):
    write_table(tmp_path / "source/part.parquet", [make_raw_row()])
    monkeypatch.setattr(
        compaction,
        "read_listed_files",
        lambda *_: make_df(spark, [make_raw_row(unemployed=83)]),
    )
    with pytest.raises(RuntimeError, match="same rows"):
        compact_parquet(spark, f"{tmp_path}/source", f"{tmp_path}/target")


def test_compact_raw_zone(spark, awkward_snapshot, awkward_db):
    summary_df = sinks.compact_raw_zone(spark, awkward_snapshot)
    assert_matches_sql(
        summary_df.drop("files_before", "files_after"),
        awkward_db,
        load_statement("raw_contents_by_year"),
    )
    assert all(
        row.files_before > 1 and row.files_after == 1 for row in summary_df.collect()
    )


def test_compact_raw_zone_validates_and_summarizes_in_one_scan(spark, tmp_path):
    rows = [
        make_raw_row(f"{county:05}", year)
        for county in range(500)
        for year in (2005, None)
    ]
    write_table(tmp_path / "raw_employment.parquet", rows)
    stages = collect_stage_metrics(
        spark, lambda: sinks.compact_raw_zone(spark, str(tmp_path)).collect()
    )
    # Expect one scan each of the source table, the small files and the compacted files.
    assert len(rows) <= sum(stage.inputRecords() for stage in stages) < 3.1 * len(rows)


def test_compact_raw_zone_counts_null_duplicate_and_edge_case_rows(spark, tmp_path):
    rate_rows = [
        make_raw_row(unemployment_rate=rate)
        for rate in (0.0, -0.0, float("nan"), float("nan"), None)
    ]
    write_table(
        tmp_path / "raw_employment.parquet",
        [{}, {}, {"fips": ""}, *rate_rows, make_raw_row(year=-1)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    summary_df = sinks.compact_raw_zone(session, str(tmp_path)).drop("files_before")
    assert_same_rows(
        summary_df,
        [(None, 3, 2, None, 2), (2005, 5, 3, 10_000, 3), (-1, 1, 1, 2000, 1)],
    )


@pytest.mark.parametrize(
    "written",
    [
        [make_raw_row(load_year=2005), make_raw_row(load_year=2005, unemployed=83), {}],
        [make_raw_row(load_year=2005), {}],
        [
            make_raw_row(load_year=2005),
            make_raw_row(load_year=None),
            {LOAD_YEAR_COLUMN: 2005},
        ],
    ],
    ids=["changed", "lost", "misfiled"],
)
def test_compact_raw_zone_detects_corrupted_output(
    spark, tmp_path, monkeypatch, written
):
    write_table(
        tmp_path / "raw_employment.parquet", [make_raw_row(), make_raw_row(), {}]
    )
    # The corrupted outputs are synthetic.
    monkeypatch.setattr(
        compaction,
        "read_listed_files",
        lambda *_: make_df(spark, written, {**RAW_SCHEMA, LOAD_YEAR_COLUMN: "int"}),
    )
    with pytest.raises(RuntimeError, match="same rows"):
        sinks.compact_raw_zone(spark, str(tmp_path))


def test_external_table_refresh_finds_new_partitions_and_drop_preserves_files(
    spark, lake
):
    table = snapshot.new_table_name(spark, "raw")
    parquet.write_yearly_parquet(make_df(spark, [make_raw_row(year=None)]), lake.raw)
    register_external_table(spark, table, lake.raw)
    assert register_external_table(spark, table, lake.raw).count() == 1
    parquet.write_yearly_parquet(make_df(spark, [make_raw_row()]), lake.raw)
    assert_same_rows(
        refresh_external_table(spark, table).select(*RAW_SCHEMA),
        values([make_raw_row(year=None), make_raw_row()]),
    )
    mtimes_before = get_data_file_mtimes(lake.raw)
    spark.sql(f"DROP TABLE {table}")
    assert get_data_file_mtimes(lake.raw) == mtimes_before


def test_registration_does_not_drop_managed_table(spark, tmp_path):
    table = snapshot.new_table_name(spark, "managed")
    replace_table(make_df(spark, [make_raw_row()]), table)
    write_table(tmp_path / "part.parquet", [])
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, table, str(tmp_path))
    assert spark.table(table).count() == 1


def test_scratch_folder_is_unique_and_under_session_checkpoint_dir(spark):
    scratch_dir = storage.scratch_folder(spark, "test")
    assert scratch_dir.startswith(spark.conf.get(storage.CHECKPOINT_DIR_KEY))
    assert scratch_dir != storage.scratch_folder(spark, "test")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    write_files(tmp_path, {"keep": b""})
    with storage.temporary_folder(spark, str(tmp_path)) as temp_dir:
        storage.touch(spark, f"{temp_dir}/marker")
    assert storage.children(spark, str(tmp_path)) == ["keep"]
