"""Tests for batch job outputs, reports, idempotency and failure recovery."""

import os
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from laborlake import snapshot, storage
from laborlake.plans import backfill, consolidate, ingest, maintenance, publish
from laborlake.quality.raw_zone import check_labor_figures
from laborlake.schemas import (
    CSV_HEADER,
    CSV_LINES_SCHEMA,
    LEGACY_SCHEMA,
    LOAD_YEAR_COLUMN,
    RAW_SCHEMA,
    REVISIONS_SCHEMA,
    STORED_RAW_SCHEMA,
)
from laborlake.sinks import parquet
from laborlake.sources.parquet import read_yearly_parquet
from laborlake.sources.task_files import move_files
from laborlake.sources.workbooks import scan_workbook_files
from laborlake.storage import Lake
from tests import builders
from tests.builders import (
    make_data_cells,
    get_data_file_mtimes,
    make_employment_grid,
    make_employment_workbook,
    make_df,
    make_raw_row,
    make_revision,
    values,
)
from tests.comparing import (
    assert_same_rows,
    plan_of,
    collect_rows,
    collect_stage_metrics,
)

BLANK_ROW = [None] * 10


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def landing(tmp_path):
    files = {
        "a/laucnty99.xlsx": make_employment_workbook(
            make_data_cells(year=1999), BLANK_ROW
        ),
        "a/laucnty00.xlsx": make_employment_workbook(
            make_data_cells(year=2000), BLANK_ROW
        ),
        "b/laucnty00.xlsx": make_employment_workbook(
            make_data_cells("02002", 2000), make_data_cells("02004", 1999)
        ),
        "a/laucnty01.xlsx": b"",
        "a/notes.txt": b"not a workbook",
    }
    return builders.write_files(tmp_path / "landing", files)


def _get_year_partition_files(lake, year):
    return get_data_file_mtimes(f"{lake.raw}/{LOAD_YEAR_COLUMN}={year}")


def test_ingest_reports_errors_and_reloads_without_duplicates(spark, landing, lake):
    landing_mtimes = get_data_file_mtimes(landing)
    report = ingest.ingest_workbooks(spark, landing, lake, 1999, 2002)
    assert report.missing_years == [2001, 2002]
    rejected_df = spark.read.parquet(report.rejected_path).select(
        "source_file", "verdict"
    )
    assert_same_rows(
        rejected_df,
        [("b/laucnty00.xlsx", "wrong_year"), ("a/laucnty01.xlsx", "unreadable")],
    )
    assert get_data_file_mtimes(landing) == landing_mtimes

    partition_mtimes = _get_year_partition_files(lake, 1999)
    builders.write_files(
        Path(landing),
        {
            "a/laucnty00.xlsx": make_employment_workbook(
                make_data_cells("03003", 2000), BLANK_ROW
            )
        },
    )
    ingest.ingest_workbooks(spark, landing, lake, 2000, 2000)
    assert_same_rows(
        read_yearly_parquet(spark, lake.raw),
        values([make_raw_row(year=1999), make_raw_row("03003", 2000), {}, {}]),
    )
    assert _get_year_partition_files(lake, 1999) == partition_mtimes


def test_rejected_workbook_preserves_partition_and_empty_workbook_clears_it(
    spark, tmp_path, lake
):
    parquet.write_yearly_parquet(
        make_df(spark, [make_raw_row(year=1999), make_raw_row(year=2000)]), lake.raw
    )
    landing = builders.write_files(
        tmp_path / "landing",
        {"laucnty99.xlsx": b"cut", "laucnty00.xlsx": make_employment_workbook()},
    )
    ingest.ingest_workbooks(spark, landing, lake, 1999, 2000)
    assert_same_rows(
        read_yearly_parquet(spark, lake.raw), values([make_raw_row(year=1999)])
    )


@pytest.mark.parametrize(
    ("first", "last", "complaint"), [(2000, 2000, "wrong_year"), (1998, 1999, "1998")]
)
def test_strict_backfill_fails_before_writing(
    spark, landing, lake, first, last, complaint
):
    table = snapshot.new_table_name(spark, "panel")
    with pytest.raises(ingest.IncompleteLoadError, match=complaint):
        backfill.backfill_and_publish(
            spark, landing, lake, table, first, last, strict=True
        )
    assert not storage.exists(spark, lake.root)
    assert not spark.catalog.tableExists(table)


def test_publish_is_idempotent_and_partitions_by_year(spark, landing, lake):
    table = snapshot.new_table_name(spark, "panel")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish.enrich_and_publish(spark, lake, table)
    first_run_rows = collect_rows(
        backfill.backfill_and_publish(spark, landing, lake, table, 1999, 2000)
    )
    raw_mtimes = get_data_file_mtimes(lake.raw)
    assert len(first_run_rows) == 4
    assert_same_rows(publish.enrich_and_publish(spark, lake, table), first_run_rows)
    assert_same_rows(spark.table(publish.external_table_name(table)), first_run_rows)
    assert [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ] == ["year"]
    assert get_data_file_mtimes(lake.raw) == raw_mtimes


def test_publish_handles_relative_lake_path_and_dropped_tables(spark, lake):
    relative_lake = Lake(os.path.relpath(lake.root))
    table = snapshot.new_table_name(spark, "panel")
    publish.publish_panel(
        make_df(spark, [make_raw_row(year=2000)]), relative_lake, table
    )
    for name in (table, publish.external_table_name(table)):
        spark.sql(f"DROP TABLE {name}")
    assert get_data_file_mtimes(lake.warehouse(table))
    assert_same_rows(
        publish.publish_panel(
            make_df(spark, [make_raw_row(year=2001)]), relative_lake, table
        ).select("year"),
        [(2001,)],
    )


def test_reconciliation_detects_missing_duplicate_and_changed_rows(spark, lake):
    table = snapshot.new_table_name(spark, "panel")
    published_rows = [
        {},
        make_raw_row(year=2000),
        make_raw_row(year=2001),
        make_raw_row(year=2001),
        make_raw_row(year=2002, employed=None, unemployed=5),
    ]
    publish.publish_panel(make_df(spark, published_rows), lake, table)
    raw_rows = [
        {},
        make_raw_row(year=2000),
        make_raw_row(year=2001),
        make_raw_row(year=2002, employed=5, unemployed=None),
        make_raw_row(year=2003),
    ]
    expected = [
        (None, 1, 1, 1, True),
        (2000, 1, 1, 1, True),
        (2001, 1, 2, 2, False),
        (2002, 1, 1, 1, False),
        (2003, 1, 0, 0, False),
    ]
    assert_same_rows(
        publish.reconcile_publication(make_df(spark, raw_rows), table), expected
    )


def test_resumed_backfill_skips_completed_years_and_clears_partial_writes(
    spark, landing, lake, monkeypatch
):
    def fail_on_year_2000(files, lake, first, last, **options):
        if first == 2000:
            parquet.write_yearly_parquet(
                make_df(
                    spark, [make_raw_row("left", 2000), make_raw_row("over", 2001)]
                ),
                lake.raw,
            )
            raise SimulatedJobFailure
        return ingest.load_workbooks(files, lake, first, last, **options)

    files = scan_workbook_files(spark, landing)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(backfill, "load_workbooks", fail_on_year_2000)
        backfill.resume_backfill(files, lake, 1998, 2001, years_per_step=2)
    partition_mtimes = _get_year_partition_files(lake, 1999)

    expected_progress = [
        (1998, 0, 0, 0, 1),
        (1999, 1, 0, 2, 1),
        (2000, 1, 1, 2, 2),
        (2001, 0, 1, 0, 2),
    ]
    assert_same_rows(
        backfill.resume_backfill(files, lake, 1998, 2001), expected_progress
    )
    assert_same_rows(
        read_yearly_parquet(spark, lake.raw),
        values([make_raw_row(year=1999), make_raw_row(year=2000), {}, {}]),
    )
    assert _get_year_partition_files(lake, 1999) == partition_mtimes

    lake_mtimes = get_data_file_mtimes(lake.root)
    assert_same_rows(
        backfill.resume_backfill(files, lake, 1998, 2001), expected_progress
    )
    assert get_data_file_mtimes(lake.root) == lake_mtimes


def test_reload_year_preserves_other_partitions_and_reports_skipped_input(spark, lake):
    unaffected_rows = [make_raw_row(year=2020), make_raw_row(year=None)]
    parquet.replace_all_years(
        make_df(spark, [*unaffected_rows, make_raw_row("09009", 2021)]), lake.raw
    )
    raw_mtimes = get_data_file_mtimes(lake.raw)
    grids = {
        "b/laucnty21.xlsx": make_employment_grid(
            [make_data_cells("02002", 2021, employed="6.2%")]
        )
    }
    ingest.reload_year(builders.make_sheet_df(spark, grids), lake, 2021)
    assert get_data_file_mtimes(lake.raw) == raw_mtimes

    partition_mtimes = _get_year_partition_files(lake, 2020)
    grids["a/laucnty21.xlsx"] = make_employment_grid(
        [make_data_cells(year=2021), make_data_cells("01003", None)]
    )
    ingest.reload_year(builders.make_sheet_df(spark, grids), lake, 2021)
    assert_same_rows(
        read_yearly_parquet(spark, lake.raw),
        values([*unaffected_rows, make_raw_row(year=2021)]),
    )
    assert _get_year_partition_files(lake, 2020) == partition_mtimes
    assert_same_rows(
        spark.read.parquet(lake.report("skipped_sheets")),
        [("b/laucnty21.xlsx", "bad_number", 2021)],
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine("undated_rows")).select("row_no", "fips"),
        [(8, "01003")],
    )


def test_every_csv_line_is_loaded_or_quarantined(spark, tmp_path, lake):
    # The malformed lines are synthetic.
    valid_line = (
        'CN0100100000000,01,001,"Alder County, AL",2005.0,2000,1918,82.0,4.1,01001'
    )
    malformed_lines = {
        "": "field_count",
        valid_line + ",extra": "field_count",
        valid_line.replace("1918", "N.A."): "bad_number",
        valid_line.replace('AL"', "AL"): "bad_quoting",
        valid_line.replace('AL"', 'A"L'): "bad_quoting",
    }
    exports_dir = builders.write_files(
        tmp_path / "in",
        {
            "a.csv": "\n".join(
                [",".join(CSV_HEADER), valid_line, "," * 9, *malformed_lines]
            ).encode()
        },
    )
    for _ in range(2):
        ingest.ingest_csv_exports(spark, exports_dir, lake)
    assert_same_rows(read_yearly_parquet(spark, lake.raw), values([make_raw_row(), {}]))
    quarantined_df = spark.read.parquet(lake.quarantine("csv_lines")).drop(
        "source_file"
    )
    assert_same_rows(
        quarantined_df,
        [
            (line_no, *entry)
            for line_no, entry in enumerate(malformed_lines.items(), start=4)
        ],
    )


def test_csv_load_quarantines_lines_outside_requested_years(spark, lake):
    parquet.write_yearly_parquet(make_df(spark, [make_raw_row(year=2004)]), lake.raw)
    lines = [
        ("a.csv", 1, "header"),
        ("a.csv", 2, ",,,,2005,,,,,"),
        ("a.csv", 3, ",,,,2004,,,,,"),
    ]
    ingest.load_csv_lines(make_df(spark, lines, CSV_LINES_SCHEMA), lake, years=[2005])
    assert_same_rows(
        read_yearly_parquet(spark, lake.raw),
        values([make_raw_row(year=2004), {"year": 2005}]),
    )
    assert_same_rows(
        spark.read.parquet(lake.quarantine("csv_lines")), [(*lines[2], "other_year")]
    )


def test_deduplication_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_snapshot, tmp_path
):
    raw_df = snapshot.read_raw(spark, awkward_snapshot)
    deduplicated_df, dropped_df = maintenance.deduplicate_county_years(
        raw_df, f"{tmp_path}/once"
    )
    assert_same_rows(deduplicated_df.unionByName(dropped_df), collect_rows(raw_df))
    rerun_df, _ = maintenance.deduplicate_county_years(
        read_yearly_parquet(spark, f"{tmp_path}/once/outcome=kept"), f"{tmp_path}/twice"
    )
    assert_same_rows(rerun_df, collect_rows(deduplicated_df))


def test_validation_splits_input_into_passing_and_failing_rows(spark, tmp_path):
    passing = [
        make_raw_row(),
        make_raw_row(),
        {},
        make_raw_row(labor_force=0, employed=0, unemployed=0, unemployment_rate=0.0),
    ]
    failing = [make_raw_row(unemployed=-82), make_raw_row(unemployment_rate=4.2)]
    check_labor_figures(make_df(spark, passing + failing), str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/passing"), values(passing))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/failing").drop("broken_rules"), values(failing)
    )
    expected_counts = [("negative_count", 1), ("sum_mismatch", 1), ("rate_mismatch", 2)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rule_counts"), expected_counts)


def test_unify_number_types_uses_per_file_schema(spark, tmp_path, lake):
    source_dir = tmp_path / "mixed é"
    write = builders.write_table
    write(source_dir / "whole.parquet", [make_raw_row("1")])
    write(
        source_dir / "real [1].parquet",
        [make_raw_row("2"), make_raw_row("3", employed=0.5)],
        LEGACY_SCHEMA,
    )
    write(
        source_dir / "wide.parquet",
        [make_raw_row("4"), make_raw_row("5", 2**40)],
        {**LEGACY_SCHEMA, "year": "bigint"},
    )
    unified_df = maintenance.unify_number_types(
        spark, {"old": str(source_dir)}, lake.raw
    )
    expected = [
        make_raw_row("1"),
        make_raw_row("2"),
        make_raw_row("3", employed=None),
        make_raw_row("4"),
        make_raw_row("5", None),
    ]
    assert_same_rows(
        unified_df, [(*row, "old", row[-1] in "35") for row in values(expected)]
    )


def test_unify_number_types_ignores_schema_of_empty_file(spark, tmp_path, lake):
    builders.write_table(tmp_path / "old/full.parquet", [make_raw_row()])
    builders.write_table(tmp_path / "old/other.parquet", [], {"remark": "string"})
    unified_df = maintenance.unify_number_types(
        spark, {"old": f"{tmp_path}/old"}, lake.raw
    )
    assert_same_rows(unified_df.select(*RAW_SCHEMA), values([make_raw_row()]))


def test_upsert_preserves_lineage_of_unaffected_rows(spark, lake):
    parquet.replace_all_years(
        make_df(
            spark,
            [make_raw_row("02002", source_file="a.xlsx", row_no=7)],
            STORED_RAW_SCHEMA,
        ),
        lake.raw,
    )
    maintenance.upsert_revisions(
        make_df(spark, [make_revision(1, day=1)], REVISIONS_SCHEMA), lake
    )
    lineage_df = read_yearly_parquet(spark, lake.raw, STORED_RAW_SCHEMA).select(
        "source_file", "row_no", "revision_id"
    )
    assert_same_rows(lineage_df, [("a.xlsx", 7, None), (None, None, 1)])


@pytest.mark.parametrize("stop", [None, "before the swap", "during the swap"])
def test_upsert_is_idempotent_and_recovers_from_failure(spark, lake, monkeypatch, stop):
    unaffected_rows = [
        make_raw_row("02002"),
        make_raw_row("02002"),
        make_raw_row(None),
        make_raw_row(year=2007),
        make_raw_row(year=None),
    ]
    parquet.replace_all_years(
        make_df(
            spark,
            [*unaffected_rows, make_raw_row(), make_raw_row(), make_raw_row(year=2006)],
        ),
        lake.raw,
    )
    partition_mtimes = _get_year_partition_files(lake, 2007)
    latest_revision = make_revision(1, day=5, employed=7)
    inserted_revision = make_revision(4, day=1, year=2008)
    revisions = [
        latest_revision,
        latest_revision,
        make_revision(2, day=1),
        make_revision(3, day=1, withdrawn=True, year=2006),
        inserted_revision,
        make_revision(5, 1, fips=None),
    ]
    revisions_df = make_df(spark, revisions, REVISIONS_SCHEMA)

    def simulate_failure(*_):
        raise SimulatedJobFailure

    def move_old_files_then_fail(moves, folder):
        move_files(
            moves.filter(moves.target.startswith(parquet.REPLACED_COLUMN)), folder
        )
        assert not _get_year_partition_files(lake, 2005)
        raise SimulatedJobFailure

    if stop:
        with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
            if stop == "before the swap":
                patch.setattr(storage, "touch", simulate_failure)
            else:
                patch.setattr(parquet, "move_files", move_old_files_then_fail)
            maintenance.upsert_revisions(revisions_df, lake)
    else:
        maintenance.upsert_revisions(revisions_df, lake)

    raw_df = maintenance.upsert_revisions(revisions_df, lake)
    assert_same_rows(
        raw_df,
        values([*unaffected_rows, latest_revision, inserted_revision], raw_df.columns),
    )
    assert _get_year_partition_files(lake, 2007) == partition_mtimes
    assert [
        row.revision_id
        for row in spark.read.parquet(lake.quarantine("keyless_revisions")).collect()
    ] == [5]


def test_upsert_ignores_late_arriving_stale_revisions(spark, lake):
    parquet.replace_all_years(
        make_df(spark, [make_raw_row(), make_raw_row("02002")]), lake.raw
    )
    newer_revisions = [
        make_revision(1, day=9),
        make_revision(2, day=9, withdrawn=True, fips="02002"),
        make_revision(3, 1, fips=None),
    ]
    maintenance.upsert_revisions(
        make_df(spark, newer_revisions, REVISIONS_SCHEMA), lake
    )
    raw_mtimes = get_data_file_mtimes(lake.raw)
    older_revisions = [
        make_revision(4, day=1),
        make_revision(5, day=1, fips="02002"),
        make_revision(6, 1, year=None),
    ]
    raw_df = maintenance.upsert_revisions(
        make_df(spark, older_revisions, REVISIONS_SCHEMA), lake
    )
    assert_same_rows(raw_df.select("fips", "revision_id"), [("01001", 1)])
    assert get_data_file_mtimes(lake.raw) == raw_mtimes
    assert_same_rows(
        spark.read.parquet(lake.quarantine("keyless_revisions")).select("revision_id"),
        [(3,), (6,)],
    )


def test_upsert_rewrites_only_file_containing_matched_key(spark, lake):
    partition_dir = Path(lake.raw) / f"{LOAD_YEAR_COLUMN}=2005"
    builders.write_table(
        partition_dir / "hit é+%41.parquet", [make_raw_row(), make_raw_row("01003")]
    )
    builders.write_table(partition_dir / "other.parquet", [make_raw_row("02002")])
    mtimes_before = _get_year_partition_files(lake, 2005)
    raw_df = maintenance.upsert_revisions(
        make_df(spark, [make_revision(1, day=1)], REVISIONS_SCHEMA), lake
    )
    assert_same_rows(
        raw_df.select("fips", "revision_id"),
        [("01001", 1), ("01003", None), ("02002", None)],
    )
    assert [
        name
        for name, _ in mtimes_before.items()
        & _get_year_partition_files(lake, 2005).items()
    ] == ["other.parquet"]
    assert [
        path.name for path in Path(lake.raw, parquet.REPLACED_COLUMN).rglob("*.parquet")
    ] == ["hit é+%41.parquet"]


def test_csv_reload_replaces_only_rows_from_same_source_file(spark, lake):
    def load_csv(source_file, *lines):
        ingest.load_csv_lines(
            make_df(
                spark,
                [(source_file, *line) for line in enumerate(["h", *lines], 1)],
                CSV_LINES_SCHEMA,
            ),
            lake,
        )
        raw_df = read_yearly_parquet(spark, lake.raw, STORED_RAW_SCHEMA).select(
            "source_file", "year"
        )
        quarantined_df = spark.read.parquet(lake.quarantine("csv_lines")).select(
            "source_file", "line_text"
        )
        return sorted(collect_rows(raw_df)), sorted(collect_rows(quarantined_df))

    load_csv("a", ",,,,2004,,,,,", ",,,,2004,,,,,", "bad a")
    file_a_rows = [("a", 2004)] * 2
    combined_result = load_csv("b", ",,,,2005,,,,,", ",,,,2004,,,,,", "bad b")
    assert combined_result == (
        [*file_a_rows, ("b", 2004), ("b", 2005)],
        [("a", "bad a"), ("b", "bad b")],
    )
    assert load_csv("b", ",,,,2005,,,,,") == (
        [*file_a_rows, ("b", 2005)],
        [("a", "bad a")],
    )


def test_new_workbooks_are_loaded_exactly_once_despite_failure(
    spark, landing, lake, monkeypatch
):
    def run_ingest():
        return ingest.ingest_new_workbooks(spark, landing, lake).select(
            "run_no", "source_file", "verdict", "zone_rows"
        )

    def simulate_failure(*_):
        raise SimulatedJobFailure

    assert run_ingest().count() == 4
    mtimes_before = get_data_file_mtimes(lake.root), get_data_file_mtimes(landing)
    assert run_ingest().isEmpty()
    assert (
        get_data_file_mtimes(lake.root),
        get_data_file_mtimes(landing),
    ) == mtimes_before

    new_files = {
        "_late/laucnty35.xlsx": make_employment_workbook(make_data_cells(year=2035)),
        "a/laucnty99.xlsx": b"cut",
    }
    builders.write_files(Path(landing), new_files)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(ingest, "write_parquet", simulate_failure)
        run_ingest()
    assert_same_rows(
        run_ingest(),
        [
            (2, "_late/laucnty35.xlsx", "ok", 1),
            (2, "a/laucnty99.xlsx", "unreadable", 2),
        ],
    )
    years_df = read_yearly_parquet(spark, lake.raw).select("year")
    assert_same_rows(years_df, [(1999,), (2000,), (2035,), (None,), (None,)])
    assert (
        ingest.read_processed_files(spark, lake).filter("verdict != 'ok'").count() == 3
    )


def test_every_sheet_row_is_trimmed_loaded_or_quarantined(spark, lake):
    bad_sheet_rows = [
        make_data_cells("02002"),
        make_data_cells("02004", employed="6.2%"),
    ]
    grids = {
        "good": make_employment_grid([make_data_cells(), BLANK_ROW]),
        "bad": make_employment_grid(bad_sheet_rows),
        "tiny": [["x"]] * 3,
    }
    sheets_df = builders.make_sheet_df(spark, grids)
    with pytest.raises(ingest.IncompleteLoadError, match="bad: bad_number"):
        ingest.load_sheets(sheets_df, lake, strict=True)
    assert not storage.exists(spark, lake.root)
    expected = [
        ("good", 10, "ok", 9, 2, 0, 2000, 82),
        ("bad", 10, "bad_number", 9, 0, 2, None, None),
        ("tiny", 1, "no_spacer", 3, 0, 0, None, None),
    ]
    for _ in range(2):
        assert_same_rows(ingest.load_sheets(sheets_df, lake), expected)
    assert_same_rows(read_yearly_parquet(spark, lake.raw), values([make_raw_row(), {}]))
    quarantined_df = spark.read.parquet(lake.quarantine("faulty_sheets"))
    assert_same_rows(
        quarantined_df,
        [
            ("bad", row_no, "bad_number", cells)
            for row_no, cells in enumerate(bad_sheet_rows, start=7)
        ],
    )


def test_consolidation_publishes_or_quarantines_every_row(spark, tmp_path, lake):
    # The malformed line is synthetic.
    lines = [
        "header",
        ",,,,2005,9.0,,,,01001",
        ",,,,2005,9,,,,01003",
        ",,,,2005,N.A.,,,,01005",
        ",,,,,1,,,,01007",
    ]
    exports_dir = builders.write_files(
        tmp_path / "csv", {"a.csv": "\n".join(lines).encode()}
    )
    builders.write_table(
        tmp_path / "raw.parquet",
        [make_raw_row(labor_force=0), make_raw_row("01003", labor_force=5)],
    )
    builders.write_table(
        tmp_path / "old.parquet",
        [make_raw_row(labor_force=99), make_raw_row("01009", labor_force=0.5)],
        LEGACY_SCHEMA,
    )
    table = snapshot.new_table_name(spark, "panel")

    def run_consolidation(*patterns):
        panel_df = consolidate.consolidate_deliveries(
            spark, exports_dir, lake, table, *patterns
        )
        return panel_df.select("fips", "labor_force", "origin", "candidates")

    assert_same_rows(
        run_consolidation(), [("01001", 9, "csv", 1), ("01003", 9, "csv", 1)]
    )
    published_df = run_consolidation(
        f"{tmp_path}/raw.parquet", f"{tmp_path}/old.parquet"
    )
    assert_same_rows(
        published_df,
        [("01001", 9, "csv", 3), ("01003", 5, "raw", 2), ("01009", None, "legacy", 1)],
    )
    expected_quarantined = [
        ("csv", "bad_number"),
        ("csv", "no_key"),
        *((origin, "outranked") for origin in consolidate.ORIGINS),
    ]
    assert_same_rows(
        spark.read.parquet(lake.quarantine(table)).select("origin", "reason"),
        expected_quarantined,
    )


def test_consolidation_materializes_and_shuffles_raw_rows_once(
    spark, tmp_path, lake, monkeypatch
):
    keys = [
        (f"{county:05}", year) for county in range(50) for year in range(1990, 2022)
    ]
    builders.write_table(
        tmp_path / "raw.parquet", [make_raw_row(*key) for key in keys * 2]
    )
    exports_dir = builders.write_files(tmp_path / "csv", {"a.csv": b"header"})
    original_materialized = consolidate.materialized
    original_replace_table = consolidate.replace_table
    row_counts = []
    plans = []

    def spy_materialized(df):
        row_counts.append(df.count())
        return original_materialized(df)

    def spy_replace_table(df, *args):
        plans.append(plan_of(df))
        return original_replace_table(df, *args)

    monkeypatch.setattr(consolidate, "materialized", spy_materialized)
    monkeypatch.setattr(consolidate, "replace_table", spy_replace_table)
    table = snapshot.new_table_name(spark, "panel")
    panel_df = consolidate.consolidate_deliveries(
        spark, exports_dir, lake, table, f"{tmp_path}/raw.parquet"
    )
    assert_same_rows(
        panel_df.select("fips", "year", "candidates"), [(*key, 2) for key in keys]
    )
    assert sum(row_counts) == 2 * len(keys)
    assert "Exchange" not in plans[0]
    assert (
        len(get_data_file_mtimes(Path(lake.warehouse(table))))
        < 32 + spark.sparkContext.defaultParallelism
    )


def test_consolidation_scans_raw_rows_three_times_and_ranked_rows_once(
    spark, tmp_path, lake
):
    rows = [
        make_raw_row(f"{county:05}", year)
        for county in range(500)
        for year in (2005, 2005, 2006, None)
    ]
    builders.write_table(tmp_path / "raw.parquet", rows)
    exports_dir = builders.write_files(tmp_path / "csv", {"a.csv": b"header"})
    args = (
        exports_dir,
        lake,
        snapshot.new_table_name(spark, "panel"),
        f"{tmp_path}/raw.parquet",
    )
    stages = collect_stage_metrics(
        spark, lambda: consolidate.consolidate_deliveries(spark, *args)
    )
    assert len(rows) <= sum(stage.inputRecords() for stage in stages) < 4.1 * len(rows)


@pytest.mark.parametrize("copies", [0, 2, 10_000])
def test_consolidation_quarantines_null_key_and_duplicate_rows_with_all_columns(
    spark, tmp_path, lake, copies
):
    # The malformed lines are synthetic.
    exports_dir = builders.write_files(
        tmp_path / "csv", {"a.csv": b'header\n"open\n\n,,,,2005,,,,,'}
    )
    null_key_rows = [{}, make_raw_row(fips=None), make_raw_row(year=None)] * copies
    duplicate_rows = [make_raw_row("")] * copies
    builders.write_table(tmp_path / "raw/whole.parquet", null_key_rows + duplicate_rows)
    builders.write_table(
        tmp_path / "raw/real.parquet",
        [make_raw_row(year=2005.5)] * copies,
        LEGACY_SCHEMA,
    )
    table = snapshot.new_table_name(spark, "panel")
    panel_df = consolidate.consolidate_deliveries(
        spark, exports_dir, lake, table, f"{tmp_path}/raw"
    )
    assert_same_rows(
        panel_df.select("fips", "origin", "candidates"),
        [("", "raw", copies)] if copies else [],
    )
    quarantined_df = spark.read.parquet(lake.quarantine(table))
    assert quarantined_df.columns == [
        "origin",
        "reason",
        *RAW_SCHEMA,
        "source_file",
        "line_no",
        "line_text",
    ]
    expected = [
        ("csv", "bad_quoting", *BLANK_ROW, 2, '"open'),
        ("csv", "field_count", *BLANK_ROW, 3, ""),
        ("csv", "no_key", *values([{"year": 2005}])[0], 4, None),
        *(
            ("raw", "no_key", *row, None, None)
            for row in values(null_key_rows + [make_raw_row(year=None)] * copies)
        ),
        *(("raw", "outranked", *row, None, None) for row in values(duplicate_rows[1:])),
    ]
    assert_same_rows(quarantined_df.drop("source_file"), expected)
