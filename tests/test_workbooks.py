"""Tests for workbook decoding and downstream jobs, checked against a reference decoder."""

import gc
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laborlake import snapshot
from laborlake.functions.geography import US_STATES
from laborlake.operators.workbook_loads import decode_and_validate_workbooks
from laborlake.plans import queries as plans
from laborlake.quality import queries as quality
from laborlake.sources import queries as sources
from laborlake.sources import task_files, workbooks
from laborlake.streaming import queries as streaming
from tests import brute_force
from tests.builders import make_df, make_workbook_from_xml, write_files
from tests.comparing import assert_same_rows

FILES_SCHEMA = {"source_file": "string", "content": "binary"}
MB = 1024 * 1024


@pytest.fixture(scope="module")
def versions(awkward_snapshot):
    return brute_force.versions(awkward_snapshot)


def test_decodes_all_cell_types(spark):
    shared_strings_xml = """
        <si><t> 001 </t></si>
        <si><r><t>Pe</t></r><r><rPr><b/></rPr><t>ña_x000D_</t></r><rPh><t>guide</t></rPh></si>
        <si><t/></si>"""
    rows_xml = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="F2" t="s"><v>2</v></c></row>
        <row r="4"><c r="A4"><v>2000.0</v></c><c r="B4"><v>4.0999999999999996</v></c><c r="C4"><v>1.5E-7</v></c>
            <c r="D4"><v>1E+21</v></c></row>
        <row><c><f>A4+1</f><v>2001</v></c><c t="str"><f>"a"</f><v>a</v></c><c t="b"><v>1</v></c><c><v>0</v></c></row>
        <row r="6"><c r="D6" t="inlineStr"><is><t>A &amp; B</t></is></c>
            <c r="B6"><v>12345678901234567</v></c><c r="AA6" s="1"/></row>
        <row r="9"><c r="A9" s="1"/><c r="B9"><f>1</f></c></row>"""
    content = make_workbook_from_xml(
        rows_xml,
        shared_strings_xml,
        other_tab='<row r="1"><c r="A1"><v>9</v></c></row>',
    )
    expected = [
        [None] * 4,
        [" 001 ", None, "Peña\r", None],
        [None] * 4,
        ["2000", "4.1", "0.00000015", "1" + "0" * 21],
        ["2001", "a", "TRUE", "0"],
        [None, "12345678901234568", None, "A & B"],
    ]
    decoded_df = workbooks.read_workbooks(
        make_df(spark, [("a.xlsx", content)], FILES_SCHEMA)
    )
    assert_same_rows(
        decoded_df,
        [
            ("a.xlsx", row_no, 6, cells)
            for row_no, cells in enumerate(expected, start=1)
        ],
    )


def test_reports_corrupt_files_without_failing(spark):
    # All files are synthetic; the corrupt ones are malformed on purpose.
    valid_content = make_workbook_from_xml('<row r="1"><c r="A1"><v>1</v></c></row>')
    corrupt = {
        "empty": b"",
        "cut": valid_content[: len(valid_content) // 2],
        "web page": b"<html>Not found</html>",
        "bad xml": make_workbook_from_xml("<row>"),
        "unknown string": make_workbook_from_xml(
            '<row r="1"><c r="A1" t="s"><v>3</v></c></row>', shared=""
        ),
        "outside the sheet": make_workbook_from_xml(
            '<row r="2000000"><c r="A2000000"><v>1</v></c></row>'
        ),
    }
    decoded_df = workbooks.decode_first_sheets(
        make_df(spark, [*corrupt.items(), ("sound", valid_content)], FILES_SCHEMA)
    )
    assert {
        row.source_file
        for row in workbooks.select_unreadable_files(decoded_df).collect()
    } == set(corrupt)
    assert_same_rows(workbooks.sheet_rows(decoded_df), [("sound", 1, 1, ["1"])])


def test_long_sheet_spans_multiple_batches(spark):
    content = make_workbook_from_xml('<row r="50000"><c r="J50000"><v>1</v></c></row>')
    rows_df = workbooks.read_workbooks(
        make_df(spark, [("a", content), ("b", content)], FILES_SCHEMA).coalesce(1)
    )
    counts_df = rows_df.groupBy("source_file").agg(
        F.count("*"), F.count_distinct("row_no")
    )
    assert_same_rows(counts_df, [("a", 50_000, 50_000), ("b", 50_000, 50_000)])


@pytest.mark.parametrize("entries_per_task", [1, 1_000])
def test_scan_includes_special_character_paths_and_empty_files(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(task_files, "ENTRIES_PER_TASK", entries_per_task)
    expected = {
        "a.xlsx": b"1",
        "x=1/é +%20/b.xlsx": b"2",
        "x=1/é +%20/empty.xlsx": b"",
        "_b/.c.xlsx": b"5",
    }
    landing_dir = write_files(
        tmp_path / "landing é", expected | {"c.XLSX": b"3", "d.xlsx.tmp": b"4"}
    )
    assert_same_rows(
        workbooks.scan_workbook_files(spark, landing_dir).select(
            "source_file", "content"
        ),
        expected.items(),
    )


@pytest.fixture
def bulky_files(spark):
    """Return 40 synthetic 1 MB files in one partition, using a session with Spark's default batch sizes."""
    ids_df = spark.newSession().range(10, 50, 1, 1)
    return ids_df.selectExpr(
        "string(id) AS source_file", f"binary(repeat(string(id), {MB // 2})) AS content"
    )


def test_writes_landing_files_in_small_batches(bulky_files, tmp_path, monkeypatch):
    original_write = snapshot._write_files

    def write_with_size_limit(directory, batches):
        for batch in batches:
            if batch.nbytes > 8 * MB:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from original_write(directory, [batch])

    monkeypatch.setattr(snapshot, "_write_files", write_with_size_limit)
    snapshot.land_files(bulky_files, str(tmp_path))
    assert all(
        (tmp_path / str(n)).read_text() == str(n) * (MB // 2) for n in range(10, 50)
    )


def test_reads_landing_files_in_small_batches(spark, tmp_path):
    # The file contents are synthetic.
    sizes = [*[MB // 3] * 30, 0, 5 * MB, 1, 0]
    files = {f"{n}.xlsx": bytes([n]) * size for n, size in enumerate(sizes)}
    content_col = task_files.read_file_content(
        spark, write_files(tmp_path, files), F.col("path")
    )
    paths_df = make_df(
        spark, [(name,) for name in [*files, "absent"]], {"path": "string"}
    ).coalesce(1)
    assert (
        dict(
            paths_df.withColumn("content", content_col)
            .filter("path != 'absent'")
            .collect()
        )
        == files
    )
    batches = task_files._read_files(tmp_path.as_uri(), [pa.array(list(files)[:30])])
    assert max(batch.nbytes for batch in batches) < 2 * MB


def test_decodes_files_in_small_batches(bulky_files):
    def measure_largest_batch(_file, _rows, _error):
        batches = (obj for obj in gc.get_objects() if isinstance(obj, pa.RecordBatch))
        yield [], max(batch.nbytes for batch in batches)

    sizes_df = workbooks.map_first_sheets(
        bulky_files, measure_largest_batch, {"cells": "array<string>", "held": "bigint"}
    )
    file_count, max_batch_bytes = sizes_df.agg(F.count("*"), F.max("held")).first()
    assert file_count == 40 and MB <= max_batch_bytes <= 8 * MB


def test_rejects_value_at_max_cell_address_without_padding(spark):
    content = make_workbook_from_xml(
        '<row r="1048576"><c r="XFD1048576"><v>1</v></c></row>'
    )
    load = decode_and_validate_workbooks(make_df(spark, [("a", content)], FILES_SCHEMA))
    assert_same_rows(
        load.records.select("verdict", "data_rows"), [("wrong_width", 1_048_567)]
    )


def test_infers_century_from_year_range(spark):
    file_names = [
        "laucnty95.xlsx",
        "a/laucnty99.xlsx",
        "laucnty00.xlsx",
        "laucnty01.xlsx",
        "laucnty00.xlsx\n",
        "laucnty00_xlsx",
    ]
    files_df = make_df(spark, [(name, b"") for name in file_names], FILES_SCHEMA)
    selected_df = workbooks.select_year_files(files_df, 1998, 2000).select(
        "source_file", "file_year"
    )
    assert_same_rows(
        selected_df, [("a/laucnty99.xlsx", 1999), ("laucnty00.xlsx", 2000)]
    )
    assert workbooks.find_years_without_files(files_df, 1998, 2000) == [1998]
    with pytest.raises(ValueError, match="100 years"):
        workbooks.select_year_files(files_df, 1900, 2000)


def test_decode_workbooks(spark, awkward_snapshot, versions):
    expected = [
        (version.file_id, version.source_file, row_no, len(version.grid), cells)
        for version in versions
        if version.name.endswith(".xlsx")
        for row_no, cells in enumerate(version.grid or [], start=1)
    ]
    assert_same_rows(sources.decode_workbooks(spark, awkward_snapshot), expected)
    latest_file_ids = {
        version.file_id for version in brute_force.get_latest_versions(versions)
    }
    assert_same_rows(
        sources.read_workbooks(spark, awkward_snapshot),
        [row[1:] for row in expected if row[0] in latest_file_ids],
    )


def test_validate_workbooks(spark, awkward_snapshot, versions):
    def count_rows_and_na_cells(version):
        return (
            (None, None)
            if version.grid is None
            else (len(version.data), sum(row.count("N.A.") for row in version.data))
        )

    expected = [
        (v.file_id, v.source_file, v.year, v.verdict, *count_rows_and_na_cells(v))
        for v in versions
        if v.year
    ]
    assert len({row[3] for row in expected}) == 6
    assert_same_rows(quality.validate_workbooks(spark, awkward_snapshot), expected)


def test_diff_workbook_versions(spark, awkward_snapshot, versions):
    latest_by_file = {
        version.source_file: version
        for version in brute_force.get_latest_versions(versions)
    }
    expected = []
    for version in versions:
        latest = latest_by_file[version.source_file]
        if version.year and version is not latest:
            old_rows, new_rows = (
                Counter(map(tuple, v.data if v.grid else [])) for v in (version, latest)
            )
            counts = (
                rows.total()
                for rows in (
                    old_rows & new_rows,
                    old_rows - new_rows,
                    new_rows - old_rows,
                )
            )
            expected.append(
                (version.source_file, version.file_id, latest.file_id, *counts)
            )
    assert_same_rows(quality.diff_workbook_versions(spark, awkward_snapshot), expected)


def _get_accepted_rows(versions):
    return [
        row
        for version in brute_force.get_latest_versions(versions)
        if version.is_accepted
        for row in version.raw_rows()
    ]


def test_ingest_workbooks_to_raw(spark, awkward_snapshot, versions):
    assert_same_rows(
        plans.ingest_workbooks_to_raw(spark, awkward_snapshot),
        _get_accepted_rows(versions),
    )


def test_backfill_and_publish(spark, awkward_snapshot, versions):
    expected = []
    for _, state_fips, county_fips, label, year, *measures, fips in _get_accepted_rows(
        versions
    ):
        county, state = [*(label.split(", ") if label else []), None, None][:2]
        expected.append(
            (
                year,
                fips,
                state_fips,
                county_fips,
                state,
                US_STATES.get(state),
                county,
                *measures,
            )
        )
    assert_same_rows(plans.backfill_and_publish(spark, awkward_snapshot), expected)


def test_stream_ingest_workbooks(spark, awkward_snapshot, versions):
    expected = [
        (version.source_file, row_no, version.file_id, *row)
        for version in brute_force.get_latest_versions(
            [v for v in versions if v.is_accepted]
        )
        for row_no, row in enumerate(version.raw_rows(), start=7)
    ]
    assert_same_rows(
        streaming.stream_ingest_workbooks(spark, awkward_snapshot), expected
    )


def test_ingest_new_workbooks(spark, awkward_snapshot, versions):
    expected = []
    seen_file_ids = set()
    rows_by_file = {}
    for run_no, cutoff in enumerate([*plans.INGEST_RUN_TIMES, None], start=1):
        for version in brute_force.get_latest_versions(
            [v for v in versions if not cutoff or v.modified_at < cutoff]
        ):
            name_match = re.fullmatch(r"laucnty([0-9][0-9])\.xlsx", version.name)
            if name_match and version.file_id not in seen_file_ids:
                seen_file_ids.add(version.file_id)
                year = 1990 + (int(name_match[1]) - 90) % 100
                accepted = version.verdict in ("ok", "no_data", "wrong_year")
                if accepted := accepted and all(
                    row[4] in (None, year) for row in version.raw_rows()
                ):
                    rows_by_file[version.source_file] = version.raw_rows()
                rows = rows_by_file.get(version.source_file, [])
                labor_forces = [row[5] for row in rows if row[5] is not None]
                expected.append(
                    (
                        run_no,
                        version.source_file,
                        year,
                        accepted,
                        len(rows),
                        sum(labor_forces) if labor_forces else None,
                    )
                )
    assert_same_rows(plans.ingest_new_workbooks(spark, awkward_snapshot), expected)
