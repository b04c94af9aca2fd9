"""Builders for small test inputs. All counties and figures are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from laborlake.schemas import RAW_SCHEMA, SHEET_SCHEMA, Schema

START_TIME = datetime(2022, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: Schema) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: Schema = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(
    path: Path, rows: Iterable[Mapping | Sequence], schema: Schema = RAW_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under ``folder`` to its modification time."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    data_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (folder / path).stat().st_mtime_ns for path in data_paths}


def values(rows: Iterable[Mapping], columns: Iterable[str] = RAW_SCHEMA) -> list[tuple]:
    return [tuple(row.get(name) for name in columns) for row in rows]


def make_raw_row(
    fips: str | None = "01001", year: int | None = 2005, **overrides
) -> dict:
    row = {
        "laus_code": f"CN{fips}".ljust(15, "0"),
        "state_fips": fips and fips[:2],
        "county_fips": fips and fips[2:],
        "county_state": "Alder County, AL",
        "year": year,
        "labor_force": 2000,
        "employed": 1918,
        "unemployed": 82,
        "unemployment_rate": 4.1,
        "fips": fips,
    }
    return row | overrides


def make_revision(
    revision_id: int, day: float, withdrawn: bool = False, **overrides
) -> dict:
    released_at = START_TIME + timedelta(days=day)
    metadata = {
        "revision_id": revision_id,
        "released_at": released_at,
        "received_at": released_at,
        "withdrawn": withdrawn,
    }
    return metadata | make_raw_row(**overrides)


def make_data_cells(
    fips: str = "01001", year: int | str | None = 2005, **overrides
) -> list[str | None]:
    """Build the ten worksheet cells for a row from :func:`make_raw_row`."""
    cells = [
        None if value is None else str(value)
        for value in make_raw_row(fips, year, **overrides).values()
    ]
    return [*cells[:5], None, *cells[5:9]]


def make_employment_grid(
    data_rows: Sequence[Sequence], num_header_rows: int = 5, num_footer_rows: int = 3
) -> list[list]:
    """Build a worksheet grid with a title row followed by header, data and footer rows."""
    header = [
        [
            "Series",
            "State",
            "County",
            "Area",
            "Period",
            None,
            "Force",
            "Jobs",
            "Idle",
            "Share",
        ]
    ]
    width = max(map(len, data_rows), default=10)
    rows = [
        ["Labor force by county, yearly"],
        *header * num_header_rows,
        *data_rows,
        *[["Made up for a test."]] * num_footer_rows,
    ]
    return [[*row, *[None] * width][:width] for row in rows]


def sheet_rows(source_file: str, grid: Sequence[Sequence]) -> list[tuple]:
    return [
        (source_file, row_number, len(grid), list(cells))
        for row_number, cells in enumerate(grid, start=1)
    ]


def make_sheet_df(
    spark: SparkSession, grids: Mapping[str, Sequence[Sequence]]
) -> DataFrame:
    return make_df(
        spark,
        [row for name, grid in grids.items() for row in sheet_rows(name, grid)],
        SHEET_SCHEMA,
    )


def make_workbook_from_xml(
    rows: str, shared: str | None = None, other_tab: str = ""
) -> bytes:
    """Build a workbook whose first worksheet, stored as ``sheet2.xml``, contains the given ``<row>`` elements."""

    def make_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{index}" Type="{_OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'

    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    sheets_xml = '<sheet name="Counties" sheetId="7" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{other_tab}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
    }
    if shared is not None:
        targets.append(("sharedStrings", "strings.xml"))
        parts["xl/strings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>'
    parts["xl/_rels/workbook.xml.rels"] = make_relationships_xml(*targets)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(grid: Sequence[Sequence]) -> bytes:
    """Build a workbook that stores the grid's cells as inline strings."""
    rows = []
    for row_number, cells in enumerate(grid, start=1):
        non_null_cells = (
            (f"{chr(ord('A') + index)}{row_number}", text)
            for index, text in enumerate(cells)
            if text is not None
        )
        cells_xml = "".join(
            f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for address, text in non_null_cells
        )
        rows.append(f'<row r="{row_number}">{cells_xml}</row>')
    return make_workbook_from_xml("".join(rows))


def make_employment_workbook(*data_rows: Sequence) -> bytes:
    return make_workbook(make_employment_grid(data_rows))
