"""Tests for layout detection on sheets with known layouts."""

import pytest

from laborlake.quality import layouts, queries
from laborlake.schemas import RAW_SCHEMA, SHEET_FIELDS_SCHEMA
from tests.builders import (
    make_data_cells,
    make_employment_grid,
    make_raw_row,
    make_sheet_df,
    values,
)
from tests.comparing import assert_same_rows

COLUMN_ROLES = [
    *list(SHEET_FIELDS_SCHEMA)[:5],
    "spacer",
    *list(SHEET_FIELDS_SCHEMA)[5:],
]
COUNTIES = [
    {"fips": "01001"},
    {
        "fips": "22003",
        "labor_force": 90,
        "employed": 81,
        "unemployed": 9,
        "unemployment_rate": 10.0,
    },
    {
        "fips": "08001",
        "county_state": "District of Columbia",
        "labor_force": 54321,
        "employed": 50000,
        "unemployed": 4321,
    },
]
DATA_ROWS = [make_data_cells(**county) for county in COUNTIES]
AREAS = [
    [".Alder County, Alabama", "2020", "2021", "1999"],
    ["Birch County, Texas", "12,480", "(X)", "70000"],
]
HEADER_ROWS = [
    ["Resident counts, 2020 and 2021", *[None] * 3],
    ["Area", "Base count", "Estimate", None],
    [None, None, "2020", "2021"],
]
TOTAL = ["All areas", "14500", "2021", "71999"]
NOTE = ["Made up for a test.", *[None] * 3]

LAYOUTS = {
    "standard": (range(10), 5, 3),
    "long banner, short footer": (range(10), 8, 1),
    "no spacer": ([0, 1, 2, 3, 4, 6, 7, 8, 9], 5, 3),
    "reordered": ([3, 9, 5, 8, 2, 6, 0, 7, 1, 4], 2, 4),
    "no series code": (range(1, 10), 5, 3),
}


def _make_grid(column_order, banner_rows, footer_rows):
    return make_employment_grid(
        [[row[index] for index in column_order] for row in DATA_ROWS],
        banner_rows,
        footer_rows,
    )


@pytest.fixture(scope="module")
def sheets(spark):
    grids = {name: _make_grid(*layout_spec) for name, layout_spec in LAYOUTS.items()}
    grids["remarks"] = make_employment_grid([[*row, "r"] for row in DATA_ROWS])
    grids["no data"] = make_employment_grid([])
    grids["population"] = [*HEADER_ROWS, TOTAL, *AREAS, NOTE, NOTE]
    grids["areas below the notes"] = [*HEADER_ROWS, TOTAL, *AREAS, NOTE, NOTE, *AREAS]
    return make_sheet_df(spark, grids)


@pytest.fixture(scope="module")
def detected(sheets):
    return layouts.detect_sheet_layouts(sheets)


@pytest.fixture(scope="module")
def by_name(detected):
    return {row.source_file: row for row in detected.collect()}


@pytest.mark.parametrize("name", LAYOUTS)
def test_detects_employment_layouts(by_name, name):
    column_order, banner_rows, footer_rows = LAYOUTS[name]
    layout = by_name[name]
    assert layout.sheet_kind == "employment"
    assert layout.column_roles == [COLUMN_ROLES[index] for index in column_order]
    assert layout.spacer_column == (
        list(column_order).index(5) + 1 if 5 in column_order else None
    )
    assert (layout.banner_rows, layout.first_data_row, layout.last_data_row) == (
        banner_rows + 1,
        banner_rows + 2,
        banner_rows + 4,
    )
    assert (layout.first_footer_row, layout.last_footer_row) == (
        banner_rows + 5,
        banner_rows + 4 + footer_rows,
    )
    assert layout.is_standard == (name == "standard")


def test_detects_remark_empty_and_population_layouts(by_name):
    assert by_name["remarks"].column_roles == [*COLUMN_ROLES, "remark"]
    assert (by_name["no data"].sheet_kind, by_name["no data"].data_rows) == (
        "no_data",
        0,
    )
    for name, last_data_row in [("population", 6), ("areas below the notes", 10)]:
        layout = by_name[name]
        assert layout.sheet_kind == "population"
        assert layout.column_roles == [
            "area",
            "base_count",
            "estimate_2020",
            "estimate_2021",
        ]
        assert (layout.total_row, layout.first_data_row, layout.last_data_row) == (
            4,
            5,
            last_data_row,
        )
        assert (layout.first_footer_row, layout.last_footer_row) == (7, 8)


def test_layout_drift_does_not_change_cleaned_rows(sheets, detected):
    expected = []
    for name in [*LAYOUTS, "remarks"]:
        overrides = {"laus_code": None} if name == "no series code" else {}
        expected += [
            (name, *row)
            for row in values(
                make_raw_row(**county, **overrides) for county in COUNTIES
            )
        ]
    assert_same_rows(
        layouts.clean_by_detected_layout(sheets, detected).select(
            "source_file", *RAW_SCHEMA
        ),
        expected,
    )


def test_detects_data_ranges_in_sample_snapshot(spark, sample_snapshot, sample_db):
    data_ranges_sql = """
        SELECT source_file, min(row_no) FILTER (is_county), max(row_no) FILTER (is_county), max(len(cells))
        FROM (SELECT *, regexp_full_match(coalesce(cells[2], cells[3]), '[0-9]+') AS is_county FROM employment_sheets)
        GROUP BY source_file"""
    roles_by_width = {
        9: [role for role in COLUMN_ROLES if role != "spacer"],
        10: COLUMN_ROLES,
        11: [*COLUMN_ROLES, "remark"],
    }
    layouts_by_file = {
        row.source_file: row
        for row in queries.detect_sheet_layout(spark, sample_snapshot).collect()
    }
    for name, first_row, last_row, width in sample_db.sql(data_ranges_sql).fetchall():
        layout = layouts_by_file.pop(name)
        assert (layout.first_data_row, layout.last_data_row) == (
            first_row,
            last_row,
        ), name
        assert layout.column_roles == (
            roles_by_width[width] if first_row else None
        ), name
    assert {
        (layout.sheet_kind, layout.total_row, layout.is_standard)
        for layout in layouts_by_file.values()
    } == {("population", 5, True)}
