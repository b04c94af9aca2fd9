"""Test each report on small synthetic inputs against hand-computed results: ties, gaps, nulls and boundaries."""

from datetime import date, timedelta

import pytest

from laborlake.cli import find_queries
from laborlake.quality.raw_zone import reporting_coverage
from laborlake.schemas import CSV_HEADER
from laborlake.snapshot import TABLE_SCHEMAS
from tests.builders import (
    START_TIME,
    make_data_cells,
    make_employment_grid,
    make_df,
    make_raw_row,
    make_revision,
    sheet_rows,
    write_table,
)
from tests.comparing import assert_same_rows

QUERIES = find_queries()
CASES = {}


def register_case(
    name: str, expected: list[tuple], raw_rows: list = (), **tables: list
) -> None:
    CASES[name] = expected, {"raw_employment": raw_rows, **tables}


def counts(fips, year, labor_force, unemployed=0, **overrides) -> dict:
    return make_raw_row(
        fips, year, labor_force=labor_force, unemployed=unemployed, **overrides
    )


def series(column: str, fips: str, values_by_year: dict) -> list[dict]:
    return [
        make_raw_row(fips, year, **{column: value})
        for year, value in values_by_year.items()
    ]


def rates(fips: str, rates_by_year: dict) -> list[dict]:
    return series("unemployment_rate", fips, rates_by_year)


def make_labelled_rows(*labels, **overrides) -> list[dict]:
    return [make_raw_row(county_state=label, **overrides) for label in labels]


def day_to_epoch_micros(day_offset: float) -> int:
    return int((START_TIME + timedelta(days=day_offset)).timestamp()) * 10**6


def areas(*rows) -> list[tuple]:
    return sheet_rows(
        "p",
        [["title", None, None, None]] * 5
        + [[label, None, None, count] for label, count in rows],
    )


def csv_lines(*lines) -> list[tuple]:
    return [("a", line_no, line) for line_no, line in enumerate(lines, start=1)]


# County 01a has a duplicate county-year with a lower unemployed count and a zero-filled year; 02c exists only in 2001.
PANEL = [
    *(
        counts("01a", 2000, 100, 10),
        counts("01a", 2000, 100, 5),
        counts("01a", 2001, 0),
        counts("01a", 2002, 150, 30),
    ),
    *(
        counts("01b", 2000, 300, 10),
        counts("01b", 2001, 330, 33),
        counts("02c", 2001, 70, 7),
        counts(None, 2000, 9),
    ),
]

register_case(
    "national_trend",
    [
        (2000, 2, 400, 20, 5.0, 0, None),
        (2001, 2, 400, 40, 10.0, 1, 10.0),
        (2002, 1, 150, 30, 20.0, 0, None),
    ],
    PANEL,
)
register_case(
    "county_year_over_year",
    [
        ("01a", 2000, 100, 10, None, None, None),
        ("01a", 2002, 150, 30, None, None, None),
        ("01b", 2000, 300, 10, None, None, None),
        ("01b", 2001, 330, 33, 30, 23, 10.0),
        ("02c", 2001, 70, 7, None, None, None),
    ],
    PANEL,
)
register_case(
    "reporting_coverage",
    [
        ("01", 2000, 2, 2, 0, 0),
        ("01", 2001, 2, 1, 1, 0),
        ("01", 2002, 1, 1, 0, 0),
        ("02", 2001, 1, 1, 0, 0),
    ]
    + [("02", 2002, 1, 0, 0, 1), ("02", 2003, 1, 0, 1, 0)],
    [*PANEL, counts("02c", 2003, None), counts("02c", 2022, 5)],
)
register_case(
    "county_against_state_and_nation",
    [
        ("01a", 2000, "01", 10.0, 5.0, 8.0, 0.25),
        ("01b", 2000, "01", 10 / 3, 5.0, 8.0, 0.75),
        ("02c", 2000, "02", 20.0, 20.0, 8.0, 1.0),
    ],
    [*PANEL[:2], PANEL[4], counts("02c", 2000, 100, 20)],
)
register_case(
    "dashboard_cube",
    [
        *(
            ("state_year", "01", 2000, 1, 100, 10, 10.0),
            ("state_year", "01", 2002, 1, 150, 30, 20.0),
        ),
        *(
            ("year", None, 2000, 1, 100, 10, 10.0),
            ("year", None, 2002, 1, 150, 30, 20.0),
        ),
        *(
            ("state", "01", None, 1, 250, 40, 16.0),
            ("all", None, None, 1, 250, 40, 16.0),
        ),
    ],
    PANEL[:4],
)
register_case(
    "find_repeated_county_years",
    [("01a", 2000, 3, 2, True, 100, 100)],
    [*PANEL, PANEL[0], PANEL[-1]],
)
register_case(
    "find_missing_year_runs",
    [("01a", 2001, 2001, 1), ("02c", 2002, 2004, 3)],
    [*PANEL, counts("02c", 2005, 1)],
)
register_case(
    "state_year_totals",
    [
        ("AL", 2005, "Alabama", 2, 4000, 3836, 164, 4.1),
        ("al", 2005, None, 1, 0, None, 82, None),
    ],
    [
        *make_labelled_rows("A, AL", "A, AL", "A, ", None),
        *make_labelled_rows("A, al", labor_force=0, employed=None),
        make_raw_row(year=None),
    ],
)
register_case(
    "dashboard_picker_options",
    [
        ("state", "AL", 2, 1),
        ("state", None, 3, 1),
        ("year", "2005", 4, 1),
        ("year", None, 1, 0),
    ],
    [*make_labelled_rows("A, AL", "A, ", "A", None), make_raw_row(None, None)],
)
register_case(
    "dashboard_filter_panel",
    [(2005, "01001", "01", "001", "TX", "Texas", "A", 2000, 1918, 82, 4.1)] * 2,
    [
        *make_labelled_rows("A, TX", "A, TX", "A, tx", "A, TX ", "A, AL"),
        *make_labelled_rows("A, TX", year=2006),
    ],
)
register_case(
    "recession_recovery",
    [
        ("a", 100, 2009, 80, 20, 2014, "recovered"),
        ("b", 100, 2012, 90, 10, None, "not_recovered"),
        ("c", 100, 2008, 100, 0, None, "no_loss"),
    ],
    series(
        "employed", "a", {2007: 100, 2008: 105, 2009: 80, 2010: 80, 2013: 70, 2014: 100}
    )
    + series("employed", "b", {2007: 100, 2011: 0, 2012: 90, 2020: 99})
    + series("employed", "c", {2007: 100, 2008: 100, 2009: 120})
    + series("employed", "d", {2007: 100, 2013: 50}),
)
register_case(
    "county_long_run_growth",
    [("a", 2000, 2004, 100, 1600, 2.0, 2002, 1600)],
    series("employed", "a", {1999: 0, 2000: 100, 2002: 1600, 2004: 1600})
    + series("employed", "b", {2000: 5}),
)

TIED_RATES = {"01a": 2.0, "01b": 4.0, "01c": 4.0, "01d": 6.0, "01e": 7.0, "01f": 100.0}
RATE_ROWS = [
    make_raw_row(fips, unemployment_rate=rate)
    for fips, rate in (TIED_RATES | {"01x": 100.1}).items()
]
register_case(
    "county_map_classes",
    [
        (fips, 2005, TIED_RATES[fips], rank, (rank - 1) / 6, quintile)
        for fips, rank, quintile in zip(
            TIED_RATES, [1, 2, 2, 4, 5, 6], [1, 1, 1, 3, 4, 5]
        )
    ],
    RATE_ROWS,
)
register_case(
    "top_counties_by_state_year",
    [
        ("01", 2005, direction, rank, f"01{suffix}", TIED_RATES[f"01{suffix}"])
        for direction, suffixes in [("highest", "fedbc"), ("lowest", "abcde")]
        for rank, suffix in enumerate(suffixes, start=1)
    ],
    RATE_ROWS,
)
register_case(
    "state_rate_dispersion",
    [("01", 2005, 6, 2.0, 5.0, 100.0, 4.0), ("02", 2005, 2, 1.0, 5.0, 9.0, 9.0)],
    [
        *RATE_ROWS,
        counts("02a", 2005, 49, unemployment_rate=1.0),
        counts("02b", 2005, 51, unemployment_rate=9.0),
    ],
)
register_case(
    "county_moving_rate",
    [
        ("a", 2000, 4.0, 1, 4.0, False),
        ("a", 2001, 6.0, 2, 5.0, True),
        ("a", 2005, 6.0, 2, 6.0, False),
        ("a", 2010, 7.0, 1, 7.0, True),
    ],
    rates("a", {2000: 4, 2001: 6, 2005: 6, 2010: 7}),
)
register_case(
    "high_unemployment_spells",
    [("a", 2000, 2002, 3, 9.0, 2001)],
    rates("a", {2000: 8, 2001: 9, 2002: 9, 2004: 12, 2005: 12, 2006: 7.9, 2007: 12}),
)
register_case(
    "rate_band_transitions",
    [(2001, 1, 2, 1, 0.5), (2001, 1, 5, 1, 0.5), (2002, 2, 2, 1, 1.0)],
    rates("a", {2000: 3.9, 2001: 4, 2002: 5.9})
    + rates("b", {2000: 0, 2001: 10, 2003: 10}),
)
register_case(
    "interpolate_missing_years",
    [
        ("a", 1990, 3.0, False),
        ("a", 1991, 4.0, True),
        ("a", 1992, 5.0, True),
        ("a", 1993, 6.0, False),
    ],
    rates("a", {1989: 1, 1990: 3, 1993: 6, 1994: -1}) + [counts("a", 1991, 0)],
)
register_case(
    "flag_labor_force_spikes",
    [("a", 2001, 21, 10, 10, "up"), ("a", 2005, 4, 10, 9, "down")],
    series(
        "labor_force",
        "a",
        {
            2000: 10,
            2001: 21,
            2002: 10,
            2003: 20,
            2004: 10,
            2005: 4,
            2006: 9,
            2007: 90,
            2009: 9,
        },
    ),
)
register_case(
    "relocation_shortlist",
    [("01", 1, "01a", 1.0, 10_000, 1), ("01", 2, "01b", 1.0, 10_000, 1)],
    [
        counts(fips, year, labor_force, 100)
        for fips, labor_forces in {
            "01a": [9_999, 10_001, 10_000, 10_000, 10_000],
            "01b": [9_999, 10_001, 10_000, 10_000, 10_000],
            "01flat": [20_000] * 5,
            "01gap": [9_999, 0, 20_000, 20_000, 20_000],
            "01small": [9_000, 9_000, 9_000, 9_000, 9_999],
        }.items()
        for year, labor_force in enumerate(labor_forces, start=2017)
    ],
)
register_case(
    "county_cycle_sensitivity",
    [("a", 10, 2.0, 1.0)],
    [
        counts(fips, 2000 + offset, 100, offset if fips == "a" else 5)
        for fips in "ab"
        for offset in range(10)
    ],
)
register_case(
    "county_label_history",
    [
        ("a", 1, "A", 2000, 2003, False),
        ("a", 2, "B", 2004, 2004, False),
        ("a", 3, "A", 2005, 2005, True),
    ],
    series("county_state", "a", {2000: "A", 2001: "", 2003: "A", 2004: "B", 2005: "A"})
    + series("county_state", "a", {2003: "a"}),
)
register_case(
    "link_recoded_counties",
    [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    [
        make_raw_row(fips, county_state=label)
        for fips, label in zip(
            "abbccd", ["X, AL", "X, AL", "Y, AL", "Y, AL", "Z, al", "Z, al"]
        )
    ],
)
register_case(
    "explain_blank_states",
    [
        (None, "no_label", 1, 2005, 2005),
        ("A", "no_separator", 2, 1999, 2005),
        ("A, B, TX", "extra_pieces", 1, 2005, 2005),
        ("A, ", "empty_state", 1, 2005, 2005),
        ("A, PR", "unknown_code", 1, 2005, 2005),
    ],
    make_labelled_rows(None, "A", "A, B, TX", "A, ", "A, PR", "A, TX, B")
    + make_labelled_rows("A", year=1999),
)
register_case(
    "repair_blank_states",
    [
        (2005, "01001", "01", "A, TX", "TX", "Texas", "label"),
        (
            2005,
            "01001",
            "01",
            "District of Columbia",
            "DC",
            "District of Columbia",
            "label",
        ),
        (2005, "01001", "01", "A, tx", "DC", "District of Columbia", "code"),
        (2005, "72001", "72", "A, PR", None, None, "none"),
    ],
    make_labelled_rows("A, TX", "District of Columbia", "A, tx")
    + make_labelled_rows("A, PR", fips="72001"),
)
register_case(
    "check_area_codes",
    [
        ("CN0100100000000", "1", "001", "01001", rule, 2)
        for rule in ("state_shape", "fips_mismatch")
    ]
    + [(None, "01", "001", "01001", "series_mismatch", 1)],
    [
        make_raw_row(),
        make_raw_row(state_fips="1"),
        make_raw_row(state_fips="1"),
        make_raw_row(laus_code=None),
    ],
)
register_case(
    "profile_raw_columns",
    [
        (
            None,
            column,
            3,
            *{"fips": (1, 1, 2), "employed": (0, 2, 2)}.get(column, (3, 0, 0)),
        )
        for column in make_raw_row()
        if column != "year"
    ],
    [{"fips": "", "employed": 0}, {"fips": " ", "employed": 0}, {"employed": 1}],
)

# Revisions 2 and 3 share a release time; 1 is older but arrives at exactly 2022-07-01 00:00, and 4 withdraws a county.
REVISION_ROWS = [
    make_revision(1, 10, labor_force=900)
    | {"received_at": START_TIME + timedelta(days=181)},
    *[make_revision(3, 100, labor_force=1000, unemployed=100)] * 2,
    make_revision(2, 100, labor_force=800),
    make_revision(4, 469.5, withdrawn=True, fips="01003"),
    make_revision(5, 1, fips=None),
]
register_case(
    "revision_history",
    [
        (
            1,
            "01001",
            2005,
            1,
            day_to_epoch_micros(10),
            day_to_epoch_micros(100),
            False,
            False,
            900,
            82,
            4.1,
        ),
        (
            2,
            "01001",
            2005,
            2,
            day_to_epoch_micros(100),
            day_to_epoch_micros(100),
            False,
            False,
            800,
            82,
            4.1,
        ),
        (
            3,
            "01001",
            2005,
            3,
            day_to_epoch_micros(100),
            None,
            True,
            False,
            1000,
            100,
            4.1,
        ),
        (
            4,
            "01003",
            2005,
            1,
            day_to_epoch_micros(469.5),
            None,
            False,
            True,
            2000,
            82,
            4.1,
        ),
    ],
    employment_revisions=REVISION_ROWS,
)
register_case(
    "yearly_totals_by_vintage",
    [(date(2022, 4, 1), 2005, 2, 4000, 164, 4.1)]
    + [
        (date(*year_month, 1), 2005, 2, 3000, 182, 182 / 30)
        for year_month in [(2022, 7), (2022, 10), (2023, 1), (2023, 4)]
    ]
    + [
        (date(*year_month, 1), 2005, 1, 1000, 100, 10.0)
        for year_month in [(2023, 7), (2023, 10), (2024, 1)]
    ],
    [make_raw_row(), make_raw_row("01003")],
    employment_revisions=REVISION_ROWS,
)
register_case(
    "revision_size_by_state_year",
    [("01", 2005, 2, 1, 1, 16, 10.0)],
    [make_raw_row(), make_raw_row("01003"), make_raw_row("01005")],
    employment_revisions=[
        *REVISION_ROWS,
        make_revision(6, 1, fips="01005", unemployed=80),
        make_revision(7, 1, fips="01007"),
    ],
)
register_case(
    "panel_as_of",
    [
        (
            2005,
            "01001",
            "01",
            "001",
            "AL",
            "Alabama",
            "Alder County",
            1000,
            1918,
            100,
            4.1,
            3,
        )
    ]
    + [
        (
            2005,
            "01003",
            "01",
            "003",
            "AL",
            "Alabama",
            "Alder County",
            2000,
            1918,
            82,
            4.1,
            None,
        )
    ]
    * 2,
    [
        make_raw_row(),
        make_raw_row(),
        make_raw_row("01003"),
        make_raw_row("01003"),
        make_raw_row("01005"),
    ],
    employment_revisions=[
        *REVISION_ROWS,
        make_revision(6, 469.4, withdrawn=True, fips="01005"),
    ],
)

AREAS = areas(
    (".A, Alabama", "24999"),
    (".A, Alabama", "25000"),
    (".B, Alabama", "(X)"),
    (".C, Texas", "250000"),
)
COUNTIES = [
    make_raw_row(label[0], 2021, county_state=label, employed=500)
    for label in ("A, AL", "B, AL", "C, TX")
]
register_case(
    "employment_to_population",
    [
        ("A", "A, AL", 500, 25_000, 2.0),
        ("B", "B, AL", 500, None, None),
        ("C", "C, TX", 500, 250_000, 0.2),
    ],
    COUNTIES,
    population_sheets=AREAS,
)
register_case(
    "unemployment_by_county_size",
    [
        (size_class, 2021, 1, 2000, 82, 4.1)
        for size_class in ("medium", "unknown", "large")
    ],
    COUNTIES,
    population_sheets=AREAS,
)

CENSUS_SHEET_ROWS = sheet_rows(
    "p",
    [
        ["title"],
        [],
        ["Area", None, "Estimate", ""],
        [None, "20", "2020", "2021"],
        ["All", "1,003", "(X)", "1"],
    ]
    + [["A", "1,000", "(X)", " 5"], ["A", "2"], ["", "7"]]
    + [["footnote", "9"]] * 5,
)
register_case(
    "check_population_totals",
    [
        ("p", 2, 1003, 1002, -1, 2, 1, 0),
        ("p", 3, None, 0, None, 2, 1, 2),
        ("p", 4, 1, 0, -1, 2, 1, 2),
    ],
    population_sheets=CENSUS_SHEET_ROWS,
)
register_case(
    "report_unparsable_cells",
    [
        ("s", 7, "year", "3000000000"),
        ("s", 7, "employed", "37.5"),
        ("s", 8, "unemployment_rate", "N.A. "),
    ],
    employment_sheets=sheet_rows(
        "s",
        make_employment_grid(
            [
                make_data_cells(
                    year=3_000_000_000, labor_force=3_000_000_000, employed="37.5"
                ),
                make_data_cells(
                    labor_force=" 82 ", employed="N.A.", unemployment_rate="N.A. "
                ),
            ]
        ),
    ),
)
register_case(
    "audit_sheet_trimming",
    [
        ("s", 6, "lost_in_banner", "a"),
        ("s", 7, "blank_kept", None),
        ("s", 8, "text_kept", "b"),
    ]
    + [("s", 10, "lost_in_footer", "d")],
    employment_sheets=sheet_rows(
        "s",
        [["title"]] * 5
        + [
            ["a", "01"],
            [None, ""],
            ["b", "1 "],
            ["c", "01"],
            ["d", None, "7"],
            ["e"],
            ["f"],
        ],
    ),
)
register_case(
    "reconcile_reissued_year",
    [
        ("01001", 2000, 2000, 82, 82, "same"),
        ("01003", 2000, 0, 82, 82, "changed"),
        ("01005", 2000, None, 82, None, "removed"),
        ("01007", None, 2000, None, 82, "added"),
    ],
    [make_raw_row(fips, 2021) for fips in ("01001", "01003", "01005")],
    employment_sheets=sheet_rows(
        "s",
        make_employment_grid(
            [
                make_data_cells(fips, 2021, labor_force=labor_force)
                for fips, labor_force in {
                    "01001": 2000,
                    "01003": "N.A.",
                    "01005": "2,000",
                    "01007": 2000,
                }.items()
            ]
        ),
    ),
)
register_case(
    "report_malformed_csv_lines",
    [
        ("a", 1, "bad_header", "code"),
        ("a", 2, "empty_line", ""),
        ("a", 3, "bad_quoting", '"'),
        ("a", 4, "field_count", "a,b"),
        ("a", 5, "bad_number", ",".join(CSV_HEADER)),
    ],
    employment_csv_lines=csv_lines(
        "code", "", '"', "a,b", ",".join(CSV_HEADER), ',,,"A, B",+1,,,,4.1,'
    ),
)
register_case(
    "infer_csv_column_types",
    [("a", 1, 2, "integer", 1), ("a", 2, 2, "decimal", 0), ("a", 3, 2, "text", 0)]
    + [("a", field_no, 0, "empty", 0) for field_no in range(4, 11)],
    employment_csv_lines=csv_lines("header", '"01",0.5,01', "0,1,N.A."),
)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    expected, tables = CASES[name]
    for table, rows in tables.items():
        write_table(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
    assert_same_rows(QUERIES[name](spark, str(tmp_path)), expected)


def test_reporting_coverage_supports_more_than_64_years(spark):
    coverage_df = reporting_coverage(
        make_df(spark, [make_raw_row(year=1900), make_raw_row(year=2000)]), 1900, 2000
    )
    gap_rows = [("01", year, 1, 0, 0, 1) for year in range(1901, 2000)]
    assert_same_rows(
        coverage_df, [("01", 1900, 1, 1, 0, 0), *gap_rows, ("01", 2000, 1, 1, 0, 0)]
    )
