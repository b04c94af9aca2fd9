"""Generate a test snapshot with synthetic, deliberately corrupted rows.

Values are sampled from pools of edge cases, and each table gets a hot key with about a third of its rows.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from laborlake.schemas import CSV_HEADER
from laborlake.snapshot import TABLE_SCHEMAS, table_path
from tests import builders

FIPS_CODES = [
    None,
    "",
    "9",
    "99001",
    "99001 ",
    "99003",
    "99005",
    "é9007",
    "😀9009",
    "～9011",
    "99013\n",
]
YEARS = [None, 1989, 1990, 1995, *range(2005, 2023)]
COUNTS = [None, -5, 0, 0, 1, 10, 20, 21, 40, 10_000, 12_000, 3_000_000_000]
RATES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    -0.0,
    0.0,
    3.95,
    4.0,
    6.0,
    8.0,
    8.0,
    9.5,
    10.0,
    100.0,
    100.1,
]
LABELS = [
    *(
        None,
        "",
        " ",
        ", ",
        "A, ",
        ", TX",
        "A,TX",
        "A, tx",
        "A, TX ",
        "A, TX\n",
        "A, B, TX",
        "A, TX, B",
        "X, PR",
    ),
    *(
        "District of Columbia",
        'Say "A", CA',
        "Two\nLines, LA",
        "Two\r\nLines, LA",
        "Lone\rReturn, LA",
        "Back\\slash\\, CA",
    ),
    *(
        "#Hash, TX",
        "Peña County, NM",
        "Peña County, NM",
        "😀 County, TX",
        "～ County, TX",
        ".Dot, TX",
    ),
]
NUMERIC_STRINGS = [
    "7",
    "7",
    "2021",
    "2021",
    " 82 ",
    "+5",
    "-3",
    "007",
    "N.A.",
    None,
    "",
    "3000000000",
]
INVALID_NUMERIC_STRINGS = [
    "n.a.",
    "N.A. ",
    " ",
    "12,480",
    "82.0",
    "6.2%",
    "5.",
    ".5",
    "9" * 19,
    "--1",
]
CELL_ONLY_STRINGS = ["1e3", "NaN", "٣", "5\n", "\t5"]
AREAS = [
    *(
        None,
        ".",
        "..Dot, Texas",
        ".A, B, Texas",
        "., Texas",
        ".Peña County, New Mexico",
        "PEÑA COUNTY, New Mexico",
    ),
    *(
        ".😀 Count, Texas",
        ".A, texas",
        ".District of Columbia",
        ".Hot County, Texas",
        ".Two\nLines, Louisiana",
    ),
]
POPULATION_STRINGS = [
    None,
    "0",
    "(X)",
    "12,480",
    " 5",
    "+5",
    "24999",
    "25000",
    "250000",
    "9" * 18,
    "9" * 19,
]


def _generate_edge_case_row(draw: random.Random) -> dict:
    fips = draw.choice(FIPS_CODES)
    counts = {
        name: draw.choice(COUNTS) for name in ("labor_force", "employed", "unemployed")
    }
    label = draw.choice(LABELS)
    return builders.make_raw_row(
        fips,
        draw.choice(YEARS),
        county_state=label,
        unemployment_rate=draw.choice(RATES),
        **counts,
    )


def _generate_hot_key_row(draw: random.Random) -> dict:
    counts = {
        "labor_force": draw.choice([5000, draw.randrange(5000)]),
        "unemployed": draw.randrange(80, 83),
    }
    return builders.make_raw_row(
        "44999",
        draw.choice([2020, 2021, 2021]),
        county_state="Hot County, TX",
        **counts,
    )


def _generate_raw_rows(draw: random.Random) -> list[dict]:
    overflow_row = builders.make_raw_row(
        None, None, labor_force=5, employed=2**63 - 1, unemployed=1, county_state=None
    )
    return [
        *(_generate_edge_case_row(draw) for _ in range(900)),
        *(_generate_hot_key_row(draw) for _ in range(16_000)),
        overflow_row,
    ]


def _generate_legacy_rows(draw: random.Random) -> list[dict]:
    edge_case_floats = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.5,
        2001.0,
        2001.0,
        2.0**63,
        -(2.0**63),
        2.0**31,
        1e300,
    ]
    numeric_columns = ("year", "labor_force", "employed", "unemployed")
    return [
        _generate_edge_case_row(draw)
        | {name: draw.choice(edge_case_floats) for name in numeric_columns}
        for _ in range(200)
    ]


def _generate_revisions(draw: random.Random) -> list[dict]:
    rows = []
    for revision_id in range(10**9, 10**9 + 9_000):
        row = (
            _generate_edge_case_row(draw)
            if draw.random() < 0.05
            else _generate_hot_key_row(draw)
        )
        released_at = builders.START_TIME + timedelta(
            days=draw.choice([89, 90, draw.randrange(800)])
        )
        delay = timedelta(
            days=draw.choice([0, 1, 1, 40]), microseconds=draw.choice([-1, 0, 1])
        )
        metadata = {
            "revision_id": revision_id,
            "released_at": released_at,
            "received_at": released_at + delay,
        }
        rows += [metadata | row | {"withdrawn": draw.random() < 0.2}] * draw.choice(
            [1, 1, 2]
        )
    return rows + rows[-1:] * 6_000


def _generate_employment_grid(
    draw: random.Random, cell_values: list, num_rows: int
) -> list[list]:
    data_rows = []
    for _ in range(num_rows):
        cells = builders.make_data_cells(
            draw.choice(FIPS_CODES[2:]), draw.choice([2021, 2021, " 2021", None])
        )
        cells[3] = draw.choice(
            [label for label in LABELS if not label or "\r" not in label]
        )
        cells[draw.choice([0, 1, 2, 5, 6, 7, 8, 9])] = draw.choice(cell_values)
        data_rows.append(cells if draw.random() < 0.95 else [None] * 10)
    return builders.make_employment_grid(data_rows)


def _generate_employment_grids(draw: random.Random) -> dict[str, list[list]]:
    return {
        "sound/laucnty21.xlsx": _generate_employment_grid(draw, NUMERIC_STRINGS, 200),
        "faulty/laucnty21.xlsx": _generate_employment_grid(
            draw, NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS + CELL_ONLY_STRINGS, 400
        ),
        "huge-year/laucnty21.xlsx": builders.make_employment_grid(
            [builders.make_data_cells(year=2**31)] * 2
        ),
        "marked-year/laucnty21.xlsx": builders.make_employment_grid(
            [builders.make_data_cells(year="N.A.")] * 2
        ),
        "wide/laucnty21.xlsx": builders.make_employment_grid(
            [[*builders.make_data_cells(year=2021), "r"]] * 2
        ),
        "narrow/laucnty21.xlsx": builders.make_employment_grid(
            [list(filter(None, builders.make_data_cells(year=2021)))] * 2
        ),
        "one-row/laucnty21.xlsx": builders.make_employment_grid(
            [builders.make_data_cells(year=2021)]
        ),
        "no-data/laucnty21.xlsx": builders.make_employment_grid([]),
        "short/laucnty21.xlsx": [builders.make_data_cells(year=2021)] * 2,
        "near-miss/xlaucnty21.xlsx": builders.make_employment_grid(
            [builders.make_data_cells(year=2021)]
        ),
        "laucnty55.xlsx": builders.make_employment_grid(
            [builders.make_data_cells(year=1954), builders.make_data_cells(year=1955)]
        ),
    }


def _generate_employment_sheets(draw: random.Random) -> list[tuple]:
    grids = _generate_employment_grids(draw) | {
        "hot/laucnty21.xlsx": _generate_employment_grid(draw, NUMERIC_STRINGS, 7_000)
    }
    return [
        row for name, grid in grids.items() for row in builders.sheet_rows(name, grid)
    ]


def _generate_population_grids(draw: random.Random) -> dict[str, list[list]]:
    def generate_grid(num_rows: int, num_population_columns: int) -> list[list]:
        return [
            [
                draw.choice(AREAS),
                *draw.choices(POPULATION_STRINGS, k=num_population_columns),
            ]
            for _ in range(num_rows)
        ]

    shapes = {
        "tiny": (4, 3),
        "narrow": (20, 1),
        "plain": (60, 3),
        "nearly-full": (3152, 3),
        "long": (3160, 4),
    }
    return {
        f"{name}/co-est2021-pop.xlsx": generate_grid(*shape)
        for name, shape in shapes.items()
    }


def _generate_population_sheets(draw: random.Random) -> list[tuple]:
    return [
        row
        for name, grid in _generate_population_grids(draw).items()
        for row in builders.sheet_rows(name, grid)
    ]


def _generate_workbook_files(draw: random.Random) -> list[tuple]:
    valid_workbook = builders.make_employment_workbook(
        builders.make_data_cells(year=2003), builders.make_data_cells("01003", 2003)
    )
    versions = [
        (name, 0, builders.make_workbook(grid))
        for name, grid in (
            _generate_employment_grids(draw) | _generate_population_grids(draw)
        ).items()
    ]
    versions += [
        ("broken-later/laucnty03.xlsx", 2, valid_workbook[:100]),
        ("broken-later/laucnty03.xlsx", 1, valid_workbook),
        ("tied/laucnty03.xlsx", 1, b""),
        ("tied/laucnty03.xlsx", 1, valid_workbook),
        ("empty/laucnty03.xlsx", 1, b""),
        ("empty/co-est2021-pop.xlsx", 1, b""),
        ("blank/laucnty03.xlsx", 1, builders.make_workbook([])),
        *(
            (f"{folder}/laucnty03.xlsx", 1, valid_workbook)
            for folder in ("peña", "a&b", "_old", ".hid", "a//..", "é" * 200)
        ),
        (f"{'é' * 300}.txt", 1, b"not a workbook"),
        *(
            (name, 1, b"not a workbook")
            for name in ("both.xlsx", "both.xlsx/inner.xlsx", "nul\0.xlsx")
        ),
        ("reissued/laucnty03.xlsx", 1, valid_workbook),
        ("reissued/laucnty03.xlsx", 200, b"cut"),
        ("reissued/laucnty03.xlsx", 300, builders.make_employment_workbook()),
    ]
    return [
        (10**9 + index, name, builders.START_TIME + timedelta(days=day), content)
        for index, (name, day, content) in enumerate(versions)
    ]


def _generate_csv_lines(draw: random.Random) -> list[tuple]:
    def quote_field(text: str | None) -> str:
        needs_quotes = text is not None and (
            "," in text or '"' in text or draw.random() < 0.1
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text or ""

    def generate_line() -> str:
        fields = [str(value) for value in builders.make_raw_row().values()]
        fields[3] = draw.choice(
            [label for label in LABELS if not label or label.isprintable()]
        )
        fields[draw.randrange(4, 9)] = draw.choice(
            NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS
        )
        return ",".join(
            map(
                quote_field,
                [*fields, "extra"][: draw.choice([0, 1, 9, 11, *[10] * 12])],
            )
        )

    files = {
        "odd.csv": [",".join(CSV_HEADER), *(generate_line() for _ in range(1_500))],
        "header-only.csv": ["a,b"],
        "blank.csv": [""],
        "remarks.csv": [
            "# other",
            "#CN01,01001",
            "# note",
            " ",
            "\t",
            "  ,x",
            ",".join(CSV_HEADER),
            "a\r,c\r",
        ],
        "blank-header.csv": [" ", "first,line"],
    }
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, start=1)
    ]


_ROW_GENERATORS = {
    "raw_employment": _generate_raw_rows,
    "legacy_employment": _generate_legacy_rows,
    "employment_revisions": _generate_revisions,
    "workbook_files": _generate_workbook_files,
    "employment_sheets": _generate_employment_sheets,
    "population_sheets": _generate_population_sheets,
    "employment_csv_lines": _generate_csv_lines,
}


def write_edge_case_snapshot(base_snapshot: str, folder: Path) -> str:
    """Write each table in ``base_snapshot`` to ``folder`` with edge-case rows added, in random row order."""
    for name, schema in TABLE_SCHEMAS.items():
        draw = random.Random(name)
        rows = pq.read_table(
            table_path(base_snapshot, name)
        ).to_pylist() + _ROW_GENERATORS[name](draw)
        draw.shuffle(rows)
        builders.write_table(Path(table_path(str(folder), name)), rows, schema)
    return str(folder)
