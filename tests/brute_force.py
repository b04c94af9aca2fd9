"""Brute-force reference implementations of logic that SQL cannot express, independent of the library's own."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import cache
from xml.dom import minidom

import pyarrow.parquet as pq

from laborlake.snapshot import table_path


def _extract_text(element: minidom.Element, tag: str) -> str:
    return "".join(
        node.data
        for child in element.getElementsByTagName(tag)
        for node in child.childNodes
    )


def decode(content: bytes) -> list[list[str | None]] | None:
    """Return the cell grid of a workbook's first worksheet, or None if the ZIP archive is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    relationship_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        _extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements(
        "xl/" + targets[relationship_id].removeprefix("/xl/"), "c"
    ):
        raw_value = _extract_text(cell, "v")
        if cell.getAttribute("t") == "s":
            text = shared_strings[int(raw_value)]
        elif raw_value:
            text = format(Decimal(repr(float(raw_value))).normalize(), "f")
        else:
            text = _extract_text(cell, "t")
        if text:
            address = cell.getAttribute("r")
            cells[int(address[1:]), ord(address[0]) - ord("A") + 1] = text
    height, width = (
        max((position[axis] for position in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((row, column)) for column in range(1, width + 1)]
        for row in range(1, height + 1)
    ]


def _parse_number(text: str | None, int_bits: int | None) -> int | float | None:
    if text is None:
        return None
    if not re.fullmatch(
        r" *[+-]?[0-9]+ *" if int_bits else r" *[+-]?[0-9]+(\.[0-9]+)? *", text
    ):
        raise ValueError(text)
    if int_bits and not -(2 ** (int_bits - 1)) <= int(text) < 2 ** (int_bits - 1):
        raise ValueError(text)
    return int(text) if int_bits else float(text)


@dataclass(frozen=True)
class FileVersion:
    """A single version of a file from the landing zone."""

    file_id: int
    source_file: str
    modified_at: datetime
    grid: list[list[str | None]] | None

    @property
    def name(self) -> str:
        return self.source_file.rpartition("/")[2]

    @property
    def year(self) -> int | None:
        return next(
            (
                year
                for year in range(1990, 2022)
                if self.name == f"laucnty{str(year)[2:]}.xlsx"
            ),
            None,
        )

    @property
    def data(self) -> list[list[str | None]]:
        return self.grid[6:-3]

    def raw_rows(self) -> list[tuple]:
        rows = []
        for row in self.data:
            cells = ["0" if cell == "N.A." else cell for cell in row]
            counts = [_parse_number(cell, 64) for cell in cells[6:9]]
            fips = cells[1] and cells[2] and cells[1] + cells[2]
            rows.append(
                (
                    *cells[:4],
                    _parse_number(cells[4], 32),
                    *counts,
                    _parse_number(cells[9], None),
                    fips,
                )
            )
        return rows

    @property
    def verdict(self) -> str:
        if self.grid is None:
            return "unreadable"
        if not self.grid or len(self.grid[0]) != 10:
            return "wrong_width"
        if not self.data:
            return "no_data"
        try:
            years = {row[4] for row in self.raw_rows()}
        except ValueError:
            return "bad_number"
        return "ok" if years <= {None, self.year} else "wrong_year"

    @property
    def is_accepted(self) -> bool:
        return self.year is not None and self.verdict in ("ok", "no_data")


@cache
def versions(snapshot: str) -> list[FileVersion]:
    """Return all archived file versions, oldest first."""
    files = pq.read_table(table_path(snapshot, "workbook_files")).to_pylist()
    files.sort(key=lambda file: (file["modified_at"], file["file_id"]))
    return [
        FileVersion(
            file["file_id"],
            file["source_file"],
            file["modified_at"],
            decode(file["content"]),
        )
        for file in files
    ]


def get_latest_versions(file_versions: list[FileVersion]) -> list[FileVersion]:
    """Return the latest version for each path, assuming the input is sorted oldest first."""
    return list({version.source_file: version for version in file_versions}.values())


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance over Unicode code points."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right, start=1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]
