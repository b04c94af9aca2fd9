"""Parse cell values from a workbook's first sheet. XLSX is zipped XML (ECMA-376)."""

import io
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np

# XLSX format limits, which also bound memory usage per task.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_CHUNK_BYTES = 32 * 1024
_SINGLE_LETTER_COLUMNS = {
    letter: number for number, letter in enumerate(string.ascii_uppercase, start=1)
}
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

Cells = list[str | None]


def read_first_sheet(content: bytes) -> dict[int, Cells]:
    """Return the cells of each non-empty row, keyed by row number, without trailing empty cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _find_parts(archive)
        shared_strings = (
            [
                _extract_plain_text(item)
                for item in _iter_children(archive, strings_part, "{*}sst")
            ]
            if strings_part
            else []
        )
        rows = {}
        row_no = 0
        for row in _iter_children(archive, sheet_part, "{*}worksheet/{*}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            if not 1 <= row_no <= MAX_ROWS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            if cells := _parse_row_cells(row, shared_strings):
                rows[row_no] = cells
        return rows


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _find_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings table, if any."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    )
    return relationships[rel_id], relationships.get("sharedStrings")


def _iter_children(archive: zipfile.ZipFile, part: str, path: str) -> Iterator[Element]:
    """Yield the children of the element at ``path``, parsing in chunks and discarding those already yielded."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as member:
        while chunk := member.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(path):
                # The last child may still be incomplete.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _parse_row_cells(row: Element, shared_strings: list[str]) -> Cells:
    cells: Cells = []
    column = 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        column = _SINGLE_LETTER_COLUMNS.get(letters) or (
            _parse_column_number(letters) if letters else column + 1
        )
        if value := _parse_cell_text(cell, shared_strings):
            if column == len(cells) + 1:
                cells.append(value)
            else:
                cells.extend([None] * (column - len(cells)))
                cells[column - 1] = value
    return cells


def _parse_column_number(letters: str) -> int:
    column = 0
    for letter in letters:
        column = column * 26 + _SINGLE_LETTER_COLUMNS[letter]
    if column > MAX_COLUMNS:
        raise ValueError(f"column {letters} lies outside the sheet")
    return column


def _parse_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            cell_type = cell.get("t", "n")
            if cell_type == "n":
                return _format_number(child.text)
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "b":
                return "TRUE" if child.text == "1" else "FALSE"
            return child.text
        if child.tag.endswith("}is"):
            return _extract_plain_text(child)
    return None


def _format_number(raw_value: str) -> str:
    """Format a number as the shortest plain decimal that round-trips to the same 64-bit float."""
    if raw_value.isdigit() and len(raw_value) <= 15 and raw_value[0] != "0":
        return raw_value
    return np.format_float_positional(float(raw_value), trim="-")


def _extract_plain_text(item: Element) -> str:
    """Extract the text of a plain or rich text element, ignoring formatting and phonetic guides."""
    segments = []
    for child in item:
        if child.tag.endswith("}t"):
            segments.append(child.text or "")
        elif child.tag.endswith("}r"):
            segments.extend(
                node.text or "" for node in child if node.tag.endswith("}t")
            )
    text = "".join(segments)
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
