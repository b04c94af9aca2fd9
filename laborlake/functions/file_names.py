"""Parse metadata from landing zone file names, and encode object keys as storage paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workbook naming conventions used by the statistical agencies.
WORKBOOK_SUFFIX = ".xlsx"
EMPLOYMENT_PREFIX = "laucnty"
POPULATION_WORKBOOK = "co-est2021-pop.xlsx"

# Unicode noncharacters used to pad invalid file names, mark splits in overlong names, and replace NUL.
_PAD = "\ufdd0"
_CONTINUED = "\ufdd1"
_NUL = "\ufdd2"
_MAX_NAME_BYTES, _PIECE_CHARACTERS = 255, 60


def year_range(first_year: int, last_year: int) -> range:
    """Return the inclusive year range. It must span 1 to 100 years so two-digit file name years are unambiguous."""
    years = range(first_year, last_year + 1)
    if not 1 <= len(years) <= 100:
        raise ValueError(
            f"a year range must hold 1 to 100 years, not {first_year}-{last_year}"
        )
    return years


def base_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def two_digit_year(path: Column) -> Column:
    """Extract the two-digit year from an employment workbook's file name, or null for any other name."""
    pattern = rf"\A{EMPLOYMENT_PREFIX}([0-9]{{2}})\Q{WORKBOOK_SUFFIX}\E\z"
    return F.nullif(F.regexp_extract(base_name(path), pattern, 1), F.lit("")).cast(
        "int"
    )


def file_year(path: Column, first_year: int, last_year: int) -> Column:
    """Resolve an employment workbook's file name to a full year in the range, or null if none matches."""
    offset = F.pmod(two_digit_year(path) - first_year, F.lit(100))
    return F.when(offset < len(year_range(first_year, last_year)), offset + first_year)


def employment_name_pattern(first_year: int, last_year: int) -> str:
    """Build a regex that matches employment workbook file names in the year range."""
    year_suffixes = "|".join(
        f"{year:04d}"[-2:] for year in year_range(first_year, last_year)
    )
    return f"{EMPLOYMENT_PREFIX}({year_suffixes}){re.escape(WORKBOOK_SUFFIX)}"


def encode_storage_path(path: str, is_taken: bool = False) -> str:
    """Encode an object key as a valid filesystem path if needed; :func:`decode_storage_path` is the inverse.

    ``is_taken`` selects an alternate encoding for keys that need a file where a directory exists, or vice versa.
    """

    def encode_component(name: str) -> str:
        if len(name.encode()) > _MAX_NAME_BYTES:
            return (
                encode_component(name[:-_PIECE_CHARACTERS] + _CONTINUED)
                + "/"
                + name[-_PIECE_CHARACTERS:]
            )
        return _PAD + name if name in ("", ".", "..") else name

    if is_taken:
        path = path.replace("/", f"{_PAD * 3}/") + _PAD * 2
    return "/".join(map(encode_component, path.replace("\0", _NUL).split("/")))


def encoded_name_pattern(pattern: str) -> str:
    """Extend a file name regex to allow the trailing padding added by :func:`encode_storage_path`."""
    return f"(?:{pattern}){_PAD}*"


def decode_storage_path(encoded_path: Column) -> Column:
    """Recover the original path from the output of :func:`encode_storage_path`."""
    return F.replace(
        F.regexp_replace(encoded_path, f"{_PAD}|{_CONTINUED}/", ""),
        F.lit(_NUL),
        F.lit("\0"),
    )
