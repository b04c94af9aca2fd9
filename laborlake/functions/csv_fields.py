"""Column expressions for parsing and validating raw CSV lines.

Spark's CSV reader silently pads, truncates and repairs malformed lines. These expressions let
jobs detect such lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake.schemas import Schema

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_NEXT_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'
_WELL_QUOTED_FIELD = r'(?:(?:"[^"]*+")++|[^,"]*+)'
_PLAIN_FIELDS = {
    "string": _WELL_QUOTED_FIELD,
    **dict.fromkeys(["int", "bigint"], r"[0-9]{0,9}+"),
    **dict.fromkeys(["float", "double"], r"(?:[0-9]++(?:\.[0-9]++)?)?"),
}


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving the quotes in each field."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD), 1)


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(
            field.startswith('"') & field.endswith('"') & (field != '"'),
            F.replace(unquoted, F.lit('""'), F.lit('"')),
        )
        .otherwise(field)
    )


def has_unpaired_quote(line: Column) -> Column:
    """Return whether the line contains an odd number of double quotes."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count.bitwiseAND(1) == 1


def has_valid_quoting(line: Column, field_count: int | None = None) -> Column:
    """Return whether every field is quote-free or fully quoted, and the line has ``field_count`` fields if given."""
    quantifier = "*+" if field_count is None else f"{{{field_count - 1}}}"
    return line.rlike(rf"\A{_WELL_QUOTED_FIELD}(?:,{_WELL_QUOTED_FIELD}){quantifier}\z")


def passes_fast_validation(line: Column, schema: Schema) -> Column:
    """Return whether the line passes a fast-path check that requires short, unsigned, unquoted numbers.

    Most valid lines pass; malformed lines never do.
    """
    field_patterns = (_PLAIN_FIELDS[sql_type] for sql_type in schema.values())
    return line.rlike(rf"\A{','.join(field_patterns)}\z")
