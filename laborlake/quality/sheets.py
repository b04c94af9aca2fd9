"""Pre-load checks for decoded sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import is_invalid_number
from laborlake.functions.rules import any_of, first_matching_rule
from laborlake.operators import sheets
from laborlake.operators.county_years import keep_max_row_per_key
from laborlake.operators.employment import (
    STANDARD_LAYOUT,
    EmploymentLayout,
    add_fips,
    name_fields,
    trim_rows,
)
from laborlake.schemas import LAST_YEAR, NUMERIC_SCHEMA


def _select_full_width_rows(sheet: DataFrame, layout: EmploymentLayout) -> DataFrame:
    return trim_rows(sheet, layout).filter(F.size("cells") == layout.width)


def find_unparsable_cells(
    sheet: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return year and measure cells in full-width data rows that are neither numeric nor the sentinel value."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            layout.cell(name).alias("cell_text"),
            layout.is_unparsable(name).alias("is_bad"),
        )
        for name in NUMERIC_SCHEMA
    ]
    cells = _select_full_width_rows(sheet, layout).select(
        "source_file", "row_no", F.inline(F.array(*checks))
    )
    return cells.filter("is_bad").drop("is_bad")


def audit_trimming(
    sheet: DataFrame, layout: EmploymentLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the county rows that positional trimming would drop and the non-county rows it would keep."""
    is_county = any_of(
        layout.cell(code).rlike(r"\A[0-9]+\z") for code in ("state_fips", "county_fips")
    )
    issue = first_matching_rule(
        {
            "lost_in_banner": F.col("row_no") < layout.first_data_row,
            "lost_in_footer": ~layout.is_data_row(),
            "blank_kept": F.concat_ws("", "cells") == "",
        },
        otherwise="text_kept",
    )
    return sheet.filter(is_county != layout.is_data_row()).select(
        "source_file",
        "row_no",
        issue.alias("issue"),
        F.get("cells", 0).alias("first_cell"),
    )


def reconcile_year(
    raw: DataFrame,
    sheet: DataFrame,
    year: int = LAST_YEAR,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Compare sheet counts with ``raw`` for ``year``, marking each county as added, removed, changed or same."""
    count_schema = {
        name: NUMERIC_SCHEMA[name] for name in ("labor_force", "unemployed")
    }
    text_rows = add_fips(
        name_fields(_select_full_width_rows(sheet, layout), layout).filter(
            F.col("year") == str(year)
        )
    )
    text_rows = sheets.replace_sentinel(
        text_rows, layout.marker, layout.replacement, list(count_schema)
    )
    parsable_rows = text_rows.filter(
        ~any_of(
            is_invalid_number(F.col(name), sql_type)
            for name, sql_type in count_schema.items()
        )
    )

    def deduplicate_counts(df: DataFrame, alias: str) -> DataFrame:
        return keep_max_row_per_key(
            df.dropna(subset="fips").select(
                "fips", F.struct(*count_schema).alias(alias)
            ),
            ["fips"],
        )

    old = deduplicate_counts(raw.filter(F.col("year") == year), "old")
    new = deduplicate_counts(
        sheets.parse_numeric(parsable_rows, count_schema, strict=False), "new"
    )
    status = first_matching_rule(
        {
            "added": F.col("old").isNull(),
            "removed": F.col("new").isNull(),
            "same": F.col("old") == F.col("new"),
        },
        otherwise="changed",
    )
    count_columns = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in count_schema
        for side in ("old", "new")
    )
    return old.join(new, "fips", "full").select(
        "fips", *count_columns, status.alias("status")
    )
