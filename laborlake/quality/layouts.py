"""Infer a sheet's layout from its content when the fixed offsets no longer apply.

Each cell is assigned a one-letter class, and a row's classes distinguish records from captions, totals
and notes. A single pass then aggregates statistics for each column of each sheet. All later steps use
that small profile, so their cost does not depend on the number of records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlake.functions.rules import evaluate_once, first_matching_rule
from laborlake.operators.employment import (
    STANDARD_LAYOUT,
    EmploymentLayout,
    parse_fields,
)
from laborlake.operators.population import POPULATION_FIELDS, STANDARD_POPULATION_LAYOUT
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import salted_join
from laborlake.schemas import MEASURE_COLUMNS, RAW_SCHEMA, SHEET_FIELDS_SCHEMA

# The first pattern that fully matches the trimmed cell sets its class. Other text is "T"; empty cells are "-".
_CELL_CLASS_PATTERNS = {
    "Y": r"(19|20)[0-9]{2}",  # year, or a count that looks like one
    "W": r"[+-]?[0-9][0-9,]*+",  # whole number
    "D": r"[+-]?[0-9]*+(\.[0-9]++%?|%)",  # decimal or percentage
    "S": r"(?i:[a-z]{2})[0-9]{4,}+[0-9 ]*+",  # series code
    "M": r"(?i:n\.?/?a\.?|\(x\)|-+)",  # missing-value marker
    "P": r"\.\p{L}.*|.+,\h*\p{L}[\p{L} ]*+",  # place name with a leading dot or a state suffix
}
_NUMERIC_CLASSES = "YWDM"


def _classify_cell(cell: Column) -> Column:
    text = F.trim(cell)
    rules = {
        cell_class: text.rlike(rf"\A(?:{pattern})\z")
        for cell_class, pattern in _CELL_CLASS_PATTERNS.items()
    }
    return first_matching_rule(
        {"-": cell.isNull() | (text == ""), **rules}, otherwise="T"
    )


def _classify_row(classes: Column) -> Column:
    def count_cells(target_classes: str) -> Column:
        return F.length(classes) - F.length(F.translate(classes, target_classes, ""))

    numeric_count = count_cells(_NUMERIC_CLASSES)
    has_non_year_number = numeric_count > count_cells("Y")
    is_record = (
        classes.contains("S")
        | (classes.contains("P") & (numeric_count > 0))
        | ((numeric_count > 4) & has_non_year_number)
    )
    return first_matching_rule(
        {
            "record": is_record,
            "blank": count_cells("-") == F.length(classes),
            "total": classes.contains("T") & has_non_year_number,
        },
        otherwise="text",
    )


def _cell_class_at(index: Column) -> Column:
    return F.substr("classes", index + 1, F.lit(1))


def _parse_integer(cell: Column, cell_class: Column) -> Column:
    return F.when(
        cell_class.isin("Y", "W"), F.replace(cell, F.lit(",")).try_cast("bigint")
    )


def _infer_role_from_caption(cell: Column, cell_class: Column) -> Column:
    """Return the role of a population count column based on its caption, or null if unrecognized."""
    return F.when(cell_class == "Y", F.concat(F.lit("estimate_"), F.trim(cell))).when(
        cell.ilike("%base%"), "base_count"
    )


def _profile_sheets(sheets: DataFrame) -> DataFrame:
    """Return one row of record statistics per sheet and column, plus one per non-empty cell in non-record rows."""
    classes = F.array_join(F.transform("cells", _classify_cell), "")
    classified_rows = (
        sheets.withColumn("classes", evaluate_once(classes))
        .withColumn("kind", evaluate_once(_classify_row(F.col("classes"))))
        .withColumns(
            {
                "series": F.get("cells", F.instr("classes", "S") - 1),
                "numbers": F.transform(
                    "cells",
                    lambda cell, index: _parse_integer(cell, _cell_class_at(index)),
                ),
            }
        )
    )
    is_record = F.col("kind") == "record"
    cell_class = _cell_class_at(F.col("index"))
    cell = F.col("cell")
    features = {
        "filled": cell_class != "-",
        "figures": cell_class.isin(list(_NUMERIC_CLASSES)),
        "series_codes": cell_class == "S",
        "labels": (cell_class == "P") | ((cell_class == "T") & (F.length(cell) > 4)),
        "years": cell_class == "Y",
        "decimals": cell_class == "D",
        "state_codes": F.substring("series", 3, 2) == cell,
        "county_codes": (F.length(cell) > 2)
        & F.substr("series", F.lit(5)).startswith(cell),
    }
    size_rank = F.array_position("largest_first", F.get("numbers", "index"))
    return (
        classified_rows.withColumn("largest_first", F.sort_array("numbers", asc=False))
        .select(
            "*",
            F.size("cells").alias("width"),
            F.posexplode_outer("cells").alias("index", "cell"),
        )
        .filter(is_record | (cell_class != "-") | (F.coalesce("index", F.lit(0)) == 0))
        .groupBy(
            "source_file",
            "kind",
            (F.col("index") + 1).alias("column"),
            F.when(F.col("kind").isin("text", "total"), F.col("row_no")).alias(
                "row_no"
            ),
            F.when(
                F.col("kind") == "text", _infer_role_from_caption(cell, cell_class)
            ).alias("caption"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            F.max("last_row_no").alias("last_row_no"),
            F.max("width").alias("width"),
            F.avg(size_rank).alias("size_rank"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in features.items()
            ),
        )
    )


def _detect_row_blocks(profile: DataFrame) -> DataFrame:
    """Locate the data rows, total row and footer of each sheet."""
    is_record = F.col("kind") == "record"
    sheet_bounds = profile.groupBy("source_file").agg(
        F.max("width").alias("width"),
        F.max("last_row_no").alias("last_row_no"),
        F.min(F.when(is_record, F.col("first_row"))).alias("first_data_row"),
        F.max(F.when(is_record, F.col("last_row"))).alias("last_data_row"),
        F.max(F.when(is_record, F.col("rows")).otherwise(0)).alias("data_rows"),
    )
    row_no = F.col("row_no")
    non_record_rows = profile.filter(
        row_no.isNotNull() & (F.col("column") == 1)
    ).select("source_file", "kind", row_no)
    note_row_no = F.when(
        (F.col("kind") == "text") & (row_no > F.col("first_data_row")), row_no
    )
    total_row_no = F.when(
        (F.col("kind") == "total") & (row_no < F.col("first_data_row")), row_no
    )
    total_and_note_rows = (
        salted_join(non_record_rows, sheet_bounds, ["source_file"])
        .groupBy("source_file")
        .agg(
            F.max(total_row_no).alias("total_row"),
            F.min(note_row_no).alias("first_note"),
            F.max(note_row_no).alias("last_note"),
        )
    )
    has_trailing_rows = F.col("last_data_row") < F.col("last_row_no")
    return sheet_bounds.join(total_and_note_rows, "source_file", "left").withColumns(
        {
            "first_footer_row": F.when(
                has_trailing_rows, F.col("last_data_row") + 1
            ).otherwise(F.col("first_note")),
            "last_footer_row": F.when(
                has_trailing_rows, F.col("last_row_no")
            ).otherwise(F.col("last_note")),
        }
    )


def _aggregate_over_sheet(aggregate: Column) -> Column:
    """Apply an aggregate over a per-sheet window, which holds one row per sheet column."""
    return aggregate.over(Window.partitionBy("source_file"))


def _is_majority(feature: str) -> Column:
    """Check whether more than half of the column's non-empty cells match ``feature``."""
    return F.col(feature) * 2 > F.col("filled")


def _is_best_candidate(feature: str) -> Column:
    """Check whether this is the unassigned column with the most ``feature`` matches (leftmost on a tie)."""
    score = F.when(
        F.isnull("role") & (F.col(feature) > 0), F.struct(feature, -F.col("column"))
    )
    return F.col("column") == _aggregate_over_sheet(F.max_by("column", score))


def _assign_roles(column_stats: DataFrame, rules: dict[str, Column]) -> DataFrame:
    return column_stats.withColumn(
        "role", F.coalesce("role", first_matching_rule(rules))
    )


def _infer_roles_by_content(column_stats: DataFrame) -> DataFrame:
    """Identify code, label, year and rate columns from their values. Only employment sheets have codes or rates."""
    feature_by_role = {
        "laus_code": "series_codes",
        "state_fips": "state_codes",
        "county_fips": "county_codes",
    }
    with_code_roles = column_stats.withColumns(
        {
            "role": first_matching_rule(
                {
                    role: _is_majority(feature)
                    for role, feature in feature_by_role.items()
                }
            ),
            "is_employment": _aggregate_over_sheet(
                F.bool_or(_is_majority("series_codes") | _is_majority("decimals"))
            ),
        }
    )
    is_employment = F.col("is_employment")
    rules = {
        "county_state": is_employment & _is_best_candidate("labels"),
        "area": _is_best_candidate("labels"),
        "year": is_employment & _is_majority("years") & _is_best_candidate("years"),
        "unemployment_rate": is_employment
        & _is_majority("decimals")
        & _is_best_candidate("decimals"),
    }
    return _assign_roles(with_code_roles, rules)


def _infer_roles_by_order(column_stats: DataFrame) -> DataFrame:
    """Assign roles to the remaining numeric columns.

    If there is no series code to match against, numeric columns left of the label are treated as area codes.
    Measures are assigned by descending magnitude, from labor force to rate. Population counts use their captions.
    """
    column = F.col("column")
    role = F.col("role")
    group = F.col("group")
    lacks_codes = (
        _aggregate_over_sheet(F.count_if(role.isin("state_fips", "county_fips"))) == 0
    )
    label_column = _aggregate_over_sheet(F.max(F.when(role == "county_state", column)))
    group_rules = {
        "settled": role.isNotNull() | ~_is_majority("figures"),
        "codes": lacks_codes & (column < label_column),
        "figures": F.col("is_employment"),
    }
    sort_key = F.when(group == "codes", column).otherwise(F.col("size_rank"))
    index_in_group = (
        F.row_number().over(
            Window.partitionBy("source_file", group).orderBy(
                sort_key.asc_nulls_last(), column
            )
        )
        - 1
    )
    return column_stats.withColumn(
        "group", first_matching_rule(group_rules, otherwise="head_counts")
    ).withColumn(
        "role",
        F.when(
            group == "codes",
            F.get(F.lit(["state_fips", "county_fips"]), index_in_group),
        )
        .when(group == "figures", F.get(F.lit(MEASURE_COLUMNS), index_in_group))
        .when(group == "head_counts", F.coalesce("caption", F.lit("head_count")))
        .otherwise(role),
    )


def _infer_column_roles(profile: DataFrame) -> DataFrame:
    """Return ``sheet_kind`` and left-to-right ``column_roles`` for each sheet that has records."""
    topmost_caption = F.min(
        F.when(F.isnotnull("caption"), F.struct("row_no", "caption"))
    )["caption"]
    captions = profile.groupBy("source_file", "column").agg(
        topmost_caption.alias("caption")
    )
    column_stats = (
        profile.filter(F.col("kind") == "record")
        .drop("caption")
        .join(captions, ["source_file", "column"])
    )

    is_before_last_assigned = F.col("column") < _aggregate_over_sheet(
        F.max(F.when(F.isnotnull("role"), F.col("column")))
    )
    fallback_rules = {
        "spacer": is_before_last_assigned & (F.col("filled") * 2 <= F.col("rows")),
        "remark": F.lit(True),
    }
    sheet_kind = F.when(F.col("is_employment"), "employment").otherwise("population")
    return (
        _assign_roles(
            _infer_roles_by_order(_infer_roles_by_content(column_stats)), fallback_rules
        )
        .groupBy("source_file", sheet_kind.alias("sheet_kind"))
        .agg(
            F.sort_array(F.collect_list(F.struct("column", "role")))["role"].alias(
                "column_roles"
            )
        )
    )


def _is_standard_layout() -> Column:
    employment_layout = STANDARD_LAYOUT
    population_layout = STANDARD_POPULATION_LAYOUT
    expected_roles = list(SHEET_FIELDS_SCHEMA)
    expected_roles.insert(employment_layout.spacer_cell - 1, "spacer")
    return F.when(
        F.col("sheet_kind") == "employment",
        (F.col("column_roles") == F.lit(expected_roles))
        & (F.col("first_data_row") == employment_layout.first_data_row)
        & (
            F.col("last_data_row")
            == F.col("last_row_no") - employment_layout.footer_rows
        ),
    ).when(
        F.col("sheet_kind") == "population",
        (F.col("width") == len(POPULATION_FIELDS))
        & (F.col("first_data_row") == population_layout.heading_rows + 1)
        & F.col("last_footer_row").eqNullSafe(
            F.least("last_row_no", F.lit(population_layout.full_length))
        )
        & (
            F.col("last_footer_row") - F.col("first_footer_row") + 1
            == population_layout.footnote_rows
        ),
    )


def detect_sheet_layouts(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet with its kind, its banner, data and footer row ranges, and its column roles.

    ``sheet_kind`` is ``employment``, ``population`` or ``no_data``. ``banner_rows`` counts all rows
    above the data. The footer may fall between the first and last data rows, e.g. when areas were
    appended below the footnotes. ``is_standard`` indicates whether the fixed offsets apply.
    """
    profile = materialize(_profile_sheets(sheets))
    layouts = _detect_row_blocks(profile).join(
        _infer_column_roles(profile), "source_file", "left"
    )
    return layouts.select(
        "source_file",
        F.coalesce("sheet_kind", F.lit("no_data")).alias("sheet_kind"),
        "width",
        (F.col("first_data_row") - 1).alias("banner_rows"),
        "total_row",
        "first_data_row",
        "last_data_row",
        "data_rows",
        "first_footer_row",
        "last_footer_row",
        F.nullif(F.array_position("column_roles", "spacer"), F.lit(0))
        .cast("int")
        .alias("spacer_column"),
        "column_roles",
        _is_standard_layout().alias("is_standard"),
    )


def clean_by_detected_layout(
    sheets: DataFrame,
    detected_layouts: DataFrame,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Parse each employment sheet's data block into raw rows using its detected row and column positions.

    ``layout`` supplies only the missing-value marker and its replacement. A number that fails to parse
    becomes null and sets ``bad_number``.
    """
    column_positions = (
        F.array_position("column_roles", name).cast("int").alias(name)
        for name in SHEET_FIELDS_SCHEMA
    )
    data_blocks = detected_layouts.filter(F.col("sheet_kind") == "employment").select(
        "source_file", "first_data_row", "last_data_row", *column_positions
    )
    data_rows = salted_join(sheets, data_blocks, ["source_file"]).filter(
        "row_no BETWEEN first_data_row AND last_data_row"
    )
    fields = data_rows.withColumns(
        {
            name: F.nullif(F.get("cells", F.col(name) - 1), F.lit(""))
            for name in SHEET_FIELDS_SCHEMA
        }
    )
    return parse_fields(fields, layout).select(
        "source_file", "row_no", *RAW_SCHEMA, "unreported", "bad_number"
    )
