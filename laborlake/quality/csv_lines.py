"""Line-level data quality checks for CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.csv_fields import (
    field_value,
    has_unpaired_quote,
    passes_fast_validation,
    split_fields,
)
from laborlake.functions.numbers import is_invalid_number, is_decimal_number
from laborlake.functions.rules import any_of, evaluate_once, first_matching_rule
from laborlake.schemas import CSV_HEADER, DECLARED_CSV_SCHEMA, Schema

# Ordered from narrowest to widest. A column's inferred type is the widest type among its values.
_INFERRED_TYPES = ["empty", "integer", "decimal", "text"]
_EMPTY, _INTEGER, _DECIMAL, _TEXT = range(len(_INFERRED_TYPES))


def find_malformed_lines(
    lines: DataFrame,
    schema: Schema = DECLARED_CSV_SCHEMA,
    header: str = ",".join(CSV_HEADER),
) -> DataFrame:
    """Return the lines that reading with ``schema`` would skip, misparse or convert to nulls, each with its ``problem``."""
    line = F.col("line_text")
    has_invalid_number = any_of(
        is_invalid_number(F.get("fields", index), sql_type, allow_spaces=False)
        for index, sql_type in enumerate(schema.values())
        if sql_type != "string"
    )
    data_line_problem = first_matching_rule(
        {
            "empty_line": line == "",
            "bad_quoting": has_unpaired_quote(line),
            "field_count": F.size("fields") != len(schema),
            "bad_number": has_invalid_number,
        }
    )
    problem = F.when(F.col("line_no") > 1, data_line_problem).when(
        line != header, "bad_header"
    )
    return (
        lines.filter((F.col("line_no") == 1) | ~passes_fast_validation(line, schema))
        .withColumn(
            "fields", evaluate_once(F.transform(split_fields(line), field_value))
        )
        .select("source_file", "line_no", problem.alias("problem"), "line_text")
        .filter(F.col("problem").isNotNull())
    )


def infer_column_types(
    lines: DataFrame, num_columns: int = len(DECLARED_CSV_SCHEMA)
) -> DataFrame:
    """Infer the type of each column in each file, and count the values that would lose leading zeros."""
    fields = F.when(F.col("line_no") > 1, split_fields(F.col("line_text"))).otherwise(
        F.array()
    )
    padded_fields = F.slice(
        F.concat(fields, F.array_repeat(F.lit(""), num_columns)), 1, num_columns
    )
    values = lines.select(
        "source_file", F.posexplode(padded_fields).alias("index", "field")
    ).withColumn("value", field_value(F.col("field")))
    value = F.col("value")
    type_rank = (
        F.when(value.isNull(), _EMPTY)
        .when(~is_decimal_number(value), _TEXT)
        .when(value.contains("."), _DECIMAL)
        .otherwise(_INTEGER)
    )
    column_stats = values.groupBy("source_file", "index").agg(
        F.count(value).alias("value_count"),
        F.max(type_rank).alias("kind"),
        F.count_if(value.startswith("0") & value.rlike(r"\A0[0-9]")).alias("zero_led"),
    )
    return column_stats.select(
        "source_file",
        (F.col("index") + 1).alias("field_no"),
        "value_count",
        F.get(F.lit(_INFERRED_TYPES), "kind").alias("inferred_type"),
        F.when(F.col("kind") == _TEXT, 0)
        .otherwise(F.col("zero_led"))
        .alias("zeros_lost"),
    )
