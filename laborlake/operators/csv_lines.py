"""Parse numbered CSV lines into typed raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.csv_fields import has_valid_quoting
from laborlake.operators.employment import parse_numbers_leniently
from laborlake.schemas import COUNT_COLUMNS, RAW_SCHEMA, to_ddl


def _strip_zero_decimal(text: Column) -> Column:
    return F.when(
        text.endswith(".0") & (text != ".0"), F.left(text, F.length(text) - 2)
    ).otherwise(text)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Skip headers and add the parsed raw columns, plus a ``problem`` column that is null for valid lines.

    Integers may be formatted like ``82.0``, as some tools write them when a column has missing values.
    """
    line = F.col("line_text")
    fields = F.from_csv(
        line, to_ddl(dict.fromkeys(RAW_SCHEMA, "string")), {"escape": '"'}
    )
    text_df = (
        lines.filter(F.col("line_no") > 1)
        .withColumn("fields", F.when(has_valid_quoting(line, len(RAW_SCHEMA)), fields))
        .select("*", "fields.*")
        .withColumns(
            {
                name: _strip_zero_decimal(F.col(name))
                for name in ("year", *COUNT_COLUMNS)
            }
        )
    )
    malformed_reason = F.when(has_valid_quoting(line), "field_count").otherwise(
        "bad_quoting"
    )
    problem = F.when(F.isnull("fields"), malformed_reason).when(
        F.col("bad_number"), "bad_number"
    )
    return parse_numbers_leniently(text_df).select(
        *lines.columns, *RAW_SCHEMA, problem.alias("problem")
    )
