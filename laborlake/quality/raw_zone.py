"""Data quality checks and profiling for the raw zone."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.geography import fips_state
from laborlake.functions.numbers import percent
from laborlake.functions.rules import all_matching_rules, any_of
from laborlake.operators.county_years import (
    ordered_county_window,
    build_county_series,
    has_key,
)
from laborlake.scaling.reuse import materialize
from laborlake.schemas import (
    COUNT_COLUMNS,
    FIRST_YEAR,
    KEY_COLUMNS,
    LAST_YEAR,
    RAW_SCHEMA,
)
from laborlake.session import small_tasks
from laborlake.sinks.parquet import write_parquet

log = logging.getLogger(__name__)

# A rate rounded to one decimal can differ from the exact ratio by 0.05, plus floating-point error.
RATE_TOLERANCE = 0.051

# A profiling task holds its distinct values uncompressed, which takes dozens of times their Parquet size.
PROFILE_TASK_BYTES = 4 * 1024 * 1024


def find_duplicate_county_years(raw: DataFrame) -> DataFrame:
    """Return county-years with multiple rows, flagged as ``conflicting`` unless all are exact duplicates."""
    distinct_rows = raw.filter(has_key()).groupBy(*RAW_SCHEMA).count()
    key_stats = distinct_rows.groupBy(*KEY_COLUMNS).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        (F.count("*") > 1).alias("conflicting"),
        F.min("labor_force").alias("min_labor_force"),
        F.max("labor_force").alias("max_labor_force"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def build_consistency_rules() -> dict[str, Column]:
    """Map each consistency rule to its violation condition. A null alone does not violate any rule."""
    rate = F.col("unemployment_rate")
    in_range = rate.between(0, 100)
    # try_add returns null on bigint overflow, which counts as a mismatch with the labor force.
    total = F.try_add("employed", "unemployed")
    return {
        "negative_count": F.least(*COUNT_COLUMNS) < 0,
        "sum_mismatch": ~any_of(F.isnull(name) for name in COUNT_COLUMNS)
        & ~total.eqNullSafe(F.col("labor_force")),
        "rate_range": ~in_range,
        "rate_mismatch": in_range
        & (F.abs(rate - percent("unemployed", "labor_force")) > RATE_TOLERANCE),
    }


def check_labor_figures(raw: DataFrame, folder: str) -> DataFrame:
    """Validate rows and write the ``passing``, ``failing`` and ``rule_counts`` datasets under ``folder``.

    Returns one row for each failing row and ``broken_rule``.
    """
    rules = build_consistency_rules()
    has_violation = any_of(rules.values())
    write_parquet(raw.filter(~has_violation), f"{folder}/passing")
    failing = write_parquet(
        raw.filter(has_violation).withColumn("broken_rules", all_matching_rules(rules)),
        f"{folder}/failing",
    )
    violations = failing.withColumn("broken_rule", F.explode("broken_rules")).drop(
        "broken_rules"
    )
    rule_counts = write_parquet(
        violations.groupBy("broken_rule").count(), f"{folder}/rule_counts"
    )
    if log.isEnabledFor(logging.INFO):
        log.info("rows per broken rule: %s", dict(rule_counts.collect()))
    return violations


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute row, null, empty-or-zero and exact distinct counts for each year and column.

    The profile is materialized eagerly, with a task count that scales with the input file size.
    """
    column_types = {
        name: sql_type for name, sql_type in RAW_SCHEMA.items() if name != "year"
    }
    # Use one struct field per type to avoid casting numbers to strings.
    fields_by_type = {"string": "text", "bigint": "whole", "double": "real"}
    value_structs = [
        F.struct(
            *(
                (
                    F.col(name)
                    if field_type == column_type
                    else F.lit(None).cast(field_type)
                ).alias(field)
                for field_type, field in fields_by_type.items()
            )
        )
        for name, column_type in column_types.items()
    ]
    unpivoted = raw.select(
        "year", F.posexplode(F.array(*value_structs)).alias("index", "value")
    )
    value_counts = unpivoted.groupBy(
        "year", "index", *(f"value.{field}" for field in fields_by_type.values())
    ).count()
    is_not_null = any_of(F.isnotnull(field) for field in fields_by_type.values())
    is_empty_or_zero = any_of(
        [F.col("text") == "", F.col("whole") == 0, F.col("real") == 0]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    profile = value_counts.groupBy("year", "index").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(~is_not_null).alias("null_count"),
        count_rows_where(is_empty_or_zero).alias("empty_or_zero_count"),
        F.count_if(is_not_null).alias("distinct_count"),
    )
    named_profile = profile.withColumn(
        "index", F.get(F.lit(list(column_types)), "index")
    ).withColumnRenamed("index", "column_name")
    with small_tasks(raw, PROFILE_TASK_BYTES):
        return materialize(named_profile)


def reporting_coverage(
    raw: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count reported, unreported (no positive labor force) and absent counties per state and year.

    A county is expected in every year from its first record to its last.
    """
    rows = raw.filter(has_key() & F.col("year").between(first_year, last_year))
    county_years = build_county_series(
        rows.select(
            *KEY_COLUMNS, (F.col("labor_force") > 0).eqNullSafe(True).alias("reported")
        )
    )
    year_ranges = county_years.withColumn(
        "until", F.coalesce(F.lead("year").over(ordered_county_window()) - 1, "year")
    )
    expected_years = F.posexplode(F.sequence("year", "until")).alias(
        "years_later", "year"
    )
    is_present = F.col("years_later") == 0
    is_reported = is_present & F.col("reported")
    return (
        year_ranges.select(fips_state().alias("state_fips"), "reported", expected_years)
        .groupBy("state_fips", "year")
        .agg(
            F.count("*").alias("expected_counties"),
            F.count_if(is_reported).alias("reported_counties"),
            F.count_if(is_present & ~is_reported).alias("unreported_counties"),
            F.count_if(~is_present).alias("absent_counties"),
        )
    )
