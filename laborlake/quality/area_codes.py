"""Validate and repair series, state and county codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.rules import all_matching_rules, any_of, first_matching_rule

CODE_COLUMNS = ["laus_code", "state_fips", "county_fips", "fips"]

# A series code is this prefix plus the county FIPS code, right-padded with zeros to this length.
SERIES_PREFIX = "CN"
SERIES_LENGTH = 15


def _build_series_code(fips: Column) -> Column:
    unpadded_code = F.concat(F.lit(SERIES_PREFIX), fips)
    return F.when(
        F.length(unpadded_code) <= SERIES_LENGTH,
        F.rpad(unpadded_code, SERIES_LENGTH, "0"),
    )


def build_code_rules() -> dict[str, Column]:
    """Return the violation condition for each code validation rule. A null violates every rule on its column."""
    constraints = {
        "state_shape": F.col("state_fips").rlike(r"\A[0-9]{2}\z"),
        "county_shape": F.col("county_fips").rlike(r"\A[0-9]{3,}\z"),
        "fips_mismatch": F.col("fips") == F.concat("state_fips", "county_fips"),
        "series_mismatch": F.col("laus_code") == _build_series_code(F.col("fips")),
    }
    return {
        name: ~constraint.eqNullSafe(True) for name, constraint in constraints.items()
    }


def check_area_codes(raw: DataFrame) -> DataFrame:
    """Return one row per invalid code combination and violated rule, with the affected row count."""
    rules = build_code_rules()
    invalid_codes = (
        raw.filter(any_of(rules.values()))
        .groupBy(*CODE_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    return invalid_codes.select(
        *CODE_COLUMNS,
        F.explode(all_matching_rules(rules)).alias("broken_rule"),
        "row_count"
    )


def _zero_pad_digits(column_name: str, width: int) -> Column:
    digits = F.trim(column_name)
    return F.when(
        digits.rlike(r"\A[0-9]+\z"),
        F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0")),
    )


def repair_area_codes(raw: DataFrame) -> DataFrame:
    """Restore leading zeros, trim spaces and derive missing codes from the other codes, without dropping rows.

    The FIPS code is rebuilt from its state and county parts, falling back to ``fips``. If a series code is
    present it must match, ignoring case and a missing prefix. ``code_status`` is ``sound``, ``repaired``
    or ``unrepairable``; unrepairable rows are left unchanged.
    """
    state_fips = _zero_pad_digits("state_fips", 2)
    fips_from_parts = F.when(
        F.length(state_fips) == 2,
        F.concat(state_fips, _zero_pad_digits("county_fips", 3)),
    )
    fips = F.col("rebuilt")
    expected_series = _build_series_code(fips)
    actual_series = F.upper(F.trim("laus_code"))
    is_consistent = actual_series.isNull() | expected_series.isin(
        actual_series, F.concat(F.lit(SERIES_PREFIX), actual_series)
    )
    status = first_matching_rule(
        {
            "sound": ~F.col("is_damaged"),
            "repaired": expected_series.isNotNull() & is_consistent,
        },
        otherwise="unrepairable",
    )
    repaired_codes = zip(
        CODE_COLUMNS,
        [expected_series, F.substring(fips, 1, 2), F.substr(fips, F.lit(3)), fips],
    )
    is_repaired = F.col("code_status") == "repaired"
    return (
        raw.withColumn("is_damaged", any_of(build_code_rules().values()))
        .withColumn(
            "rebuilt",
            F.when(
                F.col("is_damaged"),
                F.coalesce(fips_from_parts, _zero_pad_digits("fips", 5)),
            ),
        )
        .withColumn("code_status", status)
        .withColumns(
            {
                name: F.when(is_repaired, code).otherwise(F.col(name))
                for name, code in repaired_codes
            }
        )
        .drop("is_damaged", "rebuilt")
    )
