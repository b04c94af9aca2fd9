"""Diagnose rows that reach the dashboard without a state, and impute the missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.geography import (
    LABEL_SEPARATOR,
    US_STATES,
    label_postal_code,
    label_state,
    state_name,
)
from laborlake.functions.rules import first_matching_rule
from laborlake.scaling.reuse import join_summary


def explain_blank_states(raw: DataFrame) -> DataFrame:
    """Return each label that does not resolve to a state name, with its ``reason``, row count and year range."""
    label = F.col("county_state")
    part_count = F.size(F.split(label, LABEL_SEPARATOR))
    reason = first_matching_rule(
        {
            "no_label": label.isNull() | (label == ""),
            "no_separator": part_count == 1,
            "extra_pieces": part_count > 2,
            "empty_state": label_state(label) == "",
        },
        otherwise="unknown_code",
    )
    unresolved_rows = raw.filter(
        ~label_state(label).isin(list(US_STATES)).eqNullSafe(True)
    )
    return unresolved_rows.groupBy(label).agg(
        reason.alias("reason"),
        F.count("*").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def repair_blank_states(raw: DataFrame) -> DataFrame:
    """Derive each row's ``state`` from its label, or impute it from rows with the same state FIPS code.

    Imputation uses the most frequent postal code, breaking ties alphabetically. ``state_source``
    records where the state came from: ``label``, ``code`` or ``none``.
    """
    postal_code = F.when(F.col("piece").isin(list(US_STATES)), F.col("piece"))
    rows = raw.withColumn("piece", label_postal_code(F.col("county_state"))).withColumn(
        "own_code", postal_code
    )
    code_counts = rows.groupBy("state_fips", "own_code").count().dropna()
    most_frequent_codes = code_counts.groupBy("state_fips").agg(
        F.min_by("own_code", F.struct(-F.col("count"), "own_code")).alias("usual_code")
    )
    state_source = first_matching_rule(
        {"label": F.isnotnull("own_code"), "code": F.isnotnull("usual_code")},
        otherwise="none",
    )
    state = F.coalesce("own_code", "usual_code")
    return join_summary(
        rows, most_frequent_codes, raw.select("state_fips"), "left"
    ).select(
        "year",
        "fips",
        "state_fips",
        "county_state",
        state.alias("state"),
        state_name(state).alias("state_full"),
        state_source.alias("state_source"),
    )
