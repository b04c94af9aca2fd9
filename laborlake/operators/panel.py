"""Build the dashboard's county-year panel from raw rows. None of these transformations requires a shuffle."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.geography import (
    US_STATES,
    label_county,
    label_state,
    state_name,
)
from laborlake.functions.numbers import downcast_lossless
from laborlake.schemas import PANEL_SCHEMA


def split_county_state(df: DataFrame) -> DataFrame:
    """Add ``county`` and ``state`` from the first and second parts of ``county_state``."""
    label = F.col("county_state")
    return df.withColumns({"county": label_county(label), "state": label_state(label)})


def add_state_name(
    df: DataFrame, state_names: Mapping[str, str] = US_STATES
) -> DataFrame:
    """Add ``state_full``. Rows with an unknown ``state`` are kept with a null name."""
    return df.withColumn("state_full", state_name(F.col("state"), state_names))


def cast_year(df: DataFrame) -> DataFrame:
    """Downcast a numeric ``year`` to a 32-bit integer. Values that cannot be cast losslessly become null."""
    if dict(df.dtypes)["year"] == "int":
        return df
    return df.withColumn("year", downcast_lossless(F.col("year"), "int"))


def project_panel(df: DataFrame, with_laus_code: bool = False) -> DataFrame:
    """Select the panel columns in published order, optionally with ``laus_code`` as the second column."""
    columns = list(PANEL_SCHEMA)
    if with_laus_code:
        columns.insert(1, "laus_code")
    return df.select(*columns)


def enrich_employment(raw: DataFrame, with_laus_code: bool = False) -> DataFrame:
    """Build the panel with one output row per raw row. Supports streaming DataFrames."""
    return project_panel(
        cast_year(add_state_name(split_county_state(raw))), with_laus_code
    )


def filter_panel(
    panel: DataFrame,
    states: Collection[str] | None = None,
    years: Collection[int] | None = None,
    drop_blanks: bool = False,
) -> DataFrame:
    """Apply the dashboard's state and year filters. An empty or omitted filter matches all rows.

    ``drop_blanks`` removes rows with a null year or a null or empty state.
    """
    if states:
        panel = panel.filter(F.col("state").isin(list(states)))
    if years:
        panel = panel.filter(F.col("year").isin(list(years)))
    if drop_blanks:
        panel = panel.filter(F.col("year").isNotNull() & (F.col("state") != ""))
    return panel
