"""Reports combining labor and population data. The sources share no ID, so the join key is the area name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.analytics.totals import county_totals
from laborlake.functions.geography import (
    LABEL_SEPARATOR,
    label_suffix,
    label_prefix,
    state_code,
    state_name,
    strip_leading_dot,
)
from laborlake.functions.numbers import parse_head_count, percent
from laborlake.functions.rules import first_matching_rule
from laborlake.operators.county_years import (
    build_county_series,
    keep_max_row_per_key,
    select_valid_counts,
)
from laborlake.operators.population import STANDARD_POPULATION_LAYOUT
from laborlake.operators.sheets import cell
from laborlake.scaling.near_names import join_within_two_edits
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import salted_join
from laborlake.schemas import LAST_YEAR


def _parse_area_populations(sheets: DataFrame) -> DataFrame:
    # Footnote rows don't need filtering here because they don't match the area name format.
    data_rows = sheets.filter(F.col("row_no") > STANDARD_POPULATION_LAYOUT.heading_rows)
    return data_rows.select(
        cell(1).alias("area"), parse_head_count(cell(4)).alias("population")
    )


def population_by_label(sheets: DataFrame) -> DataFrame:
    """Return each area's latest population estimate, keyed by the labor data's ``county_state`` label.

    ``.Alder County, Alabama`` becomes ``Alder County, AL``. For duplicate areas, the largest estimate is kept.
    """
    area = F.col("area")
    areas = keep_max_row_per_key(
        _parse_area_populations(sheets).filter(area.startswith(".")), ["area"]
    )
    label = F.concat(
        label_prefix(strip_leading_dot(area)),
        F.lit(LABEL_SEPARATOR),
        state_code(label_suffix(area)),
    )
    return areas.filter(F.col("population") > 0).select(
        label.alias("county_state"), "population"
    )


def employment_to_population(
    raw: DataFrame, sheets: DataFrame, year: int = LAST_YEAR
) -> DataFrame:
    """Compute each county's employment per 100 residents, or null if no area name matches exactly."""
    reported = raw.filter((F.col("year") == year) & (F.col("employed") > 0))
    valid_rows = reported.select("fips", "employed", "county_state").dropna()
    counties = keep_max_row_per_key(valid_rows, ["fips"])
    return salted_join(
        counties,
        population_by_label(sheets),
        ["county_state"],
        "left",
        keys_like=valid_rows,
    ).select(
        "fips",
        "county_state",
        "employed",
        "population",
        percent("employed", "population").alias("employed_per_100"),
    )


def unemployment_by_county_size(
    raw: DataFrame,
    sheets: DataFrame,
    small_below: int = 25_000,
    medium_below: int = 250_000,
) -> DataFrame:
    """Aggregate yearly totals by county size class, matching population on any current or historical label."""
    labels = raw.select("fips", "county_state").dropna()
    matched = salted_join(
        labels.distinct(),
        population_by_label(sheets),
        ["county_state"],
        keys_like=labels,
    )
    county_populations = keep_max_row_per_key(
        matched.select("fips", "population"), ["fips"]
    )
    population = F.col("population")
    size_class = first_matching_rule(
        {
            "unknown": population.isNull(),
            "small": population < small_below,
            "medium": population < medium_below,
        },
        otherwise="large",
    )
    return (
        build_county_series(select_valid_counts(raw))
        .join(county_populations, "fips", "left")
        .groupBy(size_class.alias("size_class"), "year")
        .agg(*county_totals())
    )


def match_population_labels(
    raw: DataFrame, sheets: DataFrame, year: int = LAST_YEAR
) -> DataFrame:
    """Fuzzy-match each label in ``year`` to the closest area name in its state, within an edit distance of two.

    Matching is case-insensitive and ties are broken by ascending area name. An equi-join resolves
    most labels; only the unmatched ones go through the fuzzy join.
    """
    label, area = F.col("county_state"), F.col("area")
    labels = (
        raw.filter(F.col("year") == year)
        .select(label)
        .distinct()
        .select(
            label,
            state_name(label_suffix(label)).alias("state"),
            F.lower(label_prefix(label)).alias("name"),
        )
        .filter(F.isnotnull("state"))
    )
    areas = (
        _parse_area_populations(sheets)
        .withColumn("stem", label_prefix(area))
        .groupBy(
            label_suffix(area).alias("state"),
            F.lower(strip_leading_dot(F.col("stem"))).alias("name"),
        )
        .agg(F.min(area).alias("area"))
    )
    joined = materialize(labels.join(areas, ["state", "name"], "full"))
    label_rows = joined.filter(label.isNotNull())
    unmatched = label_rows.filter(area.isNull()).drop("area")
    fuzzy_matches = join_within_two_edits(
        unmatched, joined.filter(area.isNotNull()).drop("county_state"), "state", "name"
    )
    candidates = label_rows.select(
        label, F.when(area.isNotNull(), 0).alias("distance"), area
    ).unionByName(fuzzy_matches)
    best_match = F.min(F.when(area.isNotNull(), F.struct("distance", area)))
    return candidates.groupBy(label).agg(
        best_match["area"].alias("area"), best_match["distance"].alias("distance")
    )
