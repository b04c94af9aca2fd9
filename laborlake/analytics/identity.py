"""Entity resolution for counties across FIPS code and name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.numbers import percent
from laborlake.operators.county_years import (
    build_county_series,
    keep_max_row_per_key,
    select_valid_counts,
)
from laborlake.scaling.components import find_component_roots
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import salted_join


def link_recoded_counties(raw: DataFrame) -> DataFrame:
    """Map each FIPS code to its connected component's lowest code (``county_id``) and size (``code_count``).

    Codes are connected, directly or transitively, if they ever shared a label ending in a state
    postal code. Other labels, such as the empty string, do not identify a county.
    """
    code_labels = (
        raw.filter(F.isnotnull("fips")).select("fips", "county_state").distinct()
    )
    label = F.when(
        F.right("county_state", F.lit(4)).rlike(r"\A, [A-Z]{2}\z"),
        F.col("county_state"),
    )
    nodes = materialize(
        code_labels.select(F.col("fips").alias("node"), label.alias("label"))
    )
    labeled_nodes = nodes.dropna()
    labels = labeled_nodes.groupBy("label").agg(
        F.min("node").alias("parent"), F.count("*").alias("codes")
    )
    shared_labels = labels.filter("codes > 1")
    edges = (
        salted_join(labeled_nodes, shared_labels, ["label"])
        .filter("node != parent")
        .select("node", "parent")
        .distinct()
    )

    roots = find_component_roots(edges)
    component_sizes = roots.groupBy("parent").agg(
        (F.count("*") + 1).alias("code_count")
    )
    members = salted_join(roots, component_sizes, ["parent"]).unionByName(
        component_sizes.withColumn("node", F.col("parent"))
    )
    return (
        nodes.select("node")
        .distinct()
        .join(members, "node", "left")
        .select(
            F.col("node").alias("fips"),
            F.coalesce("parent", "node").alias("county_id"),
            F.coalesce("code_count", F.lit(1)).alias("code_count"),
        )
    )


def merge_county_histories(raw: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Merge counts across FIPS codes into one time series per ``county_id``, keeping each year's source ``fips``.

    If multiple codes for a county report the same year, keep the maximum row, as in county-year deduplication.
    """
    key_cols = ["county_id", "year"]
    county_years = (
        build_county_series(select_valid_counts(raw))
        .join(id_mapping, "fips")
        .select(*key_cols, "labor_force", "unemployed", "fips")
    )
    return keep_max_row_per_key(county_years, key_cols).withColumn(
        "rate", percent("unemployed", "labor_force")
    )
