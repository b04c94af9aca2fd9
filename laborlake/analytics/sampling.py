"""Deterministic sampling of complete county histories, stratified by state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.geography import fips_state
from laborlake.scaling.ranking import SLICE_COLUMN, add_group_row_numbers
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import salted_join
from laborlake.session import get_shuffle_partitions
from laborlake.sinks.parquet import write_parquet


def draw_counties(raw: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return one row per county, flagging ``fraction`` of each state's counties (at least one) as ``drawn``.

    Each county is hashed using only its FIPS code and the seed, and the lowest hashes are selected. The
    leading hash bits split even the largest state into range buckets that each fit in one task.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the fraction must lie above 0 and not above 1, not {fraction}"
        )
    prefix_bits = get_shuffle_partitions(raw.sparkSession).bit_length()
    sample_hash = F.xxhash64(F.lit(seed), "fips")
    row_counts = materialize(
        raw.filter(F.isnotnull("fips"))
        .groupBy("fips")
        .agg(F.count("*").alias("row_count"))
    )
    counties = row_counts.withColumns(
        {
            "stratum": fips_state(),
            "ticket": sample_hash,
            SLICE_COLUMN: F.shiftright(sample_hash, 64 - prefix_bits),
        }
    )
    sample_size = F.greatest(F.round(F.col("group_size") * fraction), F.lit(1))
    return add_group_row_numbers(counties, ["stratum"], ["ticket", "fips"]).select(
        "fips",
        "stratum",
        F.col("group_size").alias("stratum_counties"),
        "row_count",
        (F.col("position") <= sample_size).alias("drawn"),
    )


def sample_counties(
    raw: DataFrame, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write the selection table to ``counties`` and all sampled counties' rows to ``rows``; return the selection."""
    counties = write_parquet(draw_counties(raw, fraction, seed), f"{folder}/counties")
    sample = salted_join(
        raw, counties.filter("drawn").select("fips"), ["fips"], "left_semi"
    )
    write_parquet(sample.select(*raw.columns), f"{folder}/rows")
    return counties
