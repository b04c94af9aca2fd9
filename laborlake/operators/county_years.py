"""Filter and deduplicate the raw zone, which contains duplicate and zero-filled rows, for analysis.

The ``select_*`` functions return valid rows with ``fips``, ``year`` and selected measures.
:func:`deduplicate_by_county_year` and :func:`build_county_series` then keep the maximum row per county-year,
comparing measures from left to right, so that a reported row takes precedence over a zero-filled one.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laborlake.scaling.skew import find_hot_keys
from laborlake.schemas import KEY_COLUMNS


def has_key() -> Column:
    """Check that both key columns, ``fips`` and ``year``, are non-null."""
    return F.col("fips").isNotNull() & F.col("year").isNotNull()


def has_valid_counts() -> Column:
    """Check that a row's counts are valid for aggregation."""
    return (F.col("labor_force") > 0) & (F.col("unemployed") >= 0)


def has_valid_rate() -> Column:
    """Check that a row's source rate was reported and is between 0 and 100."""
    return (F.col("labor_force") > 0) & F.col("unemployment_rate").between(0, 100)


def select_valid_counts(raw: DataFrame) -> DataFrame:
    """Select rows with a non-null key and valid ``labor_force`` and ``unemployed`` counts."""
    return raw.filter(has_key() & has_valid_counts()).select(
        *KEY_COLUMNS, "labor_force", "unemployed"
    )


def select_valid_rates(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select rows with a non-null key and a valid ``rate``, including any ``extra_columns``."""
    return raw.filter(has_key() & has_valid_rate()).select(
        *KEY_COLUMNS, F.col("unemployment_rate").alias("rate"), *extra_columns
    )


def select_positive_values(raw: DataFrame, column: str) -> DataFrame:
    """Select rows with a non-null key and a positive value in ``column``."""
    return raw.filter(has_key() & (F.col(column) > 0)).select(*KEY_COLUMNS, column)


def keep_max_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the maximum row per key, comparing non-key columns from left to right with nulls lowest.

    Map-side aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    measures = [name for name in df.columns if name not in keys]
    if len(measures) == 1:
        return df.groupBy(*keys).agg(F.max(*measures).alias(*measures))
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*measures)).alias("greatest"))
        .select(*keys, "greatest.*")
    )


def deduplicate_by_county_year(df: DataFrame) -> DataFrame:
    """Keep the maximum row per county-year."""
    return keep_max_row_per_key(df, KEY_COLUMNS)


def build_county_series(df: DataFrame, least: bool = False) -> DataFrame:
    """Return the rows of :func:`deduplicate_by_county_year`, partitioned by county and sorted by year.

    Downstream per-county windows and aggregations need no further shuffle or sort, which roughly halves
    the work. Only hot counties are pre-aggregated, so that no task receives more than a few thousand
    rows for one county. Set ``least`` to keep each year's minimum row instead.
    """
    measures = [name for name in df.columns if name not in KEY_COLUMNS]
    is_hot = find_hot_keys(df, ["fips"])
    if is_hot is not None:
        selected_row = (F.min if least else F.max)(F.struct(*measures)).alias("chosen")
        preaggregated_df = (
            df.filter(is_hot)
            .groupBy(*KEY_COLUMNS)
            .agg(selected_row)
            .select(*KEY_COLUMNS, "chosen.*")
        )
        df = df.filter(~is_hot).unionByName(preaggregated_df)
    dedup_window = county_window().orderBy(
        "year", *map(F.asc if least else F.desc, measures)
    )
    is_duplicate = F.lag("year").over(dedup_window).eqNullSafe(F.col("year"))
    return (
        df.withColumn("_repeat", is_duplicate).filter(~F.col("_repeat")).drop("_repeat")
    )


def county_window() -> WindowSpec:
    """Return a window partitioned by county. Use only on data deduplicated by county-year."""
    return Window.partitionBy("fips")


def ordered_county_window() -> WindowSpec:
    """Return a county window ordered by year. Use only on data deduplicated by county-year."""
    return county_window().orderBy("year")


def previous_year_value(column: str, partition_column: str = "fips") -> Column:
    """Return the value from exactly one year earlier in the same partition, or null if that year is missing."""
    window = Window.partitionBy(partition_column).orderBy("year")
    is_consecutive = F.col("year").cast("bigint") - F.lag("year").over(window) == 1
    return F.when(is_consecutive, F.lag(column).over(window))


def pivot_years(rates: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Pivot a year range to one row per county, with each year's maximum ``rate`` in a column such as ``rate_2005``."""
    rate_columns = (
        F.expr(f"max(if(year = {year}, rate, NULL)) AS rate_{year}")
        for year in range(first_year, last_year + 1)
    )
    return (
        rates.filter(F.col("year").between(first_year, last_year))
        .groupBy("fips")
        .agg(*rate_columns)
    )


def pivot_valid_rates(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Pivot valid rates to wide format. Years without a valid rate are null."""
    return pivot_years(select_valid_rates(raw), first_year, last_year)


def get_complete_histories(
    raw: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return a ``rates`` array for each county with a valid rate in every year of the range."""
    wide_df = pivot_valid_rates(raw, first_year, last_year).dropna()
    return wide_df.select("fips", F.array(*wide_df.columns[1:]).alias("rates"))
