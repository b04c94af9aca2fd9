"""Validate population sheets against their stated totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.operators.population import (
    STANDARD_POPULATION_LAYOUT,
    PopulationLayout,
    head_count,
)
from laborlake.operators.sheets import cell


def check_population_totals(
    sheet: DataFrame, layout: PopulationLayout = STANDARD_POPULATION_LAYOUT
) -> DataFrame:
    """Compare the stated total with the sum of the area rows for each sheet and count column.

    To help explain differences, ``repeated_rows`` counts duplicate area rows and ``missing_counts``
    counts area rows with no parsable value in the column.
    """
    rows = sheet.withColumn("area", F.when(layout.is_area_row(), cell(1)))
    count = head_count(F.col("text"))
    area_population = F.when(F.isnotnull("area"), count)
    column_totals = (
        rows.select(
            "source_file",
            "row_no",
            "area",
            F.posexplode("cells").alias("index", "text"),
        )
        .filter("index > 0")
        .groupBy("source_file", "index")
        .agg(
            F.max(F.when(F.col("row_no") == layout.heading_rows, count)).alias(
                "stated_total"
            ),
            F.when(F.count(area_population) > 0, F.try_sum(area_population))
            .otherwise(0)
            .alias("summed_total"),
            F.count(area_population).alias("counts"),
        )
    )
    area_counts = rows.groupBy("source_file").agg(
        F.count("area").alias("area_rows"), F.count_distinct("area").alias("areas")
    )
    return column_totals.join(area_counts, "source_file").select(
        "source_file",
        (F.col("index") + 1).alias("column_no"),
        "stated_total",
        "summed_total",
        (F.col("summed_total") - F.col("stated_total")).alias("difference"),
        "area_rows",
        (F.col("area_rows") - F.col("areas")).alias("repeated_rows"),
        (F.col("area_rows") - F.col("counts")).alias("missing_counts"),
    )
