"""Pre-load checks for landed workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.operators.employment import STANDARD_LAYOUT, EmploymentLayout
from laborlake.operators.workbook_loads import decode_and_validate_workbooks
from laborlake.scaling.reuse import materialize
from laborlake.scaling.skew import salted_join
from laborlake.schemas import FIRST_YEAR, LAST_YEAR
from laborlake.sources.workbooks import (
    decode_first_sheets,
    select_year_files,
    summarize_versions,
)


def validate_workbooks(
    files: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Run load validation on each employment workbook in the year range without writing anything."""
    results = decode_and_validate_workbooks(
        select_year_files(files, first_year, last_year), layout
    ).verdicts()
    return results.select(
        "file_id",
        "source_file",
        "file_year",
        "verdict",
        "data_rows",
        "unreported_cells",
    )


def diff_versions(
    files: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    layout: EmploymentLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Count the data rows kept, removed and added between each superseded version and the current one.

    Rows are compared by cell values regardless of position, so a file that was only re-saved or
    sorted shows no change and needs no reload. An unreadable version is treated as empty. Only paths
    with multiple versions are decoded.
    """
    year_files = select_year_files(files, first_year, last_year)
    reissued = summarize_versions(year_files).filter("versions > 1").drop("versions")
    version_ids = salted_join(
        year_files.select("source_file", "file_id"), reissued, ["source_file"]
    )
    decoded = decode_first_sheets(
        year_files.select("file_id", "content").join(version_ids, "file_id")
    )
    # Group each file's non-data rows under null cells so that empty files still appear in the result.
    cells = F.when(layout.is_data_row(), F.col("cells"))
    version_keys = ["source_file", "file_id", "latest_id"]
    row_counts = materialize(
        decoded.groupBy(*version_keys, cells.alias("cells")).agg(
            F.count(cells).alias("copies")
        )
    )

    is_current = F.col("file_id") == F.col("latest_id")
    current = row_counts.filter(is_current).select(
        "latest_id", "cells", F.col("copies").alias("current_copies")
    )
    unchanged_count = F.sum(F.least("copies", F.coalesce("current_copies", F.lit(0))))
    diff_counts = (
        salted_join(
            row_counts.filter(~is_current), current, ["latest_id", "cells"], "left"
        )
        .groupBy(*version_keys)
        .agg(
            unchanged_count.alias("rows_kept"),
            (F.sum("copies") - unchanged_count).alias("rows_removed"),
        )
    )
    current_totals = current.groupBy("latest_id").agg(
        F.sum("current_copies").alias("current_rows")
    )
    return salted_join(
        diff_counts,
        current_totals,
        ["latest_id"],
        keys_like=row_counts.filter(F.isnull("cells")),
    ).select(
        *version_keys,
        "rows_kept",
        "rows_removed",
        (F.col("current_rows") - F.col("rows_kept")).alias("rows_added")
    )
