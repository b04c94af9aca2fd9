"""Writers for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laborlake import storage


def replace_table(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    folder: str | None = None,
) -> DataFrame:
    """Create or replace a table and return it in the input's column order.

    Data is written to ``folder`` if given, otherwise to a catalog-managed location. With Spark's built-in
    catalog the replacement is not atomic: rerun the job after a failure.
    """
    spark = rows.sparkSession
    writer = rows.write.option("partitionOverwriteMode", "static")
    if folder:
        writer = writer.option("path", storage.qualify_path(spark, folder))
    writer.saveAsTable(
        name, format="parquet", mode="overwrite", partitionBy=list(partition_by) or None
    )
    return spark.table(name).select(*rows.columns)


def materialize_table(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str] = (),
    folder: str | None = None,
) -> DataFrame:
    """Create or replace ``target`` as a full copy of the table ``source``, without a shuffle."""
    return replace_table(spark.table(source), target, partition_by, folder)
