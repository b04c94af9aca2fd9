"""External tables over the lake's Parquet folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laborlake import storage
from laborlake.schemas import to_ddl
from laborlake.sources.parquet import detect_schema


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a folder as an external table, inferring its schema and partitions from the files.

    No data is copied, and dropping the table leaves the files in place. Registering again replaces the
    definition, but raises if the existing table is managed, since dropping it would delete its data.
    """
    schema = detect_schema(spark, path)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(
        name,
        storage.qualify_path(spark, path),
        "parquet",
        StructType.fromDDL(to_ddl(schema)),
    )
    return refresh_external_table(spark, name)


def refresh_external_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh table metadata to pick up files and partitions added since registration."""
    description = spark.sql(
        "DESCRIBE TABLE IDENTIFIER(:name)", {"name": name}
    ).collect()
    if any(row.col_name == "# Partition Information" for row in description):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
