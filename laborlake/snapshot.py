"""Read and restore snapshots: folders of Parquet tables that archive all job inputs.

Queries take a session and a snapshot folder. If a job reads files rather than a table,
its query first restores the archived rows, unchanged, to a scratch folder and runs the job there.
"""

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import schemas, storage
from laborlake.functions.file_names import encode_storage_path
from laborlake.scaling.reuse import materialize_lookup
from laborlake.session import limit_arrow_batch_size, get_shuffle_partitions
from laborlake.sinks.parquet import replace_all_years
from laborlake.sources.task_files import open_file_system
from laborlake.sources.workbooks import get_latest_versions
from laborlake.storage import Lake

TABLE_SCHEMAS = {
    "raw_employment": schemas.RAW_SCHEMA,
    "legacy_employment": schemas.LEGACY_SCHEMA,
    "employment_revisions": schemas.REVISIONS_SCHEMA,
    "workbook_files": schemas.WORKBOOK_FILES_SCHEMA,
    "employment_sheets": schemas.SHEET_SCHEMA,
    "population_sheets": schemas.SHEET_SCHEMA,
    "employment_csv_lines": schemas.CSV_LINES_SCHEMA,
}

_MIN_FRAGMENTS = 3
_EXPORT_CHUNK_LINES = 100_000


def table_path(snapshot: str, name: str) -> str:
    """Return the path of a snapshot table listed in ``TABLE_SCHEMAS``."""
    return f"{snapshot}/{name}.parquet"


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a snapshot table with the schema declared in ``TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(snapshot, name)
    )


def read_raw(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the archived raw zone."""
    return read_table(spark, snapshot, "raw_employment")


def read_all_workbooks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read all archived versions of the landed files, repartitioned because decoding costs far more than a shuffle."""
    return read_table(spark, snapshot, "workbook_files").repartition(
        get_shuffle_partitions(spark), "file_id"
    )


def read_current_workbooks(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the latest archived version of each landed file, ready for decoding."""
    return get_latest_versions(read_all_workbooks(spark, snapshot))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch folder."""
    return Lake(storage.scratch_folder(spark, "lake"))


def new_table_name(spark: SparkSession, name: str) -> str:
    """Create a database in a scratch folder and return the qualified name for a table in it."""
    folder = storage.scratch_folder(spark, "warehouse")
    database = posixpath.basename(folder).replace("-", "_")
    location = (
        storage.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return f"{database}.{name}"


def restore_lake(spark: SparkSession, snapshot: str) -> Lake:
    """Create a scratch lake and load the archived raw rows into its raw zone."""
    lake = create_scratch_lake(spark)
    replace_all_years(read_raw(spark, snapshot), lake.raw)
    return lake


def restore_fragmented_zone(spark: SparkSession, snapshot: str, zone: str) -> None:
    """Write a raw zone with several files per year partition, simulating many small loads."""
    num_partitions = get_shuffle_partitions(spark)
    fragment = F.col("_metadata.row_index") % max(_MIN_FRAGMENTS, num_partitions // 4)
    # Assign a year's fragments to consecutive tasks, so that each is written to a separate file.
    task_id = F.pmod(F.hash("year") + fragment, F.lit(num_partitions)).cast("int")
    fragmented = (
        read_raw(spark, snapshot)
        .withColumn("task", task_id)
        .repartitionById(num_partitions, "task")
        .drop("task")
    )
    replace_all_years(fragmented, zone, rearrange=False)


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = open_file_system(folder_uri)

    def write_file(path: str, content: bytes) -> None:
        file_system.create_dir(posixpath.dirname(f"{folder}/{path}"))
        with file_system.open_output_stream(
            f"{folder}/{path}", compression=None
        ) as stream:
            stream.write(content)

    for batch in batches:
        for source_file, content in zip(
            batch["source_file"].to_pylist(), batch["content"]
        ):
            try:
                write_file(encode_storage_path(source_file), content.as_py())
            except OSError:
                write_file(
                    encode_storage_path(source_file, is_taken=True), content.as_py()
                )
        yield batch.select(["source_file"])


def land_files(files: DataFrame, folder: str) -> None:
    """Write archived files, one version per path, to a folder under their original names. Writes run on the executors."""
    spark = files.sparkSession
    limit_arrow_batch_size(spark)
    write_batches = partial(_write_files, storage.to_uri(spark, folder))
    written = files.select("source_file", "content").mapInArrow(
        write_batches, "source_file string"
    )
    written.write.save(format="noop", mode="append")
    storage.touch(spark, f"{folder}/_SUCCESS")


def restore_landing_folder(spark: SparkSession, snapshot: str, folder: str) -> None:
    """Populate a landing folder with the latest version of each archived file."""
    land_files(read_current_workbooks(spark, snapshot), folder)


def restore_csv_exports(spark: SparkSession, snapshot: str) -> str:
    """Write the archived CSV lines verbatim, under their original headers, to a scratch folder and return its path.

    Small exports with the same header share a file, and very large exports are split across several.
    """
    folder = storage.scratch_folder(spark, "exports")
    num_partitions = get_shuffle_partitions(spark)
    archived = read_table(spark, snapshot, "employment_csv_lines")
    headers = materialize_lookup(
        archived.filter("line_no = 1").select(
            "source_file", F.col("line_text").alias("header")
        )
    )
    chunk_hash = F.hash("source_file", F.floor(F.col("line_no") / _EXPORT_CHUNK_LINES))
    assigned = archived.join(headers, "source_file", "left").fillna({"header": ""})
    assigned = assigned.withColumns(
        {
            "task": F.pmod(chunk_hash, F.lit(num_partitions)),
            "variant": F.xxhash64("header"),
        }
    )
    header_lines = assigned.select(
        "task", "variant", F.col("header").alias("line_text")
    ).distinct()
    lines = (
        assigned.filter("line_no > 1")
        .drop("header")
        .unionByName(header_lines, allowMissingColumns=True)
    )
    sorted_lines = lines.repartitionById(num_partitions, "task").sortWithinPartitions(
        "variant", "source_file", "line_no"
    )
    writer = (
        sorted_lines.select("variant", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("variant")
    )
    # Use CRLF as the separator so that a line that itself ends in CR is read back intact.
    writer.text(folder, lineSep="\r\n")
    return folder


def replay_table(
    spark: SparkSession, snapshot: str, name: str, folder: str, deliveries: int
) -> Iterator[str]:
    """Replay a table into an inbox under ``folder``, randomly split into ``deliveries`` batches.

    Yields the inbox path after each batch. Every row is delivered exactly once.
    """
    inbox = f"{folder}/inbox"
    storage.touch(spark, f"{inbox}/_READY")
    df = read_table(spark, snapshot, name).withColumn(
        "delivery", F.floor(F.rand(0) * deliveries)
    )
    df.write.parquet(f"{folder}/waiting", partitionBy="delivery")
    for batch_id in range(deliveries):
        staged_path = f"{folder}/waiting/delivery={batch_id}"
        if storage.exists(spark, staged_path):
            storage.move(spark, staged_path, f"{inbox}/delivery-{batch_id}")
        yield inbox
