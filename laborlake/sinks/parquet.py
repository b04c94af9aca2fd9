"""Parquet writers: full overwrite, overwrite by year partition, and row replacement by key."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.scaling.reuse import materialize_lookup
from laborlake.schemas import LOAD_YEAR_COLUMN, Schema, to_ddl
from laborlake.sources.task_files import move_files

# Dataset readers ignore files and folders whose names start with an underscore.
REPLACED_COLUMN = "_replaced"
_JOURNAL_DIR = "_rewrites"
_NULL_YEAR_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File paths are hashed into this many buckets, so that a scan can prune unaffected files without a list of paths.
_FILE_HASH_BUCKETS = 4_096


def _overwrite(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options
) -> None:
    writer = df.write.options(partitionOverwriteMode=mode, **options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire dataset and return a DataFrame that reads it back."""
    _overwrite(df, path, partition_by, "static")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to a log and read back the new rows. Each append gets its own folder to isolate failed writes."""
    return write_parquet(df, f"{path}/entry=e{uuid.uuid4().hex}")


def _with_load_year(df: DataFrame) -> DataFrame:
    return (
        df
        if LOAD_YEAR_COLUMN in df.columns
        else df.withColumn(LOAD_YEAR_COLUMN, F.col("year"))
    )


def _cluster_by_year(df: DataFrame) -> DataFrame:
    """Add ``load_year`` if missing and rebalance by it, so that a small year yields one file and a large one is split."""
    return _with_load_year(df).hint("rebalance", LOAD_YEAR_COLUMN)


def cluster_by_year_if_needed(df: DataFrame) -> DataFrame:
    """Rebalance stored rows by year so that a partitioned write produces few files.

    Scans the year column first, and skips the shuffle if each task already reads about one year.
    """
    task_years = df.select(F.spark_partition_id().alias("task"), "year").distinct()
    is_clustered = task_years.agg(F.count("*") <= 2 * F.count_distinct("task")).first()[
        0
    ]
    return df if is_clustered else df.hint("rebalance", "year")


def _year_partition_path(path: str, year: int | str) -> str:
    return f"{path}/{LOAD_YEAR_COLUMN}={year}"


def _truncate_year_partitions(
    template_df: DataFrame, path: str, years: Collection[int]
) -> None:
    """Overwrite existing partitions for ``years`` with an empty file, since dynamic overwrite skips years without rows."""
    for year in years:
        if storage.exists(template_df.sparkSession, _year_partition_path(path, year)):
            write_parquet(
                template_df.drop(LOAD_YEAR_COLUMN).limit(0),
                _year_partition_path(path, year),
            )


def replace_all_years(df: DataFrame, path: str, rearrange: bool = True) -> None:
    """Overwrite an entire dataset with ``df``, partitioned by year.

    If ``rearrange`` is False there is no shuffle, and each task writes a file for each year it holds.
    """
    _overwrite(
        _cluster_by_year(df) if rearrange else _with_load_year(df),
        path,
        [LOAD_YEAR_COLUMN],
        "static",
    )
    if not any(
        name.startswith(LOAD_YEAR_COLUMN)
        for name in storage.children(df.sparkSession, path)
    ):
        # An empty dataset still needs one file so that readers can infer its schema.
        write_parquet(
            df.drop(LOAD_YEAR_COLUMN).limit(0),
            _year_partition_path(path, _NULL_YEAR_PARTITION),
        )


def write_yearly_parquet(
    df: DataFrame, path: str, emptied_years: Collection[int] = ()
) -> None:
    """Overwrite the year partitions present in ``df``, leaving all others untouched.

    Rows are partitioned by ``load_year`` if that column exists, otherwise by ``year``.
    Partitions in ``emptied_years`` are truncated. If ``df`` reads from ``path``, use :func:`replace_rows_by_key`.
    """
    recover_pending_rewrites(df.sparkSession, path)
    _truncate_year_partitions(df, path, emptied_years)
    _overwrite(_cluster_by_year(df), path, [LOAD_YEAR_COLUMN], "dynamic")


def _plan_file_moves(files: DataFrame, source: str, target: str) -> DataFrame:
    """Map each ``_file`` URI to its dataset-relative path under the ``source`` and ``target`` prefixes."""
    encoded_path = F.regexp_extract(
        "_file", f"/(({LOAD_YEAR_COLUMN}=[^/]*/)?[^/]*)$", 1
    )
    relative_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return files.select(
        F.concat(F.lit(source), relative_path).alias("source"),
        F.concat(F.lit(target), relative_path).alias("target"),
    )


def replace_rows_by_key(
    path: str,
    schema: Schema,
    keys: DataFrame,
    new_rows: DataFrame,
    years: Collection[int] | None = None,
) -> None:
    """Delete the rows matching ``keys`` and insert ``new_rows`` in their place. The operation is idempotent.

    The dataset has the columns of ``schema``, and is partitioned by ``load_year`` if that is among them. If the keys
    can occur only in certain ``years``, other partitions are pruned. Only files that contain a matching key are
    rewritten, once each and without shuffling their rows as long as the keys are small enough to broadcast.

    New files are first staged in a journal inside the dataset, so an interruption loses no data: the next call, or
    :func:`recover_pending_rewrites`, completes the commit. The old files are kept in the ``REPLACED_COLUMN`` folder.
    """
    spark = new_rows.sparkSession
    partition_by = [LOAD_YEAR_COLUMN] if LOAD_YEAR_COLUMN in schema else []
    new_rows = _cluster_by_year(new_rows) if partition_by else new_rows
    if not storage.exists(spark, path):
        _overwrite(new_rows, path, partition_by, "static")
        return
    recover_pending_rewrites(spark, path)
    existing_rows = (
        spark.read.schema(to_ddl(schema))
        .parquet(path)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    if years is not None:
        existing_rows = existing_rows.filter(F.col(LOAD_YEAR_COLUMN).isin(list(years)))
    with storage.temporary_folder(spark, f"{path}/{_JOURNAL_DIR}") as entry_dir:
        keys = materialize_lookup(keys, f"{entry_dir}/keys")
        old_files = materialize_lookup(
            existing_rows.join(keys, keys.columns, "left_semi")
            .select("_file")
            .distinct(),
            f"{entry_dir}/old",
        )
        file_bucket = F.pmod(F.hash("_file"), F.lit(_FILE_HASH_BUCKETS))
        if buckets := [
            bucket for (bucket,) in old_files.select(file_bucket).distinct().collect()
        ]:
            old_file_rows = (
                existing_rows.filter(file_bucket.isin(buckets))
                .join(old_files, "_file", "left_semi")
                .drop("_file")
            )
            new_rows = old_file_rows.join(keys, keys.columns, "left_anti").unionByName(
                new_rows, allowMissingColumns=True
            )
        ordered_columns = [name for name in schema if name in new_rows.columns]
        _overwrite(
            new_rows.select(ordered_columns),
            f"{entry_dir}/rows",
            partition_by,
            "static",
        )
        storage.touch(spark, f"{entry_dir}/ready")
        _commit_rewrite(spark, path, entry_dir.rpartition("/")[2])


def _commit_rewrite(spark: SparkSession, path: str, name: str) -> None:
    entry_dir = f"{_JOURNAL_DIR}/{name}"
    old_files = spark.read.schema("_file string").parquet(f"{path}/{entry_dir}/old")
    # A missing staged file has already been moved.
    staged = (
        spark.read.schema("_file string")
        .option("ignoreMissingFiles", True)
        .parquet(f"{path}/{entry_dir}/rows")
    )
    new_files = staged.select(F.col("_metadata.file_path").alias("_file")).distinct()
    move_files(
        _plan_file_moves(old_files, "", f"{REPLACED_COLUMN}/{name}/").union(
            _plan_file_moves(new_files, f"{entry_dir}/rows/", "")
        ),
        path,
    )
    storage.touch(spark, f"{path}/{entry_dir}/done")


def recover_pending_rewrites(spark: SparkSession, path: str) -> None:
    """Commit any :func:`replace_rows_by_key` rewrite that was interrupted after its new files were fully staged."""
    for name in storage.children(spark, f"{path}/{_JOURNAL_DIR}"):
        entry_contents = storage.children(spark, f"{path}/{_JOURNAL_DIR}/{name}")
        if "ready" in entry_contents and "done" not in entry_contents:
            _commit_rewrite(spark, path, name)


def collect_distinct_years(df: DataFrame, column: str = "year") -> list[int]:
    """Return the sorted, distinct non-null years: one for each year partition the rows belong to."""
    return sorted(
        row[column] for row in df.select(column).dropna().distinct().collect()
    )
