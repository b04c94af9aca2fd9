"""Small-file compaction for Parquet datasets."""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.scaling.reuse import cached, create_literal_df
from laborlake.schemas import LOAD_YEAR_COLUMN, RAW_SCHEMA, to_ddl
from laborlake.sources.parquet import (
    detect_schema,
    read_listed_files,
    read_yearly_parquet,
)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_REPORT_SCHEMA = dict.fromkeys(["row_count", "files_before", "files_after"], "bigint")
_VERIFIED_METRICS = ["rows", "checksum", "files"]


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns plus their null flags, since ``hash`` skips nulls. Maps are unhashable, so are cast to strings."""
    columns = [
        F.col(f"`{name}`").cast("string" if "map<" in dtype else dtype)
        for name, dtype in df.dtypes
    ]
    return F.hash(*columns, *map(F.isnull, columns))


def _list_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.groupBy(
        *partition_by, F.col("_metadata.file_path").alias("uri"), "_metadata.file_size"
    ).agg(F.count("*").alias("rows"), F.sum(_row_hash(df)).alias("checksum"))


def _collect_by_partition(
    partition_stats: DataFrame, partition_by: Sequence[str]
) -> dict[tuple, Row]:
    return {
        tuple(row[name] for name in partition_by): row
        for row in partition_stats.collect()
        if row.files
    }


def _collect_partition_stats(
    files: DataFrame, partition_by: Sequence[str]
) -> dict[tuple, Row]:
    """Collect the ``rows``, ``checksum``, ``files`` and ``bytes`` totals for each partition."""
    partition_stats = files.groupBy(*partition_by).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("checksum").cast("decimal(28)")).alias("checksum"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )
    return _collect_by_partition(partition_stats, partition_by)


def summarize_years(spark: SparkSession, zone: str) -> DataFrame:
    """Summarize a raw zone by year, as a ``read_back`` that adds ``distinct_rows`` and the sum of ``labor_force``.

    Only rows whose year matches their partition (null-safe) are counted, so a misplaced row fails the compaction.
    """
    raw_df = read_yearly_parquet(spark, zone, {**RAW_SCHEMA, LOAD_YEAR_COLUMN: "int"})
    matches_partition = F.col("year").eqNullSafe(F.col(LOAD_YEAR_COLUMN))
    occurrences = F.col("count")
    distinct_rows = (
        raw_df.filter(matches_partition)
        .groupBy(*RAW_SCHEMA)
        .count()
        .withColumn(LOAD_YEAR_COLUMN, F.col("year"))
    )
    year_stats = distinct_rows.groupBy("year").agg(
        F.sum(occurrences).alias("rows"),
        F.sum(_row_hash(raw_df) * occurrences).alias("checksum"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.col("labor_force") * occurrences).alias("labor_force"),
    )
    file_counts = Counter(
        uri.split("/")[-2].partition("=")[2] for uri in raw_df.inputFiles()
    )
    file_counts_df = create_literal_df(
        spark,
        list(file_counts.items()),
        {LOAD_YEAR_COLUMN: "string", "files": "bigint"},
    )
    return year_stats.join(
        file_counts_df.withColumn(
            LOAD_YEAR_COLUMN, F.col(LOAD_YEAR_COLUMN).try_cast("int")
        ),
        matches_partition,
    ).drop("year")


def _repartition_by_target_file(
    df: DataFrame, partition_by: Sequence[str], file_counts: dict[tuple, int]
) -> DataFrame:
    """Assign each partition its own range of tasks, and distribute its rows across them by ``_place`` (0 to 1)."""
    task_ranges, task_count = [], 0
    for partition, file_count in file_counts.items():
        task_ranges.append((*partition, task_count, file_count))
        task_count += file_count
    if partition_by:
        key_schema = {f"_{name}": dict(df.dtypes)[name] for name in partition_by}
        task_ranges_df = create_literal_df(
            df.sparkSession,
            task_ranges,
            {**key_schema, "_first_task": "int", "_files": "int"},
        )
        with_ranges = df.join(
            task_ranges_df,
            [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in partition_by],
        )
    else:
        with_ranges = df.withColumns(
            {"_first_task": F.lit(0), "_files": F.lit(task_count)}
        )
    task_id = F.col("_first_task") + (F.col("_place") * F.col("_files")).cast("int")
    assigned = with_ranges.select(df["*"], task_id.alias("_task")).drop("_place")
    return assigned.repartitionById(max(task_count, 1), "_task").drop("_task")


def _bin_pack_files(
    file_stats: DataFrame, partition_by: Sequence[str], file_counts: dict[tuple, int]
) -> DataFrame:
    """Bin-pack source files so that each task gets about one target file's worth from a single partition."""
    partition_window = Window.partitionBy(*partition_by)
    file_size = F.col("file_size")
    relative_offset = (
        F.sum(file_size).over(partition_window.orderBy("uri")) - file_size / 2
    ) / F.sum(file_size).over(partition_window)
    return _repartition_by_target_file(
        file_stats.select(*partition_by, "uri", relative_offset.alias("_place")),
        partition_by,
        file_counts,
    )


def compact_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str] = (),
    file_bytes: int = TARGET_FILE_BYTES,
    files: int | None = None,
    read_back: Callable[[SparkSession, str], DataFrame] | None = None,
) -> DataFrame:
    """Copy a dataset into files of about ``file_bytes``, merging the schemas of its files.

    Each task combines several small files from one partition, so no rows are shuffled unless ``files`` requests an
    exact file count per partition. The source is not modified. Fails if the row counts or checksums (sums of row
    hashes) differ between source and target. Returns ``row_count``, ``files_before`` and ``files_after``
    per partition.

    Callers that also summarize the target can save a scan by passing a ``read_back``, such as :func:`summarize_years`.
    It must return each partition's ``rows``, ``checksum`` and ``files``; any other columns are added to the report.
    """
    outer_uri, inner_uri = sorted(
        f"{storage.to_uri(spark, path)}/" for path in (source, target)
    )
    if inner_uri.startswith(outer_uri):
        raise ValueError(
            "the source and the target of a compaction must be separate folders"
        )
    schema = detect_schema(spark, source)
    source_df = spark.read.schema(to_ddl(schema)).parquet(source)
    with cached(_list_files(source_df, partition_by)) as file_stats:
        source_stats = _collect_partition_stats(file_stats, partition_by)
        file_counts = {
            key: files or math.ceil(stats.bytes / file_bytes)
            for key, stats in source_stats.items()
        }
        if files:
            normalized_hash = (
                F.hash("_metadata.file_size", "_metadata.row_index") / 2**32 + 0.5
            )
            compacted = _repartition_by_target_file(
                source_df.withColumn("_place", normalized_hash),
                partition_by,
                file_counts,
            )
        else:
            compacted = read_listed_files(
                _bin_pack_files(file_stats, partition_by, file_counts), source_df.schema
            )
        compacted.write.option("partitionOverwriteMode", "static").parquet(
            target, "overwrite", list(partition_by)
        )

    if read_back:
        summary = read_back(spark, target)
        target_stats, extra_schema = _collect_by_partition(summary, partition_by), dict(
            summary.drop(*partition_by, *_VERIFIED_METRICS).dtypes
        )
    else:
        target_df = spark.read.schema(to_ddl(schema)).parquet(target)
        target_stats, extra_schema = (
            _collect_partition_stats(
                _list_files(target_df, partition_by), partition_by
            ),
            {},
        )
    control_totals = [
        {key: (stats.rows, stats.checksum) for key, stats in side.items()}
        for side in (source_stats, target_stats)
    ]
    if control_totals[0] != control_totals[1]:
        raise RuntimeError(f"{target} does not hold the same rows as {source}")
    report = [
        (
            *key,
            stats.rows,
            source_stats[key].files,
            stats.files,
            *(stats[name] for name in extra_schema),
        )
        for key, stats in target_stats.items()
    ]
    return create_literal_df(
        spark,
        report,
        {
            **{name: schema[name] for name in partition_by},
            **_REPORT_SCHEMA,
            **extra_schema,
        },
    )
