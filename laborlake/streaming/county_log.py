"""A bucketed log of county-year rows that lets each batch prune its reads to the buckets and years of its keys."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake import storage
from laborlake.schemas import Schema, to_ddl
from laborlake.session import get_shuffle_partitions
from laborlake.sinks.parquet import write_parquet
from laborlake.streaming.feeds import get_batch_path

BUCKET_COLUMN = "bucket"
# ID of the baseline batch of published figures, which precedes all streaming batches.
PUBLISHED_BATCH_ID = -1
# Compaction factor: this many batches are merged into a range, this many ranges into a larger one, and so on.
FAN_IN = 16


def _iter_batch_ranges(end: int) -> Iterator[range]:
    """Yield the fewest stored ranges that cover the streaming batches before ``end``, newest first."""
    length = 1
    while end > 0:
        while end % (length * FAN_IN) == 0:
            length *= FAN_IN
        yield range(end - length, end)
        end -= length


@dataclass(frozen=True)
class CountyLog:
    """A log whose batches are hash-partitioned by county into ``buckets`` directories, each sorted by year.

    Reads prune other buckets and skip the row groups of other years. Batches are also compacted into
    progressively larger ranges, so the number of directories to list grows logarithmically with the batch count.
    """

    folder: str
    schema: Schema
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str, schema: Schema) -> "CountyLog":
        """Open or create the log in ``folder``. The bucket count is fixed at creation, one per shuffle partition."""
        marker_dir = f"{folder}/_buckets"
        if not storage.children(spark, marker_dir):
            storage.touch(spark, f"{marker_dir}/{get_shuffle_partitions(spark)}")
        return cls(folder, schema, int(storage.children(spark, marker_dir)[0]))

    def _bucket(self) -> Column:
        return F.pmod(F.hash("fips"), F.lit(self.buckets))

    def _run_folder(self, batch_range: range) -> str:
        return get_batch_path(self.folder, batch_range[0]) + (
            f"-to-{batch_range[-1]}" if len(batch_range) > 1 else ""
        )

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        bucketed_df = df.withColumn(BUCKET_COLUMN, self._bucket()).repartitionById(
            self.buckets, BUCKET_COLUMN
        )
        return write_parquet(
            bucketed_df.sortWithinPartitions(BUCKET_COLUMN, "year"),
            folder,
            [BUCKET_COLUMN],
        )

    def _read(
        self, spark: SparkSession, batch_id: int, runs: Iterable[range]
    ) -> DataFrame:
        reader = spark.read.schema(
            to_ddl({**self.schema, BUCKET_COLUMN: "int"})
        ).option("basePath", self.folder)
        return reader.parquet(
            get_batch_path(self.folder, batch_id), *map(self._run_folder, runs)
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the next batch, compact any range it completes, and return a scan of the batch.

        A batch replayed after a restart overwrites both outputs.
        """
        written_df = self._write(df, get_batch_path(self.folder, batch_id))
        if len(completed_range := next(_iter_batch_ranges(batch_id + 1), ())) > 1:
            subranges = (
                subrange
                for subrange in _iter_batch_ranges(batch_id)
                if subrange[0] in completed_range
            )
            merged_df = self._read(df.sparkSession, batch_id, subranges)
            self._write(
                merged_df.select(*self.schema), self._run_folder(completed_range)
            )
        return written_df

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether a batch has been fully written."""
        return storage.is_complete(spark, get_batch_path(self.folder, batch_id))

    def near(self, keys_df: DataFrame, before: int = 0) -> DataFrame:
        """Read the published rows and batches prior to ``before``, pruned to the buckets and years of ``keys_df``."""
        buckets, years = keys_df.agg(
            F.collect_set(self._bucket()), F.collect_set("year")
        ).first()
        df = self._read(
            keys_df.sparkSession, PUBLISHED_BATCH_ID, _iter_batch_ranges(before)
        )
        return df.filter(
            F.col(BUCKET_COLUMN).isin(buckets) & F.col("year").isin(years)
        ).select(*self.schema)
