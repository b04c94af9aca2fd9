"""Streaming file sources, checkpoint configuration and micro-batch helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from laborlake import storage
from laborlake.schemas import Schema, to_ddl
from laborlake.session import SHUFFLE_PARTITIONS_KEY, setting
from laborlake.sinks.parquet import write_parquet
from laborlake.sources.parquet import read_stored_table

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class Feed:
    """The input directory and checkpoint location of a streaming job.

    With a trigger ``interval`` such as ``"10 minutes"``, the job keeps running instead of stopping
    after the available data. ``max_batch_bytes`` limits micro-batch size while processing a backlog.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    inbox: str
    checkpoint: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Stream the Parquet files arriving in ``inbox`` and its subdirectories."""
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        # Spark would otherwise ignore a late file whose timestamp is a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(
            self.inbox, recursiveFileLookup=True
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the job."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session config at startup, so the override is only needed until then.
        with setting(
            spark,
            SHUFFLE_PARTITIONS_KEY,
            self.state_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task; partial aggregation combines them
    before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    agg_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return agg_df.filter("is_new").drop("is_new")


@contextmanager
def stored_batch(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a stateful stream's micro-batch as a DataFrame in ``spark`` for the duration of the block.

    This updates state only once, however often the rows are reused, and lets joins use
    adaptive query execution, which is disabled in a stateful stream's own session.
    """
    with storage.temporary_folder(spark) as temp_dir:
        batch.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(batch.schema).parquet(f"{temp_dir}/rows")


def get_batch_path(table_path: str, batch_id: int) -> str:
    """Return the path of the table partition for a batch."""
    return f"{table_path}/{BATCH_COLUMN}={batch_id}"


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Append rows exactly once: a batch replayed after a restart overwrites its own partition."""
    return write_parquet(df, get_batch_path(table_path, batch_id))


def read_batches(
    spark: SparkSession, table_path: str, schema: Schema, before: int | None = None
) -> DataFrame:
    """Read the rows written by :func:`append_batch`, optionally limited to batch IDs less than ``before``."""
    df = read_stored_table(spark, table_path, {**schema, BATCH_COLUMN: "bigint"})
    return (df if before is None else df.filter(F.col(BATCH_COLUMN) < before)).select(
        *schema
    )
