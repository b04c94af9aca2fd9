"""Spark session defaults and configuration helpers. Every job also runs in a caller-provided session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ARROW_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ARROW_BATCH_BYTES = 4 * 1024 * 1024

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Streaming state retains every revision or key indefinitely, which would not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A dataset has a few dozen year partitions. Listing them on the driver is faster than starting a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, spark-submit decides where it runs."""
    conf = (
        SparkConf()
        .setAppName("laborlake")
        .setAll(list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for explicit repartitioning: the shuffle setting or default parallelism, if higher."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has already set a limit.

    With Spark's default, batches of text or file content use hundreds of MB of off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_LIMIT_KEY, ARROW_BATCH_BYTES)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _cap_size_setting(
    spark: SparkSession, name: str, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size :func:`setting`, such as ``128m``, at ``max_bytes``."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return setting(
        spark, name, min(max_bytes, int(number) * 1024 ** "bkmgtp".index(unit or "b"))
    )


@contextmanager
def small_tasks(scan: DataFrame, task_bytes: int) -> Iterator[None]:
    """Temporarily limit the input partitions of ``scan`` to about ``task_bytes``, or one row group if that is larger.

    Shuffles get at least as many partitions as the scan, and are coalesced only up to the same size.
    """
    spark = scan.sparkSession
    with (
        _cap_size_setting(spark, "spark.sql.files.maxPartitionBytes", task_bytes),
        _cap_size_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes
        ),
    ):
        # A DataFrame keeps the splits it was first planned with, so derive a new one to force replanning.
        num_splits = scan.select("*").rdd.getNumPartitions()
        with setting(
            spark,
            SHUFFLE_PARTITIONS_KEY,
            max(num_splits, get_shuffle_partitions(spark)),
        ):
            yield
