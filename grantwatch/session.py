"""Spark session setup with recommended settings for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from grantwatch.sources.files import HadoopFileSystem

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would otherwise hide skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Successive audit runs compile the same few hundred stages; the default cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORED_BYTES_PER_PARTITION = 128 * 2**20
_MAX_PARTITIONS = 100_000
_SPLITS_PER_CORE = 8
_OPEN_FILES_PER_TASK = 8


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` extend and override the recommended settings."""
    return (
        SparkSession.builder.appName("grantwatch")
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def configure_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Scale up the initial shuffle partition count for the data in ``path``, unless already set. AQE coalesces any excess."""
    num_partitions = min(
        HadoopFileSystem(spark, path).total_bytes(path) // _STORED_BYTES_PER_PARTITION,
        _MAX_PARTITIONS,
    )
    if num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) and not spark.conf.get(_INITIAL_PARTITIONS_KEY, None):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use smaller input splits and write partitioned tables without a per-task sort.

    Spark plans one split per core before filtering. A capture's rows are stored contiguously, so they would otherwise
    all be processed by just one or two tasks.
    """
    settings = {
        "spark.sql.files.minPartitionNum": str(
            _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK),
    }
    return session_defaults(spark, settings)
