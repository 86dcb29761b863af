"""Size checks that operators use to choose between a standard plan and one that handles skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

BROADCAST_BYTES = "spark.grantwatch.broadcastBytes"
HOT_KEY_ROWS = "spark.grantwatch.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES: 64 * 2**20, HOT_KEY_ROWS: 500_000}
_FIELD_OVERHEAD_BYTES = 16
# Conservative ratio of in-memory size to on-disk size for a manually maintained lookup table.
_LOOKUP_EXPANSION = 256


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's ``BROADCAST_BYTES`` or ``HOT_KEY_ROWS`` limit, or its default if unset."""
    return int(spark.conf.get(config_key, str(_DEFAULTS[config_key])))


def largest_source_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the largest source table of ``df``. An unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_one_task(*dfs: DataFrame) -> bool:
    """Return whether every source is within Spark's auto-broadcast threshold, and so too small for skew to matter."""
    threshold = (
        dfs[0]
        .sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return all(largest_source_bytes(df) <= threshold for df in dfs)


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an in-memory size is within the broadcast limit."""
    return size_bytes <= limit(spark, BROADCAST_BYTES)


def estimate_size_in_memory(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    return F.sum(
        octet_length(struct("*").cast("string"))
        + _FIELD_OVERHEAD_BYTES * len(df.columns)
    )


def is_broadcastable_table(table: DataFrame) -> bool:
    """Return whether a table's rows fit the broadcast limit. Skips the scan if its files already exceed the limit."""
    spark = table.sparkSession
    if not can_broadcast(spark, largest_source_bytes(table)):
        return False
    return can_broadcast(
        spark, table.agg(estimate_size_in_memory(table)).first()[0] or 0
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the file size or measured size allows it. For lookups that do not grow with the fleet."""
    is_tiny = can_broadcast(
        lookup.sparkSession, largest_source_bytes(lookup) * _LOOKUP_EXPANSION
    )
    return broadcast(lookup) if is_tiny or is_broadcastable_table(lookup) else lookup


def has_hot_key(df: DataFrame, *keys: str) -> bool:
    """Return whether any key has too many rows for one task. Only the key columns are read."""
    (max_count,) = df.groupBy(*keys).count().agg(F.max("count")).first()
    return (max_count or 0) > limit(df.sparkSession, HOT_KEY_ROWS)
