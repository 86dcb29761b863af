"""Row numbers and running aggregates over groups that are too large for one task.

A window processes a whole group in one task, so it is used only for groups known to be small. Otherwise the rows are
split into evenly sized range partitions (``_slice``): a large group spans many tasks, and only one summary row per
partition and group is exchanged between them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from grantwatch.operators.joins import Dimension, join_null_safe, union_all
from grantwatch.operators.sizing import (
    HOT_KEY_ROWS,
    can_broadcast,
    fits_one_task,
    limit,
)
from grantwatch.workspace import materialize, materialize_measured

_SUMMARY_OVERHEAD_BYTES = 96
# Each task processes many groups, so split a group well before it would fill a task on its own.
_WHOLE_GROUPS_PER_TASK = 8


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID (``_slice``) and an ID consecutive within it (``_place``).

    The partition bounds come from a sample, so the result must be materialized before it is read twice.
    """
    sort_keys = {f"_order_{index}": key for index, key in enumerate(order_by)}
    return (
        # Break ties by input partition ID so that even duplicate rows can be split across range partitions.
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .withColumns(sort_keys)
        .sortWithinPartitions(*keys, *sort_keys)
        .drop("_origin", *sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def _add_cumulative_counts(
    spans: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    after: DataFrame | None,
    group_size: str | None,
) -> DataFrame:
    """Add the cumulative sum of ``_rows`` per group, which is the last row number of each span.

    Existing row numbers from ``after`` are unioned in and sorted first in each window partition to avoid a join.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(
        expr("_rows IS NOT NULL"), *order_by
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {output_col: F.sum("_rows").over(running_window)}
    if after is not None:
        spans = union_all(spans, after.selectExpr(*keys, f"{output_col} AS _used"))
        columns[output_col] += zeroifnull(F.max("_used").over(running_window))
    if group_size:
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns[group_size] = F.sum("_rows").over(group_window)
    return spans.withColumns(columns).filter("_rows IS NOT NULL").drop("_rows", "_used")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    after: DataFrame | None = None,
    group_size: str | None = None,
) -> DataFrame:
    """Number the rows of each group consecutively from 1 in a new ``bigint`` column, ``output_col``.

    ``order_by`` takes expressions without a sort direction; they sort ascending with nulls first. If given, ``after``
    must contain ``keys`` and ``output_col``, and each group's numbering continues from its maximum there.
    ``group_size`` names an optional column for the group's row count.
    """
    if keys and fits_one_task(df):
        return _add_cumulative_counts(
            df.withColumn("_rows", lit(1)),
            keys,
            order_by,
            output_col,
            after,
            group_size,
        )

    partitioned, metrics = materialize_measured(
        _slice(df, keys, order_by),
        spans=approx_count_distinct(xxhash64("_slice", *keys)),
        key_bytes=F.max(octet_length(struct("_slice", *keys).cast("string"))),
    )
    spans = partitioned.groupBy("_slice", *keys).agg(
        expr("max(_place) AS _last_place"), expr("count(*) AS _rows")
    )
    cumulative_counts = _add_cumulative_counts(
        spans, keys, [col("_slice")], output_col, after, group_size
    )
    if can_broadcast(
        df.sparkSession,
        metrics["spans"] * ((metrics["key_bytes"] or 0) + _SUMMARY_OVERHEAD_BYTES),
    ):
        cumulative_counts = broadcast(cumulative_counts)
    return (
        join_null_safe(partitioned, cumulative_counts, ["_slice", *keys])
        .withColumn(output_col, expr(f"{output_col} - (_last_place - _place)"))
        .drop("_slice", "_place", "_last_place")
    )


def _get_max_row_numbers(
    after: DataFrame, keys: Sequence[str], row_number_col: str
) -> DataFrame:
    return after.groupBy(*keys).agg(F.max(row_number_col).alias("_used"))


def number_unskewed_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    after: DataFrame | None = None,
) -> DataFrame:
    """Number rows like :func:`number_rows`, for non-null, unskewed keys. Input partitioned by ``keys`` is not shuffled."""
    numbered = df.withColumn(
        output_col,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_by))
        .cast("bigint"),
    )
    if after is None:
        return numbered
    with_offsets = numbered.join(
        _get_max_row_numbers(after, keys, output_col).hint("merge"), list(keys), "left"
    )
    return with_offsets.withColumn(
        output_col, col(output_col) + zeroifnull("_used")
    ).drop("_used")


def number_by_buckets(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column],
    output_col: str,
    after: DataFrame | None = None,
) -> DataFrame:
    """Number wide rows like :func:`number_rows`. Keys must be non-null, and ``order_by`` must preserve ``bucket`` order.

    Row number offsets come from per-bucket counts, which read few columns. The rows are then shuffled once, with no
    intermediate materialization. Only large groups are split, so the offset table has about one row per group.
    Falls back to range partitioning if any bucket is too large for one task.
    """
    if fits_one_task(df):
        return number_rows(df, keys, order_by, output_col, after)
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    bucket_counts, metrics = materialize_measured(
        bucketed.groupBy(*bucket_keys).count(), largest=F.max("count")
    )
    rows_per_task = limit(df.sparkSession, HOT_KEY_ROWS)
    if (metrics["largest"] or 0) > rows_per_task:
        return number_rows(df, keys, order_by, output_col, after)
    cumulative_counts = _add_cumulative_counts(
        bucket_counts.withColumn("_rows", col("count")),
        keys,
        [col("_bucket")],
        output_col,
        None,
        "_group_rows",
    )
    large_groups = cumulative_counts.filter(
        col("_group_rows") > rows_per_task // _WHOLE_GROUPS_PER_TASK
    )
    bucket_offsets = Dimension(
        large_groups.selectExpr(*bucket_keys, f"{output_col} - count AS _start"),
        bucket_keys,
    )
    with_offsets = (
        bucket_offsets.join_to(bucketed, "left")
        .withColumn("_start", zeroifnull("_start"))
        .drop("_bucket")
    )
    if after is None:
        with_offsets = with_offsets.withColumn("_used", lit(0))
    else:
        with_offsets = Dimension(
            _get_max_row_numbers(after, keys, output_col), keys
        ).join_to(with_offsets, "left")
    # Repartition explicitly so that the sort keys are computed after the shuffle and do not add to its size.
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_start").orderBy(*order_by)
    )
    row_number = zeroifnull("_used") + col("_start") + local_row_number
    return (
        with_offsets.repartition(*keys, "_start")
        .withColumn(output_col, row_number)
        .drop("_start", "_used")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the running aggregate of ``value_col`` per group, up to and including the current row.

    ``agg_func`` must give the same result when applied to partial aggregates, as ``sum``, ``min`` and ``max`` do.
    """
    if fits_one_task(df):
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(output_col, agg_func(value_col).over(running_window))

    partitioned = materialize(_slice(df, keys, order_by))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy("_slice", *keys)
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(preceding_window))
        .filter(f"{value_col} IS NOT NULL")
    )
    # Prefix aggregate rows have a null _place, so they sort before the partition's data rows.
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregated = union_all(partitioned, prefix_aggregates).withColumn(
        output_col, agg_func(value_col).over(running_window)
    )
    return aggregated.filter("_place IS NOT NULL").drop("_slice", "_place")


def with_next_time(
    df: DataFrame, other: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the earliest strictly later ``time_col`` in ``other`` for the same keys (a forward as-of join).

    Both sides are unioned and scanned in reverse time order, which avoids a Cartesian product within each group.
    """
    other_times = other.selectExpr(
        *keys, time_col, f"{time_col} AS _other_time"
    ).distinct()
    # On tied timestamps, rows from df sort before rows from other, which excludes exact matches.
    reverse_time_order = [
        expr(f"TIMESTAMP_NTZ '1970-01-01' - {time_col}"),
        col("_other_time"),
    ]
    merged = with_running_aggregate(
        union_all(df, other_times),
        keys,
        reverse_time_order,
        F.min,
        "_other_time",
        output_col,
    )
    return merged.filter("_other_time IS NULL").drop("_other_time")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``output_col``.

    For small ``n``, Spark applies the per-group limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {n}")
