"""Audit activity metrics for dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from grantwatch.functions.text import fold, normalize_columns
from grantwatch.functions.times import day_of
from grantwatch.workspace import materialize

# 2^14 registers give a standard error below one percent.
_HLL_LG_CONFIG_K = 14
_MERGE_GROUPS = 256
_SKETCH_MERGE_EXPRS = (
    "nvl(sum(events), 0) AS events",
    "hll_union_agg(actors) AS actors",
    "hll_union_agg(targets) AS targets",
)


def build_daily_activity_cube(history: DataFrame) -> DataFrame:
    """Build a cube of event, failure and distinct login counts by day, action and class.

    Events are pre-aggregated by the dimensions and login, so only those counts expand across the eight grouping sets.
    """
    dimensions = ["day", "action_name", "class_type_desc"]
    return (
        history.groupBy(
            day_of("event_time").alias("day"),
            *normalize_columns("action_name", "class_type_desc"),
            fold("session_server_principal_name").alias("principal"),
        )
        .agg(expr("count(*) AS events"), expr("count_if(NOT succeeded) AS failures"))
        .cube(*dimensions)
        .agg(
            expr("CAST(grouping_id() AS INT) AS level"),
            expr("sum(events) AS events"),
            expr("sum(failures) AS failures"),
            expr("count(DISTINCT principal) AS principals"),
        )
        .select("level", *dimensions, "events", "failures", "principals")
    )


def detect_activity_spikes(
    history: DataFrame, lookback_days: int = 7, spike_factor: int = 2
) -> DataFrame:
    """Compare each instance's daily event count with the mean and standard deviation of the preceding calendar days.

    Days without events have no row but count as zero, so the deviation comes from exact sums rather than ``stddev``.
    """
    instance_window = Window.partitionBy("instance_id")
    lookback_window = instance_window.orderBy(unix_date("day")).rangeBetween(
        -lookback_days, -1
    )
    event_count = col("events").cast("decimal(18,0)")
    scaled_stddev = (
        f"sqrt({lookback_days} * squares - CAST(total AS DECIMAL(18,0)) * total)"
    )
    return (
        history.groupBy("instance_id", day_of("event_time").alias("day"))
        .agg(expr("count(*) AS events"))
        .withColumns(
            {
                "first_day": F.min("day").over(instance_window),
                "total": coalesce(F.sum("events").over(lookback_window), lit(0)),
                "squares": F.sum(event_count * event_count).over(lookback_window),
            }
        )
        .filter(f"datediff(day, first_day) >= {lookback_days}")
        .selectExpr(
            "instance_id",
            "day",
            "events",
            f"total / {lookback_days} AS baseline",
            f"try_divide({lookback_days} * events - total, {scaled_stddev}) AS z_score",
            f"{lookback_days} * events > {spike_factor} * total AS is_spike",
        )
    )


def _build_hll_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a name column. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(fold(col_name))), _HLL_LG_CONFIG_K
    )


def approx_distinct_actors(events: DataFrame) -> DataFrame:
    """Estimate distinct actor and target logins per day, plus a grand total row where ``day`` is null.

    Sketches are merged in two stages so that no single task receives a sketch from every input partition.
    """
    daily = (
        events.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(day_of("event_time").alias("day"), "merge_group")
        .agg(
            expr("count(*) AS events"),
            _build_hll_sketch("session_server_principal_name").alias("actors"),
            _build_hll_sketch("target_server_principal_name").alias("targets"),
        )
        .groupBy("day")
        .agg(*map(expr, _SKETCH_MERGE_EXPRS))
        .transform(materialize)
    )
    overall = daily.selectExpr("NULL", *_SKETCH_MERGE_EXPRS)
    return daily.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in ("actors", "targets")}
    )
