"""Detect periods when auditing was disabled on an instance, and the access changes that may have gone unlogged."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode_outer, expr, isnull, lit

from grantwatch.functions.times import WEEKLY, Schedule, interval_literal
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.operators.ordering import with_next_time
from grantwatch.workspace import materialize

_OUTAGE_COLUMNS = ("instance_id", "off_at", "on_at", "switched_off_by")
_CHANGE_COLUMNS = (
    "level",
    "run_id",
    "permission_change",
    "database_name",
    "principal_name",
    "login_name",
    "permission_name",
)


def find_outages(state_changes: DataFrame, schedule: Schedule = WEEKLY) -> DataFrame:
    """Return each outage from ``off_at`` to ``on_at`` in local time, and who started it. ``on_at`` is null if ongoing.

    OFF events that share the same next ON event belong to one outage, so no sequential pass is needed. On equal
    timestamps OFF sorts first, producing a zero-length outage.
    """
    successful = state_changes.filter("succeeded").withColumn(
        "time", schedule.to_local("event_time")
    )
    off_events = successful.filter("new_state = 'OFF'").select(
        "instance_id",
        col("time").alias("off_at"),
        (col("time") - interval_literal(timedelta(microseconds=1))).alias("time"),
        col("session_server_principal_name").alias("switched_off_by"),
    )
    return (
        with_next_time(
            off_events,
            successful.filter("new_state = 'ON'"),
            ["instance_id"],
            "time",
            "on_at",
        )
        .groupBy("instance_id", "on_at")
        .agg(
            expr(
                "min(struct(off_at, switched_off_by IS NULL, switched_off_by)) AS first"
            )
        )
        .select("instance_id", "first.off_at", "on_at", "first.switched_off_by")
    )


def join_overlapping_changes(
    outages: DataFrame,
    server_changes: DataFrame,
    database_changes: DataFrame,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Join each outage to the changes detected by runs whose interval it overlaps. Unmatched outages appear once."""

    def overlaps(run_id: Column) -> Column:
        ends_after_previous_run = isnull("on_at") | (
            col("on_at") > schedule.run_time(run_id - 1)
        )
        return (col("off_at") < schedule.run_time(run_id)) & ends_after_previous_run

    all_changes = union_all(
        server_changes.withColumn("level", lit("server")),
        database_changes.withColumn("level", lit("database")),
    )
    changes = materialize(all_changes.select("instance_id", *_CHANGE_COLUMNS))
    runs = changes.groupBy("instance_id").agg(collect_set("run_id").alias("runs"))
    with_runs = join_dimension(materialize(outages), runs, ["instance_id"], "left")
    outage_runs = with_runs.select(
        *_OUTAGE_COLUMNS, explode_outer(F.filter("runs", overlaps)).alias("run_id")
    )
    matched = join_dimension(changes, outage_runs, ["instance_id", "run_id"])
    return union_all(matched, outage_runs.filter("run_id IS NULL")).select(
        *_OUTAGE_COLUMNS, *_CHANGE_COLUMNS
    )
