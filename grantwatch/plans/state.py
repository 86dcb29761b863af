"""Audit run state for each instance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from grantwatch.functions.times import WEEKLY, Schedule, timestamp_ntz_literal
from grantwatch.operators.joins import union_all
from grantwatch.plans.events import INITIAL_HIGH_WATER_MARK


def get_run_state(
    instances: DataFrame,
    snapshots: DataFrame,
    history: DataFrame,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Return each instance's previous, latest and next snapshot ids, stored event count and high-water mark."""
    combined = union_all(
        instances.select("instance_id"),
        snapshots.select("instance_id", "id_snap"),
        history.select("instance_id", "event_time"),
    )
    return combined.groupBy("instance_id").agg(
        expr("max(id_snap) AS last_id_snap"),
        expr("max(id_snap) - 1 AS previous_id_snap"),
        expr("nvl(max(id_snap), 0) + 1 AS next_id_snap"),
        expr("nvl(max(id_snap), 0) >= 2 AS comparable"),
        expr("count(event_time) AS stored_events"),
        coalesce(
            schedule.to_utc(F.max("event_time")),
            timestamp_ntz_literal(INITIAL_HIGH_WATER_MARK),
        ).alias("high_water_mark"),
    )
