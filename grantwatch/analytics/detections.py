"""Detection rules for suspicious activity in the event history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from grantwatch.functions.text import fold
from grantwatch.functions.times import (
    WEEKLY,
    Schedule,
    day_of,
    interval_literal,
    whole_seconds_between,
)
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.ordering import with_running_aggregate, with_next_time
from grantwatch.workspace import materialize

_ONE_DAY = timedelta(days=1)


def detect_self_grants(history: DataFrame) -> DataFrame:
    """Return logins that attempted to grant themselves a permission or a role."""
    principal = fold("session_server_principal_name")
    targets_self = (principal == fold("target_server_principal_name")) & (
        principal != ""
    )
    return (
        history.filter(fold("action_name").isin("grant", "add member") & targets_self)
        .groupBy("instance_id", principal.alias("principal"))
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(succeeded) AS successes"),
            expr("min(event_time) AS first_time"),
            expr("max(event_time) AS last_time"),
        )
    )


def detect_failure_bursts(
    history: DataFrame, window: timedelta = timedelta(minutes=10), min_failures: int = 5
) -> DataFrame:
    """Return logins with at least ``min_failures`` failures on one instance within ``window`` (bounds inclusive).

    Failures are deduplicated by timestamp. Each one increments a running count at its event time and decrements it
    when the window expires. This takes linear time however dense the burst is, whereas a sliding window would
    recount its whole frame for every row.
    """
    login_keys = ["instance_id", "principal"]
    failures = (
        history.filter("NOT succeeded AND session_server_principal_name IS NOT NULL")
        .select(
            "instance_id",
            fold("session_server_principal_name").alias("principal"),
            "event_time",
        )
        .distinct()
        .withColumn("expiry", col("event_time") + interval_literal(window))
    )
    deltas = failures.selectExpr(
        *login_keys, "stack(2, event_time, 1L, expiry, -1L) AS (time, step)"
    )
    return (
        with_running_aggregate(
            deltas, login_keys, [col("time"), -col("step")], F.sum, "step", "recent"
        )
        .filter("step = 1")
        .groupBy(*login_keys)
        .agg(
            expr("max(recent) AS peak_failures"),
            expr("min_by(time, struct(-recent, time)) AS peak_time"),
            expr("count(*) AS total_failures"),
        )
        .filter(f"peak_failures >= {min_failures}")
    )


def detect_impersonated_activity(
    history: DataFrame, context_switches: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Count impersonated events, and how many follow a matching context switch in their session within 24 hours.

    A matching switch occurs earlier on the same day or late enough on the previous day. Each day therefore needs only
    its first switch and the previous day's last, so every event joins to at most one row.
    """
    session_day_keys = ["instance_id", "session_id", "acted_as", "day"]
    daily_coverage = (
        context_switches.select(
            "instance_id",
            "session_id",
            fold("target_server_principal_name").alias("acted_as"),
            schedule.to_local("event_time").alias("time"),
        )
        .withColumn("expiry", col("time") + interval_literal(_ONE_DAY))
        .select(
            "*",
            posexplode(array(day_of("time"), day_of("expiry"))).alias(
                "days_later", "day"
            ),
        )
        .groupBy(*session_day_keys)
        .agg(
            expr("min(time) FILTER (WHERE days_later = 0) AS covered_from"),
            expr("max(expiry) FILTER (WHERE days_later = 1) AS covered_until"),
        )
    )
    impersonated_events = history.withColumns(
        {
            "principal": fold("session_server_principal_name"),
            "acted_as": fold("server_principal_name"),
            "day": day_of("event_time"),
        }
    ).filter("principal <> acted_as AND principal <> '' AND acted_as <> ''")
    return (
        join_dimension(impersonated_events, daily_coverage, session_day_keys, "left")
        .groupBy("instance_id", "principal", "acted_as")
        .agg(
            expr("count(*) AS events"),
            expr(
                "count_if(event_time >= covered_from OR event_time <= covered_until) AS with_switch"
            ),
            expr("max(event_time) AS last_time"),
        )
    )


def detect_transient_memberships(
    history: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Return role memberships that were added and dropped between two runs, so no snapshot captured them."""
    membership_keys = ["instance_id", "database_name", "role_name", "member"]
    changes = (
        history.filter("succeeded")
        .select(
            "instance_id",
            fold("database_name").alias("database_name"),
            fold("object_name").alias("role_name"),
            fold("target_server_principal_name").alias("member"),
            fold("action_name").alias("action"),
            schedule.last_run("event_time").alias("last_run"),
            "event_time",
        )
        .filter("action IN ('add member', 'drop member')")
        .dropna(subset=membership_keys)
        .distinct()
        .transform(materialize)
    )
    adds = changes.filter("action = 'add member'")
    drops = changes.filter("action = 'drop member'")
    return (
        with_next_time(
            adds, drops, [*membership_keys, "last_run"], "event_time", "dropped_at"
        )
        .filter("dropped_at IS NOT NULL")
        .selectExpr(*membership_keys, "event_time AS added_at", "dropped_at")
        .withColumn("held_seconds", whole_seconds_between("added_at", "dropped_at"))
    )
