"""Password age and account takeover analysis based on audited password changes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    when,
)

from grantwatch.functions.commands import (
    IDENTIFIER_PATTERN,
    strip_comments_and_literals,
    unquote_identifier,
)
from grantwatch.functions.text import fold
from grantwatch.functions.times import (
    day_of,
    epoch_hour,
    interval_literal,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.ordering import with_next_time
from grantwatch.workspace import materialize

# Normalized names of the actions that set a password.
PASSWORD_ACTIONS = ("change password", "reset password")

_LOGIN_KEY = ["instance_id", "login"]
_SET_PASSWORD_PATTERN = (
    rf"\balter\s++login\s++({IDENTIFIER_PATTERN})\s*+with\s[^;]*?\bpassword\s*+="
)


def extract_password_changes(history: DataFrame) -> DataFrame:
    """Extract successful password changes, with the affected ``login`` and who made the change.

    Checks the statement as well as the action, because a change that also unlocks the login is logged as an unlock.
    """
    stripped_sql = when(
        lower("statement").contains("password"),
        strip_comments_and_literals("statement"),
    )
    parsed = history.filter("succeeded").withColumn(
        "stated",
        unquote_identifier(regexp_extract(stripped_sql, _SET_PASSWORD_PATTERN, 1)),
    )
    is_password_action = fold("action_name").isin(*PASSWORD_ACTIONS) & (
        fold("class_type_desc") == "login"
    )
    changes = parsed.filter(is_password_action | isnotnull("stated")).select(
        "instance_id",
        coalesce(nullif(fold("target_server_principal_name"), lit("")), "stated").alias(
            "login"
        ),
        fold("session_server_principal_name").alias("changed_by"),
        "event_time",
    )
    return changes.filter("login <> ''")


def compute_password_ages(
    server_principals: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the password age of each enabled SQL login in a single capture.

    Age is measured from the last logged change before ``as_of`` (local time), falling back to the login's creation
    date. The log may have missed a change, so ``age_days`` is an upper bound.
    """
    latest_changes = (
        extract_password_changes(history)
        .filter(col("event_time") < timestamp_ntz_literal(as_of))
        .groupBy(*_LOGIN_KEY)
        .agg(expr("max(event_time) AS changed_at"))
    )
    logins = server_principals.filter(
        "type_desc = 'SQL_LOGIN' AND is_disabled IS NOT TRUE"
    )
    return (
        join_dimension(
            logins.withColumn("login", fold("name")), latest_changes, _LOGIN_KEY, "left"
        )
        .withColumn("set_at", greatest("changed_at", "create_date"))
        .selectExpr(
            "instance_id",
            "principal_id",
            "name",
            "set_at",
            "set_at > create_date AS change_logged",
        )
        .withColumn(
            "age_days", datediff(day_of(timestamp_ntz_literal(as_of)), day_of("set_at"))
        )
    )


def detect_password_takeovers(
    history: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect passwords changed by someone else shortly before the login made a security change on that instance.

    Activity is pre-filtered to the hourly buckets within ``max_delay`` after a change, a small fraction of the history.
    """
    changes = materialize(
        extract_password_changes(history)
        .filter("changed_by <> login AND changed_by <> ''")
        .distinct()
    )
    window_end = col("event_time") + interval_literal(max_delay)
    hour_buckets = changes.select(
        *_LOGIN_KEY,
        explode(sequence(epoch_hour("event_time"), epoch_hour(window_end))).alias(
            "hour"
        ),
    )
    activity = history.filter("succeeded").select(
        "instance_id",
        fold("session_server_principal_name").alias("login"),
        "event_time",
        epoch_hour("event_time").alias("hour"),
    )
    candidate_events = join_dimension(
        activity, hour_buckets.distinct(), [*_LOGIN_KEY, "hour"], "left_semi"
    )
    return (
        with_next_time(changes, candidate_events, _LOGIN_KEY, "event_time", "used_at")
        .filter(col("used_at") <= window_end)
        .selectExpr(*_LOGIN_KEY, "changed_by", "event_time AS changed_at", "used_at")
        .withColumn("delay_seconds", whole_seconds_between("changed_at", "used_at"))
    )
