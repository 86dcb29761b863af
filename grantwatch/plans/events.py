"""Event history ingestion: decode raw audit records, filter out noise and exceptions, and keep new events."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, expr, lit

from grantwatch.functions.text import exception_key, fold, statement_key
from grantwatch.functions.times import WEEKLY, Schedule, timestamp_ntz_literal
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.sizing import broadcast_if_small
from grantwatch.sources.exports import Lookups
from grantwatch.tables import EVENT_HISTORY

# The highest system session id, the action filtered out as noise, and the high-water mark of an empty history.
LAST_SYSTEM_SESSION = 50
IMPERSONATE = "impersonate"
INITIAL_HIGH_WATER_MARK = datetime(1990, 1, 1, 23, 59, 59)


def filter_user_sessions(
    events: DataFrame, last_system_session: int = LAST_SYSTEM_SESSION
) -> DataFrame:
    """Drop events from system sessions."""
    return events.filter(f"session_id > {last_system_session}")


def filter_first_fragment(events: DataFrame) -> DataFrame:
    """Keep the first record of each event, dropping the continuation records of long statements."""
    return events.filter("sequence_number = 1")


def filter_user_events(events: DataFrame) -> DataFrame:
    """Keep the first record of each event from a user session."""
    return filter_first_fragment(filter_user_sessions(events))


def deduplicate_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate actions by code and normalized name, keeping the spelling that sorts first."""
    names = actions.groupBy("action_id", fold("name")).agg(
        expr("min(name) AS action_name")
    )
    return names.select("action_id", "action_name")


def filter_actions(
    df: DataFrame, excluded_actions: tuple[str, ...] = (IMPERSONATE,)
) -> DataFrame:
    """Drop rows whose normalized action name is null or in ``excluded_actions``."""
    return df.filter(~fold("action_name").isin(*excluded_actions))


def impersonations(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the raw records of successful impersonations, which the history excludes."""
    action_ids = actions.filter(fold("name") == IMPERSONATE).select("action_id")
    return events.filter("succeeded").join(
        broadcast_if_small(action_ids), "action_id", "left_semi"
    )


def decode_action(events: DataFrame, action_names: DataFrame) -> DataFrame:
    """Add ``action_name``. Events with an unknown code are dropped; a code with several names yields a row for each."""
    return events.join(broadcast_if_small(action_names), "action_id")


def decode_class(events: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_type_desc``, which is null for an unknown code."""
    return events.join(broadcast_if_small(classes), "class_type", "left")


def normalize_exceptions(exceptions: DataFrame) -> DataFrame:
    """Normalize the exception list's logins and statements for matching against events."""
    return exceptions.select(
        "id",
        fold("session_server_principal_name").alias("excepted_login"),
        exception_key("statement").alias("excepted_statement"),
    )


def flag_exceptions(events: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Add ``is_excepted``: whether the event matches an entry in the exception list.

    A match requires equal logins, and statements that are equal or null on either side. So an entry without a
    statement matches all of its login's events, and an event without a statement matches any entry for its login.
    The manually maintained entries are aggregated per login, so each statement is normalized once, not once per entry.
    """
    exceptions_by_login = (
        normalize_exceptions(exceptions)
        .groupBy("excepted_login")
        .agg(
            expr("collect_set(excepted_statement) AS _routine"),
            expr("any(excepted_statement IS NULL) AS _all"),
        )
    )
    login_matches = fold("session_server_principal_name") == col("excepted_login")
    statement_matches = coalesce(
        col("_all") | array_contains("_routine", statement_key("statement")), lit(True)
    )
    return (
        events.join(broadcast_if_small(exceptions_by_login), login_matches, "left")
        .withColumn(
            "is_excepted", col("excepted_login").isNotNull() & statement_matches
        )
        .drop(*exceptions_by_login.columns)
    )


def suppress_exceptions(events: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Drop events that match an exception listed for the session's login."""
    return (
        flag_exceptions(events, exceptions)
        .filter("NOT is_excepted")
        .drop("is_excepted")
    )


def decode_and_filter_events(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode a batch or stream of records and drop noise and exceptions. Timestamps are not filtered or converted."""
    decoded = decode_action(
        filter_user_events(events), filter_actions(deduplicate_actions(lookups.actions))
    )
    return decode_class(
        suppress_exceptions(decoded, lookups.exceptions), lookups.classes
    )


def to_history_rows(
    accepted: DataFrame, *extra_cols: str, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Convert accepted events to local time and select the history schema's columns, followed by ``extra_cols``."""
    localized = accepted.withColumn("event_time", schedule.to_local("event_time"))
    return localized.selectExpr(*EVENT_HISTORY.schema.names, *extra_cols)


def get_high_water_marks(history: DataFrame, schedule: Schedule = WEEKLY) -> DataFrame:
    """Return each instance's high-water ``mark``: its latest stored event time, in UTC to match the audit log."""
    return history.groupBy("instance_id").agg(
        schedule.to_utc(F.max("event_time")).alias("mark")
    )


def filter_after_high_water_mark(
    events: DataFrame, marks: DataFrame | None = None
) -> DataFrame:
    """Keep events strictly after their high-water ``mark``. The other columns of ``marks`` are the join keys.

    This drops late-arriving events and those that tie with the mark. :mod:`grantwatch.jobs.events` can backfill them.
    """
    valid_events = events.filter(
        col("event_time") > timestamp_ntz_literal(INITIAL_HIGH_WATER_MARK)
    )
    if marks is None:
        return valid_events
    join_keys = [name for name in marks.columns if name != "mark"]
    return (
        join_dimension(valid_events, marks, join_keys, "left")
        .filter("mark IS NULL OR event_time > mark")
        .drop("mark")
    )


def ingest_events(
    events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Build the event history as an initial full load of the given records."""
    return to_history_rows(
        decode_and_filter_events(filter_after_high_water_mark(events), lookups),
        schedule=schedule,
    )


def get_high_water_marks_by_capture(accepted: DataFrame) -> DataFrame:
    """Return each instance's high-water ``mark`` at the time each capture is polled.

    A capture's latest accepted event is either stored or no later than the mark. So the mark is the latest accepted
    time of all earlier captures, and one aggregation gives every run's mark without replaying the runs.
    """
    prior_captures = (
        Window.partitionBy("instance_id")
        .orderBy("capture")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_times = accepted.groupBy("instance_id", "capture").agg(
        expr("max(event_time) AS mark")
    )
    return latest_times.withColumn("mark", F.max("mark").over(prior_captures))


def polled_history(
    events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Build the history as if each capture were loaded incrementally with unchanged lookups, and add ``id_snap``."""
    accepted = decode_and_filter_events(events, lookups)
    return to_history_rows(
        filter_after_high_water_mark(
            accepted, get_high_water_marks_by_capture(accepted)
        ),
        "capture AS id_snap",
        schedule=schedule,
    )
