"""Streaming event counts and sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag, window
from pyspark.sql.streaming import DataStreamWriter

from grantwatch.functions.text import fold
from grantwatch.functions.times import WEEKLY, Schedule, interval_literal
from grantwatch.plans.events import ingest_events, filter_user_events
from grantwatch.schemas import (
    BOOLEAN,
    INSTANCE_FIELDS,
    LONG,
    STRING,
    TIME,
    optional_fields,
    required_fields,
    schema,
)
from grantwatch.sources.exports import Lookups
from grantwatch.sources.store import Store, Transaction
from grantwatch.streaming.sinks import KeyedTable, StoreSink

SESSION_GAP = timedelta(minutes=30)

# Each micro-batch emits running totals for the keys it updated. Totals never decrease, so max picks the latest.
LOGIN_COUNTS = KeyedTable(
    "login_counts",
    schema(
        INSTANCE_FIELDS,
        optional_fields(STRING, "principal"),
        required_fields(BOOLEAN, "succeeded"),
        required_fields(LONG, "events"),
        required_fields(TIME, "first_time", "last_time"),
    ),
    merge={"events": "max", "first_time": "min", "last_time": "max"},
)
HOURLY_ACTIVITY = KeyedTable(
    "hourly_activity",
    schema(
        INSTANCE_FIELDS,
        required_fields(TIME, "window_start"),
        required_fields(LONG, "events", "failures", "column_permissions"),
    ),
    merge={"events": "sum", "failures": "sum", "column_permissions": "sum"},
)
SESSION_SPANS = KeyedTable(
    "session_spans",
    schema(
        INSTANCE_FIELDS,
        required_fields(STRING, "principal"),
        required_fields(TIME, "slot", "first_time", "last_time"),
        required_fields(LONG, "events", "failures"),
    ),
    merge={"first_time": "min", "last_time": "max", "events": "sum", "failures": "sum"},
)

_EVENT_COUNT_EXPR = "count(*) AS events"
_FAILURE_COUNT_EXPR = "count_if(NOT succeeded) AS failures"
_TIME_RANGE_EXPRS = ("min(event_time) AS first_time", "max(event_time) AS last_time")


def count_logins(
    events: DataFrame, lookups: Lookups, store: Store, schedule: Schedule = WEEKLY
) -> DataStreamWriter:
    """Return a writer that updates ``LOGIN_COUNTS``. State grows with the number of distinct logins, not with time."""
    totals = (
        ingest_events(events, lookups, schedule)
        .groupBy(
            "instance_id",
            fold("session_server_principal_name").alias("principal"),
            "succeeded",
        )
        .agg(*map(expr, (_EVENT_COUNT_EXPR, *_TIME_RANGE_EXPRS)))
    )
    return StoreSink(store, LOGIN_COUNTS.name, LOGIN_COUNTS.upsert).writer(
        totals, "update"
    )


def _upsert_hourly_activity(transaction: Transaction, batch: DataFrame) -> None:
    hourly_counts = batch.groupBy(
        "instance_id", window("event_time", "1 hour").start.alias("window_start")
    ).agg(
        *map(
            expr,
            (
                _EVENT_COUNT_EXPR,
                _FAILURE_COUNT_EXPR,
                "count_if(is_column_permission) AS column_permissions",
            ),
        )
    )
    HOURLY_ACTIVITY.upsert(transaction, hourly_counts)


def count_hours(events: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that updates ``HOURLY_ACTIVITY``. Late events update their event-time window, however old."""
    user_events = filter_user_events(events).select(
        "instance_id", "event_time", "succeeded", "is_column_permission"
    )
    return StoreSink(store, HOURLY_ACTIVITY.name, _upsert_hourly_activity).writer(
        user_events
    )


def _upsert_session_spans(transaction: Transaction, batch: DataFrame) -> None:
    window_start = window(
        "event_time", f"{SESSION_GAP.total_seconds():.0f} seconds"
    ).start.alias("slot")
    spans = batch.groupBy("instance_id", "principal", window_start).agg(
        *map(expr, (*_TIME_RANGE_EXPRS, _EVENT_COUNT_EXPR, _FAILURE_COUNT_EXPR))
    )
    SESSION_SPANS.upsert(transaction, spans)


def track_sessions(events: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that upserts one activity span per login and tumbling window, for :func:`read_sessions`.

    The window duration equals the session gap, so a window never contains events from two sessions. Spans can be
    merged in any order, and each login has at most 48 per day.
    """
    user_events = filter_user_events(events).select(
        "instance_id",
        fold("session_server_principal_name").alias("principal"),
        "event_time",
        "succeeded",
    )
    return StoreSink(store, SESSION_SPANS.name, _upsert_session_spans).writer(
        user_events.filter("principal IS NOT NULL")
    )


def read_sessions(store: Store) -> DataFrame:
    """Merge each login's stored activity spans into sessions, including sessions that are still open."""
    login_window = Window.partitionBy("instance_id", "principal").orderBy("slot")
    is_new_session = col("first_time") > lag("last_time").over(
        login_window
    ) + interval_literal(SESSION_GAP)
    return (
        store.read(SESSION_SPANS)
        .withColumn("after_gap", is_new_session)
        .withColumn("session", count_if("after_gap").over(login_window))
        .groupBy("instance_id", "principal", "session")
        .agg(
            expr("min(first_time) AS session_start"),
            expr("max(last_time) AS session_end"),
            expr("sum(events) AS events"),
            expr("sum(failures) AS failures"),
        )
        .drop("session")
    )
