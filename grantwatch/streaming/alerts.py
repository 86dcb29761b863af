"""Privilege escalation alerts for logins that are added to a server role shortly after creation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from grantwatch.functions.text import fold
from grantwatch.functions.times import WEEKLY, Schedule, epoch_hour, epoch_week
from grantwatch.operators.joins import join_null_safe
from grantwatch.plans.events import ingest_events
from grantwatch.schemas import (
    BOOLEAN,
    INSTANCE_FIELDS,
    INT,
    STRING,
    TIME,
    optional_fields,
    required_fields,
    schema,
)
from grantwatch.sources.exports import Lookups
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.streaming.sinks import StoreSink
from grantwatch.workspace import materialize_measured

ESCALATION_STEPS = Table(
    "escalation_steps",
    schema(
        INSTANCE_FIELDS,
        required_fields(STRING, "login"),
        required_fields(BOOLEAN, "is_promotion"),
        required_fields(TIME, "event_time"),
        optional_fields(STRING, "role_name"),
        required_fields(INT, "week"),
    ),
    "week",
)
ESCALATION_ALERTS = Table(
    "escalation_alerts",
    schema(
        INSTANCE_FIELDS,
        required_fields(STRING, "login"),
        required_fields(TIME, "created_at", "promoted_at"),
        optional_fields(STRING, "role_name"),
    ),
)


def extract_escalation_steps(history: DataFrame) -> DataFrame:
    """Extract successful login creations and promotions (additions to a server role) from the event history."""
    action = fold("action_name")
    object_class = fold("class_type_desc")
    is_creation = (action == "create") & (object_class == "login")
    is_promotion = (action == "add member") & (object_class == "server role")
    steps = history.filter(col("succeeded") & (is_creation | is_promotion)).select(
        "instance_id",
        fold("target_server_principal_name").alias("login"),
        is_promotion.alias("is_promotion"),
        "event_time",
        when(is_promotion, fold("object_name")).alias("role_name"),
        epoch_week("event_time").alias("week"),
    )
    return steps.filter("login <> ''")


def find_new_escalations(existing_steps: DataFrame, new_steps: DataFrame) -> DataFrame:
    """Join each login creation to that login's promotions within the next hour, where at least one event is new.

    The join key includes an hourly bucket to reduce skew from logins that scripts re-create throughout the day.
    """
    join_keys = ["instance_id", "login", "hour"]
    steps = existing_steps.withColumn("is_new", lit(False)).unionByName(
        new_steps.withColumn("is_new", lit(True))
    )
    steps = steps.withColumn("hour", epoch_hour("event_time"))
    creations = steps.filter("NOT is_promotion").withColumn(
        "hour", expr("explode(array(hour, hour + 1))")
    )
    promotions = steps.filter("is_promotion").selectExpr(
        *join_keys, "event_time AS promoted_at", "role_name", "is_new"
    )
    return (
        creations.selectExpr(
            *join_keys, "event_time AS created_at", "is_new AS newly_created"
        )
        .join(promotions, join_keys)
        .filter(
            "(is_new OR newly_created) AND promoted_at BETWEEN created_at AND created_at + INTERVAL 1 HOUR"
        )
    )


def append_alerts(transaction: Transaction, batch: DataFrame) -> None:
    """Append a batch's new steps and the resulting alerts, reading only its own and adjacent week partitions."""
    steps, metrics = materialize_measured(batch.distinct(), weeks=collect_set("week"))
    weeks_to_scan = {
        week + offset for week in metrics["weeks"] for offset in (-1, 0, 1)
    }
    existing_steps = transaction.store.read(ESCALATION_STEPS).filter(
        col("week").isin(weeks_to_scan)
    )
    new_steps = transaction.append(
        ESCALATION_STEPS,
        join_null_safe(steps, existing_steps, steps.columns, "left_anti"),
    )
    transaction.append(
        ESCALATION_ALERTS, find_new_escalations(existing_steps, new_steps)
    )


def alert_on_escalations(
    events: DataFrame, lookups: Lookups, store: Store, schedule: Schedule = WEEKLY
) -> DataStreamWriter:
    """Return a writer that appends each escalation to ``ESCALATION_ALERTS`` exactly once.

    The alert is written when both events have arrived, in either order.
    """
    steps = extract_escalation_steps(ingest_events(events, lookups, schedule))
    return StoreSink(store, ESCALATION_ALERTS.name, append_alerts).writer(steps)
