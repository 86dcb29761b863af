"""Reconstruct schema, object and column permissions by replaying audited statements.

Snapshots omit these permissions. The replay misses statements run while auditing was off or suppressed by the
exception list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from grantwatch.analytics.permission_commands import (
    extract_dropped_principals,
    parse_permission_changes,
    split_commands,
    with_reassembled_statements,
)
from grantwatch.functions.text import fold, normalize_columns
from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.plans.events import (
    decode_and_filter_events,
    filter_after_high_water_mark,
)
from grantwatch.sources.exports import Lookups
from grantwatch.workspace import materialize, materialize_measured

_GRANTEE_KEY = ["instance_id", "database_name", "grantee"]
_PERMISSION_KEY = [
    "instance_id",
    "database_name",
    "schema_name",
    "object_name",
    "permission_name",
]
_STEP_EXPR = "struct(event_time, position, verb, actor)"


def _flag_cascade_revoked_grants(changes: DataFrame) -> DataFrame:
    """Set ``undone`` on each grant whose grantor lost the permission to a later CASCADE, directly or transitively."""
    permission = struct(*_PERMISSION_KEY).alias("right")
    revocations = changes.filter("cascades").select(
        permission, col("grantee").alias("grantor"), "column_name", "step"
    )
    revokes_grant = "loss -> loss.step > step AND (loss.column_name IS NULL OR loss.column_name = column_name)"
    first_revocation = expr(
        f"if(step.verb = 'grant' AND NOT undone, array_min(filter(losses, {revokes_grant}).step), NULL)"
    )
    while True:
        by_grantor = revocations.groupBy("right", "grantor").agg(
            expr("collect_set(struct(step, column_name)) AS losses")
        )
        flagged, metrics = materialize_measured(
            join_dimension(
                changes.select("*", permission),
                by_grantor,
                ["right", "grantor"],
                "left",
            )
            .withColumn("lost_at", first_revocation)
            .drop("losses"),
            onward=expr("count_if(lost_at IS NOT NULL AND with_option)"),
        )
        changes = flagged.withColumn(
            "undone", expr("undone OR lost_at IS NOT NULL")
        ).drop("right", "lost_at")
        if not metrics["onward"]:
            return changes
        frontier = flagged.filter("lost_at IS NOT NULL AND with_option")
        revocations = frontier.selectExpr(
            "right", "grantee AS grantor", "column_name", "lost_at AS step"
        )


def _get_changes_after_last_drop(commands: DataFrame) -> DataFrame:
    """Return permission changes made after their grantee was last dropped, with ``step`` as the ordering key."""
    flags = ("option_only", "with_option", "cascades")
    changes, metrics = materialize_measured(
        parse_permission_changes(commands).selectExpr(
            *_PERMISSION_KEY,
            "column_name",
            "grantee",
            "grantor",
            *flags,
            f"{_STEP_EXPR} AS step",
            "false AS undone",
        ),
        cascades=count_if("cascades"),
    )
    if metrics["cascades"]:
        changes = _flag_cascade_revoked_grants(changes)
    drops = (
        extract_dropped_principals(commands)
        .groupBy(*_GRANTEE_KEY)
        .agg(expr("max(struct(event_time, position)) AS dropped"))
    )
    is_after_last_drop = (
        "(dropped > struct(step.event_time, step.position)) IS NOT TRUE"
    )
    return join_dimension(changes, drops, _GRANTEE_KEY, "left").filter(
        is_after_last_drop
    )


def replay_commands(commands: DataFrame) -> DataFrame:
    """Return each permission's final ``state`` after applying the commands in order of time and position.

    The latest command determines an entry's state, so the replay is an aggregation with no sequential pass. An
    object-level command supersedes earlier column-level ones, which then count as revoked. Revoking only the grant
    option leaves the permission in place. ``is_exception`` marks a column excluded from an object-level permission.
    """
    entries = (
        _get_changes_after_last_drop(commands)
        .groupBy(*_PERMISSION_KEY, "grantee", "column_name")
        .agg(
            expr("max(step) FILTER (WHERE NOT option_only) AS last"),
            expr("max(step) FILTER (WHERE NOT option_only AND NOT undone) AS standing"),
            expr("max(step) FILTER (WHERE with_option AND NOT undone) AS option_given"),
            expr("max(step) FILTER (WHERE step.verb <> 'grant') AS option_lost"),
        )
        .filter("last IS NOT NULL")
        # A grant revoked by a cascade still clears any earlier deny.
        .withColumn(
            "verb",
            expr(
                "if(standing.verb = 'grant' OR standing = last, standing.verb, 'revoke')"
            ),
        )
    )
    object_state = F.max(expr("if(column_name IS NULL, struct(last, verb), NULL)"))
    return (
        entries.withColumn(
            "object", object_state.over(Window.partitionBy(*_PERMISSION_KEY, "grantee"))
        )
        .withColumn("state", expr("if(object.last > last, 'REVOKE', upper(verb))"))
        .selectExpr(
            "instance_id",
            "database_name",
            "nvl2(object_name, nvl2(column_name, 'COLUMN', 'OBJECT'), 'SCHEMA') AS level",
            "schema_name",
            "object_name",
            "column_name",
            "grantee",
            "permission_name",
            "state",
            "state = 'GRANT' AND option_given IS NOT NULL AND (option_lost > option_given) IS NOT TRUE AS grantable",
            "last.event_time AS changed_at",
            "last.actor AS changed_by",
            "(last.verb = 'revoke' AND object.last < last AND object.verb <> 'revoke') IS TRUE AS is_exception",
        )
    )


def extract_audited_commands(
    events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Extract commands from successful events that pass the audit filters, with normalized names and local times."""
    filtered_events = decode_and_filter_events(
        filter_after_high_water_mark(events.filter("succeeded")), lookups
    )
    statements = with_reassembled_statements(filtered_events, events).select(
        "instance_id",
        *normalize_columns("database_name", "schema_name"),
        "class_type_desc",
        "statement",
        schedule.to_local("event_time").alias("event_time"),
        fold("session_server_principal_name").alias("actor"),
        fold("database_principal_name").alias("grantor"),
    )
    return materialize(split_commands(statements))


def reconstruct_object_permissions(
    events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Return the current schema, object and column permissions, plus any commands that could not be replayed.

    A column revoked from an object-level permission has the state ``REVOKE``. An unparseable command, such as one
    with a missing fragment, has the level ``UNPARSED`` and its text in ``unparsed_command``.
    """
    commands = extract_audited_commands(events, lookups, schedule)
    current_permissions = (
        replay_commands(commands)
        .filter("state <> 'REVOKE' OR is_exception")
        .drop("is_exception")
    )
    unparsed = commands.filter("kind = 'unparsed'").selectExpr(
        "instance_id",
        "database_name",
        "'UNPARSED' AS level",
        "event_time AS changed_at",
        "actor AS changed_by",
        "command AS unparsed_command",
    )
    return union_all(current_permissions, unparsed.distinct())
