"""Correlate snapshots with the event history to attribute changes and detect unauthorized actors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, expr, lower, min_by

from grantwatch.functions.text import fold
from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.substrings import join_containing
from grantwatch.tables import DATABASE_GRANT_COLUMNS
from grantwatch.workspace import materialize

_EVIDENCE_COLUMNS = ("evidence", "event_time", "actor")


def _get_successful_statements(
    history: DataFrame, schedule: Schedule, join_key: Column
) -> DataFrame:
    """Return successful statements in lower case, each with the ID of the run that would detect its effect."""
    return history.filter("succeeded AND statement IS NOT NULL").select(
        "instance_id",
        schedule.next_run("event_time").alias("run_id"),
        join_key,
        lower("statement").alias("_text"),
        "event_time",
        fold("session_server_principal_name").alias("actor"),
    )


def _with_evidence(
    changes: DataFrame, matches: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add the matching event count and the latest match's time and actor. Ties are broken by ascending actor name."""
    latest_first = expr(
        "struct(TIMESTAMP_NTZ '1970-01-01' - event_time, actor IS NULL, actor)"
    )
    evidence = matches.groupBy(*join_keys).agg(
        expr("count(*) AS evidence"),
        expr("max(event_time) AS event_time"),
        min_by("actor", latest_first).alias("actor"),
    )
    return join_dimension(changes, evidence, join_keys, "left").fillna({"evidence": 0})


def attribute_server_changes(
    server_changes: DataFrame, history: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Attribute each change to a named login to the actor of its latest matching event, and count the matches.

    An event matches if it falls between the two runs, targets the login and mentions the permission.
    """
    login_keys = ["instance_id", "run_id", "_login"]
    output_cols = ("permission_change", "login_name", "permission_name")
    changes = materialize(
        server_changes.filter("login_name IS NOT NULL")
        .withColumns(
            {"_login": fold("login_name"), "_permission": fold("permission_name")}
        )
        .select(*login_keys, "_permission", *output_cols)
    )
    statements = _get_successful_statements(
        history, schedule, fold("target_server_principal_name").alias("_login")
    )
    matches = join_containing(statements, changes, login_keys, "_text", "_permission")
    attributed = _with_evidence(changes, matches, [*login_keys, "_permission"])
    return attributed.select("instance_id", "run_id", *output_cols, *_EVIDENCE_COLUMNS)


def attribute_database_changes(
    database_changes: DataFrame, history: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Attribute each database change to the actor of its latest matching event, and count the matches.

    An event matches if it falls between the two runs, is in that database and mentions the grantee and permission.
    """
    database_keys = ["instance_id", "run_id", "_database"]
    change_keys = [*database_keys, "_principal", "_permission"]
    output_cols = ("permission_change", *DATABASE_GRANT_COLUMNS)
    key_exprs = {
        f"_{part}": fold(f"{part}_name")
        for part in ("database", "principal", "permission")
    }
    changes = materialize(
        database_changes.withColumns(key_exprs).select(*change_keys, *output_cols)
    )
    statements = _get_successful_statements(
        history, schedule, fold("database_name").alias("_database")
    )
    principal_matches = join_containing(
        statements, changes, database_keys, "_text", "_principal"
    )
    matches = join_containing(
        principal_matches,
        changes,
        [*database_keys, "_principal"],
        "_text",
        "_permission",
    )
    return _with_evidence(changes, matches, change_keys).select(
        "instance_id", "run_id", *output_cols, *_EVIDENCE_COLUMNS
    )


def find_unaudited_database_changes(
    database_changes: DataFrame, history: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Return database changes that have no matching audit event."""
    return (
        attribute_database_changes(database_changes, history, schedule)
        .filter("evidence = 0")
        .drop(*_EVIDENCE_COLUMNS)
    )


def find_unprivileged_actors(
    server_grants: DataFrame, history: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Return logins that made security changes despite having no server role in their instance's preceding snapshot."""
    login_keys = ["instance_id", "id_snap", "principal"]
    grantees = materialize(
        server_grants.withColumn("principal", fold("login_name"))
        .groupBy(*login_keys)
        .agg(bool_or(fold("permission_type") == "server_role").alias("has_role"))
    )
    snapshots = grantees.groupBy("instance_id").agg(
        expr("collect_set(id_snap) AS snapshots")
    )
    activity = (
        history.filter("succeeded AND session_server_principal_name IS NOT NULL")
        .groupBy(
            "instance_id",
            schedule.last_run("event_time").alias("last_run"),
            fold("session_server_principal_name").alias("principal"),
        )
        .agg(expr("count(*) AS events"))
    )
    return (
        join_dimension(activity, snapshots, ["instance_id"])
        .withColumn(
            "id_snap", expr("array_max(filter(snapshots, id -> id <= last_run))")
        )
        .filter("id_snap IS NOT NULL")
        .join(grantees, login_keys, "left")
        .filter("has_role IS NOT TRUE")
        .groupBy(*login_keys)
        .agg(expr("sum(events) AS events"), expr("any(has_role IS NOT NULL) AS listed"))
    )


def find_disabled_login_activity(
    server_principals: DataFrame, history: DataFrame, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Return logins that made security changes between two runs despite being disabled in both.

    Either the login was temporarily enabled, or a connection stayed open after it was disabled.
    """
    login_run_keys = ["instance_id", "run_id", "principal"]
    disabled_in_both_runs = (
        server_principals.select(
            "instance_id", "capture", fold("name").alias("principal"), "is_disabled"
        )
        .withColumn("run_id", expr("explode(array(capture, capture + 1))"))
        .groupBy(*login_run_keys)
        .agg(
            expr(
                "every(is_disabled IS TRUE) AND min(capture) < max(capture) AS throughout"
            )
        )
        .filter("throughout")
    )
    return (
        history.filter("succeeded")
        .withColumns(
            {
                "run_id": schedule.next_run("event_time"),
                "principal": fold("session_server_principal_name"),
            }
        )
        .groupBy(*login_run_keys)
        .agg(
            expr("count(*) AS events"),
            expr("min(event_time) AS first_time"),
            expr("max(event_time) AS last_time"),
        )
        .join(disabled_in_both_runs, login_run_keys, "left_semi")
    )
