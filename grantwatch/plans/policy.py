"""Audit policy: the action groups that each server and database must audit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, substring, when

from grantwatch.functions.text import fold, normalize_columns
from grantwatch.operators.joins import join_dimension, union_all

# Audited action groups: common to all targets, server-only, and available from version 11.
COMMON_GROUPS = (
    "APPLICATION_ROLE_CHANGE_PASSWORD_GROUP",
    "AUDIT_CHANGE_GROUP",
    "DATABASE_OBJECT_OWNERSHIP_CHANGE_GROUP",
    "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP",
    "DATABASE_OWNERSHIP_CHANGE_GROUP",
    "DATABASE_PERMISSION_CHANGE_GROUP",
    "DATABASE_PRINCIPAL_CHANGE_GROUP",
    "DATABASE_PRINCIPAL_IMPERSONATION_GROUP",
    "DATABASE_ROLE_MEMBER_CHANGE_GROUP",
    "SCHEMA_OBJECT_OWNERSHIP_CHANGE_GROUP",
    "SCHEMA_OBJECT_PERMISSION_CHANGE_GROUP",
)
SERVER_GROUPS = (
    "LOGIN_CHANGE_PASSWORD_GROUP",
    "SERVER_OBJECT_OWNERSHIP_CHANGE_GROUP",
    "SERVER_OBJECT_PERMISSION_CHANGE_GROUP",
    "SERVER_PERMISSION_CHANGE_GROUP",
    "SERVER_PRINCIPAL_CHANGE_GROUP",
    "SERVER_PRINCIPAL_IMPERSONATION_GROUP",
    "SERVER_ROLE_MEMBER_CHANGE_GROUP",
)
NEWER_GROUPS = ("USER_CHANGE_PASSWORD_GROUP", "USER_DEFINED_AUDIT_GROUP")
NEWER_GROUPS_MIN_VERSION = 11

GROUPS_BY_SCOPE = {"SERVER": COMMON_GROUPS + SERVER_GROUPS, "DATABASE": COMMON_GROUPS}

ENTRY_KEYS = ("instance_id", "scope", "database_name", "action_group")


def parse_versions(targets: DataFrame) -> DataFrame:
    """Add ``version``, parsed from the first four characters of ``product_version``, or null if parsing fails."""
    prefix = substring("product_version", 1, 4)
    is_valid = prefix.rlike(r"\A[0-9]{1,2}(\.[0-9]+)?\z")
    return targets.withColumn(
        "version", when(is_valid, prefix.try_cast("decimal(5,3)"))
    )


def find_invalid_targets(targets: DataFrame) -> DataFrame:
    """Return the targets that cannot be assigned a policy because their version is missing or invalid."""
    return parse_versions(targets).filter("version IS NULL").drop("version")


def _group_array(groups: tuple[str, ...]) -> str:
    return f"array({', '.join(map(repr, groups))})"


def expand_policy(targets: DataFrame) -> DataFrame:
    """Return one row per target and required action group, based on the target's scope and version."""
    scope_cases = " ".join(
        f"WHEN '{scope}' THEN {_group_array(groups)}"
        for scope, groups in GROUPS_BY_SCOPE.items()
    )
    version_groups = f"if(version >= {NEWER_GROUPS_MIN_VERSION}, {_group_array(NEWER_GROUPS)}, array())"
    return (
        parse_versions(targets)
        .filter("version IS NOT NULL")
        .select("instance_id", "capture", "scope", "database_name", "version")
        .withColumn(
            "action_group",
            expr(f"explode(concat(CASE scope {scope_cases} END, {version_groups}))"),
        )
    )


def _with_versions(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each event's server and database target versions, and a ``_watches`` flag set if either target audits it.

    Higher versions only add groups, so joining on each target's version is enough and avoids expanding the policy.
    """
    versions = parse_versions(targets).withColumn("_database", fold("database_name"))
    enriched = events.withColumn("_database", fold("database_name"))
    group = col("action_group")
    is_watched = lit(False)
    for scope, join_keys in (
        ("SERVER", ["instance_id", "capture"]),
        ("DATABASE", ["instance_id", "capture", "_database"]),
    ):
        version_col = f"_{scope.lower()}_version"
        max_versions = (
            versions.filter(col("scope") == scope)
            .groupBy(*join_keys)
            .agg(F.max("version").alias(version_col))
        )
        enriched = join_dimension(enriched, max_versions, join_keys, "left")
        is_watched |= col(version_col).isNotNull() & group.isin(*GROUPS_BY_SCOPE[scope])
        is_watched |= (col(version_col) >= NEWER_GROUPS_MIN_VERSION) & group.isin(
            *NEWER_GROUPS
        )
    return enriched.withColumn("_watches", is_watched)


def filter_by_policy(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the events whose action group was audited on their server or database at capture time."""
    return (
        _with_versions(events, targets).filter("_watches").selectExpr(*events.columns)
    )


def count_unwatched_activity(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the records not covered by the policy, per instance, action group and ``reason``."""
    group = col("action_group")
    has_target = coalesce("_server_version", "_database_version").isNotNull()
    reason = (
        when(group.isin(*NEWER_GROUPS) & has_target, "version_too_old")
        .when(
            group.isin(*COMMON_GROUPS, *SERVER_GROUPS, *NEWER_GROUPS),
            "no_readable_target",
        )
        .otherwise("not_in_policy")
    )
    counts = events.groupBy(
        "instance_id", "capture", "database_name", "action_group"
    ).count()
    return (
        _with_versions(counts, targets)
        .filter("_watches IS NOT TRUE")
        .groupBy("instance_id", "action_group", reason.alias("reason"))
        .agg(expr("sum(count) AS events"), expr("max(capture) AS last_capture"))
    )


def build_specification_entries(targets: DataFrame) -> DataFrame:
    """Return the distinct audit specification entries that the targets require, with normalized database names."""
    return (
        expand_policy(targets)
        .select(
            "instance_id", "scope", *normalize_columns("database_name"), "action_group"
        )
        .distinct()
    )


def reconcile_specification(stored: DataFrame, targets: DataFrame) -> DataFrame:
    """Return every stored or required entry with its ``change``: ADD, DROP, or null if unchanged.

    Instances with an invalid version are left unchanged, so that a bad export cannot disable their auditing.
    """
    combined = union_all(
        stored.withColumn("_stored", lit(True)),
        build_specification_entries(targets).withColumn("_stored", lit(False)),
    )
    entries = combined.groupBy(*ENTRY_KEYS).agg(
        expr("any(_stored) AS _stored"), expr("any(NOT _stored) AS _wanted")
    )
    invalid_instances = (
        find_invalid_targets(targets)
        .selectExpr("instance_id", "true AS _frozen")
        .distinct()
    )
    return (
        join_dimension(entries, invalid_instances, ["instance_id"], "left")
        .filter("_stored OR _frozen IS NULL")
        .selectExpr(
            *ENTRY_KEYS,
            "CASE WHEN NOT _stored THEN 'ADD' WHEN NOT _wanted AND _frozen IS NULL THEN 'DROP' END AS change",
        )
    )


def count_group_activity(
    events: DataFrame, targets: DataFrame, capture: int
) -> DataFrame:
    """Count events for each action group audited on a server in ``capture``, both overall and within that capture."""
    servers = targets.filter(f"capture = {capture} AND scope = 'SERVER'")
    watched_groups = (
        expand_policy(servers).select("instance_id", "action_group").distinct()
    )
    activity = (
        events.filter("sequence_number = 1")
        .groupBy("instance_id", "action_group")
        .agg(
            expr("count(*) AS events"),
            expr(f"count_if(capture = {capture}) AS latest_capture_events"),
            expr("max(event_time) AS last_event_time"),
        )
    )
    group_counts = watched_groups.join(
        activity, ["instance_id", "action_group"], "left"
    )
    return group_counts.fillna(0, ["events", "latest_capture_events"])
