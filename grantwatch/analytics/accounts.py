"""Account hygiene reports. Each function expects catalogs filtered to a single capture."""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from grantwatch.functions.text import fold
from grantwatch.functions.times import timestamp_ntz_literal
from grantwatch.operators.joins import join_dimension
from grantwatch.plans.snapshots import resolve_logins
from grantwatch.sources.exports import Catalog


def _count_memberships(catalog: Catalog, output_col: str) -> DataFrame:
    members = catalog.role_members.withColumnRenamed(
        "member_principal_id", "principal_id"
    )
    return members.groupBy(*catalog.scope, "principal_id").agg(
        count("*").alias(output_col)
    )


def _group_permissions_by_grantee(catalog: Catalog) -> GroupedData:
    permissions = catalog.permissions.withColumnRenamed(
        "grantee_principal_id", "principal_id"
    )
    return permissions.groupBy(*catalog.scope, "principal_id")


def find_orphaned_database_users(
    database: Catalog, server: Catalog, directory: DataFrame
) -> DataFrame:
    """Return users whose SID matches no login on their instance. Any login given that SID inherits their access."""
    user_keys = [*database.scope, "principal_id"]
    sid_keys = [*server.scope, "sid"]
    users = database.principals.filter(
        "type_desc <> 'DATABASE_ROLE' AND sid IS NOT NULL"
    )
    orphaned_users = join_dimension(
        users, server.principals.select(*sid_keys).distinct(), sid_keys, "left_anti"
    )
    return (
        resolve_logins(orphaned_users, directory, sized_by=users)
        .join(_count_memberships(database, "roles"), user_keys, "left")
        .join(
            _group_permissions_by_grantee(database).agg(
                expr("count(*) AS permissions")
            ),
            user_keys,
            "left",
        )
        .fillna(0, ["roles", "permissions"])
        .select(
            "instance_id",
            "database_name",
            "principal_id",
            "name",
            "login_name",
            "roles",
            "permissions",
        )
    )


def summarize_disabled_login_access(server: Catalog, database: Catalog) -> DataFrame:
    """Count the server roles, server permissions and databases each disabled login would regain if enabled."""
    login_keys = [*server.scope, "principal_id"]
    sid_keys = [*server.scope, "sid"]
    permission_count = count_distinct(
        fold("permission_name"), fold("class_desc")
    ).alias("server_permissions")
    database_counts = database.principals.groupBy(*sid_keys).agg(
        expr("count(DISTINCT database_name) AS databases")
    )
    count_cols = ["server_roles", "server_permissions", "databases"]
    return (
        join_dimension(
            server.principals.filter("is_disabled"), database_counts, sid_keys, "left"
        )
        .join(_count_memberships(server, "server_roles"), login_keys, "left")
        .join(
            _group_permissions_by_grantee(server).agg(permission_count),
            login_keys,
            "left",
        )
        .fillna(0, count_cols)
        .select("instance_id", "principal_id", "name", *count_cols)
    )


def find_login_directory_mismatches(server: Catalog, directory: DataFrame) -> DataFrame:
    """Return principals that have no SID, are missing from the directory, or have a different name there."""
    finding = (
        when(col("sid").isNull(), "no_sid")
        .when(col("login_name").isNull(), "unknown")
        .when(fold("name") != fold("login_name"), "renamed")
    )
    return (
        resolve_logins(server.principals, directory)
        .select(
            "instance_id",
            "principal_id",
            "name",
            "type_desc",
            "login_name",
            finding.alias("finding"),
        )
        .filter("finding IS NOT NULL")
    )


def find_idle_role_members(
    server: Catalog, events: DataFrame, idle_since: datetime
) -> DataFrame:
    """Return enabled logins with a server role and no raw event at or after ``idle_since`` (in the log's time zone)."""
    last_seen = events.groupBy(
        "instance_id", fold("session_server_principal_name").alias("_login")
    ).agg(expr("max(event_time) AS last_event_time"))
    role_members = (
        server.principals.filter(
            "type_desc <> 'SERVER_ROLE' AND is_disabled IS NOT TRUE"
        )
        .join(_count_memberships(server, "roles"), [*server.scope, "principal_id"])
        .withColumn("_login", fold("name"))
    )
    return (
        join_dimension(role_members, last_seen, ["instance_id", "_login"], "left")
        .filter(
            coalesce(
                col("last_event_time") < timestamp_ntz_literal(idle_since), lit(True)
            )
        )
        .select("instance_id", "principal_id", "name", "roles", "last_event_time")
    )
