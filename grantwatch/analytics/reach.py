"""Resolve indirect access through nested roles, impersonation, delegated permissions and shared passwords."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from grantwatch.functions.text import fold, normalize_columns
from grantwatch.operators.graph import (
    connected_components,
    find_reachable_pairs,
    find_reachable_goals,
)
from grantwatch.operators.joins import join_dimension, join_stored_table
from grantwatch.operators.versions import consecutive_pairs, diff_versions
from grantwatch.plans.snapshots import get_direct_grants, filter_database_class
from grantwatch.sources.exports import Catalog
from grantwatch.workspace import materialize


def join_principal(
    df: DataFrame, catalog: Catalog, id_column: str, *attributes: str
) -> DataFrame:
    """Inner join ``df`` to the catalog's principals on ``id_column``, adding the given principal attributes."""
    principals = catalog.principals.selectExpr(
        *catalog.scope, f"principal_id AS {id_column}", *attributes
    )
    return join_stored_table(df, principals, [*catalog.scope, id_column])


def build_membership_edges(catalog: Catalog) -> DataFrame:
    """Build an edge from each member (``source``) to its role (``target``), where both principals exist."""
    edges = catalog.role_members.withColumnsRenamed(
        {"member_principal_id": "source", "role_principal_id": "target"}
    )
    return join_principal(join_principal(edges, catalog, "target"), catalog, "source")


def compute_role_paths(catalog: Catalog) -> DataFrame:
    """Return every role (``target``) reachable from each principal (``source``) through existing principals."""
    return materialize(
        find_reachable_pairs(build_membership_edges(catalog), catalog.scope)
    )


def propagate_privileges(
    catalog: Catalog, privileges: DataFrame, least_depth: int = 0
) -> DataFrame:
    """Propagate each privilege (``power``) from its ``principal_id`` at ``depth`` 0 to all transitive members.

    Traversal starts from the privileged principals, so cost scales with the result size, not the total role count.
    """
    scope = catalog.scope
    direct_privileges = privileges.selectExpr(
        *scope, "principal_id AS goal", "power"
    ).distinct()
    paths = find_reachable_goals(
        build_membership_edges(catalog), direct_privileges, scope
    ).filter(f"hops >= {least_depth}")
    members = join_dimension(paths, direct_privileges, [*scope, "goal"])
    return members.groupBy(*scope, col("source").alias("principal_id"), "power").agg(
        F.min("hops").alias("depth")
    )


def _with_principal_names(paths: DataFrame, catalog: Catalog) -> DataFrame:
    members = join_principal(paths, catalog, "source", "name AS member_name")
    named_paths = join_principal(members, catalog, "target", "name AS role_name")
    return named_paths.withColumnsRenamed(
        {
            "source": "member_principal_id",
            "target": "role_principal_id",
            "hops": "depth",
        }
    )


def compute_role_closure(catalog: Catalog) -> DataFrame:
    """Return each principal's direct and inherited roles, with member and role names and the minimum ``depth``."""
    return _with_principal_names(compute_role_paths(catalog), catalog).select(
        *catalog.scope,
        "member_principal_id",
        "role_principal_id",
        "member_name",
        "role_name",
        "depth",
    )


def summarize_server_role_usage(server: Catalog) -> DataFrame:
    """Count direct members and member logins at any depth for each server role in a single capture."""
    count_columns = ["direct_members", "logins", "enabled_logins"]
    member_counts = (
        join_principal(
            compute_role_paths(server),
            server,
            "source",
            "type_desc <> 'SERVER_ROLE' AS is_login",
            "is_disabled",
        )
        .groupBy(*server.scope, col("target").alias("principal_id"))
        .agg(
            expr("count_if(hops = 1) AS direct_members"),
            expr("count_if(is_login) AS logins"),
            expr("count_if(is_login AND is_disabled IS NOT TRUE) AS enabled_logins"),
        )
    )
    roles = server.principals.filter("type_desc = 'SERVER_ROLE'").join(
        member_counts, [*server.scope, "principal_id"], "left"
    )
    return roles.fillna(0, count_columns).select(
        "instance_id", "principal_id", "name", *count_columns
    )


def resolve_effective_permissions(
    catalog: Catalog, grants: DataFrame, *permission_columns: str
) -> DataFrame:
    """Resolve direct ``grants`` into effective permissions for each grantee and its transitive members.

    ``depth`` is 0 for a direct grant. If ``via_roles`` is also positive, the direct grant is redundant.
    """
    scope = catalog.scope
    direct_grants = grants.select(
        *scope,
        col("principal_id").alias("target"),
        *normalize_columns(*permission_columns),
    ).distinct()
    zero_hop_grants = direct_grants.selectExpr("*", "target AS source", "0 AS hops")
    effective_permissions = (
        join_dimension(compute_role_paths(catalog), direct_grants, [*scope, "target"])
        .unionByName(zero_hop_grants)
        .groupBy(*scope, col("source").alias("principal_id"), *permission_columns)
        .agg(expr("min(hops) AS depth"), expr("count_if(hops > 0) AS via_roles"))
    )
    named_permissions = join_principal(
        effective_permissions, catalog, "principal_id", "name AS principal_name"
    )
    return named_permissions.select(
        *scope,
        "principal_id",
        *permission_columns,
        "principal_name",
        "depth",
        "via_roles",
    )


def resolve_effective_database_permissions(database: Catalog) -> DataFrame:
    """Return each principal's database-level permissions, granted directly or inherited through nested roles."""
    return resolve_effective_permissions(
        database, filter_database_class(get_direct_grants(database)), "permission_name"
    )


def resolve_effective_server_permissions(server: Catalog) -> DataFrame:
    """Return each principal's server permissions, granted directly or inherited through nested roles."""
    return resolve_effective_permissions(
        server, get_direct_grants(server), "permission_name", "permission_type"
    )


def find_inherited_access_changes(server: Catalog, run_ids: Iterable[int]) -> DataFrame:
    """Find roles that a principal gained or lost through another role, which direct-membership snapshots omit."""
    membership_key = [col(name) for name in ("instance_id", "source", "target")]
    changes = diff_versions(
        compute_role_paths(server),
        membership_key,
        "capture",
        consecutive_pairs(run_ids),
    ).filter("hops > 1")
    return _with_principal_names(changes, server).select(
        "instance_id",
        "run_id",
        "member_principal_id",
        "role_principal_id",
        "permission_change",
        "member_name",
        "role_name",
        "depth",
    )


def compute_impersonation_closure(impersonations: DataFrame) -> DataFrame:
    """Return every identity that a login could assume by chaining successful impersonations on the same instance."""
    edges = impersonations.select(
        "instance_id",
        fold("server_principal_name").alias("source"),
        fold("target_server_principal_name").alias("target"),
    )
    paths = find_reachable_pairs(
        edges.filter("source <> '' AND target <> ''"), ["instance_id"]
    )
    return paths.selectExpr(
        "instance_id", "source AS login", "target AS reaches", "hops"
    )


def compute_grant_cascade(server_permissions: DataFrame) -> DataFrame:
    """Count the grantees that a cascading revoke could affect, per grantor and permission in a single capture."""
    permission_key = ["instance_id", "permission_name", "class_desc"]
    edges = server_permissions.select(
        "instance_id",
        *normalize_columns("permission_name", "class_desc"),
        col("grantor_principal_id").alias("source"),
        col("grantee_principal_id").alias("target"),
    )
    return (
        find_reachable_pairs(edges, permission_key)
        .groupBy(*permission_key, col("source").alias("grantor_principal_id"))
        .agg(
            expr("count_if(hops = 1) AS direct_grantees"),
            expr("count(*) AS all_grantees"),
            expr("max(hops) AS max_depth"),
        )
    )


def cluster_instances_by_shared_logins(server_principals: DataFrame) -> DataFrame:
    """Group the instances in a single capture into connected components linked by shared, enabled SQL logins.

    Each instance is linked only to the lowest-ID instance with the same SID, rather than to all that share it.
    """
    logins = server_principals.filter(
        "type_desc = 'SQL_LOGIN' AND is_disabled IS NOT TRUE AND sid IS NOT NULL"
    )
    logins = logins.selectExpr("sid", "instance_id AS source")
    instance_bounds = logins.groupBy("sid").agg(
        expr("min(source) AS target"), expr("max(source) AS last")
    )
    components = connected_components(
        join_dimension(
            logins, instance_bounds.filter("target < last").drop("last"), ["sid"]
        )
    )
    clusters = (
        server_principals.selectExpr("instance_id AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS instance_id", "nvl(component, node) AS cluster_id")
    )
    cluster_sizes = clusters.groupBy("cluster_id").agg(expr("count(*) AS cluster_size"))
    return join_dimension(clusters, cluster_sizes, ["cluster_id"]).select(
        "instance_id", "cluster_id", "cluster_size"
    )
