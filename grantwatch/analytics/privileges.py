"""Find principals with high-risk privileges, including those inherited through nested roles."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    every,
    lit,
    sort_array,
    struct,
    when,
)

from grantwatch.analytics.reach import (
    propagate_privileges,
    build_membership_edges,
    join_principal,
)
from grantwatch.functions.text import fold
from grantwatch.operators.graph import find_min_cost_paths
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.plans.permission_states import GRANTED_STATES
from grantwatch.plans.snapshots import get_direct_grants
from grantwatch.sources.exports import Catalog

# Case-folded names of the fixed server roles and server permissions that let a login obtain any other privilege.
ADMIN_ROLES = ("securityadmin", "sysadmin")
ADMIN_PERMISSIONS = ("control server",)

# Database role pairs that violate separation of duties: a principal that grants access should not also change data
# or code, and one that changes code should not also control the backups that would reveal the change.
CONFLICTING_ROLES = (
    ("db_securityadmin", "db_datawriter"),
    ("db_securityadmin", "db_ddladmin"),
    ("db_ddladmin", "db_backupoperator"),
)


def find_administrator_logins(server: Catalog) -> DataFrame:
    """Return logins with full control of their instance, listing their admin roles and permissions in ``powers``.

    Logins flagged ``only_inherited`` appear unprivileged in the snapshots, which show only direct memberships.
    """
    is_role = col("type_desc") == "SERVER_ROLE"
    admin_roles = server.principals.withColumn("power", fold("name")).filter(
        is_role & col("power").isin(*ADMIN_ROLES)
    )
    grants = get_direct_grants(server).withColumn("power", fold("permission_name"))
    login_key = [*server.scope, "principal_id"]
    direct_depth = col("power").isin(*ADMIN_ROLES).cast("int")
    admin_privileges = (
        propagate_privileges(
            server,
            union_all(
                admin_roles, grants.filter(col("power").isin(*ADMIN_PERMISSIONS))
            ),
        )
        .groupBy(*login_key)
        .agg(
            array_join(sort_array(collect_set("power")), ",").alias("powers"),
            every(col("depth") > direct_depth).alias("only_inherited"),
        )
    )
    admins = server.principals.filter(~is_role).join(admin_privileges, login_key)
    return admins.select(
        "instance_id",
        "principal_id",
        "name",
        "type_desc",
        "is_disabled",
        "powers",
        "only_inherited",
    )


def find_duty_conflicts(
    database: Catalog, conflicts: Sequence[tuple[str, str]] = CONFLICTING_ROLES
) -> DataFrame:
    """Return users and roles that belong to both roles of a conflicting pair, with the depth of each membership."""

    def build_role_columns(role: str, suffix: str) -> list[Column]:
        depth = F.min(when(col("power") == role, col("depth")))
        return [lit(role).alias(f"role_{suffix}"), depth.alias(f"depth_{suffix}")]

    role_pairs = array(
        *(
            struct(*build_role_columns(role_a, "a"), *build_role_columns(role_b, "b"))
            for role_a, role_b in conflicts
        )
    )
    principals = database.principals.withColumn("power", fold("name"))
    violations = (
        propagate_privileges(
            database,
            principals.filter(col("power").isin(*chain.from_iterable(conflicts))),
            least_depth=1,
        )
        .groupBy(*database.scope, "principal_id")
        .agg(role_pairs.alias("pairs"))
        .selectExpr(*database.scope, "principal_id", "inline(pairs)")
        .filter("depth_a IS NOT NULL AND depth_b IS NOT NULL")
    )
    return join_principal(
        violations, database, "principal_id", "name AS principal_name"
    ).select(
        "instance_id",
        "database_name",
        "principal_id",
        "principal_name",
        "role_a",
        "depth_a",
        "role_b",
        "depth_b",
    )


def find_escalation_paths(server: Catalog, permission_states: DataFrame) -> DataFrame:
    """The logins that reach ``sysadmin`` or a holder of CONTROL SERVER, but only by impersonating someone on the way.

    Memberships are free steps. ``first_target_id`` is the first to be impersonated on a route with the fewest
    ``impersonations``. Denies and disabled flags are ignored, since whoever is impersonated may be able to lift them.
    """
    scope = server.scope
    permission = fold("permission_name")
    grants = permission_states.filter(
        col("state_desc").isin(*GRANTED_STATES)
    ).withColumnRenamed("grantee_principal_id", "source")
    principals = server.principals.select(
        *scope, col("principal_id").alias("target"), fold("name").alias("name")
    )
    control_server_grants = join_principal(
        grants.filter(permission == "control server"), server, "source"
    )
    administrators = union_all(
        principals.filter("name = 'sysadmin'").withColumnRenamed("target", "goal"),
        control_server_grants.withColumnRenamed("source", "goal"),
    )
    impersonation_grants = grants.filter(
        (permission == "impersonate") & (fold("class_desc") == "server_principal")
    )
    impersonation_grants = impersonation_grants.select(
        *scope, "source", fold("object_name").alias("name")
    ).distinct()
    impersonation_edges = join_dimension(
        join_principal(impersonation_grants, server, "source"),
        principals,
        [*scope, "name"],
    )
    edges = union_all(
        build_membership_edges(server).withColumn("paid", lit(False)),
        impersonation_edges.withColumn("paid", lit(True)),
    )
    paths = find_min_cost_paths(edges, administrators, scope).filter("cost > 0")
    logins = join_principal(paths, server, "source", "name", "type_desc").filter(
        "type_desc <> 'SERVER_ROLE'"
    )
    return logins.selectExpr(
        "instance_id",
        "source AS principal_id",
        "name",
        "cost AS impersonations",
        "first_paid AS first_target_id",
    )
