"""Reconcile permissions replayed from the audit log with those in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, when

from grantwatch.functions.text import fold, normalize_columns
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.plans.permission_states import STATES, state_name, state_rank
from grantwatch.sources.exports import Catalog, filter_by_captures

_NAME_COLUMNS = (
    "database_name",
    "schema_name",
    "object_name",
    "column_name",
    "grantee",
    "permission_name",
)
_DATABASE_KEY = ["instance_id", "database_name"]


def _resolve_renamed_users(
    logged_permissions: DataFrame, principals: DataFrame, current_principals: DataFrame
) -> DataFrame:
    """Map each grantee name no longer in use to the current name of the principal that had it in an earlier capture."""
    current_name = expr("min(struct(name <> grantee, name)).name AS name")
    name_history = principals.withColumnRenamed("name", "grantee").join(
        current_principals, [*_DATABASE_KEY, "principal_id"]
    )
    renames = (
        name_history.groupBy(*_DATABASE_KEY, "grantee")
        .agg(current_name)
        .filter("name <> grantee")
    )
    joined = join_dimension(
        logged_permissions, renames, [*_DATABASE_KEY, "grantee"], "left"
    )
    return joined.withColumn("grantee", coalesce("name", "grantee"))


def reconcile_permissions(
    replayed: DataFrame,
    database: Catalog,
    permission_states: DataFrame,
    first_capture: int,
    last_capture: int,
) -> DataFrame:
    """Return schema, object and column permissions that differ between ``last_capture`` and a replay up to it.

    The ``finding`` is ``missing`` if only the log has the permission, e.g. after a rollback; ``other_state`` if the
    catalog state differs from the last logged state, including a revoke; and ``unexplained`` if no logged command
    matches it. An unexplained permission flagged ``in_first_capture`` probably predates the log. Databases missing
    from ``last_capture`` cannot be checked and are excluded.
    """
    principals = database.principals.select(
        "instance_id",
        "capture",
        "principal_id",
        *normalize_columns("database_name", "name"),
    )
    current_principals = (
        filter_by_captures(principals, last_capture)
        .groupBy(*_DATABASE_KEY, "principal_id")
        .agg(F.min("name").alias("name"))
    )
    exported_states = (
        filter_by_captures(permission_states, first_capture, last_capture)
        .filter(
            fold("class_desc").isin("schema", "object_or_column")
            & col("state_desc").isin(*STATES)
        )
        .withColumns(
            {
                "database_name": fold("database_name"),
                "principal_id": col("grantee_principal_id"),
            }
        )
    )
    named_states = join_dimension(
        exported_states,
        current_principals.withColumnRenamed("name", "grantee"),
        [*_DATABASE_KEY, "principal_id"],
    )
    catalog_permissions = named_states.select(
        "instance_id",
        *normalize_columns(*_NAME_COLUMNS),
        "capture",
        state_rank().alias("rank"),
    )
    replayed_in_scope = join_dimension(
        replayed,
        current_principals.select(*_DATABASE_KEY).distinct(),
        _DATABASE_KEY,
        "left_semi",
    )
    logged_permissions = _resolve_renamed_users(
        replayed_in_scope, principals, current_principals
    ).withColumn("state_desc", expr("if(grantable, 'GRANT_WITH_GRANT_OPTION', state)"))
    comparison = (
        union_all(
            catalog_permissions,
            logged_permissions.withColumn("logged_rank", state_rank()),
        )
        .groupBy("instance_id", *_NAME_COLUMNS)
        .agg(
            state_name(F.min("logged_rank")).alias("logged_state"),
            state_name(F.min(when(col("capture") == last_capture, col("rank")))).alias(
                "catalog_state"
            ),
            F.max("changed_at").alias("logged_at"),
            bool_or(col("capture").eqNullSafe(first_capture)).alias("in_first_capture"),
        )
    )
    return comparison.filter("logged_state IS DISTINCT FROM catalog_state").selectExpr(
        "instance_id",
        *_NAME_COLUMNS,
        "nvl2(catalog_state, nvl2(logged_at, 'other_state', 'unexplained'), 'missing') AS finding",
        "nvl(logged_state, nvl2(logged_at, 'REVOKE', NULL)) AS logged_state",
        "catalog_state",
        "logged_at",
        "in_first_capture",
    )
