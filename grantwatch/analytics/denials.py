"""Detect grants that are overridden by a DENY that applies to the same principal."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    struct,
)

from grantwatch.analytics.reach import compute_role_paths, join_principal
from grantwatch.functions.text import fold, normalize_columns
from grantwatch.operators.joins import join_dimension, join_stored_table
from grantwatch.plans.permission_states import GRANTED_STATES
from grantwatch.sources.exports import Catalog
from grantwatch.workspace import materialize

_SECURABLE_CLASSES = ("database", "schema", "object_or_column")
_SECURABLE_COLUMNS = ("schema_name", "object_name", "column_name")


def _hash_scope_to_bit(deny_scope: Column | str) -> Column:
    """Hash a deny scope to a single bit of a 64-bit mask."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(deny_scope), 64)
    )


def find_overridden_grants(database: Catalog, states: DataFrame) -> DataFrame:
    """Return each principal's direct or role-inherited grants that are overridden by one of its denies.

    A deny overrides a grant of the same permission if each part of its securable is null or equal to the grant's, so
    a grant has at most eight candidate deny scopes. Grants are exploded only for denied permissions, and candidates
    are pre-filtered against a bitmask of the principal's deny scopes before the join.
    """
    scope = database.scope
    principal_keys = [*scope, "source"]
    grantee_keys = [*scope, "target"]
    permissions = states.filter(fold("class_desc").isin(*_SECURABLE_CLASSES)).select(
        *scope,
        col("grantee_principal_id").alias("target"),
        *normalize_columns("permission_name"),
        struct(*normalize_columns(*_SECURABLE_COLUMNS)).alias("securable"),
        "state_desc",
    )

    def filter_by_state(*state_names: str) -> DataFrame:
        return (
            permissions.filter(col("state_desc").isin(*state_names))
            .drop("state_desc")
            .distinct()
        )

    self_paths = database.principals.selectExpr(
        *scope, "principal_id AS source", "principal_id AS target"
    )
    role_paths = compute_role_paths(database).drop("hops").unionByName(self_paths)
    denies = materialize(
        join_dimension(role_paths, filter_by_state("DENY"), grantee_keys)
        .groupBy(*principal_keys, "permission_name", col("securable").alias("cover"))
        .agg(F.min("target").alias("denied_through"))
    )
    deny_masks = denies.groupBy(*principal_keys, "permission_name").agg(
        bit_or(_hash_scope_to_bit("cover")).alias("cover_bits")
    )
    paths_with_denies = join_dimension(role_paths, deny_masks, principal_keys)
    part_options = [
        (col("securable")[name].alias(name), lit(None).cast("string").alias(name))
        for name in _SECURABLE_COLUMNS
    ]
    candidate_scopes = array_distinct(
        array([struct(*parts) for parts in product(*part_options)])
    )
    grants = materialize(
        join_dimension(
            filter_by_state(*GRANTED_STATES),
            paths_with_denies,
            [*grantee_keys, "permission_name"],
        )
        .withColumn("cover", explode(candidate_scopes))
        .filter(_hash_scope_to_bit("cover").bitwiseAND(col("cover_bits")) != 0)
        .drop("cover_bits")
    )
    overridden = materialize(
        join_stored_table(grants, denies, [*principal_keys, "permission_name", "cover"])
        .groupBy(
            *scope, col("source").alias("principal_id"), "permission_name", "securable"
        )
        .agg(
            F.min("target").alias("granted_through"),
            F.min("denied_through").alias("denied_through"),
        )
    )
    return join_principal(
        overridden, database, "principal_id", "name AS principal_name"
    ).select(
        "instance_id",
        "database_name",
        "principal_id",
        "permission_name",
        "securable.*",
        "principal_name",
        "granted_through",
        "denied_through",
    )
