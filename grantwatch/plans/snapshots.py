"""Build snapshots of role memberships and permissions from the security catalogs.

Only direct memberships are listed; nested roles are expanded in :mod:`grantwatch.analytics.reach`.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, expr, posexplode, when

from grantwatch.functions.patterns import MATCH_ALL, matches_pattern
from grantwatch.functions.text import fold, get_string_columns
from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.joins import join_large_table, union_all
from grantwatch.operators.sizing import fits_one_task
from grantwatch.sources.exports import Catalog
from grantwatch.tables import DANGLING_GRANTS, DATABASE_GRANT_COLUMNS
from grantwatch.workspace import materialize

NO_LOGIN = "N/A"
GRANT_HASH = "grant_hash"

_DATABASE_SNAPSHOT_COLUMNS = ("instance_id", "id_snap", *DATABASE_GRANT_COLUMNS)
_RESOLVED_PREDICATE = "principal_name IS NOT NULL AND permission_name IS NOT NULL"


def resolve_logins(
    principals: DataFrame, directory: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add ``login_name`` by looking up each principal's sid in the login directory; null if there is no match.

    Database roles have no sid and service accounts have the same one everywhere, so this join is always skewed.
    If ``principals`` is expensive to compute, pass its stored source table as ``sized_by`` for size estimation.
    """
    return join_large_table(principals, directory, ["sid"], "left", sized_by)


def _with_principals(
    grants: DataFrame, catalog: Catalog, directory: DataFrame, how: str
) -> DataFrame:
    """Join grants to principals and logins. Unless the inputs are small, materialize and size the login lookup first."""
    join_keys = [*catalog.scope, "principal_id"]
    if fits_one_task(grants, catalog.principals, directory):
        return resolve_logins(
            grants.join(catalog.principals, join_keys, how), directory
        )
    source_grants = union_all(
        catalog.role_members.withColumnRenamed("member_principal_id", "principal_id"),
        catalog.permissions.withColumnRenamed("grantee_principal_id", "principal_id"),
    )
    return join_large_table(
        grants,
        materialize(resolve_logins(catalog.principals, directory)),
        join_keys,
        how,
        source_grants,
    )


def get_role_grants(catalog: Catalog, *role_columns: str) -> DataFrame:
    """Return role memberships as grants, using the role's name and type as the permission (null for a missing role)."""
    scope = catalog.scope
    roles = catalog.principals.selectExpr(
        *scope,
        "principal_id AS role_principal_id",
        "name AS permission_name",
        "type_desc AS permission_type",
        *role_columns,
    )
    members = catalog.role_members.withColumnRenamed(
        "member_principal_id", "principal_id"
    )
    return join_large_table(members, roles, [*scope, "role_principal_id"], "left")


def get_direct_grants(catalog: Catalog) -> DataFrame:
    """Return permissions as grants, using the permission class as the type. The result may contain duplicates.

    An export repeats a row for every object that the permission applies to. These duplicates compress too well for
    Spark to detect the skew, so large exports are deduplicated before any join.
    """
    grants = catalog.permissions.selectExpr(
        *catalog.scope,
        "grantee_principal_id AS principal_id",
        "permission_name",
        "class_desc AS permission_type",
    )
    return grants if fits_one_task(grants) else grants.distinct()


def deduplicate_grants(grants: DataFrame) -> DataFrame:
    """Deduplicate grants, ignoring case and trailing spaces and keeping the minimum value of each string column."""
    string_cols = get_string_columns(grants)
    non_string_cols = [name for name in grants.columns if name not in string_cols]
    min_exprs = [expr(f"min({name}) AS {name}") for name in string_cols]
    return (
        grants.groupBy(*non_string_cols, *map(fold, string_cols))
        .agg(*min_exprs)
        .selectExpr(*grants.columns)
    )


def with_snapshot_time(snapshot: DataFrame, schedule: Schedule = WEEKLY) -> DataFrame:
    """Add ``date_snap``, the time of the run that took the snapshot."""
    return snapshot.withColumn("date_snap", schedule.run_time("id_snap"))


def filter_login(grants: DataFrame, pattern: str) -> DataFrame:
    """Keep the grants whose catalog principal name matches the pattern. The directory login name is ignored."""
    return grants.filter(matches_pattern("principal_name", pattern))


def filter_login_or_principal(grants: DataFrame, pattern: str) -> DataFrame:
    """Keep the grants whose database user or login matches the pattern."""
    return grants.filter(
        matches_pattern("principal_name", pattern)
        | matches_pattern("login_name", pattern)
    )


def filter_database(grants: DataFrame, pattern: str) -> DataFrame:
    """Keep the grants whose database name matches the pattern."""
    return grants.filter(matches_pattern("database_name", pattern))


def filter_database_class(grants: DataFrame) -> DataFrame:
    """Keep database-level permissions, excluding those on schemas, objects and principals."""
    return grants.filter(fold("permission_type") == "database")


def server_grants(
    catalog: Catalog, directory: DataFrame, login_pattern: str = MATCH_ALL
) -> DataFrame:
    """Return one row per server role membership or permission whose principals exist, before deduplication.

    For memberships, ``is_disabled`` refers to the *role*, so disabling a login changes only its direct grants.
    Grantees are filtered by ``login_pattern`` before the login lookup; their roles need not match it.
    """
    memberships = get_role_grants(catalog, "is_disabled AS role_is_disabled").filter(
        "permission_name IS NOT NULL"
    )
    principals = catalog.principals.withColumnRenamed("name", "principal_name")
    filtered_catalog = replace(
        catalog, principals=filter_login(principals, login_pattern)
    )
    return _with_principals(
        union_all(memberships, get_direct_grants(catalog)),
        filtered_catalog,
        directory,
        "inner",
    ).selectExpr(
        "instance_id",
        "capture AS id_snap",
        "principal_name",
        "login_name",
        "type_desc AS login_type",
        "nvl2(role_principal_id, role_is_disabled, is_disabled) AS is_disabled",
        "permission_name",
        "permission_type",
        "create_date",
        "modify_date",
    )


def build_server_snapshot(
    catalog: Catalog,
    directory: DataFrame,
    login_pattern: str = MATCH_ALL,
    by_instance: bool = False,
) -> DataFrame:
    """Return each matching login's server roles and permissions, per instance and capture.

    With ``by_instance``, a single shuffle both deduplicates the grants and partitions them by instance.
    """
    grants = server_grants(catalog, directory, login_pattern).drop("principal_name")
    return deduplicate_grants(
        grants.repartition("instance_id") if by_instance else grants
    )


def build_server_snapshots_by_pattern(
    catalog: Catalog, directory: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Build a server snapshot for each login pattern in a single pass over the catalog."""
    matched_patterns = array(
        *(
            when(matches_pattern("principal_name", pattern), pattern)
            for pattern in patterns
        )
    )
    grants = server_grants(catalog, directory).select(
        posexplode(matched_patterns).alias("_index", "pattern"), "*"
    )
    return deduplicate_grants(
        grants.filter("pattern IS NOT NULL").drop("principal_name")
    ).drop("_index")


def database_grants(
    catalog: Catalog, directory: DataFrame, database_pattern: str = MATCH_ALL
) -> DataFrame:
    """Return one row per role membership or database-level permission in matching databases, before deduplication.

    ``principal_name`` is null if the grantee is missing, and ``permission_name`` is null if the role is missing.
    """
    grants = union_all(
        get_role_grants(catalog), filter_database_class(get_direct_grants(catalog))
    )
    filtered_catalog = replace(
        catalog, principals=filter_database(catalog.principals, database_pattern)
    )
    return (
        _with_principals(
            filter_database(grants, database_pattern),
            filtered_catalog,
            directory,
            "left",
        )
        .withColumnsRenamed({"capture": "id_snap", "name": "principal_name"})
        .selectExpr(*_DATABASE_SNAPSHOT_COLUMNS, "principal_id", "role_principal_id")
    )


def resolved_database_grants(grants: DataFrame) -> DataFrame:
    """Return the grants whose principals exist, in the snapshot schema but not yet deduplicated."""
    return (
        grants.filter(_RESOLVED_PREDICATE)
        .selectExpr(*_DATABASE_SNAPSHOT_COLUMNS)
        .fillna({"login_name": NO_LOGIN})
    )


def build_database_snapshot(
    grants: DataFrame, login_pattern: str = MATCH_ALL, by_grant: bool = False
) -> DataFrame:
    """Return each matching principal's roles and permissions from the output of :func:`database_grants`.

    With ``by_grant``, the result is partitioned by an extra ``grant_hash`` column that is stable across snapshots.
    A window with it among its partition keys can track a grant over time without another shuffle.
    """
    resolved = resolved_database_grants(
        filter_login_or_principal(grants, login_pattern)
    )
    if by_grant:
        resolved = resolved.withColumn(
            GRANT_HASH, F.hash("instance_id", *map(fold, DATABASE_GRANT_COLUMNS))
        ).repartition(GRANT_HASH)
    return deduplicate_grants(resolved)


def build_normalized_database_snapshot(grants: DataFrame) -> DataFrame:
    """Build the database snapshot with normalized strings, avoiding a ``min`` aggregation per string column."""
    return (
        resolved_database_grants(grants)
        .withColumns({name: fold(name) for name in DATABASE_GRANT_COLUMNS})
        .distinct()
    )


def find_orphaned_database_grants(grants: DataFrame) -> DataFrame:
    """Return the orphaned grants excluded from database snapshots, with ``missing`` listing the unresolved principals."""
    missing = concat_ws(
        ",",
        expr(
            "if(principal_name IS NULL, nvl2(role_principal_id, 'member', 'grantee'), NULL)"
        ),
        expr("if(permission_name IS NULL, 'role', NULL)"),
    )
    orphaned = grants.filter(f"NOT ({_RESOLVED_PREDICATE})").withColumn(
        "missing", missing
    )
    return orphaned.selectExpr(*DANGLING_GRANTS.schema.names).distinct()
