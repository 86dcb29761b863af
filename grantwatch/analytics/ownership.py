"""Track database, schema and object ownership. Owners need no grant, so their access does not appear in snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, regexp_extract, when

from grantwatch.functions.commands import (
    IDENTIFIER_PATTERN,
    strip_comments_and_literals,
    unquote_identifier,
)
from grantwatch.functions.text import fold
from grantwatch.operators.joins import join_dimension

_TRANSFER_PATTERN = rf"\balter\s++authorization\s++on\s++(?:([a-z ]+?)\s*+::\s*+)?(?:({IDENTIFIER_PATTERN})\s*+\.\s*+)?({IDENTIFIER_PATTERN})\s*+to\b\s*+({IDENTIFIER_PATTERN})"
_KIND, _SCHEMA, _OBJECT, _OWNER = range(1, 5)
# These securables are server-scoped, regardless of the session's current database.
_SERVER_SECURABLE_TYPES = ("endpoint", "server role")


def _extract_ownership_transfers(history: DataFrame) -> DataFrame:
    """Extract successful ownership transfers, filling in missing event fields from the statement text."""

    def extract_group(group_index: int) -> Column:
        return unquote_identifier(
            regexp_extract("code", _TRANSFER_PATTERN, group_index)
        )

    def normalize_or_null(col_name: str) -> Column:
        return nullif(fold(col_name), lit(""))

    transfers = (
        history.filter(col("succeeded") & (fold("action_name") == "take ownership"))
        .withColumn("code", strip_comments_and_literals("statement"))
        .select(
            "instance_id",
            normalize_or_null("class_type_desc").alias("class_type_desc"),
            when(
                extract_group(_OBJECT).isNotNull(),
                coalesce(extract_group(_KIND), lit("object")),
            ).alias("kind"),
            normalize_or_null("database_name").alias("database_name"),
            coalesce(normalize_or_null("schema_name"), extract_group(_SCHEMA)).alias(
                "schema_name"
            ),
            coalesce(normalize_or_null("object_name"), extract_group(_OBJECT)).alias(
                "object_name"
            ),
            coalesce(
                normalize_or_null("target_server_principal_name"), extract_group(_OWNER)
            ).alias("owner"),
            col("event_time").alias("owned_since"),
            fold("session_server_principal_name").alias("given_by"),
        )
    )
    inferred_kind = """CASE
        WHEN class_type_desc = 'schema' OR (class_type_desc IS NULL AND schema_name = object_name) THEN 'schema'
        WHEN schema_name IS NOT NULL THEN 'object'
        WHEN class_type_desc IS NULL AND database_name = object_name THEN 'database'
        ELSE class_type_desc END"""
    scope_exprs = {
        "database_name": when(
            col("kind").isin(*_SERVER_SECURABLE_TYPES), None
        ).otherwise(col("database_name")),
        "schema_name": expr("if(kind = 'schema', object_name, schema_name)"),
    }
    classified = transfers.withColumn("kind", coalesce("kind", expr(inferred_kind)))
    return classified.withColumns(scope_exprs).filter("object_name IS NOT NULL")


def get_latest_owners(history: DataFrame, server_principals: DataFrame) -> DataFrame:
    """Return the latest owner of each securable with a logged transfer, and that login's status in a single capture.

    ``owner_status`` is ``enabled``, ``disabled`` or ``missing`` (which includes users without a login); the last two
    mark securables that need a new owner. It is ``unknown`` if the latest transfer names no owner. Timestamp ties are
    broken by descending owner name.
    """
    name_cols = ("database_name", "schema_name", "object_name")
    latest_owners = (
        _extract_ownership_transfers(history)
        .groupBy("instance_id", "kind", *name_cols)
        .agg(
            expr("max(struct(owned_since, owner, given_by)) AS latest"),
            expr("max(class_type_desc) AS class"),
        )
        .selectExpr(
            "instance_id", "nvl(class, kind) AS class_type_desc", *name_cols, "latest.*"
        )
    )
    logins = server_principals.groupBy("instance_id", fold("name").alias("owner")).agg(
        expr("if(every(is_disabled IS TRUE), 'disabled', 'enabled') AS owner_status")
    )
    status_expr = "nvl(owner_status, nvl2(owner, 'missing', 'unknown')) AS owner_status"
    return join_dimension(
        latest_owners, logins, ["instance_id", "owner"], "left"
    ).selectExpr(
        "instance_id",
        "class_type_desc",
        *name_cols,
        "owner",
        status_expr,
        "owned_since",
        "given_by",
    )
