"""Data quality checks that explain missing, duplicate and spurious rows before the results are used."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    every,
    expr,
    greatest,
    lit,
    when,
)

from grantwatch.functions.text import fold
from grantwatch.functions.times import timestamp_ntz_literal
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.operators.sizing import broadcast_if_small
from grantwatch.plans.events import (
    INITIAL_HIGH_WATER_MARK,
    IMPERSONATE,
    LAST_SYSTEM_SESSION,
    flag_exceptions,
    get_high_water_marks_by_capture,
)
from grantwatch.sources.exports import Catalog, Lookups


def _find_missing_catalog_principals(catalog: Catalog, level: str) -> DataFrame:
    def extract_principal_ids(df: DataFrame, table_name: str) -> DataFrame:
        id_columns = [name for name in df.columns if name.endswith("_principal_id")]
        principal_ids = df.unpivot(
            catalog.scope, id_columns, "column_name", "principal_id"
        )
        return principal_ids.withColumn("source_table", lit(table_name))

    principal_key = [*catalog.scope, "principal_id"]
    return (
        union_all(
            extract_principal_ids(catalog.role_members, f"{level}_role_members"),
            extract_principal_ids(catalog.permissions, f"{level}_permissions"),
        )
        .groupBy("source_table", "column_name", *principal_key)
        .agg(expr("count(*) AS row_count"))
        .join(catalog.principals, principal_key, "left_anti")
    )


def find_missing_principals(server: Catalog, database: Catalog) -> DataFrame:
    """Return principal IDs that are referenced by memberships or permissions but missing from the same capture."""
    missing = union_all(
        _find_missing_catalog_principals(server, "server"),
        _find_missing_catalog_principals(database, "database"),
    )
    return missing.select(
        "source_table",
        "column_name",
        "instance_id",
        "capture",
        "database_name",
        "principal_id",
        "row_count",
    )


def find_incomplete_exports(
    tables: Mapping[str, DataFrame], last_capture: int, min_row_ratio: float = 0.5
) -> DataFrame:
    """Return tables whose row count for an instance fell below ``min_row_ratio`` times that of the previous capture.

    The ``finding`` is ``instance_absent`` if the instance exported nothing, otherwise ``missing`` or ``shrunk``.
    Check this before a run, which would log every missing catalog row as revoked.
    """
    tagged_tables = (
        df.selectExpr("instance_id", "capture", f"'{name}' AS source_table")
        for name, df in tables.items()
    )
    instance_row_count = F.sum("row_count").over(
        Window.partitionBy("instance_id", "capture")
    )
    finding = (
        when(instance_row_count == 0, "instance_absent")
        .when(col("row_count") == 0, "missing")
        .otherwise("shrunk")
    )
    group_keys = ["instance_id", "capture", "source_table"]
    return (
        union_all(*tagged_tables)
        .groupBy(*group_keys)
        .count()
        .selectExpr(
            "instance_id",
            "source_table",
            "count",
            "posexplode(array(capture, capture + 1)) AS (age, capture)",
        )
        .filter(f"capture <= {last_capture}")
        .groupBy(*group_keys)
        .agg(
            expr("sum(if(age = 1, count, 0)) AS previous_rows"),
            expr("sum(if(age = 0, count, 0)) AS row_count"),
        )
        .withColumn("finding", finding)
        .filter(f"row_count < {min_row_ratio} * previous_rows")
    )


def compute_lookup_coverage(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each action and class code in the events, with its number of distinct names in the lookup table."""
    usage = (
        events.selectExpr(
            "instance_id",
            "stack(2, 'action', action_id, 'class', class_type) AS (lookup, code)",
        )
        .groupBy("lookup", "code")
        .agg(
            expr("count(*) AS events"), expr("count(DISTINCT instance_id) AS instances")
        )
    )
    lookup_names = union_all(
        lookups.actions.selectExpr("'action' AS lookup", "action_id AS code", "name"),
        lookups.classes.selectExpr(
            "'class' AS lookup", "class_type AS code", "class_type_desc AS name"
        ),
    )
    name_counts = lookup_names.groupBy("lookup", "code").agg(
        count_distinct(fold("name")).alias("names")
    )
    status_expr = "CASE names WHEN 0 THEN 'unknown' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status"
    coverage = usage.join(
        broadcast_if_small(name_counts), ["lookup", "code"], "left"
    ).fillna({"names": 0})
    return coverage.selectExpr(
        "lookup", "code", "names", status_expr, "events", "instances"
    )


def compute_ingest_funnel(events: DataFrame, lookups: Lookups) -> DataFrame:
    """Count each record once by ingestion outcome: stored by polling, or the first matching drop reason."""
    action_codes = lookups.actions.groupBy("action_id").agg(
        every(fold("name") == IMPERSONATE).alias("is_noise")
    )
    flagged_events = flag_exceptions(events, lookups.exceptions)
    drop_reason = (
        when(col("session_id") <= LAST_SYSTEM_SESSION, "system_session")
        .when(col("sequence_number") != 1, "fragment")
        .when(col("is_noise").isNull(), "unknown_action")
        .when(col("is_noise"), "impersonation")
        .when(col("is_excepted"), "exception")
    )
    classified_events = flagged_events.join(
        broadcast_if_small(action_codes), "action_id", "left"
    ).withColumn("reason", drop_reason)
    high_water_marks = get_high_water_marks_by_capture(
        classified_events.filter("reason IS NULL")
    )
    is_on_time = col("event_time") > greatest(
        "mark", timestamp_ntz_literal(INITIAL_HIGH_WATER_MARK)
    )
    outcome = coalesce("reason", when(is_on_time, "stored").otherwise("late")).alias(
        "outcome"
    )
    joined = join_dimension(
        classified_events, high_water_marks, ["instance_id", "capture"], "left"
    )
    return joined.groupBy("instance_id", "capture", outcome).agg(
        expr("count(*) AS events")
    )
