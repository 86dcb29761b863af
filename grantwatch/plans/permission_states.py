"""Permission states (granted, grantable or denied) and their transitions, which the snapshots do not record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    expr,
    lit,
    nullifzero,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from grantwatch.functions.text import fold, normalize_columns
from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.joins import join_dimension, prefilter_by_hash, union_all
from grantwatch.workspace import materialize

# In order of precedence: a permission with several rows takes the first state listed here that any of them has.
STATES = ("DENY", "GRANT_WITH_GRANT_OPTION", "GRANT")
GRANTED_STATES = STATES[1:]

_NAME_COLUMNS = (
    "database_name",
    "class_desc",
    "permission_name",
    "schema_name",
    "object_name",
    "column_name",
)


def state_rank() -> Column:
    """Return the 1-based position of ``state_desc`` in :data:`STATES`, or null if it is not listed."""
    return nullifzero(array_position(lit(list(STATES)), col("state_desc"))).cast("int")


def state_name(rank: Column | str) -> Column:
    """Return the state name for a rank."""
    return try_element_at(lit(list(STATES)), rank)


def _filter_multi_state_permissions(
    states: DataFrame, name_cols: list[str]
) -> DataFrame:
    """Keep all rows of permissions that have had more than one state, found by shuffling a hash of their keys."""
    key_hash = xxhash64("instance_id", "grantee_principal_id", *map(fold, name_cols))
    flagged_hashes = states.groupBy(key_hash.alias("_hash")).agg(
        (F.min(state_rank()) < F.max(state_rank())).alias("unsteady")
    )
    return prefilter_by_hash(
        states, key_hash, flagged_hashes.filter("unsteady").select("_hash")
    )


def _find_state_transitions(states: DataFrame, principals: DataFrame) -> DataFrame:
    """Find the state transitions at one permission level.

    Each permission collects at most three entries per capture, so a single shuffle finds all of its transitions.
    """
    name_cols = [name for name in _NAME_COLUMNS if name in states.columns]
    state_per_capture = "filter(seen, (now, i) -> now.capture IS DISTINCT FROM get(seen, i - 1).capture)"
    adjacent_states = (
        "transform(seen, (now, i) -> struct(now, get(seen, i - 1) AS before))"
    )
    transitions = materialize(
        _filter_multi_state_permissions(
            states.filter(col("state_desc").isin(*STATES)), name_cols
        )
        .groupBy("instance_id", "grantee_principal_id", *normalize_columns(*name_cols))
        .agg(
            sort_array(
                collect_set(struct("capture", state_rank().alias("rank")))
            ).alias("seen")
        )
        .filter("array_min(seen.rank) < array_max(seen.rank)")
        .withColumn("seen", expr(state_per_capture))
        .selectExpr("*", f"inline({adjacent_states})")
        .filter("before.capture = now.capture - 1 AND before.rank <> now.rank")
        .withColumn("run_id", col("now.capture"))
        .withColumns(
            {
                "old_state": state_name("before.rank"),
                "new_state": state_name("now.rank"),
            }
        )
        .drop("seen", "now", "before")
    )
    join_keys = {"instance_id": col("instance_id"), "run_id": col("capture")}
    join_keys["grantee_principal_id"] = col("principal_id")
    if "database_name" in name_cols:
        join_keys["database_name"] = fold("database_name")
    key_hash = xxhash64(*(col(name).cast("string") for name in join_keys))
    candidate_principals = prefilter_by_hash(
        principals.withColumns(join_keys),
        key_hash,
        transitions.select(key_hash).distinct(),
    )
    principal_names = candidate_principals.groupBy(*join_keys).agg(
        F.min("name").alias("principal_name")
    )
    return join_dimension(transitions, principal_names, list(join_keys), "left")


def find_state_changes(
    server_states: DataFrame,
    server_principals: DataFrame,
    database_states: DataFrame,
    database_principals: DataFrame,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Return the permissions whose state changed since the previous capture, excluding added and removed ones."""
    return union_all(
        _find_state_transitions(server_states, server_principals).withColumn(
            "level", lit("server")
        ),
        _find_state_transitions(database_states, database_principals).withColumn(
            "level", lit("database")
        ),
    ).withColumn("discover_change_date", schedule.run_time("run_id"))
