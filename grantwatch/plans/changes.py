"""Change detection between permission snapshots.

GRANT means that a row was added and REVOKE that one was removed. There is no update type: if a compared value
changes, the old row is revoked and the new one granted. Catalogs do not record whether a permission is granted or
denied, so a new denial also appears as GRANT.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from grantwatch.functions.text import build_comparison_keys
from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.versions import (
    consecutive_pairs,
    diff_series,
    diff_versions,
    collect_versions_by_key,
)
from grantwatch.plans.snapshots import deduplicate_grants, with_snapshot_time
from grantwatch.tables import PermissionLevel


def find_changed_grants(
    grants: DataFrame,
    level: PermissionLevel,
    run_ids: Iterable[int],
    null_safe: bool = False,
) -> DataFrame:
    """Return each run's grants added or removed since the previous snapshot, with their original values.

    By default nulls never match, so a login that the directory cannot resolve is revoked and granted again in
    every run, which keeps it visible in reports. With ``null_safe`` it is reported only when it changes.

    ``grants`` need not be deduplicated into snapshots first: only the few changed rows are deduplicated here.
    """
    grant_cols = [
        name
        for name in level.snapshots.schema.names
        if name not in ("instance_id", "id", "date_snap")
    ]
    keys = build_comparison_keys(grants, *level.match_on)
    pairs = consecutive_pairs(run_ids)
    changes = diff_series(
        grants.selectExpr("instance_id", *grant_cols), keys, "id_snap", pairs, null_safe
    )
    return deduplicate_grants(
        changes.selectExpr("instance_id", "run_id", "permission_change", *grant_cols)
    )


def _to_log_entries(
    changes: DataFrame, level: PermissionLevel, schedule: Schedule
) -> DataFrame:
    entries = changes.withColumn("discover_change_date", schedule.run_time("run_id"))
    return entries.selectExpr(
        *(name for name in level.change_log.schema.names if name != "id")
    )


def change_log(
    grants: DataFrame,
    level: PermissionLevel,
    run_ids: Iterable[int],
    null_safe: bool = False,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Return the changed grants as log entries, with their snapshot time and the time of the run that detected them."""
    return _to_log_entries(
        with_snapshot_time(
            find_changed_grants(grants, level, run_ids, null_safe), schedule
        ),
        level,
        schedule,
    )


def build_run_change_log(
    snapshots: DataFrame,
    level: PermissionLevel,
    run_id: int,
    null_safe: bool = False,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Build one run's :func:`change_log` from its stored snapshot and the previous one, using a single shuffle."""
    keys = build_comparison_keys(snapshots, *level.match_on)
    changes = diff_versions(
        snapshots, keys, "id_snap", consecutive_pairs([run_id]), null_safe
    )
    return _to_log_entries(changes, level, schedule)


def find_unchanged_grants(
    snapshots: DataFrame, level: PermissionLevel, run_id: int, null_safe: bool = False
) -> DataFrame:
    """Return the matching rows from both a run's snapshot and the previous one."""
    snapshot_pair = snapshots.filter(f"id_snap IN ({run_id - 1}, {run_id})")
    versions = collect_versions_by_key(
        snapshot_pair,
        build_comparison_keys(snapshot_pair, *level.match_on),
        "id_snap",
        null_safe,
    )
    return (
        snapshot_pair.withColumn("_sides", size(versions))
        .filter("_sides = 2")
        .drop("_sides")
    )
