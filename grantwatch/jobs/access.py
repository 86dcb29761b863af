"""Maintain compact tables of current database access and historical grant lifetimes."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from grantwatch.functions.text import normalize_columns
from grantwatch.functions.times import WEEKLY, Schedule, timestamp_ntz_literal
from grantwatch.jobs.history import get_pending_runs
from grantwatch.operators.joins import anti_join_wide_keys
from grantwatch.operators.versions import GRANT, find_version_ranges
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import CURRENT_ACCESS, DATABASE_GRANT_COLUMNS, GRANT_LIFETIMES

BASELINE_RUN = 1

_GRANT_KEY = ["instance_id", *DATABASE_GRANT_COLUMNS]


def _select_normalized_grants(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "instance_id", *normalize_columns(*DATABASE_GRANT_COLUMNS), *extra_columns
    )


def _publish_access(store: Store, current_access: DataFrame, run_id: int) -> None:
    transaction = Transaction(store)
    transaction.replace(CURRENT_ACCESS, current_access)
    transaction.progress[CURRENT_ACCESS.name] = run_id
    transaction.commit()


def apply_changes(current_access: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one run's changes to current access: a GRANT upserts the grant and a REVOKE deletes it."""
    changes = _select_normalized_grants(changes, "permission_change", "run_id")
    upserts = changes.filter(col("permission_change") == GRANT).selectExpr(
        *_GRANT_KEY, "run_id AS since_run"
    )
    return anti_join_wide_keys(current_access, changes, _GRANT_KEY).unionByName(upserts)


def merge_current_access(
    store: Store, snapshots: DataFrame, change_log: DataFrame, run_ids: Iterable[int]
) -> None:
    """Initialize the current access table from the baseline snapshot if needed, then merge each pending run."""
    if store.progress(CURRENT_ACCESS.name) is None:
        baseline = _select_normalized_grants(
            snapshots.filter(f"id_snap = {BASELINE_RUN}")
        )
        _publish_access(
            store, baseline.withColumn("since_run", lit(BASELINE_RUN)), BASELINE_RUN
        )
    for run_id in get_pending_runs(store, CURRENT_ACCESS, run_ids):
        merged = apply_changes(
            store.read(CURRENT_ACCESS), change_log.filter(f"run_id = {run_id}")
        )
        _publish_access(store, merged, run_id)


def compute_grant_lifetimes(
    snapshots: DataFrame, last_snap: int, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per grant and range of consecutive snapshots that contain it.

    A range that reaches ``last_snap`` is open-ended and has a null ``valid_to``.
    """
    is_closed = col("last_snap") != last_snap
    return (
        find_version_ranges(
            _select_normalized_grants(snapshots, "id_snap"),
            "id_snap",
            "first_snap",
            "last_snap",
        )
        .withColumn("valid_from", schedule.run_time("first_snap"))
        .withColumn(
            "valid_to", when(is_closed, schedule.run_time(col("last_snap") + 1))
        )
    )


def get_access_as_of(lifetimes: DataFrame, local_time: datetime) -> DataFrame:
    """Return the grants in the latest snapshot at or before ``local_time``."""
    as_of = timestamp_ntz_literal(local_time)
    return lifetimes.filter(
        (col("valid_from") <= as_of) & coalesce(col("valid_to") > as_of, lit(True))
    )


def compact_snapshots(
    store: Store, snapshots: DataFrame, last_snap: int, schedule: Schedule = WEEKLY
) -> None:
    """Overwrite the grant lifetimes table, a much smaller form from which every snapshot can be reconstructed."""
    transaction = Transaction(store)
    transaction.replace(
        GRANT_LIFETIMES, compute_grant_lifetimes(snapshots, last_snap, schedule)
    )
    transaction.commit()
