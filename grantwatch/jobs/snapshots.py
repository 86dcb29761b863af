"""Standalone snapshot and change log jobs, for teams that do not need the full audit run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from grantwatch.concurrency import run_concurrently
from grantwatch.functions.patterns import MATCH_ALL
from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.jobs.history import HistoryTransaction, get_pending_runs
from grantwatch.operators.joins import union_all
from grantwatch.operators.sizing import fits_one_task, has_hot_key
from grantwatch.plans.changes import change_log
from grantwatch.plans.permission_states import find_state_changes
from grantwatch.plans.snapshots import (
    find_orphaned_database_grants,
    database_grants,
    build_database_snapshot,
    build_server_snapshot,
    with_snapshot_time,
)
from grantwatch.sources.exports import Catalog, Exports, list_captures
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import (
    DANGLING_GRANTS,
    DATABASE,
    SERVER,
    STATE_CHANGE_LOG,
    PermissionLevel,
)
from grantwatch.workspace import materialize, scratch_scope


def read_snapshot(store: Store, level: PermissionLevel, id_snap: int) -> DataFrame:
    """Read the snapshot for a single run without scanning other runs' files."""
    return store.read(level.snapshots).filter(f"id_snap = {id_snap}")


def quarantine_dangling_grants(transaction: Transaction, grants_df: DataFrame) -> None:
    """Quarantine database grants with a missing member, role or grantee so they are not silently dropped."""
    transaction.append(DANGLING_GRANTS, find_orphaned_database_grants(grants_df))


def _should_partition_by_instance(catalog: Catalog) -> bool:
    """Return whether the catalog is too large for one task while each instance fits in one.

    In that case, a single shuffle is enough to both merge the grants and assign their ids.
    """
    grants_df = union_all(catalog.role_members, catalog.permissions)
    return not fits_one_task(grants_df, catalog.principals) and not has_hot_key(
        grants_df, "instance_id"
    )


def append_server_snapshot(
    transaction: HistoryTransaction,
    catalog: Catalog,
    directory: DataFrame,
    login_pattern: str = MATCH_ALL,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Append the server snapshot for the transaction's run."""
    catalog = catalog.at(transaction.run_id)
    by_instance = _should_partition_by_instance(catalog)
    snapshot_df = build_server_snapshot(catalog, directory, login_pattern, by_instance)
    return transaction.append_numbered(
        SERVER.snapshots, with_snapshot_time(snapshot_df, schedule), by_instance
    )


def append_database_snapshot(
    transaction: HistoryTransaction,
    catalog: Catalog,
    directory: DataFrame,
    login_pattern: str = MATCH_ALL,
    database_pattern: str = MATCH_ALL,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Append the database snapshot for the transaction's run and quarantine the orphaned grants it excludes."""
    catalog = catalog.at(transaction.run_id)
    grants_df = materialize(database_grants(catalog, directory, database_pattern))
    by_instance = _should_partition_by_instance(catalog)
    snapshot_df = build_database_snapshot(
        grants_df.repartition("instance_id") if by_instance else grants_df,
        login_pattern,
    )
    stored_df, _ = run_concurrently(
        transaction.store.spark,
        lambda: transaction.append_numbered(
            DATABASE.snapshots, with_snapshot_time(snapshot_df, schedule), by_instance
        ),
        lambda: quarantine_dangling_grants(transaction, grants_df),
    )
    return stored_df


def record_snapshots(
    store: Store,
    level: PermissionLevel,
    catalog: Catalog,
    directory: DataFrame,
    schedule: Schedule = WEEKLY,
) -> None:
    """Append one snapshot for each capture that is newer than the last one stored."""
    append_snapshot = (
        append_server_snapshot if level is SERVER else append_database_snapshot
    )
    for run_id in get_pending_runs(
        store, level.snapshots, list_captures(catalog.principals)
    ):
        with scratch_scope(store.spark):
            transaction = HistoryTransaction(store, run_id)
            append_snapshot(transaction, catalog, directory, schedule=schedule)
            transaction.commit()


def record_changes(
    store: Store,
    level: PermissionLevel,
    grants_df: DataFrame,
    run_ids: Iterable[int],
    null_safe: bool = False,
    schedule: Schedule = WEEKLY,
) -> None:
    """Append the changes for all pending runs in a single pass, writing each run to its own partition."""
    pending_runs = get_pending_runs(store, level.change_log, run_ids)
    if not pending_runs:
        return
    filtered_df = grants_df.filter(
        f"id_snap BETWEEN {pending_runs[0] - 1} AND {pending_runs[-1]}"
    )
    with scratch_scope(store.spark):
        transaction = HistoryTransaction(store, pending_runs[-1])
        transaction.append_numbered(
            level.change_log,
            change_log(filtered_df, level, pending_runs, null_safe, schedule),
        )
        transaction.commit()


def record_state_changes(store: Store, exports: Exports) -> None:
    """Append the permission state transitions (granted, grantable, denied) for each pending capture."""
    table_names = (
        "server_permission_states",
        "server_principals",
        "database_permission_states",
        "database_principals",
    )
    export_dfs = [exports.table(name) for name in table_names]
    pending_runs = get_pending_runs(
        store, STATE_CHANGE_LOG, list_captures(union_all(export_dfs[0], export_dfs[2]))
    )
    if not pending_runs:
        return
    filtered_dfs = (
        df.filter(f"capture BETWEEN {pending_runs[0] - 1} AND {pending_runs[-1]}")
        for df in export_dfs
    )
    with scratch_scope(store.spark):
        transaction = Transaction(store)
        transaction.append(
            STATE_CHANGE_LOG, find_state_changes(*filtered_dfs, exports.schedule)
        )
        transaction.progress[STATE_CHANGE_LOG.name] = pending_runs[-1]
        transaction.commit()
