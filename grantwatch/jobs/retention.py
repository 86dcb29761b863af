"""Move expired runs from the live store to an archive.

The archive commits before the live store, and readers use the last archived run id recorded in the live store, so a
failure at any point neither loses nor duplicates rows. Run stats stay in the live store, preserving each instance's
last ids and high-water mark.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from grantwatch.concurrency import run_concurrently
from grantwatch.session import use_small_tasks
from grantwatch.sources.formats import create_empty_df
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import HISTORY_TABLES, RUNS, HistoryTable

_ARCHIVE_KEY = "archive"
_ARCHIVED_THROUGH_KEY = "archived_through"


def read_archive(store: Store, table: HistoryTable) -> DataFrame:
    """Read a history table's archived rows. Filtering by run prunes the scan to that run's files."""
    archived_through = store.progress(_ARCHIVED_THROUGH_KEY)
    if archived_through is None:
        return create_empty_df(store.spark, table.schema)
    return (
        _open_archive(store, None)
        .read(table)
        .filter(col(table.partition_by) <= archived_through)
    )


def read_with_archive(store: Store, table: HistoryTable) -> DataFrame:
    """Read all rows of a history table, both live and archived."""
    return store.read(table).unionByName(read_archive(store, table))


def _open_archive(store: Store, archive_dir: str | None) -> Store:
    return Store(
        store.spark,
        archive_dir or store.progress(_ARCHIVE_KEY) or f"{store.root}/archive",
    )


def _copy_to_archive(store: Store, archive: Store, cutoff_run_id: int) -> None:
    """Copy live rows up to and including ``cutoff_run_id`` to the archive, replacing any left by a failed attempt."""
    transaction = Transaction(archive)
    archived_through = store.progress(_ARCHIVED_THROUGH_KEY)

    def copy_table(table: HistoryTable) -> None:
        runs_by_folder = archive.partitions(table)
        transaction.retire(
            [
                folder
                for folder in runs_by_folder
                if archived_through is None
                or max(runs_by_folder[folder]) > archived_through
            ]
        )
        transaction.append(
            table, store.read(table).filter(col(table.partition_by) <= cutoff_run_id)
        )

    if (
        archive.version()
        and archived_through is None
        and archive.progress(_ARCHIVE_KEY) != store.root
    ):
        raise ValueError(
            f"{archive.root} holds something other than the archive of {store.root}."
        )
    with use_small_tasks(store.spark):
        run_concurrently(
            store.spark, *(partial(copy_table, table) for table in HISTORY_TABLES)
        )
    transaction.progress[_ARCHIVE_KEY] = store.root
    transaction.commit()


def _remove_from_live(
    transaction: Transaction, table: HistoryTable, cutoff_run_id: int
) -> None:
    """Retire the folders containing expired runs. Only compacted folders that also hold later runs are rewritten."""
    runs_by_folder = transaction.store.partitions(table)
    expired_folders = [
        folder
        for folder in runs_by_folder
        if min(runs_by_folder[folder]) <= cutoff_run_id
    ]
    transaction.retire(expired_folders)
    if folders_to_rewrite := [
        folder
        for folder in expired_folders
        if max(runs_by_folder[folder]) > cutoff_run_id
    ]:
        df = transaction.store.read_folders(table, folders_to_rewrite)
        transaction.append(table, df.filter(col(table.partition_by) > cutoff_run_id))


def list_committed_runs(store: Store) -> list[int]:
    """Return the ids of the store's committed runs in ascending order."""
    return sorted(store.read(RUNS).agg(collect_set("id_snap")).first()[0])


def apply_retention(
    store: Store, keep_runs: int, archive_dir: str | None = None
) -> None:
    """Keep the latest ``keep_runs`` runs in the history tables and move older rows to the archive.

    The archive is located inside the store unless the first call specifies ``archive_dir``.
    """
    if keep_runs < 1:
        raise ValueError(
            "The latest run must stay, because the next one is compared with it."
        )
    archived_through = store.progress(_ARCHIVED_THROUGH_KEY)
    if archived_through is not None and archive_dir not in (
        None,
        store.progress(_ARCHIVE_KEY),
    ):
        raise ValueError(f"{store.root} already has its archive in another folder.")
    expired_run_ids = list_committed_runs(store)[:-keep_runs]
    if not expired_run_ids or (
        archived_through is not None and expired_run_ids[-1] <= archived_through
    ):
        return
    transaction = Transaction(store)
    _copy_to_archive(store, _open_archive(store, archive_dir), expired_run_ids[-1])
    for table in HISTORY_TABLES:
        _remove_from_live(transaction, table, expired_run_ids[-1])
    transaction.progress |= {
        _ARCHIVED_THROUGH_KEY: expired_run_ids[-1],
        _ARCHIVE_KEY: archive_dir or store.progress(_ARCHIVE_KEY),
    }
    transaction.commit()
