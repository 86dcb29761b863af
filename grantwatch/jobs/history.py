"""Append rows with sequential ids to the history tables.

Each commit also writes stats for the rows it added, per table and instance. The next run reads its last ids and
high-water marks from these stats, so it never has to scan the history.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.joins import union_all
from grantwatch.plans.events import get_high_water_marks
from grantwatch.plans.numbering import assign_row_ids
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.tables import AUDIT_HISTORY, HISTORY_TALLIES, HistoryTable


def compute_run_stats(dfs_by_table: Mapping[HistoryTable, DataFrame]) -> DataFrame:
    """Compute the row count, id range and event time range per table, instance and run."""
    tagged_dfs = (
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "instance_id",
            f"{table.partition_by} AS run_id",
            "id",
            (
                "event_time"
                if table is AUDIT_HISTORY
                else "CAST(NULL AS TIMESTAMP_NTZ) AS event_time"
            ),
        )
        for table, df in dfs_by_table.items()
    )
    return (
        union_all(*tagged_dfs)
        .groupBy("table_name", "instance_id", "run_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(id) AS first_id"),
            expr("max(id) AS last_id"),
            expr("min(event_time) AS first_event_time"),
            expr("max(event_time) AS last_event_time"),
        )
    )


def _read_run_stats(store: Store, table: HistoryTable) -> DataFrame:
    return store.read(HISTORY_TALLIES).filter(f"table_name = '{table.name}'")


def read_last_ids(store: Store, table: HistoryTable) -> DataFrame:
    """Read the last ``id`` assigned in a table, per instance and committed run."""
    return _read_run_stats(store, table).selectExpr("instance_id", "last_id AS id")


def read_high_water_marks(store: Store, schedule: Schedule = WEEKLY) -> DataFrame:
    """Read the high-water ``mark`` of each instance that has events in the stored history."""
    last_event_times = _read_run_stats(store, AUDIT_HISTORY).withColumnRenamed(
        "last_event_time", "event_time"
    )
    return get_high_water_marks(last_event_times, schedule)


def get_pending_runs(store: Store, table: Table, run_ids: Iterable[int]) -> list[int]:
    """Return the run ids after the last one committed to a table, in ascending order."""
    last_run_id = store.progress(table.name)
    return sorted(
        run_id for run_id in run_ids if last_run_id is None or run_id > last_run_id
    )


class HistoryTransaction(Transaction):
    """A transaction that appends to history tables, covering all runs up to ``run_id``."""

    def __init__(self, store: Store, run_id: int):
        super().__init__(store)
        self.run_id = run_id
        self.added: dict[HistoryTable, DataFrame] = {}
        self._tallies: DataFrame | None = None

    def append_numbered(
        self, table: HistoryTable, df: DataFrame, by_instance: bool = False
    ) -> DataFrame:
        """Append rows with ids continuing from each instance's last stored id, and return the written rows."""
        if self._tallies is not None:
            raise ValueError(
                "The tallies are written; no more history can be added to this transaction."
            )
        self.added[table] = self.append(
            table,
            assign_row_ids(df, table, read_last_ids(self.store, table), by_instance),
        )
        self.progress[table.name] = self.run_id
        return self.added[table]

    def tallies(self) -> DataFrame:
        """Return the run stats for all appended history rows, writing them on the first call."""
        if self._tallies is None:
            self._tallies = self.append(HISTORY_TALLIES, compute_run_stats(self.added))
        return self._tallies

    def commit(self) -> None:
        """Commit the rows and their run stats atomically."""
        self.tallies()
        super().commit()
