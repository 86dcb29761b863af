"""The exception list, stored as a table and edited by command. Each edit takes effect in the next run or batch.

The list has its own commit log, so it can be edited while a run or a stream is writing to the store.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from grantwatch.operators.ordering import number_rows
from grantwatch.sources.exports import Lookups
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import EXCEPTION_LIST
from grantwatch.workspace import scratch_scope

ENTRY_COLUMNS = ("session_server_principal_name", "statement")

_HIGHEST_ID_KEY = "highest_exception_id"


class ExceptionList:
    """The routine statements that a store's jobs ignore. The exported list applies until this one is first written."""

    def __init__(self, store: Store):
        self._store = Store(store.spark, f"{store.root}/exceptions")

    @property
    def is_kept(self) -> bool:
        """Whether the store has its own exception list."""
        return self._store.version() > 0

    def entries(self) -> DataFrame:
        """Return a snapshot of the current entries. Later edits do not affect the returned DataFrame."""
        return self._store.read(EXCEPTION_LIST)

    def applied_to(self, lookups: Lookups) -> Lookups:
        """Return the lookups with their exceptions overridden by the store's list, if it has one."""
        return replace(lookups, exceptions=self.entries()) if self.is_kept else lookups

    def _append(self, transaction: Transaction, entries: DataFrame) -> DataFrame:
        added_entries = transaction.append(EXCEPTION_LIST, entries)
        previous_max_id = lit(self._store.progress(_HIGHEST_ID_KEY))
        (transaction.progress[_HIGHEST_ID_KEY],) = added_entries.agg(
            greatest(F.max("id"), previous_max_id)
        ).first()
        transaction.commit()
        return added_entries

    def start_from(self, exported_entries: DataFrame) -> None:
        """Initialize the list from exported entries, preserving their ids. No-op if the store already has a list."""
        if not self.is_kept:
            self._append(Transaction(self._store), exported_entries)

    def add(self, entries: DataFrame) -> DataFrame:
        """Add (login, statement) entries with ids continuing from the highest ever assigned, and return them."""
        transaction = Transaction(self._store)
        max_id = self._store.progress(_HIGHEST_ID_KEY) or 0
        with scratch_scope(self._store.spark):
            numbered_entries = number_rows(
                entries.toDF(*ENTRY_COLUMNS),
                [],
                [col(name) for name in ENTRY_COLUMNS],
                "id",
            )
            return self._append(
                transaction, numbered_entries.withColumn("id", col("id") + max_id)
            )

    def remove(self, condition: Column) -> None:
        """Remove the entries that match a condition. Their ids are never reused."""
        transaction = Transaction(self._store)
        transaction.replace(
            EXCEPTION_LIST, self.entries().filter(~condition.eqNullSafe(True))
        )
        transaction.commit()
