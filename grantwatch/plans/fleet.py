"""Audit tables derived directly from an export directory, for queries that do not need the store."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grantwatch.operators.versions import consecutive_pairs, diff_sets
from grantwatch.plans import snapshots
from grantwatch.plans.changes import change_log
from grantwatch.plans.events import impersonations, ingest_events, polled_history
from grantwatch.sources.exports import (
    Catalog,
    Exports,
    list_captures,
    get_latest_capture,
)
from grantwatch.tables import DATABASE, SERVER


def _filter_captures(catalog: Catalog, captures: tuple[int, ...]) -> Catalog:
    return catalog.at(*captures) if captures else catalog


class Fleet(Exports):
    """Export reader that also derives the audit tables for all logins and databases."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read one export. Its files are listed only once, so every part of a query sees the same files."""
        if name not in self._tables:
            self._tables[name] = super().table(name)
        return self._tables[name]

    @cached_property
    def run_ids(self) -> list[int]:
        """The run ids, one per capture of the server catalog."""
        return list_captures(self.table("server_principals"))

    @property
    def last_run(self) -> int:
        """The latest run, or 0 if nothing was captured."""
        return max(self.run_ids, default=0)

    @cached_property
    def last_database_capture(self) -> int:
        """The latest capture of the database catalogs, or 0 if there is none."""
        return get_latest_capture(self.table("database_principals"))

    def server_grants(self, *captures: int) -> DataFrame:
        """Return the server grants for ``captures`` (default: all), for queries that tolerate duplicates."""
        return snapshots.server_grants(
            _filter_captures(self.server_catalog(), captures), self.directory()
        )

    def server_snapshots(self, *captures: int) -> DataFrame:
        """Return the server snapshots for ``captures`` (default: all)."""
        return snapshots.build_server_snapshot(
            _filter_captures(self.server_catalog(), captures), self.directory()
        )

    def database_grants(self, *captures: int) -> DataFrame:
        """Return the database grants for ``captures`` (default: all), including duplicates and unresolved grants."""
        return snapshots.database_grants(
            _filter_captures(self.database_catalog(), captures), self.directory()
        )

    def resolved_database_grants(self) -> DataFrame:
        """Return the database grants whose principals exist, for all captures and without deduplication."""
        return snapshots.resolved_database_grants(self.database_grants())

    def database_snapshots(self, *captures: int, by_grant: bool = False) -> DataFrame:
        """Return the database snapshots for ``captures`` (default: all)."""
        return snapshots.build_database_snapshot(
            self.database_grants(*captures), by_grant=by_grant
        )

    def folded_database_snapshots(self, *captures: int) -> DataFrame:
        """Return the database snapshots for ``captures`` (default: all), with normalized text."""
        return snapshots.build_normalized_database_snapshot(
            self.database_grants(*captures)
        )

    def server_changes(self) -> DataFrame:
        """Return the server change log for all runs, without row ids."""
        return change_log(
            self.server_grants(), SERVER, self.run_ids, schedule=self.schedule
        )

    def database_changes(self) -> DataFrame:
        """Return the database change log for all runs, without row ids."""
        return change_log(
            self.resolved_database_grants(),
            DATABASE,
            self.run_ids,
            schedule=self.schedule,
        )

    def folded_database_changes(self) -> DataFrame:
        """Return the database change log for all runs, with normalized names and without timestamps."""
        return diff_sets(
            self.folded_database_snapshots(), "id_snap", consecutive_pairs(self.run_ids)
        )

    def history(self) -> DataFrame:
        """Return all accepted events, including late-arriving ones."""
        return ingest_events(self.events(), self.lookups(), self.schedule)

    def polled_history(self) -> DataFrame:
        """Return the accepted events that incremental loading by high-water mark keeps, without row ids."""
        return polled_history(self.events(), self.lookups(), self.schedule)

    def impersonations(self) -> DataFrame:
        """Return the raw records of successful impersonations."""
        return impersonations(self.events(), self.table("audit_actions"))
