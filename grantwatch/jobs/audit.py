"""The audit job: snapshot server and database permissions, load new events, log changes and queue reports.

Each run is a single transaction. If it fails partway, none of its writes are visible to readers, and the next
invocation retries the run using only the state in the store.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from grantwatch.concurrency import run_concurrently
from grantwatch.functions.patterns import MATCH_ALL
from grantwatch.functions.times import SingleRunSchedule
from grantwatch.jobs.events import append_new_events
from grantwatch.jobs.history import HistoryTransaction
from grantwatch.jobs.intake import read_events
from grantwatch.jobs.reports import append_messages, compose_reports, has_recipients
from grantwatch.jobs.retention import read_with_archive
from grantwatch.jobs.snapshots import (
    append_database_snapshot,
    append_server_snapshot,
    read_snapshot,
)
from grantwatch.operators.joins import union_all
from grantwatch.operators.sizing import fits_one_task
from grantwatch.plans.changes import build_run_change_log
from grantwatch.plans.outbox import build_report_subjects
from grantwatch.session import use_small_tasks
from grantwatch.sources.exports import (
    Exports,
    as_run,
    filter_by_captures,
    list_captures,
)
from grantwatch.sources.formats import create_empty_df
from grantwatch.sources.store import Store
from grantwatch.tables import (
    AUDIT_HISTORY,
    DANGLING_GRANTS,
    DATABASE,
    HISTORY_TABLES,
    OUTBOX,
    OUTBOX_CHUNKS,
    RUNS,
    SERVER,
    HISTORY_TALLIES,
    PermissionLevel,
)
from grantwatch.workspace import materialize, scratch_scope

RUN_COUNT_TABLES = {
    "server_grants": SERVER.snapshots,
    "database_grants": DATABASE.snapshots,
    "new_events": AUDIT_HISTORY,
    "server_changes": SERVER.change_log,
    "database_changes": DATABASE.change_log,
}

_PATTERNS_KEY = "patterns"
_LAST_RUN_KEY = "last_run"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditSettings:
    """The scope and report recipients of an audit run.

    The patterns filter snapshots before they are stored, so changing them between runs produces change log entries.
    They never apply to events. ``null_safe`` excludes logins that the directory cannot resolve from the change log.
    """

    login_pattern: str = MATCH_ALL
    database_pattern: str = MATCH_ALL
    recipients: str | None = None
    null_safe: bool = False


class Run(NamedTuple):
    """A run's id within its store, the catalog capture that it audits, and its local time."""

    id: int
    capture: int
    time: datetime


def last_run(store: Store) -> Run | None:
    """Return the latest committed run, or None if there is none."""
    checkpoint = store.progress(_LAST_RUN_KEY)
    return checkpoint and Run(
        checkpoint["id"],
        checkpoint["capture"],
        datetime.fromisoformat(checkpoint["time"]),
    )


class AuditRun:
    """The steps of one audit run. Their writes become visible only when :meth:`execute` commits."""

    def __init__(
        self,
        store: Store,
        exports: Exports,
        events: DataFrame,
        run: Run,
        settings: AuditSettings,
    ):
        self.store = store
        self.exports = exports
        self.events = events
        self.run = run
        self.settings = settings
        self.schedule = SingleRunSchedule(
            run.time, utc_offset=exports.schedule.utc_offset
        )
        self.is_baseline = run.id <= 1
        self.transaction = HistoryTransaction(store, run.id)

    def snapshot_servers(self) -> DataFrame:
        """Append a snapshot of server-level grants."""
        catalog = self.exports.server_catalog().as_run(self.run.capture, self.run.id)
        directory = self.exports.directory()
        settings = self.settings
        return append_server_snapshot(
            self.transaction, catalog, directory, settings.login_pattern, self.schedule
        )

    def snapshot_databases(self) -> DataFrame:
        """Append a snapshot of database-level grants and quarantine dangling grants."""
        catalog = self.exports.database_catalog().as_run(self.run.capture, self.run.id)
        directory = self.exports.directory()
        settings = self.settings
        return append_database_snapshot(
            self.transaction,
            catalog,
            directory,
            settings.login_pattern,
            settings.database_pattern,
            self.schedule,
        )

    def load_events(self) -> DataFrame:
        """Append the events that are newer than each instance's high-water mark."""
        return append_new_events(
            self.transaction,
            self.events,
            self.exports.lookups(),
            self.run.capture,
            self.schedule,
        )

    def log_changes(self, level: PermissionLevel, snapshot: DataFrame) -> DataFrame:
        """Diff this run's snapshot against the previous run's and append the result to the change log."""
        if self.is_baseline:
            return create_empty_df(self.store.spark, level.change_log.schema)
        snapshots = snapshot.unionByName(
            read_snapshot(self.store, level, self.run.id - 1)
        )
        changes = build_run_change_log(
            snapshots, level, self.run.id, self.settings.null_safe, self.schedule
        )
        if not fits_one_task(changes):
            # Assigning ids reads the input twice, and the diff is far smaller than the snapshots it is computed from.
            changes = materialize(changes)
        return self.transaction.append_numbered(level.change_log, changes)

    def queue_reports(
        self, server_log: DataFrame, database_log: DataFrame, history: DataFrame
    ) -> None:
        """Queue a message for each instance with changes or new events in this run."""
        if has_recipients(self.settings.recipients):
            subjects = build_report_subjects(
                as_run(self.exports.targets(), self.run.capture, self.run.id),
                self.schedule,
            )
            chunks = compose_reports(server_log, database_log, history)
            append_messages(
                self.transaction, chunks, subjects, self.settings.recipients
            )

    def record(self) -> None:
        """Record the run's time, patterns and row counts for each instance in the capture or with rows written."""
        catalog_instances = filter_by_captures(
            self.exports.table("server_principals"), self.run.capture
        ).select("instance_id")
        count_exprs = [
            expr(f"sum(if(table_name = '{table.name}', row_count, 0)) AS {name}")
            for name, table in RUN_COUNT_TABLES.items()
        ]
        metadata_columns = {
            "id_snap": lit(self.run.id),
            "run_time": self.schedule.run_time(lit(self.run.id)),
            "login_pattern": lit(self.settings.login_pattern),
            "database_pattern": lit(self.settings.database_pattern),
            "status": lit("baseline" if self.is_baseline else "compared"),
            "reported": expr("new_events + server_changes + database_changes > 0"),
        }
        by_instance = union_all(self.transaction.tallies(), catalog_instances).groupBy(
            "instance_id"
        )
        run_summary = by_instance.agg(
            *count_exprs, expr("any(table_name IS NULL) AS in_catalog")
        ).withColumns(metadata_columns)
        self.transaction.append(RUNS, run_summary)
        self.transaction.progress[_LAST_RUN_KEY] = self.run._asdict() | {
            "time": self.run.time.isoformat()
        }

    def _note_patterns(self) -> None:
        patterns = [self.settings.login_pattern, self.settings.database_pattern]
        if self.store.progress(_PATTERNS_KEY, patterns) != patterns:
            _log.warning(
                "Run %d has new patterns; what enters or leaves them is logged as changed.",
                self.run.id,
            )
        self.transaction.progress[_PATTERNS_KEY] = patterns

    def execute(self) -> None:
        """Run all steps and commit. Independent steps run concurrently."""
        spark = self.store.spark
        self._note_patterns()
        with scratch_scope(spark), use_small_tasks(spark):
            findings = run_concurrently(
                spark,
                lambda: self.log_changes(SERVER, self.snapshot_servers()),
                lambda: self.log_changes(DATABASE, self.snapshot_databases()),
                self.load_events,
            )
            run_concurrently(spark, lambda: self.queue_reports(*findings), self.record)
            self.transaction.commit()


def summarize_runs(store: Store) -> DataFrame:
    """Return the status and row counts of each committed run, per instance in its capture."""
    return (
        store.read(RUNS)
        .filter("in_catalog")
        .select("instance_id", "id_snap", "status", *RUN_COUNT_TABLES, "reported")
    )


def summarize_runs_with_timestamps(store: Store) -> DataFrame:
    """Return row counts per run and instance, with the timestamps of the rows written and the message subject."""
    timestamp_columns = ("date_snap", "discover_change_date", "revoked_date_snap")
    revoked_date_expr = (
        "if(permission_change = 'REVOKE', date_snap, NULL) AS revoked_date_snap"
    )
    timestamp_dfs = []
    for level in (SERVER, DATABASE):
        snapshots, changes = (
            read_with_archive(store, table)
            for table in (level.snapshots, level.change_log)
        )
        timestamp_dfs.append(snapshots.select("instance_id", "id_snap", "date_snap"))
        timestamp_dfs.append(
            changes.selectExpr(
                "instance_id",
                "run_id AS id_snap",
                "discover_change_date",
                revoked_date_expr,
            )
        )
    keys = ["instance_id", "id_snap"]
    timestamps = (
        union_all(*timestamp_dfs)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in timestamp_columns))
    )
    subjects = store.read(OUTBOX).selectExpr(
        "instance_id", "run_id AS id_snap", "subject"
    )
    return (
        summarize_runs(store)
        .select(*keys, *RUN_COUNT_TABLES)
        .join(timestamps, keys, "left")
        .join(subjects, keys, "left")
    )


def _open_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    store.create(
        *HISTORY_TABLES, DANGLING_GRANTS, OUTBOX, OUTBOX_CHUNKS, RUNS, HISTORY_TALLIES
    )
    return store


def run_audit(
    spark: SparkSession,
    exports_dir: str,
    store_dir: str,
    login_pattern: str = MATCH_ALL,
    database_pattern: str = MATCH_ALL,
    recipients: str | None = None,
    audit_path: str | None = None,
    *,
    null_safe: bool = False,
    through: int | None = None,
) -> DataFrame:
    """Audit every unprocessed capture up to and including ``through``, and return the summary of all runs.

    Each run takes its time from the schedule. Its id is its capture number, offset by any extra on-demand runs.
    ``audit_path`` is a glob for exported audit files; if omitted, events are read from the exported events table.
    See :class:`AuditSettings` for the other options.
    """
    settings = AuditSettings(login_pattern, database_pattern, recipients, null_safe)
    exports = Exports(spark, exports_dir)
    store = _open_store(spark, store_dir)
    previous_run = last_run(store)
    run_id_offset = previous_run.id - previous_run.capture if previous_run else 0
    pending_runs = [
        Run(capture + run_id_offset, capture, exports.schedule.time_of(capture))
        for capture in list_captures(exports.table("server_principals"))
        if (not previous_run or capture > previous_run.capture)
        and (through is None or capture <= through)
    ]
    if pending_runs:
        events = read_events(store, exports, audit_path, pending_runs[0].capture)
        for run in pending_runs:
            AuditRun(store, exports, events, run, settings).execute()
    return summarize_runs(store)


def run_audit_at(
    spark: SparkSession,
    exports_dir: str,
    store_dir: str,
    run_time: datetime,
    settings: AuditSettings = AuditSettings(),
    audit_path: str | None = None,
    capture: int | None = None,
) -> DataFrame:
    """Run one audit at the given local time, using the next run id, and return the summary of all runs.

    Audits the catalogs of ``capture`` (the latest by default) against the previous run. Audit files need not specify
    a capture. Rerunning with the last run's time is a no-op; an earlier time raises ``ValueError``.
    """
    exports = Exports(spark, exports_dir)
    store = _open_store(spark, store_dir)
    previous_run = last_run(store)
    captures = list_captures(exports.table("server_principals"))
    capture = max(captures, default=None) if capture is None else capture
    if capture not in captures:
        raise ValueError(
            f"{exports.root} has no such capture of the server catalog; every grant would look revoked."
        )
    if previous_run and (
        run_time < previous_run.time or capture < previous_run.capture
    ):
        raise ValueError(
            f"Run {previous_run.id} has already audited capture {previous_run.capture} at {previous_run.time}."
        )
    if not previous_run or run_time > previous_run.time:
        run = Run(previous_run.id + 1 if previous_run else 1, capture, run_time)
        AuditRun(
            store,
            exports,
            read_events(store, exports, audit_path, capture),
            run,
            settings,
        ).execute()
    return summarize_runs(store)
