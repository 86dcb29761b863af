"""Trial runs of each job: read an exports directory, write to a new shared scratch store, and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from grantwatch.analytics.exception_list import find_exception_candidates
from grantwatch.concurrency import run_concurrently
from grantwatch.jobs import (
    access,
    events,
    policy,
    reports,
    retention,
    snapshots,
    upkeep,
)
from grantwatch.jobs.audit import AuditRun, AuditSettings, Run, run_audit
from grantwatch.jobs.exceptions import ExceptionList
from grantwatch.plans.fleet import Fleet
from grantwatch.plans.numbering import assign_row_ids
from grantwatch.plans.outbox import build_report_subjects
from grantwatch.plans.reports import DATABASE_SECTION, SERVER_SECTION
from grantwatch.plans.snapshots import build_database_snapshot as snapshot_of
from grantwatch.sources.exports import Exports, list_captures
from grantwatch.sources.store import Transaction, create_scratch_store
from grantwatch.tables import (
    AUDIT_HISTORY,
    AUDIT_SPECIFICATION,
    CURRENT_ACCESS,
    DATABASE,
    DATABASE_CHANGE_REPORT,
    EVENT_HISTORY,
    GRANT_LIFETIMES,
    SERVER,
    SERVER_CHANGE_REPORT,
    STATE_CHANGE_LOG,
)
from grantwatch.workspace import materialize

TRIAL_RECIPIENTS = "audit@example.invalid"


def audit_run(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Run the full audit once per capture and return the summary per run and instance."""
    return run_audit(
        spark,
        exports_dir,
        create_scratch_store(spark).root,
        recipients=TRIAL_RECIPIENTS,
    )


def audit_run_scoped(
    spark: SparkSession,
    exports_dir: str,
    login_pattern: str = "hq\\%",
    database_pattern: str = "[a-m]%",
) -> DataFrame:
    """Run the full audit for the logins and databases that match the patterns."""
    return run_audit(
        spark,
        exports_dir,
        create_scratch_store(spark).root,
        login_pattern,
        database_pattern,
        TRIAL_RECIPIENTS,
    )


def audit_run_restart(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Simulate a failure between the last run's two snapshots, restart twice, and recount the stored history."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    run_audit(
        spark,
        exports_dir,
        store.root,
        recipients=TRIAL_RECIPIENTS,
        through=fleet.last_run - 1,
    )
    interrupted_run = Run(
        fleet.last_run, fleet.last_run, fleet.schedule.time_of(fleet.last_run)
    )
    AuditRun(
        store,
        fleet,
        fleet.events(),
        interrupted_run,
        AuditSettings(recipients=TRIAL_RECIPIENTS),
    ).snapshot_servers()
    for _ in range(2):
        run_audit(spark, exports_dir, store.root, recipients=TRIAL_RECIPIENTS)
    return upkeep.recount_history(store).drop("place")


def store_retention(
    spark: SparkSession, exports_dir: str, keep_runs: int = 2
) -> DataFrame:
    """Apply retention after each audit run and return live and archived row counts per table, instance and run."""
    store = create_scratch_store(spark)
    for capture in Fleet(spark, exports_dir).run_ids:
        run_audit(
            spark, exports_dir, store.root, recipients=TRIAL_RECIPIENTS, through=capture
        )
        retention.apply_retention(store, keep_runs)
    return upkeep.recount_history(store)


def exception_list_upkeep(
    spark: SparkSession, exports_dir: str, review_after_runs: int = 2
) -> DataFrame:
    """Poll events, updating the exception list once to drop catch-all entries and add routine statements."""
    exports = Exports(spark, exports_dir)
    store = create_scratch_store(spark)
    exception_list = ExceptionList(store)
    exception_list.start_from(exports.table("audit_exceptions"))
    events.poll_events(store, exports, review_after_runs)
    exception_list.remove(isnull("statement"))
    exception_list.add(
        find_exception_candidates(store.read(AUDIT_HISTORY)).select(
            "principal", "statement"
        )
    )
    events.poll_events(store, exports)
    return events.get_exceptions_by_run(store)


def permission_state_changes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return server and database permission state transitions between granted, grantable and denied."""
    store = create_scratch_store(spark)
    snapshots.record_state_changes(store, Exports(spark, exports_dir))
    return store.read(STATE_CHANGE_LOG)


def database_snapshot(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return all database role memberships and database-level permissions, after quarantining dangling grants."""
    fleet = Fleet(spark, exports_dir)
    transaction = Transaction(create_scratch_store(spark))
    grants = materialize(fleet.database_grants())
    snapshots.quarantine_dangling_grants(transaction, grants)
    transaction.commit()
    return snapshot_of(grants)


def server_snapshot_history(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Append each run's server snapshot with timestamps and row ids, and return the history."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    snapshots.record_snapshots(
        store, SERVER, fleet.server_catalog(), fleet.directory(), fleet.schedule
    )
    return store.read(SERVER.snapshots)


def database_snapshot_history(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Append each run's database snapshot with timestamps and row ids, and return the history."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    snapshots.record_snapshots(
        store, DATABASE, fleet.database_catalog(), fleet.directory(), fleet.schedule
    )
    return store.read(DATABASE.snapshots)


def server_change_log(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the server access granted or revoked between consecutive runs."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    snapshots.record_changes(
        store, SERVER, fleet.server_grants(), fleet.run_ids, schedule=fleet.schedule
    )
    return store.read(SERVER.change_log).drop("id")


def database_change_log(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the database access granted or revoked between consecutive runs."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    snapshots.record_changes(
        store,
        DATABASE,
        fleet.resolved_database_grants(),
        fleet.run_ids,
        schedule=fleet.schedule,
    )
    return store.read(DATABASE.change_log).drop("id")


def audit_ingest(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Run a full load of the event history, decoding all records and filtering out noise and exceptions."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    events.rebuild_history(store, fleet.events(), fleet.lookups(), fleet.schedule)
    return store.read(EVENT_HISTORY)


def audit_history_load(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load the event history incrementally, polling for events newer than each instance's high-water mark."""
    store = create_scratch_store(spark)
    events.poll_events(store, Exports(spark, exports_dir))
    return store.read(AUDIT_HISTORY)


def late_event_backfill(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Backfill and return the events that polling skipped for being at or before the high-water mark."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    events.seed_history(store, fleet.events(), fleet.lookups(), fleet.schedule)
    return events.backfill_late_events(
        store, fleet.events(), fleet.lookups(), fleet.schedule
    ).drop("id", "id_snap")


def audit_policy_install(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the event groups that each server and database must audit, based on its product version."""
    store = create_scratch_store(spark)
    policy.install_policy(store, Fleet(spark, exports_dir).targets())
    return store.read(AUDIT_SPECIFICATION)


def policy_upgrade_merge(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the entries added and dropped when upgrading the specification from the first capture to the latest."""
    targets = Fleet(spark, exports_dir).targets()
    store = create_scratch_store(spark)
    captures = list_captures(targets)
    policy.activate_specification(store, targets, min(captures, default=0))
    return policy.upgrade_specification(store, targets, max(captures, default=0)).drop(
        "capture"
    )


def current_access_merge(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return current database access, maintained by merging in each run's change log."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    change_log = materialize(fleet.folded_database_changes())
    access.merge_current_access(
        store,
        fleet.folded_database_snapshots(access.BASELINE_RUN),
        change_log,
        fleet.run_ids,
    )
    return store.read(CURRENT_ACCESS)


def grant_lifetimes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compact the database snapshots into validity intervals for each grant."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    access.compact_snapshots(
        store,
        fleet.folded_database_snapshots(),
        fleet.last_database_capture,
        fleet.schedule,
    )
    return store.read(GRANT_LIFETIMES)


def server_change_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Render each run's server changes as report rows."""
    store = create_scratch_store(spark)
    change_log = assign_row_ids(
        Fleet(spark, exports_dir).server_changes(), SERVER.change_log
    )
    reports.publish_change_report(
        store, SERVER_CHANGE_REPORT, change_log, SERVER_SECTION
    )
    return store.read(SERVER_CHANGE_REPORT).drop("row_html")


def database_change_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Render each run's database changes as report rows."""
    store = create_scratch_store(spark)
    change_log = assign_row_ids(
        Fleet(spark, exports_dir).database_changes(), DATABASE.change_log
    )
    reports.publish_change_report(
        store, DATABASE_CHANGE_REPORT, change_log, DATABASE_SECTION
    )
    return store.read(DATABASE_CHANGE_REPORT).drop("row_html")


def report_outbox(
    spark: SparkSession, exports_dir: str, recipients: str | None = TRIAL_RECIPIENTS
) -> DataFrame:
    """Queue one HTML security report per instance and run with new findings, and return the queued messages."""
    fleet = Fleet(spark, exports_dir)
    store = create_scratch_store(spark)
    findings = run_concurrently(
        spark,
        lambda: materialize(assign_row_ids(fleet.server_changes(), SERVER.change_log)),
        lambda: materialize(
            assign_row_ids(fleet.database_changes(), DATABASE.change_log)
        ),
        lambda: materialize(fleet.polled_history()),
    )
    subjects = build_report_subjects(fleet.targets(), fleet.schedule)
    reports.queue_messages(
        store, reports.compose_reports(*findings), subjects, recipients
    )
    return reports.read_messages(store)
