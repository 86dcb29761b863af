"""A store's tables under their names, for questions asked in SQL."""

from grantwatch import tables
from grantwatch.jobs.exceptions import ExceptionList
from grantwatch.jobs.reports import read_messages
from grantwatch.jobs.retention import read_archive
from grantwatch.sources.store import Store
from grantwatch.streaming import activity, alerts, ingest, memberships

STORED_TABLES = (
    *tables.HISTORY_TABLES,
    tables.RUNS,
    tables.OUTBOX,
    tables.OUTBOX_CHUNKS,
    tables.STATE_CHANGE_LOG,
    tables.EXCEPTIONS_USED,
    tables.EVENT_HISTORY,
    tables.CURRENT_ACCESS,
    tables.GRANT_LIFETIMES,
    tables.AUDIT_SPECIFICATION,
    tables.ACTIVE_SPECIFICATION,
    tables.SPECIFICATION_CHANGES,
    tables.DANGLING_GRANTS,
    tables.IMPORTED_EVENTS,
    tables.TORN_RECORDS,
    tables.CLEAN_EVENTS,
    tables.OVERSIZED_EVENTS,
    tables.UNREADABLE_TARGETS,
    tables.SERVER_CHANGE_REPORT,
    tables.DATABASE_CHANGE_REPORT,
    ingest.DISTINCT_EVENTS,
    activity.LOGIN_COUNTS,
    activity.HOURLY_ACTIVITY,
    activity.SESSION_SPANS,
    alerts.ESCALATION_STEPS,
    alerts.ESCALATION_ALERTS,
    memberships.MEMBERSHIP_FEED,
)


def register_views(store: Store) -> None:
    """Make each table a temporary view of the store's session, as it stands now. One never written is empty."""
    for table in STORED_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    activity.read_sessions(store).createOrReplaceTempView("sessions")
    read_messages(store).createOrReplaceTempView("messages")
    ExceptionList(store).entries().createOrReplaceTempView(tables.EXCEPTION_LIST.name)
    for table in tables.HISTORY_TABLES:
        read_archive(store, table).createOrReplaceTempView(f"archived_{table.name}")
