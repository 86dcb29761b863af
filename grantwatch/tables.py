"""Definitions of the tables that the jobs write to a store."""

from dataclasses import dataclass, field

from pyspark.sql.types import StructField

from grantwatch.schemas import (
    AUDIT_EVENTS_SCHEMA,
    CAPTURE_FIELDS,
    EVENT_NAME_COLUMNS,
    EVENT_TEXT_COLUMNS,
    EXPORT_SCHEMAS,
    BOOLEAN,
    INSTANCE_FIELDS,
    INT,
    LONG,
    STRING,
    TIME,
    VERSION,
    optional_fields,
    required_fields,
    schema,
)
from grantwatch.sources.store import Table


@dataclass(frozen=True, eq=False)
class HistoryTable(Table):
    """An append-only table partitioned by run, with a sequential ``id`` per instance.

    Within a run, ids are assigned in ``id_order``, comparing text by its folded form. Ties are broken in an
    arbitrary but deterministic order that depends only on the values in ``ties_by``.
    """

    id_order: tuple[str, ...] = ()
    ties_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = field(default=("instance_id", "id"), kw_only=True)


@dataclass(frozen=True)
class PermissionLevel:
    """The tables for server- or database-level grants, and the key columns that identify a grant."""

    snapshots: HistoryTable
    change_log: HistoryTable
    match_on: tuple[str, ...]


_ROW_ID_FIELDS = INSTANCE_FIELDS + required_fields(LONG, "id")


def _build_level(
    name: str,
    grant: list[StructField],
    id_order: tuple[str, ...],
    match_on: tuple[str, ...],
) -> PermissionLevel:
    snapshot_fields = required_fields(TIME, "date_snap") + required_fields(
        INT, "id_snap"
    )
    change_fields = (
        required_fields(INT, "run_id")
        + required_fields(STRING, "permission_change")
        + required_fields(TIME, "discover_change_date")
    )
    return PermissionLevel(
        HistoryTable(
            f"{name}_snapshots",
            schema(_ROW_ID_FIELDS, snapshot_fields, grant),
            "id_snap",
            id_order,
        ),
        HistoryTable(
            f"{name}_change_log",
            schema(_ROW_ID_FIELDS, change_fields, snapshot_fields, grant),
            "run_id",
            ("permission_change", *id_order),
        ),
        ("instance_id", *match_on),
    )


SERVER = _build_level(
    "server",
    grant=optional_fields(STRING, "login_name", "login_type")
    + optional_fields(BOOLEAN, "is_disabled")
    + optional_fields(STRING, "permission_name", "permission_type")
    + optional_fields(TIME, "create_date", "modify_date"),
    id_order=(
        "login_name",
        "permission_name",
        "login_type",
        "is_disabled",
        "permission_type",
        "create_date",
        "modify_date",
    ),
    match_on=(
        "login_name",
        "login_type",
        "is_disabled",
        "permission_name",
        "permission_type",
        "create_date",
    ),
)

DATABASE_GRANT_COLUMNS = (
    "principal_name",
    "login_name",
    "database_name",
    "permission_name",
    "permission_type",
)

DATABASE = _build_level(
    "database",
    grant=required_fields(STRING, *DATABASE_GRANT_COLUMNS),
    id_order=(
        "principal_name",
        "database_name",
        "permission_name",
        "login_name",
        "permission_type",
    ),
    match_on=DATABASE_GRANT_COLUMNS,
)

DANGLING_GRANTS = Table(
    "dangling_database_grants",
    schema(
        INSTANCE_FIELDS,
        required_fields(INT, "id_snap"),
        required_fields(STRING, "database_name"),
        required_fields(LONG, "principal_id"),
        optional_fields(LONG, "role_principal_id"),
        optional_fields(STRING, "principal_name", "permission_name"),
        required_fields(STRING, "missing"),
    ),
)

_DECODED_EVENT_FIELDS = (
    required_fields(TIME, "event_time")
    + optional_fields(STRING, "action_name")
    + required_fields(BOOLEAN, "succeeded", "is_column_permission")
    + required_fields(INT, "session_id")
    + optional_fields(
        STRING, "class_type_desc", *EVENT_NAME_COLUMNS, *EVENT_TEXT_COLUMNS
    )
)

# Polling writes to AUDIT_HISTORY. Rebuilds and streams have no runs to assign ids by, so they write to EVENT_HISTORY.
AUDIT_HISTORY = HistoryTable(
    "audit_history",
    schema(_ROW_ID_FIELDS, required_fields(INT, "id_snap"), _DECODED_EVENT_FIELDS),
    "id_snap",
    id_order=("event_time",),
    ties_by=tuple(
        column.name for column in _DECODED_EVENT_FIELDS if column.name != "event_time"
    ),
)
EVENT_HISTORY = Table("event_history", schema(INSTANCE_FIELDS, _DECODED_EVENT_FIELDS))

HISTORY_TABLES = (
    SERVER.snapshots,
    DATABASE.snapshots,
    AUDIT_HISTORY,
    SERVER.change_log,
    DATABASE.change_log,
)

HISTORY_TALLIES = Table(
    "history_tallies",
    schema(
        required_fields(STRING, "table_name"),
        INSTANCE_FIELDS,
        required_fields(INT, "run_id"),
        required_fields(LONG, "row_count", "first_id", "last_id"),
        optional_fields(TIME, "first_event_time", "last_event_time"),
    ),
)

RUNS = Table(
    "runs",
    schema(
        INSTANCE_FIELDS,
        required_fields(INT, "id_snap"),
        required_fields(TIME, "run_time"),
        required_fields(STRING, "login_pattern", "database_pattern", "status"),
        required_fields(
            LONG,
            "server_grants",
            "database_grants",
            "new_events",
            "server_changes",
            "database_changes",
        ),
        required_fields(BOOLEAN, "reported", "in_catalog"),
    ),
)

OUTBOX = Table(
    "outbox",
    schema(
        INSTANCE_FIELDS,
        required_fields(INT, "run_id"),
        required_fields(STRING, "recipients"),
        optional_fields(STRING, "subject"),
        required_fields(STRING, "sections"),
        required_fields(LONG, "data_rows"),
    ),
    "run_id",
)
OUTBOX_CHUNKS = Table(
    "outbox_chunks",
    schema(
        INSTANCE_FIELDS,
        required_fields(INT, "run_id", "section"),
        required_fields(LONG, "position", "data_rows"),
        required_fields(STRING, "caption", "html"),
    ),
    "run_id",
)

EXCEPTION_LIST = Table("audit_exceptions", EXPORT_SCHEMAS["audit_exceptions"])
EXCEPTIONS_USED = Table(
    "exceptions_used",
    schema(required_fields(INT, "id_snap"), EXCEPTION_LIST.schema.fields),
)

STATE_CHANGE_LOG = Table(
    "state_change_log",
    schema(
        required_fields(STRING, "level"),
        INSTANCE_FIELDS,
        required_fields(INT, "run_id"),
        optional_fields(STRING, "database_name"),
        required_fields(LONG, "grantee_principal_id"),
        required_fields(STRING, "class_desc", "permission_name"),
        optional_fields(
            STRING, "schema_name", "object_name", "column_name", "principal_name"
        ),
        required_fields(STRING, "old_state", "new_state"),
        required_fields(TIME, "discover_change_date"),
    ),
    "run_id",
)

_REPORT_SCHEMA = schema(
    INSTANCE_FIELDS,
    required_fields(INT, "run_id"),
    required_fields(LONG, "id"),
    required_fields(STRING, "cells", "row_html"),
)
SERVER_CHANGE_REPORT = Table(
    "server_change_report", _REPORT_SCHEMA, "run_id", sort_by=("instance_id", "-id")
)
DATABASE_CHANGE_REPORT = Table(
    "database_change_report", _REPORT_SCHEMA, "run_id", sort_by=("instance_id", "-id")
)

# Each import has an import_id. A file's rows are superseded when a later import reads the same file.
_LINEAGE_FIELDS = required_fields(STRING, "source_file") + required_fields(
    INT, "import_id"
)
IMPORTED_EVENTS = Table(
    "imported_events", schema(AUDIT_EVENTS_SCHEMA.fields, _LINEAGE_FIELDS), "capture"
)
TORN_RECORDS = Table(
    "torn_records", schema(_LINEAGE_FIELDS, required_fields(STRING, "torn_text"))
)
CLEAN_EVENTS = Table("clean_events", AUDIT_EVENTS_SCHEMA)
OVERSIZED_EVENTS = Table(
    "oversized_events",
    schema(AUDIT_EVENTS_SCHEMA.fields, required_fields(STRING, "verdict")),
)

AUDIT_SPECIFICATION = Table(
    "audit_specification",
    schema(
        CAPTURE_FIELDS,
        required_fields(STRING, "scope"),
        optional_fields(STRING, "database_name"),
        required_fields(VERSION, "version"),
        required_fields(STRING, "action_group"),
    ),
)
UNREADABLE_TARGETS = Table("unreadable_targets", EXPORT_SCHEMAS["audit_targets"])

_SPECIFICATION_ENTRY_FIELDS = (
    INSTANCE_FIELDS
    + required_fields(STRING, "scope")
    + optional_fields(STRING, "database_name")
    + required_fields(STRING, "action_group")
)
ACTIVE_SPECIFICATION = Table(
    "active_specification", schema(_SPECIFICATION_ENTRY_FIELDS)
)
SPECIFICATION_CHANGES = Table(
    "specification_changes",
    schema(
        _SPECIFICATION_ENTRY_FIELDS,
        required_fields(STRING, "change"),
        required_fields(INT, "capture"),
    ),
)

CURRENT_ACCESS = Table(
    "current_access",
    schema(
        INSTANCE_FIELDS,
        required_fields(STRING, *DATABASE_GRANT_COLUMNS),
        required_fields(INT, "since_run"),
    ),
)
GRANT_LIFETIMES = Table(
    "grant_lifetimes",
    schema(
        INSTANCE_FIELDS,
        required_fields(STRING, *DATABASE_GRANT_COLUMNS),
        required_fields(INT, "first_snap", "last_snap"),
        required_fields(TIME, "valid_from"),
        optional_fields(TIME, "valid_to"),
    ),
)
