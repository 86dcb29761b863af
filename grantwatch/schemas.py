"""Explicit schemas for the fleet's exports. Schemas are never inferred from the files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()
VERSION = DecimalType(5, 3)


def required_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create non-nullable fields of the given type."""
    return [StructField(name, data_type, nullable=False) for name in names]


def optional_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create nullable fields of the given type."""
    return [StructField(name, data_type) for name in names]


def schema(*field_groups: list[StructField]) -> StructType:
    """Build a schema by concatenating groups of fields in order."""
    return StructType([field for group in field_groups for field in group])


INSTANCE_FIELDS = required_fields(LONG, "instance_id")
CAPTURE_FIELDS = INSTANCE_FIELDS + required_fields(INT, "capture")
DATABASE_CAPTURE_FIELDS = CAPTURE_FIELDS + required_fields(STRING, "database_name")

EVENT_NAME_COLUMNS = (
    "session_server_principal_name",
    "server_principal_name",
    "target_server_principal_name",
    "database_principal_name",
    "server_instance_name",
    "database_name",
    "schema_name",
    "object_name",
)
EVENT_TEXT_COLUMNS = ("statement", "additional_information")

AUDIT_EVENTS_SCHEMA = schema(
    CAPTURE_FIELDS,
    required_fields(TIME, "event_time"),
    required_fields(INT, "sequence_number"),
    optional_fields(STRING, "action_id"),
    required_fields(BOOLEAN, "succeeded", "is_column_permission"),
    required_fields(INT, "session_id"),
    optional_fields(
        STRING, "class_type", *EVENT_NAME_COLUMNS, *EVENT_TEXT_COLUMNS, "action_group"
    ),
)

EXPORT_SCHEMAS = {
    "audit_events": AUDIT_EVENTS_SCHEMA,
    "server_principals": schema(
        CAPTURE_FIELDS,
        required_fields(LONG, "principal_id"),
        optional_fields(STRING, "sid"),
        required_fields(STRING, "name", "type_desc"),
        optional_fields(BOOLEAN, "is_disabled"),
        required_fields(TIME, "create_date", "modify_date"),
    ),
    "server_role_members": schema(
        CAPTURE_FIELDS,
        required_fields(LONG, "role_principal_id", "member_principal_id"),
    ),
    "server_permissions": schema(
        CAPTURE_FIELDS,
        required_fields(LONG, "grantee_principal_id", "grantor_principal_id"),
        required_fields(STRING, "permission_name", "class_desc"),
    ),
    "login_directory": schema(required_fields(STRING, "sid", "login_name")),
    "database_principals": schema(
        DATABASE_CAPTURE_FIELDS,
        required_fields(LONG, "principal_id"),
        optional_fields(STRING, "sid"),
        required_fields(STRING, "name", "type_desc"),
    ),
    "database_role_members": schema(
        DATABASE_CAPTURE_FIELDS,
        required_fields(LONG, "role_principal_id", "member_principal_id"),
    ),
    "database_permissions": schema(
        DATABASE_CAPTURE_FIELDS,
        required_fields(LONG, "grantee_principal_id"),
        required_fields(STRING, "permission_name", "class_desc"),
    ),
    "audit_targets": schema(
        CAPTURE_FIELDS,
        required_fields(STRING, "server_instance_name"),
        optional_fields(STRING, "product_version"),
        required_fields(STRING, "scope"),
        optional_fields(STRING, "database_name"),
    ),
    "audit_switches": schema(
        CAPTURE_FIELDS,
        required_fields(TIME, "event_time"),
        required_fields(INT, "session_id"),
        optional_fields(STRING, "session_server_principal_name"),
        required_fields(BOOLEAN, "succeeded"),
        optional_fields(STRING, "new_state"),
    ),
    "server_permission_states": schema(
        CAPTURE_FIELDS,
        required_fields(LONG, "grantee_principal_id", "grantor_principal_id"),
        required_fields(STRING, "permission_name", "class_desc"),
        optional_fields(STRING, "object_name"),
        required_fields(STRING, "state_desc"),
    ),
    "database_permission_states": schema(
        DATABASE_CAPTURE_FIELDS,
        required_fields(LONG, "grantee_principal_id"),
        required_fields(STRING, "permission_name", "class_desc"),
        optional_fields(STRING, "schema_name", "object_name", "column_name"),
        required_fields(STRING, "state_desc"),
    ),
    "audit_actions": schema(required_fields(STRING, "action_id", "name")),
    "audit_class_map": schema(required_fields(STRING, "class_type", "class_type_desc")),
    "audit_exceptions": schema(
        required_fields(LONG, "id"),
        optional_fields(STRING, "session_server_principal_name", "statement"),
    ),
}
