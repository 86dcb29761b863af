"""Helpers for building small test tables and comparing results. All names, SIDs and statements are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantwatch.schemas import EXPORT_SCHEMAS
from grantwatch.sources.exports import DATABASE_TABLES, SERVER_TABLES, Catalog, Lookups
from grantwatch.tables import DATABASE, EVENT_HISTORY

NOON = datetime(2024, 3, 4, 12)
CREATED = datetime(2020, 1, 1)
MODIFIED = datetime(2021, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)

ACTIONS = [
    {"action_id": code, "name": name}
    for code, name in [
        ("G", "GRANT"),
        ("G", "Grant "),
        ("ADD", "ADD MEMBER"),
        ("DROP", "DROP MEMBER"),
        ("NEW", "CREATE"),
        ("OWN", "TAKE OWNERSHIP"),
        ("PW", "RESET PASSWORD"),
        ("IMP", "IMPERSONATE"),
        ("IMP", "Impersonate "),
        ("TWO", "RESET"),
        ("TWO", "OVERRIDE"),
    ]
]
CLASSES = [
    {"class_type": "LG", "class_type_desc": "LOGIN"},
    {"class_type": "RS", "class_type_desc": "SERVER ROLE"},
]

# Default values for columns that a test does not set. Columns not listed here default to null.
DEFAULTS = {
    "instance_id": 1,
    "capture": 1,
    "id_snap": 1,
    "database_name": "sales",
    "type_desc": "SQL_LOGIN",
    "login_type": "SQL_LOGIN",
    "is_disabled": False,
    "create_date": CREATED,
    "modify_date": MODIFIED,
    "grantor_principal_id": 1,
    "permission_name": "CONNECT",
    "permission_type": "DATABASE",
    "class_desc": "DATABASE",
    "event_time": NOON,
    "sequence_number": 1,
    "action_id": "G",
    "action_name": "GRANT",
    "succeeded": True,
    "is_column_permission": False,
    "session_id": 51,
    "class_type": "LG",
    "session_server_principal_name": "cy",
    "server_instance_name": "host",
    "scope": "SERVER",
    "product_version": "15.0.1",
}


def after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


def _to_arrow_table(schema: StructType, records) -> pa.Table:
    return pa.Table.from_pylist(
        [DEFAULTS | record for record in records], to_arrow_schema(schema.toNullable())
    )


def make_df(spark, schema: StructType | str, records) -> DataFrame:
    """Create a DataFrame from complete tuples or from dicts, filling missing keys from ``DEFAULTS``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    record_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        _to_arrow_table(schema, record_dicts), schema.toNullable()
    )


def make_export_df(spark, name: str, records) -> DataFrame:
    return make_df(spark, EXPORT_SCHEMAS[name], records)


def events(spark, *records) -> DataFrame:
    return make_export_df(spark, "audit_events", records)


def history(spark, *records) -> DataFrame:
    return make_df(spark, EVENT_HISTORY.schema, records)


def database_changes(spark, *records) -> DataFrame:
    change_defaults = {
        "run_id": 2,
        "permission_change": "GRANT",
        "principal_name": "ann",
        "login_name": "ann",
    }
    return make_df(
        spark,
        DATABASE.change_log.schema,
        [change_defaults | record for record in records],
    )


def lookups(spark, *exceptions: tuple[str | None, str | None]) -> Lookups:
    exception_rows = [(index, *exception) for index, exception in enumerate(exceptions)]
    return Lookups(
        make_export_df(spark, "audit_actions", ACTIONS),
        make_export_df(spark, "audit_class_map", CLASSES),
        make_export_df(spark, "audit_exceptions", exception_rows),
    )


def make_catalog(
    spark, level: str, principals=(), members=(), permissions=()
) -> Catalog:
    table_names = SERVER_TABLES if level == "server" else DATABASE_TABLES
    return Catalog(
        *(
            make_export_df(spark, name, records)
            for name, records in zip(table_names, (principals, members, permissions))
        )
    )


def make_principal(principal_id: int, name: str, **columns) -> dict:
    return {"principal_id": principal_id, "name": name, "sid": f"sid-{name}"} | columns


def make_membership(member_id: int, role_id: int, **columns) -> dict:
    return {"member_principal_id": member_id, "role_principal_id": role_id} | columns


def make_permission(grantee_id: int, name: str = "CONNECT", **columns) -> dict:
    return {"grantee_principal_id": grantee_id, "permission_name": name} | columns


def write_table(path: Path, name: str, records) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(EXPORT_SCHEMAS[name], records), path)


def write_exports(folder: Path, **tables) -> str:
    """Write every export table to ``folder``. Omitted tables are empty, except for the standard lookup tables."""
    tables = {"audit_actions": ACTIONS, "audit_class_map": CLASSES} | tables
    for name in EXPORT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def to_multiset(records) -> Counter:
    """Convert rows to a multiset, rounding floats to 9 decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in record)
        for record in records
    )


def rows(df: DataFrame, *columns: str) -> Counter:
    return to_multiset((df.select(*columns) if columns else df).collect())


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in sorted order, with nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def run_sql(exports_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an exports directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in EXPORT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{exports_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()
