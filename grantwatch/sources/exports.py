"""Readers for a directory of fleet exports: security catalogs, audit events and lookup tables."""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, to_json, xxhash64

from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.operators.joins import union_all
from grantwatch.schemas import EXPORT_SCHEMAS
from grantwatch.sources.csv_records import read_csv_blocks, parse_csv_blocks_strict
from grantwatch.sources.database_folders import read_database_folders
from grantwatch.sources.files import HadoopFileSystem
from grantwatch.sources.formats import FORMATS, enforce_schema, create_export_reader

SERVER_TABLES = ("server_principals", "server_role_members", "server_permissions")
DATABASE_TABLES = (
    "database_principals",
    "database_role_members",
    "database_permissions",
)


def list_captures(df: DataFrame) -> list[int]:
    """Return the distinct capture numbers in ascending order. There is one per audit run, regardless of fleet size."""
    return sorted(df.agg(collect_set("capture")).collect()[0][0])


def get_latest_capture(df: DataFrame) -> int:
    """Return the highest capture number, or 0 if the DataFrame is empty."""
    return max(list_captures(df), default=0)


def filter_by_captures(df: DataFrame, *captures: int) -> DataFrame:
    """Filter to the given captures, using a literal predicate that Spark can push down to the scan."""
    return df.filter(col("capture").isin(list(captures)))


def as_run(df: DataFrame, capture: int, run_id: int) -> DataFrame:
    """Filter to one capture and set its ``capture`` column to the ID of the run that audits it."""
    capture_df = filter_by_captures(df, capture)
    return (
        capture_df
        if run_id == capture
        else capture_df.withColumn("capture", col("capture") + (run_id - capture))
    )


@dataclass(frozen=True)
class Catalog:
    """Principals, role memberships and permissions at the server or database level."""

    principals: DataFrame
    role_members: DataFrame
    permissions: DataFrame

    @property
    def scope(self) -> list[str]:
        """The columns that define the scope in which a principal ID is unique."""
        return [
            name
            for name in ("instance_id", "capture", "database_name")
            if name in self.principals.columns
        ]

    def at(self, *captures: int) -> "Catalog":
        """Return the catalog filtered to the given captures."""
        return replace(
            self,
            **{
                name: filter_by_captures(df, *captures)
                for name, df in vars(self).items()
            },
        )

    def as_run(self, capture: int, run_id: int) -> "Catalog":
        """Return the catalog for one capture, with its ``capture`` column set to ``run_id``."""
        return replace(
            self,
            **{name: as_run(df, capture, run_id) for name, df in vars(self).items()},
        )

    def latest(self) -> "Catalog":
        """Return the catalog filtered to its latest capture."""
        return self.at(get_latest_capture(self.principals))


@dataclass(frozen=True)
class Lookups:
    """Small lookup tables used to decode and filter audit events."""

    actions: DataFrame
    classes: DataFrame
    exceptions: DataFrame

    def fingerprint(self) -> str:
        """Return a hash of the actions and exceptions, used to detect changes to the event filtering rules."""
        rules = union_all(self.actions, self.exceptions)
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
        return str(rules.agg(F.sum(row_hash)).collect()[0][0])


class Exports:
    """Reads exported tables with their declared schemas.

    Each table is a file or directory named ``<name>.parquet``, ``<name>.csv`` or ``<name>.json``. A database-level
    table may instead be stored under ``databases/`` with the same naming and one subdirectory per database.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    @cached_property
    def schedule(self) -> Schedule:
        """When the captures are audited: as ``schedule.json`` says, or weekly if there is no such file."""
        path = f"{self.root}/schedule.json"
        return (
            Schedule.from_json(self._files.read_text(path))
            if self._files.exists(path)
            else WEEKLY
        )

    def table(self, name: str) -> DataFrame:
        """Read an exported table from its current files."""
        schema = EXPORT_SCHEMAS[name]
        for file_format in FORMATS:
            if self._files.exists(path := f"{self.root}/{name}.{file_format}"):
                if file_format == "csv" and "statement" in schema.names:
                    return parse_csv_blocks_strict(
                        read_csv_blocks(
                            partial(self.spark.read.text, path), complete=True
                        ),
                        schema,
                    )
                # Restore the schema's column order, since Spark puts partition columns last.
                return (
                    create_export_reader(self.spark, schema, file_format)
                    .load(path)
                    .selectExpr(*schema.names)
                )
            if name in DATABASE_TABLES and self._files.exists(
                path := f"{self.root}/databases/{name}.{file_format}"
            ):
                return read_database_folders(self.spark, path, schema, file_format)
        raise FileNotFoundError(f"{self.root} has no export of {name}.")

    def checked(self, name: str) -> DataFrame:
        """Read an exported table with schema enforcement. Evaluation fails if a required column is null."""
        return enforce_schema(self.table(name), EXPORT_SCHEMAS[name], name)

    def stacked(self, *names: str) -> DataFrame:
        """Union several validated exports, recording each row's origin in ``source_table``."""
        return union_all(
            *(
                self.checked(name).select(lit(name).alias("source_table"), "*")
                for name in names
            )
        )

    def server_catalog(self) -> Catalog:
        """Read logins, server roles and server permissions."""
        return Catalog(*map(self.table, SERVER_TABLES))

    def database_catalog(self) -> Catalog:
        """Read users, database roles and database permissions."""
        return Catalog(*map(self.table, DATABASE_TABLES))

    def directory(self) -> DataFrame:
        """Read the login directory, which maps each security identifier to its fleet-wide name."""
        return self.table("login_directory")

    def events(self) -> DataFrame:
        """Read the raw audit log."""
        return self.table("audit_events")

    def lookups(self) -> Lookups:
        """Read action names, class descriptions and the exception list."""
        return Lookups(
            *map(self.table, ("audit_actions", "audit_class_map", "audit_exceptions"))
        )

    def targets(self) -> DataFrame:
        """Read the list of servers and databases to monitor."""
        return self.table("audit_targets")
