"""A Parquet table store with atomic multi-table commits.

A job writes to a unique directory, then publishes a small commit file that references it. Readers resolve tables
through the commit log, so they never see partial writes from a failed job. No data is overwritten or deleted.

    <root>/schemas/<table>.json
    <root>/commits/<version>.json
    <root>/data/attempt=<version>-<random>/table=<table>/...

Commits periodically include a snapshot of the full state, so opening a store replays only the most recent ones.
A store supports one writer at a time. On a version conflict, the commit fails without changing any table.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.types import StructType

from grantwatch.sources.files import HadoopFileSystem
from grantwatch.sources.formats import enforce_schema, create_empty_df
from grantwatch.workspace import new_scratch_path

_TABLE_FOLDER_PATTERN = re.compile(r"data/attempt=(\d+)-\w+/table=\w+$")
_APPEND = "append"
_REPLACE = "replace"
_SUMMARY_INTERVAL = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Table:
    """The definition of a stored table. Each file is sorted by ``sort_by`` to enable data skipping."""

    name: str
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[str, ...] = field(default=(), kw_only=True)

    def file_order(self) -> list[Column]:
        """Return the sort keys for writing: the partition column, if any, followed by ``sort_by``."""
        return [expr(key) for key in (self.partition_by, *self.sort_by) if key]

    def merged(self, rows: DataFrame) -> DataFrame:
        """Apply the table's merge-on-read logic. The base implementation returns the rows unchanged."""
        return rows


@dataclass(frozen=True)
class _State:
    """The store's state at ``version``: each table's directories, relative to the root, and job progress metadata."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def after(self, commit: dict[str, Any]) -> "_State":
        retired = set(commit.get("retired", ()))
        folders = {
            name: [path for path in paths if path not in retired]
            for name, paths in self.folders.items()
        }
        for name, mode in commit["tables"].items():
            retained_paths = [] if mode == _REPLACE else folders.get(name, [])
            folders[name] = [*retained_paths, f"{commit['folder']}/table={name}"]
        return _State(self.version + 1, folders, self.progress | commit["progress"])


class Store:
    """Provides access to the committed state of the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._known: _State | None = None

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _last_summary(self) -> _State:
        """Load the latest state snapshot by exponential search. Relies on versions being contiguous from 1."""
        version, step = 0, _SUMMARY_INTERVAL
        while step >= _SUMMARY_INTERVAL:
            if self.files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        commit = (
            json.loads(self.files.read_text(self._commit_path(version)))
            if version
            else {}
        )
        return _State(**commit.get("summary", {}))

    def _state(self) -> _State:
        """Refresh and return the cached state. Commits are immutable, so only new ones are read."""
        state = self._known or self._last_summary()
        while self.files.exists(path := self._commit_path(state.version + 1)):
            state = state.after(json.loads(self.files.read_text(path)))
        self._known = state
        return state

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._state().version

    def publish(self, version: int, commit: dict[str, Any]) -> None:
        """Write the commit file for ``version``, failing if another writer has already committed that version."""
        if version % _SUMMARY_INTERVAL == 0:
            commit = commit | {"summary": asdict(self._state().after(commit))}
        self.files.publish_text(self._commit_path(version), json.dumps(commit))

    def progress(self, key: str, default: Any = None) -> Any:
        """Return the latest committed progress value for ``key``, such as a job's last completed run."""
        return self._state().progress.get(key, default)

    def attachment(self, name: str) -> str | None:
        """Return the text of the latest attachment with this name, or None if there is none."""
        path = self.progress(name)
        return path and self.files.read_text(f"{self.root}/{path}")

    def create(self, *tables: Table) -> None:
        """Create any missing tables. Raise ``ValueError`` if a table exists with a different schema."""
        for table in tables:
            path = f"{self.root}/schemas/{table.name}.json"
            if not self.files.exists(path):
                self.files.publish_text(path, table.schema.json())
            elif (
                StructType.fromJson(json.loads(self.files.read_text(path)))
                != table.schema
            ):
                raise ValueError(
                    f"{self.root} already holds a table {table.name} with a different schema."
                )

    def folders(self, table: Table) -> list[str]:
        """Return a table's active directories: its last replacement and all subsequent appends."""
        return [
            f"{self.root}/{folder}"
            for folder in self._state().folders.get(table.name, [])
        ]

    def partitions(self, table: Table) -> dict[str, list[int]]:
        """Map each of a table's non-empty directories to its partition values."""
        partition_paths = {
            folder: self.files.matching(f"{folder}/{table.partition_by}=*")
            for folder in self.folders(table)
        }
        return {
            folder: [int(path.rsplit("=", 1)[1]) for path in paths]
            for folder, paths in partition_paths.items()
            if paths
        }

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from replaced tables and failed attempts, except any that may yet commit."""
        state = self._state()
        active_paths = set(chain.from_iterable(state.folders.values()))
        matches = map(
            _TABLE_FOLDER_PATTERN.search,
            self.files.matching(f"{self.root}/data/attempt=*/table=*"),
        )
        return [
            match.string
            for match in matches
            if match and match[0] not in active_paths and int(match[1]) <= state.version
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table's committed rows, or an empty DataFrame if it was never written. Supports partition pruning."""
        return table.merged(self.read_folders(table, self.folders(table)))

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the rows in the given table directories without merging them."""
        if not folders:
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "basePath", f"{self.root}/data"
        )
        return reader.parquet(*folders).selectExpr(*table.schema.names)


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory, for trial runs of a job."""
    return Store(spark, new_scratch_path(spark, "store"))


class Transaction:
    """A set of writes that become visible atomically on :meth:`commit`. Each table can be written only once.

    Metadata in ``progress`` is committed with the data, so a job needs only the store to determine where to resume.
    """

    def __init__(self, store: Store):
        self.store = store
        self.progress: dict[str, Any] = {}
        self._number = store.version() + 1
        self._folder = f"data/attempt={self._number}-{uuid.uuid4().hex}"
        self._modes: dict[str, str] = {}
        self._retired: list[str] = []

    def _enlist(self, table: Table, mode: str) -> str:
        if table.name in self._modes:
            raise ValueError(f"This transaction has already written {table.name}.")
        self.store.create(table)
        self._modes[table.name] = mode
        return f"{self.store.root}/{self._folder}/table={table.name}"

    def _write(self, table: Table, rows: DataFrame, mode: str) -> DataFrame:
        output_path = self._enlist(table, mode)
        rows = enforce_schema(rows, table.schema, table.name)
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.file_order())
        rows.write.parquet(output_path, partitionBy=table.partition_by)
        return self.store.read_folders(table, [output_path])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table. Return a DataFrame over the written files so later steps avoid recomputation."""
        return self._write(table, rows, _APPEND)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with ``rows``, which may be derived from its current contents."""
        return self._write(table, rows, _REPLACE)

    def _split(
        self,
        rows: DataFrame,
        condition: Column,
        valid_table: Table,
        invalid_table: Table,
        mode: str,
    ) -> None:
        routed_df = rows.withColumn(
            "table", when(condition, valid_table.name).otherwise(invalid_table.name)
        )
        partition_columns = ["table", *filter(None, [valid_table.partition_by])]
        routed_df.write.parquet(
            f"{self.store.root}/{self._folder}",
            mode="append",
            partitionBy=partition_columns,
        )
        for table in (valid_table, invalid_table):
            self.store.files.make_folder(self._enlist(table, mode))

    def append_split(
        self,
        rows: DataFrame,
        condition: Column,
        valid_table: Table,
        invalid_table: Table,
    ) -> None:
        """Append to two tables in one pass, routing by ``condition``. ``rows`` must have the columns of both."""
        self._split(rows, condition, valid_table, invalid_table, _APPEND)

    def replace_split(
        self,
        rows: DataFrame,
        condition: Column,
        valid_table: Table,
        invalid_table: Table,
    ) -> None:
        """Replace two tables in one pass, routing by ``condition``. ``rows`` must have the columns of both."""
        self._split(rows, condition, valid_table, invalid_table, _REPLACE)

    def retire(self, folders: Iterable[str]) -> None:
        """Logically remove directories from their tables. The files remain in storage and are reported as unused."""
        self._retired += [
            folder.removeprefix(f"{self.store.root}/") for folder in folders
        ]

    def attach(self, name: str, text: str) -> None:
        """Write metadata that is too large for ``progress`` to a sidecar file."""
        self.progress[name] = f"{self._folder}/_{name}"
        self.store.files.publish_text(f"{self.store.root}/{self.progress[name]}", text)

    def commit(self) -> None:
        """Atomically commit the writes and progress metadata."""
        record = {
            "folder": self._folder,
            "tables": self._modes,
            "retired": self._retired,
            "progress": self.progress,
        }
        self.store.publish(self._number, record)
        _log.info(
            "Commit %d to %s wrote %s.",
            self._number,
            self.store.root,
            ", ".join(sorted(self._modes)),
        )
