from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from grantwatch.concurrency import run_concurrently
from grantwatch.jobs.upkeep import compact_table
from grantwatch.schemas import INT, STRING, optional_fields, required_fields, schema
from grantwatch.session import configure_shuffle_partitions
from grantwatch.sources.files import HadoopFileSystem
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.workspace import materialize, scratch_scope, get_shared_dir
from tests.support import make_df, values

NOTES = Table(
    "notes", schema(required_fields(INT, "run"), optional_fields(STRING, "note")), "run"
)
KEPT = Table("kept", schema(required_fields(INT, "run")))
REJECTED = Table("rejected", NOTES.schema)


def make_notes_df(spark, *records):
    return make_df(spark, NOTES.schema, records)


def commit(store, write_method, *records):
    transaction = Transaction(store)
    write_method(transaction, NOTES, make_notes_df(store.spark, *records))
    transaction.commit()


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(NOTES).dtypes == [("run", "int"), ("note", "string")]
    assert store.read(NOTES).isEmpty()


def test_append_accumulates_rows_and_replace_overwrites_them(store):
    commit(store, Transaction.append, (1, "a"))
    commit(store, Transaction.append)
    commit(store, Transaction.append, (2, None))
    assert values(store.read(NOTES), "note") == [None, "a"]
    commit(store, Transaction.replace)
    assert store.read(NOTES).isEmpty()
    commit(store, Transaction.append, (3, "c"))
    assert values(Store(store.spark, store.root).read(NOTES), "run") == [3]


def test_rows_and_progress_are_not_visible_until_commit(spark, store):
    transaction = Transaction(store)
    transaction.append(NOTES, make_notes_df(spark, (1, "a")))
    transaction.progress["notes"] = 1
    assert store.read(NOTES).isEmpty() and store.progress("notes") is None
    transaction.commit()
    assert store.read(NOTES).count() == 1 and store.progress("notes") == 1


def test_conflicting_commit_fails_without_changing_table(spark, store):
    stale_transaction = Transaction(store)
    stale_transaction.append(NOTES, make_notes_df(spark, (1, "slower")))
    commit(store, Transaction.append, (1, "faster"))
    with pytest.raises(FileExistsError):
        stale_transaction.commit()
    assert values(store.read(NOTES), "note") == ["faster"]


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, store
):
    assert store.unused_folders() == []
    Transaction(store).append(NOTES, make_notes_df(spark, (1, "failed")))
    for note in "aab":
        commit(store, Transaction.append, (1, note))
    assert len(store.unused_folders()) == 1
    compact_table(store, NOTES)
    assert (
        values(store.read(NOTES), "note") == ["a", "a", "b"]
        and len(store.read(NOTES).inputFiles()) == 1
    )

    pending_transaction = Transaction(store)
    pending_transaction.append(NOTES, make_notes_df(spark, (2, "c")))
    unused_dirs = store.unused_folders()
    pending_transaction.commit()
    assert len(unused_dirs) == 4 and not any(
        path.endswith(active_dir)
        for path in unused_dirs
        for active_dir in store.folders(NOTES)
    )


def test_rejects_null_in_required_column(store):
    with pytest.raises(SparkRuntimeException, match="notes.run must not be null"):
        commit(store, Transaction.append, (None, "a"))
    assert store.version() == 0


def test_opening_store_reads_only_recent_commits(spark, store, monkeypatch):
    commit(store, Transaction.append, (1, "early"))
    for i in range(99):
        transaction = Transaction(store)
        transaction.progress[f"note {i}"] = i
        transaction.commit()
    read_paths = []
    original_read_text = HadoopFileSystem.read_text
    monkeypatch.setattr(
        HadoopFileSystem,
        "read_text",
        lambda fs, path: read_paths.append(path) or original_read_text(fs, path),
    )
    reopened_store = Store(spark, store.root)
    assert (
        reopened_store.version(),
        reopened_store.progress("note 0"),
        reopened_store.progress("note 98"),
    ) == (100, 0, 98)
    assert (
        values(reopened_store.read(NOTES), "note") == ["early"] and len(read_paths) == 5
    )


def test_create_rejects_schema_change(store):
    store.create(NOTES)
    with pytest.raises(ValueError, match="different schema"):
        store.create(Table(NOTES.name, KEPT.schema))


def test_replace_split_overwrites_both_tables_even_if_one_split_is_empty(spark, store):
    for records, expected_valid, expected_rejected in (
        ([(1, "a"), (2, None)], [1], [2]),
        ([(3, "c")], [3], []),
    ):
        transaction = Transaction(store)
        transaction.replace_split(
            make_notes_df(spark, *records), col("note") != "", KEPT, REJECTED
        )
        transaction.commit()
        assert (
            values(store.read(KEPT), "run"),
            values(store.read(REJECTED), "run"),
        ) == (expected_valid, expected_rejected)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in scoped_paths
        )
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_shuffle_partitions_increase_only_for_large_inputs_when_unset(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure_shuffle_partitions(session, str(tmp_path))
    assert session.conf.get(config_key, None) is None
    for terabytes in (1, 5):
        monkeypatch.setattr(
            HadoopFileSystem, "total_bytes", lambda *_, size=terabytes * 2**40: size
        )
        configure_shuffle_partitions(session, str(tmp_path))
        assert session.conf.get(config_key) == "8192"
