"""Tests for writes and shuffles in large-table query plans. All names and statements are synthetic."""

import re
from typing import NamedTuple

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.classic.dataframe import DataFrame

from grantwatch.analytics.denials import find_overridden_grants
from grantwatch.jobs.audit import run_audit
from grantwatch.jobs.events import find_missing_events, poll_events
from grantwatch.jobs.retention import apply_retention, read_archive
from grantwatch.models.queries import revocation_model
from grantwatch.operators.joins import anti_join_wide_keys
from grantwatch.operators.ordering import number_by_buckets
from grantwatch.operators.sizing import HOT_KEY_ROWS
from grantwatch.operators.versions import consecutive_pairs, diff_series
from grantwatch.plans.permission_states import find_state_changes
from grantwatch.plans.snapshots import (
    database_grants,
    build_database_snapshot,
    resolve_logins,
    build_server_snapshot,
)
from grantwatch.session import use_small_tasks
from grantwatch.sources.exports import Catalog, Exports
from grantwatch.sources.store import Store, Transaction
from grantwatch.streaming.ingest import append_first_deliveries, read_distinct_events
from grantwatch.tables import DATABASE, SERVER
from grantwatch.workspace import materialize
from tests import support
from tests.support import to_multiset, make_df, rows


class CapturedWrite(NamedTuple):
    columns: list[str]
    plan: str
    source: DataFrame


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast disabled and an 80-row hot-key threshold; measured tables still broadcast."""
    large_table_session = spark.newSession()
    large_table_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_table_session.conf.set("spark.sql.codegen.wholeStage", "false")
    large_table_session.conf.set(HOT_KEY_ROWS, "80")
    return large_table_session


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan):
    return re.findall(r"Exchange (?:hash|range)partitioning\((.*)", plan)


@pytest.fixture
def writes(monkeypatch):
    captured_writes = []
    original_write = DataFrame.write.fget

    def write_spy(df):
        captured_writes.append(CapturedWrite(df.columns, get_physical_plan(df), df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return captured_writes


def test_only_large_groups_use_bucketed_row_numbering(session, writes):
    group_sizes = {0: 30, 1: 10, 2: 4}
    items_df = make_df(
        session,
        "key int, item int",
        [(key, item) for key in group_sizes for item in range(group_sizes[key])],
    )
    existing_ids_df = make_df(
        session, "key int, n bigint", [(0, 50), (0, 100), (1, 100)]
    )
    numbered_df = number_by_buckets(
        items_df, ["key"], expr("item DIV 2"), [col("item")], "n", existing_ids_df
    )
    expected = [
        (key, item, item + (101 if key < 2 else 1))
        for key in group_sizes
        for item in range(group_sizes[key])
    ]
    assert rows(numbered_df, "key", "item", "n") == to_multiset(expected)
    assert rows(writes[1].source, "key") == to_multiset([(0,)] * 15)


def test_use_small_tasks_restores_config_and_respects_session_overrides(spark):
    isolated_session = spark.newSession()
    min_partitions_key = "spark.sql.files.minPartitionNum"
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    isolated_session.conf.set(max_writers_key, "2")
    with use_small_tasks(isolated_session):
        assert (
            int(isolated_session.conf.get(min_partitions_key))
            > isolated_session.sparkContext.defaultParallelism
            and isolated_session.conf.get(max_writers_key) == "2"
        )
    assert (
        isolated_session.conf.get(min_partitions_key, None),
        isolated_session.conf.get(max_writers_key),
    ) == (None, "2")


def test_state_aggregation_runs_once_and_only_for_multi_state_permissions(
    session, writes
):
    history = {1: ["GRANT", "DENY"], 2: ["GRANT", "GRANT"], 3: ["DENY", "DENY"]}
    states = [
        support.make_permission(
            principal_id, capture=n + 1, state_desc=history[principal_id][n]
        )
        for principal_id in history
        for n in (0, 1)
    ]
    principals = [
        support.make_principal(principal_id, f"user{principal_id}", capture=2)
        for principal_id in history
    ]
    tables = [
        support.make_export_df(session, f"{level}_{name}", records)
        for level in ("server", "database")
        for name, records in (("permission_states", states), ("principals", principals))
    ]
    changes_df = find_state_changes(*tables)
    expected = [(level, "user1", "GRANT", "DENY") for level in ("server", "database")]
    assert rows(
        changes_df, "level", "principal_name", "old_state", "new_state"
    ) == to_multiset(expected)
    assert [
        "LeftSemi" in write.plan for write in writes if "collect_set" in write.plan
    ] == [True, True]
    assert "collect_set" not in get_physical_plan(changes_df)


def write_two_captures(output_dir):
    principals = [
        support.make_principal(principal_id, name, capture=n)
        for principal_id, name in enumerate(["ann", "Bo"])
        for n in (1, 2)
    ]
    grants = [
        (1, "CONNECT", 1),
        (1, "connect ", 1),
        (0, "CONNECT", 1),
        (1, "CONNECT", 2),
        (0, "ALTER", 2),
    ]
    permissions = [
        support.make_permission(principal_id, name, capture=n)
        for principal_id, name, n in grants
    ]
    return support.write_exports(
        output_dir,
        server_principals=principals,
        server_permissions=permissions,
        database_principals=principals,
        database_permissions=permissions,
        login_directory=[
            {"sid": f"sid-{name}", "login_name": name} for name in ("ann", "Bo")
        ],
    )


def test_run_diffs_and_numbers_each_snapshot_in_one_pass(session, writes, tmp_path):
    summary_df = run_audit(
        session, write_two_captures(tmp_path / "exports"), str(tmp_path / "store")
    )
    assert rows(
        summary_df, "id_snap", "server_changes", "database_changes"
    ) == to_multiset([(1, 0, 0), (2, 2, 2)])
    diff_plans = [write.plan for write in writes if "collect_set(id_snap" in write.plan]
    assert [len(find_shuffles(plan)) for plan in diff_plans] == [1, 1]
    assert all(
        "permission_change" in write.columns
        for write in writes
        if "_slice" in write.columns
    )
    expected = [
        (1, "ann", "CONNECT"),
        (2, "Bo", "CONNECT"),
        (3, "ann", "ALTER"),
        (4, "Bo", "CONNECT"),
    ]
    for level in (SERVER, DATABASE):
        snapshots_df = Store(session, str(tmp_path / "store")).read(level.snapshots)
        assert rows(snapshots_df, "id", "login_name", "permission_name") == to_multiset(
            expected
        )


def test_expired_runs_are_archived_in_small_tasks(spark, store, tmp_path, monkeypatch):
    run_audit(spark, write_two_captures(tmp_path / "exports"), store.root)
    min_partition_settings = []
    original_append = Transaction.append

    def append_spy(*args):
        min_partition_settings.append(
            spark.conf.get("spark.sql.files.minPartitionNum", None)
        )
        return original_append(*args)

    monkeypatch.setattr(Transaction, "append", append_spy)
    apply_retention(store, 1)
    assert min_partition_settings and None not in min_partition_settings
    for level in (SERVER, DATABASE):
        assert rows(
            read_archive(Store(spark, store.root), level.snapshots), "id_snap", "id"
        ) == to_multiset([(1, 1), (1, 2)])


def test_anti_join_keeps_unmatched_rows_on_hash_collision(session):
    left_df = make_df(
        session,
        "a string, b string",
        [("x", "y"), ("x", "z"), ("x", "z"), ("x", None), (None, "x")],
    )
    unmatched_df = anti_join_wide_keys(
        left_df,
        make_df(session, "a string, b string", [("x", "y"), ("x", None)]),
        ["a", "b"],
    )
    assert re.search("BroadcastHashJoin .*LeftAnti", get_physical_plan(unmatched_df))
    assert rows(unmatched_df) == to_multiset(
        [("x", "z"), ("x", "z"), ("x", None), (None, "x")]
    )


def test_finds_missing_events_by_digest(session, writes):
    statements = [None, "", "a", "A", "a ", "A"]
    candidates_df = support.history(
        session, *({"statement": text} for text in statements), {"object_name": "a"}
    )
    missing_df = find_missing_events(
        candidates_df, support.history(session, {"statement": None}, {"statement": "a"})
    )
    assert rows(missing_df, "statement", "object_name") == to_multiset(
        [("", None), ("A", None), ("a ", None), (None, "a")]
    )
    assert [
        key.split("#")[0] for write in writes for key in find_shuffles(write.plan)
    ] == ["_digest"]


def test_event_deduplication_shuffles_and_writes_once_per_batch(
    session, writes, tmp_path
):
    store = Store(session, str(tmp_path / "store"))
    for batch in (
        [(2, "a"), (1, "a"), (2, None)],
        [(3, "a"), (3, None), (3, ""), (3, "")],
    ):
        transaction = Transaction(store)
        batch_df = support.events(
            session,
            *({"capture": capture, "statement": text} for capture, text in batch),
        )
        append_first_deliveries(transaction, batch_df)
        transaction.commit()
    assert rows(read_distinct_events(store), "capture", "statement") == to_multiset(
        [(1, "a"), (2, None), (3, "")]
    )
    assert [len(find_shuffles(write.plan)) for write in writes] == [1, 1]


def test_grants_on_objects_without_deny_are_not_expanded(session, writes):
    securable_fields = {"class_desc": "OBJECT_OR_COLUMN", "schema_name": "dbo"}
    states = [
        support.make_permission(
            2, "SELECT", object_name=f"t{n}", state_desc="GRANT", **securable_fields
        )
        for n in range(200)
    ]
    states.append(
        support.make_permission(
            1, "SELECT", object_name="T7", state_desc="DENY", **securable_fields
        )
    )
    principals = [
        support.make_principal(1, "ann"),
        support.make_principal(2, "readers"),
    ]
    catalog = support.make_catalog(
        session, "database", principals, [support.make_membership(1, 2)]
    )
    overridden_df = find_overridden_grants(
        catalog, support.make_export_df(session, "database_permission_states", states)
    )
    assert rows(
        overridden_df, "principal_name", "object_name", "granted_through"
    ) == to_multiset([("ann", "t7", 2)])
    assert (
        max(write.source.count() for write in writes if "securable" in write.columns)
        < 20
    )


def test_grants_are_deduplicated_and_tracked_across_snapshots_in_one_shuffle(
    spark, writes, tmp_path
):
    scored_df = revocation_model(spark, write_two_captures(tmp_path))
    assert rows(scored_df, "principal_name", "revoked") == to_multiset(
        [("ann", True), ("Bo", False)]
    )
    assert [
        len(find_shuffles(write.plan))
        for write in writes
        if "_grant_snaps" in write.columns
    ] == [1]


def test_long_series_is_aggregated_without_sorting(session):
    series_df = make_df(
        session, "item string, version int", [("a", n) for n in range(1, 71) if n != 64]
    )
    changes_df = diff_series(
        series_df, [col("item")], "version", consecutive_pairs(range(1, 71))
    )
    assert not re.search(
        "ObjectHashAggregate|SortAggregate", get_physical_plan(changes_df)
    )
    assert rows(changes_df, "run_id", "permission_change") == to_multiset(
        [(64, "REVOKE"), (65, "GRANT")]
    )


def test_polling_reads_capture_files_in_parallel(spark, store, tmp_path, monkeypatch):
    for name in ("audit_actions", "audit_class_map", "audit_exceptions"):
        support.write_table(tmp_path / f"{name}.parquet", name, [])
    num_files = 2 * spark.sparkContext.defaultParallelism
    for index in range(num_files):
        support.write_table(
            tmp_path / "audit_events.parquet" / f"{index}.parquet", "audit_events", [{}]
        )
    exports = Exports(spark, tmp_path)
    partition_counts = set()
    original_append = Transaction.append

    def append_spy(*args):
        partition_counts.add(exports.events().rdd.getNumPartitions())
        return original_append(*args)

    monkeypatch.setattr(Transaction, "append", append_spy)
    poll_events(store, exports)
    assert partition_counts == {num_files}


def find_broadcast_join_keys(*plans):
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\]", "\n".join(plans))
    return [re.findall(r"(\w+)#", keys) for keys in joins]


@pytest.mark.parametrize("level", ["server", "database"])
def test_snapshot_does_not_broadcast_tables_similar_in_size_to_grants(
    session, writes, level
):
    principals = [
        support.make_principal(1, "ann"),
        support.make_principal(2, "bo"),
        support.make_principal(3, "readers", sid=None),
    ]
    catalog = support.make_catalog(
        session,
        level,
        principals,
        [support.make_membership(1, 3)],
        [support.make_permission(2)],
    )
    catalog = Catalog(*map(materialize, vars(catalog).values()))
    directory_df = materialize(
        support.make_export_df(
            session, "login_directory", [("sid-ann", "Ann"), ("sid-bo", "Bo")]
        )
    )
    if level == "server":
        snapshot_df = build_server_snapshot(catalog, directory_df)
    else:
        snapshot_df = build_database_snapshot(database_grants(catalog, directory_df))
    assert (
        find_broadcast_join_keys(
            get_physical_plan(snapshot_df), *(write.plan for write in writes)
        )
        == []
    )
    assert rows(snapshot_df, "login_name", "permission_name") == to_multiset(
        [("Ann", "readers"), ("Bo", "CONNECT")]
    )


@pytest.mark.parametrize(("logins", "broadcast"), [(100, [["sid"]]), (2000, [])])
def test_small_login_directory_is_broadcast_only_if_much_smaller_than_principals(
    spark, logins, broadcast
):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "30000")
    directory_df = materialize(
        isolated_session.range(logins, numPartitions=1).selectExpr(
            "id AS sid", "'ann' AS login_name"
        )
    )
    resolved_df = resolve_logins(isolated_session.range(4000).toDF("sid"), directory_df)
    assert find_broadcast_join_keys(get_physical_plan(resolved_df)) == broadcast
    assert rows(resolved_df, "login_name") == {("ann",): logins, (None,): 4000 - logins}


def test_principals_are_filtered_before_directory_lookup(session, writes):
    principals = [
        support.make_principal(1, "ann"),
        support.make_principal(2, "readers", database_name="hr"),
    ]
    server_catalog, database_catalog = (
        support.make_catalog(
            session,
            level,
            principals,
            [support.make_membership(1, 2)],
            [support.make_permission(1)],
        )
        for level in ("server", "database")
    )
    directory_df = support.make_export_df(
        session, "login_directory", [("sid-ann", "Zoe")]
    )
    grants = rows(
        build_server_snapshot(server_catalog, directory_df, "a%"),
        "login_name",
        "permission_name",
    )
    assert grants == to_multiset([("Zoe", "readers"), ("Zoe", "CONNECT")])
    grants = rows(
        database_grants(database_catalog, directory_df, "s%"),
        "login_name",
        "permission_name",
    )
    assert grants == to_multiset([("Zoe", None), ("Zoe", "CONNECT")])
    lookup_sids = [
        support.values(write.source, "sid")
        for write in writes
        if "login_name" in write.columns
    ]
    assert lookup_sids == [["sid-ann"], ["sid-ann"]]
