from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantwatch.jobs.access import (
    get_access_as_of,
    apply_changes,
    compute_grant_lifetimes,
    merge_current_access,
)
from grantwatch.jobs.snapshots import read_snapshot, record_changes, record_snapshots
from grantwatch.plans.changes import (
    change_log,
    build_run_change_log,
    find_unchanged_grants,
)
from grantwatch.plans.snapshots import (
    find_orphaned_database_grants,
    database_grants,
    build_database_snapshot,
    build_server_snapshot,
    with_snapshot_time,
)
from grantwatch.tables import CURRENT_ACCESS, DATABASE, SERVER
from tests.support import (
    NOON,
    ONE_MICROSECOND,
    to_multiset,
    make_catalog,
    make_export_df,
    make_df,
    make_membership,
    make_permission,
    make_principal,
    rows,
    values,
)

GRANT_AND_REVOKE = ["GRANT", "REVOKE"]


@pytest.fixture
def directory(spark):
    return make_export_df(
        spark, "login_directory", [("sid-ann", "HQ\\ann"), ("sid-bob", "bob")]
    )


def snapshots(spark, level, records):
    records_with_defaults = [
        {"login_name": "ann", "principal_name": "ann"} | record for record in records
    ]
    return make_df(spark, level.snapshots.schema, records_with_defaults).drop(
        "id", "date_snap"
    )


def make_permission_snapshots(spark, **snapshot_ids_by_permission):
    records = [
        {"permission_name": name, "id_snap": snapshot_id}
        for name, snapshot_ids in snapshot_ids_by_permission.items()
        for snapshot_id in snapshot_ids
    ]
    return snapshots(spark, DATABASE, records)


def test_is_disabled_comes_from_role_for_memberships_and_login_for_permissions(
    spark, directory
):
    catalog = make_catalog(
        spark,
        "server",
        [
            make_principal(1, "ann", is_disabled=True),
            make_principal(2, "admin", type_desc="SERVER_ROLE"),
            make_principal(3, "empty"),
        ],
        [make_membership(1, 2), make_membership(1, 404), make_membership(404, 2)],
        [
            make_permission(1, class_desc="SERVER", grantor_principal_id=404),
            make_permission(2, "ALTER"),
            make_permission(404),
        ],
    )
    snapshot_df = build_server_snapshot(catalog, directory)
    assert rows(
        snapshot_df, "login_name", "is_disabled", "permission_name", "permission_type"
    ) == to_multiset(
        [
            ("HQ\\ann", False, "admin", "SERVER_ROLE"),
            ("HQ\\ann", True, "CONNECT", "SERVER"),
            (None, False, "ALTER", "DATABASE"),
        ]
    )


def test_equivalent_grants_are_deduplicated_to_min_value_per_column(spark, directory):
    permission_variants = [
        make_permission(1, "alter", class_desc="SERVER"),
        make_permission(1, "ALTER ", class_desc="server"),
        make_permission(1, "álter"),
    ]
    catalog = make_catalog(
        spark, "server", [make_principal(1, "ann")], permissions=permission_variants * 2
    )
    deduplicated_rows = rows(
        build_server_snapshot(catalog, directory), "permission_name", "permission_type"
    )
    assert deduplicated_rows == to_multiset(
        [("ALTER ", "SERVER"), ("álter", "DATABASE")]
    )


def test_server_pattern_matches_catalog_name_not_directory_name(spark, directory):
    catalog = make_catalog(
        spark, "server", [make_principal(1, "ann")], permissions=[make_permission(1)]
    )
    assert values(build_server_snapshot(catalog, directory, "a%"), "login_name") == [
        "HQ\\ann"
    ]
    assert build_server_snapshot(catalog, directory, "hq\\%").isEmpty()


def test_principal_ids_are_scoped_to_case_sensitive_database_name(spark, directory):
    catalog = make_catalog(
        spark,
        "database",
        [
            make_principal(5, "ann", database_name="a"),
            make_principal(5, "zed", database_name="A"),
        ],
        permissions=[
            make_permission(5, "SELECT", database_name="a", class_desc="database "),
            make_permission(5, "ALTER", database_name="A"),
            make_permission(5, "DELETE", database_name="a", class_desc="SCHEMA"),
        ],
    )
    snapshot_df = build_database_snapshot(database_grants(catalog, directory))
    grant_rows = rows(snapshot_df, "principal_name", "login_name", "permission_name")
    assert grant_rows == to_multiset(
        [("ann", "HQ\\ann", "SELECT"), ("zed", "N/A", "ALTER")]
    )


@pytest.mark.parametrize(
    ("login", "name", "kept"),
    [("hq\\%", "%", ["ann"]), ("z%", "s%", ["zed"]), ("n/a", "%", []), ("%", "x%", [])],
)
def test_database_patterns_match_login_or_principal_name_but_not_placeholder(
    spark, directory, login, name, kept
):
    catalog = make_catalog(
        spark,
        "database",
        [make_principal(1, "ann"), make_principal(2, "zed")],
        [],
        [make_permission(1), make_permission(2)],
    )
    assert (
        values(
            build_database_snapshot(database_grants(catalog, directory, name), login),
            "principal_name",
        )
        == kept
    )


def test_orphaned_grants_are_excluded_and_reported_with_reason(spark, directory):
    catalog = make_catalog(
        spark,
        "database",
        [make_principal(1, "ann"), make_principal(2, "readers")],
        [
            make_membership(1, 2),
            make_membership(1, 9),
            make_membership(8, 2),
            make_membership(8, 9),
        ],
        [make_permission(7), make_permission(7, class_desc="SCHEMA")],
    )
    grants_df = database_grants(catalog, directory)
    assert values(find_orphaned_database_grants(grants_df), "missing") == [
        "grantee",
        "member",
        "member,role",
        "role",
    ]
    assert values(build_database_snapshot(grants_df), "permission_name") == ["readers"]


@pytest.mark.parametrize(
    ("before", "after", "changes", "null_safe_changes"),
    [
        ({}, {}, [], []),
        ({}, {"modify_date": NOON}, [], []),
        ({}, {"login_name": "ANN "}, [], []),
        ({}, {"login_name": " ann"}, GRANT_AND_REVOKE, GRANT_AND_REVOKE),
        ({}, {"is_disabled": True}, GRANT_AND_REVOKE, GRANT_AND_REVOKE),
        ({}, {"create_date": NOON}, GRANT_AND_REVOKE, GRANT_AND_REVOKE),
        ({}, {"instance_id": 2}, GRANT_AND_REVOKE, GRANT_AND_REVOKE),
        ({"login_name": None}, {"login_name": None}, GRANT_AND_REVOKE, []),
        ({"is_disabled": None}, {"is_disabled": None}, GRANT_AND_REVOKE, []),
    ],
)
def test_server_change_detection_rules(
    spark, before, after, changes, null_safe_changes
):
    snapshots_df = snapshots(spark, SERVER, [before, after | {"id_snap": 2}])
    assert (
        values(change_log(snapshots_df, SERVER, [1, 2]), "permission_change") == changes
    )
    assert (
        values(
            change_log(snapshots_df, SERVER, [1, 2], null_safe=True),
            "permission_change",
        )
        == null_safe_changes
    )
    for null_safe in (False, True):
        run_changes_df = build_run_change_log(
            with_snapshot_time(snapshots_df), SERVER, 2, null_safe
        )
        assert rows(run_changes_df) == rows(
            change_log(snapshots_df, SERVER, [2], null_safe)
        )
    assert find_unchanged_grants(snapshots_df, SERVER, 2).count() == 2 - len(changes)


def test_duplicate_grants_are_revoked_only_when_last_case_variant_is_removed(spark):
    changes_df = change_log(
        make_permission_snapshots(spark, alter=[1, 1, 2, 3], Alter=[1, 3], ALTER=[1]),
        DATABASE,
        [2, 3, 4],
    )
    assert rows(
        changes_df, "run_id", "permission_change", "permission_name"
    ) == to_multiset([(4, "REVOKE", "Alter")])


def test_revoke_retains_source_snapshot_id_and_timestamp(spark):
    changes_df = change_log(
        make_permission_snapshots(spark, a=[2]), DATABASE, [1, 2, 3]
    )
    second_run_time = datetime(2024, 3, 15, 2)
    third_run_time = datetime(2024, 3, 22, 2)
    assert rows(
        changes_df,
        "run_id",
        "permission_change",
        "discover_change_date",
        "id_snap",
        "date_snap",
    ) == to_multiset(
        [
            (2, "GRANT", second_run_time, 2, second_run_time),
            (3, "REVOKE", third_run_time, 2, second_run_time),
        ]
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(series=st.lists(st.sets(st.sampled_from("abcdé")), min_size=1, max_size=5))
def test_replaying_change_log_reconstructs_every_snapshot(spark, series):
    records = [
        {"permission_name": name, "id_snap": snapshot_id}
        for snapshot_id, names in enumerate(series, 1)
        for name in names
    ]
    changes = change_log(
        snapshots(spark, DATABASE, records), DATABASE, range(1, len(series) + 1)
    ).collect()
    state = set(series[0])
    for run_id, expected in enumerate(series, 1):
        for change in (row for row in changes if row.run_id == run_id):
            assert (change.permission_name in state) == (
                change.permission_change == "REVOKE"
            )
            state ^= {change.permission_name}
        assert state == expected


def test_snapshot_row_ids_continue_from_store_across_capture_gap(
    spark, store, directory, capsys
):
    principals = [
        make_principal(1, "bob", capture=capture) for capture in (1, 2, 3)
    ] + [make_principal(2, "zed")]
    grants = [
        make_permission(1, "b"),
        make_permission(1, "A"),
        make_permission(2, "z"),
        make_permission(1, "c", capture=3),
    ]
    catalog = make_catalog(spark, "server", principals, permissions=grants)
    for input_catalog in (catalog.at(1), catalog, catalog):
        record_snapshots(store, SERVER, input_catalog, directory)
    stored_rows = rows(store.read(SERVER.snapshots), "id", "id_snap", "permission_name")
    assert stored_rows == to_multiset(
        [(1, 1, "z"), (2, 1, "A"), (3, 1, "b"), (4, 3, "c")]
    )
    assert values(read_snapshot(store, SERVER, 3), "id") == [4]
    read_snapshot(store, SERVER, 3).explain()
    assert "PartitionFilters: [isnotnull(id_snap" in capsys.readouterr().out


def test_record_changes_is_idempotent_per_run(spark, store):
    for run_ids in ([1, 2], [1, 2, 3, 4], [1, 2, 3, 4]):
        record_changes(
            store, DATABASE, make_permission_snapshots(spark, a=[1, 3]), run_ids
        )
    change_rows = rows(
        store.read(DATABASE.change_log), "id", "run_id", "permission_change"
    )
    assert change_rows == to_multiset(
        [(1, 2, "REVOKE"), (2, 3, "GRANT"), (3, 4, "REVOKE")]
    )


def test_current_access_resumes_after_last_merged_run(spark, store):
    snapshots_df = make_permission_snapshots(
        spark, Kept=[1, 2, 3], back=[1, 3], gone=[1, 2], new=[2, 3]
    )
    changes_df = change_log(snapshots_df, DATABASE, [2, 3])
    for run_ids in ([1, 2], [1, 2, 3], [1, 2, 3]):
        merge_current_access(store, snapshots_df, changes_df, run_ids)
    access_df = store.read(CURRENT_ACCESS)
    assert rows(access_df, "permission_name", "since_run") == to_multiset(
        [("kept", 1), ("new", 2), ("back", 3)]
    )
    assert store.version() == 3
    assert rows(apply_changes(access_df, changes_df.filter("run_id = 3"))) == rows(
        access_df
    )


def test_lifetimes_split_when_grant_is_missing_from_snapshot(spark):
    lifetimes_df = compute_grant_lifetimes(
        make_permission_snapshots(spark, a=[1, 2], A=[4, 5], b=[3]), last_snap=5
    )
    assert rows(
        lifetimes_df, "permission_name", "first_snap", "last_snap", "valid_to"
    ) == to_multiset(
        [
            ("a", 1, 2, datetime(2024, 3, 22, 2)),
            ("a", 4, 5, None),
            ("b", 3, 3, datetime(2024, 3, 29, 2)),
        ]
    )
    third_run_time = datetime(2024, 3, 22, 2)
    as_of_times = [
        NOON,
        third_run_time - ONE_MICROSECOND,
        third_run_time,
        datetime(2030, 1, 1),
    ]
    assert [
        values(get_access_as_of(lifetimes_df, time), "permission_name")
        for time in as_of_times
    ] == [[], ["a"], ["b"], ["a"]]
