"""End-to-end tests of the audit job on a two-capture fleet, including mid-run failures."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from grantwatch.cli import main
from grantwatch.jobs.audit import (
    AuditRun,
    run_audit,
    run_audit_at,
    summarize_runs_with_timestamps,
    summarize_runs,
)
from grantwatch.jobs.retention import apply_retention, read_archive, read_with_archive
from grantwatch.jobs.upkeep import compact_table, find_history_discrepancies
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import (
    ACTIVE_SPECIFICATION,
    AUDIT_HISTORY,
    CURRENT_ACCESS,
    DANGLING_GRANTS,
    GRANT_LIFETIMES,
    HISTORY_TABLES,
    OUTBOX,
    OUTBOX_CHUNKS,
    RUNS,
    SERVER,
    HISTORY_TALLIES,
    TORN_RECORDS,
)
from tests.support import (
    NOON,
    to_multiset,
    after_noon,
    make_membership,
    make_permission,
    make_principal,
    rows,
    values,
    write_exports,
    write_table,
)

RECIPIENTS = "audit@example.invalid"
TABLES = (
    *HISTORY_TABLES,
    DANGLING_GRANTS,
    OUTBOX,
    OUTBOX_CHUNKS,
    RUNS,
    HISTORY_TALLIES,
)

# Instance 1 changes, instance 2 is decommissioned after the first capture, and instance 3 is unchanged.
INSTANCE_CAPTURES = [
    {"instance_id": instance, "capture": capture}
    for instance, capture in [(1, 1), (2, 1), (3, 1), (1, 2), (3, 2)]
]
FLEET_EXPORTS = {
    "login_directory": [{"sid": "sid-ann", "login_name": "ann"}],
    "server_principals": [
        make_principal(1, "ann", **capture_key) for capture_key in INSTANCE_CAPTURES
    ],
    "server_permissions": [
        *(make_permission(1, **capture_key) for capture_key in INSTANCE_CAPTURES),
        make_permission(1, "ALTER", capture=2),
    ],
    "database_principals": [
        make_principal(1, "ann"),
        make_principal(1, "ann", capture=2),
    ],
    "database_permissions": [make_permission(1, "SELECT")],
    "database_role_members": [make_membership(1, 404, capture=2)],
    "audit_events": [
        {},
        {"capture": 2, "statement": "tied"},
        {"capture": 2, "event_time": after_noon(days=7)},
    ],
    "audit_targets": INSTANCE_CAPTURES,
}


class SimulatedFailure(Exception):
    pass


def fail(*_):
    raise SimulatedFailure


def read_all_tables(store):
    return {table.name: rows(store.read(table)) for table in TABLES}


def get_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.root).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"), **FLEET_EXPORTS)


@pytest.fixture(scope="module")
def audited(spark, exports, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("audited"))
    main(
        [
            "run",
            "--exports",
            exports,
            "--store",
            store.root,
            "--recipients",
            RECIPIENTS,
        ],
        spark,
    )
    return store


def test_run_summary_covers_instances_in_each_capture(audited):
    assert rows(summarize_runs(audited)) == to_multiset(
        [
            (1, 1, "baseline", 1, 1, 1, 0, 0, True),
            (2, 1, "baseline", 1, 0, 0, 0, 0, False),
            (3, 1, "baseline", 1, 0, 0, 0, 0, False),
            (1, 2, "compared", 2, 0, 1, 1, 1, True),
            (3, 2, "compared", 1, 0, 0, 0, 0, False),
        ]
    )
    assert rows(
        audited.read(DANGLING_GRANTS), "id_snap", "role_principal_id", "missing"
    ) == to_multiset([(2, 404, "role")])


def test_reports_revokes_for_decommissioned_instance(audited):
    assert rows(
        audited.read(OUTBOX), "instance_id", "run_id", "subject", "sections"
    ) == to_multiset(
        [
            (1, 1, "[host] SECURITY REPORT OF 2024-03-08", "detail,summary"),
            (
                1,
                2,
                "[host] SECURITY REPORT OF 2024-03-15",
                "server,database,detail,summary",
            ),
            (2, 2, None, "server"),
        ]
    )


def test_rerunning_completed_audit_writes_nothing(spark, exports, audited):
    mtimes_before = get_file_mtimes(audited)
    assert run_audit(
        spark, exports, audited.root, recipients=RECIPIENTS
    ).count() == len(INSTANCE_CAPTURES)
    assert get_file_mtimes(audited) == mtimes_before


def test_failed_run_commits_nothing_and_succeeds_on_retry(
    spark, exports, audited, store, monkeypatch
):
    run_audit(spark, exports, store.root, recipients=RECIPIENTS, through=1)
    first_run_tables = read_all_tables(store)
    first_run_mtimes = get_file_mtimes(store)
    for target_class, method_name in (
        (AuditRun, "snapshot_databases"),
        (Transaction, "commit"),
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(target_class, method_name, fail)
            run_audit(spark, exports, store.root, recipients=RECIPIENTS)
        assert read_all_tables(store) == first_run_tables
    run_audit(spark, exports, store.root, recipients=RECIPIENTS)
    assert read_all_tables(store) == read_all_tables(audited)
    assert first_run_mtimes.items() <= get_file_mtimes(store).items()


def test_cli_applies_patterns_schedule_and_audit_path(spark, store, tmp_path):
    exports = write_exports(tmp_path / "exports", **FLEET_EXPORTS)
    daily_schedule = {
        "origin": "2025-01-01 06:00",
        "period_days": 1,
        "utc_offset_hours": -5,
    }
    Path(exports, "schedule.json").write_text(json.dumps(daily_schedule))
    write_table(
        tmp_path / "log_1.parquet",
        "audit_events",
        [{"statement": "from a file"}, {"capture": 2}],
    )
    # Synthetic truncated record, simulating a file copied mid-write.
    (tmp_path / "log_2.json").write_text('{"instance_id":')
    path_args = ["--exports", exports, "--store", store.root]
    audit_args = ["--audit-path", str(tmp_path / "log_*")]

    main(["run", *path_args, *audit_args, "--login-pattern", "b%"], spark)
    assert store.read(SERVER.snapshots).isEmpty() and store.read(OUTBOX).isEmpty()
    assert set(rows(store.read(RUNS), "login_pattern", "database_pattern")) == {
        ("b%", "%")
    }
    assert set(values(store.read(RUNS), "run_time")) == {
        datetime(2025, 1, day, 6) for day in (2, 3)
    }
    assert rows(store.read(AUDIT_HISTORY), "statement", "event_time") == to_multiset(
        [("from a file", after_noon(hours=-5))]
    )
    assert store.read(TORN_RECORDS).count() == 1

    main(["backfill", *path_args, *audit_args], spark)
    assert values(store.read(AUDIT_HISTORY), "id") == [1, 2]


def test_on_demand_runs_use_given_timestamps_and_load_files_without_capture(
    spark, exports, store, tmp_path
):
    morning = datetime(2024, 3, 31, 2, 30)
    evening = datetime(2024, 3, 31, 20)
    options = [
        "--exports",
        exports,
        "--store",
        store.root,
        "--audit-path",
        str(tmp_path / "log_*"),
    ]
    record = {
        "instance_id": 1,
        "sequence_number": 1,
        "action_id": "G",
        "session_id": 51,
    }
    for capture, run_time in enumerate((morning, evening), 1):
        extra_fields = {
            "succeeded": True,
            "is_column_permission": False,
            "event_time": after_noon(hours=capture).isoformat(),
        }
        (tmp_path / f"log_{capture}.json").write_text(json.dumps(record | extra_fields))
        main(
            [
                "run",
                *options,
                "--recipients",
                RECIPIENTS,
                "--at",
                run_time.isoformat(),
                "--through",
                "1",
            ],
            spark,
        )
    run_audit_at(spark, exports, store.root, evening, capture=1)
    with pytest.raises(ValueError, match="already audited"):
        run_audit_at(spark, exports, store.root, morning)
    run_audit(spark, exports, store.root)
    scheduled_time = datetime(2024, 3, 15, 2)
    subject = "[host] SECURITY REPORT OF 2024-03-31"
    assert rows(
        summarize_runs_with_timestamps(store)
        .filter("instance_id = 1")
        .drop("instance_id")
    ) == to_multiset(
        [
            (1, 1, 1, 1, 0, 0, morning, None, None, subject),
            (2, 1, 1, 1, 0, 0, evening, None, None, subject),
            (3, 2, 0, 1, 1, 1, scheduled_time, scheduled_time, evening, None),
        ]
    )


def test_retention_archives_expired_runs_once_after_partial_failure(
    spark, exports, audited, store, monkeypatch
):
    shutil.copytree(audited.root, store.root)
    compact_table(store, AUDIT_HISTORY)
    original_commit = Transaction.commit
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            Transaction,
            "commit",
            lambda txn: (
                fail() if txn.store.root == store.root else original_commit(txn)
            ),
        )
        apply_retention(store, keep_runs=1)
    assert (
        read_all_tables(store) == read_all_tables(audited)
        and read_archive(store, AUDIT_HISTORY).isEmpty()
    )

    main(["retain", "--store", store.root, "--keep-runs", "1"], spark)
    mtimes_before = get_file_mtimes(store)
    apply_retention(store, keep_runs=1)
    assert (
        get_file_mtimes(store) == mtimes_before
        and find_history_discrepancies(store).isEmpty()
    )
    for table in HISTORY_TABLES:
        assert set(values(store.read(table), table.partition_by)) <= {2}
        assert rows(read_with_archive(store, table)) == rows(audited.read(table))
    main(["backfill", "--exports", exports, "--store", store.root], spark)
    assert rows(store.read(AUDIT_HISTORY), "id", "statement") == to_multiset(
        [(2, None), (3, "tied")]
    )


def test_narrowing_patterns_warns_and_logs_excluded_grants_as_revoked(
    spark, exports, store, caplog
):
    run_audit(spark, exports, store.root, through=1)
    assert "new patterns" not in caplog.text
    run_audit(spark, exports, store.root, login_pattern="b%")
    assert "Run 2 has new patterns" in caplog.text
    assert values(store.read(SERVER.change_log), "permission_change") == ["REVOKE"] * 3


def test_policy_and_query_commands(spark, exports, store, tmp_path):
    main(["policy", "--exports", exports, "--store", store.root], spark)
    assert (
        values(store.read(ACTIVE_SPECIFICATION), "instance_id") == [1] * 20 + [3] * 20
    )
    main(
        [
            "query",
            "catalog_integrity_check",
            "--exports",
            exports,
            "--output",
            str(tmp_path / "answer"),
        ],
        spark,
    )
    assert values(spark.read.parquet(str(tmp_path / "answer")), "principal_id") == [404]


def test_sql_and_status_commands(spark, exports, audited, tmp_path):
    latest_change_sql = "SELECT permission_name FROM server_change_log WHERE instance_id = 1 ORDER BY id DESC LIMIT 1"
    main(
        [
            "sql",
            latest_change_sql,
            "--store",
            audited.root,
            "--output",
            str(tmp_path / "sql"),
        ],
        spark,
    )
    assert rows(spark.read.parquet(str(tmp_path / "sql"))) == to_multiset([("ALTER",)])
    main(
        [
            "status",
            "--exports",
            exports,
            "--store",
            audited.root,
            "--output",
            str(tmp_path / "status"),
        ],
        spark,
    )
    status_df = spark.read.parquet(str(tmp_path / "status"))
    assert rows(
        status_df, "instance_id", "next_id_snap", "stored_events"
    ) == to_multiset([(1, 3, 2), (2, 2, 0), (3, 3, 0)])
    assert max(values(status_df, "high_water_mark")) == NOON.replace(day=11)


def test_downstream_jobs_process_completed_runs(
    spark, exports, audited, store, tmp_path
):
    shutil.copytree(audited.root, store.root)
    for command in ("access", "validate"):
        main([command, "--exports", exports, "--store", store.root], spark)
    assert store.read(CURRENT_ACCESS).isEmpty()
    assert rows(
        store.read(GRANT_LIFETIMES), "permission_name", "last_snap"
    ) == to_multiset([("select", 1)])
    main(["spool", "--store", store.root, "--output", str(tmp_path / "spool")], spark)
    assert len(list((tmp_path / "spool").rglob("part-*"))) == 2
    main(["compact", "--store", store.root, "--table", AUDIT_HISTORY.name], spark)
    assert len(store.folders(AUDIT_HISTORY)) == 1 and read_all_tables(
        store
    ) == read_all_tables(audited)


def test_verify_detects_missing_history(spark, audited, store):
    shutil.copytree(audited.root, store.root)
    main(["verify", "--store", store.root], spark)
    for path in Path(store.folders(AUDIT_HISTORY)[0]).rglob("*.parquet"):
        path.unlink()
    discrepancies = rows(
        find_history_discrepancies(store),
        "table_name",
        "run_id",
        "recorded_rows",
        "row_count",
    )
    assert discrepancies == to_multiset([("audit_history", 1, 1, None)])
    with pytest.raises(SystemExit, match="differs"):
        main(["verify", "--store", store.root], spark)
