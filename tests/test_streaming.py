"""Tests for the streaming jobs, restarting the query after each input file."""

import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from grantwatch.cli import main
from grantwatch.jobs.exceptions import ExceptionList
from grantwatch.sources.formats import create_export_writer
from grantwatch.sources.store import Store, Transaction
from grantwatch.streaming import activity, alerts, ingest, memberships
from grantwatch.streaming.feeds import read_feed
from grantwatch.streaming.sinks import run_available_now
from grantwatch.tables import EVENT_HISTORY
from tests.support import (
    NOON,
    ONE_MICROSECOND,
    to_multiset,
    events,
    make_df,
    after_noon,
    lookups,
    make_membership,
    rows,
    values,
    write_exports,
    write_table,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes one file to the landing directory and runs a job on all available input."""
    file_ids = count()

    def write_and_run(job, *records, table="audit_events", **job_kwargs):
        write_table(tmp_path / "landing" / f"{next(file_ids)}.parquet", table, records)
        stream_df = read_feed(spark, str(tmp_path / "landing"), table)
        run_available_now(job(stream_df, store=Store(spark, store.root), **job_kwargs))

    return write_and_run


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a helper that fails the next batch between the store commit and Spark's checkpoint, forcing a replay."""
    original_commit = Transaction.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        monkeypatch.undo()
        raise ConnectionError("the job died")

    return lambda: monkeypatch.setattr(Transaction, "commit", commit_then_fail)


def test_ingest_retains_late_events_and_is_idempotent_on_replay(
    spark, store, deliver, crash_after_commit
):
    lookup_tables = lookups(spark, ("cy", "routine"))
    deliver(
        ingest.ingest_stream,
        {"statement": "a"},
        {"statement": "a"},
        {"statement": "routine"},
        lookups=lookup_tables,
    )
    crash_after_commit()
    with pytest.raises(StreamingQueryException):
        deliver(
            ingest.ingest_stream,
            {"statement": "b", "event_time": after_noon(days=-20_000)},
            lookups=lookup_tables,
        )
    deliver(ingest.ingest_stream, {"statement": "c"}, lookups=lookup_tables)
    assert values(store.read(EVENT_HISTORY), "statement") == ["a", "a", "b", "c"]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, store, deliver):
    deliver(ingest.ingest_stream, {"statement": "a"}, lookups=lookups(spark))
    shutil.rmtree(Path(store.root, "streams"))
    with pytest.raises(
        StreamingQueryException, match="not the checkpoint that wrote the store"
    ):
        deliver(ingest.ingest_stream, {"statement": "b"}, lookups=lookups(spark))


def test_running_stream_applies_updated_exception_list_in_next_batch(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = ingest.ingest_stream(
        read_feed(spark, str(landing_dir)), lookups(spark), store
    ).start()
    try:
        for batch_id, excluded_statement in enumerate(("other", "chore")):
            ExceptionList(store).add(
                make_df(
                    spark,
                    "login string, statement string",
                    [("cy", excluded_statement)],
                )
            )
            write_table(
                tmp_path / "draft",
                "audit_events",
                [{"statement": "chore"}, {"statement": f"batch {batch_id}"}],
            )
            (tmp_path / "draft").rename(landing_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(EVENT_HISTORY), "statement") == [
        "batch 0",
        "batch 1",
        "chore",
    ]


def test_login_counts_are_idempotent_on_replay(
    spark, store, deliver, crash_after_commit
):
    lookup_tables = lookups(spark)
    deliver(
        activity.count_logins,
        {},
        {"session_server_principal_name": None},
        lookups=lookup_tables,
    )
    crash_after_commit()
    with pytest.raises(StreamingQueryException):
        deliver(
            activity.count_logins,
            {"event_time": after_noon(days=-9)},
            lookups=lookup_tables,
        )
    deliver(
        activity.count_logins,
        {"session_server_principal_name": "CY "},
        lookups=lookup_tables,
    )
    assert rows(
        store.read(activity.LOGIN_COUNTS), "principal", "events", "first_time"
    ) == to_multiset(
        [("cy", 3, after_noon(days=-9, hours=2)), (None, 1, after_noon(hours=2))]
    )


def test_deduplication_emits_each_record_once_with_earliest_capture(store, deliver):
    distinct_records = [
        {"statement": "x "},
        {"statement": ""},
        {"event_time": NOON + ONE_MICROSECOND},
        {"object_name": "x"},
    ]
    deliver(
        ingest.deduplicate_stream,
        {},
        {},
        {"statement": "x", "capture": 2},
        {"statement": "x"},
    )
    deliver(
        ingest.deduplicate_stream,
        *(record | {"capture": 90} for record in [{}, *distinct_records]),
    )
    assert values(ingest.read_distinct_events(store), "capture") == [
        1,
        1,
        90,
        90,
        90,
        90,
    ]


def test_late_event_updates_its_hourly_window(store, deliver):
    dst_gap_time = NOON.replace(day=31, hour=2)
    deliver(
        activity.count_hours,
        {"event_time": dst_gap_time},
        {"event_time": dst_gap_time - ONE_MICROSECOND},
        {"session_id": 50},
    )
    deliver(
        activity.count_hours,
        {"event_time": dst_gap_time.replace(minute=59), "succeeded": False},
    )
    assert rows(store.read(activity.HOURLY_ACTIVITY)) == to_multiset(
        [(1, dst_gap_time, 2, 1, 0), (1, dst_gap_time.replace(hour=1), 1, 0, 0)]
    )


def test_upsert_compaction_preserves_table_contents(spark, store):
    table = activity.HOURLY_ACTIVITY
    for batch_count in range(1, 5):
        transaction = Transaction(store)
        table.upsert(
            transaction,
            make_df(spark, table.schema, [(1, NOON, 2, 1, 0)]),
            compact_after=2,
        )
        transaction.commit()
        assert rows(store.read(table)) == to_multiset(
            [(1, NOON, 2 * batch_count, batch_count, 0)]
        )
        assert len(store.folders(table)) <= 2


def test_late_event_merges_two_sessions(store, deliver):
    isolated_event_time = after_noon(minutes=90) + ONE_MICROSECOND
    deliver(
        activity.track_sessions,
        *(
            {"event_time": time}
            for time in (NOON, after_noon(minutes=60), isolated_event_time)
        ),
    )
    assert activity.read_sessions(store).count() == 3
    deliver(
        activity.track_sessions,
        {"event_time": after_noon(minutes=30), "succeeded": False},
    )
    assert rows(activity.read_sessions(store)) == to_multiset(
        [
            (1, "cy", NOON, after_noon(minutes=60), 3, 1),
            (1, "cy", isolated_event_time, isolated_event_time, 1, 0),
        ]
    )


def test_memberships_are_compared_with_previous_export_regardless_of_batching(
    store, deliver
):
    def deliver_memberships(*records):
        deliver(memberships.follow_memberships, *records, table="database_role_members")

    deliver_memberships(
        make_membership(1, 9, capture=2), make_membership(2, 9, capture=2)
    )
    deliver_memberships(
        make_membership(1, 9, capture=4, database_name="SALES "),
        make_membership(1, 9, capture=4),
        make_membership(2, 9, capture=5),
    )
    change_rows = rows(
        store.read(memberships.MEMBERSHIP_FEED),
        "capture",
        "member_principal_id",
        "permission_change",
    )
    assert change_rows == to_multiset(
        [(4, 2, "REVOKE"), (5, 1, "REVOKE"), (5, 2, "GRANT")]
    )
    with pytest.raises(StreamingQueryException, match="whole and in order"):
        deliver_memberships(make_membership(3, 9, capture=5))


def test_escalation_is_reported_once_regardless_of_arrival_order(spark, store, deliver):
    login_created_event = {
        "action_id": "NEW",
        "class_type": "LG",
        "target_server_principal_name": "Tmp",
    }
    role_grant_event = {
        "action_id": "ADD",
        "class_type": "RS",
        "target_server_principal_name": "tmp ",
    }
    role_grant_events = [
        role_grant_event | {"event_time": time}
        for time in (
            NOON - ONE_MICROSECOND,
            NOON,
            after_noon(hours=1),
            after_noon(hours=1) + ONE_MICROSECOND,
        )
    ]
    deliver(alerts.alert_on_escalations, *role_grant_events, lookups=lookups(spark))
    for _ in range(2):
        deliver(
            alerts.alert_on_escalations,
            login_created_event,
            login_created_event,
            *role_grant_events,
            lookups=lookups(spark),
        )
    assert rows(store.read(alerts.ESCALATION_ALERTS)) == to_multiset(
        (1, "tmp", after_noon(hours=2), after_noon(hours=h), None) for h in (2, 3)
    )


def test_cli_streams_csv_files(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    exports_dir = write_exports(Path(tmp_path, "exports"))
    create_export_writer(
        events(spark, {"statement": 'two\r\n"lines"'}, {"statement": ""}, {}), "csv"
    ).save(landing_dir)
    main(
        [
            "stream",
            "history",
            "--landing",
            landing_dir,
            "--format",
            "csv",
            "--exports",
            exports_dir,
            "--store",
            store.root,
        ],
        spark,
    )
    assert values(store.read(EVENT_HISTORY), "statement") == [
        None,
        "",
        'two\r\n"lines"',
    ]
