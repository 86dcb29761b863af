import os
import re
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from grantwatch.analytics.exception_list import (
    find_exception_candidates,
    summarize_exception_usage,
)
from grantwatch.analytics.quality import compute_ingest_funnel
from grantwatch.cli import main
from grantwatch.functions.times import Schedule
from grantwatch.jobs.events import (
    backfill_late_events,
    get_exceptions_by_run,
    read_history_for_weeks,
    poll_events,
    rebuild_history,
)
from grantwatch.plans.events import (
    INITIAL_HIGH_WATER_MARK,
    ingest_events,
    polled_history,
)
from grantwatch.sources.exports import Exports
from grantwatch.tables import AUDIT_HISTORY, EVENT_HISTORY, IMPORTED_EVENTS
from tests.support import (
    NOON,
    ONE_MICROSECOND,
    to_multiset,
    events,
    after_noon,
    lookups,
    rows,
    values,
    write_exports,
    write_table,
)

EXCEPTIONS = [("a", " x y "), ("b", None), (None, "x y")]


def make_statement_event(login, statement, **columns):
    return {"session_server_principal_name": login, "statement": statement} | columns


def at(capture, minutes, statement, **columns):
    return {
        "capture": capture,
        "event_time": after_noon(minutes=minutes),
        "statement": statement,
    } | columns


# (input record, expected history row count, expected ingest funnel outcome)
CASES = [
    ({}, 1, "stored"),
    ({"session_id": 50}, 0, "system_session"),
    ({"sequence_number": 2}, 0, "fragment"),
    ({"action_id": "IMP"}, 0, "impersonation"),
    ({"action_id": "g"}, 0, "unknown_action"),
    ({"action_id": None}, 0, "unknown_action"),
    ({"action_id": "TWO"}, 2, "stored"),
    ({"class_type": "??"}, 1, "stored"),
    ({"event_time": INITIAL_HIGH_WATER_MARK}, 0, "late"),
    ({"event_time": INITIAL_HIGH_WATER_MARK + ONE_MICROSECOND}, 1, "stored"),
    (make_statement_event("a", "x y"), 0, "exception"),
    (make_statement_event("A ", "x \r\ny"), 0, "exception"),
    (make_statement_event("a", "X Y  "), 0, "exception"),
    (make_statement_event("a", None), 0, "exception"),
    (make_statement_event("a", " x y"), 1, "stored"),
    (make_statement_event("a", "x\ny"), 1, "stored"),
    (make_statement_event("b", "anything"), 0, "exception"),
    (make_statement_event("c", None), 1, "stored"),
    (make_statement_event(None, "x y"), 1, "stored"),
]

POLLED_EVENTS = [
    at(1, 0, "first"),
    at(1, 0, "first"),
    at(1, 60, "noise does not move the mark", session_id=1),
    at(2, 0, "first"),
    at(2, 0, "tied"),
    at(2, -5, "late"),
    at(2, -5, "late"),
    at(2, 1, "second"),
    at(2, -5, "another instance", instance_id=2),
]


def test_ingest_filters_records_and_funnel_reports_outcomes(spark):
    events_df = events(
        spark,
        *(record | {"instance_id": index} for index, (record, *_) in enumerate(CASES)),
    )
    lookup_tables = lookups(spark, *EXCEPTIONS)
    stored_ids = values(ingest_events(events_df, lookup_tables), "instance_id")
    outcomes = dict(
        compute_ingest_funnel(events_df, lookup_tables)
        .select("instance_id", "outcome")
        .collect()
    )
    assert [
        (record, stored_ids.count(index), outcomes[index])
        for index, (record, *_) in enumerate(CASES)
    ] == CASES


def test_ingest_decodes_events_converts_to_local_time_and_preserves_text(spark):
    events_df = events(
        spark,
        make_statement_event("Cy ", "a\r\nb "),
        {"class_type": None, "action_id": "NEW"},
    )
    ingested_df = ingest_events(events_df, lookups(spark))
    columns = (
        "event_time",
        "action_name",
        "class_type_desc",
        "session_server_principal_name",
        "statement",
    )
    assert rows(ingested_df, *columns) == to_multiset(
        [
            (after_noon(hours=2), "GRANT", "LOGIN", "Cy ", "a\r\nb "),
            (after_noon(hours=2), "CREATE", None, "cy", None),
        ]
    )


def test_rebuild_overwrites_history(spark, store):
    for statement in ("old", "new"):
        rebuild_history(store, events(spark, {"statement": statement}), lookups(spark))
    assert values(store.read(EVENT_HISTORY), "statement") == ["new"]


def test_polling_skips_events_at_or_before_high_water_mark_and_backfill_recovers_them_once(
    spark, store, tmp_path
):
    exports = Exports(
        spark, write_exports(tmp_path / "first", audit_events=POLLED_EVENTS)
    )
    poll_events(store, exports)
    poll_events(store, exports)
    polled_rows = rows(store.read(AUDIT_HISTORY), "id", "id_snap", "statement")
    assert polled_rows == to_multiset(
        [(1, 1, "first"), (2, 1, "first"), (3, 2, "second"), (1, 2, "another instance")]
    )
    single_pass_df = polled_history(exports.events(), exports.lookups())
    assert rows(single_pass_df) == rows(
        store.read(AUDIT_HISTORY), *single_pass_df.columns
    )

    exports = Exports(
        spark,
        write_exports(
            tmp_path / "later", audit_events=[*POLLED_EVENTS, at(3, 2, "third")]
        ),
    )
    inserted_df = backfill_late_events(store, exports.events(), exports.lookups())
    assert rows(inserted_df, "id", "statement") == to_multiset(
        [(4, "late"), (5, "tied")]
    )
    assert backfill_late_events(store, exports.events(), exports.lookups()).isEmpty()

    poll_events(store, exports)
    added_rows = (
        rows(store.read(AUDIT_HISTORY), "id", "id_snap", "statement") - polled_rows
    )
    assert added_rows == to_multiset([(4, 2, "late"), (5, 2, "tied"), (6, 3, "third")])


def test_earlier_captures_are_reprocessed_when_exceptions_or_files_change(
    spark, store, tmp_path
):
    records = [at(1, 0, "first"), at(1, 1, "routine")]
    exception = {"id": 1, "session_server_principal_name": "cy", "statement": "routine"}
    poll_events(
        store,
        Exports(
            spark,
            write_exports(
                tmp_path / "1", audit_events=records, audit_exceptions=[exception]
            ),
        ),
    )
    records += [at(2, 2, "second")]
    poll_events(
        store, Exports(spark, write_exports(tmp_path / "2", audit_events=records))
    )
    records += [at(2, 3, "delayed file"), at(3, 4, "third")]
    poll_events(
        store, Exports(spark, write_exports(tmp_path / "3", audit_events=records))
    )
    assert rows(store.read(AUDIT_HISTORY), "id_snap", "statement") == to_multiset(
        [(1, "first"), (2, "routine"), (2, "second"), (3, "delayed file"), (3, "third")]
    )


def test_overwritten_file_with_same_row_count_loses_no_events(spark, store, tmp_path):
    for records in ([at(1, 0, "first")], [at(1, 1, "newer"), at(2, 2, "second")]):
        poll_events(
            store,
            Exports(
                spark, write_exports(tmp_path / "with space", audit_events=records)
            ),
        )
    assert rows(store.read(AUDIT_HISTORY), "id_snap", "statement") == to_multiset(
        [(1, "first"), (2, "newer"), (2, "second")]
    )


def test_backfill_read_prunes_partitions_and_pushes_down_time_filter(
    spark, store, tmp_path, capsys
):
    records = [
        at(capture, 60 * 24 * 14 * (capture - 1), f"run {capture}")
        for capture in (1, 2)
    ]
    poll_events(
        store, Exports(spark, write_exports(tmp_path / "exports", audit_events=records))
    )
    history_df = read_history_for_weeks(
        store, [(NOON - datetime(1970, 1, 1)).days // 7 + 2]
    )
    assert values(history_df, "statement") == ["run 2"]
    history_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*id_snap#\d+ = 2", plan)
    assert "GreaterThanOrEqual(event_time,2024-03-14" in plan


def test_exception_list_edits_apply_to_next_run_without_reusing_ids(
    spark, store, tmp_path
):
    records = [
        at(1, 0, "old chore"),
        at(1, 1, "new chore"),
        at(2, 2, "old chore"),
        at(2, 3, "new chore"),
    ]
    exceptions = [
        {"id": 7, "session_server_principal_name": "cy", "statement": "old chore"}
    ]
    exports = write_exports(
        tmp_path / "exports", audit_events=records, audit_exceptions=exceptions
    )
    for edit_args in ([], ["--remove", "7", "--add", "CY", "New chore"]):
        main(
            ["exceptions", "--exports", exports, "--store", store.root, *edit_args],
            spark,
        )
        poll_events(store, Exports(spark, exports), most_runs=1)
    assert rows(store.read(AUDIT_HISTORY), "id_snap", "statement") == to_multiset(
        [(1, "new chore"), (2, "old chore")]
    )
    assert rows(get_exceptions_by_run(store)) == to_multiset(
        [(1, 7, "cy", "old chore", 1), (2, 8, "CY", "New chore", 1)]
    )


def test_subsequent_backfills_recover_events_from_new_captures_and_late_files(
    spark, store, tmp_path
):
    old_offset_minutes = -60 * 24 * 20
    batches = [
        ([at(1, 0, "first"), at(1, old_offset_minutes, "old")], []),
        (
            [
                at(2, 1, "second"),
                at(2, old_offset_minutes, "old"),
                at(2, old_offset_minutes, "late"),
            ],
            ["late"],
        ),
        (
            [at(3, old_offset_minutes, "late"), at(1, -1, "delayed file")],
            ["delayed file"],
        ),
    ]
    records = []
    for index, (batch, expected_statements) in enumerate(batches):
        records += batch
        exports = Exports(
            spark, write_exports(tmp_path / str(index), audit_events=records)
        )
        poll_events(store, exports)
        assert (
            values(
                backfill_late_events(store, exports.events(), exports.lookups()),
                "statement",
            )
            == expected_statements
        )


def test_backfill_rejects_mismatched_utc_offset(spark, store, tmp_path):
    exports = Exports(spark, write_exports(tmp_path / "exports", audit_events=[{}]))
    poll_events(store, exports)
    with pytest.raises(ValueError, match="different offset"):
        backfill_late_events(
            store,
            exports.events(),
            exports.lookups(),
            Schedule(utc_offset=timedelta(hours=1)),
        )


def test_event_is_counted_for_every_matching_exception(spark):
    events_df = events(
        spark,
        make_statement_event("a", "x"),
        make_statement_event("a", None, instance_id=2),
        make_statement_event("a", "x", session_id=1),
    )
    exceptions_df = lookups(
        spark, ("a", "X"), ("a", "%"), ("a", None), ("b", "x"), (None, None)
    ).exceptions
    assert rows(summarize_exception_usage(events_df, exceptions_df)) == to_multiset(
        [
            (0, 2, 2, NOON, False),
            (1, 1, 1, NOON, False),
            (2, 2, 2, NOON, True),
            (3, 0, 0, None, False),
            (4, 0, 0, None, False),
        ]
    )


def test_adding_candidate_as_exception_filters_all_matching_events(spark):
    statement_variants = ["Rotate key", "rotate \r\nKEY ", "ROTATE KEY"]
    events_df = events(
        spark,
        *(
            make_statement_event("Svc ", text, event_time=after_noon(days=day))
            for day, text in enumerate(statement_variants)
        ),
        *(
            make_statement_event("svc", " indented", event_time=after_noon(days=day))
            for day in range(3)
        ),
        *[make_statement_event("svc", "one busy day")] * 3,
    )
    lookup_tables = lookups(spark)
    candidates = find_exception_candidates(
        ingest_events(events_df, lookup_tables)
    ).collect()
    assert to_multiset(candidates) == to_multiset([("svc", "rotate key", 3, 3, 1)])
    lookup_tables = replace(
        lookup_tables, exceptions=lookups(spark, candidates[0][:2]).exceptions
    )
    assert set(values(ingest_events(events_df, lookup_tables), "statement")) == {
        " indented",
        "one busy day",
    }
