import email
import email.policy
import re
from html.parser import HTMLParser

import pytest

from grantwatch.definitions import get_query_sql
from grantwatch.jobs.queries import report_outbox
from grantwatch.jobs.reports import (
    publish_change_report,
    queue_messages,
    read_messages,
    spool_messages,
)
from grantwatch.plans.numbering import assign_row_ids
from grantwatch.plans.outbox import build_report_chunks, build_report_subjects
from grantwatch.plans.reports import (
    DATABASE_SECTION,
    SERVER_SECTION,
    render_audit_detail_report,
    render_audit_summary_report,
    render_change_report,
)
from grantwatch.tables import (
    AUDIT_HISTORY,
    DATABASE,
    OUTBOX,
    OUTBOX_CHUNKS,
    SERVER,
    SERVER_CHANGE_REPORT,
)
from tests.odd_fleet import write_edge_case_exports
from tests.support import (
    NOON,
    to_multiset,
    make_export_df,
    make_df,
    after_noon,
    rows,
    run_sql,
    values,
)


class TagChecker(HTMLParser):
    def __init__(self, document):
        super().__init__()
        self.open_tags = []
        self.feed(document)

    def handle_starttag(self, tag, attrs):
        self.open_tags.append(tag)

    def handle_endtag(self, tag):
        assert self.open_tags.pop() == tag


def extract_table_rows(body):
    return tuple(re.findall(r"<tr>(.*?)</tr>", body, re.DOTALL))


def make_change_log_df(spark, level, ids):
    change = {"run_id": 1, "permission_change": "GRANT", "discover_change_date": NOON}
    return make_df(
        spark, level.change_log.schema, [change | {"id": row_id} for row_id in ids]
    )


def make_audit_history_df(spark, records):
    return make_df(
        spark,
        AUDIT_HISTORY.schema,
        [record | {"id": row_id} for row_id, record in enumerate(records, 1)],
    )


def enqueue_messages(
    store,
    server_ids=(),
    event_count=0,
    recipients="audit@example.invalid",
    host="Host",
    **options,
):
    spark = store.spark
    history_df = make_audit_history_df(
        spark, [{"statement": "é" * i} for i in range(event_count)]
    )
    chunks_df = build_report_chunks(
        render_change_report(
            make_change_log_df(spark, SERVER, server_ids), SERVER_SECTION
        ),
        render_change_report(make_change_log_df(spark, DATABASE, []), DATABASE_SECTION),
        render_audit_detail_report(history_df),
        render_audit_summary_report(history_df),
        **options,
    )
    targets_df = make_export_df(
        spark, "audit_targets", [{}, {"server_instance_name": host}] if host else []
    )
    queue_messages(store, chunks_df, build_report_subjects(targets_df), recipients)
    return read_messages(store)


def test_server_change_renders_id_followed_by_nine_cells(spark, store):
    publish_change_report(
        store,
        SERVER_CHANGE_REPORT,
        make_change_log_df(spark, SERVER, [7, 9, 8]),
        SERVER_SECTION,
    )
    stored_rows = store.read(SERVER_CHANGE_REPORT).collect()
    assert [row.id for row in stored_rows] == [9, 8, 7]
    assert stored_rows[0].row_html == (
        "<tr><td align=right>9</td><td align=left>GRANT</td><td align=center>2024-03-04 12:00:00</td>"
        "<td align=right>n/a</td><td align=center>SQL_LOGIN</td><td align=center>0</td><td align=left>CONNECT</td>"
        "<td align=left>DATABASE</td><td align=center>2020-01-01 00:00:00</td>"
        "<td align=center>2021-01-01 00:00:00</td></tr>"
    )


def test_detail_report_shows_latest_ten_events_and_total_count(spark):
    history_df = make_audit_history_df(
        spark,
        [{"event_time": after_noon(minutes=n)} for n in range(25)]
        + [{"id_snap": 2}] * 3,
    )
    assert rows(
        render_audit_detail_report(history_df), "id_snap", "position", "id", "caption"
    ) == to_multiset(
        [
            (1, position, 26 - position, "TOP 10 of 25 AUDIT ENTRIES")
            for position in range(1, 11)
        ]
        + [
            (2, position, 29 - position, "TOP 10 of 3 AUDIT ENTRIES")
            for position in range(1, 4)
        ]
    )


def test_detail_report_matches_with_and_without_preassigned_row_ids(any_spark):
    event_times = [after_noon(minutes=n * n // 40) for n in range(150)]
    records = [
        {"event_time": time, "id_snap": n // 70, "instance_id": n % 3 // 2}
        for n, time in enumerate(event_times)
    ]
    without_ids_df = make_audit_history_df(any_spark, records).drop("id")
    assert rows(render_audit_detail_report(without_ids_df)) == rows(
        render_audit_detail_report(assign_row_ids(without_ids_df, AUDIT_HISTORY))
    )


def test_detail_report_breaks_top_ten_ties_by_rendered_text(any_spark):
    history_df = make_audit_history_df(
        any_spark, [{"statement": f"{i:02}"} for i in range(1, 31)]
    )
    assert rows(
        render_audit_detail_report(history_df), "position", "id"
    ) == to_multiset((i, i) for i in range(1, 11))


def test_summary_report_distinguishes_null_login_from_literal_placeholder(spark):
    logins = ["bob", "BOB ", "n/a", None]
    history_df = make_audit_history_df(
        spark, [{"session_server_principal_name": login} for login in logins]
    )
    summary_df = render_audit_summary_report(history_df)
    assert rows(summary_df, "position", "principal", "events") == to_multiset(
        [(1, "BOB ", 2), (2, None, 1), (3, "n/a", 1)]
    )


def test_message_omits_empty_sections(store):
    (message,) = enqueue_messages(store, event_count=12).collect()
    assert (message.subject, message.sections, message.data_rows) == (
        "[Host] SECURITY REPORT OF 2024-03-08",
        "detail,summary",
        11,
    )
    assert re.findall("<caption>(.*?)</caption>", message.body) == [
        "TOP 10 of 12 AUDIT ENTRIES",
        "AGGREGATE AUDIT ENTRIES",
    ]


@pytest.mark.parametrize(
    "case",
    [
        {},
        {"server_ids": [1], "recipients": ""},
        {"server_ids": [1], "recipients": None},
    ],
)
def test_no_message_is_queued_when_rows_or_recipients_are_missing(store, case):
    assert enqueue_messages(store, **case).isEmpty()


def test_large_report_is_stored_as_single_chunked_message(spark, store):
    changes_df = spark.range(1, 250_002).selectExpr(
        "1L AS instance_id", "1 AS run_id", "id", "'' AS cells"
    )
    empty_history_df = make_audit_history_df(spark, [])
    chunks_df = build_report_chunks(
        changes_df,
        changes_df.limit(0),
        render_audit_detail_report(empty_history_df),
        render_audit_summary_report(empty_history_df),
    )
    queue_messages(
        store,
        chunks_df,
        build_report_subjects(make_export_df(spark, "audit_targets", [{}])),
        "audit@example.invalid",
    )
    (message,) = read_messages(store).collect()
    assert (
        message.data_rows,
        message.body.count("<table>"),
        message.body.count("</table>"),
    ) == (250_001, 1, 1)
    assert re.findall(r"(\d+)</td>", message.body) == [
        str(row_id) for row_id in range(250_001, 0, -1)
    ]
    assert max(values(store.read(OUTBOX_CHUNKS), "data_rows")) == 500


def test_queueing_messages_is_idempotent(store):
    assert (
        enqueue_messages(store, [1]).collect() == enqueue_messages(store, [1]).collect()
    )
    assert values(store.read(OUTBOX), "run_id") == [1]


@pytest.mark.parametrize(
    "host", [None, "A倉🔑🔑🔑🔑🔑🔑🔑🔑🔑🔑🔑🔑\r\nBcc: x@example.invalid"]
)
def test_spooled_message_round_trips_through_email_parser(store, tmp_path, host):
    # The addresses and the server name that attempts header injection are synthetic test data.
    (message,) = enqueue_messages(
        store,
        range(11, 19),
        7,
        "a@example.invalid; b@example.invalid",
        host,
        chunk_rows=3,
    ).collect()
    spool_messages(store, 1, str(tmp_path / "spool"))
    (path,) = (tmp_path / "spool").rglob("part-*")
    parsed_email = email.message_from_bytes(
        path.read_bytes(), policy=email.policy.strict
    )
    assert [address.username for address in parsed_email["To"].addresses] == ["a", "b"]
    assert (parsed_email["Subject"], parsed_email["Bcc"]) == (message.subject, None)
    assert (
        parsed_email.get_content_type(),
        re.sub(r"> +(?=<|$)", ">", parsed_email.get_content()),
    ) == ("text/html", message.body)


def test_message_bodies_are_well_formed_and_list_all_rows_in_order(any_spark, tmp_path):
    exports_dir = write_edge_case_exports(tmp_path, seed=1)
    messages = report_outbox(any_spark, exports_dir).collect()
    _, expected = run_sql(exports_dir, get_query_sql("report_contents"))
    assert to_multiset(
        (*row[:-1], extract_table_rows(row.body)) for row in messages
    ) == to_multiset((*row[:-1], tuple(row[-1])) for row in expected)
    for row in messages:
        assert TagChecker(row.body).open_tags == []
        assert (
            row.body.count("<table><caption>")
            == row.body.count("<tr bgcolor")
            == len(row.sections.split(","))
        )
