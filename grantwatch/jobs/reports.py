"""Write report rows and queue outbox messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from grantwatch.functions.mail import NEW_LINE, build_mail_headers, encode_body_chunk
from grantwatch.operators.joins import join_stored_table, union_all
from grantwatch.plans.outbox import (
    REPORT_KEYS,
    build_body_fragments,
    build_report_chunks,
    build_report_headers,
    with_bodies,
)
from grantwatch.plans.reports import (
    DATABASE_SECTION,
    SERVER_SECTION,
    Section,
    render_audit_detail_report,
    render_audit_summary_report,
    render_change_report,
)
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.tables import OUTBOX, OUTBOX_CHUNKS


def publish_change_report(
    store: Store, table: Table, change_log: DataFrame, section: Section
) -> None:
    """Overwrite a table with a rendered change log, range-partitioned by run, instance and descending row id."""
    partitioned_log = change_log.repartitionByRange("run_id", "instance_id", desc("id"))
    transaction = Transaction(store)
    transaction.replace(
        table,
        render_change_report(partitioned_log, section).withColumn(
            "row_html", section.row_html()
        ),
    )
    transaction.commit()


def compose_reports(
    server_log: DataFrame, database_log: DataFrame, history: DataFrame
) -> DataFrame:
    """Build report chunks from the server and database change logs and the event history."""
    return build_report_chunks(
        render_change_report(server_log, SERVER_SECTION),
        render_change_report(database_log, DATABASE_SECTION),
        render_audit_detail_report(history),
        render_audit_summary_report(history),
    )


def has_recipients(recipients: str | None) -> bool:
    """Return whether ``recipients`` is set and not blank."""
    return bool(recipients and recipients.strip())


def append_messages(
    transaction: Transaction, chunks: DataFrame, subjects: DataFrame, recipients: str
) -> None:
    """Append the report chunks and one outbox row per report."""
    transaction.append(
        OUTBOX,
        build_report_headers(
            transaction.append(OUTBOX_CHUNKS, chunks), subjects, recipients
        ),
    )


def queue_messages(
    store: Store, chunks: DataFrame, subjects: DataFrame, recipients: str | None
) -> None:
    """Queue the report for each instance and run not already in the outbox. No-op if there are no recipients."""
    if has_recipients(recipients):
        transaction = Transaction(store)
        if store.folders(OUTBOX):
            chunks = join_stored_table(
                chunks,
                store.read(OUTBOX).select(*REPORT_KEYS),
                REPORT_KEYS,
                "left_anti",
            )
        append_messages(transaction, chunks, subjects, recipients)
        transaction.commit()


def read_messages(store: Store) -> DataFrame:
    """Read the queued messages with their fully assembled bodies."""
    return with_bodies(store.read(OUTBOX), store.read(OUTBOX_CHUNKS))


def spool_messages(store: Store, run_id: int, spool_dir: str) -> None:
    """Write a run's queued messages to a new directory, one file per message, for a mail agent to send.

    Bodies are streamed to their files in chunks, so they can be of any size.
    """
    headers, chunks = (
        store.read(table).filter(col("run_id") == run_id)
        for table in (OUTBOX, OUTBOX_CHUNKS)
    )
    lines = union_all(
        headers.select(
            "instance_id", build_mail_headers("recipients", "subject").alias("lines")
        ),
        build_body_fragments(chunks).select(
            "instance_id",
            "section",
            "position",
            encode_body_chunk("html").alias("lines"),
        ),
    )
    sorted_lines = lines.repartition("instance_id").sortWithinPartitions(
        "instance_id", "section", "position"
    )
    sorted_lines.select("instance_id", "lines").write.partitionBy("instance_id").text(
        spool_dir, lineSep=NEW_LINE
    )
