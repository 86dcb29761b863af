"""Load the event history by incremental polling, full rebuild, or backfill of the events that polling missed."""

from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, substring

from grantwatch.concurrency import run_concurrently
from grantwatch.functions.text import fold, compute_row_digest
from grantwatch.functions.times import (
    WEEKLY,
    Schedule,
    timestamp_ntz_literal,
    epoch_week,
    weeks_to_time_ranges,
)
from grantwatch.jobs.exceptions import ExceptionList
from grantwatch.jobs.history import (
    HistoryTransaction,
    get_pending_runs,
    read_high_water_marks,
)
from grantwatch.jobs.retention import read_with_archive
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.plans.events import (
    decode_and_filter_events,
    to_history_rows,
    filter_after_high_water_mark,
    ingest_events,
    polled_history,
)
from grantwatch.session import use_small_tasks
from grantwatch.sources.exports import (
    Exports,
    Lookups,
    list_captures,
    get_latest_capture,
)
from grantwatch.sources.ledger import Ledger, list_files
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import (
    AUDIT_HISTORY,
    EVENT_HISTORY,
    EXCEPTIONS_USED,
    HISTORY_TALLIES,
)
from grantwatch.workspace import materialize, scratch_scope

_LAST_POLL_KEY = "last_poll"
_LAST_BACKFILL_KEY = "last_backfill"
_UTC_OFFSET_KEY = "utc_offset_seconds"
_DIGEST_BYTES = 16


def _append_to_history(
    transaction: HistoryTransaction, events: DataFrame, schedule: Schedule
) -> DataFrame:
    """Append events in local time.

    Rejects a changed UTC offset, which would shift every high-water mark and so drop or duplicate events.
    """
    offset_seconds = schedule.utc_offset.total_seconds()
    if transaction.store.progress(_UTC_OFFSET_KEY, offset_seconds) != offset_seconds:
        raise ValueError(
            f"The history in {transaction.store.root} was written with a different offset from UTC."
        )
    transaction.progress[_UTC_OFFSET_KEY] = offset_seconds
    return transaction.append_numbered(AUDIT_HISTORY, events)


def _get_source_file_column(events: DataFrame) -> Column | None:
    """Return the source file path column, or None if the events do not come from a file scan."""
    try:
        return events.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return None


def _get_unprocessed_events(
    transaction: Transaction,
    events: DataFrame,
    lookups: Lookups,
    job_key: str,
    capture: int,
) -> DataFrame:
    """Return the events up to and including ``capture`` that the job has not yet processed.

    Previously processed events are skipped unless the lookups have changed. For earlier captures, only new or
    modified files are read, as detected by path, size and modification time.
    """
    spark = events.sparkSession
    ledger = Ledger(transaction, job_key)
    checkpoint = transaction.store.progress(job_key)
    paths = [unquote(uri) for uri in events.inputFiles()]
    lookups_fingerprint, files = run_concurrently(
        spark, lookups.fingerprint, lambda: list_files(spark, paths)
    )
    ledger.record(files)
    transaction.progress[job_key] = {"capture": capture, "rules": lookups_fingerprint}
    available_events = events.filter(f"capture <= {capture}")
    source_file = _get_source_file_column(events)
    if (
        source_file is None
        or not checkpoint
        or checkpoint["rules"] != lookups_fingerprint
    ):
        return available_events
    is_newer = col("capture") > checkpoint["capture"]
    unprocessed_uris = [file.uri for file in ledger.unseen(files)]
    if not unprocessed_uris:
        return available_events.filter(is_newer)
    # Apply the two filters separately so that each can prune files from the scan.
    return available_events.filter(is_newer).unionByName(
        available_events.filter(source_file.isin(unprocessed_uris)).filter(~is_newer)
    )


def get_last_polled_capture(store: Store) -> int:
    """Return the latest capture loaded into the history, or 0 if there is none."""
    return store.progress(
        _LAST_POLL_KEY, {"capture": store.progress(AUDIT_HISTORY.name, 0)}
    )["capture"]


def append_new_events(
    transaction: HistoryTransaction,
    events: DataFrame,
    lookups: Lookups,
    capture: int,
    schedule: Schedule = WEEKLY,
) -> DataFrame:
    """Append the accepted events up to ``capture`` that are newer than their instance's high-water mark.

    If the store has its own exception list, apply it and record the entries used by this run.
    """
    exception_list = ExceptionList(transaction.store)
    if exception_list.is_kept:
        lookups = exception_list.applied_to(lookups)
        transaction.append(
            EXCEPTIONS_USED,
            lookups.exceptions.withColumn("id_snap", lit(transaction.run_id)),
        )
    unprocessed_events = _get_unprocessed_events(
        transaction, events, lookups, _LAST_POLL_KEY, capture
    )
    new_events = filter_after_high_water_mark(
        unprocessed_events, read_high_water_marks(transaction.store, schedule)
    )
    history_rows = to_history_rows(
        decode_and_filter_events(new_events, lookups),
        f"{transaction.run_id} AS id_snap",
        schedule=schedule,
    )
    return _append_to_history(transaction, history_rows, schedule)


def poll_events(store: Store, exports: Exports, most_runs: int | None = None) -> None:
    """Poll once for each pending capture, reloading the lookups each time."""
    for run_id in get_pending_runs(
        store, AUDIT_HISTORY, list_captures(exports.events())
    )[:most_runs]:
        with scratch_scope(store.spark), use_small_tasks(store.spark):
            transaction = HistoryTransaction(store, run_id)
            append_new_events(
                transaction,
                exports.events(),
                exports.lookups(),
                run_id,
                exports.schedule,
            )
            transaction.commit()


def get_exceptions_by_run(store: Store) -> DataFrame:
    """Return the exception entries used by each run, with the number of events it still stored for their login."""
    login = fold("session_server_principal_name").alias("login")
    event_counts = (
        read_with_archive(store, AUDIT_HISTORY).groupBy("id_snap", login).count()
    )
    exceptions_with_counts = (
        store.read(EXCEPTIONS_USED)
        .select("*", login)
        .join(event_counts, ["id_snap", "login"], "left")
    )
    return exceptions_with_counts.selectExpr(
        *EXCEPTIONS_USED.schema.names, "nvl(count, 0) AS stored_events"
    )


def seed_history(
    store: Store, events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> None:
    """Seed an empty history in a single pass, with the same result as polling every capture."""
    if store.progress(AUDIT_HISTORY.name) is not None:
        return
    with scratch_scope(store.spark):
        transaction = HistoryTransaction(store, get_latest_capture(events))
        history = polled_history(
            events, ExceptionList(store).applied_to(lookups), schedule
        )
        _append_to_history(transaction, history, schedule)
        transaction.commit()


def rebuild_history(
    store: Store, events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> None:
    """Overwrite ``EVENT_HISTORY`` with all accepted events, including late-arriving ones."""
    transaction = Transaction(store)
    transaction.replace(
        EVENT_HISTORY,
        ingest_events(events, ExceptionList(store).applied_to(lookups), schedule),
    )
    transaction.commit()


def find_missing_events(expected_events: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct rows of ``expected_events`` missing from the history, using exact, null-safe comparison.

    Only digests are shuffled to find them. Unlike an anti join, the aggregation deduplicates before the shuffle,
    regardless of the number of duplicates.
    """
    # A non-nullable join key avoids recomputing the digest for the join's null check.
    digest = coalesce(
        substring(compute_row_digest(*expected_events.columns), 1, _DIGEST_BYTES),
        lit(b""),
    ).alias("_digest")
    all_digests = union_all(
        expected_events.select(digest),
        history.select(digest, lit(True).alias("_stored")),
    )
    missing_digests = (
        all_digests.groupBy("_digest")
        .agg(count("_stored").alias("_stored"))
        .filter("_stored = 0")
        .drop("_stored")
    )
    return (
        join_dimension(
            expected_events.select("*", digest), missing_digests, ["_digest"]
        )
        .drop("_digest")
        .distinct()
    )


def read_history_for_weeks(store: Store, weeks: list[int]) -> DataFrame:
    """Read the stored events for the given weeks.

    Run stats are used for partition pruning, and timestamp literals allow predicate pushdown.
    """

    def overlaps_any_week(min_column: str, max_column: str) -> Column:
        conditions = (
            (col(max_column) >= timestamp_ntz_literal(start))
            & (col(min_column) < timestamp_ntz_literal(end))
            for start, end in weeks_to_time_ranges(weeks)
        )
        return reduce(or_, conditions, lit(False))

    run_stats = store.read(HISTORY_TALLIES).filter(
        overlaps_any_week("first_event_time", "last_event_time")
    )
    (run_ids,) = run_stats.agg(collect_set("run_id")).first()
    history = read_with_archive(store, AUDIT_HISTORY)
    return history.filter(
        col("id_snap").isin(run_ids) & overlaps_any_week("event_time", "event_time")
    )


def backfill_late_events(
    store: Store, events: DataFrame, lookups: Lookups, schedule: Schedule = WEEKLY
) -> DataFrame:
    """Backfill events that polling skipped for being at or before the high-water mark, and return the inserted rows.

    Rows are inserted under the last run id. Only events that arrived since the last backfill are compared, and only
    against the weeks of history that they fall in.
    """
    transaction = HistoryTransaction(store, store.progress(AUDIT_HISTORY.name, 0))
    lookups = ExceptionList(store).applied_to(lookups)
    unprocessed_events = _get_unprocessed_events(
        transaction, events, lookups, _LAST_BACKFILL_KEY, get_last_polled_capture(store)
    )
    (weeks,) = (
        filter_after_high_water_mark(unprocessed_events)
        .agg(collect_set(epoch_week(schedule.to_local("event_time"))))
        .first()
    )
    missing_events = find_missing_events(
        ingest_events(unprocessed_events, lookups, schedule),
        read_history_for_weeks(store, weeks),
    )
    with scratch_scope(store.spark):
        history_rows = materialize(missing_events).withColumn(
            "id_snap", lit(transaction.run_id)
        )
        inserted_rows = _append_to_history(transaction, history_rows, schedule)
        transaction.commit()
    return inserted_rows
