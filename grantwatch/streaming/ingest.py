"""Streaming ingestion and deduplication of audit records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import DataStreamWriter

from grantwatch.functions.text import compute_row_digest
from grantwatch.functions.times import WEEKLY, Schedule, epoch_week
from grantwatch.jobs.exceptions import ExceptionList
from grantwatch.operators.joins import union_all
from grantwatch.operators.ordering import top_n_per_group
from grantwatch.plans.events import decode_and_filter_events, to_history_rows
from grantwatch.schemas import AUDIT_EVENTS_SCHEMA, BINARY, INT, required_fields, schema
from grantwatch.session import use_small_tasks
from grantwatch.sources.exports import Lookups
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.streaming.sinks import StoreSink
from grantwatch.tables import EVENT_HISTORY

DISTINCT_EVENTS = Table(
    "distinct_events",
    schema(
        AUDIT_EVENTS_SCHEMA.fields,
        required_fields(BINARY, "digest"),
        required_fields(INT, "week"),
    ),
    "week",
)

_DEDUP_COLUMNS = [name for name in AUDIT_EVENTS_SCHEMA.names if name != "capture"]


def ingest_stream(
    events: DataFrame, lookups: Lookups, store: Store, schedule: Schedule = WEEKLY
) -> DataStreamWriter:
    """Return a writer that appends accepted events to ``EVENT_HISTORY``.

    Progress is tracked per file, so late events are not dropped. If the store has its own exception list, each
    micro-batch uses the current version of that list.
    """
    exceptions = ExceptionList(store)

    def append_accepted_events(transaction: Transaction, batch: DataFrame) -> None:
        accepted_events = decode_and_filter_events(
            batch, exceptions.applied_to(lookups)
        )
        transaction.append(
            EVENT_HISTORY, to_history_rows(accepted_events, schedule=schedule)
        )

    return StoreSink(store, EVENT_HISTORY.name, append_accepted_events).writer(events)


def append_first_deliveries(transaction: Transaction, batch: DataFrame) -> None:
    """Deduplicate a batch, keeping each record's lowest capture, and append the records not already stored.

    Duplicates share an event time, so stored digests are read only from the week partitions present in the batch.
    They are unioned with the incoming records so that one shuffle suffices, and sort ahead of their duplicates.
    """
    records = batch.withColumns(
        {
            "digest": compute_row_digest(*_DEDUP_COLUMNS),
            "week": epoch_week("event_time"),
        }
    )
    with use_small_tasks(batch.sparkSession):
        (weeks,) = records.agg(collect_set("week")).first()
        existing_digests = (
            transaction.store.read(DISTINCT_EVENTS)
            .filter(col("week").isin(weeks))
            .select("week", "digest")
        )
        combined_df = union_all(
            records.withColumn("_is_new", lit(True)), existing_digests
        )
        deduplicated_df = top_n_per_group(
            combined_df, ["digest", "week"], ["_is_new", "capture"], 1, "_position"
        )
        transaction.append(DISTINCT_EVENTS, deduplicated_df.filter("_is_new"))


def deduplicate_stream(events: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that deduplicates records across overlapping exports, however late a duplicate arrives."""
    return StoreSink(store, DISTINCT_EVENTS.name, append_first_deliveries).writer(
        events
    )


def read_distinct_events(store: Store) -> DataFrame:
    """Read the deduplicated audit records committed so far."""
    return store.read(DISTINCT_EVENTS).drop("digest", "week")
