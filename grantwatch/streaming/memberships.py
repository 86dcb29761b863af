"""A change feed of database role memberships, derived from a stream of full snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from grantwatch.concurrency import run_concurrently
from grantwatch.functions.text import fold
from grantwatch.operators.versions import diff_sets
from grantwatch.schemas import (
    INSTANCE_FIELDS,
    INT,
    LONG,
    STRING,
    required_fields,
    schema,
)
from grantwatch.sources.exports import filter_by_captures, list_captures
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.streaming.sinks import StoreSink

_MEMBERSHIP_FIELDS = (
    INSTANCE_FIELDS
    + required_fields(STRING, "database_name")
    + required_fields(LONG, "role_principal_id", "member_principal_id")
)

LATEST_MEMBERSHIPS = Table(
    "latest_memberships", schema(required_fields(INT, "capture"), _MEMBERSHIP_FIELDS)
)
MEMBERSHIP_FEED = Table(
    "membership_feed",
    schema(
        required_fields(INT, "capture"),
        _MEMBERSHIP_FIELDS,
        required_fields(STRING, "permission_change"),
    ),
    "capture",
)


def append_membership_changes(transaction: Transaction, batch: DataFrame) -> None:
    """Append the diff between each capture and its predecessor, and save the latest as the next batch's baseline."""
    store = transaction.store
    captures = list_captures(batch)
    previous_capture = store.progress(LATEST_MEMBERSHIPS.name)
    if not captures:
        return
    if previous_capture is not None and captures[0] <= previous_capture:
        raise ValueError(
            f"Rows of capture {captures[0]} came after capture {previous_capture}; captures must land whole and in order."
        )
    memberships = batch.withColumn("database_name", fold("database_name"))
    capture_pairs = {
        newer: older
        for older, newer in pairwise([previous_capture, *captures])
        if older is not None
    }
    changes = diff_sets(
        store.read(LATEST_MEMBERSHIPS).unionByName(memberships),
        "capture",
        capture_pairs,
    )
    run_concurrently(
        store.spark,
        lambda: transaction.append(
            MEMBERSHIP_FEED, changes.withColumn("capture", col("run_id"))
        ),
        lambda: transaction.replace(
            LATEST_MEMBERSHIPS, filter_by_captures(memberships, captures[-1])
        ),
    )
    transaction.progress[LATEST_MEMBERSHIPS.name] = captures[-1]


def follow_memberships(role_members: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that appends changes to ``MEMBERSHIP_FEED``. The first capture is a baseline and emits no rows.

    Memberships missing from a capture are treated as revoked, so each micro-batch must contain complete captures.
    Move each capture into the landing directory atomically, and do not set ``maxFilesPerTrigger``.
    """
    return StoreSink(store, MEMBERSHIP_FEED.name, append_membership_changes).writer(
        role_members
    )
