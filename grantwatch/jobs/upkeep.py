"""Store maintenance: status reporting, history integrity checks and file compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from grantwatch.functions.times import WEEKLY, Schedule
from grantwatch.jobs.history import compute_run_stats
from grantwatch.jobs.retention import read_archive, read_with_archive
from grantwatch.operators.joins import union_all
from grantwatch.plans.state import get_run_state
from grantwatch.sources.store import Store, Table, Transaction
from grantwatch.tables import (
    AUDIT_HISTORY,
    HISTORY_TABLES,
    RUNS,
    SERVER,
    HISTORY_TALLIES,
)


def read_store_status(store: Store, schedule: Schedule = WEEKLY) -> DataFrame:
    """Return each instance's snapshot ids and high-water mark, based on committed data."""
    snapshots_df, history_df = (
        read_with_archive(store, table) for table in (SERVER.snapshots, AUDIT_HISTORY)
    )
    return get_run_state(store.read(RUNS), snapshots_df, history_df, schedule)


def recount_history(store: Store) -> DataFrame:
    """Recompute row counts and id ranges for the history tables, split by ``place`` (live or archive)."""
    live_df = compute_run_stats({table: store.read(table) for table in HISTORY_TABLES})
    archived_df = compute_run_stats(
        {table: read_archive(store, table) for table in HISTORY_TABLES}
    )
    stats_df = union_all(
        live_df.withColumn("place", lit("live")),
        archived_df.withColumn("place", lit("archive")),
    )
    return stats_df.select(
        "table_name",
        "instance_id",
        "run_id",
        "place",
        "row_count",
        "first_id",
        "last_id",
    )


def find_history_discrepancies(store: Store) -> DataFrame:
    """Return the runs whose row count or id range for an instance differs from the stats recorded at commit time.

    The result is empty for a consistent store. This detects missing or unexpected files, but not modified values.
    """
    join_keys = ["table_name", "instance_id", "run_id"]
    recorded_df = (
        store.read(HISTORY_TALLIES)
        .groupBy(*join_keys)
        .agg(
            expr("sum(row_count) AS recorded_rows"),
            expr("min(first_id) AS recorded_first_id"),
            expr("max(last_id) AS recorded_last_id"),
        )
    )
    stats_match = "row_count <=> recorded_rows AND first_id <=> recorded_first_id AND last_id <=> recorded_last_id"
    return recorded_df.join(recount_history(store), join_keys, "full").filter(
        f"NOT ({stats_match})"
    )


def compact_table(store: Store, table: Table) -> None:
    """Compact a table into fewer, larger files. Streaming writes create a folder per batch, which slows reads."""
    if len(store.folders(table)) < 2:
        return
    transaction = Transaction(store)
    df = store.read(table)
    sort_cols = table.file_order()
    transaction.replace(
        table,
        (
            df.repartitionByRange(*sort_cols)
            if table.sort_by
            else df.hint("rebalance", *sort_cols)
        ),
    )
    transaction.commit()
