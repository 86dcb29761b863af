"""Store the audit specification and keep it in sync with the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from grantwatch.concurrency import run_concurrently
from grantwatch.plans.policy import (
    expand_policy,
    reconcile_specification,
    build_specification_entries,
    find_invalid_targets,
)
from grantwatch.sources.exports import filter_by_captures
from grantwatch.sources.store import Store, Transaction
from grantwatch.tables import (
    ACTIVE_SPECIFICATION,
    AUDIT_SPECIFICATION,
    SPECIFICATION_CHANGES,
    UNREADABLE_TARGETS,
)
from grantwatch.workspace import materialize, scratch_scope


def install_policy(store: Store, targets: DataFrame) -> None:
    """Overwrite the specification with each target's event groups, and quarantine targets with no parsable version."""
    transaction = Transaction(store)
    run_concurrently(
        store.spark,
        lambda: transaction.replace(AUDIT_SPECIFICATION, expand_policy(targets)),
        lambda: transaction.replace(UNREADABLE_TARGETS, find_invalid_targets(targets)),
    )
    transaction.commit()


def activate_specification(store: Store, targets: DataFrame, capture: int) -> None:
    """Overwrite the active specification with the entries for the given capture."""
    transaction = Transaction(store)
    transaction.replace(
        ACTIVE_SPECIFICATION,
        build_specification_entries(filter_by_captures(targets, capture)),
    )
    transaction.commit()


def upgrade_specification(store: Store, targets: DataFrame, capture: int) -> DataFrame:
    """Reconcile the active specification with a capture, then log and return the added and dropped entries."""
    with scratch_scope(store.spark):
        transaction = Transaction(store)
        entries = materialize(
            reconcile_specification(
                store.read(ACTIVE_SPECIFICATION), filter_by_captures(targets, capture)
            )
        )
        changes = entries.filter("change IS NOT NULL").withColumn(
            "capture", lit(capture)
        )
        logged_changes, _ = run_concurrently(
            store.spark,
            lambda: transaction.append(SPECIFICATION_CHANGES, changes),
            lambda: transaction.replace(
                ACTIVE_SPECIFICATION, entries.filter("change IS DISTINCT FROM 'DROP'")
            ),
        )
        transaction.commit()
    return logged_changes
