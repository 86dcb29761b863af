"""Predefined queries over the audit pipeline's stages. Each takes a Spark session and an exports directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grantwatch.operators.joins import union_all
from grantwatch.plans import changes, policy, reports, snapshots, state
from grantwatch.plans.fleet import Fleet
from grantwatch.sources.exports import get_latest_capture
from grantwatch.tables import SERVER

# Lab accounts, some read-only and read-write application logins, and service accounts outside headquarters.
WATCHED_LOGIN_PATTERNS = ("lab\\%", "[a-c]%[_]r_", "[^h]%svc[_]%")


def server_snapshot(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each login's server roles and permissions, per instance and capture."""
    return Fleet(spark, exports_dir).server_snapshots()


def server_snapshot_by_pattern(
    spark: SparkSession,
    exports_dir: str,
    patterns: Sequence[str] = WATCHED_LOGIN_PATTERNS,
) -> DataFrame:
    """Return the server grants of the logins matching each name pattern."""
    fleet = Fleet(spark, exports_dir)
    return snapshots.build_server_snapshots_by_pattern(
        fleet.server_catalog(), fleet.directory(), patterns
    )


def database_snapshot_by_pattern(
    spark: SparkSession,
    exports_dir: str,
    login_pattern: str = "[e-n]%",
    database_pattern: str = "[^m]_%",
) -> DataFrame:
    """Return the database grants of matching logins or users in matching databases."""
    fleet = Fleet(spark, exports_dir)
    grants = snapshots.database_grants(
        fleet.database_catalog(), fleet.directory(), database_pattern
    )
    return snapshots.build_database_snapshot(grants, login_pattern)


def unchanged_server_grants(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the server grants unchanged across the last two runs, whose approval can be carried forward."""
    fleet = Fleet(spark, exports_dir)
    return changes.find_unchanged_grants(
        fleet.server_snapshots(fleet.last_run - 1, fleet.last_run),
        SERVER,
        fleet.last_run,
    )


def server_changes_null_safe(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return server grant changes using null-safe equality, so unresolved logins are not reported in every run."""
    fleet = Fleet(spark, exports_dir)
    return changes.find_changed_grants(
        fleet.server_grants(), SERVER, fleet.run_ids, null_safe=True
    )


def run_state(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each instance's snapshot ids and event high-water mark after all runs."""
    fleet = Fleet(spark, exports_dir)
    instances = union_all(
        *(
            fleet.table(name).select("instance_id")
            for name in ("server_principals", "audit_events")
        )
    )
    return state.get_run_state(
        instances, fleet.server_grants(), fleet.polled_history(), fleet.schedule
    )


def audit_detail_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Render the ten latest events per instance and run for the report."""
    return reports.render_audit_detail_report(
        Fleet(spark, exports_dir).polled_history()
    )


def audit_summary_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Render each run's new event counts by session login and outcome, ranked by descending count."""
    return reports.render_audit_summary_report(
        Fleet(spark, exports_dir).polled_history()
    )


def policy_event_filter(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the events covered by the audit policy for their server or database."""
    fleet = Fleet(spark, exports_dir)
    return policy.filter_by_policy(fleet.events(), fleet.targets())


def policy_group_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count events per server and currently audited action group, to detect inactive groups and servers."""
    fleet = Fleet(spark, exports_dir)
    targets = fleet.targets()
    return policy.count_group_activity(
        fleet.events(), targets, get_latest_capture(targets)
    )


def unwatched_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count the events that the audit policy would miss, by reason, to identify coverage gaps."""
    fleet = Fleet(spark, exports_dir)
    return policy.count_unwatched_activity(fleet.events(), fleet.targets())
