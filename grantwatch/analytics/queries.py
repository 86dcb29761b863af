"""Entry points for the analytics queries. Each takes a SparkSession and an exports directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grantwatch.analytics import (
    accounts,
    activity,
    attribution,
    denials,
    detections,
    exception_list,
    outages,
    ownership,
    passwords,
    privileges,
    quality,
    reach,
    reviews,
    statements,
)
from grantwatch.analytics.object_permissions import (
    extract_audited_commands,
    reconstruct_object_permissions,
    replay_commands,
)
from grantwatch.analytics.reconciliation import reconcile_permissions
from grantwatch.functions.times import timestamp_ntz_literal
from grantwatch.plans.fleet import Fleet
from grantwatch.sources.exports import (
    DATABASE_TABLES,
    SERVER_TABLES,
    filter_by_captures,
    list_captures,
    get_latest_capture,
)


def catalog_integrity_check(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find memberships and permissions that reference missing principals and would be falsely reported as revoked."""
    fleet = Fleet(spark, exports_dir)
    return quality.find_missing_principals(
        fleet.server_catalog(), fleet.database_catalog()
    )


def export_completeness_check(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find instance exports that are missing or have less than half their previous row count."""
    fleet = Fleet(spark, exports_dir)
    table_names = (*SERVER_TABLES, *DATABASE_TABLES, "audit_targets", "audit_events")
    return quality.find_incomplete_exports(
        {name: fleet.table(name) for name in table_names}, fleet.last_run
    )


def lookup_coverage_check(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check action and class codes for missing or ambiguous lookup entries, which drop or duplicate events."""
    fleet = Fleet(spark, exports_dir)
    return quality.compute_lookup_coverage(fleet.events(), fleet.lookups())


def ingest_funnel(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count stored and dropped audit records, broken down by drop reason."""
    fleet = Fleet(spark, exports_dir)
    return quality.compute_ingest_funnel(fleet.events(), fleet.lookups())


def exception_usage(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count the events each exception suppresses, to identify entries that are stale or suppress a login entirely."""
    fleet = Fleet(spark, exports_dir)
    return exception_list.summarize_exception_usage(
        fleet.events(), fleet.table("audit_exceptions")
    )


def exception_candidates(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find statements that a login repeats across many days and that are not yet filtered from the history."""
    return exception_list.find_exception_candidates(Fleet(spark, exports_dir).history())


def orphaned_database_users(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find database users whose login no longer exists on their instance, with their remaining access."""
    fleet = Fleet(spark, exports_dir)
    database = fleet.database_catalog().at(fleet.last_run)
    server = fleet.server_catalog().at(fleet.last_run)
    return accounts.find_orphaned_database_users(database, server, fleet.directory())


def disabled_login_access(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Summarize the roles, permissions and database users that each disabled login would regain if enabled."""
    fleet = Fleet(spark, exports_dir)
    server = fleet.server_catalog().at(fleet.last_run)
    database = fleet.database_catalog().at(fleet.last_run)
    return accounts.summarize_disabled_login_access(server, database)


def login_directory_mismatches(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find logins that are missing from the directory or listed there under a different name."""
    fleet = Fleet(spark, exports_dir)
    return accounts.find_login_directory_mismatches(
        fleet.server_catalog().latest(), fleet.directory()
    )


def idle_role_holders(
    spark: SparkSession, exports_dir: str, idle_for: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find enabled logins with server roles but no audited activity in the ``idle_for`` period before the last run."""
    fleet = Fleet(spark, exports_dir)
    idle_since = (
        fleet.schedule.time_of(fleet.last_run) - fleet.schedule.utc_offset - idle_for
    )
    return accounts.find_idle_role_members(
        fleet.server_catalog().at(fleet.last_run), fleet.events(), idle_since
    )


def login_footprint(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Rank logins by how much access they have across the fleet, for access reviews and offboarding."""
    fleet = Fleet(spark, exports_dir)
    return reviews.compute_login_footprint(
        fleet.server_snapshots(fleet.last_run),
        fleet.folded_database_snapshots(fleet.last_run),
    )


def grant_count_quantiles(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compute quantiles of database grants per login for each snapshot, to track privilege creep."""
    return reviews.compute_grant_count_quantiles(
        Fleet(spark, exports_dir).folded_database_snapshots()
    )


def access_review_sample(
    spark: SparkSession, exports_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of current database grants, stratified by instance and grant type."""
    fleet = Fleet(spark, exports_dir)
    return reviews.sample_grants_for_review(
        fleet.database_snapshots(fleet.last_database_capture), seed=seed
    )


def similar_logins(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find login pairs with nearly identical database access: cloned accounts or candidates for a shared role."""
    fleet = Fleet(spark, exports_dir)
    return reviews.find_similar_logins(
        fleet.folded_database_snapshots(fleet.last_database_capture)
    )


def server_change_attribution(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Attribute each server access change to its most likely actor in the audit log."""
    fleet = Fleet(spark, exports_dir)
    return attribution.attribute_server_changes(
        fleet.server_changes(), fleet.history(), fleet.schedule
    )


def database_change_attribution(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Attribute each database access change to its most likely actor in the audit log."""
    fleet = Fleet(spark, exports_dir)
    return attribution.attribute_database_changes(
        fleet.database_changes(), fleet.history(), fleet.schedule
    )


def unaudited_database_changes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find database access changes with no matching audit event, which may indicate audit gaps or tampering."""
    fleet = Fleet(spark, exports_dir)
    return attribution.find_unaudited_database_changes(
        fleet.database_changes(), fleet.history(), fleet.schedule
    )


def unprivileged_actors(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find logins that made security changes but had no server role in the snapshot in effect at the time."""
    fleet = Fleet(spark, exports_dir)
    return attribution.find_unprivileged_actors(
        fleet.server_grants(), fleet.history(), fleet.schedule
    )


def disabled_login_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find logins that made security changes between two runs that both recorded them as disabled."""
    fleet = Fleet(spark, exports_dir)
    return attribution.find_disabled_login_activity(
        fleet.table("server_principals"), fleet.history(), fleet.schedule
    )


def password_ages(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compute the time since each enabled SQL login's latest logged password change, as of the last run."""
    fleet = Fleet(spark, exports_dir)
    logins = filter_by_captures(fleet.table("server_principals"), fleet.last_run)
    return passwords.compute_password_ages(
        logins, fleet.history(), fleet.schedule.time_of(fleet.last_run)
    )


def password_takeovers(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Detect logins that made a security change within an hour of another login setting their password."""
    return passwords.detect_password_takeovers(Fleet(spark, exports_dir).history())


def object_ownership(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the current owner and its login status for each database, schema and object whose ownership changed."""
    fleet = Fleet(spark, exports_dir)
    return ownership.get_latest_owners(
        fleet.history(),
        filter_by_captures(fleet.table("server_principals"), fleet.last_run),
    )


def self_grants(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Detect logins that granted themselves a permission or a role."""
    return detections.detect_self_grants(Fleet(spark, exports_dir).history())


def failure_bursts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Detect logins with five or more failed security actions on one instance within ten minutes."""
    return detections.detect_failure_bursts(Fleet(spark, exports_dir).history())


def impersonated_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Detect logins that made changes as another login, and report whether the impersonation was logged."""
    fleet = Fleet(spark, exports_dir)
    return detections.detect_impersonated_activity(
        fleet.history(), fleet.impersonations(), fleet.schedule
    )


def memberships_between_snapshots(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Detect role memberships added and removed between two runs, which never appear in a snapshot."""
    fleet = Fleet(spark, exports_dir)
    return detections.detect_transient_memberships(fleet.history(), fleet.schedule)


def daily_activity_cube(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Aggregate the event history by day, action and object class, with all subtotals."""
    return activity.build_daily_activity_cube(Fleet(spark, exports_dir).history())


def activity_spikes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Detect days on which an instance's security event count far exceeded its baseline for the preceding week."""
    return activity.detect_activity_spikes(Fleet(spark, exports_dir).history())


def approx_distinct_actors(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Estimate the number of distinct actor and target logins, per day and over the whole log."""
    return activity.approx_distinct_actors(Fleet(spark, exports_dir).events())


def statement_reassembly(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reassemble long statements that were split across multiple audit records."""
    return statements.reassemble_statements(Fleet(spark, exports_dir).events())


def statement_templates(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Group audited statements by template to show which types of command are run."""
    return statements.summarize_statement_templates(Fleet(spark, exports_dir).history())


def frequent_statements(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find the most frequent statements in the raw log, with estimated counts."""
    return statements.find_frequent_statements(Fleet(spark, exports_dir).events())


def object_permission_replay(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reconstruct schema, object and column permissions from audited GRANT, DENY and REVOKE statements."""
    fleet = Fleet(spark, exports_dir)
    return reconstruct_object_permissions(
        fleet.events(), fleet.lookups(), fleet.schedule
    )


def object_permission_reconciliation(
    spark: SparkSession, exports_dir: str
) -> DataFrame:
    """Reconcile replayed permissions with the latest catalog, reporting missing, mismatched and unexplained ones."""
    fleet = Fleet(spark, exports_dir)
    permission_states = fleet.table("database_permission_states")
    captures = list_captures(permission_states) or [0]
    commands = extract_audited_commands(fleet.events(), fleet.lookups(), fleet.schedule)
    replayed = replay_commands(
        commands.filter(
            col("event_time")
            < timestamp_ntz_literal(fleet.schedule.time_of(captures[-1]))
        )
    )
    return reconcile_permissions(
        replayed, fleet.database_catalog(), permission_states, captures[0], captures[-1]
    )


def overridden_grants(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find database grants overridden by a deny that applies to the principal at the same or a wider scope."""
    fleet = Fleet(spark, exports_dir)
    permission_states = filter_by_captures(
        fleet.table("database_permission_states"), fleet.last_database_capture
    )
    return denials.find_overridden_grants(
        fleet.database_catalog().at(fleet.last_database_capture), permission_states
    )


def escalation_paths(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find logins that could become administrators by chaining impersonation grants and role memberships."""
    fleet = Fleet(spark, exports_dir)
    permission_states = filter_by_captures(
        fleet.table("server_permission_states"), fleet.last_run
    )
    return privileges.find_escalation_paths(
        fleet.server_catalog().at(fleet.last_run), permission_states
    )


def audit_outages(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find periods when auditing was disabled, who disabled it, and the unattributed changes that may fall in them."""
    fleet = Fleet(spark, exports_dir)
    history = fleet.history()
    schedule = fleet.schedule
    server_changes = attribution.attribute_server_changes(
        fleet.server_changes(), history, schedule
    ).filter("evidence = 0")
    database_changes = attribution.find_unaudited_database_changes(
        fleet.database_changes(), history, schedule
    )
    return outages.join_overlapping_changes(
        outages.find_outages(fleet.table("audit_switches"), schedule),
        server_changes,
        database_changes,
        schedule,
    )


def server_role_closure(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return all direct and inherited server roles for each principal."""
    return reach.compute_role_closure(Fleet(spark, exports_dir).server_catalog())


def server_role_usage(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count each server role's direct and indirect member logins, to identify empty and oversized roles."""
    return reach.summarize_server_role_usage(
        Fleet(spark, exports_dir).server_catalog().latest()
    )


def effective_database_permissions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Resolve direct and inherited database-level permissions, to identify redundant direct grants."""
    return reach.resolve_effective_database_permissions(
        Fleet(spark, exports_dir).database_catalog().latest()
    ).drop("capture")


def effective_server_permissions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Resolve direct and inherited server permissions, to identify redundant direct grants."""
    return reach.resolve_effective_server_permissions(
        Fleet(spark, exports_dir).server_catalog().latest()
    ).drop("capture")


def administrator_logins(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find logins with full control of their instance, including those that have it only through nested roles."""
    return privileges.find_administrator_logins(
        Fleet(spark, exports_dir).server_catalog().latest()
    )


def duty_conflicts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find database principals whose direct or inherited roles violate separation of duties."""
    return privileges.find_duty_conflicts(
        Fleet(spark, exports_dir).database_catalog().latest()
    )


def inherited_access_changes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Find server roles gained or lost through nested roles, which the change log does not show for the login."""
    fleet = Fleet(spark, exports_dir)
    return reach.find_inherited_access_changes(fleet.server_catalog(), fleet.run_ids)


def impersonation_reach(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return every identity that a login could assume by chaining logged impersonations."""
    return reach.compute_impersonation_closure(
        Fleet(spark, exports_dir).impersonations()
    )


def grant_cascade(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Measure how far each principal's server permissions were delegated, to estimate a cascading revoke's impact."""
    permissions = Fleet(spark, exports_dir).table("server_permissions")
    return reach.compute_grant_cascade(
        filter_by_captures(permissions, get_latest_capture(permissions))
    )


def shared_login_clusters(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Cluster instances by shared SQL logins to show the potential for lateral movement after a breach."""
    return reach.cluster_instances_by_shared_logins(
        Fleet(spark, exports_dir).server_catalog().latest().principals
    )
