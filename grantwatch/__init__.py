"""Permission drift tracking and audit log analysis for fleets of database servers, on Apache Spark."""

from grantwatch.functions.times import Schedule
from grantwatch.jobs.audit import AuditSettings, run_audit, run_audit_at
from grantwatch.plans.fleet import Fleet
from grantwatch.sources.store import Store

__all__ = ["AuditSettings", "Fleet", "Schedule", "Store", "run_audit", "run_audit_at"]
