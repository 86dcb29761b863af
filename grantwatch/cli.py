"""Command-line interface to run the audit and related jobs, inspect a store, or run a predefined query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from grantwatch.analytics import queries as analytics
from grantwatch.functions.patterns import MATCH_ALL
from grantwatch.jobs import queries as jobs
from grantwatch.jobs.access import compact_snapshots, merge_current_access
from grantwatch.jobs.audit import (
    RUN_COUNT_TABLES,
    AuditSettings,
    run_audit,
    run_audit_at,
)
from grantwatch.jobs.events import backfill_late_events, get_last_polled_capture
from grantwatch.jobs.exceptions import ExceptionList
from grantwatch.jobs.intake import read_events, validate_events
from grantwatch.jobs.policy import install_policy, upgrade_specification
from grantwatch.jobs.reports import spool_messages
from grantwatch.jobs.retention import (
    apply_retention,
    list_committed_runs,
    read_with_archive,
)
from grantwatch.jobs.snapshots import record_state_changes
from grantwatch.jobs.upkeep import (
    compact_table,
    find_history_discrepancies,
    read_store_status,
)
from grantwatch.models import queries as models
from grantwatch.plans import queries as plans
from grantwatch.session import build_session, configure_shuffle_partitions
from grantwatch.sources.exports import Exports, get_latest_capture
from grantwatch.sources.formats import FORMATS, create_export_writer
from grantwatch.sources.store import Store
from grantwatch.streaming import activity, alerts, ingest, memberships
from grantwatch.streaming.feeds import read_feed
from grantwatch.streaming.sinks import run_available_now
from grantwatch.tables import DATABASE
from grantwatch.views import STORED_TABLES, register_views
from grantwatch.workspace import materialize, scratch_scope

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, plans, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

# Maps each stream name to its job, its source table, and whether it decodes events.
STREAMS = {
    "history": (ingest.ingest_stream, "audit_events", True),
    "distinct-events": (ingest.deduplicate_stream, "audit_events", False),
    "login-counts": (activity.count_logins, "audit_events", True),
    "hourly-activity": (activity.count_hours, "audit_events", False),
    "sessions": (activity.track_sessions, "audit_events", False),
    "escalations": (alerts.alert_on_escalations, "audit_events", True),
    "memberships": (memberships.follow_memberships, "database_role_members", False),
}


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        create_export_writer(result, options.format).save(options.output)
    else:
        result.show(options.rows, truncate=60)


def _parse_local_time(text: str, exports: Exports) -> datetime:
    """Parse ``now`` or an ISO timestamp into the fleet's local time. Naive timestamps are assumed to be local."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None) + exports.schedule.utc_offset
        if timestamp.tzinfo
        else timestamp
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit all unprocessed captures, or run a single audit at the time given by --at."""
    paths = options.exports, options.store
    audit_args = options.login_pattern, options.database_pattern, options.recipients
    if options.at:
        run_time = _parse_local_time(options.at, Exports(spark, options.exports))
        settings = AuditSettings(*audit_args, options.null_safe)
        summary = run_audit_at(
            spark, *paths, run_time, settings, options.audit_path, options.through
        )
    else:
        audit_kwargs = {"null_safe": options.null_safe, "through": options.through}
        summary = run_audit(
            spark, *paths, *audit_args, options.audit_path, **audit_kwargs
        )
    aggregations = [
        count("*").alias("instances"),
        *(F.sum(name).alias(name) for name in RUN_COUNT_TABLES),
    ]
    summary.groupBy("id_snap", "status").agg(*aggregations).orderBy(
        desc("id_snap")
    ).show()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill late-arriving events that polling missed."""
    exports = Exports(spark, options.exports)
    store = Store(spark, options.store)
    events = read_events(
        store, exports, options.audit_path, get_last_polled_capture(store)
    )
    print(
        f"{backfill_late_events(store, events, exports.lookups(), exports.schedule).count()} events inserted"
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine events that violate a column limit."""
    store = Store(spark, options.store)
    events = read_events(
        store,
        Exports(spark, options.exports),
        options.audit_path,
        get_last_polled_capture(store),
    )
    validation_results = validate_events(store, events)
    validation_results.groupBy("verdict").agg(F.sum("events").alias("events")).orderBy(
        desc("events")
    ).show(truncate=False)


def _policy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store and update the audit specification."""
    targets = Exports(spark, options.exports).targets()
    store = Store(spark, options.store)
    install_policy(store, targets)
    upgrade_specification(store, targets, get_latest_capture(targets)).groupBy(
        "change"
    ).count().show()


def _access(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update current access and grant lifetimes from the committed runs."""
    store = Store(spark, options.store)
    run_ids = list_committed_runs(store)
    if not run_ids:
        raise SystemExit(f"{store.root} holds no finished run.")
    snapshots = read_with_archive(store, DATABASE.snapshots)
    merge_current_access(
        store, snapshots, read_with_archive(store, DATABASE.change_log), run_ids
    )
    compact_snapshots(
        store, snapshots, run_ids[-1], Exports(spark, options.exports).schedule
    )


def _states(spark: SparkSession, options: argparse.Namespace) -> None:
    """Log permission state transitions between granted, grantable and denied."""
    record_state_changes(Store(spark, options.store), Exports(spark, options.exports))


def _exceptions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Edit and show the store's exception list, which starts as a copy of the exported one."""
    exceptions = ExceptionList(Store(spark, options.store))
    exceptions.start_from(Exports(spark, options.exports).table("audit_exceptions"))
    if options.remove:
        exceptions.remove(col("id").isin(options.remove))
    if options.add:
        exceptions.add(
            spark.createDataFrame(options.add, "login string, statement string")
        )
    _output_result(exceptions.entries().orderBy("id"), options)


def _retain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move the history of all but the latest runs to an archive."""
    apply_retention(Store(spark, options.store), options.keep_runs, options.archive)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files in a landing directory."""
    job, source_table, decodes_events = STREAMS[options.job]
    exports = Exports(spark, options.exports)
    store = Store(spark, options.store)
    job_kwargs = {}
    if decodes_events:
        job_kwargs = {
            "lookups": ExceptionList(store).applied_to(exports.lookups()),
            "schedule": exports.schedule,
        }
    writer = job(
        read_feed(spark, options.landing, source_table, options.format),
        store=store,
        **job_kwargs,
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _spool(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a run's reports as files for a mail agent."""
    store = Store(spark, options.store)
    spool_messages(
        store, options.run or max(list_committed_runs(store), default=0), options.output
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show each instance's snapshot ids and high-water mark."""
    _output_result(
        read_store_status(
            Store(spark, options.store), Exports(spark, options.exports).schedule
        ),
        options,
    )


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fail if the stored history has missing or unexpected rows."""
    with scratch_scope(spark):
        discrepancies = materialize(
            find_history_discrepancies(Store(spark, options.store))
        )
        if not discrepancies.isEmpty():
            _output_result(discrepancies, options)
            raise SystemExit("The stored history differs from what its runs recorded.")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the given tables, then list the store's unused directories."""
    store = Store(spark, options.store)
    for table in STORED_TABLES:
        if table.name in options.table:
            compact_table(store, table)
    for folder in store.unused_folders():
        print(folder)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query against the store's tables."""
    register_views(Store(spark, options.store))
    _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query using only the exports."""
    with scratch_scope(spark):
        _output_result(QUERIES[options.name](spark, options.exports), options)


def _build_parser() -> argparse.ArgumentParser:
    exports_args, store_args, audit_log_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    exports_args.add_argument(
        "--exports", required=True, help="folder of exported tables"
    )
    store_args.add_argument(
        "--store", required=True, help="folder in which the results are kept"
    )
    audit_log_args.add_argument(
        "--audit-path", help="wildcard for audit files, in place of the exported events"
    )
    output_args.add_argument(
        "--output",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    output_args.add_argument("--format", choices=FORMATS, default="parquet")
    output_args.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )

    parser = argparse.ArgumentParser(prog="grantwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
            **kwargs,
        )
        subparser.set_defaults(action=handler)
        return subparser

    run_parser = add_command("run", _run, exports_args, store_args, audit_log_args)
    run_parser.add_argument("--login-pattern", default=MATCH_ALL)
    run_parser.add_argument("--database-pattern", default=MATCH_ALL)
    run_parser.add_argument("--recipients", help="without them, no report is queued")
    run_parser.add_argument(
        "--null-safe",
        action="store_true",
        help="do not log unnamed logins as changed in every run",
    )
    run_parser.add_argument(
        "--through",
        type=int,
        help="the last capture to audit, if later ones are still landing",
    )
    run_parser.add_argument(
        "--at",
        metavar="TIME",
        help="'now' or an ISO time, for one run on the latest capture",
    )

    add_command("backfill", _backfill, exports_args, store_args, audit_log_args)
    add_command("validate", _validate, exports_args, store_args, audit_log_args)
    add_command("policy", _policy, exports_args, store_args)
    add_command("access", _access, exports_args, store_args)
    add_command("states", _states, exports_args, store_args)

    exceptions_parser = add_command(
        "exceptions", _exceptions, exports_args, store_args, output_args
    )
    exceptions_parser.add_argument(
        "--add", nargs=2, action="append", metavar=("LOGIN", "STATEMENT")
    )
    exceptions_parser.add_argument("--remove", type=int, action="append", metavar="ID")

    retain_parser = add_command("retain", _retain, store_args)
    retain_parser.add_argument(
        "--keep-runs",
        type=int,
        required=True,
        help="number of latest runs that stay live",
    )
    retain_parser.add_argument(
        "--archive", help="folder for the archive; without it, one inside the store"
    )

    stream_parser = add_command("stream", _stream, exports_args, store_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder or wildcard to follow"
    )
    stream_parser.add_argument("--format", choices=FORMATS, default="parquet")
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )

    spool_parser = add_command("spool", _spool, store_args)
    spool_parser.add_argument(
        "--output", required=True, help="new folder for the messages"
    )
    spool_parser.add_argument(
        "--run", type=int, help="without it, the last finished run"
    )

    compact_parser = add_command("compact", _compact, store_args)
    compact_parser.add_argument(
        "--table",
        action="append",
        default=[],
        choices=[table.name for table in STORED_TABLES],
    )

    add_command("status", _status, exports_args, store_args, output_args)
    add_command("verify", _verify, store_args, output_args)
    add_command("sql", _sql, store_args, output_args).add_argument("statement")

    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query)}" for name, query in sorted(QUERIES.items())
    )
    query_parser = add_command(
        "query",
        _query,
        exports_args,
        output_args,
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries listed below"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session with the recommended settings if none is given."""
    options = _build_parser().parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("grantwatch").setLevel(logging.INFO)
        spark = build_session()
        configure_shuffle_partitions(
            spark, options.exports if "exports" in options else options.store
        )
    options.action(spark, options)
