"""Maintenance reports for the manually curated exception list of statements to ignore."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from grantwatch.functions.text import fold, statement_key
from grantwatch.functions.times import day_of
from grantwatch.operators.sizing import broadcast_if_small
from grantwatch.plans.events import normalize_exceptions, filter_user_events


def summarize_exception_usage(events: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Count the events each entry suppresses. Zero means it is stale; ``hides_all`` means it excludes a whole login."""
    login_matches = fold("session_server_principal_name") == col("excepted_login")
    statement_matches_or_null = coalesce(
        statement_key("statement") == col("excepted_statement"), lit(True)
    )
    usage_stats = (
        filter_user_events(events)
        .join(
            broadcast_if_small(normalize_exceptions(exceptions)),
            login_matches & statement_matches_or_null,
        )
        .groupBy("id")
        .agg(
            expr("count(*) AS hidden_events"),
            expr("count(DISTINCT instance_id) AS instances"),
            expr("max(event_time) AS last_event_time"),
        )
    )
    return exceptions.join(usage_stats, "id", "left").selectExpr(
        "id",
        "nvl(hidden_events, 0) AS hidden_events",
        "nvl(instances, 0) AS instances",
        "last_event_time",
        "session_server_principal_name IS NOT NULL AND statement IS NULL AS hides_all",
    )


def find_exception_candidates(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Return statements a login ran on at least ``min_days`` days, normalized for pasting into the exception list.

    Statements with a leading space are excluded: entries are trimmed before comparison, so none could match them.
    """
    statements = history.select(
        "instance_id",
        fold("session_server_principal_name").alias("principal"),
        statement_key("statement").alias("statement"),
        day_of("event_time").alias("day"),
    )
    return (
        statements.filter(
            "principal IS NOT NULL AND left(statement, 1) NOT IN ('', ' ')"
        )
        .groupBy("principal", "statement")
        .agg(
            # The set size is bounded by the date range. A second DISTINCT would shuffle every statement twice more.
            expr("CAST(size(collect_set(day)) AS BIGINT) AS days"),
            expr("count(*) AS events"),
            expr("count(DISTINCT instance_id) AS instances"),
        )
        .filter(f"days >= {min_days}")
    )
