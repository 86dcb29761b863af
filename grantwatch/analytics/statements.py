"""Reassemble fragmented audit statements and find recurring statements and templates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count_distinct,
    expr,
    lit,
    lower,
    regexp_replace,
    spark_partition_id,
    trim,
)

from grantwatch.functions.text import fold, statement_key
from grantwatch.operators.joins import join_dimension

EVENT_KEY = ["instance_id", "session_id", "event_time"]

_TEMPLATE_MASK_PATTERN = r"\[[^\]]*\]|'[^']*'|[0-9]+"
_MERGE_GROUPS = 256


def collect_ordered_fragments(records: DataFrame) -> DataFrame:
    """Collect each event's deduplicated fragments into ``pieces``, a sorted array of ``(sequence_number, text)``."""
    return (
        records.groupBy(*EVENT_KEY, "sequence_number")
        .agg(expr("nvl(min(statement), '') AS text"))
        .groupBy(*EVENT_KEY)
        .agg(expr("sort_array(collect_list(struct(sequence_number, text))) AS pieces"))
    )


def reassemble_statements(events: DataFrame) -> DataFrame:
    """Reassemble statements that span multiple log records, and flag whether each is complete.

    Few events are fragmented, so their keys are found first and only their text is shuffled.
    """
    fragmented_keys = events.filter("sequence_number > 1").select(*EVENT_KEY).distinct()
    return collect_ordered_fragments(
        join_dimension(events, fragmented_keys, EVENT_KEY, "left_semi")
    ).selectExpr(
        *EVENT_KEY,
        "CAST(size(pieces) AS BIGINT) AS fragments",
        "pieces.sequence_number = sequence(1, size(pieces)) AS complete",
        "array_join(pieces.text, '') AS statement",
    )


def to_statement_template(statement: Column | str) -> Column:
    """Mask bracketed identifiers, string literals and numbers, then normalize whitespace and case."""
    masked = regexp_replace(statement, _TEMPLATE_MASK_PATTERN, "?")
    return lower(trim(regexp_replace(masked, r"[ \t\r\n]+", " ")))


def summarize_statement_templates(history: DataFrame) -> DataFrame:
    """Count events, failures and distinct logins per statement template, and include an example statement."""
    return (
        history.filter("statement IS NOT NULL")
        .groupBy(to_statement_template("statement").alias("template"))
        .agg(
            expr("count(*) AS events"),
            expr("count_if(NOT succeeded) AS failures"),
            count_distinct(fold("session_server_principal_name")).alias("principals"),
            expr("min(statement) AS example"),
        )
    )


def find_frequent_statements(events: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Find all statements with a frequency of at least ``1 / one_in_n``, and none below half that threshold.

    Frequent-items sketches are built in one pass and merged in two levels, so raw statements are never shuffled. At
    this sketch size the error is less than a quarter of the threshold, so the cutoff is three quarters of it.
    """
    max_items_tracked = 20 * one_in_n
    return (
        events.filter("sequence_number = 1 AND statement IS NOT NULL")
        .select(
            statement_key("statement").alias("text"),
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(text, {max_items_tracked}) AS sketch"),
            expr("count(*) AS total"),
        )
        # Without a grouping key, Spark would also combine the empty partitions, and fail on them.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(total) AS total"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {2 * one_in_n})) AS (statement, events)",
        )
        .filter(f"events * {4 * one_in_n} >= total * 3")
        .drop("total")
    )
