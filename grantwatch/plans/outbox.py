"""Assemble report rows into messages. Delivery is left to the outbox consumer.

There is one message per instance and run. Its rows are stored in chunks of bounded size, so no task holds a
whole report until a consumer requests the body as a single value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from grantwatch.functions.html import render_element
from grantwatch.functions.times import WEEKLY, Schedule, format_date
from grantwatch.operators.joins import join_dimension, union_all
from grantwatch.plans.reports import (
    DATABASE_SECTION,
    DETAIL_SECTION,
    SECTIONS,
    SERVER_SECTION,
    SUMMARY_SECTION,
    Section,
)

REPORT_KEYS = ["instance_id", "run_id"]

_CHUNK_ROWS = 500
_STYLE = "table{border-collapse:collapse;margin-bottom:1.5em} th,td{border:1px solid #000;padding:1px 5px}"


def build_report_subjects(targets: DataFrame, schedule: Schedule = WEEKLY) -> DataFrame:
    """Build the subject line for each instance and run, using the instance name as of that capture."""
    instance_name = F.min("server_instance_name")
    run_date = format_date(schedule.run_time("run_id"))
    subject = concat(lit("["), instance_name, lit("] SECURITY REPORT OF "), run_date)
    return (
        targets.withColumnRenamed("capture", "run_id")
        .groupBy(*REPORT_KEYS)
        .agg(subject.alias("subject"))
    )


def _select_report_lines(
    df: DataFrame, section: Section, run_id_col: str, position_expr: str
) -> DataFrame:
    caption = col("caption") if "caption" in df.columns else lit(section.caption)
    line_cols = {
        "section": lit(SECTIONS.index(section)),
        "caption": caption,
        "html": section.row_html(),
    }
    return df.withColumns(line_cols).selectExpr(
        "instance_id",
        f"{run_id_col} AS run_id",
        f"{position_expr} AS position",
        *line_cols,
    )


def build_report_chunks(
    server: DataFrame,
    database: DataFrame,
    detail: DataFrame,
    summary: DataFrame,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Render each report's rows and concatenate them in chunks of ``chunk_rows``, by ``section`` and ``position``."""
    lines = union_all(
        _select_report_lines(server, SERVER_SECTION, "run_id", "-id"),
        _select_report_lines(database, DATABASE_SECTION, "run_id", "-id"),
        _select_report_lines(detail, DETAIL_SECTION, "id_snap", "position"),
        _select_report_lines(summary, SUMMARY_SECTION, "id_snap", "position"),
    )
    return lines.groupBy(
        *REPORT_KEYS,
        "section",
        "caption",
        expr(f"position DIV {chunk_rows} AS position"),
    ).agg(
        expr("count(*) AS data_rows"),
        expr(
            "array_join(sort_array(collect_list(struct(position, html))).html, '') AS html"
        ),
    )


def build_report_headers(
    chunks: DataFrame, subjects: DataFrame, recipients: str
) -> DataFrame:
    """Return one row per report that has chunks, with its recipients, subject, sections and row count."""
    section_names = concat_ws(
        ",",
        *(when(bool_or(col("section") == i), s.name) for i, s in enumerate(SECTIONS)),
    )
    reports = chunks.groupBy(*REPORT_KEYS).agg(
        section_names.alias("sections"), F.sum("data_rows").alias("data_rows")
    )
    headers = join_dimension(reports, subjects, REPORT_KEYS, "left").withColumn(
        "recipients", lit(recipients)
    )
    return headers.select(
        *REPORT_KEYS, "recipients", "subject", "sections", "data_rows"
    )


def _html_fragment(
    section: Column | int, position: Column | int, html: Column | str
) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(position).alias("position"),
        lit(html).alias("html"),
    )


def build_body_fragments(chunks: DataFrame) -> DataFrame:
    """Return the chunks and their enclosing HTML. Sorted by ``section`` and ``position``, they form each document."""
    section = col("section")
    position_bounds = F.min("position").alias("low"), F.max("position").alias("high")
    tables = chunks.groupBy(*REPORT_KEYS, "section", "caption").agg(*position_bounds)
    headings = get(lit([layout.header_html() for layout in SECTIONS]), section)
    table_tags = array(
        _html_fragment(
            section,
            col("low") - 1,
            concat(lit("<table>"), render_element("caption", "caption"), headings),
        ),
        _html_fragment(section, col("high") + 1, "</table>"),
    )
    document_tags = array(
        _html_fragment(-1, 0, f"<html><head><style>{_STYLE}</style></head><body>"),
        _html_fragment(len(SECTIONS), 0, "</body></html>"),
    )
    return union_all(
        chunks.select(*REPORT_KEYS, "section", "position", "html"),
        tables.select(*REPORT_KEYS, inline(table_tags)),
        chunks.select(*REPORT_KEYS)
        .distinct()
        .select(*REPORT_KEYS, inline(document_tags)),
    )


def with_bodies(headers: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add each message's full ``body`` as a single value, which Spark limits to 2 GB."""
    body = expr(
        "array_join(sort_array(collect_list(struct(section, position, html))).html, '') AS body"
    )
    return headers.join(
        build_body_fragments(chunks).groupBy(*REPORT_KEYS).agg(body), REPORT_KEYS
    )
