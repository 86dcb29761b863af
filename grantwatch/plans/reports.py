"""Render the four tables of the security report, with one HTML row per DataFrame row."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, format_string

from grantwatch.functions.html import (
    render_cell,
    render_element,
    format_statement_preview,
)
from grantwatch.functions.text import fold
from grantwatch.functions.times import epoch_hour
from grantwatch.operators.joins import join_dimension
from grantwatch.operators.ordering import number_rows, top_n_per_group
from grantwatch.plans.numbering import assign_row_ids
from grantwatch.tables import AUDIT_HISTORY

DETAIL_ROWS = 10


class Field(NamedTuple):
    """One column of a report table."""

    heading: str
    column: str
    align: str


ID_FIELD = Field("ID", "id", "right")


@dataclass(frozen=True)
class Section:
    """The layout of one report table. If ``numbered`` is set, each row starts with its id."""

    name: str
    caption: str
    colour: str
    fields: tuple[Field, ...]
    numbered: bool = True

    def cells(self, df: DataFrame) -> Column:
        """Render a row's HTML cells, excluding the id."""
        dtypes = dict(df.dtypes)
        return concat(
            *(
                render_cell(field.column, dtypes[field.column], field.align)
                for field in self.fields
            )
        )

    def row_html(self) -> Column:
        """Render a complete HTML table row from the ``id`` and ``cells`` columns."""
        id_cells = (
            [render_cell(ID_FIELD.column, "bigint", ID_FIELD.align)]
            if self.numbered
            else []
        )
        return render_element("tr", *id_cells, "cells")

    def header_html(self) -> str:
        """Render the HTML header row."""
        fields = (ID_FIELD, *self.fields) if self.numbered else self.fields
        return f'<tr bgcolor="{self.colour}">{"".join(f"<th>{field.heading}</th>" for field in fields)}</tr>'


# Each table's caption, header colour, and columns with their alignment.
SERVER_SECTION = Section(
    "server",
    "SERVER LEVEL CHANGES",
    "#ffd9cc",
    (
        Field("Change", "permission_change", "left"),
        Field("Discovered", "discover_change_date", "center"),
        Field("Login", "login_name", "right"),
        Field("Login type", "login_type", "center"),
        Field("Disabled", "is_disabled", "center"),
        Field("Permission", "permission_name", "left"),
        Field("Permission type", "permission_type", "left"),
        Field("Created", "create_date", "center"),
        Field("Modified", "modify_date", "center"),
    ),
)
DATABASE_SECTION = Section(
    "database",
    "DATABASE LEVEL CHANGES",
    "#ccccff",
    (
        Field("Change", "permission_change", "left"),
        Field("Discovered", "discover_change_date", "center"),
        Field("Principal", "principal_name", "right"),
        Field("Login", "login_name", "center"),
        Field("Database", "database_name", "left"),
        Field("Permission", "permission_name", "left"),
        Field("Permission type", "permission_type", "left"),
    ),
)
DETAIL_SECTION = Section(
    "detail",
    f"TOP {DETAIL_ROWS} of %d AUDIT ENTRIES",
    "#ffcccc",
    (
        Field("Time", "event_time", "center"),
        Field("Action", "action_name", "left"),
        Field("Succeeded", "succeeded", "center"),
        Field("Column permission", "is_column_permission", "center"),
        Field("Class", "class_type_desc", "left"),
        Field("Session login", "session_server_principal_name", "left"),
        Field("Target login", "target_server_principal_name", "left"),
        Field("Database", "database_name", "left"),
        Field("Schema", "schema_name", "left"),
        Field("Object", "object_name", "left"),
        Field("Start of statement", "preview", "left"),
    ),
)
SUMMARY_SECTION = Section(
    "summary",
    "AGGREGATE AUDIT ENTRIES",
    "#ffcccc",
    (
        Field("Session login", "principal", "left"),
        Field("Succeeded", "succeeded", "center"),
        Field("Events", "events", "right"),
    ),
    numbered=False,
)
SECTIONS = (SERVER_SECTION, DATABASE_SECTION, DETAIL_SECTION, SUMMARY_SECTION)

_RUN_KEYS = ["instance_id", "id_snap"]


def render_change_report(change_log: DataFrame, section: Section) -> DataFrame:
    """Render every row of a change log that already has row ids."""
    return change_log.select(
        "instance_id", "run_id", "id", section.cells(change_log).alias("cells")
    )


def _filter_latest_hours(history: DataFrame) -> DataFrame:
    """Keep the events in each run's latest hourly buckets, using just enough buckets to fill the detail table.

    ``run_events`` is the total event count per instance and run. ``passed_over`` is the cumulative count of events
    filtered out of this and earlier runs. The windows process one row per hour or run, regardless of event volume.
    """
    newer_event_count = F.sum("count").over(
        Window.partitionBy(*_RUN_KEYS).orderBy(desc("_hour"))
    ) - col("count")
    events_with_hour = history.withColumn("_hour", epoch_hour("event_time"))
    run_stats = (
        events_with_hour.groupBy(*_RUN_KEYS, "_hour")
        .count()
        .repartition("instance_id")
        .withColumn("needed", newer_event_count < DETAIL_ROWS)
        .groupBy(*_RUN_KEYS)
        .agg(
            expr("min(_hour) FILTER (WHERE needed) AS _first_hour"),
            expr("sum(count) AS run_events"),
            expr("sum(if(needed, 0, count)) AS passed_over"),
        )
        .withColumn(
            "passed_over",
            F.sum("passed_over").over(
                Window.partitionBy("instance_id").orderBy("id_snap")
            ),
        )
    )
    return (
        join_dimension(events_with_hour, run_stats, _RUN_KEYS)
        .filter("_hour >= _first_hour")
        .drop("_hour", "_first_hour")
    )


def render_audit_detail_report(history: DataFrame) -> DataFrame:
    """Render the latest ``DETAIL_ROWS`` events per instance and run, with the total event count in the caption.

    The full history is never sorted or rendered. If it has not been stored yet and so has no ids, the selected events
    are assigned the ids that they would receive on write.
    """
    recent = _filter_latest_hours(history)
    if "id" not in history.columns:
        # Assigning ids reads the input twice. Shuffle first so that it rereads only the filtered rows, not the full log.
        recent = assign_row_ids(recent.hint("rebalance"), AUDIT_HISTORY).withColumn(
            "id", expr("id + passed_over")
        )
    recent = recent.withColumn("preview", format_statement_preview("statement"))
    rendered = recent.withColumns(
        {
            "cells": DETAIL_SECTION.cells(recent),
            "caption": format_string(DETAIL_SECTION.caption, "run_events"),
        }
    )
    latest = top_n_per_group(
        rendered,
        _RUN_KEYS,
        [desc("event_time"), "cells", desc("id")],
        DETAIL_ROWS,
        "position",
    )
    return latest.select(*_RUN_KEYS, "position", "id", "caption", "cells")


def build_audit_summary(history: DataFrame) -> DataFrame:
    """Count each run's events by session login and outcome."""
    counts = history.groupBy(
        *_RUN_KEYS, fold("session_server_principal_name"), "succeeded"
    ).agg(
        expr("min(session_server_principal_name) AS principal"),
        expr("count(*) AS events"),
    )
    return counts.select(*_RUN_KEYS, "principal", "succeeded", "events")


def render_audit_summary_report(history: DataFrame) -> DataFrame:
    """Render the audit summary, ranked by descending event count within each instance and run."""
    sort_keys = [-col("events"), col("principal"), col("succeeded")]
    ranked = number_rows(build_audit_summary(history), _RUN_KEYS, sort_keys, "position")
    return ranked.withColumn("cells", SUMMARY_SECTION.cells(ranked)).selectExpr(
        *_RUN_KEYS,
        "CAST(position AS INT) AS position",
        "principal",
        "succeeded",
        "events",
        "cells",
    )
