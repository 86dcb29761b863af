"""Column expressions that format values for the HTML report."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, replace, substring, when

from grantwatch.functions.times import format_time

# How the report displays nulls and truncates statements.
NULL_PLACEHOLDER = "n/a"
PREVIEW_LENGTH = 79
PREVIEW_SUFFIX = " /cut"

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape(text: Column | str) -> Column:
    """Replace ``&``, ``<`` and ``>`` with HTML entities."""
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def format_cell_text(column_name: str, data_type: str) -> Column:
    """Format a column as cell text: booleans as 1 or 0, timestamps to the second and strings HTML-escaped.

    A null boolean becomes 0; any other null becomes ``NULL_PLACEHOLDER``.
    """
    if data_type == "boolean":
        return when(col(column_name), "1").otherwise("0")
    if data_type == "timestamp_ntz":
        text = format_time(column_name)
    elif data_type == "string":
        text = escape(column_name)
    else:
        text = col(column_name).cast("string")
    return coalesce(text, lit(NULL_PLACEHOLDER))


def format_statement_preview(statement: Column | str) -> Column:
    """Truncate a statement to ``PREVIEW_LENGTH`` and append ``PREVIEW_SUFFIX``, even if nothing was removed."""
    return concat(
        coalesce(substring(statement, 1, PREVIEW_LENGTH), lit(NULL_PLACEHOLDER)),
        lit(PREVIEW_SUFFIX),
    )


def render_element(tag: str, *content: Column | str, attributes: str = "") -> Column:
    """Wrap columns of already rendered HTML in a tag."""
    opening_tag = f"<{tag} {attributes}>" if attributes else f"<{tag}>"
    return concat(lit(opening_tag), *content, lit(f"</{tag}>"))


def render_cell(column_name: str, data_type: str, align: str) -> Column:
    """Render a column as a table cell with the given alignment."""
    return render_element(
        "td", format_cell_text(column_name, data_type), attributes=f"align={align}"
    )
