"""Parse audited statements into commands that change schema, object and column permissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from grantwatch.analytics.statements import EVENT_KEY, collect_ordered_fragments
from grantwatch.functions.commands import (
    IDENTIFIER_PATTERN,
    QUOTED_IDENTIFIER_PATTERN,
    strip_comments_and_literals,
    extract_identifiers,
    unquote_identifier,
)
from grantwatch.operators.joins import join_dimension

_VERB_PATTERN = r"(?:grant|deny|revoke)"
_PERMISSION_PATTERN = r"(?:(?!(?:on|to|from)\b)[a-z]++\s*+)++(?:\([^()]*+\)\s*+)?"
_PERMISSION_LIST_PATTERN = rf"{_PERMISSION_PATTERN}(?:,\s*+{_PERMISSION_PATTERN})*+"
_GRANTEE_LIST_PATTERN = rf"{IDENTIFIER_PATTERN}(?:\s*+,\s*+{IDENTIFIER_PATTERN})*+"
_GRANT_OPTION_PATTERN = r"\s++with\s++grant\s++option"
_DOT_PATTERN = r"\s*+\.\s*+"
_COMMAND_PART_PATTERNS = {
    "verb": rf"({_VERB_PATTERN})\s++",
    "option_only": r"(grant\s++option\s++for\s++)?",
    "permissions": rf"({_PERMISSION_LIST_PATTERN})on\b\s*+",
    "securable": r"(?:(object|schema)\s*+::\s*+)?",
    "other_database": rf"(?:({IDENTIFIER_PATTERN}){_DOT_PATTERN}(?:\.\s*+|(?={IDENTIFIER_PATTERN}{_DOT_PATTERN})))?",
    "qualifier": rf"(?:({IDENTIFIER_PATTERN}){_DOT_PATTERN})?",
    "target": rf"({IDENTIFIER_PATTERN})\s*+",
    "columns": r"(\([^()]*+\))?\s*+(?:to|from)\b\s*+",
    "grantees": rf"({_GRANTEE_LIST_PATTERN})",
    "with_option": rf"({_GRANT_OPTION_PATTERN})?+",
    "cascades": r"(\s++cascade\b)?+",
    "acting_as": rf"(?:\s++as\s++({IDENTIFIER_PATTERN}))?+(?!\s*+\?)",
}
_COMMAND_PATTERN = "".join(_COMMAND_PART_PATTERNS.values())
# Matches permissions on a database, a server or another securable class. The snapshots already cover these.
_OTHER_COMMAND_PATTERN = (
    rf"{_VERB_PATTERN}\s++{_PERMISSION_LIST_PATTERN}(?:on\s++(?!(?:object|schema)\b)[a-z\s]++::\s*+{IDENTIFIER_PATTERN}(?:{_DOT_PATTERN}{IDENTIFIER_PATTERN})?\s*+)?"
    rf"(?:to|from)\b\s*+{_GRANTEE_LIST_PATTERN}(?:{_GRANT_OPTION_PATTERN})?"
)
_DROP_PRINCIPAL_PATTERN = rf"drop\s++(?:user|(?:application\s++)?role)\s++(?:if\s++exists\s++)?+({IDENTIFIER_PATTERN})(?!\s*+\?)"
_UNPARSEABLE_COMMAND_PATTERN = (
    rf"{_VERB_PATTERN}\b(?:{QUOTED_IDENTIFIER_PATTERN}|(?!\b{_VERB_PATTERN}\b)[^;])*+"
)

# Permissions that ALL expands to for tables and views, columns, and procedures.
_ALL_TABLE_PERMISSIONS = ["delete", "insert", "references", "select", "update"]
_ALL_COLUMN_PERMISSIONS = ["references", "select", "update"]
_ALL_PROCEDURE_PERMISSIONS = ["execute"]

# Placeholder for a missing fragment. The truncated command fails to match, and parsing resumes at the next one.
_MISSING_FRAGMENT_MARKER = "?\n;"


def with_reassembled_statements(
    first_records: DataFrame, events: DataFrame
) -> DataFrame:
    """Append the remaining fragments from the raw log to the statement in each event's first record."""

    def mark_gap(fragment: Column, index: Column) -> Column:
        previous_sequence = coalesce(get("pieces", index - 1).sequence_number, lit(1))
        return concat(
            when(fragment.sequence_number == previous_sequence + 1, "").otherwise(
                _MISSING_FRAGMENT_MARKER
            ),
            fragment.text,
        )

    continuations = collect_ordered_fragments(
        events.filter("sequence_number > 1")
    ).select(*EVENT_KEY, array_join(transform("pieces", mark_gap), "").alias("_rest"))
    joined = join_dimension(first_records, continuations, EVENT_KEY, "left")
    return joined.withColumn("statement", concat_ws("", "statement", "_rest")).drop(
        "_rest"
    )


def split_commands(statements: DataFrame) -> DataFrame:
    """Split each ``statement`` into one row per relevant ``command``, with its ``position`` and ``kind``.

    The kind is ``permission``, ``drop`` for a dropped principal, or ``unparsed``. Command text inside comments,
    string literals and quoted identifiers is ignored.
    """
    pattern = rf"{QUOTED_IDENTIFIER_PATTERN}|\b{_OTHER_COMMAND_PATTERN}|\b({_COMMAND_PATTERN}|{_DROP_PRINCIPAL_PATTERN}|{_UNPARSEABLE_COMMAND_PATTERN})"
    commands = regexp_extract_all(
        strip_comments_and_literals("statement"), lit(pattern), 1
    )
    command = col("command")
    kind = when(command.startswith("drop"), "drop").when(
        command.rlike(rf"\A{_COMMAND_PATTERN}\z"), "permission"
    )
    return (
        statements.filter(lower("statement").rlike(f"{_VERB_PATTERN}|drop"))
        .select("*", posexplode(commands).alias("position", "command"))
        .filter("command <> ''")
        .withColumn("kind", kind.otherwise("unparsed"))
        .drop("statement")
    )


def extract_dropped_principals(commands: DataFrame) -> DataFrame:
    """Return the commands that drop a user or role, with the dropped principal's name in ``grantee``."""
    return commands.filter("kind = 'drop'").withColumn(
        "grantee",
        unquote_identifier(regexp_extract("command", _DROP_PRINCIPAL_PATTERN, 1)),
    )


def _with_command_parts(commands: DataFrame) -> DataFrame:
    """Add a column per ``command`` part using a single regex match. CR is a safe delimiter as no name contains it."""
    group_refs = "\r".join(
        f"${number}" for number in range(1, len(_COMMAND_PART_PATTERNS) + 1)
    )
    delimited = regexp_replace(
        replace("command", lit("\r"), lit(" ")), _COMMAND_PATTERN, group_refs
    )
    part_exprs = (
        f"_parts[{index}] AS {name}"
        for index, name in enumerate(_COMMAND_PART_PATTERNS)
    )
    return commands.withColumn("_parts", split(delimited, "\r")).selectExpr(
        *commands.columns, *part_exprs
    )


def _expand_all_permission(permission: Column) -> Column:
    """Expand ALL into an array of individual permissions, or wrap any other permission in a single-element array."""
    return (
        when(~permission.isin("all", "all privileges"), array(permission))
        .when(isnotnull("column_name"), lit(_ALL_COLUMN_PERMISSIONS))
        .when(
            col("verb") == "revoke",
            lit(_ALL_TABLE_PERMISSIONS + _ALL_PROCEDURE_PERMISSIONS),
        )
        .when(
            lower("class_type_desc").contains("procedure"),
            lit(_ALL_PROCEDURE_PERMISSIONS),
        )
        .otherwise(lit(_ALL_TABLE_PERMISSIONS))
    )


def parse_permission_changes(commands: DataFrame) -> DataFrame:
    """Return one row per command, permission, grantee and column. Schema and database default to the event's."""
    is_schema = col("securable") == "schema"
    column_list = concat(regexp_extract("permission", r"(?s)\(.*", 0), "columns")
    permission = trim(regexp_replace("permission", r"(?s)\s*\(.*|\s+", " "))
    schema_name = when(is_schema, unquote_identifier("target")).otherwise(
        coalesce(unquote_identifier("qualifier"), "schema_name")
    )
    return (
        _with_command_parts(commands.filter("kind = 'permission'"))
        .withColumn(
            "permission",
            explode(regexp_extract_all("permissions", lit(_PERMISSION_PATTERN), 0)),
        )
        .withColumn("grantee", explode(extract_identifiers("grantees")))
        .withColumn("column_name", explode_outer(extract_identifiers(column_list)))
        .withColumn("permission_name", explode(_expand_all_permission(permission)))
        .withColumns(
            {
                "database_name": coalesce(
                    unquote_identifier("other_database"), "database_name"
                ),
                "schema_name": schema_name,
                "object_name": when(~is_schema, unquote_identifier("target")),
                "column_name": unquote_identifier("column_name"),
                "grantee": unquote_identifier("grantee"),
                "grantor": coalesce(unquote_identifier("acting_as"), "grantor"),
                **{
                    flag: col(flag) != ""
                    for flag in ("option_only", "with_option", "cascades")
                },
            }
        )
    )
