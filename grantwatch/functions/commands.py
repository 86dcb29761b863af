"""Extract identifiers from audited SQL statements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
)

QUOTED_IDENTIFIER_PATTERN = r'\[[^\]\r\n]*+(?:\]\][^\]\r\n]*+)*+\]|"[^"\r\n]*+"'
IDENTIFIER_PATTERN = rf"(?:{QUOTED_IDENTIFIER_PATTERN}|[\p{{L}}\p{{N}}_@#$]++)"

_COMMENT_OR_LITERAL_PATTERN = (
    rf"(?s)({QUOTED_IDENTIFIER_PATTERN})|'[^']*+'|--[^\r\n]*+|/\*.*?\*/"
)


def strip_comments_and_literals(statement: Column | str) -> Column:
    """Lowercase a statement and remove comments and string literals, which could otherwise cause false matches."""
    return regexp_replace(lower(statement), _COMMENT_OR_LITERAL_PATTERN, "$1 ")


def unquote_identifier(identifier: Column | str) -> Column:
    """Strip an identifier's enclosing brackets or quotes and trailing spaces. Return null if the result is empty."""
    unquoted = regexp_replace(identifier, r'\A\[(.*)\]\z|\A"(.*)"\z', "$1$2")
    return nullif(rtrim(replace(unquoted, lit("]]"), lit("]"))), lit(""))


def extract_identifiers(text: Column | str) -> Column:
    """Extract all identifiers from the text into an array, preserving their quoting."""
    return regexp_extract_all(text, lit(IDENTIFIER_PATTERN), 0)
