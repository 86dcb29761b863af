"""Match names against patterns in the audited servers' LIKE dialect.

``%`` matches any text, ``_`` any single character, ``[a-f]`` one character in a set and ``[^a-f]`` one outside it.
A backslash is a literal character, as in ``DOMAIN\\user``. Spark's LIKE has no character sets and treats the
backslash as an escape, so patterns are translated to regular expressions instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from grantwatch.functions.text import fold

MATCH_ALL = "%"

_WILDCARDS = {"%": ".*", "_": "."}
_TOKEN_PATTERN = re.compile(r"\[(\^?)([^\]]*)\]|%+|.", re.DOTALL)
_SET_MEMBER_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def _escape_literal(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"


def _translate_set_member(match: re.Match) -> str:
    low, high = match.groups()
    if high is None:
        return _escape_literal(low)
    if high < low:
        raise ValueError(f"The range {match.group()!r} runs backwards.")
    return f"{_escape_literal(low)}-{_escape_literal(high)}"


def _translate_token(match: re.Match) -> str:
    negation, members = match.groups()
    if members:
        return f"[{negation}{_SET_MEMBER_PATTERN.sub(_translate_set_member, members)}]"
    character = match.group()[0]
    if character == "[":
        raise ValueError(
            f"The pattern {match.string!r} has an empty or unclosed set; write [[] for a bracket."
        )
    return _WILDCARDS.get(character) or _escape_literal(character)


def like_pattern_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern to a Java regular expression for matching normalized names.

    A malformed pattern raises ``ValueError``. Letting it match nothing would log every grant as revoked.
    """
    return rf"(?s)\A{_TOKEN_PATTERN.sub(_translate_token, pattern.lower())}\z"


def matches_pattern(name: Column | str, pattern: str) -> Column:
    """Check whether the whole name matches, ignoring case and trailing spaces. Null is treated as an empty string."""
    if pattern == MATCH_ALL:
        return lit(True)
    return fold(coalesce(name, lit(""))).rlike(like_pattern_to_regex(pattern))
