"""Encode queued messages in Internet Message Format, so that a mail agent can send them unchanged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    concat,
    concat_ws,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    transform,
)

NEW_LINE = "\r\n"
_HTML_HEADERS = (
    "MIME-Version: 1.0",
    "Content-Type: text/html; charset=utf-8",
    "Content-Transfer-Encoding: base64",
)

# Eleven characters of up to four bytes each fit within the 75-character limit of a MIME encoded-word.
_HEADER_CHUNK_PATTERN = r"(?s).{1,11}"


def _encode_header_text(text: Column | str) -> Column:
    """Encode text as MIME encoded-words, which prevents header injection through a server name."""
    chunks = regexp_extract_all(text, lit(_HEADER_CHUNK_PATTERN), 0)
    encoded_words = transform(
        chunks,
        lambda chunk: format_string("=?utf-8?b?%s?=", base64(chunk.cast("binary"))),
    )
    return array_join(encoded_words, f"{NEW_LINE} ")


def build_mail_headers(recipients_column: str, subject_column: str) -> Column:
    """Build a message's CRLF-terminated header lines. Recipients may be separated by commas or semicolons."""
    return concat_ws(
        NEW_LINE,
        concat(lit("To: "), regexp_replace(recipients_column, r"\s*[;\r\n]\s*", ", ")),
        concat(lit("Subject: "), _encode_header_text(subject_column)),
        *map(lit, (*_HTML_HEADERS, "")),
    )


def encode_body_chunk(html_column: str) -> Column:
    """Base64-encode a chunk of an HTML body. The chunk must end between two tags.

    It is padded with spaces to a multiple of three bytes, so that encoded chunks can be concatenated.
    """
    padded = concat(html_column, repeat(lit(" "), pmod(-octet_length(html_column), 3)))
    return base64(padded.cast("binary"))
