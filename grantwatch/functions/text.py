"""String normalization that matches the audited servers' collation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    replace,
    rtrim,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
)


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces. Accents are preserved."""
    return lower(rtrim(text))


def normalize_columns(*column_names: str) -> list[Column]:
    """Normalize the given columns with :func:`fold`, keeping their names."""
    return [fold(name).alias(name) for name in column_names]


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def build_comparison_keys(df: DataFrame, *column_names: str) -> list[Column]:
    """Build keys that compare and sort as on the servers: strings are normalized and other types are unchanged."""
    string_columns = get_string_columns(df)
    return [
        fold(name) if name in string_columns else col(name) for name in column_names
    ]


def strip_line_breaks(text: Column | str) -> Column:
    """Remove all CR and LF characters without inserting a separator."""
    return replace(replace(text, lit("\r")), lit("\n"))


def statement_key(statement: Column | str) -> Column:
    """Normalize an audited statement for lookup in the exception list."""
    return fold(strip_line_breaks(statement))


def exception_key(statement: Column | str) -> Column:
    """Normalize an exception list entry for matching against events. Line breaks are preserved."""
    return lower(trim(statement))


def compute_row_digest(*column_names: str) -> Column:
    """Compute the SHA-256 digest of the given columns' exact values, distinguishing null from any string."""
    return unhex(
        sha2(
            to_json(
                struct(
                    *(
                        expr(f"CAST({name} AS STRING) AS {name}")
                        for name in column_names
                    )
                )
            ),
            256,
        )
    )
