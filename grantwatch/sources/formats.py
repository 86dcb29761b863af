"""Supported export file formats, with read and write options for lossless round trips."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import explode, lit, split
from pyspark.sql.types import StructType

FORMATS = ("parquet", "csv", "json")

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# In CSV, an unquoted empty field is null and a quoted one is an empty string. Spark reads both as null by
# default, so nullValue is set to a random sentinel that does not occur in any file.
READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "nullValue": uuid.uuid4().hex,
    },
}
WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_FORMAT_OPTIONS,
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_FORMAT_OPTIONS,
    },
}


def create_export_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataFrameReader:
    """Create a reader for an export format that fails on malformed records instead of returning nulls."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **READ_OPTIONS[file_format])
    )


def create_export_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer whose output :func:`create_export_reader` reads back unchanged."""
    return df.write.format(file_format).options(**WRITE_OPTIONS[file_format])


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types, failing if a required one is null.

    File formats do not enforce NOT NULL, so the check is built into the query plan and needs no extra scan.
    """
    select_exprs = []
    for field in schema:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{table_name}.{field.name} must not be null'))"
        select_exprs.append(f"{expr} AS {field.name}")
    return df.selectExpr(*select_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_df_from_lines(
    spark: SparkSession, column: str, lines: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with one row per line. The lines are passed to Spark as a single literal."""
    df = spark.range(1, numPartitions=1).select(
        explode(split(lit("\n".join(lines)), "\n")).alias(column)
    )
    return df if lines else df.limit(0)
