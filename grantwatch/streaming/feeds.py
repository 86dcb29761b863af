"""Streaming file sources for export landing directories."""

from pyspark.sql import DataFrame, SparkSession

from grantwatch.schemas import EXPORT_SCHEMAS
from grantwatch.sources.csv_records import (
    parse_csv_blocks_strict,
    whole_files_to_blocks,
)
from grantwatch.sources.formats import READ_OPTIONS


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str = "audit_events",
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory or glob pattern as a file stream, using the table's declared schema.

    Each file is read once, so it must be complete when it appears. A malformed record fails the stream instead
    of being skipped; fix the file and restart the query.
    """
    schema = EXPORT_SCHEMAS[table_name]
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "csv" and "statement" in schema.names:
        return parse_csv_blocks_strict(
            whole_files_to_blocks(reader.text(path, wholetext=True)), schema
        )
    return reader.options(mode="FAILFAST", **READ_OPTIONS[file_format]).load(
        path, file_format, schema
    )
