"""Grammar-based CSV parsing that keeps a malformed record from corrupting adjacent records.

Spark's built-in reader lets an unclosed quote consume subsequent records, accepts a truncated last field, and converts
quoted CRLF to LF in files with CRLF line endings. This parser requires a record to have every header field and a line
terminator. Files are read as lines and grouped into record-aligned blocks, so a task holds one block at a time.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    format_string,
    get,
    greatest,
    isnull,
    last,
    lead,
    length,
    lit,
    ltrim,
    max_by,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from grantwatch.workspace import materialize

_LINES_PER_CHUNK = 1024
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'
_UNCLOSED_RECORD_PATTERN = rf'(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'
_LEADING_NUMBER_PATTERN = r"-?\d++,"
_LINE_PATTERN = r"(?:[^\n]++\n?|\n)"
# Unparseable text extends to the next line that starts with a number, since every record starts with one.
_UNPARSED_TEXT_PATTERN = (
    rf"{_LINE_PATTERN}(?:(?!{_LEADING_NUMBER_PATTERN}){_LINE_PATTERN})*+"
)


def _extract_fields(record: Column) -> Column:
    return regexp_extract_all(record, lit(rf"({_FIELD_PATTERN})(?:,|\r?\n)"), 1)


def _parse_field(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _may_end_in_quotes(line: Column) -> Column:
    """Return whether a line may end inside a quoted field, or null if it inherits the previous line's quote state."""
    stays_in_quotes = line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:",{_UNCLOSED_RECORD_PATTERN})?\z'
    )
    return when(
        line.contains('"'),
        when(line.rlike(rf"\A{_UNCLOSED_RECORD_PATTERN}\z"), True).when(
            ~stays_in_quotes, False
        ),
    )


def _add_file_position(text_df: DataFrame) -> DataFrame:
    """Add ``source_file`` to text reader rows, plus ``split`` and ``place`` to order the rows within each file."""
    metadata_exprs = (
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split",
    )
    return text_df.selectExpr(
        "*", *metadata_exprs, "monotonically_increasing_id() AS place"
    )


def _group_lines_into_chunks(
    lines: DataFrame, partition_columns: list[str]
) -> DataFrame:
    """Group lines into chunks, splitting each into ``head`` and ``tail`` before its first line with a leading number."""
    line_struct = struct(
        "place", concat("value", lit("\n")).alias("text"), "numbered", "open"
    )
    line_flags = {
        "numbered": col("value").rlike(rf"\A{_LEADING_NUMBER_PATTERN}"),
        "open": _may_end_in_quotes(col("value")),
    }
    return (
        _add_file_position(lines)
        .withColumns(
            line_flags
            | {"chunk": expr(f"struct(split, place DIV {_LINES_PER_CHUNK} AS number)")}
        )
        .groupBy(*partition_columns, "source_file", "chunk")
        .agg(sort_array(collect_list(line_struct)).alias("lines"))
        .withColumn(
            "lead",
            expr(
                "int(nvl(nullif(array_position(lines.numbered, true), 0) - 1, size(lines)))"
            ),
        )
        .selectExpr(
            "*",
            "lines[0].text AS first_line",
            "array_join(slice(lines.text, 1, lead), '') AS head",
            "array_join(slice(lines.text, lead + 1, size(lines)), '') AS tail",
            "lead < size(lines) AS has_tail",
            "try_element_at(array_compact(slice(lines.open, 1, lead)), -1) AS head_open",
            "try_element_at(array_compact(lines.open), -1) AS open",
        )
        .drop("lines", "lead")
    )


def read_csv_blocks(
    read: Callable[..., DataFrame], complete: bool = False
) -> DataFrame:
    """Read files into numbered blocks of whole records. ``read`` must load them as text with the given options.

    Files are split only at lines that start with a number and cannot be inside a quoted field, so the blocks parse to
    the same records as the whole file. If ``complete`` is true, a missing final line terminator is added.
    """
    lines = read(lineSep="\n")
    partition_columns = [name for name in lines.columns if name != "value"]
    chunks = materialize(_group_lines_into_chunks(lines, partition_columns))
    file_window = Window.partitionBy("source_file").orderBy("chunk")
    prev_quote_open = last("open", ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = chunks.withColumn(
        "cut", col("has_tail") & ~coalesce("head_open", prev_quote_open, lit(False))
    ).select(
        "source_file",
        "chunk",
        "cut",
        count_if("cut").over(file_window).alias("cuts"),
        first("first_line").over(file_window).alias("first_line"),
        lead("chunk").over(file_window).isNull().alias("is_last"),
    )
    chunk_parts = expr(
        "stack(2, cuts - int(cut), 0, head, cuts, 1, tail) AS (block, side, text)"
    )
    blocks = (
        chunks.drop("first_line")
        .join(boundaries.hint("merge"), ["source_file", "chunk"])
        .select(
            *partition_columns,
            "source_file",
            "first_line",
            "chunk",
            "is_last",
            chunk_parts,
        )
        .repartition("source_file", "block")
        .groupBy(*partition_columns, "source_file", "first_line", "block")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(chunk, side, text))).text, '') AS value"
            ),
            expr("any(is_last AND side = 1) AS is_last"),
        )
    )
    if complete:
        return blocks
    # The reader does not report whether the last line was terminated. Splitting on commas preserves line terminators.
    segments_by_split = _add_file_position(read(lineSep=",")).groupBy(
        "source_file", "split"
    )
    split_endings = segments_by_split.agg(
        max_by(col("value").endswith("\n"), "place").alias("ended")
    )
    file_endings = split_endings.groupBy("source_file").agg(
        max_by("ended", "split").alias("ended")
    )
    original_text = expr(
        "if(is_last AND NOT ended, left(value, length(value) - 1), value)"
    )
    return blocks.join(broadcast(file_endings), "source_file", "left").withColumn(
        "value", original_text
    )


def whole_files_to_blocks(files: DataFrame) -> DataFrame:
    """Convert each complete file in ``value`` to a single block, for streaming queries, which cannot sort lines."""
    first_line = r"concat(substring_index(value, '\n', 1), '\n') AS first_line"
    blocks = files.selectExpr(
        "*", "_metadata.file_path AS source_file", "0 AS block", first_line
    )
    return blocks.withColumn("value", concat("value", lit("\n")))


def parse_csv_blocks(
    blocks: DataFrame, schema: StructType, optional_columns: Collection[str] = ()
) -> DataFrame:
    """Parse the blocks in ``value`` into records with their ``source_file``, resolving columns by the file's header.

    ``unparsed_text`` holds the raw text of malformed records and records with a failed cast, and is otherwise null.
    Every record in a file is malformed if its header is missing a column that is not in ``optional_columns``.
    """
    header = transform(
        _extract_fields(ltrim("first_line", lit("\N{ZERO WIDTH NO-BREAK SPACE}"))),
        _parse_field,
    )
    record_pattern = format_string(
        rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{%d}}\r?\n",
        greatest(size("header") - 1, lit(0)),
    )
    positions = array(
        [(array_position("header", name) - 1).cast("int") for name in schema.names]
    )
    raw_records = regexp_extract_all(
        "value", concat("grammar", lit(f"|{_UNPARSED_TEXT_PATTERN}")), 0
    )
    partition_columns = [name for name in blocks.columns if name in schema.names]
    records = (
        blocks.withColumn("header", header)
        .withColumns({"grammar": record_pattern, "positions": positions})
        .select("*", posexplode(raw_records).alias("number", "text"))
        .filter(
            r"(block > 0 OR number > 0 OR array_max(positions) < 0) AND btrim(text, '\r\n') <> ''"
        )
        .withColumn(
            "fields",
            when(
                rlike("text", concat(lit(r"\A"), "grammar")),
                _extract_fields(col("text")),
            ),
        )
    )
    raw_values = [
        (
            col(name)
            if name in partition_columns
            else _parse_field(get("fields", col("positions")[index]))
        )
        for index, name in enumerate(schema.names)
    ]
    typed_values = [
        raw.try_cast(field.dataType) for raw, field in zip(raw_values, schema)
    ]
    cast_failures = array(
        [
            raw.isNotNull() & value.isNull()
            for raw, value in zip(raw_values, typed_values)
        ]
    )
    required_indices = [
        index
        for index, name in enumerate(schema.names)
        if name not in (*optional_columns, *partition_columns)
    ]
    has_missing_column = (
        array_min(array([col("positions")[index] for index in required_indices])) < 0
    )
    is_malformed = (
        isnull("fields") | has_missing_column | array_contains(cast_failures, True)
    )
    unparsed_text = when(is_malformed, regexp_replace("text", r"\r?\n\z", ""))
    output_columns = (
        value.alias(name) for value, name in zip(typed_values, schema.names)
    )
    return records.select(
        *output_columns, unparsed_text.alias("unparsed_text"), "source_file"
    )


def parse_csv_blocks_strict(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Parse the blocks of complete files into records, raising an error on a malformed record."""
    parse_error = raise_error(
        format_string("Malformed record in %s: %s", "source_file", "unparsed_text")
    )
    validated_columns = (
        when(isnull("unparsed_text"), col(name)).otherwise(parse_error).alias(name)
        for name in schema.names
    )
    return parse_csv_blocks(blocks, schema).select(*validated_columns)
