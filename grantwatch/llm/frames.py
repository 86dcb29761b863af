"""Handing texts to numpy in chunks of bounded size, and adding the results to rows with any other columns."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

from grantwatch.llm.arrays import sizes_to_offsets

_CHUNK_BYTES = 2**19
_CHUNK_ROWS = 1024
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark hand texts over a few megabytes at a time, unless the session sets a size. More only costs memory."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, _BATCH_BYTES)


def sanitize_text() -> Column:
    """The ``text`` column with null as empty, and with U+FFFD in place of any bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def word_count() -> Column:
    """The number of stretches between ASCII white space in ``text``."""
    return regexp_count(
        coalesce(col("text").cast("string"), lit("")), lit(r"[^\x20\x09-\x0D]+")
    )


def _iter_chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Consecutive slices of texts or lists, each within the bounds unless it is a single value."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(pc.fill_null(measure(values), 0).to_numpy())
    start = 0
    while start < len(values):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        )
        end = min(max(fitting, start + 1), start + _CHUNK_ROWS)
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, so that a task's working memory follows its longest text only."""
    for batch in batches:
        for cut in _iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[cut]


def apply_chunked_udf(
    compute: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    chunk_bytes: int = _CHUNK_BYTES
) -> Column:
    """A column computed from Arrow arrays of ``columns``, in chunks that are cut by the size of the first."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for cut in _iter_chunk_slices(arguments[0], chunk_bytes):
                yield compute(*(argument[cut] for argument in arguments))

    apply.__name__ = compute.__name__.strip("_")
    return arrow_udf(apply, result_type)(struct(*columns))


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Working columns beside the struct ``row``, in which no column of ``docs`` can clash with them."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``row`` and then the results. A result takes the place of a column of the same name."""
    passed = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            passed | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = pack(docs, results=results)
    return unpack(
        packed,
        **{
            name: col("results")[name]
            for name in packed.schema["results"].dataType.names
        }
    )
