"""Find records with duplicate keys in a very large set of small, mostly unique records.

Records are packed into one binary value per batch and bucket, which is much cheaper to shuffle than individual rows.
Each batch sends a key to its bucket only once. Later records with that key are already known to be duplicates and are
salted across buckets, so hot keys do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grantwatch.llm.arrays import Ragged, rehash, run_start_mask
from grantwatch.llm.frames import iter_chunks

# Equal-length arrays keyed by column name. Must include the 64-bit integer columns ``key`` and ``doc``.
Records = dict[str, np.ndarray]

_NUMPY_TYPES = {"bigint": "<i8", "int": "<i4", "smallint": "<i2", "double": "<f8"}
_BATCH_RECORDS = 2**19
# A record's role among those compared so far: its key's only occurrence, the first of several, or a later one.
_ALONE, _FIRST, _FURTHER = range(3)


def estimate_num_buckets(spark: SparkSession, items: int, per_bucket: int) -> int:
    """Return a bucket count large enough for each bucket to fit in memory and to use all shuffle partitions."""
    return max(
        items // per_bucket + 1, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def _concat_into_batches(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into larger batches."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= _BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _to_structured_array(records: Records, dtype: np.dtype) -> np.ndarray:
    structs = np.zeros(len(records["key"]), dtype)
    for name, values in records.items():
        structs[name] = values
    return structs


def _classify_key_occurrences(sorted_keys: np.ndarray) -> np.ndarray:
    is_first = run_start_mask(sorted_keys)
    return np.where(is_first, np.where(np.roll(is_first, -1), _ALONE, _FIRST), _FURTHER)


def _partition_records(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    order = np.argsort(records["key"])
    starts = np.flatnonzero(run_start_mask(records["key"][order]))
    records["role"] = _FURTHER
    records["role"][np.minimum.reduceat(order, starts)] = _classify_key_occurrences(
        records["key"][order]
    )[starts]
    salts = np.where(
        records["role"] == _FURTHER, records["doc"] + np.arange(len(records)), 0
    )
    bucket_ids = (rehash(records["key"].astype(np.uint64), salts) % num_buckets).astype(
        np.int32
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[bucket_order]))
    bucketed = Ragged(
        records.take(bucket_order), np.append(bucket_starts, len(records))
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_order[bucket_starts]],
            "records": bucketed.to_bytes(),
        }
    )


def _filter_duplicate_keys(
    batches: Iterable[np.ndarray], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield a bucket's duplicate-key records, buffering one record per key to detect duplicates across batches."""
    seen = np.zeros(0, dtype)
    for records in batches:
        yield records.compress(records["role"] != _ALONE)
        seen = np.concatenate((seen, records.compress(records["role"] != _FURTHER)))
        seen = seen.take(np.argsort(seen["key"]))
        roles = _classify_key_occurrences(seen["key"])
        yield seen.compress((seen["role"] == _ALONE) & (roles != _ALONE))
        seen["role"] = roles
        seen = seen.compress(roles != _FURTHER)


def find_duplicate_key_records(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Records],
    fields: dict[str, str],
    expected: int,
) -> DataFrame:
    """Apply ``extract`` to chunks of ``texts`` and return the records whose ``key`` occurs more than once.

    ``fields`` maps the columns other than ``key`` and ``doc`` to their SQL types. ``expected`` is an estimated record
    count, used only to choose the number of buckets. The columns of ``texts`` other than ``text`` must identify a row.
    """
    fields = {"key": "bigint", "doc": "bigint"} | fields
    dtype = np.dtype(
        [
            *((name, _NUMPY_TYPES[sql_type]) for name, sql_type in fields.items()),
            ("role", "u1"),
        ]
    )
    num_buckets = estimate_num_buckets(
        texts.sparkSession, expected, _BATCH_RECORDS // 2
    )

    def extract_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _concat_into_batches(
            _to_structured_array(extract(chunk), dtype)
            for chunk in iter_chunks(batches)
        ):
            yield _partition_records(records, num_buckets)

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        record_arrays = (
            Ragged.from_bytes(batch["records"], dtype).values for batch in batches
        )
        for records in _filter_duplicate_keys(
            _concat_into_batches(record_arrays), dtype
        ):
            yield pa.record_batch(
                {name: np.ascontiguousarray(records[name]) for name in fields}
            )

    # Bucket assignment depends on which records share a batch, so a retried task must see its rows in the same order.
    sorted_texts = texts.sortWithinPartitions(
        *(name for name in texts.columns if name != "text")
    )
    bucketed = sorted_texts.mapInArrow(
        extract_and_partition, "bucket int, records binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, ", ".join(map(" ".join, fields.items()))
    )
