"""Exact substring deduplication using a distributed sparse suffix array.

Sorting every suffix would shuffle two hundred times the size of the corpus. Instead:

1. For each window of ``min_bytes``, select the minimizer: the suffix in its first half with the lowest prefix hash.
   Identical windows select the same position, and adjacent windows usually share a suffix.
2. Drop suffixes whose prefix is unique in the corpus, since they cannot be part of a repeat.
3. Sort the remaining suffixes within each task and shuffle them as front-coded runs, bucketed by prefix.
4. Merge each bucket's runs with a loser tree to get its part of the suffix and longest common prefix (LCP) arrays.
5. From that order, induce the order of the suffixes that start one byte earlier, and so on back to the start of each
   window. Adjacent suffixes that share ``min_bytes`` are repeats.

Hashes are used only for selection and partitioning. Equality is always checked on the actual bytes.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    struct,
)

from grantwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    to_integer_matrices,
    merge_intervals,
    sizes_to_offsets,
    run_start_mask,
    to_struct_array,
)
from grantwatch.llm.corpus import Corpus
from grantwatch.llm.frames import apply_chunked_udf, iter_chunks, unpack
from grantwatch.llm.sieve import (
    Records,
    estimate_num_buckets,
    find_duplicate_key_records,
)
from grantwatch.llm.sorted_runs import front_encode, front_decode, merge_runs
from grantwatch.operators.joins import Dimension
from grantwatch.workspace import materialize_measured

_PIECE_BYTES = 2**19
_RUN_SUFFIXES = 2**16
_SUFFIX_DTYPE = np.dtype(
    [
        ("shared", "<i2"),
        ("length", "<i2"),
        ("lead", "<i2"),
        ("doc", "<i8"),
        ("start", "<i4"),
    ]
)
_RUNS_SCHEMA = "bucket int, suffixes binary, tails binary, leads binary, spans binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _split_texts(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into bounded-size pieces that overlap so that every window lies in exactly one piece."""
    offset_expr = (
        f"explode(sequence(0, length(text) - {min_bytes}, {_PIECE_BYTES})) AS offset"
    )
    text_expr = f"substring(text, offset + 1, {_PIECE_BYTES + min_bytes - 1}) AS text"
    return (
        texts.filter(length("text") >= min_bytes)
        .selectExpr("*", offset_expr)
        .selectExpr("doc", "offset", text_expr)
    )


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. Combined subranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left >> 29
    combined ^= left
    combined *= GOLDEN_GAMMA
    combined += right
    return combined


def select_suffixes(pieces: pa.RecordBatch, min_bytes: int) -> Records:
    """Select minimizer suffixes. Each covers ``windows`` windows starting at ``first``, ``lead`` bytes before it."""
    rows = Ragged.from_bytes(pieces["text"])
    prefix_length = (min_bytes + 1) // 2
    hashes = _sliding_reduce(
        (rows.values + np.uint64(1)) * GOLDEN_GAMMA, prefix_length, _combine_hashes
    )
    indexed_hashes = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(
        indexed_hashes, min_bytes - prefix_length + 1, np.minimum
    )
    limits = rows.offsets[1:] - min_bytes + 1
    is_run_start = run_start_mask(minimizers)
    is_run_start[rows.offsets[:-1]] = is_run_start[limits[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    window_counts = np.diff(run_starts, append=len(minimizers))
    row_ids = np.searchsorted(rows.offsets, run_starts, "right") - 1
    in_bounds = run_starts < limits[row_ids]
    run_starts = run_starts[in_bounds]
    window_counts = window_counts[in_bounds]
    row_ids = row_ids[in_bounds]
    suffix_starts = minimizers[run_starts].astype(np.uint32).astype(np.int64)
    return {
        "key": hashes[suffix_starts].view(np.int64),
        "doc": pieces["doc"].to_numpy()[row_ids],
        "first": run_starts
        - rows.offsets[row_ids]
        + pieces["offset"].to_numpy()[row_ids],
        "lead": suffix_starts - run_starts,
        "windows": window_counts,
    }


def _spans_if_repeated(
    segment: bytes, occurrences: list[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    return (
        [(doc, start, start + len(segment)) for doc, start in occurrences]
        if len(occurrences) > 1
        else []
    )


class _RunWriter:
    """Buffer a task's suffixes, each as the *segment* of text covered by its windows, and sort them into runs.

    Identical segments are repeats in their entirety, so their spans are reported directly and only one is shuffled.
    """

    def __init__(self, min_bytes: int, num_buckets: int):
        self._min_bytes = min_bytes
        self._buckets = num_buckets
        self._segments: dict[tuple[int | None, int, bytes], list[tuple[int, int]]] = (
            defaultdict(list)
        )
        self.size = 0

    def add(self, doc: int, offset: int, text: bytes, suffixes: np.ndarray) -> None:
        """Add the suffixes of one piece. Bucket assignment is deferred for segments with a hot key."""
        for key, start, lead, num_windows, is_hot_key in suffixes[
            np.argsort(suffixes[:, 1])
        ].tolist():
            segment = text[
                start - offset : start - offset + num_windows + self._min_bytes - 1
            ]
            occurrences = self._segments[
                None if is_hot_key else key % self._buckets, lead, segment
            ]
            self.size += num_windows if is_hot_key and not occurrences else 1
            occurrences.append((doc, start))

    def _split_crowded(self) -> Iterator[tuple[int, int, int]]:
        """Split hot-key segments into windows bucketed by content hash, and yield the spans of repeated segments."""
        for key in [key for key in self._segments if key[0] is None]:
            segment = key[2]
            occurrences = self._segments.pop(key)
            yield from _spans_if_repeated(segment, occurrences)
            doc, start = occurrences[0]
            for offset in range(len(segment) - self._min_bytes + 1):
                window = segment[offset : offset + self._min_bytes]
                self._segments[zlib.crc32(window) % self._buckets, 0, window].append(
                    (doc, start + offset)
                )

    def runs(self) -> pa.RecordBatch:
        """Return one sorted run per bucket, with the repeated spans found so far distributed across the runs."""
        entries = defaultdict(list)
        spans = list(self._split_crowded())
        for (bucket, lead, segment), occurrences in self._segments.items():
            doc, start = occurrences[0]
            entries[bucket].append((segment[lead:], segment[:lead], doc, start + lead))
            spans += _spans_if_repeated(segment, occurrences)
        merged = np.column_stack(
            merge_intervals(*np.array(spans, np.int64).reshape(-1, 3).T)
        )
        chunks = np.array_split(merged, len(entries))
        rows = [
            _encode_run(sorted(run)) | {"spans": chunk.tobytes()}
            for run, chunk in zip(entries.values(), chunks)
        ]
        return pa.RecordBatch.from_pylist(rows).add_column(
            0, "bucket", pa.array(entries.keys(), pa.int32())
        )


def _encode_run(entries: list[tuple[bytes, bytes, int, int]]) -> dict[str, bytes]:
    strings, leads, docs, starts = zip(*entries)
    lcps, tails = front_encode(strings)
    suffixes = np.array(
        list(zip(lcps, map(len, strings), map(len, leads), docs, starts)), _SUFFIX_DTYPE
    )
    return {"suffixes": suffixes.tobytes(), "tails": tails, "leads": b"".join(leads)}


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    writer = _RunWriter(min_bytes, num_buckets)
    for chunk in iter_chunks(batches):
        columns = (chunk[name].to_pylist() for name in ("doc", "offset", "text"))
        for piece in zip(*columns, to_integer_matrices(chunk["suffixes"])):
            writer.add(*piece)
            if writer.size >= _RUN_SUFFIXES:
                yield writer.runs()
                writer = _RunWriter(min_bytes, num_buckets)
    if writer.size:
        yield writer.runs()


def _build_suffix_array(
    runs: Ragged, tails: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs and return the sorted suffix indices and each suffix's LCP length with its predecessor."""
    decoded = [
        front_decode(
            run["shared"].tolist(),
            run["length"].tolist(),
            tail,
            range(offset, offset + len(run)),
        )
        for run, tail, offset in zip(runs, tails, runs.offsets.tolist())
    ]
    order, lcps = np.array([(index, lcp) for lcp, _, index in merge_runs(decoded)]).T
    return order, lcps


def _induce_repeats(
    leads: Ragged, lcps: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max distance back from each sorted suffix to the start of a repeated window, or -1 if none.

    A stable sort on the preceding byte orders the suffixes that are one byte longer. ``prefix_ids`` identifies the
    bytes prepended so far, and ``block_ids`` the suffix array intervals that match on the rest of the window.
    """
    min_distance, max_distance = np.full((2, len(lcps)), -1)
    order = np.arange(len(lcps))
    prefix_ids = np.zeros(len(lcps), np.int64)
    lead_lengths = leads.sizes
    for distance in range(int(lead_lengths.max()) + 1):
        block_ids = np.cumsum(lcps < min_bytes - distance)[order]
        matches = np.flatnonzero(
            ~(run_start_mask(prefix_ids) | run_start_mask(block_ids))
        )
        repeated = order[np.concatenate((matches - 1, matches))]
        min_distance[repeated[max_distance[repeated] < 0]] = distance
        max_distance[repeated] = distance
        can_extend = lead_lengths[order] > distance
        order = order[can_extend]
        prefix_ids = prefix_ids[can_extend]
        prev_bytes = leads.values[leads.offsets[order + 1] - distance - 1]
        perm = np.argsort(prev_bytes, kind="stable")
        order = order[perm]
        prefix_ids = np.cumsum(
            run_start_mask(prev_bytes[perm]) | run_start_mask(prefix_ids[perm])
        )
    return min_distance, max_distance


def _find_repeats_in_bucket(table: pa.Table, min_bytes: int) -> pa.Table:
    runs = Ragged.from_bytes(table["suffixes"].combine_chunks(), _SUFFIX_DTYPE)
    order, lcps = _build_suffix_array(runs, table["tails"].to_pylist())
    leads = Ragged(
        Ragged.from_bytes(table["leads"].combine_chunks()).values,
        sizes_to_offsets(runs.values["lead"]),
    )
    min_dist, max_dist = _induce_repeats(
        Ragged.from_bytes(leads.to_bytes().take(order)), lcps, min_bytes
    )
    suffixes = runs.values[order]
    spans = np.column_stack(
        (
            suffixes["doc"],
            suffixes["start"] - max_dist,
            suffixes["start"] - min_dist + min_bytes,
        )
    )
    known_spans = Ragged.from_bytes(
        table["spans"].combine_chunks(), np.int64
    ).values.reshape(-1, 3)
    return pa.table(
        list(merge_intervals(*np.vstack((spans[max_dist >= 0], known_spans)).T)),
        ["doc", "start", "end"],
    )


def _find_repeated_ranges(
    corpus: Corpus, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return byte ranges (``doc``, ``start``, ``end``) that together cover all repeats among the distinct texts."""
    candidates = find_duplicate_key_records(
        _split_texts(corpus.distinct_texts(), min_bytes),
        lambda pieces: select_suffixes(pieces, min_bytes),
        {"first": "int", "lead": "smallint", "windows": "smallint"},
        expected=4 * corpus.total_bytes // min_bytes,
    )
    candidates, metrics = materialize_measured(candidates, n=count("*"))
    num_buckets = estimate_num_buckets(
        candidates.sparkSession, metrics["n"], bucket_suffixes
    )
    hot_keys = candidates.groupBy("key").count().filter(col("count") > bucket_suffixes)
    suffix = struct(
        "key",
        "first",
        "lead",
        "windows",
        isnotnull("count").cast("int").alias("crowded"),
    )
    by_piece = (
        Dimension(hot_keys, ["key"])
        .join_to(candidates, "left")
        .withColumn("offset", expr(f"first - first % {_PIECE_BYTES}"))
        .repartition("doc", "offset")
        .groupBy("doc", "offset")
        .agg(collect_list(suffix).alias("suffixes"))
    )
    pieces = _split_texts(corpus.texts_of(candidates), min_bytes).join(
        by_piece.hint("merge"), ["doc", "offset"]
    )
    # Row order determines which copy of a segment is shuffled, so it must be deterministic across task retries.
    sorted_pieces = pieces.sortWithinPartitions("doc", "offset")
    runs = sorted_pieces.mapInArrow(
        lambda batches: _build_sorted_runs(batches, min_bytes, num_buckets),
        _RUNS_SCHEMA,
    )

    def merge_bucket(table: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(table, min_bytes)

    return runs.groupBy("bucket").applyInArrow(
        merge_bucket, "doc bigint, start bigint, end bigint"
    )


def _maximal_spans(ranges: pa.Array) -> pa.Array:
    intervals = to_integer_matrices(ranges)
    row_ids, starts, ends = merge_intervals(intervals.owners, *intervals.values.T)
    offsets = np.searchsorted(row_ids, np.arange(len(intervals) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_struct_array(start=starts, end=ends))


def _iter_remaining_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts.to_pylist(), to_integer_matrices(spans)):
        boundaries = [0, *removed_spans.ravel().tolist(), len(text)]
        yield [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def _kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_remaining_parts(texts, spans)], pa.binary()
    )


def _kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_remaining_parts(texts, spans)
    ]
    return pa.array(decoded, pa.string())


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 2**15
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Adds ``spans``, the maximal removed byte ranges, and the remaining content as ``kept_bytes`` and ``kept_text``.
    ``kept_text`` also drops any character split by a span boundary. All occurrences are removed, including the first,
    and they may overlap. A duplicate row counts as another occurrence. Texts shorter than ``min_bytes`` are unchanged,
    and nulls become empty. ``bucket_suffixes`` sets how many suffixes are merged at once and does not affect results.
    """
    if not 2 <= min_bytes < 2**15:
        raise ValueError("min_bytes must lie between 2 and 32,767.")
    corpus = Corpus(docs)
    duplicates = corpus.copies.filter(col("size") >= min_bytes).selectExpr(
        "doc", "0 AS start", "size AS end"
    )
    ranges = (
        _find_repeated_ranges(corpus, min_bytes, bucket_suffixes)
        .unionByName(duplicates)
        .repartition("doc")
    )
    by_doc = ranges.groupBy("doc").agg(
        collect_list(struct("start", "end")).alias("ranges")
    )
    with_spans = corpus.attach(
        by_doc.select(
            "doc",
            apply_chunked_udf(_maximal_spans, _SPANS_TYPE, "ranges").alias("spans"),
        )
    )
    return unpack(
        with_spans,
        spans=coalesce("spans", array().cast(_SPANS_TYPE)),
        kept_bytes=apply_chunked_udf(_kept_bytes, "binary", "text", "spans"),
        kept_text=apply_chunked_udf(_kept_text, "string", "text", "spans"),
    )
