"""Near-duplicate passage removal across documents, using MinHash and compact windows.

The tokens of a text are its word shingles. For a given hash function, each node of the Cartesian tree over the token
hashes defines a *compact window*: all passages that contain the node and lie within its subtree share its min-hash
(Peng, Wang and Deng, 2023). Only about ``2 / length`` windows per token are wide enough to contain a passage.

1. Build windows under several hash functions and link each to the earliest window with the same min-hash. The number
   of links is therefore bounded by the number of windows.
2. Use an interval join to find candidates: passages that lie in linked windows for enough hash functions.
3. Verify the candidates against the linked excerpts using the exact Jaccard similarity of their shingles.
4. The earliest windows may all come from texts that contain only part of a passage. Deduplicate such passages against
   each other by content hash, so that no exact duplicate is missed.
5. In a second pass, compare *open* candidates (those with words not yet removed) against all other earlier excerpts
   that share their min-hashes. Identical excerpts are deduplicated, and an excerpt is pruned only if it lacks the
   shingles needed to remove another word.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from grantwatch.llm.arrays import (
    Ragged,
    compute_interval_coverage,
    expand_segment_indices,
    to_integer_matrices,
    merge_intervals,
    sizes_to_offsets,
    rehash,
    splitmix64,
    to_struct_array,
    find_true_runs,
)
from grantwatch.llm.corpus import Corpus
from grantwatch.llm.frames import apply_chunked_udf, iter_chunks, unpack, word_count
from grantwatch.llm.sieve import Records, find_duplicate_key_records
from grantwatch.llm.texts import hash_shingles, words
from grantwatch.operators.joins import Dimension, salted_join, union_all
from grantwatch.workspace import interim_results, materialize, materialize_measured

# An odd multiplier and its inverse modulo 2^32. Ties between equal tokens are broken by position times the multiplier,
# which keeps the Cartesian tree shallow for repetitive text.
_PERMUTATION_MULTIPLIER = 0x9E3779B1
_PERMUTATION_INVERSE = pow(_PERMUTATION_MULTIPLIER, -1, 2**32)
_WHOLE_TEXT = 2**31
_CHUNK_WINDOWS = 2**16
# Shuffle bytes per token: as an array element in an excerpt, and as an exploded row.
_TOKEN_BYTES, _TOKEN_ROW_BYTES = 4, 16
_LEAST_PASS_BYTES = 2**26

_CANDIDATES_SCHEMA = (
    "excerpts array<struct<source: bigint, low: bigint, high: bigint, start: bigint, end: bigint>>,"
    " linked array<struct<start: bigint, end: bigint>>,"
    " windows array<struct<key: bigint, first: bigint, starts: bigint, source: bigint>>"
)
_OPEN_WINDOWS_TYPE = "array<struct<key: bigint, low: bigint, high: bigint>>"
_RANGES_TYPE = "array<struct<is_open: bigint, low: bigint, high: bigint>>"
_EXCERPTS_TYPE = "array<struct<is_open: boolean, low: bigint, tokens: array<int>>>"
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(("doc", "start", "end", "source"), pa.int64())
    | {"similarity": pa.float64(), "content": pa.int64()}
)
_PASSAGES_TYPE = (
    "array<struct<start: bigint, end: bigint, source_id: bigint, similarity: double>>"
)


class PassageDedupConfig(NamedTuple):
    """Settings for passage deduplication.

    A passage has at least ``min_words`` words, and is a candidate if at least ``min_agreeing`` of its min-hashes occur
    earlier in the corpus.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_agreeing: int = 4

    @property
    def length(self) -> int:
        """Minimum passage length, in shingles."""
        return self.min_words - self.shingle_words + 1

    @property
    def share(self) -> float:
        """Fraction of shingles that two equal-length passages must share to meet the similarity threshold."""
        return 2 * self.similarity / (1 + self.similarity) - 1e-9


def build_compact_windows(hashes: Ragged, min_length: int) -> np.ndarray:
    """Return ``left``, ``centre`` and ``right`` for each Cartesian tree node spanning at least ``min_length`` values.

    The trees for all rows are built together, top-down, one level at a time. ``right`` is exclusive.
    """
    tiebreakers = np.arange(len(hashes.values), dtype=np.uint32) * np.uint32(
        _PERMUTATION_MULTIPLIER
    )
    keys = np.append((hashes.values >> 32 << 32) | tiebreakers, np.uint64(0))
    bounds = np.column_stack((hashes.offsets[:-1], hashes.offsets[1:]))
    levels = [np.zeros((0, 3), np.int64)]
    while len(bounds := bounds[bounds[:, 1] - bounds[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        (left, right), centre = bounds.T, (
            min_keys.astype(np.uint32) * np.uint32(_PERMUTATION_INVERSE)
        ).astype(np.int64)
        levels.append(np.column_stack((left, centre, right)))
        bounds = np.column_stack((left, centre, centre + 1, right)).reshape(-1, 2)
    return np.concatenate(levels).T


def _build_window_records(texts: pa.RecordBatch, config: PassageDedupConfig) -> Records:
    """Build one record per compact window, keyed by min-hash.

    The window's minimum-length passages begin at ``starts`` consecutive positions, counting from ``first``.
    """
    tokens = hash_shingles(words(texts["text"]).hashes(), config.shingle_words)
    windows_by_seed = []
    for seed in range(config.hashes):
        hashes = rehash(tokens.values, seed)
        left, centre, right = build_compact_windows(
            Ragged(hashes, tokens.offsets), config.length
        )
        first = np.maximum(left, centre - config.length + 1)
        last = np.minimum(centre, right - config.length)
        windows_by_seed.append((hashes[centre].view(np.int64), first, last - first + 1))
    keys, firsts, start_counts = map(np.concatenate, zip(*windows_by_seed))
    row_ids = tokens.owners[firsts]
    doc_ids = texts["doc"].to_numpy()[row_ids]
    return {
        "key": keys,
        "doc": doc_ids,
        "first": firsts - tokens.offsets[row_ids],
        "starts": start_counts,
    }


def _find_shared_windows(corpus: Corpus, config: PassageDedupConfig) -> DataFrame:
    """Return the windows whose min-hash occurs more than once."""
    estimated_count = config.hashes * corpus.total_bytes // (3 * config.length)
    fields = {"first": "int", "starts": "smallint"}
    return materialize(
        find_duplicate_key_records(
            corpus.distinct_texts(),
            lambda rows: _build_window_records(rows, config),
            fields,
            estimated_count,
        )
    )


def _link_to_earliest_windows(
    shared_windows: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Link each later window to the earliest with the same min-hash, and collect the links per ``doc`` as ``windows``."""
    window = struct("doc", "first", "starts")
    earliest = shared_windows.groupBy("key").agg(F.min(window).alias("earliest"))
    links = salted_join(shared_windows, earliest, ["key"], spread_by=["doc"]).where(
        window != col("earliest")
    )
    link = expr(
        "struct(first, starts, earliest.doc AS source, earliest.first AS at, earliest.starts AS span, key)"
    )
    by_doc = links.select("doc", link.alias("link")).repartition("doc").groupBy("doc")
    return by_doc.agg(collect_list("link").alias("windows")).where(
        size("windows") >= config.min_agreeing
    )


def _to_list_array(row_ids: np.ndarray, rows: int, **fields: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(np.bincount(row_ids, minlength=rows)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_struct_array(**fields))


def _merge_links(links: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group each (text, source) pair's links by overlap in the text, then merge those that also overlap in the source.

    Input and output links both consist of a text, a source, a range in the text and a range in the source.
    """
    pairs, pair_ids = np.unique(links[:, :2], axis=0, return_inverse=True)
    span_pair_ids, lows, highs = merge_intervals(pair_ids, links[:, 2], links[:, 3])
    span_ids = (
        np.searchsorted(
            (span_pair_ids << 32) + lows, (pair_ids << 32) + links[:, 2], "right"
        )
        - 1
    )
    excerpt_span_ids, starts, ends = merge_intervals(span_ids, links[:, 4], links[:, 5])
    excerpt_ids = (
        np.searchsorted(
            (excerpt_span_ids << 32) + starts, (span_ids << 32) + links[:, 4], "right"
        )
        - 1
    )
    lows, highs = highs[excerpt_span_ids], lows[excerpt_span_ids]
    np.minimum.at(lows, excerpt_ids, links[:, 2])
    np.maximum.at(highs, excerpt_ids, links[:, 3])
    return *pairs[span_pair_ids[excerpt_span_ids]].T, lows, highs, starts, ends


def _join_intervals(windows: pa.Array, config: PassageDedupConfig) -> pa.Array:
    """Find each text's candidate passages with an interval join over its linked windows.

    Returns the ``excerpts`` to compare against, the passage starts that are ``linked`` under every hash function, and
    the ``windows`` that contain a candidate. An excerpt pairs the text's tokens from ``low`` to ``high`` with those of
    a ``source`` from ``start`` to ``end``.

    Windows from one hash function never overlap in their start positions, so the coverage at a position is the number
    of matching min-hashes.
    """
    window_matrices = to_integer_matrices(windows)
    firsts, start_counts, sources, source_firsts, source_start_counts, keys = (
        window_matrices.values.T
    )
    row_ids = window_matrices.owners
    offsets = sizes_to_offsets(
        window_matrices.reduce(np.maximum, firsts + start_counts) + 1
    )
    flat_starts = offsets[row_ids] + firsts
    coverage = compute_interval_coverage(
        flat_starts, flat_starts + start_counts, offsets[-1]
    )
    candidate_cumsum = sizes_to_offsets(coverage >= config.min_agreeing)
    has_candidate = (
        candidate_cumsum[flat_starts + start_counts] > candidate_cumsum[flat_starts]
    )
    ends = firsts + start_counts + config.length - 1
    source_ends = source_firsts + source_start_counts + config.length - 1
    links = np.column_stack(
        (row_ids, sources, firsts, ends, source_firsts, source_ends)
    )[has_candidate]
    output_row_ids, *fields = _merge_links(links)
    excerpts = _to_list_array(
        output_row_ids,
        len(window_matrices),
        **dict(zip(("source", "low", "high", "start", "end"), fields)),
    )
    low, high = find_true_runs(coverage == config.hashes)
    output_row_ids = np.searchsorted(offsets, low, "right") - 1
    linked = _to_list_array(
        output_row_ids,
        len(window_matrices),
        start=low - offsets[output_row_ids],
        end=high - offsets[output_row_ids],
    )
    window_fields = {
        "key": keys[has_candidate],
        "first": firsts[has_candidate],
        "starts": start_counts[has_candidate],
        "source": sources[has_candidate],
    }
    return to_struct_array(
        excerpts=excerpts,
        linked=linked,
        windows=_to_list_array(
            row_ids[has_candidate], len(window_matrices), **window_fields
        ),
    )


def _find_dense_ranges(
    starts: np.ndarray, ends: np.ndarray, config: PassageDedupConfig
) -> list[tuple[int, int]]:
    """Return a small set of ranges covering every span that meets the length and overlap thresholds.

    The ranges are indices into the runs of shared tokens given by ``starts`` and ``ends``.
    """
    min_overlap = config.share
    shared_cumsum = sizes_to_offsets(ends - starts)
    suffix_max = np.maximum.accumulate((shared_cumsum[1:] - min_overlap * ends)[::-1])[
        ::-1
    ]
    highs = np.searchsorted(
        -suffix_max, min_overlap * starts - shared_cumsum[:-1], "right"
    )
    ranges = []
    for low in np.flatnonzero(ends[highs - 1] - starts >= config.length).tolist():
        if not ranges or highs[low] > ranges[-1][1]:
            if len(ranges) > 1 and ranges[-2][1] > low:
                ranges.pop()
            ranges.append((low, int(highs[low])))
    return ranges


def find_similar_passages(
    doc_tokens: np.ndarray, source_tokens: np.ndarray, config: PassageDedupConfig
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, end, similarity)`` for ranges of ``doc_tokens`` that nearly match part of ``source_tokens``.

    Jaccard similarity is computed against the aligned source range of the same length. Each range begins and ends with
    a shared token. It is split at its widest gap if that gap could fit a whole passage, or if the shared tokens turn
    out to be scattered across the source.
    """
    unique_tokens, source_positions = np.unique(source_tokens, return_index=True)
    indices = np.minimum(
        np.searchsorted(unique_tokens, doc_tokens), len(unique_tokens) - 1
    )
    matched = unique_tokens[indices] == doc_tokens
    starts, ends = find_true_runs(matched)
    pending = _find_dense_ranges(starts, ends, config)
    while pending:
        low, high = pending.pop()
        start, end = int(starts[low]), int(ends[high - 1])
        hits = np.flatnonzero(matched[start:end])
        if end - start < config.length or len(hits) < config.similarity * config.length:
            continue
        shifts = np.sort(source_positions[indices[start + hits]] - hits)
        source_start = max(
            min(int(shifts[len(hits) // 2]), len(source_tokens) - (end - start)), 0
        )
        doc_set = set(doc_tokens[start:end].tolist())
        source_set = set(
            source_tokens[source_start : source_start + end - start].tolist()
        )
        similarity = len(doc_set & source_set) / len(doc_set | source_set)
        gaps = starts[low + 1 : high] - ends[low : high - 1]
        if similarity >= config.similarity and gaps.max(initial=0) < config.length:
            yield start, end, similarity
        elif len(gaps):
            widest = np.flatnonzero(gaps == gaps.max())
            split_index = low + 1 + int(widest[len(widest) // 2])
            pending += [(low, split_index), (split_index, high)]


def _hash_passages(tokens: np.ndarray, length: int) -> np.ndarray:
    """Compute a rolling hash over every ``length`` consecutive shingles."""
    prefix_sums = np.cumsum(splitmix64(np.concatenate(([0], tokens)).astype(np.uint64)))
    return (prefix_sums[length:] - prefix_sums[:-length]).view(np.int64)


def _verify_passages(
    doc_tokens: np.ndarray,
    content_hashes: np.ndarray,
    source_tokens: np.ndarray,
    config: PassageDedupConfig,
) -> tuple[list, np.ndarray]:
    """Return the passages similar to the source, and a mask of starts whose minimum-length passage matches exactly."""
    if np.array_equal(doc_tokens, source_tokens):
        return [(0, len(doc_tokens), 1.0)], np.ones(len(content_hashes), bool)
    passages = list(find_similar_passages(doc_tokens, source_tokens, config))
    is_exact_match = np.isin(
        content_hashes, _hash_passages(source_tokens, config.length), kind="sort"
    )
    uncovered = is_exact_match.copy()
    for start, end, _ in passages:
        uncovered[start : end - config.length + 1] = False
    return (
        passages
        + [
            (start, end + config.length - 1, 1.0)
            for start, end in zip(*find_true_runs(uncovered))
        ],
        is_exact_match,
    )


def _find_matches(
    texts: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield verified passages with their source, and unresolved passages with their ``content`` hash.

    A passage is unresolved if it is linked under every hash function but has no exact match in any excerpt.
    """
    verified, unresolved = [], []
    columns = (
        texts["doc"].to_pylist(),
        Ragged.from_bytes(texts["text"], np.uint32),
        to_integer_matrices(texts["linked"]),
    )
    for doc, doc_tokens, linked, excerpts in zip(
        *columns, texts["excerpts"].to_pylist()
    ):
        content_hashes = _hash_passages(doc_tokens, config.length)
        is_unresolved = compute_interval_coverage(*linked.T, len(content_hashes)) > 0
        for source, low, high, tokens in (
            excerpt.values() for excerpt in excerpts or ()
        ):
            starts = slice(low, high - config.length + 1)
            passages, is_exact_match = _verify_passages(
                doc_tokens[low:high],
                content_hashes[starts],
                np.frombuffer(tokens, np.uint32),
                config,
            )
            is_unresolved[starts] &= ~is_exact_match
            end_offset = low + config.shingle_words - 1
            verified += [
                (doc, low + start, end_offset + end, source, similarity, None)
                for start, end, similarity in passages
            ]
        if len(starts := np.flatnonzero(is_unresolved)):
            hashes, start, end = merge_intervals(
                content_hashes[starts], starts, starts + config.min_words
            )
            unresolved.append((np.full(len(start), doc), start, end, hashes))
    if verified:
        yield pa.record_batch(list(zip(*verified)), _MATCHES_SCHEMA)
    if unresolved:
        *span_columns, hashes = map(np.concatenate, zip(*unresolved))
        yield pa.record_batch(
            [*span_columns, pa.nulls(len(hashes)), pa.nulls(len(hashes)), hashes],
            _MATCHES_SCHEMA,
        )


def _compare_candidates(
    corpus: Corpus, candidates: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Join each candidate text to its source excerpts and verify it. Both are shuffled as 32-bit shingle hashes."""

    def pack_shingles(texts: pa.Array) -> pa.Array:
        tokens = hash_shingles(words(texts).hashes(), config.shingle_words)
        return Ragged(tokens.values.astype(np.uint32), tokens.offsets).to_bytes()

    def verify_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_chunks(batches):
            yield from _find_matches(texts, config)

    excerpt_ranges = candidates.selectExpr("doc", "inline(excerpts)").where(
        "source <> doc"
    )
    # The role is a bitmask: 1 = candidate, 2 = source, 3 = both.
    roles = candidates.selectExpr("doc", "1 AS role").union(
        excerpt_ranges.selectExpr("source", "2")
    )
    role_lookup = Dimension(
        roles.groupBy("doc").agg(bit_or("role").alias("role")), ["doc"]
    )
    texts = role_lookup.join_to(corpus.distinct_texts())
    tokens = materialize(
        texts.withColumn("text", apply_chunked_udf(pack_shingles, "binary", "text"))
    )
    doc_tokens, source_tokens = (
        tokens.where(f"role <> {role}").drop("role") for role in (2, 1)
    )
    excerpt = expr(
        "struct(source, low, high, substring(text, 4 * start + 1, 4 * (end - start)) AS tokens)"
    )
    with_source_tokens = salted_join(
        excerpt_ranges,
        source_tokens.withColumnRenamed("doc", "source"),
        ["source"],
        spread_by=["doc"],
    )
    excerpts = (
        with_source_tokens.select("doc", excerpt.alias("excerpt"))
        .repartition("doc")
        .groupBy("doc")
    )
    return (
        candidates.select("doc", "linked")
        .join(doc_tokens.hint("merge"), "doc")
        .join(
            excerpts.agg(collect_list("excerpt").alias("excerpts")).hint("merge"),
            "doc",
            "left",
        )
        .mapInArrow(verify_passages, from_arrow_schema(_MATCHES_SCHEMA))
    )


def _resolve_by_content_hash(unsettled: DataFrame) -> DataFrame:
    """Return passages whose ``content`` hash occurs in an earlier text, merging overlaps that have the same source."""
    sources = unsettled.groupBy("content").agg(
        F.min("doc").alias("source"), F.max("doc").alias("last")
    )
    duplicates = salted_join(
        unsettled, sources.where("source < last"), ["content"], spread_by=["doc"]
    )
    window_spec = Window.partitionBy("doc", "source").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.where("source < doc")
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("passage", count_if("opens").over(window_spec))
        .groupBy("doc", "source", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            lit(1.0).alias("similarity"),
        )
        .drop("passage")
    )


def _find_open_windows(
    doc_ids: pa.Array, windows: pa.Array, removed: pa.Array, config: PassageDedupConfig
) -> pa.Array:
    """For each text, return the ``key`` and token range of the windows containing a candidate not yet fully removed."""
    window_matrices = to_integer_matrices(windows)
    removed_ranges = to_integer_matrices(removed)
    (keys, firsts, start_counts, sources), row_ids = (
        window_matrices.values.T,
        window_matrices.owners,
    )
    max_ends = (
        window_matrices.reduce(np.maximum, firsts + start_counts) + config.min_words
    )
    offsets = sizes_to_offsets(
        np.maximum(
            max_ends, removed_ranges.reduce(np.maximum, removed_ranges.values[:, 1])
        )
    )
    remaining_cumsum = sizes_to_offsets(
        compute_interval_coverage(
            *(removed_ranges.values.T + offsets[removed_ranges.owners]), offsets[-1]
        )
        == 0
    )
    has_remaining_words = (
        remaining_cumsum[config.min_words :] > remaining_cumsum[: -config.min_words]
    )
    flat_starts = offsets[row_ids] + firsts
    has_earlier_source = sources < doc_ids.to_numpy()[row_ids]
    coverage = compute_interval_coverage(
        flat_starts[has_earlier_source],
        (flat_starts + start_counts)[has_earlier_source],
        len(has_remaining_words),
    )
    open_cumsum = sizes_to_offsets(
        has_remaining_words & (coverage >= config.min_agreeing)
    )
    is_open = has_earlier_source & (
        open_cumsum[flat_starts + start_counts] > open_cumsum[flat_starts]
    )
    highs = firsts + start_counts + config.length - 1
    return _to_list_array(
        row_ids[is_open],
        len(window_matrices),
        key=keys[is_open],
        low=firsts[is_open],
        high=highs[is_open],
    )


def _unite_ranges(ranges: pa.Array) -> pa.Array:
    """Merge overlapping ranges within each text, separately for each value of ``is_open``."""
    range_matrices = to_integer_matrices(ranges)
    groups, lows, highs = merge_intervals(
        2 * range_matrices.owners + range_matrices.values[:, 0],
        *range_matrices.values[:, 1:].T,
    )
    return _to_list_array(
        groups // 2, len(range_matrices), is_open=groups % 2, low=lows, high=highs
    )


def _extract_excerpts(
    texts: pa.Array, ranges: pa.Array, config: PassageDedupConfig
) -> pa.Array:
    """Extract the tokens in each text's ranges."""
    tokens = hash_shingles(words(texts).hashes(), config.shingle_words)
    range_matrices = to_integer_matrices(ranges)
    (is_open, lows, highs), row_ids = range_matrices.values.T, range_matrices.owners
    excerpt_ids, positions = expand_segment_indices(highs - lows)
    excerpt_tokens = tokens.values[
        (tokens.offsets[row_ids] + lows)[excerpt_ids] + positions
    ].astype(np.int32)
    token_lists = Ragged(excerpt_tokens, sizes_to_offsets(highs - lows)).to_lists()
    return _to_list_array(
        row_ids, len(range_matrices), is_open=is_open == 1, low=lows, tokens=token_lists
    )


def _find_second_pass_ranges(
    shared_windows: DataFrame, candidates: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return each text's ``ranges`` for the second pass: open windows and all windows sharing a min-hash with one."""

    def find_open_windows(
        windows: pa.Array, doc_ids: pa.Array, removed: pa.Array
    ) -> pa.Array:
        return _find_open_windows(doc_ids, windows, removed, config)

    windows = apply_chunked_udf(
        find_open_windows,
        _OPEN_WINDOWS_TYPE,
        "windows",
        "doc",
        "removed",
        chunk_bytes=_CHUNK_WINDOWS,
    )
    open_windows = materialize(candidates.select("doc", inline(windows)))
    matching_windows = Dimension(
        open_windows.select("key").distinct(), ["key"]
    ).join_to(shared_windows, "left_semi")
    ranges = union_all(
        open_windows.selectExpr("doc", "1 AS is_open", "low", "high"),
        matching_windows.selectExpr(
            "doc",
            "0 AS is_open",
            "first AS low",
            f"first + starts + {config.length - 1} AS high",
        ),
    )
    by_doc = (
        ranges.repartition("doc")
        .groupBy("doc")
        .agg(expr("collect_list(struct(is_open, low, high)) AS ranges"))
    )
    return by_doc.withColumn(
        "ranges",
        apply_chunked_udf(
            _unite_ranges, _RANGES_TYPE, "ranges", chunk_bytes=_CHUNK_WINDOWS
        ),
    )


def _extract_second_pass_excerpts(
    corpus: Corpus, ranges: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return one row per range, with its ``tokens``, start offset ``low`` and ``is_open`` flag."""

    def extract_excerpts(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return _extract_excerpts(texts, ranges, config)

    texts = Dimension(ranges, ["doc"]).join_to(corpus.distinct_texts())
    return materialize(
        texts.select(
            "doc",
            inline(
                apply_chunked_udf(extract_excerpts, _EXCERPTS_TYPE, "text", "ranges")
            ),
        )
    )


def _remaining_words_mask(
    removed: np.ndarray, low: int, tokens: int, config: PassageDedupConfig
) -> np.ndarray:
    """Return a mask of the words not yet removed, over the span of ``tokens`` shingles starting at ``low``."""
    n_words = tokens + config.shingle_words - 1
    return (
        compute_interval_coverage(*np.clip(removed - low, 0, n_words).T, n_words) == 0
    )


def _find_candidate_ranges(
    is_shared: np.ndarray, config: PassageDedupConfig
) -> list[tuple[int, int]]:
    """Return token ranges covering every possible similar passage, given that only ``is_shared`` tokens can match."""
    starts, ends = find_true_runs(is_shared)
    return [
        (starts[low], ends[high - 1])
        for low, high in _find_dense_ranges(starts, ends, config)
    ]


def _count_skippable_tokens(
    positions: np.ndarray, remaining: np.ndarray, config: PassageDedupConfig
) -> int:
    """Count the leading ``positions`` a source can share without any match being able to cover a ``remaining`` word."""
    shingle_overlap = config.shingle_words - 1

    def covers_remaining_word(last_index: int) -> bool:
        is_shared = np.zeros(len(remaining), bool)
        is_shared[positions[: last_index + 1]] = True
        return any(
            remaining[start : end + shingle_overlap].any()
            for start, end in _find_candidate_ranges(is_shared, config)
        )

    return bisect_left(
        range(len(positions)),
        True,
        ceil(config.share * config.length) - 1,
        key=covers_remaining_word,
    )


def select_filter_tokens(
    holders: np.ndarray, remaining: np.ndarray, config: PassageDedupConfig
) -> np.ndarray:
    """Return a mask of filter tokens: a source must contain at least one for a match to cover a ``remaining`` word.

    ``holders`` is the number of excerpts containing each token, or zero if none is from an earlier document.

    As in prefix filtering, the most frequent tokens can be skipped while they are too sparse around the remaining
    words to form a match. Alternatively, the tokens just before or just after those words can be used: a match begins
    and ends with shared tokens and has no wide gap, so each of its words has a shared token nearby on both sides. Any
    of these sets is a valid filter, so the one with the lowest total frequency is chosen.
    """

    def pick_most_selective(*choices: np.ndarray) -> np.ndarray:
        return min(choices, key=lambda positions: holders[positions].sum())

    filter_mask = np.zeros(len(holders), bool)
    candidate_ranges = np.array(
        _find_candidate_ranges(holders > 0, config), np.int64
    ).reshape(-1, 2)
    shingle_overlap = config.shingle_words - 1
    for low, high in zip(
        *find_true_runs(
            compute_interval_coverage(*candidate_ranges.T, len(holders)) > 0
        )
    ):
        shared_positions, neighbours = low + np.flatnonzero(holders[low:high]), []
        for start, end in low + np.column_stack(
            find_true_runs(remaining[low : high + shingle_overlap])
        ):
            before, after = (start - config.min_words, end), (
                start - shingle_overlap,
                end + config.length,
            )
            neighbours.append(
                pick_most_selective(
                    *(
                        shared_positions[
                            slice(*np.searchsorted(shared_positions, bounds))
                        ]
                        for bounds in (before, after)
                    )
                )
            )
        if neighbours:
            by_frequency = shared_positions[
                np.argsort(-holders[shared_positions], kind="stable")
            ]
            rare_positions = by_frequency[
                _count_skippable_tokens(
                    by_frequency - low, remaining[low : high + shingle_overlap], config
                ) :
            ]
            filter_mask[
                pick_most_selective(np.concatenate(neighbours), rare_positions)
            ] = True
    return filter_mask


def _iter_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        key_columns = (batch[name].to_pylist() for name in ("doc", "low", "source"))
        token_columns = (Ragged.from_lists(batch[name]) for name in ("tokens", "other"))
        yield from zip(
            *key_columns, *token_columns, to_integer_matrices(batch["removed"])
        )


def _find_second_pass_matches(
    pairs: Iterable[tuple], config: PassageDedupConfig
) -> Iterator[tuple]:
    """Yield the matches in one open range that each remove another word. ``pairs`` must be sorted by source."""
    remaining = None
    for doc, low, source, doc_tokens, source_tokens, removed in pairs:
        if remaining is None:
            remaining = _remaining_words_mask(removed, low, len(doc_tokens), config)
            token_list = doc_tokens.tolist()
        if (
            sum(map(set(source_tokens.tolist()).__contains__, token_list))
            < config.share * config.length
        ):
            continue
        for start, end, similarity in find_similar_passages(
            doc_tokens, source_tokens, config
        ):
            end += config.shingle_words - 1
            if remaining[start:end].any():
                remaining[start:end] = False
                yield doc, low + start, low + end, source, similarity, None
        if not remaining.any():
            return


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Deduplicate excerpts by their tokens.

    Returns the tokens as ``other``, the document (``source``) and token offset (``at``) of their first occurrence, and
    the ``last`` document that contains them.
    """
    by_tokens = excerpts.groupBy(col("tokens").alias("other"))
    distinct = by_tokens.agg(
        expr("min(struct(doc AS source, low AS at)) AS first"),
        F.max("doc").alias("last"),
    )
    return distinct.select("first.*", "last", "other")


def _split_by_shuffle_size(
    rows: DataFrame, key: str, shuffle_bytes: int, corpus: Corpus
) -> list[DataFrame]:
    """Split ``rows`` into hash buckets by ``key`` to limit the size of each shuffle.

    The target limit per bucket is a quarter of the corpus size or ``_LEAST_PASS_BYTES``, whichever is larger.
    """
    n_buckets = shuffle_bytes // max(corpus.total_bytes // 4, _LEAST_PASS_BYTES) + 1
    return [
        rows.where(pmod(xxhash64(key), n_buckets) == bucket)
        for bucket in range(n_buckets)
    ]


def _compare_second_pass(
    corpus: Corpus,
    open_excerpts: DataFrame,
    sources: DataFrame,
    removed: DataFrame,
    config: PassageDedupConfig,
) -> DataFrame:
    """Verify each open range against every earlier source containing a token from :func:`select_filter_tokens`."""

    def extract_filter_tokens(
        tokens: pa.Array,
        lows: pa.Array,
        token_counts: pa.Array,
        removed_ranges: pa.Array,
    ) -> pa.Array:
        filter_tokens = []
        matrices = (
            to_integer_matrices(token_counts),
            to_integer_matrices(removed_ranges),
        )
        for doc_tokens, low, counts, ranges in zip(
            Ragged.from_lists(tokens), lows.to_pylist(), *matrices
        ):
            frequencies = np.bincount(*counts.T, len(doc_tokens))
            filter_tokens.append(
                np.unique(
                    doc_tokens[
                        select_filter_tokens(
                            frequencies,
                            _remaining_words_mask(ranges, low, len(doc_tokens), config),
                            config,
                        )
                    ]
                )
            )
        return pa.array(filter_tokens, pa.list_(pa.int32()))

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs in groupby(_iter_pairs(batches), lambda pair: pair[:2]):
            if verified := list(_find_second_pass_matches(pairs, config)):
                yield pa.record_batch(list(zip(*verified)), _MATCHES_SCHEMA)

    def count_excerpts_per_token(postings: DataFrame) -> DataFrame:
        aggregations = map(
            expr, ("count(*) holders", "min(source) earliest", "max(last) last")
        )
        return materialize(
            postings.groupBy("token")
            .agg(*aggregations)
            .where("earliest < last")
            .drop("last")
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialize(
            salted_join(
                pairs, sources.drop("last"), ["source", "at"], spread_by=["doc"]
            )
            .join(ranges.drop("telling").hint("merge"), ["doc", "low"])
            .repartition("doc", "low")
            .sortWithinPartitions("doc", "low", "source", "at")
            .mapInArrow(verify_partition, from_arrow_schema(_MATCHES_SCHEMA))
            .drop("content")
        )

    inverted_index = sources.selectExpr(
        "source",
        "at",
        "last",
        "size(other) AS size",
        "explode(array_distinct(other)) AS token",
    )
    index_bytes = _TOKEN_ROW_BYTES * (sources.agg(F.sum(size("other"))).first()[0] or 0)
    counts = union_all(
        *map(
            count_excerpts_per_token,
            _split_by_shuffle_size(inverted_index, "token", index_bytes, corpus),
        )
    )

    token_positions = open_excerpts.selectExpr(
        "doc", "low", "posexplode(tokens) AS (place, token)"
    )
    shared_tokens = salted_join(
        token_positions, counts, ["token"], spread_by=["doc"]
    ).where("earliest < doc")
    ranges = materialize(
        shared_tokens.groupBy("doc", "low")
        .agg(collect_list(struct("place", "holders")).alias("seen"))
        .where(size("seen") >= config.share * config.length)
        .join(open_excerpts.hint("merge"), ["doc", "low"])
        .join(removed.hint("merge"), "doc", "left")
        .withColumn(
            "telling",
            apply_chunked_udf(
                extract_filter_tokens, "array<int>", "tokens", "low", "seen", "removed"
            ),
        )
        .drop("seen")
    ).where(size("telling") > 0)

    probes = ranges.selectExpr("doc", "low", "explode(telling) AS token")
    candidate_pairs = (
        Dimension(probes, ["token"])
        .join_to(inverted_index)
        .where("source < doc")
        .select("doc", "low", "source", "at", "size")
    )
    candidate_pairs, metrics = materialize_measured(
        candidate_pairs.distinct(), tokens=F.sum("size")
    )
    pair_bytes = _TOKEN_BYTES * (metrics["tokens"] or 0)
    return union_all(
        *map(
            verify_pairs,
            _split_by_shuffle_size(
                candidate_pairs.drop("size"), "doc", pair_bytes, corpus
            ),
        )
    )


def _find_repeated_passages(corpus: Corpus, config: PassageDedupConfig) -> DataFrame:
    """Return the ``doc``, word range, ``source`` and ``similarity`` of each duplicate passage."""

    def join_intervals(windows: pa.Array) -> pa.Array:
        return _join_intervals(windows, config)

    joined = apply_chunked_udf(
        join_intervals, _CANDIDATES_SCHEMA, "windows", chunk_bytes=_CHUNK_WINDOWS
    ).alias("joined")
    spark = corpus.copies.sparkSession
    with interim_results(spark) as retain:
        shared_windows = _find_shared_windows(corpus, config)
        linked = materialize(
            _link_to_earliest_windows(shared_windows, config)
            .select("doc", joined)
            .select("doc", "joined.*")
        )
        candidates = linked.where(size("excerpts") > 0)
        with interim_results(spark) as retain_matches:
            matches = retain_matches(_compare_candidates(corpus, candidates, config))
        hash_matches = _resolve_by_content_hash(
            matches.where("content IS NOT NULL").select(
                "doc", "start", "end", "content"
            )
        )
        first_pass_matches = retain(
            union_all(matches.where("content IS NULL").drop("content"), hash_matches)
        )
        removed = first_pass_matches.groupBy("doc").agg(
            collect_set(struct("start", "end")).alias("removed")
        )
        checked_candidates = candidates.select("doc", "windows").join(
            removed.hint("merge"), "doc", "left"
        )
        ranges = retain(
            _find_second_pass_ranges(shared_windows, checked_candidates, config)
        )
    with interim_results(spark) as retain:
        with interim_results(spark) as retain_excerpts:
            excerpts = _extract_second_pass_excerpts(corpus, ranges, config)
            open_excerpts = retain_excerpts(excerpts.where("is_open").drop("is_open"))
            sources = retain_excerpts(
                _deduplicate_excerpts(excerpts.where("NOT is_open"))
            )
        second_pass_matches = retain(
            _compare_second_pass(corpus, open_excerpts, sources, removed, config)
        )
    duplicate_docs = corpus.copies.where("doc <> first")
    return union_all(
        first_pass_matches,
        second_pass_matches,
        duplicate_docs.selectExpr(
            "doc",
            "0L AS start",
            f"{_WHOLE_TEXT} AS end",
            "first AS source",
            "1D AS similarity",
        ),
    )


def _cut_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove the passages and their trailing whitespace, returning each text's word counts and remaining bytes."""
    tokens = words(texts)
    ranges = to_integer_matrices(passages)
    text_bytes = tokens.texts
    word_counts = np.diff(tokens.offsets)
    row_ids, starts, ends = merge_intervals(
        ranges.owners, ranges.values[:, 0], ranges.values[:, 1]
    )
    ends = np.minimum(ends, word_counts[row_ids])
    row_ids, starts, ends = (
        column[starts < ends] for column in (row_ids, starts, ends)
    )
    word_starts = np.append(tokens.starts, len(text_bytes.values))
    byte_starts = word_starts[tokens.offsets[row_ids] + starts]
    byte_ends = np.minimum(
        word_starts[tokens.offsets[row_ids] + ends], text_bytes.offsets[row_ids + 1]
    )
    keep_mask = (
        compute_interval_coverage(byte_starts, byte_ends, len(text_bytes.values)) == 0
    )
    return to_struct_array(
        n_words=word_counts,
        n_removed_words=np.bincount(row_ids, ends - starts, len(text_bytes)).astype(
            np.int64
        ),
        kept=Ragged(
            text_bytes.values[keep_mask], sizes_to_offsets(text_bytes.sums(keep_mask))
        ).to_bytes(),
    )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages that are exact or near duplicates of a passage in a document with a lower ``doc_id``.

    Adds ``passages`` (zero-based word ranges, each with its ``source_id`` and similarity), ``n_words``,
    ``n_removed_words``, ``kept_text`` and ``shares_passage``, which is also true for the source documents.

    First occurrences and repeats within a single document are kept. Duplicate rows count as the same document and are
    not deduplicated against each other. Texts shorter than ``min_words`` are unchanged, and null texts become empty.
    See :class:`Corpus` for how null and duplicate ids are handled.
    """
    if not 0 < config.length < 2**15:
        raise ValueError("A passage must have between 1 and 32,767 shingles.")
    corpus = Corpus(docs)
    passage = struct("start", "end", col("source").alias("source_id"), "similarity")
    doc_and_source_rows = stack(lit(2), "doc", passage, "source", lit(None)).alias(
        "doc", "passage"
    )
    by_doc = (
        _find_repeated_passages(corpus, config)
        .select(doc_and_source_rows)
        .groupBy("doc")
    )
    with_matches = corpus.attach(by_doc.agg(collect_set("passage").alias("found")))
    # An exact duplicate of an earlier document has one passage, whose end is a sentinel until its words are counted.
    is_duplicate_doc = get("found", 0)["end"] == _WHOLE_TEXT
    with_word_count = with_matches.withColumn(
        "copied", when(is_duplicate_doc, word_count())
    )
    resolved_passages = transform(
        "found", lambda span: span.withField("end", coalesce("copied", span["end"]))
    )
    valid_passages = F.filter(
        resolved_passages, lambda span: span["end"] - span["start"] >= config.min_words
    )
    with_passages = with_word_count.withColumn(
        "passages", coalesce(sort_array(valid_passages), array().cast(_PASSAGES_TYPE))
    )
    stripped = apply_chunked_udf(
        _cut_passages,
        "n_words bigint, n_removed_words bigint, kept binary",
        "text",
        "passages",
    )
    return unpack(
        with_passages.withColumn("cut", stripped),
        passages=col("passages"),
        shares_passage=isnotnull("found") & (col("cut.n_words") >= config.min_words),
        n_words=col("cut.n_words"),
        n_removed_words=col("cut.n_removed_words"),
        kept_text=col("cut.kept").cast("string"),
    )
