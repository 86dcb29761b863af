"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer (``k`` consecutive tokens) is a closed syncmer if its first or last s-mer has the minimum hash (Edgar, 2021).
Selection is context-independent, so a passage yields the same anchors wherever it appears, with at least one in every
``k - s`` k-mers. A fingerprint is an array of anchors, each packing a hash and a position into one integer.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

# Scripts written without spaces, which are tokenized per character: Thai, Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3000}-\x{9FFF}"
)
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}+|\S"

# Anchor bit layout, from high to low: hash, one left/right flag bit used when comparing fingerprints, position.
_POSITION_BITS = 30
_SIDE_BIT = 2**_POSITION_BITS


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def _extract_anchor_hash(anchor: Column) -> Column:
    return shiftright(anchor, _POSITION_BITS + 1)


def _compute_anchors(token_hashes: Column, k: int, s: int) -> Column:
    """Return the closed syncmer anchors in position order. Requires at least ``k - 1`` token hashes."""
    last_offset = k - s

    def select_anchors(smer_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            return least(
                smer_hashes[start], smer_hashes[start + last_offset]
            ) <= array_min(F.slice(smer_hashes, start + 2, last_offset - 1))

        def build_anchor(start: Column) -> Column:
            return (
                shiftleft(
                    xxhash64(F.slice(token_hashes, start + 1, k)), _POSITION_BITS + 1
                )
                + start
            )

        kmer_starts = F.slice(
            sequence(lit(0), size(smer_hashes)), 1, size(smer_hashes) - last_offset
        )
        return transform(F.filter(kmer_starts, is_closed_syncmer), build_anchor)

    smer_starts = sequence(lit(1), size(token_hashes) - s + 1)
    return _let(
        transform(smer_starts, lambda start: xxhash64(F.slice(token_hashes, start, s))),
        select_anchors,
    )


def _deduplicate_by_hash(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda anchor, i: ~_extract_anchor_hash(anchor).eqNullSafe(
            _extract_anchor_hash(get(ordered, i - 1))
        ),
    )


def fingerprint(text: Column, k: int = 9, s: int = 3) -> Column:
    """Return a text's anchors sorted by hash, keeping the first occurrence of each.

    About ``2 / (k - s + 1)`` of the k-mers are selected, including those whose first or last s-mer ties for the
    minimum hash. Tokens are words, split every 24 characters. Both ends are padded so that even a single word has an
    anchor. Null or blank text produces an empty fingerprint.
    """
    if not 0 < s < k - 1:
        raise ValueError("s must lie between 1 and k - 2.")
    token_hashes = transform(
        regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), lambda token: xxhash64(token)
    )
    padding = array_repeat(lit(0).cast("bigint"), k - 1)
    anchors = _let(
        concat(padding, token_hashes, padding),
        lambda padded: _compute_anchors(padded, k, s),
    )
    distinct_anchors = _let(sort_array(anchors), _deduplicate_by_hash)
    return when(text.rlike(r"\S"), distinct_anchors).otherwise(
        array().cast("array<bigint>")
    )


def compute_anchor_shifts(left: Column, right: Column) -> Column:
    """Return the sorted position shifts (right minus left, in tokens) of the anchors shared by two fingerprints."""

    def collect_shifts(merged: Column) -> Column:
        def compute_shift(anchor: Column, i: Column) -> Column:
            previous = get(merged, i - 1)
            return when(
                _extract_anchor_hash(anchor) == _extract_anchor_hash(previous),
                anchor - previous - _SIDE_BIT,
            )

        return sort_array(array_compact(transform(merged, compute_shift)))

    return _let(
        sort_array(concat(left, transform(right, lambda anchor: anchor + _SIDE_BIT))),
        collect_shifts,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute a position-aware Jaccard similarity between 0 and 1. Two empty fingerprints have similarity 1.

    A shared anchor matches if its shift is zero or equals another anchor's shift. Moved passages therefore still
    count, while phrases that two texts happen to share at unrelated positions do not.
    """

    def compute_similarity(shifts: Column) -> Column:
        def is_aligned(shift: Column, i: Column) -> Column:
            return (
                (shift == 0)
                | (shift == get(shifts, i - 1))
                | (shift == get(shifts, i + 1))
            )

        match_count = size(F.filter(shifts, is_aligned))
        return coalesce(
            try_divide(match_count, size(left) + size(right) - match_count), lit(1.0)
        )

    return when(
        left.isNotNull() & right.isNotNull(),
        _let(compute_anchor_shifts(left, right), compute_similarity),
    )


def format_fingerprint(anchors: Column) -> Column:
    """Format a fingerprint as a string of space-separated hexadecimal anchors."""
    return array_join(transform(anchors, lambda anchor: F.hex(anchor)), " ")


def with_fingerprints(df: DataFrame, k: int = 9, s: int = 3) -> DataFrame:
    """Add an ``anchors`` column containing the :func:`fingerprint` of each row's text."""
    return df.withColumn("anchors", fingerprint(col("text"), k, s))
