"""Language-independent text statistics: character, word, line and repetition counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from grantwatch.llm.arrays import (
    Ragged,
    compute_interval_coverage,
    expand_segment_indices,
    rehash,
    to_struct_array,
    count_hashes_per_row,
)
from grantwatch.llm.frames import apply_chunked_udf, sanitize_text
from grantwatch.llm.texts import Tokens, is_between, is_one_of, hash_shingles, words

# Name and description of each count. Words are delimited by ASCII whitespace.
COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "ASCII capitals",
    "n_digits": "ASCII digits",
    "n_exclamations": "exclamation marks",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
    "n_short_words": "words of up to three bytes that have a letter",
    "n_letterless_words": "words made of ASCII digits and punctuation only",
    "n_noisy_words": "words that end in two ASCII punctuation marks or symbols",
}


def _repeated_words_mask(hashes: Ragged) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    trigrams = hash_shingles(hashes, 3)
    row_ids, positions = expand_segment_indices(trigrams.sizes)
    order = np.argsort(rehash(trigrams.values, row_ids))
    sorted_trigrams = trigrams.values[order]
    matches = np.flatnonzero(sorted_trigrams[1:] == sorted_trigrams[:-1])
    matches = matches[row_ids[order[matches]] == row_ids[order[matches + 1]]]
    repeated = order[np.concatenate((matches, matches + 1))]
    starts = hashes.offsets[row_ids[repeated]] + positions[repeated]
    return compute_interval_coverage(starts, starts + 3, len(hashes.values)) > 0


def _count_lines(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines = Tokens(tokens.texts, tokens.texts.values != ord("\n"))
    hashes = lines.hashes()
    has_word = lines.contain(tokens.inside)
    distinct = np.unique(
        np.column_stack((hashes.owners, hashes.values.view(np.int64)))[has_word], axis=0
    )
    return hashes.sums(has_word), np.bincount(distinct[:, 0], minlength=len(hashes))


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all :data:`COUNTS` for each text. Words and lines are compared by their 64-bit hashes."""
    tokens = words(texts)
    rows = tokens.texts
    data = tokens.texts.values
    hashes = tokens.hashes()
    is_upper = is_between(data, "A", "Z")
    is_digit = is_between(data, "0", "9")
    is_letter = is_upper | is_between(data, "a", "z") | (data >= 0x80)
    is_punct = ~(is_letter | is_digit)
    lengths = tokens.ends - tokens.starts
    has_letter = tokens.contain(is_letter)
    row_ids = hashes.owners
    repeats_previous = np.zeros(len(row_ids), bool)
    repeats_previous[1:] = (hashes.values[1:] == hashes.values[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    distinct, occurrences = count_hashes_per_row(row_ids, hashes.values, len(hashes))
    num_lines, num_distinct_lines = _count_lines(tokens)
    counts = {
        "n_words": hashes.sizes,
        "word_chars": rows.sums(tokens.inside & (data & 0xC0 != 0x80)),
        "n_symbols": rows.sums(is_one_of(data, b"#*$%&|<>")),
        "n_dup_lines": num_lines - num_distinct_lines,
        "n_repeat_words": hashes.sums(_repeated_words_mask(hashes)),
        "n_lines": num_lines,
        "n_capitals": rows.sums(is_upper),
        "n_digits": rows.sums(is_digit),
        "n_exclamations": rows.sums(data == ord("!")),
        "n_distinct_words": distinct.sizes,
        "n_top_word": distinct.reduce(np.maximum, occurrences),
        "n_stutters": hashes.sums(repeats_previous),
        "n_short_words": hashes.sums(has_letter & (lengths <= 3)),
        "n_letterless_words": hashes.sums(~has_letter),
        "n_noisy_words": hashes.sums(
            (lengths > 1) & is_punct[tokens.ends - 1] & is_punct[tokens.ends - 2]
        ),
    }
    return {name: counts[name].astype(np.int64) for name in COUNTS}


def text_counts() -> Column:
    """Return a struct column of the :data:`COUNTS` for the ``text`` column. All counts are 0 for a null text."""

    def compute_counts_struct(texts: pa.Array) -> pa.Array:
        return to_struct_array(**compute_text_counts(texts))

    return apply_chunked_udf(
        compute_counts_struct,
        ", ".join(f"{name} bigint" for name in COUNTS),
        sanitize_text(),
    )
