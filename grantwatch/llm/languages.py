"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or language. Each text is assigned the language whose
profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod

from grantwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    add_tallies,
    expand_segment_indices,
    sizes_to_offsets,
    run_start_mask,
    splitmix64,
    to_struct_array,
    count_hashes_per_row,
)
from grantwatch.llm.frames import (
    apply_chunked_udf,
    iter_chunks,
    sanitize_text,
    with_struct_fields,
)
from grantwatch.llm.texts import decode_code_points
from grantwatch.operators.ordering import top_n_per_group

UNDETERMINED = "und"

_CHUNK_BYTES = 2**17
_BLOCK_CODE_POINTS = 2**18
_MAX_BUFFERED_COUNTS = 2**19
_MAX_LANGUAGES = 2000
_RANKING_BUCKETS = 16


def _hash_ngrams(
    code_points: np.ndarray, group_ids: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group id and hash of each n-gram that starts within the first ``len(group_ids)`` characters."""
    is_letter = np.strings.isalpha(code_points.view("U1"))
    char_hashes = splitmix64(
        np.where(is_letter, code_points, ord(" ")).astype(np.uint64)
    )
    ngrams = char_hashes
    is_valid = is_letter
    results = []
    for length in range(1, max_n + 1):
        starts = np.flatnonzero(is_valid[: len(group_ids)])
        results.append((group_ids[starts], ngrams[starts]))
        ngrams = ngrams[:-1] * GOLDEN_GAMMA + char_hashes[length:]
        is_valid = (
            is_letter[:-1] | is_letter[1:]
            if length == 1
            else is_valid[:-1] & is_letter[length - 1 : -1]
        )
    return tuple(map(np.concatenate, zip(*results)))


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray, max_n: int
) -> tuple[Ragged, np.ndarray]:
    """Return the n-gram hashes and counts for each group of texts. Long texts are processed in blocks.

    Words are lowercased runs of letters, padded with a space on each side. N-grams never span two words.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points = decode_code_points(Ragged.from_bytes(padded).values)
    num_groups = int(groups.max()) + 1
    group_ids = np.repeat(groups.astype(np.uint16), pc.utf8_length(padded).to_numpy())
    blocks = (
        _hash_ngrams(
            code_points[start : start + _BLOCK_CODE_POINTS + max_n],
            group_ids[start : start + _BLOCK_CODE_POINTS],
            max_n,
        )
        for start in range(0, len(code_points), _BLOCK_CODE_POINTS)
    )
    return reduce(
        add_tallies, (count_hashes_per_row(*block, num_groups) for block in blocks)
    )


def build_text_profiles(texts: pa.Array, max_n: int, profile_size: int) -> Ragged:
    """Return the ``profile_size`` most frequent n-grams of each text, breaking ties by hash."""
    ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), max_n)
    order = np.argsort((ngrams.owners << 32) - counts, kind="stable")
    sizes = np.minimum(ngrams.sizes, profile_size)
    row_ids, ranks = expand_segment_indices(sizes)
    return Ragged(
        ngrams.values[order[ngrams.offsets[row_ids] + ranks]].view(np.int64),
        sizes_to_offsets(sizes),
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """An inverted index of language profiles: row ``i`` of ``users`` lists the languages containing ``grams[i]``."""

    languages: list[str]
    grams: np.ndarray
    users: Ragged
    ranks: np.ndarray
    longest: int
    size: int

    def closeness(self, profiles: Ragged) -> np.ndarray:
        """Return the similarity of each profile to each language: 1 minus the normalised out-of-place distance.

        An n-gram's distance is the difference between its two ranks, or ``size`` if the language profile lacks it.
        """
        row_ids, text_ranks = expand_segment_indices(profiles.sizes)
        ngram_indices = np.minimum(
            np.searchsorted(self.grams, profiles.values), len(self.grams) - 1
        )
        matched = np.flatnonzero(self.grams[ngram_indices] == profiles.values)
        postings = self.users.places(ngram_indices[matched])
        matched = matched[postings.owners]
        scores = np.maximum(
            self.size - np.abs(self.ranks[postings.values] - text_ranks[matched]), 0
        )
        cells = (
            row_ids[matched] * len(self.languages) + self.users.values[postings.values]
        )
        totals = np.bincount(
            cells, scores, len(profiles) * len(self.languages)
        ).reshape(len(profiles), -1)
        return totals / np.maximum(profiles.sizes * self.size, 1)[:, None]


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch], max_n: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts by language and n-gram, pre-aggregated across chunks within the task."""

    def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            totals.select(["lang", "gram", "n_sum"])
            .rename_columns(["lang", "gram", "n"])
            .to_batches()
        )

    buffer = []
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        languages = chunk["lang"].dictionary_encode()
        ngrams, counts = _count_ngrams(
            chunk["text"], languages.indices.to_numpy(), max_n
        )
        columns = {
            "lang": languages.dictionary.take(ngrams.owners),
            "gram": ngrams.values.view(np.int64),
            "n": counts,
        }
        buffer.append(pa.record_batch(columns))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def fit_profiles(
    docs: DataFrame, max_n: int = 4, profile_size: int = 1000
) -> LanguageProfiles:
    """Fit language profiles by ranking the n-grams of 1 to ``max_n`` characters in rows with a non-null ``lang``.

    Only the top ``profile_size`` n-grams per language are collected. More than 2,000 languages raise ``ValueError``.
    Duplicate rows are counted separately. A language whose texts contain no letters gets no profile.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter("lang IS NOT NULL")
    counts = labelled.mapInArrow(
        lambda batches: _count_ngrams_by_language(batches, max_n),
        "lang string, gram bigint, n bigint",
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Take the top N per hash bucket first, so the size of each language's final ranking is independent of the
    # partition count.
    by_count = [desc("n"), "gram"]
    bucketed = totals.withColumn("heat", pmod("gram", lit(_RANKING_BUCKETS)))
    candidates = top_n_per_group(
        bucketed, ["lang", "heat"], by_count, profile_size, "rank"
    )
    ranked = top_n_per_group(
        candidates, ["lang"], by_count, profile_size, "rank"
    ).limit(_MAX_LANGUAGES * profile_size + 1)
    table = ranked.toArrow().sort_by("gram")
    languages, language_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values.")
    ngrams = table["gram"].to_numpy()
    run_starts = np.flatnonzero(run_start_mask(ngrams))
    postings = Ragged(language_ids, np.append(run_starts, len(ngrams)))
    return LanguageProfiles(
        list(languages),
        ngrams[run_starts],
        postings,
        table["rank"].to_numpy() - 1,
        max_n,
        profile_size,
    )


def identify_languages(
    docs: DataFrame, model: LanguageProfiles, text_profile_size: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based on each text's top ``text_profile_size`` n-grams.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken by language name, in ascending order.
    """

    def identify(texts: pa.Array) -> pa.Array:
        profiles = build_text_profiles(texts, model.longest, text_profile_size)
        scores = (
            model.closeness(profiles) if model.languages else np.zeros((len(texts), 1))
        )
        predicted_ids = np.where(
            profiles.sizes > 0, scores.argmax(axis=1), len(model.languages)
        )
        names = pa.array([*model.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=names.take(predicted_ids), score=scores.max(axis=1)
        )

    results = apply_chunked_udf(
        identify,
        "lang_pred string, score double",
        sanitize_text(),
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_struct_fields(docs, results)
