"""Text quality classifier: a factorisation machine over hashed words, structural features and metadata.

Feature interactions let the model learn, for instance, that the symbol ratio matters more in a long text than in a
short one. The model is fitted on a bounded sample, has a fixed size, and scores the corpus in one pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, floor, lit, log2, octet_length, xxhash64

from grantwatch.llm.arrays import Ragged
from grantwatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from grantwatch.llm.frames import apply_chunked_udf, sanitize_text
from grantwatch.llm.samples import (
    SampleBounds,
    collect_examples,
    binarize_labels,
    sample_texts,
)
from grantwatch.llm.structure import compute_text_counts
from grantwatch.llm.texts import words

_WORD_BITS = 14
_METADATA_BITS = 10
# Structural features, as (numerator, denominator) pairs of text counts.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_words", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_lines", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_stutters", "n_words"),
    ("n_short_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_noisy_words", "n_words"),
)
_NUM_FEATURES = 2**_WORD_BITS + len(_RATIO_FEATURES) + 2**_METADATA_BITS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the column expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column | str]


def length_bucket() -> Column:
    """Return the log2 bucket of the text's byte length, a metadata feature available for any corpus."""
    return floor(log2(octet_length(sanitize_text()) + 1))


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = [xxhash64(lit(position), field) for position, field in enumerate(metadata)]
    return array(hashes).cast("array<bigint>")


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    counts = compute_text_counts(texts)
    ratios = np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in _RATIO_FEATURES]
    )
    metadata_hashes = Ragged.from_lists(metadata)
    return SparseRows.side_by_side(
        SparseRows.hashed(words(texts).hashes(), _WORD_BITS),
        SparseRows.dense(np.sqrt(ratios)),
        SparseRows.hashed(
            Ragged(metadata_hashes.values.view(np.uint64), metadata_hashes.offsets),
            _METADATA_BITS,
        ),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 8,
    bounds: SampleBounds = SampleBounds(),
) -> QualityModel:
    """Fit a model to predict ``labels.quality`` on a sample of the labelled documents, limited by ``bounds``.

    Each ``metadata`` column is a categorical feature, with null as its own category. Null labels and labels with no
    matching document are ignored, and duplicates count once. With no labels, every score is 0.5.
    """
    with_metadata = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    sample = sample_texts(with_metadata, bounds, binarize_labels(labels, "quality"))
    features, targets = collect_examples(
        sample, _extract_features, ["text", "metadata"], _NUM_FEATURES
    )
    return QualityModel(fit_factorisation_machine(features, targets, rank), metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality. Null and empty texts are scored like any other."""
    classifier = model.machine

    def score_texts(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(_extract_features(texts, metadata)))

    return docs.withColumn(
        "score",
        apply_chunked_udf(
            score_texts, "double", sanitize_text(), _hash_metadata(model.metadata)
        ),
    )
