"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every text. A generative label model estimates their
accuracies and correlations from the votes on the whole corpus. Its posterior probabilities are then used as soft labels
to train a linear classifier on a sample. Only the classifier is used to score the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from grantwatch.llm.arrays import Ragged
from grantwatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from grantwatch.llm.frames import apply_chunked_udf, sanitize_text
from grantwatch.llm.label_model import YES, LabelModel, count_votes, fit_label_model
from grantwatch.llm.samples import (
    SampleBounds,
    collect_examples,
    binarize_labels,
    sample_texts,
)
from grantwatch.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    Voter,
    TokenizedTexts,
    compute_voter_margins,
    induce_lexicons,
    votes,
)

_WORD_BITS = 16
_MIN_CORRELATION = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, the label model fitted to their votes, and the classifier trained on its soft labels."""

    voters: Sequence[Voter]
    label_model: LabelModel
    classifier: FactorisationMachine


def _extract_features(texts: pa.Array, voters: Sequence[Voter]) -> SparseRows:
    """Build features from hashed words and each voter's margin over its threshold."""
    tokenized = TokenizedTexts(texts)
    margins = np.tanh(np.maximum(compute_voter_margins(tokenized, voters) + 0.5, 0))
    return SparseRows.side_by_side(
        SparseRows.hashed(tokenized.tokens.hashes(), _WORD_BITS),
        SparseRows.dense(margins),
    )


def _votes_column(voters: Sequence[Voter]) -> Column:
    def compute_votes(texts: pa.Array) -> pa.Array:
        vote_matrix = votes(
            compute_voter_margins(TokenizedTexts(texts), voters), voters
        )
        return Ragged(
            vote_matrix.ravel(), np.arange(len(vote_matrix) + 1) * len(voters)
        ).to_lists()

    return apply_chunked_udf(compute_votes, "array<tinyint>", "text").alias("votes")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    bounds: SampleBounds = SampleBounds(),
) -> ToxicityModel:
    """Fit the label model on the votes for all ``docs``, and the classifier on a sample within ``bounds``.

    ``labels.toxic`` is optional and may cover only a few documents. A sample of them, within the same bounds, is used
    to induce extra lexicons, and all of them have their class fixed in the label model. Null and unmatched labels are
    ignored, and a document with conflicting labels is treated as toxic. If ``docs`` is empty, every score is 0.5.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    gold_labels = binarize_labels(
        texts.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels,
        "toxic",
    )
    voters = [*voters, *induce_lexicons(sample_texts(texts, bounds, gold_labels))]

    doc_labels = gold_labels.groupBy("doc_id").agg(F.max("target").alias("target"))
    doc_votes = texts.select("doc_id", _votes_column(voters)).join(
        doc_labels, "doc_id", "left"
    )
    vote_counts = count_votes(doc_votes, col("votes"), len(voters), col("target"))
    # Each voter detects only some kinds of abuse, so initially every toxic vote halves the probability of being clean.
    initial_posteriors = 1 - 0.5 ** np.count_nonzero(vote_counts.votes == YES, axis=1)
    label_model = fit_label_model(vote_counts, initial_posteriors, _MIN_CORRELATION)

    sample = sample_texts(texts, bounds).select("lot", "text", _votes_column(voters))
    train_df = sample.withColumn("target", label_model.posterior_column(col("votes")))
    num_features = 2**_WORD_BITS + len(voters)
    rows, targets = collect_examples(
        train_df, lambda chunk: _extract_features(chunk, voters), ["text"], num_features
    )
    return ToxicityModel(
        voters, label_model, fit_factorisation_machine(rows, targets, rank=0)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Null and empty texts are scored as having no matches."""
    voters = model.voters
    classifier = model.classifier

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(_extract_features(texts, voters)))

    return docs.withColumn(
        "score", apply_chunked_udf(score_texts, "double", sanitize_text())
    )
