"""Tests for the label model on simulated votes, and toxicity scoring on held-out texts. All toxic text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from grantwatch.llm.label_model import ABSTAIN, NO, YES, VoteCounts, fit_label_model
from grantwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    make_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

ACCURACIES = [0.95, 0.85, 0.8, 0.75, 0.7]
TOXIC_WORDS = [f"grox{suffix}" for suffix in ("a", "el", "um", "ish", "ling", "ot")]


def simulate_votes(echoes):
    """Simulate independent labeling functions that sometimes abstain, plus ``echoes`` copies of the last one."""
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.3
    is_positive = (
        rng.random((len(true_labels), len(ACCURACIES))) < ACCURACIES
    ) == true_labels[:, None]
    votes = np.where(
        rng.random(is_positive.shape) < 0.2, ABSTAIN, np.where(is_positive, YES, NO)
    )
    votes = np.column_stack([votes, *[votes[:, -1]] * echoes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    return (
        true_labels,
        votes,
        VoteCounts(patterns, counts, np.full(len(counts), np.nan)),
    )


def test_accuracies_are_recovered_without_labels():
    _, _, vote_counts = simulate_votes(echoes=0)
    model = fit_label_model(vote_counts, vote_counts.votes.mean(axis=1) / 2)
    assert model.accuracies.tolist() == pytest.approx(ACCURACIES, abs=0.02)
    assert model.balance == pytest.approx(0.3, abs=0.02)


def test_correlated_labeling_functions_are_detected_and_not_double_counted(spark):
    true_labels, votes, vote_counts = simulate_votes(echoes=3)
    naive_model, dependency_model = (
        fit_label_model(vote_counts, vote_counts.votes.mean(axis=1) / 2, threshold)
        for threshold in (None, 0.1)
    )
    assert (
        dependency_model.parents[:4].tolist() == [0, 1, 2, 3]
        and (dependency_model.parents[4:] != np.arange(4, 8)).sum() == 3
    )
    accuracies = [
        ((model.posterior(votes) > 0.5) == true_labels).mean()
        for model in (naive_model, dependency_model)
    ]
    assert accuracies[1] > max(0.93, accuracies[0] + 0.05)
    votes_df = make_df(
        spark, "votes array<int>", [(row,) for row in votes[:20].tolist()]
    )
    posteriors = [
        row[0]
        for row in votes_df.select(
            dependency_model.posterior_column(col("votes"))
        ).collect()
    ]
    assert posteriors == pytest.approx(dependency_model.posterior(votes[:20]).tolist())


def make_corpus(toxic_words):
    """Generate texts, inserting toxic words at random positions in every sixth one."""
    rng, texts = random.Random(3), []
    for doc_id in range(360):
        words = generate_prose(doc_id, rng.randrange(20, 300)).split()
        for _ in range(2 + len(words) // 50 if doc_id % 6 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(toxic_words))
        texts.append(" ".join(words))
    return texts


def test_learns_slang_from_few_labels_and_scores_edge_cases(spark):
    text_with_toxic_suffix = (
        f"{generate_prose(1, 20_000)} {' '.join(TOXIC_WORDS * 100).upper()}"
    )
    edge_cases = [
        None,
        "",
        (None, "twin"),
        (None, "twin"),
        generate_prose(2, 20_000),
        text_with_toxic_suffix,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, make_corpus(TOXIC_WORDS) + edge_cases)
    )
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(120)] + [
        (0, 1),
        (126, None),
        (None, 1),
        (9999, 1),
    ]
    records = score_toxicity(
        docs, fit_toxicity(docs, make_df(spark, "doc_id bigint, toxic int", labels))
    ).collect()
    predictions = [record.score > 0.5 for record in records]
    assert predictions[120:] == [doc_id % 6 == 0 for doc_id in range(120, 360)] + [
        False
    ] * 5 + [True]
    assert all(
        0 <= record.score <= 1 for record in records
    ) and preserves_conflicting_columns(records)


def test_default_labeling_functions_work_without_labels(spark):
    docs = make_documents_df(
        spark, make_corpus(["idiot", "Moron!", "you worthless", "scum,", "shit"])
    )
    predictions = [
        record.score > 0.5
        for record in score_toxicity(docs, fit_toxicity(docs)).collect()
    ]
    assert predictions == [doc_id % 6 == 0 for doc_id in range(360)]


def test_empty_input_yields_neutral_model_and_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity(empty_df)
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(make_documents_df(spark, ["word"]), model).first().score == 0.5
    )
