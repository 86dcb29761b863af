"""Tests for text statistics against a reference implementation, and both quality filters on held-out texts."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantwatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from grantwatch.llm.label_model import ABSTAIN, NO
from grantwatch.llm.quality_model import fit_quality, length_bucket, score_quality
from grantwatch.llm.quality_rules import apply_rules
from grantwatch.llm.samples import SampleBounds, sample_texts
from grantwatch.llm.structure import compute_text_counts
from tests.llm.support import (
    make_documents_df,
    generate_low_quality_text,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXTS = [
    (
        generate_low_quality_text(seed, 60 + seed)
        if seed % 5 == 0
        else generate_prose(seed, 60 + seed)
    )
    for seed in range(200)
]


def compute_expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for offset in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        "\0",
        "\xa0",
        "#",
        "é🔑",
        "eight by",
        "eightbyt",
    ]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=1, max_size=6)
)
def test_text_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(texts))
    for i, text in enumerate(texts):
        expected = compute_expected_counts(text)
        assert {name: counts[name][i] for name in expected} == expected


def test_factorisation_machine_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    (row,), weights, factors = (
        rng.normal(size=(1, 6)),
        rng.normal(size=6),
        rng.normal(size=(3, 6)) / 2,
    )
    interactions = (
        row[i] * row[j] * factors[:, i] @ factors[:, j]
        for i, j in combinations(range(6), 2)
    )
    logit = 0.5 + row @ weights + sum(interactions)
    (probability,) = FactorisationMachine(0.5, weights, factors).probabilities(
        SparseRows.dense(row[None])
    )
    assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorisation_machine_fits_linearly_inseparable_data():
    matrix = np.random.default_rng(0).choice([-1.0, 1.0], (400, 4))
    features = SparseRows.dense(matrix)
    targets = (matrix[:, 0] == matrix[:, 1]).astype(float)
    accuracies = [
        (
            (
                fit_factorisation_machine(features, targets, rank).probabilities(
                    features
                )
                > 0.5
            )
            == targets
        ).mean()
        for rank in (0, 2)
    ]
    assert accuracies[0] < 0.8 and accuracies[1] == 1


def test_sample_respects_bounds_and_deduplicates_texts(spark):
    docs = make_documents_df(
        spark,
        [*(f"text {i:03}" for i in range(50)), *["text 007"] * 50, (7, "text 007")],
    )
    assert len(values(sample_texts(docs, SampleBounds()), "text")) == 50
    row_limited, byte_limited = (
        values(sample_texts(docs, SampleBounds(*bounds)), "text")
        for bounds in ((9, 999), (99, 9 * 8))
    )
    assert row_limited == byte_limited and len(row_limited) == 9


def test_classifier_detects_held_out_low_quality_text_and_scores_edge_cases(spark):
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(120)] + [
        (0, 0),
        (121, None),
        (None, 1),
        (9999, 0),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *TEXTS,
                None,
                "",
                (None, "twin"),
                (None, "twin"),
                generate_low_quality_text(1, 30_000),
            ],
        )
    )
    model = fit_quality(
        docs, make_df(spark, LABELS_SCHEMA, labels), [length_bucket(), "key"]
    )
    records = score_quality(docs, model).collect()
    scores = [record.score for record in records]
    assert [score > 0.5 for score in scores[120:200]] == [
        doc_id % 5 > 0 for doc_id in range(120, 200)
    ]
    assert all(0 <= score <= 1 for score in scores) and preserves_conflicting_columns(
        records
    )
    assert (
        scores[200] == scores[201] and scores[202] == scores[203] and scores[204] < 0.3
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, TEXTS[:2])
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, []))
    assert values(score_quality(docs, model), "score") == [0.5, 0.5]
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_rules_reject_low_quality_text_but_tolerate_one_negative_vote(spark):
    repeated_line_text = "\n".join(
        line
        for seed in range(8)
        for line in (" ".join(generate_prose(seed, 30).split()), "refrain")
    )
    edge_cases = [
        None,
        "",
        generate_prose(1, 49),
        generate_prose(1, 40) + " " + generate_prose(1, 40),
        (None, generate_prose(1, 50)),
        (None, generate_prose(1, 50)),
    ]
    docs = make_documents_df(
        spark, [*TEXTS, *edge_cases, generate_prose(1, 30_000), repeated_line_text]
    )
    records = apply_rules(with_conflicting_columns(docs)).collect()
    assert [record.kept for record in records[:200]] == [
        doc_id % 5 > 0 for doc_id in range(200)
    ]
    assert [(record.base_failed, record.kept) for record in records[200:]] == [
        (True, False)
    ] * 4 + [(False, True)] * 4
    assert 0 in records[-1].votes and preserves_conflicting_columns(records)


def test_low_probability_text_is_rejected_without_negative_votes(spark):
    def generate_noisy_text(seed, interval):
        # Synthetic test data: prose with words replaced by price tags at regular intervals.
        return " ".join(
            f"${n}99!!" if n % interval == 0 else word
            for n, word in enumerate(generate_prose(seed, 300).split())
        )

    texts = [
        *TEXTS[1::5],
        *(generate_noisy_text(seed, 4 + seed % 6) for seed in range(20)),
        generate_noisy_text(20, 12),
    ]
    records = apply_rules(make_documents_df(spark, texts)).collect()
    borderline = records[-1]
    assert (
        ABSTAIN in borderline.votes
        and NO not in borderline.votes
        and not borderline.base_failed
    )
    assert borderline.quality_probability < 0.5
    assert [record.kept for record in records] == [True] * 40 + [False] * 21


def test_rules_keep_clean_corpus_and_handle_empty_input(spark):
    assert set(values(apply_rules(make_documents_df(spark, TEXTS[1::5])), "kept")) == {
        True
    }
    assert apply_rules(make_documents_df(spark, [])).collect() == []
