"""Tests for language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from grantwatch.llm.arrays import Ragged
from grantwatch.llm.languages import (
    LanguageProfiles,
    fit_profiles,
    identify_languages,
    build_text_profiles,
)
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    training_rows = [
        (generate_prose(seed, 100, language), language)
        for seed in range(10)
        for language in SYLLABLES
    ]
    edge_case_rows = [(None, "aa"), ("123", "digits"), (generate_prose(1, 50), None)]
    return fit_profiles(
        make_df(spark, LABELLED_SCHEMA, training_rows + edge_case_rows).coalesce(2)
    )


def test_profile_contains_all_ngrams_of_padded_words():
    texts = ["Aa, ab! ÄÖ 12 x", "", "ab" * (2**17 - 9) + "cdefghijklmnopqrstuvwxyz"]
    padded_words = [
        [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
        for text in texts
    ]
    ngrams = [
        {word[i : i + n] for word in row for n in (1, 2, 3) for i in range(len(word))}
        for row in padded_words
    ]
    assert build_text_profiles(pa.array(texts), 3, 1000).sizes.tolist() == [
        len(row - {" "}) for row in ngrams
    ]


def test_closeness_uses_out_of_place_rank_distance():
    language_ids = Ragged(np.array([0, 1, 0, 1]), np.array([0, 2, 3, 4]))
    model = LanguageProfiles(
        ["x", "y"],
        np.array([10, 20, 30]),
        language_ids,
        np.array([0, 1, 1, 0]),
        longest=1,
        size=4,
    )
    closeness = model.closeness(Ragged(np.array([20, 10, 99]), np.array([0, 3])))
    assert closeness[0].tolist() == pytest.approx(
        [1 - (1 + 1 + 4) / 12, 1 - (4 + 0 + 4) / 12]
    )


def test_identifies_language_of_held_out_texts(spark, profiles):
    held_out_rows = [
        (generate_prose(seed, seed - 95, language), language)
        for seed in range(100, 130)
        for language in SYLLABLES
    ]
    records = identify_languages(
        make_df(spark, LABELLED_SCHEMA, held_out_rows).coalesce(2), profiles
    ).collect()
    assert profiles.languages == sorted(SYLLABLES)
    assert all(
        record.lang_pred == record.lang and 0 < record.score <= 1 for record in records
    )


def test_handles_edge_case_rows(spark, profiles):
    mixed_language_text = (
        generate_prose(1, 2000) + " " + generate_prose(2, 30_000, "cc")
    )
    texts = [None, "", "12 + 3 🔑", (None, "倉"), (None, "倉"), mixed_language_text]
    records = identify_languages(
        with_conflicting_columns(make_documents_df(spark, texts)), profiles
    ).collect()
    assert [record.lang_pred for record in records] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "cc",
    ]
    assert Counter(record.score for record in records)[
        0
    ] == 5 and preserves_conflicting_columns(records)


def test_handles_empty_input_and_empty_training_set(spark, profiles):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    assert identify_languages(empty_df, profiles).collect() == []
    assert identify_languages(
        make_documents_df(spark, ["word"]), fit_profiles(empty_df)
    ).first()[2:] == ("und", 0)
